"""Raw snapshot files that mix node and edge records, with both endpoint nodes embedded in each edge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoytrail import schemas
from decoytrail.frames import aggregate, union_by_name
from decoytrail.functions.features import attributes
from decoytrail.operators.joins import skew_safe_join
from decoytrail.schemas import ATTRIBUTES, EDGE_PAYLOAD_COLUMNS, NODE_COLUMNS

SNAPSHOT_KEY = ["site_id", "snapshot"]

IS_NODE = " AND ".join(
    ["kind <=> 'node'", *(f"node.{name} IS NOT NULL" for name in NODE_COLUMNS)]
)
IS_EDGE = (
    "kind <=> 'edge' AND edge.from_node.id IS NOT NULL AND edge.to_node.id IS NOT NULL"
)


def read_records(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, ORC or JSON Lines records. Fails on a missing path or malformed JSON."""
    return (
        spark.read.schema(schemas.SNAPSHOT_RECORDS_SCHEMA)
        .option("mode", "FAILFAST")
        .format(file_format)
        .load(path)
    )


def export_records(records: DataFrame, path: str, file_format: str) -> None:
    """Write records to a new directory in a format that round-trips losslessly through ``read_records``."""
    records.write.format(file_format).save(path)


def to_snapshot_records(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Convert one snapshot to mixed ``(kind, node, edge)`` records. An unmatched endpoint embeds only its id."""
    node_structs = nodes.selectExpr("id", f"struct({', '.join(NODE_COLUMNS)}) AS node")
    endpoint_exprs = []
    for id_col, name in (("src", "from_node"), ("dst", "to_node")):
        edges = skew_safe_join(edges, node_structs.toDF(id_col, name), [id_col], "left")
        endpoint_exprs.append(
            f"struct({id_col} AS id, {', '.join(f'{name}.{field}' for field in ATTRIBUTES)}) AS {name}"
        )
    fields = ", ".join(
        [EDGE_PAYLOAD_COLUMNS[0], *endpoint_exprs, *EDGE_PAYLOAD_COLUMNS[1:]]
    )
    return union_by_name(
        node_structs.selectExpr("'node' AS kind", "node"),
        edges.selectExpr("'edge' AS kind", f"struct({fields}) AS edge"),
    )


def strip_embedded_attributes(records: DataFrame) -> DataFrame:
    """Null out the embedded node attributes of valid edges, keeping only the ids. Other records are unchanged."""
    stripped_edge = F.col("edge")
    for endpoint in ("from_node", "to_node"):
        fields = ", ".join(
            [f"edge.{endpoint}.id AS id", *(f"NULL AS {name}" for name in ATTRIBUTES)]
        )
        stripped_edge = stripped_edge.withField(endpoint, F.expr(f"struct({fields})"))
    return records.withColumn(
        "edge", F.when(F.expr(IS_EDGE), stripped_edge).otherwise(F.col("edge"))
    )


def extract_nodes(records: DataFrame) -> DataFrame:
    """Return nodes deduplicated by site, snapshot and node id, keeping the first record in file order."""
    return aggregate(
        records.filter(IS_NODE).select(*SNAPSHOT_KEY, "record_id", "node.*"),
        [*SNAPSHOT_KEY, "id"],
        record_id="min(record_id)",
        **{name: f"min_by({name}, record_id)" for name in ATTRIBUTES},
    )


def extract_edges(records: DataFrame) -> DataFrame:
    """Return one row per edge record, with the ids of its embedded nodes as ``src`` and ``dst``."""
    payload_cols = (f"edge.{name}" for name in EDGE_PAYLOAD_COLUMNS)
    return records.filter(IS_EDGE).selectExpr(
        "record_id",
        *SNAPSHOT_KEY,
        "edge.from_node.id AS src",
        "edge.to_node.id AS dst",
        *payload_cols,
    )


def find_rejected_records(records: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return records that are neither valid edges nor in ``nodes`` (from ``extract_nodes``), with a ``reason``."""
    reason_expr = f"""CASE WHEN {IS_NODE} THEN 'repeated_node_id'
                      WHEN kind = 'node' THEN 'incomplete_node'
                      WHEN kind = 'edge' THEN 'missing_endpoint'
                      ELSE 'unknown_kind' END"""
    rejected = records.filter(f"NOT ({IS_EDGE})").join(nodes, "record_id", "left_anti")
    return rejected.selectExpr("*", f"{reason_expr} AS reason")


def compute_control_totals(records: DataFrame) -> DataFrame:
    """Compute totals per site and snapshot in a single scan, for reconciling a delivery with its source."""
    flagged = records.selectExpr(
        "*", f"IF({IS_NODE}, node.id, NULL) AS node_id", f"{IS_EDGE} AS is_edge"
    )
    # All non-node records fall into one group per snapshot, with a null node_id.
    node_totals = aggregate(
        flagged,
        [*SNAPSHOT_KEY, "node_id"],
        n_records="count(*)",
        is_valuable="min_by(node.valuable_data, record_id)",
        n_edges="count_if(is_edge)",
        n_without_result="count_if(is_edge AND edge.resulting_value IS NULL)",
        max_cost="max(IF(is_edge AND abs(edge.cost) < double('Infinity'), edge.cost, NULL))",
    )
    return aggregate(
        node_totals,
        SNAPSHOT_KEY,
        n_records="sum(n_records)",
        n_nodes="count(node_id)",
        n_valuable="count_if(node_id IS NOT NULL AND is_valuable)",
        n_edges="sum(n_edges)",
        n_without_result="sum(n_without_result)",
        max_cost="max(max_cost)",
    )


def find_embedded_conflicts(records: DataFrame) -> DataFrame:
    """Return edge endpoints whose node is ``missing`` from the snapshot or ``differs`` from its embedded copy."""
    endpoints = (
        records.filter(IS_EDGE)
        .selectExpr(
            "record_id",
            *SNAPSHOT_KEY,
            "stack(2, 'from', edge.from_node, 'to', edge.to_node) AS (side, node)",
        )
        .select(
            "record_id",
            "side",
            *SNAPSHOT_KEY,
            "node.id",
            attributes("node").alias("embedded"),
        )
    )
    recorded_nodes = extract_nodes(records).select(
        *SNAPSHOT_KEY, "id", attributes().alias("recorded")
    )
    return (
        skew_safe_join(endpoints, recorded_nodes, [*SNAPSHOT_KEY, "id"], "left")
        .filter("NOT embedded <=> recorded")
        .selectExpr(
            "record_id",
            "side",
            *SNAPSHOT_KEY,
            "id AS node_id",
            "IF(recorded IS NULL, 'missing', 'differs') AS problem",
        )
    )
