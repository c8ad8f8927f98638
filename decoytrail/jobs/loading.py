"""Ingest raw data into clean tables, writing rejected records to a ``quarantine`` table alongside them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoytrail.frames import create_local_df, run_concurrently
from decoytrail.operators.graph import induced_edges
from decoytrail.operators.joins import skew_safe_join
from decoytrail.sources import snapshots
from decoytrail.sources.manifests import manifest_lines, read_large_manifest
from decoytrail.sources.node_lines import find_malformed_lines, parse_lines
from decoytrail.sources.tables import InputTables
from decoytrail.storage.scratch import stage, tidy
from decoytrail.storage.tables import write_table
from decoytrail.storage.text_files import write_text_files

MANIFEST_NAME = "changes.yaml"


def load_snapshots(records: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write each record to exactly one of ``nodes``, ``edges`` and ``quarantine``. Return the nodes and edges."""
    nodes, edges = run_concurrently(
        records.sparkSession,
        lambda: write_table(snapshots.extract_nodes(records), output, "nodes"),
        lambda: write_table(snapshots.extract_edges(records), output, "edges"),
    )
    write_table(snapshots.find_rejected_records(records, nodes), output, "quarantine")
    return nodes, edges


@tidy
def import_network(
    spark: SparkSession,
    base: str,
    observed: str,
    manifest: str,
    data_dir: str,
    snapshot_format: str = "parquet",
) -> None:
    """Load two raw snapshots and a manifest file from the given paths into audit input tables in a new directory.

    Records do not need a site or snapshot name, and those without a ``record_id`` are assigned one in read order. A
    missing path raises an error before any table is written.
    """

    def import_snapshot(snapshot: str, records: DataFrame) -> None:
        records = snapshots.strip_embedded_attributes(records)
        record_id = F.coalesce("record_id", F.monotonically_increasing_id())
        records = stage(
            records.withColumns(
                {
                    "record_id": record_id,
                    "snapshot": F.lit(snapshot),
                    "site_id": F.lit(0),
                }
            )
        )
        nodes = write_table(
            snapshots.extract_nodes(records), data_dir, f"{snapshot}_nodes.parquet"
        )
        write_table(
            snapshots.extract_edges(records), data_dir, f"{snapshot}_edges.parquet"
        )
        write_table(
            snapshots.find_rejected_records(records, nodes),
            data_dir,
            f"{snapshot}_quarantine.parquet",
        )

    base_df, observed_df = (
        snapshots.read_records(spark, path, snapshot_format)
        for path in (base, observed)
    )
    node_changes, edge_changes = read_large_manifest(spark, manifest)
    run_concurrently(
        spark,
        partial(import_snapshot, "base", base_df),
        partial(import_snapshot, "observed", observed_df),
        partial(write_table, node_changes, data_dir, "node_changes.parquet"),
        partial(write_table, edge_changes, data_dir, "edge_changes.parquet"),
    )


def export_network(
    tables: InputTables, output: str, snapshot_format: str = "parquet"
) -> list[str]:
    """Write two raw snapshots and a manifest, and return their paths. This is the inverse of ``import_network``.

    The manifest format cannot represent negative ids, so those entries are dropped. Null or negative anchors become 0.
    """

    def export_snapshot(snapshot: str) -> None:
        records = snapshots.to_snapshot_records(
            tables[f"{snapshot}_nodes"], tables[f"{snapshot}_edges"]
        )
        snapshots.export_records(records, f"{output}/{snapshot}", snapshot_format)

    file_name = F.lit(MANIFEST_NAME)
    nodes = (
        tables["node_changes"]
        .filter("node_id >= 0")
        .withColumn("anchor_id", F.expr("greatest(anchor_id, 0)"))
    )
    lines = manifest_lines(
        create_local_df(tables.spark, [(MANIFEST_NAME,)], "file STRING"),
        nodes.withColumn("file", file_name),
        tables["edge_changes"]
        .filter("src >= 0 AND dst >= 0")
        .withColumn("file", file_name),
    )
    run_concurrently(
        tables.spark,
        partial(export_snapshot, "base"),
        partial(export_snapshot, "observed"),
        partial(write_text_files, lines, output),
    )
    return [f"{output}/{name}" for name in ("base", "observed", MANIFEST_NAME)]


def load_node_lines(lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Write parsed lines to ``scans`` and return them. Malformed lines are quarantined, or fail a ``strict`` job."""
    scans = parse_lines(lines, strict)
    write_table(find_malformed_lines(lines), output, "quarantine")
    return write_table(scans, output, "scans")


def load_walk_log(walk_log: DataFrame, problems: DataFrame, output: str) -> DataFrame:
    """Write valid walks to ``clean`` and walks with problems to ``quarantine``. Also write and return ``problems``."""
    problems = write_table(problems, output, "problems")
    steps = walk_log.distinct()
    invalid_walk_ids = problems.select("walk_id").distinct()
    run_concurrently(
        walk_log.sparkSession,
        lambda: write_table(
            skew_safe_join(steps, invalid_walk_ids, ["walk_id"], "left_anti"),
            output,
            "clean",
        ),
        lambda: write_table(
            skew_safe_join(steps, invalid_walk_ids, ["walk_id"], "left_semi"),
            output,
            "quarantine",
        ),
    )
    return problems


def export_sample(
    steps: DataFrame, nodes: DataFrame, edges: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Write the subgraph induced by the visited vertices as ``nodes`` and ``edges``, and return both."""
    visited_ids = (
        steps.filter("node_id IS NOT NULL").selectExpr("node_id AS id").distinct()
    )
    sampled_nodes = write_table(visited_ids.join(nodes, "id", "left"), output, "nodes")
    return sampled_nodes, write_table(
        induced_edges(edges, sampled_nodes), output, "edges"
    )
