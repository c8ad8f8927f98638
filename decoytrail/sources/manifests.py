r"""Read, parse and format change manifests: text files that list the differences between a network's two snapshots.

    Nodes:
    \tModified: [21, 6]
    \tRemoved: [30]
    \tAdded:
    \t\t17: 44
    Edges:
    \tAdded:
    \t\t17: 44

Here node 44 was added at anchor 17; under ``Edges`` a line is ``src: dst``. The files look like YAML but are indented
with tabs and contain duplicate keys. Malformed entries are ignored.

Each manifest is one row with a ``content`` column. The other columns form its key and are copied to every output row.
"""

import posixpath
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decoytrail import schemas
from decoytrail.frames import aggregate, create_local_df, union_by_name
from decoytrail.operators.ordering import OrderedGroups
from decoytrail.storage import paths
from decoytrail.storage.scratch import stage
from decoytrail.storage.text_files import read_text_file

# The manifest format.
HEADER_PATTERN = r"\A(Nodes|Edges|\tModified|\tRemoved|\tAdded):"
EXPECTED_HEADERS = (
    "Nodes:",
    "\tModified:",
    "\tRemoved:",
    "\tAdded:",
    "Edges:",
    "\tModified:",
    "\tAdded:",
    "\tRemoved:",
)
ID_PATTERN = r"[ \t]*+([0-9]++)[ \t]*+"

SITE_PATH_PATTERN = r"site_(-?[0-9]+)\b"


def read_manifests(
    spark: SparkSession, path: str, file_format: str = "text", missing_ok: bool = False
) -> DataFrame:
    """Read manifests as ``(site_id, file_name, content)``. A missing path is an error unless ``missing_ok`` is set.

    For the ``text`` format, ``path`` is a single manifest file or a directory that is searched recursively.
    ``file_name`` is relative to that directory, and ``site_id`` is parsed from the last ``site_<number>`` in the full
    path, if any. Any other format reads a table that already has the three columns.
    """
    try:
        if file_format != "text":
            return (
                spark.read.schema(schemas.MANIFESTS_SCHEMA)
                .format(file_format)
                .load(path)
            )
        files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    except AnalysisException as error:
        if missing_ok and error.getCondition() == "PATH_NOT_FOUND":
            return create_local_df(spark, [], schemas.MANIFESTS_SCHEMA)
        raise
    # Spark's scan skips empty files, but an empty manifest means "no changes", so left join from the file listing.
    listing = _list_input_files(files).select(_decode_uri_path("value"))
    contents = files.select(_decode_uri_path("_metadata.file_path"), "value")
    return listing.join(contents, "path", "left").selectExpr(
        rf"try_cast(regexp_extract(path, r'.*/{SITE_PATH_PATTERN}') AS BIGINT) AS site_id",
        f"substring(path, {len(_folder(spark, path)) + 2}) AS file_name",
        "coalesce(value, '') AS content",
    )


def node_changes(manifests: DataFrame) -> DataFrame:
    """Return one ``(change, node_id, anchor_id)`` row per node entry, including duplicates, without a shuffle.

    Modified and removed ids are listed inline on their header line. If a manifest repeats such a line, the last one
    takes precedence.
    """
    return _parse_node_entries(_lists(manifests), _get_key_columns(manifests))


def edge_changes(manifests: DataFrame) -> DataFrame:
    """Return one ``(line_no, change, src, dst)`` row per edge entry, including duplicates, without a shuffle."""
    return _parse_edge_entries(_lists(manifests), _get_key_columns(manifests))


def read_large_manifest(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse one manifest file into its ``node_changes`` and ``edge_changes``, distributing its lines across tasks."""
    lines = read_text_file(spark, path).selectExpr(
        "*",
        f"{_build_header_name_sql('line')} AS title",
        f"{_build_header_value_sql('line')} AS items",
    )
    lines_with_headers = stage(
        OrderedGroups.of(lines, [], ["line_no"])
        .with_max_before(
            "opening", "IF(title IN ('nodes', 'edges'), struct(line_no, title), NULL)"
        )
        .with_max_before("heading", "IF(title != '', struct(line_no, title), NULL)")
        .rows.withColumn("section", F.col("opening.title"))
    )
    # Treat each non-header line as a single-line block under the preceding header.
    single_line_blocks = lines_with_headers.filter("title = ''").selectExpr(
        "section",
        "heading.title AS change",
        "line_no - 1 AS line_no",
        "array(line) AS lines",
    )
    inline_blocks = aggregate(
        lines_with_headers.filter("items != ''"),
        ["section", "title"],
        items="max_by(items, line_no)",
    )
    blocks = union_by_name(
        single_line_blocks, inline_blocks.withColumnRenamed("title", "change")
    )
    return _parse_node_entries(blocks, []), _parse_edge_entries(blocks, [])


def manifest_lines(
    networks: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Format a manifest for each row of ``networks``, as ``line`` rows with a ``line_no`` sort key.

    ``nodes`` has ``(change, node_id, anchor_id)`` and ``edges`` has ``(change, src, dst)``, in addition to the columns
    of ``networks``. Entries are deduplicated and ordered ascending. Unknown change types are dropped.
    """
    key_columns = networks.columns
    # "part" is the index in EXPECTED_HEADERS of the header that an entry belongs under.
    nodes = nodes.withColumn(
        "part", F.expr("decode(change, 'modified', 1, 'removed', 2, 'added', 3)")
    )
    edges = edges.withColumn(
        "part", F.expr("decode(change, 'modified', 5, 'added', 6, 'removed', 7)")
    )
    inline_ids = aggregate(
        nodes.filter("part < 3"),
        [*key_columns, "part"],
        ids="sort_array(collect_set(node_id))",
    )
    id_list_sql = "' [' || concat_ws(', ', CAST(ids AS ARRAY<STRING>)) || ']'"
    headers = (
        networks.select(
            "*", F.posexplode(F.lit(list(EXPECTED_HEADERS))).alias("part", "header")
        )
        .join(inline_ids, [*key_columns, "part"], "left")
        .selectExpr(
            *key_columns,
            "part",
            f"header || IF(part IN (1, 2), {id_list_sql}, '') AS line",
        )
    )
    added_nodes = nodes.filter("part = 3").selectExpr(
        *key_columns, "part", "anchor_id AS src", "node_id AS dst"
    )
    pairs = added_nodes.union(
        edges.filter("part IS NOT NULL").select(*added_nodes.columns)
    ).distinct()
    lines = union_by_name(
        headers, pairs.selectExpr("*", r"'\t\t' || src || ': ' || dst AS line")
    )
    return lines.selectExpr(*key_columns, "struct(part, src, dst) AS line_no", "line")


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the URIs of a scan's input files, sent from Spark's file index to executors without leaving the JVM."""
    spark = df.sparkSession
    scala_collection = df.sparkSession._jvm.scala.collection
    input_files = scala_collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris = spark._jsc.parallelize(
        scala_collection.JavaConverters.seqAsJavaList(input_files)
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris.rdd(), encoder).toDF(), spark
    )


def _decode_uri_path(uri_column: str) -> Column:
    return F.expr(
        f"url_decode(replace(regexp_replace({uri_column}, '^[^/]*(//[^/]*)?', ''), '+', '%2B')) AS path"
    )


def _folder(spark: SparkSession, path: str) -> str:
    """Return the base directory of the files under ``path``, which may also be a single file or a glob pattern."""
    base_dir = paths.resolve(spark, path)[1].toUri().getPath()
    if paths.is_file(spark, path) or not paths.exists(spark, path):
        base_dir = posixpath.dirname(re.split(r"[*?\[{]", base_dir)[0])
    return base_dir.rstrip("/")


def _get_key_columns(manifests: DataFrame) -> list[str]:
    return [name for name in manifests.columns if name != "content"]


def _build_header_name_sql(line_sql: str) -> str:
    """Return SQL that extracts the lowercase header name, or an empty string for non-header lines."""
    return rf"lower(btrim(regexp_extract({line_sql}, r'{HEADER_PATTERN}'), '\t'))"


def _build_header_value_sql(line_sql: str) -> str:
    """Return SQL that extracts the text after the header name, or an empty string for non-header lines."""
    return rf"btrim(regexp_extract({line_sql}, r'(?s){HEADER_PATTERN}(.*)', 2), ' \t')"


def _lists(manifests: DataFrame) -> DataFrame:
    """Split manifests into blocks, returning one row per header.

    Each row has the header's ``section``, its name as ``change``, its ``line_no`` and the ``lines`` up to the next
    header. ``items`` holds the header's inline value, but only for the last line listing modified or removed nodes.
    Headers are grouped into sections first, so the cost is linear in the number of headers.
    """
    key_columns = _get_key_columns(manifests)
    header_offsets_sql = f"filter(transform(lines, (line, i) -> IF(line RLIKE r'{HEADER_PATTERN}', i, -1)), at -> at >= 0) AS starts"
    header_sql = f"""struct(at, coalesce(get(starts, i + 1), size(lines)) AS until,
                        {_build_header_name_sql("lines[at]")} AS title, {_build_header_value_sql("lines[at]")} AS items)"""
    section_offsets_sql = "filter(transform(headers, (h, i) -> IF(h.title IN ('nodes', 'edges'), i, -1)), i -> i >= 0) AS openings"
    section_headers_sql = "slice(headers, first + 1, coalesce(get(openings, n + 1), size(headers)) - first)"
    header_with_section_sql = (
        "struct(headers[first].title AS section, h.at, h.until, h.title, h.items)"
    )
    last_inline_offset_exprs = (
        f"array_max(filter(placed, h -> h.section = 'nodes' AND h.title = '{change_type}' AND h.items != '').at)"
        for change_type in ("modified", "removed")
    )
    block_sql = """struct(h.section, h.title AS change, IF(array_contains(last_lists, h.at), h.items, '') AS items,
                      h.at + 1 AS line_no, slice(lines, h.at + 2, h.until - h.at - 1) AS lines)"""
    projections = [
        r"split(content, r'\r\n|\r|\n') AS lines",
        header_offsets_sql,
        f"transform(starts, (at, i) -> {header_sql}) AS headers",
        section_offsets_sql,
        f"flatten(transform(openings, (first, n) -> transform({section_headers_sql}, h -> {header_with_section_sql}))) AS placed",
        # Wrap in a generator so the optimizer cannot inline the expression into the transform() that uses it.
        f"explode(array(array({', '.join(last_inline_offset_exprs)}))) AS last_lists",
    ]
    for projection in projections:
        manifests = manifests.selectExpr("*", projection)
    return manifests.selectExpr(
        *key_columns, f"inline(transform(placed, h -> {block_sql}))"
    )


def _parse_node_entries(blocks: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    # Prefix inline ids with a placeholder anchor so they parse like added nodes. The placeholder is nulled out below.
    inline_pairs_sql = r"transform(split(regexp_replace(items, r'\A\[|\]\z', ''), ','), item -> '0:' || item)"
    node_blocks = blocks.filter("section = 'nodes'").withColumn(
        "lines", F.expr(f"IF(change = 'added', lines, {inline_pairs_sql})")
    )
    anchor_sql = "IF(change = 'added', src, NULL) AS anchor_id"
    return _parse_id_pairs(node_blocks, key_columns).selectExpr(
        *key_columns, "change", "dst AS node_id", anchor_sql
    )


def _parse_edge_entries(blocks: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return _parse_id_pairs(blocks.filter("section = 'edges'"), key_columns)


def _parse_id_pairs(blocks: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Parse each block's ``id: id`` lines into ``src``, ``dst`` and ``line_no``, dropping all other lines."""
    pair_pattern = rf"r'\A{ID_PATTERN}:{ID_PATTERN}\z'"
    return (
        blocks.filter(F.col("change").isin(*schemas.CHANGE_TYPES))
        .selectExpr(
            *key_columns, "change", "line_no", "posexplode(lines) AS (place, line)"
        )
        .selectExpr(
            *key_columns,
            "line_no + place + 1 AS line_no",
            "change",
            f"try_cast(regexp_extract(line, {pair_pattern}, 1) AS BIGINT) AS src",
            f"try_cast(regexp_extract(line, {pair_pattern}, 2) AS BIGINT) AS dst",
        )
        .filter("src IS NOT NULL AND dst IS NOT NULL")
    )
