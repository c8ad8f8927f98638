"""Render the text report of an audit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, union_by_name
from decoytrail.functions.text import format_double
from decoytrail.operators.coverage import WalkResults

# Report lines in output order, as (label, field) pairs. None is a blank line.
REPORT_LAYOUT = (
    ("Nodes With Valuable Data", "valuable"),
    None,
    ("Coverage", "coverage"),
    ("Number of Random Walks", "n_walks"),
    ("Successful Attacks", "success"),
    ("Failed Attacks", "failed"),
    ("Number of Successful Attacks", "n_success"),
    ("Number of Failed Attacks", "n_failed"),
    None,
    ("Minimum Number of Nodes in a Walk", "min_len"),
    ("Maximum Number of Nodes in a Walk", "max_len"),
    ("Mean Number of Nodes in a Walk", "mean_len"),
    (
        "Ratio of Number of Random Walks resulting in Successful Attacks to the Total Number of Random Walks",
        "success_ratio",
    ),
)
ID_LIST_FIELDS = ("valuable", "success", "failed")
LABELLED_LINES = tuple(line for line in REPORT_LAYOUT if line)
METRICS_ONLY_LAYOUT = tuple(
    line for line in LABELLED_LINES if line[1] not in ID_LIST_FIELDS
)

# Ids that differ only in their low 16 bits form a chunk, which a single task sorts and concatenates.
CHUNK_BITS = 16

Layout = Sequence[tuple[str, str] | None]


def render_report_lines(
    results: WalkResults,
    valuable_nodes: DataFrame,
    coverage: float,
    layout: Layout = LABELLED_LINES,
) -> DataFrame:
    """Render one report per network as ``(line_no, line)``.

    ``coverage`` is the target shown in the report, and ``valuable_nodes`` holds the ``id`` of the valuable base nodes.
    """
    by = results.by
    formatted_fields = {
        "coverage": F.concat(format_double(F.lit(coverage * 100.0)), F.lit("%")),
        **{name: F.lit("") for name in ID_LIST_FIELDS},
        **{
            name: F.expr(f"string({name})")
            for name in ("n_walks", "n_success", "n_failed", "min_len", "max_len")
        },
        **{name: format_double(F.col(name)) for name in ("mean_len", "success_ratio")},
    }
    line_exprs = ", ".join(
        f"concat('{line[0]}: ', coalesce({line[1]}, 'null'))" if line else "''"
        for line in layout
    )
    summary_lines = (
        results.summary()
        .withColumns(formatted_fields)
        .selectExpr(*by, f"posexplode(array({line_exprs})) AS (index, text)")
        .selectExpr(*by, "index + 1 AS line_no", "text AS line")
    )
    id_list_line_nos = {
        line[1]: line_no
        for line_no, line in enumerate(layout, start=1)
        if line and line[1] in ID_LIST_FIELDS
    }
    if not id_list_line_nos:
        return summary_lines

    ids = union_by_name(
        valuable_nodes.selectExpr(*by, "'valuable' AS list", "id"),
        results.reached.selectExpr(*by, "outcome AS list", "node_id AS id"),
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {line_no}" for name, line_no in id_list_line_nos.items()
    )
    chunked_ids = ids.selectExpr(
        "*",
        f"CASE list {when_clauses} END AS line_no",
        f"shiftright(id, {CHUNK_BITS}) AS position",
    )
    chunks = aggregate(
        chunked_ids.filter("line_no IS NOT NULL"),
        [*by, "line_no", "position"],
        text="array_join(CAST(sort_array(collect_list(id)) AS ARRAY<STRING>), ', ')",
    )
    sorted_chunks_expr = "sort_array(collect_list(struct(position, text))).text"
    id_lists = aggregate(
        chunks, [*by, "line_no"], ids=f"array_join({sorted_chunks_expr}, ', ')"
    )
    return summary_lines.join(id_lists, [*by, "line_no"], "left").selectExpr(
        *by, "line_no", "concat_ws('', line, ids) AS line"
    )
