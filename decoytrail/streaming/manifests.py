"""Incrementally load manifests into change tables."""

from pyspark.sql import DataFrame

from decoytrail import schemas
from decoytrail.frames import aggregate, run_concurrently, union_by_name
from decoytrail.sources.manifests import edge_changes, node_changes
from decoytrail.storage.tables import StoredTable
from decoytrail.streaming.job import StreamJob

MANIFEST_KEY_SCHEMA = "site_id BIGINT, file_name STRING"
CHANGE_COUNT_EXPRS = {
    f"{kind}_{change}": f"count_if(kind = '{kind}' AND change = '{change}')"
    for kind in ("nodes", "edges")
    for change in schemas.CHANGE_TYPES
}


def load_manifests(manifests: DataFrame, output: str) -> StreamJob:
    """Build a job that appends to ``node_changes``, ``edge_changes`` and ``change_counts`` (one row per manifest)."""
    spark = manifests.sparkSession
    node_table = StoredTable(
        spark,
        f"{output}/node_changes",
        f"{MANIFEST_KEY_SCHEMA}, {schemas.NODE_CHANGES_SCHEMA}",
    )
    edge_table = StoredTable(
        spark,
        f"{output}/edge_changes",
        f"{MANIFEST_KEY_SCHEMA}, line_no INT, {schemas.EDGE_CHANGES_SCHEMA}",
    )
    count_table = StoredTable(
        spark,
        f"{output}/change_counts",
        ", ".join(
            [MANIFEST_KEY_SCHEMA, *(f"{name} BIGINT" for name in CHANGE_COUNT_EXPRS)]
        ),
    )

    def append_changes(batch_df: DataFrame, batch_id: int) -> None:
        nodes = node_changes(batch_df)
        edges = edge_changes(batch_df)
        entries = union_by_name(
            batch_df,
            nodes.selectExpr("*", "'nodes' AS kind"),
            edges.selectExpr("*", "'edges' AS kind"),
        )
        run_concurrently(
            spark,
            lambda: node_table.append(nodes, batch_id),
            lambda: edge_table.append(edges, batch_id),
        )
        # Commit the counts last, so readers can treat them as a completion marker for the manifest's changes.
        count_table.append(
            aggregate(entries, ["site_id", "file_name"], **CHANGE_COUNT_EXPRS), batch_id
        )

    return StreamJob.of_batches(manifests, append_changes, output, count_table)
