"""Diff two snapshots and reconcile the actual changes with the change logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, union_by_name
from decoytrail.functions.features import attributes, differing_attributes
from decoytrail.operators.graph import explode_endpoints
from decoytrail.operators.joins import skew_safe_join
from decoytrail.schemas import CHANGE_TYPES, EDGE_PAYLOAD_COLUMNS


def diff_nodes(
    observed: DataFrame, base: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(node_id, change, changed_fields)`` for every added, removed or modified node."""
    return (
        observed.select(*by, "id", attributes().alias("now"))
        .join(base.select(*by, "id", attributes().alias("known")), [*by, "id"], "full")
        .filter("NOT now <=> known")
        .selectExpr(
            "*",
            "CASE WHEN known IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'modified' END AS change",
        )
        .withColumn(
            "changed_fields",
            F.when(F.expr("change = 'modified'"), differing_attributes("now", "known")),
        )
        .selectExpr(*by, "id AS node_id", "change", "changed_fields")
    )


def diff_links(
    observed: DataFrame, base: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(src, dst, change, n_base, n_observed)`` for every link whose edges differ as multisets.

    If ``base`` is omitted, ``observed`` must hold both snapshots, flagged by ``is_observed``, and is scanned only once.

    ``has_lost`` is true if the base has an edge that the observed snapshot lacks, and ``has_gained`` is the reverse.
    Identical edges are first counted per snapshot, so a link's edges are never collected into an array.
    """
    link_keys = [*by, "src", "dst"]
    edges = observed
    if base is not None:
        edges = union_by_name(
            observed.selectExpr("*", "true AS is_observed"),
            base.selectExpr("*", "false AS is_observed"),
        )
    edge_counts = aggregate(
        edges,
        [*link_keys, *EDGE_PAYLOAD_COLUMNS],
        n_base="count_if(NOT is_observed)",
        n_observed="count_if(is_observed)",
    )
    link_counts = aggregate(
        edge_counts,
        link_keys,
        has_lost="bool_or(n_base > n_observed)",
        has_gained="bool_or(n_base < n_observed)",
        n_base="sum(n_base)",
        n_observed="sum(n_observed)",
    )
    change_sql = "CASE WHEN n_base = 0 THEN 'added' WHEN n_observed = 0 THEN 'removed' ELSE 'modified' END"
    return link_counts.filter("has_lost OR has_gained").selectExpr(
        *link_keys,
        f"{change_sql} AS change",
        "n_base",
        "n_observed",
        "has_lost",
        "has_gained",
    )


def normalize_edge_log(
    actual_changes: DataFrame, log: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Convert edge-level log entries to link-level changes that are comparable with the output of ``diff_links``.

    A ``removed`` entry is valid if the link lost an edge, ``added`` if it gained one, and ``modified`` if it exists in
    both snapshots and differs. Valid entries that fully account for a link's diff are mapped to its actual change. For
    example, ``removed`` accounts for the loss of a parallel edge, and ``removed`` plus ``added`` for an updated edge.
    Valid entries that account for only part of the diff are dropped, and invalid entries pass through unchanged.
    """
    link_keys = [*by, "src", "dst"]
    entries = log.filter(F.col("change").isin(*CHANGE_TYPES)).selectExpr(
        *link_keys, "change AS entry"
    )
    logged_flags = aggregate(
        entries,
        link_keys,
        **{
            f"lists_{change}": f"bool_or(entry = '{change}')" for change in CHANGE_TYPES
        },
    )
    is_valid = "CASE entry WHEN 'removed' THEN has_lost WHEN 'added' THEN has_gained ELSE change = 'modified' END"
    is_fully_logged = "lists_modified AND change = 'modified' OR lists_removed >= has_lost AND lists_added >= has_gained"
    return (
        skew_safe_join(
            entries, logged_flags.join(actual_changes, link_keys), link_keys, "left"
        )
        .selectExpr(
            *link_keys,
            f"IF({is_valid}, IF({is_fully_logged}, change, NULL), entry) AS change",
        )
        .filter("change IS NOT NULL")
    )


def _reconcile_with_log(
    actual_changes: DataFrame, log: DataFrame, entity_keys: Sequence[str]
) -> DataFrame:
    """Return each actual or logged change with an ``is_true`` flag and its log entry count, ``n_entries``."""
    group_keys = [*entity_keys, "change"]
    all_changes = union_by_name(
        actual_changes.selectExpr(*group_keys, "true AS is_true"),
        log.selectExpr(*group_keys, "false AS is_true"),
    )
    return aggregate(
        all_changes,
        group_keys,
        is_true="bool_or(is_true)",
        n_entries="count_if(NOT is_true)",
    )


def find_log_discrepancies(
    actual_changes: DataFrame, log: DataFrame, entity_keys: Sequence[str]
) -> DataFrame:
    """Return changes missing from the log (``unlogged``) and log entries with no actual change (``unfounded``).

    ``entity_keys`` are the columns that identify the changed entity.
    """
    return (
        _reconcile_with_log(actual_changes, log, entity_keys)
        .filter("is_true != (n_entries > 0)")
        .selectExpr(
            *entity_keys,
            "change",
            "IF(is_true, 'unlogged', 'unfounded') AS status",
            "n_entries",
        )
    )


def summarize_log_agreement(
    networks: DataFrame,
    actual_changes: DataFrame,
    log: DataFrame,
    entity_keys: Sequence[str],
) -> DataFrame:
    """Count the entities that changed, that were logged, and both, for each row of ``networks`` and change type."""
    group_keys = [*networks.columns, "change"]
    counts = aggregate(
        _reconcile_with_log(actual_changes, log, [*networks.columns, *entity_keys]),
        group_keys,
        n_actual="count_if(is_true)",
        n_listed="count_if(n_entries > 0)",
        n_agreed="count_if(is_true AND n_entries > 0)",
    )
    return (
        networks.withColumn("change", F.explode(F.lit(list(CHANGE_TYPES))))
        .join(counts, group_keys, "left")
        .fillna(0)
    )


def compare_degrees(
    observed_nodes: DataFrame,
    base_nodes: DataFrame,
    observed_edges: DataFrame,
    base_edges: DataFrame,
) -> DataFrame:
    """Return each vertex's degrees in both snapshots. ``cut_off`` flags remaining nodes that lost all inbound edges."""
    occurrences = union_by_name(
        explode_endpoints(base_edges).selectExpr("id", "is_outgoing AS leaves_in_base"),
        explode_endpoints(observed_edges).selectExpr(
            "id", "is_outgoing AS leaves_in_observed"
        ),
        base_nodes.select("id"),
        observed_nodes.selectExpr("id", "true AS is_observed"),
    )
    degrees = aggregate(
        occurrences,
        ["id"],
        base_in="count_if(NOT leaves_in_base)",
        base_out="count_if(leaves_in_base)",
        obs_in="count_if(NOT leaves_in_observed)",
        obs_out="count_if(leaves_in_observed)",
        is_observed="count(is_observed) > 0",
    )
    return degrees.selectExpr(
        "*", "is_observed AND base_in > 0 AND obs_in = 0 AS cut_off"
    ).drop("is_observed")
