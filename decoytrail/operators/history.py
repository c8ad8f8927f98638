"""Node scan history. ``scans`` are parsed lines with ``line_id``, ``scanned_at``, ``id`` and attributes."""

from pyspark.sql import DataFrame

from decoytrail.frames import aggregate, union_by_name
from decoytrail.functions.features import attributes
from decoytrail.operators.joins import skew_safe_join
from decoytrail.operators.matching import find_best_matches
from decoytrail.operators.ordering import OrderedGroups
from decoytrail.operators.outcomes import classify
from decoytrail.operators.similarity import SetIndex
from decoytrail.storage.scratch import stage

# Sort key for the scans of a node. Later scans supersede earlier ones.
SCAN_ORDER = "struct(scanned_at, line_id)"


def latest_scans(scans: DataFrame) -> DataFrame:
    """Return the latest scan of each node, breaking ties by highest ``line_id``."""
    scans = scans.select(
        "id", "scanned_at", "line_id", attributes().alias("attributes")
    )
    latest = aggregate(
        scans,
        ["id"],
        scan=f"max_by(struct(attributes, line_id, scanned_at), {SCAN_ORDER})",
    )
    return latest.select("id", "scan.attributes.*", "scan.line_id", "scan.scanned_at")


def get_latest_unapplied_scans(scans: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the latest scan of each node, unless ``applied`` has the same or a later scan for its ``id``."""
    applied_versions = applied.filter("line_id IS NOT NULL").selectExpr(
        "id", f"{SCAN_ORDER} AS known"
    )
    return (
        latest_scans(scans)
        .join(applied_versions, "id", "left")
        .filter(f"known IS NULL OR {SCAN_ORDER} > known")
        .drop("known")
    )


def build_version_history(scans: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive scans with equal attributes.

    Each version is valid until the next one begins. Scans of a node with the same timestamp are deduplicated, keeping
    the highest ``line_id``.
    """
    scans = scans.select(
        "id", "scanned_at", "line_id", attributes().alias("attributes")
    )
    deduplicated = aggregate(
        scans, ["id", "scanned_at"], attributes="max_by(attributes, line_id)"
    )
    is_new_version_sql = "int(NOT previous.attributes <=> attributes)"
    versioned_scans = (
        OrderedGroups.of(deduplicated, ["id"], ["scanned_at"])
        .with_max_before("previous", "struct(scanned_at, attributes)")
        .with_sum_before("n_earlier", is_new_version_sql)
        .rows.selectExpr("*", f"int(n_earlier + {is_new_version_sql}) AS version_no")
    )
    versions = stage(
        aggregate(
            versioned_scans,
            ["id", "version_no"],
            valid_from="min(scanned_at)",
            n_scans="count(*)",
            attributes="min_by(attributes, scanned_at)",
        )
    )
    next_versions = versions.selectExpr(
        "id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(next_versions, ["id", "version_no"], "left").select(
        "id", "version_no", "valid_from", "valid_to", "n_scans", "attributes.*"
    )


def join_steps_to_scans_as_of(walk_log: DataFrame, scans: DataFrame) -> DataFrame:
    """Return each distinct ``(walk_id, step, node_id)`` with the ``line_id`` of the node's latest scan as of that step.

    Steps and scans are unioned and sorted per node, in slices, which avoids a many-to-many range join.
    """
    steps = walk_log.selectExpr(
        "walk_id", "step", "node_id", "seen_at AS moment"
    ).distinct()
    scan_events = scans.selectExpr("id AS node_id", "scanned_at AS moment", "line_id")
    events = union_by_name(steps.filter("node_id IS NOT NULL"), scan_events)
    timelines = OrderedGroups.of(
        events, ["node_id"], ["moment", "walk_id", "step", "line_id"]
    )
    with_latest_scan = timelines.with_max_before(
        "scan", "IF(line_id IS NULL, NULL, struct(moment, line_id))"
    ).rows
    joined_steps = with_latest_scan.filter("walk_id IS NOT NULL").select(
        "walk_id", "step", "node_id", "scan.line_id"
    )
    return union_by_name(joined_steps, steps.filter("node_id IS NULL").drop("moment"))


def classify_scans(
    scans: DataFrame, base: DataFrame, node_changes: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(line_id, base_id, score, outcome)`` for each matched scan, treating the scan as its node's record."""
    matches = find_best_matches(
        SetIndex(scans.drop("id").withColumnRenamed("line_id", "id"), base, threshold)
    )
    node_ids = scans.selectExpr("line_id", "id AS obs_id")
    node_matches = matches.withColumnRenamed("obs_id", "line_id").join(
        node_ids, "line_id"
    )
    return classify(node_matches, base, node_changes).drop("obs_id")


def with_point_in_time_outcomes(
    steps: DataFrame, scan_outcomes: DataFrame, snapshot_outcomes: DataFrame
) -> DataFrame:
    """Add ``snapshot_outcome`` and the match of each step's scan, using the snapshot match for steps with no scan."""
    match_sql = "struct(base_id, score, outcome)"
    joined = skew_safe_join(
        steps,
        scan_outcomes.selectExpr("line_id", f"{match_sql} AS of_scan"),
        ["line_id"],
        "left",
    )
    joined = skew_safe_join(
        joined,
        snapshot_outcomes.selectExpr(
            "obs_id AS node_id", f"{match_sql} AS of_snapshot"
        ),
        ["node_id"],
        "left",
    )
    return joined.selectExpr(
        "*", "IF(line_id IS NULL, of_snapshot, of_scan) AS valid"
    ).selectExpr(*steps.columns, "valid.*", "of_snapshot.outcome AS snapshot_outcome")
