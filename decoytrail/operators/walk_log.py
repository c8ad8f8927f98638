"""Queries over the step-level walk logs reported by probes.

Functions that take a ``log`` accept the raw log, including duplicate rows. None of them sorts a walk in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate
from decoytrail.functions.text import join_integers
from decoytrail.operators.graph import vertex_ids
from decoytrail.operators.joins import skew_safe_join, with_membership_flag
from decoytrail.schemas import ATTRIBUTES
from decoytrail.settings import MAX_WALK_LENGTH
from decoytrail.storage.scratch import StagedTable, stage


def deduplicate_steps(log: DataFrame) -> DataFrame:
    """Return the distinct ``(walk_id, step, node_id)`` rows."""
    return log.select("walk_id", "step", "node_id").distinct()


def get_latest_positions(log: DataFrame) -> DataFrame:
    """Return the node at each walk's highest step as ``(walk_id, src)``, omitting walks where it is null."""
    return aggregate(log, ["walk_id"], src="max_by(node_id, step)").filter(
        "src IS NOT NULL"
    )


def join_node_attributes(log: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join node attributes to the deduplicated steps, dropping steps whose node has no record."""
    steps = skew_safe_join(
        deduplicate_steps(log), nodes.withColumnRenamed("id", "node_id"), ["node_id"]
    )
    return steps.select("walk_id", "step", "node_id", *ATTRIBUTES)


def compute_length_statistics(log: DataFrame) -> DataFrame:
    """Return one row with the walk count and the minimum, maximum, total and mean walk length."""
    return aggregate(
        aggregate(log, ["walk_id"], walk_len="count(DISTINCT step)"),
        [],
        n_walks="count(*)",
        min_len="min(walk_len)",
        max_len="max(walk_len)",
        total_len="sum(walk_len)",
        mean_len="avg(walk_len)",
    )


def _with_outcome(steps: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``outcome``, which is null unless the node is a success or a failure."""
    return skew_safe_join(
        steps, outcomes.filter("outcome != 'skipped'"), ["node_id"], "left"
    )


def aggregate_outcomes_per_walk(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each walk's length and its distinct successful and failed node ids, in ascending order."""
    per_walk = aggregate(
        _with_outcome(deduplicate_steps(log), outcomes),
        ["walk_id"],
        walk_len="count(*)",
        success_ids="sort_array(collect_set(IF(outcome = 'success', node_id, NULL)))",
        failed_ids="sort_array(collect_set(IF(outcome = 'failed', node_id, NULL)))",
    )
    return per_walk.withColumns(
        {name: join_integers(name) for name in ("success_ids", "failed_ids")}
    )


def compute_success_ratio(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row with the number of walks containing a success, the total walk count, and their ratio."""
    per_walk = aggregate(
        _with_outcome(log, outcomes),
        ["walk_id"],
        has_success="count_if(outcome = 'success') > 0",
    )
    return aggregate(
        per_walk,
        [],
        n_success_walks="count_if(has_success)",
        n_walks="count(*)",
        ratio="avg(int(has_success))",
    )


def filter_successful_walks(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return all log rows of the walks that contain at least one success."""
    successes = skew_safe_join(
        log, outcomes.filter("outcome = 'success'"), ["node_id"], "left_semi"
    )
    return skew_safe_join(
        log, successes.select("walk_id").distinct(), ["walk_id"], "left_semi"
    )


def get_visited_outcome_sets(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the successful and failed nodes visited by any walk, with the node count per outcome as ``set_size``."""
    visited = StagedTable(
        outcomes.filter("outcome != 'skipped'").join(
            log.select("node_id").distinct(), "node_id", "left_semi"
        ),
        n_success="count_if(outcome = 'success')",
    )
    set_size_sql = f"IF(outcome = 'success', {visited['n_success']}L, {visited.count - visited['n_success']}L)"
    return visited.rows.selectExpr(
        "outcome", "node_id AS obs_id", f"{set_size_sql} AS set_size"
    )


def count_successes_around_first_decoy(
    log: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Find each walk's first decoy and count the distinct successes first visited before and after it."""
    visits = _with_outcome(log, outcomes).selectExpr(
        "walk_id", "step", "outcome", "IF(outcome IS NULL, NULL, node_id) AS node_id"
    )
    first_visits = stage(
        aggregate(visits, ["walk_id", "node_id", "outcome"], step="min(step)")
    )
    first_decoys = aggregate(
        first_visits.filter("outcome = 'failed'"),
        ["walk_id"],
        caught_step="min(step)",
        decoy_id="min_by(node_id, step)",
    )
    return aggregate(
        skew_safe_join(first_visits, first_decoys, ["walk_id"], "left"),
        ["walk_id", "caught_step", "decoy_id"],
        n_gained="count_if(outcome = 'success' AND (caught_step IS NULL OR step < caught_step))",
        n_prevented="count_if(outcome = 'success' AND step > caught_step)",
    )


def find_step_violations(
    log: DataFrame,
    nodes: DataFrame,
    edges: DataFrame,
    max_length: int = MAX_WALK_LENGTH,
) -> DataFrame:
    """Return one ``(walk_id, step, problem)`` row per validity or completeness check that a step fails."""
    steps = deduplicate_steps(log).selectExpr("walk_id", "step", "node_id AS dst")
    previous_steps = steps.selectExpr(
        "walk_id", "try_add(step, 1) AS step", "dst AS src", "true AS has_previous"
    )
    hops = steps.join(previous_steps, ["walk_id", "step"], "left")
    hops = with_membership_flag(
        hops, vertex_ids(nodes, edges).withColumnRenamed("id", "dst"), "is_vertex"
    )
    hops = with_membership_flag(hops, edges.select("src", "dst"), "is_link")
    rules = {
        "null_node": "dst IS NULL",
        "unknown_node": "dst IS NOT NULL AND NOT is_vertex",
        "out_of_range": f"step NOT BETWEEN 0 AND {max_length - 1}",
        "gap": "step > 0 AND has_previous IS NULL",
        "no_edge": "src IS NOT NULL AND dst IS NOT NULL AND NOT is_link",
    }
    violations = F.array(
        *(
            F.expr(f"IF({condition}, '{problem}', NULL)")
            for problem, condition in rules.items()
        )
    )
    return hops.select(
        "walk_id", "step", F.explode(violations).alias("problem")
    ).filter("problem IS NOT NULL")


def compute_sampling_bias(
    nodes: DataFrame, edges: DataFrame, sampled_ids: DataFrame
) -> DataFrame:
    """Compute the node sample rate and lift per ``degree_band``, the in-degree rounded down to a power of two."""
    in_degrees = aggregate(edges.selectExpr("dst AS id"), ["id"], n_in="count(*)")
    banded_nodes = with_membership_flag(
        nodes.join(in_degrees, "id", "left"), sampled_ids, "is_sampled"
    ).selectExpr(
        "coalesce(shiftleft(1L, length(bin(n_in)) - 1), 0) AS degree_band", "is_sampled"
    )
    band_stats = StagedTable(
        aggregate(
            banded_nodes,
            ["degree_band"],
            n_nodes="count(*)",
            n_sampled="count_if(is_sampled)",
        ),
        overall_rate="coalesce(sum(n_sampled) / sum(n_nodes), 0)",
    )
    return band_stats.rows.selectExpr(
        "*", "n_sampled / n_nodes AS sample_rate"
    ).selectExpr("*", f"try_divide(sample_rate, {band_stats['overall_rate']}D) AS lift")
