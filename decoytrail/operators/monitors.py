"""Greedy maximum coverage: select nodes to monitor so that as many walks as possible visit at least one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, create_local_df
from decoytrail.operators.joins import skew_safe_join
from decoytrail.storage.scratch import stage

# Walks are grouped by a bitmask over this many most-visited nodes, so at most 2 ** 14 rows are collected.
SHORTLIST_SIZE = 14


def place_monitors(steps: DataFrame, n_monitors: int) -> DataFrame:
    """Greedily select the node that covers the most uncovered walks at each step, breaking ties by lowest id.

    Returns ``(pick_no, node_id, n_new, n_caught)``. One pass over the data usually yields several picks: marginal gains
    never increase, so a shortlisted pick is correct as long as it still outranks the top node outside the shortlist.
    """
    uncovered_visits = stage(
        steps.filter("node_id IS NOT NULL").select("walk_id", "node_id").distinct()
    )
    picks: list[tuple[int, int]] = []
    while new_picks := _pick_from_shortlist(uncovered_visits):
        picks += new_picks
        if len(picks) >= n_monitors:
            break
        covered_walks = (
            uncovered_visits.filter(
                F.col("node_id").isin([node for node, _ in new_picks])
            )
            .select("walk_id")
            .distinct()
        )
        uncovered_visits = stage(
            skew_safe_join(uncovered_visits, covered_walks, ["walk_id"], "left_anti")
        )

    rows, n_covered = [], 0
    for pick_no, (node_id, n_new) in enumerate(picks[:n_monitors], start=1):
        n_covered += n_new
        rows.append((pick_no, node_id, n_new, n_covered))
    return create_local_df(
        steps.sparkSession,
        rows,
        "pick_no INT, node_id BIGINT, n_new BIGINT, n_caught BIGINT",
    )


def _pick_from_shortlist(uncovered_visits: DataFrame) -> list[tuple[int, int]]:
    """Return the next greedy picks as ``(node_id, n_new)``. The list is empty only if no uncovered walks remain."""
    top_nodes = (
        uncovered_visits.groupBy("node_id")
        .count()
        .orderBy(F.desc("count"), "node_id")
        .take(SHORTLIST_SIZE + 1)
    )
    if not top_nodes:
        return []
    node_bits = {
        node_id: 1 << rank
        for rank, (node_id, _) in enumerate(top_nodes[:SHORTLIST_SIZE])
    }
    cutoffs = [(-n_walks, node_id) for node_id, n_walks in top_nodes[SHORTLIST_SIZE:]]
    bit_expr = f"CASE node_id {' '.join(f'WHEN {node_id}L THEN {bit}' for node_id, bit in node_bits.items())} END"
    walk_masks = aggregate(
        uncovered_visits.filter(F.col("node_id").isin(list(node_bits))),
        ["walk_id"],
        passes=f"bit_or({bit_expr})",
    )
    mask_counts = dict(walk_masks.groupBy("passes").count().collect())

    picks = []
    while mask_counts:
        best = min(
            (-sum(n for mask, n in mask_counts.items() if mask & node_bits[node]), node)
            for node in node_bits
        )
        if any(cutoff < best for cutoff in cutoffs):
            break
        negated_gain, node_id = best
        picks.append((node_id, -negated_gain))
        mask_counts = {
            mask: n for mask, n in mask_counts.items() if not mask & node_bits[node_id]
        }
    return picks
