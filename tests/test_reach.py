"""Tests that reachability sketches are shuffled only to the vertices that need them."""

import pytest

from decoytrail import settings
from decoytrail.operators.reach import estimate_reachable_targets
from tests.lookalikes import successors
from tests.support import assert_same_rows, make_edges_df, make_ids_df, measured


def assert_reach_counts(spark, edges, targets, max_length):
    """Assert that the estimated reachable target counts equal brute force. Sketches are exact at low cardinality."""
    adjacency = successors(edges)
    vertices = set().union(*edges, targets)
    reachable = {vertex: {vertex} & targets for vertex in vertices}
    for _ in range(max_length - 1):
        reachable = {
            vertex: target_ids.union(*map(reachable.get, adjacency[vertex]))
            for vertex, target_ids in reachable.items()
        }
    result_df = estimate_reachable_targets(
        make_ids_df(spark, vertices),
        make_edges_df(spark, edges),
        make_ids_df(spark, targets),
        max_length,
    )
    assert_same_rows(
        result_df,
        [
            (vertex, bool(target_ids), len(target_ids))
            for vertex, target_ids in reachable.items()
        ],
    )


def test_each_extra_hop_shuffles_one_sketch_per_propagating_edge(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    ring = [(n, (n + 1) % 500) for n in range(500)]
    shuffled_rows = []
    for max_length in (5, 8):
        with measured(spark) as metrics:
            assert_reach_counts(
                spark,
                ring + [(1000 + n, n) for n in range(500)],
                set(range(0, 500, 4)),
                max_length,
            )
        shuffled_rows.append(metrics.shuffled_rows)
    assert shuffled_rows[1] - shuffled_rows[0] < 3 * 1.5 * len(ring)


@pytest.mark.parametrize(("n_out", "max_length"), [(2, 1), (2, 4), (40, 4)])
def test_reachability_through_hub_with_degree_above_task_row_limit(
    spark, as_if_large, n_out, max_length
):
    inbound_edges = [edge for n in range(1, 41) for edge in [(n, 0), (100 + n // 8, n)]]
    assert_reach_counts(
        spark,
        inbound_edges + [(0, -n) for n in range(1, n_out + 1)],
        {0, -1, -2, 7, 100, 999},
        max_length,
    )
