"""Test that the top candidate search lets unchanged nodes bypass the similarity joins."""

import random

from decoytrail import settings
from decoytrail.operators.matching import find_top_candidates
from decoytrail.operators.similarity import SetIndex
from tests.support import assert_same_rows, measured, node, make_nodes_df

N_NODES = 2000


def test_unchanged_nodes_add_little_shuffle_beyond_their_keys(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, settings.TASK_ROWS_KEY: 100})
    rng = random.Random(6)
    nodes_df = make_nodes_df(
        spark, [node(n, *rng.sample(range(2, 10**9), 8)) for n in range(N_NODES)]
    )
    index = SetIndex(nodes_df, nodes_df)
    with measured(spark) as metrics:
        assert_same_rows(
            find_top_candidates(index), [(n, 1, n, 1.0, 1, 1) for n in range(N_NODES)]
        )
    assert metrics.shuffled_rows < 33 * N_NODES


def test_handles_duplicate_ids_null_ids_and_empty_snapshots(spark):
    # Synthetic nodes with deliberately duplicate or null ids.
    features = range(2, 10)
    similar_features = [*range(2, 9), 20]
    disjoint_features = range(30, 38)
    base_nodes = [
        node(1, *features),
        node(1, *features),
        node(2, *similar_features),
        node(3, *similar_features),
    ]
    observed_nodes = [
        node(5, *features),
        node(5, *features),
        node(6, *disjoint_features),
    ]

    def find_candidates(observed, base):
        return find_top_candidates(
            SetIndex(make_nodes_df(spark, observed), make_nodes_df(spark, base))
        )

    expected = [(1, 1, 1.0, 4, 2), (2, 1, 1.0, 4, 2), (3, 2, 0.8, 4, 2)]
    assert_same_rows(
        find_candidates(observed_nodes, base_nodes),
        [(5, *candidate) for candidate in expected] * 2,
    )
    expected = [(1, None, 1.0, 1, 1), (2, 1, 1.0, 1, 1)]
    result_df = find_candidates(
        [observed_nodes[0], node(None, *features)],
        [base_nodes[0], node(None, *features), node(None, *similar_features)],
    )
    assert_same_rows(
        result_df,
        [(obs_id, *candidate) for obs_id in (5, None) for candidate in expected],
    )
    assert_same_rows(find_candidates(observed_nodes, []), [])
