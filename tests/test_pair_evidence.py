"""Tests that computing features for the learned matcher shuffles only a few rows per pair."""

from decoytrail.frames import create_local_df
from decoytrail.learning.classifiers import with_pair_features
from tests.lookalikes import (
    N_NODES,
    PAIR_SCHEMA,
    make_cluster_edges,
    make_cluster_pairs,
    neighbors,
)
from tests.support import assert_same_rows, make_edges_df, measured, node, make_nodes_df


def test_pair_features_avoid_shuffling_a_row_per_pair_and_neighbor(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    pairs = make_cluster_pairs()
    edges = make_cluster_edges(3)
    adjacency = neighbors(edges)
    edges_df = make_edges_df(spark, edges)
    nodes_df = make_nodes_df(spark, [node(n, n, 5) for n in range(-1, N_NODES)])
    expected = [
        (a, b, 8 + (a == b), len(adjacency[a] & adjacency[b])) for a, b, _ in pairs
    ]
    with measured(spark) as metrics:
        features_df = with_pair_features(
            create_local_df(spark, pairs, PAIR_SCHEMA),
            nodes_df,
            nodes_df,
            edges_df,
            edges_df,
        )
        assert_same_rows(
            features_df.select("obs_id", "base_id", "n_equal", "n_common"), expected
        )
    assert metrics.shuffled_rows < sum(
        min(len(adjacency[a]), len(adjacency[b])) for a, b, _ in pairs
    )
