"""Test that SimRank matches its definition and shuffles adjacency lists instead of individual successors."""

from decoytrail.frames import create_local_df
from decoytrail.operators.topology import simrank
from tests.lookalikes import (
    PAIR_SCHEMA,
    make_cluster_edges,
    make_cluster_pairs,
    successors,
)
from tests.support import assert_same_rows, make_edges_df, measured


def test_simrank_shuffles_fewer_rows_than_successor_pairs(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    pairs = make_cluster_pairs()
    edge_lists = [make_cluster_edges(1), make_cluster_edges(2)]
    observed, base = map(successors, edge_lists)
    successor_pairs = {
        (a, b): [(x, y) for x in observed[a] for y in base[b]] for a, b, _ in pairs
    }
    ranks = {(a, b): score for a, b, score in pairs}
    for _ in range(5):
        means = {
            pair: sum(ranks.get(dst, 0) for dst in dsts) / (len(dsts) or 1)
            for pair, dsts in successor_pairs.items()
        }
        ranks = {(a, b): 0.2 * score + 0.8 * means[a, b] for a, b, score in pairs}

    with measured(spark) as metrics:
        result_df = simrank(
            create_local_df(spark, pairs, PAIR_SCHEMA),
            *(make_edges_df(spark, edges) for edges in edge_lists)
        )
        assert_same_rows(
            result_df, [(a, b, score, ranks[a, b]) for a, b, score in pairs]
        )
    assert metrics.shuffled_rows < sum(map(len, successor_pairs.values()))
