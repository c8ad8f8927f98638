"""Tests that neighbor similarity is exact for short, long and empty adjacency lists."""

from decoytrail.frames import create_local_df
from decoytrail.operators.topology import with_neighbor_similarity, simrank
from decoytrail.storage.scratch import stage
from tests.lookalikes import (
    PAIR_SCHEMA,
    make_cluster_edges,
    make_cluster_pairs,
    neighbors,
)
from tests.support import assert_same_rows, make_edges_df, measured


def test_neighbor_similarity_avoids_shuffling_a_row_per_pair_and_neighbor(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    pairs = [*make_cluster_pairs(), (-1, 0, 0.7), (0, -1, 0.7)]
    edge_lists = [make_cluster_edges(1), make_cluster_edges(2)]
    observed, base = map(neighbors, edge_lists)
    counts = [
        (a, b, score, len(observed[a] & base[b]), len(observed[a] | base[b]))
        for a, b, score in pairs
    ]
    with measured(spark) as metrics:
        result_df = with_neighbor_similarity(
            create_local_df(spark, pairs, PAIR_SCHEMA),
            *(make_edges_df(spark, edges) for edges in edge_lists)
        )
        assert_same_rows(result_df, [(*row, row[3] / (row[4] or 1)) for row in counts])
    assert metrics.shuffled_rows < sum(
        min(len(observed[a]), len(base[b])) for a, b, _ in pairs
    )


def test_scans_of_staged_adjacency_lists_and_pairs_are_bounded(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    n_nodes = 1000
    ring = [(n, (n + 1) % n_nodes) for n in range(n_nodes)]
    edges = [*ring, *((-1, n) for n in range(n_nodes))]
    edges_df = stage(make_edges_df(spark, edges))
    pairs_df = stage(
        create_local_df(spark, [(n, n, 1.0) for n in range(-1, n_nodes)], PAIR_SCHEMA)
    )
    expected = [
        (-1, -1, 1.0, n_nodes, n_nodes, 1.0),
        *((n, n, 1.0, 3, 3, 1.0) for n in range(n_nodes)),
    ]
    with measured(spark) as metrics:
        assert_same_rows(
            with_neighbor_similarity(pairs_df, edges_df, edges_df), expected
        )
    # Allow two scans of each snapshot's edges, plus two adjacency list reads and three pair reads per node.
    assert metrics.read_rows < 4 * len(edges) + 6 * n_nodes


def test_handles_null_ids_duplicate_edges_and_empty_tables(spark):
    # Synthetic edges with deliberately null endpoints. Node 0 has a high degree and node 1 has many duplicates of one edge.
    edges = [
        *((0, n) for n in range(2, 202)),
        *[(1, 2)] * 70,
        (0, None),
        (None, 2),
        (3, None),
        (None, None),
    ]
    edges_df = make_edges_df(spark, edges)
    empty_df = make_edges_df(spark, [])
    counts = [
        (0, 0, 200, 200),
        (0, 1, 1, 200),
        (1, 1, 1, 1),
        (2, 3, 1, 2),
        (None, 0, 0, 200),
        (None, None, 0, 0),
    ]
    pairs_df = create_local_df(spark, [(a, b, 1.0) for a, b, *_ in counts], PAIR_SCHEMA)
    expected = [
        (a, b, 1.0, n_common, n_union, n_common / (n_union or 1))
        for a, b, n_common, n_union in counts
    ]
    assert_same_rows(with_neighbor_similarity(pairs_df, edges_df, edges_df), expected)
    assert_same_rows(
        with_neighbor_similarity(pairs_df, empty_df, empty_df),
        [(a, b, 1.0, 0, 0, 0.0) for a, b, *_ in counts],
    )

    duplicate_pairs_df = create_local_df(spark, [(3, 4, 1.0)] * 2, PAIR_SCHEMA)
    assert_same_rows(
        with_neighbor_similarity(duplicate_pairs_df, edges_df, edges_df),
        [(3, 4, 1.0, 1, 1, 1.0)] * 2,
    )
    # A null endpoint counts toward the out-degree of node 0 but does not join to any pair.
    simrank_df = simrank(
        create_local_df(spark, [(0, 0, 1.0), (2, 2, 1.0)], PAIR_SCHEMA),
        edges_df,
        edges_df,
        iterations=1,
    )
    assert_same_rows(simrank_df, [(0, 0, 1.0, 0.2 + 0.8 / 201**2), (2, 2, 1.0, 0.2)])
