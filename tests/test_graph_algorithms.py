"""Tests for components and distances on edge-case graphs with subgraphs too large for a single task."""

import random
from collections import defaultdict
from itertools import pairwise

from decoytrail import settings
from decoytrail.operators import strong_components
from decoytrail.operators.components import label_connected_components
from decoytrail.operators.distances import nearest_targets
from decoytrail.operators.strong_components import label_strong_components
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_edges_df,
    make_ids_df,
    measured,
    collect_sorted_rows,
)

LARGE_ID = 2**62


def make_edge_case_graph():
    """Return the edges of a graph with two dense regions connected in one direction.

    It also has a chain, a cycle, a tree, isolated components, self-loops and some very large ids.
    """
    rng = random.Random(5)
    edges = [
        (offset + rng.randrange(15), offset + rng.randrange(15))
        for offset in (0, 20)
        for _ in range(60)
    ]
    edges += [
        (3, 21),
        *pairwise([*range(100, 108), 4]),
        *pairwise([22, *range(200, 208), 200]),
    ]
    edges += [(300 + n // 3, 300 + n) for n in range(1, 20)]
    edges += [(LARGE_ID + n, LARGE_ID + (n ^ 1)) for n in range(20)] + [
        (-5, -5),
        (-6, -7),
        (-6, -7),
    ]
    return edges


def group_vertices_by_label(labels_df, vertices):
    label_by_vertex = dict(collect_sorted_rows(labels_df))
    groups = defaultdict(set)
    for vertex in vertices:
        groups[label_by_vertex.get(vertex, vertex)].add(vertex)
    return set(map(frozenset, groups.values()))


def test_connected_components_with_a_long_chain(spark, as_if_large):
    edges = make_edge_case_graph() + list(pairwise(range(1000, 3000)))
    vertices = set().union(*edges)
    expected = set(brute_force.weak_components(vertices, edges).values())
    assert (
        group_vertices_by_label(
            label_connected_components(make_edges_df(spark, edges)), vertices
        )
        == expected
    )


def test_strong_components_with_several_large_regions(spark, as_if_large):
    edges = make_edge_case_graph()
    vertices = set().union(*edges)
    expected = set(brute_force.find_strong_components(vertices, edges).values())
    assert (
        group_vertices_by_label(
            label_strong_components(make_edges_df(spark, edges)), vertices
        )
        == expected
    )


def assert_distances(spark, edges, targets):
    expected = [
        (vertex, *nearest)
        for vertex, nearest in brute_force.find_nearest_targets(edges, targets).items()
    ]
    assert_same_rows(
        nearest_targets(make_edges_df(spark, edges), make_ids_df(spark, targets)),
        expected,
    )


def test_nearest_targets_breaks_ties_by_lowest_id(spark, as_if_large):
    assert_distances(
        spark, make_edge_case_graph(), [25, 27, 30, 319, 318, LARGE_ID + 1, 999]
    )


def test_distances_on_chains_exceeding_task_row_limit(spark, configure):
    configure({settings.TASK_ROWS_KEY: 2000})
    one_way = list(pairwise(range(3000)))
    two_way = list(pairwise(range(2999, 4000)))
    assert_distances(
        spark,
        [*one_way, *two_way, *(pair[::-1] for pair in two_way), (10, 3500)],
        [1500, 3100, 3900],
    )


def test_each_bfs_level_shuffles_only_frontier_links(spark, configure):
    configure({settings.TASK_ROWS_KEY: 30, "spark.sql.autoBroadcastJoinThreshold": -1})
    levels = [range(100 * depth, 101 * depth + 28) for depth in range(6)]
    edges = [
        (src, dst)
        for level, next_level in pairwise(levels)
        for src in next_level
        for dst in level
    ]
    with measured(spark) as metrics:
        assert_distances(spark, edges, levels[0])
    assert metrics.shuffled_rows < 2 * len(edges)


def test_cycles_connected_through_dead_ends_need_only_one_pivot(
    spark, configure, monkeypatch
):
    configure({settings.TASK_ROWS_KEY: 100})
    attempts = []
    original_regions = strong_components._regions
    monkeypatch.setattr(
        strong_components,
        "_regions",
        lambda df, attempt: attempts.append(attempt) or original_regions(df, attempt),
    )
    core = [(src, dst) for src in range(4) for dst in range(4)]
    cycles = [
        edge for n in range(100, 110) for edge in [(0, n), (n, -n), (-n, n), (n, 10)]
    ]
    edges = [
        *core,
        *cycles,
        *(edge for n in range(200, 300) for edge in [(0, n), (n, 10)]),
        (10, 11),
    ]
    vertices = set().union(*edges)
    expected = set(brute_force.find_strong_components(vertices, edges).values())
    assert (
        group_vertices_by_label(
            label_strong_components(make_edges_df(spark, edges)), vertices
        )
        == expected
    )
    assert attempts == [0]
