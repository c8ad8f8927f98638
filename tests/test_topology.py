"""Test dominators, forests, triangles and graph alignment on edge-case graphs with components too large for one task."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from decoytrail import settings
from decoytrail.frames import create_local_df
from decoytrail.operators import guards, witnesses
from decoytrail.operators.forests import roots, tree_sizes
from decoytrail.operators.triangles import clustering
from tests import brute_force
from tests.support import assert_same_rows, make_edges_df, make_ids_df


def test_in_memory_dominators_match_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        size, max_offset = rng.randint(3, 30), rng.choice([2, 3, 30])
        edges = [
            (src, abs(src + rng.randint(-max_offset, max_offset)))
            for src in rng.choices(range(2, size), k=2 * size)
        ]
        rows = [
            {
                "src": src,
                "dst": dst,
                "exit_id": dst if dst < 2 else None,
                "guard_id": None,
            }
            for src, dst in edges
        ]
        expected = brute_force.find_immediate_dominators(
            brute_force.find_dominators(edges, {0, 1})
        )
        assert (
            dict(guards._find_guards_in_memory(rows)) | {0: None, 1: None} == expected
        )


def test_immediate_dominators_of_nested_regions_connected_by_chains(
    spark, configure, monkeypatch
):
    configure({settings.TASK_ROWS_KEY: 150})
    rng = random.Random(2)
    calls = []
    original_decide = guards._decide
    monkeypatch.setattr(
        guards, "_decide", lambda *args: calls.append(args) or original_decide(*args)
    )

    def make_region_edges(offset):
        return [
            (offset + n, offset + rng.randrange(n if k else 90))
            for n in range(1, 90)
            for k in range(2 + n % 2)
        ]

    chain = [*pairwise([100, *range(500, 512), 7]), (505, 504), (520, 506), (507, 150)]
    diamonds = [
        (200, 600),
        (200, 601),
        (600, 602),
        (601, 602),
        (602, 130),
        (602, 131),
        (130, 250),
    ]
    irrelevant_edges = [(0, 5), (9, 900), (900, 901), (901, 900), (8, 8)]
    edges = [
        *make_region_edges(0),
        *make_region_edges(100),
        *make_region_edges(200),
        *chain,
        *diamonds,
        *irrelevant_edges,
    ]
    expected = brute_force.find_immediate_dominators(
        brute_force.find_dominators(edges, {0, 3, 1000})
    )
    assert_same_rows(
        guards.first_guards(
            make_edges_df(spark, edges), make_ids_df(spark, [0, 3, 1000])
        ),
        expected.items(),
    )
    assert 1 < len(calls) < 10


def test_roots_depths_and_sizes_of_deep_forest(spark):
    rng = random.Random(3)
    parents = {n: n - rng.randint(1, min(n % 50, 2)) for n in range(100) if n % 50}
    ancestors = {0: [], 50: []}
    for vertex, parent in parents.items():
        ancestors[vertex] = [*ancestors[parent], parent]
    descendant_counts = Counter(
        ancestor for path in ancestors.values() for ancestor in path
    )
    parents_df = create_local_df(spark, parents.items(), "id BIGINT, parent BIGINT")
    assert_same_rows(
        roots(parents_df), [(vertex, ancestors[vertex][0]) for vertex in parents]
    )
    assert_same_rows(
        tree_sizes(parents_df),
        [
            (vertex, len(path), descendant_counts[vertex])
            for vertex, path in ancestors.items()
        ],
    )


def test_triangle_counts_of_wheel_and_clique(spark, as_if_large):
    wheel = [
        *((0, n) for n in range(1, 101)),
        *pairwise([*range(1, 101), 1]),
        (5, 0),
        (5, 5),
    ]
    result_df = clustering(
        make_ids_df(spark, range(112)),
        make_edges_df(spark, [*wheel, *combinations(range(101, 111), 2)]),
    )
    expected = [
        (0, 100, 100, 100 / 4950),
        *((n, 3, 2, 2 / 3) for n in range(1, 101)),
        (111, 0, 0, 0.0),
    ]
    assert_same_rows(result_df, expected + [(n, 9, 36, 1.0) for n in range(101, 111)])


@pytest.mark.parametrize("max_hubs", [2, 64])
def test_alignment_propagates_along_edges_and_handles_hub_only_matches_and_ties(
    spark, configure, monkeypatch, max_hubs
):
    configure({settings.TASK_ROWS_KEY: 30})
    monkeypatch.setattr(witnesses, "MAX_HUBS", max_hubs)
    rng = random.Random(4)
    base_edges = [
        (n, hub)
        for n in range(10, 60)
        for hub in rng.sample(range(5), rng.choice([1, 2, 2, 3]))
    ]
    base_edges += [
        *((n, 5) for n in range(40, 50)),
        *(rng.sample(range(6, 60), 2) for _ in range(170)),
    ]
    # Only node 60 links to every hub. Nodes 61 and 62 have identical neighbors, so their match is ambiguous.
    base_edges += [
        *((60, hub) for hub in range(6)),
        *((n, hub) for n in (61, 62) for hub in range(4)),
    ]
    observed_edges = [
        (100 - src, 100 - dst)
        for src, dst in base_edges
        if src >= 60 or rng.random() < 0.9
    ]
    observed = ({100 - n for n in range(63) if n != 33}, observed_edges)
    base = (set(range(63)), base_edges)
    seeds = [(100 - n, n) for n in range(20)]
    expected = brute_force.align_by_links(seeds, observed, base)
    assert (
        (40, 60, 1) in expected
        and expected[-1][2] > 1
        and not {61, 62} & {row[1] for row in expected}
    )

    graphs = [
        (make_ids_df(spark, nodes), make_edges_df(spark, edges))
        for nodes, edges in (observed, base)
    ]
    seeds_df = create_local_df(spark, seeds, "obs_id BIGINT, base_id BIGINT")
    assert_same_rows(witnesses.align_by_links(seeds_df, *graphs), expected)
