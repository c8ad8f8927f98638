"""Test random walks for valid paths, unbiased sampling and determinism across partitionings."""

import math
import random
from collections import Counter
from functools import partial
from itertools import product

import pytest

from decoytrail import AuditSettings, settings
from decoytrail.frames import create_local_df, run_concurrently
from decoytrail.operators import walks
from decoytrail.operators.coverage import WalkResults
from decoytrail.operators.covering import covering_walks
from decoytrail.operators.monitors import place_monitors
from decoytrail.operators.site_walks import walk_sites
from decoytrail.plans import walks as plans
from tests import brute_force
from tests.odd_tables import make_edge_case_rows
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    make_edges_df,
    make_ids_df,
    collect_sorted_rows,
)

STARTS_SCHEMA = "walk_id BIGINT, start_id BIGINT"


def run_covering_walks(spark, edges, start_ids, matched, **options):
    starts_df = create_local_df(spark, enumerate(start_ids, start=1), STARTS_SCHEMA)
    matched = make_ids_df(spark, matched, "node_id")
    result_df = covering_walks(
        make_edges_df(spark, edges), starts_df, matched, AuditSettings(**options)
    )
    return [
        path for _, path in collect_sorted_rows(result_df.select("walk_id", "path"))
    ]


def assert_frequencies(observed, probabilities):
    """Assert that only expected outcomes occur, each within four standard deviations of its expected count."""
    counts = Counter(observed)
    assert counts.keys() <= probabilities.keys()
    for outcome, prob in probabilities.items():
        assert abs(counts[outcome] - counts.total() * prob) <= 4 * math.sqrt(
            counts.total() * prob * (1 - prob)
        )


def test_independent_walks_stop_at_max_length_or_dead_end(spark):
    edges = [*((n, n + 1) for n in range(1, 15)), (20, 21), (21, 20), (30, 30)]
    paths_df = walks.generate_independent_walks(
        make_edges_df(spark, edges),
        make_ids_df(spark, [1, 14, 15, 20, 30, 99]),
        max_length=12,
    )
    expected = [list(range(1, 13)), [14, 15], [15], [20, 21] * 6, [30] * 12, [99]]
    assert_same_rows(paths_df, [(path[0], path) for path in expected])


def test_independent_walks_sample_edges_uniformly_and_independently(spark, as_if_large):
    start_ids = range(100, 2100)
    edges = [
        *((start, 0) for start in start_ids),
        (0, 1),
        (0, 1),
        (0, 2),
        (1, 0),
        (2, 0),
    ]
    paths = collect_sorted_rows(
        walks.generate_independent_walks(
            make_edges_df(spark, edges), make_ids_df(spark, start_ids), max_length=5
        )
    )
    probabilities = {(1, 1): 4 / 9, (1, 2): 2 / 9, (2, 1): 2 / 9, (2, 2): 1 / 9}
    assert_frequencies([(path[2], path[4]) for _, path in paths], probabilities)


def test_open_hops_at_hub_exclude_nodes_claimed_by_earlier_walks(spark, as_if_large):
    edges = [(0, dst) for dst in range(1, 40)] + [(0, 5)] * 3 + [(50, 1)]
    first_walks = {node_id: node_id * 2 for node_id in range(1, 36)}
    positions = [(walk_id, 0) for walk_id in range(90)] + [(90, 50), (91, 60)]
    hops = walks.OpenHops(
        create_local_df(spark, positions, "walk_id BIGINT, src BIGINT"),
        make_edges_df(spark, edges),
        create_local_df(
            spark, first_walks.items(), "node_id BIGINT, first_walk BIGINT"
        ),
    )
    all_hops = [
        (walk_id, src, dst)
        for walk_id, current_node in positions
        for src, dst in edges
        if src == current_node
    ]
    expected = [
        (walk_id, src, dst)
        for walk_id, src, dst in all_hops
        if first_walks.get(dst, walk_id) >= walk_id
    ]
    assert_same_rows(hops.all(), expected)
    sampled = collect_sorted_rows(hops.sample())
    assert {walk_id: n for walk_id, _, n, _ in sampled} == Counter(
        walk_id for walk_id, _, _ in expected
    )
    assert {(walk_id, src, dst) for walk_id, src, _, dst in sampled} <= set(expected)


def test_claimed_start_yields_single_node_path_and_coverage_includes_walk_crossing_threshold(
    spark,
):
    paths = run_covering_walks(
        spark, [(1, 2), (2, 3), (4, 3)], [1, 2, 4, 3], [1, 2, 3, 4], max_walk_length=4
    )
    assert paths == [[1, 2, 3], [2], [4], [3]]
    steps_df = walks.explode_walk_steps(
        create_local_df(
            spark, enumerate(paths, start=1), "walk_id BIGINT, path ARRAY<BIGINT>"
        )
    )
    outcomes = [(1, "skipped"), (2, "success"), (3, "skipped"), (4, "failed")]
    results = WalkResults.of(
        steps_df, create_local_df(spark, outcomes, "node_id BIGINT, outcome STRING")
    )
    expected = [
        (0, 0.0, 0, 0, 0, 0, None, None, None, None),
        (50, 2.0, 1, 3, 1, 0, 3, 3, 3.0, 1.0),
        (100, 4.0, 3, 4, 1, 1, 1, 3, 5 / 3, 2 / 3),
    ]
    assert_same_rows(results.curve(4, [0, 50, 100]), expected)


def test_covering_walks_through_hubs_are_valid_and_independent_of_size_limits(
    spark, as_if_large, configure
):
    rng = random.Random(2)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(90)]
    edges += [pair for n in range(2, 60) for pair in ((n, n % 2), (n % 2, n))] + [
        (0, 8)
    ] * 5
    start_ids = rng.sample(range(60), 60)
    matched = set(range(1, 55))
    paths = run_covering_walks(spark, edges, start_ids, matched, max_walk_length=4)
    assert [path[0] for path in paths] == start_ids
    brute_force.assert_valid_walk_sequence(
        paths, brute_force.build_adjacency_lists(edges), matched, math.inf, max_length=4
    )

    configure({settings.HUB_LINKS_KEY: 1000, settings.TASK_ROWS_KEY: 1000})
    assert paths == run_covering_walks(
        spark, edges[::-1], start_ids, matched, max_walk_length=4
    )


# Two walks pass through unmatched node 2. The first may revisit it, and the second must avoid nodes claimed by the first.
SMALL_GRAPH_EDGES = [
    (0, 2),
    (1, 2),
    (2, 3),
    (2, 3),
    (2, 4),
    (2, 5),
    (3, 2),
    (4, 4),
    (4, 5),
]
SMALL_GRAPH_MATCHED_IDS = {0, 1, 3, 4}


def compute_series_probabilities(start_ids, max_length, claimed=frozenset()):
    """Return the exact probability of each sequence of covering walks over the small test graph."""
    if not start_ids:
        return {(): 1.0}
    neighbors = brute_force.build_adjacency_lists(SMALL_GRAPH_EDGES)
    probabilities = Counter()
    queue = [((start_ids[0],), 1.0)]
    for path, prob in queue:
        candidates = [dst for dst in neighbors[path[-1]] if dst not in claimed]
        if candidates and len(path) < max_length:
            queue += [((*path, dst), prob / len(candidates)) for dst in candidates]
            continue
        for rest, rest_prob in compute_series_probabilities(
            start_ids[1:], max_length, claimed | SMALL_GRAPH_MATCHED_IDS & set(path)
        ).items():
            probabilities[(path, *rest)] += prob * rest_prob
    return probabilities


@pytest.mark.parametrize("hub_links", [2, 100])
def test_covering_walks_match_distribution_of_sequential_walks(
    spark, configure, hub_links
):
    configure({settings.HUB_LINKS_KEY: hub_links})
    offsets = range(0, 30000, 10)
    paths = run_covering_walks(
        spark,
        [
            (offset + src, offset + dst)
            for offset, (src, dst) in product(offsets, SMALL_GRAPH_EDGES)
        ],
        [offset + start for offset, start in product(offsets, [0, 1])],
        [
            offset + node_id
            for offset, node_id in product(offsets, SMALL_GRAPH_MATCHED_IDS)
        ],
        max_walk_length=5,
    )
    normalized_paths = [tuple(node_id % 10 for node_id in path) for path in paths]
    assert_frequencies(
        zip(normalized_paths[::2], normalized_paths[1::2], strict=True),
        compute_series_probabilities([0, 1], 5),
    )


def test_in_memory_and_distributed_site_walks_match(spark, configure):
    rng = random.Random(3)
    sizes = {1: 1, 2: 9, 3: 25, -4: 30}
    nodes = [
        (site, n, rng.random() < (0.5 if site < 0 else 0.9))
        for site in sizes
        for n in range(sizes[site])
    ]
    edges = [
        (site, *rng.choices(range(-1, n), k=2))
        for site, n in sizes.items()
        for _ in range(3 * n - 3)
    ]
    nodes_df = create_local_df(
        spark, nodes, "site_id BIGINT, id BIGINT, is_matched BOOLEAN"
    )
    edges_df = create_local_df(spark, edges, "site_id BIGINT, src BIGINT, dst BIGINT")
    audit_settings = AuditSettings(max_walk_length=5, coverage=0.7)
    in_memory_walks = collect_sorted_rows(
        walk_sites(nodes_df, edges_df, audit_settings)
    )
    configure({settings.TASK_ROWS_KEY: 2, settings.HUB_LINKS_KEY: 5})
    assert (
        collect_sorted_rows(walk_sites(nodes_df, edges_df, audit_settings))
        == in_memory_walks
    )

    for site, size in sizes.items():
        paths = [path for site_id, _, path in in_memory_walks if site_id == site]
        site_edges = [endpoints for site_id, *endpoints in edges if site_id == site]
        matched = {
            n for site_id, n, is_matched in nodes if site_id == site and is_matched
        }
        covered = brute_force.assert_valid_walk_sequence(
            paths, brute_force.build_adjacency_lists(site_edges), matched, 0.7 * size, 5
        )
        assert len(covered) >= 0.7 * size or len(paths) == len(
            set(range(size)).union(*site_edges)
        )


def test_sampling_depends_on_seed_but_not_input_order(spark, odd_dir, tmp_path):
    for name, rows in make_edge_case_rows().items():
        for part in range(3):
            add_parquet_file(tmp_path, name, rows[::-1][part::3])

    def assert_determined_by_seed(query):
        baseline = collect_sorted_rows(query(spark, odd_dir))
        assert collect_sorted_rows(query(spark, str(tmp_path))) == baseline
        assert (
            collect_sorted_rows(query(spark, odd_dir, AuditSettings(seed=1)))
            != baseline
        )

    run_concurrently(
        spark,
        *(
            partial(assert_determined_by_seed, query)
            for query in (plans.start_order, plans.random_walks)
        )
    )


def test_monitor_placement_matches_greedy_reference_when_top_nodes_share_walks(spark):
    rng = random.Random(4)
    paths = [set(range(100, 120))] * 30 + [
        set(rng.sample(range(40), 3)) for _ in range(60)
    ]
    rows = [
        (walk_id, node_id)
        for walk_id, path in enumerate(paths)
        for node_id in [*path, None]
    ]
    steps_df = create_local_df(spark, rows, "walk_id BIGINT, node_id BIGINT")
    assert_same_rows(
        place_monitors(steps_df, 50), brute_force.place_monitors_greedily(paths, 50)
    )
