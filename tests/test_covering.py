"""Tests that covering walks match a sequential reference implementation and are recomputed incrementally."""

import random
from itertools import accumulate

import pytest

from decoytrail import AuditSettings, settings
from decoytrail.frames import create_local_df
from decoytrail.operators import covering
from decoytrail.operators.covering import covering_walks
from decoytrail.operators.joins import prefer_shuffled_hash_join
from decoytrail.operators.menus import HopCandidates
from decoytrail.operators.tries import generate_probe_slots
from decoytrail.storage.scratch import StagedTable
from tests import brute_force
from tests.support import make_edges_df, make_ids_df, measured, collect_sorted_rows

SETTINGS = AuditSettings(max_walk_length=4)
N_NODES = 3000


@pytest.fixture(scope="module")
def network():
    """Return edges, ordered start nodes and matched nodes. A third of the edges point to node 0 (unmatched) or node 1."""
    rng = random.Random(1)
    edges = [
        (src, rng.randrange(N_NODES if n else 2))
        for src in range(N_NODES)
        for n in [0, 0, 1, 1, 1, 1]
    ]
    return (
        edges,
        rng.sample(range(N_NODES), N_NODES),
        {n for n in range(N_NODES) if n % 20},
    )


@pytest.fixture(scope="module")
def expected(network):
    edges, start_ids, matched = network
    adjacency = brute_force.build_adjacency_lists(
        sorted(edges, key=lambda edge: (edge[1] in matched, edge[1]))
    )
    visited, paths = set(), []
    for walk_id, start_id in enumerate(start_ids, start=1):
        path = [start_id]
        while (
            len(path) < SETTINGS.max_walk_length
            and (node := path[-1]) not in visited
            and set(adjacency[node]) - visited
        ):
            unmatched = [dst for dst in adjacency[node] if dst not in matched]
            candidates = (
                adjacency[node]
                if matched.intersection(adjacency[node]) - visited
                else unmatched
            )
            probe_slots = generate_probe_slots(
                SETTINGS.seed,
                (node, walk_id * (node not in matched), path.count(node)),
                len(candidates),
            )
            path.append(
                next(
                    candidates[slot]
                    for slot in probe_slots
                    if candidates[slot] not in visited
                )
            )
        visited |= matched.intersection(path)
        paths.append((walk_id, path))
    return paths


@pytest.fixture
def passes(spark, monkeypatch):
    """Record the last admitted walk id and the shuffled row count of each pass that the test runs."""
    pass_stats = []
    original_run_pass = covering.WalkState.run_pass

    def run_pass_with_metrics(state, admit_until):
        with measured(spark) as metrics:
            original_run_pass(state, admit_until)
        pass_stats.append((admit_until, metrics.shuffled_rows))

    monkeypatch.setattr(covering.WalkState, "run_pass", run_pass_with_metrics)
    return pass_stats


def run_covering_walks(spark, network, after=0, **options):
    edges, start_ids, matched = network
    starts_df = create_local_df(
        spark,
        enumerate(start_ids[after:], start=after + 1),
        "walk_id BIGINT, start_id BIGINT",
    )
    walks_df = covering_walks(
        make_edges_df(spark, edges),
        starts_df,
        make_ids_df(spark, matched, "node_id"),
        SETTINGS,
        **options,
    )
    return collect_sorted_rows(walks_df.select("walk_id", "path"))


def test_final_passes_shuffle_few_rows(spark, configure, network, expected, passes):
    configure({settings.TASK_ROWS_KEY: 60, "spark.sql.autoBroadcastJoinThreshold": -1})
    assert run_covering_walks(spark, network) == expected
    admitted, shuffled_rows = zip(*passes, strict=True)
    assert admitted[:3] == (60, 480, N_NODES)
    assert (
        max(shuffled_rows) > N_NODES and max(shuffled_rows[-2:]) < len(network[0]) / 100
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("decoytrail")
    ]


def test_recomputing_few_walks_does_not_sort_hop_candidates(
    spark, configure, network, expected
):
    configure(
        {settings.TASK_ROWS_KEY: 1000, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    edges, start_ids, matched = network
    starts_df = create_local_df(
        spark, enumerate(start_ids, start=1), "walk_id BIGINT, node BIGINT"
    )
    candidates = HopCandidates(
        make_edges_df(spark, edges), make_ids_df(spark, matched, "node_id"), starts_df
    )
    visited_node = next(
        node for node in reversed(start_ids) if node in matched and node > 1
    )
    schema = "walk_id BIGINT, old_path ARRAY<BIGINT>, path ARRAY<BIGINT>"
    candidates.revise(
        StagedTable(
            create_local_df(
                spark, [(2, [start_ids[1]], [start_ids[1], visited_node])], schema
            ),
            n_steps="sum(3)",
        ),
        1,
    )
    assert not candidates.rows.filter("is_revised").isEmpty()

    first_walk_df = create_local_df(
        spark,
        [(1, start_ids[0], [start_ids[0]])],
        "walk_id BIGINT, start_id BIGINT, path ARRAY<BIGINT>",
    )
    recomputed_df = covering.recompute_walks(
        first_walk_df, candidates.rows, SETTINGS
    ).select("walk_id", "path")
    with prefer_shuffled_hash_join(spark):
        assert recomputed_df.collect() == expected[:1]
    final_plan = (
        recomputed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert "ShuffledHashJoin" in final_plan and "Sort" not in final_plan


def test_stops_admitting_batches_at_coverage_target_even_after_resume(
    spark, configure, network, expected, passes
):
    configure({settings.TASK_ROWS_KEY: 30})
    matched = network[2]
    cumulative_visited = list(
        accumulate(
            (matched.intersection(path) for _, path in expected[:600]), set.union
        )
    )
    assert (
        run_covering_walks(spark, network, enough=len(cumulative_visited[200]))
        == expected[:240]
    )
    assert {admitted for admitted, _ in passes} == {30, 240}

    passes.clear()
    first_walk_by_node = {
        node: walk_id
        for walk_id, path in reversed(expected[:200])
        for node in matched.intersection(path)
    }
    visited_df = create_local_df(
        spark, first_walk_by_node.items(), "node_id BIGINT, first_walk BIGINT"
    )
    assert (
        run_covering_walks(
            spark,
            network,
            after=200,
            visited=visited_df,
            enough=len(cumulative_visited[229]),
        )
        == expected[200:230]
    )
    assert (
        run_covering_walks(
            spark,
            network,
            after=200,
            visited=visited_df,
            enough=len(first_walk_by_node),
        )
        == []
    )
    assert {admitted for admitted, _ in passes} == {230}
