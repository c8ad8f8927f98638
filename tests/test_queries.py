"""Tests for every named query on the sample and edge-case tables, using reference SQL, brute force or invariants."""

import importlib.util
import math
import random
from collections import Counter, defaultdict
from statistics import correlation, fmean

import numpy as np
import pytest

from decoytrail.operators.report import LABELLED_LINES
from decoytrail.plans import audits_sql, loading_sql, logged_walks_sql, matching_sql
from decoytrail.plans.catalog import get_named_queries
from decoytrail.sources.tables import TABLE_SCHEMAS
from tests import brute_force
from tests.odd_tables import write_tables
from tests.sample import SampleDataset
from tests.support import assert_same_rows, collect_sorted_rows

# Skip model quality checks below this size: the edge-case tables have two dozen randomly linked nodes and no signal.
MIN_SAMPLE_SIZE = 100


def get_sql_statement(name):
    module_name = f"{get_named_queries()[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


def prepare_tables(spark, data_dir, request, name_filter):
    """Return the dataset in ``data_dir`` after running the queries named in the selected tests.

    Only tests whose name contains ``name_filter`` are considered.
    """
    test_names = " ".join(
        item.name for item in request.session.items if name_filter in item.name
    )
    dataset = SampleDataset(spark, data_dir)
    dataset.run([name for name in get_named_queries() if name in test_names])
    return dataset


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def sample(spark, request):
    return prepare_tables(
        spark, request.getfixturevalue(request.param), request, request.param
    )


@pytest.fixture(scope="module")
def empty_sample(spark, request, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in TABLE_SCHEMAS}
    )
    return prepare_tables(spark, data_dir, request, "empty_tables")


def parse_ids(text, separator=","):
    return [int(value) for value in text.split(separator) if value]


def get_ordered_paths(records):
    walks = sorted(
        (row["walk_id"], parse_ids(row["path"]))
        for row in records
        if row["walk_id"] is not None
    )
    assert [walk_id for walk_id, _ in walks] == list(range(1, len(walks) + 1))
    return [path for _, path in walks]


@pytest.mark.parametrize(
    "name", [name for name in get_named_queries() if get_sql_statement(name)]
)
def test_result_equals_sql(sample, name):
    expected = sample.database.sql(get_sql_statement(name)).to_arrow_table()
    assert sample[name].column_names == expected.column_names
    assert_same_rows(sample[name], expected)


@pytest.mark.parametrize("name", get_named_queries())
def test_query_handles_empty_tables(empty_sample, name):
    if statement := get_sql_statement(name):
        assert_same_rows(
            empty_sample[name], empty_sample.database.sql(statement).to_arrow_table()
        )
    else:
        fixed_row_counts = {
            "exposure_by_coverage": 10,
            "walk_length_sweep": 5,
            "format_report": 11,
            "write_report": 13,
        }
        fixed_row_counts |= {"raw_files_audit": 13}
        assert empty_sample[name].num_rows == fixed_row_counts.get(name, 0)


def test_approx_similarity_join_has_high_recall_and_no_false_positives(sample):
    actual = collect_sorted_rows(sample["approx_similarity_join"])
    expected = set(sample.pairs)
    assert len(actual) == len(set(actual)) >= 0.9 * len(expected)
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected


def test_one_to_one_matches_equal_greedy_matching(sample):
    assert_same_rows(
        sample["one_to_one_matches"], brute_force.match_greedily(sample.pairs)
    )


def test_format_node_records_round_trips_all_values(sample):
    parsed = []
    for row in sample.records("format_node_records"):
        *integers, stored_value, flag = (
            row["line"].removeprefix("NodeObject(").removesuffix(")").split(",")
        )
        parsed.append(
            (
                *map(int, integers),
                float(stored_value),
                {"true": True, "false": False}[flag],
            )
        )
    assert_same_rows(
        sample.database.sql("FROM observed_nodes").to_arrow_table(), parsed
    )


def test_start_order_is_an_unbiased_permutation(sample):
    start_ids, walk_ids = zip(*collect_sorted_rows(sample["start_order"]), strict=True)
    n = len(sample.vertices)
    assert list(start_ids) == sorted(sample.vertices)
    assert sorted(walk_ids) == list(range(1, n + 1))
    assert abs(correlation(range(n), walk_ids)) <= 5 / math.sqrt(n)


def test_random_walks_follow_edges_uniformly(sample):
    walks = sample.records("random_walks")
    assert sorted(row["start_id"] for row in walks) == sorted(sample.vertices)
    residuals = []
    for row in walks:
        path = parse_ids(row["path"])
        assert (path[0], len(path), len(path) > 1) == (
            row["start_id"],
            row["walk_len"],
            row["moved"],
        )
        brute_force.assert_valid_walk(path, sample.neighbors, set())
        for src, dst in zip(path, path[1:], strict=False):
            candidates = sample.neighbors[src]
            residuals.append(
                (dst == min(candidates))
                - candidates.count(min(candidates)) / len(candidates)
            )
    assert abs(sum(residuals)) <= 3 * math.sqrt(len(residuals))


def test_followup_walks_avoid_visited_nodes(sample):
    visited = (
        sample.ids(f"WITH {logged_walks_sql.SAMPLE_CTE} FROM sampled")
        & sample.outcomes.keys()
    )
    walks = sample.records("followup_walks")
    assert sorted(row["start_id"] for row in walks) == sorted(sample.vertices)
    for row in walks:
        path = parse_ids(row["path"])
        assert (path[0], path[0] in visited, len(path) > 1) == (
            row["start_id"],
            row["start_visited"],
            row["moved"],
        )
        brute_force.assert_valid_walk(path, sample.neighbors, visited)


def test_sample_neighbor_draws_uniformly_from_edges_to_unvisited_nodes(sample):
    candidates = defaultdict(list)
    for walk_id, src, dst in collect_sorted_rows(sample["unvisited_neighbors"]):
        candidates[walk_id, src].append(dst)
    draws = collect_sorted_rows(sample["sample_neighbor"])
    assert [row[:3] for row in draws] == [
        (*key, len(choices)) for key, choices in candidates.items()
    ]
    assert all(
        node_id in candidates[walk_id, src] for walk_id, src, _, node_id in draws
    )
    expected = sum(
        choices.count(choices[0]) / len(choices) for choices in candidates.values()
    )
    n_min_id_draws = sum(
        node_id == candidates[walk_id, src][0] for walk_id, src, _, node_id in draws
    )
    assert abs(n_min_id_draws - expected) <= 3 * math.sqrt(len(draws))


def test_covering_walks_form_a_valid_walk_sequence(sample):
    walks = sample.records("covering_walks")
    assert sorted(row["start_id"] for row in walks) == sorted(sample.vertices)
    assert all(parse_ids(row["path"])[0] == row["start_id"] for row in walks)
    brute_force.assert_valid_walk_sequence(
        get_ordered_paths(walks), sample.neighbors, set(sample.outcomes), math.inf
    )


def test_walk_length_sweep_approximates_exact_probabilities(sample):
    n = len(sample.vertices)
    expected_lengths = {1: dict.fromkeys(sample.vertices, 1)}
    for limit in range(2, 21):
        expected_lengths[limit] = {
            v: 1
            + fmean(
                [expected_lengths[limit - 1][w] for w in sample.neighbors[v]] or [0]
            )
            for v in expected_lengths[1]
        }
    for max_len, n_walks, mean_len, success_ratio, failed_ratio in collect_sorted_rows(
        sample["walk_length_sweep"]
    ):
        probabilities = brute_force.compute_outcome_probabilities(
            sample.neighbors, sample.outcomes, sample.vertices, max_len
        ).values()
        tolerance = 3 / math.sqrt(n) if max_len > 1 else 1e-12
        assert n_walks == n
        assert mean_len == pytest.approx(
            fmean(expected_lengths[max_len].values()), abs=(max_len - 1) * tolerance
        )
        assert success_ratio == pytest.approx(
            fmean(p[True, False] + p[True, True] for p in probabilities), abs=tolerance
        )
        assert failed_ratio == pytest.approx(
            fmean(p[False, True] + p[True, True] for p in probabilities), abs=tolerance
        )


def test_exposure_audit_stops_at_coverage_target(sample):
    vertices = sample.records("exposure_audit")
    target = 0.9 * len(sample.nodes)
    matches = {
        obs_id: rest for obs_id, *rest in sample.sql(matching_sql.CLASSIFY_MATCHES)
    }
    expected = [
        (vertex, *matches.get(vertex, [None] * 3)) for vertex in sample.vertices
    ]
    assert_same_rows(
        sample["exposure_audit"].select(["node_id", "base_id", "score", "outcome"]),
        expected,
    )
    paths = get_ordered_paths(vertices)
    covered = brute_force.assert_valid_walk_sequence(
        paths, sample.neighbors, set(matches), target
    )
    assert len(covered) >= target or len(paths) == len(vertices)
    assert {row["node_id"] for row in vertices if row["reached"]} == set().union(*paths)


def test_exposure_audit_resume_equals_single_run(sample):
    columns = ["node_id", "outcome", "walk_id", "path"]
    assert_same_rows(
        sample["exposure_audit_resume"].select(columns),
        sample["exposure_audit"].select(columns),
    )
    first_run_paths = get_ordered_paths(
        row for row in sample.records("exposure_audit_resume") if row["run_no"] == 1
    )
    covered = brute_force.assert_valid_walk_sequence(
        first_run_paths, sample.neighbors, set(sample.outcomes), len(sample.nodes) / 2
    )
    assert len(covered) >= len(sample.nodes) / 2 or len(first_run_paths) == len(
        sample.vertices
    )


def test_exposure_by_coverage_aggregates_prefixes_of_one_walk_sequence(sample):
    paths = get_ordered_paths(sample.records("covering_walks"))
    expected = []
    for percent in range(10, 101, 10):
        target, selected_paths, covered = len(sample.nodes) * (percent / 100), [], set()
        for path in paths:
            if len(covered) < target:
                selected_paths.append(path)
                covered.update(node for node in path if node in sample.outcomes)
        counts = Counter(map(sample.outcomes.get, covered))
        lengths = list(map(len, selected_paths))
        success_ratio = fmean(
            "success" in map(sample.outcomes.get, path) for path in selected_paths
        )
        stats = (
            len(selected_paths),
            len(covered),
            counts["success"],
            counts["failed"],
            min(lengths),
            max(lengths),
        )
        expected.append((percent, target, *stats, fmean(lengths), success_ratio))
        if percent == 90:
            assert selected_paths == get_ordered_paths(sample.records("exposure_audit"))
    assert_same_rows(sample["exposure_by_coverage"], expected)


def parse_report_fields(lines):
    assert [line.partition(": ")[0] for line in lines] == [
        label for label, _ in LABELLED_LINES
    ]
    return {
        field: line.partition(": ")[2]
        for line, (_, field) in zip(lines, LABELLED_LINES, strict=True)
    }


def test_format_report_summarizes_walks_up_to_cutoff(sample):
    report = parse_report_fields(
        [line for _, line in collect_sorted_rows(sample["format_report"])]
    )
    visited = sample.ids(f"SELECT node_id FROM ({logged_walks_sql.COVERAGE_CUTOFF})")
    assert parse_ids(report["valuable"], ", ") == sorted(
        sample.ids(matching_sql.VALUABLE_NODES)
    )
    assert report["coverage"] == "90.0%"
    for outcome in ("success", "failed"):
        assert parse_ids(report[outcome], ", ") == sorted(
            node for node in visited if sample.outcomes.get(node) == outcome
        )
    columns = [
        "n_walks",
        "n_success",
        "n_failed",
        "min_len",
        "max_len",
        "mean_len",
        "success_ratio",
    ]
    curve_sql = logged_walks_sql.LOGGED_COVERAGE_CURVE
    [expected_stats] = sample.sql(
        f"SELECT {', '.join(columns)} FROM ({curve_sql}) WHERE coverage_pct = 90"
    )
    assert [float(report[name]) for name in columns] == pytest.approx(
        expected_stats, rel=1e-15
    )


def test_raw_files_audit_reports_same_walks_as_exposure_audit(sample):
    report = parse_report_fields(
        [line for _, line in collect_sorted_rows(sample["raw_files_audit"]) if line]
    )
    vertices = sample.records("exposure_audit")
    paths = get_ordered_paths(vertices)
    assert parse_ids(report["valuable"], ", ") == sorted(
        sample.ids(matching_sql.VALUABLE_NODES)
    )
    assert (int(report["n_walks"]), float(report["mean_len"])) == (
        len(paths),
        pytest.approx(fmean(map(len, paths))),
    )
    for outcome in ("success", "failed"):
        reached = [
            row["node_id"]
            for row in vertices
            if row["reached"] and row["outcome"] == outcome
        ]
        assert parse_ids(report[outcome], ", ") == sorted(reached)


def test_write_report_outputs_only_the_final_report(sample):
    lines = [line for _, line in collect_sorted_rows(sample["format_report"])]
    assert_same_rows(
        sample["write_report"],
        enumerate([lines[0], "", *lines[1:7], "", *lines[7:]], start=1),
    )


def test_site_audit_restart_stores_one_valid_summary_per_site(sample):
    outcomes = defaultdict(dict)
    for site_id, obs_id, _, _, outcome in sample.sql(audits_sql.SITE_MATCH_OUTCOMES):
        outcomes[site_id][obs_id] = outcome
    edges = sample.sql(
        f"SELECT site_id, src, dst FROM ({loading_sql.EDGE_LIST}) WHERE snapshot = 'observed'"
    )
    summaries = sample.records("site_audit_restart")
    assert sorted(row["site_id"] for row in summaries) == sorted(outcomes)
    for row in summaries:
        site_outcomes = outcomes[row["site_id"]]
        target = 0.9 * row["n_nodes"]
        assert (row["n_nodes"], row["n_matched"]) == (
            len(site_outcomes),
            sum(map(bool, site_outcomes.values())),
        )
        if row["n_matched"] >= target:
            assert target <= row["n_covered"] < target + 10
        else:
            vertices = set(site_outcomes).union(
                *(
                    endpoints
                    for site_id, *endpoints in edges
                    if site_id == row["site_id"]
                )
            )
            assert (row["n_covered"], row["n_walks"]) == (
                row["n_matched"],
                len(vertices),
            )


def test_site_audit_reports_match_summaries(sample):
    outcomes = {
        (site, node): outcome
        for site, node, _, _, outcome in sample.sql(audits_sql.SITE_MATCH_OUTCOMES)
    }
    lines_by_site = defaultdict(list)
    for site_id, _, line in collect_sorted_rows(sample["site_audit_reports"]):
        lines_by_site[site_id].append(line)
    assert len(lines_by_site) == sample["site_audit_restart"].num_rows
    for summary in sample.records("site_audit_restart"):
        report = parse_report_fields(lines_by_site[summary["site_id"]])
        assert len(parse_ids(report["valuable"], ", ")) == summary["n_valuable"]
        assert int(report["n_walks"]) == summary["n_walks"]
        assert (
            1
            <= int(report["min_len"])
            <= float(report["mean_len"])
            <= int(report["max_len"])
            <= 10
        )
        for outcome in ("success", "failed"):
            reported_ids = parse_ids(report[outcome], ", ")
            assert (
                len(reported_ids)
                == int(report[f"n_{outcome}"])
                == summary[f"n_{outcome}"]
            )
            assert all(
                outcomes[summary["site_id"], node] == outcome for node in reported_ids
            )


def test_monitor_placement_is_greedy(sample):
    walks = (
        set(nodes) - {None}
        for (nodes,) in sample.sql(
            "SELECT list(node_id) FROM walk_steps GROUP BY walk_id"
        )
    )
    successful_walks = (
        walk for walk in walks if "success" in map(sample.outcomes.get, walk)
    )
    assert_same_rows(
        sample["monitor_placement"],
        brute_force.place_monitors_greedily(successful_walks, 10),
    )


def test_weak_components_equal_brute_force(sample):
    expected = []
    for members in set(
        brute_force.weak_components(sample.vertices, sample.edges).values()
    ):
        stats = (min(members), len(members), len(members & sample.valuable))
        expected += [(vertex, *stats) for vertex in members]
    assert_same_rows(sample["weak_components"], expected)


def test_walk_traps_equal_brute_force(sample):
    expected = []
    for members in set(
        brute_force.find_strong_components(sample.vertices, sample.edges).values()
    ):
        stats = (
            min(members),
            len(members),
            all(members.issuperset(sample.neighbors[v]) for v in members),
        )
        expected += [(vertex, *stats) for vertex in members]
    assert_same_rows(sample["walk_traps"], expected)


def test_network_segments_are_connected_and_reach_nearest_neighbor_baseline_modularity(
    sample,
):
    undirected_edges = {
        (src, dst)
        for edge in sample.edges
        for src, dst in (edge, edge[::-1])
        if src != dst
    }
    adjacency = {
        vertex: set(neighbors)
        for vertex, neighbors in brute_force.build_adjacency_lists(
            undirected_edges
        ).items()
    }
    segment_by_vertex = {
        row["id"]: row["segment_id"] for row in sample.records("network_segments")
    }
    internal_edges = [
        (a, b)
        for a, b in undirected_edges
        if segment_by_vertex[a] == segment_by_vertex[b]
    ]
    segments = brute_force.weak_components(sample.vertices, internal_edges)
    expected = [
        (
            vertex,
            min(members),
            len(members),
            len(members & sample.valuable),
            not members.issuperset(adjacency.get(vertex, ())),
        )
        for vertex, members in segments.items()
    ]
    assert_same_rows(sample["network_segments"], expected)

    def compute_modularity(communities):
        degrees = (
            sum(len(adjacency.get(vertex, ())) for vertex in community)
            for community in set(communities.values())
        )
        return fmean(b in communities[a] for a, b in undirected_edges) - sum(
            (degree / len(undirected_edges)) ** 2 for degree in degrees
        )

    def jaccard_sort_key(vertex, neighbor):
        return (
            -len(adjacency[vertex] & adjacency[neighbor])
            / len(adjacency[vertex] | adjacency[neighbor]),
            neighbor,
        )

    nearest_neighbor_edges = [
        (vertex, min(jaccard_sort_key(vertex, neighbor) for neighbor in neighbors)[1])
        for vertex, neighbors in adjacency.items()
    ]
    assert compute_modularity(segments) >= compute_modularity(
        brute_force.weak_components(sample.vertices, nearest_neighbor_edges)
    )


def test_interception_points_equal_brute_force_dominators(sample):
    dominators = brute_force.find_dominators(sample.edges, sample.valuable)
    immediate_dominators = brute_force.find_immediate_dominators(dominators)
    dominated_counts = Counter(
        dominator
        for dominator_ids in dominators.values()
        for dominator in dominator_ids
    )
    expected = [
        (
            v,
            v in dominators,
            len(dominators.get(v, ())),
            immediate_dominators.get(v),
            dominated_counts[v],
        )
        for v in sample.vertices
    ]
    assert_same_rows(sample["interception_points"], expected)


def test_impostor_audit_equals_brute_force(sample):
    pair_counts = Counter(
        endpoint for pair in sample.pairs for endpoint in enumerate(pair[:2])
    )
    seeds = [
        pair
        for pair in sample.pairs
        if all(pair_counts[endpoint] == 1 for endpoint in enumerate(pair[:2]))
    ]
    base_graph = sample.ids("SELECT id FROM base_nodes"), sample.sql(
        "SELECT src, dst FROM base_edges"
    )
    aligned = {
        row[0]: row[1:]
        for row in brute_force.align_by_links(
            seeds, (sample.nodes, sample.edges), base_graph
        )
    }
    matches = {
        pair[0]: pair[1] for pair in reversed(brute_force.sort_by_rank(sample.pairs))
    }
    aligned_base_ids = {base_id for base_id, _ in aligned.values()}
    expected = [
        (
            n,
            *aligned.get(n, (None, None)),
            matches.get(n),
            n not in aligned and matches.get(n) in aligned_base_ids,
        )
        for n in sample.nodes
    ]
    assert sample["impostor_audit"].column_names == [
        "obs_id",
        "base_id",
        "round_no",
        "matched_id",
        "is_impostor",
    ]
    assert_same_rows(sample["impostor_audit"], expected)


def test_hops_to_valuable_equal_brute_force(sample):
    nearest = brute_force.find_nearest_targets(sample.edges, sample.valuable)
    assert_same_rows(
        sample["hops_to_valuable"],
        [(v, *nearest.get(v, (None, None))) for v in sample.vertices],
    )


def test_outcome_probabilities_equal_brute_force(sample):
    probabilities = brute_force.compute_outcome_probabilities(
        sample.neighbors, sample.outcomes, sample.vertices, 10
    )
    expected = [
        (
            v,
            float(p[True, False] + p[True, True]),
            float(p[False, True] + p[True, True]),
            float(p[True, False]),
        )
        for v, p in probabilities.items()
    ]
    assert_same_rows(sample["outcome_probabilities"], expected)


def test_approx_valuable_reach_is_within_tolerance(sample):
    predecessors = brute_force.build_adjacency_lists(
        (dst, src) for src, dst in sample.edges
    )
    hop_distances = (
        brute_force.compute_hop_distances(predecessors, target)
        for target in sample.valuable
    )
    exact_counts = Counter(
        vertex for hops in hop_distances for vertex in hops if hops[vertex] <= 9
    )
    estimates = collect_sorted_rows(sample["approx_valuable_reach"])
    assert [vertex for vertex, _, _ in estimates] == sorted(sample.vertices)
    assert all(
        reaches_any == (n > 0) == (vertex in exact_counts)
        for vertex, reaches_any, n in estimates
    )
    assert (
        fmean(
            abs(n - exact_counts[v]) <= max(2, exact_counts[v] / 4)
            for v, _, n in estimates
        )
        >= 0.95
    )


def test_approx_hot_nodes_finds_heavy_hitters_within_error_bound(sample):
    for snapshot in ("base", "observed"):
        counts = Counter(
            dict(sample.sql(f"SELECT dst, count(*) FROM {snapshot}_edges GROUP BY dst"))
        )
        estimates = {
            node_id: n
            for name, node_id, n in collect_sorted_rows(sample["approx_hot_nodes"])
            if name == snapshot
        }
        error_bound = 0.001 * counts.total()
        assert all(
            node_id in estimates
            for node_id, n in counts.items()
            if n >= 2 * error_bound
        )
        assert all(
            counts[node_id] >= error_bound >= abs(n - counts[node_id])
            for node_id, n in estimates.items()
        )


def test_approx_daily_coverage_is_within_tolerance(sample):
    daily_visits = sample.sql(
        "SELECT seen_at::DATE, list(node_id) FROM (SELECT DISTINCT * FROM walk_steps) GROUP BY 1"
    )
    cumulative_nodes = set()
    for row, (day, nodes) in zip(
        collect_sorted_rows(sample["approx_daily_coverage"]),
        sorted(daily_visits),
        strict=True,
    ):
        daily_nodes = set(nodes) - {None}
        cumulative_nodes |= daily_nodes
        assert row[:2] == (day, len(nodes))
        assert row[2:] == pytest.approx(
            (len(daily_nodes), len(cumulative_nodes)), rel=0.05, abs=3
        )


def assert_comparable_to_baseline(records, label_col, baseline_score):
    """Assert that the model's held-out ROC AUC is at least the baseline's, allowing for noise in small samples."""
    assert all(0 <= row["probability"] <= 1 for row in records)
    if len(records) >= MIN_SAMPLE_SIZE:
        held_out = [row for row in records if row["held_out"]]
        model_auc = brute_force.compute_roc_auc(
            (row["probability"], row[label_col]) for row in held_out
        )
        baseline_auc = brute_force.compute_roc_auc(
            (baseline_score(row), row[label_col]) for row in held_out
        )
        n_positive = sum(row[label_col] for row in held_out)
        assert model_auc >= baseline_auc - (
            0 if n_positive >= 50 else 0.5 / math.sqrt(n_positive)
        )


def test_decoy_classifier_is_comparable_to_low_degree_baseline(sample):
    added_ids = sample.ids("SELECT node_id FROM node_changes WHERE change = 'added'")
    expected = [(node, node in added_ids, node % 5 == 0) for node in sample.nodes]
    assert_same_rows(sample["decoy_classifier"].drop_columns("probability"), expected)
    degrees = Counter(endpoint for edge in sample.edges for endpoint in edge)
    assert_comparable_to_baseline(
        sample.records("decoy_classifier"), "is_added", lambda row: -degrees[row["id"]]
    )


def test_valuable_node_classifier_is_comparable_to_stored_value_baseline(sample):
    expected = [(node, node in sample.valuable, node % 5 == 0) for node in sample.nodes]
    assert_same_rows(
        sample["valuable_node_classifier"].drop_columns("probability"), expected
    )
    stored_values = dict(sample.sql("SELECT id, stored_value FROM observed_nodes"))
    assert_comparable_to_baseline(
        sample.records("valuable_node_classifier"),
        "valuable_data",
        lambda row: stored_values[row["id"]],
    )


def test_learned_matcher_is_comparable_to_similarity_score_baseline(sample):
    expected = [
        (obs_id, base_id, score, obs_id == base_id, obs_id % 5 == 0)
        for obs_id, base_id, score in sample.pairs
    ]
    assert_same_rows(sample["learned_matcher"].drop_columns("probability"), expected)
    assert_comparable_to_baseline(
        sample.records("learned_matcher"), "is_same", lambda row: row["score"]
    )


def test_walk_embeddings_are_similar_for_adjacent_nodes(sample):
    visits_sql = "SELECT node_id, count(DISTINCT (walk_id, step)) FROM walk_steps WHERE node_id IS NOT NULL GROUP BY 1"
    assert_same_rows(
        sample["walk_embeddings"].drop_columns("embedding"), sample.sql(visits_sql)
    )
    vectors = {
        row["node_id"]: np.array(row["embedding"])
        for row in sample.records("walk_embeddings")
    }
    assert all(
        len(vector) == 16 and vector @ vector == pytest.approx(1)
        for vector in vectors.values()
    )
    adjacent_pairs = sample.sql(
        """SELECT DISTINCT least(a.node_id, b.node_id), greatest(a.node_id, b.node_id)
           FROM walk_steps a JOIN walk_steps b ON a.walk_id = b.walk_id AND a.step::BIGINT + 1 = b.step
           WHERE a.node_id != b.node_id"""
    )
    rng, nodes = random.Random(1), sorted(vectors)
    labeled_scores = [(vectors[a] @ vectors[b], True) for a, b in adjacent_pairs]
    labeled_scores += [
        (vectors[a] @ vectors[b], False)
        for a, b in (rng.sample(nodes, 2) for _ in range(5000))
    ]
    if len(nodes) >= MIN_SAMPLE_SIZE:
        assert brute_force.compute_roc_auc(labeled_scores) >= 0.85


def test_node_anomaly_scores_rank_added_nodes_high(sample):
    nodes = sorted(
        sample.records("node_anomaly_scores"),
        key=lambda row: (-row["anomaly_score"], row["id"]),
    )
    base_ids = sample.ids("SELECT id FROM base_nodes")
    assert [row["rank"] for row in nodes] == list(range(1, len(sample.nodes) + 1))
    if len(nodes) >= MIN_SAMPLE_SIZE:
        assert (
            brute_force.compute_roc_auc(
                (row["anomaly_score"], row["id"] not in base_ids) for row in nodes
            )
            >= 0.8
        )
