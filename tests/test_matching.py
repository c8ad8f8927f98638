"""Tests for similarity search, matching and outcome classification against brute-force references."""

import random
from collections import Counter, defaultdict

import pytest

from decoytrail import schemas
from decoytrail.frames import create_local_df, run_concurrently
from decoytrail.operators import matching
from decoytrail.operators.alignment import match_one_to_one
from decoytrail.operators.outcomes import classify, compute_decoy_cover
from decoytrail.operators.prefixes import ASKING, PARTNER, PrefixKeys
from decoytrail.operators.similarity import SetIndex
from decoytrail.plans.matching import approx_similarity_join
from tests import brute_force
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    node,
    make_nodes_df,
    collect_sorted_rows,
)


def make_overlapping_snapshots(seed, n_nodes=70):
    """Return observed and base node rows with value sets of varying size, mostly drawn from a small domain.

    Each snapshot includes a group of exact duplicates and a group of near-duplicates.
    """
    rng = random.Random(seed)

    def make_snapshot(offset):
        value_sets = [
            rng.sample(range(-2, 11), rng.randint(1, 8)) for _ in range(n_nodes)
        ]
        value_sets += [[20, 21, 22, 23, 24, 25, 26, 27]] * rng.randint(6, 12)
        value_sets += [[20, 21, 22, 23, 24, 25, 26, offset + n] for n in range(12)]
        value_sets += [[*range(100 * n, 100 * n + 7), offset] for n in range(1, 6)]
        ids = rng.sample(range(2 * len(value_sets)), len(value_sets))
        return [
            node(n, *values, valuable=rng.random() < 0.4)
            for n, values in zip(ids, value_sets, strict=True)
        ]

    return make_snapshot(1000), make_snapshot(2000)


def group_candidates(pairs):
    candidates = defaultdict(list)
    for obs_id, base_id, score in pairs:
        candidates[obs_id].append((base_id, score))
    return candidates


def test_scores_ignore_field_names_and_deduplicate_values(spark):
    base_rows = [node(n, 1, 2, 3, 4, 5, 6, 7, 8, valuable=True) for n in range(4)]
    observed_rows = [
        node(0, 1, 2, 3, 4, 5, 9, 10, 11, valuable=True),
        node(1, 8, 7, 6, 5, 4, 3, 2, 1, valuable=True),
        node(2, 9, 10, 11, 12, 13, 14, 15, 16),
        node(3, 1, 2, 3, 4, 5, 6, 9, 10, valuable=True),
    ]
    observed_df = make_nodes_df(spark, observed_rows)
    base_df = make_nodes_df(spark, base_rows)
    expected = [(0, 5, 11, 5 / 11), (1, 8, 8, 1.0), (2, 0, 17, 0.0), (3, 6, 10, 0.6)]
    assert_same_rows(matching.score_same_id_pairs(observed_df, base_df), expected)
    assert_same_rows(
        matching.find_best_matches(SetIndex(observed_df, base_df)),
        [(1, 0, 1.0), (3, 0, 0.6)],
    )


def test_score_equal_to_threshold_does_not_match(spark):
    index = SetIndex(
        make_nodes_df(spark, [node(1, 2, 3)]), make_nodes_df(spark, [node(1, 2, 4)])
    )
    assert matching.find_similar_pairs(index).isEmpty()


@pytest.mark.parametrize("threshold", [0, 0.1, 0.25, 1 / 3, 0.49, 0.5, 0.7, 0.95])
def test_similar_sets_always_share_a_prefix_key(threshold):
    rng = random.Random(1)
    for _ in range(3000):
        left, right = (
            sorted(rng.sample(range(12), rng.randint(1, 9))) for _ in range(2)
        )
        if len({*left} & {*right}) / len({*left, *right}) > threshold:
            min_size, max_size = sorted(map(len, (left, right)))
            prefix_keys = PrefixKeys(
                threshold, range(rng.randint(1, min_size), rng.randint(max_size, 9) + 1)
            )
            probe_keys = {
                (bucket, left[-i], left[-j])
                for bucket, i, j in prefix_keys.places(len(left), ASKING)
            }
            assert probe_keys & {
                (bucket, right[-i], right[-j])
                for bucket, i, j in prefix_keys.places(len(right), PARTNER)
            }


def test_long_prefix_finds_sets_sharing_only_smallest_values(spark):
    large_set_df = make_nodes_df(spark, [node(1, 2, 3, 4, 5, 6, 7, 8, 9)])
    small_set_df = make_nodes_df(spark, [node(2, 2, 3, 4, 5)])
    assert collect_sorted_rows(
        matching.find_similar_pairs(SetIndex(large_set_df, small_set_df))
    ) == [(1, 2, 5 / 9)]
    assert collect_sorted_rows(
        matching.find_similar_pairs(SetIndex(small_set_df, large_set_df))
    ) == [(2, 1, 5 / 9)]


def test_approx_join_finds_pairs_sharing_only_smallest_values(spark, tmp_path):
    add_parquet_file(
        tmp_path,
        "observed_nodes",
        [node(n, *range(10 * n, 10 * n + 8)) for n in range(1, 61)],
    )
    add_parquet_file(
        tmp_path,
        "base_nodes",
        [node(n, *range(10 * n, 10 * n + 4)) for n in range(1, 61)],
    )
    assert_same_rows(
        approx_similarity_join(spark, str(tmp_path)),
        [(n, n, 5 / 9) for n in range(1, 61)],
    )


@pytest.mark.parametrize(
    ("threshold", "is_large"),
    [(0, False), (0.3, False), (0.5, False), (0.3, True), (0.5, True), (0.8, True)],
)
def test_search_equals_brute_force(spark, request, threshold, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    observed, base = make_overlapping_snapshots(seed=int(threshold * 10))
    index = SetIndex(
        make_nodes_df(spark, observed), make_nodes_df(spark, base), threshold
    )
    pairs = brute_force.similar_pairs(observed, base, threshold)
    expected_top = [
        (
            obs_id,
            rank,
            base_id,
            score,
            len(candidates),
            Counter(s for _, s in candidates)[score],
        )
        for obs_id, candidates in group_candidates(pairs).items()
        for rank, (base_id, score) in enumerate(candidates[:3], start=1)
    ]
    run_concurrently(
        spark,
        lambda: assert_same_rows(matching.find_similar_pairs(index), pairs),
        lambda: assert_same_rows(
            matching.find_best_matches(index),
            [(o, b, s) for o, rank, b, s, *_ in expected_top if rank == 1],
        ),
        lambda: assert_same_rows(matching.find_top_candidates(index), expected_top),
    )


def test_similarity_clusters_equal_brute_force_on_overlapping_sets(spark, as_if_large):
    nodes, _ = make_overlapping_snapshots(seed=3)
    clusters = defaultdict(set)
    for node_id, label in collect_sorted_rows(
        matching.label_similarity_clusters(make_nodes_df(spark, nodes), 0.6)
    ):
        clusters[label].add(node_id)
    expected = brute_force.weak_components(
        [row[0] for row in nodes], brute_force.similar_pairs(nodes, nodes, 0.6)
    )
    assert set(map(frozenset, clusters.values())) == set(expected.values())


def test_one_to_one_equals_greedy_matching_on_overlapping_sets(spark, as_if_large):
    observed, base = make_overlapping_snapshots(seed=4, n_nodes=30)
    matches_df = match_one_to_one(
        SetIndex(make_nodes_df(spark, observed), make_nodes_df(spark, base))
    )
    assert_same_rows(
        matches_df,
        brute_force.match_greedily(brute_force.similar_pairs(observed, base)),
    )


def test_decoy_cover_equals_brute_force_on_overlapping_sets(spark, as_if_large):
    observed, base = make_overlapping_snapshots(seed=6)
    added_ids = {row[0] for row in observed[::3]}
    pairs = brute_force.similar_pairs(observed, base)
    exposure_counts = Counter(
        candidates[0][0]
        for obs_id, candidates in group_candidates(pairs).items()
        if obs_id not in added_ids
    )
    expected = []
    for base_id in (row[0] for row in base if row[-1]):
        scores = {
            obs_id: score
            for obs_id, candidate_id, score in pairs
            if candidate_id == base_id
        }
        decoy_scores = [scores[obs_id] for obs_id in added_ids & scores.keys()]
        expected.append(
            (
                base_id,
                len(scores),
                len(decoy_scores),
                max(decoy_scores, default=None),
                exposure_counts[base_id],
            )
        )
    changes_df = create_local_df(
        spark,
        [("added", node_id, None) for node_id in added_ids] * 2,
        schemas.NODE_CHANGES_SCHEMA,
    )
    index = SetIndex(make_nodes_df(spark, observed), make_nodes_df(spark, base))
    assert_same_rows(
        compute_decoy_cover(index, make_nodes_df(spark, base), changes_df), expected
    )


def test_classify_treats_added_observed_ids_and_modified_base_ids_as_decoys(spark):
    base_df = make_nodes_df(
        spark, [node(1, 0, valuable=True), node(2, 0, valuable=True), node(3, 0)]
    )
    ids_by_change = {
        "modified": [2, 2, 4],
        "added": [100, 3],
        "Added": [5],
        "removed": [1],
    }
    changes_df = create_local_df(
        spark,
        [(change, n, 1) for change, ids in ids_by_change.items() for n in ids],
        schemas.NODE_CHANGES_SCHEMA,
    )
    pairs_by_outcome = {
        "success": [(1, 1), (4, 1), (5, 1)],
        "failed": [(2, 2), (100, 1)],
        "skipped": [(3, 3)],
    }
    expected = [
        (*pair, outcome)
        for outcome, pairs in pairs_by_outcome.items()
        for pair in pairs
    ]
    matches_df = create_local_df(
        spark, [row[:2] for row in expected], "obs_id BIGINT, base_id BIGINT"
    )
    assert_same_rows(classify(matches_df, base_df, changes_df), expected)
