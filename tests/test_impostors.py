"""Tests that link-based node matching avoids redundant searches and shuffles."""

from collections import Counter

from decoytrail.frames import create_local_df
from decoytrail.operators import matching, similarity
from decoytrail.operators.witnesses import align_by_links
from tests.support import (
    assert_same_rows,
    make_edges_df,
    make_ids_df,
    measured,
    node,
    make_nodes_df,
    collect_sorted_rows,
)


def test_finds_one_to_one_matches_with_a_single_candidate_search(
    spark, as_if_large, monkeypatch
):
    def make_node_rows(offset, cluster_ids):
        return [
            node(n, *range(10 * cluster_id, 10 * cluster_id + 7), offset + n)
            for n, cluster_id in enumerate(cluster_ids)
        ]

    duplicates = [node(n, *range(900, 908)) for n in (50, 51)]
    observed_df = make_nodes_df(
        spark, make_node_rows(1000, [1, 2, 2, 3, 4, *[5] * 6]) + duplicates
    )
    index = similarity.SetIndex(
        observed_df,
        make_nodes_df(
            spark, make_node_rows(2000, [4, 1, 2, 3, 3, *[5] * 6]) + duplicates[:1]
        ),
    )
    pairs = collect_sorted_rows(matching.find_similar_pairs(index).drop("score"))
    obs_match_counts, base_match_counts = map(Counter, zip(*pairs, strict=True))
    expected = [
        (obs_id, base_id)
        for obs_id, base_id in pairs
        if obs_match_counts[obs_id] == base_match_counts[base_id] == 1
    ]

    search_calls = []
    original_candidates = similarity._candidates
    monkeypatch.setattr(
        similarity,
        "_candidates",
        lambda *args: search_calls.append(args) or original_candidates(*args),
    )
    matches_df = matching.find_unambiguous_matches(
        index, create_local_df(spark, pairs, "obs_id BIGINT, base_id BIGINT")
    )
    assert (
        collect_sorted_rows(matches_df.select("obs_id", "base_id"))
        == expected
        == [(0, 1), (4, 0)]
    )
    assert len(search_calls) == 1


def test_edges_between_seeds_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    edges = [(src, dst) for src in range(80) for dst in range(src)] + [
        (80, dst) for dst in range(3)
    ]
    snapshot = make_ids_df(spark, range(81)), make_edges_df(spark, edges)
    seeds_df = create_local_df(
        spark, [(n, n) for n in range(80)], "obs_id BIGINT, base_id BIGINT"
    )
    with measured(spark) as metrics:
        assert_same_rows(
            align_by_links(seeds_df, snapshot, snapshot),
            [(n, n, n // 80) for n in range(81)],
        )
    assert metrics.shuffled_rows < len(edges)
