"""Test top-k search with the threshold algorithm against brute-force scoring."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from decoytrail.frames import create_local_df
from decoytrail.llm import threshold_search
from decoytrail.llm.threshold_search import (
    UNSCORED,
    SortedLists,
    quantize_vector,
    top_inner_products,
)
from tests.llm.corpora import with_colliding_columns
from tests.support import assert_same_rows


def table(spark, rows):
    return with_colliding_columns(
        create_local_df(spark, rows, "vec_id BIGINT, vector ARRAY<BIGINT>")
    )


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        neg_scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], start=1)
        )


@pytest.mark.parametrize(("width", "spread"), [(2, 3), (12, 200), (3, 10**9)])
def test_results_match_brute_force_with_many_ties_and_shards(spark, width, spread):
    rng = random.Random(width)
    vectors = [[rng.randint(-spread, spread) for _ in range(width)] for _ in range(400)]
    vectors += [[0] * width, *[[spread] * width] * 200]
    rows = list(zip(rng.sample(range(-999, 999), len(vectors)), vectors, strict=True))
    result_df = top_inner_products(
        table(spark, rows[::4]), table(spark, rows), 5, shard_rows=150, block_rows=100
    )
    assert_same_rows(result_df, brute_force(rows[::4], rows, 5))


def test_search_stops_early_without_missing_ties():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-20, 21, (5000, 2))
    sorted_lists = SortedLists(np.arange(len(vectors)), vectors)
    for query in rng.integers(1, 9, (50, 2)) * rng.choice([-1, 1], (50, 2)):
        [scores], [kth_score], [depth] = sorted_lists.search(
            np.array([-1]), query[None], 5
        )
        exact_scores = vectors @ query
        assert kth_score == np.sort(exact_scores)[-5]
        assert (
            scores[exact_scores >= kth_score] == exact_scores[exact_scores >= kth_score]
        ).all()
        assert depth < 600 and (scores == UNSCORED).mean() > 0.75


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [-1] * 5000),
        (4, [2, 2]),
        (7, [2**60 + 1]),
    ]
    vectors_df = table(
        spark, [*valid_rows, valid_rows[0], (5, None), (6, [9, None]), (None, [9, 9])]
    )
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 9),
        brute_force(valid_rows, valid_rows, 9),
    )
    assert top_inner_products(vectors_df, table(spark, []), 9).isEmpty()
    assert top_inner_products(table(spark, []), vectors_df, 9).isEmpty()


def test_prunes_most_shards_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(2)
    search_calls = []
    original_search = threshold_search._search
    monkeypatch.setattr(
        threshold_search,
        "_search",
        lambda *args: search_calls.append(args[:2]) or original_search(*args),
    )
    vectors = (
        np.tile(rng.normal(size=(6, 32)), (200, 1)) * 100
        + rng.normal(size=(1200, 32)) * 10
    )
    rows = list(enumerate(vectors.astype(int).tolist()))
    result_df = top_inner_products(
        table(spark, rows[::25]), table(spark, rows), 5, shard_rows=60
    )
    assert_same_rows(result_df, brute_force(rows[::25], rows, 5))
    second_pass_probes_df, shard_members_df = search_calls[1]
    assert (
        second_pass_probes_df.count()
        < 0.3
        * len(rows[::25])
        * shard_members_df.select(*threshold_search.SHARD).distinct().count()
    )


def test_searches_large_magnitude_vectors_and_raises_only_on_result_overflow(spark):
    rows = [(0, [1.0, 0.0]), (1, [1e7, 0.0]), (2, [0.5, 3e38]), (3, [-3e38, 0.0])]
    vectors_df = create_local_df(
        spark, rows, "vec_id BIGINT, x ARRAY<FLOAT>"
    ).withColumn("vector", quantize_vector("x", 256))
    query_df = vectors_df.filter("vec_id = 0")
    expected = [(0, 1, 1, 655_360_000_000), (0, 2, 2, 32_768)]
    assert_same_rows(
        top_inner_products(query_df, vectors_df, 2, shard_rows=2), expected
    )
    with pytest.raises(PySparkException, match="exceeds 64 bits"):
        top_inner_products(query_df, vectors_df, 3).collect()


def test_quantization_floors_components_and_nulls_non_finite_values(spark):
    df = create_local_df(
        spark,
        [([0.5, -0.001, 0.999, math.nan, -math.inf, None, 2.0**100],)],
        "x ARRAY<FLOAT>",
    )
    assert df.select(quantize_vector("x", 256)).first()[0] == [
        128,
        -1,
        255,
        None,
        None,
        None,
        2**108,
    ]
