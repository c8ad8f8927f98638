"""Test that joins, ordering operators and sketches stay parallel under data skew."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from decoytrail import AuditSettings, settings
from decoytrail.frames import aggregate, create_local_df, explode_range
from decoytrail.operators import bloom
from decoytrail.operators.bloom import join_small_table, anti_join_small_table
from decoytrail.operators.covering import recompute_walks
from decoytrail.operators.joins import many_to_many_join, skew_safe_join
from decoytrail.operators.ordering import (
    OrderedGroups,
    with_row_index,
    compute_order_statistics,
)
from decoytrail.operators.sketches import (
    find_heavy_hitters,
    estimate_coverage_over_time,
    daily_summaries,
)
from decoytrail.operators.walks import MAX_BIGINT_SQL, generate_independent_walks
from decoytrail.storage.scratch import BucketedTable
from tests.support import assert_same_rows, make_ids_df, measured, collect_sorted_rows


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def small_skew_limits(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
        }
    )


def test_independent_and_covering_hop_joins_split_skewed_partitions(
    spark, small_skew_limits
):
    starts_df = spark.range(1, 40_000, 1, 8).selectExpr(
        "xxhash64(id) AS id", "xxhash64(id) AS start_id", "id AS walk_id"
    )
    edges_df = (
        starts_df.select("id")
        .union(spark.range(1))
        .selectExpr("id AS src", "0L AS dst")
    )
    candidates_df = edges_df.selectExpr(
        "src AS node",
        "1L AS n_slots",
        "1L AS n_free",
        "false AS is_hub",
        "bigint(NULL) AS own_claim",
        "array(0L) AS dsts",
        f"array({MAX_BIGINT_SQL}) AS claims",
    )
    for walks_df in (
        generate_independent_walks(edges_df, starts_df, max_length=3),
        recompute_walks(
            starts_df, candidates_df, AuditSettings(max_walk_length=3)
        ).select("walk_id", "path"),
    ):
        assert [path[1:] for _, path in walks_df.collect()] == [[0, 0]] * 39_999
        assert "skew=true" in walks_df._jdf.queryExecution().executedPlan().toString()

    bucketed_df = BucketedTable(
        candidates_df.repartition("node"), ["node"], n_rows=10**9
    ).rows
    walks_df = recompute_walks(
        starts_df,
        bucketed_df,
        AuditSettings(max_walk_length=3),
        busy=candidates_df.filter("node = 0"),
    )
    assert (
        get_max_partition_fraction(walks_df.filter("path = array(start_id, 0L, 0L)"))
        < 0.1
    )


def test_bloom_filter_reduces_shuffle_without_changing_results(
    spark, configure, monkeypatch
):
    configure({settings.TASK_ROWS_KEY: 10, "spark.sql.autoBroadcastJoinThreshold": -1})
    df = spark.range(100_000).selectExpr("int(nullif(id, 7)) AS k", "id")
    keys_df = spark.range(0, 100_000, 100).selectExpr("id AS k")
    with measured(spark) as metrics:
        assert_same_rows(
            join_small_table(df, keys_df, 1000, ["k"]),
            [(n, n) for n in range(0, 100_000, 100)],
        )
        assert_same_rows(
            anti_join_small_table(df, keys_df, 1000).select("id"),
            zip(n for n in range(100_000) if n % 100),
        )
    assert metrics.shuffled_rows < 10_000

    monkeypatch.setattr(bloom, "MAX_WORDS", bloom.PAGE_WORDS)
    oversized_keys_df = spark.range(0, 100_000, 2).selectExpr("id AS k")
    assert_same_rows(
        anti_join_small_table(df, oversized_keys_df, 50_000).select("id"),
        zip(range(1, 100_000, 2)),
    )


def test_skew_safe_join_splits_partitions_between_aggregations_on_join_key(
    spark, small_skew_limits
):
    skewed_df = spark.range(0, 30000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS node", "xxhash64(id) AS payload"
    )
    lookup_df = aggregate(
        spark.range(30000).selectExpr("id AS node"), ["node"], n="count(*)"
    )
    totals_df = aggregate(
        skew_safe_join(skewed_df, lookup_df, ["node"]),
        ["node"],
        n="sum(n)",
        payload="max(payload)",
    ).filter("n > 1")
    assert [row.n for row in totals_df.collect()] == [15000]
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_many_to_many_join_distributes_hot_key_and_preserves_rows(spark, as_if_large):
    left = [(0, n) for n in range(60)] + [(1, 0), (2, 0), (3, 0), (None, 0)]
    right = [(0, 7)] * 200 + [(1, n) for n in range(300)] + [(2, 1), (4, 1), (None, 1)]
    joined_df = many_to_many_join(
        create_local_df(spark, left, "k INT, a INT"),
        create_local_df(spark, right, "k INT, b INT"),
        ["k"],
    )
    assert_same_rows(
        joined_df,
        [
            (k, a, b)
            for k, a in left
            for right_k, b in right
            if k == right_k and k is not None
        ],
    )
    assert get_max_partition_fraction(joined_df) < 0.6


def test_explode_range_distributes_long_range_across_partitions(spark, as_if_large):
    ranges_df = create_local_df(
        spark, [(5, 20000), (-3, 2), (9, 0)], "first BIGINT, n BIGINT"
    )
    numbers_df = explode_range(ranges_df, "first", "n", "number").select("number")
    assert_same_rows(numbers_df, zip([*range(5, 20005), -3, -2]))
    assert get_max_partition_fraction(numbers_df) < 0.5


def test_running_aggregates_span_slices_of_skewed_group(spark, as_if_large):
    rng = random.Random(1)
    groups = {
        key: [rng.randrange(100) for _ in range(size)]
        for key, size in [(1, 7), (2, 300), (3, 40)]
    }
    rows = [
        (key, index, value)
        for key, values in groups.items()
        for index, value in enumerate(values)
    ]
    ordered = OrderedGroups.of(
        create_local_df(spark, rows, "key INT, place INT, value INT"),
        ["key"],
        ["place"],
    )
    assert ordered.sliced.filter("key = 2").select("_slice").distinct().count() > 2
    expected = [
        (k, index, v, sum(groups[k][:index]), max(groups[k][:index], default=None))
        for k, index, v in rows
    ]
    assert_same_rows(
        ordered.with_sum_before("total", "value").with_max_before("top", "value").rows,
        expected,
    )


def test_global_row_index_is_consecutive_across_slices(spark, as_if_large):
    ids = list(accumulate(range(1, 200)))
    indexed_df = with_row_index(make_ids_df(spark, ids), [], [F.desc("id")], "place")
    assert_same_rows(indexed_df.select("place", "id"), enumerate(reversed(ids)))


def test_sketches_are_merged_across_slices(spark, as_if_large):
    log_df = spark.range(40).selectExpr(
        "id AS walk_id", "0 AS step", "id DIV 2 AS node_id", "id * 86400 AS second"
    )
    coverage_df = estimate_coverage_over_time(
        daily_summaries(log_df.withColumn("seen_at", F.timestamp_seconds("second")))
    )
    assert [row[1:] for row in collect_sorted_rows(coverage_df)] == [
        (1, 1, day // 2 + 1) for day in range(40)
    ]


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_heavy_hitter_counts_are_exact_under_any_partitioning(spark, n_partitions):
    dst_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 18 = 1 THEN 2 ELSE -id END AS dst"
    edges_df = spark.range(0, 180_000, 1, n_partitions).selectExpr(dst_expr)
    assert collect_sorted_rows(find_heavy_hitters(edges_df, share=0.05)) == [
        (1, 60_000),
        (2, 10_000),
    ]


def test_order_statistics_handle_duplicates_and_full_bigint_range(spark):
    values = sorted(
        [
            -(2**63),
            2**63 - 1,
            -1,
            0,
            *[5] * 30,
            *range(1000, 400000, 9973),
            2**40,
            2**40 + 1,
        ]
    )
    ranks = range(len(values) + 2)
    assert compute_order_statistics(make_ids_df(spark, values), "id", ranks) == dict(
        enumerate(values, start=1)
    )
    assert compute_order_statistics(make_ids_df(spark, []), "id", [1]) == {}
