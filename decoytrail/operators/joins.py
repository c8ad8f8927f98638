"""Join helpers that stay parallel when the join key is skewed."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, union_by_name
from decoytrail.settings import get_max_narrow_rows, session_setting
from decoytrail.storage.scratch import StagedTable, stage


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. That excludes the most common case, a join adjacent to an
    aggregation on the same key. Adding a copy of the join key gives the join its own partitioning, so the split always
    applies. Spark still broadcasts a small lookup table based on its usual size check.
    """
    key_copy = F.col(on[0])
    return (
        df.withColumn("_key", key_copy)
        .join(lookup_df.withColumn("_key", key_copy), [*on, "_key"], how)
        .drop("_key")
    )


def prefer_shuffled_hash_join(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which AQE uses a shuffled hash join if all partitions of one side are small."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return session_setting(
        spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", advisory_size
    )


def with_membership_flag(df: DataFrame, members: DataFrame, flag_col: str) -> DataFrame:
    """Add the boolean ``flag_col``, true for rows that match a row of ``members`` on all of its columns."""
    flagged_members = members.distinct().withColumn(flag_col, F.lit(True))
    return skew_safe_join(df, flagged_members, members.columns, "left").withColumn(
        flag_col, F.expr(f"{flag_col} IS NOT NULL")
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    n_output_rows: float = math.inf,
) -> DataFrame:
    """Inner join with salting, for keys that may repeat on both sides when every combination is needed.

    AQE only sees input sizes, but here it is a key's output that can overload a task, so the output rows per key are
    counted first. For hot keys, the larger side is salted across shards and the smaller side is replicated to each
    shard. Both inputs are read twice and should be cheap to read. If the total output size is known, pass it as
    ``n_output_rows`` to skip the counting for small joins.
    """
    spark = left.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_shard_rows = get_max_narrow_rows(spark)
    if n_output_rows <= max_shard_rows:
        return left.join(right, list(on))
    keys = union_by_name(
        left.selectExpr(*on, "true AS is_left"),
        right.selectExpr(*on, "false AS is_left"),
    )
    hot_keys = StagedTable(
        aggregate(keys, on, n_left="count_if(is_left)", n_right="count_if(NOT is_left)")
        .selectExpr(
            *on,
            "n_left >= n_right AS _deal_left",
            f"int(least(ceil(double(n_left) * n_right / {max_shard_rows}), {4 * n_partitions})) AS _shards",
        )
        .filter("_shards > 1")
    )
    if not hot_keys.count:
        return left.join(right, list(on))

    def assign_shards(df: DataFrame, salt_condition: str) -> DataFrame:
        # Salting by row id also spreads duplicate rows. Materialize the ids so that task retries get the same salt.
        with_row_ids = stage(df.withColumn("_row", F.monotonically_increasing_id()))
        shards_expr = f"""CASE WHEN _shards IS NULL THEN array(0)
                          WHEN {salt_condition} THEN array(int(pmod(xxhash64(_row), _shards)))
                          ELSE sequence(0, _shards - 1) END"""
        return (
            skew_safe_join(with_row_ids, hot_keys.rows, on, "left")
            .selectExpr(*df.columns, f"explode({shards_expr}) AS _shard")
            .repartition(n_partitions, *on, "_shard")
        )

    right_shards = assign_shards(right, "NOT _deal_left").hint("merge")
    return (
        assign_shards(left, "_deal_left")
        .join(right_shards, [*on, "_shard"])
        .drop("_shard")
    )
