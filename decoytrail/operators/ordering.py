"""Row indexes, running aggregates and order statistics for groups of any size.

A standard window function sorts each group in a single task. Here the rows are range-partitioned into evenly sized
*slices*, so a large group spans many of them. Windows are evaluated within each slice, and one carry-over value per
slice accounts for the rows of its first group that fall in earlier slices.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decoytrail.storage.scratch import StagedTable

# Number of bits of the result resolved by each pass of compute_order_statistics.
HISTOGRAM_BITS = 11


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order`` within each group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str | Column]
    n_slices: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
    ) -> "OrderedGroups":
        """Range-partition ``df``. The result is materialized because the bounds are sampled and must stay stable."""
        partitioned = df.repartitionByRange(*keys, *order).selectExpr(
            "*", "spark_partition_id() AS _slice", "0 AS _all"
        )
        staged = StagedTable(partitioned, n_slices="coalesce(max(_slice) + 1, 0)")
        return cls(staged.rows, keys or ["_all"], order, staged["n_slices"])

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added so far."""
        return self.sliced.drop("_slice", "_all")

    def with_sum_before(self, output_col: str, value_expr: str) -> "OrderedGroups":
        """Add the sum of the SQL expression ``value_expr`` over the group's preceding rows, or 0 for the first row."""
        return self._with_running(
            F.sum,
            value_expr,
            -1,
            f"coalesce(_within, 0) + coalesce(_carried, 0) AS {output_col}",
        )

    def with_max_before(self, output_col: str, value_expr: str) -> "OrderedGroups":
        """Add the maximum of ``value_expr`` over the group's preceding rows, or null for the first row."""
        return self._with_running(
            F.max, value_expr, -1, f"greatest(_within, _carried) AS {output_col}"
        )

    def with_union_so_far(self, output_col: str, sketch_col: str) -> "OrderedGroups":
        """Add the union of the HyperLogLog sketches in ``sketch_col`` over the group's current and preceding rows."""
        union_expr = f"hll_union(_within, coalesce(_carried, _within)) AS {output_col}"
        return self._with_running(
            F.hll_union_agg, sketch_col, Window.currentRow, union_expr
        )

    def _with_running(
        self,
        agg_func: Callable[[Column], Column],
        value_expr: str,
        frame_end: int,
        result_expr: str,
    ) -> "OrderedGroups":
        """Add ``result_expr``, which combines the aggregate ``_within`` a slice and that ``_carried`` over to it."""
        partition_cols = [*self.keys, "_slice"]
        agg_col = agg_func(F.expr(value_expr))
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        running = self.sliced.withColumn("_within", agg_col.over(running_window))
        if self.n_slices > 1:
            carry_window = (
                Window.partitionBy(*self.keys)
                .orderBy("_slice")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            # Only the first group in a slice can start in an earlier slice, so this has at most one row per slice.
            carry_overs = (
                self.sliced.groupBy(*partition_cols)
                .agg(agg_col.alias("_part"))
                .withColumns(
                    {
                        "_carried": agg_func(F.col("_part")).over(carry_window),
                        "_n": F.count("*").over(carry_window),
                    }
                )
                .filter("_n > 0")
                .select(*partition_cols, "_carried")
            )
            running = running.join(F.broadcast(carry_overs), partition_cols, "left")
        else:
            running = running.withColumn("_carried", F.lit(None))
        return replace(
            self, sliced=running.selectExpr(*self.sliced.columns, result_expr)
        )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add each row's zero-based index within its group."""
    return OrderedGroups.of(df, keys, order).with_sum_before(output_col, "1").rows


def compute_order_statistics(
    df: DataFrame, column: str, ranks: Iterable[int]
) -> dict[int, int]:
    """Find the exact value at each 1-based rank of an integer column using radix selection instead of a sort.

    Each pass builds a histogram over the next few bits, restricted to the buckets known to contain a result. It
    collects at most ``2 ** HISTOGRAM_BITS`` counts per rank, and six passes resolve any 64-bit value. Out-of-range
    ranks are omitted from the result.
    """
    count, low, high = df.agg(F.count(column), F.min(column), F.max(column)).first()
    valid_ranks = [rank for rank in ranks if 1 <= rank <= count]
    if not valid_ranks:
        return {}
    shift = max(low.bit_length(), high.bit_length()) + 1
    # Maps each rank to the bounds of its bucket and its rank within that bucket.
    search_ranges = {rank: (low, high, rank) for rank in valid_ranks}
    while shift:
        shift = max(shift - HISTOGRAM_BITS, 0)
        bucket_filter = " OR ".join(
            f"{column} BETWEEN {low}L AND {high}L"
            for low, high, _ in search_ranges.values()
        )
        histogram = sorted(
            df.filter(bucket_filter)
            .groupBy(F.shiftright(column, shift))
            .count()
            .collect()
        )
        for rank, (low, high, rank_in_bucket) in search_ranges.items():
            buckets = [
                (bucket, size)
                for bucket, size in histogram
                if low >> shift <= bucket <= high >> shift
            ]
            prefix_sums = list(accumulate((size for _, size in buckets), initial=0))
            index = bisect_left(prefix_sums, rank_in_bucket) - 1
            bucket = buckets[index][0]
            search_ranges[rank] = (
                bucket << shift,
                ((bucket + 1) << shift) - 1,
                rank_in_bucket - prefix_sums[index],
            )
    return {rank: value for rank, (value, _, _) in search_ranges.items()}
