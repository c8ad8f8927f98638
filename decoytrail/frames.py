"""Utilities for building DataFrames and controlling their execution."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from decoytrail.settings import get_max_narrow_rows, session_setting, task_rows

# Target rows per partition. Smaller partitions are not worth the task overhead.
REPARTITION_ROWS = 25_000

# Approximate shuffle size of a row with a few numeric columns.
NARROW_ROW_BYTES = 40


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate(
    input_df: DataFrame, keys: Sequence[str | Column], **columns: str
) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    return input_df.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in columns.items())
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered from 1 in ``place``. Spark also limits before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {limit}")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size and no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, to_arrow_schema(struct)), struct)


def coalesce_by_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce to the number of partitions needed for about ``n_rows`` narrow rows, reducing task and file counts."""
    spark = df.sparkSession
    return df.coalesce(
        max(spark.sparkContext.defaultParallelism, n_rows // task_rows(spark))
    )


def get_partition_count(spark: SparkSession, n_rows: float) -> int:
    """Return the number of partitions that ``spread`` uses for ``n_rows`` rows."""
    return int(
        min(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            n_rows / REPARTITION_ROWS + 1,
        )
    )


def spread(df: DataFrame, n_rows: int, keys: Sequence[str]) -> DataFrame:
    """Repartition about ``n_rows`` small but compute-heavy rows, which AQE would otherwise coalesce by byte size."""
    return df.repartition(get_partition_count(df.sparkSession, n_rows), *keys)


@contextmanager
def bounded_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Limit task size for about ``n_rows`` narrow rows that become wide in a join, so that few fit in one task.

    Within the context, the shuffle partition count scales with the row count, and AQE coalesces and splits partitions
    to the size of one task's narrow rows. Only actions run inside the context are affected, so materialize the result
    before leaving it.
    """
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), n_rows // task_rows(spark)
    )
    task_bytes = task_rows(spark) * NARROW_ROW_BYTES
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", n_tasks),
        session_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", task_bytes
        ),
        session_setting(
            spark,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize",
            task_bytes // 4,
        ),
        session_setting(
            spark,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
            task_bytes,
        ),
    ):
        yield


@contextmanager
def few_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Reduce task launch overhead for hundreds of short, similar stages over about ``n_rows`` narrow rows.

    Within the context, the shuffle partition count is lowered to what the rows need, rounded up to a multiple of the
    core count. Identical stages share their generated code, so the JVM compiles it only once.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil((n_rows + 1) / get_max_narrow_rows(spark) / n_cores)
    with (
        session_setting(
            spark,
            "spark.sql.shuffle.partitions",
            min(n_tasks, get_partition_count(spark, math.inf)),
        ),
        session_setting(spark, "spark.sql.codegen.useIdInClassName", "false"),
    ):
        yield


def explode_range(df: DataFrame, start: str, count: str, output_col: str) -> DataFrame:
    """Repeat each row ``count`` times, numbering the copies in ``output_col`` from ``start``.

    ``start`` and ``count`` are SQL expressions. Long ranges are split into chunks and repartitioned before they are
    exploded, so no single task or array holds a whole range.
    """
    chunks = (
        df.where(f"{count} > 0")
        .selectExpr(
            "*",
            f"{start} + {count} - 1 AS _last",
            f"greatest(ceil(sqrt({count})), 256) AS _stride",
        )
        .selectExpr("*", f"explode(sequence(bigint({start}), _last, _stride)) AS _from")
    )
    return chunks.repartition(*chunks.columns).selectExpr(
        *df.columns,
        f"explode(sequence(_from, least(_from + _stride - 1, _last))) AS {output_col}",
    )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[dict[str, Any]]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the rows of each group on the executors. The caller must check that each group fits in a task.

    With no keys, all rows form one group. Rows are converted from Arrow here because ``applyInPandas`` would cast
    64-bit id columns containing nulls to floats and lose precision.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return _to_arrow_table(
            func(group.to_pandas(integer_object_nulls=True).to_dict("records")),
            arrow_schema,
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def _to_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs in parallel threads to make use of idle executor slots."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
