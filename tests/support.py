"""Test helpers for building small tables and comparing results."""

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from decoytrail import schemas
from decoytrail.frames import create_local_df
from decoytrail.sources.tables import TABLE_SCHEMAS


def node(node_id: int, *values: float, valuable: bool = False) -> tuple:
    """Build a node row from up to eight values, padding the remaining attributes with the last one."""
    padded = [*values, *[values[-1]] * (8 - len(values))]
    return (node_id, *padded[:7], float(padded[7]), valuable)


def edge(src: int, dst: int, cost: float = 0.5) -> tuple:
    """Build an edge row with a default payload."""
    return (src, dst, 0, 0, 0, None, cost)


def make_timestamp(hours: float = 0, microseconds: int = 0) -> datetime:
    """Return the timestamp at the given offset from 2025-03-03 00:00 UTC."""
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(
        hours=hours, microseconds=microseconds
    )


def make_nodes_df(spark: SparkSession, nodes: Iterable[tuple]) -> DataFrame:
    """Create a nodes DataFrame from node rows."""
    return create_local_df(spark, nodes, schemas.NODES_SCHEMA)


def make_edges_df(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    """Create an edges DataFrame from ``(src, dst)`` or ``(src, dst, cost)`` tuples."""
    return create_local_df(spark, (edge(*pair) for pair in pairs), schemas.EDGES_SCHEMA)


def make_ids_df(
    spark: SparkSession, ids: Iterable[int], column_name: str = "id"
) -> DataFrame:
    """Create a single-column DataFrame of ids."""
    return create_local_df(spark, zip(ids), f"{column_name} BIGINT")


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )
    return sorted(rows, key=_sort_key)


def _sort_key(row: Sequence) -> list:
    """Build a sort key that compares doubles last, so that rounding errors do not change the row order."""
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (type(v).__name__, str(v) if isinstance(v, float | dict | None) else v)
        for v in floats_last
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, comparing doubles with a relative tolerance of 1e-9."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, pa.Table)
        else sorted(map(tuple, expected), key=_sort_key)
    )
    if len(actual_rows) != len(expected_rows):
        actual_counts = Counter(map(repr, actual_rows))
        expected_counts = Counter(map(repr, expected_rows))
        pytest.fail(
            f"surplus {list(actual_counts - expected_counts)[:5]}, missing {list(expected_counts - actual_counts)[:5]}"
        )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=0, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )


@dataclass
class JobMetrics:
    """Input and shuffle metrics aggregated over a group of Spark jobs."""

    read_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    rows_per_task: float = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Aggregate the metrics of the Spark jobs started in the block. The metrics are populated on exit."""
    metrics = JobMetrics()
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(
        status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    ):
        metrics.read_rows += stage.inputRecords()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.rows_per_task = max(
            metrics.rows_per_task, stage.shuffleReadRecords() / max(stage.numTasks(), 1)
        )


def add_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[Sequence] | pa.Table
) -> None:
    """Append one Parquet file to the input table ``table_name`` in ``data_dir``."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection
