"""Intermediate results, materialized as Parquet under the session's ``spark.checkpoint.dir``.

A materialized table survives executor loss and truncates the lineage. It also gives the optimizer accurate size
statistics, so Spark broadcasts it only when it really is small; estimates propagated through iterative joins do not.
"""

import logging
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, get_partition_count, spread, union_by_name
from decoytrail.settings import get_max_narrow_rows
from decoytrail.storage import paths

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_RUN_ID = uuid.uuid4().hex
_run_folders: set[str] = set()
_scope: ContextVar["Scope | None"] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to the temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this run's scratch directory, which is deleted when the application exits."""
    run_dir = f"{get_shared_folder(spark)}/decoytrail-{_RUN_ID}"
    if run_dir not in _run_folders:
        file_system, hadoop_path = paths.resolve(spark, run_dir)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _run_folders.add(run_dir)
    return f"{run_dir}/{label}-{uuid.uuid4().hex}"


class StagedTable:
    """A materialized DataFrame, together with metrics observed during the write.

    Args:
        df: The DataFrame to materialize.
        **metrics: SQL aggregates over all rows, computed without an extra pass. Read them with ``staged[name]``.
    """

    def __init__(self, df: DataFrame, **metrics: str) -> None:
        self.folder = new_scratch_path(df.sparkSession, "stage")
        self.name = self.folder.rpartition("/")[2]
        observation = Observation()
        metric_exprs = [
            F.expr(f"{sql} AS {name}")
            for name, sql in {"count": "count(*)", **metrics}.items()
        ]
        self.rows = self._store(df.observe(observation, *metric_exprs))
        self._figures = observation.get
        self.count: int = self._figures["count"]
        if (scope := _scope.get()) is not None:
            scope.append(self)

    def __getitem__(self, metric: str) -> Any:
        return self._figures[metric]

    def rows_in(self, spark: SparkSession) -> DataFrame:
        """Read the staged data in another Spark session."""
        return spark.read.schema(self.rows.schema).parquet(self.folder)

    def discard(self) -> None:
        """Delete this table's files. ``rows`` must not be read afterwards."""
        file_system, hadoop_path = paths.resolve(self.rows.sparkSession, self.folder)
        file_system.delete(hadoop_path, True)

    def _store(self, df: DataFrame) -> DataFrame:
        df.write.parquet(self.folder)
        return df.sparkSession.read.schema(df.schema).parquet(self.folder)


class PartitionedTable(StagedTable):
    """A staged table partitioned by a few columns, so that filters on them benefit from partition pruning.

    Args:
        df: The DataFrame to materialize.
        by: Low-cardinality partition columns, since each task writes a file per value. They come last in ``rows``.
    """

    def __init__(self, df: DataFrame, by: Sequence[str]) -> None:
        self._by = list(by)
        super().__init__(df)

    def _store(self, df: DataFrame) -> DataFrame:
        df.write.partitionBy(*self._by).parquet(self.folder)
        return df.sparkSession.read.schema(df.schema).parquet(self.folder)


class BucketedTable(StagedTable):
    """A hash-bucketed staged table, so that a join on its ``keys`` shuffles only the other side.

    Args:
        df: The DataFrame to materialize. For one file per bucket, partition it like ``spread`` or another bucketed table.
        keys: The bucketing columns. They must not be skewed, because a bucket cannot be split.
        n_rows: Determines the bucket count, as in ``spread``. Tables with equal bucket counts join without a shuffle.
        **metrics: See ``StagedTable``.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], n_rows: int, **metrics: str
    ) -> None:
        self.keys, self._n_rows = list(keys), n_rows
        self.n_buckets = get_partition_count(df.sparkSession, n_rows)
        super().__init__(df, **metrics)

    @staticmethod
    def aggregate_for(
        df: DataFrame, keys: Sequence[str], n_rows: int, **columns: str
    ) -> DataFrame:
        """Aggregate by ``keys``, partitioned like a table of ``n_rows``. Only small tables get fewer partitions."""
        is_small = get_partition_count(df.sparkSession, n_rows) < get_partition_count(
            df.sparkSession, math.inf
        )
        return aggregate(spread(df, n_rows, keys) if is_small else df, keys, **columns)

    def aggregate_alike(self, df: DataFrame, **columns: str) -> DataFrame:
        """Aggregate ``df`` by this table's keys, co-partitioned so that joining the two needs no further shuffle."""
        return self.aggregate_for(df, self.keys, self._n_rows, **columns)

    def partner(self, df: DataFrame, n_rows: float) -> DataFrame:
        """Add a hint for a bucketed join with this table. ``df`` must have at most ``n_rows`` narrow rows with unique keys.

        If the rows per bucket fit in a task, use a shuffle hash join to avoid sorting this table; otherwise sort-merge.
        """
        return df.hint(
            "shuffle_hash"
            if n_rows <= self.n_buckets * get_max_narrow_rows(df.sparkSession)
            else "merge"
        )

    def _store(self, df: DataFrame) -> DataFrame:
        # Bucketing metadata comes only from the catalog. The DataFrame retains it, so the entry can be dropped at once.
        spark = df.sparkSession
        table_name = f"spark_catalog.default.decoytrail_{uuid.uuid4().hex}"
        # Ids rarely repeat within a bucket, so Parquet would build dictionaries only to fall back to plain encoding.
        writer = df.write.option("parquet.enable.dictionary", False)
        writer.bucketBy(self.n_buckets, *self.keys).saveAsTable(
            table_name, format="parquet", path=self.folder
        )
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def read_staged_tables(parts: Sequence[StagedTable]) -> DataFrame:
    """Read staged tables that share a schema in a single scan."""
    return (
        parts[0]
        .rows.sparkSession.read.schema(parts[0].rows.schema)
        .parquet(*(part.folder for part in parts))
    )


def stage(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` and return a DataFrame that reads the result."""
    return StagedTable(df).rows


class AppendOnlyTable:
    """Accumulates rows across iterations. Tiered compaction keeps the number of parts in a plan logarithmic."""

    PARTS_PER_MERGE = 4

    def __init__(self) -> None:
        self._generations: list[list[DataFrame]] = []

    def add(self, df: DataFrame) -> None:
        """Append a DataFrame that is already materialized."""
        for parts in self._generations:
            parts.append(df)
            if len(parts) < self.PARTS_PER_MERGE:
                return
            df = stage(union_by_name(*parts))
            parts.clear()
        self._generations.append([df])

    @property
    def rows(self) -> DataFrame:
        """The union of all parts added so far. Requires at least one part."""
        return union_by_name(*(part for parts in self._generations for part in parts))


class Scope(list[StagedTable]):
    """The staged tables to delete when a ``scratch_scope`` exits."""

    def __init__(self, parent: "Scope | None") -> None:
        self._outer = parent

    def keep(self, staged: StagedTable) -> None:
        """Move a table to the enclosing scope, if any, so that it outlives this one."""
        self.remove(staged)
        if self._outer is not None:
            self._outer.append(staged)


@contextmanager
def scratch_scope() -> Iterator[Scope]:
    """Delete the tables staged inside the block on exit, so that loops and streams do not fill the disk.

    Yields the list of tables to delete, which the caller may modify.
    """
    scope = Scope(_scope.get())
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        for staged in scope:
            staged.discard()


def tidy(function: Callable[..., Any]) -> Callable[..., Any]:
    """Decorate a function to delete the tables it staged, except those referenced by its result.

    The result must be a DataFrame, a tuple that may contain DataFrames, or a value that references no table. If the query
    plans do not expose the tables they read, cleanup is deferred to the enclosing scope or to application exit.
    """

    @wraps(function)
    def wrapper(*args: Any, **kwargs: Any) -> Any:
        with scratch_scope() as scope:
            result = function(*args, **kwargs)
            outputs = result if isinstance(result, tuple) else [result]
            for staged in _find_referenced_tables(
                scope, [output for output in outputs if isinstance(output, DataFrame)]
            ):
                scope.keep(staged)
        return result

    return wrapper


def _find_referenced_tables(
    tables: Sequence[StagedTable], dfs: Sequence[DataFrame]
) -> list[StagedTable]:
    """Return the ``tables`` that ``dfs`` may read, or all of them if plan inspection cannot detect every table type."""
    if not tables or not dfs:
        return []
    sample_tables = {type(staged): staged for staged in tables}.values()
    try:
        if all(staged.name in _folders_read(staged.rows) for staged in sample_tables):
            referenced_names = {name for df in dfs for name in _folders_read(df)}
            return [staged for staged in tables if staged.name in referenced_names]
    except Py4JError as error:
        log.debug("a plan could not be inspected: %s", error)
    log.warning(
        "keeping %d scratch tables, because Spark's plans do not show which are still read",
        len(tables),
    )
    return list(tables)


def _folders_read(df: DataFrame) -> Iterator[str]:
    """Yield the names of the directories read by file scans in the analyzed plan and its subqueries."""
    plan = df._jdf.queryExecution().analyzed()
    for subplan in [plan, *_iter_scala_seq(plan.subqueriesAll())]:
        relations = (
            leaf.relation()
            for leaf in _iter_scala_seq(subplan.collectLeaves())
            if leaf.nodeName() == "LogicalRelation"
        )
        for relation in relations:
            if relation.getClass().getSimpleName() == "HadoopFsRelation":
                root_paths = relation.location().rootPaths().mkString("\n")
                yield from (root.rpartition("/")[2] for root in root_paths.split("\n"))


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return map(sequence.apply, range(sequence.size()))
