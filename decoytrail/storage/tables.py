"""Output tables: plain Parquet tables written in full, and transactional tables updated through atomic commits."""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decoytrail.frames import top_n_per_group, create_local_df, union_by_name
from decoytrail.settings import get_table_bucket_count
from decoytrail.storage import paths
from decoytrail.storage.key_lookups import SMALL_PAGES, build_key_filter

# Once a bucket has this many parts of one generation, they are compacted into one part of the next. Read and write
# amplification therefore grow only logarithmically with the number of commits.
PARTS_PER_GENERATION = 8

# The generation assigned to a full overwrite. It is never compacted.
WHOLE = 1000


def write_table(
    rows: DataFrame, output: str, name: str, replace: bool = False
) -> DataFrame:
    """Write ``rows`` as the Parquet table ``name`` under ``output`` and read it back.

    Fails if the path already exists. With ``replace``, an existing table is overwritten instead, but only if it was
    itself written with ``replace``, so that a wrong output path cannot destroy unrelated data.
    """
    spark = rows.sparkSession
    path = f"{output}/{name}"
    marker_path = f"{output}/_replaceable/{name}"
    if replace and not paths.exists(spark, marker_path):
        if paths.exists(spark, path):
            raise FileExistsError(
                f"{path} is not the output of an earlier run and will not be replaced"
            )
        paths.create_file(spark, marker_path)
    rows.write.mode("overwrite" if replace else "errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class CommitLog:
    """A log of sequentially numbered commit files, the latest of which lists the active data directories.

    Data is written before the commit file, so a failure at any point leaves either the old or the new state. Nothing is
    overwritten or deleted. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def new_folder(self) -> str:
        """Return a unique name for a data directory."""
        return f"data-{uuid.uuid4().hex}"

    def path(self, data_dir: str) -> str:
        """Return the full path of a data directory."""
        return f"{self._path}/{data_dir}"

    def latest(self) -> dict[str, Any] | None:
        """Return the latest committed state, or ``None`` if there are no commits."""
        n_commits = self._count()
        return (
            json.loads(
                paths.read_small_text_file(self._spark, self._note(n_commits - 1))
            )
            if n_commits
            else None
        )

    def commit(self, state: dict[str, Any]) -> None:
        """Atomically write ``state`` as the next commit."""
        paths.create_text_file_atomically(
            self._spark, self._note(self._count()), json.dumps(state)
        )

    def _note(self, commit_id: int) -> str:
        return f"{self._path}/_commits/{commit_id:012d}.json"

    def _count(self) -> int:
        """Count the commits. Their ids are contiguous, so a binary search avoids listing the directory."""
        upper_bound = 1
        while paths.exists(self._spark, self._note(upper_bound)):
            upper_bound *= 16
        return bisect_left(
            range(upper_bound),
            True,
            key=lambda commit_id: not paths.exists(self._spark, self._note(commit_id)),
        )


class StoredTable:
    """A merge-on-read Parquet table that supports appends or, if it has keys, upserts and deletes.

    Rows are bucketed by a hash of the first key. Each commit adds a *part* containing only the changed rows to every
    affected bucket, and later parts take precedence on read. For idempotent writes, such as from a restarted stream,
    pass an increasing ``batch_id``: batches that are already committed are skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str] = ()
    ) -> None:
        self._spark = spark
        self._log = CommitLog(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._empty = create_local_df(spark, [], schema)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._log.latest() is not None

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the returned DataFrame.

        If ``near`` is given, prune the scan to the buckets and pages that may contain its values of the first key.
        """
        state = self._state()
        buckets, key_filter = state["buckets"], "true"
        if near is not None and buckets:
            lookup_keys = near.select(*self._place(state))
            key_filter = f"_place IS NULL OR {build_key_filter(lookup_keys, '_place')}"
            bucket_ids = {
                str(bucket)
                for (bucket,) in lookup_keys.select("bucket").distinct().collect()
            }
            buckets = {
                bucket: parts
                for bucket, parts in buckets.items()
                if bucket in bucket_ids
            }
        base_df = self._rows(
            (bucket, parts[:1]) for bucket, parts in buckets.items()
        ).filter(key_filter)
        if any(len(parts) > 1 for parts in buckets.values()):
            delta_df = self._newest(
                self._rows(
                    (bucket, parts[1:]) for bucket, parts in buckets.items()
                ).filter(key_filter)
            )
            base_df = union_by_name(
                (
                    base_df.join(delta_df, self._keys, "left_anti")
                    if self._keys
                    else base_df
                ),
                delta_df,
            )
        return base_df.filter("NOT _deleted").select(*self._empty.columns)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(self._state() | {"buckets": {}}, self._marked(rows), WHOLE)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to a table without keys."""
        if self._keys:
            raise ValueError("a table with keys changes by merge, not by append")
        self._change(self._marked(rows), batch_id)

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Insert or replace ``upserts`` and delete the keys in ``deletes``. Keys must be unique across both inputs."""
        if not self._keys:
            raise ValueError("a table without keys changes by append, not by merge")
        tombstones = (
            []
            if deletes is None
            else [deletes.selectExpr(*self._keys, "true AS _deleted")]
        )
        self._change(union_by_name(self._marked(upserts), *tombstones), batch_id)

    def _state(self) -> dict[str, Any]:
        """Return the table state. ``buckets`` lists each bucket's parts as ``[directory, generation]``, oldest first."""
        n_buckets = get_table_bucket_count(self._spark) if self._keys else 1
        return self._log.latest() or {
            "version": 0,
            "batch_id": -1,
            "n_buckets": n_buckets,
            "buckets": {},
        }

    def _place(self, state: dict[str, Any]) -> list[Column]:
        """Return the ``bucket`` column and the sort key ``_place``, a hash of the first key prefixed with the bucket."""
        key = (
            F.col(self._keys[0]).cast(self._empty.schema[self._keys[0]].dataType)
            if self._keys
            else F.lit(0)
        )
        bucket = F.pmod(F.xxhash64(key), F.lit(state["n_buckets"])).alias("bucket")
        return [
            bucket,
            (F.shiftleft(bucket, 40) + F.shiftrightunsigned(F.xxhash64(key), 24)).alias(
                "_place"
            ),
        ]

    def _marked(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*self._empty.columns, "false AS _deleted")

    def _rows(self, bucket_parts: Iterable[tuple[str, list]]) -> DataFrame:
        schema = f"{self._schema}, _deleted BOOLEAN, _version BIGINT, _place BIGINT"
        part_paths = [
            f"{self._log.path(data_dir)}/bucket={bucket}"
            for bucket, parts in bucket_parts
            for data_dir, _ in parts
        ]
        return (
            self._spark.read.schema(schema).parquet(*part_paths)
            if part_paths
            else create_local_df(self._spark, [], schema)
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return (
            top_n_per_group(rows, self._keys, [F.desc("_version")], 1).drop("place")
            if self._keys
            else rows
        )

    def _change(self, rows: DataFrame, batch_id: int | None) -> None:
        state = self._state()
        if batch_id is None:
            self._commit(state, rows, 0)
        elif batch_id > state["batch_id"]:
            self._commit(state | {"batch_id": batch_id}, rows, 0)

    def _commit(self, state: dict[str, Any], rows: DataFrame, generation: int) -> None:
        state["version"] += 1
        buckets, parts_to_compact = state["buckets"], {}
        data_dir, written_buckets = self._write(
            rows.selectExpr("*", f"{state['version']}L AS _version"), state
        )
        for bucket in written_buckets:
            parts = buckets.setdefault(bucket, [])
            parts.append([data_dir, generation])
            if full_generations := [
                gen
                for gen, n in Counter(gen for _, gen in parts).items()
                if n >= PARTS_PER_GENERATION
            ]:
                parts_to_compact[bucket] = [
                    part for part in parts if part[1] <= max(full_generations)
                ]
        if parts_to_compact:
            data_dir, _ = self._write(
                self._newest(self._rows(parts_to_compact.items())), state
            )
            for bucket, parts in parts_to_compact.items():
                buckets[bucket][-len(parts) :] = [[data_dir, parts[0][1] + 1]]
        self._log.commit(state)

    def _write(self, rows: DataFrame, state: dict[str, Any]) -> tuple[str, list[str]]:
        """Write rows to a new data directory and return its name and the buckets written."""
        data_dir = self._log.new_folder()
        bucketed_df = rows.drop("_place").select("*", *self._place(state))
        if self._keys:
            bucketed_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", "_place"
            )
        bucketed_df.write.options(**SMALL_PAGES if self._keys else {}).partitionBy(
            "bucket"
        ).parquet(self._log.path(data_dir))
        file_system, pattern = paths.resolve(
            self._spark, f"{self._log.path(data_dir)}/bucket=*"
        )
        return data_dir, [
            status.getPath().getName().partition("=")[2]
            for status in file_system.globStatus(pattern)
        ]
