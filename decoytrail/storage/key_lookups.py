"""Point lookups on large tables without a full scan.

Parquet stores min/max statistics for every page. If a table is sorted by key and has small pages, pushing down an IN
filter on the key lets the reader skip row groups and pages, so it reads only about one page per key.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from decoytrail.settings import session_setting
from decoytrail.storage.scratch import StagedTable

SMALL_PAGES = {
    "parquet.page.row.count.limit": "128",
    "parquet.page.size.row.check.min": "32",
}

# Lookups with more keys than this fall back to a full scan.
MAX_KEYS = 10_000

# Above this threshold, Spark pushes down only the min/max range of an IN list. Much longer lists overflow the stack.
LIST_LENGTH_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"
LIST_LENGTH = 100


class SortedTable(StagedTable):
    """A staged table sorted by the integer column ``key`` to support point lookups."""

    def __init__(self, df: DataFrame, key: str) -> None:
        self._key = key
        # Range-partition on the other columns too, so that a hot key is split across several files.
        range_cols = [key, *(name for name in df.columns if name != key)]
        super().__init__(df.repartitionByRange(*range_cols).sortWithinPartitions(key))

    def read(self, near: DataFrame) -> DataFrame:
        """Return all rows whose key is in ``near``. The result may also contain other rows."""
        return self.rows.filter(build_key_filter(near, self._key))

    def _store(self, df: DataFrame) -> DataFrame:
        df.write.options(**SMALL_PAGES).parquet(self.folder)
        return df.sparkSession.read.schema(df.schema).parquet(self.folder)


def build_key_filter(near: DataFrame, key: str) -> str:
    """Build a SQL predicate matching the ``key`` values in ``near``, or ``true`` if they are non-integer or too many."""
    if dict(near.dtypes)[key] not in ("int", "bigint"):
        return "true"
    values = sorted(
        near.select(key)
        .dropna()
        .distinct()
        .limit(MAX_KEYS + 1)
        .toArrow()[key]
        .to_pylist()
    )
    return _build_in_predicate(key, values) if len(values) <= MAX_KEYS else "true"


def _build_in_predicate(key: str, values: list[int]) -> str:
    if len(values) > LIST_LENGTH:
        mid = len(values) // 2
        return f"({_build_in_predicate(key, values[:mid])} OR {_build_in_predicate(key, values[mid:])})"
    return f"{key} IN ({', '.join(map(str, values))})" if values else "false"


def enable_page_skipping(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which scans push every key from ``build_key_filter`` down to Parquet."""
    return session_setting(
        spark, LIST_LENGTH_KEY, max(int(spark.conf.get(LIST_LENGTH_KEY)), LIST_LENGTH)
    )
