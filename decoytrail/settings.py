"""Audit settings and the size thresholds used to select execution strategies."""

import json
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

MAX_WALK_LENGTH = 10
COVERAGE_TARGET = 0.9
COVERAGE_PERCENTS = tuple(range(10, 101, 10))
SIMILARITY_THRESHOLD = 0.5
SEED = 42
REPORT_NAME = "attacks.txt"

TASK_ROWS_KEY = "spark.decoytrail.taskRows"
HUB_LINKS_KEY = "spark.decoytrail.hubLinks"
CROWD_SIZE_KEY = "spark.decoytrail.crowdSize"
TABLE_BUCKETS_KEY = "spark.decoytrail.tableBuckets"

_lock = threading.Lock()
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str] = {}


@dataclass(frozen=True)
class AuditSettings:
    """Configurable parameters of an audit.

    Attributes:
        max_walk_length: Maximum number of nodes in a walk, including the start node and repeat visits.
        coverage: Fraction of the observed nodes that must be matched and visited before the audit stops.
        threshold: Jaccard similarity that a pair of nodes must exceed to be a match.
        seed: Random seed. Sampling is deterministic regardless of input order and partitioning.
        report_name: File name of the text report.
    """

    max_walk_length: int = MAX_WALK_LENGTH
    coverage: float = COVERAGE_TARGET
    threshold: float = SIMILARITY_THRESHOLD
    seed: int = SEED
    report_name: str = REPORT_NAME

    def __post_init__(self) -> None:
        if self.max_walk_length < 1:
            raise ValueError(
                f"max_walk_length must be at least 1, got {self.max_walk_length}"
            )
        if not 0 <= self.coverage <= 1:
            raise ValueError(f"coverage must be between 0 and 1, got {self.coverage}")
        if not 0 <= self.threshold < 1:
            raise ValueError(
                f"threshold must be at least 0 and below 1, got {self.threshold}"
            )
        if not self.report_name or "/" in self.report_name:
            raise ValueError(
                f"report_name must be a plain file name, got {self.report_name!r}"
            )

    def to_json(self) -> str:
        """Serialize the settings to JSON, to be stored with the results they produced."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> "AuditSettings":
        """Deserialize settings from the output of ``to_json``."""
        return cls(**json.loads(json_str))


DEFAULT_SETTINGS = AuditSettings()
HALF_COVERAGE_SETTINGS = AuditSettings(coverage=0.5)


def task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that a task may hold in memory. Larger groups are processed with joins."""
    return int(spark.conf.get(TASK_ROWS_KEY, "100000"))


def get_max_narrow_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows (a few numeric columns) to broadcast or to join per key in one task."""
    return 10 * task_rows(spark)


def hub_links(spark: SparkSession) -> int:
    """Return the maximum number of outgoing edges stored in one adjacency list row.

    Nodes with a higher out-degree are hubs, whose next hops are resolved with joins.
    """
    return int(spark.conf.get(HUB_LINKS_KEY, "2000"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of sets per similarity key to compare pairwise with the other side of the join."""
    return int(spark.conf.get(CROWD_SIZE_KEY, "100"))


def get_table_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for new tables, which are bucketed by their first key column.

    An update touches only the buckets that contain changed keys.
    """
    return int(
        spark.conf.get(
            TABLE_BUCKETS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
        )
    )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: int | str) -> Iterator[None]:
    """Temporarily override a Spark config value.

    If overrides of the same key overlap across threads, the first sets the value and the last to exit restores it.
    """
    with _lock:
        if not _override_ref_counts[spark, key]:
            _original_conf_values[spark, key] = spark.conf.get(key)
            spark.conf.set(key, value)
        _override_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _lock:
            _override_ref_counts[spark, key] -= 1
            if not _override_ref_counts[spark, key]:
                spark.conf.set(key, _original_conf_values.pop((spark, key)))
