"""Read, write and find text files by name, on any file system available to the session."""

import re

from pyspark.sql import DataFrame, SparkSession

from decoytrail.frames import create_local_df
from decoytrail.operators.ordering import with_row_index
from decoytrail.settings import session_setting
from decoytrail.storage import paths
from decoytrail.storage.named_files import build_file_write_df

# By default, Spark launches one listing task per directory, up to 10,000 tasks.
LISTING_TASKS_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_text_files(lines: DataFrame, folder: str) -> None:
    """Write UTF-8 files with LF-terminated lines under ``folder``, overwriting existing files of the same name.

    ``lines`` has the columns ``file`` (a relative path), ``line`` and ``line_no`` (the sort order within a file).
    All lines are computed before any file is written, so a data error leaves existing files unchanged. Tasks then write
    and rename the files in parallel. If that fails, each file is either the complete old or the complete new version.
    """
    # Fix the partition count: AQE coalesces partitions by size, but per-file overhead dominates the cost here.
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encoded_lines = lines.selectExpr(
        "file", "line_no", r"binary(coalesce(line, '') || '\n') AS content"
    )
    sorted_lines = encoded_lines.repartition(n_partitions, "file").sortWithinPartitions(
        "file", "line_no"
    )
    build_file_write_df(
        sorted_lines.selectExpr("*", "true AS note"), folder
    ).write.format("noop").mode("append").save()


def find_files_by_name(spark: SparkSession, folder: str, file_name: str) -> DataFrame:
    """Recursively find non-empty files named ``file_name``, as ``file`` paths relative to ``folder``, which need not exist.

    No files are opened, and large sets of subdirectories are listed in parallel by tasks. A glob in the path would
    instead be expanded on the driver, with one file system call per match.
    """
    if not paths.exists(spark, folder):
        return create_local_df(spark, [], "file STRING")
    reader = spark.read.options(
        recursiveFileLookup=True,
        pathGlobFilter=re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", file_name),
    )
    with session_setting(
        spark, LISTING_TASKS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
    ):
        files = reader.format("binaryFile").load(folder)
    root_path = paths.resolve(spark, folder)[1].toUri().getPath().rstrip("/")
    return files.selectExpr(
        f"substring(regexp_replace(path, '^[^/]*(//[^/]*)?', ''), {len(root_path) + 2}) AS file"
    )


def read_text_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one file as ``(line_no, line)`` rows, numbered from 1. Large files are split across tasks."""
    lines = spark.read.text(path).selectExpr(
        "value AS line",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
    )
    return with_row_index(lines, [], ["block", "place"], "n_before").selectExpr(
        "int(n_before + 1) AS line_no", "line"
    )
