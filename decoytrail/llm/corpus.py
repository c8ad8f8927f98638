"""Select corpus rows by key, using decisions an operator made on a narrow projection, or by size-bounded sampling."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, create_local_df
from decoytrail.functions.draws import uniform
from decoytrail.operators.bloom import join_small_table, anti_join_small_table
from decoytrail.storage.scratch import StagedTable

ROW_KEY_TYPE = "STRUCT<doc_id: BIGINT, checksum: BIGINT>"
ROW_KEY_FIELD = f"row_key {ROW_KEY_TYPE}"

# Sampling assigns texts to geometrically distributed levels. The fraction above a level halves every this many levels.
LEVELS_PER_HALVING = 16


def row_key(*extra_cols: str) -> Column:
    """Build ``row_key`` from ``doc_id`` and a checksum of ``text`` and ``extra_cols``, to disambiguate duplicate ids."""
    # Match the nullable type of a stored key, so joins need no cast and can reuse an earlier shuffle on this key.
    return (
        F.struct("doc_id", F.xxhash64("text", *extra_cols))
        .cast(ROW_KEY_TYPE)
        .alias("row_key")
    )


def fetch_rows(docs: DataFrame, selected: DataFrame, key: Column) -> DataFrame:
    """Add a ``row`` struct to ``selected`` with all columns of one ``docs`` row whose ``key`` equals its ``row_key``.

    Intended for selecting most of the corpus: all rows are shuffled once, and deduplicated by key beforehand.
    """
    keyed_docs = docs.select(
        key.alias("row_key"), F.struct("*").alias("row")
    ).dropDuplicates(["row_key"])
    return selected.join(keyed_docs, "row_key")


def drop_rows_by_key(docs: DataFrame, keys: StagedTable) -> DataFrame:
    """Anti-join ``docs`` against the distinct ``keys`` on ``row_key``. Few non-matching rows are ever shuffled."""
    return anti_join_small_table(
        _to_keyed_rows(docs), keys.rows.select("row_key"), keys.count
    ).select("row.*")


def deduplicate_groups(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep one row per duplicate group. ``members`` has ``row_key`` and ``kept`` for every row in a multi-row group.

    All other rows pass through without a shuffle. Exact duplicates of a kept row are reduced to one.
    """
    decisions = aggregate(members, ["row_key"], kept="any(kept)", n_rows="count(*)")
    duplicate_keys = StagedTable(
        decisions.filter("NOT kept OR n_rows > 1"), n_repeated="count_if(kept)"
    )
    if not duplicate_keys["n_repeated"]:
        return drop_rows_by_key(docs, duplicate_keys)
    exact_duplicates = join_small_table(
        _to_keyed_rows(docs),
        duplicate_keys.rows.filter("kept"),
        duplicate_keys["n_repeated"],
        ["row_key"],
    )
    return drop_rows_by_key(docs, duplicate_keys).union(
        exact_duplicates.dropDuplicates(["row_key"]).select("row.*")
    )


def _to_keyed_rows(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), F.struct("*").alias("row"))


def sample_per_label(df: DataFrame, max_bytes: int, seed: int) -> DataFrame:
    """Randomly sample whole rows, up to ``max_bytes`` of ``text`` per value of a low-cardinality ``label`` column.

    Each row is assigned a level by hashing its text, with higher levels exponentially rarer. One pass sums the bytes
    per level (fewer than a thousand sums per label), then levels that fit the budget are selected greedily from the
    top. No text is shuffled, and a label with less than ``max_bytes`` of text keeps all of it.
    """
    level_expr = F.expr(
        f"int(-{LEVELS_PER_HALVING} * log2({uniform(f'xxhash64({seed}, text)')}))"
    )
    leveled_df = df.filter("label IS NOT NULL AND text != ''").withColumn(
        "level", level_expr
    )
    level_sizes = (
        leveled_df.groupBy("level", "label")
        .agg(F.sum(F.octet_length("text")))
        .collect()
    )
    bytes_by_label, selected_levels = Counter(), []
    for level, label, n_bytes in sorted(level_sizes, reverse=True):
        if bytes_by_label[label] + n_bytes <= max_bytes:
            bytes_by_label[label] += n_bytes
            selected_levels.append((level, label))
    schema = f"level INT, label {df.schema['label'].dataType.simpleString()}"
    levels_df = F.broadcast(create_local_df(df.sparkSession, selected_levels, schema))
    return leveled_df.join(levels_df, ["level", "label"], "left_semi").select(
        *df.columns
    )
