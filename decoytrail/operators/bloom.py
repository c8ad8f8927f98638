"""Join a large table to a much smaller key set without shuffling the rows that cannot match.

Small key sets are broadcast directly. For larger ones, a size-bounded Bloom filter is broadcast instead. The filter
only selects candidates for the exact join that follows, so false positives cost time but never change the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, union_by_name
from decoytrail.operators.joins import skew_safe_join
from decoytrail.settings import task_rows

# Gives a false positive rate of about 1 in 200.
BITS_PER_KEY = 16
MOST_PROBES = 5

# Caps the filter at 128 MB. Above 67 million keys, the false positive rate rises.
MAX_WORDS = 1 << 24
PAGE_WORDS = 256


def with_bloom_flag(
    df: DataFrame, keys: DataFrame, n_keys: int, name: str
) -> DataFrame:
    """Add a boolean column ``name``, true for rows matching one of the ``n_keys`` ``keys`` and a few false positives.

    The filter is blocked: all bits of a key fall in one 64-bit word, so a membership test is a single lookup in a
    broadcast table that stores the words in pages.
    """
    n_words = min(
        PAGE_WORDS * math.ceil((n_keys + 1) * BITS_PER_KEY / 64 / PAGE_WORDS), MAX_WORDS
    )
    n_probes = min(32 * n_words // (n_keys + 1) + 1, MOST_PROBES)
    key_sql = ", ".join(f"CAST({column} AS {dtype})" for column, dtype in keys.dtypes)
    word_index_sql = f"pmod(xxhash64(1, {key_sql}), {n_words})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64(2, {key_sql}), {6 * n}) & 63))"
        for n in range(n_probes)
    )

    zero_words = keys.sparkSession.range(n_words).selectExpr(
        "id AS word_no", "0L AS bits"
    )
    masks = zero_words.union(keys.selectExpr(word_index_sql, mask_sql))
    words = aggregate(masks, ["word_no"], bits="bit_or(bits)").selectExpr(
        "*", f"word_no DIV {PAGE_WORDS} AS _page_no"
    )
    pages = aggregate(
        words,
        ["_page_no"],
        _page="sort_array(collect_list(struct(word_no, bits))).bits",
    )
    joined_df = df.join(
        F.broadcast(pages), F.expr(f"_page_no = {word_index_sql} DIV {PAGE_WORDS}")
    )
    might_contain = F.expr(
        f"(~_page[int({word_index_sql} % {PAGE_WORDS})] & ({mask_sql})) = 0"
    )
    return joined_df.withColumn(name, might_contain).drop("_page_no", "_page")


def join_small_table(
    df: DataFrame, small_df: DataFrame, n_rows: int, on: Sequence[str]
) -> DataFrame:
    """Inner join ``df`` with ``small_df``, a materialized table of ``n_rows`` narrow rows."""
    if n_rows <= task_rows(df.sparkSession):
        return df.join(F.broadcast(small_df), list(on))
    candidates = (
        with_bloom_flag(df, small_df.select(*on), n_rows, "_is_suspect")
        .filter("_is_suspect")
        .drop("_is_suspect")
    )
    return skew_safe_join(candidates, small_df, on)


def anti_join_small_table(df: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Anti join ``df`` with ``keys``, a materialized table of ``n_keys`` distinct keys. ``df`` may be scanned twice."""
    if n_keys <= task_rows(df.sparkSession):
        return df.join(F.broadcast(keys), keys.columns, "left_anti")
    flagged_df = with_bloom_flag(df, keys, n_keys, "_is_suspect")
    # Use a left join, because the optimizer would push an anti join down below the Bloom filter.
    joined_df = skew_safe_join(
        flagged_df.filter("_is_suspect"),
        keys.selectExpr("*", "true AS _is_key"),
        keys.columns,
        "left",
    )
    return union_by_name(
        joined_df.filter("_is_key IS NULL"), flagged_df.filter("NOT _is_suspect")
    ).drop("_is_suspect", "_is_key")
