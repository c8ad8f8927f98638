"""Group spelling variants (words at edit distance 1) using a deletion index keyed by pairs of trie nodes.

An index key is a prefix and a suffix, identified by their node ids in the tries of the words and of the reversed
words. A word has a *deletion entry* (``fills`` is true) under a key if exactly one of its characters lies between the
prefix and the suffix, and an *exact entry* if none does. Words with deletion entries under the same key differ by one
substitution, and the word with the exact entry is one deletion away from each of them. Neighbors therefore share a
pair of integers, which avoids string comparisons and hash collisions. They are counted and ranked per key, without
materializing word pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate
from decoytrail.llm.trie_nodes import with_trie_paths
from decoytrail.operators.forests import roots
from decoytrail.operators.joins import skew_safe_join
from decoytrail.operators.ordering import with_row_index
from decoytrail.storage.scratch import stage, tidy

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return one ``(doc_id, word)`` row per match of ``pattern`` in each full text, after lowercasing A to Z.

    Null or empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    lowercased = F.translate("text", ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    words = F.regexp_extract_all(lowercased, F.lit(pattern), 0)
    return docs.select("doc_id", F.explode(words).alias("word"))


@tidy
def group_spellings(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2
) -> DataFrame:
    """Map each word to the more frequent spelling that it is likely a variant of.

    Two words are neighbors if they differ by exactly one inserted, deleted or substituted code point. Returns one row
    per word with:

    * ``word``, its occurrence count ``n`` and its neighbor count ``n_near``;
    * ``form`` and ``form_n``: its most frequent neighbor and that neighbor's count, or null if the count is below
      ``ratio`` times ``n``. Ties are broken by code point order;
    * ``root``: the word reached by following ``form`` transitively, or the word itself if it has no ``form``.

    Null words are ignored, and invalid UTF-8 bytes are replaced with U+FFFD. Every duplicate row counts as an
    occurrence. Words may be of any length, and the cost is linear in that length. Other columns are ignored regardless
    of their names, and an empty input returns an empty result.

    Args:
        occurrences: One row per occurrence of a ``word``, such as the output of ``extract_words``.
        min_length: Words with fewer code points are excluded.
        min_count: Words with fewer occurrences are excluded.
        ratio: Minimum ratio of ``form_n`` to ``n``. Must be greater than 1 so that ``form`` links cannot form a cycle.
    """
    if ratio <= 1:
        raise ValueError(f"ratio must be above 1, got {ratio}")
    counts = aggregate(
        occurrences, [F.make_valid_utf8("word").alias("word")], n="count(*)"
    )
    # Use a single predicate so that Spark checks the length once per distinct word instead of once per occurrence.
    filtered_counts = stage(
        counts.filter(F.when(F.col("n") >= min_count, F.length("word") >= min_length))
    )
    # Assign ids by descending frequency, so the lowest id is the preferred spelling.
    words = stage(with_row_index(filtered_counts, [], [F.desc("n"), "word"], "id"))

    candidate_forms = words.selectExpr("id AS leader", "word AS form", "n AS form_n")
    with_neighbors = words.join(
        _summarize_neighbors(_build_deletion_index(words)), "id", "left"
    ).withColumn("leader", F.coalesce("leader", "id"))
    with_candidates = skew_safe_join(with_neighbors, candidate_forms, ["leader"])
    has_form = F.col("form_n") >= ratio * F.col("n")
    with_forms = stage(
        with_candidates.withColumns(
            {name: F.when(has_form, F.col(name)) for name in candidate_forms.columns}
        )
    )

    root_ids = roots(
        with_forms.filter("leader IS NOT NULL").selectExpr("id", "leader AS parent")
    )
    root_words = skew_safe_join(
        root_ids, words.selectExpr("id AS root", "word AS root_word"), ["root"]
    )
    return with_forms.join(root_words, "id", "left").selectExpr(
        "word",
        "form",
        "coalesce(root_word, word) AS root",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "form_n",
    )


def _build_deletion_index(words: DataFrame) -> DataFrame:
    """Return one ``(prefix, suffix, id, fills, is_repeat)`` row for each deletion entry and exact entry of a word.

    Deleting any character in a run of identical characters produces the same word, so all but the first deletion in a
    run are flagged with ``is_repeat``.
    """
    # Each trie is rooted at its own sentinel character, whose node represents the empty prefix or suffix.
    trie_keys = words.selectExpr(
        "id",
        "stack(2, true, '>' || word, false, '<' || reverse(word)) AS (is_forward, key)",
    )
    paths = with_trie_paths(trie_keys)
    paths_by_word = aggregate(
        paths,
        ["id"],
        prefixes="first(path) FILTER (WHERE is_forward)",
        suffixes="reverse(first(path) FILTER (WHERE NOT is_forward))",
    )
    return (
        paths_by_word.join(
            words.selectExpr("id", "regexp_extract_all(word, '(?s).', 0) AS letters"),
            "id",
        )
        .selectExpr(
            "id", "suffixes", "letters", "posexplode(prefixes) AS (place, prefix)"
        )
        .selectExpr(
            "id",
            "prefix",
            """stack(2, suffixes[place], false, false,
                        get(suffixes, place + 1), true, get(letters, place) <=> get(letters, place - 1))
               AS (suffix, fills, is_repeat)""",
        )
        .filter("suffix IS NOT NULL")
    )


def _summarize_neighbors(deletion_index: DataFrame) -> DataFrame:
    """Return ``n_near`` and ``leader`` (the lowest id among a word and its neighbors) for each word with neighbors.

    Each window partition holds at most one word per alphabet character plus one, regardless of corpus size.
    """
    key_window = "OVER (PARTITION BY prefix, suffix)"
    with_key_stats = deletion_index.selectExpr(
        "*",
        f"min(id) {key_window} AS leader",
        f"count_if(fills) {key_window} AS n_filling",
        f"count_if(is_repeat) {key_window} AS n_repeats",
        f"count_if(NOT fills) {key_window} AS n_closing",
    )
    return aggregate(
        with_key_stats.filter("n_filling + n_closing > 1"),
        ["id"],
        n_near="sum(IF(fills, n_filling - 1 + IF(is_repeat, 0, n_closing), n_filling - n_repeats))",
        leader="min(leader)",
    )
