"""Test spelling variant grouping against a brute-force comparison of all word pairs."""

import random
from collections import Counter, defaultdict

import pytest

from decoytrail.frames import create_local_df
from decoytrail.llm.spelling import group_spellings, extract_words
from decoytrail.llm.trie_nodes import with_trie_paths
from tests.llm.corpora import corpus, with_colliding_columns
from tests.support import assert_same_rows, collect_sorted_rows


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right, strict=True)) == 1
    shorter, longer = sorted([left, right], key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def group_spellings_brute_force(counts, min_length=5, min_count=3, ratio=2):
    vocabulary = {
        word: count
        for word, count in counts.items()
        if len(word) >= min_length and count >= min_count
    }
    neighbours = {
        word: [other for other in vocabulary if is_one_edit_apart(word, other)]
        for word in vocabulary
    }
    top_neighbours = {
        word: min(others, key=lambda other: (-vocabulary[other], other))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: neighbour
        for word, neighbour in top_neighbours.items()
        if vocabulary[neighbour] >= ratio * vocabulary[word]
    }
    for word, count in vocabulary.items():
        root = word
        while root in parents:
            root = parents[root]
        yield word, parents.get(word), root, count, len(
            neighbours[word]
        ), vocabulary.get(parents.get(word))


def make_occurrences_df(spark, counts):
    return with_colliding_columns(
        create_local_df(spark, zip([*Counter(counts).elements(), None]), "word STRING")
    )


def test_equal_prefixes_share_trie_nodes_across_range_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": 13})
    rng = random.Random(1)
    keys = [
        "",
        *(
            "x" * rng.choice([0, 9])
            + "".join(rng.choices("aé￮😀", k=rng.randint(1, 5)))
            for _ in range(500)
        ),
    ]
    nodes_by_prefix = defaultdict(set)
    for text, path in collect_sorted_rows(
        with_trie_paths(
            create_local_df(spark, zip(keys, keys), "key STRING, text STRING")
        )
    ):
        for length, node_id in zip(range(1, len(text) + 1), path, strict=True):
            nodes_by_prefix[text[:length]].add(node_id)
    assert all(len(node_ids) == 1 for node_ids in nodes_by_prefix.values())
    assert len(set().union(*nodes_by_prefix.values())) == len(nodes_by_prefix)


def test_dense_vocabulary_matches_brute_force(spark, as_if_large):
    rng = random.Random(2)
    words = ("".join(rng.choices("aab￮😀\n", k=rng.randint(0, 6))) for _ in range(900))
    counts = {word: rng.choice([1, 2, 2, 4, 8, 16, 32]) for word in words}
    grouped_df = group_spellings(
        make_occurrences_df(spark, counts), min_length=0, min_count=2
    )
    assert_same_rows(
        grouped_df, group_spellings_brute_force(counts, min_length=0, min_count=2)
    )


def test_handles_ties_chains_doubled_letters_and_long_words(spark):
    long_word = "ab" * 50_000
    counts = {
        "hello": 24,
        "helllo": 12,
        "hellla": 6,
        "hellll": 3,
        "jello": 24,
        "cello": 12,
        "hell": 99,
        "hallo": 2,
    }
    counts |= {"alone": 3, long_word: 6, long_word[:-2] + "b": 3}
    expected = [
        ("hello", None, "hello", 24, 3, None),
        ("jello", None, "jello", 24, 2, None),
        ("cello", "hello", "hello", 12, 2, 24),
        ("helllo", "hello", "hello", 12, 3, 24),
        ("hellla", "helllo", "hello", 6, 2, 12),
        ("hellll", "helllo", "hello", 3, 2, 12),
        ("alone", None, "alone", 3, 0, None),
        (long_word, None, long_word, 6, 1, None),
        (long_word[:-2] + "b", long_word, long_word, 3, 1, 6),
    ]
    assert_same_rows(group_spellings(make_occurrences_df(spark, counts)), expected)


def test_extract_words_lowercases_only_ascii_and_skips_texts_without_letters(spark):
    docs_df = corpus(
        spark,
        [
            (1, "ÉCOLE d'Été×2 KİΩx"),
            (2, None),
            (3, ""),
            (None, "Again"),
            (None, "Again"),
        ],
    )
    expected = [
        (1, "École"),
        (1, "d"),
        (1, "Été×"),
        (1, "x"),
        (None, "again"),
        (None, "again"),
    ]
    assert_same_rows(extract_words(docs_df), expected)


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(spark):
    assert group_spellings(extract_words(corpus(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="ratio"):
        group_spellings(make_occurrences_df(spark, {}), ratio=1)
