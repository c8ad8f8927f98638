"""Test toxicity scoring on held-out texts, using invented words as placeholders for insults."""

import random

import numpy as np
import pytest

from decoytrail.frames import create_local_df
from decoytrail.llm.batches import mix64
from decoytrail.llm.dictionaries import Dictionaries, WindowCompressor
from decoytrail.llm.toxicity import (
    WINDOW_WORDS,
    drop_toxic,
    score_toxicity,
    create_word_hasher,
)
from tests.llm.corpora import INSULTS, corpus, replace_random_words, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
N_LABELLED = 400


def is_toxic(doc_id):
    return doc_id % 5 == 0


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        generate_text(rng, rng.randint(30, 200), rng.choice(["en", "de"]))
        for _ in range(600)
    ]
    return [
        (
            doc_id,
            replace_random_words(
                rng, text, rng.choices(INSULTS, k=3 * is_toxic(doc_id))
            ),
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def scored(spark, rows):
    labels = [(doc_id, int(is_toxic(doc_id))) for doc_id in range(N_LABELLED)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    return score_toxicity(
        corpus(spark, rows),
        create_local_df(spark, labels, LABELS_SCHEMA),
        rows_per_class=200,
    )


def test_classifies_held_out_documents(scored):
    scores = dict(collect_sorted_rows(scored.scores.select("doc_id", "score")))
    assert len(scores) == 600 and all(0 <= score <= 1 for score in scores.values())
    assert all(
        (scores[doc_id] >= 0.5) == is_toxic(doc_id) for doc_id in range(N_LABELLED, 600)
    )


def test_detects_insults_at_any_window_position_and_in_unseen_forms(scored):
    words = generate_text(random.Random(2), WINDOW_WORDS - 1).split()
    texts = [
        " ".join([*words[:position], "Blorf!", *words[position:]])
        for position in range(WINDOW_WORDS)
    ]
    compressor = WindowCompressor(scored.model.dictionaries, WINDOW_WORDS)
    savings, doc_indices = compressor.savings(
        *create_word_hasher()([*texts, "dunz", "snargling", " ".join(words)])
    )
    assert doc_indices[savings >= scored.model.margin].tolist() == list(
        range(WINDOW_WORDS + 2)
    )


def test_dictionary_retains_rare_insults_alongside_frequent_ones():
    rng = np.random.default_rng(1)
    frequent_insults, rare_insults, neutral_words = np.split(
        mix64(np.arange(1, 500, dtype=np.uint64)), [10, 110]
    )
    toxic_sample = rng.permutation(
        np.concatenate(
            [
                frequent_insults.repeat(4000),
                rare_insults.repeat(5),
                neutral_words.repeat(10),
            ]
        )
    )
    compressor = WindowCompressor(
        Dictionaries.train([toxic_sample], [rng.choice(neutral_words, 400_000)]),
        WINDOW_WORDS,
    )
    savings, _ = compressor.savings(rare_insults, np.arange(len(rare_insults) + 1))
    assert savings.min() >= 8


@pytest.mark.parametrize("n_words", [1, 2, 50, 20_000])
def test_dictionary_contains_all_toxic_words_across_vocabulary_sizes(n_words):
    word_hashes = mix64(np.arange(1, 2 * n_words + 1, dtype=np.uint64))
    compressor = WindowCompressor(
        Dictionaries.train([word_hashes[:n_words]], []), WINDOW_WORDS
    )
    savings, _ = compressor.savings(word_hashes, np.arange(len(word_hashes) + 1))
    assert savings[:n_words].min() >= 8 > savings[n_words:].max()


def test_trains_on_edge_case_texts_with_only_toxic_labels(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "blorf dunz " * 100_000),
        (4, "blorf"),
        (4, "blorf"),
    ]
    scores_df = score_toxicity(
        corpus(spark, rows),
        create_local_df(spark, [(doc_id, 1) for doc_id in range(1, 5)], LABELS_SCHEMA),
    ).scores
    assert_same_rows(
        scores_df.selectExpr("doc_id", "n_hits"),
        [(1, 0), (2, 0), (3, 12_500), (4, 1), (4, 1)],
    )


def test_scores_edge_case_rows_and_drops_only_toxic_ones(spark, scored):
    rng = random.Random(3)
    long_clean_text = generate_text(rng, 50_000)
    clean = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_clean_text),
        (None, "the ing"),
        (5, "twice"),
        (5, "twice"),
    ]
    toxic = [
        (
            6,
            f"{long_clean_text} {replace_random_words(rng, generate_text(rng, 20_000), INSULTS * 400)}",
        ),
        (5, "blorf " * 40),
    ]
    docs_df = corpus(spark, clean + toxic + [(None, "dunz " * 40)])
    scores_df = scored.model.score(docs_df)
    assert scores_df.count() == 10
    assert (
        len(
            {
                score
                for (score,) in scores_df.filter("doc_id <= 4")
                .select("score")
                .collect()
            }
        )
        == 1
    )
    filtered_df = drop_toxic(docs_df, scores_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean)


@pytest.mark.parametrize(
    ("n_rows", "labels"), [(0, []), (5, []), (5, [(0, 0), (1, 0)])]
)
def test_flags_no_documents_without_toxic_labels(spark, rows, n_rows, labels):
    scores_df = score_toxicity(
        corpus(spark, rows[:n_rows]), create_local_df(spark, labels, LABELS_SCHEMA)
    ).scores
    assert [
        score < 0.5 for (score,) in collect_sorted_rows(scores_df.select("score"))
    ] == [True] * n_rows
