"""Tests for segmentation likelihoods against brute-force enumeration, and for language identification on held-out texts."""

import random
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from decoytrail.llm import segmentation
from decoytrail.llm.corpus import sample_per_label
from decoytrail.llm.language import fit_languages
from decoytrail.llm.segmentation import Lattice, Vocabulary, WordScorer, split_words
from tests.llm.corpora import SYLLABLES, corpus, generate_text
from tests.support import collect_sorted_rows

VOCABULARY = Vocabulary([b" a", b"ab", b"aba", b"ba", b" abab", b"bbb", "é".encode()])
WORDS = [b"ab", b"a", b"ababab", "bébbb".encode(), b"zz", b"abab"]


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            yield from (
                [pieces.index(word[:end]), *rest]
                for rest in enumerate_segmentations(word[end:], pieces)
            )


def compute_reference_log_likelihood(word, piece_probs):
    prefixed, forward = b" " + word, [Decimal(1)]
    for end in range(1, len(prefixed) + 1):
        forward.append(
            sum(
                forward[start] * Decimal(piece_probs.get(prefixed[start:end], 0))
                for start in range(max(end - 9, 0), end)
            )
        )
    return float(forward[-1].ln())


def test_forward_backward_matches_enumeration():
    pieces = VOCABULARY.pieces.to_pylist()
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(pieces)), 3).T
    word_counts = np.arange(1, len(WORDS) + 1)
    likelihoods = []
    piece_counts = np.zeros(len(pieces))
    for word, count in zip(WORDS, word_counts, strict=True):
        paths = [
            (path, probabilities[path].prod(axis=0))
            for path in enumerate_segmentations(b" " + word, pieces)
        ]
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(piece_counts, path, count * prob[0] / likelihoods[-1][0])

    lattice = Lattice(VOCABULARY, pa.array(WORDS))
    assert lattice.log_likelihoods(probabilities) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(probabilities[:, 0], word_counts) == pytest.approx(
        piece_counts
    )


def test_long_word_likelihood_matches_reference():
    pieces = VOCABULARY.pieces.to_pylist()
    probabilities = np.random.default_rng(2).dirichlet(np.ones(len(pieces)))
    word = "".join(random.Random(2).choices("aabbé", k=1000)).encode()
    lattice = Lattice(VOCABULARY, pa.array([b"ab", word]))
    expected = compute_reference_log_likelihood(
        word, dict(zip(pieces, probabilities, strict=True))
    )
    assert lattice.log_likelihoods(probabilities[:, None])[1, 0] == pytest.approx(
        expected, rel=1e-12
    )
    piece_counts = lattice.expected_counts(probabilities, np.array([0, 1]))
    assert piece_counts @ list(map(len, pieces)) == pytest.approx(len(word) + 1)


@pytest.mark.parametrize("n_remembered", [0, 30, 1 << 21])
def test_scores_are_independent_of_cache_state_and_batching(monkeypatch, n_remembered):
    monkeypatch.setattr(segmentation, "REMEMBERED_SCORES", n_remembered)
    probabilities = (
        np.random.default_rng(3).dirichlet(np.ones(len(VOCABULARY.pieces)), 3).T
    )
    rng = random.Random(3)
    scorer = WordScorer(VOCABULARY, probabilities)
    words = ["".join(rng.choices("aabbé", k=rng.randrange(1, 40))) for _ in range(60)]
    batches = [[" ".join(rng.choices(words, k=8)) for _ in range(4)] for _ in range(6)]
    for texts in [*batches, batches[-1], [None, ""], batches[0]]:
        individual_scores = [
            WordScorer(VOCABULARY, probabilities).of_texts(
                pa.array([text], pa.string())
            )
            for text in texts
        ]
        assert np.array_equal(
            scorer.of_texts(pa.array(texts)), np.concatenate(individual_scores)
        )


def test_builds_lattice_only_for_uncached_or_long_words(monkeypatch):
    lattice_inputs = []
    monkeypatch.setattr(
        segmentation,
        "Lattice",
        lambda pieces, words: lattice_inputs.append(words) or Lattice(pieces, words),
    )
    scorer = WordScorer(VOCABULARY, np.full((len(VOCABULARY.pieces), 1), 0.001))
    for text in (f"ab ba {'a' * 99}", "bbb", f"ba {'a' * 99} aba ab"):
        scorer.of_texts(pa.array([text]))
    assert lattice_inputs[-1].to_pylist() == [b"a" * 99, b"aba"]


def test_split_words_lowercases_and_keeps_long_words_intact():
    words, text_indices = split_words(
        pa.array(["Élan, x1Y", None, "", "中" * 1000, "b"])
    )
    assert words.to_pylist() == [
        "élan".encode(),
        b"x",
        b"y",
        "中".encode() * 1000,
        b"b",
    ]
    assert text_indices.tolist() == [0, 0, 0, 3, 4]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 40, language), language)
        for n, language in enumerate([*SYLLABLES] * 15)
    ]
    rows += [
        (None, None, "en"),
        (90, "", "de"),
        (91, generate_text(rng, 500, "ru"), None),
        rows[0],
    ]
    vocabulary = Vocabulary(
        syllable.encode() for syllables in SYLLABLES.values() for syllable in syllables
    )
    return fit_languages(corpus(spark, rows, "lang STRING"), vocabulary, rounds=2)


def predict_languages(spark, model, texts):
    result_df = corpus(spark, enumerate(texts)).select(
        "doc_id", model.identify("text").alias("best")
    )
    return [
        (lang, score)
        for _, lang, score in collect_sorted_rows(result_df.select("doc_id", "best.*"))
    ]


def test_identifies_language_of_held_out_texts(spark, model):
    rng = random.Random(2)
    languages = [*SYLLABLES] * 20
    predictions = predict_languages(
        spark,
        model,
        [generate_text(rng, 6, language).upper() for language in languages],
    )
    assert [lang for lang, _ in predictions] == languages
    assert all(0.9 < score <= 1 for _, score in predictions)
    assert model.probabilities.sum(axis=0) == pytest.approx([1, 1, 1])


def test_scores_match_reference_posteriors(spark, model):
    texts = ["e", "er ge", "einer", "ouверer"]
    pieces = model.vocabulary.pieces.to_pylist()
    unigram_models = [
        dict(zip(pieces, column, strict=True)) for column in model.probabilities.T
    ]
    for text, (lang, score) in zip(
        texts, predict_languages(spark, model, texts), strict=True
    ):
        log_likelihoods = [
            sum(
                compute_reference_log_likelihood(word, probs)
                for word in text.encode().split()
            )
            for probs in unigram_models
        ]
        joint = np.exp(log_likelihoods) * model.n_documents
        assert (lang, score) == (
            model.languages[joint.argmax()],
            pytest.approx(joint.max() / joint.sum()),
        )


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(3)
    long_text = f"{generate_text(rng, 20_000, 'en')} {generate_text(rng, 60_000, 'de')}"
    predictions = predict_languages(
        spark, model, [None, "", " 12 -- 😀 ", long_text, long_text, "по" * 50_000]
    )
    assert predictions == [*[("und", 0.0)] * 3, ("de", 1.0), ("de", 1.0), ("ru", 1.0)]
    assert predict_languages(spark, model, [None]) == [("und", 0.0)]
    assert predict_languages(spark, model, []) == []


def test_languages_without_training_text_tie_and_empty_model_predicts_und(spark):
    tied_model = fit_languages(
        corpus(spark, [(1, None, "b"), (2, "", "a")], "lang STRING"),
        VOCABULARY,
        rounds=1,
    )
    assert predict_languages(spark, tied_model, ["word"]) == [("a", 0.5)]
    assert predict_languages(
        spark, fit_languages(corpus(spark, [], "lang STRING"), VOCABULARY), ["word"]
    ) == [("und", 0.0)]


def test_sample_per_label_respects_byte_limit_and_keeps_all_rare_label_rows(spark):
    df = spark.range(3000).selectExpr(
        "IF(id < 20, 'rare', 'hot') AS label", "lpad(string(id), 10, '-') AS text"
    )
    label_counts = dict(
        sample_per_label(df, max_bytes=2000, seed=1).groupBy("label").count().collect()
    )
    assert label_counts["rare"] == 20 and 170 <= label_counts["hot"] <= 200
