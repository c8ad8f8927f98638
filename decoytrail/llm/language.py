"""Language identification using unigram models over a fixed subword vocabulary.

Each language assigns a probability to every subword piece. The likelihood of a text is the product of its piece
probabilities, summed over all segmentations, so no particular tokenization favours a language. Pieces do not cross
word boundaries, so the sum factorizes over words and the forward algorithm runs once per distinct word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate
from decoytrail.llm.batches import iter_row_slices, iter_text_slices
from decoytrail.llm.corpus import sample_per_label
from decoytrail.llm.segmentation import Lattice, Vocabulary, WordScorer, split_words
from decoytrail.settings import SEED
from decoytrail.storage.scratch import stage, tidy

UNDETERMINED = "und"

# Bounds the model size: it stores one probability per piece and language, and every task holds a copy.
MAX_LANGUAGES = 500

# Interpolation weights for smoothing with the average over all languages and with the uniform distribution over pieces.
POOLED_SMOOTHING_WEIGHT = 0.01
UNIFORM_SMOOTHING_WEIGHT = 0.01

# Scoring batch size per task, measured as bytes of text times number of languages.
SCORING_CELLS = 12 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities (one row per piece, one column per language) and document counts per language."""

    vocabulary: Vocabulary
    languages: list[str]
    n_documents: np.ndarray
    probabilities: np.ndarray

    def identify(self, text: str | Column) -> Column:
        """Return a struct column with the most probable language ``lang`` and its posterior probability ``score``.

        The full text is scored without truncation, and no shuffle is needed. Text that is null or has no letters gets
        ``und`` with score 0, as does all text if the model has no languages. Ties go to the first language in sorted
        order. This is a column expression, so duplicate rows, other columns and empty tables are unaffected.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined

        @F.arrow_udf("lang STRING, score DOUBLE")
        def predict_language(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = WordScorer(self.vocabulary, self.probabilities)
            for texts in iter_text_slices(
                text_batches, SCORING_CELLS // max(len(self.languages), 4)
            ):
                log_joint = scorer.of_texts(texts) + np.log(self.n_documents)
                scores = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
                predictions = pa.array(self.languages).take(log_joint.argmax(axis=1))
                yield pa.StructArray.from_arrays(
                    [predictions, scores], ["lang", "score"]
                )

        valid_text = F.make_valid_utf8(text)
        return F.when(
            valid_text.rlike(r"\p{L}"), predict_language(valid_text)
        ).otherwise(undetermined)


@tidy
def fit_languages(
    docs: DataFrame,
    vocabulary: Vocabulary,
    bytes_per_language: int = 16 << 20,
    rounds: int = 3,
    seed: int = SEED,
) -> LanguageModel:
    """Fit piece probabilities for each ``lang`` from ``text``, using expectation maximisation (EM) on the executors.

    Rows with a null language are ignored, and null or empty texts only contribute to their language's prior. Duplicate
    rows are each counted. Input with no languages gives a model that always predicts ``und``. More than
    ``MAX_LANGUAGES`` (500) languages raise an error, because every task holds the model. Other columns are ignored.

    Args:
        docs: Training data.
        vocabulary: Subword vocabulary, which stays fixed during training.
        bytes_per_language: Size limit for the random sample of whole texts used to train each language.
        rounds: Number of EM iterations over the distinct words in the sample.
        seed: Random seed for sampling.
    """
    labelled = docs.selectExpr("string(lang) AS label", "text").filter(
        "label IS NOT NULL"
    )
    doc_counts = dict(
        sorted(labelled.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    piece_counts = np.zeros((len(vocabulary.pieces), len(doc_counts)))
    if doc_counts:
        sample = sample_per_label(labelled, bytes_per_language, seed)
        language_idx = (
            F.array_position(F.lit(list(doc_counts)), F.col("label")) - 1
        ).alias("language")
        word_counts = stage(
            _count_words(
                sample.select(language_idx, F.make_valid_utf8("text").alias("text"))
            )
        )
        for _ in range(rounds):
            piece_counts = _compute_expected_counts(
                word_counts, vocabulary, _smooth_probabilities(piece_counts)
            )
    return LanguageModel(
        vocabulary,
        list(doc_counts),
        np.array(list(doc_counts.values())),
        _smooth_probabilities(piece_counts),
    )


def _count_words(sample: DataFrame) -> DataFrame:
    def count_words_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches):
            words, row_indices = split_words(batch["text"])
            word_table = pa.table(
                {
                    "language": batch["language"].take(row_indices),
                    "word": words.cast(pa.binary()),
                }
            )
            yield from word_table.group_by(
                word_table.column_names, use_threads=False
            ).aggregate([([], "count_all")]).to_batches()

    partial_counts = sample.mapInArrow(
        count_words_per_batch, "language BIGINT, word BINARY, count_all BIGINT"
    )
    return aggregate(partial_counts, ["language", "word"], n="sum(count_all)")


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, probabilities: np.ndarray
) -> np.ndarray:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros_like(probabilities)
        for batch in batches:
            for language_idx in batch["language"].unique().to_pylist():
                language_batch = batch.filter(pc.equal(batch["language"], language_idx))
                lattice = Lattice(vocabulary, language_batch["word"])
                partial_counts[:, language_idx] += lattice.expected_counts(
                    probabilities[:, language_idx], language_batch["n"].to_numpy()
                )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_counts),
                "part": partial_counts[partial_counts != 0],
            }
        )

    sparse_counts = aggregate(
        word_counts.mapInArrow(compute_partial_counts, "cell BIGINT, part DOUBLE"),
        ["cell"],
        n="sum(part)",
    ).toArrow()
    counts = np.zeros_like(probabilities)
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    return counts


def _smooth_probabilities(counts: np.ndarray) -> np.ndarray:
    uniform = 1 / len(counts)
    per_language = (counts + uniform) / (counts.sum(axis=0) + 1)
    pooled = per_language.sum(axis=1, keepdims=True) / max(per_language.shape[1], 1)
    return (
        (1 - POOLED_SMOOTHING_WEIGHT - UNIFORM_SMOOTHING_WEIGHT) * per_language
        + POOLED_SMOOTHING_WEIGHT * pooled
        + UNIFORM_SMOOTHING_WEIGHT * uniform
    )
