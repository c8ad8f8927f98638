"""Score toxicity using compression distances.

Each window of each text is compressed with two dictionaries, trained on toxic and non-toxic text respectively. A
window is a *hit* if the toxic dictionary compresses it better by a given margin. Labelled documents are used to select
that margin and to fit a logistic regression on hit count and text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, union_by_name
from decoytrail.llm.batches import (
    WordHasher,
    to_python_strings,
    sizes_to_offsets,
    iter_row_slices,
    iter_text_slices,
)
from decoytrail.llm.corpus import (
    ROW_KEY_FIELD,
    drop_rows_by_key,
    row_key,
    sample_per_label,
)
from decoytrail.llm.dictionaries import Dictionaries, WindowCompressor
from decoytrail.operators.joins import skew_safe_join
from decoytrail.settings import SEED
from decoytrail.storage.scratch import StagedTable, stage, tidy

WINDOW_WORDS = 16

# A longer word's prefix also counts as a word, so that a few labels are enough to learn an insult with many variants.
STEM_LENGTH = 6

# Candidate margins for calibration, in bytes saved. One dictionary word saves about 12 bytes.
HIT_MARGINS = (4, 8, 11, 20, 32)

PROFILE_SCHEMA = "n_windows BIGINT, hits ARRAY<BIGINT>"

# Cross-validation folds. For calibration, each sampled text is measured with dictionaries trained on the other folds.
NUM_FOLDS = 3

# Calibration counts documents in log-scale bins of this width, so the number of bins does not grow with the data.
FEATURE_BIN_WIDTH = 1 / 8
L2_PENALTY = 0.1
NEWTON_STEPS = 40


@dataclass(frozen=True)
class ToxicityModel:
    """The compression dictionaries, the hit margin, and the logistic regression weights."""

    dictionaries: Dictionaries
    margin: int
    weights: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score another corpus as ``score_toxicity`` does, in a single pass without a shuffle."""
        return self.score_profiles(_profile_documents(docs, self.dictionaries))

    def score_profiles(self, profiles: DataFrame) -> DataFrame:
        """Score documents from their precomputed window and hit counts."""
        hits = F.col("hits")[HIT_MARGINS.index(self.margin)]
        terms = zip(
            self.weights, _build_features(hits, F.col("n_windows")), strict=True
        )
        score = 1 / (1 + F.exp(-sum(weight * feature for weight, feature in terms)))
        return profiles.select(
            "row_key",
            "row_key.doc_id",
            "n_windows",
            hits.alias("n_hits"),
            score.alias("score"),
        )


class ScoredCorpus(NamedTuple):
    """The scores of a corpus, and the model trained on its labelled subset."""

    scores: DataFrame
    model: ToxicityModel


@tidy
def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 10_000,
    bytes_per_class: int = 8 << 20,
    seed: int = SEED,
) -> ScoredCorpus:
    """Train a model on the labelled documents and predict every document's probability of being toxic.

    The dictionaries are trained on a bounded sample of whole texts. Calibration uses all labelled documents, each
    measured with dictionaries that were not trained on it. Texts are compressed once and never shuffled.

    The scores have ``row_key``, ``doc_id``, ``n_windows``, ``n_hits`` and ``score``, with one row per row of ``docs``,
    including duplicates. Texts are never truncated. A text with no hits, such as a null or empty one, is scored at the
    toxic rate among texts with no hits. With no toxic labels every score is below 0.5, and with no non-toxic labels
    every word in the toxic texts is treated as toxic. Labelled texts may be null, empty or of any length. Other
    columns are ignored regardless of their names, and empty input produces no scores.

    Args:
        docs: The corpus.
        labels: ``doc_id`` and ``toxic`` (0 or 1). Rows with nulls are ignored; conflicting labels resolve to 1.
        rows_per_class: Maximum number of labels per class from which the sample is drawn.
        bytes_per_class: Maximum bytes of text per class in the sample, which is held in driver memory.
        seed: Random seed for sampling.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id)", "int(toxic) != 0 AS label"
    ).dropna()
    labels = stage(aggregate(valid_labels, ["doc_id"], label="max(label)"))
    sample = _sample_training_data(docs, labels, rows_per_class, bytes_per_class, seed)
    dictionaries, out_of_fold_hits = _train_and_cross_validate(sample.toArrow())
    profiles = stage(_profile_documents(docs, dictionaries))

    out_of_fold_df = docs.sparkSession.createDataFrame(
        out_of_fold_hits, "checksum BIGINT, unseen_hits ARRAY<BIGINT>"
    )
    labelled_profiles = (
        skew_safe_join(
            profiles.select("row_key.*", "n_windows", "hits"), labels, ["doc_id"]
        )
        .join(F.broadcast(out_of_fold_df), "checksum", "left")
        .selectExpr("label", "n_windows", "coalesce(unseen_hits, hits) AS hits")
    )
    model = ToxicityModel(dictionaries, *_calibrate(labelled_profiles))
    return ScoredCorpus(model.score_profiles(profiles), model)


def drop_toxic(docs: DataFrame, scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Drop the rows of ``docs`` that score at least ``threshold``, preserving all columns regardless of their names.

    Texts of any length pass through unchanged, and few rows other than the dropped ones are shuffled. Duplicate rows
    are kept or dropped together, rows without a score are kept, and empty input produces empty output.
    """
    return drop_rows_by_key(
        docs,
        StagedTable(
            scores.filter(F.col("score") >= threshold).select("row_key").distinct()
        ),
    )


def create_word_hasher() -> WordHasher:
    """Create the hasher that splits texts into the words used by the dictionaries."""
    return WordHasher(alphanumeric=True, stem_length=STEM_LENGTH)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    hashed_labels = labels.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    sampled_labels = union_by_name(
        *(
            hashed_labels.filter(predicate).orderBy("draw").limit(max_rows)
            for predicate in ("label", "NOT label")
        )
    )
    texts = stage(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )
    distinct_texts = aggregate(
        sample_per_label(texts, max_bytes, seed), ["text"], label="max(label)"
    )
    return distinct_texts.withColumn("checksum", F.xxhash64("text"))


def _train_and_cross_validate(sample: pa.Table) -> tuple[Dictionaries, pa.Table]:
    """Return the dictionaries trained on the full sample, and the out-of-fold hit counts of each text."""
    sample = sample.sort_by("checksum")
    hasher, texts = create_word_hasher(), []
    for text_slice in iter_text_slices(sample["text"].chunks):
        words, offsets = hasher(to_python_strings(text_slice))
        texts += np.split(words, offsets[1:-1])
    checksums = sample["checksum"].to_numpy()
    is_toxic = sample["label"].to_numpy()

    def select_texts(mask: np.ndarray) -> list[np.ndarray]:
        return [texts[row] for row in np.flatnonzero(mask)]

    fold_results = []
    for fold in range(NUM_FOLDS):
        is_held_out = checksums % NUM_FOLDS == fold
        compressor = WindowCompressor(
            Dictionaries.train(
                select_texts(is_toxic & ~is_held_out),
                select_texts(~is_toxic & ~is_held_out),
            ),
            WINDOW_WORDS,
        )
        words = np.concatenate([np.zeros(0, np.uint64), *select_texts(is_held_out)])
        hits = _profile_texts(
            compressor,
            words,
            sizes_to_offsets([len(text) for text in select_texts(is_held_out)]),
        )["hits"]
        fold_results.append(
            pa.table({"checksum": checksums[is_held_out], "unseen_hits": hits})
        )
    return (
        Dictionaries.train(select_texts(is_toxic), select_texts(~is_toxic)),
        pa.concat_tables(fold_results).combine_chunks(),
    )


def _profile_texts(
    compressor: WindowCompressor, words: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Return each text's window count and its hit count for each candidate margin."""
    n_texts = len(offsets) - 1
    savings, text_indices = compressor.savings(words, offsets)
    hits = np.column_stack(
        [
            np.bincount(text_indices[savings >= margin], minlength=n_texts)
            for margin in HIT_MARGINS
        ]
    )
    return {
        "n_windows": pa.array(np.bincount(text_indices, minlength=n_texts)),
        "hits": pa.array(hits.tolist(), pa.list_(pa.int64())),
    }


def _profile_documents(docs: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = create_word_hasher()
        compressor = WindowCompressor(dictionaries, WINDOW_WORDS)
        for batch in iter_row_slices(batches):
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    **_profile_texts(
                        compressor, *hasher(to_python_strings(batch["text"]))
                    ),
                }
            )

    return docs.select(row_key(), "text").mapInArrow(
        profile_batches, f"{ROW_KEY_FIELD}, {PROFILE_SCHEMA}"
    )


def _build_features(hits: Column, n_windows: Column) -> list[Column]:
    """Build the regression features. Length only applies to texts with hits, so all others get the same score."""
    has_hits = (hits > 0).cast("double")
    log_hits, log_windows = (
        F.round(F.log1p(count) / FEATURE_BIN_WIDTH) * FEATURE_BIN_WIDTH
        for count in (hits, n_windows)
    )
    return [F.lit(1.0), has_hits, log_hits, has_hits * log_windows]


def _calibrate(labelled_profiles: DataFrame) -> tuple[int, tuple[float, ...]]:
    """Fit a logistic regression for each candidate margin and return the margin and weights with the lowest loss."""
    hits_by_margin = labelled_profiles.selectExpr(
        "label", "n_windows", "posexplode(hits) AS (choice, n_hits)"
    )
    features = F.array(*_build_features(F.col("n_hits"), F.col("n_windows"))).alias(
        "features"
    )
    bin_counts = hits_by_margin.groupBy("choice", features, "label").count().collect()
    # Two non-toxic pseudo-observations, one with no hits and one with a spurious hit, keep scores low with few labels.
    prior = [
        ([1.0, 0.0, 0.0, 0.0], False, 1),
        ([1.0, 1.0, np.log1p(1), np.log1p(32)], False, 1),
    ]
    fits = {
        margin: _fit_logistic(
            *map(
                np.array,
                zip(
                    *prior,
                    *sorted(
                        row[1:] for row in bin_counts if row.choice == margin_index
                    ),
                ),
            )
        )
        for margin_index, margin in enumerate(HIT_MARGINS)
    }
    best_margin = min(HIT_MARGINS, key=lambda margin: fits[margin][0])
    return best_margin, fits[best_margin][1]


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Minimize the L2-regularized log loss by Newton's method with line search, and return the loss and weights."""

    def compute_loss(weights: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, np.where(labels, -1, 1) * (features @ weights))
            + L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (counts * (probs - labels)) + L2_PENALTY * weights
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step / 4**n_backtracks for n_backtracks in range(5)),
            key=compute_loss,
        )
    return compute_loss(weights), tuple(weights.tolist())
