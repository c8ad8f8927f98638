"""Parity signatures: a bitmap filter that prunes dissimilar texts using a few bits per shingle, with no false negatives.

Each shingle flips one bit of its text's signature. Shared shingles cancel out, so the Hamming distance between two
signatures is at most the size of the symmetric difference of their shingle sets. See Sandes, Teodoro and Melo, "Bitmap
filter: speeding up exact set similarity joins with bitwise operations" (2020).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from decoytrail.llm.probminhash import ShingleBag

# At this size, few pairs pass the filter if their similarity is more than 0.015 below a threshold of 0.8.
BITS_PER_SHINGLE = 3

# Tolerance for floating-point error when comparing a similarity with the threshold.
TOLERANCE = 1e-9

SIGNATURE_SCHEMA = "parity BINARY, n_shingles BIGINT, weight DOUBLE"
SIGNATURE_COLUMNS = ["parity", "n_shingles", "weight"]


def build_signature_columns(bags: Sequence[ShingleBag]) -> dict[str, list]:
    """Build the ``SIGNATURE_SCHEMA`` columns. Bitmap widths are powers of two, so they XOR-fold to any shorter width."""
    parities = []
    for bag in bags:
        n_bits = max(1 << (BITS_PER_SHINGLE * len(bag.keys) - 1).bit_length(), 64)
        flip_counts = np.bincount((bag.keys % n_bits).view(np.int64), minlength=n_bits)
        parities.append(np.packbits(flip_counts & 1).tobytes())
    sizes = [len(bag.keys) for bag in bags]
    weights = [bag.weights.sum() for bag in bags]
    return {"parity": parities, "n_shingles": sizes, "weight": weights}


def similarity_upper_bounds(
    signatures: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> Iterator[np.ndarray]:
    """For each row in ``left``, yield upper bounds on its probability Jaccard similarity with the rows in ``right``.

    The Hamming distance and the two set sizes give a lower bound on the number of shingles unique to each text, and
    each shingle has a weight of at least 1. If ``f`` and ``g`` are the remaining fractions of each text's weight, the
    similarity is at most ``1 / (1/f + 1/g - 1)``.
    """
    sizes = signatures["n_shingles"].to_numpy()
    weights = signatures["weight"].to_numpy()
    parities = [
        np.frombuffer(parity, np.uint64) for parity in signatures["parity"].to_pylist()
    ]
    for row, distances in zip(
        left, _hamming_distances(parities, left, right), strict=True
    ):
        size_diff = sizes[row] - sizes[right]
        n_unshared = np.maximum(distances, np.abs(size_diff))
        f = 1 - (n_unshared + size_diff) / 2 / weights[row]
        g = 1 - (n_unshared - size_diff) / 2 / weights[right]
        yield f * g / np.maximum(f + g - f * g, TOLERANCE)


def _hamming_distances(
    parities: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise Hamming distances, XOR-folding each pair to the width of its shorter bitmap."""

    def xor_fold(row: int, width: int) -> np.ndarray:
        return np.bitwise_xor.reduce(parities[row].reshape(-1, width))

    widths = np.array(list(map(len, parities)))
    distances = np.zeros((len(left), len(right)), np.int32)
    for width in sorted(set(widths.tolist())):
        is_wide_enough = widths[right] >= width
        right_bitmaps = np.array(
            [xor_fold(right_row, width) for right_row in right[is_wide_enough]],
            np.uint64,
        ).reshape(-1, width)
        for row in np.flatnonzero(widths[left] >= width):
            distances[row, is_wide_enough] = np.bitwise_count(
                right_bitmaps ^ xor_fold(left[row], width)
            ).sum(axis=1)
    return distances
