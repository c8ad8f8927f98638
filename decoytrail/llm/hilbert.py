"""Hilbert curve sort keys that cluster documents with similar tokens."""

import numpy as np

from decoytrail.llm.batches import GOLDEN_GAMMA, mix64

# Token counts are hashed into N_BUCKETS buckets, then projected onto N_AXES axes of AXIS_BITS bits each.
N_BUCKETS = 1024
N_AXES = 6
AXIS_BITS = 10


def document_hilbert_keys(
    token_ids: np.ndarray, offsets: np.ndarray, seed: int
) -> np.ndarray:
    """Compute the Hilbert key of each document. Consecutive ``offsets`` delimit each document's ``token_ids``.

    Each document is represented by the square roots of its hashed token counts, so frequent tokens do not dominate.
    A random sign projection reduces this vector to a few axes. After dividing by the vector's norm, the coordinates
    are approximately normally distributed, so a logistic function spreads them evenly over the grid. All sums are
    over integer values, which makes them reproducible across machines.
    """
    n_documents = len(offsets) - 1
    buckets = (
        mix64(np.arange(int(token_ids.max()) + 1, dtype=np.uint64) + GOLDEN_GAMMA)
        % N_BUCKETS
    ).astype(np.int64)
    flat_indices = (
        np.repeat(np.arange(n_documents) * N_BUCKETS, np.diff(offsets))
        + buckets[token_ids]
    )
    counts = np.bincount(flat_indices, minlength=n_documents * N_BUCKETS).reshape(
        n_documents, N_BUCKETS
    )
    vectors = np.rint(16 * np.sqrt(counts))

    # Each axis has equal numbers of positive and negative signs, so any offset shared by all buckets cancels out.
    random_values = mix64(
        np.arange(N_BUCKETS * N_AXES, dtype=np.uint64)
        + (seed + 2) * GOLDEN_GAMMA % 2**64
    )
    signs = random_values.reshape(N_BUCKETS, N_AXES).argsort(axis=0) % 2 * 2.0 - 1
    projections = (
        vectors @ signs / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    )
    grid_coords = np.minimum(
        2**AXIS_BITS / (1 + np.exp(-1.7 * projections)), 2**AXIS_BITS - 1
    )
    return hilbert_keys(grid_coords.astype(np.int64), AXIS_BITS)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates. The number of axes times ``bits`` must not exceed 63.

    See Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = points.T.copy()
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_set, low_bits_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits now form the Gray code of the Hilbert index.
    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
