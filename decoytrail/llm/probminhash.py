"""ProbMinHash signatures of weighted word shingles, and the probability Jaccard similarity they estimate.

See Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability) Jaccard similarity" (2020)
and Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of probability distributions" (2018).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from decoytrail.llm.batches import GOLDEN_GAMMA, WordHasher, mix64

# Number of bits in each 64-bit random draw that select the slot. The remaining bits determine the arrival time.
SLOT_BITS = 24


class ShingleBag(NamedTuple):
    """The distinct shingle hashes of a text, sorted in ascending order, and their weights."""

    keys: np.ndarray
    weights: np.ndarray


def build_shingle_bags(
    texts: Sequence[str], hasher: WordHasher, shingle_words: int
) -> list[ShingleBag]:
    """Hash each text's n-grams of ``shingle_words`` words. A shorter text, even an empty one, is a single shingle.

    A shingle that occurs ``n`` times has weight ``1 + ln n``. This sublinear scaling counts repeats without letting one
    heavily repeated line outweigh the rest of the text.
    """
    word_hashes, offsets = hasher(texts)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_words), 0)
    shingle_hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for i in range(shingle_words):
        shingle_hashes = (
            shingle_hashes * GOLDEN_GAMMA + padded[i : i + len(shingle_hashes)]
        )
    shingle_hashes = mix64(shingle_hashes)
    bags = []
    for start, n_words in zip(
        offsets[:-1] + shingle_words * np.arange(len(texts)),
        np.diff(offsets),
        strict=True,
    ):
        keys, counts = np.unique(
            shingle_hashes[start : start + max(n_words - shingle_words + 1, 1)],
            return_counts=True,
        )
        bags.append(ShingleBag(keys, 1 + np.log(counts)))
    return bags


def compute_signatures(
    bags: Sequence[ShingleBag], n_slots: int, seed: int
) -> np.ndarray:
    """Compute a signature of ``n_slots`` shingle hashes for each bag.

    The probability that two signatures match in a slot equals the probability Jaccard similarity of their bags.

    Each shingle generates a Poisson process whose rate is its weight, seeded independently of its bag. Each arrival is
    assigned to a random slot, and each slot keeps the shingle with the earliest arrival. A shingle stops drawing once
    its arrival time passes the latest slot time in its bag, since it can no longer update any slot. As a result, ``n``
    shingles take about ``n + n_slots * ln(n_slots)`` draws.
    """
    bag_indices = np.repeat(np.arange(len(bags)), [len(bag.keys) for bag in bags])
    keys = np.concatenate([bag.keys for bag in bags])
    rates = np.concatenate([bag.weights for bag in bags])
    last_times = np.zeros(len(keys))
    min_times = np.full(len(bags) * n_slots, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    n_drawn = 0
    while len(keys):
        # Short texts have few shingles that each need many arrivals, so later iterations draw several at once.
        draw_indices = np.arange(n_drawn, n_drawn + 1 + n_drawn // 4, dtype=np.uint64)
        bits = mix64(keys + mix64(draw_indices + seed * GOLDEN_GAMMA % 2**64)[:, None])
        interarrival_times = (
            -np.log(((bits >> SLOT_BITS) + 0.5) / 2.0 ** (64 - SLOT_BITS)) / rates
        )
        times = last_times + interarrival_times.cumsum(axis=0)
        slots = bag_indices * n_slots + (
            (bits & 2**SLOT_BITS - 1) * n_slots >> SLOT_BITS
        ).view(np.int64)
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        is_min = min_times[slots] == times
        signatures[slots[is_min]] = np.broadcast_to(keys, is_min.shape)[is_min]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, n_slots).max(axis=1)[bag_indices]
        )
        bag_indices = bag_indices[active]
        keys = keys[active]
        rates = rates[active]
        last_times = times[-1][active]
        n_drawn += len(draw_indices)
    return signatures.reshape(-1, n_slots)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands, and hash each band with its index to a signed integer."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for slots in signatures.reshape(len(signatures), n_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys * GOLDEN_GAMMA + slots)
    return keys.view(np.int64)


def probability_jaccard(left: ShingleBag, right: ShingleBag) -> float:
    """Compute the exact probability Jaccard similarity of two bags.

    For weights ``x`` and ``y``, this is the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.
    With equal weights it reduces to the standard Jaccard index. After sorting by ``x / y``, the maximum is the ``y``
    term for shingles up to ``i`` and the ``x`` term for later ones, so two cumulative sums give all terms.
    """
    right_indices = np.minimum(
        np.searchsorted(right.keys, left.keys), len(right.keys) - 1
    )
    is_shared = right.keys[right_indices] == left.keys
    x = left.weights[is_shared]
    y = right.weights[right_indices[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = left.weights.sum() - x.cumsum()
    y_prefix_sum = right.weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())
