"""Arrow and NumPy helpers for processing batches of text inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Tool = TypeVar("Tool")

# Intermediate arrays use tens of bytes per byte of text, so the slice size determines a Python worker's memory usage.
SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, which also bounds the number of rows in a slice.
ROW_BYTES = 512

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter that lazily calls ``factory`` once per Python worker and shares the result across its tasks.

    A worker reuses its copy of a broadcast value between tasks, so that copy can cache the instance and its state.
    """
    cache = spark.sparkContext.broadcast([])

    def get_instance() -> Tool:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_instance


def iter_slice_bounds(values: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Iterate over ``(start, end)`` ranges of at most ``max_bytes`` plus one string. Strings are never split."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(values)])


def iter_text_slices(
    columns: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split text arrays into slices of bounded size, preserving order."""
    return (
        column[start:end]
        for column in columns
        for start, end in iter_slice_bounds(column, max_bytes)
    )


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices whose ``text`` column is of bounded size, preserving row order."""
    return (
        batch[start:end]
        for batch in batches
        for start, end in iter_slice_bounds(batch["text"], max_bytes)
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [(text or b"").decode(errors="replace") for text in raw]


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    _, offsets, data = (
        values := values.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def bytes_to_arrow(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and its offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on every input bit."""
    values = (values ^ values >> 30) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * SPLITMIX_MULTIPLIERS[1]
    return values ^ values >> 31


class WordHasher:
    """Tokenizes texts into lowercase words and hashes each word to 64 bits.

    A word is a run of non-whitespace characters or, with ``alphanumeric``, a run of letters and digits.
    With ``stem_length``, the hash of any longer word is preceded by a hash of its first ``stem_length`` characters,
    a prefix that inflected forms of a word tend to share.
    """

    def __init__(
        self, alphanumeric: bool = False, stem_length: int | None = None
    ) -> None:
        self._stem_length = stem_length
        characters = np.arange(0x110000, dtype="<u4").view("<U1")
        self._in_word = (
            np.char.isalnum(characters)
            if alphanumeric
            else ~np.char.isspace(characters)
        )

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return all word hashes in order, and the offsets at which each text's words start."""
        lowered = [text.lower() for text in texts]
        code_points = np.frombuffer(f" {' '.join(lowered)} ".encode("utf-32-le"), "<u4")
        is_word_char = self._in_word[code_points]
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        starts = boundaries[::2]
        # Polynomial hash over the whole slice; dividing by the power at a word's start makes it position-independent.
        powers = np.cumprod(np.full(len(code_points), GOLDEN_GAMMA, np.uint64))
        inverse_powers = powers[len(code_points) - 1 - starts] * pow(
            GOLDEN_GAMMA, -len(code_points), 2**64
        )
        hashes = mix64(
            np.add.reduceat(powers * code_points, boundaries)[::2] * inverse_powers
        )
        if self._stem_length:
            long_word_idx = np.flatnonzero(
                boundaries[1::2] - starts > self._stem_length
            )
            stems = code_points[
                starts[long_word_idx, None] + np.arange(self._stem_length)
            ].astype(np.uint64)
            stem_hashes = mix64(
                stems
                @ mix64(np.arange(self._stem_length, dtype=np.uint64) + GOLDEN_GAMMA)
            )
            hashes = np.insert(hashes, long_word_idx, stem_hashes)
            starts = np.insert(starts, long_word_idx, starts[long_word_idx])
        return hashes, np.searchsorted(
            starts, sizes_to_offsets([len(text) + 1 for text in lowered])
        )
