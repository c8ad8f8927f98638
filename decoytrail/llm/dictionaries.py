"""Train zstandard dictionaries on toxic and ordinary text, and measure the bytes saved by the toxic dictionary.

Dictionaries trained on the raw text of the two classes differ mostly by chance, which masks the few words that make
a text toxic. Three steps remove this noise. Every word is encoded as a 16-byte code, so only whole words match and all
have equal weight. The toxic dictionary is trained on toxic text without the words that are about as frequent in
ordinary text. Finally, it is concatenated with the ordinary dictionary, so ordinary words cost the same under both.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard

from decoytrail.llm.batches import GOLDEN_GAMMA, mix64

CODE_BYTES = 16
DICTIONARY_BYTES = 1 << 16

# Number of words per training sample, and size in bytes of the segments that the trainer selects.
TRAINING_PIECE_WORDS = 64
TRAINING_SEGMENT_BYTES = 64

# The trainer needs roughly a dictionary's size of input, so it is padded with this many words repeated from the start.
REREAD_WORDS = DICTIONARY_BYTES // CODE_BYTES

# A word indicates toxicity if its toxic-to-ordinary frequency ratio exceeds the first threshold, and the
# log-likelihood ratio supporting that exceeds the second.
INDICATIVE_MIN_RATIO = 3.0
INDICATIVE_MIN_EVIDENCE = 3.5

# Lower levels skip ahead in non-repetitive data and would miss an isolated dictionary word.
COMPRESSION_LEVEL = 5


class Dictionaries(NamedTuple):
    """Raw contents of the two dictionaries. A class with no training text has an empty dictionary."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls, toxic_texts: Sequence[np.ndarray], ordinary_texts: Sequence[np.ndarray]
    ) -> "Dictionaries":
        """Train both dictionaries. Each text is given as an array of word hashes."""
        toxic_words, ordinary_words = (
            np.concatenate([np.zeros(0, np.uint64), *texts])
            for texts in (toxic_texts, ordinary_texts)
        )
        indicative_words = toxic_words[
            np.isin(toxic_words, _find_indicative_words(toxic_words, ordinary_words))
        ]
        return cls(
            _add_missing_words(_train_dictionary(indicative_words), indicative_words),
            _train_dictionary(ordinary_words),
        )


class WindowCompressor:
    """Compresses consecutive windows of words with each of the two dictionaries."""

    def __init__(self, dictionaries: Dictionaries, window_words: int) -> None:
        self._window_words = window_words
        self._toxic = _build_compressor(dictionaries.toxic + dictionaries.ordinary)
        self._ordinary = _build_compressor(dictionaries.ordinary)

    def savings(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved by the toxic dictionary for each window, and the index of each window's text."""
        codes = _encode_words(words)
        window_bytes = self._window_words * CODE_BYTES
        windows = (
            codes[start : min(start + window_bytes, text_end)]
            for text_start, text_end in pairwise((offsets * CODE_BYTES).tolist())
            for start in range(text_start, text_end, window_bytes)
        )
        # Pad each window: zstd does not search the last bytes for matches, and stores barely compressible input raw.
        padding = bytes(2 * CODE_BYTES)
        compress_ordinary = self._ordinary.compress
        compress_toxic = self._toxic.compress
        bytes_saved = [
            len(compress_ordinary(padded := window + padding))
            - len(compress_toxic(padded))
            for window in windows
        ]
        n_windows = -(np.diff(offsets) // -self._window_words)
        return np.array(bytes_saved, np.int64), np.repeat(
            np.arange(len(n_windows)), n_windows
        )


def _encode_words(words: np.ndarray) -> bytes:
    return np.column_stack([words, mix64(words)]).astype("<u8", copy=False).tobytes()


def _distinct_context_occurrences(words: np.ndarray) -> np.ndarray:
    """Return the center word of each distinct trigram, sorted, so that duplicated passages count only once."""
    trigram_hashes = (
        np.roll(words, 1) * GOLDEN_GAMMA + words
    ) * GOLDEN_GAMMA + np.roll(words, -1)
    return np.sort(words[np.unique(trigram_hashes, return_index=True)[1]])


def _find_indicative_words(
    toxic_words: np.ndarray, ordinary_words: np.ndarray
) -> np.ndarray:
    if not len(toxic_words) or not len(ordinary_words):
        return toxic_words
    toxic_occurrences = _distinct_context_occurrences(toxic_words)
    ordinary_occurrences = _distinct_context_occurrences(ordinary_words)
    vocab, n_toxic = np.unique(toxic_occurrences, return_counts=True)
    n_ordinary = np.searchsorted(
        ordinary_occurrences, vocab, side="right"
    ) - np.searchsorted(ordinary_occurrences, vocab)
    min_toxic_fraction = (
        INDICATIVE_MIN_RATIO
        * len(toxic_occurrences)
        / (INDICATIVE_MIN_RATIO * len(toxic_occurrences) + len(ordinary_occurrences))
    )
    n_total = n_toxic + n_ordinary
    log_likelihood_ratio = n_toxic * np.log(n_toxic / n_total / min_toxic_fraction)
    log_likelihood_ratio += n_ordinary * np.log(
        np.maximum(n_ordinary, 1) / n_total / (1 - min_toxic_fraction)
    )
    return vocab[
        (n_toxic > min_toxic_fraction * n_total)
        & (log_likelihood_ratio > INDICATIVE_MIN_EVIDENCE)
    ]


def _train_dictionary(words: np.ndarray) -> bytes:
    """Train a zstandard dictionary on all of ``words``, regardless of input size."""
    if not len(words):
        return b""
    codes = _encode_words(np.resize(words, len(words) + REREAD_WORDS))
    sample_bytes = TRAINING_PIECE_WORDS * CODE_BYTES
    samples = [
        codes[start : start + sample_bytes]
        for start in range(0, len(codes), sample_bytes)
    ]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=TRAINING_SEGMENT_BYTES, d=8, split_point=1.0
    ).as_bytes()


def _add_missing_words(dictionary: bytes, words: np.ndarray) -> bytes:
    """Append any words missing from the dictionary, since the trainer favors frequent segments."""
    return dictionary + b"".join(
        code
        for code in map(_encode_words, np.unique(words)[:, None])
        if code not in dictionary
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor whose window and match tables cover the entire dictionary."""
    window_log = max(len(content) + DICTIONARY_BYTES, 2 * DICTIONARY_BYTES).bit_length()
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        strategy=zstandard.STRATEGY_LAZY,
        search_log=3,
        min_match=6,
        hash_log=window_log,
        chain_log=17,
        window_log=window_log,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + bytes(CODE_BYTES), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
