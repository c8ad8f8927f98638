"""Encode whole texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from decoytrail.llm.batches import (
    to_python_strings,
    bytes_to_arrow,
    flatten_to_bytes,
    cache_per_worker,
)

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

# Entry limit and maximum key size of each worker's fragment cache, which uses about 40 MB when full.
MEMO_ENTRIES = 300_000
MEMO_KEY_BYTES = 15

# A separator byte that never occurs in UTF-8, so no BPE merge crosses it, and the number of words joined per call.
BARRIER = "\xff"
WORDS_PER_CALL = 32

# Byte-level vocabularies map these bytes to the same code points, and all others to code points starting at U+0100.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# UTF-8 lead bytes of the non-ASCII whitespace characters.
WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_VARIABLE], file_name)


@dataclass(frozen=True)
class Tokenization:
    """A tokenizer definition and its EOS id. It is serialized with each task, so executors do not need the file.

    Attributes:
        definition: The tokenizer as JSON.
        end_id: The EOS token id, appended to every document.
        id_type: The smallest unsigned little-endian dtype that fits every id.
        by_words: Whether words can be encoded independently.
    """

    definition: str
    end_id: int
    id_type: np.dtype
    by_words: bool

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Tokenization":
        """Load a tokenizer file, ignoring its truncation and padding settings."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        max_id = max(end_id, *tokenizer.get_vocab().values())
        id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        return cls(
            tokenizer.to_str(), end_id, id_type, _supports_wordwise_encoding(tokenizer)
        )


def encoder_per_worker(
    spark: SparkSession, tokenization: Tokenization
) -> Callable[[], "Encoder"]:
    """Return a getter for an encoder that is reused across consecutive tasks on the same Python worker."""
    return cache_per_worker(spark, lambda: Encoder(tokenization))


class BoundedCache:
    """Memoizes a batch function for short byte strings. The cache is cleared when it reaches ``MEMO_ENTRIES``."""

    def __init__(self, func: Callable[[pa.Array], pa.Array]) -> None:
        self._function = func
        self._known: dict[bytes, bytes] = {}

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return the value for each key, passing only the deduplicated cache misses to the function."""
        if len(self._known) >= MEMO_ENTRIES:
            self._known.clear()
        dict_encoded = keys.dictionary_encode()
        distinct_keys = dict_encoded.dictionary
        values = pa.array(
            [*map(self._known.get, distinct_keys.to_numpy(zero_copy_only=False))],
            pa.large_binary(),
        )
        misses = distinct_keys.filter(values.is_null())
        computed = self._function(misses)
        new_entries = zip(
            misses.to_numpy(zero_copy_only=False),
            computed.to_numpy(zero_copy_only=False),
            strict=True,
        )
        self._known.update(
            (key, value) for key, value in new_entries if len(key) <= MEMO_KEY_BYTES
        )
        return pc.replace_with_mask(values, values.is_null(), computed).take(
            dict_encoded.indices
        )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, followed by the EOS id.

    A byte-level tokenizer never merges across words, and most words in a corpus are duplicates. For such tokenizers,
    texts are split into fragments at guaranteed pre-tokenizer boundaries, and each distinct fragment is encoded once.
    Other tokenizers receive whole texts.
    """

    def __init__(self, tokenization: Tokenization) -> None:
        self._tokenizer = Tokenizer.from_str(tokenization.definition)
        self._merges_only = Tokenizer(self._tokenizer.model)
        self._by_words = tokenization.by_words
        self._id_type = tokenization.id_type
        self._added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._spelling = np.arange(256, dtype="<u2")
        non_printable_bytes = np.setdiff1d(self._spelling, VISIBLE_BYTES)
        self._spelling[non_printable_bytes] = 0x100 + np.arange(
            len(non_printable_bytes)
        )
        self._end_id = tokenization.end_id
        self._memo = BoundedCache(self._encode_fragments)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value of ids in the tokenization's ``id_type``. Null is treated as empty."""
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_boundary[:-1] = _mark_word_starts(data)
            for token in self._added_tokens:
                for row in pc.indices_nonzero(
                    pc.match_substring_regex(texts, re.escape(token))
                ).to_pylist():
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        ids, byte_offsets = flatten_to_bytes(
            self._memo(bytes_to_arrow(data, boundaries))
        )
        token_offsets = (
            byte_offsets[np.searchsorted(boundaries, offsets)] // self._id_type.itemsize
        )
        ids_with_eos = np.insert(
            ids.view(self._id_type), token_offsets[1:], self._end_id
        )
        return bytes_to_arrow(
            ids_with_eos,
            (token_offsets + np.arange(len(token_offsets))) * self._id_type.itemsize,
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        matches = pc.match_substring_regex(
            fragments.view(pa.large_string()), r"^ ?\pL+$"
        )
        is_word = matches.to_numpy(zero_copy_only=False) & self._by_words
        non_word_ids = [
            np.array(ids, self._id_type).tobytes()
            for ids in _ids(self._tokenizer, fragments.filter(~is_word))
        ]
        encoded = pa.concat_arrays(
            [
                pa.array(non_word_ids, pa.large_binary()),
                self._encode_words(fragments.filter(is_word)),
            ]
        )
        return encoded.take(
            np.where(is_word, len(non_word_ids) + is_word.cumsum(), (~is_word).cumsum())
            - 1
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Apply BPE directly to ``BARRIER``-delimited batches of words, as single words need no pre-tokenization."""
        if not len(words):
            return words
        data, offsets = flatten_to_bytes(words)
        byte_level_text = (
            self._spelling[np.insert(data, offsets[1:], ord(BARRIER))]
            .tobytes()
            .decode("utf-16-le")
        )
        batch_offsets = [
            *(offsets + np.arange(len(offsets)))[:-1:WORDS_PER_CALL].tolist(),
            len(byte_level_text),
        ]
        word_batches = pa.array(
            [byte_level_text[start:end] for start, end in pairwise(batch_offsets)]
        )
        ids = np.fromiter(
            chain.from_iterable(_ids(self._merges_only, word_batches)), self._id_type
        )
        is_barrier = ids == self._tokenizer.token_to_id(BARRIER)
        word_ends = np.flatnonzero(is_barrier) - np.arange(len(words))
        return bytes_to_arrow(
            ids[~is_barrier], np.append(0, word_ends) * self._id_type.itemsize
        )


def _ids(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[list[int]]:
    """Encode one text at a time, so that ``tokenizers`` does not spawn extra threads in the task."""
    return (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in to_python_strings(texts)
    )


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer only splits on the standard byte-level regex and then applies BPE merges."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.ignore_merges
            or model.dropout
            or model.end_of_word_suffix
            or model.continuing_subword_prefix
        )
        and [token for token in tokenizer.get_vocab() if BARRIER in token] == [BARRIER]
        and not any(
            re.fullmatch(r" ?\w*", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes where the byte-level regex starts a new match regardless of the wider context.

    These are a space before a visible character, a non-letter ASCII character after an ASCII letter, and a visible
    character after a single line feed.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    is_visible_ascii = (data > 0x20) & (data < 0x7F)
    is_visible = is_visible_ascii | (data >= 0xC0)
    for lead_byte in WIDE_SPACE_LEADS:
        is_visible &= data != lead_byte
    is_start = np.zeros(len(data), bool)
    is_start[:-1] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_start[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_start[2:] |= is_visible_ascii[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    return is_start


def to_uint32_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the ids between consecutive offsets as binary values of unsigned little-endian 32-bit integers."""
    return bytes_to_arrow(ids.astype("<u4", copy=False), offsets * 4).cast(pa.binary())
