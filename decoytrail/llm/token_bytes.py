"""A common interface for byte-level and SentencePiece tokenizers: batch encoding, and decoding token ids to bytes."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from decoytrail.llm.batches import (
    to_python_strings,
    bytes_to_arrow,
    flatten_to_bytes,
    sizes_to_offsets,
)
from decoytrail.llm.tokens import VISIBLE_BYTES, Encoder, BoundedCache, Tokenization

# SentencePiece's meta symbol for a space.
SENTENCEPIECE_SPACE = "▁"


class TokenSplitter(ABC):
    """Tokenizes texts that start with a space. Special tokens are neither added nor recognised.

    Attributes:
        spellings: The bytes of each token, indexed by token id.
        widths: The byte length of each token, indexed by token id.
    """

    def __init__(self, token_bytes: Sequence[bytes]) -> None:
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.widths = pc.binary_length(self.spellings).to_numpy()

    @abstractmethod
    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets at which each text's ids start."""

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each text's token ids to bytes."""
        data, byte_offsets = flatten_to_bytes(self.spellings.take(ids))
        return bytes_to_arrow(data, byte_offsets[offsets])


class ByteLevelSplitter(TokenSplitter):
    """Wraps a byte-level ``tokenizers`` vocabulary, whose entries represent each byte as one character."""

    def __init__(self, tokenization: Tokenization) -> None:
        non_printable_bytes = [byte for byte in range(256) if byte not in VISIBLE_BYTES]
        unicode_to_byte = dict(enumerate(non_printable_bytes, start=0x100))
        id_to_token = {
            token_id: token
            for token, token_id in Tokenizer.from_str(tokenization.definition)
            .get_vocab()
            .items()
        }
        ordered_tokens = (
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        )
        super().__init__(
            [
                token.translate(unicode_to_byte).encode("latin-1", "replace")
                for token in ordered_tokens
            ]
        )
        self._encoder = Encoder(tokenization)
        self._id_type = tokenization.id_type

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, byte_offsets = flatten_to_bytes(self._encoder.encode(texts))
        offsets = byte_offsets // self._id_type.itemsize
        ids_without_eos = np.delete(data.view(self._id_type), offsets[1:] - 1)
        return ids_without_eos, offsets - np.arange(len(offsets))


class SentencePieceSplitter(TokenSplitter):
    """Wraps a SentencePiece model, which adds the leading space itself.

    If the model preserves spaces and no piece spans a word and the space after it, words are tokenized independently,
    so each distinct word is encoded once. Otherwise whole texts are passed to the model.
    """

    def __init__(self, model_proto: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model_proto)
        pieces = [
            self._model.id_to_piece(token_id).replace(SENTENCEPIECE_SPACE, " ")
            for token_id in range(len(self._model))
        ]
        is_byte = self._model.is_byte
        super().__init__(
            [
                bytes.fromhex(piece[3:5]) if is_byte(i) else piece.encode()
                for i, piece in enumerate(pieces)
            ]
        )
        preserves_spaces = (
            self._model.normalize(" a  b ").replace(SENTENCEPIECE_SPACE, " ")
            == "  a  b "
        )
        self._by_words = preserves_spaces and not any(
            " " in piece.lstrip(" ") for piece in pieces
        )
        self._id_type = np.min_scalar_type(len(pieces))
        self._memo = BoundedCache(self._encode)

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
            # Keep a trailing space with its word, because the model adds no leading space to an empty string.
            is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, byte_offsets = flatten_to_bytes(
            self._memo(bytes_to_arrow(data, boundaries))
        )
        return (
            ids.view(self._id_type),
            byte_offsets[np.searchsorted(boundaries, offsets)]
            // self._id_type.itemsize,
        )

    def _encode(self, fragments: pa.Array) -> pa.Array:
        encoded = self._model.encode(
            [fragment[1:] for fragment in to_python_strings(fragments)], num_threads=1
        )
        ids = np.fromiter(chain.from_iterable(encoded), self._id_type)
        return bytes_to_arrow(
            ids,
            sizes_to_offsets([len(fragment_ids) for fragment_ids in encoded])
            * self._id_type.itemsize,
        )


def load_splitter_factory(path: str) -> Callable[[], TokenSplitter]:
    """Load a ``tokenizers`` ``.json`` file or SentencePiece model into a factory that tasks call without the file."""
    if not path.endswith(".json"):
        return partial(SentencePieceSplitter, Path(path).read_bytes())
    tokenization = Tokenization.from_file(path, end_id=0)
    definition = json.loads(tokenization.definition)
    definition["added_tokens"] = [
        token for token in definition["added_tokens"] if not token["special"]
    ]
    return partial(
        ByteLevelSplitter, replace(tokenization, definition=json.dumps(definition))
    )
