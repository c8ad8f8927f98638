"""Vectorized marginalization over all segmentations of words into vocabulary pieces."""

import base64
from collections.abc import Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from decoytrail.llm.batches import bytes_to_arrow, flatten_to_bytes, sizes_to_offsets

# Transition keys are state * STATE_STRIDE + byte. With 256, the few common bytes would cause many hash collisions.
STATE_STRIDE = 257

# ``WordScorer`` cache limits: the total number of scores, and the maximum length of a cached word in bytes.
REMEMBERED_SCORES = 1 << 21
REMEMBERED_WORD_BYTES = 32


class Vocabulary:
    """Byte-level pieces in an array-backed trie. Every single byte is a piece, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        sorted_pieces = sorted(
            {*pieces, *(bytes([byte]) for byte in range(256))} - {b""}
        )
        self.pieces = pa.array(sorted_pieces)
        prefixes = sorted(
            {piece[:end] for piece in sorted_pieces for end in range(1, len(piece) + 1)}
        )
        states = {b"": -1} | {prefix: state for state, prefix in enumerate(prefixes)}
        self._transitions = pd.Index(
            [states[prefix[:-1]] * STATE_STRIDE + prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.full(len(prefixes), -1, np.int32)
        self._piece_at[[states[piece] for piece in sorted_pieces]] = np.arange(
            len(sorted_pieces)
        )

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a tiktoken rank file, which has a Base64-encoded piece and its rank on each line."""
        with open(path, "rb") as lines:
            return cls(base64.b64decode(line.split()[0]) for line in lines)

    def matches(
        self, data: np.ndarray, is_word_end: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start offsets, inclusive end offsets and ids of the pieces in ``data``, by increasing length.

        Matches never extend past a byte flagged in ``is_word_end``.
        """
        starts = np.arange(len(data), dtype=np.int32)
        states = np.full(len(data), -1)
        for depth in count():
            states = self._transitions.get_indexer(
                states * STATE_STRIDE + data[starts + depth]
            )
            starts = starts[states >= 0]
            states = states[states >= 0]
            piece_ids = self._piece_at[states]
            yield starts[piece_ids >= 0], starts[piece_ids >= 0] + depth, piece_ids[
                piece_ids >= 0
            ]
            can_extend = ~is_word_end[starts + depth]
            starts = starts[can_extend]
            states = states[can_extend]
            if not len(starts):
                return


class Lattice:
    """Segmentation lattice for a batch of words of any length, each with a space prepended.

    A node (*cell*) represents a prefix of a word, and node 0 is the empty prefix shared by all words. Each matched
    piece is an *arc* between two nodes. Nodes are ordered by position within the word and arcs by target node, so each
    step processes one position across all words. Sums are computed in log space to avoid underflow.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, offsets = flatten_to_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        nodes = np.empty(len(data), np.int32)
        nodes[np.argsort(positions, kind="stable")] = np.arange(1, len(data) + 1)
        prev_nodes = np.roll(nodes, 1) * (positions > 0)
        self._ends = nodes[offsets[1:] - 1]

        matches = list(vocabulary.matches(data, np.roll(positions, -1) == 0))
        targets = nodes[np.concatenate([ends for _, ends, _ in matches])]
        self._first_arcs = sizes_to_offsets(np.bincount(targets, minlength=1))
        self._first_cells = sizes_to_offsets(np.bincount(positions)) + 1

        # Incoming arcs are ordered by length, so a word's sum is bit-identical regardless of the rest of the batch.
        self._sources, self._pieces = np.empty((2, len(targets)), np.int32)
        next_arcs = self._first_arcs[nodes]
        for starts, ends, piece_ids in matches:
            arcs = next_arcs[ends]
            self._sources[arcs], self._pieces[arcs], next_arcs[ends] = (
                prev_nodes[starts],
                piece_ids,
                arcs + 1,
            )

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood over all segmentations, per column of piece probabilities."""
        return self._forward(np.log(probabilities))[self._ends]

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece over all segmentations with the forward-backward algorithm."""
        log_probs = np.log(probabilities)
        log_alpha = self._forward(log_probs)
        targets = np.repeat(np.arange(len(log_alpha)), np.diff(self._first_arcs))
        # Propagate each word's count backward from its final node, splitting it among incoming arcs by their posterior.
        arc_counts = np.exp(
            log_alpha[self._sources] + log_probs[self._pieces] - log_alpha[targets]
        )
        node_counts = np.zeros(len(log_alpha))
        node_counts[self._ends] = word_counts
        for end, start in pairwise(self._first_arcs[self._first_cells[::-1]]):
            arc_counts[start:end] *= node_counts[targets[start:end]]
            np.add.at(node_counts, self._sources[start:end], arc_counts[start:end])
        return np.bincount(self._pieces, arc_counts, len(probabilities))

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Run the forward pass, returning for each node the log of the total probability of all paths to it."""
        log_alpha = np.zeros((len(self._first_arcs) - 1, *log_probs.shape[1:]))
        for start, end in pairwise(self._first_cells):
            arcs = slice(self._first_arcs[start], self._first_arcs[end])
            terms = log_alpha.take(self._sources[arcs], axis=0) + log_probs.take(
                self._pieces[arcs], axis=0
            )
            log_alpha[start:end] = np.logaddexp.reduceat(
                terms, self._first_arcs[start:end] - arcs.start
            )
        return log_alpha


class WordScorer:
    """Computes word log-likelihoods under fixed piece probabilities, caching the most recently used words.

    Most words in a batch of text also occur in earlier batches, so a lattice is only built for cache misses.
    """

    def __init__(self, vocabulary: Vocabulary, probabilities: np.ndarray) -> None:
        self._vocabulary = vocabulary
        self._probabilities = probabilities
        self._words = pa.array([], pa.large_binary())
        self._scores = np.empty((0, probabilities.shape[1]))

    def __call__(self, words: pa.Array) -> np.ndarray:
        """Score distinct ``words``, returning one row per word and one score per column of probabilities."""
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        unused = np.flatnonzero(positions < 0)
        scores = np.empty((len(words), self._scores.shape[1]))
        is_miss = np.ones(len(words), bool)
        scores[positions[hits]], is_miss[positions[hits]] = self._scores[hits], False
        scores[is_miss] = Lattice(
            self._vocabulary, words.filter(is_miss)
        ).log_likelihoods(self._probabilities)

        capacity = REMEMBERED_SCORES // scores.shape[1]
        to_cache = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= REMEMBERED_WORD_BYTES
        )[:capacity]
        retained = unused[: capacity - len(to_cache)]
        self._words = pa.concat_arrays(
            [words.take(to_cache), self._words.take(retained)]
        )
        self._scores = np.concatenate(
            [scores.take(to_cache, axis=0), self._scores.take(retained, axis=0)]
        )
        return scores

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """Score each text as the sum of its word scores, with one score per column of probabilities."""
        words, text_indices = split_words(texts)
        words = words.dictionary_encode()
        indices = words.indices.to_numpy()
        columns = self(words.dictionary).T.copy()
        return np.column_stack(
            [
                np.bincount(text_indices, column[indices], len(texts))
                for column in columns
            ]
        )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on non-letter ASCII characters, returning the lowercased words and the text index of each."""
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    data = np.insert(data, offsets, 0)
    in_word = (data - ord("a") < 26) | (data >= 0x80)
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    words_per_text = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return bytes_to_arrow(data[in_word], sizes_to_offsets(ends - starts)), np.repeat(
        np.arange(len(texts)), words_per_text
    )
