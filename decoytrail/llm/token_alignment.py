"""Align the tokens that two tokenizers produce for the same text, as needed for cross-vocabulary model distillation.

Tokenizers A and B split the same bytes. Two tokens overlap if and only if one contains the first byte of the other,
so two as-of joins find all *links* (overlapping token pairs): each token's start offset is matched to the token that
contains it on the other side. A link whose tokens end at the same byte closes a *group*, the smallest span in which
both sides decode to the same bytes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, union_by_name
from decoytrail.llm.batches import (
    bytes_to_arrow,
    flatten_to_bytes,
    sizes_to_offsets,
    cache_per_worker,
    iter_row_slices,
)
from decoytrail.llm.token_bytes import TokenSplitter, load_splitter_factory
from decoytrail.operators.joins import skew_safe_join
from decoytrail.operators.ordering import compute_order_statistics
from decoytrail.settings import get_max_narrow_rows
from decoytrail.storage.scratch import StagedTable, stage, tidy

TOKENS_TYPE = "ARRAY<STRUCT<id: INT, start: INT, end: INT>>"
OUTPUT_TYPES = {
    "a_tokens": TOKENS_TYPE,
    "b_tokens": TOKENS_TYPE,
    "links": "ARRAY<STRUCT<a: INT, b: INT>>",
    "groups": "STRING",
    "id_pairs": "ARRAY<STRUCT<a_id: INT, b_id: INT, n: INT>>",
    "n_a": "BIGINT",
    "n_b": "BIGINT",
    "n_groups": "BIGINT",
    "n_links": "BIGINT",
}
ID_PAIR_COLUMNS = ["a_id", "b_id"]

# Bytes of text per batch. The resulting tokens and links use about 100 times as much memory.
BATCH_BYTES = 1 << 19

# Delimiters that follow an id in ``groups``: within a side, between sides A and B, between groups, and at the end.
SEPARATORS = [",", "|", ";", ""]


def align_tokens(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    outputs: Sequence[str] = tuple(OUTPUT_TYPES),
) -> DataFrame:
    """Encode each text, prefixed with a space, with two tokenizers and align the results without a shuffle.

    Returns one row per row of ``docs``, including duplicates and null ids, with ``doc_id`` and the chosen ``outputs``:

    * ``a_tokens`` and ``b_tokens``: each token's ``id`` and ``start`` and ``end`` byte offsets in the prefixed text;
    * ``links``: the indices ``a`` and ``b`` of all overlapping tokens, in order;
    * ``groups``: the token ids in the format ``a1,a2|b1;a3|b2,b3``;
    * ``id_pairs``: each distinct linked pair of ``a_id`` and ``b_id``, with its link count ``n``;
    * ``n_a``, ``n_b``, ``n_groups`` and ``n_links``.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip it byte for byte. Special
    token strings are treated as plain text. Texts are never truncated, and aligning one uses about 100 times its size
    in memory. Other columns are ignored regardless of their names, and empty input produces empty output.

    Args:
        docs: The corpus.
        a_path: Path to a byte-level ``tokenizers`` ``.json`` file, or a SentencePiece model that adds a leading space.
        b_path: The same for tokenizer B.
        outputs: The columns to compute. Spark cannot prune them afterwards.
    """
    if unknown_outputs := set(outputs) - OUTPUT_TYPES.keys():
        raise ValueError(f"no such outputs: {sorted(unknown_outputs)}")
    a_factory = load_splitter_factory(a_path)
    b_factory = load_splitter_factory(b_path)
    get_tokenizers = cache_per_worker(
        docs.sparkSession, lambda: TokenizerPair(a_factory(), b_factory())
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches, BATCH_BYTES):
            alignment = Alignment(batch["text"], get_tokenizers())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]}
                | {name: getattr(alignment, name)() for name in outputs}
            )

    schema = ", ".join(
        ["doc_id BIGINT", *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)]
    )
    return docs.selectExpr("bigint(doc_id)", "string(text)").mapInArrow(
        align_batches, schema
    )


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Build the mapping table between the two vocabularies from the ``id_pairs`` column of ``align_tokens``.

    Each linked pair of ``a_id`` and ``b_id`` gets its corpus-wide link ``count``. ``is_best`` marks the most frequent
    pair for each ``b_id``, including ties. A ``b_id`` has at most one row per entry of vocabulary A.
    """
    pair_counts = aggregate(
        aligned.selectExpr("inline(id_pairs)"), ID_PAIR_COLUMNS, count="sum(n)"
    )
    return pair_counts.selectExpr(
        "*", "count = max(count) OVER (PARTITION BY b_id) AS is_best"
    )


@tidy
def with_agreement(aligned: DataFrame) -> DataFrame:
    """Replace ``id_pairs`` with two metrics of how common a document's links are across the corpus.

    ``n_best`` counts the links whose pair is marked ``is_best`` by ``count_id_pairs``, and ``count_sum`` sums ``count``
    over all links. Both are 0 for a document without links. Duplicate rows are counted separately.

    A bounded number of the most frequent pairs is broadcast, so only the links of rare pairs are shuffled.
    """
    passthrough = F.struct(
        *(aligned[f"`{name}`"] for name in aligned.columns if name != "id_pairs")
    )
    staged = stage(
        aligned.select(
            passthrough.alias("kept"),
            "id_pairs",
            F.monotonically_increasing_id().alias("row"),
        )
    )
    pair_counts = StagedTable(count_id_pairs(staged))
    links = staged.selectExpr("row", "inline(id_pairs)")
    n_excess = pair_counts.count - get_max_narrow_rows(aligned.sparkSession)
    if n_excess <= 0:
        links_with_counts = links.join(F.broadcast(pair_counts.rows), ID_PAIR_COLUMNS)
    else:
        is_frequent = (
            F.col("count")
            > compute_order_statistics(pair_counts.rows, "count", [n_excess])[n_excess]
        )
        frequent_pairs = F.broadcast(pair_counts.rows.where(is_frequent))
        rare_links = skew_safe_join(
            links.join(frequent_pairs, ID_PAIR_COLUMNS, "left_anti"),
            pair_counts.rows.where(~is_frequent),
            ID_PAIR_COLUMNS,
        )
        links_with_counts = union_by_name(
            links.join(frequent_pairs, ID_PAIR_COLUMNS), rare_links
        )
    metrics = aggregate(
        links_with_counts,
        ["row"],
        n_best="sum(IF(is_best, n, 0))",
        count_sum="sum(n * count)",
    )
    return staged.join(metrics, "row", "left").selectExpr(
        "kept.*", "coalesce(n_best, 0) AS n_best", "coalesce(count_sum, 0) AS count_sum"
    )


class TokenizerPair:
    """The two tokenizers to align, with a lookup table of every id in decimal followed by each of ``SEPARATORS``."""

    def __init__(self, a: TokenSplitter, b: TokenSplitter) -> None:
        self.a, self.b = a, b
        self.n_ids = max(len(a.spellings), len(b.spellings))
        self.labels = pa.array(
            [
                f"{token_id}{separator}"
                for token_id in range(self.n_ids)
                for separator in SEPARATORS
            ]
        )


class Tokens:
    """One tokenizer's tokens for a batch of texts. Start and end byte offsets are relative to the batch."""

    def __init__(
        self,
        splitter: TokenSplitter,
        ids: np.ndarray,
        offsets: np.ndarray,
        is_aligned: np.ndarray,
    ) -> None:
        self.counts = np.diff(offsets) * is_aligned
        self.offsets = sizes_to_offsets(self.counts)
        self.docs = np.repeat(np.arange(len(self.counts)), self.counts)
        self.ids = ids[np.repeat(is_aligned, np.diff(offsets))].astype(np.int64)
        byte_offsets = sizes_to_offsets(splitter.widths[self.ids])
        self.starts = byte_offsets[:-1]
        self.ends = byte_offsets[1:]

    def covering(self, other: "Tokens") -> np.ndarray:
        """For each token in ``other``, return the index of the token on this side that contains its first byte."""
        left = pd.DataFrame({"doc": other.docs, "start": other.starts}, copy=False)
        right = pd.DataFrame(
            {"doc": self.docs, "start": self.starts, "token": np.arange(len(self.ids))},
            copy=False,
        )
        return pd.merge_asof(left, right, on="start", by="doc", direction="backward")[
            "token"
        ].to_numpy()

    def spans(self) -> pa.Array:
        """Return the tokens of each text, with byte offsets relative to the start of that text."""
        doc_starts = self.starts[self.offsets[self.docs]]
        return _lists(
            self.offsets,
            id=self.ids,
            start=self.starts - doc_starts,
            end=self.ends - doc_starts,
        )


class Alignment:
    """Links and groups for a batch of texts. Each public method returns the same-named column in ``OUTPUT_TYPES``."""

    def __init__(self, texts: pa.Array, tokenizers: TokenizerPair) -> None:
        data, offsets = flatten_to_bytes(texts)
        prefixed = bytes_to_arrow(
            np.insert(data, offsets[:-1], ord(" ")), offsets + np.arange(len(offsets))
        )
        a_encoded = tokenizers.a.split(prefixed)
        b_encoded = tokenizers.b.split(prefixed)
        is_lossless = pc.and_(
            pc.equal(tokenizers.a.spell(*a_encoded), prefixed),
            pc.equal(tokenizers.b.spell(*b_encoded), prefixed),
        )
        is_aligned = (np.diff(offsets) > 0) & is_lossless.to_numpy(zero_copy_only=False)
        self._sides = tokenizers
        self._a = a = Tokens(tokenizers.a, *a_encoded, is_aligned)
        self._b = b = Tokens(tokenizers.b, *b_encoded, is_aligned)

        # Tokens with the same start offset match in both joins, so drop them from one to avoid duplicate links.
        a_covering_b = a.covering(b)
        b_mid_token_indices = np.flatnonzero(a.starts[a_covering_b] != b.starts)
        self._linked_a = np.concatenate(
            [np.arange(len(a.ids)), a_covering_b[b_mid_token_indices]]
        )
        self._linked_b = np.concatenate([b.covering(a), b_mid_token_indices])

        group_end_links = np.flatnonzero(
            a.ends[self._linked_a] == b.ends[self._linked_b]
        )
        self._last_a, self._last_b = np.sort(self._linked_a[group_end_links]), np.sort(
            self._linked_b[group_end_links]
        )

    def a_tokens(self) -> pa.Array:
        return self._a.spans()

    def b_tokens(self) -> pa.Array:
        return self._b.spans()

    def n_a(self) -> np.ndarray:
        return self._a.counts

    def n_b(self) -> np.ndarray:
        return self._b.counts

    def n_groups(self) -> np.ndarray:
        return np.diff(np.searchsorted(self._last_a, self._a.offsets))

    def n_links(self) -> np.ndarray:
        return np.bincount(self._a.docs[self._linked_a], minlength=len(self._a.counts))

    def links(self) -> pa.Array:
        # The alignment is monotonic, so sorting each side independently preserves the pairs.
        a = np.sort(self._linked_a)
        b = np.sort(self._linked_b)
        doc_indices = self._a.docs[a]
        return _lists(
            sizes_to_offsets(self.n_links()),
            a=a - self._a.offsets[doc_indices],
            b=b - self._b.offsets[doc_indices],
        )

    def groups(self) -> pa.Array:
        a, b = self._a, self._b
        a_sizes = np.diff(self._last_a, prepend=-1)
        b_sizes = np.diff(self._last_b, prepend=-1)
        a_positions = np.arange(len(a.ids)) + np.repeat(
            self._last_b + 1 - b_sizes, a_sizes
        )
        b_positions = np.arange(len(b.ids)) + np.repeat(self._last_a + 1, b_sizes)
        text_offsets = a.offsets + b.offsets

        label_indices = np.empty(text_offsets[-1], np.int64)
        label_indices[a_positions], label_indices[b_positions] = a.ids * len(
            SEPARATORS
        ), b.ids * len(SEPARATORS)
        separator_indices = np.full(len(label_indices), SEPARATORS.index(","), np.int8)
        separator_indices[a_positions[self._last_a]] = SEPARATORS.index("|")
        separator_indices[b_positions[self._last_b]] = SEPARATORS.index(";")
        separator_indices[text_offsets[1:][a.counts > 0] - 1] = SEPARATORS.index("")
        data, byte_offsets = flatten_to_bytes(
            self._sides.labels.take(label_indices + separator_indices)
        )
        return bytes_to_arrow(data, byte_offsets[text_offsets]).cast(pa.string())

    def id_pairs(self) -> pa.Array:
        id_bits = self._sides.n_ids.bit_length()
        keys = (self._a.docs << id_bits | self._a.ids)[
            self._linked_a
        ] << id_bits | self._b.ids[self._linked_b]
        keys, n_links = np.unique(keys, return_counts=True)
        offsets = np.searchsorted(keys, np.arange(len(self._a.offsets)) << 2 * id_bits)
        id_mask = (1 << id_bits) - 1
        return _lists(
            offsets, a_id=keys >> id_bits & id_mask, b_id=keys & id_mask, n=n_links
        )


def _lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    structs = pa.StructArray.from_arrays(
        [values.astype(np.int32) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)
