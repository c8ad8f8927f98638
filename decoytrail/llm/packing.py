"""Pack documents into training sequences, placing similar documents next to each other.

Documents are tokenized once and assigned a Hilbert curve key. A range-partitioned sort of the keys and lengths, with a
prefix sum across partitions, gives each document its position in one token stream. The stream is split at multiples of
the sequence length, so only the last sequence has padding and the result does not depend on the partitioning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate
from decoytrail.llm.batches import (
    SLICE_BYTES,
    flatten_to_bytes,
    iter_row_slices,
    iter_slice_bounds,
)
from decoytrail.llm.corpus import row_key
from decoytrail.llm.hilbert import document_hilbert_keys
from decoytrail.llm.tokens import Tokenization, to_uint32_bytes, encoder_per_worker
from decoytrail.operators.ordering import OrderedGroups, with_row_index
from decoytrail.settings import SEED
from decoytrail.storage.scratch import stage, tidy

SEQUENCE_LENGTH = 1024

PIECES_SCHEMA = """doc_id BIGINT, lap BIGINT, curve_key BIGINT, doc_tokens BIGINT,
            start BIGINT, length BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY"""


@tidy
def pack_documents(
    docs: DataFrame,
    tokenization: Tokenization,
    sequence_length: int = SEQUENCE_LENGTH,
    seed: int = SEED,
) -> DataFrame:
    """Split documents into pieces and assign each piece a position in a sequence.

    Returns one row per piece: the document's ``doc_id``, ``lap``, ``curve_key`` and ``doc_tokens``; the piece's
    ``start`` within the document and its ``length``; its ``sequence_id`` and ``offset`` in that sequence; and its token
    ``ids``, as little-endian uint32 values. Every token of every row of ``docs`` belongs to exactly one piece.

    A null or empty text produces only the end token, and a long text spans as many sequences as needed. Ties on the
    curve key are broken by ``doc_id``. Rows with a duplicate or null ``doc_id`` are packed in separate passes over the
    curve (``lap``, numbered from 0), so a document repeated by a data mix does not follow itself. Empty input returns
    no pieces, and other columns are ignored regardless of their names.
    """
    if sequence_length < 1:
        raise ValueError(f"sequence_length must be at least 1, got {sequence_length}")
    encoded = stage(
        _encode_documents(docs, tokenization, seed).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    indexed = with_row_index(encoded.drop("ids"), ["id"], ["checksum", "row"], "lap")
    ordered = OrderedGroups.of(indexed.drop("checksum"), [], ["lap", "curve_key", "id"])
    positions = ordered.with_sum_before("position", "doc_tokens").rows.select(
        "row", "lap", "position"
    )
    id_type = tokenization.id_type

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_slice_bounds(batch["ids"], SLICE_BYTES):
                yield _pieces(batch[start:end], id_type, sequence_length)

    positioned = encoded.join(positions, "row").select(
        "id.doc_id", "lap", "curve_key", "doc_tokens", "position", "ids"
    )
    return positioned.mapInArrow(split_into_pieces, PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and padded ``ids``.

    A sequence whose length is a power of two is not padded. Each row holds at most one sequence, regardless of text
    length. Null document ids are included in ``doc_ids``, other columns are ignored, and empty input returns no rows.
    """
    grouped = aggregate(
        pieces,
        ["sequence_id"],
        n_tokens="sum(length)",
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    concat_sql = "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids))"
    n_bytes_sql = f"4 * IF(bit_count(n_tokens) = 1, int(n_tokens), {sequence_length})"
    padded_sql = f"rpad({concat_sql}, {n_bytes_sql}, X'{pad_id.to_bytes(4, 'little').hex()}') AS ids"
    return grouped.selectExpr(
        "sequence_id",
        "n_tokens",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        padded_sql,
    )


def _encode_documents(
    docs: DataFrame, tokenization: Tokenization, seed: int
) -> DataFrame:
    """Compute each row's token ids and curve key. ``id`` wraps ``doc_id`` in a struct to make it a null-safe key."""
    get_encoder = encoder_per_worker(docs.sparkSession, tokenization)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_row_slices(batches):
            token_ids = get_encoder().encode(rows["text"])
            data, byte_offsets = flatten_to_bytes(token_ids)
            offsets = byte_offsets // tokenization.id_type.itemsize
            yield (
                rows.drop_columns("text")
                .append_column(
                    "curve_key",
                    document_hilbert_keys(
                        data.view(tokenization.id_type), offsets, seed
                    ),
                )
                .append_column("doc_tokens", np.diff(offsets))
                .append_column("ids", token_ids.cast(pa.binary()))
            )

    keyed = docs.select(row_key(), "text").selectExpr(
        "struct(row_key.doc_id) AS id", "row_key.checksum", "text"
    )
    schema = "id STRUCT<doc_id: BIGINT>, checksum BIGINT, curve_key BIGINT, doc_tokens BIGINT, ids BINARY"
    return keyed.mapInArrow(encode_batches, schema)


def _pieces(
    docs: pa.RecordBatch, id_type: np.dtype, sequence_length: int
) -> pa.RecordBatch:
    data, byte_offsets = flatten_to_bytes(docs["ids"])
    doc_starts = docs["position"].to_numpy()
    doc_ends = doc_starts + docs["doc_tokens"].to_numpy()
    n_pieces = (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    doc_indices = np.repeat(np.arange(len(docs)), n_pieces)
    sequence_ids = (
        np.arange(len(doc_indices))
        + (doc_starts // sequence_length - n_pieces.cumsum() + n_pieces)[doc_indices]
    )
    positions = np.maximum(sequence_ids * sequence_length, doc_starts[doc_indices])
    piece_starts = positions - doc_starts[doc_indices]
    boundaries = np.append(
        byte_offsets[doc_indices] // id_type.itemsize + piece_starts,
        len(data) // id_type.itemsize,
    )
    return (
        docs.select(["doc_id", "lap", "curve_key", "doc_tokens"])
        .take(doc_indices)
        .append_column("start", piece_starts)
        .append_column("length", np.diff(boundaries))
        .append_column("sequence_id", sequence_ids)
        .append_column("offset", positions % sequence_length)
        .append_column("ids", to_uint32_bytes(data.view(id_type), boundaries))
    )
