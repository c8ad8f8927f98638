"""Read and write a tokenized corpus as Arrow IPC stream files of fixed-length sequences.

The token ids of all documents, ordered by ``doc_id``, are packed into rows of ``input_ids`` and ``attention_mask``.
Both are fixed-size lists in uncompressed batches, so memory-mapping a file gives zero-copy access to any sequence.
Each row also lists the documents that end in it, as ``doc_ids`` and ``doc_ends``. Documents never span files, and
only the last row of a file is padded. The Parquet table ``manifest`` lists the files and is written last.

Tasks read and write the files through the Spark session's file systems, using its configuration and credentials.
"""

import io
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from decoytrail.llm.batches import SLICE_BYTES, flatten_to_bytes, iter_row_slices
from decoytrail.llm.tokens import (
    Encoder,
    Tokenization,
    to_uint32_bytes,
    encoder_per_worker,
)
from decoytrail.operators.ordering import OrderedGroups
from decoytrail.settings import get_max_narrow_rows
from decoytrail.storage import paths
from decoytrail.storage.named_files import build_file_write_df
from decoytrail.storage.scratch import stage, tidy
from decoytrail.storage.tables import write_table

MANIFEST = "manifest"

# Maximum slices per file (about 32 MB of text), so that a reader task can load a whole file into memory.
FILE_SLICES = 32

CHUNKS = (
    "file STRING, content BINARY, note STRUCT<n_sequences: BIGINT, n_tokens: BIGINT>"
)


class TokenFile:
    """Random access to one file's sequences without Spark. Local files are memory-mapped; others are read in full."""

    def __init__(self, uri: str) -> None:
        self.table = _open_stream(uri).read_all()

    def __len__(self) -> int:
        return self.table.num_rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return zero-copy views of a sequence's token ids and attention mask, which is false for padding."""
        ids, mask = (
            self.table[name][index].values for name in ("input_ids", "attention_mask")
        )
        return ids.to_numpy(zero_copy_only=True), mask


@tidy
def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenization: Tokenization,
    sequence_length: int = 2048,
) -> DataFrame:
    """Tokenize ``docs``, write the ids to size-bounded files in the new ``folder``, and return the manifest.

    The manifest has ``file``, ``n_sequences`` and ``n_tokens``, plus ``first_sequence`` and ``first_token``, their
    running totals over the preceding files. A file gets its final name only once complete, so task retries are safe.

    A null or empty text is encoded as just the EOS id, and a long text spans as many sequences as needed. Every row is
    written, including duplicates: null ids sort first, and rows with the same id are ordered by a hash of their text.
    Empty input produces an empty manifest and no token files. Other columns are ignored regardless of their names.
    """
    if sequence_length < 1:
        raise ValueError(f"sequence_length must be at least 1, got {sequence_length}")
    if paths.exists(docs.sparkSession, folder):
        raise FileExistsError(f"{folder} already exists")
    get_encoder = encoder_per_worker(docs.sparkSession, tokenization)
    id_type = tokenization.id_type

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = iter_row_slices(batches, SLICE_BYTES)
        for file_index, first_slice in enumerate(slices):
            sequences = _iter_sequences(
                chain([first_slice], islice(slices, FILE_SLICES - 1)),
                get_encoder(),
                id_type,
                sequence_length,
            )
            yield from _iter_file_chunks(
                f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}.arrows",
                sequences,
            )

    # The source partition id acts as a salt, spreading duplicates of a row across several range partitions.
    sort_keys = ["doc_id", "checksum", "origin"]
    keyed_docs = docs.selectExpr(
        "bigint(doc_id)",
        "text",
        "xxhash64(text) AS checksum",
        "spark_partition_id() AS origin",
    )
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    file_stats = stage(
        build_file_write_df(sorted_docs.mapInArrow(serialize, CHUNKS), folder).select(
            "file", "note.*"
        )
    )
    manifest = (
        OrderedGroups.of(file_stats, [], ["file"])
        .with_sum_before("first_sequence", "n_sequences")
        .with_sum_before("first_token", "n_tokens")
    )
    return write_table(manifest.rows, folder, MANIFEST)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents from the token files in ``folder`` on the executors. Raises an error if a file is missing.

    Returns ``doc_id``, ``start`` (the token count of all preceding documents, excluding padding) and ``ids``, the
    document's token ids as unsigned little-endian 32-bit integers.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, first_token in zip(
                batch["content"], batch["first_token"].to_pylist(), strict=True
            ):
                yield from _iter_documents(
                    pa.ipc.open_stream(content.as_buffer()), first_token
                )

    manifest = spark.read.parquet(f"{folder}/{MANIFEST}").select("file", "first_token")
    n_files = manifest.count()
    binary_files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.arrows"
    )
    files = binary_files.selectExpr(
        "substring_index(path, '/', -1) AS file", "content"
    ).join(
        (
            manifest.hint("broadcast")
            if n_files <= get_max_narrow_rows(spark)
            else manifest
        ),
        "file",
    )
    if n_missing := n_files - files.count():
        raise FileNotFoundError(
            f"{folder} lacks {n_missing} of the files in its manifest"
        )
    return files.mapInArrow(read_files, "doc_id BIGINT, start BIGINT, ids BINARY")


def _open_stream(uri: str) -> pa.RecordBatchStreamReader:
    file_system, path = FileSystem.from_uri(uri)
    is_local = isinstance(file_system, LocalFileSystem)
    return pa.ipc.open_stream(
        pa.memory_map(path) if is_local else file_system.open_input_stream(path)
    )


def _iter_file_chunks(
    name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes of one IPC stream file as ``CHUNKS`` rows, each with the running sequence and token counts."""
    sink = io.BytesIO()
    first_batch = next(batches)
    totals = {"n_sequences": 0, "n_tokens": 0}

    def flush_chunk() -> pa.RecordBatch:
        chunk = pa.record_batch(
            {"file": [name], "content": [sink.getvalue()], "note": [totals]}
        )
        sink.truncate(sink.seek(0))
        return chunk

    with pa.ipc.new_stream(sink, first_batch.schema) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            totals["n_sequences"] += batch.num_rows
            totals["n_tokens"] += batch["attention_mask"].values.true_count
            yield flush_chunk()
    yield flush_chunk()


def _iter_sequences(
    slices: Iterable[pa.RecordBatch], encoder: Encoder, id_type: np.dtype, length: int
) -> Iterator[pa.RecordBatch]:
    """Encode documents and pack their ids into fixed-length sequences, carrying any remainder into the next slice."""
    ids = np.zeros(0, id_type)
    doc_ids = pa.array([], pa.int64())
    ends = np.zeros(0, np.int64)
    for batch in slices:
        data, offsets = flatten_to_bytes(encoder.encode(batch["text"]))
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        ends = np.append(ends, len(ids) + offsets[1:] // ids.itemsize)
        ids = np.append(ids, data.view(ids.dtype))
        if n_packed_ids := len(ids) // length * length:
            n_complete_docs = np.searchsorted(ends, n_packed_ids, side="right")
            yield _build_sequence_batch(
                ids[:n_packed_ids],
                doc_ids[:n_complete_docs],
                ends[:n_complete_docs],
                length,
            )
            ids = ids[n_packed_ids:]
            doc_ids = doc_ids[n_complete_docs:]
            ends = ends[n_complete_docs:] - n_packed_ids
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, ends, length)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % length)
    list_offsets = np.searchsorted(
        ends, np.arange(0, len(ids) + length, length), side="right"
    ).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                np.pad(ids, padding), length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(ids), bool), padding), length
            ),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                list_offsets, ((ends - 1) % length + 1).astype(np.int32)
            ),
        }
    )


def _iter_documents(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    pending_ids = np.zeros(0, np.uint32)
    for batch in batches:
        row_starts = (
            batch["doc_ends"].value_parent_indices().to_numpy()
            * batch["input_ids"].type.list_size
        )
        offsets = np.append(
            0, len(pending_ids) + row_starts + batch["doc_ends"].flatten().to_numpy()
        )
        ids = np.append(pending_ids, batch["input_ids"].flatten().to_numpy())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "ids": to_uint32_bytes(ids, offsets),
            }
        )
        start = start + offsets[-1]
        pending_ids = ids[offsets[-1] :]
