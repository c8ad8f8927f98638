"""Parse WARC files (ISO 28500) into a DataFrame of records."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from decoytrail.llm.batches import ROW_BYTES, SLICE_BYTES

# Maps each output column to the lowercase name of its WARC header field.
WARC_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
    "segment": "warc-segment-number",
}
HEADERS_TYPE = "ARRAY<STRUCT<name: STRING, value: STRING>>"
RECORD_SCHEMA = f"{' STRING, '.join(WARC_HEADER_FIELDS)} STRING, status INT, headers {HEADERS_TYPE}, payload BINARY, error STRING"

GZIP_MAGIC = b"\x1f\x8b"
STATUS_LINE_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})[^\r\n]*")
BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")
HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC records under ``path``. Each task loads one whole file at a time, so files must be under 2 GB."""
    return parse_records(
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )


def parse_records(archives: DataFrame) -> DataFrame:
    """Parse the binary ``content`` column, plain or gzip-compressed WARC data, into one row per record.

    The output has the ``WARC_HEADER_FIELDS`` columns, with ``date`` as a timestamp, plus the ``status``, ``headers``
    and ``payload`` of the record's HTTP response. The payload is not decoded. If a record has no HTTP response, its
    whole content block is the payload. Corrupt input yields the preceding valid records, then one row with ``error``
    set. Null or empty content yields no rows. Missing fields and unparseable dates are null.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in _iter_records(content.as_py() or b""):
                buffer.append(record)
                n_bytes += len(record.get("payload", b"")) + ROW_BYTES
                if n_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return (
        archives.select("content")
        .mapInArrow(parse_batches, RECORD_SCHEMA)
        .withColumn("date", F.col("date").try_cast("timestamp"))
    )


def _iter_records(content: bytes) -> Iterator[dict[str, Any]]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(GZIP_MAGIC)
        else io.BytesIO(content)
    )
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
            elif line.strip():
                raise ValueError("a record does not start with a version line")
    except (ValueError, OverflowError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
        yield {"error": str(exc)}


def _parse_record(stream: BinaryIO) -> dict[str, Any]:
    header_lines = []
    while (line := stream.readline()).strip():
        header_lines.append(line)
    warc_headers = {
        name.lower(): value
        for name, value in _fields(b"".join(header_lines).decode(errors="replace"))
    }
    if not warc_headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid length")
    block = _read_exactly(stream, int(warc_headers["content-length"]))

    record = {
        column: warc_headers.get(name) for column, name in WARC_HEADER_FIELDS.items()
    }
    if not (status_match := STATUS_LINE_PATTERN.match(block)):
        return record | {"payload": block}
    header_end, body_start = (
        blank_line.span()
        if (blank_line := BLANK_LINE_PATTERN.search(block))
        else (len(block), len(block))
    )
    http_headers = _fields(block[status_match.end() : header_end].decode("latin-1"))
    return record | {
        "status": int(status_match[1]),
        "headers": http_headers,
        "payload": block[body_start:],
    }


def _read_exactly(stream: BinaryIO, n_bytes: int) -> bytes:
    """Read exactly ``n_bytes``, in chunks so that a corrupt length cannot trigger a huge allocation."""
    chunks = []
    while n_bytes:
        chunks.append(stream.read(min(n_bytes, SLICE_BYTES)))
        if not chunks[-1]:
            raise EOFError("a record is shorter than its length")
        n_bytes -= len(chunks[-1])
    return b"".join(chunks)


def _fields(header_text: str) -> list[tuple[str, str]]:
    split_lines = (
        line.partition(":")
        for line in HEADER_FOLD_PATTERN.sub(" ", header_text).split("\n")
    )
    return [
        (name.strip(), value.strip()) for name, colon, value in split_lines if colon
    ]
