"""Exact deduplication using a tree merge of sorted digest runs.

Each input partition is a leaf that sorts its digests into runs. In round ``r``, leaves whose indices differ only in
the last ``r`` base-``fan_in`` digits exchange runs, as in a binomial reduction. Each round also range-partitions the
digests, so a task merges about one leaf's worth of entries and no root task holds the whole dataset. Each merge
outputs one entry per distinct text, so a very large duplicate group is as cheap as a single text.
"""

import hashlib
import math
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from decoytrail.llm.batches import flatten_to_bytes, sizes_to_offsets, iter_row_slices
from decoytrail.llm.corpus import row_key, deduplicate_groups
from decoytrail.storage.scratch import StagedTable, tidy

# A fingerprint is the text's SHA-256 digest, followed by its length and an independent 64-bit hash to verify matches.
DIGEST_BYTES = 32
FINGERPRINT_BYTES = 48

# Schema of a run entry: the text's fingerprint, the row currently retained, the row count, and the source leaves.
ENTRIES = "fingerprint BINARY, doc_id BIGINT, checksum BIGINT, group_size BIGINT, leaves ARRAY<INT>"

# Approximate maximum number of entries per merge task. Larger leaves are split into multiple digest ranges.
MERGE_ROWS = 500_000

KeepPolicy = Literal["smallest", "largest"]


@tidy
def exact_duplicate_groups(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    ignore_ascii_case: bool = False,
    fan_in: int = 8,
) -> DataFrame:
    """Group documents by identical text and map each one to the document retained for its group.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``, the
    SHA-256 of the full text as compared. Null text is treated as empty. Duplicate rows each count towards the group
    size, and are all marked ``kept`` if they have the retained id. A null id is retained only if its group has no
    other id. Empty input gives an empty result, and other columns are ignored regardless of their names.

    Args:
        docs: Input documents. Only text fingerprints are shuffled.
        keep: Whether to retain the smallest or largest id in each group.
        ignore_ascii_case: Whether to lowercase A to Z before hashing. Other letters are never lowercased.
        fan_in: Number of partitions that exchange runs per round; 2 gives a strict binomial tree.
    """
    return _join_duplicate_groups(
        _assign_leaves(docs, ignore_ascii_case), keep, fan_in, "left"
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "group_size IS NULL OR keep_id <=> doc_id AS kept",
        f"substring(fingerprint, 1, {DIGEST_BYTES}) AS digest",
    )


@tidy
def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    ignore_ascii_case: bool = False,
    fan_in: int = 8,
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row, with all its columns, per group of ``exact_duplicate_groups``.

    Apart from the dropped rows, few texts are shuffled.
    """
    members = _join_duplicate_groups(
        _assign_leaves(docs, ignore_ascii_case), keep, fan_in, "inner"
    )
    is_retained_sql = "doc_id <=> keep_id AND checksum = keep_checksum"
    return deduplicate_groups(
        docs,
        members.selectExpr(
            "struct(doc_id, checksum) AS row_key", f"{is_retained_sql} AS kept"
        ),
    )


def fingerprint(text: bytes) -> bytes:
    """Return the deduplication key for a text: its SHA-256 digest, length and XXH3 hash."""
    return (
        hashlib.sha256(text).digest()
        + len(text).to_bytes(8, "big")
        + xxhash.xxh3_64_digest(text)
    )


def merge_sorted_runs(runs: pa.Table, keep: KeepPolicy) -> pa.Table:
    """Merge concatenated sorted runs into a single run with one entry per distinct text.

    Entries are combined only if the digest, length and secondary hash all match. NumPy's stable sort detects and
    merges the presorted runs, and is correct for any input order.
    """
    keys = flatten_to_bytes(runs["fingerprint"].combine_chunks())[0].view(
        f"S{FINGERPRINT_BYTES}"
    )
    order = np.argsort(keys, kind="stable")
    keys, merged = keys[order], runs.take(order)
    is_group_start = np.append(True, keys[1:] != keys[:-1])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = is_group_start.cumsum() - 1

    doc_ids = merged["doc_id"].fill_null(0).to_numpy()
    sort_keys = [
        merged["checksum"],
        doc_ids if keep == "smallest" else ~doc_ids,
        merged["doc_id"].is_null(),
    ]
    retained_indices = np.lexsort([*map(np.asarray, sort_keys), group_ids])[
        group_starts
    ]
    leaves = merged["leaves"].combine_chunks()
    group_leaf_pairs = np.unique(
        group_ids[leaves.value_parent_indices().to_numpy()] << 32
        | leaves.flatten().to_numpy()
    )
    merged_leaves = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(group_leaf_pairs >> 32)),
        group_leaf_pairs.astype(np.int32),
    )
    return (
        merged.select(["fingerprint", "doc_id", "checksum"])
        .take(retained_indices)
        .append_column(
            "group_size",
            [np.add.reduceat(merged["group_size"].to_numpy(), group_starts)],
        )
        .append_column("leaves", merged_leaves)
    )


def _assign_leaves(docs: DataFrame, ignore_ascii_case: bool) -> StagedTable:
    """Compute each row's fingerprint and leaf, materialized so that executor loss cannot change a row's leaf."""

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches):
            texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
            fingerprints = [
                fingerprint(text.lower() if ignore_ascii_case else text)
                for text in texts
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    keyed = docs.select(row_key(), "text").select("row_key.*", "text")
    fingerprinted = keyed.mapInArrow(
        add_fingerprints, "doc_id BIGINT, checksum BIGINT, fingerprint BINARY"
    )
    # The low 33 bits of this id are the row index within the partition.
    row_index_sql = f"monotonically_increasing_id() % {1 << 33} AS place"
    return StagedTable(
        fingerprinted.sortWithinPartitions("fingerprint").selectExpr(
            "*", "spark_partition_id() AS leaf", row_index_sql
        ),
        n_leaves="coalesce(max(leaf), 0) + 1",
        largest_leaf="coalesce(max(place), 0) + 1",
    )


def _join_duplicate_groups(
    leaves: StagedTable, keep: KeepPolicy, fan_in: int, how: str
) -> DataFrame:
    """Join rows to their duplicate groups. The join key includes the leaf to avoid skew from very large groups."""
    duplicate_groups = _tree_merge(leaves, keep, fan_in).filter("group_size > 1")
    retained_cols = ["doc_id AS keep_id", "checksum AS keep_checksum"]
    groups_by_leaf = duplicate_groups.selectExpr(
        "fingerprint", "explode(leaves) AS leaf", *retained_cols, "group_size"
    )
    return leaves.rows.join(groups_by_leaf, ["fingerprint", "leaf"], how)


def _tree_merge(leaves: StagedTable, keep: KeepPolicy, fan_in: int) -> DataFrame:
    """Run all merge rounds and return one entry per distinct text."""
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError(
            f"keep must be 'smallest' or 'largest' and fan_in at least 2, got {keep!r} and {fan_in}"
        )

    def merge(runs: pa.Table) -> pa.Table:
        return merge_sorted_runs(runs, keep)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from merge(pa.table(batch)).to_batches()

    initial_entries = leaves.rows.selectExpr(
        "fingerprint", "doc_id", "checksum", "1L AS group_size", "array(leaf) AS leaves"
    )
    entries = initial_entries.mapInArrow(deduplicate_batches, ENTRIES)
    ranges_per_leaf = math.ceil(leaves["largest_leaf"] / MERGE_ROWS)
    leaves_per_subtree = 1
    while leaves_per_subtree == 1 or leaves_per_subtree < leaves["n_leaves"]:
        leaves_per_subtree *= fan_in
        n_ranges = min(leaves_per_subtree, leaves["n_leaves"]) * ranges_per_leaf
        keyed_entries = entries.selectExpr(
            "*",
            f"leaves[0] DIV {leaves_per_subtree} AS subtree",
            f"shiftright(bigint(conv(hex(substring(fingerprint, 1, 4)), 16, 10)) * {n_ranges}, 32) AS digest_range",
        )
        entries = keyed_entries.groupBy("subtree", "digest_range").applyInArrow(
            merge, ENTRIES
        )
    return entries
