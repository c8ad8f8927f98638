"""Assign node IDs in the trie of a string column without materializing the trie on a single machine.

In sorted order, each string shares its leading nodes with the previous string, and the rest of its path is new. Each
range partition can therefore assign its own node IDs in a single pass. Any node shared by two ranges is a prefix of
the first key of the later range, so these *boundary keys* are assigned their IDs up front.
"""

from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from decoytrail.frames import aggregate
from decoytrail.storage.scratch import stage

# Each range partition gets a block of 2**RANGE_BITS node IDs. The first block is reserved for the boundary keys.
RANGE_BITS = 40


class TriePath(NamedTuple):
    """A string and the node ID of each of its non-empty prefixes."""

    key: str
    nodes: list[int]

    def shared_with(self, key: str) -> list[int]:
        """Return the node IDs of the common prefix with ``key``."""
        return self.nodes[: len(commonprefix([self.key, key]))]


EMPTY_TRIE_PATH = TriePath("", [])


class TriePathBuilder:
    """Builds trie paths for keys added in ascending order between two boundary keys."""

    def __init__(
        self,
        first_node_id: int,
        lower: TriePath = EMPTY_TRIE_PATH,
        upper: TriePath = EMPTY_TRIE_PATH,
    ) -> None:
        self._next_node = first_node_id
        self._previous = lower
        self._upper = upper

    def add(self, key: str) -> TriePath:
        """Add the next key and return its path."""
        shared_ids = max(
            self._previous.shared_with(key), self._upper.shared_with(key), key=len
        )
        new_ids = range(self._next_node, self._next_node + len(key) - len(shared_ids))
        self._next_node, self._previous = new_ids.stop, TriePath(
            key, [*shared_ids, *new_ids]
        )
        return self._previous


def with_trie_paths(df: DataFrame) -> DataFrame:
    """Replace ``key``, a valid non-null string, with ``path``: the node IDs of its non-empty prefixes, shortest first.

    Two prefixes get the same ID if and only if they are equal. The cost is linear in the total length of the keys, and
    the driver holds one key per shuffle partition.
    """
    partitioned_df = stage(
        df.repartitionByRange("key").selectExpr("*", "spark_partition_id() AS range_no")
    )
    min_keys = sorted(aggregate(partitioned_df, ["range_no"], key="min(key)").collect())
    boundary_paths = list(map(TriePathBuilder(0).add, (key for _, key in min_keys)))
    bounds_by_range = {
        range_no: boundary_paths[i : i + 2] for i, (range_no, _) in enumerate(min_keys)
    }

    def assign_node_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_range = builder = None
        for batch in batches:
            paths = []
            for range_no, key in zip(
                batch["range_no"].to_pylist(), batch["key"].to_pylist(), strict=True
            ):
                if range_no != current_range:
                    current_range = range_no
                    builder = TriePathBuilder(
                        range_no + 1 << RANGE_BITS, *bounds_by_range[range_no]
                    )
                paths.append(builder.add(key).nodes)
            yield batch.drop_columns(["range_no", "key"]).append_column(
                "path", pa.array(paths, pa.list_(pa.int64()))
            )

    sorted_df = partitioned_df.repartition("range_no").sortWithinPartitions(
        "range_no", "key"
    )
    return sorted_df.mapInArrow(
        assign_node_ids, f"{df.drop('key').schema.toDDL()}, path ARRAY<BIGINT>"
    )
