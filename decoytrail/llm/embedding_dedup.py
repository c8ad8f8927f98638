"""Embedding near-duplicate detection: an exact cosine similarity self-join with an 8-bit quantized prefilter.

1. Identical vectors with the same label are deduplicated into one *node*, so copies add no further cost.
2. Large labels are partitioned into Voronoi cells around sampled pivots. Each node is assigned to its nearest pivot's
   cell and replicated to each lower-numbered cell close enough to hold a match. Distant cells are never compared.
3. Each cell is split into tiles, and only the 8-bit codes are shuffled to them. Their dot products and error bounds
   identify the candidate pairs that may reach the threshold.
4. Only candidate nodes are joined back to their full vectors, and only candidate pairs are verified in double precision.

Each tile emits one row per linked node, regardless of its number of pairs. No step introduces false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, coalesce_by_row_count
from decoytrail.llm.batches import sizes_to_offsets
from decoytrail.llm.grids import assign_pairwise_tiles, apply_per_tile
from decoytrail.llm.quantization import (
    QUANTIZED_SCHEMA,
    ROUNDING_TOLERANCE,
    Quantized,
    to_scaled_matrix,
    normalize_rows,
)
from decoytrail.operators.components import label_connected_components
from decoytrail.operators.joins import skew_safe_join
from decoytrail.settings import SEED
from decoytrail.storage.scratch import StagedTable, stage, tidy

# Rows per matrix multiplication, chosen so that the result fits in the CPU cache.
MATMUL_BLOCK_ROWS = 256

# Spark sorts NaN above infinity, so the array_max check also excludes NaN.
IS_LINKABLE_SQL = """label IS NOT NULL AND size(array_compact(embedding)) = size(embedding)
              AND array_min(embedding) > double('-inf') AND array_max(embedding) < double('inf')
              AND (array_min(embedding) < 0 OR array_max(embedding) > 0)"""

# A 128-bit hash of the label and vector, and a 128-bit blocking key shared by vectors that are compared with each other.
CONTENT_HASH_SQL = "struct(xxhash64(1, label, embedding) AS high, xxhash64(2, label, embedding) AS low) AS content"
BLOCKING_KEY_SQL = "md5(concat(size(embedding), ':', string(label))) AS family"

TILE_ASSIGNMENT_SCHEMA = "tile BINARY, node BIGINT, on_left BOOLEAN, on_right BOOLEAN"


@dataclass(frozen=True)
class EmbeddingSettings:
    """Similarity threshold and partitioning settings. Only the threshold affects the result.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        block_rows: Approximate maximum number of vectors on each side of a tile, and the number of vectors per pivot.
        max_pivots: Maximum number of pivots across all labels. They are collected and broadcast to every task.
        seed: Random seed for pivot sampling and block assignment.
    """

    threshold: float = 0.98
    block_rows: int = 2048
    max_pivots: int = 4096
    seed: int = SEED

    def __post_init__(self) -> None:
        if not -1 <= self.threshold <= 1:
            raise ValueError(
                f"threshold must be between -1 and 1, got {self.threshold}"
            )
        if self.block_rows < 1 or self.max_pivots < 0:
            raise ValueError("blocks must not be empty, and max_pivots not negative")


DEFAULT_SETTINGS = EmbeddingSettings()


@tidy
def embedding_duplicates(
    vectors: DataFrame, settings: EmbeddingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` vectors meet the cosine similarity threshold.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (the number of other rows it is linked to),
    ``component_id`` (the smallest id in its connected component) and ``kept``, which is true for that id.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null or non-finite
    element. Vectors may have any dimension, but only those of equal dimension are compared. The threshold is inclusive,
    and identical vectors and duplicate rows are always linked. A null id is used as ``component_id`` only if the
    component has no other id. Other columns are ignored regardless of their names, and empty input gives an empty result.
    """
    hashed = vectors.selectExpr(
        "bigint(vec_id)",
        "label",
        "embedding",
        CONTENT_HASH_SQL,
        f"({IS_LINKABLE_SQL}) IS TRUE AS can_link",
    )
    distinct_vectors = aggregate(
        hashed.filter("can_link").selectExpr("*", BLOCKING_KEY_SQL),
        ["content"],
        family="first(family)",
        embedding="first(embedding)",
        n_copies="count(*)",
        first_id="min(vec_id)",
    )
    random_key_sql = f"xxhash64({settings.seed}, content) AS draw"
    nodes = StagedTable(
        distinct_vectors.selectExpr(
            "*", random_key_sql, "monotonically_increasing_id() AS node"
        )
    )

    tiles = assign_pairwise_tiles(
        _build_cell_members(nodes, settings), settings.block_rows
    )
    quantized_tiles = tiles.select(
        "tile", "node", "on_left", "on_right", "codes", "scale", "error"
    )
    candidates = apply_per_tile(
        quantized_tiles,
        partial(screen_tile, settings.threshold),
        TILE_ASSIGNMENT_SCHEMA,
    )
    candidate_vectors = skew_safe_join(
        candidates, nodes.rows.select("node", "embedding", "n_copies"), ["node"]
    )
    links = StagedTable(
        apply_per_tile(
            candidate_vectors,
            partial(link_tile, settings.threshold),
            "src BIGINT, dst BIGINT, n BIGINT",
        )
    )

    with_components = skew_safe_join(
        hashed.select("vec_id", "content"),
        _find_components(nodes.rows, links),
        ["content"],
        "left",
    )
    return with_components.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    ).withColumn("kept", F.expr("vec_id <=> component_id"))


def find_nearby_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's nearest pivot and a mask of the lower-numbered cells that may contain a match.

    A vector assigned to another cell lies beyond the hyperplane bisecting the two pivots, so the distance to that
    hyperplane is a lower bound on the distance to it. Linked unit vectors are at most ``sqrt(2 - 2 * threshold)`` apart.
    """
    similarities = unit_vectors @ pivots.T
    primary_cells = similarities.argmax(axis=1)
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[primary_cells] @ pivots.T, 0))
    margins = similarities.max(axis=1, keepdims=True) - similarities
    is_near = (
        margins <= np.sqrt(2 - 2 * threshold) * pivot_distances + ROUNDING_TOLERANCE
    )
    return primary_cells, is_near & (np.arange(len(pivots)) < primary_cells[:, None])


def screen_tile(threshold: float, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Filter a tile to the rows that may have a link within it, based on their quantized codes."""
    is_candidate = np.zeros(tile.num_rows, bool)
    for left_idx, right_indices in _iter_candidate_pairs(
        tile, Quantized.from_columns(tile), threshold
    ):
        is_candidate[left_idx] = is_candidate[right_indices] = True
    return tile.select(["tile", "node", "on_left", "on_right"]).filter(is_candidate)


def link_tile(threshold: float, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Return each linked node ``src``, its number of linked rows ``n`` in the tile, and a node ``dst`` in its component."""
    nodes = tile["node"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    matrix = to_scaled_matrix(tile["embedding"])
    norms = np.linalg.norm(matrix, axis=1)
    roots = nodes.copy()
    n_linked = np.zeros(len(nodes), np.int64)
    for left_idx, right_indices in _iter_candidate_pairs(
        tile, Quantized.of(normalize_rows(matrix)), threshold
    ):
        cosines = (matrix[right_indices] * matrix[left_idx]).sum(axis=1) / (
            norms[right_indices] * norms[left_idx]
        )
        matches = right_indices[cosines >= threshold]
        n_linked[left_idx] += n_copies[matches].sum()
        n_linked[matches] += n_copies[left_idx]
        if (roots[matches] != roots[left_idx]).any():
            roots_to_merge = np.append(roots[matches], roots[left_idx])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.record_batch({"src": nodes, "dst": roots, "n": n_linked}).filter(
        n_linked > 0
    )


def _iter_candidate_pairs(
    tile: pa.RecordBatch, quantized: Quantized, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left index with the right indices whose cosine upper bound meets the threshold. Pairs are unique."""
    on_left, on_right = (
        tile[side].to_numpy(zero_copy_only=False) for side in ("on_left", "on_right")
    )
    left = np.flatnonzero(on_left)
    right = np.flatnonzero(on_right)
    is_diagonal_tile = (on_left & on_right).any()
    for start in range(0, len(left), MATMUL_BLOCK_ROWS):
        left_indices = left[start : start + MATMUL_BLOCK_ROWS]
        right_indices = right[start:] if is_diagonal_tile else right
        is_candidate = quantized.cosine_bounds(left_indices, right_indices) >= threshold
        if is_diagonal_tile:
            is_candidate &= left_indices[:, None] < right_indices
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            yield left_indices[row], right_indices[is_candidate[row]]


def _pivots(nodes: StagedTable, settings: EmbeddingSettings) -> dict[str, np.ndarray]:
    """Sample a bounded number of nodes as pivots and return their unit vectors by blocking key (``family``)."""
    n_pivots = min(nodes.count // settings.block_rows, settings.max_pivots)
    if n_pivots < 2:
        return {}
    oversampled = nodes.rows.filter(
        f"draw / {2.0**64}D + 0.5 < {2 * n_pivots / nodes.count}D"
    )
    sample = (
        oversampled.orderBy("draw")
        .limit(n_pivots)
        .select("family", "embedding")
        .toArrow()
    )
    blocking_keys = sample["family"].unique().to_pylist()
    groups = (
        sample["embedding"].filter(pc.equal(sample["family"], key)).combine_chunks()
        for key in blocking_keys
    )
    return {
        key: normalize_rows(to_scaled_matrix(group))
        for key, group in zip(blocking_keys, groups, strict=True)
        if len(group) > 1
    }


def _build_cell_members(nodes: StagedTable, settings: EmbeddingSettings) -> DataFrame:
    """Return one quantized row per node and cell. Replicas are passive, so they are never compared with each other."""
    pivots = nodes.rows.sparkSession.sparkContext.broadcast(_pivots(nodes, settings))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["embedding"])
            for dim in dims.unique():
                dim_batch = batch.filter(pc.equal(dims, dim))
                for start in range(0, dim_batch.num_rows, MATMUL_BLOCK_ROWS):
                    yield _quantize_and_assign_cells(
                        dim_batch[start : start + MATMUL_BLOCK_ROWS],
                        pivots.value,
                        settings.threshold,
                    )

    schema = f"node BIGINT, draw BIGINT, family STRING, {QUANTIZED_SCHEMA}, home BIGINT, visited ARRAY<BIGINT>"
    # Materialize the assignments: another machine might round differently and change a boundary node's primary cell.
    assigned = stage(
        nodes.rows.select("node", "draw", "family", "embedding").mapInArrow(
            assign_cells, schema
        )
    )
    return assigned.selectExpr(
        "*", "explode(array_append(visited, home)) AS cell"
    ).selectExpr(
        "node",
        "draw",
        "codes",
        "scale",
        "error",
        "family || cell AS group",
        "cell != home AS is_passive",
        "1 AS load",
    )


def _quantize_and_assign_cells(
    batch: pa.RecordBatch, pivots: dict[str, np.ndarray], threshold: float
) -> pa.RecordBatch:
    """Quantize vectors of equal dimension and assign their cells. A blocking key without pivots has a single cell."""
    unit_vectors = normalize_rows(to_scaled_matrix(batch["embedding"]))
    blocking_keys = batch["family"].to_numpy(zero_copy_only=False)
    keys_with_pivots = pivots.keys() & set(blocking_keys)
    primary_cells = np.zeros(len(unit_vectors), np.int64)
    is_replica = np.zeros(
        (
            len(unit_vectors),
            max((len(pivots[key]) for key in keys_with_pivots), default=0),
        ),
        bool,
    )
    for key in keys_with_pivots:
        mask = blocking_keys == key
        primary_cells[mask], is_replica[mask, : len(pivots[key])] = find_nearby_cells(
            unit_vectors[mask], pivots[key], threshold
        )
    replica_cells = pa.ListArray.from_arrays(
        sizes_to_offsets(is_replica.sum(axis=1)).astype(np.int32),
        np.nonzero(is_replica)[1],
    )
    passthrough_cols = {name: batch[name] for name in ("node", "draw", "family")}
    return pa.record_batch(
        passthrough_cols
        | Quantized.of(unit_vectors).columns()
        | {"home": primary_cells, "visited": replica_cells}
    )


def _find_components(nodes: DataFrame, staged_links: StagedTable) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``content`` hash that has an exact duplicate or a link."""
    if not staged_links.count:
        return nodes.filter("n_copies > 1").selectExpr(
            "content", "n_copies - 1 AS n_links", "first_id AS component_id"
        )
    links = coalesce_by_row_count(staged_links.rows, staged_links.count)
    degrees = aggregate(
        links.withColumnRenamed("src", "node"), ["node"], n_others="sum(n)"
    )
    labels = label_connected_components(links, radius=1).withColumnRenamed("id", "node")
    n_links_sql = "n_copies - 1 + coalesce(n_others, 0) AS n_links"
    members = stage(
        nodes.join(degrees.join(labels, "node"), "node", "left")
        .selectExpr(
            "content", "first_id", "coalesce(label, node) AS label", n_links_sql
        )
        .filter("n_links > 0")
    )
    components = aggregate(members, ["label"], component_id="min(first_id)")
    return skew_safe_join(members, components, ["label"]).select(
        "content", "n_links", "component_id"
    )
