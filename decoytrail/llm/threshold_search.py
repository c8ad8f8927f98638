"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor (2001).

Each task sorts a *shard* of the candidates by every dimension and scans the sorted lists in lockstep: descending where
the query component is positive, ascending where it is negative. Every row encountered is fully scored. The values at
the cursors give an upper bound on the score of any unseen row, so a query stops once its k-th score exceeds that bound.

Shards are partitions of *cells*, which group vectors by nearest pivot. A query first searches one promising shard, and
the k-th score found there becomes its lower bound (``floor``). It is then routed only to cells whose bounding ball
could contain a score at or above that bound, which also serves as the initial threshold there. On clustered vectors
this prunes most shards.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, top_n_per_group
from decoytrail.llm.batches import sizes_to_offsets
from decoytrail.operators.joins import skew_safe_join
from decoytrail.storage.scratch import StagedTable, stage, tidy

# Query batch size. A batch advances its cursors together and scores all rows it encounters in one matrix product.
QUERIES_IN_STEP = 64

# Limit the number of pivots, since they are collected to the driver and held in memory by every task.
MAX_CELLS = 1024
CELLS_PER_SHARD = 2

# Doubles represent all integers below EXACT_DOUBLES exactly. Bounds on larger sums get a relative error margin.
EXACT_DOUBLES = 2.0**53
MARGIN = 1e-9

# Scores are clamped to +/-OVERFLOW. A clamped score only raises an error if it ends up in the result.
OVERFLOW = np.iinfo(np.int64).max
UNSCORED = np.iinfo(np.int64).min

QUERY = ["query_id", "variant"]
SHARD = ["cell", "part"]
FOUND = "query_id BIGINT, variant BIGINT, vec_id BIGINT, score BIGINT"


def quantize_vector(vector: str | Column, scale: int) -> Column:
    """Map each component ``x``, of any magnitude, to ``floor(scale * x)`` as a double, or to null if not finite."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return (
            F.when(F.abs(scaled) < EXACT_DOUBLES, F.floor(scaled).cast("double"))
            .when(F.abs(scaled) < math.inf, scaled)
            .when(
                F.abs(value) < math.inf,
                F.raise_error(f"{scale} times a component is too large for a double"),
            )
        )

    return F.transform(vector, quantize_component)


@tidy
def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, excluding candidates with the query's id.

    Both inputs have ``vec_id`` and ``vector``, an array of integers or of finite, integer-valued doubles. Returns
    ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties go to the smaller id, and a query with
    fewer than ``k`` candidates returns all of them. Components may be of any magnitude; an error is raised only if a
    score in the result overflows 64 bits.

    Rows with a null id, vector or component are dropped. Vectors may have any length, including zero, and missing
    components are treated as 0. Identical rows are deduplicated, and distinct vectors that share an id are ranked
    separately. Other columns are ignored regardless of their names, and an empty input returns no rows.

    Args:
        queries: Query vectors.
        candidates: Candidate vectors to search.
        k: Number of results per query.
        shard_rows: Approximate maximum number of candidates per task.
        block_rows: Approximate maximum number of queries per task. A shard is replicated and sorted once per block.
    """
    if min(k, shard_rows, block_rows) < 1:
        raise ValueError("k, shard_rows and block_rows must be at least 1")
    index = CellIndex(StagedTable(_filter_valid_vectors(candidates)), shard_rows)
    routed_queries = stage(
        index.with_first_shard(
            _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id"), k
        )
    )
    results = _search(
        routed_queries.withColumn("floor", F.lit(None).cast("bigint")),
        index.members,
        k,
        block_rows,
    )
    if index.n_shards > 1:
        results = stage(results)
        lower_bounds = aggregate(
            results, QUERY, floor=f"IF(count(*) = {k}, min(score), NULL)"
        )
        visits = index.further_shards(routed_queries.join(lower_bounds, QUERY, "left"))
        results = results.union(_search(visits, index.members, k, block_rows))
    checked_score = f"IF(abs(score) < {OVERFLOW}, score, raise_error('a score of query ' || query_id || ' exceeds 64 bits'))"
    top_k = top_n_per_group(results, QUERY, [F.desc("score"), "vec_id"], k)
    return top_k.selectExpr(
        "query_id", "place AS rank", "vec_id", f"{checked_score} AS score"
    )


class CellIndex:
    """Candidates partitioned into cells by nearest sampled pivot. Large cells are hash-partitioned into several parts.

    Attributes:
        members: The candidates with their ``cell`` and ``part``, which together form the shard key.
        n_shards: The number of shards.
    """

    def __init__(self, candidates: StagedTable, shard_rows: int) -> None:
        n_cells = min(CELLS_PER_SHARD * (candidates.count // shard_rows) + 1, MAX_CELLS)
        sample = candidates.rows.orderBy("variant").limit(n_cells).toArrow()["vector"]
        self._pivots = pivots = (
            _to_padded_matrix(sample, 1).astype(np.float64)
            if len(sample)
            else np.zeros((1, 1))
        )

        @F.arrow_udf("cell BIGINT, distance DOUBLE")
        def find_nearest_pivot(column: pa.Array) -> pa.Array:
            vectors, centers = _to_aligned_matrices(column, pivots)
            cell_ids = (2 * vectors @ centers.T - (centers**2).sum(axis=1)).argmax(
                axis=1
            )
            distances = np.linalg.norm(vectors - centers[cell_ids], axis=1)
            return pa.StructArray.from_arrays(
                [cell_ids, distances], ["cell", "distance"]
            )

        assigned = (
            stage(candidates.rows.withColumn("home", find_nearest_pivot("vector")))
            .select("*", "home.*")
            .drop("home")
        )
        cell_stats = aggregate(
            assigned, ["cell"], size="count(*)", radius="max(distance)"
        ).toArrow()
        nonempty_cells, sizes, radii = (
            column.to_numpy() for column in cell_stats.columns
        )
        self._sizes = np.zeros(len(pivots), np.int64)
        self._radii = np.zeros(len(pivots))
        self._sizes[nonempty_cells], self._radii[nonempty_cells] = sizes, radii
        n_parts = -(self._sizes // -shard_rows)
        self._parts_of_cell = F.expr(
            f"array({', '.join(f'{n}L' for n in n_parts)})[int(cell)]"
        )
        self.members = self._with_part(assigned.drop("distance"))
        self.n_shards = n_parts.sum()

    def with_first_shard(self, queries: DataFrame, k: int) -> DataFrame:
        """Route each query to one shard of the cell with the best-scoring pivot, among cells that can give a bound."""
        pivots = self._pivots
        is_too_small = self._sizes < min(k + 1, self._sizes.max())

        @F.arrow_udf("BIGINT")
        def find_best_cell(column: pa.Array) -> pa.Array:
            vectors, centers = _to_aligned_matrices(column, pivots)
            return pa.array(
                np.where(is_too_small, -np.inf, vectors @ centers.T).argmax(axis=1)
            )

        return self._with_part(queries.withColumn("cell", find_best_cell("vector")))

    def further_shards(self, queries: DataFrame) -> DataFrame:
        """Route each query to all shards, other than its first, that could contain a score of at least ``floor``."""
        pivots = self._pivots
        radii = self._radii
        is_empty = self._sizes == 0

        @F.arrow_udf("ARRAY<BIGINT>")
        def find_cells_to_probe(column: pa.Array, lower_bounds: pa.Array) -> pa.Array:
            vectors, centers = _to_aligned_matrices(column, pivots)
            padded_radii = radii + MARGIN * (radii + np.linalg.norm(centers, axis=1))
            upper_bounds = vectors @ centers.T + np.outer(
                np.linalg.norm(vectors, axis=1), padded_radii
            )
            should_probe = ~(
                is_empty
                | (upper_bounds < lower_bounds.to_numpy(zero_copy_only=False)[:, None])
            )
            return pa.ListArray.from_arrays(
                sizes_to_offsets(should_probe.sum(axis=1)).astype(np.int32),
                np.nonzero(should_probe)[1],
            )

        routed = stage(
            queries.withColumn("cells", find_cells_to_probe("vector", "floor"))
        )
        return (
            routed.selectExpr(
                *QUERY,
                "vector",
                "floor",
                "struct(cell, part) AS searched",
                "explode(cells) AS cell",
            )
            .withColumn(
                "part", F.explode(F.sequence(F.lit(0), self._parts_of_cell - 1))
            )
            .filter("struct(cell, part) != searched")
        )

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "part", F.pmod("variant", F.greatest(self._parts_of_cell, F.lit(1)))
        )


class SearchState(NamedTuple):
    """Per-query search state: the scores of the scanned rows, the minimum qualifying score, and the scan depth."""

    scores: np.ndarray
    kth_scores: np.ndarray
    depths: np.ndarray


class SortedLists:
    """The rows of a shard, sorted in ascending order by each dimension separately."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids = ids
        self._vectors = vectors
        self._rows = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0).astype(
            np.float64
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        lower_bounds: np.ndarray | int = UNSCORED,
    ) -> SearchState:
        """Scan the lists in increasing step sizes until every query has terminated or every row has been seen."""
        n_rows = len(self._ids)
        scores = np.full((len(queries), n_rows), UNSCORED)
        top_scores = np.full((min(k, n_rows), len(queries)), lower_bounds).T
        depths = np.zeros(len(queries), np.int64)
        unseen = np.ones(n_rows, bool)
        max_abs_scores = np.abs(queries.astype(np.float64)) @ np.abs(
            self._values[[0, -1]]
        ).max(axis=0)
        fits_in_double = max_abs_scores.max() < EXACT_DOUBLES
        margins = 0 * max_abs_scores if fits_in_double else MARGIN * max_abs_scores

        active, depth = np.arange(len(queries)), 0
        while len(active) and unseen.any():
            step = slice(depth, depth := min(depth + depth // 2 + 1, n_rows))
            weights = queries[active]
            from_top = self._rows[::-1][step, (weights >= 0).any(axis=0)]
            from_bottom = self._rows[step, (weights < 0).any(axis=0)]
            new_rows = np.union1d(
                from_top[unseen[from_top]], from_bottom[unseen[from_bottom]]
            )
            unseen[new_rows] = False

            new_scores = _exact_inner_products(
                weights, self._vectors[new_rows], fits_in_double
            )
            new_scores[query_ids[active, None] == self._ids[new_rows]] = UNSCORED
            scores[np.ix_(active, new_rows)] = new_scores
            top_scores[active] = np.partition(
                np.hstack([top_scores[active], new_scores]), len(new_rows), axis=1
            )[:, len(new_rows) :]

            upper_bounds = (
                weights
                * np.where(weights >= 0, self._values[-depth], self._values[depth - 1])
            ).sum(axis=1)
            depths[active] = depth
            # Use a strict comparison: an unseen row that ties the k-th score could still win the tie-break on id.
            kth_scores = top_scores[active, 0]
            active = active[
                (kth_scores == UNSCORED)
                | ~(kth_scores > upper_bounds + margins[active])
            ]
        return SearchState(scores, top_scores[:, 0], depths)


def _exact_inner_products(
    left: np.ndarray, right: np.ndarray, fits_in_double: bool
) -> np.ndarray:
    """Compute pairwise inner products clamped to ``OVERFLOW``, using Python integers where doubles could round."""
    left_float = left.astype(np.float64, copy=False)
    right_float = right.astype(np.float64, copy=False).T
    if fits_in_double:
        return (left_float @ right_float).astype(np.int64)
    is_exact = np.abs(left_float) @ np.abs(right_float) < EXACT_DOUBLES
    products = np.where(is_exact, left_float @ right_float, 0).astype(np.int64)
    for i, j in zip(*np.nonzero(~is_exact), strict=True):
        product = sum(
            int(x) * int(y)
            for x, y in zip(left[i].tolist(), right[j].tolist(), strict=True)
        )
        products[i, j] = max(-OVERFLOW, min(product, OVERFLOW))
    return products


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    element_type = (
        "DOUBLE"
        if dict(df.dtypes)["vector"] in ("array<float>", "array<double>")
        else "BIGINT"
    )
    typed = df.selectExpr(
        "bigint(vec_id)", f"CAST(vector AS ARRAY<{element_type}>) AS vector"
    )
    valid = typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return valid.distinct().withColumn("variant", F.xxhash64("vec_id", "vector"))


def _search(
    visits: DataFrame, members: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return each shard's top ``k`` candidates for every query routed to it. Shards with no queries are skipped."""

    def search_block(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = np.concatenate(
            [np.zeros((0, 4), np.int64), *_search_shard(block, shard, k)]
        )
        return pa.table(list(results.T), [*QUERY, "vec_id", "score"])

    block_counts = StagedTable(
        aggregate(visits, SHARD, n_blocks=f"ceil(count(*) / {block_rows})")
    )
    blocks = skew_safe_join(visits, block_counts.rows, SHARD).selectExpr(
        *SHARD, *QUERY, "vector", "floor", "pmod(xxhash64(variant), n_blocks) AS block"
    )
    shards = skew_safe_join(
        members, block_counts.rows_in(members.sparkSession), SHARD
    ).selectExpr(
        *SHARD, "vec_id", "vector", "explode(sequence(0L, n_blocks - 1)) AS block"
    )
    return (
        blocks.groupBy(*SHARD, "block")
        .cogroup(shards.groupBy(*SHARD, "block"))
        .applyInArrow(search_block, FOUND)
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> Iterator[np.ndarray]:
    """Search one shard for one block of queries, yielding batches of rows in the ``FOUND`` schema."""
    if not block.num_rows or not shard.num_rows:
        return
    width = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (block, shard)
        ),
    )
    ids = shard["vec_id"].to_numpy()
    query_ids = block["query_id"].to_numpy()
    variants = block["variant"].to_numpy()
    sorted_lists = SortedLists(ids, _to_padded_matrix(shard["vector"], width))
    queries = _to_padded_matrix(block["vector"], width)
    lower_bounds = block["floor"].fill_null(UNSCORED).to_numpy()
    for start in range(0, len(queries), QUERIES_IN_STEP):
        batch = slice(start, start + QUERIES_IN_STEP)
        scores, kth_scores, _ = sorted_lists.search(
            query_ids[batch], queries[batch], k, lower_bounds[batch]
        )
        query_idx, row_idx = np.nonzero(
            (scores >= kth_scores[:, None]) & (scores != UNSCORED)
        )
        order = np.lexsort([ids[row_idx], -scores[query_idx, row_idx], query_idx])
        top_k_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
        ]
        query_idx = query_idx[top_k_idx]
        row_idx = row_idx[top_k_idx]
        yield np.column_stack(
            [
                query_ids[batch][query_idx],
                variants[batch][query_idx],
                ids[row_idx],
                scores[query_idx, row_idx],
            ]
        )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int
) -> np.ndarray:
    """Convert vectors to the rows of a zero-padded matrix with at least ``min_width`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix


def _to_aligned_matrices(
    vectors: pa.Array, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and pivots as float64 matrices, zero-padded to the same number of columns."""
    matrix = _to_padded_matrix(vectors, pivots.shape[1]).astype(np.float64)
    return matrix, np.pad(pivots, [(0, 0), (0, matrix.shape[1] - pivots.shape[1])])
