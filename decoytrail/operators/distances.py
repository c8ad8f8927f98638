"""Shortest distances to the nearest of many targets, with no depth limit.

A distributed breadth-first search (BFS) runs while the frontier is large. Once the frontier shrinks, the remaining
graph is mostly chains and small components, which would need many more levels for little progress. Each remaining
component that fits in one task is then solved in memory, and chains in the larger components are contracted into
shortcut links before the search resumes.

A *candidate* is a tentative distance ``(id, hops, nearest_id)`` from a vertex to a target, not yet known to be minimal.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame

from decoytrail.frames import aggregate, apply_per_group, union_by_name
from decoytrail.operators.bloom import join_small_table, with_bloom_flag
from decoytrail.operators.components import split_by_component_size
from decoytrail.operators.graph import (
    compute_degrees,
    exclude_incident_edges,
    induced_edges,
)
from decoytrail.operators.joins import skew_safe_join
from decoytrail.settings import task_rows
from decoytrail.storage.scratch import AppendOnlyTable, StagedTable, stage, tidy

DISTANCES_SCHEMA = "id BIGINT, hops INT, nearest_id BIGINT"


@tidy
def nearest_targets(link_rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``(id, hops, nearest_id)`` for each vertex that can reach a target, breaking ties by lowest target id."""
    active_links = link_rows.filter("src != dst").selectExpr(
        "src", "dst", "1 AS length"
    )
    candidates = targets.selectExpr("id", "0 AS hops", "id AS nearest_id")
    distances = AppendOnlyTable()
    contracted_links = []
    n_active = None
    depth = 0
    while True:
        # Scale the minimum number of levels with the current depth, so that a deep search is rarely interrupted.
        settled, n_levels, candidates = _run_distributed_bfs(
            active_links, candidates, min_levels=depth // 4
        )
        distances.add(settled)
        depth += n_levels
        if candidates is None:
            break
        # Encode candidates as self-loops so that they are grouped with the links of their component.
        self_loops = candidates.selectExpr(
            "id AS src", "id AS dst", "hops", "nearest_id"
        )
        remaining = StagedTable(
            union_by_name(exclude_incident_edges(active_links, settled), self_loops)
        )
        has_stalled = n_active is not None and remaining.count > n_active / 2
        if has_stalled or remaining.count <= task_rows(targets.sparkSession):
            small_components, remaining = split_by_component_size(remaining)
            distances.add(
                stage(
                    apply_per_group(
                        small_components, ["bin"], _dijkstra_in_memory, DISTANCES_SCHEMA
                    )
                )
            )
            if remaining is None:
                break
        active_links = remaining.rows.filter("src != dst").select(
            "src", "dst", "length"
        )
        n_active = remaining.count
        candidates = remaining.rows.filter("src = dst").selectExpr(
            "src AS id", "hops", "nearest_id"
        )
        if has_stalled:
            active_links, removed_links = _contract_chains(
                active_links, candidates, n_active
            )
            contracted_links += removed_links

    for out_links in reversed(contracted_links):
        best = aggregate(
            _expand_frontier(distances.rows, out_links),
            ["id"],
            best="min(struct(hops, nearest_id))",
        )
        distances.add(stage(best.select("id", "best.*")))
    return distances.rows


def _expand_frontier(
    settled: DataFrame, link_rows: DataFrame, max_settled: int | None = None
) -> DataFrame:
    """Return a candidate for each link into ``settled``.

    If ``max_settled`` gives an upper bound on the size of ``settled``, no other links are shuffled.
    """
    frontier = settled.withColumnRenamed("id", "dst")
    joined = (
        skew_safe_join(link_rows, frontier, ["dst"])
        if max_settled is None
        else join_small_table(link_rows, frontier, max_settled, ["dst"])
    )
    return joined.selectExpr("src AS id", "hops + length AS hops", "nearest_id")


def _run_distributed_bfs(
    active_links: DataFrame, candidates: DataFrame, min_levels: int
) -> tuple[DataFrame, int, DataFrame | None]:
    """Settle the shortest candidates, level by level, until few remain.

    Returns the settled vertices, the number of levels, and the remaining candidates (``None`` if there are none).

    Each level shuffles only its incoming links and the settled vertices that those links start from, so the total
    shuffle volume is about that of one pass over the links.
    """
    settled, frontier_sizes = AppendOnlyTable(), []
    settled.add(candidates.limit(0))
    while (frontier := StagedTable(candidates, shortest="min(hops)")).count:
        if len(frontier_sizes) > min_levels and frontier.count <= min(
            frontier_sizes[-1], sum(frontier_sizes) / 3
        ):
            return settled.rows, len(frontier_sizes), frontier.rows
        frontier_sizes.append(frontier.count)
        settled.add(level := frontier.rows.filter(f"hops = {frontier['shortest']}"))
        deferred = frontier.rows.filter(f"hops > {frontier['shortest']}")
        candidates = _best_unsettled_candidates(
            union_by_name(
                deferred, _expand_frontier(level, active_links, frontier.count)
            ),
            settled.rows,
            sum(frontier_sizes),
        )
    return settled.rows, len(frontier_sizes), None


def _best_unsettled_candidates(
    candidates: DataFrame, settled: DataFrame, max_settled: int
) -> DataFrame:
    """Return the best candidate per unsettled vertex and distance. ``settled`` has at most ``max_settled`` rows."""
    candidates = aggregate(candidates, ["id", "hops"], nearest_id="min(nearest_id)")
    settled_ids = settled.select("id")
    if max_settled <= task_rows(candidates.sparkSession):
        return candidates.join(settled_ids.hint("broadcast"), "id", "left_anti")
    staged = StagedTable(candidates)
    revisited_ids = with_bloom_flag(
        settled_ids, staged.rows.select("id"), staged.count, "is_offered"
    ).filter("is_offered")
    return staged.rows.join(revisited_ids, "id", "left_anti")


def _contract_chains(
    active_links: DataFrame, candidates: DataFrame, n_links: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Replace low-degree pass-through vertices with shortcut links for as long as the graph shrinks significantly.

    Each pass removes an independent set of such vertices, about a third of any chain. Returns the new links and, per
    pass, the outgoing links of the removed vertices, from which their distances are computed later.
    """
    removed_links = []
    while n_links > task_rows(candidates.sparkSession):
        low_degree = stage(
            compute_degrees(active_links)
            .filter("n_in <= 2 AND n_out <= 2")
            .join(candidates, "id", "left_anti")
        )
        excluded_id_sql = (
            f"IF(xxhash64({n_links}L, src) < xxhash64({n_links}L, dst), src, dst) AS id"
        )
        independent_set = StagedTable(
            low_degree.join(
                induced_edges(active_links, low_degree).selectExpr(excluded_id_sql),
                "id",
                "left_anti",
            )
        )
        if independent_set.count < n_links / 10:
            break
        outgoing = stage(
            skew_safe_join(
                active_links, independent_set.rows.selectExpr("id AS src"), ["src"]
            )
        )
        shortcuts = skew_safe_join(
            active_links, outgoing.toDF("dst", "beyond", "extra"), ["dst"]
        ).filter("src != beyond")
        shortcuts = shortcuts.selectExpr(
            "src", "beyond AS dst", "length + extra AS length"
        )
        retained_links = exclude_incident_edges(active_links, independent_set.rows)
        contracted = StagedTable(
            aggregate(
                union_by_name(retained_links, shortcuts),
                ["src", "dst"],
                length="min(length)",
            )
        )
        removed_links.append(outgoing)
        active_links = contracted.rows
        n_links = contracted.count
    return active_links, removed_links


def _dijkstra_in_memory(rows: list[dict]) -> Iterator[tuple[int, int, int]]:
    """Run Dijkstra's algorithm on the reversed graph, starting from the candidates."""
    incoming, settled = defaultdict(list), set()
    heap = sorted(
        (row["hops"], row["nearest_id"], row["src"])
        for row in rows
        if row["length"] is None
    )
    for row in rows:
        if row["length"] is not None:
            incoming[row["dst"]].append((row["src"], row["length"]))
    while heap:
        hops, nearest_id, vertex = heapq.heappop(heap)
        if vertex not in settled:
            settled.add(vertex)
            yield vertex, hops, nearest_id
            for source, length in incoming[vertex]:
                heapq.heappush(heap, (hops + length, nearest_id, source))
