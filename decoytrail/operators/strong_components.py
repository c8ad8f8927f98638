"""Strongly connected components, by the forward-backward method with trimming (Hong, Rodia and Olukotun, 2013)."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame

from decoytrail.frames import (
    aggregate,
    run_concurrently,
    apply_per_group,
    union_by_name,
)
from decoytrail.operators.bloom import join_small_table
from decoytrail.operators.components import LABELS_SCHEMA, split_by_component_size
from decoytrail.operators.distances import nearest_targets
from decoytrail.operators.graph import compute_degrees, induced_edges, reverse_edges
from decoytrail.operators.joins import skew_safe_join
from decoytrail.settings import task_rows
from decoytrail.storage.scratch import StagedTable, stage

# Trimming continues while each iteration retains at most this fraction of the links.
MOST_LEFT_BY_TRIM = 0.8


def label_strong_components(link_rows: DataFrame) -> DataFrame:
    """Return ``(id, label)``, where vertices share a label if and only if they are mutually reachable.

    A label is the id of one of the component's vertices. Vertices missing from the result are singleton components.

    A pivot's component consists of the vertices that both reach it and are reachable from it. For a well-connected
    pivot this is the giant component, and removing it splits the network into small subgraphs that are each solved
    within one task. Subgraphs that are still large each get their own pivot in the next pass.
    """
    remaining = StagedTable(
        link_rows.filter("src != dst").selectExpr("src", "dst", "0L AS piece")
    )
    label_dfs = []
    for attempt in count():
        regions = StagedTable(
            _regions(remaining.rows, attempt),
            n_unsolved="count_if(NOT (is_upstream AND is_downstream))",
        )
        label_dfs.append(
            regions.rows.filter("is_upstream AND is_downstream").selectExpr(
                "id", "pivot_id AS label"
            )
        )
        small_subgraphs, remaining = split_by_component_size(
            _trim_sources_and_sinks(
                StagedTable(_filter_cycle_candidate_links(remaining.rows, regions))
            )
        )
        label_dfs.append(
            apply_per_group(
                small_subgraphs, ["bin"], _find_components_in_memory, LABELS_SCHEMA
            )
        )
        if remaining is None:
            return union_by_name(*label_dfs)


def _regions(link_rows: DataFrame, attempt: int) -> DataFrame:
    """Flag whether each vertex with incoming and outgoing links is upstream or downstream of its subgraph's pivot."""
    internal_vertices = stage(
        compute_degrees(link_rows, ["piece"]).filter("n_in > 0 AND n_out > 0")
    )
    pivots = aggregate(
        internal_vertices,
        ["piece"],
        id=f"max_by(id, struct(least(n_in, n_out), xxhash64({attempt}, id)))",
    )
    upstream, downstream = run_concurrently(
        link_rows.sparkSession,
        lambda: nearest_targets(link_rows, pivots),
        lambda: nearest_targets(reverse_edges(link_rows), pivots),
    )
    return (
        internal_vertices.join(
            upstream.selectExpr("id", "nearest_id AS pivot_id"), "id", "left"
        )
        .join(downstream, "id", "left")
        .selectExpr(
            "id",
            "pivot_id",
            "pivot_id IS NOT NULL AS is_upstream",
            "hops IS NOT NULL AS is_downstream",
        )
    )


def _filter_cycle_candidate_links(
    link_rows: DataFrame, regions: StagedTable
) -> DataFrame:
    """Keep the links between unlabeled vertices in the same region.

    A cycle outside the pivot's component lies entirely in one region: upstream, downstream, or neither.
    """
    region_cols = ["is_upstream", "is_downstream"]
    unlabeled = regions.rows.filter("NOT (is_upstream AND is_downstream)")
    links_from_unlabeled = join_small_table(
        link_rows,
        unlabeled.selectExpr("id AS src", *region_cols),
        regions["n_unsolved"],
        ["src"],
    )
    return skew_safe_join(
        links_from_unlabeled,
        unlabeled.selectExpr("id AS dst", *region_cols),
        ["dst", *region_cols],
    ).select("src", "dst")


def _trim_sources_and_sinks(link_rows: StagedTable) -> StagedTable:
    """Iteratively remove sources and sinks. They lie on no cycle, but connect small components into large subgraphs."""
    while link_rows.count > task_rows(link_rows.rows.sparkSession):
        internal_vertices = stage(
            compute_degrees(link_rows.rows)
            .filter("n_in > 0 AND n_out > 0")
            .select("id")
        )
        n_before = link_rows.count
        link_rows = StagedTable(induced_edges(link_rows.rows, internal_vertices))
        if link_rows.count > MOST_LEFT_BY_TRIM * n_before:
            break
    return link_rows


def _find_components_in_memory(link_rows: list[dict]) -> list[tuple[int, int]]:
    """Label strongly connected components with Kosaraju's algorithm."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for link in link_rows:
        successors[link["src"]].append(link["dst"])
        predecessors[link["dst"]].append(link["src"])
    visited, labeled = set(), set()
    post_order = [
        vertex
        for start in successors
        for vertex in _traverse_post_order(successors, start, visited)
    ]
    return [
        (vertex, root)
        for root in reversed(post_order)
        for vertex in _traverse_post_order(predecessors, root, labeled)
    ]


def _traverse_post_order(
    adjacency: dict[int, list[int]], start: int, visited: set[int]
) -> Iterator[int]:
    """Yield the unvisited vertices reachable from ``start`` in depth-first post-order, adding them to ``visited``."""
    if start in visited:
        return
    visited.add(start)
    stack = [(start, iter(adjacency.get(start, ())))]
    while stack:
        next_vertex = next(
            (vertex for vertex in stack[-1][1] if vertex not in visited), None
        )
        if next_vertex is None:
            yield stack.pop()[0]
        else:
            visited.add(next_vertex)
            stack.append((next_vertex, iter(adjacency.get(next_vertex, ()))))


def find_component_exits(link_rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the source ``id`` of every link that leaves its strongly connected component."""
    for endpoint in ("src", "dst"):
        link_rows = skew_safe_join(
            link_rows,
            labels.selectExpr(f"id AS {endpoint}", f"label AS {endpoint}_label"),
            [endpoint],
            "left",
        )
    return link_rows.filter(
        "coalesce(src_label, src) != coalesce(dst_label, dst)"
    ).selectExpr("src AS id")
