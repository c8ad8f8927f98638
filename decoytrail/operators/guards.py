"""Post-dominators (*guards*) of a vertex: the other vertices that lie on all its paths to a set of targets.

The immediate post-dominator of each vertex is its parent in a forest, which is built outwards from the targets.
Resolved vertices act as *exits* for the remaining graph, which splits into independent connected components. All exits
of a component have the same immediate post-dominator. Each iteration computes the distances to the exits and then
applies two rules to all vertices:

* A vertex that links to one with a different nearest exit has two vertex-disjoint paths to the exits. Its immediate
  post-dominator is that of the exits.
* If all links from one distance level to the next lower one end at the same vertex, that *gate* is the immediate
  post-dominator of the whole level. Deeper levels form a separate component, so a chain of any length is resolved in
  one iteration.

Components that fit in one task are then solved in memory, and the rest carry over to the next iteration.
"""

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, apply_per_group, union_by_name
from decoytrail.operators.components import split_by_component_size
from decoytrail.operators.distances import nearest_targets
from decoytrail.operators.graph import join_endpoint_attributes, links
from decoytrail.operators.joins import skew_safe_join
from decoytrail.operators.ordering import OrderedGroups
from decoytrail.storage.scratch import AppendOnlyTable, StagedTable, stage, tidy

GUARDS = "id BIGINT, guard_id BIGINT"


@tidy
def first_guards(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``(id, guard_id)`` for each vertex that can reach one of the distinct ``targets``.

    A path ends at the first target it reaches. ``guard_id`` is the immediate post-dominator. It is null for targets
    and when no other vertex lies on all paths.
    """
    exits = targets.selectExpr("id", "bigint(NULL) AS guard_id")
    guards = AppendOnlyTable()
    guards.add(exits)
    traversable_links = skew_safe_join(
        links(edges).filter("src != dst"),
        targets.selectExpr("id AS src"),
        ["src"],
        "left_anti",
    )
    open_links = stage(traversable_links.withColumn("piece", F.lit(0)))
    while True:
        resolved, remaining_links = _decide(open_links, exits)
        guards.add(resolved)
        small_components, large_components = split_by_component_size(
            StagedTable(
                _replace_exits_with_self_loops(
                    remaining_links, union_by_name(exits, resolved)
                )
            )
        )
        guards.add(
            stage(
                apply_per_group(
                    small_components, ["bin"], _find_guards_in_memory, GUARDS
                )
            )
        )
        if large_components is None:
            return guards.rows
        open_links = large_components.rows.selectExpr(
            "piece", "src", "coalesce(exit_id, dst) AS dst"
        )
        exits = stage(
            large_components.rows.filter("exit_id IS NOT NULL")
            .selectExpr("exit_id AS id", "guard_id")
            .distinct()
        )


@tidy
def _decide(open_links: DataFrame, exits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the vertices resolved by the two rules, and the links of the other vertices that can reach an exit."""
    with_distances = stage(
        join_endpoint_attributes(open_links, stage(nearest_targets(open_links, exits)))
    )
    level_keys = ["piece", "src_hops"]
    gates = aggregate(
        with_distances.filter("dst_hops < src_hops"),
        level_keys,
        gate="IF(min(dst) = max(dst), min(dst), NULL)",
    )
    deepest_first = OrderedGroups.of(gates, ["piece"], [F.desc("src_hops")])
    levels = deepest_first.with_max_before(
        "cut", "IF(gate IS NULL, NULL, struct(-src_hops AS height, gate))"
    ).rows
    # Redirect links that go beyond the next cut to its gate, since every path back must pass through that gate.
    redirected = stage(
        skew_safe_join(with_distances, levels, level_keys).selectExpr(
            "src",
            "IF(-dst_hops <= cut.height, cut.gate, dst) AS dst",
            "gate",
            "IF(src_nearest_id != dst_nearest_id, src_nearest_id, NULL) AS sibling",
        )
    )
    resolvable = (
        redirected.filter("gate IS NOT NULL OR sibling IS NOT NULL")
        .select("src", "gate", "sibling")
        .distinct()
    )
    with_exit_guards = skew_safe_join(
        resolvable, exits.withColumnRenamed("id", "sibling"), ["sibling"], "left"
    )
    resolved = stage(
        with_exit_guards.selectExpr("src AS id", "coalesce(gate, guard_id) AS guard_id")
    )
    remaining_links = skew_safe_join(
        redirected.filter("src != dst"),
        resolved.selectExpr("id AS src"),
        ["src"],
        "left_anti",
    )
    return resolved, remaining_links.select("src", "dst")


def _replace_exits_with_self_loops(link_rows: DataFrame, exits: DataFrame) -> DataFrame:
    """Turn links to exits into self-loops with ``exit_id`` and ``guard_id``, so exits do not connect components."""
    with_exits = skew_safe_join(
        link_rows,
        exits.selectExpr("id AS dst", "id AS exit_id", "guard_id"),
        ["dst"],
        "left",
    )
    return with_exits.selectExpr(
        "src", "IF(exit_id IS NULL, dst, src) AS dst", "exit_id", "guard_id"
    )


def _find_guards_in_memory(rows: list[dict]) -> Iterator[tuple[int, int | None]]:
    """Find immediate post-dominators by a reverse depth-first search from a virtual root attached to all exits."""
    exit_guards = {
        row["exit_id"]: row["guard_id"] for row in rows if row["exit_id"] is not None
    }
    sources = defaultdict(list, {None: list(exit_guards)})
    for row in rows:
        sources[row["dst"] if row["exit_id"] is None else row["exit_id"]].append(
            row["src"]
        )

    dfs_numbers = {}
    parents = []
    predecessors = []
    fallback_guards = []
    stack = [(None, 0, None)]
    while stack:
        vertex, predecessor, fallback_guard = stack.pop()
        if vertex not in dfs_numbers:
            dfs_numbers[vertex] = len(dfs_numbers)
            parents.append(predecessor)
            predecessors.append([])
            fallback_guards.append(exit_guards.get(vertex, fallback_guard))
            stack += [
                (source, dfs_numbers[vertex], fallback_guards[-1])
                for source in sources[vertex]
            ]
        predecessors[dfs_numbers[vertex]].append(predecessor)

    vertices = list(dfs_numbers)
    for vertex, dominator, fallback_guard in zip(
        vertices,
        _compute_immediate_dominators(parents, predecessors),
        fallback_guards,
        strict=True,
    ):
        if vertex is not None and vertex not in exit_guards:
            yield vertex, vertices[dominator] if dominator else fallback_guard


def _compute_immediate_dominators(
    parents: list[int], predecessors: list[list[int]]
) -> list[int]:
    """Compute the immediate dominators of vertices numbered in depth-first order, using Lengauer-Tarjan (1979).

    ``parents`` defines the depth-first search tree, and ``predecessors`` lists each vertex's direct predecessors.
    """
    semi = list(range(len(parents)))
    labels = list(range(len(parents)))
    ancestors = parents.copy()
    dominators = [0] * len(parents)
    buckets = defaultdict(list)

    def find_min_semi_vertex(vertex: int, first_linked: int) -> int:
        """Return the vertex of least semidominator on the linked tree path up from ``vertex``, compressing the path."""
        path, current = [], vertex
        while ancestors[current] >= first_linked:
            path.append(current)
            current = ancestors[current]
        for descendant in reversed(path):
            labels[descendant] = min(
                labels[descendant], labels[ancestors[descendant]], key=semi.__getitem__
            )
            ancestors[descendant] = ancestors[ancestors[descendant]]
        return labels[vertex]

    for vertex in range(len(parents) - 1, 0, -1):
        semi[vertex] = min(
            semi[find_min_semi_vertex(predecessor, vertex + 1)]
            for predecessor in predecessors[vertex]
        )
        buckets[semi[vertex]].append(vertex)
        for descendant in buckets.pop(parents[vertex], ()):
            candidate = find_min_semi_vertex(descendant, vertex)
            dominators[descendant] = (
                candidate if semi[candidate] < semi[descendant] else parents[vertex]
            )
    for vertex in range(1, len(parents)):
        if dominators[vertex] != semi[vertex]:
            dominators[vertex] = dominators[dominators[vertex]]
    return dominators
