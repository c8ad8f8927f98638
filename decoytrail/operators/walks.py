"""Independent random walks, and next-hop operators for walks in progress.

A node's edges are indexed from 0; these indices are its *slots*. An edge is sampled by drawing a slot and joining
on it, so the cost of a hop does not depend on the node's degree. Each parallel edge has its own slot.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, union_by_name, explode_range
from decoytrail.functions.draws import draw
from decoytrail.operators.graph import HOPS_PER_PLAN, weighted_links
from decoytrail.operators.joins import many_to_many_join, skew_safe_join
from decoytrail.operators.ordering import OrderedGroups, with_row_index
from decoytrail.settings import MAX_WALK_LENGTH, SEED
from decoytrail.storage.scratch import stage

# Sentinel ``first_walk`` value for unvisited nodes.
MAX_BIGINT_SQL = "9223372036854775807L"

# Maximum number of slots packed into one row when listing all open edges.
SLOTS_PER_BLOCK = 128


def start_order(
    vertex_ids: DataFrame, seed: int = SEED, by: Sequence[str] = ()
) -> DataFrame:
    """Number the vertices from 1 in uniformly random order and return ``(start_id, walk_id)``."""
    with_sort_key = vertex_ids.selectExpr(
        *by, "id", f"{draw(seed, 'start', *by, 'id')} AS lot"
    )
    return with_row_index(with_sort_key, by, ["lot", "id"], "place").selectExpr(
        *by, "id AS start_id", "place + 1 AS walk_id"
    )


def assign_edge_slots(
    links: DataFrame, order: Sequence[str] = ("dst",), by: Sequence[str] = ()
) -> DataFrame:
    """Explode weighted links into one row per edge, with ``slot`` numbered by ``order`` within each ``src``."""
    with_offsets = (
        OrderedGroups.of(links, [*by, "src"], order)
        .with_sum_before("first_slot", "weight")
        .rows
    )
    return explode_range(with_offsets, "first_slot", "weight", "slot").drop(
        "first_slot", "weight"
    )


def generate_independent_walks(
    edges: DataFrame,
    start_ids: DataFrame,
    max_length: int = MAX_WALK_LENGTH,
    seed: int = SEED,
) -> DataFrame:
    """Run a random walk from every ``id`` in parallel and return ``(start_id, path)``.

    Each hop follows a uniformly sampled outgoing edge. A walk ends at ``max_length`` nodes or at a sink node.
    """
    degrees = aggregate(edges.selectExpr("src AS dst"), ["dst"], degree="count(*)")
    # Store the destination's out-degree with each slot, so a hop needs only one join.
    slots = stage(
        assign_edge_slots(
            skew_safe_join(weighted_links(edges), degrees, ["dst"], "left")
        )
    )
    walks = start_ids.selectExpr(
        "id AS start_id", "array(id) AS path", "id AS dst"
    ).join(degrees, "dst", "left")
    for step in range(1, max_length):
        # Finished walks use the raw draw as their slot. It matches nothing and salts the join key to avoid skew.
        draw_sql = draw(seed, "hop", "start_id", str(step))
        walks = (
            walks.selectExpr(
                "start_id",
                "path",
                "dst AS src",
                f"coalesce(pmod({draw_sql}, degree), {draw_sql}) AS slot",
            )
            .join(slots, ["src", "slot"], "left")
            .selectExpr(
                "start_id",
                "IF(dst IS NULL, path, concat(path, array(dst))) AS path",
                "dst",
                "degree",
            )
        )
        if step % HOPS_PER_PLAN == 0:
            walks = stage(walks)
    return walks.select("start_id", "path")


def explode_walk_steps(walks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode ``(walk_id, path)`` into the walk log schema, ``(walk_id, step, node_id)``."""
    return walks.selectExpr(*by, "walk_id", "posexplode(path) AS (step, node_id)")


def get_next_hops(positions: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one ``(walk_id, src, dst)`` row per outgoing edge of each walk's current node ``src``."""
    return many_to_many_join(positions, edges.select("src", "dst"), ["src"]).select(
        "walk_id", "src", "dst"
    )


class OpenHops:
    """The edges each walk may take from its current node, excluding those to nodes closed by earlier walks.

    A node's edges are indexed in descending order of the last walk their ``dst`` is open to, so the edges open to a
    given walk are the first ``n_choices`` slots. That count is a running sum over the sorted union of walks and edges,
    which avoids joining walks to edges and then filtering.

    Args:
        positions: ``(walk_id, src)``.
        edges: ``(src, dst)``.
        visited: ``(node_id, first_walk)``. A node is closed to all walks after its ``first_walk``.
    """

    def __init__(
        self, positions: DataFrame, edges: DataFrame, visited: DataFrame
    ) -> None:
        links = skew_safe_join(
            weighted_links(edges),
            visited.selectExpr("node_id AS dst", "first_walk"),
            ["dst"],
            "left",
        )
        links_and_walks = union_by_name(
            links.selectExpr(
                "src",
                f"coalesce(first_walk, {MAX_BIGINT_SQL}) AS open_until",
                "dst",
                "weight",
            ),
            positions.selectExpr("src", "walk_id AS open_until", "walk_id"),
        )
        ordered = OrderedGroups.of(
            links_and_walks, ["src"], [F.desc("open_until"), F.asc_nulls_last("dst")]
        )
        with_offsets = ordered.with_sum_before("n_before", "weight").rows
        active_walks = with_offsets.filter("dst IS NULL AND n_before > 0")
        self._walks = active_walks.selectExpr("walk_id", "src", "n_before AS n_choices")
        link_offsets = with_offsets.filter("dst IS NOT NULL").select(
            "src", "dst", "n_before", "weight"
        )
        self._slots = explode_range(link_offsets, "n_before", "weight", "slot").select(
            "src", "slot", "dst"
        )

    def all(self) -> DataFrame:
        """Return one ``(walk_id, src, dst)`` row per open edge. Walks join to blocks of slots, which are exploded last."""
        slots_with_block = self._slots.selectExpr(
            "*", f"slot DIV {SLOTS_PER_BLOCK} AS block"
        )
        blocks = aggregate(
            slots_with_block,
            ["src", "block"],
            ends="sort_array(collect_list(struct(slot, dst))).dst",
        )
        walk_blocks = explode_range(
            self._walks, "0", f"ceil(n_choices / {SLOTS_PER_BLOCK})", "block"
        )
        open_dsts_sql = f"explode(slice(ends, 1, int(least(n_choices - block * {SLOTS_PER_BLOCK}, {SLOTS_PER_BLOCK})))) AS dst"
        return skew_safe_join(walk_blocks, blocks, ["src", "block"]).selectExpr(
            "walk_id", "src", open_dsts_sql
        )

    def sample(self, seed: int = SEED) -> DataFrame:
        """Uniformly sample one open edge for each walk that has any, as ``(walk_id, src, n_choices, node_id)``."""
        sampled_slots = self._walks.selectExpr(
            "*", f"pmod({draw(seed, 'next', 'walk_id')}, n_choices) AS slot"
        )
        sampled_edges = skew_safe_join(
            sampled_slots, self._slots.hint("merge"), ["src", "slot"]
        )
        return sampled_edges.selectExpr("walk_id", "src", "n_choices", "dst AS node_id")
