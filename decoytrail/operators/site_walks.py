"""Generate covering walks for many independent networks (sites) at once."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame

from decoytrail.frames import aggregate, apply_per_group, union_by_name
from decoytrail.functions.draws import draw_value
from decoytrail.operators.coverage import apply_cutoff_per_network, find_first_visits
from decoytrail.operators.covering import covering_walks
from decoytrail.operators.graph import vertex_ids
from decoytrail.operators.joins import skew_safe_join
from decoytrail.operators.tries import generate_probe_slots
from decoytrail.operators.walks import start_order, explode_walk_steps
from decoytrail.schemas import SITE_KEY
from decoytrail.settings import AuditSettings, task_rows
from decoytrail.storage.scratch import StagedTable, stage

WALKS_SCHEMA = "site_id BIGINT, walk_id BIGINT, path ARRAY<BIGINT>"


def walk_sites(
    nodes: DataFrame, edges: DataFrame, settings: AuditSettings
) -> DataFrame:
    """Walk each site up to its coverage target and return the retained walks as ``(site_id, walk_id, path)``.

    ``nodes`` has ``(site_id, id, is_matched)`` and ``edges`` has ``(site_id, src, dst)``.

    Sites that fit in a single task are processed in memory, at the cost of one shuffle for all of them. Larger sites
    use the distributed passes of ``covering_walks``. Both implementations produce the same walks.
    """
    spark = nodes.sparkSession
    rows = union_by_name(
        nodes.selectExpr("site_id", "id AS src", "is_matched"),
        edges.select("site_id", "src", "dst"),
    )
    large_sites = StagedTable(
        rows.groupBy(SITE_KEY)
        .count()
        .filter(f"count > {task_rows(spark)}")
        .select(SITE_KEY)
    )
    small_site_rows = skew_safe_join(rows, large_sites.rows, SITE_KEY, "left_anti")
    walks = apply_per_group(
        small_site_rows, SITE_KEY, partial(_walk_in_memory, settings), WALKS_SCHEMA
    )
    if large_sites.count:
        large_site_tables = (
            stage(skew_safe_join(table, large_sites.rows, SITE_KEY, "left_semi"))
            for table in (nodes, edges)
        )
        walks = union_by_name(walks, _walk_distributed(*large_site_tables, settings))
    return walks


def _walk_distributed(
    nodes: DataFrame, edges: DataFrame, settings: AuditSettings
) -> DataFrame:
    matched = nodes.filter("is_matched").selectExpr("site_id", "id AS node_id")
    starts = start_order(vertex_ids(nodes, edges, SITE_KEY), settings.seed, SITE_KEY)
    walks = covering_walks(edges, starts, matched, settings, by=SITE_KEY)
    targets = aggregate(nodes, SITE_KEY, target=f"count(*) * {settings.coverage}D")
    return apply_cutoff_per_network(
        walks,
        find_first_visits(explode_walk_steps(walks, SITE_KEY), matched, SITE_KEY),
        targets,
        SITE_KEY,
    ).drop("start_id")


def _walk_in_memory(
    settings: AuditSettings, rows: list[dict]
) -> Iterator[tuple[int, int, list[int]]]:
    site_id = rows[0]["site_id"]
    nodes = {row["src"] for row in rows if row["dst"] is None}
    matched = {row["src"] for row in rows if row["is_matched"]}
    adjacency, covered = defaultdict(list), set()
    edges = (row for row in rows if row["dst"] is not None)
    for edge in sorted(edges, key=lambda row: (row["dst"] in matched, row["dst"])):
        adjacency[edge["src"]].append(edge["dst"])

    def choose_next_node(walk_id: int, path: list[int]) -> int | None:
        node, neighbors = path[-1], adjacency[path[-1]]
        uncovered_neighbors = [dst for dst in neighbors if dst not in covered]
        if node in covered or not uncovered_neighbors:
            return None
        n_candidates = len(
            uncovered_neighbors
            if matched.isdisjoint(uncovered_neighbors)
            else neighbors
        )
        draw_key = (site_id, node, 0 if node in matched else walk_id, path.count(node))
        return next(
            neighbors[slot]
            for slot in generate_probe_slots(settings.seed, draw_key, n_candidates)
            if neighbors[slot] not in covered
        )

    vertices = nodes.union(adjacency, *adjacency.values())
    shuffled_starts = sorted(
        (draw_value(settings.seed, "start", site_id, vertex), vertex)
        for vertex in vertices
    )
    for walk_id, (_, start) in enumerate(shuffled_starts, start=1):
        if len(covered) >= len(nodes) * settings.coverage:
            return
        path = [start]
        while (
            len(path) < settings.max_walk_length
            and (next_node := choose_next_node(walk_id, path)) is not None
        ):
            path.append(next_node)
        covered |= matched.intersection(path)
        yield site_id, walk_id, path
