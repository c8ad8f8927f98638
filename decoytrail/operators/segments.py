"""Partition a network into dense, connected segments (communities) by modularity optimization.

The initial partition groups every vertex with its most similar neighbor. Each round then contracts the segments and
merges some of them into adjacent ones. Merges only follow edges, so segments stay connected. Only sets of merges with
a provably positive gain are applied, so modularity never falls below that of the initial partition.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate
from decoytrail.functions.draws import draw
from decoytrail.operators.components import label_connected_components
from decoytrail.operators.graph import join_endpoint_attributes, symmetrize_edges
from decoytrail.operators.joins import skew_safe_join
from decoytrail.operators.ordering import OrderedGroups
from decoytrail.operators.triangles import enumerate_triangles
from decoytrail.settings import SEED
from decoytrail.storage.scratch import StagedTable, stage, tidy

# Convergence threshold: stop when the total modularity gain of all proposed merges is below this.
MIN_MODULARITY_GAIN = 0.005


@tidy
def segment_labels(neighbors: DataFrame, seed: int = SEED) -> DataFrame:
    """Return ``(id, label)`` for every vertex in the materialized ``neighbors`` table, with one label per segment."""
    degrees = StagedTable(
        aggregate(neighbors, [F.col("src").alias("id")], degree="count(*)"),
        total="sum(degree)",
    )
    total_degree = degrees["total"] or 1
    labels = stage(
        label_connected_components(
            _find_most_similar_neighbors(neighbors, degrees.rows)
        )
    )
    graph = _contract_graph(neighbors.withColumn("weight", F.lit(1)), labels)
    for round_no in count():
        proposals = StagedTable(
            _propose_merges(graph, total_degree, seed, round_no),
            gain="coalesce(sum(gain), 0)",
        )
        if proposals["gain"] < MIN_MODULARITY_GAIN:
            return labels
        merges = stage(_select_compatible_merges(proposals.rows, total_degree))
        graph = _contract_graph(graph, merges)
        labels = stage(_relabel_column(labels, "label", merges))


def find_boundary_vertices(neighbors: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``id`` of each vertex with a neighbor in another segment, once per such neighbor."""
    segment_edges = _relabel_column(
        _relabel_column(neighbors.selectExpr("*", "src AS id"), "src", labels),
        "dst",
        labels,
    )
    return segment_edges.filter("src != dst").select("id")


def _find_most_similar_neighbors(neighbors: DataFrame, degrees: DataFrame) -> DataFrame:
    """Link each vertex to the neighbor with the highest neighborhood Jaccard similarity, breaking ties by lowest id."""
    edges_with_degrees = stage(join_endpoint_attributes(neighbors, degrees))
    triangle_edges = symmetrize_edges(
        enumerate_triangles(edges_with_degrees).selectExpr(
            "stack(3, low, middle, middle, high, low, high) AS (src, dst)"
        )
    )
    scored = edges_with_degrees.join(
        aggregate(triangle_edges, ["src", "dst"], common="count(*)"),
        ["src", "dst"],
        "left",
    ).fillna(0)
    return aggregate(
        scored,
        ["src"],
        dst="min_by(dst, struct(-common / (src_degree + dst_degree - common), dst))",
    )


def _relabel_column(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    """Map ``column`` through the ``(id, label)`` rows of ``label_mapping``, leaving unmatched values unchanged."""
    joined = skew_safe_join(
        df,
        label_mapping.selectExpr(f"id AS {column}", "label AS new_name"),
        [column],
        "left",
    )
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")


def _contract_graph(graph: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Contract vertices with the same label into one. Internal edges become a self-loop, preserving total degree."""
    return stage(
        aggregate(
            _relabel_column(
                _relabel_column(graph, "src", label_mapping), "dst", label_mapping
            ),
            ["src", "dst"],
            weight="sum(weight)",
        )
    )


def _propose_merges(
    graph: DataFrame, total_degree: int, seed: int, round_no: int
) -> DataFrame:
    """Propose merging each segment into the larger neighbor (``label``) with the highest modularity ``gain``."""
    degrees = aggregate(graph, [F.col("src").alias("id")], degree="sum(weight)")
    src_tiebreaker, dst_tiebreaker = (
        draw(seed, "merge", str(round_no), endpoint) for endpoint in ("src", "dst")
    )
    candidates = (
        join_endpoint_attributes(graph, degrees)
        .filter(
            f"struct(src_degree, {src_tiebreaker}) < struct(dst_degree, {dst_tiebreaker})"
        )
        .selectExpr(
            "*",
            f"2 * (weight - src_degree / {total_degree} * dst_degree) / {total_degree} AS gain",
        )
    )
    best = aggregate(
        candidates.filter("gain > 0"),
        ["src"],
        best="max(struct(gain, dst AS label, src_degree AS degree))",
    )
    return best.selectExpr("src AS id", "best.*")


def _select_compatible_merges(proposals: DataFrame, total_degree: int) -> DataFrame:
    """Select merges ``(id, label)`` that can be applied simultaneously, each with a positive gain.

    A segment is either a merge source or a merge target, whichever role has the better single merge, so the best
    proposal overall is always accepted. Merges into the same target are ordered, and each one's gain is discounted
    for the cumulative degree that the preceding ones add.
    """
    rank = "struct(gain, id)"
    best_incoming = aggregate(
        proposals, ["label"], invitation=f"max({rank})"
    ).withColumnRenamed("label", "id")
    outgoing = (
        proposals.join(best_incoming, "id", "left")
        .filter(f"invitation IS NULL OR invitation < {rank}")
        .drop("invitation")
    )
    non_conflicting = skew_safe_join(
        outgoing, outgoing.selectExpr("id AS label"), ["label"], "left_anti"
    )
    merges_by_target = OrderedGroups.of(
        non_conflicting, ["label"], [F.expr("gain / degree").desc(), "id"]
    )
    with_preceding_degree = merges_by_target.with_sum_before("ahead", "degree").rows
    return with_preceding_degree.filter(
        f"gain > 2 * (degree / {total_degree}) * (ahead / {total_degree})"
    ).select("id", "label")
