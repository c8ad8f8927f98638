"""Find weakly connected components and partition a graph into components that fit in a single task."""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, coalesce_by_row_count, apply_per_group
from decoytrail.operators.graph import symmetrize_edges
from decoytrail.operators.joins import skew_safe_join
from decoytrail.settings import task_rows
from decoytrail.storage.scratch import StagedTable, stage

LABELS_SCHEMA = "id BIGINT, label BIGINT"

# Maximum number of hops between a vertex and the representative it is merged into.
CONTRACTION_RADIUS = 3


def label_connected_components(
    link_rows: DataFrame, radius: int = CONTRACTION_RADIUS
) -> DataFrame:
    """Return ``(id, label)``, where two vertices share a ``label`` if and only if they are connected.

    The label is the ID of an arbitrary component member. Vertices that have only self-loops are omitted.

    Each iteration assigns random priorities and merges every vertex into the highest-priority vertex within ``radius``
    hops. This shrinks any graph, including long chains, by a constant factor, so the number of iterations is
    logarithmic and the first dominates the cost. Once the contracted graph is small enough, one task finishes it.
    """
    remaining_links = StagedTable(_to_undirected(link_rows))
    label_mappings = []
    for level in count():
        label_mappings.append(
            stage(
                coalesce_by_row_count(
                    _select_representatives(remaining_links.rows, level, radius),
                    remaining_links.count,
                )
            )
        )
        contracted = remaining_links.rows
        for endpoint in ("src", "dst"):
            endpoint_labels = label_mappings[-1].selectExpr(
                f"id AS {endpoint}", "label"
            )
            contracted = (
                skew_safe_join(contracted, endpoint_labels, [endpoint])
                .drop(endpoint)
                .withColumnRenamed("label", endpoint)
            )
        previous_links = remaining_links
        remaining_links = StagedTable(
            coalesce_by_row_count(_to_undirected(contracted), remaining_links.count)
        )
        previous_links.discard()
        if remaining_links.count <= task_rows(link_rows.sparkSession):
            break

    labels = apply_per_group(remaining_links.rows, [], _union_find, LABELS_SCHEMA)
    for mapping in reversed(label_mappings):
        labels = skew_safe_join(
            mapping,
            labels.selectExpr("id AS label", "label AS root"),
            ["label"],
            "left",
        ).selectExpr("id", "coalesce(root, label) AS label")
    return labels


def _to_undirected(link_rows: DataFrame) -> DataFrame:
    return (
        link_rows.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _select_representatives(link_rows: DataFrame, level: int, radius: int) -> DataFrame:
    best_label_sql = f"min_by(label, xxhash64({level}, label))"
    neighbors = symmetrize_edges(link_rows)
    messages = neighbors.selectExpr(
        "src", f"IF(xxhash64({level}, src) < xxhash64({level}, dst), src, dst) AS label"
    )
    for _ in range(radius - 1):
        current_labels = aggregate(
            messages, ["src"], label=best_label_sql
        ).withColumnRenamed("src", "dst")
        messages = skew_safe_join(neighbors, current_labels, ["dst"])
    return aggregate(messages, ["src"], label=best_label_sql).withColumnRenamed(
        "src", "id"
    )


def _union_find(link_rows: list[dict]) -> list[tuple[int, int]]:
    parent: dict[int, int] = {}

    def find_root(vertex: int) -> int:
        while parent.setdefault(vertex, vertex) != vertex:
            parent[vertex] = parent[parent[vertex]]
            vertex = parent[vertex]
        return vertex

    for link in link_rows:
        parent[find_root(link["src"])] = find_root(link["dst"])
    return [(vertex, find_root(vertex)) for vertex in parent]


def with_group_aggregates(
    members: DataFrame, labels: DataFrame, **agg_exprs: str
) -> DataFrame:
    """Return each member's ``id`` with its group's SQL aggregates ``agg_exprs``. Unlabelled members are singletons."""
    labelled = stage(
        members.join(labels, "id", "left").withColumn(
            "label", F.coalesce("label", "id")
        )
    )
    return skew_safe_join(
        labelled.select("id", "label"),
        aggregate(labelled, ["label"], **agg_exprs),
        ["label"],
    ).drop("label")


class ComponentSplit(NamedTuple):
    """The links of a graph, split by the size of their connected component.

    Attributes:
        small: Links of components that fit in one task, with a ``bin`` column. Each bin holds whole components and
            roughly one task's worth of rows.
        large: Links of the remaining components, with the component label in ``piece``. None if there are none.
    """

    small: DataFrame
    large: StagedTable | None


def split_by_component_size(link_rows: StagedTable) -> ComponentSplit:
    """Separate components that can be processed in memory from those that need distributed processing."""
    max_rows = task_rows(link_rows.rows.sparkSession)
    if link_rows.count <= max_rows:
        return ComponentSplit(link_rows.rows.withColumn("bin", F.lit(0)), None)
    labels = label_connected_components(link_rows.rows).selectExpr(
        "id AS src", "label AS piece"
    )
    labelled = stage(
        skew_safe_join(link_rows.rows, labels, ["src"], "left").withColumn(
            "piece", F.coalesce("piece", "src")
        )
    )
    oversized = StagedTable(
        labelled.groupBy("piece").count().filter(f"count > {max_rows}").select("piece")
    )
    small_links = skew_safe_join(labelled, oversized.rows, ["piece"], "left_anti")
    binned_links = small_links.selectExpr(
        "*", f"pmod(xxhash64(piece), {link_rows.count // max_rows + 1}) AS bin"
    )
    return ComponentSplit(
        binned_links,
        (
            StagedTable(
                skew_safe_join(labelled, oversized.rows, ["piece"], "left_semi")
            )
            if oversized.count
            else None
        ),
    )
