"""Triangle counting on an undirected graph, ignoring self-loops and duplicate edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate
from decoytrail.operators.graph import join_endpoint_attributes, neighbor_pairs
from decoytrail.operators.joins import many_to_many_join, skew_safe_join
from decoytrail.storage.scratch import stage, tidy


def enumerate_triangles(edges_with_degrees: DataFrame) -> DataFrame:
    """Return each triangle once as ``(low, middle, high)``, given materialized neighbour pairs with both degrees.

    Edges are oriented from lower to higher degree, so the neighbours of a hub are never paired with each other.
    """
    oriented = edges_with_degrees.filter(
        "struct(src_degree, src) < struct(dst_degree, dst)"
    ).select("src", "dst")
    paths = many_to_many_join(
        oriented.toDF("low", "middle"), oriented.toDF("middle", "high"), ["middle"]
    )
    return skew_safe_join(
        paths, oriented.toDF("low", "high"), ["low", "high"], "left_semi"
    )


@tidy
def clustering(vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute ``n_neighbors``, ``n_triangles`` and the local clustering coefficient of each vertex."""
    neighbors = stage(neighbor_pairs(edges))
    degrees = stage(aggregate(neighbors, [F.col("src").alias("id")], degree="count(*)"))
    triangle_vertices = enumerate_triangles(
        stage(join_endpoint_attributes(neighbors, degrees))
    ).selectExpr("explode(array(low, middle, high)) AS id")
    return (
        vertex_ids.join(degrees, "id", "left")
        .join(triangle_vertices.groupBy("id").count(), "id", "left")
        .selectExpr(
            "id",
            "coalesce(degree, 0) AS n_neighbors",
            "coalesce(count, 0) AS n_triangles",
        )
        .selectExpr(
            "*",
            "IF(n_triangles > 0, n_triangles / (n_neighbors * (n_neighbors - 1D) / 2), 0) AS clustering",
        )
    )
