"""Node embeddings in which nodes visited consecutively in a walk are close together.

Uses iterative averaging of a random projection, as in FastRP (Chen et al., 2019). The vectors stay in a distributed
table throughout, whereas Spark's Word2Vec holds all of them in memory on every machine.
"""

from pyspark.sql import DataFrame

from decoytrail.frames import aggregate, bounded_tasks
from decoytrail.functions.draws import draw, uniform
from decoytrail.operators.graph import symmetrize_edges, links, propagate_messages
from decoytrail.operators.walk_log import deduplicate_steps
from decoytrail.settings import SEED
from decoytrail.storage.scratch import stage


def embed_walks(
    walk_log: DataFrame, dimensions: int = 16, iterations: int = 3, seed: int = SEED
) -> DataFrame:
    """Return ``(node_id, n_visits, embedding)`` for every node in a walk log. Embeddings are L2-normalized.

    Each node starts with a random vector and is repeatedly averaged with the nodes adjacent to it in any walk. A
    node's weight decreases with its degree; otherwise a few hubs would collapse all vectors to a single point.
    """
    # A task holds a full vector for each link it processes, which is ten times the size Spark uses to plan tasks.
    with bounded_tasks(walk_log.sparkSession, walk_log.count()):
        return stage(_compute_embeddings(walk_log, dimensions, iterations, seed))


def _compute_embeddings(
    walk_log: DataFrame, dimensions: int, iterations: int, seed: int
) -> DataFrame:
    steps = deduplicate_steps(walk_log).filter("node_id IS NOT NULL")
    next_steps = steps.selectExpr(
        "walk_id", "try_add(step, -1) AS step", "node_id AS dst"
    )
    hops = (
        steps.withColumnRenamed("node_id", "src")
        .join(next_steps, ["walk_id", "step"])
        .select("src", "dst")
    )
    adjacency = stage(
        links(symmetrize_edges(hops).union(steps.select("node_id", "node_id")))
    )
    node_weights = aggregate(
        adjacency.withColumnRenamed("src", "id"), ["id"], pull="1 / sqrt(count(*))"
    )

    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    norm_sql = f"sqrt({' + '.join(f'{col} * {col}' for col in dim_cols)})"
    state = node_weights.selectExpr(
        "*", *(f"{uniform(draw(seed, col, 'id'))} - 0.5D AS {col}" for col in dim_cols)
    )
    message_exprs = [f"{col} * scale AS {col}" for col in dim_cols]
    sum_exprs = {col: f"sum({col})" for col in dim_cols}
    for _ in range(iterations):
        scaled = state.selectExpr("*", f"pull / {norm_sql} AS scale")
        state = propagate_messages(
            adjacency,
            scaled,
            1,
            message_exprs,
            node_weights,
            pull="max(pull)",
            **sum_exprs,
        )

    embeddings = state.selectExpr("*", f"{norm_sql} AS length").selectExpr(
        "id AS node_id",
        f"array({', '.join(f'{col} / length' for col in dim_cols)}) AS embedding",
    )
    return aggregate(steps, ["node_id"], n_visits="count(*)").join(
        embeddings, "node_id"
    )
