"""Per-vertex reachability metrics within the maximum walk length, computed from the graph instead of by sampling.

Each function runs one round of message passing per hop.
"""

from pyspark.sql import DataFrame

from decoytrail.frames import aggregate, bounded_tasks
from decoytrail.operators import graph
from decoytrail.operators.joins import skew_safe_join
from decoytrail.settings import MAX_WALK_LENGTH
from decoytrail.storage.scratch import StagedTable, stage

# Sketches of 2 ** 9 registers have a standard error of 4.6% and take about half a kilobyte. Most vertices reach
# nearly the same targets, so their errors do not average out.
REACH_SKETCH_BITS = 9


def compute_expected_traffic(
    vertex_ids: DataFrame, edges: DataFrame, max_length: int = MAX_WALK_LENGTH
) -> DataFrame:
    """Compute the expected ``visits`` and walk ``endings`` per vertex, given one independent walk from every vertex."""
    out_degrees = aggregate(edges.selectExpr("src AS id"), ["id"], n_out="count(*)")
    vertex_attrs = stage(vertex_ids.join(out_degrees, "id", "left"))
    incoming = stage(graph.reverse_edges(graph.weighted_links(edges)))
    # After k hops, "visits" is cumulative over steps 0 to k, while "standing" covers step k only.
    state = graph.propagate_messages(
        incoming,
        vertex_attrs.selectExpr("*", "1D AS visits", "1D AS standing"),
        max_length - 1,
        ["visits * weight / n_out AS visits", "standing * weight / n_out AS standing"],
        vertex_attrs,
        n_out="max(n_out)",
        visits="1 + coalesce(sum(visits), 0)",
        standing="coalesce(sum(standing), 0)",
    )
    return state.selectExpr(
        "id", "visits", "IF(n_out IS NULL, visits, standing) AS endings"
    )


def compute_outcome_probabilities(
    vertex_ids: DataFrame,
    edges: DataFrame,
    outcomes: DataFrame,
    max_length: int = MAX_WALK_LENGTH,
) -> DataFrame:
    """Compute the exact outcome probabilities of a walk from each vertex.

    A walk may contain a success (``p_success``), a failure (``p_failed``), or a success and no failure
    (``p_undetected``).
    """
    flags = outcomes.selectExpr(
        "node_id AS id",
        "outcome = 'success' AS is_success",
        "outcome = 'failed' AS is_decoy",
    )
    vertex_attrs = stage(vertex_ids.join(flags, "id", "left"))
    outgoing = stage(graph.weighted_links(edges))
    # Base case for a walk with no steps left. p_clear (no failure) is tracked separately so that zeros stay exact.
    terminal_probs = {
        "p_success": "0D",
        "p_failed": "0D",
        "p_clear": "1D",
        "p_undetected": "0D",
    }

    def build_probability_exprs(
        is_success: str, is_decoy: str, next_probs: dict[str, str]
    ) -> dict[str, str]:
        return {
            "p_success": f"IF({is_success}, 1D, {next_probs['p_success']})",
            "p_failed": f"IF({is_decoy}, 1D, {next_probs['p_failed']})",
            "p_clear": f"IF({is_decoy}, 0D, {next_probs['p_clear']})",
            "p_undetected": f"IF({is_decoy}, 0D, IF({is_success}, {next_probs['p_clear']}, {next_probs['p_undetected']}))",
        }

    initial_probs = build_probability_exprs("is_success", "is_decoy", terminal_probs)
    state = vertex_attrs.selectExpr(
        "id", *(f"{sql} AS {name}" for name, sql in initial_probs.items())
    )
    message = ["weight", *(f"weight * {name} AS {name}" for name in terminal_probs)]
    neighbor_probs = {
        name: f"coalesce(sum({name}) / sum(weight), {default})"
        for name, default in terminal_probs.items()
    }
    agg_exprs = build_probability_exprs(
        "max(is_success)", "max(is_decoy)", neighbor_probs
    )
    state = graph.propagate_messages(
        outgoing, state, max_length - 1, message, vertex_attrs, **agg_exprs
    )
    return state.select("id", "p_success", "p_failed", "p_undetected")


def find_safe_routes(
    edges: DataFrame, outcomes: DataFrame, max_length: int = MAX_WALK_LENGTH
) -> DataFrame:
    """Find the minimum cost and minimum hop count from each vertex to a success node, avoiding decoys.

    Edges whose cost is negative or not finite are ignored. Vertices without such a route have no row.
    """
    valid_edges = edges.filter("cost >= 0 AND cost < double('Infinity')")
    # Drop the outgoing edges of decoys: a decoy then never gets a route, so no route can pass through it.
    decoys = outcomes.filter("outcome = 'failed'").selectExpr("node_id AS src")
    outgoing = stage(
        skew_safe_join(
            aggregate(valid_edges, ["src", "dst"], cost="min(cost)"),
            decoys,
            ["src"],
            "left_anti",
        )
    )
    targets = outcomes.filter("outcome = 'success'").selectExpr(
        "node_id AS id", "0D AS min_cost", "0 AS min_hops"
    )
    message = ["cost + min_cost AS min_cost", "1 + min_hops AS min_hops"]
    return graph.propagate_messages(
        outgoing,
        targets,
        max_length - 1,
        message,
        targets,
        min_cost="min(min_cost)",
        min_hops="min(min_hops)",
    )


def estimate_reachable_targets(
    vertex_ids: DataFrame,
    edges: DataFrame,
    targets: DataFrame,
    max_length: int = MAX_WALK_LENGTH,
) -> DataFrame:
    """Estimate how many distinct targets each vertex can reach: ``(id, reaches_any, n_reachable)``.

    Exact reachable sets grow quadratically, so each is stored as a fixed-size HyperLogLog sketch. Only vertices that
    reach a target have a sketch, which keeps ``reaches_any`` exact.
    """
    outgoing = StagedTable(graph.links(edges.filter("src != dst")))
    target_sketches = stage(
        aggregate(targets, ["id"], sketch=f"hll_sketch_agg(id, {REACH_SKETCH_BITS})")
    )
    with bounded_tasks(edges.sparkSession, outgoing.count):
        state = graph.propagate_state(
            outgoing, target_sketches, max_length - 1, sketch="hll_union_agg(sketch)"
        )
        estimates = stage(
            state.selectExpr("id", "hll_sketch_estimate(sketch) AS estimate")
        )
    return vertex_ids.join(estimates, "id", "left").selectExpr(
        "id",
        "estimate IS NOT NULL AS reaches_any",
        "coalesce(estimate, 0) AS n_reachable",
    )
