"""Graph topology and reachability queries on the observed network."""

from pyspark.sql import DataFrame, SparkSession

from decoytrail.frames import union_by_name
from decoytrail.jobs.network import Network
from decoytrail.operators import graph, reach, segments, triangles
from decoytrail.operators.components import (
    label_connected_components,
    with_group_aggregates,
)
from decoytrail.operators.distances import nearest_targets
from decoytrail.operators.forests import tree_sizes
from decoytrail.operators.guards import first_guards
from decoytrail.operators.joins import with_membership_flag
from decoytrail.operators.outcomes import valuable_ids
from decoytrail.operators.sketches import find_heavy_hitters
from decoytrail.operators.strong_components import (
    find_component_exits,
    label_strong_components,
)
from decoytrail.settings import DEFAULT_SETTINGS, AuditSettings
from decoytrail.sources.tables import InputTables
from decoytrail.storage.scratch import stage, tidy


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vertices of the observed network, including edge endpoints that have no node record."""
    tables = InputTables(spark, data_dir)
    return graph.vertices(tables["observed_nodes"], tables["observed_edges"])


@tidy
def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components, each of which needs its own start vertices for walks."""
    return with_group_aggregates(
        graph_vertices(spark, data_dir).select("id", "valuable_data"),
        label_connected_components(InputTables(spark, data_dir)["observed_edges"]),
        component_id="min(id)",
        component_size="count(*)",
        n_valuable="count_if(valuable_data)",
    )


@tidy
def walk_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and flag the sink components, which a walk can never leave."""
    network = Network(spark, data_dir)
    edges = network["observed_edges"].select("src", "dst")
    labels = stage(label_strong_components(graph.links(edges)))
    return with_group_aggregates(
        with_membership_flag(
            network.vertices(), find_component_exits(edges, labels), "is_exit"
        ),
        labels,
        component_id="min(id)",
        component_size="count(*)",
        is_trap="NOT bool_or(is_exit)",
    )


@tidy
def network_segments(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect communities (segments), count the valuable nodes in each, and flag boundary vertices as gateways."""
    neighbors = stage(
        graph.neighbor_pairs(InputTables(spark, data_dir)["observed_edges"])
    )
    labels = segments.segment_labels(neighbors, settings.seed)
    vertices_with_stats = with_group_aggregates(
        graph_vertices(spark, data_dir).select("id", "valuable_data"),
        labels,
        segment_id="min(id)",
        segment_size="count(*)",
        n_valuable="count_if(valuable_data)",
    )
    return with_membership_flag(
        vertices_with_stats,
        segments.find_boundary_vertices(neighbors, labels),
        "is_gateway",
    )


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's triangle count and local clustering coefficient.

    The coefficient is high within a subnet and low for vertices that were added at random.
    """
    network = Network(spark, data_dir)
    return triangles.clustering(network.vertices(), network["observed_edges"])


@tidy
def interception_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vertex's immediate dominator on paths to valuable data, and count its ancestors and descendants.

    A dominator (guard) lies on every such path, so removing it disconnects its descendants in the dominator tree.
    """
    network = Network(spark, data_dir)
    dominators = stage(
        first_guards(network["observed_edges"], valuable_ids(network["observed_nodes"]))
    )
    sizes = tree_sizes(
        dominators.filter("guard_id IS NOT NULL").selectExpr("id", "guard_id AS parent")
    )
    return (
        network.vertices()
        .join(dominators.selectExpr("*", "true AS has_route"), "id", "left")
        .join(sizes, "id", "left")
        .selectExpr(
            "id", "has_route", "n_above AS n_guards", "guard_id", "n_below AS n_guarded"
        )
        .fillna({"has_route": False, "n_guards": 0, "n_guarded": 0})
    )


@tidy
def hops_to_valuable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's hop distance to the nearest node with valuable data, or null if none is reachable."""
    network = Network(spark, data_dir)
    distances = nearest_targets(
        network["observed_edges"], valuable_ids(network["observed_nodes"])
    )
    return network.vertices().join(distances, "id", "left")


@tidy
def decoy_free_routes(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the minimum cost and hop count of decoy-free paths to a real valuable node, up to ``max_walk_length``."""
    network = Network(spark, data_dir, settings)
    return reach.find_safe_routes(
        network["observed_edges"], stage(network.outcomes()), settings.max_walk_length
    )


@tidy
def outcome_probabilities(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute, per start vertex, the exact probability that a random walk reaches valuable data or hits a decoy."""
    network = Network(spark, data_dir, settings)
    edges = network["observed_edges"]
    return reach.compute_outcome_probabilities(
        network.vertices(), edges, network.outcomes(), settings.max_walk_length
    )


@tidy
def expected_visits(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the expected number of random walk visits per vertex, to identify choke points."""
    network = Network(spark, data_dir, settings)
    return reach.compute_expected_traffic(
        network.vertices(), network["observed_edges"], settings.max_walk_length
    )


@tidy
def approx_valuable_reach(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the number of valuable nodes reachable from each vertex within ``max_walk_length``."""
    network = Network(spark, data_dir, settings)
    targets = valuable_ids(network["observed_nodes"])
    return reach.estimate_reachable_targets(
        network.vertices(), network["observed_edges"], targets, settings.max_walk_length
    )


def approx_hot_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each snapshot's heavy hitters by in-degree (a threshold of 0.2% of its edges), counting every edge."""
    tables = InputTables(spark, data_dir)
    heavy_hitters = {
        snapshot: find_heavy_hitters(tables[f"{snapshot}_edges"])
        for snapshot in ("base", "observed")
    }
    return union_by_name(
        *(
            df.selectExpr(f"'{snapshot}' AS snapshot", "*")
            for snapshot, df in heavy_hitters.items()
        )
    )
