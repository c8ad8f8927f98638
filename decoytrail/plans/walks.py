"""Queries that sample the observed network with new random walks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoytrail.frames import run_concurrently
from decoytrail.functions.text import join_integers
from decoytrail.jobs.network import Network
from decoytrail.operators import coverage, covering, walk_log, walks
from decoytrail.operators.graph import exclude_incident_edges
from decoytrail.operators.joins import with_membership_flag
from decoytrail.settings import DEFAULT_SETTINGS, HALF_COVERAGE_SETTINGS, AuditSettings
from decoytrail.sources.tables import InputTables
from decoytrail.storage.scratch import stage, tidy

WALK_LENGTHS = (1, 2, 5, 10, 20)


@tidy
def start_order(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign all vertices a reproducible random order in which to start walks."""
    return Network(spark, data_dir, settings).starts()


@tidy
def random_walks(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run an independent random walk from every vertex."""
    network = Network(spark, data_dir, settings)
    return (
        walks.generate_independent_walks(
            network["observed_edges"],
            network.vertices(),
            settings.max_walk_length,
            settings.seed,
        )
        .selectExpr(
            "start_id", "size(path) > 1 AS moved", "size(path) AS walk_len", "path"
        )
        .withColumn("path", join_integers("path"))
    )


@tidy
def followup_walks(
    spark: SparkSession, data_dir: str, settings: AuditSettings = HALF_COVERAGE_SETTINGS
) -> DataFrame:
    """Run an independent walk from every vertex, avoiding matched nodes that the logged walks already visited.

    Only logged walks up to the coverage cutoff (50% by default) are considered.
    """
    network = Network(spark, data_dir, settings)
    first_visits = stage(
        coverage.find_first_visits(network["walk_steps"], network.matched())
    )
    [cutoff] = coverage.find_cutoffs(first_visits, [network.target()])
    visited = first_visits.filter(cutoff.keeps("first_walk"))
    eligible_edges = exclude_incident_edges(
        network["observed_edges"], visited.selectExpr("node_id AS id")
    )
    paths = walks.generate_independent_walks(
        eligible_edges, network.vertices(), settings.max_walk_length, settings.seed
    )
    return with_membership_flag(
        paths, visited.selectExpr("node_id AS start_id"), "start_visited"
    ).select(
        "start_id",
        "start_visited",
        F.expr("size(path) > 1 AS moved"),
        join_integers("path").alias("path"),
    )


@tidy
def covering_walks(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a walk from every vertex in random order, never moving to a matched node visited by an earlier walk."""
    network = Network(spark, data_dir, settings)
    starts, matched = run_concurrently(
        spark, network.starts, lambda: stage(network.matched())
    )
    paths = covering.covering_walks(
        network["observed_edges"], starts, matched, settings
    )
    return paths.withColumn("path", join_integers("path"))


@tidy
def walk_length_sweep(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate how the maximum walk length affects the probabilities of success and of hitting a decoy."""
    network = Network(spark, data_dir, settings)
    edges = network["observed_edges"]
    outcomes, paths = run_concurrently(
        spark,
        network.outcomes,
        lambda: walks.generate_independent_walks(
            edges, network.vertices(), max(WALK_LENGTHS), settings.seed
        ),
    )
    return coverage.summarize_by_max_length(paths, outcomes, WALK_LENGTHS)


@tidy
def out_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outgoing edges from each logged walk's latest position."""
    tables = InputTables(spark, data_dir)
    return walks.get_next_hops(
        walk_log.get_latest_positions(tables["walk_steps"]), tables["observed_edges"]
    )


@tidy
def unvisited_neighbors(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each logged walk's candidate next hops, excluding matched nodes visited by an earlier walk."""
    return _build_open_hops(Network(spark, data_dir, settings)).all()


@tidy
def sample_neighbor(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Advance each logged walk by one hop, sampled uniformly from its eligible edges."""
    return _build_open_hops(Network(spark, data_dir, settings)).sample(settings.seed)


def _build_open_hops(network: Network) -> walks.OpenHops:
    walk_steps = network["walk_steps"]
    first_visits = coverage.find_first_visits(walk_steps, network.matched())
    return walks.OpenHops(
        walk_log.get_latest_positions(walk_steps),
        network["observed_edges"],
        first_visits,
    )
