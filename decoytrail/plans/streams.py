"""Streaming queries that process all available input and return the job's output table.

Runs are incremental: rerunning with the same ``output`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from decoytrail.jobs.network import Network
from decoytrail.storage.scratch import new_scratch_path, stage, tidy
from decoytrail.streaming import alerts, manifests, rescans, walks


def stream_walk_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each walk step exactly once into a table partitioned by day."""
    network, output = _resolve_input_and_output(spark, data_dir, output)
    return walks.ingest(network.stream("walk_steps"), output).catch_up()


@tidy
def stream_visited_nodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the table of visited nodes, as feedback for later walks."""
    network, output = _resolve_input_and_output(spark, data_dir, output)
    return walks.track_visited_nodes(
        network.stream("walk_steps"), stage(network.matched()), output
    ).catch_up()


@tidy
def stream_decoy_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize decoy hits into incidents, merging hits that are at most six hours apart."""
    network, output = _resolve_input_and_output(spark, data_dir, output)
    return alerts.raise_decoy_alerts(
        network.stream("walk_steps"), network.classified(), output
    ).catch_up()


@tidy
def stream_hourly_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count walk activity per hour and outcome."""
    network, output = _resolve_input_and_output(spark, data_dir, output)
    return walks.count_hourly_outcomes(
        network.stream("walk_steps"), stage(network.outcomes()), output
    ).catch_up()


def stream_walk_paths(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reassemble walk paths from out-of-order step events."""
    network, output = _resolve_input_and_output(spark, data_dir, output)
    return walks.assemble_paths(network.stream("walk_steps"), output).catch_up()


@tidy
def stream_new_link_hops(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record each hop over a link that is absent from the base network."""
    network, output = _resolve_input_and_output(spark, data_dir, output)
    return walks.detect_new_links(
        network.stream("walk_steps"), network["base_edges"], output
    ).catch_up()


def stream_rescan_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse, match and classify rescan lines, keeping the latest outcome for each node."""
    network, output = _resolve_input_and_output(spark, data_dir, output)
    lines = network.stream("node_lines")
    return rescans.classify_rescans(
        lines, network["base_nodes"], network["node_changes"], output
    ).catch_up()


def stream_manifest_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse manifests into change tables and count the changes per site."""
    network, output = _resolve_input_and_output(spark, data_dir, output)
    return manifests.load_manifests(network.stream("site_manifests"), output).catch_up()


def _resolve_input_and_output(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[Network, str]:
    return Network(spark, data_dir), output or new_scratch_path(spark, "stream")
