"""Queries that diff snapshots and merge changes into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from decoytrail.frames import run_concurrently
from decoytrail.jobs.maintenance import LinkStore, MatchStore, NodeStore
from decoytrail.operators import changes, history
from decoytrail.operators.joins import with_membership_flag
from decoytrail.operators.outcomes import valuable_ids
from decoytrail.sources.node_lines import parse_lines
from decoytrail.sources.tables import InputTables
from decoytrail.storage.scratch import new_scratch_path, stage, tidy


def node_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual node changes by comparing the two snapshots field by field."""
    tables = InputTables(spark, data_dir)
    return changes.diff_nodes(tables["observed_nodes"], tables["base_nodes"])


def node_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find node changes missing from the change log and log entries with no matching change."""
    tables = InputTables(spark, data_dir)
    discrepancies = changes.find_log_discrepancies(
        node_snapshot_diff(spark, data_dir), tables["node_changes"], ["node_id"]
    )
    valuable_node_ids = valuable_ids(
        tables["observed_nodes"].union(tables["base_nodes"])
    )
    return with_membership_flag(
        discrepancies, valuable_node_ids.withColumnRenamed("id", "node_id"), "valuable"
    )


def edge_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual edge changes and flag whether each appears in the change log."""
    tables = InputTables(spark, data_dir)
    edge_diff = changes.diff_links(tables["observed_edges"], tables["base_edges"]).drop(
        "has_lost", "has_gained"
    )
    return with_membership_flag(
        edge_diff, tables["edge_changes"].select("src", "dst", "change"), "logged"
    )


@tidy
def edge_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlogged edge changes and log entries with no matching change, before the log is applied."""
    tables = InputTables(spark, data_dir)
    edge_diff = stage(
        changes.diff_links(tables["observed_edges"], tables["base_edges"])
    )
    return changes.find_log_discrepancies(
        edge_diff,
        changes.normalize_edge_log(edge_diff, tables["edge_changes"]),
        ["src", "dst"],
    )


def degree_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's degrees in both snapshots, and flag observed nodes that lost all incoming edges."""
    tables = InputTables(spark, data_dir)
    return changes.compare_degrees(
        tables["observed_nodes"],
        tables["base_nodes"],
        tables["observed_edges"],
        tables["base_edges"],
    )


@tidy
def node_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each node's version history from its rescans, with a validity interval per version (SCD Type 2)."""
    return history.build_version_history(
        parse_lines(InputTables(spark, data_dir)["node_lines"])
    )


@tidy
def apply_edge_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the edge change log into the link store, initialized from the base edges, and return its rows."""
    tables = InputTables(spark, data_dir)
    store = LinkStore(spark, output or new_scratch_path(spark, "store"))
    store.start_from(tables["base_edges"])
    store.apply(tables["edge_changes"])
    return store.table.read()


@tidy
def upsert_node_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the rescan lines into the node store, initialized from the observed nodes, and return its rows."""
    return _upsert_rescanned_nodes(
        InputTables(spark, data_dir), output or new_scratch_path(spark, "store")
    )


@tidy
def incremental_rematch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored matches only for nodes changed by rescans, and return the matches that changed."""
    tables = InputTables(spark, data_dir)
    output = output or new_scratch_path(spark, "store")
    match_store = MatchStore(tables["base_nodes"], output)
    _, upserted_nodes = run_concurrently(
        spark,
        lambda: match_store.start_from(tables["observed_nodes"]),
        lambda: _upsert_rescanned_nodes(tables, output),
    )
    return match_store.refresh(upserted_nodes)


def _upsert_rescanned_nodes(tables: InputTables, output: str) -> DataFrame:
    store = NodeStore(tables.spark, output)
    store.start_from(tables["observed_nodes"])
    store.apply(tables["node_lines"])
    return store.table.read()
