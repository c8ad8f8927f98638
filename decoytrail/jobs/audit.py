"""Exposure audit for a single large network: match nodes, label decoys, run random walks and report reached nodes.

The output directory contains:

* ``vertices``: every vertex with its match, its outcome, the walk that starts there and whether any walk reached it;
* ``valuable_ids``, ``successful_ids`` and ``failed_ids``;
* the text report, with metrics only by default, since id lists can be arbitrarily long and are better read from tables;
* ``state``: the checkpoint from which a later run can resume with a higher coverage target.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoytrail.frames import create_local_df, run_concurrently, union_by_name
from decoytrail.functions.text import join_integers
from decoytrail.jobs.loading import import_network
from decoytrail.jobs.network import Network
from decoytrail.jobs.reports import publish_report
from decoytrail.operators.coverage import WalkResults
from decoytrail.operators.covering import covering_walks
from decoytrail.operators.joins import with_membership_flag
from decoytrail.operators.outcomes import to_node_outcomes
from decoytrail.operators.report import METRICS_ONLY_LAYOUT, REPORT_LAYOUT, Layout
from decoytrail.operators.walks import explode_walk_steps
from decoytrail.settings import DEFAULT_SETTINGS, AuditSettings
from decoytrail.storage.scratch import new_scratch_path, tidy
from decoytrail.storage.tables import CommitLog, write_table

log = logging.getLogger(__name__)

MATCHES_SCHEMA = "obs_id BIGINT, base_id BIGINT, score DOUBLE, outcome STRING"
STARTS_SCHEMA = "start_id BIGINT, walk_id BIGINT"
WALKS_SCHEMA = f"{STARTS_SCHEMA}, path ARRAY<BIGINT>, run_no INT"
VISITED_SCHEMA = "node_id BIGINT, first_walk BIGINT"


@dataclass(frozen=True)
class AuditState:
    """Checkpointed state accumulated by previous audit runs."""

    matches: DataFrame
    starts: DataFrame
    walks: DataFrame
    visited: DataFrame
    n_runs: int

    @classmethod
    def begin(cls, network: Network, run_dir: str) -> "AuditState":
        """Create the initial state, writing the node matches and the random start order to ``run_dir``."""
        spark = network.spark
        matches, starts = run_concurrently(
            spark,
            lambda: write_table(network.classified(), run_dir, "matches"),
            lambda: write_table(network.starts(), run_dir, "starts"),
        )
        return cls(
            matches,
            starts,
            create_local_df(spark, [], WALKS_SCHEMA),
            create_local_df(spark, [], VISITED_SCHEMA),
            0,
        )

    @classmethod
    def load(cls, spark: SparkSession, run_dirs: list[str]) -> "AuditState":
        """Load the saved state from ``run_dirs``, which must be in run order."""
        return cls(
            spark.read.schema(MATCHES_SCHEMA).parquet(f"{run_dirs[0]}/matches"),
            spark.read.schema(STARTS_SCHEMA).parquet(f"{run_dirs[0]}/starts"),
            spark.read.schema(WALKS_SCHEMA).parquet(
                *(f"{run_dir}/walks" for run_dir in run_dirs)
            ),
            spark.read.schema(VISITED_SCHEMA).parquet(
                *(f"{run_dir}/visited" for run_dir in run_dirs)
            ),
            len(run_dirs),
        )


@tidy
def run_audit(
    spark: SparkSession,
    data_dir: str,
    output: str,
    settings: AuditSettings = DEFAULT_SETTINGS,
    layout: Layout = METRICS_ONLY_LAYOUT,
) -> DataFrame:
    """Audit the network in ``data_dir`` from scratch, overwriting any previous output. Return the vertex table."""
    network = Network(spark, data_dir, settings)
    for name in ("base_nodes", "base_edges", "observed_nodes", "observed_edges"):
        if network[name].isEmpty():
            log.warning("%s is empty; the audit goes on without it", name)
    commit_log = CommitLog(spark, f"{output}/state")
    run_name = commit_log.new_folder()
    vertices = _extend_walks_and_publish(
        network,
        AuditState.begin(network, commit_log.path(run_name)),
        commit_log.path(run_name),
        output,
        layout,
    )
    commit_log.commit(
        {"folders": [run_name], "settings": settings.to_json(), "layout": layout}
    )
    return vertices


def audit_raw_files(
    spark: SparkSession,
    base_path: str,
    observed_path: str,
    manifest_path: str,
    output: str,
    settings: AuditSettings = DEFAULT_SETTINGS,
    snapshot_format: str = "parquet",
) -> str:
    """Audit a network from two raw snapshots and a manifest. Return the path of the report, which includes id lists."""
    data_dir = new_scratch_path(spark, "network")
    import_network(
        spark, base_path, observed_path, manifest_path, data_dir, snapshot_format
    )
    run_audit(spark, data_dir, output, settings, REPORT_LAYOUT)
    return f"{output}/{settings.report_name}"


@tidy
def resume_audit(
    spark: SparkSession, data_dir: str, output: str, coverage: float
) -> DataFrame:
    """Continue the audit saved in ``output`` to a higher coverage, with its other settings unchanged.

    The saved walks stay as they are, and the result equals that of a single run to ``coverage``.
    """
    commit_log = CommitLog(spark, f"{output}/state")
    if not (last_commit := commit_log.latest()):
        raise FileNotFoundError(f"no finished audit to resume in {output}")
    settings = AuditSettings.from_json(last_commit["settings"])
    if coverage < settings.coverage:
        raise ValueError(
            f"the saved audit already has coverage {settings.coverage}, above {coverage}"
        )
    network = Network(spark, data_dir, replace(settings, coverage=coverage))
    state = AuditState.load(spark, list(map(commit_log.path, last_commit["folders"])))
    run_name = commit_log.new_folder()
    vertices = _extend_walks_and_publish(
        network, state, commit_log.path(run_name), output, last_commit["layout"]
    )
    commit_log.commit(
        last_commit
        | {
            "folders": [*last_commit["folders"], run_name],
            "settings": network.settings.to_json(),
        }
    )
    return vertices


def _extend_walks_and_publish(
    network: Network, state: AuditState, run_dir: str, output: str, layout: Layout
) -> DataFrame:
    """Add walks up to the coverage target, write them to ``run_dir`` and publish the combined results of all runs."""
    spark = network.spark
    settings = network.settings
    target = network.target()
    outcomes = to_node_outcomes(state.matches)
    n_saved_walks = state.walks.count()
    new_walks = covering_walks(
        network["observed_edges"],
        state.starts.filter(f"walk_id > {n_saved_walks}"),
        outcomes.select("node_id"),
        settings,
        visited=state.visited,
        enough=target,
    )
    walks = union_by_name(
        state.walks, new_walks.withColumn("run_no", F.lit(state.n_runs + 1))
    )
    results = WalkResults.of(explode_walk_steps(walks), outcomes)
    cutoff = results.cutoff(target)
    walks, results = walks.filter(cutoff.keeps("walk_id")), results.up_to(cutoff)

    vertices, *_ = run_concurrently(
        spark,
        lambda: write_table(
            _build_vertex_table(state, walks), output, "vertices", replace=True
        ),
        lambda: publish_report(results, network.valuable(), output, settings, layout),
        lambda: write_table(
            walks.filter(f"walk_id > {n_saved_walks}"), run_dir, "walks"
        ),
        lambda: write_table(
            results.reached.filter(f"first_walk > {n_saved_walks}"), run_dir, "visited"
        ),
    )
    return vertices


def _build_vertex_table(state: AuditState, walks: DataFrame) -> DataFrame:
    enriched_vertices = (
        state.starts.selectExpr("start_id AS node_id")
        .join(state.matches.withColumnRenamed("obs_id", "node_id"), "node_id", "left")
        .join(walks.withColumnRenamed("start_id", "node_id"), "node_id", "left")
    )
    return with_membership_flag(
        enriched_vertices, explode_walk_steps(walks).select("node_id"), "reached"
    ).select(
        "node_id",
        "base_id",
        "score",
        "outcome",
        "walk_id",
        join_integers("path").alias("path"),
        "reached",
        "run_no",
    )
