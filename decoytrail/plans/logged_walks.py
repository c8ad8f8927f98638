"""Queries over the walks logged by probes."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from decoytrail.frames import run_concurrently
from decoytrail.jobs import loading
from decoytrail.jobs.network import Network
from decoytrail.jobs.reports import publish_report
from decoytrail.operators import coverage, history, sketches, walk_log
from decoytrail.operators.monitors import place_monitors
from decoytrail.operators.report import render_report_lines
from decoytrail.settings import (
    COVERAGE_PERCENTS,
    DEFAULT_SETTINGS,
    HALF_COVERAGE_SETTINGS,
    AuditSettings,
)
from decoytrail.sources.node_lines import parse_lines
from decoytrail.sources.tables import InputTables
from decoytrail.storage.scratch import new_scratch_path, stage, tidy
from decoytrail.storage.tables import write_table
from decoytrail.storage.text_files import read_text_file

N_MONITORS = 10


def walk_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged step to the attributes of its observed node."""
    tables = InputTables(spark, data_dir)
    return walk_log.join_node_attributes(tables["walk_steps"], tables["observed_nodes"])


def walk_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged walks and compute summary statistics of their lengths."""
    return walk_log.compute_length_statistics(
        InputTables(spark, data_dir)["walk_steps"]
    )


@tidy
def node_coverage(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the fraction of observed nodes that are both matched and visited by a logged walk."""
    network = Network(spark, data_dir, settings)
    n_nodes = network.n_nodes()
    return coverage.find_first_visits(
        network["walk_steps"], network.matched()
    ).selectExpr(
        "count(*) AS covered",
        f"{n_nodes}L AS n_nodes",
        f"try_divide(count(*), {n_nodes}L) AS fraction",
    )


@tidy
def walk_outcomes(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each logged walk's length and the successful and failed nodes it visited."""
    network = Network(spark, data_dir, settings)
    return walk_log.aggregate_outcomes_per_walk(
        network["walk_steps"], network.outcomes()
    )


@tidy
def success_ratio(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the fraction of logged walks that reached a real valuable node."""
    network = Network(spark, data_dir, settings)
    return walk_log.compute_success_ratio(network["walk_steps"], network.outcomes())


@tidy
def outcome_sets(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the distinct successful and failed nodes over all logged walks, with the size of each set."""
    network = Network(spark, data_dir, settings)
    return walk_log.get_visited_outcome_sets(network["walk_steps"], network.outcomes())


@tidy
def first_failure_stop(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each logged walk's successes before its first decoy, and those that stopping there would prevent."""
    network = Network(spark, data_dir, settings)
    return walk_log.count_successes_around_first_decoy(
        network["walk_steps"], network.outcomes()
    )


@tidy
def point_in_time_audit(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each logged step by its node's latest rescan as of that step, alongside the snapshot outcome."""
    network = Network(spark, data_dir, settings)
    scans = stage(parse_lines(network["node_lines"]))
    steps, scan_outcomes, snapshot_outcomes = run_concurrently(
        spark,
        lambda: history.join_steps_to_scans_as_of(network["walk_steps"], scans),
        lambda: history.classify_scans(
            scans, network["base_nodes"], network["node_changes"], settings.threshold
        ),
        network.classified,
    )
    return history.with_point_in_time_outcomes(steps, scan_outcomes, snapshot_outcomes)


@tidy
def monitor_placement(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select ten nodes to monitor, aiming to cover the most logged walks that reach valuable data."""
    network = Network(spark, data_dir, settings)
    return place_monitors(
        walk_log.filter_successful_walks(network["walk_steps"], network.outcomes()),
        N_MONITORS,
    )


def walk_log_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Separate valid logged walks from invalid or incomplete ones, and return the violations."""
    tables = InputTables(spark, data_dir)
    steps = tables["walk_steps"]
    violations = walk_log.find_step_violations(
        steps,
        tables["observed_nodes"],
        tables["observed_edges"],
        settings.max_walk_length,
    )
    return loading.load_walk_log(
        steps, violations, output or new_scratch_path(spark, "walk-log")
    )


@tidy
def approx_daily_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store one sketch per day, and use the sketches to estimate daily and cumulative distinct nodes visited."""
    summaries = sketches.daily_summaries(InputTables(spark, data_dir)["walk_steps"])
    stored_summaries = write_table(
        summaries, output or new_scratch_path(spark, "days"), "daily_summaries"
    )
    return sketches.estimate_coverage_over_time(stored_summaries)


@tidy
def coverage_cutoff(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the deduplicated steps of the logged walks, taking walks in order until the coverage target is met."""
    return walk_log.deduplicate_steps(
        _get_steps_within_coverage(Network(spark, data_dir, settings))
    )


@tidy
def sampled_subgraph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: AuditSettings = HALF_COVERAGE_SETTINGS,
) -> DataFrame:
    """Write the subgraph induced by the nodes of the logged walks up to half coverage, and return its edges."""
    network = Network(spark, data_dir, settings)
    output = output or new_scratch_path(spark, "sample")
    _, edges = loading.export_sample(
        _get_steps_within_coverage(network),
        network["observed_nodes"],
        network["observed_edges"],
        output,
    )
    return edges


@tidy
def sample_degree_bias(
    spark: SparkSession, data_dir: str, settings: AuditSettings = HALF_COVERAGE_SETTINGS
) -> DataFrame:
    """Measure the sampling bias towards nodes with high in-degree in the logged walks up to half coverage."""
    network = Network(spark, data_dir, settings)
    sampled_ids = _get_steps_within_coverage(network).selectExpr("node_id AS id")
    return walk_log.compute_sampling_bias(
        network["observed_nodes"], network["observed_edges"], sampled_ids
    )


@tidy
def logged_coverage_curve(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay the logged walks to compute outcomes and walk statistics at each coverage level."""
    network = Network(spark, data_dir, settings)
    curve = _results(network).curve(network.n_nodes(), COVERAGE_PERCENTS)
    metric_columns = [
        name for name in curve.columns if name not in ("coverage_pct", "target")
    ]
    return curve.selectExpr(
        "coverage_pct", "n_covered >= target AS target_met", *metric_columns
    )


@tidy
def format_report(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Render the report for the logged walks up to the coverage target as eleven labelled lines."""
    network = Network(spark, data_dir, settings)
    results = _results(network)
    return render_report_lines(
        results.up_to(results.cutoff(network.target())),
        network.valuable(),
        settings.coverage,
    )


@tidy
def write_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish an interim report at half coverage, overwrite it with the final report, and return the file's lines."""
    network = Network(spark, data_dir, settings)
    output = output or new_scratch_path(spark, "report")
    results = _results(network)
    n_nodes = network.n_nodes()
    settings_per_report = [
        replace(settings, coverage=HALF_COVERAGE_SETTINGS.coverage),
        settings,
    ]
    cutoffs = coverage.find_cutoffs(
        results.reached,
        [n_nodes * report_settings.coverage for report_settings in settings_per_report],
    )
    for report_settings, cutoff in zip(settings_per_report, cutoffs, strict=True):
        path = publish_report(
            results.up_to(cutoff), network.valuable(), output, report_settings
        )
    return read_text_file(spark, path)


def _get_steps_within_coverage(network: Network) -> DataFrame:
    return coverage.filter_steps_by_cutoff(
        network["walk_steps"], network.matched(), network.target()
    )


def _results(network: Network) -> coverage.WalkResults:
    return coverage.WalkResults.of(
        walk_log.deduplicate_steps(network["walk_steps"]), stage(network.outcomes())
    )
