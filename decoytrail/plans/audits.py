"""Queries that run end-to-end audits of the large network or of every site."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from decoytrail.frames import run_concurrently
from decoytrail.jobs import audit, loading, sites
from decoytrail.jobs.network import Network
from decoytrail.operators.changes import (
    normalize_edge_log,
    summarize_log_agreement,
    diff_nodes,
)
from decoytrail.operators.coverage import WalkResults
from decoytrail.operators.covering import covering_walks
from decoytrail.operators.walks import explode_walk_steps
from decoytrail.schemas import SITE_KEY
from decoytrail.settings import (
    COVERAGE_PERCENTS,
    DEFAULT_SETTINGS,
    HALF_COVERAGE_SETTINGS,
    AuditSettings,
)
from decoytrail.sources.manifests import edge_changes
from decoytrail.sources.snapshots import extract_edges
from decoytrail.sources.tables import InputTables
from decoytrail.storage.scratch import new_scratch_path, stage, tidy
from decoytrail.storage.text_files import read_text_file


def exposure_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Match nodes, label decoys, run random walks up to the coverage target, and report which nodes were reached."""
    return audit.run_audit(
        spark, data_dir, output or new_scratch_path(spark, "audit"), settings
    ).drop("run_no")


def exposure_audit_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the audit to half coverage, then resume it from the saved state up to the coverage target."""
    output = output or new_scratch_path(spark, "audit")
    audit.run_audit(
        spark,
        data_dir,
        output,
        replace(settings, coverage=HALF_COVERAGE_SETTINGS.coverage),
    )
    vertices = audit.resume_audit(spark, data_dir, output, settings.coverage)
    return vertices.select("node_id", "outcome", "walk_id", "path", "run_no")


@tidy
def raw_files_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the network as raw snapshots and a manifest, audit those files in one call, and return the full report."""
    raw_paths = loading.export_network(
        InputTables(spark, data_dir), new_scratch_path(spark, "raw")
    )
    report_path = audit.audit_raw_files(
        spark, *raw_paths, output or new_scratch_path(spark, "audit"), settings
    )
    return read_text_file(spark, report_path)


@tidy
def exposure_by_coverage(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare outcomes and walk statistics across coverage targets by truncating one walk sequence at each target."""
    network = Network(spark, data_dir, settings)
    starts, outcomes = run_concurrently(
        spark, network.starts, lambda: stage(network.outcomes())
    )
    walks = covering_walks(
        network["observed_edges"], starts, outcomes.select("node_id"), settings
    )
    return WalkResults.of(explode_walk_steps(walks), outcomes).curve(
        network.n_nodes(), COVERAGE_PERCENTS
    )


@tidy
def site_match_outcomes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Match and label every observed node of every site, and write the skipped sites with their reasons."""
    records, manifests = _read_site_tables(spark, data_dir)
    inventory = sites.build_site_inventory(records, manifests)
    sites.write_skipped_sites(inventory, output or new_scratch_path(spark, "sites"))
    return sites.Sites.load(records, manifests, inventory).outcomes(settings.threshold)


@tidy
def site_manifest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifest's node changes with the snapshot diff, returning counts per site and change type."""
    records, manifests = _read_site_tables(spark, data_dir)
    site_data = sites.Sites.load(
        records, manifests, sites.build_site_inventory(records, manifests)
    )
    node_diff = diff_nodes(site_data.observed_nodes, site_data.base_nodes, SITE_KEY)
    return summarize_log_agreement(
        site_data.ids, node_diff, site_data.node_changes, ["node_id"]
    )


@tidy
def site_edge_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifest's edge changes with the snapshot diff, returning counts per site and change type.

    ``has_edges`` is false for sites where a snapshot has no edges. Link changes cannot be confirmed for those sites.
    """
    records, manifests = _read_site_tables(spark, data_dir)
    inventory = sites.build_site_inventory(records, manifests).filter("reason IS NULL")
    link_diff = stage(sites.diff_site_links(extract_edges(records), inventory))
    log_entries = normalize_edge_log(
        link_diff, stage(edge_changes(manifests)), SITE_KEY
    )
    counts = summarize_log_agreement(
        inventory.select(SITE_KEY), link_diff, log_entries, ["src", "dst"]
    )
    return counts.join(
        inventory.selectExpr("site_id", f"{sites.HAS_EDGES_SQL} AS has_edges"), SITE_KEY
    )


@tidy
def derive_site_manifests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every site's change manifest by diffing its two snapshots, for use when the original is missing or wrong."""
    records = InputTables(spark, data_dir)["site_snapshots"]
    return sites.derive_manifests(
        records, output or new_scratch_path(spark, "manifests")
    )


@tidy
def site_audit_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Audit every site from its raw files, write one text report per site, and return the report lines."""
    tables = InputTables(spark, data_dir)
    output = output or new_scratch_path(spark, "sites")
    return sites.audit_sites(
        spark,
        tables.path("site_snapshots"),
        tables.path("site_manifests"),
        output,
        settings,
    )


@tidy
def site_audit_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: AuditSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Populate the site summary table in two runs: the first stops halfway and the second audits the remaining sites."""
    records, manifests = _read_site_tables(spark, data_dir)
    path = f"{output or new_scratch_path(spark, 'sites')}/site_summaries"
    sites.store_site_summaries(
        records, manifests, path, settings, n_batches=2, stop_after=1
    )
    return sites.store_site_summaries(records, manifests, path, settings)


def _read_site_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = InputTables(spark, data_dir)
    return tables["site_snapshots"], tables["site_manifests"]
