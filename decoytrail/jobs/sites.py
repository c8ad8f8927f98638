"""Audit many small, independent networks from their raw snapshot records and change manifests."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoytrail.frames import (
    aggregate,
    create_local_df,
    run_concurrently,
    union_by_name,
)
from decoytrail.jobs.loading import MANIFEST_NAME
from decoytrail.operators.changes import diff_links, diff_nodes
from decoytrail.operators.coverage import WalkResults
from decoytrail.operators.joins import skew_safe_join
from decoytrail.operators.matching import find_best_matches
from decoytrail.operators.outcomes import to_node_outcomes, classify, valuable_ids
from decoytrail.operators.report import REPORT_LAYOUT, render_report_lines
from decoytrail.operators.similarity import SetIndex
from decoytrail.operators.site_walks import walk_sites
from decoytrail.operators.walks import explode_walk_steps
from decoytrail.schemas import CHANGE_TYPES, MANIFESTS_SCHEMA, SITE_KEY
from decoytrail.settings import DEFAULT_SETTINGS, SIMILARITY_THRESHOLD, AuditSettings
from decoytrail.sources import snapshots
from decoytrail.sources.manifests import (
    SITE_PATH_PATTERN,
    manifest_lines,
    node_changes,
    read_manifests,
)
from decoytrail.storage.scratch import StagedTable, stage
from decoytrail.storage.tables import StoredTable, write_table
from decoytrail.storage.text_files import find_files_by_name, write_text_files

log = logging.getLogger(__name__)

SNAPSHOT_RECORD_KINDS = [
    (snapshot, kind) for snapshot in ("base", "observed") for kind in ("node", "edge")
]
HAS_EDGES_SQL = "base_edge > 0 AND observed_edge > 0"
SUMMARY_SCHEMA = """site_id BIGINT, n_nodes BIGINT, n_matched BIGINT, n_valuable BIGINT,
               n_walks BIGINT, n_covered BIGINT, n_success BIGINT, n_failed BIGINT, settings STRING"""


def build_site_inventory(
    records: DataFrame, manifests: DataFrame | None = None
) -> DataFrame:
    """Count each site's valid records, and log a warning if any node or edge list is empty.

    Returns one row per site with the counts ``base_node``, ``base_edge``, ``observed_node`` and ``observed_edge``,
    ``has_manifest``, and the ``reason`` the site cannot be audited (null if it can). Edges are optional, and a
    manifest is required only when ``manifests`` is provided.
    """
    requires_manifest = manifests is not None
    manifests = (
        manifests
        if requires_manifest
        else create_local_df(records.sparkSession, [], MANIFESTS_SCHEMA)
    )
    is_valid_sql = {"node": snapshots.IS_NODE, "edge": snapshots.IS_EDGE}
    conditions = {
        f"{snapshot}_{kind}": f"snapshot = '{snapshot}' AND {is_valid_sql[kind]}"
        for snapshot, kind in SNAPSHOT_RECORD_KINDS
    }
    record_flags = union_by_name(
        records.selectExpr(
            "site_id",
            *(f"{condition} AS {name}" for name, condition in conditions.items()),
        ),
        manifests.selectExpr("site_id", "content IS NOT NULL AS is_manifest"),
    )
    counts = aggregate(
        record_flags,
        SITE_KEY,
        has_manifest="count_if(is_manifest) > 0",
        **{name: f"count_if({name})" for name in conditions},
    )
    reason_sql = f"""CASE WHEN {requires_manifest} AND NOT has_manifest THEN 'no_manifest'
                      WHEN base_node = 0 THEN 'no_base_nodes'
                      WHEN observed_node = 0 THEN 'no_observed_nodes' END"""
    incomplete_site_sql = f"IF(least({', '.join(conditions)}) = 0, site_id, NULL)"
    inventory = StagedTable(
        counts.selectExpr("*", f"{reason_sql} AS reason"),
        n_lacking=f"count({incomplete_site_sql})",
        example=f"min({incomplete_site_sql})",
    )
    if n_incomplete := inventory["n_lacking"]:
        log.warning(
            "%d site(s) have an empty node or edge list, such as site %d",
            n_incomplete,
            inventory["example"],
        )
    return inventory.rows


def unpivot_inventory(inventory: DataFrame) -> DataFrame:
    """Unpivot the inventory to one row per site, snapshot and record kind."""
    stack_args = ", ".join(
        f"'{snapshot}', '{kind}', {snapshot}_{kind}"
        for snapshot, kind in SNAPSHOT_RECORD_KINDS
    )
    return inventory.selectExpr(
        "*",
        f"stack({len(SNAPSHOT_RECORD_KINDS)}, {stack_args}) AS (snapshot, kind, n_rows)",
    ).selectExpr(
        "site_id",
        "snapshot",
        "kind",
        "n_rows",
        "n_rows = 0 AS is_empty",
        "has_manifest",
    )


def write_skipped_sites(
    inventory: DataFrame, output: str, replace: bool = False
) -> DataFrame:
    """Write the sites that cannot be audited, with the reason, to the ``skipped_sites`` table."""
    skipped = inventory.filter("reason IS NOT NULL").select("site_id", "reason")
    return write_table(skipped, output, "skipped_sites", replace)


@dataclass(frozen=True)
class Sites:
    """Input tables for the auditable sites. Node ids are scoped to their ``site_id``."""

    ids: DataFrame
    base_nodes: DataFrame
    observed_nodes: DataFrame
    observed_edges: DataFrame
    node_changes: DataFrame

    @classmethod
    def load(
        cls, records: DataFrame, manifests: DataFrame, inventory: DataFrame
    ) -> "Sites":
        """Extract the tables for the sites in ``inventory`` that have a manifest and nodes in both snapshots."""
        site_ids = inventory.filter("reason IS NULL").select("site_id")
        nodes = stage(
            skew_safe_join(
                snapshots.extract_nodes(records), site_ids, SITE_KEY, "left_semi"
            )
        )
        edges = snapshots.extract_edges(records).filter("snapshot = 'observed'")
        return cls(
            site_ids,
            nodes.filter("snapshot = 'base'"),
            nodes.filter("snapshot = 'observed'"),
            skew_safe_join(edges, site_ids, SITE_KEY, "left_semi"),
            node_changes(
                manifests.select("site_id", "content").join(
                    site_ids, SITE_KEY, "left_semi"
                )
            ),
        )

    def outcomes(self, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
        """Return ``(site_id, obs_id, base_id, score, outcome)`` for every observed node, with nulls if unmatched."""
        # Match base nodes by record_id so that ties are broken by file order.
        base_by_record_id = self.base_nodes.withColumn("id", F.col("record_id"))
        matches = find_best_matches(
            SetIndex(self.observed_nodes, base_by_record_id, threshold, SITE_KEY)
        )
        node_ids = self.base_nodes.selectExpr("record_id", "id AS base_id")
        matches = skew_safe_join(
            matches.withColumnRenamed("base_id", "record_id"), node_ids, ["record_id"]
        )
        return (
            self.observed_nodes.selectExpr("site_id", "id AS obs_id")
            .join(
                classify(matches, self.base_nodes, self.node_changes, SITE_KEY),
                ["site_id", "obs_id"],
                "left",
            )
            .select("site_id", "obs_id", "base_id", "score", "outcome")
        )

    def walk(self, outcomes: DataFrame, settings: AuditSettings) -> WalkResults:
        """Run random walks on each site's observed snapshot, given the materialized result of ``outcomes``."""
        nodes = outcomes.selectExpr(
            "site_id", "obs_id AS id", "outcome IS NOT NULL AS is_matched"
        )
        walks = stage(walk_sites(nodes, self.observed_edges, settings))
        return WalkResults.of(
            explode_walk_steps(walks, SITE_KEY),
            to_node_outcomes(outcomes.filter("outcome IS NOT NULL"), SITE_KEY),
            self.ids,
        )


def audit_sites(
    spark: SparkSession,
    snapshot_path: str,
    manifest_path: str,
    output: str,
    settings: AuditSettings = DEFAULT_SETTINGS,
    *,
    snapshot_format: str = "parquet",
    manifest_format: str = "parquet",
) -> DataFrame:
    """Audit every site and return the report lines as ``(site_id, line_no, line)``.

    Writes ``site_<id>/<report name>`` for each audited site and the ``skipped_sites`` table under ``output``. If a
    site is no longer audited, its stale report is overwritten with a line stating the reason.
    """
    records = snapshots.read_records(spark, snapshot_path, snapshot_format)
    manifests = read_manifests(spark, manifest_path, manifest_format)
    inventory = build_site_inventory(records, manifests)
    sites = Sites.load(records, manifests, inventory)
    results = sites.walk(stage(sites.outcomes(settings.threshold)), settings)

    valuable_node_ids = valuable_ids(sites.base_nodes, SITE_KEY)
    lines = render_report_lines(
        results, valuable_node_ids, settings.coverage, REPORT_LAYOUT
    )
    _publish_site_files(lines, inventory, output, settings.report_name, "Not audited: ")
    return render_report_lines(results, valuable_node_ids, settings.coverage)


def derive_manifests(records: DataFrame, output: str) -> DataFrame:
    """Write what really changed at each site as ``site_<id>/changes.yaml``, and return ``(site_id, content)``.

    A site needs nodes in both snapshots; the others are listed in ``skipped_sites``, and an earlier manifest of theirs
    is replaced by a comment. Links are listed only if both snapshots have edges, and a modified link stands in all
    three lists. An added node's anchor is the lowest base node with an observed edge to it, or else the node itself.
    """
    inventory = build_site_inventory(records)
    site_ids = inventory.filter("reason IS NULL").select(SITE_KEY)
    nodes = stage(snapshots.extract_nodes(records).drop("record_id"))
    base_nodes = nodes.filter("snapshot = 'base'")
    observed_nodes = nodes.filter("snapshot = 'observed'")
    changed_nodes = stage(
        skew_safe_join(
            diff_nodes(observed_nodes, base_nodes, SITE_KEY).drop("changed_fields"),
            site_ids,
            SITE_KEY,
            "left_semi",
        )
    )
    edges = snapshots.extract_edges(records)

    added_nodes = changed_nodes.filter("change = 'added'").selectExpr(
        "site_id", "node_id AS dst"
    )
    edges_to_added = skew_safe_join(
        edges.filter("snapshot = 'observed'"),
        added_nodes,
        [*SITE_KEY, "dst"],
        "left_semi",
    )
    anchor_edges = skew_safe_join(
        edges_to_added,
        base_nodes.selectExpr("site_id", "id AS src"),
        [*SITE_KEY, "src"],
    )
    anchors = aggregate(
        anchor_edges, [*SITE_KEY, F.col("dst").alias("node_id")], lowest="min(src)"
    )
    anchored_nodes = changed_nodes.join(anchors, [*SITE_KEY, "node_id"], "left")
    change_types = F.when(
        F.col("change") == "modified", F.lit(list(CHANGE_TYPES))
    ).otherwise(F.array("change"))
    link_changes = diff_site_links(edges, inventory).withColumn(
        "change", F.explode(change_types)
    )
    lines = stage(
        manifest_lines(
            site_ids,
            anchored_nodes.withColumn("anchor_id", F.coalesce("lowest", "node_id")),
            link_changes,
        )
    )

    _publish_site_files(lines, inventory, output, MANIFEST_NAME, "# Not derived: ")
    return aggregate(
        lines,
        SITE_KEY,
        content=r"concat_ws('\n', sort_array(collect_list(struct(line_no, line))).line, '')",
    )


def diff_site_links(edges: DataFrame, inventory: DataFrame) -> DataFrame:
    """Run ``diff_links`` on auditable sites with both edge lists. A missing list does not imply that links changed."""
    snapshot_edges = edges.filter("snapshot IN ('base', 'observed')").selectExpr(
        "*", "snapshot = 'observed' AS is_observed"
    )
    return skew_safe_join(
        diff_links(snapshot_edges, by=SITE_KEY),
        inventory.filter(f"reason IS NULL AND {HAS_EDGES_SQL}"),
        SITE_KEY,
        "left_semi",
    )


def _publish_site_files(
    lines: DataFrame,
    inventory: DataFrame,
    output: str,
    file_name: str,
    notice_prefix: str,
) -> None:
    """Write the per-site files and ``skipped_sites``, overwriting stale files with ``notice_prefix`` and the reason."""
    spark = lines.sparkSession
    file_path = F.format_string("site_%d/%s", "site_id", F.lit(file_name))
    stale_notices = (
        find_files_by_name(spark, output, file_name)
        .withColumn(
            "site_id", F.regexp_extract("file", SITE_PATH_PATTERN, 1).try_cast("bigint")
        )
        .filter(F.col("file") == file_path)
        .join(inventory, SITE_KEY, "left")
        .filter("reason IS NOT NULL OR base_node IS NULL")
        .select(
            "site_id",
            F.concat(
                F.lit(notice_prefix), F.coalesce("reason", F.lit("not_delivered"))
            ).alias("line"),
        )
    )
    file_lines = union_by_name(lines, stale_notices).withColumn("file", file_path)
    run_concurrently(
        spark,
        lambda: write_text_files(file_lines, output),
        lambda: write_skipped_sites(inventory, output, replace=True),
    )


def summarize_sites(
    sites: Sites, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Audit the sites and return one ``SUMMARY_SCHEMA`` row per site."""
    outcomes = stage(sites.outcomes(settings.threshold))
    return (
        aggregate(outcomes, SITE_KEY, n_nodes="count(*)", n_matched="count(outcome)")
        .join(
            aggregate(sites.base_nodes, SITE_KEY, n_valuable="count_if(valuable_data)"),
            SITE_KEY,
        )
        .join(sites.walk(outcomes, settings).summary(), SITE_KEY)
        .withColumn("settings", F.lit(settings.to_json()))
    )


def store_site_summaries(
    records: DataFrame,
    manifests: DataFrame,
    path: str,
    settings: AuditSettings = DEFAULT_SETTINGS,
    *,
    n_batches: int = 1,
    stop_after: int | None = None,
) -> DataFrame:
    """Audit the sites missing from the results table at ``path``, append their summaries, and return the table.

    Sites are hash-partitioned into ``n_batches`` batches that commit independently, so an interruption loses at most
    one batch. Random draws depend only on the seed and the site, so batching and restarts do not affect summaries.
    ``stop_after`` limits the number of batches per run, for example to fit a maintenance window.
    """
    table = StoredTable(records.sparkSession, path, SUMMARY_SCHEMA)
    if (existing_row := table.read().first()) and AuditSettings.from_json(
        existing_row.settings
    ) != settings:
        raise ValueError(
            f"the table at {path} was begun with other settings: {existing_row.settings}"
        )
    auditable = build_site_inventory(records, manifests).filter("reason IS NULL")
    pending = StagedTable(
        auditable.join(table.read(), SITE_KEY, "left_anti").selectExpr(
            "*", f"pmod(hash(site_id), {n_batches}) AS batch"
        ),
        batches="sort_array(collect_set(batch))",
    )
    for batch in pending["batches"][:stop_after]:
        table.append(
            summarize_sites(
                Sites.load(records, manifests, pending.rows.filter(f"batch = {batch}")),
                settings,
            )
        )
    return table.read().drop("settings")
