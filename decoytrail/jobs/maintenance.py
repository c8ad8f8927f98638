"""Incrementally update the stored link, node and match tables.

Each merge is a single commit containing only the changed rows, so merges are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from decoytrail import schemas
from decoytrail.frames import aggregate
from decoytrail.functions.features import value_set
from decoytrail.operators.graph import links
from decoytrail.operators.history import get_latest_unapplied_scans
from decoytrail.operators.matching import find_best_matches, match_batch, diff_matches
from decoytrail.operators.similarity import SetIndex, build_feature_sets
from decoytrail.settings import SIMILARITY_THRESHOLD
from decoytrail.sources.node_lines import find_malformed_lines, parse_lines
from decoytrail.storage.scratch import StagedTable
from decoytrail.storage.tables import StoredTable

QUARANTINED_LINES_SCHEMA = f"{schemas.NODE_LINES_SCHEMA}, reason STRING"


class LinkStore:
    """Stores a network's distinct ``(src, dst)`` pairs, each with a ``status`` relative to the base snapshot."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self.table = StoredTable(
            spark,
            f"{store_dir}/links",
            "src BIGINT, dst BIGINT, status STRING",
            ["src", "dst"],
        )

    def start_from(self, base_edges: DataFrame) -> None:
        """Initialize the table with the base snapshot's links, all with status ``kept``."""
        self.table.replace(links(base_edges).selectExpr("*", "'kept' AS status"))

    def apply(self, edge_changes: DataFrame) -> None:
        """Delete removed links and upsert added or modified ones. If a link has both, the upsert takes precedence."""
        valid_changes = edge_changes.filter(
            edge_changes["change"].isin(*schemas.CHANGE_TYPES)
        )
        changes = StagedTable(
            aggregate(
                valid_changes, ["src", "dst"], stays="bool_or(change != 'removed')"
            )
            .join(
                self.table.read().withColumnRenamed("status", "stored"),
                ["src", "dst"],
                "left",
            )
            .selectExpr(
                "*",
                "IF(stays, IF(stored IN ('kept', 'changed'), 'changed', 'new'), NULL) AS status",
            )
            .filter("NOT status <=> stored")
        )
        if changes.count:
            self.table.merge(
                changes.rows.filter("stays"), changes.rows.filter("NOT stays")
            )


class NodeStore:
    """Stores each node's current attributes and the rescan line they came from, if any."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        schema = f"{schemas.NODES_SCHEMA}, line_id BIGINT, scanned_at TIMESTAMP"
        self.table = StoredTable(spark, f"{store_dir}/nodes", schema, ["id"])
        self.quarantine = StoredTable(
            spark, f"{store_dir}/quarantine", QUARANTINED_LINES_SCHEMA, ["line_id"]
        )

    def start_from(self, nodes: DataFrame) -> None:
        """Initialize the table with a snapshot's nodes."""
        self.table.replace(
            nodes.selectExpr(
                "*", "bigint(NULL) AS line_id", "timestamp(NULL) AS scanned_at"
            )
        )

    def apply(self, lines: DataFrame) -> None:
        """Upsert each node's latest scan and quarantine malformed lines. Lines may arrive in any order or batching."""
        rejected_lines = StagedTable(
            find_malformed_lines(lines).join(
                self.quarantine.read(), "line_id", "left_anti"
            )
        )
        if rejected_lines.count:
            self.quarantine.merge(rejected_lines.rows)
        latest_scans = StagedTable(
            get_latest_unapplied_scans(parse_lines(lines), self.table.read())
        )
        if latest_scans.count:
            self.table.merge(latest_scans.rows)


class MatchStore:
    """Stores each observed node's best match against one base snapshot.

    A second table tracks the feature set each node had when it was last matched. It is written after the matches, so
    an interrupted refresh is completed by the next one.
    """

    def __init__(
        self,
        base_nodes: DataFrame,
        store_dir: str,
        threshold: float = SIMILARITY_THRESHOLD,
    ) -> None:
        spark = base_nodes.sparkSession
        self.table = StoredTable(
            spark,
            f"{store_dir}/matches",
            "obs_id BIGINT, base_id BIGINT, score DOUBLE",
            ["obs_id"],
        )
        self._matched_as = StoredTable(
            spark,
            f"{store_dir}/matched_sets",
            "id BIGINT, features ARRAY<BIGINT>",
            ["id"],
        )
        self._base_nodes = base_nodes
        self._threshold = threshold

    def start_from(self, nodes: DataFrame) -> None:
        """Match all nodes and store the result."""
        self.table.replace(
            find_best_matches(SetIndex(nodes, self._base_nodes, self._threshold))
        )
        self._matched_as.replace(build_feature_sets(nodes))

    def refresh(self, nodes: DataFrame) -> DataFrame:
        """Recompute matches for nodes that are new or whose feature set changed, and return the changed matches."""
        nodes_with_features = nodes.withColumn("features", value_set())
        changed_nodes = StagedTable(
            nodes_with_features.join(
                self._matched_as.read(), ["id", "features"], "left_anti"
            )
        )
        old_matches = self.table.read().join(
            changed_nodes.rows.selectExpr("id AS obs_id"), "obs_id", "left_semi"
        )
        match_diff = StagedTable(
            diff_matches(
                old_matches,
                match_batch(changed_nodes, self._base_nodes, self._threshold),
            )
        )
        if match_diff.count:
            new_matches = match_diff.rows.selectExpr(
                "obs_id", "new_base_id AS base_id", "new_score AS score"
            )
            self.table.merge(
                new_matches.filter("base_id IS NOT NULL"),
                new_matches.filter("base_id IS NULL"),
            )
        if changed_nodes.count:
            self._matched_as.merge(changed_nodes.rows)
        return match_diff.rows
