"""Input tables for a single large network, plus the derived tables that most jobs use."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from decoytrail.operators.graph import vertex_ids
from decoytrail.operators.matching import find_best_matches
from decoytrail.operators.outcomes import to_node_outcomes, classify, valuable_ids
from decoytrail.operators.similarity import SetIndex
from decoytrail.operators.walks import start_order
from decoytrail.settings import DEFAULT_SETTINGS, AuditSettings
from decoytrail.sources.tables import InputTables


@dataclass(frozen=True)
class Network(InputTables):
    """A directory of input tables and the audit settings to apply. Nothing is cached; each call recomputes."""

    settings: AuditSettings = DEFAULT_SETTINGS

    def index(self) -> SetIndex:
        """Build a similarity search index over the nodes of both snapshots."""
        return SetIndex(
            self["observed_nodes"], self["base_nodes"], self.settings.threshold
        )

    def matched(self) -> DataFrame:
        """Return the ``node_id`` of each observed node that has a match."""
        return find_best_matches(self.index()).selectExpr("obs_id AS node_id")

    def classified(self) -> DataFrame:
        """Return ``(obs_id, base_id, score, outcome)`` for each observed node that has a match."""
        return classify(
            find_best_matches(self.index()), self["base_nodes"], self["node_changes"]
        )

    def outcomes(self) -> DataFrame:
        """Return ``(node_id, outcome)`` for each observed node that has a match."""
        return to_node_outcomes(self.classified())

    def valuable(self) -> DataFrame:
        """Return the ``id`` of each valuable base node."""
        return valuable_ids(self["base_nodes"])

    def vertices(self) -> DataFrame:
        """Return the ``id`` of each vertex in the observed snapshot."""
        return vertex_ids(self["observed_nodes"], self["observed_edges"])

    def starts(self) -> DataFrame:
        """Return ``(start_id, walk_id)`` for each vertex, with walk ids assigned in random order."""
        return start_order(self.vertices(), self.settings.seed)

    def n_nodes(self) -> int:
        """Return the number of observed nodes, which is the denominator for coverage."""
        return self["observed_nodes"].count()

    def target(self) -> float:
        """Return the number of matched nodes the walks must visit to meet the coverage target."""
        return self.n_nodes() * self.settings.coverage
