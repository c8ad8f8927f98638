"""Measure the network coverage of a sequence of walks, truncate it at a coverage target and summarize the outcomes.

``steps`` are distinct ``(walk_id, step, node_id)`` rows, logged or generated. Only matched nodes count as covered.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import (
    aggregate,
    create_local_df,
    run_concurrently,
    union_by_name,
)
from decoytrail.operators.joins import skew_safe_join
from decoytrail.operators.ordering import with_row_index, compute_order_statistics
from decoytrail.storage.scratch import stage

COUNT_COLUMNS = ["n_walks", "n_covered", "n_success", "n_failed"]


def find_first_visits(
    steps: DataFrame, matched: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the visited rows of ``matched`` (one per ``node_id``) with the lowest visiting walk ID, ``first_walk``."""
    return aggregate(steps, [*by, "node_id"], first_walk="min(walk_id)").join(
        matched, [*by, "node_id"]
    )


@dataclass(frozen=True)
class CoverageCutoff:
    """A cutoff that keeps a walk only if the preceding walks cover fewer than ``target`` nodes.

    The walk that reaches the target, ``last_walk``, is kept in full. It is None if no walk reaches the target.
    """

    target: float
    last_walk: int | None

    def keeps(self, walk_id_column: str) -> str:
        """Return a SQL predicate on ``walk_id_column`` that selects the kept walks and can be pushed down to scans."""
        if self.last_walk is None:
            return "true" if self.target > 0 else "false"
        return f"{walk_id_column} <= {self.last_walk}L"


def find_cutoffs(
    first_visits: DataFrame, targets: Sequence[float]
) -> list[CoverageCutoff]:
    """Find the cutoff for each target from a materialized table of first visits.

    Coverage reaches ``n`` nodes at the ``n``-th smallest ``first_walk``, so no running total is needed.
    """
    walk_id_by_rank = compute_order_statistics(
        first_visits, "first_walk", map(math.ceil, targets)
    )
    return [
        CoverageCutoff(target, walk_id_by_rank.get(math.ceil(target)))
        for target in targets
    ]


def filter_steps_by_cutoff(
    steps: DataFrame, matched: DataFrame, target: float
) -> DataFrame:
    """Return the steps of the walks that are kept under a coverage target of ``target`` nodes."""
    [cutoff] = find_cutoffs(stage(find_first_visits(steps, matched)), [target])
    return steps.filter(cutoff.keeps("walk_id"))


def apply_cutoff_per_network(
    walks: DataFrame, first_visits: DataFrame, targets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Filter each network's walks by the ``CoverageCutoff`` rule, using that network's ``target`` from ``targets``."""
    ranked_visits = with_row_index(
        first_visits.select(*by, "first_walk", "node_id"),
        by,
        ["first_walk", "node_id"],
        "n_before",
    )
    cutoff_walks = (
        skew_safe_join(ranked_visits, targets, by)
        .filter("n_before + 1 = ceil(target)")
        .select(*by, "first_walk")
    )
    cutoffs = targets.filter("target > 0").join(cutoff_walks, list(by), "left")
    return (
        skew_safe_join(walks, cutoffs, by)
        .filter("first_walk IS NULL OR walk_id <= first_walk")
        .select(*walks.columns)
    )


@dataclass(frozen=True)
class WalkResults:
    """Aggregated results of a sequence of walks, which can be truncated at any walk without rescanning the steps.

    Attributes:
        walks: ``(walk_id, walk_len, has_success)``.
        reached: ``(node_id, first_walk, outcome)`` for the matched nodes that the walks visit.
        networks: One row per network, if there are several. Its columns also appear in ``walks`` and ``reached``.
    """

    walks: DataFrame
    reached: DataFrame
    networks: DataFrame | None = None

    @classmethod
    def of(
        cls, steps: DataFrame, outcomes: DataFrame, networks: DataFrame | None = None
    ) -> "WalkResults":
        """Compute and materialize the results. ``outcomes`` is a materialized table of ``(node_id, outcome)``."""
        by = [] if networks is None else networks.columns
        walk_stats = aggregate(
            skew_safe_join(
                steps, outcomes.filter("outcome = 'success'"), [*by, "node_id"], "left"
            ),
            [*by, "walk_id"],
            walk_len="count(*)",
            has_success="count(outcome) > 0",
        )
        reached = find_first_visits(steps, outcomes, by)
        return cls(
            *run_concurrently(
                steps.sparkSession, lambda: stage(walk_stats), lambda: stage(reached)
            ),
            networks,
        )

    @property
    def by(self) -> list[str]:
        """The key columns that identify a network."""
        return [] if self.networks is None else self.networks.columns

    def cutoff(self, target: float) -> CoverageCutoff:
        """Return the cutoff at which the walks of a single network cover ``target`` nodes."""
        return find_cutoffs(self.reached, [target])[0]

    def up_to(self, cutoff: CoverageCutoff) -> "WalkResults":
        """Return the results restricted to the walks that ``cutoff`` keeps."""
        return WalkResults(
            self.walks.filter(cutoff.keeps("walk_id")),
            self.reached.filter(cutoff.keeps("first_walk")),
        )

    def summary(self) -> DataFrame:
        """Return one row per network: ``COUNT_COLUMNS``, walk length stats and the fraction of walks with a success."""
        return _summarize(self._events(), self.by)

    def curve(self, n_nodes: int, percents: Sequence[int]) -> DataFrame:
        """Return the summary and ``target`` at each ``coverage_pct`` for a single network of ``n_nodes`` nodes."""
        cutoffs_by_pct = dict(
            zip(
                percents,
                find_cutoffs(self.reached, [n_nodes * (pct / 100) for pct in percents]),
                strict=True,
            )
        )
        pcts_sql = ", ".join(
            f"IF({cutoff.keeps('walk_id')}, {pct}, NULL)"
            for pct, cutoff in cutoffs_by_pct.items()
        )
        events = self._events().selectExpr(
            "*", f"explode(array({pcts_sql})) AS coverage_pct"
        )
        targets = [(pct, cutoff.target) for pct, cutoff in cutoffs_by_pct.items()]
        return (
            create_local_df(
                events.sparkSession, targets, "coverage_pct INT, target DOUBLE"
            )
            .join(_summarize(events, ["coverage_pct"]), "coverage_pct", "left")
            .fillna(0, COUNT_COLUMNS)
        )

    def _events(self) -> DataFrame:
        events = union_by_name(
            self.walks, self.reached.withColumnRenamed("first_walk", "walk_id")
        )
        # Add a placeholder row per network so that networks without walks still appear in the summary.
        return events if self.networks is None else union_by_name(events, self.networks)


def _summarize(events: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return aggregate(
        events,
        group_keys,
        n_walks="count(walk_len)",
        n_covered="count(outcome)",
        n_success="count_if(outcome = 'success')",
        n_failed="count_if(outcome = 'failed')",
        min_len="min(walk_len)",
        max_len="max(walk_len)",
        mean_len="avg(walk_len)",
        success_ratio="avg(int(has_success))",
    )


def summarize_by_max_length(
    walks: DataFrame, outcomes: DataFrame, max_lengths: Sequence[int]
) -> DataFrame:
    """Summarize independent walks as if they had been truncated to each ``max_len``.

    A prefix of a walk is itself a walk under a lower limit, so one set of ``(start_id, path)`` rows serves all limits.
    """
    steps = walks.selectExpr("start_id", "posexplode(path) AS (step, node_id)")
    walk_stats = aggregate(
        skew_safe_join(
            steps, outcomes.filter("outcome != 'skipped'"), ["node_id"], "left"
        ),
        ["start_id"],
        walk_len="count(*)",
        first_success="min(IF(outcome = 'success', step, NULL))",
        first_failure="min(IF(outcome = 'failed', step, NULL))",
    )
    metrics = aggregate(
        walk_stats.withColumn("max_len", F.explode(F.lit(list(max_lengths)))),
        ["max_len"],
        n_walks="count(*)",
        mean_len="avg(least(walk_len, max_len))",
        success_ratio="count_if(first_success < max_len) / count(*)",
        failed_ratio="count_if(first_failure < max_len) / count(*)",
    )
    max_lengths_df = create_local_df(
        walks.sparkSession, zip(max_lengths), "max_len INT"
    )
    return max_lengths_df.join(metrics, "max_len", "left").fillna(0, ["n_walks"])
