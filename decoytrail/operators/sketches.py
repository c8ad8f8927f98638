"""Bounded-size summaries: HyperLogLog sketches and heavy hitters."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate
from decoytrail.functions.times import utc_date
from decoytrail.operators.ordering import OrderedGroups

# Sketches of 2 ** 14 registers have a standard error of 0.8% and take at most 16 KB.
DAILY_SKETCH_BITS = 14


def daily_summaries(walk_log: DataFrame) -> DataFrame:
    """Aggregate a walk log by UTC ``seen_day`` into an exact ``n_steps`` and a sketch of the distinct ``nodes``."""
    steps = walk_log.select(
        "walk_id", "step", "node_id", utc_date("seen_at").alias("seen_day")
    ).distinct()
    return aggregate(
        steps,
        ["seen_day"],
        n_steps="count(*)",
        nodes=f"hll_sketch_agg(node_id, {DAILY_SKETCH_BITS})",
    )


def estimate_coverage_over_time(summaries: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct node counts."""
    cumulative_summaries = (
        OrderedGroups.of(summaries, [], ["seen_day"])
        .with_union_so_far("so_far", "nodes")
        .rows
    )
    return cumulative_summaries.selectExpr(
        "seen_day",
        "n_steps",
        "hll_sketch_estimate(nodes) AS nodes_today",
        "hll_sketch_estimate(so_far) AS nodes_so_far",
    )


def estimate_distinct_nodes_between(
    summaries: DataFrame, first_day: date, last_day: date
) -> int:
    """Estimate the number of distinct nodes visited in an inclusive date range."""
    summaries_in_range = summaries.filter(
        F.col("seen_day").between(first_day, last_day)
    )
    return summaries_in_range.selectExpr(
        "hll_sketch_estimate(hll_union_agg(nodes))"
    ).first()[0]


def find_heavy_hitters(edges: DataFrame, share: float = 0.002) -> DataFrame:
    """Return exact ``(node_id, n_edges)`` counts for nodes that are the destination of at least ``share`` of the edges.

    Counts are partially aggregated before the shuffle, so a hub contributes only one row per task.
    """
    in_degrees = aggregate(
        edges.selectExpr("dst AS node_id"), ["node_id"], n_edges="count(*)"
    )
    return in_degrees.filter(F.col("n_edges") >= share * edges.count())
