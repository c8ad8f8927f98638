"""Sessionize the hits on each decoy into incidents as walk reports arrive.

A late hit can merge two incidents that were already written. Spark's session windows cannot retract emitted rows, so
hits are persisted in a table and only the incidents that a micro-batch can affect are recomputed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, union_by_name
from decoytrail.functions.times import gap_exceeds, epoch_period_index
from decoytrail.operators.joins import skew_safe_join
from decoytrail.storage.key_lookups import SortedTable
from decoytrail.storage.scratch import StagedTable, stage
from decoytrail.storage.tables import StoredTable
from decoytrail.streaming.job import StreamJob

INCIDENT_GAP = timedelta(hours=6)

HITS_SCHEMA = (
    "node_id BIGINT, base_id BIGINT, walk_id BIGINT, step INT, seen_at TIMESTAMP"
)
INCIDENTS_SCHEMA = """node_id BIGINT, first_seen_at TIMESTAMP, last_seen_at TIMESTAMP,
               base_id BIGINT, n_hits BIGINT, n_walks BIGINT"""
INCIDENT_KEY = ["node_id", "first_seen_at"]


def sessionize_hits(hits: DataFrame, gap: timedelta = INCIDENT_GAP) -> DataFrame:
    """Sessionize distinct hits by node; a hit more than ``gap`` after the previous one starts a new incident.

    All hits in one period of length ``gap`` belong to the same incident, so they are pre-aggregated to one row per node
    and period. Only those rows are sorted: at most four per node per day with the default gap, regardless of hit volume.
    """
    hits = hits.withColumn("period", epoch_period_index("seen_at", gap))
    node_window = Window.partitionBy("node_id").orderBy("period")
    periods = (
        aggregate(
            hits,
            ["node_id", "period"],
            first_hit="min(seen_at)",
            last_hit="max(seen_at)",
        )
        .withColumn("hit_before", F.lag("last_hit").over(node_window))
        .withColumn(
            "incident",
            F.count_if(gap_exceeds("first_hit", "hit_before", gap)).over(node_window),
        )
    )
    return aggregate(
        skew_safe_join(hits, periods, ["node_id", "period"]),
        ["node_id", "base_id", "incident"],
        first_seen_at="min(seen_at)",
        last_seen_at="max(seen_at)",
        n_hits="count(*)",
        n_walks="count(DISTINCT walk_id)",
    ).drop("incident")


def raise_decoy_alerts(
    reports: DataFrame,
    classified: DataFrame,
    output: str,
    gap: timedelta = INCIDENT_GAP,
) -> StreamJob:
    """Build a job that maintains the ``hits`` and ``incidents`` tables for nodes marked ``failed`` in ``classified``."""
    spark = reports.sparkSession
    failed_nodes = classified.filter("outcome = 'failed'").selectExpr(
        "obs_id AS node_id", "base_id"
    )
    decoys = SortedTable(stage(failed_nodes), "node_id")
    hits = StoredTable(
        spark, f"{output}/hits", HITS_SCHEMA, ["node_id", "walk_id", "step"]
    )
    incidents = StoredTable(
        spark, f"{output}/incidents", INCIDENTS_SCHEMA, INCIDENT_KEY
    )

    def update_incidents(steps: DataFrame, batch_id: int) -> None:
        new_hits = StagedTable(
            skew_safe_join(steps, decoys.read(near=steps), ["node_id"]).distinct()
        )
        if not new_hits.count:
            return
        hits.merge(new_hits.rows, batch_id=batch_id)
        earliest_hits = aggregate(new_hits.rows, ["node_id"], since="min(seen_at)")
        existing_incidents = incidents.read(near=new_hits.rows)
        reopened = existing_incidents.join(earliest_hits, "node_id").filter(
            ~gap_exceeds("since", "last_seen_at", gap)
        )
        recompute_bounds = aggregate(
            union_by_name(
                earliest_hits, reopened.selectExpr("node_id", "first_seen_at AS since")
            ),
            ["node_id"],
            since="min(since)",
        )
        affected_hits = skew_safe_join(
            hits.read(near=new_hits.rows), recompute_bounds, ["node_id"]
        ).filter("seen_at >= since")
        updated_incidents = stage(sessionize_hits(affected_hits, gap))
        incidents.merge(
            updated_incidents,
            reopened.join(updated_incidents, INCIDENT_KEY, "left_anti"),
            batch_id,
        )

    return StreamJob.of_batches(reports, update_incidents, output, incidents)
