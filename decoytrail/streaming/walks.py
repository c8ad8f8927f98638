"""Streaming jobs over walk reports, which may arrive out of order or duplicated."""

from pyspark.sql import DataFrame

from decoytrail import schemas
from decoytrail.frames import aggregate, union_by_name
from decoytrail.functions.times import HOUR, gap_exceeds, utc_date, truncate_to_utc_hour
from decoytrail.operators.graph import links
from decoytrail.operators.joins import skew_safe_join
from decoytrail.storage.key_lookups import SortedTable
from decoytrail.storage.scratch import stage
from decoytrail.storage.tables import StoredTable
from decoytrail.streaming.job import StreamJob

STEP_KEY = ["walk_id", "step"]

INGESTED_SCHEMA = f"{schemas.WALK_STEPS_SCHEMA}, is_late BOOLEAN, seen_day DATE"
VISITED_SCHEMA = "node_id BIGINT, first_walk BIGINT, n_visits BIGINT, first_seen_at TIMESTAMP, last_seen_at TIMESTAMP"
HOURLY_SCHEMA = "hour_start TIMESTAMP, outcome STRING, n_steps BIGINT, n_starts BIGINT"
PATHS_SCHEMA = """walk_id BIGINT, path STRING, walk_len BIGINT, n_distinct BIGINT,
           started_at TIMESTAMP, ended_at TIMESTAMP, gapless BOOLEAN"""
HOPS_SCHEMA = "walk_id BIGINT, step INT, src BIGINT, dst BIGINT, seen_at TIMESTAMP"


def ingest(reports: DataFrame, output_dir: str) -> StreamJob:
    """Append deduplicated steps to ``steps``, partitioned by UTC date, and flag those logged over an hour late."""
    spark = reports.sparkSession
    path = f"{output_dir}/steps"
    steps_df = reports.dropDuplicates(STEP_KEY).withColumns(
        {
            "seen_day": utc_date("seen_at"),
            "is_late": gap_exceeds("logged_at", "seen_at", HOUR),
        }
    )
    writer = (
        steps_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy("seen_day")
    )
    return StreamJob(
        spark,
        writer,
        output_dir,
        lambda: spark.read.schema(INGESTED_SCHEMA)
        .parquet(path)
        .select(*steps_df.columns),
    )


def track_visited_nodes(
    reports: DataFrame, matched_nodes: DataFrame, output_dir: str
) -> StreamJob:
    """Maintain the ``visited`` table: the first walk and visit statistics of each visited node in ``matched_nodes``.

    Running totals are kept in Spark's state store, so a micro-batch writes its changed rows and never reads the table.
    """
    table = StoredTable(
        reports.sparkSession, f"{output_dir}/visited", VISITED_SCHEMA, ["node_id"]
    )
    matched_lookup = SortedTable(matched_nodes, "node_id")
    totals_df = aggregate(
        reports.filter("node_id IS NOT NULL").dropDuplicates(STEP_KEY),
        ["node_id"],
        first_walk="min(walk_id)",
        n_visits="count(*)",
        first_seen_at="min(seen_at)",
        last_seen_at="max(seen_at)",
    )

    def upsert_matched_nodes(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_df.join(matched_lookup.read(near=batch_df), "node_id", "left_semi"),
            batch_id=batch_id,
        )

    return StreamJob.of_batches(totals_df, upsert_matched_nodes, output_dir, table)


def count_hourly_outcomes(
    reports: DataFrame, outcomes: DataFrame, output_dir: str
) -> StreamJob:
    """Maintain the ``hourly`` table: step and walk start counts per UTC hour and node outcome (or ``unmatched``)."""
    keys = ["hour_start", "outcome"]
    table = StoredTable(
        reports.sparkSession, f"{output_dir}/hourly", HOURLY_SCHEMA, keys
    )
    outcome_lookup = SortedTable(outcomes, "node_id")

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = skew_safe_join(
            batch_df, outcome_lookup.read(near=batch_df), ["node_id"], "left"
        ).fillna("unmatched", ["outcome"])
        hourly_df = labelled_df.withColumn(
            "hour_start", truncate_to_utc_hour("seen_at")
        )
        batch_counts_df = stage(
            aggregate(
                hourly_df, keys, n_steps="count(*)", n_starts="count_if(step = 0)"
            )
        )
        combined_df = union_by_name(
            batch_counts_df,
            table.read(near=batch_counts_df).join(batch_counts_df, keys, "left_semi"),
        )
        table.merge(
            aggregate(
                combined_df, keys, n_steps="sum(n_steps)", n_starts="sum(n_starts)"
            ),
            batch_id=batch_id,
        )

    return StreamJob.of_batches(
        reports.dropDuplicates(STEP_KEY), upsert_counts, output_dir, table
    )


def assemble_paths(reports: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the ``walks`` table: one row per walk with its path so far, updated as late steps arrive."""
    table = StoredTable(
        reports.sparkSession, f"{output_dir}/walks", PATHS_SCHEMA, ["walk_id"]
    )
    # collect_set, min and max are unaffected by duplicates, so the reports need no separate deduplication.
    aggregated_df = aggregate(
        reports,
        ["walk_id"],
        steps="sort_array(collect_set(struct(step, node_id)))",
        started_at="min(seen_at)",
        ended_at="max(seen_at)",
    )
    walks_df = aggregated_df.selectExpr(
        "walk_id",
        "array_join(CAST(steps.node_id AS ARRAY<STRING>), ',', '?') AS path",
        "bigint(size(steps)) AS walk_len",
        "bigint(size(array_distinct(array_compact(steps.node_id)))) AS n_distinct",
        "started_at",
        "ended_at",
        "steps[0].step = 0 AND element_at(steps, -1).step = size(steps) - 1 AS gapless",
    )
    return StreamJob.of_batches(
        walks_df,
        lambda batch_df, batch_id: table.merge(batch_df, batch_id=batch_id),
        output_dir,
        table,
    )


def detect_new_links(
    reports: DataFrame, base_edges: DataFrame, output_dir: str
) -> StreamJob:
    """Append to the ``hops`` table each hop between consecutive steps that has no edge in the base network."""
    table = StoredTable(reports.sparkSession, f"{output_dir}/hops", HOPS_SCHEMA)
    # Sort by link hash so that looking up a hop from a high-degree node does not read all of that node's links.
    link_hash_expr = "xxhash64(src, dst) AS link_hash"
    link_lookup = SortedTable(
        links(base_edges).selectExpr("*", link_hash_expr), "link_hash"
    )
    # Each step is the destination of one hop and the source of the next.
    steps_df = reports.filter("node_id IS NOT NULL").dropDuplicates(STEP_KEY)
    endpoints_df = steps_df.selectExpr(
        "walk_id",
        "stack(2, step, NULL, node_id, seen_at, try_add(step, 1), node_id, NULL, NULL) AS (step, src, dst, seen_at)",
    )
    # After deduplication, a hop's state is updated only twice, and it is complete only after the second update.
    hops_df = aggregate(
        endpoints_df, STEP_KEY, src="max(src)", dst="max(dst)", seen_at="max(seen_at)"
    ).dropna(subset=["src", "dst"])

    def append_unmatched_hops(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = link_lookup.read(near=batch_df.selectExpr(link_hash_expr))
        table.append(
            skew_safe_join(batch_df, candidates_df, ["src", "dst"], "left_anti"),
            batch_id,
        )

    return StreamJob.of_batches(hops_df, append_unmatched_hops, output_dir, table)
