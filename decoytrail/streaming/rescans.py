"""Parse, match and classify rescan lines as they arrive."""

from pyspark.sql import DataFrame

from decoytrail.frames import union_by_name
from decoytrail.functions.features import value_set
from decoytrail.jobs.maintenance import QUARANTINED_LINES_SCHEMA
from decoytrail.operators.history import get_latest_unapplied_scans
from decoytrail.operators.joins import skew_safe_join
from decoytrail.operators.matching import find_best_matches
from decoytrail.operators.outcomes import classify
from decoytrail.operators.prefixes import ASKING, PARTNER, PrefixKeys
from decoytrail.operators.similarity import SetIndex, build_feature_sets
from decoytrail.settings import SIMILARITY_THRESHOLD
from decoytrail.sources.node_lines import find_malformed_lines, parse_lines
from decoytrail.storage.key_lookups import SortedTable
from decoytrail.storage.scratch import StagedTable, stage
from decoytrail.storage.tables import StoredTable
from decoytrail.streaming.job import StreamJob

OUTCOMES_SCHEMA = "obs_id BIGINT, line_id BIGINT, scanned_at TIMESTAMP, base_id BIGINT, score DOUBLE, outcome STRING"


def classify_rescans(
    lines: DataFrame,
    base_nodes: DataFrame,
    node_changes: DataFrame,
    output_dir: str,
    threshold: float = SIMILARITY_THRESHOLD,
) -> StreamJob:
    """Upsert each node's latest valid line into ``outcomes`` and append malformed lines to ``quarantine``.

    Lines older than the stored record are dropped before matching. The base nodes are sorted once by similarity
    key and the change log by node id, so each micro-batch reads only the pages that contain its keys.
    """
    spark = lines.sparkSession
    quarantine = StoredTable(
        spark, f"{output_dir}/quarantine", QUARANTINED_LINES_SCHEMA
    )
    outcomes = StoredTable(spark, f"{output_dir}/outcomes", OUTCOMES_SCHEMA, ["obs_id"])
    prefix_keys = PrefixKeys(threshold)
    keyed_base_df = prefix_keys.added_to(
        base_nodes.withColumn("features", value_set()), PARTNER
    )
    base_lookup = SortedTable(keyed_base_df.select("key", *base_nodes.columns), "key")
    change_log = SortedTable(
        node_changes.select("node_id", "change").distinct(), "node_id"
    )

    def upsert_outcomes(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(find_malformed_lines(batch_df), batch_id)
        parsed_df = stage(parse_lines(batch_df))
        existing_df = outcomes.read(
            near=parsed_df.selectExpr("id AS obs_id")
        ).withColumnRenamed("obs_id", "id")
        scans = StagedTable(get_latest_unapplied_scans(parsed_df, existing_df))
        if scans.count:
            probe_keys_df = stage(
                prefix_keys.added_to(build_feature_sets(scans.rows), ASKING)
                .select("key")
                .distinct()
            )
            key_matches_df = skew_safe_join(
                base_lookup.read(near=probe_keys_df),
                probe_keys_df,
                ["key"],
                "left_semi",
            )
            candidates_df = stage(key_matches_df.select(*base_nodes.columns).distinct())
            changes_df = change_log.read(
                near=union_by_name(scans.rows, candidates_df).selectExpr(
                    "id AS node_id"
                )
            )
            classified_df = classify(
                find_best_matches(SetIndex(scans.rows, candidates_df, threshold)),
                candidates_df,
                changes_df,
            )
            updates_df = scans.rows.withColumnRenamed("id", "obs_id").join(
                classified_df, "obs_id", "left"
            )
            outcomes.merge(updates_df, batch_id=batch_id)

    return StreamJob.of_batches(lines, upsert_outcomes, output_dir, outcomes)
