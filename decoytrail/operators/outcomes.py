"""Classify matches as real valuable nodes or decoys, and evaluate the accuracy of the classification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from decoytrail.frames import aggregate, create_local_df
from decoytrail.functions.features import attributes
from decoytrail.operators.joins import skew_safe_join, with_membership_flag
from decoytrail.operators.matching import find_best_matches
from decoytrail.operators.similarity import (
    SimilaritySearch,
    SetIndex,
    build_feature_sets,
)
from decoytrail.storage.scratch import stage


def valuable_ids(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``id`` of every node flagged as holding valuable data."""
    return nodes.filter("valuable_data").select(*by, "id")


def listed(
    node_changes: DataFrame, change_type: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Select the node ids logged with ``change_type`` as ``output_col``, without deduplicating them."""
    return node_changes.filter(f"change = '{change_type}'").selectExpr(
        *by, f"node_id AS {output_col}"
    )


def classify(
    matches: DataFrame, base: DataFrame, node_changes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add an ``outcome`` column to the matches.

    The outcome is ``skipped`` if the base node holds no valuable data. Otherwise it is ``failed`` (a decoy) if the
    change log lists the observed id as added or the base id as modified. All other matches are ``success``, even when
    the two ids differ.
    """
    targets = with_membership_flag(
        valuable_ids(base, by).withColumnRenamed("id", "base_id"),
        listed(node_changes, "modified", "base_id", by),
        "is_modified",
    )
    flagged = with_membership_flag(
        skew_safe_join(matches, targets, [*by, "base_id"], "left"),
        listed(node_changes, "added", "obs_id", by),
        "is_added",
    )
    return flagged.selectExpr(
        *matches.columns,
        """CASE WHEN is_modified IS NULL THEN 'skipped'
                WHEN is_modified OR is_added THEN 'failed'
                ELSE 'success' END AS outcome""",
    )


def to_node_outcomes(classified: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Project classified matches to the ``(node_id, outcome)`` lookup table used by walks."""
    return classified.selectExpr(*by, "obs_id AS node_id", "outcome")


def compute_accuracy_by_threshold(
    classified: DataFrame,
    observed: DataFrame,
    base: DataFrame,
    threshold_pcts: Sequence[int],
) -> DataFrame:
    """Compute match counts, precision and recall per threshold. A match is correct if ``obs_id = base_id``."""
    n_shared_ids = observed.join(base, "id", "left_semi").count()
    above_threshold = classified.selectExpr(
        "*", f"explode(array({', '.join(map(str, threshold_pcts))})) AS threshold_pct"
    ).filter("score > threshold_pct / 100")
    counts = aggregate(
        above_threshold,
        ["threshold_pct"],
        n_matched="count(*)",
        n_correct="count_if(obs_id = base_id)",
        n_success="count_if(outcome = 'success')",
        n_failed="count_if(outcome = 'failed')",
    )
    return (
        create_local_df(
            classified.sparkSession, zip(threshold_pcts), "threshold_pct INT"
        )
        .join(counts, "threshold_pct", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "try_divide(n_correct, n_matched) AS match_precision",
            f"try_divide(n_correct, {n_shared_ids}L) AS match_recall",
        )
    )


def compare_outcomes_to_ground_truth(
    classified: DataFrame, observed: DataFrame, base: DataFrame
) -> DataFrame:
    """Cross-tabulate outcomes against the actual changes between snapshots, which the change log may have missed."""
    ground_truth = (
        observed.select("id", attributes().alias("now"))
        .join(base.select("id", attributes().alias("known")), "id", "left")
        .selectExpr(
            "id AS obs_id",
            "CASE WHEN known IS NULL THEN 'added' WHEN known = now THEN 'unchanged' ELSE 'modified' END AS truth",
        )
    )
    return aggregate(
        ground_truth.join(classified, "obs_id", "left").fillna(
            "unmatched", ["outcome"]
        ),
        ["truth", "outcome"],
        n_nodes="count(*)",
        n_same_id="count_if(obs_id = base_id)",
    )


def compute_decoy_cover(
    index: SetIndex, base: DataFrame, node_changes: DataFrame
) -> DataFrame:
    """For each valuable base node, count similar observed nodes, the decoys among them and its successful matches."""
    decoys = index.observed.join(
        listed(node_changes, "added", "obs_id").distinct(), "obs_id"
    )
    observed_sets = index.sets.filter("n_obs > 0").join(
        aggregate(decoys, ["features"], n_decoys="count(*)"), "features", "left"
    )
    valuable_nodes = stage(
        index.with_set_id(
            build_feature_sets(base.filter("valuable_data"))
        ).withColumnRenamed("id", "base_id")
    )
    search = SimilaritySearch(
        index,
        index.sets.join(valuable_nodes.select("set_id").distinct(), "set_id"),
        observed_sets.fillna(0),
    )
    coverage = aggregate(
        search.totals("n_obs", "n_decoys"),
        ["set_id"],
        n_lookalikes="sum(n_obs)",
        n_decoys="sum(n_decoys)",
        best_decoy_score="max(IF(n_decoys > 0, score, NULL))",
    )
    successes = classify(find_best_matches(index), base, node_changes).filter(
        "outcome = 'success'"
    )
    return (
        skew_safe_join(valuable_nodes, coverage, ["set_id"], "left")
        .join(
            aggregate(successes, ["base_id"], n_exposed="count(*)"), "base_id", "left"
        )
        .select("base_id", "n_lookalikes", "n_decoys", "best_decoy_score", "n_exposed")
        .fillna(0, ["n_lookalikes", "n_decoys", "n_exposed"])
    )
