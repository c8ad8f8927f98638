"""Queries that train a model and score all rows, flagging those in the holdout set."""

from pyspark.sql import DataFrame, SparkSession

from decoytrail.jobs.network import Network
from decoytrail.learning import classifiers
from decoytrail.learning.anomalies import compute_anomaly_scores
from decoytrail.learning.classifiers import Classifier, with_holdout_flag
from decoytrail.learning.embeddings import embed_walks
from decoytrail.operators.joins import with_membership_flag
from decoytrail.operators.matching import find_similar_pairs
from decoytrail.operators.outcomes import listed
from decoytrail.sources.tables import InputTables
from decoytrail.storage.scratch import new_scratch_path, stage, tidy


@tidy
def decoy_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a classifier that detects added nodes without the base snapshot, using change log labels."""
    tables = InputTables(spark, data_dir)
    nodes = classifiers.with_connectivity_features(
        tables["observed_nodes"], tables["observed_edges"]
    )
    nodes = stage(
        with_holdout_flag(
            with_membership_flag(
                nodes, listed(tables["node_changes"], "added", "id"), "is_added"
            )
        )
    )
    classifier = Classifier.train(nodes, classifiers.DECOY_FEATURES, "is_added")
    classifier.save(output or new_scratch_path(spark, "decoy-model"))
    return classifier.score(nodes).select("id", "is_added", "held_out", "probability")


@tidy
def valuable_node_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on base nodes to predict ``valuable_data``, and score observed nodes without that flag."""
    tables = InputTables(spark, data_dir)
    classifier = Classifier.train(
        with_holdout_flag(tables["base_nodes"]),
        classifiers.VALUE_FEATURES,
        "valuable_data",
    )
    predictions = classifier.score(with_holdout_flag(tables["observed_nodes"]))
    return predictions.select("id", "valuable_data", "held_out", "probability")


@tidy
def learned_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on field agreement, neighbours and score to predict which similar pairs are true matches."""
    tables = InputTables(spark, data_dir)
    pairs = classifiers.with_pair_features(
        find_similar_pairs(Network(spark, data_dir).index()),
        tables["observed_nodes"],
        tables["base_nodes"],
        tables["observed_edges"],
        tables["base_edges"],
    )
    pairs = stage(
        with_holdout_flag(pairs, "obs_id").selectExpr(
            "*", "obs_id = base_id AS is_same"
        )
    )
    predictions = Classifier.train(pairs, classifiers.PAIR_FEATURES, "is_same").score(
        pairs
    )
    return predictions.select(
        "obs_id", "base_id", "score", "is_same", "held_out", "probability"
    )


@tidy
def walk_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train node embeddings on the logged walks, so that co-occurring nodes have similar vectors."""
    return embed_walks(InputTables(spark, data_dir)["walk_steps"])


@tidy
def node_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the observed nodes by an anomaly score based on attributes and connectivity, to detect decoys."""
    tables = InputTables(spark, data_dir)
    return compute_anomaly_scores(tables["observed_nodes"], tables["observed_edges"])
