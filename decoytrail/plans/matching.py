"""Queries that match observed nodes to base nodes and classify the matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoytrail.frames import union_by_name
from decoytrail.functions.text import join_integers
from decoytrail.jobs.network import Network
from decoytrail.operators import alignment, matching, outcomes, topology, witnesses
from decoytrail.operators.components import with_group_aggregates
from decoytrail.operators.similarity import build_feature_sets
from decoytrail.settings import DEFAULT_SETTINGS, AuditSettings
from decoytrail.sources.tables import InputTables
from decoytrail.storage.scratch import stage, tidy

THRESHOLD_PERCENTS = (50, 60, 70, 80, 90)


def valuable_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the base nodes that are flagged as holding valuable data."""
    return Network(spark, data_dir).valuable()


def feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature set used for similarity scoring for each node in both snapshots."""
    tables = InputTables(spark, data_dir)
    nodes = union_by_name(
        *(
            tables[f"{snapshot}_nodes"].withColumn("snapshot", F.lit(snapshot))
            for snapshot in ("base", "observed")
        )
    )
    return build_feature_sets(nodes, ["snapshot"]).select(
        "snapshot",
        "id",
        join_integers("features").alias("features"),
        F.size("features").alias("n_features"),
    )


def jaccard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity between each observed node and the base node with the same ID."""
    tables = InputTables(spark, data_dir)
    return matching.score_same_id_pairs(tables["observed_nodes"], tables["base_nodes"])


@tidy
def similarity_join(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find every pair of an observed and a base node that scores above the threshold."""
    return matching.find_similar_pairs(Network(spark, data_dir, settings).index())


def approx_similarity_join(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find similar pairs for callers that accept approximate results, by delegating to the exact join.

    The exact join needs only about ten join keys per node. MinHash LSH would need more, and its buckets would be skewed
    because nearly every feature set contains 0 and 1. The result is therefore exact at every threshold and data size.
    """
    return similarity_join(spark, data_dir, settings)


@tidy
def best_match(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match each observed node to its most similar base node, if one scores above the threshold."""
    return matching.find_best_matches(Network(spark, data_dir, settings).index())


@tidy
def classify_matches(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label each match as a real valuable node (success), a decoy (failed) or of no interest (skipped)."""
    return Network(spark, data_dir, settings).classified()


@tidy
def top_match_candidates(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each observed node's top three base nodes and its candidate count, to identify ambiguous matches."""
    return matching.find_top_candidates(Network(spark, data_dir, settings).index())


@tidy
def one_to_one_matches(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match nodes greedily by descending score, so that each base node is matched at most once."""
    return alignment.match_one_to_one(Network(spark, data_dir, settings).index())


@tidy
def lookalike_groups(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster base nodes into connected components of the similarity graph, within which mismatches are likely."""
    nodes = InputTables(spark, data_dir)["base_nodes"]
    return with_group_aggregates(
        nodes.select("id", "valuable_data"),
        matching.label_similarity_clusters(nodes, settings.threshold),
        group_id="min(id)",
        group_size="count(*)",
        n_valuable="count_if(valuable_data)",
    )


@tidy
def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match precision, recall and outcome counts at each similarity threshold."""
    network = Network(
        spark, data_dir, AuditSettings(threshold=min(THRESHOLD_PERCENTS) / 100)
    )
    return outcomes.compute_accuracy_by_threshold(
        network.classified(),
        network["observed_nodes"],
        network["base_nodes"],
        THRESHOLD_PERCENTS,
    )


@tidy
def verified_outcomes(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare outcomes with each node's ground truth, to detect decoys misclassified as successes."""
    network = Network(spark, data_dir, settings)
    return outcomes.compare_outcomes_to_ground_truth(
        network.classified(), network["observed_nodes"], network["base_nodes"]
    )


@tidy
def decoy_cover(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each valuable base node, count the similar decoys and the successful matches that still expose it."""
    network = Network(spark, data_dir, settings)
    return outcomes.compute_decoy_cover(
        network.index(), network["base_nodes"], network["node_changes"]
    )


@tidy
def neighborhood_similarity(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score the neighbour overlap of each similar pair; true matches share many neighbours and decoys share few."""
    tables = InputTables(spark, data_dir)
    pairs = similarity_join(spark, data_dir, settings)
    return topology.with_neighbor_similarity(
        pairs, tables["observed_edges"], tables["base_edges"]
    )


@tidy
def simrank_matches(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rescore each similar pair with SimRank, using the similarity of the two nodes' out-neighbours."""
    tables = InputTables(spark, data_dir)
    pairs = stage(similarity_join(spark, data_dir, settings))
    return topology.simrank(pairs, tables["observed_edges"], tables["base_edges"])


@tidy
def impostor_audit(
    spark: SparkSession, data_dir: str, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Align nodes by their links and flag those matching a base node aligned elsewhere, without using a change log."""
    network = Network(spark, data_dir, settings)
    index = network.index()
    matches = stage(matching.find_best_matches(index))
    snapshots = (
        (network[f"{snapshot}_nodes"], network[f"{snapshot}_edges"])
        for snapshot in ("observed", "base")
    )
    aligned_pairs = witnesses.align_by_links(
        matching.find_unambiguous_matches(index, matches), *snapshots
    )
    return witnesses.detect_impostors(network["observed_nodes"], aligned_pairs, matches)
