"""Match observed nodes to similar base nodes. See ``similarity`` for the search algorithm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, top_n_per_group, union_by_name
from decoytrail.functions.features import jaccard
from decoytrail.operators.components import label_connected_components
from decoytrail.operators.joins import many_to_many_join, skew_safe_join
from decoytrail.operators.similarity import (
    SimilaritySearch,
    SetIndex,
    prefilter_base_nodes,
    build_feature_sets,
)
from decoytrail.settings import SIMILARITY_THRESHOLD, get_hot_key_threshold, task_rows
from decoytrail.storage.scratch import StagedTable, stage


def score_same_id_pairs(observed: DataFrame, base: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity for each id present in both snapshots: ``(id, n_common, n_union, score)``."""
    return (
        build_feature_sets(observed)
        .join(build_feature_sets(base).withColumnRenamed("features", "known"), "id")
        .selectExpr(
            "id",
            "size(array_intersect(features, known)) AS n_common",
            "size(features) + size(known) AS n",
        )
        .selectExpr("id", "n_common", "n - n_common AS n_union")
        .withColumn("score", jaccard("n_common", "n_union"))
    )


def find_best_matches(index: SetIndex) -> DataFrame:
    """Return the most similar base node for each observed node that has a match: ``(obs_id, base_id, score)``.

    Ties are broken by the lowest base id. An exact match always scores highest, so the similarity search only runs
    for feature sets that are missing from the base.
    """
    join_keys = [*index.by, "features"]
    base_sets = index.sets.filter("n_base > 0")
    candidates = SimilaritySearch(
        index, index.sets.filter("n_base = 0"), base_sets
    ).leading("first_base")
    nearest = aggregate(
        candidates, join_keys, best="min(struct(-score AS loss, first_base))"
    )
    best_matches = union_by_name(
        base_sets.filter("n_obs > 0").selectExpr(
            *join_keys, "first_base AS base_id", "1D AS score"
        ),
        nearest.selectExpr(
            *join_keys, "best.first_base AS base_id", "-best.loss AS score"
        ),
    )
    return skew_safe_join(index.observed, best_matches, join_keys).select(
        *index.by, "obs_id", "base_id", "score"
    )


def match_batch(
    batch: StagedTable, base: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Run ``find_best_matches`` for a staged batch of nodes that may be much smaller than the base."""
    return find_best_matches(
        SetIndex(batch.rows, prefilter_base_nodes(base, batch, threshold), threshold)
    )


def find_similar_pairs(index: SetIndex) -> DataFrame:
    """Return every pair of an observed and a base node scoring above the threshold: ``(obs_id, base_id, score)``.

    In a large index, sets that can only match themselves are paired directly and skip the search.
    """
    if index.n_sets <= task_rows(index.sets.sparkSession):
        return _search_similar_pairs(index)
    isolated_sets, remaining_index = index.split_off_lone_sets()
    shared_sets = isolated_sets.filter("n_obs > 0 AND n_base > 0")
    exact_matches = shared_sets.selectExpr(
        *index.by, "first_obs AS obs_id", "first_base AS base_id", "1D AS score"
    )
    return union_by_name(_search_similar_pairs(remaining_index), exact_matches)


def _search_similar_pairs(index: SetIndex) -> DataFrame:
    pairs = SimilaritySearch(
        index, index.sets.filter("n_obs > 0"), index.sets.filter("n_base > 0")
    ).all()
    observed = index.with_set_id(index.observed)
    base = index.with_set_id(index.base).selectExpr("set_id AS partner_set", "base_id")
    has_few_duplicates = index.most_copies <= get_hot_key_threshold(pairs.sparkSession)
    for nodes, join_keys in ((observed, ["set_id"]), (base, ["partner_set"])):
        pairs = (
            skew_safe_join(pairs, nodes, join_keys)
            if has_few_duplicates
            else many_to_many_join(stage(pairs), nodes, join_keys)
        )
    return pairs.select(*index.by, "obs_id", "base_id", "score")


def find_unambiguous_matches(index: SetIndex, matches: DataFrame) -> DataFrame:
    """Filter the output of ``find_best_matches`` for ``index`` to matches where neither node has another candidate.

    Large groups of similar nodes are never expanded into pairs.
    """

    def filter_unambiguous_sets(
        totals: DataFrame, own_count_col: str, partner_count_col: str
    ) -> DataFrame:
        single_partner_sets = aggregate(
            totals, ["set_id"], n_partners=f"sum({partner_count_col})"
        ).filter("n_partners = 1")
        return index.sets.filter(f"{own_count_col} = 1").join(
            single_partner_sets, "set_id", "left_semi"
        )

    search = SimilaritySearch(
        index, index.sets.filter("n_obs > 0"), index.sets.filter("n_base > 0")
    )
    observed_totals, base_totals = search.mutual_totals("n_base", "n_obs")
    observed = skew_safe_join(
        index.observed,
        filter_unambiguous_sets(observed_totals, "n_obs", "n_base"),
        [*index.by, "features"],
        "left_semi",
    )
    base = filter_unambiguous_sets(base_totals, "n_base", "n_obs").selectExpr(
        *index.by, "first_base AS base_id"
    )
    for unambiguous_nodes, id_col in ((observed, "obs_id"), (base, "base_id")):
        matches = skew_safe_join(
            matches, unambiguous_nodes, [id_col, *index.by], "left_semi"
        )
    return matches


def find_top_candidates(index: SetIndex, limit: int = 3) -> DataFrame:
    """Return the top base nodes per observed node: ``(obs_id, place, base_id, score, n_candidates, n_tied)``.

    Both counts include candidates beyond ``limit``. Only the lowest-id nodes of the top-scoring sets need to be ranked.
    """
    search = SimilaritySearch(
        index, index.sets.filter("n_obs > 0"), index.sets.filter("n_base > 0")
    )
    top_set_pairs, totals = search.rivals("first_base", limit, "n_base")
    exact_matches = index.sets.filter("n_obs > 0 AND n_base > 0").selectExpr(
        "set_id", "1D AS score", "n_base"
    )
    similar_sets = aggregate(
        top_set_pairs, ["set_id", "partner_set"], score="max(score)"
    )
    candidate_sets = union_by_name(
        similar_sets,
        exact_matches.selectExpr("set_id", "set_id AS partner_set", "score"),
    )
    first_members = top_n_per_group(
        index.members("base"), ["set_id"], ["base_id"], limit
    )
    candidates = skew_safe_join(
        candidate_sets,
        first_members.selectExpr("set_id AS partner_set", "base_id"),
        ["partner_set"],
    )
    top_candidates = top_n_per_group(
        candidates, ["set_id"], [F.desc("score"), "base_id"], limit
    )
    counts = union_by_name(totals, exact_matches).selectExpr(
        "set_id",
        "score",
        "sum(n_base) OVER (PARTITION BY set_id) AS n_candidates",
        "n_base AS n_tied",
    )
    return skew_safe_join(
        index.members("obs"),
        top_candidates.join(counts, ["set_id", "score"]),
        ["set_id"],
    ).select("obs_id", "place", "base_id", "score", "n_candidates", "n_tied")


def label_similarity_clusters(
    nodes: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Label each node with its connected component in the similarity graph: ``(id, label)``.

    In a large group of similar sets, each set is linked only to its first match per join key. Similarity is
    symmetric, so this yields the same components as linking it to every match.
    """
    index = SetIndex(nodes.limit(0), nodes, threshold)
    edges = SimilaritySearch(index, index.sets, index.sets).leading("partner_set")
    labels = label_connected_components(
        edges.selectExpr("set_id AS src", "partner_set AS dst")
    ).withColumnRenamed("id", "set_id")
    return skew_safe_join(
        index.with_set_id(index.base), labels, ["set_id"], "left"
    ).selectExpr("base_id AS id", "coalesce(label, set_id) AS label")


def diff_matches(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two match tables, returning one row per ``obs_id`` whose match was gained, lost, moved or rescored."""
    return (
        old.selectExpr("obs_id", "base_id AS old_base_id", "score AS old_score")
        .join(
            new.selectExpr("obs_id", "base_id AS new_base_id", "score AS new_score"),
            "obs_id",
            "full",
        )
        .selectExpr(
            "obs_id",
            """CASE WHEN old_base_id IS NULL THEN 'gained'
                    WHEN new_base_id IS NULL THEN 'lost'
                    WHEN old_base_id != new_base_id THEN 'moved'
                    WHEN old_score != new_score THEN 'rescored' END AS change""",
            "old_base_id",
            "old_score",
            "new_base_id",
            "new_score",
        )
        .filter("change IS NOT NULL")
    )
