"""Exact Jaccard similarity search over node feature sets, with cost linear in the number of nodes and results.

Identical sets are deduplicated first. The distinct sets are then joined on a few keys each (see ``prefixes``), and
the resulting candidate pairs are scored.

A *hot* key, held by many sets on both sides, would produce a cross product. Sets with a hot key are instead searched
by their subsets, which costs more per set but generates no false-positive candidates (see ``subsets``).
"""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import DataFrame

from decoytrail.frames import aggregate, union_by_name
from decoytrail.functions.features import value_set
from decoytrail.operators.bloom import join_small_table, anti_join_small_table
from decoytrail.operators.joins import skew_safe_join, with_membership_flag
from decoytrail.operators.prefixes import ASKING, PARTNER, PrefixKeys
from decoytrail.operators.subsets import SubsetSearch, with_shared_values
from decoytrail.settings import (
    SIMILARITY_THRESHOLD,
    get_hot_key_threshold,
    get_max_narrow_rows,
)
from decoytrail.storage.scratch import StagedTable, stage


def build_feature_sets(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Project nodes to ``(id, features)``."""
    return nodes.select(*by, "id", value_set().alias("features"))


def prefilter_base_nodes(
    base: DataFrame, batch: StagedTable, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Filter ``base`` to a superset of the nodes similar to any node in ``batch``, if the batch is small.

    This takes one scan and no shuffle of the base, which keeps matching small batches cheap.
    """
    keys = PrefixKeys(threshold)
    if batch.count * max(
        len(keys.places(size, ASKING)) for size in keys.sizes
    ) > get_max_narrow_rows(base.sparkSession):
        return base
    batch_keys = (
        keys.added_to(build_feature_sets(batch.rows), ASKING)
        .select("key")
        .hint("broadcast")
    )
    keyed_base = keys.added_to(base.withColumn("features", value_set()), PARTNER)
    return (
        keyed_base.join(batch_keys, "key", "left_semi").select(*base.columns).distinct()
    )


class SetIndex:
    """Index of the distinct feature sets in two snapshots.

    Args:
        observed: Nodes of the later snapshot.
        base: Nodes of the known snapshot.
        threshold: Two sets match if their similarity is strictly above this.
        by: Columns that identify separate networks. Sets from different networks never match.

    Attributes:
        observed: ``(obs_id, features)`` for every observed node.
        base: ``(base_id, features)`` for every base node.
        sets: One row per distinct set: ``set_id``, ``features``, its node counts ``n_obs`` and ``n_base``, and its
            lowest node ids ``first_obs`` and ``first_base``.
        n_sets: The number of distinct sets.
        keys: The join key generator for these sets.
        most_copies: The largest number of nodes in one snapshot that have the same set.
    """

    def __init__(
        self,
        observed: DataFrame,
        base: DataFrame,
        threshold: float = SIMILARITY_THRESHOLD,
        by: Sequence[str] = (),
    ) -> None:
        if not 0 <= threshold < 1:
            raise ValueError(
                f"threshold must be at least 0 and below 1, got {threshold}"
            )
        self.by = by
        self.observed = build_feature_sets(observed, by).withColumnRenamed(
            "id", "obs_id"
        )
        self.base = build_feature_sets(base, by).withColumnRenamed("id", "base_id")
        sets = aggregate(
            union_by_name(self.observed, self.base),
            [*by, "features"],
            n_obs="count(obs_id)",
            n_base="count(base_id)",
            first_obs="min(obs_id)",
            first_base="min(base_id)",
        )
        staged = StagedTable(
            sets.selectExpr("*", "monotonically_increasing_id() AS set_id"),
            smallest="coalesce(min(size(features)), 1)",
            largest="coalesce(max(size(features)), 1)",
            most_copies="coalesce(max(greatest(n_obs, n_base)), 0)",
        )
        self.sets = staged.rows
        self.n_sets = staged.count
        self._has_all_sets = True
        self.keys = PrefixKeys(
            threshold, range(staged["smallest"], staged["largest"] + 1), by
        )
        self.most_copies: int = staged["most_copies"]

    def with_set_id(self, nodes: DataFrame) -> DataFrame:
        """Replace the ``features`` column of ``nodes`` with the corresponding ``set_id``."""
        join_keys = [*self.by, "features"]
        set_ids = self.sets.select(*join_keys, "set_id")
        joined = (
            skew_safe_join(nodes, set_ids, join_keys)
            if self._has_all_sets
            else join_small_table(nodes, set_ids, self.n_sets, join_keys)
        )
        return joined.drop("features")

    def members(self, side: str) -> DataFrame:
        """Return all nodes of one ``side``, "obs" or "base", with their ``set_id``.

        Only nodes with duplicate sets need a join, because a set with a single node already stores that node's id.
        """
        nodes = {"obs": self.observed, "base": self.base}[side]
        id_col = f"{side}_id"
        if not nodes.filter(f"{id_col} IS NULL").isEmpty():
            # The per-set counts exclude nodes with a null id, so fall back to joining all nodes.
            return self.with_set_id(nodes)
        single_node_sets = self.sets.filter(f"n_{side} = 1").dropna(
            subset=list(self.by)
        )
        duplicate_sets = StagedTable(
            self.sets.filter(f"n_{side} > 1").select(*self.by, "features", "set_id")
        )
        duplicate_index = copy(self)
        duplicate_index.sets, duplicate_index.n_sets, duplicate_index._has_all_sets = (
            duplicate_sets.rows,
            duplicate_sets.count,
            False,
        )
        return union_by_name(
            single_node_sets.selectExpr(
                *self.by, f"first_{side} AS {id_col}", "set_id"
            ),
            duplicate_index.with_set_id(nodes),
        )

    def split_off_lone_sets(self) -> tuple[DataFrame, "SetIndex"]:
        """Return the isolated sets and an index of the remaining sets. For isolated sets, only keys are shuffled.

        An isolated set has at most one node in each snapshot and shares no join key, so it matches only itself.
        """
        set_keys = self.keys.added_to(self.sets, ASKING, PARTNER).select(
            "set_id", "key"
        )
        shared_keys = StagedTable(
            set_keys.groupBy("key").count().filter("count > 1").select("key")
        )
        sets_with_shared_keys = join_small_table(
            set_keys, shared_keys.rows, shared_keys.count, ["key"]
        )
        remaining_ids = StagedTable(
            union_by_name(
                sets_with_shared_keys, self.sets.filter("n_obs > 1 OR n_base > 1")
            )
            .select("set_id")
            .distinct()
        )
        remaining_index = copy(self)
        remaining_index.sets = stage(
            join_small_table(
                self.sets, remaining_ids.rows, remaining_ids.count, ["set_id"]
            )
        )
        remaining_index.n_sets, remaining_index._has_all_sets = (
            remaining_ids.count,
            False,
        )
        return (
            anti_join_small_table(self.sets, remaining_ids.rows, remaining_ids.count),
            remaining_index,
        )


class SimilaritySearch:
    """Similarity join between query sets and partner sets of an index. A set present on both sides matches itself.

    Args:
        index: The index that both sides come from.
        query_sets: Rows of ``index.sets`` to find matches for.
        partner_sets: Rows of ``index.sets`` to match against, optionally with extra columns.
    """

    def __init__(
        self, index: SetIndex, query_sets: DataFrame, partner_sets: DataFrame
    ) -> None:
        self._keys = index.keys
        self._asking = query_sets
        self._partners = partner_sets
        self._own = [*index.by, "set_id", "features"]
        query_sets = query_sets.select(*self._own)
        keys = index.keys
        candidates, hot_set_ids = _candidates(
            keys.added_to(query_sets, ASKING), keys.added_to(partner_sets, PARTNER)
        )
        self._crowd = self._crowded_sets = None
        if hot_set_ids is not None:
            hot_sets = stage(
                with_shared_values(
                    index.sets.join(hot_set_ids, "set_id"), index.by
                ).select("set_id", "shared")
            )
            self._crowded_sets = hot_sets
            self._crowd = self._search_crowd(query_sets, partner_sets)
            # The subset search finds pairs in which both sets have a hot key. Drop them here to avoid double counting.
            for id_col in ("set_id", "partner_set"):
                candidates = with_membership_flag(
                    candidates,
                    hot_sets.selectExpr(f"set_id AS {id_col}"),
                    f"{id_col}_in_crowd",
                )
            candidates = candidates.filter(
                "NOT (set_id_in_crowd AND partner_set_in_crowd)"
            )

        partner_sets = partner_sets.withColumnsRenamed(
            {"set_id": "partner_set", "features": "partner_features"}
        )
        self._listed = (
            skew_safe_join(
                skew_safe_join(candidates, query_sets, ["set_id"]),
                partner_sets,
                ["partner_set", *index.by],
            )
            .selectExpr(
                "*", "size(array_intersect(features, partner_features)) AS overlap"
            )
            .selectExpr(
                "*",
                "overlap / (size(features) + size(partner_features) - overlap) AS score",
            )
            .filter(f"score > {keys.threshold}D")
        )

    def all(self) -> DataFrame:
        """Return all matching pairs as ``(set_id, partner_set, score)``."""
        pairs = self._listed.select("set_id", "partner_set", "score")
        return union_by_name(pairs, self._crowd.all()) if self._crowd else pairs

    def leading(self, order_col: str, limit: int = 1) -> DataFrame:
        """Return a superset of each query set's top ``limit`` matches, by descending score then ascending ``order_col``.

        ``order_col`` must be unique across the partner sets. The result has that column, ``partner_set``, ``score``
        and the query set's ``set_id`` and ``features``. A pair may be duplicated, possibly with an underestimated
        score, but the top ``limit`` matches always appear with their true score.
        """
        matches = self._listed.select(
            *self._own, *dict.fromkeys(["partner_set", order_col]), "score"
        )
        return (
            union_by_name(
                matches, self._crowd.leading(order_col, limit).select(*matches.columns)
            )
            if self._crowd
            else matches
        )

    def totals(self, *count_cols: str) -> DataFrame:
        """Sum the partner columns ``count_cols`` over all matches, grouped by ``(set_id, score)``."""
        return _sum_match_counts(self._listed, self._crowd, count_cols)

    def rivals(
        self, order_col: str, limit: int, count: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``leading`` matches (without ``features``) and the ``totals``, both excluding self-matches.

        A set matches itself on every one of its keys. Spark drops those pairs in the key join, before they are
        shuffled, and the remaining pairs are computed and scored only once for both results.
        """
        not_self_match = "set_id != partner_set"
        staged_search = copy(self)
        staged_search._own = ["set_id"]
        staged_search._listed = stage(
            self._listed.filter(not_self_match).select(
                "set_id", "partner_set", "score", order_col, count
            )
        )
        # The subset search still emits self-matches. They are the only pairs that score 1.
        return staged_search.leading(order_col, limit).filter(
            not_self_match
        ), staged_search.totals(count).filter("score < 1")

    def mutual_totals(
        self, partner_count_col: str, query_count_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``totals`` of ``partner_count_col`` per query set and of ``query_count_col`` per partner set.

        Similarity is symmetric, so the pairs are computed and scored only once.
        """
        pairs = stage(
            self._listed.select("set_id", "partner_set", "score", partner_count_col)
        )
        reversed_pairs = skew_safe_join(
            pairs.drop(partner_count_col),
            self._asking.select("set_id", query_count_col),
            ["set_id"],
        ).selectExpr("partner_set AS set_id", "score", query_count_col)
        reversed_search = (
            self._search_crowd(self._partners, self._asking) if self._crowd else None
        )
        return _sum_match_counts(
            pairs, self._crowd, [partner_count_col]
        ), _sum_match_counts(reversed_pairs, reversed_search, [query_count_col])

    def _search_crowd(
        self, query_sets: DataFrame, partner_sets: DataFrame
    ) -> SubsetSearch:
        sides = (
            sets.join(self._crowded_sets, "set_id")
            for sets in (query_sets.select(*self._own), partner_sets)
        )
        return SubsetSearch(
            *sides, self._keys.threshold, self._keys.sizes, self._keys.by
        )


def _sum_match_counts(
    pairs: DataFrame, subset_search: SubsetSearch | None, count_cols: Sequence[str]
) -> DataFrame:
    terms = pairs.select("set_id", "score", *count_cols)
    if subset_search:
        terms = union_by_name(terms, subset_search.terms(count_cols))
    totals = aggregate(
        terms, ["set_id", "score"], **{name: f"sum({name})" for name in count_cols}
    )
    return totals.filter(" OR ".join(f"{name} > 0" for name in count_cols))


def _candidates(
    probes: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the distinct ``(set_id, partner_set)`` pairs that share a non-hot key, and the ids of sets with a hot key.

    A non-hot key has few sets on at least one side, so the number of candidates is linear in the number of keys.
    """
    spark = probes.sparkSession
    probes = probes.select("set_id", "key")
    entries = entries.select("set_id", "key")
    is_frequent = f"count > {get_hot_key_threshold(spark)}"
    probe_key_counts = probes.groupBy("key").count()
    n_probes, n_frequent_keys = probe_key_counts.selectExpr(
        "coalesce(sum(count), 0)", f"count_if({is_frequent})"
    ).first()
    hot_set_ids = None
    if n_frequent_keys:
        hot_keys = StagedTable(
            entries.groupBy("key")
            .count()
            .filter(is_frequent)
            .join(probe_key_counts.filter(is_frequent), "key", "left_semi")
        )
        if hot_keys.count:
            hot_key_rows = skew_safe_join(
                union_by_name(probes, entries), hot_keys.rows, ["key"], "left_semi"
            )
            hot_set_ids = stage(hot_key_rows.select("set_id").distinct())
            probes = skew_safe_join(probes, hot_keys.rows, ["key"], "left_anti")

    # Spark estimates both sides at their size before the keys were exploded, so set the join strategy explicitly.
    probes = probes.hint(
        "broadcast" if n_probes <= get_max_narrow_rows(spark) else "merge"
    )
    key_matches = entries.withColumnRenamed("set_id", "partner_set").join(probes, "key")
    return key_matches.select("set_id", "partner_set").distinct(), hot_set_ids
