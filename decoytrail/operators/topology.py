"""Structural similarity of candidate node pairs, based on the edges that attribute matching ignores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from decoytrail.frames import aggregate, union_by_name
from decoytrail.functions.features import jaccard
from decoytrail.operators import graph
from decoytrail.operators.joins import many_to_many_join, skew_safe_join
from decoytrail.settings import hub_links, get_max_narrow_rows
from decoytrail.storage.scratch import PartitionedTable, StagedTable, stage

PAIR_KEY = ["obs_id", "base_id"]
LIST_KEY = ["owner", "kind"]

# List kinds: a node's adjacency list in its own snapshot, and its candidate matches in the other snapshot.
OBSERVED, BASE, BASE_PARTNERS, OBSERVED_PARTNERS = range(4)

# Maximum length of a list packed into a single row. Longer lists are split into chunks of about this size.
MAX_PACKED_ITEMS = 64


class IdLists:
    """Lists of distinct ids of any length, keyed by owner and kind.

    A short list is packed into one row, so two short lists can be intersected in place. A long list is split across
    rows and only probed with the items of a shorter one, so comparing many low-degree nodes with a hub stays cheap.
    Storage is partitioned by kind and by short or long, so each step reads only the partitions it needs.

    Args:
        kinds: Maps each list kind to a two-column DataFrame of list owner and item.
    """

    def __init__(self, kinds: Mapping[int, DataFrame]) -> None:
        entries = union_by_name(
            *(
                df.toDF("owner", "item").selectExpr("*", f"{kind} AS kind")
                for kind, df in kinds.items()
            )
        )
        is_long = f"count(*) > {min(MAX_PACKED_ITEMS, hub_links(entries.sparkSession))}"
        list_stats = aggregate(
            entries,
            LIST_KEY,
            is_long=is_long,
            n_pieces=f"ceil(count(*) / {MAX_PACKED_ITEMS})",
        )
        long_stats = StagedTable(list_stats.filter("is_long").drop("is_long"))
        long_lists = (
            long_stats.rows.hint("broadcast")
            if long_stats.count <= get_max_narrow_rows(entries.sparkSession)
            else long_stats.rows
        )
        chunked = skew_safe_join(entries, long_lists, LIST_KEY, "left").selectExpr(
            *LIST_KEY, "item", "pmod(hash(item), n_pieces) AS piece"
        )
        chunk_keys = [*LIST_KEY, "piece"]
        length_sql = "size(collect_set(item)) + bigint(any(item IS NULL))"
        packed = aggregate(
            chunked.repartition(*chunk_keys),
            chunk_keys,
            items="collect_set(item)",
            length=length_sql,
        )
        packed = packed.selectExpr(
            "owner", "length", "items", "kind", "piece IS NOT NULL AS is_long"
        )
        partitioned = PartitionedTable(packed, ["kind", "is_long"]).rows
        long_chunks = partitioned.filter("is_long")
        self._long_items = long_chunks.selectExpr(*LIST_KEY, "explode(items) AS item")
        self._lists = union_by_name(
            partitioned.filter("NOT is_long").select(*LIST_KEY, "length", "items"),
            aggregate(long_chunks, LIST_KEY, length="sum(length)"),
        )

    def attach(
        self, df: DataFrame, list_col: str, owner_col: str, *kinds: int
    ) -> DataFrame:
        """Look up the list for ``owner_col`` and add it as the struct ``list_col``, with null ``items`` if it is long.

        If several ``kinds`` are given, each row's ``kind`` column selects which one to use.
        """
        keyed = df.selectExpr(
            "*",
            f"{owner_col} AS owner",
            *([f"{kinds[0]} AS kind"] if len(kinds) == 1 else []),
        )
        joined = skew_safe_join(
            keyed,
            self._lists.filter(self._lists["kind"].isin(*kinds)),
            LIST_KEY,
            "left",
        )
        fields = "owner, kind, coalesce(length, 0) AS length, IF(length IS NULL, array(), items) AS items"
        return joined.selectExpr(*df.columns, f"struct({fields}) AS {list_col}")

    def items_of(
        self, df: DataFrame, list_col: str, n_items: int | None = None
    ) -> DataFrame:
        """Explode ``list_col`` of the materialized ``df`` into one row per ``item``, and drop the list column.

        If the total length of the long lists in ``df`` is known, pass it as ``n_items`` to save a scan.
        """
        other_cols = [column for column in df.columns if column != list_col]
        long_rows = df.filter(f"{list_col}.length > 0 AND {list_col}.items IS NULL")
        if n_items is None:
            [n_items] = long_rows.selectExpr(
                f"coalesce(sum({list_col}.length), 0)"
            ).first()
        unpacked = many_to_many_join(
            long_rows.select(*other_cols, f"{list_col}.owner", f"{list_col}.kind"),
            self._long_items,
            LIST_KEY,
            n_items,
        )
        return union_by_name(
            df.selectExpr(*other_cols, f"explode({list_col}.items) AS item"),
            unpacked.drop(*LIST_KEY),
        )

    def intersect(
        self, df: DataFrame, left: str, right: str
    ) -> tuple[DataFrame, DataFrame]:
        """Intersect the list columns ``left`` and ``right`` of each row, and drop both.

        Returns two DataFrames: the staged rows with the array ``common``, which is null if either list is long; and,
        for the rows with a long list, one row per ``item`` in the intersection.
        """
        other_cols = [column for column in df.columns if column not in (left, right)]
        left_is_probe = f"{left}.items IS NOT NULL OR ({right}.items IS NULL AND {left}.length <= {right}.length)"
        both_packed = f"{left}.items IS NOT NULL AND {right}.items IS NOT NULL"
        compared = stage(
            df.selectExpr(
                *other_cols,
                f"array_intersect({left}.items, {right}.items) AS common",
                f"IF({both_packed}, NULL, IF({left_is_probe}, {left}, {right})) AS probe",
                *(
                    f"IF({both_packed}, NULL, IF({left_is_probe}, {right}.{key}, {left}.{key})) AS probed_{key}"
                    for key in LIST_KEY
                ),
            )
        )
        lookup = self._long_items.selectExpr(
            "item", *(f"{key} AS probed_{key}" for key in LIST_KEY)
        )
        n_items_sql = "coalesce(sum(IF(probe.items IS NULL, probe.length, 0)), 0)"
        probes = StagedTable(
            compared.filter("probe.length > 0").drop("common"), n_items=n_items_sql
        )
        common_items = skew_safe_join(
            self.items_of(probes.rows, "probe", probes["n_items"]),
            lookup,
            lookup.columns,
            "left_semi",
        )
        return compared.select(*other_cols, "common"), common_items.select(
            *other_cols, "item"
        )


def with_neighbor_similarity(
    pairs: DataFrame, observed_edges: DataFrame, base_edges: DataFrame
) -> DataFrame:
    """Add ``n_common``, ``n_union`` and ``neighbor_score``, the Jaccard similarity of each pair's neighbour sets.

    A neighbour is another node joined by an edge in either direction, in the node's own snapshot.
    """
    edges = {OBSERVED: observed_edges, BASE: base_edges}
    lists = IdLists(
        {
            kind: graph.symmetrize_edges(
                edges[kind].select("src", "dst").filter("src != dst")
            )
            for kind in edges
        }
    )
    pairs_with_lists = _attach_pair_lists(pairs, lists).selectExpr(
        "*", "obs_list.length + base_list.length AS n_both"
    )
    compared, long_list_matches = lists.intersect(
        pairs_with_lists, "obs_list", "base_list"
    )
    return (
        compared.selectExpr("*", "array_size(common) AS n_packed")
        .join(
            aggregate(long_list_matches, PAIR_KEY, n_probed="count(*)"),
            PAIR_KEY,
            "left",
        )
        .selectExpr("*", "coalesce(n_packed, n_probed, 0) AS n_common")
        .selectExpr(*pairs.columns, "n_common", "n_both - n_common AS n_union")
        .withColumn("neighbor_score", jaccard("n_common", "n_union"))
    )


def simrank(
    pairs: DataFrame,
    observed_edges: DataFrame,
    base_edges: DataFrame,
    iterations: int = 5,
    score_weight: float = 0.2,
) -> DataFrame:
    """Add ``simrank`` to the materialized ``pairs``: two nodes are similar if their out-neighbours are similar.

    Only the given pairs have a similarity, initialized to their score. Each iteration sets it to a weighted average of
    the score, with weight ``score_weight``, and the mean similarity over all combinations of the two nodes'
    out-neighbours. Combinations that are not in ``pairs`` contribute zero, so they are counted but never enumerated.
    A pair that is not a successor of any pair is computed only in the last iteration.
    """
    lists = IdLists(
        {
            OBSERVED: observed_edges.select("src", "dst"),
            BASE: base_edges.select("src", "dst"),
            BASE_PARTNERS: pairs.select("obs_id", "base_id"),
            OBSERVED_PARTNERS: pairs.select("base_id", "obs_id"),
        }
    )
    pairs_with_lists = stage(
        _attach_pair_lists(pairs.select(*PAIR_KEY, "score"), lists)
    )
    pair_edges = stage(_find_successor_pairs(pairs_with_lists, lists))
    all_pairs = pairs_with_lists.selectExpr(
        *PAIR_KEY,
        "score",
        "double(obs_list.length) * base_list.length AS n_combinations",
    )
    successor_pairs = stage(
        all_pairs.join(
            pair_edges.select("next_obs", "next_base").toDF(*PAIR_KEY).distinct(),
            PAIR_KEY,
            "left_semi",
        )
    )
    mean_sql = "coalesce(try_divide(sum(simrank), max(n_combinations)), 0)"
    update_sql = f"{score_weight}D * max(score) + {1 - score_weight}D * {mean_sql}"
    initial_pairs, *pairs_per_iteration = [*[successor_pairs] * iterations, all_pairs]
    state = initial_pairs.selectExpr(*PAIR_KEY, "score", "score AS simrank")
    for active_pairs in pairs_per_iteration:
        previous = state.selectExpr(
            "obs_id AS next_obs", "base_id AS next_base", "simrank"
        )
        messages = skew_safe_join(
            pair_edges, previous, ["next_obs", "next_base"]
        ).select(*PAIR_KEY, "simrank")
        state = aggregate(
            union_by_name(messages, active_pairs),
            PAIR_KEY,
            score="max(score)",
            simrank=update_sql,
        )
    return state


def _attach_pair_lists(pairs: DataFrame, lists: IdLists) -> DataFrame:
    return lists.attach(
        lists.attach(pairs, "obs_list", "obs_id", OBSERVED),
        "base_list",
        "base_id",
        BASE,
    )


def _find_successor_pairs(pairs_with_lists: DataFrame, lists: IdLists) -> DataFrame:
    """For each pair, return the candidate pairs ``(next_obs, next_base)`` formed by its two nodes' successors.

    The node with fewer successors is expanded first. The candidate matches of each of those successors are then
    intersected with the successors of the other node.
    """
    ordered = pairs_with_lists.selectExpr(
        "*", "obs_list.length <= base_list.length AS observed_first"
    ).selectExpr(
        *PAIR_KEY,
        "observed_first",
        "IF(observed_first, obs_list, base_list) AS fewer",
        "IF(observed_first, base_list, obs_list) AS more",
    )
    expanded = lists.items_of(ordered, "fewer").withColumnRenamed("item", "landing")
    expanded = expanded.selectExpr(
        "*", f"IF(observed_first, {BASE_PARTNERS}, {OBSERVED_PARTNERS}) AS kind"
    )
    expanded = lists.attach(
        expanded, "partners", "landing", BASE_PARTNERS, OBSERVED_PARTNERS
    ).drop("kind")
    compared, long_list_matches = lists.intersect(expanded, "partners", "more")
    return union_by_name(
        compared.selectExpr("*", "explode(common) AS item").drop("common"),
        long_list_matches,
    ).selectExpr(
        *PAIR_KEY,
        "IF(observed_first, landing, item) AS next_obs",
        "IF(observed_first, item, landing) AS next_base",
    )
