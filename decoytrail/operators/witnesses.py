"""Seeded graph alignment of two snapshots, expanding from the pairs that attributes alone match with certainty.

A *witness* of an observed node and a base node is an aligned pair made up of one neighbour of each. Each round aligns
every pair that has enough witnesses, and strictly more than any other pair sharing either of its nodes.

A hub would be a witness of nearly all pairs, so candidate pairs are generated only from non-hub witnesses, and each
node stores its hubs in a bitmask. Pairs that share only hubs are scored by bitmask, grouping nodes with equal masks.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, union_by_name
from decoytrail.operators.bloom import join_small_table
from decoytrail.operators.graph import symmetrize_edges
from decoytrail.operators.joins import many_to_many_join, skew_safe_join
from decoytrail.settings import task_rows
from decoytrail.storage.scratch import AppendOnlyTable, StagedTable, stage, tidy

MIN_WITNESSES = 3

# Width of the hub bitmask. Additional hubs are treated as regular witnesses, with their pairs spread over many tasks.
MAX_HUBS = 64

NODE = ["is_observed", "node"]


@tidy
def align_by_links(
    seeds: DataFrame,
    observed: tuple[DataFrame, DataFrame],
    base: tuple[DataFrame, DataFrame],
    min_witnesses: int = MIN_WITNESSES,
) -> DataFrame:
    """Extend the one-to-one pairs ``seeds`` until convergence and return ``(obs_id, base_id, round_no)``.

    ``observed`` and ``base`` are the ``(nodes, edges)`` of each snapshot. Only vertices with a node row are aligned,
    edges are deduplicated and undirected, and equal ids are not treated as evidence of a match. The seeds are round 0.
    """
    aligned, new_pairs = AppendOnlyTable(), StagedTable(
        seeds.select("obs_id", "base_id")
    )
    snapshot_contacts = (
        _get_unaligned_links(
            *snapshot, new_pairs.rows.selectExpr(f"{id_col} AS src")
        ).selectExpr(
            f"{is_observed} AS is_observed",
            "src AS node",
            "dst AS neighbor",
            "bigint(NULL) AS witness",
        )
        for is_observed, id_col, snapshot in (
            (True, "obs_id", observed),
            (False, "base_id", base),
        )
    )
    contacts = union_by_name(*snapshot_contacts)
    for round_no in count():
        aligned.add(new_pairs.rows.withColumn("round_no", F.lit(round_no)))
        if not new_pairs.count:
            return aligned.rows
        contacts = stage(_update_contacts(contacts, new_pairs))
        new_pairs = StagedTable(
            _find_mutual_best_pairs(
                contacts.filter("witness IS NOT NULL").drop("neighbor"), min_witnesses
            )
        )


def detect_impostors(
    observed_ids: DataFrame, aligned: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return each observed node with its alignment and its best attribute match, ``matched_id``.

    ``is_impostor`` is true if the node is unaligned while its attribute match is aligned to another observed node.
    """
    enriched = (
        observed_ids.selectExpr("id AS obs_id")
        .join(aligned, "obs_id", "left")
        .join(matches.selectExpr("obs_id", "base_id AS matched_id"), "obs_id", "left")
    )
    with_match_alignment = skew_safe_join(
        enriched,
        aligned.selectExpr("base_id AS matched_id", "obs_id AS holder"),
        ["matched_id"],
        "left",
    )
    return with_match_alignment.selectExpr(
        *enriched.columns, "base_id IS NULL AND holder IS NOT NULL AS is_impostor"
    )


def _get_unaligned_links(
    nodes: DataFrame, edges: DataFrame, aligned: DataFrame
) -> DataFrame:
    """Return ``(src, dst)`` for each neighbour of each node ``src`` not in ``aligned``. No other edge is shuffled."""
    unaligned = StagedTable(
        nodes.selectExpr("id AS src").join(aligned, "src", "left_anti").distinct()
    )
    symmetric_edges = symmetrize_edges(edges.select("src", "dst").filter("src != dst"))
    return join_small_table(
        symmetric_edges, unaligned.rows, unaligned.count, ["src"]
    ).distinct()


def _update_contacts(contacts: DataFrame, pairs: StagedTable) -> DataFrame:
    """Drop the contacts of the nodes in ``pairs``, and set ``witness`` on contacts whose neighbour is in a pair."""
    aligned_nodes = pairs.rows.selectExpr(
        "stack(2, true, obs_id, false, base_id) AS (is_observed, node)",
        "obs_id AS pair",
    )
    if pairs.count <= task_rows(contacts.sparkSession):
        aligned_nodes = F.broadcast(aligned_nodes)
    unaligned = skew_safe_join(contacts, aligned_nodes, NODE, "left_anti")
    joined = skew_safe_join(
        unaligned,
        aligned_nodes.withColumnRenamed("node", "neighbor"),
        ["neighbor", "is_observed"],
        "left",
    )
    return joined.selectExpr(*NODE, "neighbor", "coalesce(witness, pair) AS witness")


@tidy
def _find_mutual_best_pairs(contacts: DataFrame, min_witnesses: int) -> DataFrame:
    """Return the pairs in which each node is the other's unique best candidate."""
    eligible = aggregate(contacts, NODE, n="count(*)").filter(f"n >= {min_witnesses}")
    contacts = stage(skew_safe_join(contacts, eligible, NODE, "left_semi"))
    pair_counts = StagedTable(
        aggregate(
            contacts,
            ["witness"],
            n_pairs="double(count_if(is_observed)) * count_if(NOT is_observed)",
        ),
        n_pairs="coalesce(sum(n_pairs), 0)",
    )
    skewed_witnesses = pair_counts.rows.filter(
        f"n_pairs > {task_rows(contacts.sparkSession)}"
    ).orderBy(F.desc("n_pairs"), "witness")
    hubs = dict(skewed_witnesses.limit(MAX_HUBS).collect())

    contacts = contacts.withColumn(
        "bit",
        F.array_position(F.lit(list(hubs)).cast("array<bigint>"), F.col("witness")),
    )
    masks = aggregate(
        contacts.filter("bit > 0"), NODE, mask="bit_or(shiftleft(1L, int(bit) - 1))"
    )
    masks = stage(masks) if hubs else masks.limit(0)
    non_hub_contacts = skew_safe_join(
        contacts.filter("bit = 0"), masks, NODE, "left"
    ).select(*NODE, "mask", "witness")
    scored_pairs = aggregate(
        _join_snapshots(
            non_hub_contacts, "witness", pair_counts["n_pairs"] - sum(hubs.values())
        ),
        ["obs_node", "base_node"],
        n="count(*) + coalesce(max(bit_count(obs_mask & base_mask)), 0)",
    ).filter(f"n >= {min_witnesses}")
    both_directions_sql = "stack(2, true, obs_node, base_node, false, base_node, obs_node) AS (is_observed, node, partner)"
    candidates = scored_pairs.selectExpr(both_directions_sql, "n", "1L AS n_partners")
    if hubs:
        candidates = union_by_name(
            candidates,
            skew_safe_join(
                masks,
                _find_best_candidates_by_mask(masks, min_witnesses),
                ["mask", "is_observed"],
            ),
        )

    unique_best = _select_best_candidates(candidates, NODE).filter("n_partners = 1")
    pairs = unique_best.selectExpr(
        "IF(is_observed, node, partner) AS obs_id",
        "IF(is_observed, partner, node) AS base_id",
    )
    return pairs.groupBy(*pairs.columns).count().filter("count = 2").drop("count")


def _find_best_candidates_by_mask(masks: DataFrame, min_witnesses: int) -> DataFrame:
    """Return the best candidate for each ``mask``, counting only hub witnesses.

    This undercounts pairs that also have a non-hub witness, but those are generated separately with their full count
    and outrank this candidate.
    """
    eligible = masks.filter(f"bit_count(mask) >= {min_witnesses}")
    mask_groups = aggregate(
        eligible, ["is_observed", "mask"], size="count(*)", node="min(node)"
    )
    set_bits_sql = f"explode(filter(sequence(0, {MAX_HUBS - 1}), bit -> bit_get(mask, bit) = 1)) AS bit"
    shared_hubs = _join_snapshots(
        stage(mask_groups.selectExpr("*", set_bits_sql)), "bit"
    ).drop("bit")
    pairs = aggregate(shared_hubs, shared_hubs.columns, n="count(*)").filter(
        f"n >= {min_witnesses}"
    )
    both_directions_sql = """stack(2, true, obs_mask, base_node, base_size, false, base_mask, obs_node, obs_size)
                    AS (is_observed, mask, partner, n_partners)"""
    return _select_best_candidates(
        pairs.selectExpr(both_directions_sql, "n"), ["is_observed", "mask"]
    )


def _select_best_candidates(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Return each key's highest witness count ``n``, the number of partners tied at it, and one such ``partner``."""
    tie_groups = aggregate(
        candidates, [*keys, "n"], n_partners="sum(n_partners)", partner="min(partner)"
    )
    max_by_exprs = {name: f"max_by({name}, n)" for name in ("n_partners", "partner")}
    return aggregate(tie_groups, keys, **max_by_exprs, n="max(n)")


def _join_snapshots(
    df: DataFrame, key: str, n_pairs: float = float("inf")
) -> DataFrame:
    """Join observed rows to base rows on ``key``, prefixing the other columns with ``obs_`` or ``base_``."""
    value_cols = [name for name in df.columns if name not in (key, "is_observed")]
    observed, base = (
        df.filter(condition).selectExpr(
            key, *(f"{name} AS {prefix}_{name}" for name in value_cols)
        )
        for prefix, condition in (("obs", "is_observed"), ("base", "NOT is_observed"))
    )
    return many_to_many_join(observed, base, [key], n_pairs)
