"""One-to-one alignment of two snapshots.

The result is the greedy matching: sort the similar pairs by descending score, then base ID, then observed ID, and
accept each pair whose nodes are both unmatched. That sorted list is never materialized. A pair whose nodes are each
other's best match is always part of the greedy matching, so all such pairs can be accepted in parallel.
"""

from collections.abc import Iterator
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, top_n_per_group, apply_per_group, union_by_name
from decoytrail.operators.joins import skew_safe_join
from decoytrail.operators.ordering import with_row_index
from decoytrail.operators.similarity import SimilaritySearch, SetIndex
from decoytrail.operators.subsets import with_shared_values
from decoytrail.settings import task_rows
from decoytrail.storage.scratch import StagedTable, stage


def match_one_to_one(index: SetIndex) -> DataFrame:
    """Return the greedy matching as ``(obs_id, base_id, score)``. Each node appears at most once."""
    nodes = union_by_name(
        index.observed.selectExpr("'obs' AS side", "obs_id AS id", "features"),
        index.base.selectExpr("'base' AS side", "base_id AS id", "features"),
    )
    # Match nodes with identical feature sets first, pairing them in ID order.
    exact_pairs = stage(
        aggregate(
            with_row_index(
                index.with_set_id(nodes), ["set_id", "side"], ["id"], "place"
            ),
            ["set_id", "place"],
            obs_id="max(IF(side = 'obs', id, NULL))",
            base_id="max(IF(side = 'base', id, NULL))",
        )
    )
    matches = [exact_pairs.dropna().selectExpr("obs_id", "base_id", "1D AS score")]
    unmatched, class_pairs = _build_equivalence_classes(
        index, exact_pairs.filter("obs_id IS NULL OR base_id IS NULL")
    )

    for proposer, receiver in cycle([("base", "obs"), ("obs", "base")]):
        active_pairs = StagedTable(
            _with_class_heads(class_pairs, unmatched),
            node_pairs="coalesce(sum(double(obs_size) * base_size), 0)",
        )
        if active_pairs["node_pairs"] <= task_rows(unmatched.sparkSession):
            return union_by_name(
                *matches, _match_in_single_task(active_pairs.rows, unmatched)
            )
        new_matches = stage(
            _match_class_members(active_pairs.rows, unmatched, proposer, receiver)
        )
        matches.append(new_matches)
        matched_nodes = new_matches.selectExpr(
            "stack(2, 'obs', obs_id, 'base', base_id) AS (side, id)"
        )
        unmatched = stage(unmatched.join(matched_nodes, ["side", "id"], "left_anti"))
        class_pairs = active_pairs.rows.select("obs_set", "base_set", "score")


def _build_equivalence_classes(
    index: SetIndex, unpaired: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Group unmatched nodes into classes whose members score identically against every node on the other side.

    Members have the same set size and shared values, and the lowest of their set IDs identifies the class. Returns the
    unmatched nodes as ``(side, id, set_id)`` and the similar class pairs as ``(obs_set, base_set, score)``.
    """
    nodes = unpaired.selectExpr(
        "IF(obs_id IS NULL, 'base', 'obs') AS side",
        "nvl(obs_id, base_id) AS id",
        "set_id",
    )
    class_keys = ["is_observed", "size", "shared"]
    sets = stage(
        with_shared_values(index.sets.filter("n_obs != n_base")).selectExpr(
            "*", "n_obs > n_base AS is_observed", "size(features) AS size"
        )
    )
    labelled_sets = stage(
        skew_safe_join(
            sets, aggregate(sets, class_keys, name="min(set_id)"), class_keys
        )
    )
    unmatched = skew_safe_join(nodes, labelled_sets, ["set_id"]).selectExpr(
        "side", "id", "name AS set_id"
    )
    classes = labelled_sets.filter("set_id = name").select(
        "set_id", "features", "is_observed"
    )
    similar_pairs = SimilaritySearch(
        index, classes.filter("is_observed"), classes.filter("NOT is_observed")
    ).all()
    return unmatched, similar_pairs.selectExpr(
        "set_id AS obs_set", "partner_set AS base_set", "score"
    )


def _select_side_members(unmatched: DataFrame, side: str) -> DataFrame:
    return unmatched.filter(f"side = '{side}'").selectExpr(
        f"set_id AS {side}_set", f"id AS {side}_id"
    )


def _with_class_heads(class_pairs: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Keep the pairs whose classes both have unmatched members, adding each class's lowest ID (its head) and size."""
    for side in ("obs", "base"):
        agg_exprs = {f"{side}_head": f"min({side}_id)", f"{side}_size": "count(*)"}
        class_pairs = skew_safe_join(
            class_pairs,
            aggregate(
                _select_side_members(unmatched, side), [f"{side}_set"], **agg_exprs
            ),
            [f"{side}_set"],
        )
    return class_pairs


def _match_class_members(
    class_pairs: DataFrame, unmatched: DataFrame, proposer: str, receiver: str
) -> DataFrame:
    """Match a batch of members in each class on the ``proposer`` side, so that large classes need few iterations.

    All members of a class have the same preference list. In ID order, they are paired with successive candidates from
    that list, stopping at the first candidate that has a better offer from another class.
    """
    proposer_set = f"{proposer}_set"
    receiver_set = f"{receiver}_set"
    offers = class_pairs.selectExpr(
        "*", f"named_struct('loss', -score, 'id', {proposer}_head) AS offer"
    )
    top_two = top_n_per_group(offers, [receiver_set], ["offer"], 2)
    best_offers = aggregate(
        top_two,
        [receiver_set],
        best="min(offer)",
        second="max(IF(place = 2, offer, NULL))",
    )
    offers = skew_safe_join(offers, best_offers, [receiver_set])
    eligible_receivers = skew_safe_join(
        _select_side_members(unmatched, receiver),
        offers.filter("offer = best"),
        [receiver_set],
    )
    # If a class prefers another proposer, its head alone is enough to end the batch.
    candidates = union_by_name(
        eligible_receivers.selectExpr(
            proposer_set, "score", f"{receiver}_id", "second AS rival"
        ),
        offers.filter("offer != best").selectExpr(
            proposer_set, "score", f"{receiver}_head AS {receiver}_id", "best AS rival"
        ),
    )
    tentative_matches = stage(
        with_row_index(
            candidates, [proposer_set], [F.desc("score"), f"{receiver}_id"], "place"
        )
        .join(
            with_row_index(
                _select_side_members(unmatched, proposer),
                [proposer_set],
                [f"{proposer}_id"],
                "place",
            ),
            [proposer_set, "place"],
        )
        .selectExpr(
            "*", f"rival < named_struct('loss', -score, 'id', {proposer}_id) AS refuses"
        )
    )
    first_rejections = aggregate(
        tentative_matches.filter("refuses"), [proposer_set], first_refusal="min(place)"
    )
    return (
        skew_safe_join(tentative_matches, first_rejections, [proposer_set], "left")
        .filter("first_refusal IS NULL OR place < first_refusal")
        .select("obs_id", "base_id", "score")
    )


def _match_in_single_task(class_pairs: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Greedily match the remaining pairs in one task. The caller must ensure that they fit."""
    pairs = class_pairs.join(_select_side_members(unmatched, "obs"), "obs_set").join(
        _select_side_members(unmatched, "base"), "base_set"
    )
    return apply_per_group(
        pairs, [], _match_greedily, "obs_id BIGINT, base_id BIGINT, score DOUBLE"
    )


def _match_greedily(pairs: list[dict]) -> Iterator[tuple[int, int, float]]:
    matched_obs, matched_base = set(), set()
    for neg_score, base_id, obs_id in sorted(
        (-pair["score"], pair["base_id"], pair["obs_id"]) for pair in pairs
    ):
        if obs_id not in matched_obs and base_id not in matched_base:
            matched_obs.add(obs_id)
            matched_base.add(base_id)
            yield obs_id, base_id, -neg_score
