"""Jaccard similarity search without candidate verification, for sets whose values are all frequent.

Sets of sizes ``a`` and ``b`` that share ``k`` values score at least ``k / (a + b - k)``. A node's set has at most nine
values, so its large subsets can be enumerated. Each partner set is indexed by the keys *(subset, set size)*, and a
query set probes exactly those keys that guarantee a score above the threshold. As a result:

* Every key match is a true positive.
* Partner sets can be pre-aggregated per key before the join. Top matches and match counts are computed in linear
  time, even if a third of all nodes are similar to each other.

A key is a 128-bit hash of the subset and size, wide enough to rule out collisions at any realistic number of rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from decoytrail.frames import aggregate, top_n_per_group, union_by_name
from decoytrail.operators.joins import many_to_many_join, skew_safe_join

SUBSET_KEY_COLUMNS = ["key_high", "key_low"]


def with_shared_values(sets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a ``shared`` column to distinct ``(set_id, features)`` rows, with the values that also occur in another set."""
    values = sets.selectExpr(*by, "set_id", "explode(features) AS value")
    value_counts = aggregate(
        values, [*by, "value"], set_id="min(set_id)", n_holders="count(*)"
    )
    unshared = aggregate(
        value_counts.filter("n_holders = 1"), ["set_id"], unshared="collect_list(value)"
    )
    return sets.join(unshared, "set_id", "left").selectExpr(
        *sets.columns, "coalesce(array_except(features, unshared), features) AS shared"
    )


class SubsetSearch:
    """The counterpart of ``SimilaritySearch`` for sets with hot keys.

    Both inputs have ``set_id``, ``features`` and ``shared``. Subsets contain only shared values, so the key join
    underestimates a set's similarity to itself. Self-matches are therefore added separately.
    """

    def __init__(
        self,
        query_sets: DataFrame,
        partner_sets: DataFrame,
        threshold: float,
        sizes: range,
        by: Sequence[str],
    ) -> None:
        self._threshold = threshold
        self._sizes = sizes
        self._by = by
        on_both_sides = partner_sets.join(query_sets, "set_id", "left_semi")
        self._itself = on_both_sides.selectExpr(
            "*", "set_id AS partner_set", "1D AS score"
        )
        self._entries = (
            self._with_key(self._subsets(partner_sets), "size")
            .withColumnRenamed("set_id", "partner_set")
            .drop(*by, "features", "shared", "size", "mask", "overlap")
        )
        self._probes = self._with_key(
            self._subsets(query_sets)
            .selectExpr(
                "*",
                f"explode(sequence(greatest(overlap, {sizes[0]}), {sizes[-1]})) AS partner_size",
            )
            .selectExpr("*", "overlap / (size + partner_size - overlap) AS score")
            .filter(f"score > {threshold}D"),
            "partner_size",
        )

    def all(self) -> DataFrame:
        """Return all matching pairs as ``(set_id, partner_set, score)``."""
        key_matches = many_to_many_join(
            self._probes.select(*SUBSET_KEY_COLUMNS, "set_id", "score"),
            self._entries.select(*SUBSET_KEY_COLUMNS, "partner_set").hint("merge"),
            SUBSET_KEY_COLUMNS,
        )
        return aggregate(
            union_by_name(key_matches, self._itself),
            ["set_id", "partner_set"],
            score="max(score)",
        )

    def leading(self, order_col: str, limit: int) -> DataFrame:
        """Return the matches with the first ``limit`` partner sets per key, ordered by ``order_col``.

        The other partner sets score no higher on that key and sort later, so they can be pruned before the join.
        """
        return union_by_name(
            self._meet(
                top_n_per_group(self._entries, SUBSET_KEY_COLUMNS, [order_col], limit)
            ),
            self._itself,
        )

    def terms(self, count_cols: Sequence[str]) -> DataFrame:
        """Return ``(set_id, score, *count_cols)`` rows that sum to the partner counts per set and score.

        A partner set that shares ``j`` values matches on ``C(j, k)`` keys of ``k`` values. The inclusion-exclusion
        principle converts the totals per ``k`` back into totals per ``j``.
        """
        key_totals = aggregate(
            self._entries,
            SUBSET_KEY_COLUMNS,
            **{f"all_{name}": f"sum({name})" for name in count_cols},
        )
        totals = aggregate(
            self._meet(key_totals),
            ["set_id", "size", "partner_size", "overlap"],
            n_own_keys="count_if(partner_size = size)",
            **{f"all_{name}": f"sum(all_{name})" for name in count_cols},
        )
        signed_binomial = """IF((overlap - exact) % 2 = 0, 1, -1)
                    * (factorial(overlap) DIV (factorial(exact) * factorial(overlap - exact)))"""
        non_self_terms = (
            totals.join(self._itself.select("set_id", *count_cols), "set_id", "left")
            .selectExpr("*", "explode(sequence(1, overlap)) AS exact")
            .selectExpr(
                "set_id",
                "exact / (size + partner_size - exact) AS score",
                *(
                    f"{signed_binomial} * (all_{name} - n_own_keys * coalesce({name}, 0)) AS {name}"
                    for name in count_cols
                ),
            )
            .filter(f"score > {self._threshold}D")
        )
        return union_by_name(
            non_self_terms, self._itself.select(*non_self_terms.columns)
        )

    def _meet(self, entries: DataFrame) -> DataFrame:
        # Spark estimates both sides at their size before the subsets were exploded; the hint prevents a broadcast join.
        return skew_safe_join(self._probes, entries.hint("merge"), SUBSET_KEY_COLUMNS)

    def _subsets(self, sets: DataFrame) -> DataFrame:
        """Explode each set into one bitmask row per subset of its shared values that is large enough to match."""

        def can_exceed_threshold(overlap: str) -> str:
            return f"{overlap} / (size + greatest({self._sizes[0]} - {overlap}, 0)) > {self._threshold}D"

        return (
            sets.selectExpr("*", "size(features) AS size")
            .filter(can_exceed_threshold("size(shared)"))
            .selectExpr(
                "*", "explode(sequence(1, shiftleft(1, size(shared)) - 1)) AS mask"
            )
            .selectExpr("*", "bit_count(mask) AS overlap")
            .filter(can_exceed_threshold("overlap"))
        )

    def _with_key(self, subsets: DataFrame, size_col: str) -> DataFrame:
        # The hash skips nulls, so it depends on the selected values and not on their positions in the set.
        masked_values = [
            f"IF(bit_get(mask, {position}) = 1, get(shared, {position}), NULL)"
            for position in range(self._sizes[-1])
        ]
        hash_args = ", ".join([*self._by, size_col, *masked_values])
        return subsets.selectExpr(
            "*",
            *(
                f"xxhash64('{key_col}', {hash_args}) AS {key_col}"
                for key_col in SUBSET_KEY_COLUMNS
            ),
        )
