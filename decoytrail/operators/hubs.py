"""Next-hop sampling for covering walks at hubs, the nodes with too many edges to store in a single row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, union_by_name, explode_range
from decoytrail.operators.bloom import join_small_table
from decoytrail.operators.joins import skew_safe_join
from decoytrail.operators.menus import HopCandidates
from decoytrail.operators.tries import N_VISITS, VISIT_NO, slot_tried
from decoytrail.operators.walks import MAX_BIGINT_SQL
from decoytrail.settings import AuditSettings
from decoytrail.storage.scratch import StagedTable, stage

# Sampling budget per attempt, split across the unresolved visits subject to TRIES_GROWTH.
TRIES_PER_ATTEMPT = 1_000_000
# Minimum and maximum growth factor for the number of tries per visit from one attempt to the next.
TRIES_GROWTH = (8, 256)

HOPS_TYPE = "ARRAY<STRUCT<src: BIGINT, visit_no: INT, dst: BIGINT, is_guess: BOOLEAN>>"


class HubHopSampler:
    """Samples next hops at hubs by rejection sampling with joins; see ``tries`` for how slots are drawn.

    This avoids cross-joining the walks at a hub with all of its edges. Sampling needs many tries only when few edges
    are available, and each of those is soon taken by some walk. Walks after the last one to take an edge
    speculatively assume that no claimable edge is available (``is_guess``).

    Hops are computed for the hubs on a walk's previous path. A walk that reaches a new hub stops there. Such walks,
    and those with a speculative hop, are *pending* and are recomputed in the next pass.
    """

    COLUMN = "hub_hops"
    _HOP = f"get(filter({COLUMN}, h -> h.src = node AND h.visit_no = {VISIT_NO}), 0)"
    NEXT_NODE = f"{_HOP}.dst"
    IS_PENDING = f"is_hub AND coalesce({_HOP}.is_guess, true)"

    def __init__(
        self, candidates: HopCandidates, settings: AuditSettings, by: Sequence[str]
    ) -> None:
        self._menus = candidates
        self._settings = settings
        self._by = by
        self._hub = [*by, "node"]

    def with_hops(self, walks: DataFrame) -> DataFrame:
        """Add ``hub_hops`` to materialized walks: the next hop from each hub on the walk's path."""
        visits = StagedTable(self._visits(walks), first_walk="min(walk_id)")
        if not visits.count:
            return walks.withColumn(self.COLUMN, F.lit(None).cast(HOPS_TYPE))
        slots = stage(
            self._claimed_slots(visits.rows).filter(f"claim >= {visits['first_walk']}L")
        )
        unsolved, n_unsolved = visits.rows, visits.count
        solved, first_try, n_tries = [], 0, 1
        while n_unsolved:
            min_tries, max_tries = (n_tries * factor for factor in TRIES_GROWTH)
            n_tries = min(max(TRIES_PER_ATTEMPT // n_unsolved, min_tries), max_tries)
            attempt = StagedTable(
                self._try(unsolved, solved, slots, first_try, n_tries),
                n_left="count_if(NOT is_solved)",
            )
            solved.append(attempt.rows.filter("is_solved"))
            unsolved = attempt.rows.filter("NOT is_solved").select(*unsolved.columns)
            n_unsolved = attempt["n_left"]
            first_try += n_tries
        walk_keys = [*self._by, "walk_id"]
        hop_expr = "struct(node AS src, visit_no, dst, is_guess)"
        return walks.join(
            aggregate(
                union_by_name(*solved),
                walk_keys,
                **{self.COLUMN: f"collect_list({hop_expr})"},
            ),
            walk_keys,
            "left",
        )

    def _visits(self, walks: DataFrame) -> DataFrame:
        """Return the visits to available hubs that need a hop.

        Includes the visits ``on_path``, plus extra ones in case the new path visits the hub more often.
        """
        max_length = self._settings.max_walk_length
        source_paths = walks.selectExpr(
            *self._by, "walk_id", f"slice(path, 1, {max_length - 1}) AS path"
        )
        nodes = source_paths.selectExpr("*", "explode(array_distinct(path)) AS node")
        visit_counts = nodes.selectExpr(*self._hub, "walk_id", f"{N_VISITS} AS n")
        return (
            skew_safe_join(visit_counts, self._menus.rows.filter("is_hub"), self._hub)
            .filter("own_claim IS NULL OR own_claim >= walk_id")
            .selectExpr(
                "*",
                f"explode(sequence(1, greatest(n + 1, {max_length // 2}))) AS visit_no",
            )
            .selectExpr(
                *self._hub,
                "walk_id",
                "visit_no",
                "visit_no <= n AS on_path",
                "own_claim",
                "n_slots",
                "n_free",
            )
        )

    def _claimed_slots(self, visits: DataFrame) -> DataFrame:
        """Return the edge slots of the visited hubs, with the ``claim`` on each destination node."""
        hubs = StagedTable(visits.select(*self._hub).distinct())
        slots = join_small_table(
            self._menus.hub_slots, hubs.rows, hubs.count, self._hub
        )
        dst_nodes = self._menus.of(slots.selectExpr(*self._by, "dst AS node"))
        claims = dst_nodes.selectExpr(
            *self._by, "node AS dst", f"coalesce(own_claim, {MAX_BIGINT_SQL}) AS claim"
        )
        return skew_safe_join(slots, claims, [*self._by, "dst"])

    def _try(
        self,
        visits: DataFrame,
        solved: list[DataFrame],
        slots: DataFrame,
        first_try: int,
        n_tries: int,
    ) -> DataFrame:
        """Run one sampling attempt and add the ``dst`` of the first available slot drawn.

        A visit ``is_solved`` if it has a ``dst`` or if no slot is available.
        """
        claimable = slots.filter("is_claimable")
        open_until_expr = "claim"
        if solved:
            first_visitors = aggregate(
                union_by_name(*solved).filter("on_path"),
                [*self._by, "dst"],
                taker="min(walk_id)",
            )
            claimable = skew_safe_join(
                claimable, first_visitors, [*self._by, "dst"], "left"
            )
            open_until_expr = "least(claim, taker)"
        claim_bounds = aggregate(
            claimable,
            self._hub,
            last_claim="max(claim)",
            open_until=f"max({open_until_expr})",
        )
        visits_with_counts = skew_safe_join(
            visits, claim_bounds, self._hub, "left"
        ).selectExpr(
            *visits.columns,
            "nullif(IF(open_until >= walk_id, n_slots, n_free), 0) AS n_candidates",
            "(open_until < walk_id AND last_claim >= walk_id) IS TRUE AS is_guess",
        )
        tries = explode_range(
            visits_with_counts,
            f"{first_try}L",
            f"IF(n_candidates IS NULL, 1L, {n_tries}L)",
            "try_no",
        )
        slot_expr = slot_tried(
            self._settings.seed, self._by, "node", "visit_no", "n_candidates"
        )
        return aggregate(
            skew_safe_join(
                tries.selectExpr("*", f"{slot_expr} AS slot"),
                slots,
                [*self._hub, "slot"],
                "left",
            ),
            [*visits.columns, "is_guess"],
            dst="min_by(dst, IF(claim >= walk_id, try_no, NULL))",
            is_solved="count_if(n_candidates IS NULL OR claim >= walk_id) > 0",
        )
