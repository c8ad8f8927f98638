"""Next-hop candidates for covering walks: each node's outgoing edges and the last walk that may use each one.

The *claim* on a matched node is the lowest id of the walks that visit it. The node is available to walks with ids up
to its claim. Each node has a *candidate list* holding its ``own_claim`` (null if unmatched) and the ``dsts`` and
``claims`` of its edges, indexed by slot. Hubs have too many edges for one row, so theirs are stored in ``hub_slots``.

The edges are shuffled only during initialization, into two bucketed tables: the candidate lists, keyed by node, and
a reverse index (``_watchers``) from each node to the lists that reference it. After that, only deltas are shuffled.
Changed claims are joined to the reverse index, and the resulting updates are joined to the candidate lists, bucket by
bucket. Small deltas use a hash join, so the buckets do not need sorting.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, run_concurrently, spread, union_by_name
from decoytrail.operators.graph import weighted_links
from decoytrail.operators.joins import skew_safe_join, with_membership_flag
from decoytrail.operators.ordering import compute_order_statistics
from decoytrail.operators.walks import MAX_BIGINT_SQL, assign_edge_slots
from decoytrail.settings import hub_links, task_rows
from decoytrail.storage.scratch import BucketedTable, StagedTable, stage

# Updated candidate lists are kept in an overlay table and compacted once they would reach this fraction of all lists.
MAX_REVISED_FRACTION = 0.25

# Estimated number of candidate lists updated per changed walk.
CANDIDATE_LISTS_PER_CHANGE = 10


class HopCandidates:
    """Candidate lists for all vertices, with claims that are updated incrementally as the walks change.

    Args:
        edges: ``(src, dst)``.
        matched: The distinct ``node_id`` values that can be claimed.
        fixed_visits: ``(node, walk_id)`` visits that no pass can change, such as start nodes.
        by: Columns that identify independent networks.

    Attributes:
        rows: The current candidate lists. Joining on ``by`` and ``node`` does not shuffle them.
        hub_slots: ``(node, slot, dst, is_claimable)`` for each hub edge, or None if there are no hubs.
        stirred: The nodes where the last update changed availability. Only walks with ids in the range
            ``(stirred_after, stirred_until]`` are affected.
        n_stirred: The number of rows in ``stirred``.
        count: The number of candidate lists.
    """

    def __init__(
        self,
        edges: DataFrame,
        matched: DataFrame,
        fixed_visits: DataFrame,
        by: Sequence[str] = (),
    ) -> None:
        spark = edges.sparkSession
        self._by, self._node = by, [*by, "node"]
        is_hub_expr = f"n_slots > {hub_links(spark)}"
        node_stats = self._describe(edges, matched, fixed_visits)
        nodes = StagedTable(
            node_stats, n_edges="sum(n_slots)", n_hubs=f"count_if({is_hub_expr})"
        )
        self.count = nodes.count
        self._n_hubs = nodes["n_hubs"]
        self._n_rows = nodes.count + (nodes["n_edges"] or 0)

        claim_expr = f"coalesce(last_claim, {MAX_BIGINT_SQL}) AS claim"
        dst_nodes = nodes.rows.selectExpr(
            *by,
            "node AS dst",
            "n_blocks",
            "last_claim IS NOT NULL AS is_claimable",
            claim_expr,
        )
        links = skew_safe_join(
            weighted_links(edges, by), dst_nodes, [*by, "dst"]
        ).withColumnRenamed("src", "node")
        if self._n_hubs:
            links = stage(
                with_membership_flag(
                    links, nodes.rows.filter(is_hub_expr).select(*self._node), "is_hub"
                )
            )
            hub_edges = links.filter("is_hub").selectExpr(
                *by, "node AS src", "dst", "is_claimable", "weight"
            )
            self.hub_slots = stage(
                assign_edge_slots(
                    hub_edges, ["is_claimable", "dst"], by
                ).withColumnRenamed("src", "node")
            )
        else:
            links, self.hub_slots = (
                stage(links.withColumn("is_hub", F.lit(False))),
                None,
            )

        self._base, self._watchers = run_concurrently(
            spark,
            lambda: self._store(
                self._first_menus(nodes.rows, links).withColumn(
                    "is_hub", F.expr(is_hub_expr)
                )
            ),
            lambda: self._store_watchers(nodes.rows, links),
        )
        self._revised: BucketedTable | None = None
        self.rows = self._base.rows.withColumn("is_revised", F.lit(False))
        self.stirred, self.n_stirred = None, 0

    @property
    def n_buckets(self) -> int:
        """The number of buckets, which sets the parallelism of joins with the candidate lists."""
        return self._base.n_buckets

    def of(self, nodes: DataFrame, n_nodes: float = math.inf) -> DataFrame:
        """Look up candidate lists by ``node``. Duplicates are allowed; ``n_nodes`` is an upper bound on the count."""
        distinct_nodes = self._base.aggregate_alike(nodes, n="count(*)")
        return self.rows.join(
            self._base.partner(distinct_nodes, n_nodes), self._node, "left_semi"
        )

    def claimed_by(self, n_nodes: float, last_walk: int) -> int:
        """Return the first walk id by which ``n_nodes`` nodes are claimed, capped at ``last_walk``."""
        rank = math.ceil(n_nodes)
        return compute_order_statistics(
            self.rows.filter(f"own_claim < {last_walk}L"), "own_claim", [rank]
        ).get(rank, last_walk)

    def n_claimed(self, last_walk: int) -> int:
        """Count the nodes claimed by walks up to and including ``last_walk``."""
        return self.rows.filter(f"own_claim <= {last_walk}L").count()

    def revise(self, changed_walks: StagedTable, first_non_final_walk: int) -> None:
        """Update the claims for walks that changed from ``old_path`` to ``path``.

        All walks before ``first_non_final_walk`` are final. The ``n_steps`` metric of ``changed_walks`` is the total
        number of nodes on the old and new paths.
        """
        n_claim_changes = changed_walks["n_steps"] + self._n_rows // task_rows(
            self.rows.sparkSession
        )
        claim_changes = self._watchers.partner(
            self._changed_claims(changed_walks), n_claim_changes
        )
        updates = self._base.aggregate_alike(
            self._sparing_hubs(
                self._watchers.rows.join(claim_changes, self._watchers.keys)
            ),
            news="map_from_entries(collect_list(struct(dst, claim)) FILTER (WHERE NOT is_hub))",
            stirred_after="min(least(claim, old_claim))",
            stirred_until="max(greatest(claim, old_claim))",
        )
        claims_expr = "IF(news IS NULL, claims, zip_with(dsts, claims, (dst, claim) -> coalesce(news[dst], claim)))"
        candidates = self.rows.join(
            self._base.partner(updates, self._n_rows), self._node, "left"
        ).withColumns(
            {
                "own_claim": F.expr("coalesce(news[node], own_claim)"),
                "claims": F.expr(claims_expr),
            }
        )
        walk_range_cols = ["stirred_after", "stirred_until"]
        stale_tables = [self._revised] if self._revised else []
        n_revised = (
            sum(table.count for table in stale_tables)
            + CANDIDATE_LISTS_PER_CHANGE * changed_walks.count
        )
        if (
            n_revised < MAX_REVISED_FRACTION * self._base.count
            and self._base.count > task_rows(candidates.sparkSession)
        ):
            revised = candidates.filter("is_revised OR news IS NOT NULL")
            revised = revised.select(
                *self._node, "own_claim", "claims", *walk_range_cols
            )
            n_claims_expr = "coalesce(sum(size(claims) + 1), 0)"
            self._revised = new_table = self._store(
                revised, n_stirred="count(stirred_after)", n_claims=n_claims_expr
            )
            self.rows = self._overlaid(
                self._base.rows.drop(*walk_range_cols), new_table
            )
        else:
            # Prune the edges of nodes claimed by a final walk, since no walk will traverse them again.
            pruned_cols = {
                name: F.expr(
                    f"IF(own_claim < {first_non_final_walk}L, array(), {name})"
                )
                for name in ("dsts", "claims")
            }
            new_table = self._store(
                candidates.withColumns(pruned_cols).drop("news", "is_revised"),
                n_stirred="count(stirred_after)",
            )
            stale_tables.append(self._base)
            self._base, self._revised = new_table, None
            self.rows = new_table.rows.drop(*walk_range_cols).withColumn(
                "is_revised", F.lit(False)
            )
        self.stirred = new_table.rows.filter("stirred_after IS NOT NULL").select(
            *self._node, *walk_range_cols
        )
        self.n_stirred = new_table["n_stirred"]
        for table in stale_tables:
            table.discard()

    def _changed_claims(self, changed_walks: StagedTable) -> DataFrame:
        """Return each ``dst`` whose ``claim`` differs from its ``old_claim``, once per reverse index ``block``.

        All walks blocked by a claim have since been recomputed. When the claiming walk leaves a node, only fixed
        visits and newly arriving walks can claim it, so there is no need to track every visitor.
        """
        removed_expr = "explode(array_except(old_path, path))"
        added_expr = "explode(array_except(path, old_path))"
        visit_changes = union_by_name(
            changed_walks.rows.selectExpr(
                *self._by, f"{removed_expr} AS node", "walk_id AS leaving"
            ),
            changed_walks.rows.selectExpr(
                *self._by, f"{added_expr} AS node", "walk_id AS arriving"
            ),
        )
        affected_nodes = self._base.aggregate_alike(
            visit_changes, leaving="min(leaving)", arriving="min(arriving)"
        )
        claim_expr = (
            "least(IF(leaving = own_claim, last_claim, own_claim), arriving) AS claim"
        )
        return (
            self.rows.join(
                self._base.partner(affected_nodes, changed_walks["n_steps"]), self._node
            )
            .selectExpr(
                *self._by,
                "node AS dst",
                "own_claim AS old_claim",
                claim_expr,
                "n_blocks",
            )
            .filter("claim != old_claim")
            .selectExpr("*", "explode(sequence(0L, n_blocks - 1)) AS block")
        )

    def _sparing_hubs(self, updates: DataFrame) -> DataFrame:
        """Drop updates to a matched hub that do not change edge availability for the walk that claims it.

        The claim on at least one of a hub's destinations changes in nearly every pass. Walks that have just reached
        the hub are recomputed anyway.
        """
        if not self._n_hubs or self._n_hubs > task_rows(updates.sparkSession):
            return updates
        hub_claims = self.rows.filter("is_hub").selectExpr(
            *self._node, "is_hub", "own_claim AS holder"
        )
        joined = updates.join(F.broadcast(hub_claims), [*self._node, "is_hub"], "left")
        return joined.filter(
            "holder IS NULL OR (claim >= holder) != (old_claim >= holder)"
        )

    def _overlaid(self, base: DataFrame, revised: BucketedTable) -> DataFrame:
        updates = revised.rows.selectExpr(
            *self._node, "struct(own_claim, claims) AS newer"
        )
        updates = self._base.partner(updates, revised["n_claims"])
        columns = {
            name: F.coalesce(f"newer.{name}", name) for name in ("own_claim", "claims")
        }
        merged = base.join(updates, self._node, "left").withColumns(
            columns | {"is_revised": F.isnotnull("newer")}
        )
        return merged.drop("newer")

    def _describe(
        self, edges: DataFrame, matched: DataFrame, fixed_visits: DataFrame
    ) -> DataFrame:
        """Compute each vertex's out-degree (``n_slots``), reverse index ``n_blocks`` and maximum ``last_claim``."""
        node_records = union_by_name(
            edges.selectExpr(
                *self._by, "stack(2, src, true, dst, false) AS (node, is_outgoing)"
            ),
            matched.selectExpr(*self._by, "node_id AS node", "true AS is_matched"),
            fixed_visits,
        )
        return aggregate(
            node_records,
            self._node,
            n_slots="count_if(is_outgoing)",
            n_blocks=f"count_if(NOT is_outgoing) DIV {task_rows(edges.sparkSession)} + 1",
            last_claim=f"IF(any(is_matched), coalesce(min(walk_id), {MAX_BIGINT_SQL}), NULL)",
        )

    def _first_menus(self, nodes: DataFrame, links: DataFrame) -> DataFrame:
        adjacency_lists = BucketedTable.aggregate_for(
            union_by_name(nodes, links.drop("n_blocks")),
            self._node,
            self._n_rows,
            **{name: f"max({name})" for name in ("n_slots", "n_blocks", "last_claim")},
            n_free="sum(IF(NOT is_claimable, weight, 0))",
            links="sort_array(collect_list(struct(is_claimable, dst, claim, weight)) FILTER (WHERE NOT is_hub))",
        )
        dsts_expr, claims_expr = (
            f"flatten(transform(links, l -> array_repeat(l.{field}, int(l.weight))))"
            for field in ("dst", "claim")
        )
        columns = {
            "dsts": F.expr(dsts_expr),
            "claims": F.expr(claims_expr),
            "own_claim": F.col("last_claim"),
        }
        return adjacency_lists.withColumns(columns).drop("links")

    def _store(self, candidates: DataFrame, **metrics: str) -> BucketedTable:
        return BucketedTable(candidates, self._node, self._n_rows, **metrics)

    def _store_watchers(self, nodes: DataFrame, links: DataFrame) -> BucketedTable:
        """Write the reverse index, which maps each matched node to itself and to every node that links to it.

        Entries for nodes with a high in-degree are salted across several blocks.
        """
        reverse_index = union_by_name(
            links.filter("is_claimable AND node != dst"),
            nodes.filter("last_claim IS NOT NULL").selectExpr(
                "*", "node AS dst", "false AS is_hub"
            ),
        ).selectExpr(
            *self._node, "is_hub", "dst", "pmod(xxhash64(node), n_blocks) AS block"
        )
        bucket_keys = [*self._by, "dst", "block"]
        return BucketedTable(
            spread(reverse_index, self._n_rows, bucket_keys), bucket_keys, self._n_rows
        )
