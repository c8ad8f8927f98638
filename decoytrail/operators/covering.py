"""Ordered random walks that never move to a matched node already visited by an earlier walk.

The rule is sequential, but its result is the unique fixed point of a parallel pass: record the lowest walk id on each
node (its *claim*), then recompute the walks, each avoiding the nodes claimed by lower ids. Hops are sampled so that
they rarely change when claims do (see ``tries``), which keeps the number of passes logarithmic in the number of walks.

Passes are incremental and shuffle only what the previous pass changed. Changed paths update claims, updated claims
invalidate the hop candidates of the nodes that link to them (see ``menus``), and only the affected walks are
recomputed. Paths are never rewritten: each pass appends to a change log.

Starts are admitted in batches of increasing size. The first, small batch claims the most visited matched nodes before
many walks can contend for them, and predicts which unmatched nodes will be hot keys. A batch that the coverage target
may not need is deferred until all earlier ones have converged or clearly fall short, so normally no walk is computed
beyond the batch that reaches the target.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import (
    aggregate,
    coalesce_by_row_count,
    few_tasks,
    run_concurrently,
    spread,
    union_by_name,
)
from decoytrail.operators.bloom import join_small_table
from decoytrail.operators.graph import HOPS_PER_PLAN
from decoytrail.operators.hubs import HubHopSampler
from decoytrail.operators.joins import prefer_shuffled_hash_join
from decoytrail.operators.menus import HopCandidates
from decoytrail.operators.tries import build_next_hop_sql
from decoytrail.operators.walks import MAX_BIGINT_SQL
from decoytrail.settings import DEFAULT_SETTINGS, AuditSettings, task_rows
from decoytrail.storage.scratch import (
    StagedTable,
    read_staged_tables,
    scratch_scope,
    stage,
    tidy,
)

log = logging.getLogger(__name__)

# The first batch of walks fits in one task. Each later batch multiplies the number of admitted walks by this factor.
RANGE_GROWTH_FACTOR = 8

# The first segment of a pass has one hop. Each later segment is this many hops longer than the previous one.
SEGMENT_GROWTH_FACTOR = 2

# Per-node columns needed to compute a hop.
ADJACENCY_COLUMNS = [
    "node",
    "n_slots",
    "n_free",
    "is_hub",
    "own_claim",
    "dsts",
    "claims",
    "open_until",
]
OPEN_UNTIL_SQL = "array_max(slice(claims, int(least(n_free, size(claims))) + 1, size(claims))) AS open_until"

PATH_WITH_NEXT_SQL = "IF(next IS NULL, path, concat(path, array(next)))"


@tidy
def covering_walks(
    edges: DataFrame,
    starts: DataFrame,
    matched: DataFrame,
    settings: AuditSettings = DEFAULT_SETTINGS,
    *,
    visited: DataFrame | None = None,
    enough: float = math.inf,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run one walk per start, as if sequentially, and return ``(start_id, walk_id, path)``.

    A walk whose start is already claimed has a single node. Walks may revisit their own nodes, and any number of walks
    may cross an unmatched node. Results depend only on the seed, not on size limits or partitioning.

    Args:
        edges: ``(src, dst)``.
        starts: ``(start_id, walk_id)``; lower walk ids run first.
        matched: A staged table of the distinct ``node_id`` values that a walk claims by visiting them.
        settings: Provides the walk length and the seed.
        visited: ``(node_id, first_walk)`` from previously run walks.
        enough: Coverage target. The result may end with the batch in which this many matched nodes are claimed,
            including those in ``visited``.
        by: Integer columns that identify independent networks.
    """
    staged_starts, n_visited, n_edges = run_concurrently(
        edges.sparkSession,
        lambda: StagedTable(
            starts.select(*by, "start_id", "walk_id"),
            first="min(walk_id)",
            last="max(walk_id)",
        ),
        lambda: 0 if visited is None else visited.count(),
        edges.count,
    )
    fixed_visits = staged_starts.rows.selectExpr(*by, "start_id AS node", "walk_id")
    if visited is not None:
        fixed_visits = union_by_name(
            fixed_visits,
            visited.selectExpr(*by, "node_id AS node", "first_walk AS walk_id"),
        )
    with few_tasks(edges.sparkSession, staged_starts.count + n_visited + n_edges):
        candidates = HopCandidates(edges, matched, fixed_visits, by)
        state = WalkState(
            staged_starts.rows, staged_starts["first"] or 0, candidates, settings, by
        )
        max_walk_id = (
            staged_starts["last"]
            if staged_starts.count and n_visited < enough
            else state.last
        )
        while state.last < max_walk_id or not state.are_final:
            if state.are_final and enough < math.inf:
                # Each start is claimed by its own walk at the latest, so the current claims bound the walks needed.
                max_walk_id = candidates.claimed_by(enough, max_walk_id)
            max_claimed = n_visited + state.n_admitted * settings.max_walk_length
            if state.last < max_walk_id and (
                state.are_final or max_claimed < enough or state.fall_short_of(enough)
            ):
                batch_size = max(
                    task_rows(edges.sparkSession),
                    (RANGE_GROWTH_FACTOR - 1) * state.n_admitted,
                )
                state.run_pass(admit_until=min(state.last + batch_size, max_walk_id))
            elif not state.are_final:
                state.run_pass(admit_until=state.last)
    return stage(coalesce_by_row_count(state.paths(), staged_starts.count))


class WalkState:
    """State of the admitted walks, stored as their starts plus a log of the path changes from each pass.

    Attributes:
        last: The highest ``walk_id`` admitted so far.
        are_final: Whether the walks have converged, i.e. the last pass changed nothing.
    """

    def __init__(
        self,
        starts: DataFrame,
        first: int,
        candidates: HopCandidates,
        settings: AuditSettings,
        by: Sequence[str],
    ) -> None:
        self._starts = starts.selectExpr("*", "array(start_id) AS path")
        self._first = self._first_unsettled = first
        self._menus = candidates
        self._settings = settings
        self._by = by
        self._walk = [*by, "start_id", "walk_id"]
        self._changes: list[StagedTable] = []
        self._busy_nodes: StagedTable | None = None
        self.last, self.are_final = first - 1, True

    @property
    def n_admitted(self) -> int:
        """Upper bound on the number of admitted walks in any one network."""
        return self.last - self._first + 1

    def fall_short_of(self, n_nodes: float) -> bool:
        """Return whether the claimed nodes plus the nodes changed by the last pass total fewer than ``n_nodes``."""
        n_moved = self._changes[-1]["n_moved"]
        return (
            n_moved < n_nodes and self._menus.n_claimed(self.last) + n_moved < n_nodes
        )

    def paths(self) -> DataFrame:
        """Return the latest path of each admitted walk."""
        versions = self._starts.filter(f"walk_id <= {self.last}L").withColumn(
            "pass_no", F.lit(0)
        )
        if self._changes:
            versions = union_by_name(versions, read_staged_tables(self._changes))
        return aggregate(versions, self._walk, path="max_by(path, pass_no)")

    def run_pass(self, admit_until: int) -> None:
        """Recompute invalidated walks, run new walks up to ``admit_until``, and update the hop candidates."""
        batches = [] if self.are_final else [self._disturbed()]
        if admit_until > self.last:
            batches.append(
                self._starts.filter(
                    f"walk_id > {self.last}L AND walk_id <= {admit_until}L"
                )
            )
            self._busy_nodes = (
                self._find_busy_nodes(admit_until - self._first + 1)
                if self.n_admitted
                else None
            )
            self.last = admit_until
        with scratch_scope() as scope, prefer_shuffled_hash_join(
            self._starts.sparkSession
        ):
            changes = StagedTable(
                self._redone(union_by_name(*batches)),
                first="min(walk_id)",
                n_pending="count_if(is_pending)",
                n_steps="sum(size(path) + size(old_path))",
                n_moved="sum(size(array_union(path, old_path)) - size(array_intersect(path, old_path)))",
            )
            scope.keep(changes)
        self._changes.append(changes)
        self.are_final = not changes.count
        self._first_unsettled = self.last + 1 if self.are_final else changes["first"]
        log.info(
            "pass %d changed %d of the walks up to number %d",
            len(self._changes),
            changes.count,
            self.last,
        )
        if changes.count:
            self._menus.revise(changes, self._first_unsettled)

    def _redone(self, walks: DataFrame) -> DataFrame:
        """Recompute ``walks`` and return those whose ``path`` changed or whose hop out of a hub is still pending."""
        walks = walks.selectExpr("*", "path AS old_path", "false AS is_pending")
        busy = None
        rows_per_task = task_rows(walks.sparkSession)
        is_large = self._menus.count > rows_per_task
        has_hubs = self._menus.hub_slots is not None
        if is_large or has_hubs:
            staged = StagedTable(walks)
            walks = (
                HubHopSampler(self._menus, self._settings, self._by).with_hops(
                    staged.rows
                )
                if has_hubs
                else staged.rows
            )
        if (
            is_large
            and staged.count > rows_per_task
            and self._busy_nodes
            and self._busy_nodes.count
        ):
            busy = stage(self._menus.of(self._busy_nodes.rows, self._busy_nodes.count))
        if is_large:
            recomputed = recompute_walks_in_segments(
                walks, staged.count, self._menus.rows, self._settings, self._by, busy
            )
        else:
            recomputed = recompute_walks(
                walks, self._menus.rows, self._settings, self._by, busy
            )
        return recomputed.selectExpr(
            *self._walk,
            "old_path",
            f"{len(self._changes) + 1} AS pass_no",
            # A plain filter would be pushed down below the last hop, which would then be evaluated twice.
            "inline(filter(array(struct(path, is_pending)), new -> new.is_pending OR new.path != old_path))",
        )

    def _visits(self) -> DataFrame:
        """Explode every path version by ``node``. ``sign`` sums to 1 for a walk's latest path and to 0 for the rest."""
        versions = self._starts.filter(f"walk_id <= {self.last}L").withColumn(
            "sign", F.lit(1)
        )
        deltas = read_staged_tables(self._changes).selectExpr(
            *self._walk, "stack(2, path, 1, old_path, -1) AS (path, sign)"
        )
        return union_by_name(versions, deltas).selectExpr("*", "explode(path) AS node")

    def _disturbed(self) -> DataFrame:
        """Return the latest path of each walk for which a node on or adjacent to that path changed availability."""
        visits = self._visits().filter(f"walk_id >= {self._first_unsettled}L")
        invalidated = join_small_table(
            visits, self._menus.stirred, self._menus.n_stirred, [*self._by, "node"]
        )
        affected = invalidated.filter(
            "walk_id > stirred_after AND walk_id <= stirred_until"
        )
        if self._changes[-1]["n_pending"]:
            affected = union_by_name(
                affected,
                self._changes[-1]
                .rows.filter("is_pending")
                .withColumn("sign", F.lit(1)),
            )
        affected = spread(
            affected, self._menus.n_stirred * self._settings.max_walk_length, self._walk
        )
        return (
            aggregate(affected, [*self._walk, "path"], total="sum(sign)")
            .filter("total > 0")
            .drop("total")
        )

    def _find_busy_nodes(self, n_walks: int) -> StagedTable:
        """Find the hot nodes whose visit count, extrapolated to ``n_walks`` walks, would overload a bucket."""
        max_visits = max(
            task_rows(self._starts.sparkSession), n_walks / self._menus.n_buckets
        )
        visit_counts = aggregate(
            self._visits(), [*self._by, "node"], n_visits="sum(sign)"
        )
        return StagedTable(
            visit_counts.filter(
                f"n_visits > {max_visits * self.n_admitted / n_walks}D"
            ).drop("n_visits")
        )


def recompute_walks(
    walks: DataFrame,
    adjacency: DataFrame,
    settings: AuditSettings,
    by: Sequence[str] = (),
    busy: DataFrame | None = None,
) -> DataFrame:
    """Compute each walk's ``path`` from ``start_id`` under the claims in ``adjacency``, with one join per hop.

    Adaptive query execution cannot split a skewed bucket. Walks at a hot node therefore read its adjacency row from
    the small table ``busy`` instead of being shuffled to that node's bucket.
    """
    stepper = WalkStepper(adjacency, settings.seed, by, busy)
    return stepper.finish(
        stepper.take(stepper.begin(walks), settings.max_walk_length - 1)
    )


def recompute_walks_in_segments(
    walks: DataFrame,
    n_walks: int,
    adjacency: DataFrame,
    settings: AuditSettings,
    by: Sequence[str] = (),
    busy: DataFrame | None = None,
) -> DataFrame:
    """Like ``recompute_walks``, for ``n_walks`` staged walks on a large network where every vertex is in ``adjacency``.

    Most walks end early, so hops run in a few segments of increasing length and finished walks are set aside after
    each. Once the active walks fit in one task they are broadcast, so a hop needs no shuffle and unpacks only the
    adjacency rows of the walks' current nodes.
    """
    stepper = WalkStepper(adjacency, settings.seed, by, busy)
    walks = stepper.begin(walks)
    finished = []
    remaining_hops = settings.max_walk_length - 1
    segment_length = 1
    while remaining_hops:
        use_broadcast = n_walks <= task_rows(walks.sparkSession)
        segment_length = (
            remaining_hops if use_broadcast else min(segment_length, remaining_hops)
        )
        finished.append(walks.filter("next IS NULL"))
        walks = stepper.take(
            walks.filter("next IS NOT NULL"), segment_length, use_broadcast
        )
        remaining_hops = remaining_hops - segment_length
        segment_length = segment_length + SEGMENT_GROWTH_FACTOR
        if remaining_hops:
            staged = StagedTable(walks, n_under_way="count(next)")
            walks = staged.rows
            n_walks = staged["n_under_way"]
    return stepper.finish(union_by_name(walks, *finished))


class WalkStepper:
    """Advances walks by joining them to the adjacency table.

    Each walk has its ``path`` so far and its ``next`` node, which is null once the walk has ended.
    """

    def __init__(
        self, adjacency: DataFrame, seed: int, by: Sequence[str], busy: DataFrame | None
    ) -> None:
        columns = [
            *ADJACENCY_COLUMNS[:-1],
            OPEN_UNTIL_SQL,
            *(f"{name} AS menu_{name}" for name in by),
        ]
        self._menus = adjacency.selectExpr(*columns)
        self._seed = seed
        self._by = by
        self._busy = None
        if busy is not None:
            self._busy = busy.selectExpr(*columns).toDF(
                *(f"busy_{name}" for name in self._menus.columns)
            )

    @staticmethod
    def begin(walks: DataFrame) -> DataFrame:
        """Initialize each walk with an empty ``path`` and its start node as ``next``."""
        return walks.drop("path").selectExpr(
            "*", "array_repeat(0L, 0) AS path", "start_id AS next"
        )

    @staticmethod
    def finish(walks: DataFrame) -> DataFrame:
        """Append each walk's ``next`` node, if any, to its ``path`` and drop the column."""
        return walks.withColumn("path", F.expr(PATH_WITH_NEXT_SQL)).drop("next")

    def take(
        self, walks: DataFrame, n_hops: int, use_broadcast: bool = False
    ) -> DataFrame:
        """Advance the walks by ``n_hops``, with one join per hop. Broadcast the walks if ``use_broadcast`` is set."""
        can_advance_sql = (
            f"next = node AND coalesce(own_claim, {MAX_BIGINT_SQL}) >= walk_id"
        )
        next_hop_sql = build_next_hop_sql(self._seed, self._by)
        projection = {name: name for name in walks.columns} | {
            "path": PATH_WITH_NEXT_SQL
        }
        if HubHopSampler.COLUMN in projection:
            next_hop_sql = f"IF(is_hub, {HubHopSampler.NEXT_NODE}, {next_hop_sql})"
            projection["is_pending"] = (
                f"is_pending OR ({can_advance_sql} AND {HubHopSampler.IS_PENDING}) IS TRUE"
            )
        projection["next"] = f"IF({can_advance_sql}, {next_hop_sql}, NULL)"
        for step in range(1, n_hops + 1):
            walks = (
                self._broadcast_to_menus(walks)
                if use_broadcast
                else self._sent_to_menus(walks)
            )
            walks = walks.selectExpr(
                *(
                    f"{sql} AS {name}" if sql != name else name
                    for name, sql in projection.items()
                )
            )
            if step % HOPS_PER_PLAN == 0:
                walks = stage(walks)
        return walks

    def _broadcast_to_menus(self, walks: DataFrame) -> DataFrame:
        # The preserved side of an outer join cannot be broadcast, so keep finished walks by joining them on their start.
        return self._menus.join(
            F.broadcast(walks), self._is_at("coalesce(next, start_id)")
        )

    def _sent_to_menus(self, walks: DataFrame) -> DataFrame:
        def join_adjacency(
            df: DataFrame, adjacency: DataFrame, prefix: str, node_sql: str
        ) -> DataFrame:
            # Salt the null join keys of walks that need no adjacency row, so they do not all land in one task.
            return df.join(
                adjacency,
                self._is_at(f"coalesce({node_sql}, xxhash64(walk_id))", prefix),
                "left",
            )

        if self._busy is None:
            return join_adjacency(walks, self._menus, "", "next")
        walks = join_adjacency(walks, self._busy, "busy_", "next")
        walks = join_adjacency(
            walks, self._menus, "", "IF(busy_node IS NULL, next, NULL)"
        )
        return walks.withColumns(
            {name: F.coalesce(f"busy_{name}", name) for name in ADJACENCY_COLUMNS}
        )

    def _is_at(self, node_sql: str, prefix: str = "") -> Column:
        return F.expr(
            " AND ".join(
                [
                    f"{prefix}node = {node_sql}",
                    *(f"{key} = {prefix}menu_{key}" for key in self._by),
                ]
            )
        )
