"""Sample sources according to target weights and arrange the mix in shuffled shards, using only DataFrame functions.

Each source is read as a stream of its documents, reshuffled for every epoch, until its target is met. The stream is
split into blocks of equal word count, giving the source an exact block quota. A splitting tree distributes the quotas
across shards, each shard takes a contiguous range of every source's permuted blocks, and documents are shuffled
within each shard. A document is repeated only after every other document in its source has been sampled.

Each block range corresponds to a range of random sort keys (``turn``), which a row can compute for itself. The range
boundaries are therefore enough to route each text directly to its shards, without joining against the draws.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decoytrail.frames import aggregate
from decoytrail.llm.corpus import fetch_rows, row_key
from decoytrail.llm.splitting_tree import split_quotas
from decoytrail.operators.joins import skew_safe_join
from decoytrail.operators.ordering import OrderedGroups, with_row_index
from decoytrail.settings import SEED, get_max_narrow_rows
from decoytrail.storage.scratch import StagedTable, stage, tidy

# Document size is measured in words, defined as runs of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bounds the sources table, which is broadcast and also stored in a single row at the root of the splitting tree.
MAX_SOURCES = 100_000


@dataclass(frozen=True)
class MixSettings:
    """Size and shard layout settings for a mix.

    Attributes:
        budget: Word count of the mix, as a multiple of the corpus word count.
        max_epochs: Maximum contribution of a source, as a multiple of its size. Any shortfall goes to other sources.
        block_words: Words per block, the unit in which sources are assigned to shards.
        shard_blocks: Maximum number of blocks per shard.
        min_shards: Minimum number of shards, provided there are at least that many blocks.
        seed: Random seed. Sampling is deterministic regardless of input order and partitioning.
    """

    budget: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 8192
    shard_blocks: int = 1024
    min_shards: int = 32
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            min(self.budget, self.max_epochs) < 0
            or min(self.block_words, self.shard_blocks, self.min_shards) < 1
        ):
            raise ValueError(
                "budget and max_epochs must not be negative, and blocks and shards must not be empty"
            )


DEFAULT_SETTINGS = MixSettings()


class MixPlan(NamedTuple):
    """The sampling plan for a mix, without document text.

    Attributes:
        documents: Each document's ``row_key``, ``source`` and ``size``, its source's ``source_size`` and ``target`` in
            words, and ``n_rows``, the number of input rows containing the document.
        draws: ``row_key``, ``source_no``, ``size``, ``epoch``, ``shard`` and ``place`` for each sampled occurrence of a
            document. ``place`` is the ascending sort key within the shard.
        sources: Lookup table from ``source_no`` to ``name``.
    """

    documents: DataFrame
    draws: DataFrame
    sources: DataFrame


@tidy
def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = DEFAULT_SETTINGS
) -> MixPlan:
    """Plan how often and where each document appears in the mix, given ``weights`` with ``source`` and ``weight`` columns.

    Documents are never split, so a source can miss its target by up to half a document. A null source is treated as a
    regular source. Sources without a positive weight are not sampled, and multiple weights for a source are summed.
    Null, empty or blank text has size 0 and is never sampled. Rows with the same id, source and text count as one
    document. Empty input gives an empty plan.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    row_sizes = docs.select(row_key("source"), "source", word_count.alias("size"))
    doc_sizes = stage(aggregate(row_sizes, row_sizes.columns, n_rows="count(*)"))
    sources = StagedTable(
        _allocate_source_targets(doc_sizes, weights, settings),
        total_blocks="coalesce(sum(n_blocks), 0)",
    )
    documents = doc_sizes.join(F.broadcast(sources.rows), F.expr("source <=> name"))

    n_blocks = sources["total_blocks"]
    n_shards = max(
        math.ceil(n_blocks / settings.shard_blocks),
        min(settings.min_shards, n_blocks),
        1,
    )
    block_ranges = split_quotas(
        sources.rows, sources.count, n_blocks, n_shards, settings.seed
    )
    blocks = block_ranges.selectExpr(
        "source_no", "explode(sequence(first, first + count - 1)) AS block", "shard"
    )
    draws = _build_source_streams(documents, settings).join(
        blocks, ["source_no", "block"]
    )
    return MixPlan(
        documents.select(
            "row_key", "source", "size", "source_size", "target", "n_rows"
        ),
        draws.selectExpr(
            "row_key",
            "source_no",
            "size",
            "epoch",
            "shard",
            _random_column_sql("place", settings.seed),
        ),
        sources.rows.select("name", "source_no"),
    )


@tidy
def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = DEFAULT_SETTINGS,
    layout_names: tuple[str, str] | None = None,
) -> DataFrame:
    """Return each row of ``docs`` as often as ``plan_mix`` samples it, preserving all columns regardless of their names.

    Each partition contains whole shards in shuffled order, ready to write. If ``layout_names`` is given, each row's
    shard and its sort key within the shard are added as two columns with those names.

    Texts are shuffled once, to their shards. If there are duplicate rows or too many ranges to broadcast, the texts
    are first joined to the draws, which adds a shuffle but gives the same result.
    """
    layout_cols = [
        F.col(col_name).alias(alias)
        for col_name, alias in zip(("shard", "place"), layout_names or (), strict=False)
    ]
    plan = plan_mix(docs, weights, settings)
    routes = (
        _build_shard_routes(plan.draws, settings.seed)
        if plan.documents.filter("n_rows > 1").isEmpty()
        else None
    )
    if routes and routes.count <= get_max_narrow_rows(docs.sparkSession):
        sampled = _route_to_shards(docs, plan.sources, routes.rows, settings.seed)
    else:
        sampled = fetch_rows(docs, plan.draws, row_key("source"))
    return (
        sampled.repartition("shard")
        .sortWithinPartitions("shard", "place")
        .select("row.*", *layout_cols)
    )


def assign_cyclic_weights(docs: DataFrame, pattern: list[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources sorted by code point and nulls last."""
    sources = with_row_index(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")], "position"
    )
    return sources.select(
        "source",
        F.lit(pattern)[(F.col("position") % len(pattern)).cast("int")].alias("weight"),
    )


def _allocate_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap (water-filling).

    Sources are sorted by the order in which they reach their caps. Assuming that all preceding sources are saturated,
    the remaining budget gives a rate in words per unit of weight. This rate increases while the assumption holds and
    decreases afterwards, so its maximum is the correct rate.
    """
    source_sizes = aggregate(
        doc_sizes, [F.col("source").alias("name")], source_size="sum(size)"
    )
    totals = StagedTable(source_sizes, words="sum(source_size)")
    if totals.count > MAX_SOURCES:
        raise ValueError(
            f"a mix takes at most {MAX_SOURCES} sources; group the {totals.count} sources first"
        )
    source_weights = aggregate(
        weights.select("source", "weight").filter("weight > 0"),
        ["source"],
        weight="sum(double(weight))",
    )
    sources = totals.rows.join(
        source_weights, F.expr("source <=> name"), "left"
    ).fillna({"weight": 0.0})
    weight = F.col("weight")
    cap = F.col("source_size") * float(settings.max_epochs)
    saturation_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "name"
    )
    allocated_words = F.coalesce(
        F.sum(cap).over(saturation_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy(F.try_divide(cap, weight).desc_nulls_first(), F.desc("name"))
    )
    rate = F.try_divide(
        settings.budget * (totals["words"] or 0) - allocated_words, remaining_weight
    )
    target = F.least(
        cap, weight * F.coalesce(F.max("rate").over(Window.partitionBy()), F.lit(0.0))
    )
    return (
        sources.withColumns(
            {"rate": rate, "source_no": F.row_number().over(saturation_window)}
        )
        .select("name", "source_no", "source_size", target.alias("target"))
        .withColumn("n_blocks", F.ceil(F.col("target") / settings.block_words))
    )


def _build_source_streams(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the document occurrences whose midpoint is within their source's target, each with its starting block."""
    occurrences = documents.filter("size > 0 AND target > 0").selectExpr(
        "row_key",
        "size",
        "source_no",
        "target",
        "explode(sequence(0, int(ceil(target / source_size)) - 1)) AS epoch",
    )
    with_sort_key = occurrences.selectExpr(
        "*", _random_column_sql("turn", settings.seed)
    )
    streams = OrderedGroups.of(
        with_sort_key, ["source_no"], ["epoch", "turn", "row_key"]
    ).with_sum_before("before", "size")
    sampled = streams.rows.filter("before + size / 2 <= target")
    return sampled.selectExpr(
        "row_key",
        "size",
        "epoch",
        "source_no",
        f"before DIV {settings.block_words} AS block",
    )


def _random_column_sql(col_name: str, seed: int) -> str:
    """Return the SQL expression for ``col_name``, a deterministic pseudorandom integer per document and epoch."""
    return f"xxhash64({seed}, '{col_name}', epoch, row_key) AS {col_name}"


def _build_shard_routes(draws: DataFrame, seed: int) -> StagedTable:
    """Build a routing table of the ``first`` and ``last`` sort key for each source, ``epoch`` and ``shard``.

    Right-shifting by ``shift`` bits divides an epoch's sort keys into about as many bins as it has ranges. Each range
    is exploded into one row per bin (``cell``) that it overlaps, so the range lookup can use an equi-join.
    """
    ranked_draws = draws.selectExpr(
        "*", f"struct({_random_column_sql('turn', seed)}, row_key) AS rank"
    )
    key_ranges = stage(
        aggregate(
            ranked_draws,
            ["source_no", "epoch", "shard"],
            first="min(rank)",
            last="max(rank)",
        )
    )
    epoch_shifts = aggregate(
        key_ranges,
        ["source_no", "epoch"],
        shift="int(least(log2((double(max(last.turn)) - min(first.turn)) / count(*) + 1), 63))",
    )
    bin_sql = "explode(sequence(shiftright(first.turn, shift), shiftright(last.turn, shift))) AS cell"
    return StagedTable(
        skew_safe_join(key_ranges, epoch_shifts, ["source_no", "epoch"]).selectExpr(
            "*", bin_sql
        )
    )


def _route_to_shards(
    docs: DataFrame, sources: DataFrame, routes: DataFrame, seed: int
) -> DataFrame:
    """Return each sampled ``row`` with its ``shard`` and ``place``, without a shuffle. Check the size of ``routes`` first."""
    keyed_docs = docs.filter(F.col("text").rlike(WORD_PATTERN)).select(
        row_key("source"), "source", F.struct("*").alias("row")
    )
    epoch_shifts = (
        routes.select("source_no", "epoch", "shift")
        .distinct()
        .join(F.broadcast(sources), "source_no")
    )
    return (
        keyed_docs.join(F.broadcast(epoch_shifts), F.expr("source <=> name"))
        .selectExpr(
            "*", _random_column_sql("turn", seed), _random_column_sql("place", seed)
        )
        .withColumn("cell", F.expr("shiftright(turn, shift)"))
        .join(F.broadcast(routes.drop("shift")), ["source_no", "epoch", "cell"])
        .filter("struct(turn, row_key) >= first AND struct(turn, row_key) <= last")
    )
