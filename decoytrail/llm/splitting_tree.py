"""Allocate blocks from multiple sources to shards as a global random shuffle would, using only block counts.

Each tree node is a range of shards with a block quota per source. Its left child has a fixed capacity, which is split
across sources by a multivariate hypergeometric draw; the right child gets the remainder. Each level is a SQL
projection over its nodes, so no block data is read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoytrail.functions.draws import draw, uniform

# Number of tree levels between repartitions of the nodes.
LEVELS_PER_SHUFFLE = 6

# Sequential sampling copies the accumulated shares for every source, so above this many, sources are bundled first.
SOURCES_PER_BUNDLE = 256


def hypergeometric_sql(
    population: str, successes: str, sample_size: str, seed: int, *key_exprs: str
) -> str:
    """Build SQL that samples the number of successes in ``sample_size`` draws without replacement from ``population``.

    Uses the Gumbel-max trick: iterate over the support, update the log-probability by the ratio of consecutive terms,
    and keep the value with the highest log-probability plus Gumbel noise. By Hoeffding's bound, values more than
    ``5 * sqrt(min(successes, sample_size))`` from the mean have a total probability below 1e-21. They are skipped,
    since a 64-bit draw cannot distinguish that from zero.
    """
    mean = f"double({successes}) * {sample_size} / {population}"
    max_deviation = f"5 * sqrt(least({successes}, {sample_size}))"
    lower_bound = f"greatest(0L, {sample_size} + {successes} - {population}, floor({mean} - {max_deviation}))"
    upper_bound = f"least({successes}, {sample_size}, ceil({mean} + {max_deviation}))"
    pmf_ratio = f"double({successes} - k) * ({sample_size} - k) / (k + 1) / ({population} - {successes} - {sample_size} + k + 1)"
    gumbel_noise = f"-ln(-ln({uniform(draw(seed, 'split', *key_exprs, 'k'))}))"
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        named_struct('log_p', 0D, 'best', named_struct('height', double('-inf'), 'value', 0L)),
        (walk, k) -> named_struct(
            'log_p', walk.log_p + ln({pmf_ratio}),
            'best', greatest(walk.best, named_struct('height', walk.log_p + {gumbel_noise}, 'value', k))),
        walk -> walk.best.value)"""


def split_quotas(
    quotas: DataFrame, n_sources: int, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Assign each shard a contiguous block range ``(shard, source_no, first, count)`` from each source it samples.

    ``quotas`` has one ``(source_no, n_blocks)`` row per source. ``n_sources`` is the number of sources, which must be
    bounded, and ``n_blocks`` is the total block count. A source's ranges cover its blocks exactly once, and shard sizes
    differ by at most one block.
    """
    block_range = "struct(source_no, 0L AS first, bigint(n_blocks) AS count)"
    nodes = quotas.filter("n_blocks > 0").agg(
        F.expr(f"sort_array(collect_list({block_range})) AS quotas")
    )
    nodes = nodes.selectExpr("0L AS low", f"{n_shards}L AS high", "quotas")
    for level in range((n_shards - 1).bit_length()):
        if level and level % LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition("low")
        nodes = _bisect_nodes(nodes, n_sources, n_blocks, n_shards, seed)
    return nodes.selectExpr("low AS shard", "inline(quotas)")


def _left_shares_sql(quotas: str, n_blocks: str, n_going_left: str, seed: int) -> str:
    """Build SQL that samples the left child's share of each quota in turn, given the remaining blocks and capacity."""
    left_share = hypergeometric_sql(
        "urn.rest", "quota.count", "urn.free", seed, "low", "high", "quota.source_no"
    )
    return f"""aggregate(
        {quotas},
        named_struct('rest', {n_blocks}, 'free', {n_going_left}, 'shares', array_repeat(0L, 0)),
        (urn, quota) -> transform(array({left_share}), n -> named_struct(
            'rest', urn.rest - quota.count, 'free', urn.free - n, 'shares', concat(urn.shares, array(n))))[0],
        urn -> urn.shares)"""


def _bundled_left_shares_sql(
    quotas: str, n_blocks: str, n_going_left: str, seed: int
) -> str:
    """Build SQL with the same distribution as ``_left_shares_sql``, sampling across source bundles, then within each."""
    bundle_starts = f"sequence(1, greatest(size({quotas}), 1), {SOURCES_PER_BUNDLE})"
    bundle_quotas = (
        f"transform({bundle_starts}, at -> slice({quotas}, at, {SOURCES_PER_BUNDLE}))"
    )
    bundle = "named_struct('source_no', -1 - i, 'count', aggregate(own, 0L, (n, q) -> n + q.count), 'quotas', own)"
    bundles = f"transform({bundle_quotas}, (own, i) -> {bundle})"
    source_shares = _left_shares_sql("bundle.quotas", "bundle.count", "share", seed)
    bundle_shares = _left_shares_sql(bundles, n_blocks, n_going_left, seed)
    return f"flatten(zip_with({bundles}, {bundle_shares}, (bundle, share) -> {source_shares}))"


def _bisect_nodes(
    nodes: DataFrame, n_sources: int, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    def capacity_sql(low: str, high: str) -> str:
        return (
            f"({high} * {n_blocks} DIV {n_shards} - {low} * {n_blocks} DIV {n_shards})"
        )

    build_shares_sql = (
        _left_shares_sql
        if n_sources <= SOURCES_PER_BUNDLE
        else _bundled_left_shares_sql
    )
    shares = build_shares_sql(
        "quotas", capacity_sql("low", "high"), capacity_sql("low", "middle"), seed
    )

    def child_sql(low: str, high: str, first: str, count: str) -> str:
        block_range = f"named_struct('source_no', q.source_no, 'first', {first}, 'count', {count})"
        child_quotas = f"filter(zip_with(quotas, shares, (q, n) -> {block_range}), q -> q.count > 0)"
        return f"named_struct('low', {low}, 'high', {high}, 'quotas', {child_quotas})"

    left = child_sql("low", "middle", "q.first", "n")
    right = child_sql("middle", "high", "q.first + n", "q.count - n")
    return (
        nodes.selectExpr("*", "(low + high) DIV 2 AS middle")
        .selectExpr("*", f"{shares} AS shares")
        .selectExpr(
            f"inline(filter(array({left}, {right}), node -> size(node.quotas) > 0))"
        )
    )
