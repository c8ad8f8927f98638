"""Tests for source mixing (targets, sampling and sharding) and for the splitting tree's distribution."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from decoytrail import settings
from decoytrail.frames import create_local_df
from decoytrail.llm.corpus import row_key
from decoytrail.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from decoytrail.llm.splitting_tree import hypergeometric_sql, split_quotas
from tests.llm.corpora import corpus, generate_text
from tests.support import assert_same_rows, measured, collect_sorted_rows

SETTINGS = MixSettings(
    budget=1.5, max_epochs=2, block_words=20, shard_blocks=30, min_shards=1
)


def make_weights_df(spark, weights):
    return create_local_df(spark, weights, "source STRING, weight DOUBLE")


def assert_frequencies(counts, expected_probs):
    assert counts.keys() <= expected_probs.keys()
    for outcome, prob in expected_probs.items():
        assert (
            abs(counts[outcome] - counts.total() * prob)
            <= 4 * math.sqrt(counts.total() * prob) + 1
        )


def test_samples_are_hypergeometric_for_small_and_large_populations(spark):
    small_df = spark.range(6000).selectExpr(
        hypergeometric_sql("12L", "7L", "8L", 1, "id")
    )
    expected_probs = {
        (k,): math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8)
        for k in range(3, 8)
    }
    assert_frequencies(Counter(collect_sorted_rows(small_df)), expected_probs)
    large_df = spark.range(200).selectExpr(
        f"{hypergeometric_sql('8000000000L', '10000L', '4000000000L', 1, 'id')} AS k"
    )
    assert large_df.selectExpr("avg(k)", "stddev(k)").first() == pytest.approx(
        (5000, 50), abs=12
    )


def test_split_quotas_assigns_each_block_once_and_uniformly_at_random(spark):
    quotas = {1: 1500, 2: 900, 3: 601, 4: 0}
    n_shards = 1500
    quotas_df = create_local_df(spark, quotas.items(), "source_no INT, n_blocks BIGINT")
    blocks, sources_by_shard = [], defaultdict(tuple)
    for shard, source_no, start, count in collect_sorted_rows(
        split_quotas(quotas_df, len(quotas), 3001, n_shards, seed=1)
    ):
        blocks += [(source_no, block) for block in range(start, start + count)]
        sources_by_shard[shard] += (source_no,) * count
    assert sorted(blocks) == [
        (source_no, block) for source_no, n in quotas.items() for block in range(n)
    ]
    assert Counter(map(len, sources_by_shard.values())) == {2: 1499, 3: 1}
    expected_probs = {
        (1, 1): 0.25,
        (1, 2): 0.3,
        (1, 3): 0.2,
        (2, 2): 0.09,
        (2, 3): 0.12,
        (3, 3): 0.04,
    }
    assert_frequencies(
        Counter(sources for sources in sources_by_shard.values() if len(sources) == 2),
        expected_probs,
    )


def test_split_quotas_stays_uniform_when_many_sources_are_batched(spark):
    quotas_df = spark.range(40_000).selectExpr("int(id) AS source_no", "2L AS n_blocks")
    block_ranges = collect_sorted_rows(
        split_quotas(quotas_df, 40_000, 80_000, n_shards=2, seed=1)
    )
    blocks = sorted(
        (source_no, start + n)
        for _, source_no, start, count in block_ranges
        for n in range(count)
    )
    assert blocks == [
        (source_no, block) for source_no in range(40_000) for block in (0, 1)
    ]
    first_shard_counts = Counter(
        {source_no: count for shard, source_no, _, count in block_ranges if shard == 0}
    )
    assert first_shard_counts.total() == 40_000
    assert_frequencies(
        Counter(first_shard_counts[source_no] for source_no in range(40_000)),
        {0: 0.25, 1: 0.5, 2: 0.25},
    )


def test_sources_meet_redistributed_targets_regardless_of_partitioning(
    spark, as_if_large
):
    sources = (
        ["hot"] * 120
        + ["small"] * 10
        + [None] * 30
        + ["middle"] * 35
        + ["unweighted"] * 5
    )
    rows = [
        (n, "one two\tthree\nfour\u00a0four 5 6 7 8 9 10 ", source)
        for n, source in enumerate(sources)
    ]
    weights_df = make_weights_df(
        spark,
        [
            ("hot", 1),
            ("hot", 1),
            ("small", 3),
            (None, 2),
            ("middle", 0.5),
            ("absent", 9),
        ],
    )
    plan = plan_mix(corpus(spark, rows, "source STRING"), weights_df, SETTINGS)

    # Of the 3,000-word budget, two sources are capped at 200 and 600; the other two split 2,200 in a 2:0.5 ratio.
    targets = [
        ("hot", 1200, 1760.0),
        ("small", 100, 200.0),
        (None, 300, 600.0),
        ("middle", 350, 440.0),
    ]
    per_source_df = plan.documents.select("source", "source_size", "target").distinct()
    assert_same_rows(per_source_df, [*targets, ("unweighted", 50, 0.0)])
    draws = collect_sorted_rows(
        plan.draws.select("shard", "place", "row_key.doc_id", "epoch")
    )
    draw_counts = Counter(doc_id for _, _, doc_id, _ in draws)
    for name, size, target in targets:
        source_draw_counts = [
            draw_counts[n] for n, source in enumerate(sources) if source == name
        ]
        assert 10 * sum(source_draw_counts) == target and set(source_draw_counts) <= {
            target // size,
            math.ceil(target / size),
        }
    assert Counter(shard for shard, *_ in draws) == dict.fromkeys(range(5), 60)

    shuffled_df = corpus(
        spark, random.Random(1).sample(rows, len(rows)), "source STRING"
    ).repartition(5)
    mixed_df = mix_sources(
        shuffled_df, weights_df, SETTINGS, layout_names=("file_no", "turn")
    )
    assert not any(
        name in mixed_df._jdf.queryExecution().executedPlan().toString()
        for name in ("Python", "Arrow")
    )
    assignments = mixed_df.select("file_no", "turn", "doc_id").collect()
    assert sorted(assignments) == [draw[:3] for draw in draws]
    output_order = [doc_id for *_, doc_id in assignments]
    shards = [
        [doc_id for _, _, doc_id, _ in draws[start : start + 60]]
        for start in range(0, 300, 60)
    ]
    assert sorted(
        output_order[start : start + 60] for start in range(0, 300, 60)
    ) == sorted(shards)


@pytest.mark.parametrize(("task_rows", "is_routed"), [(100_000, True), (2, False)])
def test_mix_matches_plan_and_shuffles_once_when_routing_table_is_small(
    spark, configure, task_rows, is_routed
):
    configure({settings.TASK_ROWS_KEY: task_rows})
    rng = random.Random(3)
    rows = [
        (
            n,
            generate_text(rng, rng.randrange(30)),
            rng.choice(["hot", "hot", "b", None]),
        )
        for n in range(600)
    ]
    rows += [(None, f"no id {n}", "b") for n in range(40)] + [
        (5, "a second text", "hot"),
        (600, "alone", "tiny"),
    ]
    rows += [
        (601, None, "hot"),
        (602, " \r\n", "hot"),
        (603, "long " * 2000, "b"),
        (604, "", "empty"),
    ]
    docs_df = corpus(spark, rows, "source STRING")
    weights_df = make_weights_df(
        spark, [("hot", 1), ("b", 3), (None, 0.4), ("tiny", 1), ("empty", 1)]
    )
    plan = plan_mix(docs_df, weights_df, SETTINGS)
    keyed_df = docs_df.select(row_key("source"), "doc_id", "text")
    expected = collect_sorted_rows(
        plan.draws.join(keyed_df, "row_key").select("shard", "place", "doc_id", "text")
    )

    mixed_df = mix_sources(
        docs_df, weights_df, SETTINGS, layout_names=("file_no", "turn")
    )
    with measured(spark) as metrics:
        assert (
            collect_sorted_rows(mixed_df.select("file_no", "turn", "doc_id", "text"))
            == expected
        )
    assert mixed_df.columns == [*docs_df.columns, "file_no", "turn"]
    assert (metrics.shuffled_rows < len(expected) + len(rows) / 10) == is_routed


def test_handles_edge_case_rows_when_budget_exceeds_source_capacity(spark):
    included_rows = [
        (3, "word " * 100_000, "b"),
        (None, "no id", "B"),
        (4, "twice", None),
        (4, "same id", "é"),
    ]
    docs_df = corpus(
        spark,
        [
            (0, None, "b"),
            (1, "", "empty"),
            (2, " \r\n", None),
            *included_rows,
            included_rows[2],
        ],
        "source STRING",
    )
    weights_df = assign_cyclic_weights(docs_df, [3.0, 1.0, 2.0])
    assert_same_rows(
        weights_df, [("B", 3.0), ("b", 1.0), ("empty", 2.0), ("é", 3.0), (None, 1.0)]
    )
    mixed_df = mix_sources(
        docs_df, weights_df, replace(SETTINGS, budget=5, block_words=5000)
    )
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(mixed_df.select("doc_id", "text", "source"), included_rows * 2)


def test_empty_input_returns_empty_mix(spark):
    docs_df = corpus(spark, [], "source STRING")
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, [1.0])).isEmpty()
