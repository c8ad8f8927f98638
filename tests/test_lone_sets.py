"""Tests that, in a large index, nodes similar only to their own base record are paired without a similarity search."""

import random

import pytest

from decoytrail import settings
from decoytrail.operators.matching import find_similar_pairs
from decoytrail.operators.similarity import SetIndex
from tests.support import assert_same_rows, measured, node, make_nodes_df

N_NODES = 2000


@pytest.mark.parametrize("task_rows", [10, 200])
def test_isolated_sets_yield_same_pairs_with_under_half_the_shuffle_bytes(
    spark, configure, task_rows
):
    rng = random.Random(6)
    base = {n: rng.sample(range(2, 10**9), 8) for n in range(N_NODES)}
    base |= {1: base[0], 3: [*base[2][:6], 5, 6]}
    observed = {n: values for n, values in base.items() if n % 50 != 9}
    observed |= {n: [*base[n][:7], 7] for n in range(10, 40)} | {
        -1: base[4],
        -2: base[59],
        -3: list(range(20, 28)),
    }
    observed_sets, base_sets = (
        {n: {0, *values} for n, values in nodes.items()} for nodes in (observed, base)
    )
    candidates = (
        (a, b, x, y)
        for a, x in observed_sets.items()
        for b, y in base_sets.items()
        if len(x & y) > 1
    )
    expected = [
        (a, b, score)
        for a, b, x, y in candidates
        if (score := len(x & y) / len(x | y)) > 0.5
    ]
    index = SetIndex(
        *(
            make_nodes_df(spark, [node(n, *x) for n, x in nodes.items()])
            for nodes in (observed, base)
        )
    )

    shuffled_bytes = []
    for row_limit in (index.n_sets, task_rows):
        configure(
            {
                settings.TASK_ROWS_KEY: row_limit,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            }
        )
        with measured(spark) as metrics:
            assert_same_rows(find_similar_pairs(index), expected)
        shuffled_bytes.append(metrics.shuffled_bytes)
    assert shuffled_bytes[1] < shuffled_bytes[0] / 2
