"""Test that each hop in a large network processes only active walks, and avoids a shuffle when there are few."""

import random

import pytest

from decoytrail import AuditSettings, settings
from decoytrail.frames import create_local_df
from decoytrail.operators import covering
from decoytrail.operators.menus import HopCandidates
from decoytrail.storage.scratch import stage
from tests.support import make_edges_df, make_ids_df, measured, collect_sorted_rows

N_NODES = 600
SETTINGS = AuditSettings(max_walk_length=7)


@pytest.mark.parametrize(
    ("task_rows", "most_shuffled"), [(N_NODES, 0), (5, 4 * N_NODES)]
)
def test_segmented_walks_produce_same_paths_with_fewer_shuffled_rows(
    spark, configure, task_rows, most_shuffled
):
    configure(
        {settings.TASK_ROWS_KEY: task_rows, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    rng = random.Random(4)
    edges_df = make_edges_df(
        spark,
        [(rng.randrange(N_NODES), rng.randrange(N_NODES)) for _ in range(2 * N_NODES)],
    )
    starts_df = create_local_df(
        spark, enumerate(range(N_NODES), start=1), "walk_id BIGINT, node BIGINT"
    )
    candidates = HopCandidates(
        edges_df,
        make_ids_df(spark, [n for n in range(N_NODES) if n % 5], "node_id"),
        starts_df,
    )
    walks_df = stage(starts_df.selectExpr("walk_id", "node AS start_id"))
    with measured(spark) as metrics:
        paths = collect_sorted_rows(
            covering.recompute_walks_in_segments(
                walks_df, N_NODES, candidates.rows, SETTINGS
            )
        )
    assert paths == collect_sorted_rows(
        covering.recompute_walks(walks_df, candidates.rows, SETTINGS)
    )
    assert {len(path) for _, _, path in paths} == set(
        range(1, SETTINGS.max_walk_length + 1)
    )
    assert metrics.shuffled_rows <= most_shuffled
