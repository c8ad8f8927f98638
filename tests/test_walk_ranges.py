"""Test that a range of walks clearly required by the coverage target is admitted before earlier ranges converge."""

import math
import random

from decoytrail import AuditSettings, settings
from decoytrail.frames import create_local_df
from decoytrail.operators import covering
from tests import brute_force
from tests.support import make_edges_df, make_ids_df, collect_sorted_rows


def test_required_walk_range_is_admitted_in_second_pass(spark, configure, monkeypatch):
    configure({settings.TASK_ROWS_KEY: 100})
    admission_limits = []
    original_run_pass = covering.WalkState.run_pass

    def record_and_run_pass(state, admit_until):
        admission_limits.append(admit_until)
        original_run_pass(state, admit_until)

    monkeypatch.setattr(covering.WalkState, "run_pass", record_and_run_pass)
    rng, nodes = random.Random(5), range(300)
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in nodes]
    starts_df = create_local_df(
        spark, enumerate(nodes, start=1), "walk_id BIGINT, start_id BIGINT"
    )
    walks_df = covering.covering_walks(
        make_edges_df(spark, edges),
        starts_df,
        make_ids_df(spark, nodes, "node_id"),
        AuditSettings(3),
        enough=270,
    )
    paths = [
        path for _, path in collect_sorted_rows(walks_df.select("walk_id", "path"))
    ]
    assert admission_limits[:2] == [100, 270]
    assert [path[0] for path in paths] == list(nodes[:270])
    brute_force.assert_valid_walk_sequence(
        paths,
        brute_force.build_adjacency_lists(edges),
        set(nodes),
        math.inf,
        max_length=3,
    )
