"""Tests that the walk owning a hub is recomputed only if a hub edge becomes available or unavailable to that walk."""

import pytest

from decoytrail import settings
from decoytrail.frames import create_local_df
from decoytrail.operators.menus import HopCandidates
from decoytrail.storage.scratch import StagedTable
from tests.support import make_edges_df, make_ids_df, collect_sorted_rows

HUB_ID = 10


@pytest.mark.parametrize(
    ("takings", "is_matched", "is_stirred"),
    [
        ({1: 5, 11: 15}, True, False),
        ({1: 15}, True, True),
        ({1: 5, 11: 15}, False, True),
    ],
)
def test_matched_hub_is_invalidated_only_by_changes_visible_to_owning_walk(
    spark, configure, takings, is_matched, is_stirred
):
    configure({settings.HUB_LINKS_KEY: 2})
    nodes = range(1, 21)
    candidates = HopCandidates(
        make_edges_df(spark, [(HUB_ID, dst) for dst in (5, 15, 20)]),
        make_ids_df(spark, [n for n in nodes if is_matched or n != HUB_ID], "node_id"),
        create_local_df(spark, [(n, n) for n in nodes], "walk_id BIGINT, node BIGINT"),
    )
    path_changes = [
        (walk_id, [walk_id], [walk_id, visited_node])
        for walk_id, visited_node in takings.items()
    ]
    schema = "walk_id BIGINT, old_path ARRAY<BIGINT>, path ARRAY<BIGINT>"
    candidates.revise(
        StagedTable(create_local_df(spark, path_changes, schema), n_steps="sum(3)"), 1
    )
    assert {
        node for (node,) in collect_sorted_rows(candidates.stirred.select("node"))
    } == {*takings.values(), *[HUB_ID] * is_stirred}
