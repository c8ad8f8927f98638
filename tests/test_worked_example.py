"""Tests against a synthetic six-machine network with hand-computed expected results.

Machines 1 and 2 hold valuable data. In the observed snapshot, 3 has one modified attribute, 4 is removed, 5 is a decoy
with the same attributes as 1, and 6 matches no base node.
"""

import logging
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from decoytrail import cli
from decoytrail.plans import loading, logged_walks, matching, streams, walks
from tests.odd_tables import write_tables
from tests.sample import SampleDataset
from tests.support import assert_same_rows, make_timestamp, edge, node


def make_machine_node(node_id, template_id, valuable=False):
    return node(
        node_id, *range(10 * template_id, 10 * template_id + 8), valuable=valuable
    )


def line(node_id, template_id, valuable=False):
    return f"NodeObject({','.join(map(str, make_machine_node(node_id, template_id, valuable))).lower()})"


# Each tuple is (walk ID, step, node ID, hour). Step 1 of walk 2 is the only late-arriving record.
STEPS = [
    (1, 0, 6, 0),
    (1, 1, 3, 0.25),
    (1, 2, 1, 0.5),
    (1, 3, 2, 0.75),
    (2, 0, 1, 1),
    (2, 1, 5, 1.5),
    (2, 3, 2, 1.75),
]
STEPS += [(3, 0, 5, 7.5), (3, 1, None, 7.75), (4, 0, 5, 14)]
WALK_LOG = [
    (*step, make_timestamp(hour), make_timestamp(4 if hour == 1.5 else hour))
    for *step, hour in STEPS
]

# Raw records for site 1. Its observed snapshot has a duplicate ID (2), an edge to a missing node (9), and a misspelled
# record kind.
SITE_RECORDS = [
    ("base", "node", make_machine_node(1, 1, True), None),
    ("base", "node", make_machine_node(2, 2, True), None),
    (
        "base",
        "edge",
        None,
        (
            7,
            make_machine_node(1, 1, True),
            make_machine_node(2, 2, True),
            8,
            9,
            None,
            0.25,
        ),
    ),
    ("observed", "node", make_machine_node(1, 1, True), None),
    ("observed", "node", make_machine_node(2, 2, True), None),
    ("observed", "node", make_machine_node(2, 4), None),
    ("observed", "node", make_machine_node(6, 6), None),
    (
        "observed",
        "edge",
        None,
        (7, make_machine_node(2, 4), make_machine_node(9, 9), 8, 9, 3, 0.5),
    ),
    ("observed", "Node", make_machine_node(3, 3), None),
]

TABLES = {
    "base_nodes": [
        make_machine_node(1, 1, True),
        make_machine_node(2, 2, True),
        make_machine_node(3, 3),
        make_machine_node(4, 4),
    ],
    "observed_nodes": [
        make_machine_node(1, 1, True),
        make_machine_node(2, 2, True),
        node(3, *range(30, 37), 39),
        make_machine_node(5, 1, True),
        make_machine_node(6, 6),
    ],
    "base_edges": [edge(3, 1), edge(3, 2), edge(3, 2), edge(1, 2, 0.25), edge(4, 3)],
    "observed_edges": [
        edge(3, 1),
        edge(3, 2),
        edge(1, 2, 0.125),
        edge(3, 5),
        edge(6, 3),
        edge(6, 3, 0.25),
    ],
    "node_changes": [("added", 5, 3), ("removed", 4, None), ("modified", 3, None)],
    "edge_changes": [
        ("removed", 3, 2),
        ("removed", 1, 2),
        ("added", 1, 2),
        ("removed", 4, 3),
        ("added", 2, 1),
    ],
    "walk_steps": [*WALK_LOG, WALK_LOG[1]],
    "node_lines": [
        (1, make_timestamp(0.5), line(1, 7)),
        (2, make_timestamp(1), line(1, 1, True)),
        (3, make_timestamp(2), line(1, 1, True)),
        (4, make_timestamp(0), line(6, 2, True)),
        (5, make_timestamp(3), "junk"),
    ],
    "site_manifests": [
        (1, "a", "Nodes:\n\tModified: [1, 1]\nEdges:\n\tRemoved:\n\t\t1: 2\n"),
        (2, "b", None),
    ],
    "site_snapshots": [
        (record_id, 1, *record) for record_id, record in enumerate(SITE_RECORDS)
    ],
}
OBSERVED_NODES_BY_ID = {row[0]: row for row in TABLES["observed_nodes"]}

EXPECTED = {
    "read_graph": [
        (1, "base", 1, 0, *make_machine_node(1, 1, True)[1:]),
        (1, "base", 2, 1, *make_machine_node(2, 2, True)[1:]),
        (1, "observed", 1, 3, *make_machine_node(1, 1, True)[1:]),
        (1, "observed", 2, 4, *make_machine_node(2, 2, True)[1:]),
        (1, "observed", 6, 6, *make_machine_node(6, 6)[1:]),
    ],
    "edge_list": [
        (2, 1, "base", 1, 2, 7, 8, 9, None, 0.25),
        (7, 1, "observed", 2, 9, 7, 8, 9, 3, 0.5),
    ],
    "embedded_node_conflicts": [
        (7, "from", 1, "observed", 2, "differs"),
        (7, "to", 1, "observed", 9, "missing"),
    ],
    "snapshot_json_load": [
        (1, "base", 3, 2, 2, 1, 1, 0.25),
        (1, "observed", 6, 3, 2, 1, 0, 0.5),
    ],
    "check_inputs": [
        (1, "base", "node", 2, False, True),
        (1, "base", "edge", 1, False, True),
        (1, "observed", "node", 4, False, True),
        (1, "observed", "edge", 1, False, True),
        *(
            (2, snapshot, kind, 0, True, False)
            for snapshot in ("base", "observed")
            for kind in ("node", "edge")
        ),
    ],
    "read_node_changes": [(1, "a", "modified", 1, None)] * 2,
    "read_edge_changes": [(1, 5, "a", "removed", 1, 2)],
    "site_match_outcomes": [
        (1, 1, 1, 1.0, "failed"),
        (1, 2, 2, 1.0, "success"),
        (1, 6, None, None, None),
    ],
    "site_manifest_reconcile": [
        (1, "added", 1, 0, 0),
        (1, "modified", 0, 1, 0),
        (1, "removed", 0, 0, 0),
    ],
    "parse_node_records": [
        (1, make_timestamp(0.5), *make_machine_node(1, 7)),
        (2, make_timestamp(1), *make_machine_node(1, 1, True)),
        (3, make_timestamp(2), *make_machine_node(1, 1, True)),
        (4, make_timestamp(0), *make_machine_node(6, 2, True)),
    ],
    "graph_vertices": [
        (node_id, True, *attributes)
        for node_id, *attributes in OBSERVED_NODES_BY_ID.values()
    ],
    "valuable_nodes": [(1,), (2,)],
    "feature_sets": [
        *(
            (*key, "1,10,11,12,13,14,15,16,17", 9)
            for key in [("base", 1), ("observed", 1), ("observed", 5)]
        ),
        *(
            (*key, "1,20,21,22,23,24,25,26,27", 9)
            for key in [("base", 2), ("observed", 2)]
        ),
        ("base", 3, "0,30,31,32,33,34,35,36,37", 9),
        ("observed", 3, "0,30,31,32,33,34,35,36,39", 9),
        ("base", 4, "0,40,41,42,43,44,45,46,47", 9),
        ("observed", 6, "0,60,61,62,63,64,65,66,67", 9),
    ],
    "jaccard_scores": [(1, 9, 9, 1.0), (2, 9, 9, 1.0), (3, 8, 10, 0.8)],
    "similarity_join": [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 0.8), (5, 1, 1.0)],
    "best_match": [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 0.8), (5, 1, 1.0)],
    "decoy_cover": [(1, 2, 1, 1.0, 1), (2, 1, 0, None, 1)],
    "classify_matches": [
        (1, 1, 1.0, "success"),
        (2, 2, 1.0, "success"),
        (3, 3, 0.8, "skipped"),
        (5, 1, 1.0, "failed"),
    ],
    "verified_outcomes": [
        ("unchanged", "success", 2, 2),
        ("modified", "skipped", 1, 1),
        ("added", "failed", 1, 0),
        ("added", "unmatched", 1, 0),
    ],
    "threshold_sweep": [
        *((percent, 4, 3, 2, 1, 0.75, 1.0) for percent in (50, 60, 70)),
        *((percent, 3, 2, 2, 1, 2 / 3, 2 / 3) for percent in (80, 90)),
    ],
    "simrank_matches": [
        (1, 1, 1.0, 0.36),
        (2, 2, 1.0, 0.2),
        (3, 3, 0.8, 0.16 + 0.8 * 0.76 / 6),
        (5, 1, 1.0, 0.2),
    ],
    "neighborhood_similarity": [
        (1, 1, 1.0, 2, 2, 1.0),
        (2, 2, 1.0, 2, 2, 1.0),
        (3, 3, 0.8, 2, 5, 0.4),
        (5, 1, 1.0, 1, 2, 0.5),
    ],
    "decoy_free_routes": [(1, 0.0, 0), (2, 0.0, 0), (3, 0.5, 1), (6, 0.75, 2)],
    "expected_visits": [
        (1, 5 / 3, 0.0),
        (2, 10 / 3, 10 / 3),
        (3, 2.0, 0.0),
        (5, 5 / 3, 5 / 3),
        (6, 1.0, 0.0),
    ],
    "walk_length_stats": [(4, 1, 4, 10, 2.5)],
    "node_coverage": [(4, 5, 0.8)],
    "walk_nodes": [
        (walk_id, step, *OBSERVED_NODES_BY_ID[node_id])
        for walk_id, step, node_id, _ in STEPS
        if node_id
    ],
    "walk_outcomes": [
        (1, 4, "1,2", ""),
        (2, 3, "1,2", "5"),
        (3, 2, "", "5"),
        (4, 1, "", "5"),
    ],
    "success_ratio": [(2, 4, 0.5)],
    "outcome_sets": [("success", 1, 2), ("success", 2, 2), ("failed", 5, 1)],
    "walk_log_validation": [(2, 1, "no_edge"), (2, 3, "gap"), (3, 1, "null_node")],
    "coverage_cutoff": [step[:3] for step in STEPS],
    "logged_coverage_curve": [
        *(
            (percent, True, 1, 3, 2, 0, 4, 4, 4.0, 1.0)
            for percent in (10, 20, 30, 40, 50, 60)
        ),
        *((percent, True, 2, 4, 2, 1, 3, 4, 3.5, 1.0) for percent in (70, 80)),
        *((percent, False, 4, 4, 2, 1, 1, 4, 2.5, 0.5) for percent in (90, 100)),
    ],
    "first_failure_stop": [
        (1, None, None, 2, 0),
        (2, 1, 5, 1, 1),
        (3, 0, 5, 0, 0),
        (4, 0, 5, 0, 0),
    ],
    "sample_degree_bias": [
        (0, 1, 1, 1.0, 1.25),
        (1, 2, 1, 0.5, 0.625),
        (2, 2, 2, 1.0, 1.25),
    ],
    "node_snapshot_diff": [
        (3, "modified", "stored_value"),
        (4, "removed", None),
        (5, "added", None),
        (6, "added", None),
    ],
    "node_log_reconcile": [(6, "added", "unlogged", 0, False)],
    "apply_edge_changes": [(3, 1, "kept"), (1, 2, "changed"), (2, 1, "new")],
    "upsert_node_records": [
        (*make_machine_node(1, 1, True), 3, make_timestamp(2)),
        (*make_machine_node(6, 2, True), 4, make_timestamp(0)),
        *((*OBSERVED_NODES_BY_ID[node_id], None, None) for node_id in (2, 3, 5)),
    ],
    "incremental_rematch": [(6, "gained", None, None, 2, 1.0)],
    "edge_snapshot_diff": [
        (1, 2, "modified", 1, 1, False),
        (3, 2, "modified", 2, 1, False),
        (3, 5, "added", 0, 1, False),
        (4, 3, "removed", 1, 0, True),
        (6, 3, "added", 0, 2, False),
    ],
    "edge_log_reconcile": [
        (2, 1, "added", "unfounded", 1),
        (3, 5, "added", "unlogged", 0),
        (6, 3, "added", "unlogged", 0),
    ],
    "degree_changes": [
        (1, 1, 1, 1, 1, False),
        (2, 3, 0, 2, 0, False),
        (3, 1, 3, 2, 3, False),
        (4, 0, 1, 0, 0, False),
        (5, 0, 0, 1, 0, False),
        (6, 0, 0, 0, 2, False),
    ],
    "node_history": [
        (1, 1, make_timestamp(0.5), make_timestamp(1), 1, *make_machine_node(1, 7)[1:]),
        (1, 2, make_timestamp(1), None, 2, *make_machine_node(1, 1, True)[1:]),
        (6, 1, make_timestamp(0), None, 1, *make_machine_node(6, 2, True)[1:]),
    ],
    "point_in_time_audit": [
        (1, 0, 6, 4, 2, 1.0, "success", None),
        (1, 1, 3, None, 3, 0.8, "skipped", "skipped"),
        (1, 2, 1, 1, None, None, None, "success"),
        (2, 0, 1, 2, 1, 1.0, "success", "success"),
        (3, 1, None, None, None, None, None, None),
        *((*step, 2, None, 2, 1.0, "success", "success") for step in [(1, 3), (2, 3)]),
        *(
            (*step, 5, None, 1, 1.0, "failed", "failed")
            for step in [(2, 1), (3, 0), (4, 0)]
        ),
    ],
    "stream_walk_ingest": [
        (*step, date(2025, 3, 3), step[:2] == (2, 1)) for step in WALK_LOG
    ],
    "stream_visited_nodes": [
        (1, 1, 2, make_timestamp(0.5), make_timestamp(1)),
        (2, 1, 2, make_timestamp(0.75), make_timestamp(1.75)),
        (3, 1, 1, make_timestamp(0.25), make_timestamp(0.25)),
        (5, 2, 3, make_timestamp(1.5), make_timestamp(14)),
    ],
    "stream_decoy_alerts": [
        (5, make_timestamp(1.5), make_timestamp(7.5), 1, 2, 2),
        (5, make_timestamp(14), make_timestamp(14), 1, 1, 1),
    ],
    "stream_hourly_outcomes": [
        (make_timestamp(0), "unmatched", 1, 1),
        (make_timestamp(0), "skipped", 1, 0),
        (make_timestamp(0), "success", 2, 0),
        (make_timestamp(1), "success", 2, 1),
        (make_timestamp(1), "failed", 1, 0),
        (make_timestamp(7), "failed", 1, 1),
        (make_timestamp(7), "unmatched", 1, 0),
        (make_timestamp(14), "failed", 1, 1),
    ],
    "stream_walk_paths": [
        (1, "6,3,1,2", 4, 4, make_timestamp(0), make_timestamp(0.75), True),
        (2, "1,5,2", 3, 3, make_timestamp(1), make_timestamp(1.75), False),
        (3, "5,?", 2, 1, make_timestamp(7.5), make_timestamp(7.75), True),
        (4, "5", 1, 1, make_timestamp(14), make_timestamp(14), True),
    ],
    "stream_new_link_hops": [
        (1, 1, 6, 3, make_timestamp(0.25)),
        (2, 1, 1, 5, make_timestamp(1.5)),
    ],
    "stream_rescan_outcomes": [
        (1, 3, make_timestamp(2), 1, 1.0, "success"),
        (6, 4, make_timestamp(0), 2, 1.0, "success"),
    ],
    "stream_manifest_changes": [(1, "a", 0, 2, 0, 0, 0, 1), (2, "b", 0, 0, 0, 0, 0, 0)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    dataset = SampleDataset(spark, data_dir)
    selected_test_names = " ".join(item.name for item in request.session.items)
    dataset.run(
        [name for name in EXPECTED if f"by_hand[{name}]" in selected_test_names]
    )
    return dataset


@pytest.mark.parametrize("name", EXPECTED)
def test_result_matches_rows_computed_by_hand(results, name):
    assert_same_rows(results[name], EXPECTED[name])


def test_unvisited_neighbors_excludes_only_nodes_visited_by_earlier_walks(
    spark, tmp_path
):
    steps = [
        (*step, make_timestamp(), make_timestamp())
        for step in [(1, 0, 1), (2, 0, 5), (2, 1, 3), (3, 0, 6), (4, 0, 2)]
    ]
    data_dir = write_tables(tmp_path, TABLES | {"walk_steps": steps})
    expected_unvisited = [(1, 1, 2), (2, 3, 2), (2, 3, 5)]
    assert_same_rows(
        walks.out_neighbors(spark, data_dir),
        [*expected_unvisited, (2, 3, 1), (3, 6, 3), (3, 6, 3)],
    )
    assert_same_rows(walks.unvisited_neighbors(spark, data_dir), expected_unvisited)


def test_near_duplicate_base_nodes_share_a_group_and_tie_as_candidates(spark, tmp_path):
    base_nodes = [
        make_machine_node(1, 1, True),
        *(make_machine_node(node_id, 3) for node_id in (3, 7, 8)),
        make_machine_node(9, 3, True),
    ]
    data_dir = write_tables(tmp_path, TABLES | {"base_nodes": base_nodes})
    expected_groups = [(1, 1, 1, 1), *((node_id, 3, 4, 1) for node_id in (3, 7, 8, 9))]
    assert_same_rows(matching.lookalike_groups(spark, data_dir), expected_groups)
    tied_candidates = [(3, 1, 3, 0.8, 4, 3), (3, 2, 7, 0.8, 4, 3), (3, 3, 8, 0.8, 4, 3)]
    single_candidates = [(1, 1, 1, 1.0, 1, 1), (5, 1, 1, 1.0, 1, 1)]
    assert_same_rows(
        matching.top_match_candidates(spark, data_dir),
        tied_candidates + single_candidates,
    )


def test_exports_are_written(spark, data_dir, tmp_path):
    loading.format_node_records(spark, data_dir, str(tmp_path))
    output_lines = [
        text
        for file in (tmp_path / "node_lines").glob("part-*")
        for text in file.read_text().splitlines()
    ]
    assert (
        len(output_lines) == 5
        and "NodeObject(5,10,11,12,13,14,15,16,17.0,true)" in output_lines
    )

    logged_walks.sampled_subgraph(spark, data_dir, str(tmp_path))
    assert_same_rows(
        pq.read_table(tmp_path / "nodes"),
        [row for row in TABLES["observed_nodes"] if row[0] != 5],
    )
    assert_same_rows(
        pq.read_table(tmp_path / "edges"),
        [row for row in TABLES["observed_edges"] if row[1] != 5],
    )

    streams.stream_walk_ingest(spark, data_dir, str(tmp_path))
    assert [
        partition_dir.name for partition_dir in (tmp_path / "steps").glob("seen_day=*")
    ] == ["seen_day=2025-03-03"]


def test_report_command_builds_full_report_from_raw_files(spark, tmp_path, caplog):
    # With a self-loop as the only edge, the result is deterministic: all five machines start a walk, and the walk from
    # node 6 loops until it reaches the maximum length.
    data_dir = write_tables(
        tmp_path / "data", TABLES | {"observed_edges": [edge(6, 6)], "base_edges": []}
    )
    cli.main(["export", data_dir, str(tmp_path), "--snapshot-format", "json"])
    assert (tmp_path / "changes.yaml").read_text() == (
        "Nodes:\n\tModified: [3]\n\tRemoved: [4]\n\tAdded:\n\t\t3: 5\nEdges:\n\tModified:\n"
        "\tAdded:\n\t\t1: 2\n\t\t2: 1\n\tRemoved:\n\t\t1: 2\n\t\t3: 2\n\t\t4: 3\n"
    )

    base_path, observed_path, manifest_path, output_dir = (
        str(tmp_path / name) for name in ("base", "observed", "changes.yaml", "out")
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        cli.main(
            ["report", base_path, observed_path, f"{manifest_path}.absent", output_dir]
        )
    with caplog.at_level(logging.WARNING):
        cli.main(
            [
                "report",
                base_path,
                observed_path,
                manifest_path,
                output_dir,
                "--snapshot-format",
                "json",
                "--max-walk-length",
                "3",
            ]
        )
    assert "base_edges is empty" in caplog.text
    assert (tmp_path / "out" / "attacks.txt").read_text().splitlines() == [
        "Nodes With Valuable Data: 1, 2",
        "",
        "Coverage: 90.0%",
        "Number of Random Walks: 5",
        "Successful Attacks: 1, 2",
        "Failed Attacks: 5",
        "Number of Successful Attacks: 2",
        "Number of Failed Attacks: 1",
        "",
        "Minimum Number of Nodes in a Walk: 1",
        "Maximum Number of Nodes in a Walk: 3",
        "Mean Number of Nodes in a Walk: 1.4",
        "Ratio of Number of Random Walks resulting in Successful Attacks to the Total Number of Random Walks: 0.4",
    ]
