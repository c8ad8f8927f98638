"""Tests for reconciling edge change logs with snapshots and deriving manifests from snapshots."""

import pyarrow.parquet as pq

from decoytrail import schemas
from decoytrail.frames import create_local_df
from decoytrail.jobs.sites import derive_manifests
from decoytrail.operators import changes
from decoytrail.plans import audits
from decoytrail.sources.tables import InputTables
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, make_edges_df, node


def test_edge_level_log_entries_reconcile_with_link_level_changes(spark):
    # Each case describes one link: (base edge costs, observed edge costs, log entries, expected discrepancies).
    cases = [
        ([1, 2], [1], ["removed"], []),
        ([1], [1, 1], ["added", "added"], []),
        ([1], [2], ["removed", "added"], []),
        ([1], [2], ["modified"], []),
        ([1, 2], [3], ["modified", "removed", "added"], []),
        ([1], [2], ["removed"], [("modified", "unlogged", 0)]),
        ([1], [1], ["removed", "removed"], [("removed", "unfounded", 2)]),
        (
            [1, 2],
            [1],
            ["added"],
            [("added", "unfounded", 1), ("modified", "unlogged", 0)],
        ),
        ([1], [], ["removed", "modified", "junk"], [("modified", "unfounded", 1)]),
        ([], [1], [], [("added", "unlogged", 0)]),
    ]
    base, observed, log_entries = (
        [(0, n, item) for n, case in enumerate(cases) for item in case[i]]
        for i in range(3)
    )
    base = make_edges_df(spark, base)
    observed = make_edges_df(spark, observed)
    log_df = create_local_df(
        spark, log_entries, "src BIGINT, dst BIGINT, change STRING"
    )
    diff_df = changes.diff_links(observed, base)
    discrepancies_df = changes.find_log_discrepancies(
        diff_df, changes.normalize_edge_log(diff_df, log_df), ["src", "dst"]
    )
    assert_same_rows(
        discrepancies_df,
        [
            (0, n, *discrepancy)
            for n, case in enumerate(cases)
            for discrepancy in case[3]
        ],
    )


def snapshot(site_id, snapshot_name, node_values, edges):
    def make_node_struct(node_id):
        return dict(
            zip(
                schemas.NODE_COLUMNS,
                node(node_id, node_values.get(node_id, 0)),
                strict=True,
            )
        )

    records = [("node", make_node_struct(node_id), None) for node_id in node_values]
    records += [
        (
            "edge",
            None,
            {
                "from_node": make_node_struct(src),
                "to_node": make_node_struct(dst),
                "cost": cost,
            },
        )
        for src, dst, cost in edges
    ]
    return [(site_id, snapshot_name, *record) for record in records]


def test_derived_manifests_match_snapshots_and_stale_manifests_are_overwritten(
    spark, tmp_path
):
    records = [
        *snapshot(1, "base", {2: 1, 9: 1, 10: 1, 11: 1}, [(2, 9, 1), (11, 2, 1)]),
        *snapshot(
            1,
            "observed",
            {2: 1, 9: 5, 10: 5, -1: 1, 20: 1},
            [(2, 9, 3), (10, 20, 1), (9, 20, 1), (0, 20, 1)],
        ),
        *snapshot(2, "base", {0: 1}, [(0, 0, 1)]),
        *snapshot(2, "observed", {0: 1}, []),
        *snapshot(3, "base", {0: 1}, []),
    ]
    manifests = {
        1: "Nodes:\n\tModified: [9, 10]\n\tRemoved: [11]\n\tAdded:\n\t\t-1: -1\n\t\t9: 20\n"
        "Edges:\n\tModified:\n\t\t2: 9\n"
        "\tAdded:\n\t\t0: 20\n\t\t2: 9\n\t\t9: 20\n\t\t10: 20\n\tRemoved:\n\t\t2: 9\n\t\t11: 2\n",
        2: "Nodes:\n\tModified: []\n\tRemoved: []\n\tAdded:\nEdges:\n\tModified:\n\tAdded:\n\tRemoved:\n",
    }
    tables = {
        "site_snapshots": [
            (record_id, *record) for record_id, record in enumerate(records)
        ],
        "site_manifests": [
            (site_id, "changes.yaml", content) for site_id, content in manifests.items()
        ],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    output_dir = tmp_path / "out"
    assert_same_rows(
        audits.derive_site_manifests(spark, data_dir, str(output_dir)),
        manifests.items(),
    )
    assert (output_dir / "site_1" / "changes.yaml").read_text() == manifests[1]
    assert_same_rows(
        pq.read_table(output_dir / "skipped_sites"), [(3, "no_observed_nodes")]
    )

    expected_reconciliation = [
        (1, change, n, n, n, True)
        for change, n in [("added", 3), ("modified", 1), ("removed", 1)]
    ]
    expected_reconciliation += [
        (2, change, 0, 0, 0, False) for change in schemas.CHANGE_TYPES
    ]
    assert_same_rows(
        audits.site_edge_reconcile(spark, data_dir), expected_reconciliation
    )

    derive_manifests(
        InputTables(spark, data_dir)["site_snapshots"].filter(
            "site_id = 1 AND snapshot = 'base'"
        ),
        str(output_dir),
    )
    assert (
        output_dir / "site_1" / "changes.yaml"
    ).read_text() == "# Not derived: no_observed_nodes\n"
    assert (
        output_dir / "site_2" / "changes.yaml"
    ).read_text() == "# Not derived: not_delivered\n"
