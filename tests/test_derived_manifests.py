"""Tests that manifests are derived from a single snapshot diff and only changed records are processed further."""

import pyarrow.parquet as pq
import pytest

from decoytrail.jobs.sites import diff_site_links, build_site_inventory
from decoytrail.plans.audits import derive_site_manifests
from decoytrail.sources.snapshots import extract_edges
from decoytrail.sources.tables import InputTables
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, measured
from tests.test_changes import snapshot

N_NODES = 500
NODES = dict.fromkeys(range(N_NODES), 1)
EDGES = [(src, (src + step) % N_NODES, 1) for src in NODES for step in range(1, 5)]
GROWN_SITE_RECORDS = [
    *snapshot(1, "base", NODES, EDGES),
    *snapshot(1, "observed", NODES | {-1: 1}, [*EDGES, (7, -1, 1)]),
]


def manifest(added_nodes="", added_edges=""):
    nodes_section = f"Nodes:\n\tModified: []\n\tRemoved: []\n\tAdded:\n{added_nodes}"
    return f"{nodes_section}Edges:\n\tModified:\n\tAdded:\n{added_edges}\tRemoved:\n"


def stored(data_dir, records):
    return write_tables(
        data_dir,
        {
            "site_snapshots": [
                (record_id, *record) for record_id, record in enumerate(records)
            ]
        },
    )


def test_link_diff_scans_input_once(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    records_df = InputTables(spark, stored(tmp_path, GROWN_SITE_RECORDS))[
        "site_snapshots"
    ]
    inventory = build_site_inventory(records_df)
    with measured(spark) as metrics:
        diff_df = diff_site_links(extract_edges(records_df), inventory)
        assert_same_rows(
            diff_df.select("site_id", "src", "dst", "change"), [(1, 7, -1, "added")]
        )
    assert metrics.read_rows < 1.5 * len(GROWN_SITE_RECORDS)


def test_unchanged_records_are_shuffled_less_than_twice_on_average(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    data_dir = stored(tmp_path / "data", GROWN_SITE_RECORDS)
    with measured(spark) as metrics:
        assert_same_rows(
            derive_site_manifests(spark, data_dir),
            [(1, manifest("\t\t7: -1\n", "\t\t7: -1\n"))],
        )
    assert metrics.shuffled_rows < 2 * len(GROWN_SITE_RECORDS)


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**7])
def test_null_keys_duplicates_and_unknown_snapshots_do_not_affect_manifests(
    spark, configure, tmp_path, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    # Synthetic records that are deliberately duplicated, incomplete or assigned to an unknown snapshot.
    records = [
        *snapshot(1, "base", {1: 1, 2: 1}, [(1, 2, 1)]),
        *snapshot(1, "base", {1: 9, None: 1}, [(1, None, 1)]),
        *snapshot(1, "observed", {1: 1, 2: 1, 3: 1}, [(1, 2, 1), (None, 3, 1)]),
        *snapshot(1, "observed", {3: 2}, [(2, 3, 1), (2, 3, 1)]),
        *snapshot(1, "draft", {0: 1}, [(1, 3, 1)]),
        *snapshot(1, None, {0: 1}, [(0, 3, 1)]),
        *snapshot(None, "base", {1: 1}, [(1, 1, 1)]),
        *snapshot(None, "observed", {2: 1}, [(1, 2, 1)]),
        *snapshot(2, "base", {}, [(1, 1, 1)]),
        *snapshot(2, "observed", {1: 1}, [(1, 2, 1)]),
    ]
    output_dir = tmp_path / "out"
    manifests_df = derive_site_manifests(
        spark, stored(tmp_path / "data", records), str(output_dir)
    )
    assert_same_rows(
        manifests_df, [(1, manifest("\t\t2: 3\n", "\t\t2: 3\n")), (None, manifest())]
    )
    assert_same_rows(
        pq.read_table(output_dir / "skipped_sites"), [(2, "no_base_nodes")]
    )
    assert not (output_dir / "site_2").exists()
