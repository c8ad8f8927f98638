"""Test that streaming results are unaffected by micro-batch boundaries, restarts and replayed batches."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from decoytrail.plans import streams, streams_sql
from tests.odd_tables import make_edge_case_rows, write_tables
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    make_timestamp,
    connect_duckdb,
)

SOURCES = {
    "stream_walk_ingest": "walk_steps",
    "stream_visited_nodes": "walk_steps",
    "stream_decoy_alerts": "walk_steps",
    "stream_hourly_outcomes": "walk_steps",
    "stream_walk_paths": "walk_steps",
    "stream_new_link_hops": "walk_steps",
    "stream_rescan_outcomes": "node_lines",
    "stream_manifest_changes": "site_manifests",
}

# One decoy hit per batch. The last hit merges the incidents created by the first two.
BRIDGING_HITS = [
    (900 + n, 0, 41, make_timestamp(hours), make_timestamp(hours))
    for n, hours in enumerate([212, 200, 206])
]


def deliver_in_three(spark, folder, name):
    """Run the stream after each of three batches, simulating a crash between the second write and its checkpoint commit."""
    tables = make_edge_case_rows()
    source = SOURCES[name]
    rows = random.Random(1).sample(tables[source], len(tables.pop(source)))
    data_dir = write_tables(folder / "data", tables)
    for batch_index in range(3):
        add_parquet_file(
            folder / "data",
            source,
            rows[batch_index::3]
            + [BRIDGING_HITS[batch_index]] * (source == "walk_steps"),
        )
        result_df = getattr(streams, name)(spark, data_dir, str(folder / "out"))
        if batch_index == 1:
            for commit_file in (folder / "out" / "checkpoint" / "commits").glob("*1*"):
                commit_file.unlink()
    return data_dir, result_df.toArrow()


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                deliver_in_three, spark, tmp_path_factory.mktemp(name), name
            )
            for name in SOURCES
        }


@pytest.mark.parametrize("name", SOURCES)
def test_interrupted_stream_matches_reference_sql(runs, name):
    data_dir, result = runs[name].result()
    assert result.num_rows
    assert_same_rows(
        result,
        connect_duckdb(data_dir)
        .sql(getattr(streams_sql, name.upper()))
        .to_arrow_table(),
    )
