"""Tests for the output of the batch jobs and the CLI."""

import logging

import pyarrow.parquet as pq
import pytest

from decoytrail import cli, settings
from decoytrail.jobs import audit, sites
from decoytrail.jobs.maintenance import LinkStore, MatchStore, NodeStore
from decoytrail.learning.classifiers import Classifier, with_connectivity_features
from decoytrail.operators.matching import find_best_matches
from decoytrail.operators.similarity import SetIndex
from decoytrail.operators.sketches import estimate_distinct_nodes_between
from decoytrail.plans import changes_sql, loading, loading_sql, logged_walks, models
from decoytrail.sources.tables import InputTables
from tests.odd_tables import make_edge_case_rows
from tests.support import (
    assert_same_rows,
    make_timestamp,
    connect_duckdb,
    collect_sorted_rows,
)


@pytest.fixture
def tables(spark, odd_dir):
    return InputTables(spark, odd_dir)


def column(path, name):
    return pq.read_table(path, columns=[name])[name].to_pylist()


def read_file_contents(directory):
    return {file: file.read_bytes() for file in directory.rglob("*") if file.is_file()}


def test_audit_is_published_resumed_and_overwritten(
    spark, odd_dir, tmp_path, configure
):
    options = ["--max-walk-length", "3", "--seed", "7", "--report-name", "report.txt"]
    with pytest.raises(FileNotFoundError):
        audit.resume_audit(spark, odd_dir, str(tmp_path), 0.9)
    cli.main(["audit", odd_dir, str(tmp_path), "--coverage", "0.25", *options])
    saved_state = read_file_contents(tmp_path / "state")
    with pytest.raises(ValueError, match="already has coverage"):
        audit.resume_audit(spark, odd_dir, str(tmp_path), 0.1)

    configure({settings.TASK_ROWS_KEY: 5})
    cli.main(["resume", odd_dir, str(tmp_path), "--coverage", "1"])
    assert saved_state.items() < read_file_contents(tmp_path / "state").items()
    assert sorted(column(tmp_path / "failed_ids", "id")) == [0, 40, 41]
    assert 42 in column(tmp_path / "successful_ids", "id")
    assert set(column(tmp_path / "vertices", "run_no")) == {1, 2}
    report = (tmp_path / "report.txt").read_text().splitlines()
    assert report[:2] == [
        "Coverage: 100.0%",
        f"Number of Random Walks: {len(column(tmp_path / 'vertices', 'path'))}",
    ]
    assert "Maximum Number of Nodes in a Walk: 3" in report

    cli.main(["audit", odd_dir, str(tmp_path), "--coverage", "0", *options])
    assert column(tmp_path / "failed_ids", "id") == []
    assert (
        "Mean Number of Nodes in a Walk: null"
        in (tmp_path / "report.txt").read_text().splitlines()
    )


def test_import_loads_raw_files_for_single_network(spark, tables, tmp_path):
    for snapshot in ("base", "observed"):
        records_df = tables["site_snapshots"].filter(
            f"site_id = 1 AND snapshot = '{snapshot}'"
        )
        records_df.select("kind", "node", "edge").write.json(str(tmp_path / snapshot))
    (tmp_path / "changes.yaml").write_bytes(
        make_edge_case_rows()["site_manifests"][0][2].encode()
    )
    paths = [
        str(tmp_path / name) for name in ("base", "observed", "changes.yaml", "data")
    ]
    cli.main(["import", *paths, "--snapshot-format", "json"])

    imported = InputTables(spark, paths[-1])
    database = connect_duckdb(tables.folder)
    for name, statement in (
        ("observed_nodes", loading_sql.READ_GRAPH),
        ("observed_edges", loading_sql.EDGE_LIST),
    ):
        expected = (
            database.sql(statement)
            .filter("site_id = 1 AND snapshot = 'observed'")
            .to_arrow_table()
        )
        assert_same_rows(imported[name], expected.select(imported[name].columns))
    assert_same_rows(
        imported["node_changes"],
        [("modified", 1, None), ("removed", 5, None), ("added", 7, 5)],
    )
    assert_same_rows(imported["edge_changes"], [("added", 5, 7)])


def test_sites_job_writes_report_or_skip_reason(tables, tmp_path, caplog):
    tables["site_snapshots"].write.json(str(tmp_path / "records"))
    for _, name, content in make_edge_case_rows()["site_manifests"]:
        if content is not None:
            (tmp_path / "manifests" / name).parent.mkdir(parents=True)
            (tmp_path / "manifests" / name).write_bytes(content.encode())
    paths = [str(tmp_path / name) for name in ("records", "manifests", "out")]
    (tmp_path / "out" / "site_4").mkdir(parents=True)
    (tmp_path / "out" / "site_4" / "attacks.txt").write_text(
        "the report of an earlier run"
    )
    with caplog.at_level(logging.WARNING):
        cli.main(
            [
                "sites",
                *paths,
                "--snapshot-format",
                "json",
                "--manifest-format",
                "text",
                "--coverage",
                "1",
            ]
        )

    assert "empty node or edge list" in caplog.text
    expected_skipped = [
        (3, "no_observed_nodes"),
        (4, "no_manifest"),
        (5, "no_base_nodes"),
    ]
    assert_same_rows(
        pq.read_table(tmp_path / "out" / "skipped_sites"), expected_skipped
    )
    assert (
        tmp_path / "out" / "site_4" / "attacks.txt"
    ).read_text() == "Not audited: no_manifest\n"
    assert not (tmp_path / "out" / "site_3").exists()
    assert (tmp_path / "out" / "site_2" / "attacks.txt").exists()
    assert (tmp_path / "out" / "site_1" / "attacks.txt").read_text().split("\n")[
        :9
    ] == [
        "Nodes With Valuable Data: 0, 1, 2, 3, 4, 5",
        "",
        "Coverage: 100.0%",
        "Number of Random Walks: 9",
        "Successful Attacks: 2, 3, 4",
        "Failed Attacks: 0, 1, 7",
        "Number of Successful Attacks: 3",
        "Number of Failed Attacks: 3",
        "",
    ]


def test_site_summaries_are_resumable_and_idempotent(tables, tmp_path):
    args = (tables["site_snapshots"], tables["site_manifests"], str(tmp_path))
    partial_rows = collect_sorted_rows(
        sites.store_site_summaries(*args, n_batches=100, stop_after=1)
    )
    all_rows = collect_sorted_rows(sites.store_site_summaries(*args))
    assert (
        len(partial_rows) == 1
        and partial_rows[0] in all_rows
        and [row[0] for row in all_rows] == [1, 2]
    )
    files_before_rerun = read_file_contents(tmp_path)
    sites.store_site_summaries(*args)
    with pytest.raises(ValueError, match="other settings"):
        cli.main(
            [
                "summaries",
                *map(tables.path, ["site_snapshots", "site_manifests"]),
                str(tmp_path),
                "--seed",
                "1",
            ]
        )
    assert read_file_contents(tmp_path) == files_before_rerun


def test_named_query_runs_with_given_settings(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "best_match" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "best_match",
            odd_dir,
            "--threshold",
            "0.95",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert set(column(tmp_path / "result", "score")) == {1.0}
    with pytest.raises(SystemExit, match="has no settings"):
        cli.main(["query", "edge_list", odd_dir, "--seed", "1"])


def test_each_record_and_line_is_written_to_exactly_one_table(spark, odd_dir, tmp_path):
    graph_dir = tmp_path / "graph"
    loading.read_graph(spark, odd_dir, str(graph_dir))
    record_ids = [
        n
        for name in ("nodes", "edges", "quarantine")
        for n in column(graph_dir / name, "record_id")
    ]
    assert sorted(record_ids) == list(
        range(len(make_edge_case_rows()["site_snapshots"]))
    )
    expected_reasons = {
        "repeated_node_id",
        "incomplete_node",
        "missing_endpoint",
        "unknown_kind",
    }
    assert set(column(graph_dir / "quarantine", "reason")) == expected_reasons

    loading.parse_node_records(spark, odd_dir, str(tmp_path))
    line_ids = column(tmp_path / "scans", "line_id") + column(
        tmp_path / "quarantine", "line_id"
    )
    assert sorted(line_ids) == list(range(len(make_edge_case_rows()["node_lines"])))


def test_all_steps_of_invalid_walks_are_quarantined(spark, sample_dir, tmp_path):
    invalid_ids = {
        walk_id
        for walk_id, *_ in collect_sorted_rows(
            logged_walks.walk_log_validation(spark, sample_dir, str(tmp_path))
        )
    }
    clean_ids = column(tmp_path / "clean", "walk_id")
    quarantined_ids = column(tmp_path / "quarantine", "walk_id")
    assert set(quarantined_ids) == invalid_ids and invalid_ids.isdisjoint(clean_ids)
    assert (
        len(clean_ids) + len(quarantined_ids)
        == InputTables(spark, sample_dir)["walk_steps"].distinct().count()
    )


def test_daily_summaries_estimate_distinct_nodes_over_date_range(
    spark, odd_dir, tmp_path
):
    logged_walks.approx_daily_coverage(spark, odd_dir, str(tmp_path))
    visited_ids = {
        node_id
        for _, _, node_id, seen_at, _ in make_edge_case_rows()["walk_steps"]
        if make_timestamp(24) <= seen_at < make_timestamp(72)
    } - {None}
    summaries_df = spark.read.parquet(str(tmp_path / "daily_summaries"))
    assert estimate_distinct_nodes_between(
        summaries_df, make_timestamp(24).date(), make_timestamp(48).date()
    ) == len(visited_ids)


def test_applying_edge_change_log_is_idempotent(spark, tables, tmp_path):
    store = LinkStore(spark, str(tmp_path))
    store.start_from(tables["base_edges"])
    store.apply(tables["edge_changes"])
    files_before_replay = read_file_contents(tmp_path)
    store.apply(tables["edge_changes"])
    assert read_file_contents(tmp_path) == files_before_replay


def test_incremental_node_upserts_and_matches_equal_full_recompute(
    spark, tables, tmp_path
):
    node_store = NodeStore(spark, str(tmp_path))
    match_store = MatchStore(tables["base_nodes"], str(tmp_path))
    node_store.start_from(tables["observed_nodes"])
    match_store.start_from(tables["observed_nodes"])
    for batch_filter in ("line_id >= 20", "line_id < 25"):
        node_store.apply(tables["node_lines"].filter(batch_filter))
        match_store.refresh(node_store.table.read())
    assert_same_rows(
        node_store.table.read(),
        connect_duckdb(tables.folder)
        .sql(changes_sql.UPSERT_NODE_RECORDS)
        .to_arrow_table(),
    )
    assert_same_rows(
        match_store.table.read(),
        collect_sorted_rows(
            find_best_matches(SetIndex(node_store.table.read(), tables["base_nodes"]))
        ),
    )
    assert node_store.quarantine.read().count() == 4

    files_before_replay = read_file_contents(tmp_path)
    node_store.apply(tables["node_lines"])
    assert match_store.refresh(node_store.table.read()).isEmpty()
    assert read_file_contents(tmp_path) == files_before_replay


def test_reloaded_decoy_model_reproduces_scores(spark, tables, tmp_path):
    scored_df = models.decoy_classifier(spark, tables.folder, str(tmp_path))
    features_df = with_connectivity_features(
        tables["observed_nodes"], tables["observed_edges"]
    )
    rescored_df = Classifier.load(str(tmp_path / "model")).score(features_df)
    assert_same_rows(
        rescored_df.select("id", "probability"),
        collect_sorted_rows(scored_df.select("id", "probability")),
    )
