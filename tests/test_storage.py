"""Test scratch tables, stored tables and text file I/O."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import CALL_COMMAND_NAME, Py4JJavaError
from pyspark.errors import PySparkException

from decoytrail.frames import create_local_df
from decoytrail.storage import key_lookups, scratch, tables
from decoytrail.storage.text_files import (
    find_files_by_name,
    read_text_file,
    write_text_files,
)
from tests.support import assert_same_rows, make_ids_df, measured

SCHEMA = "k INT, v STRING"
LINES_SCHEMA = "file STRING, line_no INT, line STRING"


def test_staged_table_is_stored_in_shared_folder_until_scope_exits(spark):
    with scratch.scratch_scope():
        staged = scratch.StagedTable(spark.range(5), total="sum(id)")
        file = Path(urlparse(staged.rows.inputFiles()[0]).path)
        assert (staged.count, staged["total"]) == (5, 10)
        assert (
            file.is_relative_to(urlparse(scratch.get_shared_folder(spark)).path)
            and file.exists()
        )
    assert not file.exists()


def test_cleanup_keeps_only_tables_referenced_by_result(spark):
    @scratch.tidy
    def stage_twice():
        return scratch.stage(scratch.stage(spark.range(3)).filter("id > 0"))

    @scratch.tidy
    def build_bucketed_df():
        return scratch.BucketedTable(
            key_lookups.SortedTable(spark.range(1), "id").rows, ["id"], n_rows=1
        ).rows

    with scratch.scratch_scope() as scratch_tables:
        assert_same_rows(stage_twice(), [(1,), (2,)])
        assert len(scratch_tables) == 1
        assert_same_rows(build_bucketed_df(), [(0,)])
        assert len(scratch_tables) == 2


def test_cleanup_keeps_table_referenced_only_by_subquery(spark):
    @scratch.tidy
    def filter_above_staged_max():
        max_id = scratch.stage(spark.range(3)).selectExpr("max(id)").scalar()
        return (
            spark.range(5)
            .withColumn("maximum", max_id)
            .filter("id > maximum")
            .select("id")
        )

    assert_same_rows(filter_above_staged_max(), [(3,), (4,)])


@pytest.mark.parametrize(
    "inspect",
    [lambda df: [], lambda df: df._jdf.noSuchMethod()],
    ids=["blind", "failing"],
)
def test_cleanup_keeps_all_tables_when_plan_inspection_is_unavailable(
    spark, monkeypatch, inspect
):
    monkeypatch.setattr(scratch, "_folders_read", inspect)
    with scratch.scratch_scope() as scratch_tables:
        assert_same_rows(
            scratch.tidy(lambda: scratch.stage(scratch.stage(spark.range(1))))(), [(0,)]
        )
        assert len(scratch_tables) == 2


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_folder(cluster_session)


def test_write_table_overwrites_only_previous_output(spark, tmp_path):
    tables.write_table(spark.range(3), str(tmp_path), "ids", replace=True)
    assert_same_rows(
        tables.write_table(spark.range(1), str(tmp_path), "ids", replace=True), [(0,)]
    )
    (tmp_path / "other").mkdir()
    with pytest.raises(FileExistsError):
        tables.write_table(spark.range(1), str(tmp_path), "other", replace=True)


def test_merge_handles_compaction_and_replayed_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_GENERATION", 2)
    table, expected = tables.StoredTable(spark, str(tmp_path), SCHEMA, ["k"]), {}
    changes = [
        ({1: "a", 2: "b"}, [9]),
        ({2: None}, [1]),
        ({1: "c"}, []),
        ({3: "d"}, [2]),
        ({}, [1]),
    ]
    for batch_id, (upserts, deletes) in enumerate(changes):
        table.merge(
            create_local_df(spark, upserts.items(), SCHEMA),
            create_local_df(spark, zip(deletes), "k INT"),
            batch_id,
        )
        table.merge(
            create_local_df(spark, [(7, "replayed")], SCHEMA), batch_id=batch_id
        )
        expected = {k: v for k, v in (expected | upserts).items() if k not in deletes}
        assert_same_rows(table.read(), expected.items())


def test_small_merges_modify_only_their_bucket_and_keep_file_count_low(spark, tmp_path):
    table = tables.StoredTable(spark, str(tmp_path), SCHEMA, ["k"])
    expected = dict.fromkeys(range(100), "old")
    table.replace(create_local_df(spark, expected.items(), SCHEMA))
    initial_files = set(table.read().inputFiles())
    for batch_id in range(20):
        table.merge(
            batch_df := create_local_df(spark, [(7, str(batch_id))], SCHEMA),
            batch_id=batch_id,
        )
    assert_same_rows(table.read(), (expected | {7: "19"}).items())

    live_files = set(table.read().inputFiles())
    bucket_files = set(table.read(near=batch_df).inputFiles())
    assert len(initial_files) == 4 and len(bucket_files & initial_files) == 1
    assert (
        live_files == initial_files | bucket_files
        and len(bucket_files) < tables.PARTS_PER_GENERATION
    )


def test_compaction_of_appended_parts_preserves_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "PARTS_PER_GENERATION", 2)
    table = tables.StoredTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1, 1, 2, 3):
        table.append(create_local_df(spark, [(1, "same")], SCHEMA), batch_id)
    assert_same_rows(table.read(), [(1, "same")] * 4)
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = tables.StoredTable(spark, str(tmp_path), SCHEMA, ["k"])
    table.replace(create_local_df(spark, [(1, "old")], SCHEMA))
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        table.merge(
            spark.range(4).selectExpr(
                "int(id) AS k", "IF(id = 3, raise_error('stopped'), 'new') AS v"
            )
        )
    assert_same_rows(table.read(), [(1, "old")])
    table.merge(create_local_df(spark, [(1, "new")], SCHEMA))
    assert_same_rows(table.read(), [(1, "new")])


@pytest.mark.parametrize("root", ["file://{}", "viewfs://reports/mount"])
def test_text_files_are_sorted_and_overwritten_on_any_hadoop_file_system(
    spark, tmp_path, root
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.reports.link./mount", tmp_path.as_uri()
    )
    folder = f"{root.format(tmp_path)}/with space"
    write_text_files(
        create_local_df(
            spark, [("a/attacks.txt", 1, "an earlier and longer text")], LINES_SCHEMA
        ),
        folder,
    )
    lines = [
        ("a/attacks.txt", 3, "ids: x, y"),
        ("a/attacks.txt", 1, "é"),
        ("a/attacks.txt", 2, ""),
        ("b", 1, "b"),
    ]
    write_text_files(create_local_df(spark, lines, LINES_SCHEMA), folder)

    data_files = [
        file for file in tmp_path.rglob("*") if file.is_file() and file.suffix != ".crc"
    ]
    assert {file.name: file.read_text("utf-8") for file in data_files} == {
        "attacks.txt": "é\n\nids: x, y\n",
        "b": "b\n",
    }
    assert_same_rows(
        read_text_file(spark, f"{folder}/a/attacks.txt"),
        [(1, "é"), (2, ""), (3, "ids: x, y")],
    )


@pytest.mark.parametrize(
    ("root", "name"), [("{}", "r[1]*.txt"), ("viewfs://listed/mount", "é 5%+.txt")]
)
def test_find_files_matches_exact_name_across_folders(spark, tmp_path, root, name):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.listed.link./mount", tmp_path.as_uri()
    )
    folder = f"{root.format(tmp_path)}/with space/"
    assert find_files_by_name(spark, folder, name).isEmpty()
    (tmp_path / "with space").mkdir()
    assert find_files_by_name(spark, folder, name).isEmpty()

    expected = [name, f"two/deep/{name}", *(f"site_{n}/{name}" for n in range(50))]
    files = [*expected, "site_1/r1.txt", f"site_2/old {name}"]
    write_text_files(
        create_local_df(spark, [(file, 1, "text") for file in files], LINES_SCHEMA),
        folder,
    )
    assert_same_rows(find_files_by_name(spark, folder, name), zip(expected))


def test_unwritable_text_file_fails_job(spark, tmp_path):
    (tmp_path / "blocked").write_text("")
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_text_files(
            create_local_df(spark, [("blocked/r.txt", 1, "text")], LINES_SCHEMA),
            str(tmp_path),
        )


def test_py4j_calls_do_not_grow_with_file_count_and_failed_job_modifies_no_files(
    spark, tmp_path, monkeypatch
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.sites.link./mount", tmp_path.as_uri()
    )
    client = spark.sparkContext._gateway._gateway_client
    calls = []

    def send_and_record(command, send=client.send_command, **kwargs):
        calls.append(command.startswith(CALL_COMMAND_NAME))
        return send(command, **kwargs)

    def write_and_count_calls(n_sites, line_expr):
        calls.clear()
        lines_df = spark.range(n_sites).selectExpr(
            "'site_' || id || '/r.txt' AS file", "1 AS line_no", f"{line_expr} AS line"
        )
        write_text_files(lines_df, "viewfs://sites/mount")
        return sum(calls)

    monkeypatch.setattr(client, "send_command", send_and_record)
    assert (
        write_and_count_calls(3, "'old'")
        >= write_and_count_calls(300, "string(id)")
        > 0
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        write_and_count_calls(300, "IF(id = 299, raise_error('stopped'), 'new')")
    published = {
        str(file.relative_to(tmp_path)): file.read_text()
        for file in tmp_path.glob("*/[!.]*")
    }
    assert published == {f"site_{n}/r.txt": f"{n}\n" for n in range(300)}


def test_rows_scanned_by_key_lookup_do_not_scale_with_table_size(spark, tmp_path):
    def count_scanned_rows(table, keys_df):
        with key_lookups.enable_page_skipping(spark), measured(spark) as metrics:
            assert table.read(near=keys_df).count() == 2000
        return metrics.read_rows

    for n_rows in (400_000, 1_600_000):
        df = spark.range(n_rows).selectExpr("int(id) AS k", "'value' AS v")
        keys_df = spark.range(0, n_rows, n_rows // 2000).selectExpr("int(id) AS k")
        stored_table = tables.StoredTable(
            spark, str(tmp_path / str(n_rows)), SCHEMA, ["k"]
        )
        stored_table.replace(df)
        assert (
            max(
                count_scanned_rows(table, keys_df)
                for table in (key_lookups.SortedTable(df, "k"), stored_table)
            )
            < 2000 * 150
        )
    assert int(spark.conf.get(key_lookups.LIST_LENGTH_KEY)) < key_lookups.LIST_LENGTH


def test_key_filter_has_no_false_negatives(spark, monkeypatch):
    ids = [-(2**63), -1, 0, 2**31, 2**63 - 1]
    table = key_lookups.SortedTable(make_ids_df(spark, [*ids, 5]), "id")
    assert_same_rows(table.read(near=make_ids_df(spark, [*ids, None])), zip(ids))
    assert table.read(near=make_ids_df(spark, [])).isEmpty()
    monkeypatch.setattr(key_lookups, "MAX_KEYS", 4)
    assert table.read(near=make_ids_df(spark, ids)).count() == 6
