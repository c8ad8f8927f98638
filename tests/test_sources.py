"""Test parsing of node lines, manifests and snapshot records. All inputs are synthetic, many deliberately malformed."""

import pytest
from pyspark.errors import AnalysisException

from decoytrail.frames import create_local_df
from decoytrail.sources import manifests, snapshots
from decoytrail.sources.node_lines import (
    MalformedLineError,
    format_lines,
    find_malformed_lines,
    parse_lines,
)
from tests.support import assert_same_rows, node, make_nodes_df, collect_sorted_rows

MANIFEST = (
    "Nodes:\n\tModified: [21, 6]\n\tRemoved: [30]\n\tAdded:\n\t\t17: 44\n"
    "Edges:\n\tModified:\n\t\t2: 19\n\tAdded:\n\t\t17: 44\n\tRemoved:\n\t\t30: 11\n\t\t30: 11\n"
)
MANIFEST_NODES = [
    ("modified", 21, None),
    ("modified", 6, None),
    ("removed", 30, None),
    ("added", 44, 17),
]
MANIFEST_EDGES = [
    (8, "modified", 2, 19),
    (10, "added", 17, 44),
    (12, "removed", 30, 11),
    (13, "removed", 30, 11),
]


def format_node_record(node_id="1", children="1", stored="8.0", flag="true"):
    return f"NodeObject({node_id},{children},2,3,4,5,6,7,{stored},{flag})"


def lines_frame(spark, lines):
    return create_local_df(spark, enumerate(lines), "line_id BIGINT, line STRING")


def test_valid_lines_are_parsed_into_typed_columns(spark):
    lines = [
        format_node_record("0" * 30 + "9", "2147483647", "1.0E-4", "FALSE"),
        format_node_record(str(2**63 - 1), stored=".5"),
        format_node_record(stored="5.e+1"),
    ]
    expected = [
        (0, 9, 2**31 - 1, 1e-4, False),
        (1, 2**63 - 1, 1, 0.5, True),
        (2, 1, 1, 50.0, True),
    ]
    parsed_df = parse_lines(lines_frame(spark, lines), strict=True)
    assert_same_rows(
        parsed_df.select("line_id", "id", "children", "stored_value", "valuable_data"),
        expected,
    )


def test_malformed_lines_are_rejected_with_reason(spark):
    cases = dict.fromkeys([None, ""], "empty")
    cases |= dict.fromkeys(
        [format_node_record(str(2**63)), format_node_record(children=str(2**31))],
        "number_too_large",
    )
    valid_line = format_node_record()
    cases |= dict.fromkeys(
        [
            f"{valid_line}\n",
            valid_line * 2,
            valid_line.lower(),
            valid_line[:-1],
            f" {valid_line}",
        ],
        "bad_format",
    )
    cases |= {
        format_node_record(children=text): "bad_format"
        for text in ["-1", "+1", " 1", "", "١", "1,1"]
    }
    cases |= {
        format_node_record(stored=text): "bad_format"
        for text in ["NaN", ".", "1.2.3", "1E", "-1.0", "1d"]
    }
    cases |= {
        format_node_record(flag=text): "bad_format" for text in ["yes", "1", "falſe"]
    }
    lines_df = lines_frame(spark, cases)
    assert parse_lines(lines_df).isEmpty()
    assert_same_rows(
        find_malformed_lines(lines_df).select("line", "reason"), cases.items()
    )
    with pytest.raises(MalformedLineError):
        parse_lines(lines_df, strict=True)


def test_format_and_parse_round_trip(spark):
    nodes = [
        node(n, 1, 2, 3, 4, 5, 6, 7, value, valuable=n > 1)
        for n, value in enumerate([8, 2.5e-4, 2e23, 1 / 3])
    ]
    lines_df = format_lines(make_nodes_df(spark, nodes))
    assert collect_sorted_rows(lines_df)[0] == (
        0,
        format_node_record("0", flag="false"),
    )
    assert collect_sorted_rows(parse_lines(lines_df.drop("id"))) == collect_sorted_rows(
        make_nodes_df(spark, nodes)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_manifest_is_parsed_into_node_and_edge_changes(spark, line_end):
    manifest_df = create_local_df(
        spark, [(MANIFEST.replace("\n", line_end),), (None,), ("",)], "content STRING"
    )
    assert_same_rows(manifests.node_changes(manifest_df), MANIFEST_NODES)
    assert_same_rows(manifests.edge_changes(manifest_df), MANIFEST_EDGES)


def test_invalid_manifest_lines_are_ignored_without_ending_section(
    spark, as_if_large, configure, tmp_path
):
    lines = [
        "\tAdded:",
        "1: 1",
        "Edges: first",
        "2: 2",
        "\tRemoved: [90]",
        "\tadded:",
        " 3 :\t03 ",
        f"4: {2**63}",
        "Nodes:",
        "5: 5",
        "\tRemoved: [6]",
        "\tRemoved: []",
        "\tModified: [7]",
        "\tModified:  8, x, 8,-9, 10 ",
        "\tModified: \t",
        "11: 11",
        "\tAdded: [12]",
        "\t\tRemoved: [13]",
        "14: 14: 14",
        "15: 16",
    ]
    manifest_df = create_local_df(spark, [("\n".join(lines),)], "content STRING")
    assert_same_rows(
        manifests.node_changes(manifest_df),
        [("modified", 8, None)] * 2 + [("added", 16, 15)],
    )
    assert_same_rows(manifests.edge_changes(manifest_df), [(7, "removed", 3, 3)])

    (tmp_path / "changes.yaml").write_text("\r".join(lines))
    configure({"spark.sql.files.maxPartitionBytes": 60})
    nodes_df, edges_df = manifests.read_large_manifest(
        spark, str(tmp_path / "changes.yaml")
    )
    assert_same_rows(nodes_df, collect_sorted_rows(manifests.node_changes(manifest_df)))
    assert_same_rows(edges_df, [(7, "removed", 3, 3)])


def test_manifest_with_many_repeated_headers_is_parsed(spark):
    manifest_df = create_local_df(
        spark, [(MANIFEST * 5000,)], "content STRING"
    ).repartition(1)
    assert_same_rows(
        manifests.node_changes(manifest_df), MANIFEST_NODES + MANIFEST_NODES[-1:] * 4999
    )


def test_manifest_files_are_discovered_recursively(spark, tmp_path):
    site_ids_by_file = {
        "a/site_12/changes.yaml": 12,
        "b/site_12/changes.yaml": 12,
        "site_7.yaml": 7,
    }
    site_ids_by_file |= dict.fromkeys(
        ["east/changes.yaml", "west/changes.yaml", "a+b 100%.yaml"]
    )
    folder = tmp_path / "my files"
    for name in [*site_ids_by_file, "empty.yaml"]:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(MANIFEST if name in site_ids_by_file else "")
    manifests_df = manifests.read_manifests(spark, str(folder))
    assert_same_rows(manifests_df.filter("content = ''"), [(None, "empty.yaml", "")])
    assert_same_rows(
        manifests.read_manifests(spark, str(folder / "site_7.yaml")),
        [(7, "site_7.yaml", MANIFEST)],
    )
    changes_df = manifests.node_changes(manifests_df)
    assert_same_rows(
        changes_df,
        [
            (site_id, name, *row)
            for name, site_id in site_ids_by_file.items()
            for row in MANIFEST_NODES
        ],
    )


def test_missing_path_raises_unless_missing_ok(spark, tmp_path):
    path = str(tmp_path / "absent")
    assert manifests.node_changes(
        manifests.read_manifests(spark, path, missing_ok=True)
    ).isEmpty()
    for read in (manifests.read_manifests, snapshots.read_records):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            read(spark, path)
