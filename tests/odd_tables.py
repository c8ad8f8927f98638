"""Small synthetic input tables in which most rows cover an edge case."""

import math
import random
from pathlib import Path

from tests.support import add_parquet_file, make_timestamp, edge, node

MAX_BIGINT = 2**63 - 1


def _make_node(
    node_id: int, like: int | None = None, stored: float | None = None
) -> tuple:
    """Build a node row with the attribute values of machine ``like``. Every third machine is flagged as valuable."""
    like = node_id if like is None else like
    values = range(10 * like + 10, 10 * like + 18)
    return node(
        node_id,
        *values[:7],
        values[7] if stored is None else stored,
        valuable=like % 3 == 0,
    )


def _nodes() -> dict[str, list[tuple]]:
    unchanged = [
        *map(_make_node, range(4, 16)),
        _make_node(-1, 21, math.nan),
        _make_node(MAX_BIGINT, 24, -2.5),
        _make_node(16, 6),
    ]
    base = [
        *unchanged,
        _make_node(0),
        _make_node(1),
        _make_node(2, stored=0.0),
        _make_node(3),
        _make_node(17, stored=1e300),
    ]
    modified = [
        _make_node(0, stored=math.inf),
        _make_node(2, stored=-0.0),
        _make_node(3, stored=math.nan),
        node(17, 0),
    ]
    decoys = [_make_node(40, 9), _make_node(41, 12, -math.inf), _make_node(42, 15, 0.5)]
    log_entries = [
        ("modified", 0),
        ("modified", 0),
        ("added", 40),
        ("added", 41),
        ("Added", 42),
        ("removed", 1),
        ("", 77),
    ]
    return {
        "base_nodes": base,
        "observed_nodes": [*unchanged, *modified, *decoys],
        "node_changes": [(change, node_id, None) for change, node_id in log_entries],
    }


def _edges(rng: random.Random, node_ids: list[int]) -> dict[str, list[tuple]]:
    costs = [0.0, 0.25, 0.5, 1.0, -1.0, math.nan, math.inf]
    common = [
        edge(rng.choice(node_ids), rng.choice(node_ids), rng.choice(costs))
        for _ in range(45)
    ] + [edge(5, 5)] * 3
    return {
        "base_edges": [*common, edge(1, 2), edge(4, 6), edge(7, 8, 0.1), edge(9, 10)],
        "observed_edges": [
            *common,
            edge(4, 6),
            edge(4, 6),
            edge(7, 8, 0.2),
            edge(9, 40),
            edge(500, 501),
        ],
        "edge_changes": [
            *((change, 7, 8) for change in ("added", "modified", "removed")),
            *[
                ("removed", 1, 2),
                ("removed", 1, 2),
                ("added", 9, 40),
                ("removed", 70, 71),
                ("removed ", 9, 10),
            ],
        ],
    }


def _make_walk_steps(rng: random.Random, node_ids: list[int]) -> list[tuple]:
    steps = [
        (
            walk_id,
            step,
            rng.choice([*node_ids, None, 999]),
            make_timestamp(rng.uniform(0, 72)),
        )
        for walk_id in [-3, *range(0, 60, 2), MAX_BIGINT]
        for step in rng.sample(
            [-1, 0, 1, 2, 3, 10, 2**31 - 1, -(2**31)], rng.randint(1, 6)
        )
    ]
    steps += [
        (101, step, 40, timestamp)
        for step, timestamp in enumerate(
            [
                make_timestamp(100),
                make_timestamp(106),
                make_timestamp(112, 1),
                make_timestamp(112, 1),
            ]
        )
    ]
    delays = [
        make_timestamp(0),
        make_timestamp(1),
        make_timestamp(1, 1),
        make_timestamp(-2),
    ]
    reports = [
        (*step, step[3] + (rng.choice(delays) - make_timestamp(0))) for step in steps
    ]
    return reports + reports[::4]


def _make_node_lines(rng: random.Random) -> list[tuple]:
    def format_line(row: tuple) -> str:
        return f"NodeObject({','.join(map(str, row))})"

    lines = [
        format_line(
            _make_node(rng.choice([4, 4, 6, 17, 40, 60]), rng.choice([4, 6, 30]))
        )
        for _ in range(40)
    ]
    lines += [
        *map(
            format_line,
            [
                _make_node(8, stored=1e-5),
                _make_node(10, 31),
                _make_node(-1),
                node(5, 2**31),
            ],
        ),
        None,
        "",
    ]
    return [
        (line_id, make_timestamp(rng.randrange(8)), text)
        for line_id, text in enumerate(lines)
    ]


def _make_site_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def make_edge_record(
        source: tuple | None, target: tuple | None, cost: float | None = 0.5
    ) -> tuple:
        return ("edge", None, (1, source, target, 0, 0, rng.choice([None, 3]), cost))

    nodes = [_make_node(n, like=n // 2 * 3) for n in (5, 4, 3, 2, 1, 0)]
    valid_records = [("node", row, None) for row in nodes] + [
        make_edge_record(*rng.choices(nodes, k=2)) for _ in range(8)
    ]
    edge_case_records = [
        *[
            ("node", _make_node(7, 3), None),
            ("node", _make_node(3, 50), None),
            ("node", _make_node(8, 51, math.nan), None),
        ],
        *[("node", None, None), ("node", (9, None, *nodes[0][2:]), None)],
        *[("Node", nodes[0], None), (None, None, None)],
        *[
            ("edge", None, None),
            make_edge_record(None, nodes[0]),
            make_edge_record(nodes[0], _make_node(99), math.nan),
        ],
        *[
            make_edge_record((5, *[None] * 9), _make_node(7, 3), math.inf),
            make_edge_record(nodes[1], nodes[1], None),
        ],
    ]
    records_by_snapshot = {
        (1, "base"): valid_records,
        (1, "observed"): valid_records[1:] + edge_case_records,
        (1, "Base"): edge_case_records,
        (2, "base"): valid_records,
        (2, "observed"): valid_records[:3],
        (3, "base"): valid_records,
        (4, "base"): valid_records,
        (4, "observed"): valid_records,
    }
    records = [
        (*key, *record)
        for key, snapshot_records in records_by_snapshot.items()
        for record in snapshot_records
    ]
    lines = [
        "Edges:",
        "\tAdded:",
        "5: 7",
        "Nodes:",
        "\tModified: [1, ?]",
        "\tRemoved: [5]",
        "\tAdded:",
        "\t\t5: 7",
        "",
    ]
    manifest = "\r\n".join(lines)
    manifests_by_site = {1: manifest, 2: "", 3: manifest, 4: None, 5: "junk"}
    return {
        "site_snapshots": [
            (record_id, *record) for record_id, record in enumerate(records)
        ],
        "site_manifests": [
            (site_id, f"site_{site_id}/changes.yaml", text)
            for site_id, text in manifests_by_site.items()
        ],
    }


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Return the rows of each input table, keyed by table name."""
    rng, node_tables = random.Random(7), _nodes()
    node_ids = [row[0] for row in node_tables["observed_nodes"]] + [300]
    graph_tables = node_tables | _edges(rng, node_ids) | _make_site_tables(rng)
    return graph_tables | {
        "walk_steps": _make_walk_steps(rng, node_ids),
        "node_lines": _make_node_lines(rng),
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the input tables to ``data_dir`` as Parquet and return its path."""
    for name, rows in tables.items():
        add_parquet_file(data_dir, name, rows)
    return str(data_dir)
