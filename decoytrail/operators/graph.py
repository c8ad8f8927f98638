"""Basic operations on a directed multigraph given as a node table and an edge table.

An *edge* is a row of the edge table. A *link* is a distinct ``(src, dst)`` pair, which may have parallel edges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from decoytrail.frames import aggregate, union_by_name
from decoytrail.operators.joins import skew_safe_join
from decoytrail.schemas import ATTRIBUTES
from decoytrail.settings import task_rows
from decoytrail.storage.scratch import StagedTable, stage

# Stage a chain of joins after this many hops, to keep query plans small for any walk length.
HOPS_PER_PLAN = 10

# Replicating hub state is only worthwhile up to this many messages per link.
MAX_MESSAGES_PER_LINK = 1.25


def vertex_ids(nodes: DataFrame, edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct ``id`` of all nodes and edge endpoints, including endpoints without a node record."""
    return (
        nodes.select(*by, "id")
        .union(edges.selectExpr(*by, "explode(array(src, dst))"))
        .distinct()
    )


def vertices(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every vertex with ``has_record`` and its attributes, which are null if it has no node record."""
    return (
        vertex_ids(nodes, edges)
        .join(nodes.selectExpr("*", "true AS has_record"), "id", "left")
        .selectExpr("id", "has_record IS NOT NULL AS has_record", *ATTRIBUTES)
    )


def links(edges: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` pairs."""
    return edges.select("src", "dst").distinct()


def weighted_links(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct ``(src, dst)`` pairs, with their edge count as ``weight``."""
    return aggregate(edges, [*by, "src", "dst"], weight="count(*)")


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` in every edge."""
    return edges.withColumns({"src": edges["dst"], "dst": edges["src"]})


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *other_columns
    )


def neighbor_pairs(edges: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` pairs of adjacent vertices in both directions, excluding self-loops."""
    return symmetrize_edges(edges.select("src", "dst").filter("src != dst")).distinct()


def join_endpoint_attributes(
    pairs: DataFrame, vertex_attributes: DataFrame
) -> DataFrame:
    """Join ``vertex_attributes`` by ``id`` to both endpoints, prefixing its columns with ``src_`` and ``dst_``.

    Pairs are dropped unless both endpoints have a row in ``vertex_attributes``.
    """
    columns = [name for name in vertex_attributes.columns if name != "id"]
    for endpoint in ("src", "dst"):
        pairs = skew_safe_join(
            pairs,
            vertex_attributes.selectExpr(
                f"id AS {endpoint}",
                *(f"{name} AS {endpoint}_{name}" for name in columns),
            ),
            [endpoint],
        )
    return pairs


def explode_endpoints(edges: DataFrame) -> DataFrame:
    """Return one row per edge endpoint: that endpoint as ``id``, the other as ``neighbor``, and ``is_outgoing``."""
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (id, neighbor, is_outgoing)",
        *other_columns,
    )


def compute_degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(id, n_in, n_out)`` for every endpoint. A self-loop counts once in each direction."""
    return aggregate(
        explode_endpoints(edges),
        [*by, "id"],
        n_in="count_if(NOT is_outgoing)",
        n_out="count_if(is_outgoing)",
    )


def induced_edges(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in ``ids``, a table of distinct ``id`` values."""
    return _filter_by_endpoints(edges, ids, "left_semi")


def exclude_incident_edges(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the edges with neither endpoint in ``ids``, a table of distinct ``id`` values."""
    return _filter_by_endpoints(edges, ids, "left_anti")


def _filter_by_endpoints(edges: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    filtered = edges
    for endpoint in ("src", "dst"):
        filtered = skew_safe_join(
            filtered, ids.selectExpr(f"id AS {endpoint}"), [endpoint], how
        )
    return filtered.select(*edges.columns)


def propagate_messages(
    link_rows: DataFrame,
    state: DataFrame,
    n_hops: int,
    message_exprs: Sequence[str],
    self_messages: DataFrame,
    **agg_exprs: str,
) -> DataFrame:
    """Run message passing: at each hop, every vertex aggregates messages from the vertices it links to.

    Args:
        link_rows: A staged table of ``src``, ``dst`` and any other columns that the messages need.
        state: Initial state, with one row per ``id``.
        n_hops: Number of message-passing iterations.
        message_exprs: Named SQL expressions over a link and the state of its ``dst``, which are sent to its ``src``.
        self_messages: Rows keyed by ``id`` that are added to the messages at every hop. Columns missing from either
            side are filled with null.
        **agg_exprs: Aggregate expressions over a vertex's messages that produce its new state.

    Messages are partially aggregated before the shuffle, so a hub's messages are never collected in a single task. All
    hops in one query plan reuse a single shuffle of the links.
    """
    for hop in range(1, n_hops + 1):
        messages = skew_safe_join(
            link_rows, state.withColumnRenamed("id", "dst"), ["dst"]
        ).selectExpr("src AS id", *message_exprs)
        state = aggregate(union_by_name(messages, self_messages), ["id"], **agg_exprs)
        if hop % HOPS_PER_PLAN == 0:
            state = stage(state)
    return state


def propagate_state(
    link_rows: StagedTable, initial_state: DataFrame, n_hops: int, **agg_exprs: str
) -> DataFrame:
    """Like ``propagate_messages``, for a wide state that is itself the message. Only messages are shuffled.

    Each state is sent from the task that aggregated it. To avoid skew at hubs, a vertex keeps one replica (``copy``)
    of its state per ``task_rows`` incoming links. A vertex with no incoming links gets no messages until the last hop.
    """
    degrees = compute_degrees(link_rows.rows).selectExpr(
        "id", "n_out", f"ceil(n_in / {task_rows(initial_state.sparkSession)}) AS copies"
    )
    degrees = StagedTable(
        degrees, n_messages="coalesce(sum(double(n_out) * copies), 0)"
    )
    if degrees["n_messages"] > MAX_MESSAGES_PER_LINK * link_rows.count:
        return propagate_messages(
            link_rows.rows,
            initial_state,
            n_hops,
            list(agg_exprs),
            initial_state,
            **agg_exprs,
        )

    replica_counts = degrees.rows.select("id", "copies")
    routes = join_endpoint_attributes(link_rows.rows, replica_counts).selectExpr(
        "src AS id",
        "src_copies AS copies",
        "dst",
        "pmod(xxhash64(src), dst_copies) AS dst_copy",
    )
    routes = stage(routes)
    initial_state = stage(initial_state.join(replica_counts, "id", "left"))

    def explode_replicas(df: DataFrame, hop: int) -> DataFrame:
        replica_ids_sql = (
            "array(0L)"
            if hop == n_hops
            else "IF(copies > 0, sequence(0L, copies - 1), NULL)"
        )
        return df.selectExpr("*", f"explode({replica_ids_sql}) AS copy").drop("copies")

    state = explode_replicas(initial_state, 0)
    for hop in range(1, n_hops + 1):
        senders = state.withColumnsRenamed({"id": "dst", "copy": "dst_copy"}).hint(
            "merge"
        )
        messages = (
            explode_replicas(routes, hop)
            .join(senders, ["dst", "dst_copy"])
            .select("id", "copy", *agg_exprs)
        )
        state = aggregate(
            union_by_name(messages, explode_replicas(initial_state, hop)),
            ["id", "copy"],
            **agg_exprs,
        )
        if hop % HOPS_PER_PLAN == 0:
            state = stage(state)
    return state.drop("copy")
