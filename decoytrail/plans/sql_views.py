"""Named subqueries that several of the DuckDB statements beside the queries share."""

from decoytrail.schemas import (
    ATTRIBUTES,
    EDGE_PAYLOAD_COLUMNS,
    INTEGER_ATTRIBUTES,
    NODE_COLUMNS,
)

ATTRIBUTE_LIST = ", ".join(ATTRIBUTES)
INTERSECTION_SIZE_SQL = (
    "("
    + " + ".join(
        f"coalesce(list_contains(b.f, o.f[{place}])::INT, 0)" for place in range(1, 10)
    )
    + ")"
)
JACCARD_SQL = (
    f"{INTERSECTION_SIZE_SQL} / (len(o.f) + len(b.f) - {INTERSECTION_SIZE_SQL})"
)


def build_feature_sets_sql(table: str) -> str:
    """All columns of a node table, with each node's set as ``f``."""
    return f"""SELECT *, list_sort(list_distinct([{", ".join(INTEGER_ATTRIBUTES)}, valuable_data::BIGINT,
        CASE WHEN stored_value >= -pow(2, 63) AND stored_value < pow(2, 63)
             THEN floor(stored_value)::BIGINT + (stored_value - floor(stored_value) >= 0.5)::BIGINT END])) AS f
        FROM {table}"""


def build_similar_pairs_sql(observed: str) -> str:
    """All pairs above 0.5. They share over half of each set, so the larger halves of the two sets overlap."""
    halves = "SELECT id, f, unnest(f[len(f) // 2 + 1:]) AS value FROM ({})"
    return f"""SELECT o.id AS obs_id, b.id AS base_id, {JACCARD_SQL} AS score
        FROM ({halves.format(build_feature_sets_sql(observed))}) o JOIN ({halves.format(build_feature_sets_sql("base_nodes"))}) b USING (value)
        GROUP BY o.id, b.id, o.f, b.f HAVING {JACCARD_SQL} > 0.5"""


def build_best_matches_sql(pairs: str) -> str:
    """Each observed node's best pair."""
    return f"SELECT * FROM {pairs} QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY score DESC, base_id) = 1"


def build_outcomes_sql(matches: str) -> str:
    """Matches with their outcome."""
    return f"""SELECT m.*, CASE
            WHEN NOT b.valuable_data THEN 'skipped'
            WHEN obs_id IN (SELECT node_id FROM node_changes WHERE change = 'added')
              OR base_id IN (SELECT node_id FROM node_changes WHERE change = 'modified') THEN 'failed'
            ELSE 'success' END AS outcome
        FROM {matches} m JOIN base_nodes b ON b.id = m.base_id"""


def build_attributes_differ_sql(left: str, right: str) -> str:
    """The condition that two rows or structs differ in an attribute."""
    return (
        "("
        + " OR ".join(
            f"{left}.{name} IS DISTINCT FROM {right}.{name}" for name in ATTRIBUTES
        )
        + ")"
    )


def build_link_diff_sql(observed: str, base: str, link: str) -> str:
    """The links whose sorted lists of edges differ between two edge tables."""
    edges = f"list_sort(list(struct_pack({', '.join(EDGE_PAYLOAD_COLUMNS)})))"
    return f"""SELECT {link},
               CASE WHEN b IS NULL THEN 'added' WHEN o IS NULL THEN 'removed' ELSE 'modified' END AS change,
               coalesce(len(b), 0) AS n_base, coalesce(len(o), 0) AS n_observed
        FROM (SELECT {link}, {edges} AS b FROM {base} GROUP BY {link})
             FULL JOIN (SELECT {link}, {edges} AS o FROM {observed} GROUP BY {link}) USING ({link})
        WHERE b IS DISTINCT FROM o"""


def build_link_log_counts_sql(log: str, observed: str, base: str, link: str) -> str:
    """The changes of links that an edge log explains or falsely claims, with the number of such entries as ``n``."""
    seen, known = (
        f"SELECT {link}, {', '.join(EDGE_PAYLOAD_COLUMNS)} FROM {edges}"
        for edges in (observed, base)
    )
    return f"""WITH diff AS ({build_link_diff_sql(observed, base, link)}),
        entries AS (SELECT {link}, change AS entry FROM {log} WHERE change IN ('added', 'modified', 'removed')),
        moves AS (SELECT {link}, 'removed' AS entry FROM ({known} EXCEPT ALL {seen})
                  UNION SELECT {link}, 'added' FROM ({seen} EXCEPT ALL {known})),
        edits AS (SELECT {link}, change AS entry FROM diff WHERE change = 'modified'),
        happened AS (FROM moves UNION FROM edits),
        unexplained AS (SELECT {link} FROM (FROM moves EXCEPT FROM entries)
                        EXCEPT SELECT {link} FROM (FROM edits INTERSECT FROM entries))
        SELECT {link}, entry AS change, count(*) AS n FROM entries ANTI JOIN happened USING ({link}, entry) GROUP BY ALL
        UNION ALL
        SELECT {link}, change, count(*) FROM entries SEMI JOIN happened USING ({link}, entry)
            JOIN diff USING ({link}) ANTI JOIN unexplained USING ({link}) GROUP BY ALL"""


def build_coverage_cutoff_sql(coverage: float) -> str:
    """The steps, with outcomes, of the logged walks that are kept at ``coverage``. Needs ``PROGRESS``."""
    return f"""SELECT h.* FROM hits h JOIN progress USING (walk_id)
        WHERE n_before < (SELECT count(*) FROM observed_nodes) * {coverage}::DOUBLE"""


PAIRS_CTE = f"pairs AS MATERIALIZED ({build_similar_pairs_sql('observed_nodes')})"
CLASSIFIED_CTE = f"{PAIRS_CTE}, matches AS ({build_best_matches_sql('pairs')}), classified AS MATERIALIZED ({build_outcomes_sql('matches')})"

VERTICES_CTE = """vertices AS (
    SELECT id FROM observed_nodes UNION SELECT src FROM observed_edges UNION SELECT dst FROM observed_edges)"""

STEPS_CTE = "steps AS (SELECT DISTINCT * FROM walk_steps)"
HITS_CTE = f"""{CLASSIFIED_CTE}, {STEPS_CTE},
    hits AS (SELECT s.*, c.base_id, c.outcome FROM steps s LEFT JOIN classified c ON c.obs_id = s.node_id),
    visited AS (SELECT node_id, min(walk_id) AS first_walk FROM hits WHERE outcome IS NOT NULL GROUP BY node_id)"""
PROGRESS_CTE = f"""{HITS_CTE},
    progress AS (
        SELECT walk_id, sum(count(node_id)) OVER (ORDER BY walk_id) - count(node_id) AS n_before
        FROM (SELECT DISTINCT walk_id FROM steps) LEFT JOIN visited ON first_walk = walk_id GROUP BY walk_id)"""

_INTEGER_FIELDS = ", ".join(
    f"try_cast(p[{i}] AS INT) AS {name}"
    for i, name in enumerate(INTEGER_ATTRIBUTES, start=2)
)
SCANS_CTE = rf"""scans AS (
    SELECT * FROM (
        SELECT line_id, scanned_at, try_cast(p[1] AS BIGINT) AS id, {_INTEGER_FIELDS},
               try_cast(p[9] AS DOUBLE) AS stored_value, lower(p[10]) = 'true' AS valuable_data
        FROM (SELECT *, string_split(line[12:-2], ',') AS p FROM node_lines WHERE regexp_full_match(line,
            'NodeObject\(([0-9]+,){{8}}([0-9]+\.?[0-9]*|\.[0-9]+)([Ee][+-]?[0-9]+)?,'
            || '([Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee])\)')))
    WHERE COLUMNS(*) IS NOT NULL),
    latest_scans AS (
        SELECT * FROM scans QUALIFY row_number() OVER (PARTITION BY id ORDER BY scanned_at DESC, line_id DESC) = 1)"""

SITE_GRAPHS_CTE = f"""node_records AS (
        SELECT site_id, snapshot, node.id, record_id, {", ".join(f"node.{name}" for name in ATTRIBUTES)}
        FROM site_snapshots
        WHERE kind = 'node' AND {" AND ".join(f"node.{name} IS NOT NULL" for name in NODE_COLUMNS)}),
    site_nodes AS (
        SELECT * FROM node_records
        QUALIFY row_number() OVER (PARTITION BY site_id, snapshot, id ORDER BY record_id) = 1),
    edge_records AS (
        SELECT * FROM site_snapshots
        WHERE kind = 'edge' AND edge.from_node.id IS NOT NULL AND edge.to_node.id IS NOT NULL)"""

MANIFEST_CHANGES_CTE = r"""manifest_lines AS (
        SELECT site_id, file_name, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
        FROM (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n') AS lines FROM site_manifests)),
    placed_lines AS (
        SELECT *,
            last_value(nullif(regexp_extract(line, '^(Nodes|Edges):', 1), '') IGNORE NULLS) OVER so_far AS section,
            lower(trim(last_value(
                nullif(regexp_extract(line, '^(Nodes|Edges|\tModified|\tRemoved|\tAdded):', 1), '') IGNORE NULLS
            ) OVER so_far, chr(9))) AS change,
            trim(regexp_extract(line, '^\t(?:Modified|Removed):(.*)', 1), ' ' || chr(9)) AS items,
            try_cast(regexp_extract(line, '^[ \t]*([0-9]+)[ \t]*:[ \t]*[0-9]+[ \t]*$', 1) AS BIGINT) AS src,
            try_cast(regexp_extract(line, '^[ \t]*[0-9]+[ \t]*:[ \t]*([0-9]+)[ \t]*$', 1) AS BIGINT) AS dst
        FROM manifest_lines WINDOW so_far AS (PARTITION BY site_id ORDER BY line_no)),
    inline_items AS (
        SELECT site_id, file_name, change,
               unnest(string_split(regexp_replace(arg_max(items, line_no), '^\[|\]$', '', 'g'), ',')) AS item
        FROM placed_lines WHERE section = 'Nodes' AND items != '' GROUP BY site_id, file_name, change),
    listed_nodes AS (
        SELECT site_id, file_name, change, dst AS node_id, src AS anchor_id
        FROM placed_lines WHERE section = 'Nodes' AND change = 'added' AND src IS NOT NULL AND dst IS NOT NULL
        UNION ALL
        SELECT site_id, file_name, change,
               try_cast(regexp_extract(item, '^[ \t]*([0-9]+)[ \t]*$', 1) AS BIGINT) AS node_id, NULL
        FROM inline_items WHERE node_id IS NOT NULL),
    listed_edges AS (
        SELECT site_id, line_no, file_name, change, src, dst
        FROM placed_lines WHERE section = 'Edges' AND change != 'edges' AND src IS NOT NULL AND dst IS NOT NULL)"""
