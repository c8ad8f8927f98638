"""DuckDB SQL equivalents of the queries in ``changes``."""

from decoytrail.plans.sql_views import (
    ATTRIBUTE_LIST,
    PAIRS_CTE,
    SCANS_CTE,
    build_best_matches_sql,
    build_attributes_differ_sql,
    build_link_log_counts_sql,
    build_link_diff_sql,
    build_similar_pairs_sql,
)
from decoytrail.schemas import ATTRIBUTES

_CHANGED_ATTRIBUTES_SQL = ", ".join(
    f"IF(o.{name} != b.{name}, '{name}', NULL)" for name in ATTRIBUTES
)

NODE_SNAPSHOT_DIFF = f"""
SELECT coalesce(o.id, b.id) AS node_id,
       CASE WHEN b.id IS NULL THEN 'added' WHEN o.id IS NULL THEN 'removed' ELSE 'modified' END AS change,
       nullif(concat_ws(',', {_CHANGED_ATTRIBUTES_SQL}), '') AS changed_fields
FROM observed_nodes o FULL JOIN base_nodes b ON o.id = b.id WHERE {build_attributes_differ_sql("o", "b")}"""

NODE_LOG_RECONCILE = f"""
WITH actual AS (SELECT *, true AS is_true FROM ({NODE_SNAPSHOT_DIFF})),
    logged AS (SELECT node_id, change, count(*) AS n FROM node_changes GROUP BY ALL)
SELECT node_id, change, IF(is_true, 'unlogged', 'unfounded') AS status, coalesce(n, 0) AS n_entries,
       node_id IN (SELECT id FROM (FROM base_nodes UNION FROM observed_nodes) WHERE valuable_data) AS valuable
FROM actual FULL JOIN logged USING (node_id, change) WHERE is_true IS NULL OR n IS NULL"""

_LINK_DIFF = build_link_diff_sql("observed_edges", "base_edges", "src, dst")

EDGE_SNAPSHOT_DIFF = f"""
SELECT *, EXISTS (FROM edge_changes e WHERE e.src = c.src AND e.dst = c.dst AND e.change = c.change) AS logged
FROM ({_LINK_DIFF}) c"""

EDGE_LOG_RECONCILE = f"""
SELECT src, dst, change, IF(n IS NULL, 'unlogged', 'unfounded') AS status, coalesce(n, 0) AS n_entries
FROM ({_LINK_DIFF})
FULL JOIN ({build_link_log_counts_sql("edge_changes", "observed_edges", "base_edges", "src, dst")}) USING (src, dst, change)
WHERE n IS NULL OR n_base IS NULL"""

DEGREE_CHANGES = """
WITH counted AS (
    SELECT id, (SELECT count(*) FROM base_edges WHERE dst = id) AS base_in,
               (SELECT count(*) FROM base_edges WHERE src = id) AS base_out,
               (SELECT count(*) FROM observed_edges WHERE dst = id) AS obs_in,
               (SELECT count(*) FROM observed_edges WHERE src = id) AS obs_out
    FROM (SELECT id FROM base_nodes UNION SELECT id FROM observed_nodes
          UNION SELECT unnest([src, dst]) FROM base_edges UNION SELECT unnest([src, dst]) FROM observed_edges))
SELECT *, id IN (SELECT id FROM observed_nodes) AND base_in > 0 AND obs_in = 0 AS cut_off FROM counted"""

NODE_HISTORY = f"""
WITH {SCANS_CTE},
    instants AS (
        SELECT *, struct_pack({ATTRIBUTE_LIST}) AS fields FROM scans
        QUALIFY row_number() OVER (PARTITION BY id, scanned_at ORDER BY line_id DESC) = 1),
    marked AS (
        SELECT *, fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY id ORDER BY scanned_at) AS is_new
        FROM instants),
    numbered AS (
        SELECT *, sum(is_new::INT) OVER (PARTITION BY id ORDER BY scanned_at)::INT AS version_no FROM marked)
SELECT id, version_no, min(scanned_at) AS valid_from,
       lead(min(scanned_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
       count(*) AS n_scans, {ATTRIBUTE_LIST}
FROM numbered GROUP BY id, version_no, {ATTRIBUTE_LIST}"""

APPLY_EDGE_CHANGES = """
WITH known AS (SELECT DISTINCT src, dst FROM base_edges),
    put AS (SELECT DISTINCT src, dst FROM edge_changes WHERE change IN ('added', 'modified'))
SELECT *, 'new' AS status FROM (FROM put EXCEPT FROM known)
UNION ALL SELECT *, 'changed' FROM (FROM put INTERSECT FROM known)
UNION ALL SELECT *, 'kept'
FROM (FROM known EXCEPT FROM put EXCEPT SELECT src, dst FROM edge_changes WHERE change = 'removed')"""

_UPSERTED_CTE = f"""{SCANS_CTE},
    upserted AS (
        SELECT id, {ATTRIBUTE_LIST}, line_id, scanned_at FROM latest_scans
        UNION ALL SELECT *, NULL, NULL FROM observed_nodes WHERE id NOT IN (SELECT id FROM latest_scans))"""

UPSERT_NODE_RECORDS = f"WITH {_UPSERTED_CTE} SELECT * FROM upserted"

INCREMENTAL_REMATCH = f"""
WITH {PAIRS_CTE}, {_UPSERTED_CTE}, new_pairs AS ({build_similar_pairs_sql("upserted")})
SELECT obs_id, CASE WHEN a.base_id IS NULL THEN 'gained' WHEN z.base_id IS NULL THEN 'lost'
                    WHEN a.base_id != z.base_id THEN 'moved' WHEN a.score != z.score THEN 'rescored' END AS change,
       a.base_id AS old_base_id, a.score AS old_score, z.base_id AS new_base_id, z.score AS new_score
FROM ({build_best_matches_sql("pairs")}) a FULL JOIN ({build_best_matches_sql("new_pairs")}) z USING (obs_id) WHERE change IS NOT NULL"""
