"""DuckDB SQL equivalents of the queries in ``loading``."""

from decoytrail.plans.sql_views import (
    MANIFEST_CHANGES_CTE,
    SCANS_CTE,
    SITE_GRAPHS_CTE,
    build_attributes_differ_sql,
)

READ_GRAPH = f"WITH {SITE_GRAPHS_CTE} SELECT * FROM site_nodes"

EDGE_LIST = f"""
WITH {SITE_GRAPHS_CTE}
SELECT record_id, site_id, snapshot, edge.from_node.id AS src, edge.to_node.id AS dst,
       edge.action_type, edge.from_id, edge.to_id, edge.resulting_value, edge.cost
FROM edge_records"""

EMBEDDED_NODE_CONFLICTS = f"""
WITH {SITE_GRAPHS_CTE},
    ends AS (
        SELECT record_id, 'from' AS side, site_id, snapshot, edge.from_node AS embedded FROM edge_records
        UNION ALL SELECT record_id, 'to', site_id, snapshot, edge.to_node FROM edge_records)
SELECT e.record_id, side, e.site_id, e.snapshot, embedded.id AS node_id,
       IF(n.id IS NULL, 'missing', 'differs') AS problem
FROM ends e LEFT JOIN site_nodes n ON n.site_id = e.site_id AND n.snapshot = e.snapshot AND n.id = embedded.id
WHERE n.id IS NULL OR {build_attributes_differ_sql("embedded", "n")}"""

SNAPSHOT_JSON_LOAD = f"""
WITH {SITE_GRAPHS_CTE}
SELECT r.site_id, r.snapshot, count(*) AS n_records, count(n.id) AS n_nodes,
       count(*) FILTER (n.valuable_data) AS n_valuable, count(e.kind) AS n_edges,
       count(e.kind) - count(e.edge.resulting_value) AS n_without_result,
       max(e.edge.cost) FILTER (isfinite(e.edge.cost)) AS max_cost
FROM site_snapshots r LEFT JOIN site_nodes n USING (record_id) LEFT JOIN edge_records e USING (record_id)
GROUP BY r.site_id, r.snapshot"""

CHECK_INPUTS = f"""
WITH {SITE_GRAPHS_CTE},
    expected AS (
        SELECT * FROM (SELECT site_id FROM site_snapshots UNION SELECT site_id FROM site_manifests),
                      (VALUES ('base'), ('observed')) s(snapshot), (VALUES ('node'), ('edge')) k(kind)),
    usable AS (
        SELECT site_id, snapshot, 'node' AS kind, record_id FROM node_records
        UNION ALL SELECT site_id, snapshot, kind, record_id FROM edge_records)
SELECT site_id, snapshot, kind, count(record_id) AS n_rows, n_rows = 0 AS is_empty,
       site_id IN (SELECT site_id FROM site_manifests WHERE content IS NOT NULL) AS has_manifest
FROM expected LEFT JOIN usable USING (site_id, snapshot, kind) GROUP BY site_id, snapshot, kind"""

READ_NODE_CHANGES = f"WITH {MANIFEST_CHANGES_CTE} SELECT * FROM listed_nodes"

READ_EDGE_CHANGES = f"WITH {MANIFEST_CHANGES_CTE} SELECT * FROM listed_edges"

PARSE_NODE_RECORDS = f"WITH {SCANS_CTE} SELECT * FROM scans"
