"""DuckDB reference SQL for the queries in ``audits`` that involve no random sampling."""

from decoytrail.plans.loading_sql import EDGE_LIST
from decoytrail.plans.sql_views import (
    MANIFEST_CHANGES_CTE,
    JACCARD_SQL,
    SITE_GRAPHS_CTE,
    build_attributes_differ_sql,
    build_link_log_counts_sql,
    build_link_diff_sql,
    build_feature_sets_sql,
)

_SITES_CTE = f"""{SITE_GRAPHS_CTE}, {MANIFEST_CHANGES_CTE},
    sites AS (
        SELECT site_id FROM site_manifests WHERE content IS NOT NULL
        INTERSECT SELECT site_id FROM site_nodes WHERE snapshot = 'base'
        INTERSECT SELECT site_id FROM site_nodes WHERE snapshot = 'observed'),
    known AS ({build_feature_sets_sql("site_nodes")} WHERE snapshot = 'base' AND site_id IN (FROM sites)),
    seen AS ({build_feature_sets_sql("site_nodes")} WHERE snapshot = 'observed' AND site_id IN (FROM sites))"""

SITE_MATCH_OUTCOMES = f"""
WITH {_SITES_CTE},
    best AS (
        SELECT site_id, o.id AS id, b.id AS base_id, {JACCARD_SQL} AS score, b.valuable_data AS is_target
        FROM seen o JOIN known b USING (site_id) WHERE score > 0.5
        QUALIFY row_number() OVER (PARTITION BY site_id, o.id ORDER BY score DESC, b.record_id) = 1)
SELECT site_id, id AS obs_id, base_id, score, CASE
    WHEN NOT is_target THEN 'skipped'
    WHEN is_target THEN IF(EXISTS (
        FROM listed_nodes l WHERE l.site_id = seen.site_id
        AND (change = 'added' AND node_id = seen.id OR change = 'modified' AND node_id = base_id)), 'failed', 'success')
    END AS outcome
FROM seen LEFT JOIN best USING (site_id, id)"""


def _build_reconciliation_sql(actual_sql: str, listed_sql: str) -> str:
    return f"""WITH {_SITES_CTE}, actual AS ({actual_sql}), listed AS ({listed_sql}),
    tagged AS (
        SELECT *, 'actual' AS tag FROM actual UNION ALL SELECT *, 'listed' FROM listed
        UNION ALL SELECT *, 'agreed' FROM (FROM actual INTERSECT FROM listed))
SELECT site_id, change, count(*) FILTER (tag = 'actual') AS n_actual, count(*) FILTER (tag = 'listed') AS n_listed,
       count(*) FILTER (tag = 'agreed') AS n_agreed
FROM (FROM sites, (VALUES ('added'), ('modified'), ('removed')) c(change)) LEFT JOIN tagged USING (site_id, change)
GROUP BY site_id, change"""


SITE_MANIFEST_RECONCILE = _build_reconciliation_sql(
    f"""SELECT site_id, id,
               CASE WHEN b.f IS NULL THEN 'added' WHEN o.f IS NULL THEN 'removed' ELSE 'modified' END AS change
        FROM seen o FULL JOIN known b USING (site_id, id) WHERE {build_attributes_differ_sql("o", "b")}""",
    "SELECT DISTINCT site_id, node_id, change FROM listed_nodes",
)

_LINK_KEY = "site_id, src, dst"
_SITES_WITH_EDGES = """SELECT site_id FROM edge_records WHERE snapshot = 'base'
    INTERSECT SELECT site_id FROM edge_records WHERE snapshot = 'observed'"""
_OBSERVED, _BASE = (
    f"(FROM ({EDGE_LIST}) WHERE snapshot = '{name}' AND site_id IN ({_SITES_WITH_EDGES}))"
    for name in ("observed", "base")
)
_EDGE_RECONCILIATION = _build_reconciliation_sql(
    f"SELECT {_LINK_KEY}, change FROM ({build_link_diff_sql(_OBSERVED, _BASE, _LINK_KEY)})",
    f"SELECT {_LINK_KEY}, change FROM ({build_link_log_counts_sql('listed_edges', _OBSERVED, _BASE, _LINK_KEY)})",
)

SITE_EDGE_RECONCILE = f"WITH {SITE_GRAPHS_CTE} SELECT *, site_id IN ({_SITES_WITH_EDGES}) AS has_edges FROM ({_EDGE_RECONCILIATION})"
