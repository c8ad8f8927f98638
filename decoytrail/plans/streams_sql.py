"""DuckDB SQL for the expected contents of the ``streams`` output tables once all input has been processed."""

from decoytrail.plans.sql_views import (
    HITS_CTE,
    MANIFEST_CHANGES_CTE,
    SCANS_CTE,
    STEPS_CTE,
    build_best_matches_sql,
    build_outcomes_sql,
    build_similar_pairs_sql,
)
from decoytrail.schemas import CHANGE_TYPES

STREAM_WALK_INGEST = """
SELECT DISTINCT *, make_timestamp(epoch_us(seen_at))::DATE AS seen_day,
       epoch_us(logged_at) - epoch_us(seen_at) > 3600000000 AS is_late
FROM walk_steps"""

STREAM_VISITED_NODES = f"""
WITH {HITS_CTE}
SELECT node_id, min(walk_id) AS first_walk, count(*) AS n_visits,
       min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at
FROM hits WHERE outcome IS NOT NULL GROUP BY node_id"""

STREAM_DECOY_ALERTS = f"""
WITH {HITS_CTE},
    gaps AS (
        SELECT *, epoch_us(seen_at) - epoch_us(lag(seen_at) OVER (PARTITION BY node_id ORDER BY seen_at)) AS gap
        FROM hits WHERE outcome = 'failed'),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 21600000000) OVER (PARTITION BY node_id ORDER BY seen_at) AS incident
        FROM gaps)
SELECT node_id, min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at, base_id,
       count(*) AS n_hits, count(DISTINCT walk_id) AS n_walks
FROM numbered GROUP BY node_id, base_id, incident"""

STREAM_HOURLY_OUTCOMES = f"""
WITH {HITS_CTE}
SELECT to_timestamp(floor(epoch(seen_at) / 3600) * 3600) AS hour_start, coalesce(outcome, 'unmatched') AS outcome,
       count(*) AS n_steps, count(*) FILTER (step = 0) AS n_starts
FROM hits GROUP BY 1, 2"""

STREAM_WALK_PATHS = f"""
WITH {STEPS_CTE}
SELECT walk_id, string_agg(coalesce(node_id::VARCHAR, '?'), ',' ORDER BY step) AS path, count(*) AS walk_len,
       count(DISTINCT node_id) AS n_distinct, min(seen_at) AS started_at, max(seen_at) AS ended_at,
       min(step) = 0 AND max(step) = count(*) - 1 AS gapless
FROM steps GROUP BY walk_id"""

STREAM_NEW_LINK_HOPS = f"""
WITH {STEPS_CTE}
SELECT b.walk_id, b.step, a.node_id AS src, b.node_id AS dst, b.seen_at
FROM steps a JOIN steps b ON a.walk_id = b.walk_id AND a.step::BIGINT + 1 = b.step
WHERE a.node_id IS NOT NULL AND b.node_id IS NOT NULL
  AND NOT EXISTS (FROM base_edges e WHERE e.src = a.node_id AND e.dst = b.node_id)"""

STREAM_RESCAN_OUTCOMES = f"""
WITH {SCANS_CTE}, pairs AS ({build_similar_pairs_sql("latest_scans")}), matches AS ({build_best_matches_sql("pairs")})
SELECT id AS obs_id, line_id, scanned_at, base_id, score, outcome
FROM latest_scans LEFT JOIN ({build_outcomes_sql("matches")}) c ON c.obs_id = id"""

_COUNTS = ", ".join(
    f"(SELECT count(*) FROM listed_{kind} l WHERE l.site_id = m.site_id AND change = '{change}') AS {kind}_{change}"
    for kind in ("nodes", "edges")
    for change in CHANGE_TYPES
)

STREAM_MANIFEST_CHANGES = f"WITH {MANIFEST_CHANGES_CTE} SELECT site_id, file_name, {_COUNTS} FROM site_manifests m"
