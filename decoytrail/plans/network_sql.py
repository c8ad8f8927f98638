"""DuckDB SQL equivalents of the ``network`` queries that need only a fixed number of hops."""

from decoytrail.plans.sql_views import ATTRIBUTE_LIST, CLASSIFIED_CTE, VERTICES_CTE

GRAPH_VERTICES = f"""
WITH {VERTICES_CTE}
SELECT v.id, n.id IS NOT NULL AS has_record, {ATTRIBUTE_LIST}
FROM vertices v LEFT JOIN observed_nodes n ON n.id = v.id"""

DECOY_FREE_ROUTES = f"""
WITH RECURSIVE {CLASSIFIED_CTE},
    usable AS MATERIALIZED (
        SELECT * FROM observed_edges
        WHERE cost >= 0 AND isfinite(cost) AND src NOT IN (SELECT obs_id FROM classified WHERE outcome = 'failed')),
    routes(id, hops, total) AS (
        SELECT obs_id, 0, 0::DOUBLE FROM classified WHERE outcome = 'success'
        UNION ALL
        SELECT src, hops + 1, min(cost + total) FROM routes JOIN usable ON dst = id WHERE hops < 9 GROUP BY src, hops)
SELECT id, min(total) AS min_cost, min(hops) AS min_hops FROM routes GROUP BY id"""

EXPECTED_VISITS = f"""
WITH RECURSIVE {VERTICES_CTE},
    chances AS MATERIALIZED (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS chance FROM observed_edges),
    standing(id, step, walks) AS (
        SELECT id, 0, 1::DOUBLE FROM vertices
        UNION ALL
        SELECT dst, step + 1, sum(walks * chance) FROM standing JOIN chances ON src = id
        WHERE step < 9 GROUP BY dst, step)
SELECT id, sum(walks) AS visits, sum(IF(step = 9 OR id NOT IN (SELECT src FROM chances), walks, 0)) AS endings
FROM standing GROUP BY id"""

TRIANGLE_COUNTS = f"""
WITH {VERTICES_CTE},
    pairs AS MATERIALIZED (
        SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high FROM observed_edges WHERE src != dst),
    degrees AS (SELECT id, count(*) AS n FROM (SELECT unnest([low, high]) AS id FROM pairs) GROUP BY id),
    corners AS (
        SELECT unnest([a.low, a.high, b.high]) AS id
        FROM pairs a JOIN pairs b ON b.low = a.high SEMI JOIN pairs c ON c.low = a.low AND c.high = b.high),
    closed AS (SELECT id, count(*) AS t FROM corners GROUP BY id)
SELECT id, coalesce(n, 0) AS n_neighbors, coalesce(t, 0) AS n_triangles,
       coalesce(t / (n * (n - 1) / 2), 0) AS clustering
FROM vertices LEFT JOIN degrees USING (id) LEFT JOIN closed USING (id)"""
