"""DuckDB SQL equivalents of the queries in ``matching``."""

from decoytrail.plans.sql_views import (
    CLASSIFIED_CTE,
    PAIRS_CTE,
    JACCARD_SQL,
    build_attributes_differ_sql,
    build_similar_pairs_sql,
    build_feature_sets_sql,
)

VALUABLE_NODES = "SELECT id FROM base_nodes WHERE valuable_data"

FEATURE_SETS = f"""
SELECT snapshot, id, array_to_string(f, ',') AS features, len(f)::INT AS n_features
FROM (SELECT 'base' AS snapshot, * FROM ({build_feature_sets_sql("base_nodes")})
      UNION ALL SELECT 'observed', * FROM ({build_feature_sets_sql("observed_nodes")}))"""

JACCARD_SCORES = f"""
SELECT id, len(list_intersect(o.f, b.f))::INT AS n_common, len(list_distinct(o.f || b.f))::INT AS n_union,
       {JACCARD_SQL} AS score
FROM ({build_feature_sets_sql("observed_nodes")}) o JOIN ({build_feature_sets_sql("base_nodes")}) b USING (id)"""

SIMILARITY_JOIN = build_similar_pairs_sql("observed_nodes")

BEST_MATCH = f"WITH {CLASSIFIED_CTE} SELECT * FROM matches"

CLASSIFY_MATCHES = f"WITH {CLASSIFIED_CTE} SELECT * FROM classified"

TOP_MATCH_CANDIDATES = f"""
WITH {PAIRS_CTE}
SELECT obs_id, row_number() OVER (PARTITION BY obs_id ORDER BY score DESC, base_id)::INT AS place, base_id, score,
       count(*) OVER (PARTITION BY obs_id) AS n_candidates, count(*) OVER (PARTITION BY obs_id, score) AS n_tied
FROM pairs QUALIFY place <= 3"""

LOOKALIKE_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED ({build_similar_pairs_sql("base_nodes")}),
    chained(id, other) AS (
        SELECT id, id FROM base_nodes UNION SELECT id, base_id FROM chained JOIN links ON obs_id = other)
SELECT id, group_id, count(*) OVER same AS group_size, count(*) FILTER (valuable_data) OVER same AS n_valuable
FROM (SELECT id, min(other) AS group_id FROM chained GROUP BY id) JOIN base_nodes USING (id)
WINDOW same AS (PARTITION BY group_id)"""

THRESHOLD_SWEEP = f"""
WITH {CLASSIFIED_CTE}
SELECT pct::INT AS threshold_pct, count(obs_id) AS n_matched, count(*) FILTER (obs_id = base_id) AS n_correct,
       count(*) FILTER (outcome = 'success') AS n_success, count(*) FILTER (outcome = 'failed') AS n_failed,
       n_correct / nullif(n_matched, 0) AS match_precision,
       n_correct / (SELECT nullif(count(*), 0) FROM base_nodes JOIN observed_nodes USING (id)) AS match_recall
FROM range(50, 91, 10) levels(pct) LEFT JOIN classified ON score > pct / 100 GROUP BY pct"""

VERIFIED_OUTCOMES = f"""
WITH {CLASSIFIED_CTE}
SELECT CASE WHEN b.id IS NULL THEN 'added' WHEN {build_attributes_differ_sql("o", "b")} THEN 'modified' ELSE 'unchanged' END AS truth,
       coalesce(outcome, 'unmatched') AS outcome, count(*) AS n_nodes, count(*) FILTER (obs_id = base_id) AS n_same_id
FROM observed_nodes o LEFT JOIN base_nodes b ON b.id = o.id LEFT JOIN classified ON obs_id = o.id GROUP BY 1, 2"""

DECOY_COVER = f"""
WITH {CLASSIFIED_CTE},
    marked AS (SELECT *, obs_id IN (SELECT node_id FROM node_changes WHERE change = 'added') AS is_decoy FROM pairs)
SELECT id AS base_id, count(obs_id) AS n_lookalikes, count(*) FILTER (is_decoy) AS n_decoys,
       max(score) FILTER (is_decoy) AS best_decoy_score,
       (SELECT count(*) FROM classified c WHERE c.base_id = b.id AND outcome = 'success') AS n_exposed
FROM base_nodes b LEFT JOIN marked ON marked.base_id = id WHERE valuable_data GROUP BY id"""


def _build_neighbor_lists_sql(edges_table: str) -> str:
    return f"""SELECT src AS id, list(dst) AS near
        FROM (SELECT src, dst FROM {edges_table} UNION SELECT dst, src FROM {edges_table}) WHERE src != dst GROUP BY src"""


NEIGHBORHOOD_SIMILARITY = f"""
WITH {PAIRS_CTE}
SELECT pairs.*, coalesce(len(list_intersect(o.near, b.near)), 0) AS n_common,
       coalesce(len(o.near), 0) + coalesce(len(b.near), 0) - n_common AS n_union,
       coalesce(n_common / nullif(n_union, 0), 0) AS neighbor_score
FROM pairs LEFT JOIN ({_build_neighbor_lists_sql("observed_edges")}) o ON o.id = obs_id
           LEFT JOIN ({_build_neighbor_lists_sql("base_edges")}) b ON b.id = base_id"""

SIMRANK_MATCHES = f"""
WITH RECURSIVE {PAIRS_CTE},
    combinations AS MATERIALIZED (
        SELECT pairs.*, o.dst AS next_obs, b.dst AS next_base
        FROM pairs LEFT JOIN (SELECT DISTINCT src, dst FROM observed_edges) o ON o.src = obs_id
                   LEFT JOIN (SELECT DISTINCT src, dst FROM base_edges) b ON b.src = base_id),
    ranked(iteration, obs_id, base_id, score, simrank) AS (
        SELECT 0, *, score FROM pairs
        UNION ALL
        SELECT done + 1, c.obs_id, c.base_id, c.score, 0.2 * c.score + 0.8 * avg(coalesce(r.simrank, 0))
        FROM (SELECT max(iteration) AS done FROM ranked), combinations c
             LEFT JOIN ranked r ON r.obs_id = next_obs AND r.base_id = next_base
        WHERE done < 5 GROUP BY done, c.obs_id, c.base_id, c.score)
SELECT * EXCLUDE iteration FROM ranked WHERE iteration = 5"""
