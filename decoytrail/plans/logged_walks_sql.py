"""DuckDB SQL equivalents of the queries in ``logged_walks``."""

from decoytrail.plans.sql_views import (
    ATTRIBUTE_LIST,
    HITS_CTE,
    PROGRESS_CTE,
    STEPS_CTE,
    VERTICES_CTE,
    build_coverage_cutoff_sql,
)

WALK_NODES = f"""
WITH {STEPS_CTE} SELECT walk_id, step, node_id, {ATTRIBUTE_LIST} FROM steps JOIN observed_nodes ON id = node_id"""

WALK_LENGTH_STATS = """
SELECT count(*) AS n_walks, min(n) AS min_len, max(n) AS max_len, sum(n)::BIGINT AS total_len, avg(n) AS mean_len
FROM (SELECT count(DISTINCT step) AS n FROM walk_steps GROUP BY walk_id)"""

NODE_COVERAGE = f"""
WITH {HITS_CTE}
SELECT covered, n_nodes, covered / nullif(n_nodes, 0) AS fraction
FROM (SELECT count(*) AS covered FROM visited), (SELECT count(*) AS n_nodes FROM observed_nodes)"""


def _build_outcome_ids_sql(outcome: str) -> str:
    return f"coalesce(array_to_string(list_sort(list(DISTINCT node_id) FILTER (outcome = '{outcome}')), ','), '')"


WALK_OUTCOMES = f"""
WITH {HITS_CTE}
SELECT walk_id, count(*) AS walk_len, {_build_outcome_ids_sql("success")} AS success_ids, {_build_outcome_ids_sql("failed")} AS failed_ids
FROM hits GROUP BY walk_id"""

SUCCESS_RATIO = f"""
WITH {HITS_CTE}
SELECT count(DISTINCT walk_id) FILTER (outcome = 'success') AS n_success_walks, count(DISTINCT walk_id) AS n_walks,
       n_success_walks / nullif(n_walks, 0) AS ratio
FROM hits"""

OUTCOME_SETS = f"""
WITH {HITS_CTE}
SELECT *, count(*) OVER (PARTITION BY outcome) AS set_size
FROM (SELECT DISTINCT outcome, node_id AS obs_id FROM hits WHERE outcome IN ('success', 'failed'))"""

FIRST_FAILURE_STOP = f"""
WITH {HITS_CTE},
    caught AS (
        SELECT walk_id, min(step) AS caught_step, arg_min(node_id, step) AS decoy_id
        FROM hits WHERE outcome = 'failed' GROUP BY walk_id)
SELECT walk_id, caught_step, decoy_id,
       count(DISTINCT node_id) FILTER (outcome = 'success' AND coalesce(step < caught_step, true)) AS n_gained,
       count(DISTINCT node_id) FILTER (outcome = 'success') - n_gained AS n_prevented
FROM hits LEFT JOIN caught USING (walk_id) GROUP BY walk_id, caught_step, decoy_id"""

WALK_LOG_VALIDATION = f"""
WITH {STEPS_CTE}, {VERTICES_CTE},
    hops AS (
        SELECT s.*, p.step AS step_before, p.node_id AS node_before
        FROM steps s LEFT JOIN steps p ON p.walk_id = s.walk_id AND p.step = s.step::BIGINT - 1)
SELECT walk_id, step, 'null_node' AS problem FROM hops WHERE node_id IS NULL
UNION ALL SELECT walk_id, step, 'unknown_node' FROM hops WHERE node_id IS NOT NULL AND node_id NOT IN (FROM vertices)
UNION ALL SELECT walk_id, step, 'out_of_range' FROM hops WHERE step NOT BETWEEN 0 AND 9
UNION ALL SELECT walk_id, step, 'gap' FROM hops WHERE step > 0 AND step_before IS NULL
UNION ALL SELECT walk_id, step, 'no_edge' FROM hops
WHERE node_id IS NOT NULL AND node_before IS NOT NULL
  AND NOT EXISTS (FROM observed_edges WHERE src = node_before AND dst = node_id)"""

COVERAGE_CUTOFF = f"WITH {PROGRESS_CTE} SELECT walk_id, step, node_id FROM ({build_coverage_cutoff_sql(0.9)})"

SAMPLE_CTE = f"{PROGRESS_CTE}, sampled AS (SELECT node_id FROM ({build_coverage_cutoff_sql(0.5)}) WHERE node_id IS NOT NULL)"

SAMPLED_SUBGRAPH = f"WITH {SAMPLE_CTE} SELECT * FROM observed_edges WHERE src IN (FROM sampled) AND dst IN (FROM sampled)"

SAMPLE_DEGREE_BIAS = f"""
WITH {SAMPLE_CTE},
    degrees AS (SELECT id, count(dst) AS n_in FROM observed_nodes LEFT JOIN observed_edges ON dst = id GROUP BY id),
    bands AS (
        SELECT IF(n_in = 0, 0, pow(2, floor(log2(greatest(n_in, 1)))))::BIGINT AS degree_band, count(*) AS n_nodes,
               count(*) FILTER (id IN (FROM sampled)) AS n_sampled
        FROM degrees GROUP BY 1)
SELECT *, n_sampled / n_nodes AS sample_rate,
       sample_rate / nullif(sum(n_sampled) OVER () / sum(n_nodes) OVER (), 0) AS lift
FROM bands"""

LOGGED_COVERAGE_CURVE = f"""
WITH {PROGRESS_CTE},
    levels AS (
        SELECT pct::INT AS coverage_pct, (SELECT count(*) FROM observed_nodes) * (pct / 100) AS target
        FROM range(10, 101, 10) t(pct)),
    kept AS (SELECT * FROM levels LEFT JOIN progress ON n_before < target LEFT JOIN hits USING (walk_id)),
    lengths AS (
        SELECT coverage_pct, min(n) AS min_len, max(n) AS max_len, avg(n) AS mean_len, avg(won::INT) AS success_ratio
        FROM (SELECT coverage_pct, count(*) AS n, count(*) FILTER (outcome = 'success') > 0 AS won
              FROM kept WHERE walk_id IS NOT NULL GROUP BY coverage_pct, walk_id)
        GROUP BY coverage_pct),
    counts AS (
        SELECT coverage_pct, target, count(DISTINCT walk_id) AS n_walks,
               count(DISTINCT node_id) FILTER (outcome IS NOT NULL) AS n_covered,
               count(DISTINCT node_id) FILTER (outcome = 'success') AS n_success,
               count(DISTINCT node_id) FILTER (outcome = 'failed') AS n_failed
        FROM kept GROUP BY coverage_pct, target)
SELECT coverage_pct, n_covered >= target AS target_met, n_walks, n_covered, n_success, n_failed,
       min_len, max_len, mean_len, success_ratio
FROM counts LEFT JOIN lengths USING (coverage_pct)"""
