"""DuckDB SQL equivalents of the ``walks`` queries that involve no random sampling."""

from decoytrail.plans.sql_views import HITS_CTE

OUT_NEIGHBORS = """
SELECT walk_id, src, dst
FROM (SELECT * FROM walk_steps QUALIFY row_number() OVER (PARTITION BY walk_id ORDER BY step DESC) = 1)
     JOIN observed_edges ON src = node_id"""

UNVISITED_NEIGHBORS = f"""
WITH {HITS_CTE}
SELECT * FROM ({OUT_NEIGHBORS}) WHERE NOT EXISTS (FROM visited WHERE node_id = dst AND first_walk < walk_id)"""
