"""Test that rows per task stay bounded when training embeddings on a large walk log."""

import numpy as np

from decoytrail import settings
from decoytrail.learning.embeddings import embed_walks
from tests.support import measured, collect_sorted_rows


def test_large_log_is_split_across_tasks_without_changing_embeddings(spark, configure):
    log_df = spark.range(12_000).selectExpr(
        "id DIV 6 AS walk_id", "int(id % 6) AS step", "xxhash64(id) % 999 AS node_id"
    )
    expected = collect_sorted_rows(embed_walks(log_df, iterations=1))
    configure({settings.TASK_ROWS_KEY: 1000})
    original_conf = dict(spark.conf.getAll)
    with measured(spark) as metrics:
        actual = collect_sorted_rows(embed_walks(log_df, iterations=1))
    assert metrics.rows_per_task < 4000
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert np.allclose([row[2] for row in actual], [row[2] for row in expected])
    assert original_conf.items() <= spark.conf.getAll.items()
