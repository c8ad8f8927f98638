"""Tests that long series of short stages size their shuffle partitions by row count, up to the session default."""

from decoytrail import frames
from decoytrail.settings import get_max_narrow_rows

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_shuffle_partitions_scale_with_rows_in_full_waves_up_to_default(
    spark, configure
):
    n_cores = spark.sparkContext.defaultParallelism
    configure({SHUFFLE_PARTITIONS_KEY: 25 * n_cores})
    rows_per_wave = n_cores * get_max_narrow_rows(spark)
    for n_rows, n_waves in [
        (0, 1),
        (rows_per_wave // 2, 1),
        (5 * rows_per_wave // 2, 3),
        (100 * rows_per_wave, 25),
    ]:
        with frames.few_tasks(spark, n_rows):
            assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == str(n_waves * n_cores)
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == str(25 * n_cores)
