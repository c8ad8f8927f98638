"""Shared infrastructure for streaming jobs.

Late data is never dropped, so no job uses a watermark. State therefore grows with the data and is kept on disk in
RocksDB, unless the session configures another state store. Jobs are exactly-once across restarts: Spark replays an
unfinished micro-batch with the same rows and batch id, and tables skip batch ids they have already committed.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from decoytrail.storage.key_lookups import enable_page_skipping
from decoytrail.storage.scratch import StagedTable, scratch_scope
from decoytrail.storage.tables import StoredTable

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset ``STATE_STORE_DEFAULTS`` while one query starts and copies the session config."""
    with _start_lock:
        unset_keys = [
            key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start. Recreating it with the same ``output`` resumes from its checkpoint.

    Attributes:
        read: Returns the current contents of the job's result table.
    """

    spark: SparkSession
    writer: DataStreamWriter
    output: str
    read: Callable[[], DataFrame]

    @classmethod
    def of_batches(
        cls,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output: str,
        result_table: StoredTable,
    ) -> "StreamJob":
        """Create a job that calls ``handler(df, batch_id)`` with the new or updated rows of each micro-batch.

        The batch is materialized first, so ``handler`` can read it many times or not at all. It runs in the caller's
        session, where adaptive query execution is available to handle skewed keys.
        """
        spark = stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(), enable_page_skipping(spark):
                handler(StagedTable(batch_df).rows_in(spark), batch_id)

        return cls(
            spark,
            stream.writeStream.outputMode("update").foreachBatch(process_batch),
            output,
            result_table.read,
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="1 minute"``."""
        with _apply_state_store_defaults(self.spark):
            return (
                self.writer.option("checkpointLocation", f"{self.output}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()
