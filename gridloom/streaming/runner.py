"""Shared runner for the streaming jobs.

Late data is never dropped, so no job sets a watermark and state is kept on disk. A micro-batch
writes the new *values* of the rows it changes, never increments. Replaying it after a restart is
therefore idempotent, and the result does not depend on how the input was split into batches.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridloom.sources.scratch import ScratchScope

# Applied only during query startup, and only for keys that the session has not set.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_update_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Start or resume a query that passes each micro-batch to `process_batch` at least once.

    The checkpoint is stored under `output`. The query triggers every `interval`, such as
    "1 minute". Without an interval, it processes the available data and stops. Scratch tables are
    deleted after each micro-batch.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchScope(spark):
            process_batch(batch_df)

    spark = stream_df.sparkSession
    writer = stream_df.writeStream.outputMode("update").foreachBatch(run_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_DEFAULTS[key])
        return (
            writer.option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
