"""Run streaming queries that write micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crashcast.session import scratch_space, session_settings
from crashcast.sources.warehouse import Warehouse

# These streams accept arbitrarily late rows, so their state is unbounded and must stay off the JVM heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch(batch, load_id)` for each micro-batch, with load IDs starting at 1.

    On restart, Spark replays the unfinished batch with the same ID, so `process_batch` must be idempotent.
    With a `trigger_interval`, such as "5 minutes", the query keeps running. Otherwise, it processes
    the available data and stops.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Stateful streams disable adaptive query execution, but batch processing needs it to split skewed keys.
        with session_settings(
            session, {"spark.sql.adaptive.enabled": "true"}
        ), scratch_space(session):
            process_batch(batch, batch_id + 1)

    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(run_batch)
        .option("checkpointLocation", warehouse.progress(name))
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
    )
    defaults = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, defaults):
        return writer.start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
