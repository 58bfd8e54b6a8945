"""Helpers for streaming queries that write each micro-batch to stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.session import temporary_settings

Sink = Callable[[int, DataFrame], None]

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
# Structured Streaming disables adaptive query execution. The sink runs batch queries, which need it to coalesce
# partitions to fit the batch; otherwise every batch would write one small file per state partition.
_SINK_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def start_stream(
    stream_df: DataFrame,
    output_mode: str,
    state_dir: str,
    sink: Sink,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``sink`` with a 1-based batch ID.

    On restart, Spark replays an unfinished batch with the same ID and rows, and a ``KeyedTable`` skips any
    ID it has already committed. Batch 0 is reserved for a table's initial load.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until it is stopped. Without one, it
    processes the available data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_settings(batch_df.sparkSession, _SINK_SETTINGS):
            sink(batch_id + 1, batch_df)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{state_dir}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with temporary_settings(
        stream_df.sparkSession, _get_state_store_settings(stream_df.sparkSession)
    ):
        return writer.foreachBatch(process_batch).start()


def with_materialized_batches(sink: Sink) -> Sink:
    """Wrap a stateful stream's sink to persist each batch, so that it runs through the state store exactly once.

    The sink may then read the batch several times, or skip it as already applied. It is not called for empty batches.
    """

    def materialize_and_write(batch_id: int, output_df: DataFrame) -> None:
        batch_df = output_df.hint("rebalance").persist()
        try:
            if batch_df.count():
                sink(batch_id, batch_df)
        finally:
            batch_df.unpersist()

    return materialize_and_write


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings. Values set on the session override the defaults."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Each shuffle partition has its own state store, and Spark's default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    return {name: spark.conf.get(name, value) for name, value in defaults.items()}
