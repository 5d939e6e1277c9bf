"""Structured Streaming helpers for writing micro-batches to tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lapsecast.sources.merged_table import MergedTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        max_bytes_per_batch: Input size limit per micro-batch. Remaining files are deferred to the next one.
        interval: Processing-time trigger interval, such as '5 minutes'. The query runs until stopped.
            If unset, the query processes all available data and exits, and can be restarted later.
    """

    max_bytes_per_batch: int = 256 << 30
    interval: str | None = None


def run_stream(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    options: TriggerOptions,
) -> None:
    """Run the stream in update mode, passing each micro-batch to `apply_batch`.

    For aggregations, a micro-batch contains only the updated groups. Batches are replayed after
    a failure, so `apply_batch` must be idempotent.

    These streams have no watermark: rows that arrive weeks late must still be counted, and the
    study period bounds the state size. State is stored off-heap in RocksDB unless the session
    already configures a state store provider.
    """
    conf = stream_df.sparkSession.conf
    conf.set(
        _STATE_STORE_PROVIDER_KEY,
        conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER),
    )
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
    )
    query = writer.foreachBatch(apply_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_stream_to_table(
    table: MergedTable,
    stream_df: DataFrame,
    to_changes: Callable[[DataFrame], DataFrame],
    options: TriggerOptions,
) -> None:
    """Convert each micro-batch with `to_changes` and apply the result to the table exactly once."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            # A replayed batch must still be fully consumed, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.apply(batch_id, to_changes(batch_df))

    run_stream(stream_df, apply_batch, f"{table.path}/checkpoint", options)
