"""Runner for streaming queries that write to a store with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from intake_analytics.sources.scratch import scratch_scope
from intake_analytics.sources.store import Store


def run_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Run ``process_batch`` on each micro-batch, resuming from the store's checkpoint for ``name``.

    A failed batch is replayed on restart, so ``process_batch`` must be idempotent. Returns once all
    available input is processed. If ``every`` is set, such as ``"10 minutes"``, the query instead
    runs indefinitely with that trigger interval.
    """

    def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(process_batch_in_scope)
        .outputMode(output_mode)
        .option("checkpointLocation", store.checkpoint_path(name))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
