"""Shared helper for starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.sources.store import Store


def start(
    name: str,
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame], object],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query, checkpointed under the store's root.

    With a trigger `interval` such as "1 minute", the query runs indefinitely. Without one, it
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
