"""Start a streaming query with a foreachBatch sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Trigger a micro-batch every `interval` (e.g. "5 minutes"), or process available data and stop.

    The query runs in update mode, so an aggregation emits only the rows that each batch changed.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_folder).start()
