"""Start ``foreachBatch`` streaming queries that update stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_stream(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` for every micro-batch. A batch may be replayed after a restart.

    With a trigger ``interval`` such as '1 minute', the query runs until it is stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(on_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_dir)
    )
