"""Helpers for starting and awaiting ``foreachBatch`` streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, label)`` for each micro-batch of ``stream``.

    Spark replays any batch that was incomplete when the query stopped. The label is stable across
    replays and unique across batches and queries, so appending with it writes rows exactly once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
