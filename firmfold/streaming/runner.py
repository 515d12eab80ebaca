"""Start a streaming query that writes its micro-batches to a table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.read()


def start_stream(
    rows: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each batch of new or updated rows and its ID.

    After a restart, the last batch may be replayed with the same ID. With a trigger `interval`
    such as '1 minute', the query runs indefinitely; otherwise it processes all available data
    and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        rows.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
        .start()
    )
