"""Helpers for writing streams to stored tables with exactly-once semantics.

Spark replays an unfinished micro-batch with the same batch ID, and a stored table skips IDs it has
already committed. Together these prevent data loss and double counting, wherever a run stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldtrace.sources.store import StoredTable, Workspace

BatchHandler = Callable[[DataFrame, int], None]


def start_stream(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `handler`.

    With a `trigger_interval`, such as '10 minutes', the query runs until it is stopped. Without
    one, it processes all available data and terminates, which suits a scheduled job.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{workspace.path}/streams/{name}")
        .foreachBatch(handler)
        .trigger(**trigger)
        .start()
    )


def make_upsert_handler(table: StoredTable) -> BatchHandler:
    """Return a handler that upserts the updated groups of a streaming aggregation into `table`."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The aggregation commits its state only if the replayed batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    return upsert_batch
