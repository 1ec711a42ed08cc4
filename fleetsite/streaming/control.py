"""Start and await streaming queries."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetsite.sinks.versioned import LoadId

log = logging.getLogger(__name__)


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query, or resume it from the checkpoint under ``folder``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def for_each_batch(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, LoadId], None],
    folder: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on every micro-batch. A batch replayed after a restart has the same ``LoadId``."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint counts as a new source.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, LoadId(f"stream-{query_id}", batch_id))

    return start(
        rows.writeStream.outputMode(mode).foreachBatch(handle_batch), folder, interval
    )


def repeat_while_active(
    query: StreamingQuery, callback: Callable[[], None], interval_seconds: float
) -> None:
    """Run ``callback`` periodically in a background thread while ``query`` is active.

    Failures are logged and retried at the next interval.
    """

    def run_periodically() -> None:
        time.sleep(interval_seconds)
        while query.isActive:
            try:
                callback()
            except Exception:
                log.exception("A chore of query %s failed", query.id)
            time.sleep(interval_seconds)

    threading.Thread(target=run_periodically, daemon=True).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for every query to terminate, then raise the first failure, if any."""
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            failures.append(exc)
    if failures:
        raise failures[0]
