"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_POLL_SECONDS = 1


def start(
    writer: DataStreamWriter, root: str, name: str, every: str | None
) -> StreamingQuery:
    """Start a query, checkpointing alongside its output in ``<root>/checkpoints/<name>``.

    ``every`` is a trigger interval such as ``"5 minutes"``, or ``None`` to process all available
    data and stop.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    checkpoint = f"{root}/checkpoints/{name}"
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop all of them and raise."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
