"""Incrementally update the stored graph from a stream of raw calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from factweave.changelog.journal import apply_log
from factweave.plans.lineage import materialize
from factweave.sources.store import init_graph
from factweave.streaming.job import start_batches


def stream_calls(
    stream: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Publish a new version of the graph at ``path`` for each micro-batch, creating it if absent.

    The store's journal handles duplicate deliveries, late calls and batches replayed after a crash.
    """
    store = init_graph(stream.sparkSession, path)

    def apply_batch(batch: DataFrame, _batch_id: int) -> None:
        # Use the store's session: Spark disables adaptive query execution in the stream's session.
        apply_log(store, materialize(batch, store.spark))

    return start_batches(stream, apply_batch, store.path, interval)
