"""Base classes and helpers for streaming jobs that commit each micro-batch atomically."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.streaming import StreamingQuery

from factweave.changelog.calls import decode_calls
from factweave.model import Schema, conform_to_schema
from factweave.plans.joins import lookup, match_removals, filter_by_keys
from factweave.plans.lineage import materialize, scratch_scope
from factweave.sources.store import MAX_WRITES
from factweave.sources.tables import TableStore


def start_batches(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output_path: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_handler`` on each micro-batch.

    The query triggers every ``interval`` if given; otherwise it processes all available input and
    stops. The checkpoint is stored under ``output_path``, so a restart on the same path resumes.
    """

    def process_batch_with_cleanup(batch: DataFrame, number: int) -> None:
        with scratch_scope(stream.sparkSession):
            batch_handler(batch, number)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output_path}/stream_progress")
        .trigger(**trigger)
        .foreachBatch(process_batch_with_cleanup)
        .start()
    )


def deduplicate_locally(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` within each Arrow batch (a few thousand consecutive rows of a task).

    Streaming ``dropDuplicates`` has no map-side combine, so a burst of duplicate deliveries would
    be shuffled to a single task. Only the key column is sent to Python.
    """

    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        codes = keys.dictionary_encode(null_encoding="encode").indices
        mask = np.zeros(len(keys), bool)
        mask[np.unique(codes, return_index=True)[1]] = True
        return pa.array(mask)

    return stream.filter(
        arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(key)
    )


@dataclass(frozen=True)
class Upsert:
    """A change that replaces all table rows matching ``keys`` with ``rows``."""

    keys: DataFrame
    rows: DataFrame


class StreamJob(ABC):
    """Base class for streaming jobs that maintain the tables in ``SCHEMAS`` under one path.

    Each batch writes only its own appends and upserts. The batch ID is committed with them, so
    replaying a batch after a crash is idempotent. Tables used for key lookups are listed in
    ``CLUSTERING``, so a batch reads little more than the matching rows.
    """

    SCHEMAS: ClassVar[Mapping[str, Schema]]
    CLUSTERING: ClassVar[Mapping[str, Sequence[str]]] = {}
    OUTPUT_MODE: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        schemas = {
            name: {**schema, "batch": "bigint"} for name, schema in self.SCHEMAS.items()
        }
        self.store = TableStore(spark, path, self.CLUSTERING).create(schemas)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``update``."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame) -> Mapping[str, DataFrame | Upsert]:
        """Return the rows to append or upsert for a prepared micro-batch, keyed by table name."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job; see ``start_batches``."""
        prepared = self.prepare(stream)
        return start_batches(
            prepared, self._publish, self.store.path, interval, self.OUTPUT_MODE
        )

    def drain(self, stream: DataFrame) -> Self:
        """Process all available input, then stop."""
        self.start(stream).awaitTermination()
        return self

    def table(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtered to ``keys``, which must be distinct."""
        version = self.store.version()
        df = self.store.read(name, version)
        if keys is not None and version.folders[name]:
            df = filter_by_keys(df, keys)
        if version.folders.get(f"replaced_{name}"):
            tombstones = self.store.read(f"replaced_{name}", version)
            df = match_removals(
                df, tombstones, tombstones.drop("batch").columns, "anti"
            )
        return df.select(*self.SCHEMAS[name])

    def _publish(self, batch: DataFrame, number: int) -> None:
        # Materialize even a replayed batch, or the streaming state would not advance. This also
        # moves it out of the stream's session, where Spark disables adaptive query execution.
        batch = materialize(batch, self.store.spark)
        base = self.store.version()
        if number <= base.notes.get("stream_batch", -1):
            return
        overwrites, appends = {}, {}
        for name, change in self.update(batch).items():
            if isinstance(change, DataFrame):
                appends[name] = change.withColumn("batch", lit(number))
            elif base.n_writes(name) < MAX_WRITES:
                appends[name] = change.rows.withColumn("batch", lit(number))
                if base.folders[name]:
                    appends[f"replaced_{name}"] = change.keys.withColumn(
                        "batch", lit(number)
                    )
            else:
                unchanged = lookup(
                    self.table(name), change.keys, change.keys.columns, "left_anti"
                )
                merged = unchanged.unionByName(
                    conform_to_schema(change.rows, self.SCHEMAS[name])
                )
                overwrites[name] = merged.withColumn("batch", lit(number))
                base = base.emptied(f"replaced_{name}")
        self.store.commit(overwrites, appends, {"stream_batch": number}, base)


class CallStreamJob(StreamJob):
    """Base class for jobs that consume a raw call log, deduplicating and decoding it first."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Calls may be arbitrarily late, so there is no watermark: state retains every call_seq.
        return decode_calls(
            deduplicate_locally(stream, "call_seq").dropDuplicates(["call_seq"])
        )
