"""Streaming jobs that validate and monitor requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, window

from factweave.changelog.calls import ITEM_FIELDS, call_items, rejected_calls
from factweave.model import to_ddl
from factweave.plans.lineage import materialize
from factweave.streaming.job import CallStreamJob, Upsert

LATENESS_THRESHOLD = "INTERVAL 10 MINUTES"
SESSION_GAP = "30 minutes"


class CallQuarantine(CallStreamJob):
    """Routes deduplicated valid calls to ``calls`` and invalid requests to ``quarantine``."""

    SCHEMAS = {
        "calls": {
            "call_seq": "bigint",
            "called_at": "timestamp_ntz",
            "tool": "string",
            "items": f"array<struct<{to_ddl(ITEM_FIELDS)}>>",
            "query": "string",
        },
        "quarantine": {
            "call_seq": "bigint",
            "called_at": "timestamp_ntz",
            "reason": "string",
            "body": "string",
        },
    }

    def update(self, batch: DataFrame) -> dict[str, DataFrame]:
        return {
            "calls": batch.filter("status = 'ok'"),
            "quarantine": rejected_calls(batch),
        }


class ToolUsage(CallStreamJob):
    """Maintains ``usage``: counts of valid calls, their items and late calls per hour and tool."""

    SCHEMAS = {
        "usage": {
            "hour_start": "timestamp_ntz",
            "tool": "string",
            "n_calls": "bigint",
            "n_items": "bigint",
            "n_late": "bigint",
        }
    }
    OUTPUT_MODE = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Group by status instead of filtering: a filter would make Spark decode each body twice.
        hour_window = window("called_at", "1 hour")
        return (
            super()
            .prepare(stream)
            .groupBy(hour_window.start.alias("hour_start"), "tool", "status")
            .agg(
                count("*").alias("n_calls"),
                expr("coalesce(sum(array_size(items)), 0) AS n_items"),
                expr(
                    f"count_if(logged_at - called_at > {LATENESS_THRESHOLD}) AS n_late"
                ),
            )
        )

    def update(self, batch: DataFrame) -> dict[str, Upsert]:
        totals = batch.filter("status = 'ok'")
        return {"usage": Upsert(totals.select("hour_start", "tool"), totals)}


class EditSessions(CallStreamJob):
    """Maintains ``sessions``: each entity's fact edits, sessionized on gaps over ``SESSION_GAP``.

    New edits are merged with existing sessions, so a late edit can combine two sessions into one.
    """

    SCHEMAS = {
        "sessions": {
            "name": "string",
            "started_at": "timestamp_ntz",
            "ended_at": "timestamp_ntz",
            "n_adds": "bigint",
            "n_deletes": "bigint",
        }
    }
    CLUSTERING = {"sessions": ("name", "started_at")}

    def update(self, batch: DataFrame) -> dict[str, Upsert]:
        # Edits in the same tumbling window of length SESSION_GAP always share a session.
        # Pre-aggregating them reduces even a hot key to one row per window.
        partial_sessions = materialize(
            call_items(batch, "add_observations", "delete_observations")
            .select("name", "call_seq", "called_at", "tool")
            .distinct()
            .groupBy("name", window("called_at", SESSION_GAP))
            .agg(
                F.min("called_at").alias("started_at"),
                F.max("called_at").alias("ended_at"),
                expr("count_if(tool = 'add_observations') AS n_adds"),
                expr("count_if(tool = 'delete_observations') AS n_deletes"),
            )
            .drop("window")
        )
        affected_names = partial_sessions.select("name").distinct()
        intervals = partial_sessions.unionByName(self.table("sessions", affected_names))
        return {"sessions": Upsert(affected_names, _merge_sessions(intervals))}


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each entity's intervals that overlap or are within ``SESSION_GAP`` of each other."""
    window_spec = Window.partitionBy("name").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("started_at") - prev_max_end > expr(f"INTERVAL {SESSION_GAP}")
    return (
        intervals.withColumn("opens_session", is_new_session)
        .withColumn("session", count_if("opens_session").over(window_spec))
        .groupBy("name", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_adds").alias("n_adds"),
            F.sum("n_deletes").alias("n_deletes"),
        )
    )
