"""Streaming jobs that track entity creation and deletion in the call log.

A late-arriving call can change the effect of every later call for the same name. These jobs
therefore store the few event fields they need and recompute each name affected by a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    count,
    explode,
    expr,
    lit,
    min_by,
)

from factweave.changelog.calls import call_items
from factweave.changelog.replay import with_entity_presence
from factweave.plans.joins import anti_join, lookup, union_all
from factweave.plans.lineage import materialize
from factweave.streaming.job import CallStreamJob, Upsert

MAX_EARLY_INTERVAL = "INTERVAL 60 MINUTES"


class EntityState(CallStreamJob):
    """Maintains ``state``: whether each created or deleted entity exists, and its type."""

    SCHEMAS = {
        "events": {
            "name": "string",
            "call_seq": "bigint",
            "item_ord": "bigint",
            "tool": "string",
            "entity_type": "string",
        },
        "state": {
            "name": "string",
            "present": "boolean",
            "entity_type": "string",
            "n_creates": "bigint",
            "n_deletes": "bigint",
            "changed_seq": "bigint",
        },
    }
    CLUSTERING = {"events": ("name", "call_seq")}

    def __init__(self, entities: DataFrame, path: str) -> None:
        super().__init__(entities.sparkSession, path)
        self.entities = entities

    def update(self, batch: DataFrame) -> dict[str, DataFrame | Upsert]:
        items = call_items(batch, "create_entities", "delete_entities")
        events = items.select(*self.SCHEMAS["events"])
        affected_names = events.select("name").distinct()
        history = events.unionByName(self.table("events", affected_names))
        change_summary = (
            with_entity_presence(self.entities, history)
            .withColumn("effective", expr("present = (tool = 'delete_entities')"))
            .groupBy("name")
            .agg(
                expr("count_if(effective AND NOT present) AS n_creates"),
                expr("count_if(effective AND present) AS n_deletes"),
                expr(
                    "max(struct(call_seq, entity_type)) FILTER (WHERE effective) AS last"
                ),
            )
        )
        state = (
            change_summary.join(
                self.entities.select("name", "entity_type"), "name", "left"
            )
            .withColumn(
                "entity_type", expr("if(last IS NULL, entity_type, last.entity_type)")
            )
            .selectExpr(
                "*",
                "entity_type IS NOT NULL AS present",
                "last.call_seq AS changed_seq",
            )
        )
        return {"events": events, "state": Upsert(affected_names, state)}


class EarlyRelations(CallStreamJob):
    """Maintains ``alerts``: calls that sent edges shortly before an endpoint was first created."""

    SCHEMAS = {
        "events": {
            "name": "string",
            "call_seq": "bigint",
            "called_at": "timestamp_ntz",
            "tool": "string",
            "n_items": "bigint",
        },
        "alerts": {
            "call_seq": "bigint",
            "name": "string",
            "birth_seq": "bigint",
            "wait_micros": "bigint",
            "n_items": "bigint",
        },
    }
    CLUSTERING = {"events": ("name", "call_seq")}

    def __init__(self, entities: DataFrame, path: str) -> None:
        super().__init__(entities.sparkSession, path)
        self.entities = entities

    def update(self, batch: DataFrame) -> dict[str, DataFrame | Upsert]:
        entity_refs = (
            call_items(batch, "create_entities", "create_relations")
            .withColumn("name", explode(array_distinct(array("name", "to_name"))))
            .filter("name IS NOT NULL")
            .groupBy("name", "call_seq", "called_at", "tool")
            .agg(count("*").alias("n_items"), lit(True).alias("is_new"))
        )
        events = materialize(anti_join(entity_refs, self.entities, ["name"]))
        affected_names = events.select("name").distinct()
        history = union_all([events, self.table("events", affected_names)])
        first_creates = (
            history.filter("tool = 'create_entities'")
            .groupBy("name")
            .agg(
                F.min("call_seq").alias("birth_seq"),
                min_by("called_at", "call_seq").alias("born_at"),
            )
        )
        history = lookup(history, first_creates, "name", "left")
        alerts = history.filter(
            f"call_seq < birth_seq AND born_at BETWEEN called_at AND called_at + {MAX_EARLY_INTERVAL}"
        ).withColumn(
            "wait_micros", expr("CAST(born_at - called_at AS decimal(20, 6)) * 1000000")
        )
        # Late data can only move the first create earlier, so events after it are never needed.
        events_to_append = history.filter(
            "is_new AND (birth_seq IS NULL OR call_seq <= birth_seq)"
        )
        return {"events": events_to_append, "alerts": Upsert(affected_names, alerts)}
