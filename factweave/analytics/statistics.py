"""Exact summaries of a graph's size, shape and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, greatest

from factweave.analytics.links import valid_edges, valid_facts, typed_edges
from factweave.model import ID_TRIPLE, GraphTables, Snapshot
from factweave.plans.joins import union_all


def entity_profiles(graph: GraphTables) -> DataFrame:
    """Return each entity's fact, character, edge and neighbor counts and last-modified time."""
    key = graph.KEY
    facts = graph.observations.selectExpr(
        f"{graph.OWNER} AS {key}",
        "1 AS n_facts",
        "length(content) AS n_chars",
        "created_at",
    )
    stack_args = (
        f"{graph.SOURCE}, {graph.TARGET}, true, {graph.TARGET}, {graph.SOURCE}, false"
    )
    neighbor_stats = (
        graph.name_edges(graph.relations)
        .selectExpr(
            f"stack(2, {stack_args}) AS ({key}, partner, outgoing)", "created_at"
        )
        .groupBy(key, "partner")
        .agg(
            expr("count_if(outgoing) AS n_out"),
            expr("count_if(NOT outgoing) AS n_in"),
            expr(f"CAST({key} <> partner AS int) AS n_neighbors"),
            F.max("created_at").alias("created_at"),
        )
    )
    count_cols = ["n_facts", "n_chars", "n_out", "n_in", "n_neighbors"]
    totals = (
        union_all([facts, neighbor_stats])
        .groupBy(key)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.max("created_at").alias("touched_at"),
        )
    )
    return (
        graph.entities.join(totals, key, "left")
        .fillna(0, count_cols)
        .withColumn("last_change", greatest("created_at", "updated_at", "touched_at"))
        .select("name", "entity_type", "created_at", *count_cols, "last_change")
    )


def graph_schema_summary(snapshot: Snapshot) -> DataFrame:
    """Count edges, distinct endpoints and reciprocal edges by source, relation and target type."""
    reversed_edges = snapshot.relations.filter(
        "from_entity_id <> to_entity_id"
    ).selectExpr(
        "to_entity_id AS from_entity_id",
        "from_entity_id AS to_entity_id",
        "relation_type",
        "true AS mutual",
    )
    return (
        typed_edges(snapshot)
        .join(reversed_edges.distinct(), list(ID_TRIPLE), "left")
        .groupBy("from_type", "relation_type", "to_type")
        .agg(
            count("*").alias("n_edges"),
            count_distinct("from_entity_id").alias("n_sources"),
            count_distinct("to_entity_id").alias("n_targets"),
            count("mutual").alias("n_mutual"),
        )
    )


def graph_growth_daily(snapshot: Snapshot) -> DataFrame:
    """Count the entities, facts and edges created per ``day``, with running totals."""
    tables = {
        "entities": snapshot.entities,
        "facts": valid_facts(snapshot),
        "edges": valid_edges(snapshot),
    }
    daily_counts = (
        union_all(
            df.selectExpr("CAST(created_at AS date) AS day", f"1 AS {name}")
            for name, df in tables.items()
        )
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(*(count(name).alias(f"new_{name}") for name in tables))
    )
    # This unpartitioned window runs in a single task, but there is only one row per calendar day.
    window = Window.orderBy("day")
    return daily_counts.withColumns(
        {f"total_{name}": F.sum(f"new_{name}").over(window) for name in tables}
    )
