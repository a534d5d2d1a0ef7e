"""Dry-run jobs that preview each write step on the pending requests without persisting anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factweave.model import FACT_KEY, ITEM_ORDER, TRIPLE, Graph
from factweave.operators import delete, insert
from factweave.operators.read import EDGE_ROW, FACT_ROW
from factweave.sources.dataset import Dataset

_REQUESTED_FACT_COLUMNS = (*ITEM_ORDER, "list_ord", *FACT_KEY)


def _load_graph_and_requests(
    spark: SparkSession, data_dir: str, tool: str
) -> tuple[Graph, DataFrame]:
    data = Dataset(spark, data_dir)
    return data.graph(), data.requests(tool)


def new_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested entities whose name is not already in the graph."""
    entities = insert.filter_new_entities(
        *_load_graph_and_requests(spark, data_dir, "create_entities")
    )
    return entities.select(*ITEM_ORDER, "name", "entity_type")


def new_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested edges whose triple is not already in the graph."""
    edges = insert.filter_new_relations(
        *_load_graph_and_requests(spark, data_dir, "create_relations")
    )
    return edges.select(*ITEM_ORDER, *TRIPLE)


def new_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested facts that are not already stored for their entity."""
    graph, items = _load_graph_and_requests(spark, data_dir, "add_observations")
    requested_facts = insert.explode_facts(items, "entity_name", "contents")
    return insert.filter_new_observations(graph, requested_facts).select(
        *_REQUESTED_FACT_COLUMNS
    )


def resolve_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the source and target of each requested edge exist."""
    resolved = insert.resolve_endpoints(
        *_load_graph_and_requests(spark, data_dir, "create_relations")
    )
    return resolved.select(*ITEM_ORDER, *TRIPLE, "from_found", "to_found")


def first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests by entity name, keeping the first."""
    items = Dataset(spark, data_dir).requests("create_entities")
    return insert.deduplicate_items(items, ["name"]).select(
        "name", *ITEM_ORDER, "entity_type"
    )


def first_item_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each fact from the first item that contains it, including duplicates in that item."""
    items = Dataset(spark, data_dir).requests("add_observations")
    requested_facts = insert.explode_facts(items, "entity_name", "contents")
    return insert.keep_first_item_facts(requested_facts).select(
        *_REQUESTED_FACT_COLUMNS
    )


def added_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that each request item would add."""
    return insert.add_observations(
        *_load_graph_and_requests(spark, data_dir, "add_observations")
    ).result


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge table with the accepted requests appended, including their call metadata."""
    graph, items = _load_graph_and_requests(spark, data_dir, "create_relations")
    updated_graph = graph.apply(insert.create_relations(graph, items))
    return updated_graph.relations.select(*TRIPLE, "created_at", "batch", *ITEM_ORDER)


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts and edges that would remain after deleting the requested entities."""
    facts, edges = delete.cascade_delete(
        *_load_graph_and_requests(spark, data_dir, "delete_entities")
    )
    return facts.selectExpr(*FACT_ROW, "id").unionByName(
        edges.selectExpr(*EDGE_ROW, "id")
    )
