"""Jobs that apply decoded requests to the graph store at ``output_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factweave.jobs.outputs import change_store, open_store
from factweave.model import ITEM_ORDER, TRIPLE, Change
from factweave.operators import ingest
from factweave.operators.read import read_graph
from factweave.sources.dataset import Dataset
from factweave.sources.store import GraphStore


def _apply_tool(
    tool: str, data: Dataset, output_dir: str | None
) -> tuple[GraphStore, Change]:
    store = open_store(data, output_dir)
    return store, change_store(store, ingest.OPERATORS[tool], data.requests(tool))


def create_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert and return the requested entities whose name is not already in the graph."""
    _, change = _apply_tool("create_entities", Dataset(spark, data_dir), output_dir)
    return change.result.selectExpr(
        "name", *ITEM_ORDER, "entity_type", "observations", "called_at AS created_at"
    )


def create_relations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the requested edges and return each item's status."""
    _, change = _apply_tool("create_relations", Dataset(spark, data_dir), output_dir)
    return change.result


def add_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the requested facts and return the facts added by each item."""
    _, change = _apply_tool("add_observations", Dataset(spark, data_dir), output_dir)
    return change.result


def delete_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested entities with their facts and edges, and return the remaining graph."""
    store, _ = _apply_tool("delete_entities", Dataset(spark, data_dir), output_dir)
    return read_graph(store.load()).rows()


def delete_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested facts and return the remaining facts."""
    store, _ = _apply_tool("delete_observations", Dataset(spark, data_dir), output_dir)
    facts = store.load().observations
    return facts.selectExpr("id", "entity_name AS name", "content", "created_at")


def delete_relations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested edges and return the remaining edges."""
    store, _ = _apply_tool("delete_relations", Dataset(spark, data_dir), output_dir)
    return store.load().relations.select("id", *TRIPLE, "created_at")


def ingest_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all inserts and then all deletes in a single commit, and return the final graph."""
    data = Dataset(spark, data_dir)
    store = open_store(data, output_dir)
    ingest.ingest_requests(store, data.delivery())
    return read_graph(store.load()).rows()
