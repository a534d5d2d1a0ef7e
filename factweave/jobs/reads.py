"""Jobs that read the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factweave.model import TRIPLE
from factweave.operators import read
from factweave.sources.dataset import Dataset


def read_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entities, facts and edges, numbered in the graph's public sort order."""
    return read.read_graph(Dataset(spark, data_dir).stored()).numbered_rows()


def open_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities in ``open_nodes`` requests, their facts and the edges among them."""
    data = Dataset(spark, data_dir)
    return read.open_nodes(data.stored(), data.requests("open_nodes")).rows()


def open_nodes_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested entities and the edges among them for each ``open_nodes`` call."""
    data = Dataset(spark, data_dir)
    return read.open_nodes_many(data.stored(), data.requests("open_nodes"))


def collect_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity with its facts nested in ordered pages."""
    return read.collect_observations(Dataset(spark, data_dir).stored())


def lookup_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the entities named in ``open_nodes`` requests."""
    data = Dataset(spark, data_dir)
    entities = read.lookup_entities(data.snapshot(), data.requests("open_nodes"))
    return entities.select("id", "name", "entity_type")


def entity_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts of the entities named in ``open_nodes`` requests, oldest first."""
    data = Dataset(spark, data_dir)
    return read.entity_observations(data.stored(), data.requests("open_nodes"))


def lookup_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up which triples in ``create_relations`` requests already exist."""
    data = Dataset(spark, data_dir)
    return read.lookup_relations(data.stored(), data.requests("create_relations"))


def induced_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges whose endpoints are both named in ``open_nodes`` requests."""
    data = Dataset(spark, data_dir)
    snapshot = data.snapshot()
    entities = read.lookup_entities(snapshot, data.requests("open_nodes"))
    return snapshot.name_edges(read.induced_edges(snapshot, entities)).select(
        "id", *TRIPLE
    )


def name_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all edges with their endpoint names."""
    snapshot = Dataset(spark, data_dir).snapshot()
    return snapshot.name_edges(snapshot.relations).select("id", *TRIPLE, "created_at")


def attach_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join entities to their facts, keeping entities that have none."""
    entity_facts = read.attach_observations(Dataset(spark, data_dir).snapshot())
    return entity_facts.selectExpr("name", "entity_type", "id AS fact_id", "content")


def sort_entities(
    spark: SparkSession, data_dir: str, collation: str | None = None
) -> DataFrame:
    """Return all entities sorted by name."""
    entities = Dataset(spark, data_dir).stored().entities
    return read.sort_entities(entities.select("name", "entity_type"), collation)


def sort_relations(
    spark: SparkSession, data_dir: str, collation: str | None = None
) -> DataFrame:
    """Return all edges sorted by source name, target name and type."""
    return read.read_graph(Dataset(spark, data_dir).stored()).relations(collation)
