"""Data quality jobs that validate requests and audit or clean up the graph."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from factweave.jobs.outputs import change_store, open_store
from factweave.operators import audit, cleanup, mentions, spelling, validation
from factweave.operators.read import read_graph
from factweave.plans.lineage import scratch_scope
from factweave.sources.dataset import Dataset


def audit_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each store constraint in the snapshot tables."""
    return audit.audit_graph(Dataset(spark, data_dir).snapshot())


def invalid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every missing required value in the insert requests."""
    return validation.invalid_requests(Dataset(spark, data_dir).delivery())


def invalid_rows(
    spark: SparkSession, data_dir: str, tool: str = "create_entities"
) -> DataFrame:
    """Return the full rows of an insert tool's incomplete items so they can be corrected."""
    return validation.find_invalid_rows(Dataset(spark, data_dir).requests(tool), tool)


def missing_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity names that requests depend on but that are missing from the graph."""
    data = Dataset(spark, data_dir)
    return validation.missing_entities(data.stored(), data.delivery())


def suggest_entity_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching entity for each unknown name in the requests."""
    snapshot = Dataset(spark, data_dir).snapshot()
    return spelling.suggest_entity_names(snapshot, missing_entities(spark, data_dir))


def similar_entity_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of entities with near-duplicate names."""
    return spelling.similar_entity_names(
        Dataset(spark, data_dir).snapshot().entities, threshold
    )


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the entities mentioned in each entity's facts and flag whether an edge links them."""
    return mentions.entity_mentions(Dataset(spark, data_dir).snapshot())


def compact_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stored facts, keeping and returning the oldest copy of each."""
    store = open_store(Dataset(spark, data_dir), output_dir)
    return change_store(store, cleanup.compact_observations).result.selectExpr(
        "id", "entity_name AS name", "content", "created_at", "n_copies", "last_seen"
    )


def merge_duplicate_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicates in the store and return the graph; ``merged_names`` records the mapping."""
    store = open_store(Dataset(spark, data_dir), output_dir)
    with scratch_scope(spark):
        change_store(store, cleanup.merge_duplicate_entities)
    return read_graph(store.load()).rows()


def normalize_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize entity and relation type spellings and return the updated or deleted rows."""
    store = open_store(Dataset(spark, data_dir), output_dir)
    now = datetime.now(UTC).replace(tzinfo=None)
    return change_store(store, cleanup.normalize_types, now).result


def delete_subtrees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the subtrees rooted at the requested entities and return the deleted records."""
    data = Dataset(spark, data_dir)
    store = open_store(data, output_dir)
    roots = data.requests("delete_entities")
    return change_store(store, cleanup.delete_subtrees, roots).result


def erase_entities_and_mentions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase the requested entities and all their mentions from the graph and return a report."""
    data = Dataset(spark, data_dir)
    store = open_store(data, output_dir)
    names = data.requests("delete_entities")
    return change_store(store, cleanup.erase_entities_and_mentions, names).result
