"""Helpers for resolving job output paths and writing job results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from factweave.model import Change
from factweave.plans.lineage import scratch_path
from factweave.sources.dataset import Dataset
from factweave.sources.store import GraphStore
from factweave.sources.tables import TableStore


def output_path(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch directory if none is given."""
    return output_dir or scratch_path(spark, "output", scoped=False)


def open_store(data: Dataset, output_dir: str | None) -> GraphStore:
    """Open the graph store at ``output_dir``, initializing it from the dataset on first use."""
    store = GraphStore(data.spark, output_path(data.spark, output_dir))
    if not store.exists():
        store.save(data.graph())
    return store


def open_indexed_store(data: Dataset, output_dir: str | None) -> GraphStore:
    """Open the graph store like ``open_store``, and build its text index if it is missing."""
    store = GraphStore(data.spark, output_path(data.spark, output_dir))
    if not store.exists():
        store.save(data.graph(), analyzer=data.analyzer())
    elif not store.analyzer():
        store.build_index(data.analyzer())
    return store


def change_store(
    store: GraphStore, operation: Callable[..., Change], *args: object
) -> Change:
    """Apply an operation to the stored graph and return the committed change."""
    change = operation(store.load(), *args)
    store.apply(change)
    return change


def publish(output_dir: str | None, **tables: DataFrame) -> DataFrame:
    """Write the tables in a single commit and return the first table as of that commit."""
    name, df = next(iter(tables.items()))
    store = TableStore(df.sparkSession, output_path(df.sparkSession, output_dir))
    return store.read(name, store.commit(replace=tables))
