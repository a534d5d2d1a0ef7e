"""Jobs that compute statistics, run graph algorithms and fit models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from factweave.analytics import (
    communities,
    components,
    pagerank,
    sketches,
    statistics,
    traversal,
)
from factweave.changelog.calls import call_items, read_calls
from factweave.jobs.outputs import publish
from factweave.learning import links, topics, types
from factweave.sources.dataset import Dataset

DEFAULT_CUTOFF = datetime(2025, 1, 1)


def entity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's size, degree and last update time."""
    return statistics.entity_profiles(Dataset(spark, data_dir).snapshot()).drop(
        "created_at"
    )


def graph_schema_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which relation types connect which entity types."""
    return statistics.graph_schema_summary(Dataset(spark, data_dir).snapshot())


def graph_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily growth metrics for the graph."""
    return statistics.graph_growth_daily(Dataset(spark, data_dir).snapshot())


def match_relation_path(
    spark: SparkSession,
    data_dir: str,
    path: tuple[str, ...] = ("works_at", "located_in"),
) -> DataFrame:
    """Find entity pairs connected by the given sequence of relation types."""
    return traversal.match_relation_path(Dataset(spark, data_dir).snapshot(), path)


def hop_distances(
    spark: SparkSession, data_dir: str, start: str = "primary_user"
) -> DataFrame:
    """Compute the hop distance and a shortest path from ``start`` to each reachable entity."""
    return traversal.hop_distances(Dataset(spark, data_dir).snapshot(), start)


def hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each entity's direct and transitive ancestors in the hierarchy."""
    return traversal.hierarchy_closure(Dataset(spark, data_dir).snapshot())


def dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a topological order of dependencies and identify entities blocked by a cycle."""
    return traversal.dependency_levels(Dataset(spark, data_dir).snapshot())


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of entities with circular dependencies."""
    return components.dependency_cycles(Dataset(spark, data_dir).snapshot())


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph."""
    return components.connected_components(Dataset(spark, data_dir).snapshot())


def entity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities in the graph."""
    return communities.entity_communities(Dataset(spark, data_dir).snapshot())


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per entity to measure local clustering."""
    return communities.triangle_counts(Dataset(spark, data_dir).snapshot())


def entity_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank score of each entity."""
    return pagerank.entity_pagerank(Dataset(spark, data_dir).snapshot())


def approx_distinct_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct facts and words per entity type."""
    return sketches.approx_distinct_by_type(Dataset(spark, data_dir).snapshot())


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of fact length, fact count and edge count per entity type."""
    return sketches.approx_size_quantiles(Dataset(spark, data_dir).snapshot())


def approx_hot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent entity names in the call log."""
    calls = read_calls(Dataset(spark, data_dir).table("call_log"))
    return sketches.approx_hot_names(call_items(calls))


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of entities within two and three hops of each entity."""
    return sketches.approx_reach(Dataset(spark, data_dir).snapshot())


def predict_entity_type(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on entities created before ``cutoff`` and predict the type of each newer entity."""
    return types.predict_entity_type(Dataset(spark, data_dir).snapshot(), cutoff)


def predict_relation_type(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on edges created before ``cutoff`` and predict the type of each newer edge."""
    return types.predict_relation_type(Dataset(spark, data_dir).snapshot(), cutoff)


def predict_links(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on edges created before ``cutoff`` and predict ten new neighbors per entity."""
    return links.predict_links(Dataset(spark, data_dir).snapshot(), cutoff)


def cluster_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each entity to a topic, and write each topic's size and top terms to ``topics``."""
    dataset = Dataset(spark, data_dir)
    assignments, topic_summaries = topics.cluster_entities(
        dataset.snapshot(), dataset.analyzer()
    )
    publish(output_dir, topics=topic_summaries)
    return assignments
