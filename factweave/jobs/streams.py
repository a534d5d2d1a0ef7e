"""Streaming jobs that process all available files in their source table and then stop.

When rerun with the same ``output_dir``, a job processes only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factweave.jobs.outputs import output_path
from factweave.search.matching import QueryTable
from factweave.sources.dataset import Dataset
from factweave.streaming.entities import EarlyRelations, EntityState
from factweave.streaming.facts import FactIndexer, SearchAlerts
from factweave.streaming.requests import CallQuarantine, EditSessions, ToolUsage


def stream_call_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and forward well-formed calls, and return the quarantined requests."""
    job = CallQuarantine(spark, output_path(spark, output_dir))
    return job.drain(Dataset(spark, data_dir).stream("call_log")).table("quarantine")


def stream_tool_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate hourly usage per tool, including the number of late-arriving calls."""
    job = ToolUsage(spark, output_path(spark, output_dir))
    return job.drain(Dataset(spark, data_dir).stream("call_log")).table("usage")


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each entity's fact edits into sessions."""
    job = EditSessions(spark, output_path(spark, output_dir))
    return job.drain(Dataset(spark, data_dir).stream("call_log")).table("sessions")


def stream_entity_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the current state (existence and type) of each created or deleted entity name."""
    data = Dataset(spark, data_dir)
    job = EntityState(data.stored().entities, output_path(spark, output_dir))
    return job.drain(data.stream("call_log")).table("state")


def stream_early_relations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect calls that requested edges up to an hour before an endpoint was first created."""
    data = Dataset(spark, data_dir)
    job = EarlyRelations(data.stored().entities, output_path(spark, output_dir))
    return job.drain(data.stream("call_log")).table("alerts")


def stream_search_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each match between an incoming fact and a saved search."""
    data = Dataset(spark, data_dir)
    queries = QueryTable(data.table("saved_searches"), data.analyzer())
    job = SearchAlerts(data.snapshot(), queries, output_path(spark, output_dir))
    return job.drain(data.stream("observations")).table("alerts")


def stream_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index incoming facts and return per-lexeme statistics."""
    data = Dataset(spark, data_dir)
    job = FactIndexer(data.snapshot(), data.analyzer(), output_path(spark, output_dir))
    return job.drain(data.stream("observations")).table("terms")
