"""Ingest a batch of decoded requests as a single change."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from factweave.model import Change, Graph
from factweave.operators.delete import (
    delete_entities,
    delete_observations,
    delete_relations,
)
from factweave.operators.insert import (
    add_observations,
    create_entities,
    create_relations,
)
from factweave.operators.validation import exclude_calls
from factweave.plans.joins import union_all
from factweave.plans.lineage import scratch_scope
from factweave.plans.parallelism import run_concurrently
from factweave.sources.store import GraphStore
from factweave.sources.tables import Version

OPERATORS = {
    "create_entities": create_entities,
    "add_observations": add_observations,
    "create_relations": create_relations,
    "delete_observations": delete_observations,
    "delete_relations": delete_relations,
    "delete_entities": delete_entities,
}

# Inserts run first so that facts and edges can reference entities created in the same batch. Facts
# and edges are independent of each other, so they share a phase.
_PHASES = (
    ("create_entities",),
    ("add_observations", "create_relations"),
    ("delete_observations", "delete_relations"),
    ("delete_entities",),
)


def apply_phases(graph: Graph, requests: Mapping[str, DataFrame]) -> Change:
    """Apply requests (keyed by tool) in phases and return the combined change.

    Each phase sees the results of the previous phases.
    """
    combined = Change(graph.batch, graph.batch)
    for phase in _PHASES:
        current = graph.apply(combined)
        steps = (
            partial(OPERATORS[tool], current, requests[tool])
            for tool in phase
            if tool in requests
        )
        combined = reduce(Change.then, run_concurrently(*steps), combined)
    return combined


def ingest_requests(store: GraphStore, requests: Mapping[str, DataFrame]) -> Version:
    """Apply the calls that the store has not yet ingested and publish the result.

    Calls are identified by tool and ``call_seq`` and recorded in the same change as their effects,
    so ingestion is idempotent across reruns and overlapping batches.
    """
    current = store.version()
    pending = {tool: items for tool, items in requests.items() if tool in OPERATORS}
    if "ingested_calls" in current.schemas:
        ingested = store.read("ingested_calls", current)
        pending = {
            tool: exclude_calls(items, ingested.filter(col("tool") == tool))
            for tool, items in pending.items()
        }
        pending = {
            tool: items for tool, items in pending.items() if not items.isEmpty()
        }
    if not pending:
        return current
    calls = _distinct_calls(pending).withColumn("version", lit(current.number + 1))
    with scratch_scope(store.spark):
        change = apply_phases(store.load(current), pending)
        return store.apply(change.reporting(ingested_calls=calls))


def ingesting_versions(
    store: GraphStore, requests: Mapping[str, DataFrame]
) -> list[int]:
    """Return the version numbers in which ``ingest_requests`` applied the given calls."""
    applied = store.read("ingested_calls").join(
        _distinct_calls(requests), ["tool", "call_seq"], "left_semi"
    )
    return sorted(row.version for row in applied.select("version").distinct().collect())


def _distinct_calls(requests: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        items.select(lit(tool).alias("tool"), "call_seq")
        for tool, items in requests.items()
    ).distinct()
