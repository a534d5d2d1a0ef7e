"""Convert between the name-keyed store and id-keyed relational tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factweave.model import ORIGIN, TABLES, Graph, Snapshot, conform_to_schema
from factweave.operators.audit import audit_graph
from factweave.plans.joins import lookup
from factweave.plans.lineage import scratch_scope
from factweave.plans.ordering import assign_ids
from factweave.plans.parallelism import run_concurrently
from factweave.sources.store import GraphStore
from factweave.sources.tables import TableStore, Version

# Audit rules that correspond to database constraints; the rest are non-fatal data quality checks.
_CONSTRAINTS = (
    "duplicate_name",
    "duplicate_triple",
    "null_required",
    "null_reference",
    "orphan_fact",
    "dangling_edge",
)


def import_relational(snapshot: Snapshot, store: GraphStore) -> Version:
    """Replace the store's graph with ``snapshot``, quarantining orphaned rows.

    Orphans are written to ``orphan_observations`` and ``orphan_relations``, along with any names
    that could be resolved.
    """
    facts = snapshot.name_facts(snapshot.observations, "left")
    edges = snapshot.name_edges(snapshot.relations, "left")
    return store.save(
        snapshot.named(),
        {
            "orphan_observations": facts.filter("entity_name IS NULL"),
            "orphan_relations": edges.filter("from_name IS NULL OR to_name IS NULL"),
        },
    )


def largest_id(rows: DataFrame) -> int:
    """Return the maximum ``id``, or 0 if there is none."""
    return rows.agg(F.max("id")).first()[0] or 0


def to_snapshot(graph: Graph, renumber: bool = False) -> Snapshot:
    """Key ``graph`` by id, assigning missing ids in insertion order after the current maximum.

    With ``renumber``, all rows get new consecutive ids starting at 1. Origin columns are preserved,
    so ``named`` restores the exact order of facts.
    """

    def with_ids(rows: DataFrame) -> DataFrame:
        sort_keys = [column for column in (*ORIGIN, "id") if column in rows.columns]
        if renumber:
            return assign_ids(rows, sort_keys)
        max_id, all_have_ids = rows.selectExpr(
            "max(id)", "count(id) = count(*)"
        ).first()
        if all_have_ids:
            return rows
        new_rows = assign_ids(
            rows.filter("id IS NULL"), sort_keys, start=(max_id or 0) + 1
        )
        return rows.filter("id IS NOT NULL").unionByName(new_rows)

    if renumber:
        # Replace names with foreign keys before sorting facts and edges, as names are far longer.
        linked = with_foreign_keys(replace(graph, entities=with_ids(graph.entities)))
        id_tasks = (
            partial(with_ids, rows) for rows in (linked.observations, linked.relations)
        )
        return Snapshot(linked.entities, *run_concurrently(*id_tasks), graph.batch)
    tables = run_concurrently(
        *(partial(with_ids, rows) for rows in graph.tables().values())
    )
    return with_foreign_keys(Graph(*tables, graph.batch))


def with_foreign_keys(graph: Graph) -> Snapshot:
    """Replace entity names in facts and edges with foreign keys. Entities must already have ids."""

    def resolve_key(rows: DataFrame, name_column: str, id_column: str) -> DataFrame:
        entity_ids = graph.entities.selectExpr(
            f"name AS {name_column}", f"id AS {id_column}"
        )
        return lookup(rows, entity_ids, name_column, "left").drop(name_column)

    facts = resolve_key(graph.observations, "entity_name", "entity_id")
    edges = resolve_key(graph.relations, "from_name", "from_entity_id")
    return Snapshot(
        graph.entities,
        facts,
        resolve_key(edges, "to_name", "to_entity_id"),
        graph.batch,
    )


def export_relational(graph: Graph, path: str) -> Snapshot:
    """Write ``graph`` to ``path`` as id-keyed tables for a bulk load, and return them.

    The staged files are audited and published only if they satisfy every constraint.
    """
    store = TableStore(graph.spark, path)
    with scratch_scope(graph.spark):
        tables = to_snapshot(graph, renumber=True).tables().items()
        staged = store.stage(
            {
                name: conform_to_schema(rows, Snapshot.SCHEMAS[name])
                for name, rows in tables
            }
        )
    snapshot = Snapshot(*(store.read(name, staged) for name in TABLES))
    audit = audit_graph(snapshot, _CONSTRAINTS).filter("violations > 0")
    if violations := dict(audit.collect()):
        raise ValueError(f"the exported tables break constraints: {violations}")
    store.publish(staged)
    return snapshot
