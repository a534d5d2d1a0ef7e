"""Batch insert operators for entities, observations and relations.

Requests have one row per item, ordered by ``call_seq`` and ``item_ord`` and timestamped by
``called_at``. The result is equivalent to running the calls sequentially, each one atomically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    when,
)

from factweave.functions.lists import ordered_list
from factweave.model import (
    FACT_KEY,
    ITEM_ORDER,
    TRIPLE,
    Change,
    Graph,
    conform_to_schema,
)
from factweave.operators.creation_failures import find_failed_creations
from factweave.operators.validation import (
    failed_calls,
    first_validation_error,
    not_found_reason,
    exclude_calls,
)
from factweave.plans.joins import anti_join, flag_existing, find_existing_keys, lookup
from factweave.plans.lineage import materialize
from factweave.plans.ordering import top_n_per_group


def deduplicate_items(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the earliest item for each key."""
    return top_n_per_group(items, keys, ITEM_ORDER, 1).drop("rank")


def keep_first_item_facts(
    facts: DataFrame, keys: Sequence[str] = FACT_KEY
) -> DataFrame:
    """Keep each fact from the earliest item that contains it, including duplicates in that item."""
    return top_n_per_group(facts, keys, ITEM_ORDER, 1, with_ties=True).drop("rank")


def explode_facts(
    items: DataFrame, entity_col: str, contents_col: str, *columns: str
) -> DataFrame:
    """Explode each item's fact array into rows, with the array index as ``list_ord``."""
    return items.select(
        *ITEM_ORDER,
        "called_at",
        *columns,
        col(entity_col).alias("entity_name"),
        posexplode(contents_col).alias("list_ord", "content"),
    )


def filter_new_entities(graph: Graph, items: DataFrame) -> DataFrame:
    """Return the items whose ``name`` is not already in the graph."""
    return anti_join(items, graph.entities, ["name"])


def filter_new_observations(graph: Graph, facts: DataFrame) -> DataFrame:
    """Return the facts not already stored for their entity, preserving duplicates."""
    return anti_join(facts, graph.observations, FACT_KEY)


def filter_new_relations(graph: Graph, items: DataFrame) -> DataFrame:
    """Return the items whose triple is not already in the graph."""
    return anti_join(items, graph.relations, TRIPLE)


def flag_entity_exists(
    graph: Graph, items: DataFrame, name_col: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``name_col`` matches an existing entity."""
    return flag_existing(
        items, graph.entities.select(col("name").alias(name_col)), [name_col], flag_col
    )


def resolve_endpoints(graph: Graph, items: DataFrame) -> DataFrame:
    """Add ``from_found`` and ``to_found`` to edge items."""
    endpoints = items.select(explode(array("from_name", "to_name")).alias("name"))
    found = find_existing_keys(endpoints, graph.entities, ["name"]).withColumn(
        "found", lit(True)
    )
    for side in ("from", "to"):
        items = lookup(
            items, found.toDF(f"{side}_name", f"{side}_found"), f"{side}_name", "left"
        )
    return items.fillna(False, ["from_found", "to_found"])


def append_rows(graph: Graph, **rows_by_table: DataFrame) -> Change:
    """Build a change that appends rows to the named tables, timestamped with ``called_at``."""
    batch = graph.batch + 1
    audit_columns = {
        "batch": str(batch),
        "created_at": "called_at",
        "updated_at": "called_at",
    }
    added = {
        table: conform_to_schema(
            rows.drop("id", *audit_columns), Graph.SCHEMAS[table], audit_columns
        )
        for table, rows in rows_by_table.items()
    }
    return Change(graph.batch, batch, added)


def create_entities(graph: Graph, requests: DataFrame) -> Change:
    """Insert new entities with their initial facts, leaving existing entities unchanged.

    Items have ``name``, ``entity_type`` and ``observations``. A missing value fails a call only if
    its item would be created. The change's result contains the created items.
    """
    candidates = materialize(filter_new_entities(graph, requests))
    failed = find_failed_creations(_claims_for_incomplete_names(candidates))
    created = materialize(
        deduplicate_items(exclude_calls(candidates, failed), ["name"])
    )
    change = append_rows(
        graph,
        entities=created,
        observations=explode_facts(created, "name", "observations"),
    )
    return change.reporting(failed_calls=failed).returning(created)


def _claims_for_incomplete_names(candidates: DataFrame) -> DataFrame:
    """Return the first item per call and name, for the few names that have an invalid item."""
    items = candidates.select(
        *ITEM_ORDER, "name", first_validation_error("create_entities").alias("reason")
    )
    names_with_errors = (
        items.filter("reason IS NOT NULL")
        .select(col("name").alias("doubtful"))
        .distinct()
    )
    affected_items = lookup(
        items, names_with_errors, expr("name <=> doubtful"), "left_semi"
    )
    return materialize(deduplicate_items(affected_items, ["name", "call_seq"]))


def add_observations(graph: Graph, requests: DataFrame) -> Change:
    """Append each item's ``contents`` to ``entity_name``, skipping facts present before that item.

    A call with an unknown entity or a missing value adds nothing. The change's result is the
    output of ``build_added_report``.
    """
    validated = flag_entity_exists(graph, requests, "entity_name", "found").withColumn(
        "reason",
        coalesce(
            first_validation_error("add_observations"),
            when(~col("found"), not_found_reason("entity_name")),
        ),
    )
    failed = materialize(failed_calls(validated, "add_observations"))
    candidates = explode_facts(
        exclude_calls(requests, failed), "entity_name", "contents"
    )
    added = materialize(
        keep_first_item_facts(filter_new_observations(graph, candidates))
    )
    change = append_rows(graph, observations=added)
    return change.reporting(failed_calls=failed).returning(
        build_added_report(requests, added, failed)
    )


def build_added_report(
    requests: DataFrame, added: DataFrame, failed: DataFrame
) -> DataFrame:
    """Return one row per item with its ``added`` facts, or ``failed_item`` if its call failed."""
    added_by_item = added.groupBy(*ITEM_ORDER).agg(
        ordered_list("list_ord", "content").alias("added")
    )
    failures = failed.selectExpr("call_seq", "item_ord AS failed_item")
    report = lookup(requests, failures, "call_seq", "left").join(
        added_by_item, list(ITEM_ORDER), "left"
    )
    return report.selectExpr(
        *ITEM_ORDER,
        "entity_name",
        "CASE WHEN failed_item IS NULL THEN coalesce(added, array()) END AS added",
        "failed_item",
    )


def create_relations(graph: Graph, requests: DataFrame) -> Change:
    """Insert new triples whose endpoints both exist.

    An edge with a missing endpoint is skipped and reported without failing its call. The change's
    result gives every item a ``status``: ``failed``, ``skipped``, ``exists`` or ``created``.
    """
    resolved = materialize(
        resolve_endpoints(graph, requests).withColumn(
            "linkable", expr("from_found AND to_found")
        )
    )
    linkable = resolved.filter("linkable")
    failed = failed_calls(
        linkable.withColumn("reason", first_validation_error("create_relations")),
        "create_relations",
    )
    created = materialize(
        deduplicate_items(
            filter_new_relations(graph, exclude_calls(linkable, failed)), TRIPLE
        )
    )
    statuses = (
        lookup(
            resolved,
            failed.selectExpr("call_seq", "true AS failed"),
            "call_seq",
            "left",
        )
        .join(
            created.selectExpr(*ITEM_ORDER, "true AS created"), list(ITEM_ORDER), "left"
        )
        .selectExpr(
            *ITEM_ORDER,
            *TRIPLE,
            """CASE WHEN failed THEN 'failed' WHEN NOT linkable THEN 'skipped'
                    WHEN created THEN 'created' ELSE 'exists' END AS status""",
        )
    )
    skipped = exclude_calls(resolved.filter("NOT linkable"), failed).select(
        *ITEM_ORDER, *TRIPLE
    )
    change = append_rows(graph, relations=created)
    return change.reporting(failed_calls=failed, skipped_relations=skipped).returning(
        statuses
    )
