"""Validate requests before they are applied."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    format_string,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from factweave.model import GraphTables
from factweave.plans.joins import lookup, union_all

REQUIRED_COLUMNS = {
    "create_entities": ("name", "entity_type", "observations"),
    "add_observations": ("entity_name", "contents"),
    "create_relations": ("from_name", "to_name", "relation_type"),
}
_LIST_COLUMNS = ("observations", "contents")

# The columns in which each tool expects the name of an existing entity.
_REFERENCE_COLUMNS = {
    "add_observations": ("entity_name",),
    "delete_observations": ("entity_name",),
    "create_relations": ("from_name", "to_name"),
    "delete_relations": ("from_name", "to_name"),
    "delete_entities": ("name",),
    "open_nodes": ("name",),
}


def _validation_error(column: str) -> Column:
    error = when(col(column).isNull(), "null_value")
    if column in _LIST_COLUMNS:
        return error.when(exists(column, isnull), "null_element")
    return error


def first_validation_error(tool: str) -> Column:
    """An item's first missing value as ``<reason> in <column>``; null for a complete item."""
    return coalesce(
        *(
            concat(_validation_error(column), lit(f" in {column}"))
            for column in REQUIRED_COLUMNS[tool]
        )
    )


def find_invalid_rows(items: DataFrame, tool: str) -> DataFrame:
    """Return insert items missing a required value, one row per ``field``, with a ``reason``."""
    checks = (
        struct(lit(column).alias("field"), _validation_error(column).alias("reason"))
        for column in REQUIRED_COLUMNS[tool]
    )
    return items.select("*", inline(array(*checks))).filter("reason IS NOT NULL")


def invalid_requests(requests: Mapping[str, DataFrame]) -> DataFrame:
    """Report every missing required value in a batch's insert requests (keyed by tool)."""
    return union_all(
        find_invalid_rows(items, tool).select(
            lit(tool).alias("tool"), "call_seq", "item_ord", "field", "reason"
        )
        for tool, items in requests.items()
        if tool in REQUIRED_COLUMNS
    )


def failed_calls(items: DataFrame, tool: str) -> DataFrame:
    """Return one row per failed call, with its first invalid item and that item's ``reason``."""
    return (
        items.filter("reason IS NOT NULL")
        .groupBy("call_seq")
        .agg(
            F.min("item_ord").alias("item_ord"),
            min_by("reason", "item_ord").alias("reason"),
        )
        .select(lit(tool).alias("tool"), "*")
    )


def exclude_calls(items: DataFrame, calls: DataFrame) -> DataFrame:
    """Drop the items whose ``call_seq`` appears in ``calls``."""
    return lookup(items, calls.select("call_seq").distinct(), "call_seq", "left_anti")


def not_found_reason(name_col: str) -> Column:
    """Build the error message for an unknown entity name in ``name_col``."""
    return format_string("Entity with name %s not found", name_col)


def missing_entities(
    graph: GraphTables, requests: Mapping[str, DataFrame]
) -> DataFrame:
    """Return referenced entity names missing from the graph, with item and call counts per tool."""
    references = union_all(
        items.select(
            lit(tool).alias("tool"),
            "call_seq",
            explode(array_distinct(array(*_REFERENCE_COLUMNS[tool]))).alias("name"),
        )
        for tool, items in requests.items()
        if tool in _REFERENCE_COLUMNS
    )
    return (
        references.filter("name IS NOT NULL")
        .groupBy("tool", "name")
        .agg(
            count("*").alias("n_items"),
            count_distinct("call_seq").alias("n_calls"),
            F.min("call_seq").alias("first_call_seq"),
        )
        .join(graph.entities, "name", "left_anti")
        .select("tool", "name", "n_items", "n_calls", "first_call_seq")
    )
