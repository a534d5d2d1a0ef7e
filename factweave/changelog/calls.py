"""Decode logged requests into typed calls and items."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode, when

from factweave.functions import json_shapes
from factweave.functions.json_shapes import (
    ENTITY,
    RELATION,
    Shape,
    typed,
    with_parsed_json,
)
from factweave.plans.joins import apply_with_key_filter
from factweave.plans.lineage import materialize
from factweave.plans.parallelism import repartition_small_input

ITEM_FIELDS = {
    "name": "string",
    "entity_type": "string",
    "contents": "array<string>",
    "to_name": "string",
    "relation_type": "string",
}


@dataclass(frozen=True)
class Tool:
    """An operation that a call can invoke.

    ``arguments`` is the required argument schema. For a list argument, ``item_fields`` maps each
    applicable field in ``ITEM_FIELDS`` to its path within a list element (``item``).
    """

    purpose: str
    arguments: dict[str, Shape]
    item_fields: Mapping[str, str] = field(default_factory=dict)


_EDGE_FIELDS = {
    "name": "item.from",
    "to_name": "item.to",
    "relation_type": "item.relationType",
}

# The nine supported tools, with the argument and field names that clients send.
TOOLS = {
    "create_entities": Tool(
        "Insert the entities whose name is new, with their first facts.",
        {"entities": [ENTITY]},
        {
            "name": "item.name",
            "entity_type": "item.entityType",
            "contents": "item.observations",
        },
    ),
    "create_relations": Tool(
        "Insert new typed edges between existing entities.",
        {"relations": [RELATION]},
        _EDGE_FIELDS,
    ),
    "add_observations": Tool(
        "Give existing entities the facts that they lack.",
        {"observations": [{"entityName": str, "contents": [str]}]},
        {"name": "item.entityName", "contents": "item.contents"},
    ),
    "delete_entities": Tool(
        "Remove entities with their facts and edges.",
        {"entityNames": [str]},
        {"name": "item"},
    ),
    "delete_observations": Tool(
        "Remove every copy of the given facts.",
        {"deletions": [{"entityName": str, "observations": [str]}]},
        {"name": "item.entityName", "contents": "item.observations"},
    ),
    "delete_relations": Tool(
        "Remove edges by source, target and type.",
        {"relations": [RELATION]},
        _EDGE_FIELDS,
    ),
    "read_graph": Tool("Return every entity and edge.", {}),
    "search_nodes": Tool("Find entities by substring or full text.", {"query": str}),
    "open_nodes": Tool("Fetch entities by name.", {"names": [str]}, {"name": "item"}),
}
READ_TOOLS = ("read_graph", "search_nodes", "open_nodes")
WRITE_TOOLS = tuple(name for name in TOOLS if name not in READ_TOOLS)


def _typed_field(path: str, shape: Shape) -> str:
    return typed(json_shapes.field("request", path), shape)


def _build_items_sql(tool: Tool) -> str:
    """Build SQL that converts a call's list to the common item schema, or null on a mismatch."""
    [(argument, shape)] = tool.arguments.items()
    fields_sql = ", ".join(
        f"CAST({tool.item_fields.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in ITEM_FIELDS.items()
    )
    array_sql = _typed_field(f"params.arguments.{argument}", shape)
    return f"transform({array_sql}, item -> struct({fields_sql}))"


def decode_calls(log: DataFrame) -> DataFrame:
    """Decode the ``body`` of each row in a batch or streaming log, without a shuffle.

    ``status`` is ``ok`` for a well-formed call, ``handshake`` for ``initialize`` or ``tools/list``,
    and the rejection reason otherwise. Call arguments are parsed into ``items`` or ``query``.
    Only rejected requests keep their ``body``.
    """
    item_cases_sql = " ".join(
        f"WHEN '{name}' THEN {_build_items_sql(tool)}"
        for name, tool in TOOLS.items()
        if tool.item_fields
    )
    status_sql = """CASE
        WHEN request IS NULL OR is_variant_null(request) THEN 'bad_json'
        WHEN method IN ('initialize', 'tools/list') THEN 'handshake'
        WHEN method IS DISTINCT FROM 'tools/call' THEN 'unknown_method'
        WHEN tool IS NULL THEN 'unknown_tool'
        WHEN items IS NULL AND query IS NULL AND tool <> 'read_graph' THEN 'bad_arguments'
        ELSE 'ok' END"""
    is_known_tool_call = (col("method") == "tools/call") & col("requested_tool").isin(
        *TOOLS
    )
    query_sql = _typed_field("params.arguments.query", str)
    return (
        with_parsed_json(log, "body", "request")
        .selectExpr(
            "*",
            f"to_json({json_shapes.field('request', 'id')}) AS request_id",
            f"{_typed_field('method', str)} AS method",
            f"{_typed_field('params.name', str)} AS requested_tool",
        )
        .withColumn("tool", when(is_known_tool_call, col("requested_tool")))
        .selectExpr(
            "*",
            f"CASE tool {item_cases_sql} END AS items",
            f"CASE tool WHEN 'search_nodes' THEN {query_sql} END AS query",
        )
        .withColumn("status", expr(status_sql))
        .withColumn(
            "body", expr("CASE WHEN status NOT IN ('ok', 'handshake') THEN body END")
        )
        .drop("request")
    )


def read_calls(log: DataFrame) -> DataFrame:
    """Deduplicate a batch log by ``call_seq``, decode it and materialize the result for reuse.

    In a large log, calls that were delivered only once are decoded without shuffling their bodies.
    """
    duplicate_keys = (
        log.groupBy("call_seq").count().filter("count > 1").select("call_seq")
    )
    deduplicated = apply_with_key_filter(
        repartition_small_input(log, "call_seq"),
        [duplicate_keys],
        lambda df: df.dropDuplicates(["call_seq"]),
    )
    return materialize(decode_calls(deduplicated))


def call_items(calls: DataFrame, *tools: str) -> DataFrame:
    """Explode well-formed calls to ``tools`` (all tools by default) into one row per item."""
    selected_calls = calls.filter(col("tool").isin(*tools)) if tools else calls
    return selected_calls.select(
        "call_seq", "called_at", "tool", posexplode("items")
    ).selectExpr(
        "call_seq", "CAST(pos AS bigint) AS item_ord", "called_at", "tool", "col.*"
    )


def rejected_calls(calls: DataFrame) -> DataFrame:
    """Return requests that are neither well-formed calls nor handshakes, with the ``reason``."""
    return calls.filter("status NOT IN ('ok', 'handshake')").selectExpr(
        "call_seq", "called_at", "status AS reason", "body"
    )


def flatten_calls(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the items of a log's insert and delete calls, and its rejected requests."""
    calls = read_calls(log)
    return call_items(calls, *WRITE_TOOLS), rejected_calls(calls)
