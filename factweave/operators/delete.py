"""Delete entities, observations and relations. Deleting a row that does not exist is a no-op."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from factweave.model import KEYS, TRIPLE, Change, Graph, conform_to_schema
from factweave.operators.insert import flag_entity_exists
from factweave.operators.validation import failed_calls, exclude_calls


def remove_keys(graph: Graph, **keys: DataFrame) -> Change:
    """Build a change that deletes the rows matching ``keys``, given by table name."""
    batch = graph.batch + 1
    return Change(
        graph.batch,
        batch,
        removed={
            table: df.dropna().distinct().withColumn("batch", lit(batch).cast("bigint"))
            for table, df in keys.items()
        },
    )


def replace_rows(
    graph: Graph,
    old: Mapping[str, DataFrame],
    new: Mapping[str, DataFrame],
    cascade: bool = True,
) -> Change:
    """Build a change that deletes all rows matching the keys in ``old`` and inserts ``new``.

    Both mappings are keyed by table name. The new rows keep their ids and their positions in the
    fact ordering. If ``cascade`` is False, deleting an entity row leaves its facts and edges intact.
    """
    keys = {table: df.select(*KEYS[table]) for table, df in old.items()}
    if not cascade:
        keys["entity_rows"] = keys.pop("entities")
    change = remove_keys(graph, **keys)
    added = {
        table: conform_to_schema(
            df.withColumn("revised", lit(change.batch)), Graph.SCHEMAS[table]
        )
        for table, df in new.items()
    }
    return replace(change, added=added)


def delete_entities(graph: Graph, names: DataFrame) -> Change:
    """Delete entities by ``name``, cascading to their facts and incident edges."""
    return remove_keys(graph, entities=names.select("name"))


def cascade_delete(graph: Graph, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the facts and edges that remain after deleting the named entities."""
    remaining = graph.apply(delete_entities(graph, names))
    return remaining.observations, remaining.relations


def delete_observations(graph: Graph, requests: DataFrame) -> Change:
    """Delete every copy of the facts listed in ``contents`` for each ``entity_name``.

    The entire call fails if it references an existing entity and ``contents`` is null.
    """
    null_contents = flag_entity_exists(
        graph, requests.filter("contents IS NULL"), "entity_name", "found"
    )
    failed = failed_calls(
        null_contents.filter("found").withColumn(
            "reason", lit("null_value in contents")
        ),
        "delete_observations",
    )
    facts = exclude_calls(requests, failed).select(
        "entity_name", explode("contents").alias("content")
    )
    return remove_keys(graph, observations=facts).reporting(failed_calls=failed)


def delete_relations(graph: Graph, triples: DataFrame) -> Change:
    """Delete the edges that match exactly on ``from_name``, ``to_name`` and ``relation_type``."""
    return remove_keys(graph, relations=triples.select(*TRIPLE))
