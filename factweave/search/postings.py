"""Postings and tombstones for the inverted index over entity names and facts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode, lit, struct

from factweave.functions.lexemes import Analyzer
from factweave.model import ORIGIN_LABEL, Graph, conform_to_schema
from factweave.plans.joins import (
    apply_with_key_filter,
    match_removals,
    narrowed,
    union_all,
)
from factweave.plans.lineage import materialize
from factweave.plans.parallelism import repartition_small_input

# Imported texts are identified by ``text_id``. Inserted texts have no ID and are identified by
# ``origin``.
POSTINGS_SCHEMA = {
    "lexeme": "string",
    "field": "string",
    "text_id": "bigint",
    "name": "string",
    "origin": "string",
}
TEXT_KEY = tuple(column for column in POSTINGS_SCHEMA if column != "lexeme")


def indexed_texts(graph: Graph, *extra_cols: str) -> DataFrame:
    """Return the ``TEXT_KEY`` columns, ``text`` and any ``extra_cols`` for every name and fact."""
    return union_all(
        [
            graph.entities.selectExpr("*", "'name' AS field", "name AS text"),
            graph.observations.selectExpr(
                "*", "'observation' AS field", "entity_name AS name", "content AS text"
            ),
        ]
    ).selectExpr(
        "field",
        "id AS text_id",
        "name",
        f"{ORIGIN_LABEL} AS origin",
        "text",
        *extra_cols,
    )


def build_postings(graph: Graph, analyzer: Analyzer = Analyzer()) -> DataFrame:
    """Build one posting per distinct lexeme in each name or fact.

    The analyzed texts are materialized because range-partitioning the postings reads them twice.
    """
    lexemes = array_distinct(analyzer.lexemes("text")).alias("lexemes")
    analyzed = materialize(
        repartition_small_input(indexed_texts(graph)).select(*TEXT_KEY, lexemes)
    )
    return conform_to_schema(
        analyzed.withColumn("lexeme", explode("lexemes")), POSTINGS_SCHEMA
    )


def build_text_tombstones(removed: Graph, batch_id: int) -> DataFrame:
    """Build tombstones that delete the texts in ``removed`` from earlier batches' postings."""
    key = struct(*TEXT_KEY).alias("text_key")
    return indexed_texts(removed).select(
        key, lit(batch_id).cast("bigint").alias("batch")
    )


def join_text_tombstones(
    postings: DataFrame, removals: DataFrame, how: str
) -> DataFrame:
    """Return postings deleted (``semi``) or retained (``anti``) by the ``removals`` tombstones."""
    keyed_postings = postings.withColumn("text_key", struct(*TEXT_KEY))
    keys = removals.select("text_key")
    join_tombstones = partial(
        match_removals, removals=removals, keys=["text_key"], how=how
    )
    joined = (
        join_tombstones(narrowed(keyed_postings, keys))
        if how == "semi"
        else apply_with_key_filter(keyed_postings, [keys], join_tombstones)
    )
    return joined.drop("text_key")
