"""Detect entity mentions in facts.

A fact mentions an entity if it contains the name's tokens consecutively and in order. There are
too many names to broadcast, so matching uses equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    struct,
)

from factweave.functions.text import word_tokens
from factweave.model import Snapshot
from factweave.plans.joins import lookup, narrowed
from factweave.plans.lineage import materialize
from factweave.plans.parallelism import repartition_small_input


def build_name_phrases(entities: DataFrame) -> DataFrame:
    """Tokenize each name into a ``phrase`` with its first token and token count.

    Names without tokens are dropped.
    """
    return materialize(
        entities.select("id", "name", word_tokens("name").alias("tokens"))
        .filter("size(tokens) > 0")
        .selectExpr(
            "id",
            "name",
            "array_join(tokens, ' ') AS phrase",
            "tokens[0] AS first_token",
            "size(tokens) AS n_tokens",
        )
    )


def find_phrase_occurrences(
    facts: DataFrame, phrases: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per fact (``id`` and any ``columns``) and distinct ``phrase`` it contains.

    Each token is first joined to the lengths of the names that start with it. Only n-grams of
    those lengths are extracted and matched, so neither a common first token nor a very long name
    causes a row explosion.
    """
    phrase_lengths = phrases.groupBy("first_token").agg(
        collect_set("n_tokens").alias("lengths")
    )
    tokens = word_tokens("content").alias("tokens")
    tokenized = repartition_small_input(facts).select("id", tokens)
    token_offsets = tokenized.selectExpr(
        "id",
        "size(tokens) AS size",
        "posexplode_outer(tokens) AS (offset, first_token)",
    )
    candidate_spans = (
        lookup(
            narrowed(token_offsets, phrases.select("first_token")),
            phrase_lengths,
            "first_token",
        )
        .withColumn("length", explode("lengths"))
        .filter("offset + length <= size")
        .groupBy("id")
        .agg(collect_list(struct("offset", "length")).alias("places"))
    )
    # Raw text is much smaller than its token array, so tokenize again after the shuffle.
    ngrams = (
        facts.join(candidate_spans, "id")
        .select("id", *columns, "places", tokens)
        .select("*", inline("places"))
        .selectExpr(
            "id",
            *columns,
            "array_join(slice(tokens, offset + 1, length), ' ') AS phrase",
        )
    )
    phrase_keys = phrases.select("phrase")
    return lookup(
        narrowed(ngrams, phrase_keys), phrase_keys.distinct(), "phrase", "left_semi"
    ).distinct()


def entity_mentions(snapshot: Snapshot) -> DataFrame:
    """Count the facts in which one entity mentions another, and flag pairs linked by an edge."""
    phrases = build_name_phrases(snapshot.entities)
    mentioned = phrases.selectExpr(
        "phrase", "id AS mentioned_id", "name AS mentioned_name"
    )
    mentions = (
        find_phrase_occurrences(snapshot.observations, phrases, "entity_id")
        .groupBy("entity_id", "phrase")
        .agg(count("*").alias("n_facts"))
        .join(mentioned, "phrase")
        .filter("entity_id <> mentioned_id")
        .selectExpr(
            "*",
            "least(entity_id, mentioned_id) AS low",
            "greatest(entity_id, mentioned_id) AS high",
        )
    )
    edges = snapshot.relations.dropna(
        subset=["from_entity_id", "to_entity_id"]
    ).selectExpr(
        "least(from_entity_id, to_entity_id) AS low",
        "greatest(from_entity_id, to_entity_id) AS high",
        "true AS linked",
    )
    return snapshot.name_facts(
        mentions.join(edges.distinct(), ["low", "high"], "left")
    ).selectExpr(
        "entity_name AS name",
        "mentioned_name",
        "n_facts",
        "linked IS NOT NULL AS linked",
    )
