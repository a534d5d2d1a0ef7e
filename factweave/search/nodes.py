"""Search entities by name, type or facts.

An entity matches a query if its name, its type or a fact matches as a substring pattern, or if its
name or a single fact contains all query lexemes. Lexemes are never combined across facts, and
full-text matching does not apply to the type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from factweave.functions.lexemes import Analyzer
from factweave.model import TRIPLE, GraphTables
from factweave.operators.read import GraphView, subgraph
from factweave.plans.joins import edges_within_groups, lookup, union_all
from factweave.plans.lineage import materialize
from factweave.search.matching import Query, QueryTable


def _owners(graph: GraphTables, facts: DataFrame) -> DataFrame:
    return facts.select(col(graph.OWNER).alias(graph.KEY))


def distinct_hits(graph: GraphTables, *hit_dfs: DataFrame) -> DataFrame:
    """Return the entities whose key appears in any of ``hit_dfs``, without duplicates."""
    keys = union_all(df.select(graph.KEY) for df in hit_dfs).distinct()
    return graph.entities.join(keys, graph.KEY, "left_semi")


def entities_with_observation(graph: GraphTables, predicate: Column) -> DataFrame:
    """Return the entities with at least one fact that satisfies ``predicate``."""
    return distinct_hits(graph, _owners(graph, graph.observations.filter(predicate)))


def search_hits(
    graph: GraphTables, query: str, analyzer: Analyzer = Analyzer()
) -> DataFrame:
    """Return the entities that match ``query``."""
    prepared = Query(graph.spark, query, analyzer)
    entities = prepared.keep_matches(
        graph.entities,
        "name",
        prepared.by_substring("name") | prepared.by_substring("entity_type"),
    )
    facts = prepared.keep_matches(
        graph.observations, "content", prepared.by_substring("content")
    )
    return distinct_hits(graph, entities, _owners(graph, facts))


def search_nodes(
    graph: GraphTables, query: str, analyzer: Analyzer = Analyzer()
) -> GraphView:
    """Return the entities that match ``query``, with all their facts and the edges between them."""
    return GraphView(subgraph(graph, search_hits(graph, query, analyzer)))


def searchable_texts(graph: GraphTables, with_types: bool = False) -> DataFrame:
    """Return names and facts as rows of ``field``, ``text_id``, entity key and ``text``."""
    fields = [
        ("name", graph.entities, graph.KEY, "name"),
        ("observation", graph.observations, graph.OWNER, "content"),
    ]
    if with_types:
        fields.append(("type", graph.entities, graph.KEY, "entity_type"))
    return union_all(
        df.selectExpr(
            f"'{field}' AS field",
            "id AS text_id",
            f"{key} AS {graph.OWNER}",
            f"{text_col} AS text",
        )
        for field, df, key, text_col in fields
    )


def search_substring(graph: GraphTables, queries: QueryTable) -> DataFrame:
    """Return substring matches per query and entity, with the matched fields and fact count."""
    hits = (
        queries.substring_matches(
            searchable_texts(graph, with_types=True).drop("text_id")
        )
        .groupBy("query_id", graph.OWNER)
        .agg(
            expr("bool_or(field = 'name') AS in_name"),
            expr("bool_or(field = 'type') AS in_type"),
            expr("count_if(field = 'observation') AS n_facts"),
        )
    )
    return graph.name_facts(hits).selectExpr(
        "query_id", "entity_name AS name", "in_name", "in_type", "n_facts"
    )


def search_fulltext(graph: GraphTables, queries: QueryTable) -> DataFrame:
    """For each query, return the names and individual facts that contain all its lexemes."""
    matches = graph.name_facts(queries.fulltext_matches(searchable_texts(graph)))
    return matches.selectExpr("query_id", "field", "text_id", "entity_name AS name")


def find_hit_keys(graph: GraphTables, queries: QueryTable) -> DataFrame:
    """Return the matching entity keys per ``query_id``, including dangling keys of orphan facts."""
    texts = searchable_texts(graph, with_types=True).drop("text_id")
    matches = queries.all_matches(texts, is_prose=col("field") != "type")
    return matches.groupBy("query_id", col(graph.OWNER).alias(graph.KEY)).agg(
        expr("bool_or(is_substring) AS by_substring"),
        expr("bool_or(NOT is_substring) AS by_fulltext"),
    )


def search_many(graph: GraphTables, queries: QueryTable) -> DataFrame:
    """Return the entities that match each query, with a flag for each match type."""
    return lookup(find_hit_keys(graph, queries), graph.entities, graph.KEY).select(
        "query_id", "name", "entity_type", "by_substring", "by_fulltext"
    )


def search_many_edges(graph: GraphTables, queries: QueryTable) -> DataFrame:
    """For each query, return the edges between its matching entities."""
    hits = materialize(find_hit_keys(graph, queries).select("query_id", graph.KEY))
    edges = edges_within_groups(
        graph.name_edges(graph.relations), hits, graph.SOURCE, graph.TARGET
    )
    return edges.select("query_id", *TRIPLE)
