"""Ranked and contextual retrieval: BM25, one-hop neighborhoods and personalized PageRank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    log1p,
    reverse,
    size,
    sort_array,
    struct,
)

from factweave.analytics.links import neighbor_links, valid_facts
from factweave.analytics.pagerank import pagerank
from factweave.functions.lexemes import Analyzer
from factweave.functions.lists import ordered_list
from factweave.model import Snapshot
from factweave.plans.joins import lookup
from factweave.plans.lineage import materialize
from factweave.plans.ordering import top_n_per_group
from factweave.plans.parallelism import repartition_small_input
from factweave.search.matching import QueryTable
from factweave.search.nodes import search_hits

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
_K1 = 1.2
_B = 0.75


def search_ranked(
    snapshot: Snapshot, queries: QueryTable, limit: int = 10
) -> DataFrame:
    """For each query, return the top ``limit`` facts by BM25 score that contain all its lexemes."""
    facts = materialize(
        repartition_small_input(valid_facts(snapshot)).select(
            col("id").alias("fact_id"),
            "entity_id",
            queries.analyzer.lexemes("content").alias("lexemes"),
        )
    )
    n_facts, mean_length = facts.agg(count("*"), avg(size("lexemes"))).first()

    fact_lexemes = facts.select(explode(array_distinct("lexemes")).alias("lexeme"))
    idf = log1p((n_facts - col("count") + 0.5) / (col("count") + 0.5))
    weights = materialize(
        queries.with_lexemes()
        .select("query_id", explode("query_lexemes").alias("lexeme"))
        .transform(lookup, fact_lexemes.groupBy("lexeme").count(), "lexeme")
        .withColumn("rarity", idf)
        .groupBy("query_id")
        .agg(sort_array(collect_list(struct("lexeme", "rarity"))).alias("terms"))
    )

    def add_term_score(score: Column, term: Column) -> Column:
        term_freq = size("lexemes") - size(array_remove("lexemes", term.lexeme))
        length_norm = _K1 * (1 - _B + _B * size("lexemes") / (mean_length or 1))
        return score + term.rarity * (_K1 + 1) * term_freq / (term_freq + length_norm)

    scored = lookup(queries.lexeme_matches(facts), weights, "query_id").withColumn(
        "score", aggregate("terms", lit(0.0), add_term_score)
    )
    ranked = top_n_per_group(
        scored, ["query_id"], [F.round("score", 6).desc(), "fact_id"], limit
    )
    return snapshot.name_facts(ranked).selectExpr(
        "query_id", "rank", "fact_id", "entity_name AS name", "score"
    )


def search_context(
    snapshot: Snapshot, query: str, analyzer: Analyzer = Analyzer(), n_facts: int = 5
) -> DataFrame:
    """Return hits (``hops`` = 0) and neighbors (``hops`` = 1), each with its latest ``n_facts``."""
    hits = materialize(search_hits(snapshot, query, analyzer).select("id"))
    hit_edges = lookup(neighbor_links(snapshot), hits.toDF("src"), "src", "left_semi")
    context = materialize(
        hits.selectExpr("id", "0 AS hops")
        .unionByName(hit_edges.selectExpr("dst AS id", "1 AS hops"))
        .groupBy("id")
        .agg(F.min("hops").alias("hops"), F.sum("hops").alias("n_hit_neighbors"))
    )
    facts = lookup(
        snapshot.observations,
        context.selectExpr("id AS entity_id"),
        "entity_id",
        "left_semi",
    )
    newest_first = [F.expr(expr).desc() for expr in Snapshot.FACT_ORDER]
    recent_facts = (
        top_n_per_group(facts, ["entity_id"], newest_first, n_facts)
        .groupBy(col("entity_id").alias("id"))
        .agg(reverse(ordered_list("rank", "content")).alias("recent_facts"))
    )
    return (
        context.join(snapshot.entities, "id")
        .join(recent_facts, "id", "left")
        .selectExpr(
            "name",
            "entity_type",
            "hops",
            "n_hit_neighbors",
            "coalesce(recent_facts, array()) AS recent_facts",
        )
    )


def search_pagerank(
    snapshot: Snapshot,
    query: str,
    analyzer: Analyzer = Analyzer(),
    n_iterations: int = 10,
) -> DataFrame:
    """Score every entity by personalized PageRank, using the query's hits as seed nodes."""
    hits = materialize(search_hits(snapshot, query, analyzer).select("id"))
    scores = pagerank(neighbor_links(snapshot), hits, n_iterations)
    return (
        snapshot.entities.join(scores, "id", "left")
        .join(hits.selectExpr("id", "true AS is_hit"), "id", "left")
        .selectExpr(
            "name", "is_hit IS NOT NULL AS is_hit", "coalesce(score, 0D) AS score"
        )
    )
