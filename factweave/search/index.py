"""Full-text vocabulary and inverted index over entity names and facts."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from factweave.functions.lexemes import Analyzer
from factweave.model import GraphTables
from factweave.operators.read import lookup_entities, number_facts, subgraph
from factweave.plans.joins import lookup, narrowed, union_all, filter_by_keys
from factweave.plans.lineage import materialize
from factweave.plans.parallelism import repartition_small_input
from factweave.search.matching import Query, QueryTable
from factweave.search.nodes import searchable_texts
from factweave.search.postings import (
    POSTINGS_SCHEMA,
    TEXT_KEY,
    indexed_texts,
    join_text_tombstones,
)
from factweave.sources.store import GraphStore


def _entity_texts(graph: GraphTables) -> DataFrame:
    named_graph = replace(graph, observations=graph.name_facts(graph.observations))
    return repartition_small_input(searchable_texts(named_graph))


def build_lexicon(graph: GraphTables, analyzer: Analyzer = Analyzer()) -> DataFrame:
    """Return each non-stop-word ``token`` in names and facts, with its ``lexeme`` and frequency."""
    return (
        _entity_texts(graph)
        .select(explode(analyzer.tokens("text")).alias("token"))
        .groupBy("token")
        .agg(count("*").alias("n_occurrences"))
        .select(
            "token",
            explode(analyzer.stem_tokens(array("token"))).alias("lexeme"),
            "n_occurrences",
        )
    )


def lexeme_vectors(
    graph: GraphTables, queries: DataFrame, analyzer: Analyzer = Analyzer()
) -> DataFrame:
    """Return the sorted, distinct ``lexemes`` of every name, fact and query."""
    query_texts = queries.selectExpr(
        "'query' AS field", "query_id AS text_id", "query AS text"
    )
    lexemes = sort_array(array_distinct(analyzer.lexemes("text")))
    return union_all([_entity_texts(graph), query_texts]).select(
        "field", "text_id", lexemes.alias("lexemes")
    )


class TextIndex:
    """Searches the latest version of a store's index, created by ``GraphStore.build_index``."""

    def __init__(self, store: GraphStore) -> None:
        self._store = store
        self._version = store.version()
        self.analyzer = store.analyzer(self._version)
        if self.analyzer is None:
            raise LookupError(f"{store.path} has no text index")

    def postings(self) -> DataFrame:
        """Return one row per distinct lexeme in each name or fact."""
        return self._store.postings(self._version).select(*POSTINGS_SCHEMA)

    def search(self, query: str) -> DataFrame:
        """Find texts containing all lexemes of ``query``, reading only those lexemes' postings."""
        lexemes = Query(self._store.spark, query, self.analyzer).lexemes
        counts = (
            self.postings()
            .filter(col("lexeme").isin(lexemes))
            .groupBy(*TEXT_KEY)
            .count()
        )
        return counts.filter(col("count") == len(lexemes)).drop("count")

    def search_many(self, queries: DataFrame) -> DataFrame:
        """For each ``query_id``, find the texts containing all lexemes of its ``query``.

        Candidates come from the postings of each query's rarest lexeme. The remaining lexemes are
        checked per candidate, which avoids join fan-out on lexemes common to many texts and queries.
        """
        analyzed = materialize(QueryTable(queries, self.analyzer).with_lexemes())
        query_terms = analyzed.withColumn("lexeme", explode("query_lexemes"))
        matched_postings = filter_by_keys(
            self.postings(), query_terms.select("lexeme").distinct()
        )
        postings = materialize(
            matched_postings.select("lexeme", struct(*TEXT_KEY).alias("text"))
        )
        rarest_terms = (
            lookup(query_terms, postings.groupBy("lexeme").count(), "lexeme", "left")
            .groupBy("query_id", "query_lexemes")
            .agg(expr("min(struct(count, lexeme)).lexeme AS lexeme"))
        )
        rarest_terms = materialize(rarest_terms)
        single_term_df = postings.join(
            rarest_terms.filter("size(query_lexemes) = 1"), "lexeme"
        )
        multi_term_df = (
            postings.join(rarest_terms.filter("size(query_lexemes) > 1"), "lexeme")
            .withColumn("lexeme", expr("explode(array_remove(query_lexemes, lexeme))"))
            .join(postings, ["lexeme", "text"], "left_semi")
            .groupBy("query_id", "text", size("query_lexemes").alias("n_wanted"))
            .count()
            .filter("count + 1 = n_wanted")
        )
        return union_all(
            df.select("query_id", "text.*") for df in (single_term_df, multi_term_df)
        )

    def find_texts(self, queries: DataFrame) -> DataFrame:
        """Return ``search_many`` hits with ``text`` and ``pos`` (fact position, or 0 for names)."""
        graph = self._store.load(self._version)
        hits = materialize(self.search_many(queries))
        hit_graph = subgraph(graph, lookup_entities(graph, hits))
        key = struct(*TEXT_KEY).alias("text_key")
        texts = indexed_texts(
            replace(hit_graph, observations=number_facts(hit_graph)), "pos"
        )
        texts = texts.select(key, zeroifnull("pos").alias("pos"), "text")
        texts = narrowed(texts, hits.select(key))
        return lookup(hits.select("query_id", "name", key), texts, "text_key").drop(
            "text_key"
        )

    def changes(self, versions: Iterable[int]) -> DataFrame:
        """Return the fact counts that ``versions`` changed, per ``lexeme`` and entity ``name``."""
        facts = self.postings().filter("field = 'observation'")
        deltas = [
            facts.limit(0).withColumn("step", lit(0)),
            *map(self._moves, versions),
        ]
        net_deltas = materialize(
            union_all(deltas)
            .filter("field = 'observation'")
            .groupBy("lexeme", "name")
            .agg(F.sum("step").alias("step"))
            .filter("step <> 0")
        )
        counts = (
            filter_by_keys(facts, net_deltas.drop("step"))
            .groupBy("lexeme", "name")
            .count()
        )
        return net_deltas.join(counts, ["lexeme", "name"], "left").selectExpr(
            "lexeme",
            "name",
            "zeroifnull(count) - step AS n_before",
            "zeroifnull(count) AS n_after",
        )

    def _moves(self, version_number: int) -> DataFrame:
        """Return the postings added (``step`` = 1) or removed (``step`` = -1) in a version."""
        store = self._store
        before = store.version(version_number - 1)
        after = store.version(version_number)
        added = store.read("postings", after).filter(col("batch") > before.batch)
        tombstones = store.read("removed_texts", after)
        removed = join_text_tombstones(store.postings(before), tombstones, "semi")
        return added.withColumn("step", lit(1)).union(
            removed.withColumn("step", lit(-1))
        )
