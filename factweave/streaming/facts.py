"""Search and index a stream of id-keyed facts. Facts for unknown entities are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count

from factweave.functions.lexemes import Analyzer
from factweave.model import Snapshot
from factweave.plans.joins import flag_existing
from factweave.plans.lineage import materialize
from factweave.plans.parallelism import repartition_small_input
from factweave.search.matching import QueryTable
from factweave.search.postings import POSTINGS_SCHEMA
from factweave.streaming.job import StreamJob, Upsert


class SearchAlerts(StreamJob):
    """Appends each incoming fact to ``alerts`` once per saved query that it matches."""

    SCHEMAS = {
        "alerts": {
            "query_id": "bigint",
            "fact_id": "bigint",
            "name": "string",
            "created_at": "timestamp_ntz",
        }
    }

    def __init__(self, snapshot: Snapshot, queries: QueryTable, path: str) -> None:
        super().__init__(snapshot.spark, path)
        self.snapshot = snapshot
        self.queries = queries

    def update(self, batch: DataFrame) -> dict[str, DataFrame]:
        texts = batch.selectExpr(
            "id AS fact_id", "entity_id", "created_at", "content AS text"
        )
        matches = self.queries.substring_matches(texts).union(
            self.queries.fulltext_matches(texts)
        )
        return {
            "alerts": self.snapshot.with_names(matches.distinct(), name="entity_id")
        }


class FactIndexer(StreamJob):
    """Indexes incoming facts into ``postings`` and updates the statistics in ``terms``.

    ``vocabularies`` stores each entity's distinct lexemes, so a batch never has to scan postings.
    """

    SCHEMAS = {
        "postings": POSTINGS_SCHEMA,
        "vocabularies": {"name": "string", "lexeme": "string"},
        "terms": {
            "lexeme": "string",
            "n_facts": "bigint",
            "n_entities": "bigint",
            "last_seen": "timestamp_ntz",
        },
    }
    CLUSTERING = {
        "postings": ("lexeme", "text_id"),
        "vocabularies": ("name", "lexeme"),
        "terms": ("lexeme",),
    }

    def __init__(self, snapshot: Snapshot, analyzer: Analyzer, path: str) -> None:
        super().__init__(snapshot.spark, path)
        self.snapshot = snapshot
        self.analyzer = analyzer

    def update(self, batch: DataFrame) -> dict[str, DataFrame | Upsert]:
        analyzed = materialize(
            self.snapshot.with_names(
                repartition_small_input(batch), name="entity_id"
            ).select(
                col("id").alias("text_id"),
                "name",
                "created_at",
                array_distinct(self.analyzer.lexemes("content")).alias("lexemes"),
            )
        )
        postings = analyzed.selectExpr(
            "*",
            "'observation' AS field",
            "NULL AS origin",
            "explode(lexemes) AS lexeme",
        )
        entity_terms = postings.groupBy("lexeme", "name").agg(
            count("*").alias("n_facts"), F.max("created_at").alias("last_seen")
        )
        vocab = self.table("vocabularies", analyzed.select("name").distinct())
        entity_terms = materialize(
            flag_existing(entity_terms, vocab, ["lexeme", "name"], "used_before")
        )
        lexemes = entity_terms.select("lexeme").distinct()
        term_stats = (
            entity_terms.selectExpr(
                "lexeme", "n_facts", "int(NOT used_before) AS n_entities", "last_seen"
            )
            .unionByName(self.table("terms", lexemes))
            .groupBy("lexeme")
            .agg(
                F.sum("n_facts").alias("n_facts"),
                F.sum("n_entities").alias("n_entities"),
                F.max("last_seen").alias("last_seen"),
            )
        )
        new_vocab = entity_terms.filter("NOT used_before")
        return {
            "postings": postings,
            "vocabularies": new_vocab,
            "terms": Upsert(lexemes, term_stats),
        }
