"""Topic clustering of entities based on the words in their facts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    from_json,
    lit,
    log1p,
    octet_length,
    pmod,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from factweave.analytics.links import valid_facts
from factweave.functions.lexemes import Analyzer
from factweave.functions.lists import ordered_list
from factweave.model import Snapshot
from factweave.plans.joins import lookup
from factweave.plans.lineage import materialize
from factweave.plans.ordering import top_n_per_group
from factweave.plans.parallelism import repartition_small_input, task_count

# Word counting needs many times more memory than the input text, so size tasks by text bytes.
FACT_BYTES_PER_TASK = 8 << 20

_DIMENSIONS = 1 << 13
_TOP_WORDS_PER_TOPIC = 10


def cluster_entities(
    snapshot: Snapshot, analyzer: Analyzer = Analyzer(), n_topics: int = 16
) -> tuple[DataFrame, DataFrame]:
    """Cluster entities with spherical k-means on TF-IDF vectors, skipping those with no words.

    Returns two DataFrames: each entity's ``topic``, and each topic's size and top-weighted words.
    """
    text_bytes = snapshot.observations.agg(F.sum(octet_length("content"))).first()[0]
    n_tasks = task_count(snapshot.spark, text_bytes or 0, FACT_BYTES_PER_TASK)
    counts = materialize(
        repartition_small_input(valid_facts(snapshot))
        .select(
            col("entity_id").alias("id"),
            explode(analyzer.tokens("content")).alias("word"),
        )
        .filter(~col("word").isin(sorted(analyzer.stop_words)))
        .repartition(n_tasks, "id", "word")
        .groupBy("id", "word")
        .count()
    )
    n_entities = counts.select("id").distinct().count()
    idf = counts.groupBy("word").agg(log1p(n_entities / count("*")).alias("rarity"))
    idf = materialize(idf)
    weights = lookup(counts, idf, "word").selectExpr("*", "count * rarity AS weight")

    vectors = materialize(_hashed_vectors(weights, n_tasks))
    if n_entities > 1:
        k_means = KMeans(
            k=n_topics, distanceMeasure="cosine", predictionCol="topic", seed=1
        )
        assignments = k_means.fit(vectors).transform(vectors)
    else:
        assignments = vectors.withColumn("topic", lit(0))
    assignments = materialize(assignments.select("id", "n_words", "topic"))
    named = snapshot.with_names(assignments, name="id").select(
        "name", "n_words", "topic"
    )
    return named, _describe_topics(assignments, counts, idf)


def _hashed_vectors(weights: DataFrame, n_tasks: int) -> DataFrame:
    """Build a sparse weight vector per entity. Feature hashing bounds its size, even for hubs."""
    entries = (
        weights.withColumn("index", pmod(F.hash("word"), lit(_DIMENSIONS)))
        .repartition(n_tasks, "id")
        .groupBy("id", "index")
        .agg(F.sum("weight").alias("value"), F.sum("count").alias("count"))
        .groupBy("id")
        .agg(
            F.sum("count").alias("n_words"),
            sort_array(collect_list(struct("index", "value"))).alias("entries"),
        )
    )
    # K-means samples initial centroids by row position, so row order must not depend on task size.
    entries = entries.repartition("id").sortWithinPartitions("id")
    # No SQL function builds a sparse vector, but Spark can parse one from JSON.
    vector_sql = f"""named_struct('vector', named_struct(
        'type', 0, 'size', {_DIMENSIONS}, 'indices', entries.index, 'values', entries.value))"""
    parsed = from_json(
        to_json(expr(vector_sql)), StructType().add("vector", VectorUDT())
    )
    return entries.select("id", "n_words", parsed["vector"].alias("features"))


def _describe_topics(
    assignments: DataFrame, counts: DataFrame, idf: DataFrame
) -> DataFrame:
    term_freqs = (
        lookup(counts, assignments, "id")
        .groupBy("topic", "word")
        .agg(expr("sum(count / n_words) AS share"))
    )
    weights = lookup(term_freqs, idf, "word").selectExpr(
        "topic", "word", "share * rarity AS weight"
    )
    top_words = (
        top_n_per_group(
            weights, ["topic"], [desc("weight"), "word"], _TOP_WORDS_PER_TOPIC
        )
        .groupBy("topic")
        .agg(ordered_list("rank", "word").alias("words"))
    )
    return (
        assignments.groupBy("topic")
        .agg(count("*").alias("n_entities"))
        .join(top_words, "topic")
    )
