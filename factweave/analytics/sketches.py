"""Approximate statistics from fixed-size sketches, merged before the shuffle at any group size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
)

from factweave.analytics.links import neighbor_links, valid_edges
from factweave.functions.text import word_tokens
from factweave.model import Snapshot
from factweave.operators.read import with_fact_counts
from factweave.plans.joins import lookup, union_all
from factweave.plans.lineage import materialize

# HyperLogLog precision (log2 of the size), for standard errors of 0.8% per type, 4.6% per entity.
_TYPE_SKETCH_PRECISION = 14
_ENTITY_SKETCH_PRECISION = 9
# A quantile's rank error is at most the number of values divided by this.
_QUANTILE_ACCURACY = 1_000
# Per-partition sketches are merged into this many sketches, whose counts are then summed.
_MERGE_TASKS = 256


def _typed_facts(snapshot: Snapshot, *columns: str) -> DataFrame:
    types = snapshot.entities.selectExpr("id AS entity_id", "entity_type")
    return lookup(
        snapshot.observations.selectExpr("entity_id", *columns), types, "entity_id"
    )


def approx_distinct_by_type(snapshot: Snapshot) -> DataFrame:
    """Return the fact count and approximate distinct fact and token counts per entity type."""

    def approx_distinct(value: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(value, _TYPE_SKETCH_PRECISION))

    # Count each fact once, on its first token's row. Use its hash because sketches ignore "".
    fact_hash = expr("CASE WHEN coalesce(pos, 0) = 0 THEN fingerprint END")
    return (
        _typed_facts(snapshot, "content", "xxhash64(content) AS fingerprint")
        .select("entity_type", "fingerprint", posexplode_outer(word_tokens("content")))
        .groupBy("entity_type")
        .agg(
            count(fact_hash).alias("n_facts"),
            approx_distinct(fact_hash).alias("distinct_facts"),
            approx_distinct(col("col")).alias("distinct_tokens"),
        )
    )


def approx_size_quantiles(
    snapshot: Snapshot, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of fact length, fact count and edge count per entity type."""
    endpoints = valid_edges(snapshot).selectExpr("explode(array(src, dst)) AS id")
    sizes = (
        with_fact_counts(snapshot, snapshot.entities)
        .join(endpoints.groupBy("id").count(), "id", "left")
        .selectExpr(
            "entity_type",
            "stack(2, 'facts', n_facts, 'edges', coalesce(count, 0L)) AS (measure, value)",
        )
    )
    lengths = _typed_facts(
        snapshot, "'fact_length' AS measure", "length(content) AS value"
    )
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        union_all([sizes, lengths])
        .groupBy("entity_type", "measure")
        .agg(
            percentile_approx("value", fractions, _QUANTILE_ACCURACY).alias("estimate")
        )
        .withColumn("percent", lit(list(percentiles)))
        .select("entity_type", "measure", inline(arrays_zip("percent", "estimate")))
    )


def approx_hot_names(items: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return names with a relative frequency of at least ``min_support`` in call items.

    The error in ``n_uses`` is less than a quarter of that threshold, so no name below half the
    threshold is reported.
    """
    top_k = math.ceil(8 / min_support)
    max_tracked = math.ceil(20 / min_support)
    partial_counts = materialize(
        items.select(explode(array("name", "to_name")).alias("name"))
        .filter("name IS NOT NULL")
        .withColumn("part", spark_partition_id() % _MERGE_TASKS)
        .groupBy("part")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k(name, {top_k}, {max_tracked}) AS top"),
        )
    )
    return (
        partial_counts.selectExpr("inline(top) AS (name, n_uses)")
        .groupBy("name")
        .agg(F.sum("n_uses").alias("n_uses"))
        .filter(
            col("n_uses")
            >= 0.75 * min_support * partial_counts.agg(F.sum("n")).scalar()
        )
    )


def approx_reach(snapshot: Snapshot) -> DataFrame:
    """Estimate the number of entities within two and three hops of each entity, including itself.

    Neighborhood sketches are merged along links (Boldi, Rosa and Vigna, "HyperANF", 2011), so the
    cost scales with the number of links, not the number of paths through a hub.
    """
    links = materialize(
        neighbor_links(snapshot).unionByName(
            snapshot.entities.selectExpr("id AS src", "id AS dst")
        )
    )

    def expand_one_hop(sketches: DataFrame) -> DataFrame:
        neighbor_sketches = lookup(
            links, sketches.selectExpr("src AS dst", "ball"), "dst"
        )
        return neighbor_sketches.groupBy("src").agg(hll_union_agg("ball").alias("ball"))

    one_hop = materialize(
        links.groupBy("src").agg(
            hll_sketch_agg("dst", _ENTITY_SKETCH_PRECISION).alias("ball"),
            (count("*") - 1).alias("n_neighbors"),
        )
    )
    two_hop = materialize(expand_one_hop(one_hop))
    three_hop = expand_one_hop(two_hop)
    sizes = (
        one_hop.select("src", "n_neighbors")
        .join(two_hop.selectExpr("src", "hll_sketch_estimate(ball) AS two"), "src")
        .join(three_hop.selectExpr("src", "hll_sketch_estimate(ball) AS three"), "src")
    )
    return snapshot.with_names(sizes, name="src").selectExpr(
        "name",
        "n_neighbors",
        "greatest(n_neighbors + 1, two) AS reach_2",
        "greatest(n_neighbors + 1, two, three) AS reach_3",
    )
