"""Partition candidate sets into bounded-size tiles for the similarity join.

Throughout this module, ``sets`` has a unique, non-negative ``id`` plus the ``size`` and ``shared``
columns described in ``set_join``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from factweave.llm.set_families import all_connected, all_similar
from factweave.llm.set_join import LINKS_SCHEMA, Threshold, join_tile
from factweave.plans.joins import lookup, build_bloom_filter
from factweave.plans.lineage import materialize

SLICE_SETS = 1024
_MIN_SETS_PER_SLICE = 64
_SLICE_TOKENS = 1 << 19


def find_similarity_links(
    sets: DataFrame,
    copy_counts: DataFrame,
    threshold: Threshold,
    max_sets_per_slice: int = SLICE_SETS,
    count_links: bool = True,
) -> DataFrame:
    """Find all links between similar sets, aggregated to avoid emitting one row per pair.

    Each row links an ``id`` to a ``label``, which is its own id or another set's. Summing
    ``n_links`` over a set's rows gives the total ``copies`` (from ``copy_counts``) of all sets
    similar to it. If ``count_links`` is false, ``n_links`` is null and sets already known to be
    connected are not compared.
    """
    assignments = materialize(_assign_hosts(sets, threshold).join(copy_counts, "id"))
    n_slices = _slice_count(assignments, max_sets_per_slice)
    find_families = all_similar if count_links else all_connected
    families = materialize(
        find_families(_hot_host_members(sets, assignments, n_slices), threshold)
    )
    family_totals = families.groupBy("family").agg(
        F.min("id").alias("label"), F.sum("copies").alias("total")
    )
    links = (
        _build_tiles(
            sets, assignments.join(families.drop("copies"), "id", "left"), n_slices
        )
        .groupBy("host", "low", "high")
        .applyInArrow(lambda tile: join_tile(tile, threshold), LINKS_SCHEMA)
        .union(
            lookup(families, family_totals, "family").selectExpr(
                "id", "label", "total - copies"
            )
        )
    )
    return (
        links if count_links else links.withColumn("n_links", lit(None).cast("bigint"))
    )


def _assign_hosts(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Assign each set its ``host`` partition keys, with the token positions (``places``) for each.

    A token can map to any host, provided all its sets use the same one. Partitioning by token
    would replicate each set hundreds of times. Instead, a token maps to its lowest set id, and then
    to the lowest id sharing a prefix token with that set, so near-duplicates get a single host.
    """
    num, denom = threshold.above, threshold.below
    prefix_length = f"int(size(shared) - (size * {num} + {denom - 1}) div {denom} + 1)"
    prefixes = sets.selectExpr(
        "id",
        "size",
        "bigint(size(shared)) AS length",
        f"posexplode(slice(shared, 1, {prefix_length})) AS (place, token)",
    )
    # In the smaller set of a similar pair, the first common token falls in an even shorter prefix.
    in_short_prefix = expr(f"(length - place) * {num + denom} >= size * {2 * num}")
    candidate_tokens = (
        prefixes.groupBy("token")
        .agg(
            F.min("id").alias("first"),
            ((count("*") > 1) & bool_or(in_short_prefix)).alias("useful"),
        )
        .filter("useful")
    )
    initial_assignments = materialize(
        lookup(prefixes, candidate_tokens, "token")
        .groupBy("first", "id", "length")
        .agg(collect_list("place").alias("places"))
    )
    hosts = initial_assignments.groupBy("id").agg(F.min("first")).toDF("first", "host")
    return (
        lookup(initial_assignments, hosts, "first")
        .groupBy("host", "id", "length")
        .agg(flatten(collect_list("places")).alias("places"))
    )


def _slice_count(assignments: DataFrame, max_sets_per_slice: int) -> Column:
    """Return an aggregate expression for the number of slices in a group of ``assignments``.

    Larger slices reduce replication. When a few skewed hosts account for most pairs, slices
    shrink just enough to give every task a tile.
    """
    n_pairs = (
        assignments.groupBy("host").count().agg(F.sum(F.pow("count", 2) / 2)).first()[0]
        or 0
    )
    n_tasks = int(assignments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_size = min(
        max_sets_per_slice, max(_MIN_SETS_PER_SLICE, math.sqrt(n_pairs / n_tasks))
    )
    required_slices = greatest(count("*") / slice_size, F.sum("length") / _SLICE_TOKENS)
    return least(ceil(required_slices), count("*")).alias("n_slices")


def _hot_host_members(
    sets: DataFrame, assignments: DataFrame, n_slices: Column
) -> DataFrame:
    """Return sets assigned to hot (multi-slice) hosts, with the lowest such host as ``crowd``."""
    hot_hosts = assignments.groupBy("host").agg(n_slices).filter("n_slices > 1")
    hot_assignments = lookup(assignments, hot_hosts, "host")
    members = materialize(
        hot_assignments.groupBy("id", "copies").agg(F.min("host").alias("crowd"))
    )
    return materialize(
        sets.filter(build_bloom_filter("id", members)).join(members, "id")
    )


def _build_tiles(
    sets: DataFrame, assignments: DataFrame, n_slices: Column
) -> DataFrame:
    """Split each host's sets into slices and pair them into tiles, where ``low`` probes ``high``.

    A host's largest family goes into its last slices, which need no comparison with each other.
    """
    family_sizes = (
        assignments.filter("family IS NOT NULL").groupBy("host", "family").count()
    )
    largest_families = family_sizes.groupBy("host").agg(
        expr("max_by(family, (count, family)) AS core")
    )
    assignments = materialize(lookup(assignments, largest_families, "host", "left"))
    is_core = expr("(family = core) IS TRUE")
    slice_counts = (
        assignments.groupBy("host", is_core.alias("is_core"))
        .agg(n_slices)
        .groupBy("host")
        .agg(
            F.sum("n_slices").alias("n_all"),
            expr("sum(if(is_core, 0, n_slices)) AS n_outer"),
        )
    )
    core_slice = expr("n_outer + pmod(xxhash64(id), n_all - n_outer)")
    return (
        lookup(assignments, slice_counts.filter("n_outer > 0"), "host")
        .join(sets, "id")
        .withColumn(
            "own", when(is_core, core_slice).otherwise(pmod(xxhash64("id"), "n_outer"))
        )
        .withColumn("n_met", when(is_core, col("n_outer")).otherwise(col("n_all")))
        .withColumn("other", explode(expr("sequence(0L, n_met - 1)")))
        .selectExpr(
            "host",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
            "own <= other AS probes",
            "own >= other AS indexed",
            "coalesce(family, -1 - id) AS family",
            *("id", "copies", "size", "shared", "places"),
        )
    )
