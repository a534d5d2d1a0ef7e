"""Fuzzy name matching for correcting typos in requests and finding merge candidates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    md5,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from factweave.functions.text import normalize_name
from factweave.model import Snapshot
from factweave.plans.joins import lookup, narrowed
from factweave.plans.lineage import materialize
from factweave.plans.parallelism import repartition_small_input

BUCKET_SLICE = 512

_HASHES_PER_BAND = 6
_MISS_RATE = 0.001
_HOT_BUCKET_SIZE = 32
# Each name expands to dozens of variants or hundreds of hashes, so keep the input per task small.
_NAME_BYTES_PER_TASK = 64 << 10


def suggest_entity_names(snapshot: Snapshot, unknown_names: DataFrame) -> DataFrame:
    """For each ``name``, suggest an entity within edit distance 1 after normalization, if any.

    Both sides generate single-edit variants, using ``*`` as a wildcard character, and are joined on
    the variant. Entities are first deduplicated to one per variant to avoid a many-to-many join.
    """
    unknown_names = materialize(unknown_names.select("name").distinct())
    entity_variants = _edit_variants(snapshot.entities.select("id", "name"), ("*", 1))
    variant_index = entity_variants.groupBy("variant").agg(F.min("id").alias("id"))
    # Force a sort-merge join: Spark sizes exploded rows by their input and might broadcast them.
    best_matches = (
        _edit_variants(unknown_names, ("*", 1), ("*", 0), ("", 1))
        .join(variant_index.hint("merge"), "variant")
        .groupBy("name")
        .agg(F.min(struct("distance", "id")).alias("best"))
        .select("name", "best.*")
    )
    suggestions = snapshot.with_names(best_matches, suggestion="id")
    return unknown_names.join(suggestions, "name", "left").select(
        "name", "suggestion", "distance"
    )


def _edit_variants(names: DataFrame, *edits: tuple[str, int]) -> DataFrame:
    """Return each normalized name and the variants from applying each edit at every position.

    An edit is a (replacement text, number of characters replaced) pair. Long variants are hashed
    so that shuffle size does not grow quadratically with name length.
    """
    variant_expr = "if(octet_length(spelling) < 32, spelling, md5(spelling))"
    edit_exprs = ", ".join(
        f"CASE WHEN place + {width} <= length(folded) + 1 "
        f"THEN overlay(folded, '{replacement}', place, {width}) END"
        for replacement, width in edits
    )
    return (
        repartition_small_input(names, bytes_per_task=_NAME_BYTES_PER_TASK)
        .withColumn("folded", normalize_name("name"))
        .filter("folded <> ''")
        .withColumn("place", expr("explode(sequence(0, length(folded) + 1))"))
        .withColumn(
            "spelling",
            expr(f"explode(if(place = 0, array(folded), array({edit_exprs})))"),
        )
        .filter("spelling IS NOT NULL")
        .selectExpr(
            *names.columns, "least(place, 1) AS distance", f"{variant_expr} AS variant"
        )
    )


def similar_entity_names(entities: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find entity pairs whose normalized names have trigram Jaccard similarity >= ``threshold``.

    Names with identical trigram sets are grouped as one ``spelling`` and always match. Other
    candidates come from MinHash LSH, with a false negative rate of about 0.1% at the threshold and
    lower above it. Every reported ``similarity`` is exact.
    """
    trigrams_expr = (
        """array_sort(array_distinct(regexp_extract_all(folded, '(?=(...))', 1)))"""
    )
    names = materialize(
        entities.select("id", "name", normalize_name("name").alias("folded"))
        .filter("length(folded) >= 3")
        .selectExpr("id", "name", f"{trigrams_expr} AS trigrams")
        .withColumn("spelling", md5(array_join("trigrams", "")))
    )
    trigram_sets = names.select("spelling", "trigrams").distinct()
    # Use a compact numeric ID because each set's key is shuffled once per band and per trigram.
    trigram_sets = materialize(
        trigram_sets.withColumn("number", monotonically_increasing_id())
    )
    similar_pairs = (
        _candidate_pairs(
            trigram_sets.selectExpr("number AS spelling", "trigrams"), threshold
        )
        .toDF("left_number", "right_number")
        .join(trigram_sets.toDF("left", "left_trigrams", "left_number"), "left_number")
        .join(
            trigram_sets.toDF("right", "right_trigrams", "right_number"), "right_number"
        )
        .selectExpr(
            "left",
            "right",
            """size(array_intersect(left_trigrams, right_trigrams))
               / size(array_union(left_trigrams, right_trigrams)) AS similarity""",
        )
        .filter(col("similarity") >= threshold)
    )
    duplicates = names.groupBy("spelling").count().filter("count > 1")
    exact_pairs = duplicates.selectExpr(
        "spelling AS left", "spelling AS right", "1D AS similarity"
    )
    members = names.select("spelling", struct("id", "name"))
    return (
        similar_pairs.unionByName(exact_pairs)
        .join(members.toDF("left", "a"), "left")
        .join(members.toDF("right", "b"), "right")
        .filter("left <> right OR a.id < b.id")
        .selectExpr(
            "least(a, b).name AS name_a", "greatest(a, b).name AS name_b", "similarity"
        )
    )


def _candidate_pairs(trigram_sets: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of trigram sets (``left`` < ``right``) that collide in a MinHash band.

    Names containing a common word create hot buckets. These are split by their members' rarest
    trigrams (prefix filtering), which preserves every similar pair in the bucket.
    """
    collision_prob = min(threshold**_HASHES_PER_BAND, 1 - _MISS_RATE)
    n_bands = math.ceil(math.log(_MISS_RATE, 1 - collision_prob))
    minhash_exprs = ", ".join(
        f"array_min(transform(hashes, hash -> xxhash64(hash, band, {index})))"
        for index in range(_HASHES_PER_BAND)
    )
    buckets = materialize(
        repartition_small_input(
            trigram_sets, "spelling", bytes_per_task=_NAME_BYTES_PER_TASK
        )
        .selectExpr(
            "spelling", "transform(trigrams, trigram -> xxhash64(trigram)) AS hashes"
        )
        .withColumn("band", explode(sequence(lit(1), lit(n_bands))))
        .selectExpr("spelling", f"xxhash64({minhash_exprs}) AS bucket")
    )
    bucket_sizes = materialize(buckets.groupBy("bucket").count().filter("count > 1"))
    members = materialize(
        lookup(narrowed(buckets, bucket_sizes.select("bucket")), bucket_sizes, "bucket")
    )
    split_buckets = (
        members.filter(col("count") > _HOT_BUCKET_SIZE)
        .join(_rarest_trigrams(trigram_sets, threshold), "spelling")
        .select(xxhash64("bucket", "trigram").alias("bucket"), "spelling")
    )
    small_buckets = members.filter(col("count") <= _HOT_BUCKET_SIZE).select(
        "bucket", "spelling"
    )
    return _pairs_within_buckets(materialize(small_buckets.unionByName(split_buckets)))


def _pairs_within_buckets(members: DataFrame) -> DataFrame:
    """Self-join each bucket, emitting each pair once, from the first bucket that contains both.

    Buckets are salted into slices that are joined pairwise, so no task compares more than two.
    """
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    slice_counts = bucket_sizes.selectExpr(
        "bucket", f"ceil(count / {BUCKET_SLICE}) AS n_slices"
    )
    assignments = materialize(
        lookup(members, slice_counts, "bucket")
        .groupBy("spelling")
        .agg(sort_array(collect_list(struct("bucket", "n_slices"))).alias("places"))
    )
    salted = assignments.selectExpr(
        "spelling", "places.bucket AS buckets", "inline(places)"
    ).selectExpr(
        *("spelling", "buckets", "bucket"),
        "pmod(xxhash64(spelling), n_slices) AS own_slice",
        "explode(sequence(0, n_slices - 1)) AS other_slice",
    )
    left = salted.toDF("left", "left_buckets", "bucket", "left_slice", "right_slice")
    right = salted.toDF("right", "right_buckets", "bucket", "right_slice", "left_slice")
    # Force a sort-merge join: Spark sizes exploded rows by their input and might broadcast them.
    return (
        left.join(right.hint("merge"), ["bucket", "left_slice", "right_slice"])
        .filter(
            "left < right AND array_intersect(left_buckets, right_buckets)[0] = bucket"
        )
        .select("left", "right")
    )


def _rarest_trigrams(trigram_sets: DataFrame, threshold: float) -> DataFrame:
    """Return enough of each set's rarest trigrams to guarantee that two similar sets share one."""
    exploded = trigram_sets.select("spelling", explode("trigrams").alias("trigram"))
    by_rarity = sort_array(collect_list(struct("count", "trigram")))["trigram"]
    # The epsilon prevents floating-point error from rounding an integer result down.
    max_mismatches = floor(size("by_rarity") * (1 - threshold) + 1e-9).cast("int")
    return (
        lookup(exploded, materialize(exploded.groupBy("trigram").count()), "trigram")
        .groupBy("spelling")
        .agg(by_rarity.alias("by_rarity"))
        .select(
            "spelling",
            explode(F.slice("by_rarity", 1, max_mismatches + 1)).alias("trigram"),
        )
    )
