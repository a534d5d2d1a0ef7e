"""Cluster near-duplicate sets by comparing each to a group center instead of pairwise.

A ``crowd`` is a large candidate group that would otherwise need an all-pairs comparison. Its rows
have ``id``, ``copies``, and ``size`` and ``shared`` as defined in ``set_join``. Each public
function selects the members that can skip comparison with each other, and returns their ``id`` and
``copies`` with the group id as ``family``. The remaining members are compared individually, so the
selection does not affect the final result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, explode, expr, lit

from factweave.llm.set_join import Threshold
from factweave.plans.joins import lookup

_MEMBER_COLUMNS = ("id", "crowd AS family", "copies")


def all_similar(crowds: DataFrame, threshold: Threshold) -> DataFrame:
    """Return the sets within half the maximum distance of their group's consensus set.

    Jaccard distance satisfies the triangle inequality, so these sets are pairwise similar.
    """
    num, denom = threshold.above, threshold.below
    overlaps = _with_center_overlap(_build_consensus_sets(crowds), crowds)
    return overlaps.filter(
        f"{2 * denom} * common >= {num + denom} * either"
    ).selectExpr(*_MEMBER_COLUMNS)


def all_connected(crowds: DataFrame, threshold: Threshold) -> DataFrame:
    """Return the sets similar to their group's representative, but not necessarily to each other.

    The representative is the member closest to the group's consensus set.
    """
    representatives = (
        _with_center_overlap(_build_consensus_sets(crowds), crowds)
        .groupBy("crowd")
        .agg(expr("max_by(id, (common / either, id)) AS id"))
    )
    overlaps = _with_center_overlap(
        crowds.join(representatives, "id", "left_semi"), crowds
    )
    is_similar = f"{threshold.below} * common >= {threshold.above} * either"
    return overlaps.filter(is_similar).selectExpr(*_MEMBER_COLUMNS)


def _build_consensus_sets(crowds: DataFrame) -> DataFrame:
    """Build each group's consensus set from the tokens in most of its members, with a null ``id``.

    For edited copies this recovers the original, even if it is not in the corpus. Any single copy
    is about twice as far from the others as the consensus is.
    """
    group_sizes = crowds.groupBy("crowd").agg(count("*").alias("n_sets"))
    tokens = crowds.select("crowd", explode("shared").alias("token"))
    return (
        lookup(tokens.groupBy("crowd", "token").count(), group_sizes, "crowd")
        .filter("2 * count > n_sets")
        .groupBy("crowd")
        .agg(count("*").alias("size"), collect_list("token").alias("shared"))
        .withColumn("id", lit(None).cast("bigint"))
    )


def _with_center_overlap(centers: DataFrame, crowds: DataFrame) -> DataFrame:
    """Add the intersection (``common``) and union (``either``) sizes of each set and its center."""
    centers = centers.selectExpr(
        "crowd", "id AS centre", "size AS centre_size", "shared AS held"
    )
    return (
        lookup(crowds, centers, "crowd")
        .withColumn(
            "common", expr("if(id = centre, size, size(array_intersect(shared, held)))")
        )
        .withColumn("either", expr("size + centre_size - common"))
    )
