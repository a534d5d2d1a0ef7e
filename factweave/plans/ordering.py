"""Skew-tolerant row numbers and running aggregates over ordered groups.

A plain window processes each group in a single task. This module detects hot groups by sampling,
range-partitions them, applies the window per partition and combines the results using
per-partition totals. Sampling only selects between two exact plans and never affects the result.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    from_json,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from factweave.plans.joins import lookup, hide_partitioning
from factweave.plans.lineage import materialize

HOT_GROUP_ROWS_SETTING = "spark.factweave.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 20_000

# Maximum number of hot groups to select with an IN filter. Above this, a join is used.
MAX_LISTED_GROUPS = 1_000
_SAMPLED_ROWS_PER_HOT_GROUP = 100


@dataclass(frozen=True)
class Running:
    """A running aggregate of ``value`` over the preceding (or following) rows in a group."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def frame(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        # An UNBOUNDED FOLLOWING frame takes quadratic time in Spark, so reverse the sort order and
        # use UNBOUNDED PRECEDING instead.
        direction = desc if self.looks_ahead else asc
        return (
            Window.partitionBy(*keys)
            .orderBy(*(direction(F.expr(expr)) for expr in order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(expr: str) -> Running:
    """Define the sum of a SQL expression over the preceding rows, or 0 if there are none."""
    return Running(F.expr(expr), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def max_before(expr: str) -> Running:
    """Define the maximum of a SQL expression over the preceding rows, or null if there are none."""
    return Running(F.expr(expr), F.max, greatest)


def min_after(expr: str) -> Running:
    """Define the minimum of a SQL expression over the following rows, or null if there are none."""
    return Running(F.expr(expr), F.min, least, looks_ahead=True)


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Running
) -> DataFrame:
    """Add running aggregates partitioned by ``keys``, which must not be null.

    ``order_by`` lists the SQL expressions to sort by, ascending. Ties are ordered arbitrarily.
    """
    regular_df, hot_df = _split_off_hot_groups(df, keys)
    regular_df = regular_df.withColumns(
        {
            name: agg.combine(
                agg.aggregate(agg.value).over(agg.frame(keys, order_by)), lit(None)
            )
            for name, agg in aggregates.items()
        }
    )
    if hot_df is None:
        return regular_df
    return regular_df.unionByName(
        _running_aggregates_by_slice(hot_df, keys, order_by, aggregates)
    )


def _split_off_hot_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular and hot groups. The latter is ``None`` if no skew is detected."""
    threshold = int(
        df.sparkSession.conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / threshold)
    key_hash = xxhash64(*keys)
    hot_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("_hot_group"))
        .count()
        .filter(col("count") > threshold * fraction)
        .drop("count")
    )
    hot_hashes = [
        value for (value,) in hot_keys.orderBy("_hot_group").take(MAX_LISTED_GROUPS + 1)
    ]
    if not hot_hashes:
        return df, None
    if len(hot_hashes) <= MAX_LISTED_GROUPS:
        return df.filter(~key_hash.isin(hot_hashes)), df.filter(
            key_hash.isin(hot_hashes)
        )
    hot_keys, join_on = materialize(hot_keys), key_hash == col("_hot_group")
    return lookup(df, hot_keys, join_on, "left_anti"), lookup(
        df, hot_keys, join_on, "left_semi"
    )


def _running_aggregates_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Running],
) -> DataFrame:
    # Range boundaries come from a random sample, so materialize the partition assignments before
    # reading them twice.
    partitioned = materialize(
        df.repartitionByRange(*keys, *map(F.expr, order_by)).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    partition_totals = partitioned.groupBy(*partition_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carry_ins = partition_totals.select(
        *partition_keys,
        *(
            agg.aggregate(col(name))
            .over(agg.frame(keys, ["_slice"]))
            .alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
    # Use one task per range. Hash partitioning allows collisions, and AQE would coalesce small ones.
    partials = partitioned.repartitionById(
        len(partitioned.inputFiles()), "_slice"
    ).withColumns(
        {
            name: agg.aggregate(agg.value).over(agg.frame(partition_keys, order_by))
            for name, agg in aggregates.items()
        }
    )
    # Ranges are contiguous, so at most one group spans each partition boundary. The broadcast side
    # therefore has at most two rows per partition, regardless of the number of groups.
    spanning = carry_ins.filter(
        " OR ".join(f"_carried_{name} IS NOT NULL" for name in aggregates)
    )
    return partials.join(broadcast(spanning), partition_keys, "left").select(
        *df.columns,
        *(
            agg.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Set ``output_col`` to the 1-based row number within each group."""
    counted = with_running_aggregates(df, keys, order_by, _earlier=sum_before("1"))
    return counted.withColumn(output_col, col("_earlier") + 1).drop("_earlier")


def assign_ids(
    df: DataFrame, order_by: Sequence[str], output_col: str = "id", start: int = 1
) -> DataFrame:
    """Set ``output_col`` to consecutive IDs, globally ordered by ``order_by``.

    Rows are sorted in parallel and numbered within each partition. Offsets computed from the
    partition row counts then convert those numbers to global IDs.
    """
    sort_cols = [F.expr(expr) for expr in order_by]
    sorted_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_row"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = start - min_row_id
        start += row_count
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_slice")
    return sorted_df.withColumn(output_col, col("_row") + offset).drop("_slice", "_row")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    with_ties: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based ``rank`` column.

    Spark also applies the window group limit before the shuffle, which mitigates skew.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    rank = (F.rank() if with_ties else row_number()).over(window)
    return hide_partitioning(df).withColumn("rank", rank).filter(col("rank") <= limit)
