"""Equi-join helpers that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, get, greatest, least, lit

from factweave.functions.lists import ordered_list
from factweave.plans.parallelism import source_bytes

UNFILTERED_BYTES_SETTING = "spark.factweave.unfilteredBytes"
DEFAULT_UNFILTERED_BYTES = 8 << 20

_PARTITION_COUNT_UPPER_BOUND = 1 << 24
_RANGE_BLOCK = 1 << 16
_MAX_PUSHED_KEYS = 1_000
_MAX_FILTER_WORDS = 1 << 20
_JOIN_KEYS_PER_WORD = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def hide_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the partitioning of ``rows`` from the planner so the next step gets its own shuffle.

    Spark handles skew only at shuffle boundaries. The ``coalesce`` itself is a no-op on the data.
    """
    return rows.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    AQE broadcasts ``table`` if it is small, and otherwise splits the skewed partitions of ``rows``.
    This requires both sides to come directly from a shuffle, which ``table`` would not if it was
    just grouped by the join key.
    """
    return rows.join(hide_partitioning(table), on, how)


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to a table of distinct ``keys``.

    If the first key column has few values, they are also pushed down to the scan, skipping most of
    a table clustered by that column. Most other unmatched rows are dropped before the shuffle.
    """
    column = keys.columns[0]
    values = keys.select(column).distinct().take(_MAX_PUSHED_KEYS + 1)
    if len(values) <= _MAX_PUSHED_KEYS:
        rows = rows.filter(col(column).isin([value for (value,) in values]))
    if len(values) > _MAX_PUSHED_KEYS or len(keys.columns) > 1:
        rows = narrowed(rows, keys)
    return lookup(rows, keys, keys.columns, "left_semi")


def build_bloom_filter(column: str, keys: DataFrame, keys_per_word: int = 1) -> Column:
    """Build a Bloom filter predicate that matches all ``keys[column]``, with few false positives.

    Use it to drop unmatched rows before a shuffle. The filter is capped at 8 MB; exceeding a
    million keys only raises the false positive rate.
    """
    n_words = min(keys.count() // keys_per_word + 1, _MAX_FILTER_WORDS)
    hash_expr = f"xxhash64({column})"
    word_index = expr(f"int(pmod(shiftright({hash_expr}, 12), {n_words}))")
    mask = expr(
        f"shiftleft(1L, int({hash_expr} & 63)) | shiftleft(1L, int({hash_expr} >> 6 & 63))"
    )
    bitset = (
        keys.select(word_index.alias("word"), mask.alias("bits"))
        .union(keys.sparkSession.range(n_words).selectExpr("id", "0L"))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .agg(ordered_list("word", "bits").alias("words"))
    )
    return get(bitset.scalar(), word_index).bitwiseAND(mask) == mask


def _build_key_filter(
    rows: DataFrame, key_tables: Sequence[DataFrame], in_all: bool = False
) -> Column | None:
    """Build a Bloom filter predicate for keys in any table, or in every table with ``in_all``.

    Return ``None`` if there are no key tables or ``rows`` is too small to benefit.
    """
    threshold_bytes = rows.sparkSession.conf.get(
        UNFILTERED_BYTES_SETTING, str(DEFAULT_UNFILTERED_BYTES)
    )
    if not key_tables or source_bytes(rows) <= int(threshold_bytes):
        return None
    dtypes, predicates = dict(rows.dtypes), []
    for keys in key_tables:
        # Equal values have the same hash only if they have the same type.
        cast_keys = keys.select(
            *(col(key).try_cast(dtypes[key]).alias(key) for key in keys.columns)
        )
        predicates.append(
            build_bloom_filter(", ".join(keys.columns), cast_keys, _JOIN_KEYS_PER_WORD)
        )
    # Spark would split a negated OR, preventing the matching and non-matching branches from
    # reusing an upstream shuffle.
    return (
        least(*predicates, lit(True)) if in_all else greatest(*predicates, lit(False))
    )


def narrowed(rows: DataFrame, *key_tables: DataFrame) -> DataFrame:
    """Prefilter ``rows`` before an exact join, dropping most whose key is in none of the tables.

    Each key table has a subset of the columns of ``rows``. Small inputs are returned unchanged.
    """
    predicate = _build_key_filter(rows, key_tables)
    return rows if predicate is None else rows.filter(predicate)


def apply_with_key_filter(
    rows: DataFrame,
    key_tables: Sequence[DataFrame],
    transform: Callable[[DataFrame], DataFrame],
    in_all: bool = False,
) -> DataFrame:
    """Apply ``transform``, which must be a no-op for rows whose key is in none of the tables.

    Most of those rows bypass it, so its shuffles scale with the number of keys rather than rows.
    With ``in_all``, it must affect only rows that have a key in every table.
    """
    predicate = _build_key_filter(rows, key_tables, in_all)
    return (
        transform(rows)
        if predicate is None
        else union_all([transform(rows.filter(predicate)), rows.filter(~predicate)])
    )


def find_existing_keys(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``rows`` that occur in ``existing``.

    ``existing`` is prefiltered by ``narrowed``, so a batch scans a large table without shuffling it.
    """
    lookup_keys = rows.select(*keys)
    candidates = narrowed(existing.select(*keys), lookup_keys)
    return lookup(
        candidates, lookup_keys.distinct(), list(keys), "left_semi"
    ).distinct()


def anti_join(rows: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key is not in ``existing``. Keys containing a null never match."""
    return lookup(
        rows, find_existing_keys(rows, existing, keys), list(keys), "left_anti"
    )


def flag_existing(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key occurs in ``existing``."""
    matched_keys = find_existing_keys(rows, existing, keys).withColumn(
        flag_col, lit(True)
    )
    return lookup(rows, matched_keys, list(keys), "left").fillna(False, flag_col)


def match_removals(
    rows: DataFrame,
    removals: DataFrame,
    keys: Sequence[str],
    how: str,
    written: str = "batch",
) -> DataFrame:
    """Join ``rows`` to the latest removal of their key from a later batch (``removed_in``).

    ``removals`` has ``batch`` and one column for each of ``keys``, in the same order.
    ``written`` is the SQL expression for the batch in which a row was written.
    """
    column_pairs = zip(removals.drop("batch").columns, keys, strict=True)
    grouped = removals.groupBy(
        *(expr(f"{column} AS removed_{key}") for column, key in column_pairs)
    )
    key_condition = " AND ".join(f"{key} = removed_{key}" for key in keys)
    condition = f"{key_condition} AND {written} < removed_in"
    return lookup(
        rows, grouped.agg(expr("max(batch) AS removed_in")), expr(condition), how
    )


def explode_range(rows: DataFrame, column: str, start: str, end: str) -> DataFrame:
    """Repeat each row for every integer between two SQL expressions, inclusive.

    The range is exploded in blocks so that long ranges are distributed across tasks.
    """
    blocks_expr = f"explode(sequence({start}, {end}, {_RANGE_BLOCK}))"
    values_expr = (
        f"explode(sequence(_block, least({end}, _block + {_RANGE_BLOCK - 1})))"
    )
    return (
        rows.filter(f"{start} <= {end}")
        .withColumn("_block", expr(blocks_expr))
        .hint("rebalance")
        .withColumn(column, expr(values_expr))
        .drop("_block")
    )


def edges_within_groups(
    edges: DataFrame, members: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Pair each edge with every group that contains both of its endpoints.

    ``members`` has two columns, group and node, and no duplicate rows. Each edge is joined first on
    the endpoint that belongs to fewer groups, so a high-degree node in many groups does not produce
    a cross product of its edges and groups.
    """
    group_col, node_col = members.columns
    group_counts = members.groupBy(node_col).count()
    with_counts = lookup(
        edges, group_counts.toDF(source_col, "_source_groups"), source_col
    )
    with_counts = lookup(
        with_counts, group_counts.toDF(target_col, "_target_groups"), target_col
    )
    oriented = with_counts.selectExpr(
        *edges.columns,
        f"if(_source_groups <= _target_groups, {source_col}, {target_col}) AS _rare_end",
        f"if(_source_groups <= _target_groups, {target_col}, {source_col}) AS _other_end",
    )
    return (
        oriented.join(members.toDF(group_col, "_rare_end"), "_rare_end")
        .join(
            members.toDF(group_col, "_other_end"),
            [group_col, "_other_end"],
            "left_semi",
        )
        .select(group_col, *edges.columns)
    )
