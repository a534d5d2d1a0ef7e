"""Build training batches using length buckets with boundaries that minimize padding."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, col, get, lit, size

from factweave.llm.arrays import sizes_to_offsets
from factweave.llm.documents import configure
from factweave.plans.lineage import materialize
from factweave.plans.ordering import assign_ids


def pack_batches(
    lengths: DataFrame,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of ``lengths`` (``doc_id``, ``n_tokens``) to a batch.

    Each document is split into chunks of ``max_length`` tokens; only the last may be shorter.
    At most ``n_buckets`` buckets are derived from the histogram of chunk lengths. Chunks are
    padded to their bucket's ``padded_length``, shuffled using ``seed``, and grouped into
    single-bucket batches that fit ``token_budget``. Only a bucket's last batch may be partial.

    Returns one row per chunk: ``doc_id``, ``piece``, ``first_token``, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id`` and ``slot``. All indices are zero-based. A document with a zero
    or null length yields one row with a null bucket and batch. Null ids and duplicate rows are
    packed normally, empty input yields empty output, and other columns are ignored.
    """
    if not (0 < max_length <= token_budget and n_buckets > 0):
        raise ValueError(
            "packing needs a bucket, and a token budget that holds a whole piece"
        )
    configure(lengths.sparkSession)
    chunks = materialize(_split_into_chunks(lengths, max_length))
    non_empty = chunks.filter("n_tokens > 0")
    # Collects at most ``max_length`` rows, regardless of corpus size.
    histogram = sorted(non_empty.groupBy("n_tokens").count().collect())
    sizes, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    boundaries = optimal_boundaries(sizes, counts, n_buckets)

    row_offsets = sizes_to_offsets(counts)[
        np.searchsorted(sizes, [0, *boundaries], "right")
    ]
    batch_sizes = token_budget // np.array(boundaries, np.int64)
    batch_offsets = sizes_to_offsets(-(-np.diff(row_offsets) // batch_sizes))

    bucket = size(
        F.filter(_bigint_array(boundaries), lambda bound: bound < col("n_tokens"))
    )
    order = [
        "bucket",
        f"xxhash64({seed:d}, doc_id, piece)",
        "doc_id",
        "piece",
        "n_tokens",
        "copy",
    ]
    indexed = assign_ids(
        non_empty.withColumn("bucket", bucket), order, "place", start=0
    )
    index = col("place") - _lookup_by_bucket(row_offsets)
    n_slots = _lookup_by_bucket(batch_sizes)
    batched = indexed.withColumns(
        {
            "padded_length": _lookup_by_bucket(boundaries),
            "batch_id": _lookup_by_bucket(batch_offsets)
            + call_function("div", index, n_slots),
            "slot": index % n_slots,
        }
    )
    empty = chunks.filter("n_tokens = 0")
    return batched.unionByName(empty, allowMissingColumns=True).drop("place", "copy")


def optimal_boundaries(
    sizes: np.ndarray, counts: np.ndarray, n_buckets: int
) -> list[int]:
    """Return at most ``n_buckets`` upper bounds that minimize padding for a sorted histogram.

    Uses dynamic programming: ``costs[end]`` is the minimum padded size of the first ``end``
    lengths, and each iteration allows one more bucket. Ties go to the earliest bucket start.
    """
    prefix_counts = sizes_to_offsets(counts)
    costs = np.append(0, sizes) * prefix_counts
    backpointers = []
    for _ in range(min(n_buckets, len(sizes)) - 1):
        costs, starts = _add_bucket(costs, sizes, prefix_counts)
        backpointers.append(starts)
    ends = [len(sizes)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return [int(sizes[end - 1]) for end in reversed(ends) if end]


def _add_bucket(
    costs: np.ndarray, sizes: np.ndarray, prefix_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum padded sizes with one more bucket, and that bucket's start indices.

    Uses divide and conquer: the optimal start is non-decreasing in the end index, so each solved
    end narrows the search range for the others.
    """
    new_costs = np.zeros_like(costs)
    starts = np.zeros_like(costs)
    stack = [(1, len(sizes), 0, len(sizes))]
    while stack:
        low, high, earliest, latest = stack.pop()
        if low <= high:
            end = (low + high) // 2
            window = slice(earliest, min(latest + 1, end))
            padded = costs[window] + sizes[end - 1] * (
                prefix_counts[end] - prefix_counts[window]
            )
            new_costs[end], starts[end] = padded.min(), earliest + padded.argmin()
            stack += [
                (low, end - 1, earliest, starts[end]),
                (end + 1, high, starts[end], latest),
            ]
    return new_costs, starts


def _split_into_chunks(lengths: DataFrame, max_length: int) -> DataFrame:
    """Split documents into chunks of at most ``max_length`` tokens.

    ``copy`` is a unique tie-breaker, so any number of duplicate chunks can be spread across tasks.
    """
    return (
        lengths.selectExpr("doc_id", "greatest(bigint(n_tokens), 0L) AS total")
        .selectExpr(
            "*",
            f"explode(sequence(0L, greatest(total - 1, 0) div {max_length})) AS piece",
        )
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {max_length} AS first_token",
            f"least(total - piece * {max_length}, {max_length}) AS n_tokens",
            "monotonically_increasing_id() AS copy",
        )
    )


def _bigint_array(values: Sequence[int]) -> Column:
    return array(*(lit(int(value)) for value in values)).cast("array<bigint>")


def _lookup_by_bucket(values: Sequence[int]) -> Column:
    return get(_bigint_array(values), "bucket")
