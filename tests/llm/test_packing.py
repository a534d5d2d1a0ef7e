import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from factweave.llm.packing import optimal_boundaries, pack_batches
from tests.llm.corpora import with_clashing_columns


def padded_size(histogram, boundaries):
    return sum(
        count * min(boundary for boundary in boundaries if boundary >= size)
        for size, count in histogram
    )


def test_boundaries_match_brute_force_minimum_padding():
    rng = random.Random(0)
    for _ in range(300):
        sizes = sorted(rng.sample(range(1, 30), rng.randint(1, 11)))
        histogram = [(size, rng.choice([1, 1, 2, 50])) for size in sizes]
        n_buckets = rng.randint(1, 5)
        boundaries = optimal_boundaries(*np.array(histogram).T, n_buckets)
        candidates = combinations(sizes[:-1], min(n_buckets, len(sizes)) - 1)
        assert len(boundaries) <= n_buckets
        assert padded_size(histogram, boundaries) == min(
            padded_size(histogram, [*candidate, sizes[-1]]) for candidate in candidates
        )


def make_lengths_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id bigint, n_tokens bigint")
    )


def test_packs_each_token_once_and_fills_batches(large_scale_spark):
    rng = random.Random(1)
    rows = [(n, rng.randint(1, 150)) for n in range(300)]
    rows += [(None, 7), (500, None), (501, 0), (502, 64), (503, 5000)] + [
        (504, 9)
    ] * 200
    packed = pack_batches(
        make_lengths_df(large_scale_spark, rows), 64, 4, 256
    ).collect()
    assert Counter(
        (row.doc_id, row.first_token, row.n_tokens) for row in packed
    ) == Counter(
        (doc_id, start, min(64, (n_tokens or 0) - start))
        for doc_id, n_tokens in rows
        for start in range(0, n_tokens or 1, 64)
    )
    batches = defaultdict(list)
    for row in packed:
        batches[row.batch_id].append(row)
    assert {row.doc_id for row in batches.pop(None)} == {500, 501}
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_lengths = []
    for batch in batches.values():
        (padded_length,) = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert max(row.n_tokens for row in batch) <= padded_length <= 256 // len(batch)
        partial_batch_lengths += [padded_length] * (len(batch) < 256 // padded_length)
    assert len(partial_batch_lengths) == len(set(partial_batch_lengths))
    histogram = sorted(Counter(row.n_tokens for row in packed if row.n_tokens).items())
    boundaries = optimal_boundaries(*np.array(histogram).T, 4)
    assert sum(row.padded_length or 0 for row in packed) == padded_size(
        histogram, boundaries
    )


def test_empty_input_returns_no_batches(spark):
    assert pack_batches(make_lengths_df(spark, [])).collect() == []
