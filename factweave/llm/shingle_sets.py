"""Build the shingle set of each distinct text, ordered by document frequency.

Distinct texts are hash-partitioned into chunks of a few megabytes. Shingle counts are
pre-aggregated per chunk, packed into one row per bucket, then shuffled and summed. Totals are
returned only for shingles in at least two texts. A very common shingle therefore costs one entry
per chunk, while the vast majority, which occur once, cost four bytes and never become rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from factweave.llm.arrays import (
    as_list,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
    split_words,
)
from factweave.llm.documents import text_key, text_or_empty
from factweave.llm.set_join import Threshold

_CHUNK_BYTES = 4 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_COUNTS_SCHEMA = "chunk bigint, bucket bigint, codes binary, counts binary"
_SETS_SCHEMA = (
    "text_key binary, id bigint, set_key binary, size bigint, shared array<bigint>"
)


def build_ordered_sets(
    docs: DataFrame, n_bytes: int, width: int, threshold: Threshold
) -> DataFrame:
    """Return one shingle set per distinct text in ``docs``; ``n_bytes`` is the total text size.

    ``set_key`` is a hash of the shingle set and ``size`` is its cardinality. ``shared`` lists the
    shingles that may also occur in other texts, rarest first. It is empty if there are too few to
    reach ``threshold`` with any other text. ``id`` is unique but not stable across evaluations.
    """
    n_chunks = max(
        n_bytes // _CHUNK_BYTES + 1, docs.sparkSession.sparkContext.defaultParallelism
    )
    chunk_id = pmod(xxhash64(text_or_empty()), lit(n_chunks)).alias("chunk")
    chunks = docs.groupBy(chunk_id).agg(collect_set(text_or_empty()).alias("texts"))
    global_counts = (
        chunks.mapInArrow(
            partial(_count_chunks, width=width, n_buckets=n_chunks), _COUNTS_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, _COUNTS_SCHEMA)
        .groupBy("chunk")
        .agg(collect_list(struct("bucket", "codes", "counts")).alias("answers"))
    )
    order_shingles = partial(
        _order_chunks, width=width, n_buckets=n_chunks, threshold=threshold
    )
    joined = chunks.join(global_counts, "chunk", "left")
    return joined.withColumn("keys", transform("texts", text_key)).mapInArrow(
        order_shingles, _SETS_SCHEMA
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = as_list(words.vocabulary.cast(pa.large_binary()))
    n_words = np.diff(words.offsets)
    # Zero-pad texts shorter than the shingle width so they produce a single shingle.
    padded_offsets = sizes_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes[words.ids]
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[shift : shift + padded_offsets[-1]]

    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    hashes = hashes[concat_ranges(padded_offsets[:-1], n_windows)].view(np.int64)
    offsets = sizes_to_offsets(n_windows)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return hashes[is_new[:-1]], sizes_to_offsets(is_new[:-1])[offsets]


def _hash_slots(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map shingle hashes to counter slots: bucket in the high 32 bits, hash code in the low 32.

    A collision inflates the frequency of both shingles. This changes their order consistently
    across all sets, so results are unaffected.
    """
    return ((hashes >> 32) % n_buckets) << 32 | (hashes & 0xFFFFFFFF)


def _pack(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into a binary string of 32-bit integers."""
    offsets = (4 * np.append(starts, len(values))).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.astype(np.uint32))]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary strings into a flat integer array and the length of each segment."""
    values = np.frombuffer(b"".join(as_list(packed)), np.uint32)
    return values, pc.binary_length(packed).to_numpy() // 4


def _count_chunks(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            hashes, _ = shingle_hashes(row["texts"].values, width)
            slots, counts = np.unique(
                _hash_slots(hashes, n_buckets), return_counts=True
            )
            starts = np.flatnonzero(np.diff(slots >> 32, prepend=-1))
            yield pa.record_batch(
                {
                    "chunk": np.full(len(starts), row["chunk"].as_py()),
                    "bucket": slots[starts] >> 32,
                    "codes": _pack(slots, starts),
                    "counts": _pack(counts, starts),
                }
            )


def _sum_bucket_counts(rows: pa.Table) -> pa.Table:
    (codes, sizes), (counts, _) = _unpack(rows["codes"]), _unpack(rows["counts"])
    slots = pc.dictionary_encode(codes).indices.to_numpy()
    totals = np.minimum(np.bincount(slots, counts), 0xFFFFFFFF)[slots]
    is_shared = totals > 1
    n_shared = segment_sums(is_shared, sizes_to_offsets(sizes))
    starts = sizes_to_offsets(n_shared)[:-1]
    packed = {
        "codes": _pack(codes[is_shared], starts),
        "counts": _pack(totals[is_shared], starts),
    }
    global_counts = pa.table(
        {"chunk": rows["chunk"], "bucket": rows["bucket"], **packed}
    )
    return global_counts.filter(n_shared > 0)


def _lookup_frequencies(
    slots: np.ndarray, global_counts: pa.StructArray | None
) -> np.ndarray:
    """Return each slot's document frequency, defaulting to 1 if absent from ``global_counts``."""
    if global_counts is None:
        return np.ones(len(slots), np.int64)
    (codes, sizes), (totals, _) = _unpack(global_counts.field("codes")), _unpack(
        global_counts.field("counts")
    )
    shared_slots = (
        np.repeat(global_counts.field("bucket").to_numpy(), sizes) << 32 | codes
    )
    return np.append(totals, 1)[
        pc.index_in(slots, pa.array(shared_slots)).fill_null(-1).to_numpy()
    ]


def _order_chunks(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int, threshold: Threshold
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            hashes, offsets = shingle_hashes(row["texts"].values, width)
            frequencies = _lookup_frequencies(
                _hash_slots(hashes, n_buckets), row["answers"].values
            )
            sizes = np.diff(offsets)
            n_shared = segment_sums(frequencies > 1, offsets)
            n_shared[n_shared < threshold.smallest_partner(sizes)] = 0
            shared_idx = np.flatnonzero(
                (frequencies > 1) & np.repeat(n_shared > 0, sizes)
            )
            # Each text's hashes are already sorted, so a stable sort breaks frequency ties by hash.
            sort_keys = (
                np.repeat(np.arange(len(sizes)), n_shared) << 32
                | frequencies[shared_idx]
            )
            shared = hashes[shared_idx[np.argsort(sort_keys, kind="stable")]]
            yield pa.record_batch(
                {
                    "text_key": row["keys"].values,
                    "id": row["chunk"].as_py() << 32 | np.arange(len(sizes)),
                    "set_key": [
                        *map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1]))
                    ],
                    "size": sizes,
                    "shared": pa.ListArray.from_arrays(
                        sizes_to_offsets(n_shared), shared
                    ),
                }
            )
