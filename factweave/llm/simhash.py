"""SimHash fingerprints of word windows, and join keys for searching within a Hamming radius.

All logic uses SQL expressions, so whole-stage code generation fuses it with the scan.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    explode,
    expr,
    from_json,
    get,
    lit,
    lower,
    posexplode,
    split,
)

STRIDE = 4
_SHORT_WORD_LENGTH = 3

# A window's 64 per-bit vote counters are packed into eight longs, one counter per byte. This is
# the maximum window width whose counters do not overflow into the sign bit.
MAX_WIDTH = 124
_LOW_BITS = 0x0101010101010101
_LANES = range(8)

_N_BLOCKS = 5
_BLOCK_BITS = 13


def split_words(text: Column) -> Column:
    """Split text into lowercase runs of letters, marks and digits."""
    return array_remove(split(lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def with_features(df: DataFrame) -> DataFrame:
    """Add ``features``: a 64-bit hash for each of ``words``, hashing short words with the next.

    Short words are the most frequent. Hashed alone, they would bias all fingerprints of a language
    in the same direction, putting unrelated windows within the Hamming radius.
    """
    bigram_hash = "xxhash64(word, get(words, at + 1))"
    feature = f"if(length(word) <= {_SHORT_WORD_LENGTH}, {bigram_hash}, xxhash64(word))"
    return df.withColumn("features", expr(f"transform(words, (word, at) -> {feature})"))


def with_fingerprints(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode to one row per window ``width`` that fits in ``features`` from offset ``start``.

    A ``fingerprint`` bit is set if it is set in more than half of the window's features. Votes
    accumulate a few words at a time, so each word is counted only once across all widths.
    """
    input_cols, prev_width = df.columns, 0
    vote_cols = [f"votes_{lane}" for lane in _LANES]
    df = df.withColumns(dict.fromkeys(vote_cols, lit(0).cast("bigint")))
    for width in sorted({*widths, *range(STRIDE, max(widths), STRIDE)}):
        word_cols = {
            f"word_{offset}": expr(f"coalesce(get(features, start + {offset}), 0L)")
            for offset in range(prev_width, width)
        }
        df = df.withColumns(word_cols).withColumns(
            {
                name: _accumulate_votes(lane, list(word_cols))
                for lane, name in enumerate(vote_cols)
            }
        )
        # The explode forces codegen to start a new Java method. In a single method, these steps
        # would exceed the JVM's size limit for JIT compilation.
        df = df.drop(*word_cols).withColumn(
            f"print_{width}", explode(array(_majority_vote(width)))
        )
        prev_width = width
    fingerprints = array(*(f"print_{width}" for width in widths))
    return (
        df.select(*input_cols, posexplode(fingerprints).alias("width", "fingerprint"))
        .withColumn("width", get(lit(list(widths)), "width"))
        .filter("start + width <= size(features)")
    )


def _accumulate_votes(lane: int, word_cols: list[str]) -> Column:
    bits = (
        f"(shiftright({word_col}, {lane}) & {_LOW_BITS}L)" for word_col in word_cols
    )
    return expr(" + ".join([f"votes_{lane}", *bits]))


def _majority_vote(width: int) -> Column:
    """Compute the majority bits. A biased counter reaches 64 iff its count exceeds width / 2."""
    bias = (63 - width // 2) * _LOW_BITS
    return expr(
        " | ".join(
            f"shiftleft(shiftright(votes_{lane} + {bias}L, 6) & {_LOW_BITS}L, {lane})"
            for lane in _LANES
        )
    )


def with_block_keys(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per fingerprint ``block``, with its ``block_key``."""
    value = f"shiftrightunsigned(fingerprint, block * {_BLOCK_BITS}) & {(1 << _BLOCK_BITS) - 1}"
    key = f"shiftleft(bigint(width * {_N_BLOCKS} + block), {_BLOCK_BITS}) | ({value})"
    blocks = explode(lit(list(range(_N_BLOCKS))))
    return windows.withColumn("block", blocks).withColumn("block_key", expr(key))


def block_flip_masks(radius: int) -> list[list[int]]:
    """Return the XOR masks for all bit errors the index tolerates in each block.

    Exceeding the limit in every block would total more than ``radius`` errors, so any fingerprint
    within the radius matches in at least one block (Norouzi, Punjani and Fleet, "Fast search
    in Hamming space with multi-index hashing", 2012).
    """
    bits = [1 << bit for bit in range(_BLOCK_BITS)]
    error_limits = [(radius - block) // _N_BLOCKS for block in range(_N_BLOCKS)]
    return [
        [
            sum(flips)
            for n_errors in range(max_errors + 1)
            for flips in combinations(bits, n_errors)
        ]
        for max_errors in error_limits
    ]


def with_probe_keys(windows: DataFrame, radius: int) -> DataFrame:
    """Explode each window into every ``block_key`` needed to find matches within ``radius``."""
    flip_masks = from_json(lit(str(block_flip_masks(radius))), "array<array<bigint>>")
    keyed = with_block_keys(windows).withColumn(
        "flips", explode(get(flip_masks, "block"))
    )
    return keyed.withColumn("block_key", expr("block_key ^ flips")).drop(
        "block", "flips"
    )
