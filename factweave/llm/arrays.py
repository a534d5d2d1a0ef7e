"""Vectorized array helpers shared by the Arrow UDFs to avoid per-word Python loops."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_SLICE_BYTES = 512 << 10


class Words(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    return np.diff(sizes_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    ends = np.cumsum(sizes)
    return np.repeat(starts + sizes - ends, sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null texts, along with their offsets."""
    _, offsets, data = (large_texts := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_texts) + 1, 8 * large_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets (the inverse of ``to_utf8_buffers``)."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def isin_bytes(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``byte_set``."""
    lookup_table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def count_bytes(texts: pa.Array, byte_set: bytes) -> np.ndarray:
    """Count occurrences of the ASCII characters in ``byte_set`` in each text."""
    data, offsets = to_utf8_buffers(texts)
    return np.diff(np.searchsorted(np.flatnonzero(isin_bytes(data, byte_set)), offsets))


def byte_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    _, offsets = to_utf8_buffers(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts[start:stop]
        start = stop


def map_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply a memory-intensive function to small slices of ``texts`` to limit peak memory."""
    return pa.concat_arrays(
        [*map(func, byte_slices(texts, _SLICE_BYTES))] or [func(texts)]
    )


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts on the ASCII ``separators`` into non-empty, dictionary-encoded words."""
    data, offsets = to_utf8_buffers(texts)
    in_word = ~isin_bytes(data, separators)
    after_boundary = np.concatenate(([True], ~in_word))
    after_boundary[offsets] = True
    is_start = in_word & after_boundary[:-1]
    word_bytes = data[in_word]
    words = from_utf8_buffers(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    encoded = words.dictionary_encode()
    ids = encoded.indices.to_numpy().astype(np.int64)
    return Words(
        encoded.dictionary, ids, np.searchsorted(np.flatnonzero(is_start), offsets)
    )
