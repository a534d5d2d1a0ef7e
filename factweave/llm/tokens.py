"""Compute exact token counts without transferring token ids out of the Python worker."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from factweave.llm.arrays import (
    as_list,
    byte_slices,
    isin_bytes,
    sizes_to_offsets,
    segment_sums,
    from_utf8_buffers,
    to_utf8_buffers,
)
from factweave.llm.documents import configure, text_or_empty

_ENCODED_BYTES = 64 << 10
_MAX_CACHED_PIECES = 1 << 19
_MAX_CACHED_PIECE_LENGTH = 64

# The last two UTF-8 bytes of each non-ASCII space and of the space marker "▁".
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:])
    for space in (*filter(str.isspace, map(chr, range(0x80, 0x3001))), "▁")
]

# Texts are split before tokenizing only if splitting preserves the counts of all these probes.
_PROBE_TEXTS = (
    "It is one of the best of the 1 000 000 in New York , isn't it ?",
    "  two  spaces,\ta tab and \n a new line . . . end ",
    "naïve \u0301 café\u00a0 ΟΔΟΣ 漢字 かな 🙂 <|endoftext|> </s> x",
    "One.\nTwo:\n\nthree\n 4\n5;\r\n漢字。\nかな\n}\n\tend\n",
)
# Candidate sets of delimiters to split before; the first set that passes the probes is used.
_BOUNDARIES = (b" \n", b" ")

TokenLengthsFn = Callable[[list[str]], list[int]]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    Null and empty texts count as 0, and long texts are never truncated. Null ids and duplicate rows
    are preserved, and other columns are ignored. Malformed UTF-8 is encoded as U+FFFD.
    """
    configure(docs.sparkSession)
    return docs.select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        token_count(text_or_empty(), tokenizer_file).alias("n_tokens"),
    )


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Count the tokens in a non-null text, without adding special tokens or truncating.

    ``tokenizer_file`` is a Hugging Face tokenizers ``.json`` or a SentencePiece ``.model``. It is
    read on the driver and serialized with the tasks, so executors need no local copy.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _TOKENIZER_BACKENDS:
        raise ValueError(
            f"a tokenizer file must end in one of {sorted(_TOKENIZER_BACKENDS)}: {path}"
        )
    (load_tokenizer, adds_space), vocabulary = (
        _TOKENIZER_BACKENDS[path.suffix],
        path.read_bytes(),
    )

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(load_tokenizer(vocabulary), adds_space)
        for texts in batches:
            yield pa.array(counter.count(texts))

    # Marked nondeterministic only to stop the optimizer from copying the call into filters.
    return arrow_udf(count_batch_tokens, "bigint").asNondeterministic()(
        make_valid_utf8(text)
    )


class TokenCounter:
    """Counts tokens by splitting texts into pieces and encoding only the uncached ones.

    Common tokenizers never let a token span a space that follows a word, and many treat line breaks
    the same way, so texts are split there. The tokenizer then processes one small batch at a time
    regardless of text length. Only a span with no split point must be encoded whole.

    ``adds_space`` indicates that the tokenizer prepends a space to its input.
    """

    def __init__(self, lengths_fn: TokenLengthsFn, adds_space: bool) -> None:
        self._lengths = lengths_fn
        self._adds_space = adds_space
        self._known: dict[str, int] = {}
        self._boundaries = next(filter(self._keeps_counts, _BOUNDARIES), b"")

    def count(self, texts: pa.Array) -> np.ndarray:
        return self._sum_of_pieces(texts, self._boundaries)

    def _keeps_counts(self, boundaries: bytes) -> bool:
        piecewise_counts = self._sum_of_pieces(pa.array(_PROBE_TEXTS), boundaries)
        return piecewise_counts.tolist() == self._lengths(list(_PROBE_TEXTS))

    def _sum_of_pieces(self, texts: pa.Array, boundaries: bytes) -> np.ndarray:
        data, offsets = to_utf8_buffers(texts)
        splits = _find_split_points(data, offsets, boundaries)
        n_extra_tokens = 0
        split_offsets = np.searchsorted(splits, offsets)
        if self._adds_space:
            # The prefix space replaces a space at the split. Before a line break it adds a token.
            is_space = data[splits] == ord(" ")
            spaces = splits[is_space]
            n_extra_tokens = segment_sums(~is_space, split_offsets)
            data = np.delete(data, spaces)
            offsets = offsets - np.searchsorted(spaces, offsets)
            splits = splits - sizes_to_offsets(is_space)[:-1]
        encoded = from_utf8_buffers(
            data, np.insert(splits, split_offsets, offsets)
        ).dictionary_encode()
        unique_pieces = encoded.dictionary
        counts = np.array(
            [self._known.get(piece, -1) for piece in as_list(unique_pieces)], np.int64
        )
        counts[counts < 0] = self._encode(unique_pieces.filter(counts < 0))
        piece_offsets = split_offsets + np.arange(len(offsets))
        return (
            segment_sums(counts[encoded.indices.to_numpy()], piece_offsets)
            - n_extra_tokens
        )

    def _encode(self, pieces: pa.Array) -> np.ndarray:
        counts = []
        for batch in map(as_list, byte_slices(pieces, _ENCODED_BYTES)):
            counts += (lengths := self._lengths(batch))
            if len(self._known) < _MAX_CACHED_PIECES:
                entries = zip(batch, lengths, strict=True)
                self._known.update(
                    entry
                    for entry in entries
                    if len(entry[0]) <= _MAX_CACHED_PIECE_LENGTH
                )
        return np.array(counts, np.int64)


def _find_split_points(
    data: np.ndarray, offsets: np.ndarray, boundaries: bytes
) -> np.ndarray:
    """Return the byte positions of ``boundaries`` inside a text that do not follow whitespace."""
    is_split = np.append(isin_bytes(data, boundaries), False)
    is_split[offsets] = is_split[offsets - 1] = False
    splits = np.flatnonzero(is_split)
    prev_bytes = data[splits - 1]
    after_unicode_space = np.isin(
        data[splits - 2].astype(np.int32) << 8 | prev_bytes, _UNICODE_SPACE_SUFFIXES
    )
    return splits[(prev_bytes > ord(" ")) & ~after_unicode_space]


def _load_json(vocabulary: bytes) -> TokenLengthsFn:
    # Default to single-threaded tokenization, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        *map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    ]


def _load_model(vocabulary: bytes) -> TokenLengthsFn:
    processor = SentencePieceProcessor(model_proto=vocabulary)
    return lambda texts: [*map(len, processor.encode(texts, num_threads=1))]


# File extension -> (loader, whether the library prepends a space to each text).
_TOKENIZER_BACKENDS = {".json": (_load_json, False), ".model": (_load_model, True)}
