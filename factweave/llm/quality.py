"""Quality filtering: remove non-prose lines, then reject documents that lose too much text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from factweave.llm.arrays import (
    Words,
    count_bytes,
    map_slices,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    split_words,
)
from factweave.llm.documents import (
    configure,
    unique_column_name,
    text_or_empty,
    with_text,
)

SYMBOLS = b"#*$%&|<>"

# Matches a sentence terminator anywhere in the line, or a trailing colon that introduces a list.
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？؟।]|:\s*$"""
_MENU_SEPARATOR = r"\s[|>»›•·/]\s"

# Navigation links that appear on their own line in web pages.
MENU_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases from the notices that sites repeat on every page.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_REPORT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, n_navigation_lines bigint, n_punctuation_lines bigint,
    n_boilerplate_lines bigint, lost_share double, clean_text string
"""


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    max_words_per_menu_entry: int = 4
    max_symbol_share: float = 0.1
    max_exclamations_per_word: float = 0.5
    max_notice_words: int = 30
    min_repeated_line_words: int = 3

    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return one row per document with quality metrics, ``clean_text`` and a ``kept`` flag.

    A line is removed if it matches any of these categories, and is counted under the first:

    - navigation: a menu label, or three or more short entries between separators;
    - bad punctuation: no sentence terminator, or too many symbols or ``!`` and ``?`` marks;
    - boilerplate: a short standard notice, or a duplicate of an earlier line in the document.

    ``base_failed`` flags documents that are too short or have too many words in repeated trigrams.
    Other documents are kept unless ``lost_share``, the fraction of non-whitespace characters
    removed, is too high.

    Null and empty texts have zero counts and are rejected. Texts are never truncated. Blank lines,
    null ids and duplicate rows are preserved, and other columns are ignored.
    """
    configure(docs.sparkSession)
    return docs.select("doc_id", _build_report_column(rules).alias("report")).select(
        "doc_id", "report.*"
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with cleaned text and all input columns."""
    configure(docs.sparkSession)
    report_col = unique_column_name(docs, "report")
    accepted = docs.withColumn(report_col, _build_report_column(rules)).filter(
        col(report_col)["kept"]
    )
    return with_text(accepted, col(report_col)["clean_text"]).drop(report_col)


def _build_report_column(rules: QualityRules) -> Column:
    def assess(texts: pa.Array) -> pa.Array:
        return map_slices(lambda batch: _assess_batch(batch, rules), texts)

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in filters.
    return arrow_udf(assess, _REPORT_SCHEMA).asNondeterministic()(text_or_empty())


def _assess_batch(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    offsets = lines_by_doc.offsets.to_numpy()
    words = split_words(lines)
    n_words = np.diff(words.offsets)
    n_chars = segment_sums(
        pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.offsets
    )
    n_symbols = count_bytes(lines, SYMBOLS)
    is_duplicate = _is_duplicate_line(lines, offsets_to_segment_ids(offsets)) & (
        n_words > 0
    )

    navigation = _is_navigation(lines, n_words, rules)
    punctuation = (
        _is_badly_punctuated(lines, n_words, n_chars, n_symbols, rules) & ~navigation
    )
    boilerplate = (
        _is_boilerplate(lines, n_words, is_duplicate, rules)
        & ~navigation
        & ~punctuation
    )
    removed = navigation | punctuation | boilerplate

    def sum_by_doc(per_line: np.ndarray) -> np.ndarray:
        return segment_sums(per_line, offsets)

    n_doc_words = sum_by_doc(n_words)
    n_repeat_words = _count_repeated_words(words, words.offsets[offsets])
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_doc_words
    base_failed = (n_doc_words < rules.min_words) | is_repetitive
    removed_ratio = sum_by_doc(n_chars * removed) / np.maximum(sum_by_doc(n_chars), 1)
    clean_lines = pa.LargeListArray.from_arrays(
        sizes_to_offsets(sum_by_doc(~removed)), lines.filter(~removed)
    )
    report = {
        "n_words": n_doc_words,
        "word_chars": sum_by_doc(n_chars),
        "n_symbols": sum_by_doc(n_symbols),
        "n_dup_lines": sum_by_doc(is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (removed_ratio <= rules.max_lost_share),
        "n_navigation_lines": sum_by_doc(navigation),
        "n_punctuation_lines": sum_by_doc(punctuation),
        "n_boilerplate_lines": sum_by_doc(boilerplate),
        "lost_share": removed_ratio,
        "clean_text": pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
    }
    return pa.RecordBatch.from_pydict(report).to_struct_array()


def _matches_regex(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _is_navigation(
    lines: pa.Array, n_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    n_separators = pc.count_substring_regex(lines, _MENU_SEPARATOR).to_numpy()
    short_entries = n_words - n_separators <= rules.max_words_per_menu_entry * (
        n_separators + 1
    )
    is_label = _matches_regex(
        lines, rf"(?i)^[^\pL\pN]*({'|'.join(MENU_LABELS)})[^\pL\pN]*$"
    )
    return ((n_separators >= 2) & short_entries) | is_label


def _is_badly_punctuated(
    lines: pa.Array,
    n_words: np.ndarray,
    n_chars: np.ndarray,
    n_symbols: np.ndarray,
    rules: QualityRules,
) -> np.ndarray:
    # Always allow two symbols and two "!" or "?" marks, regardless of line length.
    too_many_symbols = n_symbols > np.maximum(2, rules.max_symbol_share * n_chars)
    too_many_marks = count_bytes(lines, b"!?") > np.maximum(
        2, rules.max_exclamations_per_word * n_words
    )
    return (n_words > 0) & (
        too_many_symbols | too_many_marks | ~_matches_regex(lines, _SENTENCE_END)
    )


def _is_boilerplate(
    lines: pa.Array, n_words: np.ndarray, is_duplicate: np.ndarray, rules: QualityRules
) -> np.ndarray:
    has_phrase = _matches_regex(lines, f"(?i){'|'.join(BOILERPLATE_PHRASES)}")
    is_notice = has_phrase & (n_words <= rules.max_notice_words)
    return is_notice | (is_duplicate & (n_words >= rules.min_repeated_line_words))


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _is_duplicate_line(lines: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the lines that duplicate an earlier line in the same document."""
    seen = np.ones(len(lines), bool)
    seen[np.unique(doc_ids * len(lines) + _factorize(lines), return_index=True)[1]] = (
        False
    )
    return seen


def _count_repeated_words(words: Words, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each document that belong to a trigram repeated in that document."""
    word_ids = words.ids
    base = len(words.vocabulary)
    doc_ids = offsets_to_segment_ids(offsets)
    starts = np.flatnonzero(doc_ids[:-2] == doc_ids[2:])
    bigrams = _factorize(
        (doc_ids[starts] * base + word_ids[starts]) * base + word_ids[starts + 1]
    )
    trigrams = _factorize(bigrams * base + word_ids[starts + 2])
    starts = starts[np.bincount(trigrams)[trigrams] > 1]
    covered = np.zeros(len(word_ids), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return segment_sums(covered, offsets)
