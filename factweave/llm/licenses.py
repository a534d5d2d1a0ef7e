"""Detect license texts and notices with exact word-level template matching."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from factweave.llm.arrays import map_slices, split_words
from factweave.llm.documents import configure, text_or_empty
from factweave.llm.license_templates import TEMPLATES
from factweave.llm.template_automaton import OTHER, SEPARATORS, TemplateAutomaton

# (label, phrase) pairs that suggest terms of use without identifying a specific license.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

_MATCH = pa.struct(
    {
        "label": pa.string(),
        "is_phrase": pa.bool_(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "score": pa.float64(),
    }
)
_SCAN = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH)})


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    max_replaced_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` (sorted by position) for each document.

    ``templates`` contains (label, SPDX markup) pairs. A template matches where all of its required
    text appears exactly. A replaceable region matches any number of words unless limited by
    ``max_replaced_words``. If several partial matches reach the same region, the one that started
    last is used. Each match has a ``label``, a zero-based ``first_word``, ``n_words``, and a
    ``score``, the fraction of those words that are literal template text. Each occurrence of one
    of ``PHRASES`` is also a match, flagged with ``is_phrase``. Words are runs of digits, letters
    and non-ASCII characters, with ASCII letters lowercased. Matches may overlap; those with the
    same start position are listed in template order.

    Null and empty texts have no words and no matches. Texts are never truncated. Null ids and
    duplicate rows are preserved, and other columns are ignored.
    """
    configure(docs.sparkSession)
    labels, patterns = zip(*PHRASES, *templates, strict=True)
    automaton = TemplateAutomaton(patterns, max_replaced_words)

    def scan(texts: pa.Array) -> pa.Array:
        return map_slices(lambda batch: _scan(batch, automaton, labels), texts)

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in filters.
    scan_result = arrow_udf(scan, from_arrow_type(_SCAN)).asNondeterministic()(
        text_or_empty()
    )
    return docs.select("doc_id", scan_result.alias("scan")).select("doc_id", "scan.*")


def _scan(
    texts: pa.Array, automaton: TemplateAutomaton, labels: Sequence[str]
) -> pa.StructArray:
    """Run the automaton from each position that matches a template's leading bigram."""
    vocabulary, ids, offsets = split_words(pc.ascii_lower(texts), SEPARATORS)
    code_indices = pc.index_in(
        vocabulary, pa.array(automaton.codes.keys(), vocabulary.type)
    )
    codes = pc.add(code_indices, 1).fill_null(OTHER).to_numpy().astype(np.int64)[ids]
    start_bigrams = pa.array(
        [first << 32 | second for first, second in automaton.openings]
    )
    is_start = pc.is_in(codes[:-1] << 32 | codes[1:], start_bigrams).to_numpy(
        zero_copy_only=False
    )
    starts = np.flatnonzero(is_start)
    starts_by_text = defaultdict(list)
    for start, text_idx in zip(
        starts, np.searchsorted(offsets, starts, "right") - 1, strict=True
    ):
        starts_by_text[text_idx].append(int(start - offsets[text_idx]))
    matches = [[] for _ in range(len(texts))]
    for text_idx, positions in starts_by_text.items():
        word_codes = codes[offsets[text_idx] : offsets[text_idx + 1]].data
        matches[text_idx] = [
            (
                labels[pattern_idx],
                pattern_idx < len(PHRASES),
                first_word,
                n_words,
                1 - n_replaced / n_words,
            )
            for first_word, (pattern_idx, n_words, n_replaced) in automaton.search(
                word_codes, positions
            )
        ]
    columns = pa.array(np.diff(offsets)), pa.array(matches, pa.list_(_MATCH))
    return pa.StructArray.from_arrays(columns, fields=list(_SCAN))
