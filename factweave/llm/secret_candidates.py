"""Extract candidate credentials with high recall and label the unambiguous cases."""

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, concat, inline, lit, when
from pyspark.sql.pandas.types import from_arrow_type

from factweave.llm.documents import (
    configure,
    row_key,
    text_key,
    valid_utf8_text,
    text_or_empty,
)

# The published formats of widely used keys and tokens.
KNOWN_FORMATS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
    "aws_access_key": r"(?:AKIA|ASIA)[0-9A-Z]{16}",
    "github_token": r"gh[pousr]_[0-9A-Za-z]{30}|github_pat_\w{22}",
    "google_api_key": r"AIza[\w-]{35}",
    "slack_token": r"xox[abprs]-[0-9A-Za-z-]{10}",
    "stripe_key": r"[sr]k_live_[0-9A-Za-z]{16}",
    "web_token": r"eyJ[\w-]{8,}\.eyJ",
}

# Patterns for keywords that precede a credential, keywords that precede a non-secret identifier,
# and placeholder values.
CREDENTIAL_NAME = r"pass(?:word|wd|phrase)|pwd|secret|token|credentials?|(?:api|access|secret)[_-]?key"
NON_SECRET_NAME = (
    r"commit|revision|sha[0-9]*|md5|checksum|digest|hash|etag|uuid|guid|isbn|order"
)
_PLACEHOLDER = r"(?i)example|your|change_?me|placeholder|redacted|dummy|xxxx|\*\*\*\*|0{8}|^[$%{\[]"

_MIN_BARE_KEY_LENGTH = 16
_CONTEXT_CHARS = 48

_ASSIGNMENT = rf"""(?i:{CREDENTIAL_NAME})["']? {{0,4}}[:=] {{0,4}}["']?"""
_URL_USER = r"://[^\s:/@]{1,64}:"
_KEY_RUN = rf"[\w+/-]{{{_MIN_BARE_KEY_LENGTH},}}"
_ALTERNATIVES = (
    rf"({KNOWN_FORMATS['private_key']}(?:[\w+/=\s:,\\]|-(?!-))*+-----END[A-Z ]{{1,40}}-----)",
    rf"""(?<![\w-])[\w-]{{0,40}}?{_ASSIGNMENT}([^\s"'`,;<>()]{{6,}})""",
    rf"{_URL_USER}([^\s/@]{{4,256}})(?=@)",
    rf"(eyJ[\w-]{{13,}}+\.[\w-]++\.[\w-]++|{_KEY_RUN}={{0,2}})",
)
_CANDIDATE = re.compile("|".join(_ALTERNATIVES), re.ASCII)
_CANDIDATE_PREFILTER = "|".join(
    (KNOWN_FORMATS["private_key"], _ASSIGNMENT, _URL_USER, _KEY_RUN)
)

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "value": pa.string(),
            "before": pa.string(),
            "after": pa.string(),
        }
    )
)


def find_candidates(docs: DataFrame, path_column: str | None = None) -> DataFrame:
    """Return one row per candidate secret, with its document's ``key``, ``doc_id`` and ``path``.

    Candidates are private key blocks, values assigned to a credential keyword, passwords in URLs,
    and any long run of key-like characters. They do not overlap. Each has a ``start`` and exclusive
    ``end`` in code points, a ``value``, and the context ``before`` and ``after`` it. A null or
    missing path is treated as empty, and malformed UTF-8 is decoded as U+FFFD.
    """
    configure(docs.sparkSession)
    key = path_key(docs, path_column).alias("key")
    path = _path(docs, path_column).alias("path")
    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in filters.
    candidates = arrow_udf(
        _extract_candidates, from_arrow_type(_CANDIDATES_TYPE)
    ).asNondeterministic()(valid_utf8_text())
    scanned = docs.select(key, "doc_id", path, candidates.alias("found"))
    return scanned.select("key", "doc_id", "path", inline("found"))


def path_key(docs: DataFrame, path_column: str | None) -> Column:
    """Build a binary join key from a row's id, text and path."""
    return concat(text_key(_path(docs, path_column)), row_key())


def _path(docs: DataFrame, path_column: str | None) -> Column:
    return text_or_empty(path_column) if path_column in docs.columns else lit("")


def _extract_candidates(texts: pa.Array) -> pa.Array:
    candidates = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _CANDIDATE_PREFILTER)
    ).to_pylist():
        text = texts[row].as_py()
        for match in _CANDIDATE.finditer(text):
            start, end = match.span(match.lastindex)
            before = text[max(start - _CONTEXT_CHARS, 0) : start]
            after = text[end : end + _CONTEXT_CHARS]
            candidates[row].append((start, end, text[start:end], before, after))
    return pa.array(candidates, _CANDIDATES_TYPE)


def known_format() -> Column:
    """Return the name of the known format that a candidate's ``value`` matches, or null."""
    matches = {
        name: col("value").rlike(f"^(?:{regex})")
        for name, regex in KNOWN_FORMATS.items()
    }
    return coalesce(*(when(condition, name) for name, condition in matches.items()))


def is_preceded_by(pattern: str) -> Column:
    """Check whether the last word ``before`` a candidate matches ``pattern``."""
    return col("before").rlike(rf"(?i)(?:{pattern})\W{{0,12}}$")


def label_plain_cases(candidates: DataFrame) -> DataFrame:
    """Return the unambiguous candidates, labelled with ``is_secret``, as an initial training set.

    Secrets are known formats, and values with both letters and digits after a credential keyword.
    False positives are placeholders, named checksums, and plain words and numbers in prose.
    """
    value = col("value")
    has_keyword = is_preceded_by(f"{CREDENTIAL_NAME}|bearer")
    has_letters_and_digits = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    is_word_or_number = value.rlike(r"^(?:[A-Z]?[a-z_/-]++|[A-Z_/-]++|[0-9_/-]++)$")
    label = (
        when(known_format() == "private_key", True)
        .when(value.rlike(_PLACEHOLDER), False)
        .when(known_format().isNotNull() | (has_keyword & has_letters_and_digits), True)
        .when(
            ~has_keyword & (is_word_or_number | is_preceded_by(NON_SECRET_NAME)), False
        )
    )
    return candidates.withColumn("is_secret", label).where("is_secret IS NOT NULL")
