r"""Substring matching with wildcards.

Queries are matched case-insensitively as the SQL pattern ``%query%``, where ``%`` matches any
sequence of characters, ``_`` matches one character, and ``\`` escapes the next character, including
the trailing ``%``. Spark's ``ILIKE`` rejects most such escapes and can backtrack for minutes on
long text, so wildcard queries are compiled to regexes that avoid catastrophic backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, rlike, when

_SYMBOLS = r"regexp_extract_all(concat('%', lower(query), '%'), r'(?s)\\.|.', 0)"

# Each segment between % wildcards is an atomic group, which prevents backtracking once its
# leftmost match is found.
_REGEX = r"""
    concat(r'(?s)\A(?>', array_join(transform(_symbols, symbol -> CASE symbol
        WHEN '%' THEN ')(?>.*?'
        WHEN '_' THEN '.'
        ELSE concat(r'\x{', hex(ascii(right(symbol, 1))), '}') END), ''), r'\z)')
"""

# A wildcard-only query reduces to a minimum length check: one character per underscore.
_LENGTH_TEST = r"concat(r'(?s)\A.{', length(replace(query, '%')), '}')"

_LONGEST_LITERAL = r"""
    array_max(transform(
        transform(
            regexp_extract_all(concat(lower(query), '%'), r'(?s)(?:\\.|[^%_\\])++', 0),
            run -> regexp_replace(run, r'(?s)\\(.)', '$1')),
        run -> struct(length(run) AS length, run AS text))).text
"""


def with_pattern(queries: DataFrame) -> DataFrame:
    """Add the columns required by ``matches_pattern`` to a DataFrame with a ``query`` column.

    ``literal`` is the longest wildcard-free substring, which every match must contain.
    ``regex`` is the full pattern, or null if a substring check on ``literal`` is sufficient.
    """
    regex = expr(f"if(literal = '', {_LENGTH_TEST}, {_REGEX})")
    return (
        queries.withColumn("_symbols", expr(_SYMBOLS))
        .withColumn("literal", coalesce(expr(_LONGEST_LITERAL), lit("")))
        .withColumn("regex", when(col("query").rlike(r"[%_\\]"), regex))
        .drop("_symbols")
    )


def matches_pattern(lowercase_text: Column, literal: Column, regex: Column) -> Column:
    """Check whether lowercase text matches a pattern produced by ``with_pattern``."""
    return lowercase_text.contains(literal) & (
        regex.isNull() | rlike(lowercase_text, regex)
    )
