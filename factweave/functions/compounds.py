"""A tokenizer that preserves compound tokens, modeled on a SQL database's full-text parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    split,
    transform,
    when,
)

from factweave.functions.text import word_tokens

_WORD = r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*+"
_WORD_END = r"(?![\p{L}\p{N}])"
_LABEL = r"[a-z0-9]++(?:[-_][a-z0-9]++)*+"
_HOST = rf"(?:{_LABEL}\.(?=[a-z0-9]))++[a-z]{{2,}}+{_WORD_END}(?::[0-9]++)?"
_URL_PATH = r"/[^\s\"<>\\^`{|}]*[\p{L}\p{N}/]"
_HYPHEN_PART = rf"(?=\p{{N}}*+\p{{L}}){_WORD}"
_HYPHENATED = rf"{_HYPHEN_PART}(?:-{_HYPHEN_PART})++"

# Token patterns in order of precedence. The first is only a fast path for plain words.
TOKEN_KINDS = {
    "word before no joining sign": rf"{_WORD}(?![-_./@])",
    "e-mail address": rf"{_LABEL}(?:\.{_LABEL})*+@{_HOST}",
    "host or URL": rf"{_HOST}(?:{_URL_PATH})?",
    "path, version or decimal": rf"/?{_LABEL}(?:[./]{_LABEL})++{_WORD_END}",
    "hyphenated compound": _HYPHENATED,
    "signed number": r"[-+][0-9]++(?:\.[0-9]++)?",
    "word": _WORD,
}
# URL schemes, markup tags and character entities are stripped before tokenizing.
IGNORED = r"\b[a-z]++://|</?[a-z][^<>]*+>|&#?[a-z0-9]++;"

# Text that does not match this pattern has no compounds, so word_tokens gives the same result.
_COMPOUND_PREFILTER = r"[-+./<&]\S|\p{M}"


def compound_tokens(text: Column | str) -> Column:
    """Tokenize like ``word_tokens``, but keep emails, URLs, paths, versions and numbers intact.

    Hyphenated compounds also emit their parts, and URLs also emit their host and path.
    """
    cleaned = regexp_replace(lower(text), IGNORED, " ")
    tokens = regexp_extract_all(cleaned, lit("|".join(TOKEN_KINDS.values())), 0)
    return when(
        rlike(text, lit(_COMPOUND_PREFILTER)), flatten(transform(tokens, _with_parts))
    ).otherwise(word_tokens(text))


def _with_parts(token: Column) -> Column:
    parts = (
        when(token.contains("-") & token.rlike(f"^{_HYPHENATED}$"), split(token, "-"))
        .when(token.contains("/") & token.rlike(f"^{_HOST}/"), split(token, "(?=/)", 2))
        .otherwise(array())
    )
    return concat(array(token), parts)
