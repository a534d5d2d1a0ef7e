"""Text tokenization and name normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

_WORD = r"[\p{L}\p{N}]++"


def word_tokens(text: Column | str) -> Column:
    """Split text into lowercase Unicode alphanumeric tokens. Null input yields an empty array."""
    return regexp_extract_all(coalesce(lower(text), lit("")), lit(_WORD), 0)


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and remove all non-alphanumeric characters."""
    return regexp_replace(lower(name), r"[^\p{L}\p{N}]+", "")
