"""Comparison helpers for timezone-naive (``timestamp_ntz``) timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal that is independent of the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def is_before(timestamp_col: str, cutoff: datetime) -> Column:
    """Build a ``timestamp_col < cutoff`` predicate that supports pushdown; null for null input."""
    return col(timestamp_col) < timestamp_ntz_literal(cutoff)
