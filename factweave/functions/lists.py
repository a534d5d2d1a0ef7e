"""Aggregate functions that collect values into arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import collect_list, sort_array, struct


def ordered_list(order_col: str, value_col: str) -> Column:
    """Collect ``value_col`` in ascending ``order_col`` order. Use only for bounded group sizes."""
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]
