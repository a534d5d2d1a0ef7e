"""Helpers for comparing results as multisets of rows."""

from collections import Counter

import duckdb
import pytest

from factweave.sources.dataset import SCHEMAS


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def collect_rows(df):
    """Collect a DataFrame's rows as plain tuples, converting nested lists to tuples."""
    return [_to_hashable(row) for row in df.collect()]


def executed_plan(df):
    """Return a DataFrame's physical plan. After an action, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df):
    """Count the rows output by the Parquet scans of an already collected DataFrame."""
    plan = df._jdf.queryExecution().executedPlan()
    stack, total = [plan], 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith("Scan parquet"):
            total += node.metrics().apply("numOutputRows").value()
        stack += map(node.children().apply, range(node.children().size()))
    return total


def _split_exact_and_float(rows):
    """Return row counts and float values, both keyed by each row's non-float values."""
    split_rows = [
        (
            tuple(value for value in row if not isinstance(value, float)),
            tuple(value for value in row if isinstance(value, float)),
        )
        for row in map(_to_hashable, rows)
    ]
    return Counter(exact for exact, _ in split_rows), dict(split_rows)


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring row order and floating-point rounding."""
    (actual_counts, actual_floats), (expected_counts, expected_floats) = (
        _split_exact_and_float(actual),
        _split_exact_and_float(expected),
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        unexpected or missing
    ), f"unexpected: {unexpected[:5]}, missing: {missing[:5]}"
    for key, floats in expected_floats.items():
        if floats:
            assert actual_floats[key] == pytest.approx(floats, rel=1e-9, abs=1e-15), key


def run_sql(sql, folder):
    """Run a DuckDB query against a dataset folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()
