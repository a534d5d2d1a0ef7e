"""Helpers for collecting a job's shuffle metrics."""

from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


class Shuffle(NamedTuple):
    rows: int
    size: int
    partitions: int


def _extract_plan_shuffles(df):
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    stack = [execution.executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "Exchange":
            get_metric = node.metrics().apply
            n_rows = get_metric("shuffleRecordsWritten").value()
            n_bytes = get_metric("dataSize").value()
            yield Shuffle(n_rows, n_bytes, node.numPartitions())
        for nodes in (node.children(), node.subqueries()):
            stack += map(nodes.apply, range(nodes.size()))


def collect_shuffles(job):
    """Run ``job`` and collect shuffle metrics for its table writes and any DataFrame it returns."""
    shuffles = []

    def instrument_write(write):
        def measure_and_write(writer, *args, **kwargs):
            shuffles.extend(list(_extract_plan_shuffles(writer._df)))
            write(writer, *args, **kwargs)

        return measure_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "json"):
            patch.setattr(
                DataFrameWriter, name, instrument_write(getattr(DataFrameWriter, name))
            )
        result = job()
    return (
        [*shuffles, *_extract_plan_shuffles(result)]
        if isinstance(result, DataFrame)
        else shuffles
    )


def count_shuffled_rows(job):
    return sum(shuffle.rows for shuffle in collect_shuffles(job))


def count_shuffled_bytes(job):
    """Return the total uncompressed size of all shuffled rows in bytes."""
    return sum(shuffle.size for shuffle in collect_shuffles(job))
