"""Determine which ``create_entities`` calls fail.

A call fails if it has an incomplete item whose name was not created by an earlier item. A failed
call creates no entities, so failures can cascade to later calls.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from factweave.operators.validation import failed_calls, exclude_calls
from factweave.plans.joins import lookup
from factweave.plans.lineage import materialize


def find_failed_creations(items: DataFrame) -> DataFrame:
    """Return the ``failed_calls`` report for ``items``.

    ``items`` holds each call's first item per name, with any validation error in ``reason``. Joins
    resolve the calls that fail unconditionally and the names created by fully valid calls. Only
    calls whose outcome depends on other unresolved calls are evaluated sequentially.
    """
    failed = materialize(_failures_before_creation(items, items))
    if failed.isEmpty():
        return failed
    candidates = exclude_calls(items, failed)
    valid_items = exclude_calls(candidates, items.filter("reason IS NOT NULL"))
    unresolved = _claims_before_creation(candidates, valid_items).repartitionByRange(
        "call_seq"
    )
    blocks = materialize(unresolved.withColumn("block", spark_partition_id()))
    if not blocks.filter("reason IS NOT NULL").isEmpty():
        candidates = exclude_calls(candidates, _cascading_failures(blocks))
    return materialize(_failures_before_creation(items, candidates))


def _claims_before_creation(items: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the items that precede the first complete item for their name in ``candidates``."""
    complete = candidates.filter("reason IS NULL")
    creators = complete.groupBy("name").agg(F.min("call_seq").alias("created_by"))
    return lookup(items, creators, "name", "left").filter(
        "(created_by <= call_seq) IS NOT TRUE"
    )


def _failures_before_creation(items: DataFrame, candidates: DataFrame) -> DataFrame:
    return failed_calls(_claims_before_creation(items, candidates), "create_entities")


def _cascading_failures(items: DataFrame) -> DataFrame:
    """Return the ``call_seq`` of each failing call, given items range-partitioned into blocks.

    Each task resolves dependency chains of any length within its block of consecutive calls,
    assuming that calls in earlier blocks succeed unless already marked as failed. Each iteration
    therefore finalizes at least one more block.
    """

    def find_partition_failures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        created, failed_seqs = set(), []
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for call_seq, call in groupby(rows, itemgetter("call_seq")):
            new_items = {
                row["name"]: row["reason"] for row in call if row["name"] not in created
            }
            if any(new_items.values()):
                failed_seqs.append(call_seq)
            else:
                created.update(new_items)
        yield pa.record_batch({"call_seq": pa.array(failed_seqs, pa.int64())})

    failed = items.select("call_seq").limit(0)
    n_failed = 0
    for _ in items.inputFiles():
        candidates = exclude_calls(items, failed)
        first_blocks = (
            candidates.filter("reason IS NULL")
            .groupBy("name")
            .agg(F.min("block").alias("first"))
        )
        new_failures = (
            lookup(candidates, first_blocks, "name", "left")
            .filter("(first < block) IS NOT TRUE")
            .repartition("block")
            .sortWithinPartitions("call_seq")
            .select("call_seq", "name", "reason")
            .mapInArrow(find_partition_failures, "call_seq bigint")
        )
        failed = materialize(failed.union(new_failures))
        prev_n_failed, n_failed = n_failed, failed.count()
        if n_failed == prev_n_failed:
            break
    return failed
