"""Incrementally apply a call log to a store, with support for out-of-order batches.

The store's ``journal`` table holds every decoded call. Each version built from calls records its
lineage in ``cause``: the range of calls applied and the base version (``onto``). Following this
lineage backwards finds the state of the graph before any late-arriving call.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from factweave.changelog.calls import WRITE_TOOLS, read_calls, rejected_calls
from factweave.changelog.replay import replay_calls
from factweave.plans.joins import anti_join, union_all
from factweave.plans.lineage import scratch_scope
from factweave.sources.store import GraphStore
from factweave.sources.tables import Version


def apply_log(store: GraphStore, raw_log: DataFrame) -> Version:
    """Apply the unprocessed calls in a raw log to the store and publish the result.

    Late-arriving calls are applied in sequence order, which requires a replay from about that
    point. Changes made by other jobs are never rolled back; older calls are applied after them.
    """
    with scratch_scope(store.spark):
        latest = store.version()
        calls = read_calls(_filter_new_records(store, latest, raw_log))
        write_seq = when(col("tool").isin(*WRITE_TOOLS), col("call_seq"))
        n_calls, min_seq, max_seq = calls.agg(
            count("*"), F.min(write_seq), F.max(write_seq)
        ).first()
        if not n_calls:
            return latest
        log_tables = {
            "journal": calls.drop("body").withColumn("version", lit(latest.number + 1)),
            "rejected_calls": rejected_calls(calls),
        }
        if min_seq is None:
            return store.commit(append=log_tables, base=latest)
        return store.publish(_stage_calls(store, latest, log_tables, min_seq, max_seq))


def _filter_new_records(
    store: GraphStore, latest: Version, raw_log: DataFrame
) -> DataFrame:
    """Return log rows not yet in the journal, scanning only the matching ``call_seq`` range."""
    if "journal" not in latest.schemas:
        return raw_log
    min_seq, max_seq = raw_log.agg(F.min("call_seq"), F.max("call_seq")).first()
    processed = store.read("journal", latest).filter(
        col("call_seq").between(min_seq, max_seq)
    )
    return anti_join(raw_log, processed, ["call_seq"])


def _stage_calls(
    store: GraphStore,
    latest: Version,
    log_tables: dict[str, DataFrame],
    min_seq: int,
    max_seq: int,
) -> Version:
    """Stage a version with the new calls from ``min_seq`` to ``max_seq`` applied in order."""
    # Calls journaled up to this version precede another job's change, so they are not replayed.
    floor_version = (latest.notes.get("cause") or {}).get("floor", latest.number)

    def stage_range(
        base_ref: int | str, from_seq: int, to_seq: int, **append: DataFrame
    ) -> Version:
        base = store.version(base_ref)
        graph = replace(store.load(base), batch=max(latest.batch, base.batch))
        change = replay_calls(
            graph, calls.filter(col("call_seq").between(from_seq, to_seq))
        )
        cause = {
            "onto": base_ref,
            "first_seq": from_seq,
            "last_seq": to_seq,
            "floor": floor_version,
        }
        return store.stage_change(change, base, append, cause)

    calls, base_ref, start_seq = log_tables["journal"], latest.number, min_seq
    while (cause := store.version(base_ref).notes.get("cause")) and cause[
        "last_seq"
    ] >= min_seq:
        start_seq = min(start_seq, cause["first_seq"])
        max_seq = max(max_seq, cause["last_seq"])
        base_ref = cause["onto"]
    if base_ref != latest.number:
        calls = union_all(
            [
                calls,
                store.read("journal", latest).filter(col("version") > floor_version),
            ]
        )
    if start_seq < min_seq:
        # Checkpoint here for the next late call. Otherwise, a steady stream of late calls would
        # keep rewinding to the same version, and each would replay the full history.
        base_ref = store.set_aside(stage_range(base_ref, start_seq, min_seq - 1))
    return stage_range(base_ref, min_seq, max_seq, **log_tables)
