"""Streaming tests with out-of-order micro-batches and a crash or restart after each batch."""

import pytest
from pyspark.errors import StreamingQueryException

from factweave.jobs.catalog import JOBS
from factweave.jobs.statements import sql_statement
from factweave.model import conform_to_schema
from factweave.operators.read import read_graph
from factweave.session import configure
from factweave.sources.dataset import Dataset, read_stream
from factweave.sources.store import load_graph, save_graph
from factweave.sources.tables import TableStore
from factweave.streaming import job as stream_job
from factweave.streaming.graph import stream_calls
from factweave.streaming.requests import CallQuarantine, EditSessions
from tests.support import brute_force
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    count_scanned_rows,
)
from tests.support.datasets import (
    generate_edge_case_tables,
    tuples_to_dicts,
    write_rows,
)
from tests.support.graphs import names

SOURCES = {
    "stream_call_quarantine": "call_log",
    "stream_tool_usage": "call_log",
    "stream_edit_sessions": "call_log",
    "stream_entity_state": "call_log",
    "stream_early_relations": "call_log",
    "stream_search_alerts": "observations",
    "stream_postings": "observations",
}
TABLES = generate_edge_case_tables(seed=3)


@pytest.fixture(scope="module")
def whole(tmp_path_factory):
    return tuples_to_dicts(tmp_path_factory.mktemp("whole"), TABLES)


def run_micro_batches_with_crash(input_dir, table, run_stream, monkeypatch):
    """Write three files to ``input_dir``, call ``run_stream`` after each, and return its last result.

    The second run crashes just after publishing its batch, so the third run replays that batch.
    """
    original_publish = TableStore.publish

    def publish_and_crash(store, version):
        original_publish(store, version)
        raise OSError("power cut")

    input_dir.mkdir()
    write_rows(input_dir / "0.parquet", table, TABLES[table][0::3])
    run_stream()
    write_rows(input_dir / "1.parquet", table, TABLES[table][1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(TableStore, "publish", publish_and_crash)
        run_stream()
    write_rows(input_dir / "2.parquet", table, TABLES[table][2::3])
    return run_stream()


@pytest.mark.parametrize("job", SOURCES)
def test_result_is_independent_of_arrival_order(
    spark, job, whole, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_job, "MAX_WRITES", 2)
    monkeypatch.setattr("factweave.sources.tables.MERGED_FOLDERS", 2)
    for table in TABLES.keys() - {SOURCES[job]}:
        write_rows(tmp_path / f"{table}.parquet", table, TABLES[table])
    result_df = run_micro_batches_with_crash(
        tmp_path / f"{SOURCES[job]}.parquet",
        SOURCES[job],
        lambda: JOBS[job](spark, str(tmp_path), str(tmp_path / "output")),
        monkeypatch,
    )
    _, expected = run_sql(sql_statement(job), whole)
    assert expected
    assert_same_rows(collect_rows(result_df), expected)


def test_streamed_graph_matches_sequential_replay(spark, whole, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    store_path = str(tmp_path / "store")
    store = save_graph(Dataset(spark, whole).snapshot().named(), store_path)
    run_micro_batches_with_crash(
        input_dir,
        "call_log",
        lambda: stream_calls(
            read_stream(spark, str(input_dir), "call_log"), store_path
        ).awaitTermination(),
        monkeypatch,
    )
    graph = load_graph(spark, store_path)
    assert_same_rows(
        collect_rows(read_graph(graph).rows()), brute_force.replay_calls(TABLES)
    )
    _, expected_rejected = run_sql(sql_statement("stream_call_quarantine"), whole)
    assert_same_rows(collect_rows(store.read("rejected_calls")), expected_rejected)


def test_redelivered_calls_are_deduplicated_before_shuffle(spark, tmp_path):
    timestamp_exprs = (
        f"timestamp_ntz'2025-03-01' AS {column}"
        for column in ("called_at", "logged_at")
    )
    duplicates_df = spark.range(100_000).selectExpr(
        "least(id, 9) AS call_seq", *timestamp_exprs, "'' AS body"
    )
    duplicates_df.coalesce(2).write.parquet(input_dir := str(tmp_path / "inbox"))
    job = CallQuarantine(spark, str(tmp_path / "output"))
    query = job.start(read_stream(spark, input_dir, "call_log"))
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 20
    assert_same_rows(
        collect_rows(job.table("quarantine").select("call_seq")), zip(range(10))
    )


def test_name_lookup_scans_small_fraction_of_history(spark, tmp_path):
    job = EditSessions(spark, str(tmp_path))
    history_df = spark.range(400_000, numPartitions=1).selectExpr(
        "hex(xxhash64(id)) AS name"
    )
    job.store.commit(
        append={
            "sessions": conform_to_schema(
                history_df, job.store.version().schemas["sessions"]
            )
        }
    )
    matches_df = job.table(
        "sessions", names(spark, *(row.name for row in history_df.take(2)))
    )
    assert len(matches_df.collect()) == 2
    assert count_scanned_rows(matches_df) <= 40_000


def test_configure_enables_rocksdb_state_store(spark):
    session = configure(spark.newSession())
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")
