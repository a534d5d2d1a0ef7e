import pyarrow.parquet as pq
import pytest

from factweave import Analyzer, Dataset, TextIndex, apply_log, save_graph
from factweave.jobs import searches
from factweave.operators.cleanup import compact_observations
from factweave.operators.ingest import ingest_requests, ingesting_versions
from factweave.search.postings import build_postings
from factweave.session import configure
from factweave.sources.store import GraphStore
from tests.support.compare import assert_same_rows, executed_plan, collect_rows
from tests.support.datasets import generate_edge_case_tables, call_body, tuples_to_dicts
from tests.support.graphs import (
    ENTITY_ITEM_SCHEMA,
    OBSERVATION_ITEM_SCHEMA,
    add,
    create,
    build_call_log,
    requests,
)


@pytest.fixture
def store(graph, tmp_path):
    indexed_store = save_graph(graph, str(tmp_path))
    indexed_store.build_index()
    return indexed_store


def assert_index_is_current(store):
    expected_df = build_postings(store.load(), store.analyzer())
    assert_same_rows(
        collect_rows(TextIndex(store).postings()), collect_rows(expected_df)
    )


def test_search_pushes_lexeme_filter_down_to_postings_scan(store):
    index = TextIndex(store)
    matches_df = index.search("running")
    assert sorted(collect_rows(matches_df.select("field", "name"))) == [
        ("name", "Running Club"),
        ("observation", "Alice"),
    ]
    assert "EqualTo(lexeme,run)" in executed_plan(matches_df)
    assert index.search("marathons tea").isEmpty() and index.search("the").isEmpty()


def test_postings_files_are_clustered_by_lexeme(spark, sample_dir, tmp_path):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    searches.build_postings(session, sample_dir, str(tmp_path))
    files = tmp_path.glob("postings/*/*.parquet")
    lexeme_stats = [
        pq.read_metadata(file).row_group(0).column(0).statistics for file in files
    ]
    assert (
        len(lexeme_stats) == 8
        and sum(stats.min <= "ferri" <= stats.max for stats in lexeme_stats) <= 2
    )


@pytest.mark.parametrize("max_writes", [32, 1], ids=["appending", "rewriting"])
def test_incremental_index_update_matches_rebuild_and_is_idempotent(
    spark, store, monkeypatch, max_writes
):
    monkeypatch.setattr("factweave.sources.store.MAX_WRITES", max_writes)
    deletions = [
        ("Alice", ["brief", "runs marathons"]),
        ("Running Club", ["meets weekly"]),
    ]
    request_batch = {
        "create_entities": requests(
            spark, ENTITY_ITEM_SCHEMA, [("Tea House", "place", ["green"])]
        ),
        "add_observations": requests(
            spark, OBSERVATION_ITEM_SCHEMA, [("Alice", ["tea", "tea", "brief"])]
        ),
        "delete_observations": requests(spark, OBSERVATION_ITEM_SCHEMA, deletions),
        "delete_entities": requests(spark, "name string", [("Running Club",)]),
    }
    for _ in range(2):
        ingest_requests(store, request_batch)
        assert sorted(
            collect_rows(
                TextIndex(store).changes(ingesting_versions(store, request_batch))
            )
        ) == [
            ("green", "Tea House", 0, 1),
            ("marathon", "Alice", 1, 0),
            ("meet", "Running Club", 2, 0),
            ("run", "Alice", 1, 0),
            ("tea", "Alice", 1, 3),
            ("week", "Running Club", 2, 0),
        ]
    assert_index_is_current(store)


def test_overlapping_batches_match_single_batch(spark, tmp_path_factory):
    tables = generate_edge_case_tables(seed=6)
    early_requests = [
        row for row in tables["observation_requests"] if row["call_seq"] < 100
    ]
    partial_tables = {
        **tables,
        "observation_requests": [
            r for r in early_requests if r["tool"].startswith("add")
        ],
    }
    partial_dir, full_dir = (
        tuples_to_dicts(tmp_path_factory.mktemp("in"), batch)
        for batch in (partial_tables, tables)
    )
    output_dir = str(tmp_path_factory.mktemp("out"))
    searches.update_postings(spark, partial_dir, output_dir)
    report_df = searches.update_postings(spark, full_dir, output_dir)
    assert_same_rows(
        collect_rows(report_df), collect_rows(searches.update_postings(spark, full_dir))
    )
    assert_index_is_current(GraphStore(spark, output_dir))


def test_index_stays_current_after_late_calls_compaction_and_graph_overwrite(
    spark, graph, sample_dir, tmp_path
):
    store = save_graph(graph, str(tmp_path))
    apply_log(
        store,
        build_call_log(spark, {10: create("Eve"), 30: add("Alice", "hand-made boats")}),
    )
    store.build_index(Analyzer(tokenizer="compounds"))
    deletion = call_body("delete_entities", entityNames=["Alice"])
    for late_calls in ({20: add("Eve", "sails")}, {25: deletion}):
        apply_log(store, build_call_log(spark, late_calls))
        assert_index_is_current(store)
    store.apply(compact_observations(store.load()))
    assert_index_is_current(store)
    store.save(Dataset(spark, sample_dir).graph())
    assert_index_is_current(store)
