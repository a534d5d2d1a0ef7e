import json
from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from factweave.changelog.journal import apply_log
from factweave.model import Graph, Snapshot, to_ddl
from factweave.operators.read import compare_graphs, read_graph
from factweave.session import configure
from factweave.sources.database import URL_SETTING, Database
from factweave.sources.dataset import Dataset
from factweave.sources.json_documents import (
    Documents,
    export_json,
    import_json,
    merge_documents,
    read_lines,
    restore_json,
)
from factweave.sources.relational import export_relational
from factweave.sources.store import save_graph
from factweave.sources.tables import TableStore
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import generate_edge_case_tables, call_body
from tests.support.graphs import (
    add,
    create,
    collect_observations_by_name,
    frame,
    build_call_log,
    build_snapshot,
)


def test_read_lines_preserves_order_across_files_and_splits(spark, tmp_path):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    lines = [f"line {number}" for number in range(300, 0, -1)]
    (tmp_path / "b.json").write_text("\n".join(lines[40:]))
    (tmp_path / "a.json").write_text("\n".join(lines[:40]))
    assert sorted(collect_rows(read_lines(session, str(tmp_path)))) == list(
        enumerate(lines, 1)
    )


def test_import_json_quarantines_invalid_documents_and_is_idempotent(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    dumps = sorted(tables["graph_dumps"], key=lambda row: row["doc_seq"])
    (tmp_path / "dump.json").write_text(
        "".join(f"{row['body'] or ''}\n" for row in dumps)
    )
    expected = brute_force.build_imported_graph(tables).rows()
    audit = list(brute_force.audit_graph_dumps(tables))
    for _ in range(2):
        store = import_json(spark, str(tmp_path / "dump.json"), str(tmp_path / "store"))
        assert_same_rows(collect_rows(read_graph(store.load()).rows()), expected)
        reasons = sorted(
            row.reason for row in store.read("rejected_documents").collect()
        )
        assert reasons == ["bad_json"] * 3 + ["bad_shape"] * 3
        assert store.read("skipped_document_relations").count() == sum(
            row[5] or 0 for row in audit
        )


def test_merge_documents_is_idempotent(spark, sample_dir, tmp_path):
    documents = Documents.parse(Dataset(spark, sample_dir).table("graph_dumps"))
    empty_graph = Graph.empty(spark)
    merged_once = save_graph(
        empty_graph.apply(merge_documents(empty_graph, documents)), str(tmp_path)
    ).load()
    merged_twice = merged_once.apply(merge_documents(merged_once, documents))
    assert compare_graphs(merged_once, merged_twice, ("once", "twice")).isEmpty()


def test_export_uses_public_field_names_and_paginates_long_observation_lists(
    spark, tmp_path
):
    observations = [f'fact "{number % 7000}"\n' for number in range(40_000)]
    snapshot = build_snapshot(
        spark, {"hub": ("t", observations), "": ("", [])}, [("hub", "", "to")]
    )
    export_json(snapshot, str(tmp_path / "out"))
    lines = (
        line
        for file in tmp_path.glob("out/*.json")
        for line in file.read_text().splitlines()
    )
    first_doc, second_doc = sorted(
        map(json.loads, lines), key=lambda document: document["seq"]
    )
    assert first_doc["entities"][0] == {
        "name": "",
        "entityType": "",
        "observations": [],
    }
    assert second_doc["entities"][-1]["observations"] == observations[-1000:]
    assert second_doc["relations"] == [{"from": "hub", "to": "", "relationType": "to"}]

    imported = import_json(spark, str(tmp_path / "out"), str(tmp_path / "store")).load()
    for graph in (restore_json(spark, str(tmp_path / "out")), imported):
        pages = read_graph(graph).entities().collect()
        assert [
            content for page in pages for content in page.observations
        ] == observations


def test_tables_with_constraint_violations_are_not_published(spark, graph, tmp_path):
    invalid_graph = replace(graph, entities=graph.entities.filter("name <> 'Bob'"))
    with pytest.raises(ValueError, match="'null_reference': 3"):
        export_relational(invalid_graph, str(tmp_path))
    assert not TableStore(spark, str(tmp_path)).exists()


def test_rerun_completes_partial_database_load(spark):
    snapshot = build_snapshot(spark)
    database = Database.configured(spark)
    database.write(replace(snapshot, entities=snapshot.entities.filter("id <= 2")))
    database.write(snapshot)
    assert collect_observations_by_name(
        database.read()
    ) == collect_observations_by_name(snapshot)
    assert (
        spark.read.jdbc(database.url, "observations").count()
        == snapshot.observations.count()
    )
    assert not Path("derby.log").exists()


def test_database_url_is_configurable(spark):
    session = spark.newSession()
    session.conf.set(URL_SETTING, "jdbc:derby:memory:elsewhere")
    assert Database.configured(session).url == "jdbc:derby:memory:elsewhere"


def test_database_enforces_unique_and_foreign_key_constraints(spark):
    database = Database.configured(spark, connections=2)
    database.write(
        build_snapshot(spark, {"a": ("t", []), "a ": ("t", [])}, [("a", "a", "is")])
    )
    for table, row in [
        ("entities", (1, "same id", "t")),
        ("entities", (3, "a", "t")),
        ("observations", (1, 99, "no owner")),
        ("relations", (1, 1, 1, "is")),
        ("relations", (1, 1, 99, "no target")),
    ]:
        invalid_df = frame(spark, [row], to_ddl(Snapshot.SCHEMAS[table]))
        with pytest.raises(Py4JJavaError, match="constraint"):
            invalid_df.write.jdbc(database.url, table, "append")


def test_sync_resumes_after_failure_and_preserves_ids(
    spark, graph, tmp_path, monkeypatch
):
    database = Database.configured(spark, connections=2)
    store = save_graph(graph, str(tmp_path))
    database.sync(graph)
    deletion = call_body("delete_entities", entityNames=["Alice"])
    bodies = {
        1: deletion,
        2: create("Alice"),
        4: add("Alice", "b"),
        5: add("Alice", "c"),
    }
    apply_log(store, build_call_log(spark, bodies))
    original_insert = Database._insert

    def insert_partially_and_fail(self, table, df):
        original_insert(
            self, table, df.filter("content = 'c'") if table == "observations" else df
        )
        if table == "observations":
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Database, "_insert", insert_partially_and_fail)
        database.sync(store.load())
    apply_log(store, build_call_log(spark, {3: add("Alice", "a")}))
    database.sync(store.load())
    synced = database.read(with_origins=True).named()
    assert collect_observations_by_name(synced) == collect_observations_by_name(
        store.load()
    )
    new_observations_df = synced.observations.filter("entity_name = 'Alice'").select(
        "content", "id"
    )
    assert dict(collect_rows(new_observations_df)) == {"b": 6, "c": 7, "a": 8}
