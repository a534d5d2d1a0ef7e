from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from factweave.jobs import exchange, quality
from factweave.model import Graph
from factweave.operators.delete import delete_entities, delete_observations
from factweave.operators.ingest import ingest_requests
from factweave.operators.insert import add_observations, create_entities
from factweave.sources import store as stores
from factweave.sources.relational import to_snapshot
from factweave.sources.store import init_graph, load_graph, save_graph
from factweave.sources.tables import TableStore
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.graphs import (
    EDGES,
    ENTITY_ITEM_SCHEMA,
    OBSERVATION_ITEM_SCHEMA,
    collect_edges,
    collect_observations_by_name,
    names,
    requests,
    build_snapshot,
)


@pytest.fixture
def store(graph, tmp_path):
    return save_graph(graph, str(tmp_path / "store"))


def test_init_graph_creates_empty_store_and_preserves_saved_data(
    spark, graph, tmp_path
):
    new_store = init_graph(spark, str(tmp_path))
    assert collect_observations_by_name(new_store.load()) == {}
    new_store.save(graph)
    assert collect_observations_by_name(
        init_graph(spark, str(tmp_path)).load()
    ) == collect_observations_by_name(graph)


def test_failed_write_preserves_previous_version_and_can_be_retried(
    spark, graph, store
):
    failing_df = graph.relations.withColumn("to_name", raise_error(lit("disk full")))
    with pytest.raises(PySparkException, match="disk full"):
        store.save(replace(Graph.empty(spark), relations=failing_df))
    assert collect_observations_by_name(store.load()) == collect_observations_by_name(
        graph
    )
    with pytest.raises(LookupError):
        store.version(2)

    store.save(Graph.empty(spark))
    assert collect_edges(store.load()) == []
    assert collect_edges(load_graph(spark, store.path, version=1)) == sorted(EDGES)


def test_concurrent_commit_of_same_version_is_rejected(graph, store):
    staged_version = store.stage({"entities": graph.entities.limit(0)})
    store.save(graph)
    with pytest.raises(FileExistsError):
        store.publish(staged_version)


def test_change_based_on_stale_version_is_rejected(spark, store):
    change = delete_entities(store.load(), names(spark, "Bob"))
    store.apply(change)
    with pytest.raises(ValueError, match="older version"):
        store.apply(change)


def test_latest_version_is_found_for_any_history_length(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert [store.commit().number for _ in range(20)] == list(range(1, 21))


def test_apply_writes_only_changed_rows(spark, store):
    old_version = store.version()
    add_requests = requests(spark, OBSERVATION_ITEM_SCHEMA, [("Bob", ["x"])])
    new_version = store.apply(add_observations(store.load(), add_requests))
    assert collect_rows(
        store.read("observations", new_version, since=old_version).select("content")
    ) == [("x",)]
    assert new_version.folders["relations"] == old_version.folders["relations"]


def test_tables_are_compacted_once_they_span_too_many_folders(
    spark, store, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_WRITES", 2)
    for observation in ("first", "second"):
        store.apply(delete_entities(store.load(), names(spark, "Alice")))
        create_requests = requests(
            spark, ENTITY_ITEM_SCHEMA, [("Alice", "t", [observation])]
        )
        latest_version = store.apply(create_entities(store.load(), create_requests))
        assert collect_observations_by_name(store.load())["Alice"] == [observation]
    assert (
        len(latest_version.folders["entities"]) == 2
        and latest_version.folders["removed_entities"] == []
    )


def test_overlapping_batches_apply_each_call_exactly_once(spark, store):
    first_call = [("Eve", "t", [])]
    second_call = [("Kim", "t", [])]
    batch = {
        "create_entities": requests(spark, ENTITY_ITEM_SCHEMA, first_call),
        "delete_entities": requests(spark, "name string", [("Eve",)]),
    }
    version = ingest_requests(store, batch)
    assert ingest_requests(store, batch) == version
    ingest_requests(
        store,
        {
            "create_entities": requests(
                spark, ENTITY_ITEM_SCHEMA, first_call, second_call
            )
        },
    )
    assert collect_observations_by_name(store.load()).keys() & {"Eve", "Kim"} == {"Kim"}


def test_copied_rows_can_be_deleted_from_target_store(spark, graph, tmp_path):
    updated_graph = graph.apply(
        create_entities(graph, requests(spark, ENTITY_ITEM_SCHEMA, [("Eve", "t", [])]))
    )
    target_store = save_graph(to_snapshot(updated_graph).named(), str(tmp_path))
    target_store.apply(delete_entities(target_store.load(), names(spark, "Eve")))
    assert collect_observations_by_name(
        target_store.load()
    ) == collect_observations_by_name(graph)


def test_compact_observations_uses_latest_store_version(spark, store, sample_dir):
    store.apply(
        add_observations(
            store.load(),
            requests(spark, OBSERVATION_ITEM_SCHEMA, [("Acme", ["x", "x"])]),
        )
    )
    quality.compact_observations(spark, sample_dir, store.path)
    observations = collect_observations_by_name(store.load())
    assert observations["Acme"] == ["makes red widgets", "100% remote", "x"]
    assert observations["Running Club"] == ["meets weekly"]


def test_init_graph_leaves_existing_store_of_either_layout_unchanged(
    spark, store, sample_dir, tmp_path
):
    id_keyed_store = stores.init_snapshot(spark, str(tmp_path / "by id"))
    id_keyed_store.commit(replace=build_snapshot(spark).tables())
    for existing_store in (store, id_keyed_store):
        old_version = existing_store.version()
        counts_df = exchange.init_graph(spark, sample_dir, existing_store.path).drop(
            "phase"
        )
        assert set(collect_rows(counts_df)) == {
            ("entities", 4),
            ("observations", 6),
            ("relations", 6),
        }
        assert existing_store.version() == old_version
    with pytest.raises(ValueError, match="id-keyed"):
        load_graph(spark, id_keyed_store.path)


def test_stage_rejects_schema_mismatch(spark, store):
    with pytest.raises(ValueError, match="entity_name"):
        store.stage({"observations": build_snapshot(spark).observations})


def test_appended_folders_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("factweave.sources.tables.MERGED_FOLDERS", 2)
    store = TableStore(spark, str(tmp_path), {"log": ["id"]})
    versions = [store.commit(append={"log": spark.range(n, n + 1)}) for n in range(6)]
    assert [len(version.folders["log"]) for version in versions] == [1, 1, 2, 1, 2, 2]
    assert sorted(row.id for row in store.read("log").collect()) == list(range(6))


def test_compact_observations_preserves_ids_and_rewrites_only_duplicated_rows(
    spark, graph, store, sample_dir
):
    old_version = store.version()
    quality.compact_observations(spark, sample_dir, store.path)
    written_df = store.read("observations", since=old_version)
    assert collect_rows(written_df.select("id", "content")) == [(4, "meets weekly")]
    assert sorted(
        row.id for row in to_snapshot(store.load()).observations.collect()
    ) == [*range(5)]
    assert_same_rows(collect_rows(store.load().entities), collect_rows(graph.entities))


def test_merge_keeps_observation_previously_deleted_from_target_entity(
    spark, sample_dir, tmp_path
):
    snapshot = build_snapshot(
        spark, {"Pier": ("t", ["tide", "old"]), "pier!": ("t", ["tide"])}
    )
    store = save_graph(snapshot.named(), str(tmp_path))
    store.apply(
        delete_observations(
            store.load(), requests(spark, OBSERVATION_ITEM_SCHEMA, [("Pier", ["tide"])])
        )
    )
    quality.merge_duplicate_entities(spark, sample_dir, store.path)
    assert collect_observations_by_name(store.load()) == {"Pier": ["old", "tide"]}


def test_normalize_types_preserves_observations_and_relations(
    spark, sample_dir, tmp_path
):
    entities = {"a": ("Place ", ["x", "y"]), "b": ("place", []), "c": ("place", [])}
    edges = [("a", "b", "Next To"), ("a", "b", "next_to"), ("b", "c", "next_to")]
    store = save_graph(build_snapshot(spark, entities, edges).named(), str(tmp_path))
    assert quality.normalize_types(spark, sample_dir, store.path).count() == 3
    graph = store.load()
    assert collect_observations_by_name(graph)["a"] == ["x", "y"]
    relation_types_df = graph.relations.select("id", "relation_type")
    assert sorted(collect_rows(relation_types_df)) == [(0, "next_to"), (2, "next_to")]
    updated_df = graph.entities.filter("updated_at IS NOT NULL")
    assert collect_rows(updated_df.select("id", "entity_type")) == [(1, "place")]
    assert quality.normalize_types(spark, sample_dir, store.path).isEmpty()
