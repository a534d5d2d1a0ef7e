from unittest.mock import Mock

from factweave.model import Graph
from factweave.operators import creation_failures
from factweave.operators.delete import (
    delete_entities,
    delete_observations,
    delete_relations,
)
from factweave.operators.insert import (
    add_observations,
    create_entities,
    create_relations,
)
from tests.support.compare import collect_rows
from tests.support.graphs import (
    CALLED_AT,
    RELATION_ITEM_SCHEMA,
    EDGES,
    ENTITY_ITEM_SCHEMA,
    OBSERVATION_ITEM_SCHEMA,
    collect_edges,
    collect_observations_by_name,
    names,
    requests,
)


def collect_failed_calls(change):
    return sorted(collect_rows(change.reports["failed_calls"].drop("tool")))


def test_create_entities_keeps_first_item_per_name_and_skips_existing(spark, graph):
    items = [("Alice", "robot", ["x"]), ("Eve", "a", ["p", "p"]), ("Eve", "b", ["q"])]
    change = create_entities(
        graph, requests(spark, ENTITY_ITEM_SCHEMA, items, [("alice", "", [])])
    )
    created_df = change.added["entities"].select("name", "entity_type", "created_at")
    assert sorted(collect_rows(created_df)) == [
        ("Eve", "a", CALLED_AT),
        ("alice", "", CALLED_AT),
    ]
    observations = collect_observations_by_name(graph.apply(change))
    assert observations == {
        **collect_observations_by_name(graph),
        "Eve": ["p", "p"],
        "alice": [],
    }


def test_null_value_fails_call_only_for_new_entities(spark, graph):
    calls = [
        [("Eve", "a", []), ("Zed", None, [])],
        [("Alice", None, None), ("Kim", "a", [])],
    ]
    change = create_entities(graph, requests(spark, ENTITY_ITEM_SCHEMA, *calls))
    assert collect_rows(change.result.select("name")) == [("Kim",)]
    assert collect_failed_calls(change) == [(1, 1, "null_value in entity_type")]


def test_creation_failure_cascades_to_dependent_calls(spark, graph):
    dependent_calls = [
        [(f"n{i}", "t", [None]), (f"n{i + 1}", "t", [])] for i in range(5)
    ]
    change = create_entities(
        graph, requests(spark, ENTITY_ITEM_SCHEMA, *dependent_calls)
    )
    assert [call_seq for call_seq, _, _ in collect_failed_calls(change)] == [
        1,
        2,
        3,
        4,
        5,
    ]
    seeded_change = create_entities(
        graph, requests(spark, ENTITY_ITEM_SCHEMA, [("n0", "t", [])], *dependent_calls)
    )
    assert (
        collect_failed_calls(seeded_change) == [] and seeded_change.result.count() == 6
    )


def test_create_relations_deduplicates_and_requires_existing_endpoints(spark, graph):
    self_loop = ("Bob", "Bob", "knows")
    calls = [
        [self_loop, ("Bob", "Alice", None)],
        [("Alice", "Ghost", None), ("Alice", "Bob", "knows"), self_loop, self_loop],
    ]
    change = create_relations(graph, requests(spark, RELATION_ITEM_SCHEMA, *calls))
    statuses = [
        row.status for row in change.result.orderBy("call_seq", "item_ord").collect()
    ]
    assert statuses == ["failed", "failed", "skipped", "exists", "created", "exists"]
    assert collect_rows(change.reports["skipped_relations"]) == [
        (2, 0, "Alice", "Ghost", None)
    ]
    assert collect_edges(graph.apply(change)) == sorted([*EDGES, self_loop])


def test_add_observations_deduplicates_across_but_not_within_items(spark, graph):
    items = [("Bob", ["x", "x"]), ("Bob", ["x", "y"]), ("Alice", ["likes green tea"])]
    change = add_observations(graph, requests(spark, OBSERVATION_ITEM_SCHEMA, items))
    result_rows = change.result.orderBy("item_ord").collect()
    assert [row.added for row in result_rows] == [["x", "x"], ["y"], []]
    assert collect_observations_by_name(graph.apply(change))["Bob"] == ["x", "x", "y"]


def test_add_observations_to_unknown_entity_fails_entire_call(spark, graph):
    change = add_observations(
        graph, requests(spark, OBSERVATION_ITEM_SCHEMA, [("Bob", ["x"]), ("Ghost", [])])
    )
    assert collect_failed_calls(change) == [(1, 1, "Entity with name Ghost not found")]
    assert collect_observations_by_name(graph.apply(change))["Bob"] == []


def test_delete_observations_removes_all_copies_and_allows_reinsert(spark, graph):
    items = [("Running Club", ["meets weekly"]), ("Alice", ["runs marathons"])]
    delete_requests = requests(
        spark, OBSERVATION_ITEM_SCHEMA, [*items, ("Ghost", None)]
    )
    after_delete = graph.apply(delete_observations(graph, delete_requests))
    observations = collect_observations_by_name(
        after_delete.apply(
            add_observations(
                after_delete, requests(spark, OBSERVATION_ITEM_SCHEMA, items)
            )
        )
    )
    assert observations["Running Club"] == ["meets weekly"]
    assert observations["Alice"] == ["likes green tea", "runs marathons"]


def test_delete_relations_matches_exact_triple(spark, graph):
    items = [
        ("Alice", "Bob", "knows"),
        ("Acme", "Alice", "works_at"),
        ("Alice", "Bob", None),
    ]
    after_delete = graph.apply(
        delete_relations(graph, requests(spark, RELATION_ITEM_SCHEMA, items))
    )
    assert collect_edges(after_delete) == sorted(set(EDGES) - {items[0]})


def test_recreated_entity_has_no_stale_observations_or_relations(spark, graph):
    after_delete = graph.apply(
        delete_entities(graph, names(spark, "Alice", "Ghost", None))
    )
    create_requests = requests(spark, ENTITY_ITEM_SCHEMA, [("Alice", "t", ["new"])])
    after_recreate = after_delete.apply(create_entities(after_delete, create_requests))
    assert collect_observations_by_name(after_recreate)["Alice"] == ["new"]
    assert collect_edges(after_recreate) == sorted(
        edge for edge in EDGES if "Alice" not in edge
    )


def test_long_failure_cascade_resolves_in_few_passes(large_scale_spark, monkeypatch):
    spark = large_scale_spark
    materialize_spy = Mock(wraps=creation_failures.materialize)
    monkeypatch.setattr(creation_failures, "materialize", materialize_spy)
    # Each call's item with a null type would be skipped if the previous call had created that entity.
    calls = [[(f"n{n}", None, []), (f"n{n + 1}", "t", [])] for n in range(210)]
    calls.insert(200, [("n200", "t", [])])
    change = create_entities(
        Graph.empty(spark), requests(spark, ENTITY_ITEM_SCHEMA, *calls)
    )
    assert [call_seq for call_seq, *_ in collect_failed_calls(change)] == list(
        range(1, 201)
    )
    assert change.result.count() == 11
    assert materialize_spy.call_count < 8
