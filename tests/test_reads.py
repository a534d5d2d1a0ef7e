import pytest

from factweave.operators.read import (
    collect_observations,
    entity_observations,
    open_nodes,
    read_graph,
)
from factweave.search.matching import QueryTable
from factweave.search.nodes import search_hits, search_many, search_nodes
from tests.support.compare import collect_rows
from tests.support.graphs import EDGES, ENTITIES, frame, build_snapshot

SEARCH_CASES = {
    "PERS": {"Alice", "Bob"},
    "persons": set(),
    "knows": set(),
    "runs": {"Alice", "Running Club"},
    "tea the green": {"Alice"},
    "marathons tea": set(),
    "the": set(),
    "A_me": {"Acme"},
    "\\%": {"Acme"},
    "B\\ob": {"Bob"},
    "": set(ENTITIES),
    None: set(),
}


def test_read_graph_sorts_rows_and_preserves_observation_order(graph):
    view = read_graph(graph)
    expected = [
        (name, 0, entity_type, tuple(observations))
        for name, (entity_type, observations) in sorted(ENTITIES.items())
    ]
    assert collect_rows(view.entities()) == expected
    assert collect_rows(view.relations()) == sorted(EDGES)


def test_names_sort_by_code_point_unless_collation_is_given(spark):
    view = read_graph(
        build_snapshot(spark, dict.fromkeys(["b", "É", "A", "Z"], ("t", [])))
    )
    assert [row.name for row in view.entities().collect()] == ["A", "Z", "b", "É"]
    assert [row.name for row in view.entities("en_USA").collect()] == [
        "A",
        "b",
        "É",
        "Z",
    ]


def test_long_observation_lists_are_paginated(large_scale_spark):
    snapshot = build_snapshot(
        large_scale_spark, {"hub": ("t", list("abcdefg")), "bare": ("t", [])}
    )
    pages_df = collect_observations(snapshot, page_size=3).selectExpr(
        "name", "page", "observations"
    )
    assert sorted(
        (name, page, "".join(observations))
        for name, page, observations in pages_df.collect()
    ) == [
        ("bare", 0, ""),
        ("hub", 0, "abc"),
        ("hub", 1, "def"),
        ("hub", 2, "g"),
    ]


def test_open_nodes_ignores_unknown_and_duplicate_names_and_excludes_neighbors(graph):
    view = open_nodes(graph, ["Bob", "Alice", "Bob", "Ghost"])
    assert [row.name for row in view.entities().collect()] == ["Alice", "Bob"]
    assert [row.relation_type for row in view.relations().collect()] == [
        "knows",
        "mentors",
    ]


def test_no_match_returns_empty_graph_with_same_schema(graph):
    for view in (open_nodes(graph, []), search_nodes(graph, "zzz")):
        assert view.rows().dtypes == read_graph(graph).rows().dtypes
        assert view.rows().isEmpty()


def test_search_hit_includes_all_observations_and_self_loop(graph):
    view = search_nodes(graph, "widget")
    assert view.entities().first().observations == ENTITIES["Acme"][1]
    assert collect_rows(view.relations()) == [("Acme", "Acme", "owns")]


@pytest.mark.parametrize("query", SEARCH_CASES)
def test_single_search(graph, query):
    assert {row.name for row in search_hits(graph, query).collect()} == SEARCH_CASES[
        query
    ]


def test_batch_search_matches_single_searches(spark, graph):
    queries = QueryTable(
        frame(spark, enumerate(SEARCH_CASES), "query_id bigint, query string")
    )
    expected = [
        (query_id, name)
        for query_id, hits in enumerate(SEARCH_CASES.values())
        for name in sorted(hits)
    ]
    assert (
        sorted(collect_rows(search_many(graph, queries).select("query_id", "name")))
        == expected
    )


def test_entity_observations_are_sorted_by_name_then_oldest_first(graph):
    observations = (
        entity_observations(graph, ["Alice", "Acme"]).select("content").collect()
    )
    assert [row.content for row in observations] == ENTITIES["Acme"][1] + ENTITIES[
        "Alice"
    ][1]
