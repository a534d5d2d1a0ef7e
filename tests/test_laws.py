"""Properties that must hold across graph operations."""

import pytest

from factweave import (
    Dataset,
    open_nodes,
    read_graph,
    save_graph,
    search_nodes,
    to_snapshot,
)
from factweave.changelog.journal import apply_log
from factweave.operators.audit import audit_graph
from factweave.operators.ingest import OPERATORS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import generate_edge_case_tables, tuples_to_dicts


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return Dataset(
        spark,
        tuples_to_dicts(
            tmp_path_factory.mktemp("laws"), generate_edge_case_tables(seed=5)
        ),
    )


@pytest.fixture
def store(data, tmp_path):
    return save_graph(data.snapshot().named(), str(tmp_path))


def test_open_all_nodes_and_empty_search_match_read_graph(data, store):
    graph = store.load()
    expected = collect_rows(read_graph(data.snapshot()).rows())
    assert_same_rows(collect_rows(open_nodes(graph, graph.entities).rows()), expected)
    assert_same_rows(collect_rows(search_nodes(graph, "").rows()), expected)


@pytest.mark.parametrize("tool", ["add_observations", "create_relations"])
def test_insert_is_idempotent(data, store, tool):
    first_change = OPERATORS[tool](store.load(), data.requests(tool))
    store.apply(first_change)
    second_change = OPERATORS[tool](store.load(), data.requests(tool))
    assert not any(df.isEmpty() for df in first_change.added.values())
    assert all(df.isEmpty() for df in second_change.added.values())


def test_replayed_graph_satisfies_constraints(data, store):
    apply_log(store, data.table("call_log"))
    violations_df = audit_graph(to_snapshot(store.load())).filter("violations > 0")
    assert {row.rule for row in violations_df.collect()} <= {"repeated_fact", "undated"}
