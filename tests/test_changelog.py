import pytest
from factweave.changelog.calls import decode_calls
from factweave.changelog.journal import apply_log
from factweave.changelog.replay import replay_calls
from factweave.functions.times import is_before
from factweave.operators.insert import create_entities, create_relations
from factweave.sources.dataset import Dataset
from factweave.sources.store import save_graph
from tests.support.compare import executed_plan, collect_rows
from tests.support.datasets import MALFORMED_BODIES, call_body
from tests.support.graphs import (
    CALLED_AT,
    ENTITY_ITEM_SCHEMA,
    add,
    create,
    collect_observations_by_name,
    build_call_log,
    requests,
)
from tests.support.sequential import decode

# Synthetic requests covering edge cases of strict JSON parsing.
EDGE_CASE_BODIES = [
    '{"method":"initialize"}]',
    '{"method":"initialize"},"1"]',
    '{"method":"initialize"},{"method":"initialize"}',
    '{"method":"initialize",}',
    '{"method":"initialize","id":NaN}',
    '{"method":"initialize","id":01}',
    '{"method":"initialize"/* hello */}',
    '{"method":"initialize","note":"raw\nbreak"}',
    '\ufeff{"method":"initialize"}',
    ' \r\n{"method":\t"initi\\u0061lize","id":1e400} ',
    '{"method":"ping","method":"initialize"}',
    '{"Method":"initialize"}',
    '{"method":["initialize"]}',
    '{"method":"tools/call","params":{"name":"read_graph","arguments":7}}',
    '{"method":"tools/call","params":{"name":"open_nodes","arguments":{"names":1,"names":["a"]}}}',
    '{"method":"tools/call","params":{"name":"open_nodes","arguments":{"names":["a"],"names":1}}}',
    call_body("open_nodes", names='["a"]'),
    call_body("open_nodes", names=[["a"]]),
    call_body("open_nodes", names=[], extra=None),
    call_body("search_nodes", query=True),
    call_body("create_entities", entities=[{"name": "a", "entityType": "t"}]),
    call_body(
        "create_entities",
        entities=[{"name": "a", "entitytype": "t", "observations": []}],
    ),
    call_body(
        "add_observations", observations=[{"entityName": "a", "contents": ["b", None]}]
    ),
    call_body(
        "create_relations", relations=[{"from": "a", "to": "b", "relationType": {}}]
    ),
    call_body(
        "create_relations",
        relations=[{"from": "a", "to": "b", "relationType": "", "w": 1}],
    ),
]


@pytest.fixture
def store(graph, tmp_path):
    return save_graph(graph, str(tmp_path))


def test_decoding_is_strict(spark):
    bodies = MALFORMED_BODIES + EDGE_CASE_BODIES
    calls = decode_calls(build_call_log(spark, dict(enumerate(bodies)))).collect()
    assert {bodies[call.call_seq]: (call.status, call.tool) for call in calls} == {
        body: decode(body)[:2] for body in bodies
    }


def test_apply_log_is_idempotent_and_preserves_error_reports(spark, store):
    log_df = build_call_log(spark, {1: add("Ghost", "x"), 2: "{", 3: add("Bob", "x")})
    version = apply_log(store, log_df)
    assert apply_log(store, log_df) == version
    assert collect_rows(store.read("rejected_calls")) == [
        (2, CALLED_AT, "bad_json", "{")
    ]
    assert collect_rows(store.read("failed_calls").select("call_seq", "reason")) == [
        (1, "Entity with name Ghost not found")
    ]
    assert (
        store.load().observations.filter("content = 'x'").first().created_at
        == CALLED_AT
    )


def test_late_call_is_replayed_in_order_and_resolves_failed_call(spark, store):
    apply_log(store, build_call_log(spark, {10: add("Bob", "early")}))
    apply_log(store, build_call_log(spark, {30: add("Eve", "second")}))
    assert store.read("failed_calls").count() == 1
    apply_log(store, build_call_log(spark, {40: call_body("read_graph")}))
    latest_version = apply_log(
        store, build_call_log(spark, {20: create("Eve"), 25: add("Eve", "first")})
    )
    observations = collect_observations_by_name(store.load())
    assert (observations["Bob"], observations["Eve"]) == (
        ["early"],
        ["first", "second"],
    )
    assert store.read("failed_calls").isEmpty()
    assert latest_version.notes["cause"]["first_seq"] == 20


def test_late_call_preserves_changes_from_other_jobs(spark, store):
    apply_log(store, build_call_log(spark, {30: add("Bob", "on time")}))
    store.apply(
        create_entities(
            store.load(), requests(spark, ENTITY_ITEM_SCHEMA, [("Kim", "t", [])])
        )
    )
    apply_log(store, build_call_log(spark, {20: add("Bob", "late")}))
    observations = collect_observations_by_name(store.load())
    assert (observations["Kim"], observations["Bob"]) == ([], ["on time", "late"])


def test_time_filter_is_pushed_down_to_scan(spark, sample_dir):
    filtered_df = (
        Dataset(spark, sample_dir)
        .table("call_log")
        .filter(is_before("called_at", CALLED_AT))
    )
    assert "LessThan(called_at" in executed_plan(filtered_df)
