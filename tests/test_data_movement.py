"""Shuffle volume tests on synthetic graphs, with automatic broadcast joins disabled."""

from dataclasses import replace
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql.functions import expr, lit

from factweave.analytics import communities
from factweave.analytics.links import neighbor_links
from factweave.changelog.calls import read_calls
from factweave.changelog.journal import apply_log
from factweave.changelog.replay import replay_calls
from factweave.learning.links import predict_links
from factweave.learning.topics import cluster_entities
from factweave.learning.types import predict_entity_type
from factweave.operators.delete import delete_entities
from factweave.operators.ingest import ingest_requests
from factweave.operators.mentions import entity_mentions
from factweave.operators.read import read_graph, things
from factweave.operators.spelling import similar_entity_names
from factweave.plans.joins import (
    UNFILTERED_BYTES_SETTING,
    apply_with_key_filter,
    narrowed,
    filter_by_keys,
)
from factweave.plans.lineage import materialize
from factweave.search.matching import BROADCAST_BYTES_SETTING, QueryTable
from factweave.search.postings import (
    build_postings,
    join_text_tombstones,
    build_text_tombstones,
)
from factweave.session import configure
from factweave.sources.dataset import Dataset
from factweave.sources.json_answers import export_answers, read_answers
from factweave.sources.relational import export_relational
from factweave.sources.store import save_graph
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import call_body
from tests.support.graphs import (
    RELATION_ITEM_SCHEMA,
    EDGES,
    ENTITIES,
    OBSERVATION_ITEM_SCHEMA,
    add,
    create,
    frame,
    build_call_log,
    requests,
    build_snapshot,
)
from tests.support.traffic import (
    count_shuffled_bytes,
    count_shuffled_rows,
    collect_shuffles,
)

CUTOFF = datetime(2025, 1, 1)
BEFORE_CUTOFF_SQL = "timestamp_ntz'2024-01-01 00:00:00'"
N_UNRELATED_ENTITIES = 3_000


@pytest.fixture(scope="module")
def session(spark):
    shuffle_session = configure(spark.newSession())
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffle_session.conf.set("spark.sql.shuffle.partitions", "2")
    shuffle_session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    shuffle_session.conf.set(UNFILTERED_BYTES_SETTING, "0")
    return shuffle_session


@pytest.fixture(scope="module")
def crowded(session, tmp_path_factory):
    """Return the default test graph padded with many records that no call references."""
    unrelated_entities = {
        f"other {n}": ("t", [f"note {n}"]) for n in range(N_UNRELATED_ENTITIES)
    }
    edges = [*EDGES, *((name, "other 0", "near") for name in unrelated_entities)]
    graph = build_snapshot(session, ENTITIES | unrelated_entities, edges).named()
    return save_graph(graph, str(tmp_path_factory.mktemp("crowded"))).load()


@pytest.fixture(scope="module")
def log(session):
    """Return a log of mixed read and write calls that reference none of the unrelated entities."""
    relation = {"from": "Alice", "to": "Bob", "relationType": "knows"}
    deletion = {"entityName": "Alice", "observations": ["runs marathons"]}
    bodies = [
        create("Eve"),
        add("Alice", "likes green tea"),
        call_body("delete_observations", deletions=[deletion]),
        add("Alice", "runs marathons"),
        call_body("create_relations", relations=[relation, {**relation, "to": "Eve"}]),
        call_body("delete_relations", relations=[relation]),
        call_body("delete_entities", entityNames=["Running Club"]),
        call_body("open_nodes", names=["Alice", "Bob"]),
        call_body("read_graph"),
    ]
    return build_call_log(session, dict(enumerate(bodies, 1)))


def test_type_prediction_avoids_join_explosion_on_common_term(session):
    n = 300
    entities = {
        f"{age} {type_id}": (f"type {type_id}", ["common"])
        for age in ("old", "new")
        for type_id in range(n)
    }
    snapshot = build_snapshot(session, entities)
    created_at = expr(f"if(name LIKE 'old%', {BEFORE_CUTOFF_SQL}, NULL)")
    snapshot = replace(
        snapshot, entities=snapshot.entities.withColumn("created_at", created_at)
    )
    assert (
        count_shuffled_rows(lambda: predict_entity_type(snapshot, CUTOFF)) < n * n / 2
    )


def test_predicted_types_are_independent_of_tile_size(session, sample_dir, monkeypatch):
    snapshot = Dataset(session, sample_dir).snapshot()
    expected = collect_rows(predict_entity_type(snapshot, CUTOFF))
    monkeypatch.setattr("factweave.learning.types.CLUES_PER_TILE", 100)
    monkeypatch.setattr("factweave.learning.types.LABELS_PER_TILE", 3)
    assert_same_rows(collect_rows(predict_entity_type(snapshot, CUTOFF)), expected)


def test_export_answers_does_not_shuffle_shared_text_per_answer(session, tmp_path):
    n_answers = 30
    text = "tide " * 100_000
    path = str(tmp_path / "answers")
    snapshot = build_snapshot(session, {"Pier": ("place", [text])})
    queries_df = frame(
        session, enumerate(["pier"] * n_answers), "query_id bigint, query string"
    )
    assert count_shuffled_bytes(
        lambda: export_answers(snapshot, path, queries_df)
    ) < 10 * len(text)
    assert count_shuffled_rows(lambda: read_answers(session, path)) == 0
    assert read_answers(session, path).count() == 2 * n_answers


def test_export_answers_preserves_observation_positions_across_documents(
    session, tmp_path
):
    entities = {f"pier {n:02}": ("place", ["tide"] * (n % 2)) for n in range(70)}
    entities["pier 30"] = ("place", [f"wave {n}" for n in range(3_500)])
    snapshot = build_snapshot(
        session, entities, [(name, "pier 30", "near") for name in entities]
    )
    export_answers(
        snapshot, str(tmp_path / "answers"), names=entities, compression="gzip"
    )
    answer_df = read_answers(session, str(tmp_path / "answers")).drop(
        "tool", "query_id"
    )
    assert_same_rows(
        collect_rows(answer_df), collect_rows(read_graph(snapshot).numbered_rows())
    )


def test_key_filters_have_no_false_negatives_with_mismatched_key_types(session):
    df = session.range(2_000).selectExpr("nullif(id DIV 2, 5) AS key")
    keys_df = frame(session, [(3,), (3,), (700,), (None,)], "key int")
    assert narrowed(df, keys_df).count() < 200
    assert narrowed(df, keys_df).filter("key IN (3, 700)").count() == 4
    unmatched_df = apply_with_key_filter(
        df, [keys_df], lambda candidates_df: candidates_df.join(keys_df, "key", "anti")
    )
    assert_same_rows(
        collect_rows(unmatched_df), collect_rows(df.join(keys_df, "key", "anti"))
    )


def test_link_prediction_does_not_shuffle_individual_candidates(session, monkeypatch):
    n, limit = 300, 40
    cycle_edges = [(str(node), str((node + 1) % n), "knows") for node in range(n)]
    snapshot = build_snapshot(
        session, {str(node): ("t", []) for node in range(n)}, cycle_edges
    )
    pre_cutoff_df = snapshot.relations.withColumn("created_at", expr(BEFORE_CUTOFF_SQL))
    snapshot = replace(snapshot, relations=pre_cutoff_df)
    labels_df = snapshot.entities.selectExpr("id", "(id - 1) DIV 100 AS label")
    monkeypatch.setattr("factweave.learning.links._best_labels", lambda *_: labels_df)
    assert (
        count_shuffled_rows(lambda: predict_links(snapshot, CUTOFF, limit))
        < 5 * n * limit
    )


def test_index_deletion_does_not_shuffle_unrelated_postings(session, crowded):
    postings_df = build_postings(crowded).withColumn("batch", lit(0))
    change = delete_entities(crowded, requests(session, "name string", [("Alice",)]))

    def apply_tombstones():
        tombstones_df = materialize(
            build_text_tombstones(crowded.removed_by(change), change.batch)
        )
        return join_text_tombstones(postings_df, tombstones_df, "anti")

    assert count_shuffled_rows(apply_tombstones) < N_UNRELATED_ENTITIES
    assert_same_rows(
        collect_rows(apply_tombstones()),
        collect_rows(postings_df.filter("name <> 'Alice'")),
    )


def test_short_queries_are_matched_map_side_even_with_many_long_queries(session):
    limited_session = configure(session.newSession())
    n_texts = 1_000
    limited_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    limited_session.conf.set(BROADCAST_BYTES_SETTING, "300")
    query_strings = ["tide"] * 10 + [f"high tide at pier {n:04}" for n in range(50)]
    queries = QueryTable(
        frame(
            limited_session, enumerate(query_strings), "query_id bigint, query string"
        )
    )
    texts_df = limited_session.range(n_texts).selectExpr(
        "id", "printf('high tide at pier %04d', id) AS text"
    )
    assert (
        count_shuffled_rows(lambda: queries.all_matches(texts_df, lit(True)))
        < 10 * n_texts
    )
    assert queries.all_matches(texts_df, lit(True)).count() == 2 * (10 * n_texts + 50)


def test_louvain_shuffles_links_once_per_pass(session, monkeypatch):
    cliques = [[f"{clique} {member}" for member in range(40)] for clique in range(4)]
    edges = [(*pair, "knows") for clique in cliques for pair in combinations(clique, 2)]
    snapshot = build_snapshot(
        session, {name: ("t", []) for name in sum(cliques, [])}, edges
    )
    links_df = materialize(neighbor_links(snapshot))
    rows_per_pass = []
    best_moves = communities._best_moves

    def measure_best_moves(*args):
        rows_per_pass.append(count_shuffled_rows(lambda: best_moves(*args)))
        return best_moves(*args)

    monkeypatch.setattr(communities, "_best_moves", measure_best_moves)
    communities.louvain_hierarchy(links_df)
    assert max(rows_per_pass) < 1.5 * links_df.count()


def test_communities_are_unchanged_when_hubs_are_sharded(session, monkeypatch):
    cliques = [
        [f"{clique} {member}" for member in range(4 + clique)] for clique in range(3)
    ]
    members = sum(cliques, [])
    edges = [(*pair, "knows") for clique in cliques for pair in combinations(clique, 2)]
    edges += [("hub", name, "knows") for name in members]
    snapshot = build_snapshot(
        session, {name: ("t", []) for name in [*members, "hub"]}, edges
    )
    expected = collect_rows(communities.entity_communities(snapshot))
    monkeypatch.setattr(communities, "LINKS_PER_SHARD", 5)
    assert_same_rows(collect_rows(communities.entity_communities(snapshot)), expected)


def test_apply_log_does_not_shuffle_stored_graph(crowded, log, tmp_path):
    store = save_graph(crowded, str(tmp_path))
    assert count_shuffled_rows(lambda: apply_log(store, log)) < N_UNRELATED_ENTITIES
    observations_df = (
        store.load()
        .observations.filter("entity_name = 'Alice'")
        .select("content", "call_seq")
    )
    assert sorted(collect_rows(observations_df)) == [
        ("likes green tea", 0),
        ("runs marathons", 4),
    ]


def test_names_in_singleton_buckets_are_shuffled_once_per_band(session):
    n, n_bands = 2_000, 23
    entities_df = session.range(n).selectExpr(
        "id", "left(md5(string(id DIV 2 * id)), 8) AS name"
    )
    assert (
        count_shuffled_rows(lambda: similar_entity_names(entities_df)) < 2 * n * n_bands
    )


def test_word_count_partitions_scale_with_observation_size(session, monkeypatch):
    monkeypatch.setattr(
        "factweave.learning.topics.FACT_BYTES_PER_TASK", 100, raising=False
    )
    n = session.sparkContext.defaultParallelism + 5
    entities = {f"pier {k}": ("t", [f"tide wave{k}".ljust(100)]) for k in range(n)}
    shuffles = collect_shuffles(
        lambda: cluster_entities(build_snapshot(session, entities), n_topics=2)
    )
    assert [shuffle.rows for shuffle in shuffles if shuffle.partitions == n] == [
        2 * n,
        2 * n,
    ]


def test_composite_key_filter_prunes_common_lexeme_postings_before_shuffle(
    session, crowded
):
    postings_df = build_postings(crowded)
    keys_df = frame(session, [("note", "other 7")], "lexeme string, name string")
    assert (
        count_shuffled_rows(lambda: filter_by_keys(postings_df, keys_df))
        < N_UNRELATED_ENTITIES / 10
    )
    assert filter_by_keys(postings_df, keys_df).count() == 1


def test_read_calls_shuffles_bodies_only_for_duplicate_calls(session):
    n, text_length = 100, 2_000
    unique_df = build_call_log(
        session, {k: add("Alice", str(k).ljust(text_length)) for k in range(n)}
    )
    log_df = materialize(unique_df.union(unique_df.filter("call_seq < 3")))
    assert count_shuffled_bytes(lambda: read_calls(log_df)) < n * text_length / 4
    assert sorted(call.call_seq for call in read_calls(log_df).collect()) == list(
        range(n)
    )


def test_applying_change_does_not_shuffle_unaffected_rows(crowded, log):
    change = replay_calls(crowded, read_calls(log)).materialized()
    assert (
        count_shuffled_rows(lambda: things(crowded.apply(change)))
        < N_UNRELATED_ENTITIES
    )
    assert things(crowded.apply(change)).count() == 3 * N_UNRELATED_ENTITIES + 13


def test_tokens_that_do_not_start_an_entity_name_are_not_shuffled(session):
    n_observations, n_words = 100, 50
    observations = [
        " ".join(f"w{n}x{k}" for k in range(n_words)) + " Bob"
        for n in range(n_observations)
    ]
    snapshot = build_snapshot(session, {"Alice": ("t", observations), "Bob": ("t", [])})
    assert (
        count_shuffled_rows(lambda: entity_mentions(snapshot))
        < n_observations * n_words / 2
    )
    assert collect_rows(entity_mentions(snapshot)) == [
        ("Alice", "Bob", n_observations, False)
    ]


def test_ingest_deduplicates_against_store_without_shuffling_it(
    session, crowded, tmp_path
):
    store = save_graph(crowded, str(tmp_path))
    request_batch = {
        "add_observations": requests(
            session, OBSERVATION_ITEM_SCHEMA, [("Alice", ["runs marathons", "sails"])]
        ),
        "create_relations": requests(
            session, RELATION_ITEM_SCHEMA, [EDGES[0], ("Bob", "Alice", "knows")]
        ),
    }
    assert (
        count_shuffled_rows(lambda: ingest_requests(store, request_batch))
        < N_UNRELATED_ENTITIES
    )
    assert things(store.load()).count() == things(crowded).count() + 2


def test_relational_export_shuffles_names_once_and_excludes_text_from_audit(
    session, tmp_path
):
    n, text_length = 200, 2_000
    entities = {"n" * text_length: ("t", [str(k).ljust(text_length) for k in range(n)])}
    graph = save_graph(
        build_snapshot(session, entities).named(), str(tmp_path / "store")
    ).load()
    assert (
        count_shuffled_bytes(lambda: export_relational(graph, str(tmp_path / "out")))
        < 3.5 * n * text_length
    )
