from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr, lit, when

from factweave.functions.times import is_before
from factweave.learning.topics import cluster_entities
from factweave.learning.types import predict_entity_type, predict_relation_type
from factweave.sources.dataset import Dataset
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.graphs import build_snapshot

CUTOFF = datetime(2025, 1, 1)

parametrize_classifiers = pytest.mark.parametrize(
    ("predict", "table", "label"),
    [
        (predict_entity_type, "entities", "entity_type"),
        (predict_relation_type, "relations", "relation_type"),
    ],
)


@pytest.fixture(scope="module")
def snapshot(spark, sample_dir):
    return Dataset(spark, sample_dir).snapshot()


def replace_labels(snapshot, table, label, value):
    return replace(
        snapshot, **{table: getattr(snapshot, table).withColumn(label, value)}
    )


@parametrize_classifiers
def test_held_out_labels_do_not_leak_into_predictions(snapshot, predict, table, label):
    masked_label = when(is_before("created_at", CUTOFF), col(label)).otherwise("hidden")
    assert_same_rows(
        collect_rows(
            predict(replace_labels(snapshot, table, label, masked_label), CUTOFF).drop(
                "actual_type"
            )
        ),
        collect_rows(predict(snapshot, CUTOFF).drop("actual_type")),
    )


@parametrize_classifiers
def test_handles_empty_or_single_class_training_set(snapshot, predict, table, label):
    def collect_distinct_predictions(graph, cutoff):
        return set(
            collect_rows(predict(graph, cutoff).select("predicted_type", "confidence"))
        )

    assert collect_distinct_predictions(snapshot, datetime(1990, 1, 1)) == {
        (None, None)
    }
    assert collect_distinct_predictions(
        replace_labels(snapshot, table, label, lit("only")), CUTOFF
    ) == {("only", 1.0)}


def test_topic_terms_come_from_their_own_cluster(spark):
    text_by_theme = {
        "sea": "the tide and the sail",
        "land": "a plough",
        "mute": "of the",
    }
    entities = {
        f"{theme} {n}": ("t", [text_by_theme[theme]] * n)
        for theme in text_by_theme
        for n in (1, 2, 3)
    }
    assignments_df, topics_df = cluster_entities(
        build_snapshot(spark, entities), n_topics=2
    )
    assert assignments_df.count() == 6
    assert sorted(collect_rows(topics_df.drop("topic"))) == [
        (3, ("plough",)),
        (3, ("sail", "tide")),
    ]


def test_rarest_of_many_types_can_be_predicted(spark):
    class_sizes = {type_id: 3 if type_id < 39 else 2 for type_id in range(40)}
    entities = {
        f"{'old' if n else 'new'} {type_id}x{n}": (
            f"type {type_id}",
            [f"sign{type_id} mark{type_id}"],
        )
        for type_id, size in class_sizes.items()
        for n in range(size)
    }
    created_at = expr("if(name LIKE 'old%', timestamp_ntz'2024-01-01 00:00:00', NULL)")
    graph = replace_labels(
        build_snapshot(spark, entities), "entities", "created_at", created_at
    )
    predictions_df = predict_entity_type(graph, CUTOFF).select(
        "actual_type", "predicted_type"
    )
    assert dict(collect_rows(predictions_df)) == {
        f"type {type_id}": f"type {type_id}" for type_id in class_sizes
    }
