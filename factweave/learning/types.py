"""Type prediction for newer entities and edges, trained on the older ones."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    ln,
    log,
    lower,
    regexp_replace,
    sort_array,
    struct,
    trim,
    xxhash64,
)

from factweave.analytics.links import valid_edges, typed_edges
from factweave.functions.lists import ordered_list
from factweave.functions.text import word_tokens
from factweave.functions.times import is_before
from factweave.model import Snapshot
from factweave.plans.joins import lookup, union_all
from factweave.plans.lineage import materialize
from factweave.plans.ordering import assign_ids
from factweave.plans.parallelism import task_count

CLUES_PER_TILE = 1 << 19
LABELS_PER_TILE = 1 << 13

_SMOOTHING = 0.1
# Log terms are summed in fixed point at this scale so that equally likely types tie exactly.
_SCALE = 1e12

_ENDPOINT_TYPES = ["from_type", "to_type"]
# Backoff contexts for an edge, from most to least specific. NULL is a wildcard for any type.
_CONTEXTS = """posexplode(array(
    array(from_type, to_type), array(NULL, to_type), array(from_type, NULL), array(NULL, NULL)
)) AS (vagueness, context)"""


def _is_known(cutoff: datetime) -> Column:
    return is_before("created_at", cutoff).eqNullSafe(True)


def predict_entity_type(snapshot: Snapshot, cutoff: datetime) -> DataFrame:
    """Return a ``predicted_type`` for each entity not known to be older than ``cutoff``.

    Trains a naive Bayes classifier on all types of the older entities, using name tokens, fact
    tokens and edge types as features. The model is a table of counts and is scored in tiles. Each
    entity is scored against the types it shares a feature with, falling back to the most frequent
    type if there are none.
    """
    label = lower(trim("entity_type"))
    is_known = _is_known(cutoff)
    entities = snapshot.entities.select(
        "id", "name", label.alias("label"), is_known.alias("known")
    )
    features = materialize(
        lookup(_extract_entity_features(snapshot), entities.drop("name"), "id")
    )
    priors = materialize(
        entities.filter("known").groupBy("label").agg(count("*").alias("prior"))
    )
    majority_label, majority_share = priors.selectExpr(
        "min_by(label, (-prior, label))", "max(prior) / sum(prior)"
    ).first()
    return (
        entities.filter("NOT known")
        .join(_predict_labels(features, priors), "id", "left")
        .select(
            "name",
            col("label").alias("actual_type"),
            coalesce("guess", lit(majority_label)).alias("predicted_type"),
            coalesce("chance", lit(majority_share)).alias("confidence"),
        )
    )


def _predict_labels(features: DataFrame, priors: DataFrame) -> DataFrame:
    """Predict a label (``guess``) and its probability (``chance``) for each held-out ``id``.

    Entities that share no feature with any label are omitted.

    The number of free-text types grows with the graph, and a common word links an entity to most of
    them, so entity-label pairs are never materialized as rows. Each tile scores a partition of
    entities (``block``) against a shard of labels (``shelf``) and emits only each entity's best
    label and the summed odds of its candidate labels.
    """
    counts = materialize(features.filter("known").groupBy("label", "clue").count())
    vocabulary = materialize(counts.select("clue").distinct())
    unseen_log_prob = log(
        _SMOOTHING / (F.sum("count") + _SMOOTHING * vocabulary.count())
    )
    labels = (
        counts.groupBy("label")
        .agg(unseen_log_prob.alias("unseen"))
        .join(priors, "label")
    )
    labels = assign_ids(labels, ["label"], "number", start=0).selectExpr(
        "*",
        f"number DIV {LABELS_PER_TILE} AS shelf",
        f"int(number % {LABELS_PER_TILE}) AS slot",
    )
    held_out = features.filter("NOT known").select("id", "clue")
    test_features = materialize(lookup(held_out, vocabulary, "clue", "semi"))
    odds_sql = "aggregate(tiles, 0D, (sum, tile) -> sum + tile.odds * exp(tiles[0].loss - tile.loss))"
    predictions = (
        _score_tiles(test_features, counts, labels)
        .groupBy("id")
        .agg(sort_array(collect_list(struct("loss", "number", "odds"))).alias("tiles"))
        .selectExpr("id", "tiles[0].number AS number", f"1 / {odds_sql} AS chance")
    )
    return lookup(predictions, labels.selectExpr("number", "label AS guess"), "number")


def _score_tiles(
    test_features: DataFrame, counts: DataFrame, labels: DataFrame
) -> DataFrame:
    """Score each entity ``id`` against each label shard (``shelf``).

    Returns the best label's ``number`` and ``loss`` (negative log-likelihood), and the summed
    ``odds`` of all candidate labels relative to the best. Every feature is first scored as unseen
    for the label; features seen in training then add their log-likelihood gain over that baseline.
    """

    def score_tile(features: pa.Table, model: pa.Table) -> pa.Table:
        [label_shard] = model["labels"].drop_null()
        label_ids, log_priors, unseen_log_probs = (
            field.to_numpy() for field in label_shard.values.flatten()
        )
        model = model.drop_columns("labels").drop_null().sort_by("clue")
        slots = pc.list_flatten(model["slots"]).to_numpy().astype(np.intp)
        gains = np.rint(
            np.log1p(pc.list_flatten(model["counts"]).to_numpy() / _SMOOTHING) * _SCALE
        )
        offsets = np.append(0, pc.list_value_length(model["slots"]).to_numpy().cumsum())
        features = features.sort_by([("id", "ascending"), ("clue", "ascending")])
        model_hashes = model["clue"].to_numpy()
        test_hashes = features["clue"].to_numpy()
        starts, stops = (
            offsets[model_hashes.searchsorted(test_hashes, side)]
            for side in ("left", "right")
        )
        results = {"id": [], "number": [], "loss": [], "odds": []}
        entities = np.unique(
            features["id"].to_numpy(), return_index=True, return_counts=True
        )
        for entity_id, first_row, n_features in zip(*entities):
            entity_rows = slice(first_row, first_row + n_features)
            spans = list(
                map(slice, starts[entity_rows].tolist(), stops[entity_rows].tolist())
            )
            gain = np.bincount(
                np.concatenate([slots[span] for span in spans]),
                np.concatenate([gains[span] for span in spans]),
            )
            candidates = np.flatnonzero(gain)
            if len(candidates):
                scores = (
                    log_priors[candidates]
                    + n_features * unseen_log_probs[candidates]
                    + gain[candidates] / _SCALE
                )
                best_idx = scores.argmax()
                results["id"].append(entity_id)
                results["number"].append(label_ids[candidates[best_idx]])
                results["loss"].append(-scores[best_idx])
                results["odds"].append(np.exp(scores - scores[best_idx]).sum())
        types = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.table(results, pa.schema(zip(results, types)))

    n_blocks = task_count(
        test_features.sparkSession, test_features.count(), CLUES_PER_TILE
    )
    block_sql = f"pmod(xxhash64(id), {n_blocks}) AS block"
    last_shard = max(labels.count() - 1, 0) // LABELS_PER_TILE
    tiled_features = test_features.selectExpr(
        "id", "clue", block_sql, f"explode(sequence(0L, {last_shard})) AS shelf"
    )
    tiled_counts = (
        lookup(counts, labels, "label")
        .groupBy("clue", "shelf")
        .agg(collect_list(struct("slot", "count")).alias("uses"))
        .selectExpr("clue", "shelf", "uses.slot AS slots", "uses.count AS counts")
        .join(test_features.selectExpr("clue", block_sql).distinct(), "clue")
    )
    label_shards = (
        labels.withColumn(
            "label", struct("number", ln("prior").alias("prior"), "unseen")
        )
        .groupBy("shelf")
        .agg(ordered_list("slot", "label").alias("labels"))
        .selectExpr("*", f"explode(sequence(0L, {n_blocks - 1})) AS block")
    )
    tiles = tiled_features.groupBy("block", "shelf").cogroup(
        union_all([tiled_counts, label_shards]).groupBy("block", "shelf")
    )
    return tiles.applyInArrow(
        score_tile, "id bigint, number bigint, loss double, odds double"
    )


def _extract_entity_features(snapshot: Snapshot) -> DataFrame:
    """Return one row per entity ``id`` and distinct hashed feature (``clue``)."""
    # Word shape feature: "Dr. Ada-2" becomes "Aa. Aa-2".
    name_shape = regexp_replace(
        regexp_replace("name", r"\p{Ll}+", "a"), r"\p{Lu}+", "A"
    )
    name_feature = explode(array_append(word_tokens("name"), name_shape))
    fact_feature = explode(word_tokens("content"))
    features = union_all(
        df.toDF("id", "source", "clue")
        for df in (
            snapshot.entities.select("id", lit("name"), name_feature),
            snapshot.observations.select("entity_id", lit("fact"), fact_feature),
            valid_edges(snapshot).selectExpr(
                "stack(2, src, 'out', relation_type, dst, 'in', relation_type)"
            ),
        )
    )
    return features.select("id", xxhash64("source", "clue").alias("clue")).distinct()


def predict_relation_type(snapshot: Snapshot, cutoff: datetime) -> DataFrame:
    """Return a ``predicted_type`` for each edge not known to be older than ``cutoff``.

    Predicts the most frequent type among older edges with the same endpoint types, using its
    relative frequency as the ``confidence``. If there are no such edges, backs off to the target
    type, then the source type, and finally all older edges.
    """
    normalized = {column: lower(trim(column)) for column in _ENDPOINT_TYPES}
    edges = materialize(typed_edges(snapshot).withColumns(normalized))
    is_known = _is_known(cutoff)
    held_out = edges.filter(~is_known)
    contexts = held_out.select(*_ENDPOINT_TYPES).distinct().selectExpr("*", _CONTEXTS)
    predictions = (
        lookup(
            contexts, _most_frequent_relation_types(edges.filter(is_known)), "context"
        )
        .groupBy(*_ENDPOINT_TYPES)
        .agg(expr("min_by(struct(predicted_type, confidence), vagueness) AS answer"))
    )
    return lookup(held_out, predictions, _ENDPOINT_TYPES, "left").selectExpr(
        "id", "from_name", "to_name", "relation_type AS actual_type", "answer.*"
    )


def _most_frequent_relation_types(edges: DataFrame) -> DataFrame:
    return (
        edges.groupBy(*_ENDPOINT_TYPES, "relation_type")
        .count()
        .selectExpr(_CONTEXTS, "relation_type", "count")
        .groupBy("context", "relation_type")
        .agg(F.sum("count").alias("n"))
        .groupBy("context")
        .agg(
            expr("min(struct(-n, relation_type)).relation_type AS predicted_type"),
            expr("max(n) / sum(n) AS confidence"),
        )
    )
