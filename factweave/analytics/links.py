"""Helpers for converting edges to links: ``(src, dst)`` pairs of entity ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from factweave.model import Snapshot
from factweave.plans.joins import lookup


def valid_facts(snapshot: Snapshot) -> DataFrame:
    """Return the facts that reference an existing entity."""
    entity_ids = snapshot.entities.selectExpr("id AS entity_id")
    return lookup(snapshot.observations, entity_ids, "entity_id", "left_semi")


def valid_edges(snapshot: Snapshot) -> DataFrame:
    """Return non-orphaned edges, with their endpoints renamed to ``src`` and ``dst``."""
    edges = snapshot.relations.withColumnsRenamed(
        {"from_entity_id": "src", "to_entity_id": "dst"}
    )
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges,
            snapshot.entities.selectExpr(f"id AS {endpoint}"),
            endpoint,
            "left_semi",
        )
    return edges


def typed_edges(snapshot: Snapshot) -> DataFrame:
    """Return non-orphaned edges, with the name and entity type of each endpoint."""
    edges = snapshot.relations
    for prefix in ("from", "to"):
        columns = (
            f"id AS {prefix}_entity_id",
            f"name AS {prefix}_name",
            f"entity_type AS {prefix}_type",
        )
        edges = lookup(
            edges, snapshot.entities.selectExpr(*columns), f"{prefix}_entity_id"
        )
    return edges


def directed_links(snapshot: Snapshot, relation_type: str) -> DataFrame:
    """Return the links of one relation type, including self-loops."""
    edges = valid_edges(snapshot)
    return edges.filter(edges.relation_type == relation_type).select("src", "dst")


def reverse_links(links: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` in each link."""
    return links.selectExpr("dst AS src", "src AS dst")


def to_undirected(links: DataFrame) -> DataFrame:
    """Normalize links to ``src`` < ``dst``, dropping duplicates and self-loops."""
    ordered = links.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return ordered.filter("src < dst").distinct()


def symmetrize(links: DataFrame) -> DataFrame:
    """Emit each link and its reverse in a single pass."""
    return links.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def neighbor_links(snapshot: Snapshot) -> DataFrame:
    """Return one link in each direction for every pair of distinct adjacent entities."""
    return symmetrize(to_undirected(valid_edges(snapshot)))


def relabel(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each link's endpoints with their labels. ``labels`` has two columns: node, label."""
    for endpoint in ("src", "dst"):
        labelled = lookup(links, labels.toDF(endpoint, "_label"), endpoint)
        links = labelled.drop(endpoint).withColumnRenamed("_label", endpoint)
    return links
