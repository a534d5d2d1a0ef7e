"""Connected and strongly connected components."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, when, xxhash64

from factweave.analytics.links import (
    symmetrize,
    directed_links,
    relabel,
    valid_edges,
    to_undirected,
)
from factweave.model import Snapshot
from factweave.plans.joins import lookup, union_all
from factweave.plans.lineage import materialize

# Keep trimming while a pass retains less than this fraction of the links.
_RETRIM_THRESHOLD = 0.8


def _hash_node_id(id_col: str, seed: int) -> Column:
    """Hash a node id for a deterministic pseudorandom order. Hashes of 64-bit ids never collide."""
    return xxhash64(lit(seed), id_col)


def relabel_by_min_id(labels: DataFrame, group_col: str) -> DataFrame:
    """Replace each ``label`` with its group's smallest id, as ``group_col``, and ``n_members``."""
    groups = labels.groupBy("label").agg(
        F.min("id").alias(group_col), F.count("*").alias("n_members")
    )
    return lookup(labels, groups, "label").select("id", group_col, "n_members")


def assign_entity_groups(
    snapshot: Snapshot, groups: DataFrame, group_col: str
) -> DataFrame:
    """Return each entity's ``name`` and group. Unassigned entities form singleton groups."""
    return snapshot.entities.join(groups, "id", "left").selectExpr(
        "name",
        f"coalesce({group_col}, id) AS {group_col}",
        "coalesce(n_members, 1) AS n_members",
    )


def compose_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Return the final ``label`` per ``id``. Each level remaps some labels of the previous one."""
    labels = levels[-1]
    for level in reversed(levels[:-1]):
        relabelled = lookup(level, labels.toDF("label", "final"), "label", "left")
        labels = relabelled.selectExpr("id", "coalesce(final, label) AS label")
    return materialize(labels)


def component_labels(links: DataFrame) -> DataFrame:
    """Map each non-isolated ``id`` to a ``label``, the id of its component's representative.

    Uses randomized contraction: each node is relabelled with its minimum-hash neighbor or that
    neighbor's minimum-hash neighbor, whichever hashes lower. This repeats on the contracted graph
    until no links remain (based on Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). A star contracts in one pass, and even a long chain needs only a logarithmic
    number of passes.
    """
    links = materialize(to_undirected(links))
    levels = []
    while not levels or not links.isEmpty():
        min_neighbor = min_by("dst", _hash_node_id("dst", len(levels))).alias("label")
        parents = symmetrize(links).groupBy(col("src").alias("id")).agg(min_neighbor)
        use_grandparent = _hash_node_id("onward", len(levels)) < _hash_node_id(
            "label", len(levels)
        )
        labels = lookup(parents, parents.toDF("label", "onward"), "label").select(
            "id",
            when(use_grandparent, col("onward")).otherwise(col("label")).alias("label"),
        )
        levels.append(materialize(labels))
        links = materialize(to_undirected(relabel(links, levels[-1])))
    return compose_labels(levels)


def min_component_ids(links: DataFrame) -> DataFrame:
    """Map each non-isolated ``id`` to ``component``, the smallest id in its connected component."""
    return relabel_by_min_id(component_labels(links), "component")


def connected_components(snapshot: Snapshot) -> DataFrame:
    """Return each entity's ``component`` (the smallest member id) and its size, ``n_members``."""
    return assign_entity_groups(
        snapshot, min_component_ids(valid_edges(snapshot)), "component"
    )


def dependency_cycles(
    snapshot: Snapshot, relation_type: str = "depends_on"
) -> DataFrame:
    """Return entities on a cycle, with their strongly connected component's smallest id and size.

    Each node is labelled with the minimum-hash node that reaches it and the minimum-hash node that
    it reaches. If the two match, it belongs to that node's component. A link between nodes with
    different labels cannot be on a cycle, so each pass leaves only small subgraphs for the next.
    """
    links = materialize(directed_links(snapshot, relation_type))
    components = [links.filter("src = dst").selectExpr("src AS id", "src AS label")]
    links = links.filter("src <> dst")
    for seed in count():
        links = _trim_links(links)
        if links is None:
            break
        labels = _propagate_min_labels(links, seed)
        resolved = labels.filter("upstream = downstream").selectExpr(
            "id", "upstream AS label"
        )
        components.append(
            relabel_by_min_id(resolved, "smallest").selectExpr(
                "id", "smallest AS label"
            )
        )
        unresolved = labels.filter("upstream <> downstream")
        links = lookup(links, unresolved.withColumnRenamed("id", "src"), "src")
        join_keys = ["dst", "upstream", "downstream"]
        links = lookup(
            links, unresolved.withColumnRenamed("id", "dst"), join_keys, "left_semi"
        )
        links = materialize(links.select("src", "dst"))
    members = materialize(
        union_all(components).groupBy("id").agg(F.min("label").alias("label"))
    )
    groups = snapshot.with_names(relabel_by_min_id(members, "cycle_group"), name="id")
    return groups.select("name", "cycle_group", "n_members")


def _trim_links(links: DataFrame) -> DataFrame | None:
    """Prune most links from source nodes or to sink nodes. Return ``None`` if no links remain."""
    n_links = links.count()
    prev_n_links = float("inf")
    while 0 < n_links < prev_n_links * _RETRIM_THRESHOLD:
        with_predecessor = lookup(
            links, links.selectExpr("dst AS src").distinct(), "src", "left_semi"
        )
        trimmed = lookup(
            with_predecessor,
            links.selectExpr("src AS dst").distinct(),
            "dst",
            "left_semi",
        )
        links = materialize(trimmed)
        prev_n_links, n_links = n_links, links.count()
    return links if n_links else None


def _propagate_min_labels(links: DataFrame, seed: int) -> DataFrame:
    """Return the minimum node hash ``upstream`` and ``downstream`` of each ``id``, itself included.

    Labels propagate along the links, and each node also adopts the label of the node that its own
    label points to. This pointer jumping covers long chains in few iterations.
    """
    # ``node`` is the hashed ``id``. It receives labels from each ``giver``: the other endpoint of
    # a link (forward and backward separately) and the node itself.
    routes = links.select(
        "*",
        _hash_node_id("src", seed).alias("src_node"),
        _hash_node_id("dst", seed).alias("dst_node"),
    ).selectExpr(
        """stack(4,
            true, src_node, dst_node, dst,
            true, src_node, src_node, src,
            false, dst_node, src_node, src,
            false, dst_node, dst_node, dst
        ) AS (forward, giver, node, id)"""
    )
    labels = routes.groupBy("forward", "node", "id").agg(F.min("giver").alias("label"))
    while True:
        shortcuts = labels.selectExpr(
            "forward", "label AS giver", "node", "id", "label AS before"
        )
        messages = labels.selectExpr("forward", "node AS giver", "label")
        labels = materialize(
            lookup(union_all([routes, shortcuts]), messages, ["forward", "giver"])
            .groupBy("forward", "node", "id")
            .agg(F.min("label").alias("label"), F.min("before").alias("before"))
        )
        if labels.filter("label < before").isEmpty():
            return labels.groupBy("id").agg(
                expr("min(label) FILTER (WHERE forward) AS upstream"),
                expr("min(label) FILTER (WHERE NOT forward) AS downstream"),
            )
