"""Community detection and triangle counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    least,
    struct,
    when,
)

from factweave.analytics.components import (
    compose_labels,
    assign_entity_groups,
    relabel_by_min_id,
)
from factweave.analytics.links import (
    symmetrize,
    neighbor_links,
    relabel,
    valid_edges,
    to_undirected,
)
from factweave.model import Snapshot
from factweave.plans.joins import lookup, union_all
from factweave.plans.lineage import materialize
from factweave.plans.parallelism import task_count

# Convergence threshold for the modularity gain per iteration (modularity is at most 1).
TOLERANCE = 0.001
# Approximate shard size used to spread a high-degree node's links across tasks.
LINKS_PER_SHARD = 20_000

_LINKS_PER_TASK = 1 << 20


def louvain_hierarchy(
    links: DataFrame, tolerance: float = TOLERANCE
) -> list[DataFrame]:
    """Return the Louvain community hierarchy of symmetric ``links``, from finest to coarsest.

    The first level maps each ``id`` to a ``label``, and each later level relabels the previous one.
    Nodes move to the neighboring community with the highest modularity gain until convergence.
    Communities are then aggregated into the nodes of the next level, until a level gains less than
    ``tolerance`` (Blondel et al., 2008). The result is deterministic because weights are integers
    and ties are broken by hash.
    """
    weighted_links = materialize(links.selectExpr("src", "dst", "1L AS weight"))
    total, levels = weighted_links.count(), []
    while total:
        labels, gain = _optimize_modularity(weighted_links, total, tolerance)
        if gain > 0:
            levels.append(labels)
        if gain < tolerance:
            break
        community_pairs = relabel(weighted_links, labels).groupBy("src", "dst")
        weighted_links = materialize(
            community_pairs.agg(F.sum("weight").alias("weight"))
        )
    return levels or [links.selectExpr("src AS id", "src AS label").distinct()]


def _optimize_modularity(
    weighted_links: DataFrame, total: int, tolerance: float
) -> tuple[DataFrame, float]:
    """Run one Louvain level and return its labels and modularity gain."""
    degrees = materialize(
        weighted_links.groupBy("src").agg(F.sum("weight").alias("degree"))
    )
    # Use at least two partitions: Spark would reshuffle a single partition for every join.
    n_tasks = max(
        2,
        task_count(
            weighted_links.sparkSession, weighted_links.count(), _LINKS_PER_TASK
        ),
    )
    # Cache the links partitioned by join key, so each iteration's join shuffles only the labels.
    links = (
        _shard_links(weighted_links, degrees)
        .repartition(n_tasks, "dst", "shard")
        .persist()
    )
    try:
        links.count()
        best_labels = degrees.selectExpr("src AS id", "degree", "src AS label")
        initial_moves, initial_modularity = _best_moves(
            links, best_labels, total, n_tasks
        )
        # Updates are synchronous, so two nodes that pick each other would otherwise swap labels.
        next_labels = initial_moves.selectExpr("id AS label", "label AS onward")
        nodes = lookup(initial_moves, next_labels, "label").withColumn(
            "label", least("label", "onward")
        )
        best_modularity = initial_modularity
        while True:
            updated_nodes, modularity = _best_moves(links, nodes, total, n_tasks)
            gain = modularity - best_modularity
            if gain > 0:
                best_labels, best_modularity = nodes, modularity
            if gain < tolerance:
                return (
                    best_labels.select("id", "label"),
                    best_modularity - initial_modularity,
                )
            nodes = updated_nodes
    finally:
        links.unpersist()


def _replicate_across_shards(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn(
        "shard", expr(f"explode(sequence(0, degree DIV {LINKS_PER_SHARD}))")
    )


def _shard_links(weighted_links: DataFrame, degrees: DataFrame) -> DataFrame:
    """Assign each link to a ``shard`` of its ``dst``, adding ``n_shards`` for multi-shard sources.

    Each shard also gets a zero-weight self-loop, which carries the node's ``degree`` and makes its
    current community a candidate.
    """
    hubs = degrees.selectExpr("src", f"degree DIV {LINKS_PER_SHARD} + 1 AS n_shards")
    hubs = broadcast(hubs.filter("n_shards > 1"))
    links = weighted_links.join(
        hubs.withColumnRenamed("src", "dst"), "dst", "left"
    ).selectExpr(
        "src", "dst", "weight", "pmod(xxhash64(src), coalesce(n_shards, 1)) AS shard"
    )
    self_loops = _replicate_across_shards(
        degrees.selectExpr("src", "src AS dst", "0L AS weight", "degree")
    )
    return union_all([links, self_loops]).join(hubs, "src", "left")


def _best_moves(
    links: DataFrame, nodes: DataFrame, total: int, n_tasks: int
) -> tuple[DataFrame, float]:
    """Assign each node the ``label``, its own or a neighbor's, that maximizes modularity gain.

    Also returns the modularity of ``nodes`` before these moves, computed in the same pass. The
    links are shuffled once, to group the neighbors' labels by node.
    """
    volumes = nodes.groupBy("label").agg(F.sum("degree").alias("volume"))
    neighbor_labels = _replicate_across_shards(lookup(nodes, volumes, "label"))
    neighbor_labels = neighbor_labels.selectExpr(
        "id AS dst", "shard", "label", "volume"
    )
    degrees = links.filter("weight = 0").selectExpr("dst AS id", "shard", "degree")
    candidates = (
        links.join(neighbor_labels.hint("shuffle_hash"), ["dst", "shard"])
        .selectExpr(
            "src AS id",
            "pmod(xxhash64(label), coalesce(n_shards, 1)) AS shard",
            *("weight", "src = dst AS is_loop", "label", "volume"),
        )
        .repartition(n_tasks, "id", "shard")
        .groupBy("id", "shard", "label", "volume")
        .agg(
            F.sum("weight").alias("weight"),
            expr("sum(if(is_loop, 0, weight)) AS to_others"),
            expr("bool_or(is_loop) AS is_own"),
        )
        .join(degrees.hint("shuffle_hash"), ["id", "shard"])
    )
    gain_sql = f"to_others - degree * ((volume - if(is_own, degree, 0)) / {total})"
    is_hub = col("degree") >= LINKS_PER_SHARD
    moves = materialize(
        candidates.groupBy("id", "shard", "degree")
        .agg(
            expr(
                f"max(struct({gain_sql} AS gain, is_own, xxhash64(label) AS lot, label)) AS best"
            ),
            expr("sum(if(is_own, weight, 0)) AS inside"),
            expr("sum(if(is_own, volume, 0)) AS own_volume"),
        )
        .withColumns({"label": col("best.label"), "best": when(is_hub, col("best"))})
    )
    agg_exprs = (
        "sum(inside)",
        "sum(CAST(degree AS decimal(18)) * own_volume)",
        "count(best)",
    )
    internal_weight, sum_squared_volumes, n_hub_shards = moves.selectExpr(
        *agg_exprs
    ).first()
    updated_nodes = moves.filter(~is_hub).select("id", "degree", "label")
    if n_hub_shards:
        updated_nodes = updated_nodes.union(
            moves.filter(is_hub).groupBy("id", "degree").agg(F.max("best")["label"])
        )
    return updated_nodes, internal_weight / total - int(sum_squared_volumes) / total**2


def entity_communities(snapshot: Snapshot) -> DataFrame:
    """Return each entity's ``community`` (the smallest member id) and its size, ``n_members``."""
    labels = compose_labels(louvain_hierarchy(neighbor_links(snapshot)))
    return assign_entity_groups(
        snapshot, relabel_by_min_id(labels, "community"), "community"
    )


def triangle_counts(snapshot: Snapshot) -> DataFrame:
    """Return each entity's neighbor count, triangle count and clustering coefficient.

    Links are oriented toward the higher-degree endpoint. This bounds the out-degree by the square
    root of twice the number of links, even for hubs, and finds each triangle exactly once.
    """
    links = materialize(to_undirected(valid_edges(snapshot)))
    degrees = materialize(
        symmetrize(links).groupBy("src").count().toDF("id", "n_neighbors")
    )
    ranked = relabel(links, degrees.select("id", struct("n_neighbors", "id")))
    oriented = ranked.selectExpr(
        "least(src, dst).id AS src", "greatest(src, dst).id AS dst"
    )
    adjacency = materialize(
        oriented.groupBy("src").agg(collect_list("dst").alias("above"))
    )
    common_neighbors = (
        adjacency.withColumn("dst", explode("above"))
        .transform(lookup, adjacency.toDF("dst", "further"), "dst")
        .select("src", "dst", array_intersect("above", "further").alias("tips"))
    )
    partial_counts = union_all(
        [
            common_neighbors.selectExpr(
                "explode(array(src, dst)) AS id", "size(tips) AS n"
            ),
            common_neighbors.selectExpr("explode(tips) AS id", "1 AS n"),
        ]
    )
    triangles = partial_counts.groupBy("id").agg(F.sum("n").alias("n_triangles"))
    return (
        snapshot.entities.join(degrees, "id", "left")
        .join(triangles, "id", "left")
        .fillna(0, ["n_neighbors", "n_triangles"])
        .selectExpr(
            "name",
            "n_neighbors",
            "n_triangles",
            "n_triangles / greatest(1, n_neighbors / 2 * (n_neighbors - 1)) AS clustering",
        )
    )
