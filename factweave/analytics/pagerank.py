"""Global and personalized PageRank."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, get, lit

from factweave.analytics.links import valid_edges
from factweave.model import Snapshot
from factweave.plans.joins import lookup
from factweave.plans.lineage import AppendOnlyTable, materialize

DAMPING = 0.85
LINKS_PER_SHARD = 20_000
_LINKS_PER_TASK = 5_000_000


def pagerank(
    links: DataFrame,
    seeds: DataFrame,
    steps: int,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Return the ``score`` per ``id`` after ``steps`` iterations, personalized to ``seeds``.

    Dangling nodes redistribute their score to the seeds. Nodes that score 0 may be omitted.

    Scores are a weighted sum of the distributions of a random walk from the seeds after 0, 1, 2,
    ... steps, and the weights depend only on the total mass remaining at each step. An iteration
    is therefore one join and one aggregation, and needs no global total from the previous one.
    """
    links = materialize(links)
    out_degrees = materialize(
        links.groupBy("src").agg(
            count("*").alias("degree"),
            ceil(count("*") / links_per_shard).alias("shards"),
        )
    )
    transitions = _partition_links(links, out_degrees).persist()
    try:
        start_nodes = seeds.join(
            out_degrees.withColumnRenamed("src", "id"), "id", "left"
        )
        walk = AppendOnlyTable(
            start_nodes.selectExpr("id", "shards", "0 AS step", "1D AS mass")
        )
        for _ in range(steps):
            outgoing_mass = walk.latest.selectExpr(
                "id AS src",
                "explode(sequence(0, shards - 1)) AS shard",
                "step + 1 AS step",
                "mass",
            )
            walk.add(
                transitions.join(outgoing_mass, ["src", "shard"])
                .groupBy(col("dst").alias("id"), "shards", "step")
                .agg(expr("sum(mass * share) AS mass"))
            )
    finally:
        transitions.unpersist()
    mass_by_step = dict(walk.rows().groupBy("step").sum("mass").collect())
    weight = get(lit(_step_weights(mass_by_step, steps)), "step")
    return walk.rows().groupBy("id").agg(F.sum(weight * col("mass")).alias("score"))


def _partition_links(links: DataFrame, out_degrees: DataFrame) -> DataFrame:
    """Partition links by ``src`` and ``shard`` once for all iterations. Hubs span multiple shards.

    Each link carries its transition probability (``share``) and its target's number of ``shards``.
    """
    n_cores = links.sparkSession.sparkContext.defaultParallelism
    sharded = lookup(links, out_degrees, "src").selectExpr(
        "src", "pmod(xxhash64(dst), shards) AS shard", "dst", "1 / degree AS share"
    )
    return (
        lookup(sharded, out_degrees.selectExpr("src AS dst", "shards"), "dst", "left")
        .repartition(max(n_cores, links.count() // _LINKS_PER_TASK), "src", "shard")
        .sortWithinPartitions("src", "shard")
    )


def _step_weights(mass_by_step: Mapping[int, float], steps: int) -> list[float]:
    """Compute the weight of each walk step. Mass that is not propagated restarts at step 0."""
    n_seeds = mass_by_step.get(0, 1.0)
    weights = [1 / n_seeds]
    for _ in range(steps):
        weights = [0.0, *(DAMPING * weight for weight in weights)]
        propagated_mass = sum(
            weight * mass_by_step.get(step, 0.0) for step, weight in enumerate(weights)
        )
        weights[0] = (1 - propagated_mass) / n_seeds
    return weights


def entity_pagerank(snapshot: Snapshot, steps: int = 20) -> DataFrame:
    """Return each entity's global PageRank, ignoring self-loops and duplicate links."""
    links = valid_edges(snapshot).filter("src <> dst").select("src", "dst").distinct()
    scores = pagerank(links, snapshot.entities.select("id"), steps)
    return snapshot.with_names(scores, name="id").select("name", "score")
