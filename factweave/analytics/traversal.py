"""Graph traversal to arbitrary depth.

Following one link at a time takes as many iterations as the path has links. To reduce that, paths
are also self-joined to double the stride, whenever a row count shows that the join will be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from factweave.analytics.links import directed_links, neighbor_links
from factweave.model import Snapshot
from factweave.operators.read import lookup_entities
from factweave.plans.joins import lookup
from factweave.plans.lineage import AppendOnlyTable, materialize

# After this many hops, a search is expected to have visited the hubs, leaving only sparse chains.
_SHALLOW_HOPS = 12
_MIN_JOIN_ROW_BUDGET = 5_000_000


def _is_join_within_budget(
    prefixes: DataFrame, suffixes: DataFrame, n_links: int
) -> bool:
    """Check whether joining ``prefixes`` to ``suffixes`` fits the row budget for ``n_links``."""
    endpoints = prefixes.selectExpr("dst AS node", "1 AS arrives").unionByName(
        suffixes.selectExpr("src AS node", "0 AS arrives")
    )
    pair_counts = endpoints.groupBy("node").agg(
        expr("double(sum(arrives)) * sum(1 - arrives) AS n")
    )
    return (pair_counts.agg(F.sum("n")).first()[0] or 0) <= max(
        _MIN_JOIN_ROW_BUDGET, 4 * n_links
    )


class _ShortestPaths:
    """All-pairs shortest paths of up to ``reach`` links, with ``length`` and predecessor ``via``."""

    def __init__(self, links: DataFrame) -> None:
        self._paths = AppendOnlyTable(
            links.filter("src <> dst").selectExpr(
                "src", "dst", "1 AS length", "src AS via"
            )
        )
        self.reach = 1

    def all(self) -> DataFrame:
        return self._paths.rows()

    def longest(self) -> DataFrame:
        return self._paths.latest.filter(col("length") == self.reach)

    def double(self) -> None:
        """Double ``reach``. Any longer shortest path has a prefix of exactly ``reach`` links."""
        self._paths.add(
            self.longest()
            .selectExpr("src", "dst AS middle", "length AS head")
            .join(self.all().withColumnRenamed("src", "middle"), "middle")
            .filter("src <> dst")
            .groupBy("src", "dst")
            .agg(expr("min(struct(head + length AS length, via)) AS best"))
            .join(self.all(), ["src", "dst"], "left_anti")
            .select("src", "dst", "best.*")
        )
        self.reach *= 2


def breadth_first_search(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` and smallest predecessor ``via`` per ``id`` the seeds reach."""
    paths = _ShortestPaths(links)
    visited = AppendOnlyTable(
        seeds.selectExpr("id", "0 AS hops", "CAST(NULL AS bigint) AS via")
    )
    depth = 0
    while not (frontier := visited.latest.filter(col("hops") == depth)).isEmpty():
        if depth == _SHALLOW_HOPS:
            visited_ids = visited.rows().selectExpr("id AS dst")
            paths = _ShortestPaths(lookup(paths.all(), visited_ids, "dst", "left_anti"))
            n_links = paths.all().count()
        if depth >= _SHALLOW_HOPS and _is_join_within_budget(
            paths.longest(), paths.all(), n_links
        ):
            paths.double()
        visited.add(
            lookup(paths.all(), frontier.selectExpr("id AS src", "hops"), "src")
            .groupBy(col("dst").alias("id"))
            .agg(expr("min(struct(hops + length AS hops, via)) AS best"))
            .join(visited.rows(), "id", "left_anti")
            .select("id", "best.*")
        )
        depth += paths.reach
    return visited.rows()


def hop_distances(snapshot: Snapshot, start: str) -> DataFrame:
    """Return each reachable entity's ``hops`` from ``start`` and its shortest-path predecessor."""
    distances = breadth_first_search(
        lookup_entities(snapshot, [start]), neighbor_links(snapshot)
    )
    named = snapshot.with_names(distances, "left", name="id", via_name="via")
    return named.select("name", "hops", "via_name")


def hierarchy_closure(snapshot: Snapshot, parent_type: str = "belongs_to") -> DataFrame:
    """Return the transitive closure: each entity-ancestor pair with its minimum ``depth``."""
    paths = _ShortestPaths(directed_links(snapshot, parent_type).distinct())
    while not paths.longest().isEmpty():
        paths.double()
    named = snapshot.with_names(paths.all(), name="src", ancestor_name="dst")
    return named.selectExpr("name", "ancestor_name", "length AS depth")


def dependency_levels(
    snapshot: Snapshot, relation_type: str = "depends_on"
) -> DataFrame:
    """Return the ``level`` of each dependent or prerequisite, or ``blocked`` if it reaches a cycle.

    The level is the length of the longest walk from an entity, computed up to an increasing cap.
    Once raising the cap no longer reduces the number of capped entities, their walks are unbounded.
    """
    walks = materialize(directed_links(snapshot, relation_type))
    levels = _max_level_per_node(
        walks.selectExpr("stack(2, src, 1, dst, 0) AS (id, level)")
    )
    n_links = walks.count()
    stride = 1
    level_cap = 1
    n_capped = None
    while True:
        successor_levels = lookup(walks, levels.toDF("dst", "level"), "dst")
        levels = _max_level_per_node(
            levels.union(successor_levels.select("src", col("level") + stride))
        )
        level_cap += stride
        prev_n_capped = n_capped
        n_capped = levels.filter(col("level") == level_cap).count()
        if n_capped in (0, prev_n_capped):
            break
        prefixes = _filter_walks_by_source(walks, levels, level_cap)
        suffixes = _filter_walks_by_source(walks, levels, level_cap - stride)
        if _is_join_within_budget(prefixes, suffixes, n_links):
            doubled = prefixes.toDF("src", "middle").join(
                suffixes.toDF("middle", "dst"), "middle"
            )
            walks = materialize(doubled.select("src", "dst").distinct())
            stride = 2 * stride
    return snapshot.with_names(levels, name="id").selectExpr(
        "name",
        f"level = {level_cap} AS blocked",
        f"nullif(level, {level_cap}) AS level",
    )


def _max_level_per_node(levels: DataFrame) -> DataFrame:
    return materialize(levels.groupBy("id").agg(F.max("level").alias("level")))


def _filter_walks_by_source(
    walks: DataFrame, levels: DataFrame, min_level: int
) -> DataFrame:
    source_ids = levels.filter(col("level") >= min_level).selectExpr("id AS src")
    return lookup(walks, source_ids, "src", "left_semi")


def match_relation_path(snapshot: Snapshot, relation_types: Sequence[str]) -> DataFrame:
    """Return entity pairs connected by a path whose edges match ``relation_types`` in order.

    ``n_paths`` counts the matching paths, and ``via_name`` is the first-hop entity with the
    smallest id. Paths are aggregated after every hop to avoid a combinatorial explosion.
    """
    first, *rest = (
        directed_links(snapshot, name).distinct() for name in relation_types
    )
    paths = first.selectExpr(
        "src AS origin", "dst AS src", "1L AS n_paths", "dst AS via"
    )
    for links in rest:
        paths = (
            paths.join(links, "src")
            .groupBy("origin", col("dst").alias("src"))
            .agg(F.sum("n_paths").alias("n_paths"), F.min("via").alias("via"))
        )
    named = snapshot.with_names(
        paths, from_name="origin", to_name="src", via_name="via"
    )
    return named.select("from_name", "to_name", "n_paths", "via_name")
