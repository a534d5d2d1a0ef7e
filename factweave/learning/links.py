"""Link prediction for edges that are likely missing from the graph."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    xxhash64,
)

from factweave.analytics.communities import louvain_hierarchy
from factweave.analytics.components import compose_labels
from factweave.analytics.links import neighbor_links, relabel
from factweave.functions.times import is_before
from factweave.model import Snapshot
from factweave.plans.joins import apply_with_key_filter, lookup, narrowed
from factweave.plans.lineage import materialize
from factweave.plans.ordering import assign_ids, with_row_number, top_n_per_group
from factweave.plans.parallelism import run_concurrently

# One in this many pre-cutoff links is held out to select the community hierarchy level.
_VALIDATION_SHARE = 10
_RANKS_PER_PAGE = 32


def predict_links(snapshot: Snapshot, cutoff: datetime, limit: int = 10) -> DataFrame:
    """Predict up to ``limit`` new neighbors per entity from the edges created before ``cutoff``.

    Uses a degree-corrected block model. A new link is intra-community at the same rate as that
    community's existing links, and its target is chosen with probability proportional to degree.
    Only the highest-degree entities in the source's community and in the whole graph can therefore
    rank in the top ``limit``, so the result is exact without enumerating any hub's neighbor pairs.
    """
    history = replace(
        snapshot, relations=snapshot.relations.filter(is_before("created_at", cutoff))
    )
    links = materialize(neighbor_links(history))
    suggestions = _suggest_links(links, _best_labels(links, limit), limit)
    named = snapshot.with_names(suggestions, name="src", suggested_name="dst")
    return named.select("name", "rank", "suggested_name", "score")


def _suggest_links(
    links: DataFrame,
    labels: DataFrame,
    limit: int,
    query_links: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``limit`` ``dst`` candidates for each ``src``, excluding existing links.

    To restrict suggestions to a subset of sources, pass all of their links as ``query_links``.
    """
    degree_order = ["-degree", "id"]
    ranked = assign_ids(_block_model(links, labels), degree_order, "overall_place")
    ranked = materialize(
        with_row_number(ranked, ["label"], degree_order, "local_place")
    )
    sources = ranked.selectExpr("id AS src", "degree", "label", "volume", "inward")
    if query_links is not None:
        sources = materialize(
            lookup(sources, query_links.select("src").distinct(), "src", "left_semi")
        )
    existing = links if query_links is None else query_links
    probability_sql = f"if(label = dst_label, inward / volume, 0) + (1 - inward) / {links.count() or 1}"
    scored = _generate_candidates(sources, ranked, limit).selectExpr(
        "src", "dst", f"dst_degree * ({probability_sql}) AS score"
    )
    unlinked = apply_with_key_filter(
        scored, [existing], lambda df: df.join(existing, ["src", "dst"], "anti")
    )
    return top_n_per_group(unlinked, ["src"], [desc("score"), "dst"], limit)


def _block_model(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each node's ``degree`` and ``label`` with its community's ``volume`` and ``inward``.

    ``volume`` is the total degree and ``inward`` is the smoothed fraction of intra-community links.
    Unlabeled nodes are treated as singleton communities.
    """
    degrees = links.groupBy("src").count().toDF("id", "degree")
    nodes = degrees.join(labels, "id", "left").withColumn(
        "label", coalesce("label", "id")
    )
    nodes = materialize(nodes)
    # Links are symmetric, so keep one direction and count it twice.
    internal_links = relabel(
        links.filter("src < dst"), nodes.select("id", "label")
    ).filter("src = dst")
    communities = (
        internal_links.selectExpr("src AS label", "0L AS degree", "2L AS inside")
        .union(nodes.selectExpr("label", "degree", "0L"))
        .groupBy("label")
        .agg(
            F.sum("degree").alias("volume"),
            expr("sum(inside) / (sum(degree) + 1) AS inward"),
        )
    )
    return lookup(nodes, communities, "label")


def _best_labels(links: DataFrame, limit: int) -> DataFrame:
    """Return the community labels of the Louvain level with the best recall on held-out links."""
    pair_hash = xxhash64(least("src", "dst"), greatest("src", "dst"))
    is_validation = pmod(pair_hash, lit(_VALIDATION_SHARE)) == 0
    training = links.filter(~is_validation)
    validation = links.filter(is_validation)
    levels = louvain_hierarchy(training)
    query_links = materialize(
        lookup(training, validation.select("src").distinct(), "src", "left_semi")
    )

    def evaluate_level(depth: int) -> tuple[int, DataFrame]:
        labels = compose_labels(levels[:depth])
        suggestions = narrowed(
            _suggest_links(training, labels, limit, query_links), validation
        )
        return suggestions.join(validation, ["src", "dst"]).count(), labels

    results = run_concurrently(
        *(partial(evaluate_level, depth + 1) for depth in range(len(levels)))
    )
    return max(results, key=itemgetter(0))[1]


def _generate_candidates(
    sources: DataFrame, ranked: DataFrame, limit: int
) -> DataFrame:
    """Pair each ``src`` with the highest-degree other nodes (``dst``) in its community and overall.

    A node and its neighbors occupy at most ``degree + 1`` of the top ranks, so the top
    ``degree + 1 + limit`` are taken from each ranking. Rankings are joined by page, so a source
    row is shuffled once per page rather than once per rank.
    """

    def paginate_ranking(nodes: DataFrame, rank_col: str, *keys: str) -> DataFrame:
        candidate_sql = f"struct({rank_col} AS place, id AS dst, label AS dst_label, degree AS dst_degree)"
        page = expr(f"({rank_col} - 1) DIV {_RANKS_PER_PAGE} AS page")
        return nodes.groupBy(*keys, page).agg(
            collect_list(expr(candidate_sql)).alias("offers")
        )

    def join_top_candidates(ranking: DataFrame) -> DataFrame:
        pages_sql = (
            f"explode(sequence(0, (degree + {limit}) DIV {_RANKS_PER_PAGE})) AS page"
        )
        joined = lookup(
            sources.selectExpr("*", pages_sql), ranking, ranking.drop("offers").columns
        )
        return joined.select(*sources.columns, inline("offers")).filter(
            f"place <= {rank_limit_sql}"
        )

    rank_limit_sql = f"degree + 1 + {limit}"
    max_rank = ranked.selectExpr(f"max({rank_limit_sql})").first()[0] or 0
    global_pages = materialize(
        paginate_ranking(
            ranked.filter(col("overall_place") <= max_rank), "overall_place"
        )
    )
    local_candidates = join_top_candidates(
        paginate_ranking(ranked, "local_place", "label")
    ).filter("src <> dst")
    return local_candidates.unionByName(
        join_top_candidates(global_pages).filter("label <> dst_label")
    )
