"""Graph maintenance: deduplicate facts, merge entities, normalize types and purge related data.

Each operation returns a ``Change`` containing only the affected rows. Row ids are preserved.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from factweave.analytics.components import min_component_ids
from factweave.analytics.links import directed_links, reverse_links
from factweave.analytics.traversal import breadth_first_search
from factweave.functions.text import normalize_name
from factweave.functions.times import timestamp_ntz_literal
from factweave.model import FACT_KEY, ITEM_ORDER, TABLES, TRIPLE, Change, Graph
from factweave.operators.delete import delete_entities, replace_rows
from factweave.operators.mentions import build_name_phrases, find_phrase_occurrences
from factweave.operators.read import lookup_entities, with_fact_counts
from factweave.plans.joins import lookup, union_all
from factweave.plans.lineage import materialize
from factweave.plans.ordering import top_n_per_group
from factweave.sources.relational import to_snapshot

_EDGE_CREATION_ORDER = ("batch", *ITEM_ORDER, "id")


def compact_observations(graph: Graph) -> Change:
    """Deduplicate each entity's facts, keeping the oldest copy.

    The result holds the retained facts, with ``n_copies`` and ``last_seen``, the timestamp of the
    latest copy.
    """
    value_cols = ", ".join(graph.observations.drop(*FACT_KEY).columns)
    order_by = ", ".join(graph.FACT_ORDER)
    grouped = graph.observations.groupBy(*FACT_KEY).agg(
        expr(f"min_by(struct({value_cols}), struct({order_by})) AS oldest"),
        count("*").alias("n_copies"),
        F.max("created_at").alias("last_seen"),
    )
    unique_facts = materialize(
        grouped.select(*FACT_KEY, "oldest.*", "n_copies", "last_seen")
    )
    duplicated = unique_facts.filter("n_copies > 1")
    change = replace_rows(
        graph, {"observations": duplicated}, {"observations": duplicated}
    )
    return change.returning(unique_facts)


def merge_duplicate_entities(graph: Graph, alias_type: str = "same_as") -> Change:
    """Merge entities that share a normalized name or are linked by an ``alias_type`` edge.

    Each group is merged into its oldest entity, which inherits all facts and edges. The
    ``merged_names`` report maps each removed ``name`` to its ``survivor_name``.
    """
    snapshot = to_snapshot(graph)
    normalized = snapshot.entities.select(
        "id", normalize_name("name").alias("folded")
    ).filter("folded <> ''")
    canonical_ids = normalized.groupBy("folded").agg(F.min("id").alias("dst"))
    name_matches = lookup(normalized, canonical_ids, "folded").selectExpr(
        "id AS src", "dst"
    )
    components = min_component_ids(
        name_matches.unionByName(directed_links(snapshot, alias_type))
    )
    duplicates = snapshot.with_names(
        components.filter("id <> component"), name="id", survivor="component"
    )
    renames = materialize(duplicates.selectExpr("name", "survivor AS survivor_name"))

    def remap_names(df: DataFrame, *keys: str) -> DataFrame:
        for key in keys:
            df = lookup(df, renames.toDF(key, f"new_{key}"), key, "left")
        affected = df.filter(" OR ".join(f"new_{key} IS NOT NULL" for key in keys))
        return affected.withColumns({key: coalesce(f"new_{key}", key) for key in keys})

    is_alias = col("relation_type") == alias_type
    edges = _with_conflicting_edges(
        graph, remap_names(graph.relations.filter(~is_alias), "from_name", "to_name")
    )
    return replace_rows(
        graph,
        {
            "entities": renames,
            "relations": union_all([edges, graph.relations.filter(is_alias)]),
        },
        {
            "observations": remap_names(graph.observations, "entity_name"),
            "relations": _deduplicate_edges(edges),
        },
    ).reporting(merged_names=renames)


def _with_conflicting_edges(graph: Graph, updated: DataFrame) -> DataFrame:
    """Union the ``updated`` edges with any existing edges that have the same triples."""
    updated = materialize(updated)
    conflicts = lookup(
        graph.relations, updated.select(*TRIPLE).distinct(), list(TRIPLE), "left_semi"
    )
    return materialize(union_all([updated, conflicts]))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return top_n_per_group(edges, TRIPLE, _EDGE_CREATION_ORDER, 1).drop("rank")


def normalize_types(graph: Graph, moment: datetime) -> Change:
    """Standardize each type to its most frequent spelling and deduplicate the resulting edges.

    Spellings are grouped by normalized form, and the oldest of any duplicate edges is kept. Retyped
    entities have ``updated_at`` set to ``moment``. The result has one row per affected entity or
    edge, with an ``action`` of ``retyped`` or ``removed``.
    """
    entities = materialize(_normalize_type_spellings(graph.entities, "entity_type"))
    edges = _with_conflicting_edges(
        graph, _normalize_type_spellings(graph.relations, "relation_type")
    )
    edges = edges.withColumn("old_type", coalesce("old_type", "relation_type"))
    unique_edges = materialize(_deduplicate_edges(edges))

    def build_report(
        table: str, df: DataFrame, name_col: str, type_col: str, action: str
    ) -> DataFrame:
        return df.selectExpr(
            *(f"'{table}' AS table_name", "id", f"{name_col} AS name"),
            *("old_type", f"{type_col} AS new_type", f"'{action}' AS action"),
        )

    retyped = unique_edges.filter("old_type <> relation_type")
    removed = edges.subtract(unique_edges)
    reports = (
        build_report("entities", entities, "name", "entity_type", "retyped"),
        build_report("relations", retyped, "from_name", "relation_type", "retyped"),
        build_report("relations", removed, "from_name", "relation_type", "removed"),
    )
    return replace_rows(
        graph,
        {
            "entities": entities,
            "relations": edges.withColumn("relation_type", col("old_type")),
        },
        {
            "entities": entities.withColumn(
                "updated_at", timestamp_ntz_literal(moment)
            ),
            "relations": unique_edges,
        },
        cascade=False,
    ).returning(union_all(reports))


def _normalize_type_spellings(df: DataFrame, column: str) -> DataFrame:
    """Replace variant spellings in ``column`` with the most frequent one.

    Returns only the changed rows, with the previous value in ``old_type``.
    """
    spellings = df.groupBy(column).count().withColumn("folded", normalize_name(column))
    spellings = spellings.filter("folded <> ''")
    most_frequent = expr(f"min_by({column}, (-count, {column})) AS usual")
    canonical = spellings.groupBy("folded").agg(most_frequent)
    corrections = (
        lookup(spellings, canonical, "folded")
        .filter(f"{column} <> usual")
        .select(column, "usual")
    )
    affected = lookup(df, materialize(corrections), column)
    return affected.withColumns({"old_type": col(column), column: col("usual")}).drop(
        "usual"
    )


def delete_subtrees(
    graph: Graph, roots: DataFrame, parent_type: str = "belongs_to"
) -> Change:
    """Delete the named roots and all their descendants along ``parent_type`` edges.

    The result holds the deleted entities, with their ``depth`` and ``n_facts``.
    """
    snapshot = to_snapshot(graph)
    child_links = reverse_links(directed_links(snapshot, parent_type))
    reachable = breadth_first_search(lookup_entities(snapshot, roots), child_links)
    to_delete = with_fact_counts(graph, reachable.join(snapshot.entities, "id"))
    to_delete = materialize(
        to_delete.selectExpr("name", "entity_type", "hops AS depth", "n_facts")
    )
    return delete_entities(graph, to_delete).returning(to_delete)


def erase_entities_and_mentions(graph: Graph, names: DataFrame) -> Change:
    """Delete the named entities, their facts and edges, and all other facts that mention them.

    The result is an audit log with the ``reason`` for each deleted row.
    """
    entities = materialize(lookup_entities(graph, names))
    texts = graph.observations.select("content").distinct()
    texts = materialize(texts.withColumn("id", monotonically_increasing_id()))
    matched_texts = texts.join(
        find_phrase_occurrences(texts, build_name_phrases(entities)), "id", "left_semi"
    )
    facts = materialize(
        lookup(graph.observations, matched_texts, "content", "left_semi")
    )
    change = replace_rows(graph, {"entities": entities, "observations": facts}, {})

    deleted = graph.removed_by(change)
    owners = entities.selectExpr("name AS entity_name", "true AS owned")
    reports = (
        deleted.entities.selectExpr("id", "name", "'requested' AS reason"),
        lookup(deleted.observations, owners, "entity_name", "left").selectExpr(
            "id", "entity_name AS name", "if(owned, 'owned', 'mention') AS reason"
        ),
        deleted.relations.selectExpr("id", "from_name AS name", "'linked' AS reason"),
    )
    audit_log = union_all(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in zip(TABLES, reports)
    )
    return change.returning(audit_log)
