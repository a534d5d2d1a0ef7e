"""Read a full graph or the subgraph for selected entities, in either table layout."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collate, count_if, expr

from factweave.functions.lists import ordered_list
from factweave.model import TRIPLE, G, GraphTables
from factweave.plans.joins import (
    edges_within_groups,
    find_existing_keys,
    lookup,
    union_all,
)
from factweave.plans.lineage import materialize
from factweave.plans.ordering import assign_ids, with_row_number
from factweave.plans.parallelism import run_concurrently

FACTS_PER_PAGE = 1_000
RECORD_COLUMNS = ("kind", "name", "value", "target")

# Projections that map entities, facts and edges onto RECORD_COLUMNS in a single flat table.
ENTITY_ROW = ("'entity' AS kind", "name", "entity_type AS value", "'' AS target")
FACT_ROW = (
    "'observation' AS kind",
    "entity_name AS name",
    "content AS value",
    "'' AS target",
)
EDGE_ROW = (
    "'relation' AS kind",
    "from_name AS name",
    "relation_type AS value",
    "to_name AS target",
)


def lookup_entities(graph: GraphTables, names: DataFrame | Iterable[str]) -> DataFrame:
    """Look up entities by exact name, given an iterable or a DataFrame with a ``name`` column."""
    if isinstance(names, DataFrame):
        return graph.entities.join(names.select("name").distinct(), "name", "left_semi")
    return graph.entities.filter(col("name").isin(list(names)))


def lookup_relations(graph: GraphTables, triples: DataFrame) -> DataFrame:
    """Return the given (``from_name``, ``to_name``, ``relation_type``) triples that exist."""
    return find_existing_keys(triples, graph.name_edges(graph.relations), TRIPLE)


def _filter_by_entities(
    graph: GraphTables, rows: DataFrame, key_col: str, entities: DataFrame
) -> DataFrame:
    keys = entities.select(col(graph.KEY).alias(key_col))
    return lookup(rows, keys, key_col, "left_semi")


def induced_edges(graph: GraphTables, entities: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in ``entities``."""
    outgoing = _filter_by_entities(graph, graph.relations, graph.SOURCE, entities)
    return _filter_by_entities(graph, outgoing, graph.TARGET, entities)


def subgraph(graph: G, entities: DataFrame) -> G:
    """Return the subgraph induced by a subset of ``graph.entities``, including all their facts."""
    selected = materialize(entities)
    return replace(
        graph,
        entities=selected,
        observations=_filter_by_entities(
            graph, graph.observations, graph.OWNER, selected
        ),
        relations=induced_edges(graph, selected),
    )


def number_facts(graph: GraphTables) -> DataFrame:
    """Return facts with ``pos``, a 1-based row number within each entity, oldest first."""
    facts = graph.observations.filter(col(graph.OWNER).isNotNull())
    return with_row_number(facts, [graph.OWNER], graph.FACT_ORDER, "pos")


def entity_observations(
    graph: GraphTables, names: DataFrame | Iterable[str]
) -> DataFrame:
    """Return the facts of the named entities, one per row, oldest first."""
    selected = subgraph(graph, lookup_entities(graph, names))
    facts = selected.name_facts(number_facts(selected))
    return facts.select("entity_name", "pos", "content", "created_at").orderBy(
        "entity_name", "pos"
    )


def attach_observations(
    graph: GraphTables, facts: DataFrame | None = None
) -> DataFrame:
    """Join entities to their facts; an entity without any gets one row with null fact columns.

    ``facts`` can replace ``graph.observations`` if it covers the same entities, as paged facts do.
    """
    facts = graph.observations if facts is None else facts
    entities = graph.entities.select(
        col(graph.KEY).alias(graph.OWNER), "name", "entity_type"
    )
    # A left join would be simpler, but Spark cannot split skewed partitions on its right side.
    owner_keys = graph.observations.select(graph.OWNER).distinct()
    without_facts = entities.join(owner_keys, graph.OWNER, "left_anti")
    return union_all([lookup(facts, entities, graph.OWNER), without_facts]).drop(
        graph.OWNER
    )


def with_fact_counts(graph: GraphTables, entities: DataFrame) -> DataFrame:
    """Add ``n_facts`` to a DataFrame that has the entity key column."""
    counts = graph.observations.groupBy(graph.OWNER).count().toDF(graph.KEY, "n_facts")
    return lookup(entities, counts, graph.KEY, "left").fillna(0, "n_facts")


def collect_observations(
    graph: GraphTables, page_size: int = FACTS_PER_PAGE
) -> DataFrame:
    """Collect each entity's facts into ordered arrays, one row per ``page`` of ``page_size`` facts.

    Pagination bounds the row size for large entities. An entity without facts has an empty page 0.
    """
    page = expr(f"CAST((pos - 1) DIV {page_size} AS int)").alias("page")
    pages = (
        number_facts(graph)
        .groupBy(graph.OWNER, page)
        .agg(ordered_list("pos", "content").alias("observations"))
    )
    return attach_observations(graph, pages).selectExpr(
        "name",
        "coalesce(page, 0) AS page",
        "entity_type",
        "coalesce(observations, array()) AS observations",
    )


def _sort_rows(
    rows: DataFrame, text_cols: Iterable[str], collation: str | None, *tiebreakers: str
) -> DataFrame:
    # Also sort by the raw column to break ties between strings that the collation treats as equal.
    sort_keys = [
        sort_key
        for column in text_cols
        for sort_key in (
            [collate(column, collation), column] if collation else [column]
        )
    ]
    return rows.orderBy(*sort_keys, *tiebreakers)


def sort_entities(entities: DataFrame, collation: str | None = None) -> DataFrame:
    """Sort entities by name, then page. Without a collation, names sort by code point."""
    return _sort_rows(
        entities, ["name"], collation, *({"page"} & set(entities.columns))
    )


def sort_relations(relations: DataFrame, collation: str | None = None) -> DataFrame:
    """Sort edges by source name, target name and type."""
    return _sort_rows(relations, TRIPLE, collation)


@dataclass(frozen=True)
class GraphView:
    """The result of a graph read, available in nested or flat form."""

    graph: GraphTables

    def entities(self, collation: str | None = None) -> DataFrame:
        """Return ``name``, ``page``, ``entity_type`` and ``observations``, sorted by name."""
        return sort_entities(collect_observations(self.graph), collation)

    def relations(self, collation: str | None = None) -> DataFrame:
        """Return ``from_name``, ``to_name`` and ``relation_type``, sorted by those columns."""
        return sort_relations(self._edges().select(*TRIPLE), collation)

    def rows(self, *columns: str) -> DataFrame:
        """Return one row per entity, fact and edge.

        ``pos`` is a fact's position within its entity, and 0 for entities and edges. ``columns``
        are additional SQL expressions that must be valid for all three record types.
        """
        return union_all(
            [
                self.graph.entities.selectExpr(*ENTITY_ROW, "0L AS pos", *columns),
                self._fact_rows(*columns),
                self._edges().selectExpr(*EDGE_ROW, "0L AS pos", *columns),
            ]
        )

    def numbered_rows(self) -> DataFrame:
        """Like ``rows``, but ``pos`` also numbers entities and edges in sort order."""
        entities = self.graph.entities.selectExpr(*ENTITY_ROW)
        edges = self._edges().selectExpr(*EDGE_ROW)
        return union_all(
            run_concurrently(
                lambda: assign_ids(entities, ["name"], "pos"),
                self._fact_rows,
                lambda: assign_ids(edges, ["name", "target", "value"], "pos"),
            )
        )

    def _edges(self) -> DataFrame:
        return self.graph.name_edges(self.graph.relations)

    def _fact_rows(self, *columns: str) -> DataFrame:
        facts = self.graph.name_facts(number_facts(self.graph))
        return facts.selectExpr(*FACT_ROW, "pos", *columns)


def read_graph(graph: GraphTables) -> GraphView:
    """Return a view of all entities, facts and edges."""
    return GraphView(graph)


def open_nodes(graph: GraphTables, names: DataFrame | Iterable[str]) -> GraphView:
    """Return the named entities, their facts and the edges between them, ignoring unknown names."""
    return GraphView(subgraph(graph, lookup_entities(graph, names)))


def open_nodes_many(graph: GraphTables, requests: DataFrame) -> DataFrame:
    """Run a batch of ``open_nodes`` calls; ``requests`` has one row per ``call_seq`` and ``name``.

    Each call yields one row per matched entity, with ``n_facts``, and one per edge between them.
    """
    selected = subgraph(graph, lookup_entities(graph, requests))
    requested = requests.select("call_seq", "name").distinct()
    matched = materialize(
        lookup(requested, with_fact_counts(selected, selected.entities), "name")
    )
    edges = edges_within_groups(
        selected.name_edges(selected.relations),
        matched.select("call_seq", graph.KEY),
        graph.SOURCE,
        graph.TARGET,
    )
    return matched.selectExpr("call_seq", *ENTITY_ROW, "n_facts").unionByName(
        edges.selectExpr("call_seq", *EDGE_ROW, "0L AS n_facts")
    )


def things(graph: GraphTables, *columns: str) -> DataFrame:
    """Flatten the graph into unordered records, one per entity, fact and edge.

    ``columns`` are additional SQL expressions that must be valid for all three record types.
    """
    return union_all(
        [
            graph.entities.selectExpr(*ENTITY_ROW, *columns),
            graph.name_facts(graph.observations).selectExpr(*FACT_ROW, *columns),
            graph.name_edges(graph.relations).selectExpr(*EDGE_ROW, *columns),
        ]
    )


def compare_graphs(
    left: GraphTables, right: GraphTables, count_cols: tuple[str, str]
) -> DataFrame:
    """Return the entities, facts and edges whose row counts differ between two graphs.

    ``count_cols`` names the output columns for the left and right counts.
    """
    records = things(left, "true AS on_left").unionByName(
        things(right, "false AS on_left")
    )
    return (
        records.groupBy(*RECORD_COLUMNS)
        .agg(
            count_if("on_left").alias(count_cols[0]),
            count_if(~col("on_left")).alias(count_cols[1]),
        )
        .filter(col(count_cols[0]) != col(count_cols[1]))
    )
