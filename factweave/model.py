"""The data model: entities, the facts (observations) they own, and typed edges (relations).

A graph has two layouts. ``Graph`` is keyed by entity name, matching how requests refer to entities,
and is used for updates and storage. ``Snapshot`` is keyed by numeric id, as in a relational
database, and its compact keys suit graph algorithms. Reads and searches accept either layout.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import ClassVar, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from factweave.plans.joins import (
    apply_with_key_filter,
    lookup,
    match_removals,
    narrowed,
    union_all,
)
from factweave.plans.lineage import materialize
from factweave.plans.parallelism import run_concurrently

Schema = Mapping[str, str]

TABLES = ("entities", "observations", "relations")
FACT_KEY = ("entity_name", "content")
TRIPLE = ("from_name", "to_name", "relation_type")
KEYS = {"entities": ("name",), "observations": FACT_KEY, "relations": TRIPLE}
ID_TRIPLE = ("from_entity_id", "to_entity_id", "relation_type")
ITEM_ORDER = ("call_seq", "item_ord")

# Cascading delete rules. Each entry lists the affected table, the table targeted by the delete, and
# the columns of the affected table that reference the target's key.
CASCADE = (
    ("entities", "entities", ("name",)),
    ("observations", "entities", ("entity_name",)),
    ("observations", "observations", FACT_KEY),
    ("relations", "entities", ("from_name",)),
    ("relations", "entities", ("to_name",)),
    ("relations", "relations", TRIPLE),
)
# Maintenance operations can also delete an entity row without cascading, in order to rewrite it.
REMOVALS = (*CASCADE, ("entities", "entity_rows", ("name",)))

# Row provenance. An imported row keeps its relational ``id`` and has 0 in these columns. An
# inserted row has no id; it records the batch, call and item that added it.
ORIGIN = {
    "batch": "bigint",
    "call_seq": "bigint",
    "item_ord": "bigint",
    "list_ord": "int",
}
IMPORTED = dict.fromkeys(ORIGIN, "0")
ORIGIN_LABEL = f"CASE WHEN id IS NULL THEN concat_ws('.', {', '.join(ORIGIN)}) END"

# A row rewritten by maintenance keeps its origin and records the rewrite's batch in ``revised``.
_HISTORY_SCHEMA = dict.fromkeys(("id", "batch", *ITEM_ORDER, "revised"), "bigint")
_LAST_WRITTEN_BATCH = "coalesce(revised, batch)"


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def conform_to_schema(
    df: DataFrame, schema: Schema, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast the columns of ``schema``.

    Columns missing from ``df`` use their SQL expression in ``defaults``, or null if there is none.
    """
    exprs = {**(defaults or {}), **{name: name for name in df.columns}}
    return df.selectExpr(
        *(
            f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        )
    )


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return conform_to_schema(spark.range(1).limit(0), schema)


@dataclass(frozen=True)
class GraphTables(ABC):
    """The three tables of a graph and their join keys.

    ``batch`` is the number of the last batch of calls applied to the graph.
    """

    entities: DataFrame
    observations: DataFrame
    relations: DataFrame
    batch: int = 0

    SCHEMAS: ClassVar[Mapping[str, Schema]]
    KEY: ClassVar[str]
    OWNER: ClassVar[str]
    SOURCE: ClassVar[str]
    TARGET: ClassVar[str]
    FACT_ORDER: ClassVar[tuple[str, ...]]

    @property
    def spark(self) -> SparkSession:
        return self.entities.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}

    @abstractmethod
    def name_facts(self, facts: DataFrame) -> DataFrame:
        """Resolve the ``OWNER`` column to ``entity_name``, dropping orphans."""

    @abstractmethod
    def name_edges(self, edges: DataFrame) -> DataFrame:
        """Resolve edge endpoints to ``from_name`` and ``to_name``, dropping orphans."""

    @abstractmethod
    def named(self) -> Graph:
        """Return this graph keyed by name, dropping orphans."""

    @abstractmethod
    def near(self, table: str, keys: DataFrame) -> DataFrame:
        """Prefilter a table's name-keyed rows by ``keys``. May include false positives."""


G = TypeVar("G", bound=GraphTables)


@dataclass(frozen=True)
class Change:
    """The changeset produced by a set of calls. Its size scales with the calls, not the graph.

    It advances the graph from batch ``base`` to ``batch``. ``added`` holds new rows and ``removed``
    the keys to delete, both by table name; a delete affects only rows from earlier batches.
    ``reports`` holds side outputs such as failed calls, and ``result`` is the operation's optional
    return value.
    """

    base: int
    batch: int
    added: Mapping[str, DataFrame] = field(default_factory=dict)
    removed: Mapping[str, DataFrame] = field(default_factory=dict)
    reports: Mapping[str, DataFrame] = field(default_factory=dict)
    result: DataFrame | None = None

    def then(self, next_change: Change) -> Change:
        """Combine this change with a subsequent change computed on top of it."""
        return Change(
            self.base,
            next_change.batch,
            _merge_tables(self.added, next_change.added),
            _merge_tables(self.removed, next_change.removed),
            _merge_tables(self.reports, next_change.reports),
        )

    def reporting(self, **reports: DataFrame) -> Change:
        """Return a copy with additional side outputs."""
        return replace(self, reports=_merge_tables(self.reports, reports))

    def materialized(self) -> Change:
        """Return a copy with the added rows materialized, for plans that use them repeatedly."""
        writes = (partial(materialize, df) for df in self.added.values())
        return replace(self, added=dict(zip(self.added, run_concurrently(*writes))))

    def removed_keys(self, table: str) -> list[DataFrame]:
        """Return the delete keys for each rule affecting ``table``, renamed to its columns."""
        return [
            self.removed[target].drop("batch").toDF(*keys)
            for affected_table, target, keys in REMOVALS
            if affected_table == table and target in self.removed
        ]

    def returning(self, result: DataFrame) -> Change:
        """Return a copy with ``result`` as the operation's return value."""
        return replace(self, result=result)


def _merge_tables(*groups: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    names = dict.fromkeys(name for group in groups for name in group)
    return {
        name: union_all(group[name] for group in groups if name in group)
        for name in names
    }


@dataclass(frozen=True)
class Graph(GraphTables):
    """A name-keyed graph without orphans."""

    SCHEMAS = {
        "entities": {
            "name": "string",
            "entity_type": "string",
            "created_at": "timestamp_ntz",
            "updated_at": "timestamp_ntz",
            **_HISTORY_SCHEMA,
        },
        "observations": {
            "entity_name": "string",
            "content": "string",
            "created_at": "timestamp_ntz",
            **_HISTORY_SCHEMA,
            "list_ord": "int",
        },
        "relations": {
            "from_name": "string",
            "to_name": "string",
            "relation_type": "string",
            "created_at": "timestamp_ntz",
            **_HISTORY_SCHEMA,
        },
    }
    KEY = "name"
    OWNER = "entity_name"
    SOURCE = "from_name"
    TARGET = "to_name"
    FACT_ORDER = (
        "batch",
        *ITEM_ORDER,
        "list_ord",
        "created_at IS NULL",
        "created_at",
        "id",
    )

    @classmethod
    def empty(cls, spark: SparkSession) -> Graph:
        return cls(*(empty_table(spark, cls.SCHEMAS[name]) for name in TABLES))

    def name_facts(self, facts: DataFrame) -> DataFrame:
        return facts

    def name_edges(self, edges: DataFrame) -> DataFrame:
        return edges

    def named(self) -> Graph:
        return self

    def near(self, table: str, keys: DataFrame) -> DataFrame:
        df = getattr(self, table)
        if table == "observations":
            # Unlike the full key, ``content`` can be filtered before the join that resolves a
            # snapshot's entity names.
            df = narrowed(df, keys.select("content"))
        return narrowed(df, keys)

    def apply(self, change: Change) -> Graph:
        """Return the graph with ``change`` applied. Entity deletes cascade to facts and edges."""

        def apply_deletes(table: str, df: DataFrame) -> DataFrame:
            for affected_table, target, keys in REMOVALS:
                if affected_table == table and target in change.removed:
                    # Avoid an anti join: Spark would push it below the filter that lets unaffected
                    # rows bypass the join.
                    joined = match_removals(
                        df, change.removed[target], keys, "left", _LAST_WRITTEN_BATCH
                    )
                    df = joined.filter("removed_in IS NULL").select(*df.columns)
            return df

        tables = {
            table: apply_with_key_filter(
                df, change.removed_keys(table), partial(apply_deletes, table)
            )
            for table, df in _merge_tables(self.tables(), change.added).items()
        }
        return Graph(**tables, batch=change.batch)

    def removed_by(self, change: Change) -> Graph:
        """Return the rows of this graph that ``change`` deletes."""
        tables = {
            name: narrowed(df, *change.removed_keys(name)).withColumn(
                "gone", lit(False)
            )
            for name, df in self.tables().items()
        }
        for table, target, keys in REMOVALS:
            if target in change.removed:
                removals = change.removed[target]
                joined = match_removals(
                    tables[table], removals, keys, "left", _LAST_WRITTEN_BATCH
                )
                is_deleted = "gone OR removed_in IS NOT NULL AS gone"
                tables[table] = joined.selectExpr(*self.SCHEMAS[table], is_deleted)
        return Graph(*(df.filter("gone").drop("gone") for df in tables.values()))

    def added_by(self, change: Change) -> Graph:
        """Return the rows that ``change`` adds, excluding any that it later deletes."""
        return Graph.empty(self.spark).apply(change)


@dataclass(frozen=True)
class Snapshot(GraphTables):
    """An id-keyed copy of a graph.

    Tables copied at different times can contain orphans: facts and edges whose entity id is null or
    unknown. Orphans are ignored everywhere except in the audit and the migration.
    """

    SCHEMAS = {
        "entities": {
            "id": "bigint",
            "name": "string",
            "entity_type": "string",
            "created_at": "timestamp_ntz",
            "updated_at": "timestamp_ntz",
        },
        "observations": {
            "id": "bigint",
            "entity_id": "bigint",
            "content": "string",
            "created_at": "timestamp_ntz",
        },
        "relations": {
            "id": "bigint",
            "from_entity_id": "bigint",
            "to_entity_id": "bigint",
            "relation_type": "string",
            "created_at": "timestamp_ntz",
        },
    }
    KEY = "id"
    OWNER = "entity_id"
    SOURCE = "from_entity_id"
    TARGET = "to_entity_id"
    FACT_ORDER = ("created_at IS NULL", "created_at", "id")
    ID_COLUMNS = {Graph.OWNER: OWNER, Graph.SOURCE: SOURCE, Graph.TARGET: TARGET}

    def with_names(
        self, df: DataFrame, how: str = "inner", **id_columns: str
    ) -> DataFrame:
        """Add entity name columns. Each keyword maps a new column to the id column to look up."""
        for name, key in id_columns.items():
            names = self.entities.selectExpr(f"id AS {key}", f"name AS {name}")
            df = lookup(df, names, key, how)
        return df

    def name_facts(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        return self.with_names(facts, how, entity_name=self.OWNER)

    def name_edges(self, edges: DataFrame, how: str = "inner") -> DataFrame:
        return self.with_names(edges, how, from_name=self.SOURCE, to_name=self.TARGET)

    def named(self) -> Graph:
        """Return this graph keyed by name, dropping orphans.

        Rows without provenance columns are treated as imported.
        """
        return Graph(
            conform_to_schema(self.entities, Graph.SCHEMAS["entities"], IMPORTED),
            conform_to_schema(
                self.name_facts(self.observations),
                Graph.SCHEMAS["observations"],
                IMPORTED,
            ),
            conform_to_schema(
                self.name_edges(self.relations), Graph.SCHEMAS["relations"], IMPORTED
            ),
            self.batch,
        )

    def near(self, table: str, keys: DataFrame) -> DataFrame:
        """Prefilter by ``keys`` before resolving names, so most unmatched rows skip the shuffle."""
        df = reduce(narrowed, self.key_values(keys), getattr(self, table))
        return narrowed(getattr(replace(self, **{table: df}).named(), table), keys)

    def key_values(self, keys: DataFrame) -> list[DataFrame]:
        """Split fact or edge ``keys`` into one DataFrame per column, for filtering id-keyed rows.

        Entity names are mapped to ids, which may include false positives.
        """

        def get_filter_values(column: str) -> DataFrame:
            if column not in self.ID_COLUMNS:
                return keys.select(column)
            entities = narrowed(self.entities, keys.selectExpr(f"{column} AS name"))
            return entities.selectExpr(f"id AS {self.ID_COLUMNS[column]}")

        return [get_filter_values(column) for column in keys.columns]
