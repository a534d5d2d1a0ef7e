"""Versioned storage for a graph, its text index and the reports of the jobs that changed it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from factweave.functions.lexemes import Analyzer
from factweave.model import REMOVALS, TABLES, Change, Graph, Snapshot
from factweave.plans.lineage import scratch_scope
from factweave.search.postings import (
    POSTINGS_SCHEMA,
    build_postings,
    join_text_tombstones,
    build_text_tombstones,
)
from factweave.sources.tables import TableStore, Version

# Once any graph table reaches this many writes, the next change compacts the graph, purging
# deleted rows.
MAX_WRITES = 32

_REMOVAL_TABLES = {target: f"removed_{target}" for _, target, _ in REMOVALS}
_GRAPH_TABLES = (*TABLES, *_REMOVAL_TABLES.values(), "postings", "removed_texts")
# Range partitioning on the full key spreads a frequent lexeme's postings across several files.
_CLUSTERING = {"postings": tuple(POSTINGS_SCHEMA), "journal": ("call_seq",)}


class GraphStore(TableStore):
    """A versioned, merge-on-read store for a ``Graph``.

    ``apply`` writes only a change's new rows and tombstones, and ``load`` applies the tombstones.
    ``save`` rewrites the whole graph. Once the store has a text index, both write methods update it
    in the same version as the graph.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _CLUSTERING)

    def version(self, key: int | str | None = None) -> Version:
        """Return the requested version, using the current schemas for the graph tables."""
        version = super().version(key)
        if is_id_keyed(version):
            raise ValueError(f"{self.path} holds id-keyed tables, not a graph store")
        return replace(version, schemas={**version.schemas, **Graph.SCHEMAS})

    def load(self, version: Version | None = None) -> Graph:
        """Load the graph at ``version``, defaulting to the latest committed version."""
        version = version or self.version()
        if not version.number:
            raise LookupError(f"{self.path} holds no graph")
        tombstones = {
            name: self.read(table, version)
            for name, table in _REMOVAL_TABLES.items()
            if version.folders.get(table)
        }
        raw_graph = Graph(*(self.read(name, version) for name in TABLES))
        return raw_graph.apply(Change(0, version.batch, removed=tombstones))

    def analyzer(self, version: Version | None = None) -> Analyzer | None:
        """Return the text index's analyzer, or ``None`` if the store has no index."""
        settings = (version or self.version()).notes.get("analyzer")
        return Analyzer.from_settings(settings) if settings else None

    def postings(self, version: Version | None = None) -> DataFrame:
        """Return the text index at ``version``, including the ``batch`` that wrote each row."""
        version = version or self.version()
        raw_postings = self.read("postings", version)
        if not version.folders.get("removed_texts"):
            return raw_postings
        return join_text_tombstones(
            raw_postings, self.read("removed_texts", version), "anti"
        )

    def build_index(self, analyzer: Analyzer = Analyzer()) -> Version:
        """Rebuild the index of all names and facts. Later changes update it incrementally."""
        latest = self.version()
        with scratch_scope(self.spark):
            return self.commit(
                replace={
                    "postings": _build_batch_postings(
                        self.load(latest), analyzer, latest.batch
                    )
                },
                notes={"analyzer": analyzer.settings()},
                base=latest.emptied("removed_texts"),
            )

    def save(
        self,
        graph: Graph,
        reports: Mapping[str, DataFrame] | None = None,
        analyzer: Analyzer | None = None,
    ) -> Version:
        """Publish ``graph`` as the next version, also overwriting the given report tables.

        The graph is indexed with ``analyzer``, falling back to the store's current one, if any.
        """
        latest = self.version()
        # An overwrite counts as a batch, so changes computed from the old graph are rejected.
        batch = max(graph.batch, latest.batch + 1) if latest.number else graph.batch
        tables = {**_sort_by_name(graph), **(reports or {})}
        metadata = {"batch": batch, "cause": None}
        staged = self.stage(tables, None, metadata, latest.emptied(*_GRAPH_TABLES))
        if analyzer := analyzer or self.analyzer(latest):
            # Index the staged files to avoid recomputing ``graph``.
            with scratch_scope(self.spark):
                staged = self.stage(
                    replace={
                        "postings": _build_batch_postings(
                            self.load(staged), analyzer, batch
                        )
                    },
                    notes={"analyzer": analyzer.settings()},
                    base=replace(staged, number=latest.number),
                )
        return self.publish(staged)

    def apply(
        self,
        change: Change,
        onto: Version | None = None,
        append: Mapping[str, DataFrame] | None = None,
        cause: Mapping[str, Any] | None = None,
    ) -> Version:
        """Apply ``change`` to version ``onto`` (default: latest) and publish the next version.

        If ``onto`` is an earlier version, the change and its reports supersede later writes.
        ``append`` holds rows for additional tables, and ``cause`` is kept in the version metadata
        until the graph changes again.
        """
        return self.publish(self.stage_change(change, onto, append, cause))

    def stage_change(
        self,
        change: Change,
        onto: Version | None = None,
        append: Mapping[str, DataFrame] | None = None,
        cause: Mapping[str, Any] | None = None,
    ) -> Version:
        """Stage the same writes as ``apply`` without publishing them."""
        latest = self.version()
        onto = onto or latest
        if change.base != max(latest.batch, onto.batch):
            raise ValueError(
                "the change was computed from an older version or another graph"
            )
        if analyzer := self.analyzer(latest):
            change = change.materialized()
        base = latest.reverted(onto, *_GRAPH_TABLES, *change.reports)
        overwrites = {}
        appends = {**change.reports, **(append or {})}
        if needs_compaction := max(map(base.n_writes, _GRAPH_TABLES)) >= MAX_WRITES:
            overwrites |= _sort_by_name(self.load(onto).apply(change))
            base = base.emptied(*_GRAPH_TABLES)
        else:
            appends |= change.added
            appends |= {
                _REMOVAL_TABLES[name]: keys for name, keys in change.removed.items()
            }

        if analyzer:
            graph = self.load(onto)
            appends["postings"] = _build_batch_postings(
                graph.added_by(change), analyzer, change.batch
            )
            appends["removed_texts"] = build_text_tombstones(
                graph.removed_by(change), change.batch
            )
            if self.analyzer(onto) != analyzer:
                overwrites["postings"] = _build_batch_postings(
                    graph.apply(change), analyzer, change.batch
                )
            elif needs_compaction:
                overwrites["postings"] = self.postings(onto).unionByName(
                    appends["postings"]
                )
        return self.stage(
            overwrites, appends, {"batch": change.batch, "cause": cause}, base
        )


def is_id_keyed(version: Version) -> bool:
    """Return whether ``version`` contains id-keyed ``Snapshot`` tables."""
    return Snapshot.OWNER in version.schemas.get("observations", ())


def _build_batch_postings(graph: Graph, analyzer: Analyzer, batch: int) -> DataFrame:
    return build_postings(graph, analyzer).withColumn(
        "batch", lit(batch).cast("bigint")
    )


def _sort_by_name(graph: Graph) -> dict[str, DataFrame]:
    """Sort each table by name within partitions, so name lookups can skip most Parquet pages."""
    sort_keys = dict(zip(TABLES, (graph.KEY, graph.OWNER, graph.SOURCE)))
    return {
        table: getattr(graph, table).sortWithinPartitions(sort_keys[table])
        for table in TABLES
    }


def init_graph(spark: SparkSession, path: str) -> GraphStore:
    """Open the store at ``path``, creating an empty graph if none exists."""
    return GraphStore(spark, path).create(Graph.SCHEMAS)


def init_snapshot(spark: SparkSession, path: str) -> TableStore:
    """Open the id-keyed tables at ``path``, creating empty ones if no store exists."""
    return TableStore(spark, path).create(Snapshot.SCHEMAS)


def load_graph(spark: SparkSession, path: str, version: int | None = None) -> Graph:
    """Load a version of the graph stored at ``path``, defaulting to the latest committed one."""
    store = GraphStore(spark, path)
    return store.load(store.version(version))


def save_graph(graph: Graph, path: str, **reports: DataFrame) -> GraphStore:
    """Publish ``graph``, and any ``reports``, as the next version of the store at ``path``."""
    store = GraphStore(graph.spark, path)
    store.save(graph, reports)
    return store
