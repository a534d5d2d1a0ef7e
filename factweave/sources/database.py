"""Bulk reads and writes of the id-keyed tables over JDBC."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from factweave.model import (
    KEYS,
    ORIGIN,
    TABLES,
    Graph,
    Snapshot,
    conform_to_schema,
    empty_table,
)
from factweave.plans.lineage import is_local, materialize, scratch_path, scratch_scope
from factweave.plans.ordering import assign_ids
from factweave.plans.parallelism import run_concurrently
from factweave.sources.database_schema import CALL_PLACE, SCHEMAS, definitions
from factweave.sources.relational import largest_id, with_foreign_keys

URL_SETTING = "spark.factweave.jdbc.url"
DEFAULT_CONNECTIONS = 10


@dataclass(frozen=True)
class Database:
    """A SQL database accessed over JDBC, with at most ``connections`` tasks per table.

    ``options`` are Spark JDBC data source options, such as ``user`` and ``password``.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict)
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def configured(
        cls,
        spark: SparkSession,
        url: str | None = None,
        options: tuple[str, ...] = (),
        connections: int = DEFAULT_CONNECTIONS,
    ) -> Database:
        """Build a ``Database`` from ``url`` (default: ``URL_SETTING``) and ``name=value`` options.

        If no URL is set, a local session gets a new embedded database visible only to its own
        process. A cluster requires a database that all executors can reach.
        """
        url = url or spark.conf.get(URL_SETTING, None)
        if not url:
            if not is_local(spark):
                raise RuntimeError(
                    f"set {URL_SETTING} to a database that all executors can reach"
                )
            db_path = urlparse(scratch_path(spark, "database")).path
            spark._jvm.System.setProperty("derby.stream.error.file", f"{db_path}.log")
            url = f"jdbc:derby:{db_path};create=true"
        return cls(
            spark, url, dict(option.split("=", 1) for option in options), connections
        )

    def create_tables(self) -> None:
        """Create any missing tables and their key constraints in a single transaction."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            for table, statements in definitions(self.url).items():
                get_tables = partial(metadata.getTables, None, connection.getSchema())
                if not any(
                    get_tables(name, None).next() for name in (table, table.upper())
                ):
                    for statement in statements:
                        connection.createStatement().execute(statement)

    def is_empty(self) -> bool:
        """Create any missing tables and return whether the database has no entities."""
        self.create_tables()
        return self._read("entities").isEmpty()

    def write(self, snapshot: Snapshot) -> None:
        """Load a snapshot, excluding orphaned rows and creating any missing tables.

        Rows whose id already exists are skipped, so an interrupted load is safe to rerun.
        """
        self.create_tables()
        with scratch_scope(self.spark):
            self._add_missing("entities", snapshot.entities)
            self._add_missing(
                "observations", snapshot.name_facts(snapshot.observations)
            )
            self._add_missing("relations", snapshot.name_edges(snapshot.relations))

    def sync(self, graph: Graph, max_used_ids: Mapping[str, int] | None = None) -> None:
        """Sync the database to ``graph``, writing only the rows that differ.

        Rows without an id get one above both the table's maximum and its ``max_used_ids`` entry.
        Assigned ids are persisted first, so they are stable across reruns and later syncs.
        """
        self.create_tables()
        with scratch_scope(self.spark):
            id_tasks = (
                partial(self._with_ids, table, df, (max_used_ids or {}).get(table, 0))
                for table, df in graph.tables().items()
            )
            snapshot = with_foreign_keys(Graph(*run_concurrently(*id_tasks)))
            for table in reversed(TABLES):
                self._remove_others(table, getattr(snapshot, table))
            self.write(snapshot)

    def read(self, with_origins: bool = False) -> Snapshot:
        """Snapshot the three tables, reading each once, in parallel, partitioned by ``id`` range.

        ``with_origins`` adds the originating call of each row whose id was assigned by ``sync``,
        with the batch set to 1.
        """

        def snapshot_table(table: str) -> DataFrame:
            df = self._read(table)
            if with_origins:
                origins = self._read(f"{table}_origins").withColumn("batch", lit(1))
                df = df.join(origins, "id", "left").fillna(0, [*ORIGIN])
            return materialize(df)

        return Snapshot(
            *run_concurrently(*(partial(snapshot_table, name) for name in TABLES))
        )

    def _with_ids(self, table: str, df: DataFrame, max_used_id: int) -> DataFrame:
        """Assign stable ids by key and call. Batch is excluded because late calls can change it."""
        key_hash = xxhash64(*KEYS[table], "created_at")
        df = conform_to_schema(
            df, {**Graph.SCHEMAS[table], **ORIGIN}, {"list_ord": "0"}
        )
        df = materialize(df.withColumn("key_hash", key_hash))
        origins_table = f"{table}_origins"
        without_ids = df.filter("id IS NULL").drop("id")
        join_keys = ["key_hash", *CALL_PLACE]
        existing_ids = materialize(self._read(origins_table))
        next_id = 1 + max(
            max_used_id, *map(largest_id, (df, existing_ids, self._read(table)))
        )
        unmatched = without_ids.select("batch", *join_keys).join(
            existing_ids, join_keys, "left_anti"
        )
        new_ids = assign_ids(unmatched, list(ORIGIN), start=next_id).drop("batch")
        self._add_missing(origins_table, new_ids)
        with_ids = without_ids.join(existing_ids.unionByName(new_ids), join_keys)
        return df.filter("id IS NOT NULL").unionByName(with_ids)

    def _remove_others(self, table: str, source_df: DataFrame) -> None:
        """Delete rows not in ``source_df`` via a staging table of ids, as Spark can only insert."""
        stale_rows = self._read(table).subtract(
            conform_to_schema(source_df, SCHEMAS[table])
        )
        self._execute("DELETE FROM pending_removals")
        self._insert("pending_removals", stale_rows.select("id"))
        self._execute(
            f"DELETE FROM {table} WHERE id IN (SELECT id FROM pending_removals)"
        )

    def _add_missing(self, table: str, df: DataFrame) -> None:
        def filter_new_rows(candidates: DataFrame) -> DataFrame:
            return materialize(
                candidates.join(self._read(table).select("id"), "id", "left_anti")
            )

        pending = filter_new_rows(conform_to_schema(df, SCHEMAS[table]))
        while True:
            try:
                return self._insert(table, pending)
            except Py4JJavaError:
                # A task lost just after committing is retried and conflicts with its own rows.
                # If the attempt inserted nothing, the failure is a real constraint violation.
                attempted, pending = pending, filter_new_rows(pending)
                if pending.count() == attempted.count():
                    raise

    def _insert(self, table: str, df: DataFrame) -> None:
        writer = df.repartition(self.connections, "id").sortWithinPartitions("id").write
        writer.format("jdbc").options(**self._options(table)).mode("append").save()

    def _options(self, table: str) -> dict[str, str]:
        return {
            "url": self.url,
            "dbtable": table,
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
        }

    def _read(self, table: str) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(**self._options(table))
        # Use the column's exact casing, since quoted identifiers are case-sensitive.
        column_names = {column.lower(): column for column in reader.load().columns}
        key = column_names["id"]
        bounds_query = (
            f'(SELECT MIN("{key}") AS low, MAX("{key}") AS high FROM {table}) id_range'
        )
        low, high = reader.option("dbtable", bounds_query).load().first()
        if low is None:
            return empty_table(self.spark, SCHEMAS[table])
        partitioned_reader = reader.options(
            dbtable=table, partitionColumn=key, lowerBound=low, upperBound=high
        )
        return conform_to_schema(
            partitioned_reader.load().toDF(*column_names), SCHEMAS[table]
        )

    def _execute(self, statement: str) -> None:
        with self._transaction() as connection:
            connection.createStatement().execute(statement)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a transactional connection from the connection factory that Spark tasks use."""
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(self._options("entities"))
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        connection.setAutoCommit(False)
        try:
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
