"""Jobs that import and export the graph across stores, JSON documents and databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from factweave.changelog.calls import read_calls
from factweave.changelog.replay import replay_calls
from factweave.jobs.outputs import open_store, output_path
from factweave.model import TABLES, Graph
from factweave.operators.read import compare_graphs, read_graph, things
from factweave.plans import ordering
from factweave.plans.joins import union_all
from factweave.plans.lineage import scratch_scope
from factweave.sources import json_answers, json_documents, relational
from factweave.sources import store as stores
from factweave.sources.database import DEFAULT_CONNECTIONS, Database
from factweave.sources.dataset import Dataset
from factweave.sources.json_documents import Documents
from factweave.sources.relational import largest_id
from factweave.sources.tables import TableStore


def _row_counts(store: TableStore) -> DataFrame:
    version = store.version()
    return union_all(
        store.read(name, version).selectExpr(
            f"'{name}' AS table_name", "count(*) AS n_rows"
        )
        for name in TABLES
    )


def init_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create, load and reinitialize the id-keyed tables, returning row counts for each phase.

    The load is skipped if the store has ever been written to or is keyed by name.
    """
    path = output_path(spark, output_dir)
    store = stores.init_snapshot(spark, path)
    counts = {"created": _row_counts(store)}
    version = store.version()
    if stores.is_id_keyed(version) and not any(version.folders.values()):
        store.commit(replace=Dataset(spark, data_dir).snapshot().tables())
    counts["loaded"] = _row_counts(store)
    counts["restarted"] = _row_counts(stores.init_snapshot(spark, path))
    return union_all(
        df.select(lit(phase).alias("phase"), "*") for phase, df in counts.items()
    )


def save_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dataset's graph as the store's next version, and count the rows written."""
    graph = Dataset(spark, data_dir).graph()
    return _row_counts(stores.save_graph(graph, output_path(spark, output_dir)))


def load_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all rows in the store's latest version with their creation timestamps."""
    return things(
        open_store(Dataset(spark, data_dir), output_dir).load(), "id", "created_at"
    )


def import_relational(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the id-keyed tables into a store, and report each row as loaded or orphaned."""
    store = stores.GraphStore(spark, output_path(spark, output_dir))
    relational.import_relational(Dataset(spark, data_dir).snapshot(), store)
    projections = {
        "entities": ("name", "entity_type AS value"),
        "observations": ("entity_name AS name", "content AS value"),
        "relations": (
            "from_name AS name",
            "to_name AS target",
            "relation_type AS value",
        ),
    }
    outputs = [(name, name, "loaded") for name in TABLES]
    outputs += [
        (f"orphan_{name}", name, "orphan") for name in ("observations", "relations")
    ]
    return union_all(
        store.read(table).selectExpr(
            f"'{source_table}' AS source_table",
            "id",
            *projections[source_table],
            "created_at",
            f"'{status}' AS status",
        )
        for table, source_table, status in outputs
    ).select("source_table", "id", "name", "target", "value", "created_at", "status")


def export_relational(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the graph as id-keyed tables with consecutive ids, and return their rows."""
    graph = Dataset(spark, data_dir).graph()
    exported = relational.export_relational(graph, output_path(spark, output_dir))
    projections = {
        "entities": ("name", "entity_type AS value"),
        "observations": ("entity_id", "content AS value"),
        "relations": (
            "from_entity_id AS entity_id",
            "to_entity_id",
            "relation_type AS value",
        ),
    }
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "id", *projections[name], "created_at")
        for name, df in exported.tables().items()
    ).select(
        "table_name", "id", "entity_id", "to_entity_id", "name", "value", "created_at"
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ``serial`` numbers to facts in insertion order."""
    facts = Dataset(spark, data_dir).snapshot().observations.select("id")
    return ordering.assign_ids(facts, ["id"], "serial")


def database_round_trip(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    options: tuple[str, ...] = (),
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Write the graph to a SQL database and read it back."""
    database = Database.configured(spark, url, options, connections)
    database.write(Dataset(spark, data_dir).snapshot())
    return read_graph(database.read()).rows()


def sync_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    options: tuple[str, ...] = (),
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Seed the SQL database if it is empty, sync it to the end of the log, and read it back.

    ``kept_id`` holds the original id of each row that no call modified.
    """
    dataset = Dataset(spark, data_dir)
    database = Database.configured(spark, url, options, connections)
    snapshot = dataset.snapshot()
    if database.is_empty():
        database.write(snapshot)
    with scratch_scope(spark):
        graph = snapshot.named()
        updated = graph.apply(
            replay_calls(snapshot, read_calls(dataset.table("call_log")))
        )
        database.sync(
            updated, {name: largest_id(df) for name, df in snapshot.tables().items()}
        )
    synced = read_graph(database.read(with_origins=True).named())
    return synced.rows("if(batch = 0, id, NULL) AS kept_id", "created_at")


def to_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entity pages and edges in one DataFrame, using their public field names."""
    return union_all(json_documents.to_wire(Dataset(spark, data_dir).stored()))


def export_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the graph as JSON documents and read it back."""
    path = output_path(spark, output_dir)
    json_documents.export_json(Dataset(spark, data_dir).stored(), path)
    return read_graph(json_documents.restore_json(spark, path)).rows()


def export_answers_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = "words",
    compression: str = "gzip",
) -> DataFrame:
    """Export all saved search and ``open_nodes`` results as JSON and read them back."""
    dataset = Dataset(spark, data_dir)
    path = output_path(spark, output_dir)
    queries = dataset.table("saved_searches")
    names = dataset.requests("open_nodes")
    analyzer = dataset.analyzer(tokenizer)
    json_answers.export_answers(
        dataset.stored(), path, queries, names, analyzer, compression
    )
    return json_answers.read_answers(spark, path)


def merge_graph_dumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the JSON dumps into the store, and return the merged graph."""
    dataset = Dataset(spark, data_dir)
    store = open_store(dataset, output_dir)
    with scratch_scope(spark):
        documents = Documents.parse(dataset.table("graph_dumps"))
        change = json_documents.merge_documents(store.load(), documents)
        json_documents.publish_documents(store, change)
    return read_graph(store.load()).rows()


def audit_graph_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a migration would reject, ignore or skip in each JSON dump."""
    documents = Documents.parse(Dataset(spark, data_dir).table("graph_dumps"))
    return json_documents.audit_documents(documents)


def reconcile_graph_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities, facts and edges that differ between the graph and its JSON dumps."""
    dataset = Dataset(spark, data_dir)
    empty_graph = Graph.empty(spark)
    documents = Documents.parse(dataset.table("graph_dumps"))
    dumped_graph = empty_graph.apply(
        json_documents.import_documents(empty_graph, documents)
    )
    return compare_graphs(dataset.snapshot(), dumped_graph, ("n_stored", "n_dumped"))
