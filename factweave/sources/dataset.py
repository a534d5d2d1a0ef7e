"""A directory of Parquet tables holding a graph snapshot and its input requests and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factweave.files import Files
from factweave.functions.lexemes import Analyzer
from factweave.model import TABLES, Graph, Schema, Snapshot, to_ddl
from factweave.session import configure
from factweave.sources.relational import to_snapshot
from factweave.sources.store import is_id_keyed, load_graph
from factweave.sources.tables import TableStore

_ITEM_SCHEMA = {
    "call_seq": "bigint",
    "item_ord": "bigint",
    "called_at": "timestamp_ntz",
}

SCHEMAS: dict[str, Schema] = {
    **Snapshot.SCHEMAS,
    "entity_requests": {
        **_ITEM_SCHEMA,
        "name": "string",
        "entity_type": "string",
        "observations": "array<string>",
    },
    "observation_requests": {
        **_ITEM_SCHEMA,
        "tool": "string",
        "entity_name": "string",
        "contents": "array<string>",
    },
    "relation_requests": {
        **_ITEM_SCHEMA,
        "tool": "string",
        "from_name": "string",
        "to_name": "string",
        "relation_type": "string",
    },
    "name_requests": {**_ITEM_SCHEMA, "tool": "string", "name": "string"},
    "call_log": {
        "call_seq": "bigint",
        "called_at": "timestamp_ntz",
        "logged_at": "timestamp_ntz",
        "body": "string",
    },
    "graph_dumps": {"doc_seq": "bigint", "body": "string"},
    "saved_searches": {"query_id": "bigint", "query": "string"},
    "compound_searches": {"query_id": "bigint", "query": "string"},
    "stop_words": {"word": "string"},
}

REQUEST_TABLES = {
    "create_entities": "entity_requests",
    "add_observations": "observation_requests",
    "create_relations": "relation_requests",
    "delete_observations": "observation_requests",
    "delete_relations": "relation_requests",
    "delete_entities": "name_requests",
    "open_nodes": "name_requests",
}

# Stop words are configuration serialized with every task, so the list must stay small.
_MAX_STOP_WORDS = 100_000


class Dataset:
    """Reads the tables ``<folder>/<name>.parquet`` with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{name}.parquet", name)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        # A streaming source path must be a directory or a glob; this glob also matches one file.
        return read_stream(self.spark, f"{self.folder}/{{{name}.parquet}}", name)

    def stored(self) -> Graph | Snapshot:
        """Read the three graph tables or, for a store, its latest version without rekeying it."""
        store = TableStore(self.spark, self.folder)
        version = store.version()
        if not version.number:
            return Snapshot(*(self.table(name) for name in TABLES))
        if is_id_keyed(version):
            return Snapshot(*(store.read(name, version) for name in TABLES))
        return load_graph(self.spark, self.folder, version.number)

    def snapshot(self) -> Snapshot:
        """Return the ``stored`` graph keyed by id."""
        stored = self.stored()
        return stored if isinstance(stored, Snapshot) else to_snapshot(stored)

    def graph(self) -> Graph:
        """Return the ``stored`` graph keyed by name."""
        stored = self.stored()
        return stored if isinstance(stored, Graph) else stored.named()

    def requests(self, tool: str) -> DataFrame:
        """Return the decoded request items of all calls to ``tool``."""
        df = self.table(REQUEST_TABLES[tool])
        return (
            df.filter(col("tool") == tool).drop("tool") if "tool" in df.columns else df
        )

    def delivery(self) -> dict[str, DataFrame]:
        """Return the decoded request items of all calls, keyed by tool."""
        return {tool: self.requests(tool) for tool in REQUEST_TABLES}

    def analyzer(self, tokenizer: str = "words") -> Analyzer:
        """Build an English analyzer with the dataset's stop words, falling back to the defaults."""
        if not Files(self.spark, self.folder).exists("stop_words.parquet"):
            return Analyzer(tokenizer=tokenizer)
        stop_words = self.table("stop_words").take(_MAX_STOP_WORDS + 1)
        if len(stop_words) > _MAX_STOP_WORDS:
            raise ValueError(f"a stop list may hold at most {_MAX_STOP_WORDS} words")
        return Analyzer(frozenset(row.word for row in stop_words), tokenizer)


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet files at ``path`` with the schema of ``table``."""
    return spark.read.schema(to_ddl(SCHEMAS[table])).parquet(path)


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` with the schema of ``table``."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
