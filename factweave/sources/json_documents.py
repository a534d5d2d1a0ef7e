"""Read and write graphs as JSON Lines documents: ``{"entities": [...], "relations": [...]}``."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from factweave.files import Files
from factweave.functions.json_shapes import (
    ENTITY,
    RELATION,
    sql_type,
    typed,
    with_parsed_json,
)
from factweave.model import ITEM_ORDER, TRIPLE, Change, Graph, GraphTables
from factweave.operators.insert import (
    append_rows,
    create_relations,
    keep_first_item_facts,
    deduplicate_items,
    explode_facts,
    filter_new_entities,
    filter_new_observations,
    resolve_endpoints,
)
from factweave.operators.read import collect_observations, ordered_list
from factweave.plans.joins import union_all
from factweave.plans.lineage import materialize, scratch_scope
from factweave.plans.ordering import assign_ids
from factweave.plans.parallelism import repartition_small_input
from factweave.sources.store import GraphStore, init_graph
from factweave.sources.tables import Version

DOCUMENT = {"entities": [ENTITY], "relations": [RELATION]}
EXPORT_SCHEMA = (
    f"seq bigint, entities {sql_type([ENTITY])}, relations {sql_type([RELATION])}"
)

RECORDS_PER_DOCUMENT = 32

_ENTITY_FIELDS = ("name", "entity_type AS entityType", "observations")
_RELATION_FIELDS = (
    "from_name AS `from`",
    "to_name AS `to`",
    "relation_type AS relationType",
)
# Spark readers ignore files whose names start with an underscore.
_EXPORT_MARKER = "_GRAPH_EXPORT"


def to_wire(graph: GraphTables) -> tuple[DataFrame, DataFrame]:
    """Return entity pages and edges with their wire-format field names."""
    return (
        collect_observations(graph).selectExpr(*_ENTITY_FIELDS, "page"),
        graph.name_edges(graph.relations).selectExpr(*_RELATION_FIELDS),
    )


def number_records(pages: DataFrame, edges: DataFrame, *edge_columns: str) -> DataFrame:
    """Union entity pages and edges, adding a zero-based ``place`` index in output order."""
    entity_fields = ", ".join(_ENTITY_FIELDS)
    relation_fields = ", ".join(_RELATION_FIELDS)
    records = union_all(
        [
            pages.selectExpr(f"struct({entity_fields}) AS entity", "name", "page"),
            edges.selectExpr(
                f"struct({relation_fields}) AS relation",
                "from_name AS name",
                *edge_columns,
            ),
        ]
    )
    sort_keys = [
        "entity IS NULL",
        "name",
        "page",
        "relation.to",
        "relation.relationType",
    ]
    return assign_ids(records, sort_keys, "place", start=0)


def chunk_records(records: DataFrame) -> DataFrame:
    """Group numbered records into ordered, document-sized chunks keyed by ``run``."""
    return (
        records.withColumn("record", struct("entity", "relation", "page"))
        .groupBy(expr(f"place DIV {RECORDS_PER_DOCUMENT} AS run"))
        .agg(ordered_list("place", "record").alias("records"))
    )


def as_documents(chunks: DataFrame, *columns: str) -> DataFrame:
    """Convert each ``records`` array to a document, with the SQL expressions ``columns`` first."""
    return chunks.selectExpr(
        *columns,
        "array_compact(records.entity) AS entities",
        "array_compact(records.relation) AS relations",
    )


def export_json(graph: GraphTables, path: str) -> None:
    """Write ``graph`` to a new directory as documents numbered by ``seq``, entities before edges.

    An entity with more than one page of facts spans consecutive records. The export marker is
    written first, so that imports never mistake these continuation records for duplicates.
    """
    files = Files(graph.spark, path)
    if files.exists(""):
        raise FileExistsError(path)
    files.publish_text(
        _EXPORT_MARKER, "Later records of a name continue its list of facts.\n"
    )
    with scratch_scope(graph.spark):
        records = number_records(
            collect_observations(graph), graph.name_edges(graph.relations)
        )
        as_documents(chunk_records(records), "run AS seq").write.mode("append").json(
            path
        )


def restore_json(spark: SparkSession, path: str) -> Graph:
    """Restore a graph from ``export_json`` output at ``path``, failing on malformed documents."""
    documents = Documents.read_export(spark, path)
    empty_graph = Graph.empty(spark)
    return empty_graph.apply(
        append_rows(
            empty_graph,
            entities=deduplicate_items(documents.entities, ["name"]),
            observations=explode_facts(documents.entities, "name", "observations"),
            relations=documents.relations,
        )
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of the files at ``path`` as ``body``, numbered by file name and then line."""
    lines = spark.read.text(path).select(
        col("value").alias("body"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line"),
    )
    numbered = assign_ids(lines, ["file_path", "file_block_start", "line"], "doc_seq")
    return numbered.select("doc_seq", "body")


@dataclass(frozen=True)
class Documents:
    """Parsed documents. Records use the request item schema, with ``doc_seq`` as ``call_seq``.

    If ``is_export`` is set, later records with the same name are continuations, not duplicates.
    """

    rows: DataFrame
    is_export: bool = False

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Documents:
        """Parse the files at ``path``. Exports are ordered by ``seq``, others by file and line."""
        if Files(spark, path).exists(_EXPORT_MARKER):
            return cls.read_export(spark, path)
        return cls.parse(read_lines(spark, path))

    @classmethod
    def read_export(cls, spark: SparkSession, path: str) -> Documents:
        """Parse ``export_json`` output, failing on malformed documents."""
        exported = (
            spark.read.schema(EXPORT_SCHEMA).option("mode", "FAILFAST").json(path)
        )
        columns = (
            "entities",
            "relations",
            "string(NULL) AS reason",
            "string(NULL) AS body",
        )
        return cls(
            materialize(exported.selectExpr("seq AS doc_seq", *columns)), is_export=True
        )

    @classmethod
    def parse(cls, raw_df: DataFrame) -> Documents:
        """Parse and validate ``(doc_seq, body)`` rows. A malformed document is rejected in full."""
        parsed = (
            with_parsed_json(repartition_small_input(raw_df), "body", "json")
            .withColumn("document", expr(typed("json", DOCUMENT)))
            .selectExpr(
                "doc_seq",
                "document.*",
                """CASE WHEN json IS NULL THEN 'bad_json'
                        WHEN document IS NULL THEN 'bad_shape' END AS reason""",
                "CASE WHEN document IS NULL THEN body END AS body",
            )
        )
        return cls(materialize(parsed))

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter("reason IS NOT NULL").select(
            "doc_seq", "reason", "body"
        )

    @property
    def entities(self) -> DataFrame:
        return self._records("entities", "name", "entity_type", "observations")

    @property
    def relations(self) -> DataFrame:
        return self._records("relations", *TRIPLE)

    def _records(self, array_column: str, *columns: str) -> DataFrame:
        return (
            self.rows.select("doc_seq", posexplode(array_column))
            .selectExpr(
                "doc_seq", "CAST(pos AS bigint)", "CAST(NULL AS timestamp_ntz)", "col.*"
            )
            .toDF(*ITEM_ORDER, "called_at", *columns)
        )


def import_documents(graph: Graph, documents: Documents) -> Change:
    """Import documents for a migration, keeping only the first record of each duplicate name."""
    records = filter_new_entities(graph, documents.entities)
    new_entities = materialize(deduplicate_items(records, ["name"]))
    facts = explode_facts(
        records if documents.is_export else new_entities, "name", "observations"
    )
    return _append_with_relations(graph, documents, new_entities, facts)


def merge_documents(graph: Graph, documents: Documents) -> Change:
    """Upsert documents, creating new entities and adding any missing facts from every record."""
    new_entities = materialize(
        deduplicate_items(filter_new_entities(graph, documents.entities), ["name"])
    )
    facts = explode_facts(documents.entities, "name", "observations")
    return _append_with_relations(
        graph,
        documents,
        new_entities,
        keep_first_item_facts(filter_new_observations(graph, facts)),
    )


def _append_with_relations(
    graph: Graph, documents: Documents, entities: DataFrame, facts: DataFrame
) -> Change:
    """Append entities and facts before edges, so edges can reference any document's entities."""
    node_change = append_rows(graph, entities=entities, observations=facts)
    edge_change = create_relations(graph.apply(node_change), documents.relations)
    reports = {
        "rejected_documents": documents.rejected,
        "skipped_document_relations": edge_change.reports[
            "skipped_relations"
        ].withColumnRenamed("call_seq", "doc_seq"),
    }
    return replace(node_change.then(edge_change), reports=reports)


def import_json(spark: SparkSession, path: str, store_path: str) -> GraphStore:
    """Migrate the documents at ``path`` into a store, creating it if it does not exist.

    The import is idempotent: a rerun skips existing names and triples, leaving the graph unchanged.
    """
    store = init_graph(spark, store_path)
    with scratch_scope(spark):
        publish_documents(
            store, import_documents(store.load(), Documents.read(spark, path))
        )
    return store


def publish_documents(store: GraphStore, change: Change) -> Version:
    """Publish an import or a merge, overwriting the previous one's reports."""
    return store.apply(change, onto=store.version().emptied(*change.reports))


def audit_documents(documents: Documents) -> DataFrame:
    """Dry-run ``import_documents`` on an empty graph and count the dropped records per document."""
    empty_graph = Graph.empty(documents.rows.sparkSession)
    entities = materialize(
        deduplicate_items(documents.entities.drop("observations"), ["name"])
    )
    graph = empty_graph.apply(append_rows(empty_graph, entities=entities))
    valid_edges = resolve_endpoints(graph, documents.relations).filter(
        "from_found AND to_found"
    )
    stages = {
        "loaded": entities,
        "linkable": valid_edges,
        "linked": deduplicate_items(valid_edges, TRIPLE),
    }
    counts = (
        union_all(
            df.selectExpr("call_seq AS doc_seq", f"1 AS {name}")
            for name, df in stages.items()
        )
        .groupBy("doc_seq")
        .agg(*(count(name).alias(name) for name in stages))
    )
    return (
        documents.rows.join(counts, "doc_seq", "left")
        .fillna(0, list(stages))
        .selectExpr(
            "doc_seq",
            "reason IS NULL AS well_formed",
            "CAST(array_size(entities) AS bigint) AS n_entities",
            "array_size(entities) - loaded AS n_repeated_names",
            "CAST(array_size(relations) AS bigint) AS n_relations",
            "array_size(relations) - linkable AS n_dangling",
            "CASE WHEN reason IS NULL THEN linkable - linked END AS n_repeated_edges",
        )
    )
