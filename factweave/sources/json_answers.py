"""Read and write answers to search and open requests as JSON graphs, many per directory.

Each line is a document ``{"tool", "queryId", "seq", "before", "entities", "relations"}``. An answer
consists of its documents ordered by ``seq``, and long fact lists span multiple records.
``before`` holds counts over the answer's preceding documents: their ``entities``, their
``relations``, and their ``observations`` of this document's first entity.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, lit, struct

from factweave.functions.lexemes import Analyzer
from factweave.model import GraphTables
from factweave.operators.read import (
    FACTS_PER_PAGE,
    collect_observations,
    lookup_entities,
    subgraph,
)
from factweave.plans.joins import edges_within_groups, lookup, union_all
from factweave.plans.lineage import materialize, scratch_scope
from factweave.plans.ordering import sum_before, with_running_aggregates
from factweave.search.matching import QueryTable
from factweave.search.nodes import distinct_hits, find_hit_keys
from factweave.sources.json_documents import (
    EXPORT_SCHEMA,
    RECORDS_PER_DOCUMENT,
    as_documents,
    number_records,
    chunk_records,
)

_PRECEDING_COUNTS_TYPE = (
    "struct<entities: bigint, observations: bigint, relations: bigint>"
)

# A document's records with their ``pos``. ``offset`` counts an entity's facts in earlier records.
_POSITIONED_RECORDS = """concat(
    transform(entities, (entity, index) -> struct(
        'entity' AS kind, entity.name AS name, '' AS target,
        before.entities + array_position(distinct_names, entity.name)
            - least(before.observations, 1) AS pos,
        if(entity.name = names[0], before.observations, 0) + aggregate(
            slice(sizes, int(array_position(names, entity.name)),
                  index + 1 - int(array_position(names, entity.name))),
            0L, (sum, size) -> sum + size) AS offset,
        array_prepend(coalesce(entity.observations, array()), entity.entityType) AS texts)),
    transform(relations, (relation, index) -> struct(
        'relation' AS kind, relation.from AS name, relation.to AS target,
        before.relations + index + 1 AS pos, 0L AS offset, array(relation.relationType) AS texts)))
"""
_EMPTY_ANSWER = """array(struct(
    'empty' AS kind, '' AS name, '' AS target, 0L AS pos, 0L AS offset, array('') AS texts))"""


def export_answers(
    graph: GraphTables,
    path: str,
    queries: DataFrame | None = None,
    names: DataFrame | Iterable[str] | None = None,
    analyzer: Analyzer = Analyzer(),
    compression: str | None = None,
) -> None:
    """Write the full answer to each query, and to a request to open ``names``, to a new directory.

    ``queries`` has the columns ``query_id`` and ``query``; the open request gets id 0. An answer
    with no entities is written as one document with two empty lists. ``compression`` is the file
    codec, such as ``gzip``; overlapping answers are written adjacently, so they compress very well.
    """
    if queries is None and names is None:
        raise ValueError("there is nothing to answer without queries or names")
    with scratch_scope(graph.spark):
        requests, matches = [], []
        if queries is not None:
            answer_key = "struct('search_nodes' AS tool, query_id AS queryId) AS answer"
            requests.append(queries.selectExpr(answer_key))
            hits = find_hit_keys(graph, QueryTable(queries, analyzer)).selectExpr(
                answer_key, graph.KEY
            )
            matches.append(lookup(hits, graph.entities, graph.KEY, "left_semi"))
        if names is not None:
            answer_key = "struct('open_nodes' AS tool, 0L AS queryId) AS answer"
            requests.append(graph.spark.range(1).selectExpr(answer_key))
            matches.append(
                lookup_entities(graph, names).selectExpr(answer_key, graph.KEY)
            )
        members = materialize(union_all(matches).select("answer", graph.KEY))
        non_empty = members.select("answer").distinct()
        zero_offsets = {
            "seq": lit(0),
            "before": expr(f"CAST((0, 0, 0) AS {_PRECEDING_COUNTS_TYPE})"),
        }
        empty = (
            union_all(requests)
            .join(non_empty, "answer", "left_anti")
            .withColumns(zero_offsets)
        )
        chunks = union_all([_build_answer_chunks(graph, members), empty])
        chunks = chunks.withColumn("records", coalesce("records", array()))
        as_documents(chunks, "answer.*", "seq", "before").write.json(
            path, compression=compression
        )


def _build_answer_chunks(graph: GraphTables, members: DataFrame) -> DataFrame:
    """Return the ``records``, ``seq`` and ``before`` of each document in each ``answer``.

    All matched records are sorted and chunked once. Each answer tracks only record indexes within
    those chunks, and the text is joined last to avoid shuffling it once per answer.
    """
    matched = subgraph(graph, distinct_hits(graph, members))
    endpoints = (matched.SOURCE, matched.TARGET)
    records = number_records(
        collect_observations(matched), matched.name_edges(matched.relations), *endpoints
    )
    keys = matched.entities.select("name", col(matched.KEY).alias("key"))
    pages = lookup(
        records.filter("page IS NOT NULL").select("name", "page", "place"), keys, "name"
    )
    edges = records.filter("page IS NULL").select("place", *endpoints)
    edges = edges_within_groups(edges, members, *endpoints)
    chunk_index = materialize(
        union_all([pages.join(members.toDF("answer", "key"), "key"), edges])
        .groupBy("answer", expr(f"place DIV {RECORDS_PER_DOCUMENT} AS run"))
        .agg(
            expr(
                f"sort_array(collect_list(int(place % {RECORDS_PER_DOCUMENT}))) AS held"
            ),
            expr("count_if(page = 0) AS n_entities"),
            expr("count_if(page IS NULL) AS n_relations"),
        )
    )
    with_offsets = with_running_aggregates(
        chunk_index,
        ["answer"],
        ["run"],
        seq=sum_before("1"),
        entities=sum_before("n_entities"),
        relations=sum_before("n_relations"),
    )
    observation_offset = expr(
        f"coalesce(records[0].page, 0L) * {FACTS_PER_PAGE} AS observations"
    )
    # A sort-merge join keeps documents from the same chunk adjacent.
    return (
        with_offsets.join(chunk_records(records).hint("merge"), "run")
        .withColumn("records", expr("transform(held, index -> records[index])"))
        .withColumn("before", struct("entities", observation_offset, "relations"))
        .select("answer", "seq", "before", "records")
    )


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    """Read the answers at ``path`` in a single scan, in the ``GraphView.numbered_rows`` format.

    An answer with no entities yields one row of kind ``empty``. Malformed documents raise an error.
    """
    reader = spark.read.schema(
        f"tool string, queryId bigint, before {_PRECEDING_COUNTS_TYPE}, {EXPORT_SCHEMA}"
    )
    records_expr = f"""CASE
        WHEN before.entities + before.observations + before.relations IS NULL
            OR entities IS NULL OR relations IS NULL
            THEN raise_error('a document lacks its lists or its place in the answer')
        WHEN size(entities) + size(relations) = 0 THEN {_EMPTY_ANSWER}
        ELSE {_POSITIONED_RECORDS} END"""
    # The first element of ``texts`` is the record's type; the rest are its facts.
    return (
        reader.option("mode", "FAILFAST")
        .json(path)
        .selectExpr(
            "*",
            "entities.name AS names",
            "array_distinct(entities.name) AS distinct_names",
            "transform(entities, entity -> size(entity.observations)) AS sizes",
        )
        .selectExpr("tool", "queryId", f"inline_outer({records_expr})")
        .selectExpr("*", "posexplode_outer(texts) AS (nth, value)")
        .filter("nth > 0 OR offset = 0")
        .selectExpr(
            "tool",
            "queryId AS query_id",
            "if(nth = 0, kind, 'observation') AS kind",
            *("name", "value", "target"),
            "if(nth = 0, pos, offset + nth) AS pos",
        )
    )
