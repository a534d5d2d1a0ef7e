"""Jobs that search the graph or maintain its text index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factweave.jobs.outputs import open_indexed_store, publish
from factweave.model import Snapshot
from factweave.operators.ingest import ingest_requests, ingesting_versions
from factweave.search import index, matching, nodes, recall
from factweave.search.index import TextIndex
from factweave.search.matching import Query, QueryTable
from factweave.sources.dataset import Dataset
from factweave.streaming.graph import stream_calls

DEFAULT_QUERY = "ferry"


def _load_saved_searches(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "words",
    table: str = "saved_searches",
) -> tuple[Snapshot, QueryTable]:
    data = Dataset(spark, data_dir)
    return data.snapshot(), QueryTable(data.table(table), data.analyzer(tokenizer))


def search_nodes(
    spark: SparkSession,
    data_dir: str,
    query: str = DEFAULT_QUERY,
    tokenizer: str = "words",
) -> DataFrame:
    """Return the entities that match a query, with all their facts and the edges among them."""
    data = Dataset(spark, data_dir)
    return nodes.search_nodes(data.stored(), query, data.analyzer(tokenizer)).rows()


def distinct_hits(
    spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY
) -> DataFrame:
    """Return the distinct entities that match a query."""
    data = Dataset(spark, data_dir)
    hits = nodes.search_hits(data.snapshot(), query, data.analyzer())
    return hits.select("id", "name", "entity_type")


def filter_ilike(
    spark: SparkSession, data_dir: str, query: str = "har_or"
) -> DataFrame:
    """Return the entities whose name or type matches a wildcard pattern."""
    entities = (
        Dataset(spark, data_dir).snapshot().entities.select("id", "name", "entity_type")
    )
    return matching.filter_ilike(entities, ["name", "entity_type"], query)


def filter_fulltext(
    spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY
) -> DataFrame:
    """Return the fact rows that contain every lexeme in a query."""
    data = Dataset(spark, data_dir)
    facts = data.snapshot().observations.select(*Snapshot.SCHEMAS["observations"])
    return matching.filter_fulltext(facts, "content", query, data.analyzer())


def entities_with_observation(
    spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY
) -> DataFrame:
    """Return the entities with a fact that matches a wildcard pattern."""
    predicate = Query(spark, query).by_substring("content")
    hits = nodes.entities_with_observation(
        Dataset(spark, data_dir).snapshot(), predicate
    )
    return hits.select("id", "name", "entity_type")


def search_context(
    spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY
) -> DataFrame:
    """Return a query's hits and their neighbors, each with its five latest facts."""
    data = Dataset(spark, data_dir)
    return recall.search_context(data.snapshot(), query, data.analyzer())


def search_pagerank(
    spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY
) -> DataFrame:
    """Score entities by personalized PageRank, seeded with a query's hits."""
    data = Dataset(spark, data_dir)
    return recall.search_pagerank(data.snapshot(), query, data.analyzer())


def search_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches as wildcard patterns over names, types and facts."""
    return nodes.search_substring(*_load_saved_searches(spark, data_dir))


def search_fulltext(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches as full-text queries over names and facts."""
    return nodes.search_fulltext(*_load_saved_searches(spark, data_dir))


def search_compound_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``search_fulltext`` without splitting addresses, URLs, paths, versions or compounds."""
    return nodes.search_fulltext(*_load_saved_searches(spark, data_dir, "compounds"))


def search_pasted_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``search_compound_tokens`` with the table of address, URL and path searches."""
    searches = _load_saved_searches(spark, data_dir, "compounds", "compound_searches")
    return nodes.search_fulltext(*searches)


def search_many(
    spark: SparkSession, data_dir: str, tokenizer: str = "words"
) -> DataFrame:
    """Return the entities that match each saved search by substring or full text."""
    return nodes.search_many(*_load_saved_searches(spark, data_dir, tokenizer))


def search_many_edges(
    spark: SparkSession, data_dir: str, tokenizer: str = "words"
) -> DataFrame:
    """Return the edges among the hits of each saved search."""
    return nodes.search_many_edges(*_load_saved_searches(spark, data_dir, tokenizer))


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant facts for each saved search."""
    return recall.search_ranked(*_load_saved_searches(spark, data_dir))


def build_lexicon(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the search vocabulary: each token with its stem and frequency."""
    data = Dataset(spark, data_dir)
    return publish(
        output_dir, lexicon=index.build_lexicon(data.snapshot(), data.analyzer())
    )


def lexeme_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the set of lexemes for every name, fact and saved search."""
    data = Dataset(spark, data_dir)
    return index.lexeme_vectors(
        data.snapshot(), data.table("saved_searches"), data.analyzer()
    )


def build_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ensure the store has an inverted index over names and facts, and return its postings."""
    text_index = TextIndex(open_indexed_store(Dataset(spark, data_dir), output_dir))
    return text_index.postings().drop("origin")


def search_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``search_fulltext`` queries on the persisted index without reanalyzing stored text."""
    data = Dataset(spark, data_dir)
    text_index = TextIndex(open_indexed_store(data, output_dir))
    return text_index.search_many(data.table("saved_searches")).drop("origin")


def update_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending fact edits and return the index changes, including those already applied."""
    data = Dataset(spark, data_dir)
    store = open_indexed_store(data, output_dir)
    edits = {
        tool: data.requests(tool)
        for tool in ("add_observations", "delete_observations")
    }
    ingest_requests(store, edits)
    return TextIndex(store).changes(ingesting_versions(store, edits))


def search_live_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream new call log files into the indexed store, then run the saved searches against it."""
    data = Dataset(spark, data_dir)
    store = open_indexed_store(data, output_dir)
    stream_calls(data.stream("call_log"), store.path).awaitTermination()
    return TextIndex(store).find_texts(data.table("saved_searches"))
