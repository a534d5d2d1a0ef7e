"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Identical sets are deduplicated before the join. Sets that share a prefix token are then compared
in bounded-size tiles. Each tile emits one row per set, so the pairs within a large cluster are
never materialized as rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from factweave.analytics.components import component_labels
from factweave.llm.documents import (
    configure,
    materialize_and_clean_shuffles,
    row_key,
    text_key,
    unique_column_name,
    text_or_empty,
)
from factweave.llm.set_join import Threshold
from factweave.llm.set_tiles import SLICE_SETS, find_similarity_links
from factweave.llm.shingle_sets import build_ordered_sets
from factweave.plans.joins import lookup
from factweave.plans.lineage import materialize


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    min_similarity: float = 0.8,
    sets_per_slice: int = SLICE_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A document's set contains
    its distinct shingles of ``width`` words; a shorter document forms a single shingle. Two
    documents are linked if their Jaccard similarity is at least ``min_similarity``.
    ``component_id`` is the smallest id in the document's connected component, and ``n_links``
    counts the rows directly linked to it. Shingles are compared by 64-bit hash.
    ``sets_per_slice`` limits the work per task and does not affect the result.

    Null, empty and blank texts have no shingles and no links. Texts are never truncated. Rows with
    a null or duplicate id are linked by text as usual; a component with only null ids has a null
    ``component_id``. Empty input gives empty output, and other columns are ignored.
    """
    clustered = _cluster_documents(
        docs, width, Threshold.of(min_similarity), sets_per_slice, count_links=True
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Keep one row per connected component of ``jaccard_join``, preserving all columns.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by text hash and
    then by row hash. Texts without words are all kept, except that rows with the same id and text
    are always deduplicated.
    """
    clustered = _cluster_documents(
        docs, width, Threshold.of(min_similarity), SLICE_SETS, count_links=False
    )
    clustered = clustered.withColumn("key", row_key(col("text_key")))
    canonical_key = F.min(struct(isnull("doc_id"), "doc_id", "key"))["key"]
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    groups = clustered.groupBy("component", expr("if(n_shingles = 0, key, null)"))
    representatives = groups.agg(canonical_key.alias(key_col))
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    distinct_docs = (
        docs.withColumns(
            {key_col: row_key(), rank_col: xxhash64(struct("*").cast("string"))}
        )
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
    )
    return distinct_docs.join(
        representatives.select(key_col), key_col, "left_semi"
    ).drop(key_col, rank_col)


def _cluster_documents(
    docs: DataFrame,
    width: int,
    threshold: Threshold,
    sets_per_slice: int,
    count_links: bool,
) -> DataFrame:
    """Return the ``jaccard_join`` rows with their ``text_key`` and a non-null ``component``."""
    configure(docs.sparkSession)
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    metadata_cols = {"text_key": text_key(col("text")), "n_bytes": octet_length("text")}
    doc_metadata = materialize(docs.withColumns(metadata_cols).drop("text"))
    n_bytes = doc_metadata.agg(F.sum("n_bytes")).first()[0] or 0
    text_sets = materialize_and_clean_shuffles(
        build_ordered_sets(docs, n_bytes, width, threshold)
    )
    doc_metadata = lookup(doc_metadata, text_sets.drop("shared"), "text_key")
    distinct_sets = materialize(
        doc_metadata.groupBy("set_key", "size").agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            F.min("doc_id").alias("first_doc"),
        )
    )
    # Few texts have duplicate sets, so anti-joining them out avoids shuffling the token lists.
    duplicate_ids = materialize(
        text_sets.select("id").join(distinct_sets, "id", "left_anti")
    )
    candidate_sets = text_sets.filter("size(shared) > 0").join(
        duplicate_ids, "id", "left_anti"
    )
    copy_counts = distinct_sets.select("id", "copies")
    links = materialize_and_clean_shuffles(
        find_similarity_links(
            candidate_sets, copy_counts, threshold, sets_per_slice, count_links
        )
    )
    return lookup(
        doc_metadata, _components(distinct_sets, links), "set_key"
    ).selectExpr(
        "doc_id",
        "text_key",
        "component",
        "size AS n_shingles",
        "if(size = 0, doc_id, component_id) AS component_id",
        "if(size = 0, 0L, n_links) AS n_links",
    )


def _components(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each set's ``component``, that component's smallest document id, and ``n_links``."""
    labels = component_labels(links.selectExpr("id AS src", "label AS dst"))
    degrees = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    component_ids = (
        labels.join(distinct_sets, "id")
        .groupBy("label")
        .agg(F.min("first_doc").alias("component_id"))
    )
    # An inner join might broadcast the members, leaving one task to emit an entire component.
    members = lookup(labels, component_ids, "label", "left").join(degrees, "id", "left")
    return distinct_sets.join(members, "id", "left").selectExpr(
        "set_key",
        "coalesce(label, id) AS component",
        "coalesce(component_id, first_doc) AS component_id",
        "copies - 1 + zeroifnull(n_links) AS n_links",
    )
