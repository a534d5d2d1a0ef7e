import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat_ws, lit

from factweave.llm.jaccard import drop_near_duplicates, jaccard_join
from factweave.llm.set_join import BlockIndex, OverlapCounter, TileSets, Threshold
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_prose,
    random_words,
)
from tests.support.compare import assert_same_rows, collect_rows


def compare_all_pairs(rows, width, threshold):
    def get_shingles(text):
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        return {tuple(tokens[start : start + width]) for start in starts}

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and overlap >= Fraction(str(threshold)) * (
            len(left) + len(right) - overlap
        )

    shingle_sets = [get_shingles(text) for _, text in rows]
    neighbors = [
        {j for j, right in enumerate(shingle_sets) if is_similar(left, right)}
        for left in shingle_sets
    ]
    for i, (doc_id, _) in enumerate(rows):
        component, frontier = {i}, {i}
        while frontier := set().union(*(neighbors[j] for j in frontier)) - component:
            component |= frontier
        component_ids = [rows[j][0] for j in component if rows[j][0] is not None]
        yield doc_id, len(shingle_sets[i]), min(component_ids, default=None), len(
            neighbors[i] - {i}
        )


def make_near_duplicate_clusters(seed):
    """Generate chained and dense clusters of edited copies near the similarity threshold.

    Many of the texts share the same long header.
    """
    rng, texts = random.Random(seed), []
    for cluster_id in range(12):
        members = [
            random_words("header", 40) * (cluster_id % 2)
            + random_words(cluster_id, rng.randint(3, 120))
        ]
        for _ in range(rng.choice([1, 5, 60])):
            variant = list(rng.choice(members))
            pos = rng.randrange(len(variant) + 1)
            variant[pos : pos + rng.randint(0, 2)] = random_words(
                rng.randrange(4), rng.randint(0, 2)
            )
            members.append(variant)
        texts += map(" ".join, members)
    texts += [
        "a b c",
        "A\tB  c",
        "a b c d",
        "É",
        "é",
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def make_edited_copies(original, n_copies, n_edits):
    """Yield rows with IDs from 1, each replacing ``n_edits`` words of ``original`` with its ID."""
    rng = random.Random(n_edits)
    for doc_id in range(1, n_copies + 1):
        edit_positions = set(rng.sample(range(len(original)), n_edits))
        yield doc_id, " ".join(
            str(doc_id) if i in edit_positions else word
            for i, word in enumerate(original)
        )


@pytest.mark.parametrize(
    ("width", "similarity", "slice_sets"), [(5, 0.8, 1024), (5, 0.8, 7), (2, 0.5, 20)]
)
def test_jaccard_join_matches_brute_force(
    large_scale_spark, width, similarity, slice_sets
):
    rows = make_near_duplicate_clusters(slice_sets) + edge_case_rows()
    result = jaccard_join(
        make_documents_df(large_scale_spark, rows), width, similarity, slice_sets
    )
    assert_same_rows(collect_rows(result), compare_all_pairs(rows, width, similarity))


def test_links_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr("factweave.llm.set_tiles.join_tile", None)
    text = concat_ws(" ", lit(random_prose(1, 40)), col("id") % 30_000)
    docs = spark.range(60_000).select(col("id").alias("doc_id"), text.alias("text"))
    assert collect_rows(jaccard_join(docs).drop("doc_id").distinct()) == [
        (37, 0, 59_999)
    ]


def test_links_edited_copies_of_missing_original_without_pairwise_comparison(
    spark, monkeypatch
):
    # Each copy has Jaccard similarity 0.90 to the original, so only about 0.81 to any other row.
    monkeypatch.setattr("factweave.llm.set_tiles.join_tile", None)
    docs = make_documents_df(
        spark, list(make_edited_copies(random_words(1, 200), 3000, n_edits=2))
    )
    assert collect_rows(jaccard_join(docs).drop("doc_id").distinct()) == [
        (196, 1, 2999)
    ]


def test_drops_copies_similar_only_to_original_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr("factweave.llm.set_tiles.join_tile", None)
    rows = [
        *make_edited_copies(random_words(1, 200), 3000, n_edits=3),
        (9999, " ".join(random_words(1, 200))),
    ]
    assert collect_rows(
        drop_near_duplicates(make_documents_df(spark, rows)).select("doc_id")
    ) == [(1,)]


def test_drop_near_duplicates_matches_brute_force(large_scale_spark, monkeypatch):
    monkeypatch.setattr("factweave.llm.jaccard.SLICE_SETS", 5)
    rows = make_near_duplicate_clusters(seed=3)
    result = drop_near_duplicates(make_documents_df(large_scale_spark, rows)).select(
        "doc_id"
    )
    expected = {
        (min_doc_id,) for _, _, min_doc_id, _ in compare_all_pairs(rows, 5, 0.8)
    }
    assert_same_rows(collect_rows(result), expected)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_prose(1, 200)
    expected = [
        (2, f"{text} Hm."),
        (7, random_prose(2)),
        (7, random_prose(3)),
        (8, None),
        (9, ""),
        (None, random_prose(4)),
    ]
    duplicates = [
        (5, text),
        (None, text),
        (7, random_prose(2)),
        (8, None),
        (None, random_prose(4)),
    ]
    result = drop_near_duplicates(make_documents_df(spark, duplicates + expected))
    assert_same_rows(
        collect_rows(result), collect_rows(make_documents_df(spark, expected))
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


def test_block_scan_stops_at_first_entry_failing_positional_filter():
    # All sets have size 10. In the third, token 1 follows two unique tokens, so overlap is at most 8.
    token_lists = [range(1, 11), range(1, 10), range(1, 9)]
    tile_sets = TileSets(
        np.array([10, 10, 10]), pa.array(map(list, token_lists)), Threshold.of(0.8)
    )
    candidates, _ = BlockIndex(
        tile_sets, np.array([1, 2]), Threshold.of(0.8)
    ).candidates(0)
    assert candidates.tolist() == [1]


def test_derives_overlap_counts_for_similar_probes():
    token_lists = [
        [token for token in range(100) if token != missing] for missing in range(20)
    ]
    set_ids = np.arange(20)
    counter = OverlapCounter(
        TileSets(np.full(20, 99), pa.array(token_lists), Threshold.of(0.8)), set_ids
    )
    for probe in set_ids:
        assert counter.of(probe, set_ids).tolist() == (98 + (set_ids == probe)).tolist()
    assert counter.n_derived == 19 * 20
