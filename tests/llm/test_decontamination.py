import random

import pytest
from pyspark.sql.functions import count_distinct, inline

from factweave.llm import simhash
from factweave.llm.decontamination import (
    MatchingConfig,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_prose,
    with_clashing_columns,
    random_words,
)
from tests.support.compare import assert_same_rows, collect_rows


def make_benchmark_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "item_id bigint, text string")
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def test_fingerprints_match_bitwise_majority_vote(spark):
    rng = random.Random(0)
    hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(130)] + [-1] * 124
    starts, widths = (0, 3, 130, 250), [2, 8, 124]
    schema = "features array<bigint>, start int"
    df = spark.createDataFrame([(hashes, i) for i in starts], schema)

    def compute_simhash(window):
        bit_counts = (sum(value >> bit & 1 for value in window) for bit in range(64))
        return to_signed_int64(
            sum(
                (2 * count > len(window)) << bit for bit, count in enumerate(bit_counts)
            )
        )

    assert_same_rows(
        collect_rows(simhash.with_fingerprints(df, widths).drop("features")),
        [
            (i, n, compute_simhash(hashes[i:][:n]))
            for i in starts
            for n in widths
            if i + n <= len(hashes)
        ],
    )


@pytest.mark.parametrize("radius", [0, 3, 6, 9])
def test_fingerprints_within_hamming_radius_share_block_key(spark, radius):
    rng = random.Random(radius)
    center = rng.getrandbits(64)
    neighbors = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), radius))
        for _ in range(2000)
    }

    def make_windows_df(fingerprints):
        rows = [(8, to_signed_int64(fingerprint)) for fingerprint in fingerprints]
        return spark.createDataFrame(rows, "width int, fingerprint bigint")

    index = simhash.with_probe_keys(make_windows_df([center]), radius)
    result = simhash.with_block_keys(make_windows_df(neighbors)).join(
        index, "block_key", "left_semi"
    )
    assert result.select(count_distinct("fingerprint")).first()[0] == len(neighbors)


def test_flags_copies_at_every_offset_but_not_clean_texts(large_scale_spark):
    items = {
        size: [*random_words(size, size - 2), "of", "it"]
        for size in (5, 6, 7, 8, 13, 30, 59)
    }
    cases = [
        (size, prefix_len, suffix_len)
        for size in items
        for prefix_len in range(5)
        for suffix_len in (0, 9)
    ]
    rows = [
        (
            i,
            ",\n".join(
                random_words("lead", prefix_len)
                + items[size]
                + random_words("tail", suffix_len)
            ).upper(),
        )
        for i, (size, prefix_len, suffix_len) in enumerate(cases)
    ]
    clean_rows = [
        *edge_case_rows(),
        (800, " ".join(items[59][:30])),
        (801, " ".join(items[30][::-1])),
    ]
    benchmark_rows = [(size, " ".join(item)) for size, item in items.items()] * 2
    benchmark_rows += [(1, None), (2, ""), (3, "one")]
    result = flag_contamination(
        make_documents_df(large_scale_spark, rows + clean_rows),
        make_benchmark_df(large_scale_spark, benchmark_rows),
        MatchingConfig(max_index_rows=6000),
    )
    expected = [
        (i, True, 1, ((size, prefix_len, 1.0),))
        for i, (size, prefix_len, _) in enumerate(cases)
    ]
    assert_same_rows(
        collect_rows(result),
        expected + [(doc_id, False, 0, ()) for doc_id, _ in clean_rows],
    )


def test_flags_edited_copies_but_not_template_only_overlap(spark):
    rng = random.Random(0)
    template = random_words("template", 44)
    items = [random_words(i, 50) for i in range(100)] + [
        template + random_words(i, 6) for i in range(100, 300)
    ]
    rows = [(999, " ".join(template + random_words("other", 6)))]
    for i, item in enumerate(items[:100]):
        pos, (n_deleted, n_inserted) = rng.randrange(50), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        edited = [*item[:pos], *["odd"] * n_inserted, *item[pos + n_deleted :]]
        rows.append((i, " ".join(random_words("lead", i) + edited)))
    benchmark = make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    result = (
        flag_contamination(make_documents_df(spark, rows), benchmark)
        .filter("contaminated")
        .collect()
    )
    assert all(
        [match.item_id for match in row.matches] == [row.doc_id] for row in result
    )
    assert len(result) >= 95


def test_flags_long_item_with_missing_prefix(spark):
    items = [random_words(i, 240) for i in range(20)]
    rows = [
        (i, " ".join(random_words("lead", 40 + i) + item[36:]))
        for i, item in enumerate(items)
    ]
    benchmark = make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    result = flag_contamination(make_documents_df(spark, rows), benchmark).select(
        "doc_id", inline("matches")
    )
    assert_same_rows(
        collect_rows(result.drop("first_word")), [(i, i, 200 / 236) for i in range(20)]
    )


def test_matches_brute_force_on_trimmed_and_edited_copies(spark):
    def get_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    rng, rows, expected = random.Random(0), [], []
    items = {size: random_words(size, size) for size in (9, 14, 24, 29, 40, 47, 53, 59)}
    for size, item in list(items.items()) * 4:
        pos = rng.randrange(size)
        n_trimmed = size * 15 // 100
        for variant in (
            item[n_trimmed:],
            item[:-n_trimmed],
            item[pos:] + item[:pos],
            item[:pos] + ["odd"] * 3 + item[pos + 3 :],
            item[:pos] + ["odd"] * (size // 5 + rng.randrange(5)) + item[pos:],
            item[: size // 2] * 3,
        ):
            words = (
                random_words("lead", rng.randrange(200))
                + variant
                + random_words("tail", rng.randrange(20))
            )
            item_shingles, window_size = get_shingles(item), size + 2 * (size // 10 + 1)
            max_overlap = max(
                len(item_shingles & get_shingles(words[i : i + window_size]))
                for i in range(len(words))
            )
            if max_overlap / len(item_shingles) >= 0.8:
                expected.append((len(rows), size, max_overlap / len(item_shingles)))
            rows.append((len(rows), " ".join(words)))
    benchmark = make_benchmark_df(
        spark, [(size, " ".join(item)) for size, item in items.items()]
    )
    result = flag_contamination(make_documents_df(spark, rows), benchmark).select(
        "doc_id", inline("matches")
    )
    assert_same_rows(collect_rows(result.drop("first_word")), expected)


def test_drop_contaminated_preserves_clean_rows(spark):
    item = random_prose("item", 300)
    clean_rows = [
        (1, random_prose(1)),
        (1, random_prose(1)),
        (2, None),
        (None, random_prose(2)),
    ]
    docs = make_documents_df(spark, [*clean_rows, (1, f"Quote: {item}"), (None, item)])
    result = drop_contaminated(docs, make_benchmark_df(spark, [(None, item)]))
    assert_same_rows(
        collect_rows(result), collect_rows(make_documents_df(spark, clean_rows))
    )
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == docs.count()
    assert (
        flag_contamination(docs.limit(0), make_benchmark_df(spark, [])).collect() == []
    )
