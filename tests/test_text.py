import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factweave.functions.compounds import compound_tokens
from factweave.functions.lexemes import ENGLISH_STOP_WORDS, Analyzer, common_prefix
from factweave.functions.stemmer import stem
from factweave.operators.mentions import entity_mentions
from factweave.search.matching import QueryTable, filter_ilike
from factweave.search.nodes import find_hit_keys
from factweave.sources.dataset import Dataset
from tests.support.compare import executed_plan, collect_rows
from tests.support.datasets import read_tables
from tests.support.graphs import frame, build_snapshot
from tests.support.sequential import by_substring

STEMMING_CASES = """
    consign:consign consigned:consign consignment:consign consistency:consist consistently:consist
    consolation:consol consolatory:consolatori consolidating:consolid consolingly:consol
    conspicuously:conspicu conspiracy:conspiraci conspirators:conspir constables:constabl
    constancy:constanc knackeries:knackeri knaves:knave kneeling:kneel knightly:knight knitting:knit
    knives:knive caresses:caress ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi agreed:agre
    luxuriated:luxuri hopping:hop hoping:hope cry:cri by:by say:say saying:say yellowed:yellow
    generously:generous communism:communism arsenal:arsenal organization:organ skies:sky dying:die
    news:news innings:inning succeeds:succeed controlling:control geology:geolog talkative:talkat
    sensibility:sensibl hopefulness:hope adoption:adopt opinion:opinion cafés:café маяки:маяки
    feed:feed
"""

COMPOUND_TOKEN_CASES = {
    "Mail jo.doe@mill.example.": ["mail", "jo.doe@mill.example"],
    "See https://mill.example/a/b?c=1, ok": [
        *("see", "mill.example/a/b?c=1", "mill.example", "/a/b?c=1", "ok"),
    ],
    "hand-made v2.10.3 for 1.50": [
        "hand-made",
        "hand",
        "made",
        "v2.10.3",
        "for",
        "1.50",
    ],
    "notes/tide/log.md or /usr/lib": ["notes/tide/log.md", "or", "/usr/lib"],
    "doesn't max_cache end. Then": ["doesn", "t", "max", "cache", "end", "then"],
    "<b>Due</b> 2024-07-01 &amp; +1.5": ["due", "2024", "-07", "-01", "+1.5"],
    None: [],
}


def evaluate_column_function(spark, texts, column_func):
    df = frame(spark, [(text,) for text in texts], "text string")
    return {
        text: value for text, value in df.select("text", column_func("text")).collect()
    }


def test_stems_of_sample_words():
    expected = dict(pair.split(":") for pair in STEMMING_CASES.split())
    assert {word: stem(word) for word in expected} == expected


@settings(max_examples=2000, database=None, derandomize=True, deadline=None)
@given(
    st.text("abeilsty", min_size=1, max_size=6),
    st.sampled_from(
        ["", "y", "ies", "ying", "bility", "ivity", "ization", "ancy", "ator", "edly"]
    ),
)
def test_word_starts_with_common_prefix_of_its_stem(base, suffix):
    assert (base + suffix).startswith(common_prefix(stem(base + suffix)))


def test_default_stop_words_match_sample_data(sample_dir):
    assert ENGLISH_STOP_WORDS == {
        row["word"] for row in read_tables(sample_dir)["stop_words"]
    }


def test_lexemes_drop_stop_words_and_leave_tokens_with_digits_unstemmed(spark):
    expected = {
        "The Ferries' ferry": ["ferri", "ferri"],
        "4runs runs² runs": ["4runs", "runs²", "run"],
        "cafe\u0301s max_tries": ["cafe", "max", "tri"],
        "what is it?": [],
        None: [],
    }
    assert evaluate_column_function(spark, expected, Analyzer().lexemes) == expected


def test_tokenizer_preserves_compound_tokens(spark):
    assert (
        evaluate_column_function(spark, COMPOUND_TOKEN_CASES, compound_tokens)
        == COMPOUND_TOKEN_CASES
    )


@pytest.mark.parametrize("session", ["spark", "large_scale_spark"])
def test_substring_search_matches_reference_for_all_short_inputs(request, session):
    def generate_strings(alphabet):
        return [
            "".join(chars)
            for length in range(4)
            for chars in product(alphabet, repeat=length)
        ]

    spark = request.getfixturevalue(session)
    queries = generate_strings("a🌱%_\\")
    texts = generate_strings("A🌱%\\\n")
    query_table = QueryTable(
        frame(spark, enumerate(queries), "query_id bigint, query string")
    )
    matches_df = query_table.substring_matches(
        frame(spark, zip(texts, texts), "kept string, text string")
    )
    pairs = product(enumerate(queries), texts)
    expected = [
        (query_id, text)
        for (query_id, query), text in pairs
        if by_substring(text, query)
    ]
    assert sorted(collect_rows(matches_df)) == sorted(expected)


def test_long_query_matches_at_end_of_long_text(large_scale_spark):
    words = [f"é{n}" for n in range(150_000)]
    query = " ".join(words[-3000:])
    query_table = QueryTable(
        frame(large_scale_spark, [(7, query)], "query_id bigint, query string")
    )
    rows = [(0, " ".join(words)), (1, " ".join(words[:-1]))]
    texts_df = frame(large_scale_spark, rows, "id int, text string")
    assert collect_rows(query_table.substring_matches(texts_df)) == [(7, 0)]
    assert collect_rows(query_table.fulltext_matches(texts_df)) == [(7, 0)]


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    repeated_chars = "e" * 50_000
    texts_df = frame(
        spark,
        [(0, f"zz{repeated_chars}"), (1, f"{repeated_chars}zz")],
        "id int, text string",
    )
    assert collect_rows(
        filter_ilike(texts_df, ["text"], "e%" * 12 + "zz").select("id")
    ) == [(1,)]


def test_generated_compounds_produce_expected_tokens(spark):
    rng, expected = random.Random(0), {}
    for _ in range(300):
        a, b, c = rng.sample(["mill", "tide", "pier", "log", "jo", "dock4"], 3)
        host, path = f"{a}.{b}.example", f"/{c}/{a}"
        cases = [
            (a.upper(), [a]),
            (f"{c}.{a}@{host}", [f"{c}.{a}@{host}"]),
            (host, [host]),
            (f"https://{host}{path}", [host + path, host, path]),
            (f"{path}.md", [f"{path}.md"]),
            (f"{a}-{b}-café", [f"{a}-{b}-café", a, b, "café"]),
            (f"{a}--{b}", [a, b]),
            ("10.4.2", ["10.4.2"]),
        ]
        sampled_cases = rng.choices(cases, k=4)
        text = " ".join(
            rng.choice(["%s", "(%s)", "%s.", "%s,"]) % fragment
            for fragment, _ in sampled_cases
        )
        expected[text] = [token for _, tokens in sampled_cases for token in tokens]
    assert evaluate_column_function(spark, expected, compound_tokens) == expected


@pytest.mark.parametrize("n_queries", [200, 60_000], ids=["broadcast", "above 2 MB"])
def test_query_table_finds_matches_below_and_above_broadcast_threshold(
    spark, n_queries
):
    queries_df = spark.range(n_queries).selectExpr(
        "id AS query_id", "md5(string(id)) AS query"
    )
    texts_df = spark.range(-50, 50).selectExpr(
        "id", "'About ' || md5(string(id)) AS text"
    )
    query_table = QueryTable(queries_df)
    for matches_df in (
        query_table.substring_matches(texts_df),
        query_table.fulltext_matches(texts_df),
    ):
        assert sorted(collect_rows(matches_df)) == [(n, n) for n in range(50)]


def test_substring_and_fulltext_matching_share_one_observations_scan(spark, sample_dir):
    query_table = QueryTable(
        frame(spark, [(1, "ferries")], "query_id bigint, query string")
    )
    plan = executed_plan(
        find_hit_keys(Dataset(spark, sample_dir).snapshot(), query_table)
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*content#", plan)) == 1


def test_entity_mentions_finds_long_name_in_long_observation(spark):
    long_name = " ".join(f"w{n}" for n in range(5000))
    observations = [f"{'Bob ' * 50_000}{long_name}", long_name[:-1]]
    snapshot = build_snapshot(
        spark, {long_name: ("t", []), "Bob": ("t", []), "Ann": ("t", observations)}
    )
    mentions_df = entity_mentions(snapshot).select("mentioned_name", "n_facts")
    assert dict(collect_rows(mentions_df)) == {long_name: 1, "Bob": 1}
