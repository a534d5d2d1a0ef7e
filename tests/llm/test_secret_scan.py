"""Tests for secret scanning. All credentials are randomly generated or fake and grant no access."""

import random
import string
from itertools import product

from pyspark.sql import functions as F

from factweave.llm import secret_scan
from factweave.llm.secret_candidates import find_candidates
from factweave.llm.secret_scan import (
    corpus_dictionary,
    fit_model,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpora import make_documents_df, edge_case_rows, random_prose
from tests.support.compare import assert_same_rows, collect_rows

WORDS = (
    "ferry tulip harbor window handler manager request builder factory service".split()
)
FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def random_string(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def make_labelled_findings(seed, count):
    """Yield secrets and false positives that differ only in value, surrounding context or path."""
    rng = random.Random(seed)
    for _ in range(count):
        api_key = random_string(
            rng, string.ascii_letters + string.digits, rng.randint(18, 40)
        )
        digest = random_string(rng, "0123456789abcdef", 40)
        yield from [
            (api_key, "api_key = ", "", "src/settings", True),
            (api_key, "api_key = ", "", "docs/samples", False),
            (digest, "token: ", "", "src/settings", True),
            (digest, "fixed in commit ", "", "src/settings", False),
            (
                random_string(rng, string.ascii_lowercase, rng.randint(16, 21)),
                "pwd=",
                "",
                None,
                True,
            ),
            ("".join(rng.sample(WORDS, 3)), "pwd=", "", None, False),
        ]


def test_random_forest_is_accurate_on_held_out_findings(spark):
    train_df, test_df = (
        spark.createDataFrame(make_labelled_findings(n, 150), FINDING_SCHEMA)
        for n in (0, 1)
    )
    model = fit_model(train_df, frozenset(WORDS), max_examples=600)
    scored_df = model.score(test_df.fillna(""))
    assert (
        scored_df.selectExpr("avg(int((probability >= 0.5) = is_secret))").first()[0]
        > 0.97
    )


def test_learns_rare_format_when_training_data_is_downsampled(spark):
    rng = random.Random(0)

    def make_slack_token():
        return f"xoxb-{random_string(rng, string.digits, 12)}-{random_string(rng, string.digits, 13)}"

    train_rows = [(make_slack_token(), True) for _ in range(5)]
    for _ in range(3000):
        train_rows.append(
            ("AKIA" + random_string(rng, string.ascii_uppercase, 16), True)
        )
        train_rows.append(
            (random_string(rng, string.digits, rng.randint(16, 40)), False)
        )
    test_rows = [(make_slack_token(), True) for _ in range(20)] + [
        ("0123456789" * 3, False)
    ]

    def make_findings_df(rows):
        return spark.createDataFrame(
            [(value, "", "", "", label) for value, label in rows], FINDING_SCHEMA
        )

    scored_df = fit_model(
        make_findings_df(train_rows), frozenset(), max_examples=100
    ).score(make_findings_df(test_rows))
    assert_same_rows(
        collect_rows(scored_df.selectExpr("value", "probability >= 0.5")), test_rows
    )


def test_candidates_have_exact_spans(spark):
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----"
    )
    values = ["made-up1", "pa55word", pem_block, "abcdefgh12345678=="]
    text = "🙂 my_database_password: '{}', ftp://ann:{}@example.com\n{} é {}".format(
        *values
    )
    candidates = (
        find_candidates(make_documents_df(spark, [(1, text)]))
        .orderBy("start")
        .collect()
    )
    assert (
        [row.value for row in candidates]
        == [text[row.start : row.end] for row in candidates]
        == values
    )


def test_redacts_secrets_and_preserves_false_positives(large_scale_spark):
    rng, rows, expected = random.Random(0), edge_case_rows(), edge_case_rows()
    for n in range(40):
        non_secret_text = f"{''.join(rng.sample(WORDS, 3))} commit {random_string(rng, '0123456789abcdef', 40)}"
        number = random_string(rng, string.digits, 16)
        template = f'{random_prose(n)} token = "{{}}" é {non_secret_text} then {{}} and {number}.'
        secrets = random_string(rng, "0123456789abcdef", 40), "AKIA" + random_string(
            rng, "ABCDEFGHJK234567", 16
        )
        rows += [(n, template.format(*secrets))] * 2
        expected += [(n, template.format("[REDACTED]", "[REDACTED]"))] * 2

    def make_docs_with_length(rows):
        return make_documents_df(large_scale_spark, rows).withColumn(
            "n_chars", F.length("text")
        )

    assert_same_rows(
        collect_rows(redact_secrets(make_docs_with_length(rows))),
        collect_rows(make_docs_with_length(expected)),
    )


def test_handles_single_class_and_empty_corpora(spark):
    def count_findings(*texts):
        result_df = scan_secrets(make_documents_df(spark, list(enumerate(texts))))
        return sorted(
            collect_rows(result_df.select("doc_id", "n_candidates", "n_secrets"))
        )

    assert count_findings("password=madeup123456", None) == [(0, 1, 1), (1, 0, 0)]
    assert count_findings("internationalization") == [(0, 1, 0)]
    assert count_findings() == []


def test_dictionary_contains_most_frequent_words(spark):
    docs = make_documents_df(
        spark, [(1, "Ferry ferry to to to tulip pier"), (2, "tulip"), (3, None)]
    )
    assert corpus_dictionary(docs, 2) == {"ferry", "tulip"}


def test_recognizes_rare_words_in_large_vocabulary(spark, monkeypatch):
    rng = random.Random(0)
    values = [random_string(rng, "nopqrstuvwxyz", 12) for _ in range(200)]
    rare_words = values[:100]
    unknown_words = values[100:]
    labelled_rows = [
        (value * 2, "", "", "", value in unknown_words)
        for value in rare_words[20:] + unknown_words[20:]
    ]
    findings_df = spark.createDataFrame(labelled_rows, FINDING_SCHEMA)
    monkeypatch.setattr(
        secret_scan, "label_plain_cases", lambda candidates: findings_df
    )
    common_words = ["".join(letters) for letters in product("abcdefghi", repeat=5)]
    texts = [value * 2 for value in rare_words[:20] + unknown_words[:20]] + [
        " ".join(common_words * 2 + rare_words)
    ]
    result_df = scan_secrets(make_documents_df(spark, list(enumerate(texts))))
    counts = collect_rows(result_df.select("doc_id", "n_candidates", "n_secrets"))
    assert_same_rows(counts, [(n, 1, int(n >= 20)) for n in range(40)] + [(40, 0, 0)])
