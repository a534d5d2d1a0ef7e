"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from factweave.llm import jobs
from factweave.llm.pii import BootstrapConfig, find_personal_data
from tests.llm.corpora import make_documents_df, edge_case_rows
from tests.support.compare import assert_same_rows, collect_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    passes_luhn = sum(sum(divmod(term, 10)) for term in weighted) % 10 == 0
    return 12 <= len(extract_digits(value)) <= 19 and passes_luhn


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span[1])


def test_counts_and_digests_match_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "255",
        "256",
        "a@b.c",
        "1.2.3.4",
        "+49 30 1234567",
        "4111 1111 1111 1111",
    ]
    fragments += "a_@..-  +(🙂é\n017"
    rows = [(n, "".join(rng.choices(fragments, k=n % 30))) for n in range(1500)]
    rows += [*edge_case_rows()[:-1], *[(None, "a@b.c_d@e.f 000000000000001.2.3.4")] * 2]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(doc_id, spans):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    actual = collect_rows(jobs.personal_data(spark, str(tmp_path)))
    expected = [
        build_expected_row(doc_id, reference_spans(text)) for doc_id, text in rows
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(row[6].count(":") == 2 * (sum(row[1:5]) + row[7]) for row in actual)


def test_long_repetitive_input_does_not_hang_or_overflow(spark):
    long_texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 100_000 + "1a",
        "a@b" + ".c" * 100_000,
    ]
    docs = make_documents_df(spark, list(enumerate([*long_texts, "a@b.c " * 20_000])))
    span_counts_df = find_personal_data(docs).selectExpr("doc_id", "size(spans)")
    assert sorted(collect_rows(span_counts_df)) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 20_000),
    ]


def test_bootstrapping_iteratively_discovers_new_formats(large_scale_spark):
    texts = [f"Please ring +1 202 555 01{n:02} today." for n in range(90)]
    texts += [f"Please ring 555-01{n:02} today." for n in range(12)]
    texts += [f"Our hotline 555-01{n:02} is free." for n in range(12)]
    texts += ["Our hotline 0800/555/77 is free.", "Invoice 555-9999 is paid."]
    texts += [f"Host 192.0.2.{n} is up." for n in (*range(20), 999)]
    docs = make_documents_df(large_scale_spark, list(enumerate(texts)))

    def find_bootstrapped_matches(config):
        return {
            (span.kind, texts[row.doc_id][span.start : span.end])
            for row in find_personal_data(docs, config).collect()
            for span in row.spans
            if not span.by_rule
        }

    first_pass = {("phone", f"555-01{n:02}") for n in range(12)}
    assert (
        find_bootstrapped_matches(BootstrapConfig(min_confidence=0.65, max_passes=1))
        == first_pass
    )
    by_context = ("phone", "0800/555/77")
    by_shape = ("phone", "555-9999")
    assert find_bootstrapped_matches(BootstrapConfig(min_confidence=0.65)) == {
        *first_pass,
        by_context,
        by_shape,
    }


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []
