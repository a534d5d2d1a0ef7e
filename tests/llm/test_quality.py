import random
import re
from collections import Counter

from factweave.llm import jobs
from factweave.llm.quality import assess_quality, clean_documents
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_prose,
    random_words,
)
from tests.support.compare import assert_same_rows, collect_rows


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_statistics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é#", " ", " ", "\n", "\r\n", "\t", "<|>", "\u00a0"]
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(300)
    ]
    actual = collect_rows(assess_quality(make_documents_df(spark, rows)))
    assert_same_rows(
        [row[:7] for row in actual],
        [(doc_id, *statistics(text)) for doc_id, text in rows],
    )
    assert not any(failed and kept for *_, failed, kept in (row[:8] for row in actual))


def test_each_rule_removes_only_matching_lines(spark):
    body = random_prose(1, 400)
    lines_by_rule = {
        "n_navigation_lines": ["Start | News | Our shop.", "» Back to top."],
        "n_punctuation_lines": [
            "cheap shoes best price",
            "WIN!! NOW!!",
            "a### b$$$ c***.",
        ],
        "n_boilerplate_lines": ["This site uses cookies.", body.split("\n")[0]],
    }
    rows = [
        (n, "\n".join([body, "", *lines, "Yes."]))
        for n, lines in enumerate(lines_by_rule.values())
    ]
    actual = sorted(assess_quality(make_documents_df(spark, rows)).collect())
    for row, (rule, lines) in zip(actual, lines_by_rule.items(), strict=True):
        assert {name: row[name] for name in lines_by_rule if row[name]} == {
            rule: len(lines)
        }
        assert row.kept and row.clean_text == f"{body}\n\nYes."


def test_cleaning_drops_low_quality_documents_and_preserves_other_columns(spark):
    menu = " | ".join(random_words(3, 60))
    rows = [
        (1, random_prose(1)),
        (2, f"{random_prose(2)}\n{menu}"),
        (3, None),
        (4, "Short."),
    ]
    docs = make_documents_df(spark, rows)
    assert clean_documents(docs).collect() == docs.filter("doc_id = 1").collect()
    assert (
        clean_documents(docs.limit(0)).collect()
        == assess_quality(docs.limit(0)).collect()
        == []
    )


def test_filter_decisions_agree_with_quality_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    assessed_df = (
        jobs.quality_rules(spark, sample_dir)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    assert assessed_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.9
