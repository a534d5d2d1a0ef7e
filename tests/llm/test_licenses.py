import random
import re

import pytest

from factweave.llm import jobs
from factweave.llm.license_templates import TEMPLATES
from factweave.llm.licenses import find_licenses
from factweave.llm.template_automaton import OTHER, TemplateAutomaton
from tests.llm.corpora import make_documents_df, edge_case_rows, random_words
from tests.support.compare import assert_same_rows, collect_rows

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def reference_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    labels_by_offset = {
        offset: label
        for phrase, label in PHRASES.items()
        for offset in range(len(words))
        if words[offset : offset + len(phrase.split())] == phrase.split()
    }
    first = min(labels_by_offset, default=None)
    last = max(labels_by_offset, default=None)
    return (
        len(words),
        len(labels_by_offset),
        first,
        last,
        ",".join(sorted(set(labels_by_offset.values()))),
    )


def test_phrase_scan_matches_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "cc-by 4.0",
        "General Public",
        "license",
        "All rights",
        "RESERVED",
    ]
    fragments += "é  _-\n"
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n % 50))) for n in range(1500)
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_rows(jobs.license_scan(spark, str(tmp_path)))
    assert_same_rows(
        [row[:6] for row in actual],
        [(doc_id, *reference_scan(text)) for doc_id, text in rows],
    )
    for *_, phrase_labels, labels, score in actual:
        assert set(labels.split(",")) - {"cc-by-4.0"} == set(phrase_labels.split(","))
        assert score == ("cc-by-4.0" in labels)


def test_automaton_matches_equivalent_regex():
    template = (
        "<<beginOptional>>c<<endOptional>> a b <<beginOptional>>c <<beginOptional>>a<<endOptional>>"
        '<<endOptional>> <<var;name="x";match=".+">> b <<var;name="y";match="c|a a">> c'
    )
    automaton = TemplateAutomaton([template], max_replaced_words=2)
    rng = random.Random(0)
    for _ in range(5000):
        text = "ab" + "".join(rng.choices("aabbccz", k=rng.randint(0, 9)))
        matches = list(
            automaton.matches([automaton.codes.get(word, OTHER) for word in text])
        )
        assert bool(matches) == bool(re.match("ab(ca?)?.{0,2}b(c|aa)c", text)), text


@pytest.mark.parametrize(
    "template", ["", "one", "a b <<beginOptional>>c", "a b <<endOptional>>"]
)
def test_rejects_malformed_templates(template):
    with pytest.raises(ValueError):
        TemplateAutomaton([template], 2)


def test_mandatory_wording_must_match_exactly(spark):
    # The copyright holder's name is fictional.
    mit = re.sub('<<var;name="name".*?>>', "Tulip Ferries Ltd", TEMPLATES[0][1])
    mit = re.sub("<<.*?>>", "", re.sub("<<var.*?>>", "NON-INFRINGEMENT", mit))
    cases = [
        (f"Preface. {mit.upper()} Afterword.", ["mit"]),
        (mit.replace("(including the next paragraph)", ""), ["mit"]),
        (mit.replace("without restriction", "with restriction"), []),
        (mit[:-20], []),
        ("Released under the MIT Licence.", ["mit"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("Licensed under the Apache License, Version 1.1.", []),
        (
            "Licensed under the GNU General Public License, version 3.",
            ["gpl-3.0", "gpl"],
        ),
        ("Under the terms of the GNU LGPL v2.1", ["lgpl-2.1"]),
        ("Licensed under CC BY-NC 4.0.", ["cc-by", "cc-by-nc-4.0"]),
        ("Creative Commons Attribution-ShareAlike 3.0", ["cc-by-sa-3.0"]),
    ]
    docs = make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    actual = sorted(find_licenses(docs).collect())
    assert [[match.label for match in row.matches] for row in actual] == [
        case[1] for case in cases
    ]
    (full_match,) = actual[0].matches
    assert (full_match.first_word, full_match.score) == (1, 1 - 6 / full_match.n_words)
    assert find_licenses(docs.limit(0)).collect() == []


def render_license_text(label, n_holder_words):
    # Copyright holder names are synthetic.
    template = next(text for name, text in TEMPLATES if name == label)
    text = re.sub(
        '<<var;name="name".*?>>',
        " ".join(random_words(label, n_holder_words)),
        template,
    )
    return re.sub("<<.*?>>", "", re.sub(r'<<var.*?match="(.*?)\|.*?>>', r"\1", text))


def test_matches_copyright_holder_lists_of_any_length(spark):
    labels = ("mit", "isc", "bsd-2-clause", "bsd-3-clause")
    cases = [
        (label, n_holder_words)
        for label in labels
        for n_holder_words in (20, 21, 30, 5000)
    ]
    docs = make_documents_df(
        spark, [(n, render_license_text(*case)) for n, case in enumerate(cases)]
    )
    for row, (label, n_holder_words) in zip(
        sorted(find_licenses(docs).collect()), cases, strict=True
    ):
        score = 1 - n_holder_words * (3 if label == "bsd-3-clause" else 2) / row.n_words
        assert row.matches == [(label, False, 0, row.n_words, score)]


def test_variable_region_does_not_extend_into_next_license(spark):
    full_text = render_license_text("mit", 30)
    short_text = full_text.replace("(including the next paragraph)", "")
    altered_text = full_text.replace("without restriction", "with restriction")
    (row,) = find_licenses(
        make_documents_df(spark, [(1, altered_text * 500 + short_text + full_text)])
    ).collect()
    n_words = reference_scan(full_text)[0]
    actual = [(match.first_word, match.n_words) for match in row.matches]
    assert actual == [(500 * n_words, n_words - 4), (501 * n_words - 4, n_words)]
