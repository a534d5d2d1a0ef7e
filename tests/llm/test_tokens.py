import random
import re
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from factweave.llm import jobs
from factweave.llm.tokens import TokenCounter, count_tokens, tokenizer_path
from tests.llm.corpora import make_documents_df, edge_case_rows, random_prose
from tests.support.compare import assert_same_rows, collect_rows

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")


def load_reference_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda texts: [len(processor.encode(text)) for text in texts]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    fragments = ["the", "'s", "<|endoftext|>", "<s>"]
    fragments += "    \n\t\r'.1Σé▁🙂́  　\x85\x1c\x00"
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n % 40))) for n in range(3000)
    ]
    texts = [text or "" for _, text in rows]
    byte_lengths = [len(text.encode()) for text in texts]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        byte_lengths,
        load_reference_counter(name)(texts),
        strict=True,
    )
    assert_same_rows(
        collect_rows(
            count_tokens(make_documents_df(spark, rows), tokenizer_path(name))
        ),
        expected,
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize(
    "between_words", [" ", "漢"], ids=["spaces", "only line breaks"]
)
def test_tokenizes_long_text_in_small_batches(name, between_words):
    reference_counter = load_reference_counter(name)
    batch_bytes = []

    def tokenizer_spy(texts):
        batch_bytes.append(len("".join(texts).encode()))
        return reference_counter(texts)

    text = random_prose(1, 60_000).replace(" ", between_words)
    counter = TokenCounter(tokenizer_spy, adds_space=Path(name).suffix == ".model")
    assert counter.count(pa.array([text])).tolist() == reference_counter([text])
    assert max(batch_bytes) <= 64 << 10 < len(text)


def test_does_not_split_text_when_tokenizer_merges_words():
    counter = TokenCounter(
        lambda texts: [(len(text.split()) + 1) // 2 for text in texts], False
    )
    assert counter.count(pa.array(["a b c d", ""])).tolist() == [2, 0]


def test_splits_only_on_spaces_when_tokenizer_merges_period_and_newline():
    last_batch = []

    def tokenizer_spy(texts):
        last_batch[:] = texts
        return [len(re.findall(r"\w+|[^\w\s]+\n*|\n", text)) for text in texts]

    assert TokenCounter(tokenizer_spy, False).count(
        pa.array(["So.\nThen on"])
    ).tolist() == [4]
    assert last_batch == ["So.\nThen", " on"]


def test_job_flags_long_documents_and_handles_empty_input(spark, sample_dir):
    rows = jobs.token_counts(spark, sample_dir).collect()
    assert {(row.over_limit, row.n_tokens > 2048) for row in rows} == {
        (True, True),
        (False, False),
    }
    assert (
        count_tokens(
            make_documents_df(spark, []), tokenizer_path(TOKENIZER_FILES[0])
        ).collect()
        == []
    )
