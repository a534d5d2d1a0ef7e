"""Tests for crawled text that is not valid UTF-8. The malformed bytes and password are synthetic."""

import pytest

from factweave.llm.secret_scan import redact_secrets
from factweave.llm.tokens import count_tokens, tokenizer_path
from factweave.llm.warc import read_archives, write_archives
from tests.llm.corpora import make_documents_df
from tests.support.compare import collect_rows

MALFORMED_BYTES = b"caf\xe9 \xff\xfe password=madeup123456 cut off \xe2\x82"
REPAIRED_TEXT = MALFORMED_BYTES.decode(errors="replace")


@pytest.fixture
def docs(spark):
    raw_df = spark.createDataFrame(
        [(1, MALFORMED_BYTES)], "doc_id bigint, text binary"
    ).coalesce(1)
    return raw_df.selectExpr("doc_id", "string(text) AS text")


def test_token_count_matches_repaired_text(spark, docs):
    tokenizer = tokenizer_path("piece_bpe_32k.model")
    expected = (
        count_tokens(make_documents_df(spark, [(1, REPAIRED_TEXT)]), tokenizer)
        .first()
        .n_tokens
    )
    assert collect_rows(count_tokens(docs, tokenizer)) == [
        (1, len(MALFORMED_BYTES), expected)
    ]


def test_redacts_exact_secret_span_after_malformed_bytes(docs):
    assert collect_rows(redact_secrets(docs)) == [
        (1, REPAIRED_TEXT.replace("madeup123456", "[REDACTED]"))
    ]


def test_archives_preserve_payload_and_url_bytes(docs, tmp_path):
    pages_df = docs.selectExpr(
        "doc_id AS page_id", "string(X'2F636166E9') AS url", "text AS html"
    )
    record = read_archives(write_archives(pages_df, str(tmp_path))).first()
    assert (record.error, record.url, record.payload) == (
        None,
        "/caf%E9",
        MALFORMED_BYTES,
    )
