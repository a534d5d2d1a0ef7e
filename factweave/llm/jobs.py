"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``.

The tables are ``documents`` (doc_id, text, source), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from factweave.llm import (
    chats,
    decontamination,
    jaccard,
    licenses,
    packing,
    pii,
    quality,
    warc,
)
from factweave.llm.documents import configure
from factweave.llm.secret_scan import scan_secrets
from factweave.llm.tokens import count_tokens, tokenizer_path
from factweave.plans.lineage import scratch_path
from factweave.plans.parallelism import repartition_small_input

COUNTING_TOKENIZER = "word_bpe_49k.json"
# Batch packing uses a tokenizer that preserves case and whitespace, as model training requires.
TRAINING_TOKENIZER = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning a single small file so that it does not run as one task."""
    df = configure(spark).read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")
    return repartition_small_input(df) if len(df.inputFiles()) == 1 else df


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, cleaned text, and whether it passes the quality rules."""
    return quality.assess_quality(read_corpus_table(spark, data_dir, "documents"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, deduplicating payloads, then read and summarize the files."""
    pages = read_corpus_table(spark, data_dir, "pages")
    files = warc.write_archives(pages, output_dir or scratch_path(spark, "archives"))
    return warc.summarize_captures(warc.read_archives(files))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document, filtering out false positives."""
    return scan_secrets(read_corpus_table(spark, data_dir, "documents"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return jaccard.jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def length_buckets(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Assign every document chunk to a training batch and slot."""
    docs = read_corpus_table(spark, data_dir, "documents")
    lengths = count_tokens(docs, tokenizer_file or tokenizer_path(TRAINING_TOKENIZER))
    return packing.pack_batches(lengths)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    max_tokens: int = 2048,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``max_tokens``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_file or tokenizer_path(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > max_tokens)


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations for training, dropping duplicates and prefixes of longer ones."""
    return chats.format_chats(read_corpus_table(spark, data_dir, "conversations"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""

    def format_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    findings = pii.find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    return findings.withColumn(
        "base", expr("filter(spans, s -> s.by_rule)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in pii.RULES
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "bigint(size(spans) - size(base)) AS n_discovered",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, items)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license phrases, labels and best template ``score`` (0 if none)."""
    findings = licenses.find_licenses(read_corpus_table(spark, data_dir, "documents"))
    return findings.withColumn(
        "base", expr("filter(matches, m -> m.is_phrase)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(filter(matches, m -> NOT m.is_phrase).score), 0D) AS score",
    )
