"""From raw documents to training batches: clean, deduplicate, decontaminate, redact and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and
``benchmark`` tables. Every stage except the last preserves its input columns, regardless of their
names, and all stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from factweave.llm.decontamination import drop_contaminated
from factweave.llm.jaccard import drop_near_duplicates
from factweave.llm.jobs import TRAINING_TOKENIZER, read_corpus_table
from factweave.llm.packing import pack_batches
from factweave.llm.quality import clean_documents
from factweave.llm.secret_scan import redact_secrets
from factweave.llm.tokens import count_tokens, tokenizer_path
from factweave.plans.lineage import scratch_path, scratch_scope
from factweave.session import get_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove junk lines and drop documents that are null, short, repetitive or mostly junk."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster, deduplicating repeated rows."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows contaminated by a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows. Null and credential-free texts are unchanged."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a batch. A null or empty text yields a row with no batch."""
    return pack_batches(count_tokens(docs, tokenizer_path(TRAINING_TOKENIZER)))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents and return the batches.

    Each stage's output is written to ``<output_dir>/<name>`` and read back as the next stage's
    input. The batches reference the texts in the ``secret_scan`` output. ``output_dir`` defaults
    to a scratch directory on shared storage that is removed when the application exits.
    """
    output_dir = output_dir or scratch_path(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir, arguments.output_dir)
