"""Shared helpers for document tables with ``doc_id`` and ``text`` columns.

Ids may be null or duplicated, so results are joined back on ``row_key`` rather than on the id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

from factweave import session
from factweave.plans.lineage import materialize

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library defaults and a small Arrow batch size, without overriding user settings.

    Batches are kept small because Python workers hold several arrays with one entry per word.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")
    return session.configure(spark)


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize a step with corpus-sized shuffles, then have Spark delete its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return ``text_or_empty`` with malformed UTF-8 replaced by U+FFFD.

    Spark passes malformed UTF-8 through, but Python rejects it.
    """
    return make_valid_utf8(text_or_empty(column))


def text_key(text: Column) -> Column:
    """Return a 16-byte content hash of the text."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def row_key(text_hash: Column | None = None) -> Column:
    """Return a binary join key that is equal for rows with the same ``doc_id`` and text."""
    text_hash = text_key(text_or_empty()) if text_hash is None else text_hash
    return concat(text_hash, text_or_empty("doc_id").cast("binary"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars`` if that column exists."""
    docs = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", length("text").cast("bigint"))
    return docs
