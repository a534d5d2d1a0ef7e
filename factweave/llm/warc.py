"""Write web pages to WARC archives and read them back. Each task processes one file at a time."""

import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from factweave.llm.documents import configure, text_or_empty
from factweave.llm.warc_format import encode_record, read_records
from factweave.plans.joins import lookup
from factweave.plans.lineage import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="

_BUFFER_BYTES = 4 << 20

_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "error": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "original_id": pa.string(),
        "page_id": pa.string(),
        "payload": pa.binary(),
    }
)
# WARC headers that populate the columns ``record_type`` through ``page_id``, in schema order.
_HEADERS = (
    "warc-type",
    "warc-record-id",
    "warc-target-uri",
    "warc-date",
    "warc-payload-digest",
    "warc-refers-to",
    "page-id",
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Eagerly write one WARC record per row (``page_id``, ``url``, ``html``) to a new ``folder``.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is written as a response and the rest as revisits
    that refer to it. Returns the ``path`` and ``n_records`` of each file. Each file is committed
    atomically and named after its partition, so a task retry overwrites it.

    Null HTML gives an empty payload, and payloads are never truncated. A null URL becomes
    ``about:blank``, and characters that are invalid in a URI are percent-encoded. Rows that tie on
    the smallest id are all responses, and null ids sort last. Rows with the same id and payload
    share a record id. Malformed UTF-8 is preserved byte for byte. Empty input produces no files,
    and extra columns are ignored.
    """
    folder = _qualify_new_folder(configure(pages.sparkSession), folder)
    payload = text_or_empty("html").cast("binary")
    digest = sha2(payload, 256).alias("digest")
    url = text_or_empty("url").cast("binary").alias("url")
    pages = pages.select("page_id", url, payload.alias("payload"), digest)
    large_pages = pages.where(F.length("payload") >= min_revisit_bytes)
    originals = materialize(
        large_pages.groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    # Include the page id in the join key to avoid skew. Joining on the digest alone would shuffle
    # every copy of a payload to a single task.
    revisits = materialize(
        lookup(large_pages.select("page_id", "digest"), originals, "digest")
        .where("NOT page_id <=> original")
        .distinct()
        .toDF("copy_digest", "copy_id", "original")
    )
    is_duplicate = expr("digest = copy_digest AND page_id <=> copy_id")
    flagged_pages = lookup(pages, revisits, is_duplicate, "left").drop(
        "copy_digest", "copy_id"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_file, folder=folder, date=date, level=level)
    return materialize(
        flagged_pages.mapInArrow(write_partition, "path string, n_records bigint")
    )


def list_archives(
    spark: SparkSession, folder: str, with_content: bool = False
) -> DataFrame:
    """List the ``path`` of each ``.warc.gz`` file under ``folder``, as input to ``read_archives``.

    Set ``with_content`` to also load ``content`` if only Spark can access the storage. Each task
    then holds an entire compressed file in memory instead of a single record.
    """
    reader = spark.read.format("binaryFile")
    files = reader.load(folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return files.select("path", *(["content"] if with_content else []))


def read_archives(files: DataFrame, max_record_bytes: int = 1 << 30) -> DataFrame:
    """Read the archives in ``files`` (``path`` and optional ``content``) into one row per record.

    Each file is read sequentially, decompressing one gzip member at a time. Each record's block is
    validated against its declared length and digests. The ``error`` column reports validation
    failures, corrupt data, and records whose decompressed size exceeds ``max_record_bytes``.

    ``payload`` is the body of an HTTP message, or the entire block for other content. It is null
    for a revisit, whose ``original_id`` is the ``record_id`` of the record storing the payload.
    Missing headers are null. Empty files and null paths produce no rows, and duplicate paths are
    read once per occurrence.
    """
    configure(files.sparkSession)
    files = files.where("path IS NOT NULL")
    if "content" in files.columns:
        files = files.select("path", "content")
    else:
        files = files.select("path").repartition(max(files.count(), 1))
    read_partition = partial(_read_files, max_record_bytes=max_record_bytes)
    records = files.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    return records.withColumn("page_id", col("page_id").try_cast("bigint"))


def summarize_captures(records: DataFrame) -> DataFrame:
    """Return the page id, payload size and payload SHA-256 of each record.

    A revisit takes its size and digest from the original record, whose page id is returned as
    ``refers_to``. All three are null if the original is missing from ``records``. The ``error``
    column is passed through.
    """
    metrics = {
        "size": F.length("payload").cast("bigint"),
        "sha256": sha2("payload", 256),
    }
    columns = ("page_id", "record_type", "record_id", "original_id", "error", *metrics)
    captures = materialize(records.withColumns(metrics).select(*columns))
    originals = (
        captures.where("sha256 IS NOT NULL")
        .groupBy(col("record_id").alias("original_id"))
        .agg(F.min(struct("page_id", "size", "sha256")).alias("original"))
    )
    revisits = lookup(
        captures.where("original_id IS NOT NULL"), originals, "original_id", "left"
    )
    non_revisits = captures.where("original_id IS NULL")
    return revisits.unionByName(non_revisits, allowMissingColumns=True).selectExpr(
        "page_id",
        "coalesce(size, original.size) AS payload_bytes",
        "coalesce(sha256, original.sha256) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "error",
    )


def _qualify_new_folder(spark: SparkSession, folder: str) -> str:
    """Check that ``folder`` is new or empty and return its fully qualified path.

    Tasks open the folder directly, so the path needs the scheme that Spark would resolve.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(path) and len(fs.listStatus(path)):
        raise FileExistsError(f"archives need a new or empty folder: {folder}")
    return fs.makeQualified(path).toString()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Spark path, which is URI-like but unescaped."""
    fs, fs_path = FileSystem.from_uri(quote(path, safe=":/@").replace("s3a:", "s3:", 1))
    return fs, unquote(fs_path) if path.startswith("/") else fs_path


def _record_id(page_id: int | None, digest: str) -> str:
    id_hash = hashlib.sha256(f"{page_id} {digest}".encode()).digest()
    return f"<{uuid.UUID(bytes=id_hash[:16], version=4).urn}>"


def _encode_page(page: dict, date: str, level: int) -> bytes:
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original"], page["digest"]) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEAD % len(page["payload"])
    return encode_record(
        headers, http_head if is_revisit else http_head + page["payload"], level
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_page := next(pages, None)) is None:
        return
    fs, root = _resolve_filesystem(folder)
    fs.create_dir(root)
    filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{root}/.{filename}.{uuid.uuid4().hex}"
    n_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for page in chain([first_page], pages):
            stream.write(_encode_page(page, date, level))
            n_records += 1
    fs.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch({"path": [f"{folder}/{filename}"], "n_records": [n_records]})


def _open(file: dict) -> BinaryIO:
    if file.get("content") is not None:
        return io.BytesIO(file["content"])
    fs, path = _resolve_filesystem(file["path"])
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


def _read_files(
    batches: Iterator[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open(file) as stream:
            for offset, length, error, headers, payload in read_records(
                stream, max_record_bytes
            ):
                header_values = map((headers or {}).get, _HEADERS)
                rows.append(
                    (file["path"], offset, length, error, *header_values, payload)
                )
                buffered_bytes += length + len(payload or b"")
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.record_batch([*zip(*rows, strict=True)], _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch([*zip(*rows, strict=True)], _RECORDS_SCHEMA)
