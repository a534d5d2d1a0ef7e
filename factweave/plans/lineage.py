"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from factweave.files import Files

_application_folders: dict[str, str] = {}
_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def scratch_path(spark: SparkSession, label: str = "table", scoped: bool = True) -> str:
    """Return a unique temporary path that is accessible to all executors.

    If ``scoped``, the path is deleted when the enclosing ``scratch_scope`` exits. Otherwise, or
    outside any scope, it is deleted when the application exits.
    """
    folder = (scoped and _scope_folder.get()) or _get_application_folder(spark)
    return f"{folder}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    Use this for work that writes its own output, such as a micro-batch of a long-running stream.
    """
    with Files(spark, _get_application_folder(spark)).temporary_folder() as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _folders_lock:
        if app_id not in _application_folders:
            files = Files(spark, shared_folder(spark))
            _application_folders[app_id] = files.folder_until_exit()
        return _application_folders[app_id]


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _write_table(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly compute ``rows`` and truncate their lineage, reading back with ``spark`` if given.

    Writes Parquet instead of calling ``checkpoint()`` so that downstream steps get column pruning
    and accurate size statistics for join planning.
    """
    spark = spark or rows.sparkSession
    return _write_table(rows, scratch_path(spark), spark)


class AppendOnlyTable:
    """Accumulates the output of an iterative job and reads all iterations back in a single scan."""

    def __init__(self, initial_rows: DataFrame) -> None:
        self._folder = scratch_path(initial_rows.sparkSession)
        self._size = 0
        self.latest = self.add(initial_rows)

    def add(self, rows: DataFrame) -> DataFrame:
        """Materialize and append one iteration's rows, and set ``latest`` to them."""
        self.latest = _write_table(
            rows, f"{self._folder}/{self._size}", rows.sparkSession
        )
        self._size += 1
        return self.latest

    def rows(self) -> DataFrame:
        """Return all rows appended so far."""
        reader = self.latest.sparkSession.read.schema(self.latest.schema)
        return reader.option("recursiveFileLookup", True).parquet(self._folder)
