"""Versioned Parquet tables with atomic multi-table commits.

Data files are immutable and always written to new folders. A commit becomes visible when a small
manifest listing every table's folders is renamed into place, so readers never see a partial commit,
an interrupted write cannot corrupt the store, and all earlier versions stay readable. A store
supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from factweave.files import Files
from factweave.model import Schema, conform_to_schema, to_ddl, empty_table
from factweave.plans.parallelism import run_concurrently
from factweave.session import configure

# Compaction fan-in: this many folders with the same append count are merged into one. This keeps
# both the folders per table and the rewrites per row logarithmic in the number of appends.
MERGED_FOLDERS = 8


def _parse_append_count(folder: str) -> int:
    """Return the append count encoded in a folder name, or 0 for a table overwrite."""
    return int(folder.partition("+")[2] or 0)


@dataclass(frozen=True)
class Version:
    """The manifest of one store version. Version 0 is the empty store before the first commit."""

    number: int = 0
    schemas: Mapping[str, Schema] = field(default_factory=dict)
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def batch(self) -> int:
        """The last batch of calls applied to the tables."""
        return self.notes.get("batch", 0)

    def n_writes(self, name: str) -> int:
        """Return the number of writes that make up a table."""
        return sum(
            _parse_append_count(folder) or 1 for folder in self.folders.get(name, ())
        )

    def reverted(self, earlier: Version, *names: str) -> Version:
        """Return a copy of this version with the named tables rolled back to ``earlier``."""
        restored_folders = {name: earlier.folders.get(name, []) for name in names}
        schemas = {**earlier.schemas, **self.schemas}
        return Version(
            self.number, schemas, {**self.folders, **restored_folders}, self.notes
        )

    def emptied(self, *names: str) -> Version:
        """Return a copy of this version with the named tables truncated."""
        return self.reverted(Version(), *names)


class TableStore:
    """A versioned set of named tables under one path.

    ``clustering`` maps table names to their lookup columns. Files are sorted by these columns, and
    range-partitioned on overwrite or compaction, so that lookups can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        clustering: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        self.spark = configure(spark)
        self.path = path.rstrip("/")
        self._clustering = clustering or {}
        self._files = Files(spark, f"{self.path}/versions")

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._has_manifest(1)

    def version(self, key: int | str | None = None) -> Version:
        """Load a version by number or by its ``set_aside`` name. Defaults to the latest."""
        if key is None:
            key = self._latest_number()
        if key == 0:
            return Version()
        if not self._has_manifest(key):
            raise LookupError(f"{self.path} has no complete version {key}")
        return Version(**json.loads(self._files.read_text(f"{key}.json")))

    def _has_manifest(self, key: int | str) -> bool:
        return self._files.exists(f"{key}.json")

    def _latest_number(self) -> int:
        """Find the latest version by exponential search; gapless numbers avoid a long listing."""
        latest, step = 0, 1
        while step:
            if self._has_manifest(latest + step):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def create(self, schemas: Mapping[str, Schema]) -> Self:
        """Publish empty tables with the given schemas, unless the store already exists."""
        if not self.exists():
            self.publish(Version(1, schemas, {name: [] for name in schemas}))
        return self

    def read(
        self, name: str, version: Version | None = None, since: Version | None = None
    ) -> DataFrame:
        """Read a table as of ``version``, optionally only the folders written after ``since``."""
        version = version or self.version()
        if name not in version.schemas:
            raise LookupError(
                f"{self.path} has no table {name!r} in version {version.number}"
            )
        excluded = set(since.folders.get(name, ())) if since else set()
        folders = [
            folder for folder in version.folders.get(name, ()) if folder not in excluded
        ]
        return self._scan(folders, version.schemas[name])

    def _scan(self, folders: Sequence[str], schema: Schema) -> DataFrame:
        if not folders:
            return empty_table(self.spark, schema)
        paths = (f"{self.path}/{folder}" for folder in folders)
        return self.spark.read.schema(to_ddl(schema)).parquet(*paths)

    def stage(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
        base: Version | None = None,
    ) -> Version:
        """Write the data for the version after ``base`` (default: latest) without publishing it.

        Raises ``ValueError`` if a DataFrame is missing a column of its target table.
        """
        base = base or self.version()
        replace, append = replace or {}, append or {}
        schemas = dict(base.schemas)
        folders = dict(base.folders)
        writes = []
        for name, df in {**append, **replace}.items():
            schema = schemas.setdefault(name, dict(df.dtypes))
            if missing := schema.keys() - set(df.columns):
                raise ValueError(
                    f"rows for {self.path}/{name} lack the columns {sorted(missing)}"
                )
            to_keep, to_merge = (
                ([], []) if name in replace else _split_for_merge(folders.get(name, []))
            )
            n_appends = (
                0 if name in replace else 1 + sum(map(_parse_append_count, to_merge))
            )
            folders[name] = [*to_keep, f"{name}/{uuid.uuid4().hex}+{n_appends}"]
            df = conform_to_schema(df, schema)
            if to_merge:
                df = df.unionByName(self._scan(to_merge, schema))
            if cluster_keys := self._clustering.get(name):
                partitioned = (
                    df if n_appends == 1 else df.repartitionByRange(*cluster_keys)
                )
                df = partitioned.sortWithinPartitions(*cluster_keys)
            writer = df.write.option("compression", "zstd")
            writes.append(partial(writer.parquet, f"{self.path}/{folders[name][-1]}"))
        run_concurrently(*writes)
        return Version(
            base.number + 1, schemas, folders, {**base.notes, **(notes or {})}
        )

    def publish(self, version: Version) -> Version:
        """Make a staged version visible. Fails if another writer already published that number."""
        self._write_manifest(version.number, version)
        return version

    def set_aside(self, version: Version) -> str:
        """Save a staged version for later use without publishing it, and return its name."""
        name = f"aside-{uuid.uuid4().hex}"
        self._write_manifest(name, version)
        return name

    def _write_manifest(self, key: int | str, version: Version) -> None:
        self._files.publish_text(f"{key}.json", json.dumps(asdict(version), indent=1))

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
        base: Version | None = None,
    ) -> Version:
        """Overwrite some tables and append to others in one atomic commit."""
        return self.publish(self.stage(replace, append, notes, base))


def _split_for_merge(folders: list[str]) -> tuple[list[str], list[str]]:
    """Return the folders to keep and to compact on the next append, cascading up full tiers."""
    split_idx, tier_size, n_peers = len(folders), 1, MERGED_FOLDERS - 1
    while [
        _parse_append_count(folder) for folder in folders[:split_idx][-n_peers:]
    ] == [tier_size] * n_peers:
        split_idx, tier_size = split_idx - n_peers, tier_size * MERGED_FOLDERS
    return folders[:split_idx], folders[split_idx:]
