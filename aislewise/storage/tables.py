"""Parquet tables with atomic commits and idempotent batch writes.

Spark's overwrite mode deletes the old data before the new data exists, and its append mode
duplicates a retried batch. Here each write goes to its own directory and is committed by
renaming a small manifest that references it into place::

    <table>/data/<random>/part-*.parquet
    <table>/_versions/000000000007.json

The latest manifest defines the table, so a job that stops before committing leaves it unchanged.
A table supports one writer at a time and is permanently bound to a single batch source.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislewise.errors import TableOwnershipError
from aislewise.functions.sql import aggregate
from aislewise.scaling.sized import spread
from aislewise.storage.files import SharedPath

# A writer retains this many of its own versions for readers that are still using them.
_RETAINED_VERSIONS = 3

TableMetadata = Mapping[str, str] | None
Validator = Callable[[DataFrame], None] | None


class Batch(NamedTuple):
    """Identifies an input batch. Batch numbers increase monotonically within a source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    parts: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)
    keys: Sequence[str] = ()
    merge: Sequence[str] = ()
    notes: dict[str, str] = field(default_factory=dict)


class Table:
    """A versioned Parquet table that supports atomic overwrite and append."""

    _keys: Sequence[str] = ()
    _merge: Sequence[str] = ()
    _together: Sequence[str] = ()

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._root = SharedPath(spark, location)
        self._own_versions: deque[tuple[SharedPath, list[str]]] = deque()
        self._own_parts: dict[str, SharedPath] = {}

    def exists(self) -> bool:
        return self._current().version > 0

    def has(self, batch: Batch) -> bool:
        """Return whether ``batch`` has already been applied."""
        return self._reflects(self._current(), batch)

    def batches(self) -> list[Batch]:
        """Return the latest batch applied from each source."""
        return [Batch(*entry) for entry in sorted(self._current().applied.items())]

    def notes(self) -> dict[str, str]:
        """Return the metadata of the latest write, such as the settings that produced the rows."""
        return self._current().notes

    def read(self) -> DataFrame:
        """Read the current rows, merged to one per key if written as a :class:`KeyedTable`."""
        current = self._current()
        rows = self._rows(current)
        needs_merge = current.keys and len(current.parts) > 1
        return (
            _merge_by_key(rows, current.keys, current.merge, self._together)
            if needs_merge
            else rows
        )

    def replace(
        self,
        frame: DataFrame,
        batch: Batch | None = None,
        notes: TableMetadata = None,
        check: Validator = None,
    ) -> None:
        """Overwrite the table with ``frame``, unless ``batch`` has already been applied.

        ``check`` validates the written rows and can abort the commit by raising an error.
        """
        self._write(frame, batch, notes, check, keep_rows=False)

    def append(
        self, frame: DataFrame, batch: Batch | None = None, notes: TableMetadata = None
    ) -> None:
        """Append the rows of ``frame``, unless ``batch`` has already been applied."""
        self._write(frame, batch, notes, None, keep_rows=True)

    def folders(self) -> list[str]:
        """Return the Parquet directories of the current table version."""
        return [f"{self._root}/{part}" for part in self._current().parts]

    def unused_folders(self) -> list[str]:
        """Return superseded and orphaned directories, safe to delete while no job uses the table."""
        parts = {f"data/{name}" for name in (self._root / "data").names()}
        return [
            f"{self._root}/{part}"
            for part in sorted(parts - set(self._current().parts))
        ]

    def discard_own_history(self) -> None:
        """Immediately delete all files written by this instance that the table no longer uses."""
        self._retire_own_versions(kept=1)

    def _current(self) -> _Manifest:
        versions_dir = self._root / "_versions"
        names = versions_dir.names()
        return (
            _Manifest(**json.loads((versions_dir / names[-1]).read_text()))
            if names
            else _Manifest()
        )

    def _rows(self, manifest: _Manifest) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"no table has been written to {self._root}")
        reader = self._spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(*(f"{self._root}/{part}" for part in manifest.parts))

    def _reflects(self, manifest: _Manifest, batch: Batch) -> bool:
        """Return whether ``manifest`` records ``batch`` as applied.

        Other sources are rejected: their batch numbers restart, which could skip or duplicate rows.
        """
        if other_sources := manifest.applied.keys() - {batch.source}:
            raise TableOwnershipError(
                f"{self._root} was filled by {min(other_sources)} and cannot be continued by "
                f"{batch.source}; use another output folder"
            )
        return manifest.applied.get(batch.source, -1) >= batch.number

    def _write(
        self,
        frame: DataFrame,
        batch: Batch | None,
        notes: TableMetadata,
        check: Validator,
        keep_rows: bool,
    ) -> None:
        current = self._current()
        if batch and self._reflects(current, batch):
            return
        if keep_rows and current.schema:
            table_schema = StructType.fromJson(current.schema)
            if {(f.name, f.dataType.simpleString()) for f in table_schema} != set(
                frame.dtypes
            ):
                raise TableOwnershipError(
                    f"{self._root} has other columns: {table_schema.simpleString()}"
                )
        part = f"data/{uuid.uuid4().hex}"
        part_dir = self._own_parts[part] = self._root / part
        frame.write.parquet(str(part_dir), compression="zstd")
        if check:
            check(self._spark.read.schema(frame.schema).parquet(str(part_dir)))

        manifest = _Manifest(
            version=current.version + 1,
            schema=frame.schema.jsonValue(),
            parts=[*current.parts, part] if keep_rows else [part],
            applied=(
                {**current.applied, batch.source: batch.number}
                if batch
                else current.applied
            ),
            keys=self._keys,
            merge=self._merge,
            notes=dict(notes or {}),
        )
        staging_path = part_dir / "_manifest"
        manifest_path = self._root / f"_versions/{manifest.version:012d}.json"
        staging_path.create_file(json.dumps(asdict(manifest)))
        staging_path.rename(manifest_path)

        self._own_versions.append((manifest_path, manifest.parts))
        self._retire_own_versions(_RETAINED_VERSIONS)

    def _retire_own_versions(self, kept: int) -> None:
        """Expire all but this instance's last ``kept`` versions. Other writers' files are untouched."""
        while len(self._own_versions) > kept:
            manifest_path, _ = self._own_versions.popleft()
            manifest_path.remove()
        referenced_parts = {part for _, parts in self._own_versions for part in parts}
        for part in self._own_parts.keys() - referenced_parts:
            self._own_parts.pop(part).remove()


class KeyedTable(Table):
    """A merge-on-read table that aggregates batches into one row per key.

    ``merge`` holds one associative aggregate per non-key column, such as ``sum(n) as n``. An upsert
    writes only its own rows, which are merged on read, so a small batch is cheap regardless of
    table size. The table is compacted after ``max_parts`` upserts.

    Rows that share the ``together`` key columns are merged by one task, so each group must be small.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        merge: Sequence[str],
        max_parts: int = 12,
        together: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, location)
        self._keys = keys
        self._merge = merge
        self._max_parts = max_parts
        self._together = together

    def unmerged(self) -> DataFrame:
        """Read the stored rows without merging, possibly several per key. This avoids a shuffle."""
        return self._rows(self._current())

    def upsert(
        self,
        updates: DataFrame,
        batch: Batch | None = None,
        notes: TableMetadata = None,
    ) -> None:
        """Merge ``updates`` into the table, unless ``batch`` has already been applied.

        The first upsert into a table must have one row per key.
        """
        if len(self._current().parts) < self._max_parts:
            self.append(updates, batch, notes)
        else:
            rows = self.unmerged().unionByName(updates)
            self.replace(
                _merge_by_key(rows, self._keys, self._merge, self._together),
                batch,
                notes,
            )


def _merge_by_key(
    rows: DataFrame, keys: Sequence[str], merge: Sequence[str], together: Sequence[str]
) -> DataFrame:
    """Repartition ``rows``, then aggregate them to one row per key.

    Keys rarely repeat within a part, so map-side aggregation would only waste memory.
    """
    partitioned = spread(rows, together or keys, rows.count())
    return aggregate(partitioned, keys, *merge).select(*rows.columns)


def publish(
    frame: DataFrame,
    location: str,
    notes: TableMetadata = None,
    check: Validator = None,
) -> DataFrame:
    """Overwrite the table at ``location`` with ``frame`` and return the stored rows."""
    table = Table(frame.sparkSession, location)
    table.replace(frame, notes=notes, check=check)
    return table.read()
