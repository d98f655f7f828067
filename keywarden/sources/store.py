"""A versioned store that publishes a set of result tables atomically.

Overwriting a Parquet folder first deletes it, so a failed run would lose the previous report.
Instead, each run writes a new version folder and then commits it with a small manifest::

    <path>/versions/0000000003-<id>/   one folder of plain Parquet per table
    <path>/published/0000000003        each table's folder and schema, and the run's notes

Readers see only versions that have a manifest. Published data is never overwritten or deleted.
A store assumes a single writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import chain, islice
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from keywarden.functions.columns import columns
from keywarden.session import run_concurrently
from keywarden.sources.filesystem import Folder, UniqueFolder

log = logging.getLogger(__name__)

# Incremental state is compacted into a single part once it reaches this many parts.
MAX_PARTS = 32

# History parts below this size are compacted into files of roughly this size.
SMALL_PART_BYTES = 128 << 20

_COMPACTED = "compacted"
_PREVIOUS_FOLDERS = "earlier_folders"
_PREVIOUS_NOTES = "earlier_notes"
_SLICE = "stored_slice"

# A table's manifest entry: its ``folder`` relative to the store and its ``schema``. Partitioned
# tables also have ``slices``, which maps each slice (partition) name to whether it has any rows.
Part = dict[str, Any]


class Draft:
    """An uncommitted version, whose tables are written but not yet visible to readers.

    ``notes`` holds small JSON metadata values published with the tables, such as job progress.
    Each write uses its own folder, so multiple threads can add tables concurrently.
    """

    def __init__(self, spark: SparkSession, store_path: str, folder: str) -> None:
        self.spark = spark
        self.store_path = store_path
        self.folder = folder
        self.tables: dict[str, Part] = {}
        self.notes: dict[str, Any] = {}

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table."""
        self._add_maybe_empty(name, f"{self.folder}/table-{name}", schema)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        folder = f"{self.folder}/table-{name}"
        df.write.parquet(f"{self.store_path}/{folder}")
        self.tables[name] = {"folder": folder, "schema": df.schema.jsonValue()}
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write independent tables concurrently."""
        run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def route(
        self,
        df: DataFrame,
        to: Column,
        tables: Mapping[str, Sequence[str]],
        slice_of: Column | None = None,
        slices: Sequence[str] = (),
    ) -> None:
        """Route each row to the table named by ``to``, in a single partitioned write.

        ``tables`` maps every possible destination to its columns. If given, ``slice_of`` assigns
        each row to one of ``slices``, whose names consist of letters, digits and hyphens. In a
        table's history, a slice supersedes earlier slices of the same name, even if it is empty.
        """
        folder = f"{self.folder}/routed-{uuid4().hex[:12]}"
        partition_exprs = {"stored_table": to} | (
            {} if slice_of is None else {_SLICE: slice_of}
        )
        partition_cols = (expr.alias(name) for name, expr in partition_exprs.items())
        routed_df = df.select(*columns(chain(*tables.values())), *partition_cols)
        routed_df.write.partitionBy(*partition_exprs).parquet(
            f"{self.store_path}/{folder}"
        )
        for name, column_names in tables.items():
            schema = StructType([df.schema[field] for field in column_names])
            table_folder = self._add_maybe_empty(
                name, f"{folder}/stored_table={name}", schema
            )
            if slice_of is not None:
                non_empty = {
                    subdir.removeprefix(f"{_SLICE}="): True
                    for subdir in table_folder.names()
                }
                self.tables[name]["slices"] = dict.fromkeys(slices, False) | non_empty

    def read(self, name: str) -> DataFrame:
        return _read_entries(self.spark, self.store_path, [self.tables[name]])

    def _add_maybe_empty(self, name: str, folder: str, schema: StructType) -> Folder:
        table_folder = Folder(self.spark, f"{self.store_path}/{folder}")
        table_folder.create()
        self.tables[name] = {"folder": folder, "schema": schema.jsonValue()}
        return table_folder


class ResultStore:
    """A folder of numbered versions, each holding one or more named tables.

    Use :meth:`latest` for snapshot tables that each run replaces, and :meth:`history` for
    incremental tables that each run appends to.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._published = Folder(spark, f"{self.path}/published")
        self._manifests: dict[int, dict] = {}
        self._known_versions = 0

    def __contains__(self, name: str) -> bool:
        return any(self._entries(name))

    def version_count(self) -> int:
        """Count published versions by exponential search, as version numbers are contiguous."""
        count, step = self._known_versions, 1
        while step:
            if _format_version(count + step - 1) in self._published:
                count += step
                step *= 2
            else:
                step //= 2
        self._known_versions = count
        return count

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Yield a draft of the next version, and publish it only if the block succeeds."""
        version = _format_version(self.version_count())
        folder = UniqueFolder(self.spark, f"{self.path}/versions", version)
        draft = Draft(self.spark, self.path, folder.path.removeprefix(f"{self.path}/"))
        try:
            yield draft
            if version in self._published:
                raise RuntimeError(
                    f"another writer published to {self.path} in the meantime"
                )
        except Exception:
            folder.remove()
            raise
        manifest = {"tables": draft.tables, "notes": draft.notes}
        self._published.write_text(version, json.dumps(manifest))
        log.info(
            "Published version %s of %s: %s",
            version,
            self.path,
            ", ".join(draft.tables),
        )

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Publish independent tables as the next version."""
        with self.draft() as draft:
            draft.write_all(tables)

    def latest(self, name: str, back: int = 0) -> DataFrame:
        """Read the table's latest snapshot, or the one ``back`` snapshots earlier."""
        return _read_entries(self.spark, self.path, [self._entry(name, back)])

    def latest_slice(self, name: str, slice_name: str) -> DataFrame:
        """Read one slice of the table's latest snapshot. A missing slice reads as empty."""
        entry = self._entry(name)
        has_rows = entry.get("slices", {}).get(slice_name, False)
        return self.read([entry | {"slices": {slice_name: has_rows}}])

    def history(self, name: str) -> DataFrame:
        """Read the table's accumulated rows across all versions."""
        latest_entry = self._entry(name)
        previous_entries = islice(self._entries(name), 1, None)
        return _read_entries(self.spark, self.path, [latest_entry, *previous_entries])

    def read(self, parts: Sequence[Part]) -> DataFrame:
        """Read parts that a job took from ``Draft.tables`` and saved in its notes."""
        return _read_entries(self.spark, self.path, parts)

    def compact(self, name: str, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Compact a table's history into one part with ``merge`` once it reaches ``MAX_PARTS``."""
        if len(list(self._entries(name))) >= MAX_PARTS:
            with self.draft() as draft:
                draft.write(name, merge(self.history(name)))
                draft.notes[_COMPACTED] = name

    def carry_history(self, draft: Draft, *names: str) -> None:
        """Periodically checkpoint, in ``draft``, the folder lists of tables it only appends to.

        Small parts are compacted in the process; large parts are never rewritten. Reading a
        history then opens only a few manifests and small files, regardless of the version count.
        """
        if self.version_count() % MAX_PARTS == 0:
            draft.notes[_PREVIOUS_FOLDERS] = {
                name: self._merge_small_parts(draft, name) for name in names
            }

    def carry_notes(self, draft: Draft, *names: str) -> None:
        """Periodically checkpoint all previous values of the named notes in ``draft``."""
        if self.version_count() % MAX_PARTS == 0:
            draft.notes[_PREVIOUS_NOTES] = {
                name: list(self.notes(name)) for name in names
            }

    def location(self, name: str) -> str:
        """Return the path of the Parquet folder read by :meth:`latest`."""
        return f"{self.path}/{self._entry(name)['folder']}"

    def notes(self, name: str) -> Iterator[Any]:
        """Yield the values of note ``name`` across versions, newest first."""
        for manifest in self._newest_first():
            if name in manifest["notes"]:
                yield manifest["notes"][name]
            if name in (previous_notes := manifest["notes"].get(_PREVIOUS_NOTES, {})):
                yield from previous_notes[name]
                return

    def _merge_small_parts(self, draft: Draft, name: str) -> list[str]:
        """Compact small parts and return the history's folders; only the first may remain small."""
        entries, small_parts, large_parts, small_bytes = self._entries(name), [], [], 0
        for entry in islice(entries, MAX_PARTS + 1):
            size = Folder(self.spark, f"{self.path}/{entry['folder']}").byte_count()
            if size < SMALL_PART_BYTES:
                small_parts.append(entry)
                small_bytes += size
            else:
                large_parts.append(entry)
        if len(small_parts) > 1:
            merged_name = f"{name}_merged"
            draft.write(
                merged_name,
                self.read(small_parts).coalesce(small_bytes // SMALL_PART_BYTES + 1),
            )
            small_parts = [draft.tables[merged_name]]
        return [entry["folder"] for entry in chain(small_parts, large_parts, entries)]

    def _newest_first(self) -> Iterator[dict]:
        for version in reversed(range(self.version_count())):
            if version not in self._manifests:
                self._manifests[version] = json.loads(
                    self._published.read_text(_format_version(version))
                )
            yield self._manifests[version]

    def _entries(self, name: str) -> Iterator[Part]:
        """Yield a table's parts, newest first, back to its last compaction."""
        for manifest in self._newest_first():
            if name in manifest["tables"]:
                yield manifest["tables"][name]
            previous = manifest["notes"].get(_PREVIOUS_FOLDERS, {})
            yield from (
                manifest["tables"][name] | {"folder": folder}
                for folder in previous.get(name, ())
            )
            if name in previous or manifest["notes"].get(_COMPACTED) == name:
                return

    def _entry(self, name: str, back: int = 0) -> Part:
        for entry in islice(self._entries(name), back, None):
            return entry
        raise KeyError(f"{self.path} has no such version of table {name!r}")


def _format_version(version: int) -> str:
    return f"{version:010d}"


def _read_entries(
    spark: SparkSession, store_path: str, entries: Sequence[Part]
) -> DataFrame:
    folders, seen = [], set()
    for entry in entries:
        if "slices" not in entry:
            folders.append(entry["folder"])
            continue
        active_slices = (
            name
            for name, has_rows in entry["slices"].items()
            if has_rows and name not in seen
        )
        folders += [f"{entry['folder']}/{_SLICE}={name}" for name in active_slices]
        seen.update(entry["slices"])
    reader = spark.read.schema(StructType.fromJson(entries[0]["schema"]))
    return reader.parquet(*(f"{store_path}/{folder}" for folder in folders))
