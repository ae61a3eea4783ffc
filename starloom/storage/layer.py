"""Write-audit-publish: atomic commits across multiple Parquet tables.

Spark writes every change to a new folder. A small, versioned JSON metadata file then lists the folders
that make up each table. Creating that file is the only step visible to readers, so a job that fails
or is killed at any point leaves the published tables unchanged::

    <layer>/_versions/0000000007.json
    <layer>/<table>/<write id>/[<partition>=<label>/]part-*.parquet
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, field
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import ConcurrentWriteError
from starloom.storage.location import Location
from starloom.storage.scratch import cached
from starloom.storage.table import Table, to_ddl

# On a local file system, rename overwrites an existing file, so serialize commits across an application's threads.
_PUBLISH_LOCK = Lock()

# A table that accumulates change rows is compacted once it exceeds this many folders.
MAX_CHANGE_FOLDERS = 100


@dataclass
class Snapshot:
    """The tables of a layer at a specific version.

    `notes` holds job progress metadata published with the tables; `generation` counts how often the layer was recreated.
    """

    location: Location
    version: int = 0
    generation: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict[str, str]] = field(default_factory=dict)
    aggregates: dict[str, dict[str, str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        """The session used to read the tables."""
        return self.location.spark

    @property
    def content(self) -> dict[str, dict]:
        """The metadata that a job can modify."""
        return {
            "folders": self.folders,
            "schemas": self.schemas,
            "aggregates": self.aggregates,
            "notes": self.notes,
        }

    def tables(self) -> list[Table]:
        """List the tables at this version, with their stored schemas."""
        return [self.table(name) for name in sorted(self.schemas)]

    def table(self, name: str) -> Table:
        """Return a table's stored definition. Raises `KeyError` if the table does not exist."""
        return Table(name, self.schemas[name], aggregates=self.aggregates.get(name, {}))

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self.schemas

    def labels(self, table: Table) -> list[str]:
        """Return the sorted labels of a partitioned table's existing partitions."""
        return sorted(
            {
                _parse_partition_label(folder, table)
                for folder in self.folders.get(table.name, [])
            }
            - {None}
        )

    def partitions(self, table: Table, labels: Collection[str]) -> list[str]:
        """Return the folders of the partitions with the given labels."""
        return [
            folder
            for folder in self.folders.get(table.name, [])
            if _parse_partition_label(folder, table) in labels
        ]

    def read(self, table: Table, labels: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partitions. A table that was never written is empty."""
        folders = (
            self.folders.get(table.name, [])
            if labels is None
            else self.partitions(table, labels)
        )
        df = self.scan(table, folders)
        return (
            self.spark.sql(table.combining("{rows}"), rows=df)
            if table.aggregates and len(folders) > 1
            else df
        )

    def written_since(self, base: Snapshot, table: Table) -> DataFrame:
        """Read only the rows written to a table since the `base` snapshot."""
        base_folders = set(base.folders.get(table.name, []))
        return self.scan(
            table,
            [
                folder
                for folder in self.folders.get(table.name, [])
                if folder not in base_folders
            ],
        )

    def scan(self, table: Table, folders: list[str]) -> DataFrame:
        """Read the given data folders of a table."""
        if not folders:
            return table.empty(self.spark)
        paths = [(self.location / folder).path for folder in folders]
        return self.spark.read.schema(to_ddl(table.columns)).parquet(*paths)


@dataclass
class Draft(Snapshot):
    """The uncommitted next version of a layer. Its writes are visible only to itself until it is published.

    Different tables may be written from different threads.
    """

    tables_read: set[str] = field(default_factory=set)
    _last_writes: dict[str, list[str]] = field(default_factory=dict)

    def read(self, table: Table, labels: Collection[str] | None = None) -> DataFrame:
        """Read a table and add it to the read set, so that publishing fails if another job modifies it first."""
        self.tables_read.add(table.name)
        return super().read(table, labels)

    def last_written(self, table: Table) -> DataFrame:
        """Read the rows from this draft's most recent write to a table."""
        return self.scan(table, self._last_writes.get(table.name, []))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, matching columns by name. Existing files are not modified."""
        self._record(table, self.folders.get(table.name, []), self._write(table, df))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self._record(table, [], self._write(table, df))

    def truncate(self, table: Table) -> None:
        """Truncate the table, creating it if it doesn't exist."""
        self._record(table, [], [])

    def drop_partitions(self, table: Table, labels: Collection[str]) -> None:
        """Drop the given partitions. DataFrames created before the drop still read them."""
        folders = self.folders.get(table.name, [])
        self._record(
            table,
            [
                folder
                for folder in folders
                if _parse_partition_label(folder, table) not in labels
            ],
            [],
        )

    def append_partitions(
        self, table: Table, df: DataFrame, labels: Collection[str]
    ) -> None:
        """Append to the given partitions. Every row of `df` must belong to one of them."""
        static_label = next(iter(labels)) if len(labels) == 1 else None
        self._record(
            table,
            self.folders.get(table.name, []),
            self._write(table, df, static_label) if labels else [],
        )

    def replace_partitions(
        self, table: Table, df: DataFrame, labels: Collection[str]
    ) -> None:
        """Overwrite the given partitions, possibly leaving some empty. Every row of `df` must belong to one of them."""
        self.drop_partitions(table, labels)
        self.append_partitions(table, df, labels)

    def upsert(
        self,
        table: Table,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert `changes`, which must have one row per key, into the table.

        For a table with `aggregates`, the changes are appended and merged on read. Otherwise the affected partitions
        are rewritten: `merge_fn` receives the union of existing and changed rows and reduces it to one row per key.
        """
        changes = table.conform(changes)
        if table.aggregates:
            self.append(table, changes)
            if len(self.folders[table.name]) > MAX_CHANGE_FOLDERS:
                self.compact(table)
        elif not self.folders.get(table.name):
            self.replace(table, changes)
        else:
            with cached(changes):
                affected_labels = get_partition_labels(changes, table)
                self.replace_partitions(
                    table,
                    merge_fn(self.read(table, affected_labels).union(changes)),
                    affected_labels,
                )

    def compact(self, table: Table) -> None:
        """Compact the files accumulated by appends into fewer, larger files."""
        self.replace(table, self.read(table).hint("rebalance"))

    def _write(
        self, table: Table, df: DataFrame, static_label: str | None = None
    ) -> list[str]:
        """Write `df` to new folders and return them. Writing to a single known partition avoids a shuffle."""
        folder = f"{table.name}/{uuid4().hex}"
        df = table.conform(df)
        partition_cols = []
        if static_label:
            folder += f"/{table.partitioning.name}={static_label}"
        elif table.partitioning:
            partition_cols = [table.partitioning.name]
            df = df.withColumn(*partition_cols, F.expr(table.partitioning.label))
            if table.partitioning.gathered:
                # Rebalance to avoid small files while still splitting large partitions across tasks.
                df = df.hint("rebalance", *partition_cols)
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *table.sort_by)
        target = self.location / folder
        df.write.parquet(target.path, partitionBy=partition_cols)
        return (
            [f"{folder}/{name}" for name in target.names()]
            if partition_cols
            else [folder]
        )

    def _record(self, table: Table, kept: list[str], new_folders: list[str]) -> None:
        self._last_writes[table.name] = new_folders
        self.folders[table.name] = kept + new_folders
        self.schemas[table.name] = dict(table.columns)
        self.aggregates[table.name] = dict(table.aggregates)


class Layer:
    """A named group of tables that are committed atomically, such as the staging layer or the data mart."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self._versions = self.location / "_versions"
        self._last_seen = 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a consistent view of all tables at the given version, defaulting to the latest."""
        if version is None:
            version = self._latest_version()
        if version == 0:
            return Snapshot(self.location)
        return Snapshot(
            self.location,
            version,
            **json.loads((self._versions / _version_file_name(version)).read_text()),
        )

    def read(self, table: Table, labels: Collection[str] | None = None) -> DataFrame:
        """Read the latest published version of a table. Use `snapshot` for consistent reads across tables."""
        return self.snapshot().read(table, labels)

    @contextmanager
    def draft(self, *, recreate: bool = False) -> Iterator[Draft]:
        """Open a draft and publish its changes when the `with` block exits without an exception.

        With `recreate`, the new version starts with no tables or notes. Otherwise other jobs may publish
        concurrently; `ConcurrentWriteError` is raised if their changes conflict with this draft's reads or writes.
        """
        base = self.snapshot()
        if recreate:
            draft = Draft(self.location, generation=base.generation + 1)
        else:
            draft = Draft(
                self.location, generation=base.generation, **deepcopy(base.content)
            )
        yield draft
        if recreate or draft.content != base.content:
            with _PUBLISH_LOCK:
                self._publish_draft(draft, base)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table with the data and schema of `df`, and return the written rows."""
        table = Table(name, dict(df.dtypes))
        with self.draft() as draft:
            draft.replace(table, df)
        return draft.read(table)

    def published(self, name: str) -> DataFrame:
        """Read a table by name, such as a stored model. Raises `KeyError` if the table does not exist."""
        snapshot = self.snapshot()
        return snapshot.read(snapshot.table(name))

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the latest version, for a retention job to expire.

        The result includes folders of in-progress drafts, so expire only old ones.
        """
        referenced = {
            folder for folders in self.snapshot().folders.values() for folder in folders
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for table_name in self.location.names():
            for write_folder in (
                f"{table_name}/{name}" for name in (self.location / table_name).names()
            ):
                if write_folder in referenced_parents:
                    candidates += [
                        f"{write_folder}/{name}"
                        for name in (self.location / write_folder).names()
                    ]
                else:
                    candidates.append(write_folder)
        return [
            (self.location / folder).path
            for folder in candidates
            if folder not in referenced
        ]

    def _latest_version(self) -> int:
        """Return the latest version. Version files are listed only once, because a stream adds one per micro-batch."""
        version = self._last_seen or max(
            (int(name.partition(".")[0]) for name in self._versions.names()), default=0
        )
        while (self._versions / _version_file_name(version + 1)).exists():
            version += 1
        self._last_seen = version
        return version

    def _publish_draft(self, draft: Draft, base: Snapshot) -> None:
        latest = base if self._latest_version() == base.version else self.snapshot()
        if latest.generation != base.generation:
            raise ConcurrentWriteError(f"another job recreated {self.location.path}")
        content = (
            _rebase_draft(draft, base, latest)
            if draft.generation == base.generation
            else draft.content
        )
        draft.version = latest.version + 1
        metadata_json = json.dumps({"generation": draft.generation, **content})
        try:
            self._versions.create_file(_version_file_name(draft.version), metadata_json)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location.path} already has a version {draft.version}"
            ) from error


def get_partition_labels(df: DataFrame, table: Table) -> list[str]:
    """Return the distinct partition labels of `df` under the table's partitioning."""
    return [
        label
        for (label,) in df.selectExpr(table.partitioning.label).distinct().collect()
    ]


def _rebase_draft(draft: Draft, base: Snapshot, latest: Snapshot) -> dict[str, dict]:
    """Apply the draft's changes since `base` on top of `latest`. Raises `ConcurrentWriteError` on a conflict."""
    merged = {}
    for section, base_entries in base.content.items():
        draft_changes, concurrent_changes = (
            _get_changed_entries(base_entries, snapshot.content[section])
            for snapshot in (draft, latest)
        )
        if conflicts := sorted(
            concurrent_changes.keys() & (draft_changes.keys() | draft.tables_read)
        ):
            raise ConcurrentWriteError(
                f"another job changed {conflicts[0]} in {draft.location.path}"
            )
        merged[section] = base_entries | concurrent_changes | draft_changes
    return merged


def _get_changed_entries(before: dict, after: dict) -> dict:
    return {key: value for key, value in after.items() if value != before.get(key)}


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_partition_label(folder: str, table: Table) -> str | None:
    """Return the folder's partition label, or None if it was written with a different partition layout."""
    name, _, label = folder.rpartition("/")[2].partition("=")
    return label if name == table.partitioning.name else None
