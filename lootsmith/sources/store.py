"""Atomic publishing of Parquet tables, so that readers never see a job's partial output.

Every write goes to a new directory, ``<root>/<table>/<id>``. A numbered release manifest in
``<root>/_releases`` lists each table's directories, and the highest-numbered release is current. A
failed job leaves only unreferenced directories, so it is safe to rerun. Nothing is overwritten or
deleted.

Jobs may share a store on a file system with atomic renames. Concurrency control is optimistic: a
job fails to publish if another job has since changed a table that it read or wrote.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lootsmith.errors import InvalidInput, PublishConflictError
from lootsmith.session import run_concurrently, new_scratch_path
from lootsmith.sources import files
from lootsmith.sources.tables import conform_to_schema, empty_table

_MOST_PIECES = 32


class Partitioning(NamedTuple):
    """Partitions a table into ``<label>=<value>`` directories by an integer SQL expression."""

    label: str
    expression: str

    @property
    def value(self) -> Column:
        """A row's partition value, as it appears in the directory name."""
        return F.expr(f"coalesce(string({self.expression}), 'none')")

    def touched_by(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        return {row[0] for row in df.select(self.value).distinct().collect()}


@dataclass(frozen=True)
class _Table:
    schema: dict[str, Any]
    folders: list[str]
    partitioning: list[str] | None
    version: str


@dataclass(frozen=True)
class _Release:
    number: int
    tables: dict[str, _Table]
    marks: dict[str, Any]


def _get_changed_entries(
    before: dict[str, Any], after: dict[str, Any]
) -> dict[str, Any]:
    return {name: value for name, value in after.items() if value != before.get(name)}


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class TableStore:
    """Versioned tables under ``root``, which defaults to a new path in the scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark)).rstrip("/")
        self.reopen()

    def reopen(self) -> None:
        """Discard local state and reload the latest release."""
        self._published = self._read_latest()
        self._tables = dict(self._published.tables)
        self._marks = dict(self._published.marks)
        self._used: set[str] = set()
        self._in_release = False

    def _release_file(self, number: int) -> str:
        return f"{self.root}/_releases/{number:012d}/release.json"

    def _read_latest(self) -> _Release:
        release_dirs = files.list_names(self.spark, f"{self.root}/_releases")
        return (
            self._read_release(int(release_dirs[-1]))
            if release_dirs
            else _Release(0, {}, {})
        )

    def _read_release(self, number: int) -> _Release:
        manifest = files.read_json(self.spark, self._release_file(number))
        tables = {name: _Table(**table) for name, table in manifest["tables"].items()}
        return _Release(number, tables, manifest["marks"])

    @contextmanager
    def release(self) -> Iterator[None]:
        """Commit the block's changes atomically on exit, or roll them back if it fails.

        Reads through this object see uncommitted changes. Nested blocks join the outer transaction.
        """
        if self._in_release:
            yield
            return
        self._in_release = True
        try:
            yield
            if (self._tables, self._marks) != (
                self._published.tables,
                self._published.marks,
            ):
                self._publish()
        finally:
            self._tables, self._marks = dict(self._published.tables), dict(
                self._published.marks
            )
            self._in_release = False

    def _publish(self) -> None:
        base = self._published
        changed_tables = _get_changed_entries(base.tables, self._tables)
        changed_marks = _get_changed_entries(base.marks, self._marks)
        while True:
            pending = _Release(
                base.number + 1,
                base.tables | changed_tables,
                base.marks | changed_marks,
            )
            if files.write_json_if_absent(
                self.spark, self._release_file(pending.number), asdict(pending)
            ):
                self._published = pending
                return
            base = self._read_release(pending.number)
            conflicts = (
                self._used
                & _get_changed_entries(self._published.tables, base.tables).keys()
            )
            if conflicts:
                raise PublishConflictError(
                    f"another job has changed {', '.join(sorted(conflicts))}"
                )

    def has(self, name: str) -> bool:
        """Return whether the table is published."""
        self._used.add(name)
        return name in self._tables

    def version(self, name: str) -> str:
        """Return the table's version ID, which changes on every write; empty if unpublished."""
        return self._tables[name].version if self.has(name) else ""

    def schema(self, name: str) -> StructType:
        """Return the table's schema."""
        if not self.has(name):
            raise InvalidInput(f"table {name} has not been published in {self.root}")
        return StructType.fromJson(self._tables[name].schema)

    def partitioning(self, name: str) -> Partitioning | None:
        """Return the table's partition spec, or None if the table is missing or unpartitioned."""
        spec = self._tables[name].partitioning if self.has(name) else None
        return Partitioning(*spec) if spec else None

    def partitions(self, name: str) -> set[str]:
        """Return the values of a partitioned table's non-empty partitions."""
        return {_parse_partition_value(folder) for folder in self._tables[name].folders}

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a metadata value that a job published with its tables, such as its progress."""
        return self._marks.get(name, default)

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later releases."""
        schema, folders = self.schema(name), self._tables[name].folders
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        return self._scan(schema, folders)

    def set_mark(self, name: str, value: Any) -> None:
        """Store a JSON-serializable metadata value under ``name``."""
        with self.release():
            self._marks[name] = value

    def declare(
        self,
        name: str,
        schema: StructType | str,
        partition_by: Partitioning | None = None,
    ) -> None:
        """Publish an empty table if the table does not already exist."""
        if not self.has(name):
            self._record(name, empty_table(self.spark, schema).schema, [], partition_by)

    def replace(
        self, name: str, df: DataFrame, partition_by: Partitioning | None = None
    ) -> DataFrame:
        """Replace the whole table with ``df`` and return a DataFrame over the written files."""
        self._record(name, df.schema, self._write(name, df, partition_by), partition_by)
        return self.read(name)

    def replace_all(self, dfs: Mapping[str, DataFrame]) -> None:
        """Replace several tables atomically, writing them concurrently."""
        with self.release():
            run_concurrently(
                self.spark, *(partial(self.replace, *item) for item in dfs.items())
            )

    def replace_partitions(
        self, name: str, df: DataFrame, partitions: Collection[str]
    ) -> None:
        """Replace the given partitions with ``df``. Other partitions are not read or written."""
        schema = self.schema(name)
        partition_by = self.partitioning(name)
        unchanged = [
            folder
            for folder in self._tables[name].folders
            if _parse_partition_value(folder) not in partitions
        ]
        self._record(
            name,
            schema,
            unchanged + self._write(name, conform_to_schema(df, schema), partition_by),
            partition_by,
        )

    def append_rows(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows, matching columns by name, and return a DataFrame over the appended files.

        Partitions fragmented by many small appends are compacted.
        """
        schema = self.schema(name)
        partition_by = self.partitioning(name)
        with self.release():
            new_folders = self._write(name, conform_to_schema(df, schema), partition_by)
            self._record(
                name, schema, self._tables[name].folders + new_folders, partition_by
            )
            folder_counts = Counter(
                map(_parse_partition_value, self._tables[name].folders)
            )
            fragmented = {
                partition
                for partition, count in folder_counts.items()
                if count > _MOST_PIECES
            }
            if fragmented:
                self.replace_partitions(name, self.read(name, fragmented), fragmented)
        return self._scan(schema, new_folders)

    def link(self, name: str, target: str, schema: StructType | None = None) -> None:
        """Publish ``name`` as a zero-copy clone of ``target``, projected to ``schema`` if given."""
        folders = self._tables[target].folders
        self._record(
            name, schema or self.schema(target), folders, self.partitioning(target)
        )

    def _record(
        self,
        name: str,
        schema: StructType,
        folders: list[str],
        partition_by: Partitioning | None,
    ) -> None:
        with self.release():
            schema_json = schema.toNullable().jsonValue()
            spec = list(partition_by) if partition_by else None
            self._tables[name] = _Table(schema_json, folders, spec, uuid.uuid4().hex)
            self._used.add(name)

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, schema)
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self, name: str, df: DataFrame, partition_by: Partitioning | None
    ) -> list[str]:
        folder = f"{name}/{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        if partition_by is None:
            df.write.parquet(path)
            return [folder]
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        rebalanced_df = df.withColumn(partition_by.label, partition_by.value).hint(
            "rebalance", partition_by.label
        )
        rebalanced_df.write.partitionBy(partition_by.label).parquet(path)
        return [
            f"{folder}/{partition}" for partition in files.list_names(self.spark, path)
        ]
