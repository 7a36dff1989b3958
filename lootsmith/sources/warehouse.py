"""Plain Parquet tables in a single Spark catalog database, readable by any SQL client.

Spark manages the schemas, partitions, buckets and all file operations. A full write goes to a
staging table that is then renamed, so a table under its final name is always complete. The previous
table is first renamed to a backup, which is restored if the job stops before the swap completes.

All intermediate data is stored in tables prefixed with ``work_``. Their names are fixed, so they do
not accumulate across reruns, and they can be dropped whenever no job is running. Only managed tables
created by this class are ever replaced, deleted from or dropped. Only one job may write to a
database at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput, PublishConflictError
from lootsmith.functions.columns import quoted
from lootsmith.session import new_scratch_path
from lootsmith.sources.tables import empty_table

WORK_PREFIX = "work_"

_OUTGOING_PREFIX = "outgoing_"
_OWNED = "lootsmith.owned"
_VERSION = "lootsmith.version"


@dataclass(frozen=True)
class TableLayout:
    """Physical layout: partition by ``partitions``, then hash into ``buckets`` and sort by ``keys``."""

    partitions: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    buckets: int = 0


def _sql_literal(value: object) -> str:
    return (
        "null"
        if value is None
        else "'" + re.sub(r"['\\]", r"\\\g<0>", str(value)) + "'"
    )


def _collect_distinct(df: DataFrame, column: Column) -> set[str]:
    return {row[0] for row in df.select(column).distinct().collect()}


class Warehouse:
    """Manage the tables in ``database``, creating the database if it does not exist.

    If no name is given, a new database is created in the run's scratch directory.
    """

    def __init__(self, spark: SparkSession, database: str | None = None) -> None:
        self.spark = spark
        self.database = database or f"lootsmith_{uuid.uuid4().hex}"
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise InvalidInput(
                f"a database name has letters, digits and _ only, not {database!r}"
            )
        create_sql = f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)}"
        if database:
            spark.sql(create_sql)
            self._settle_stopped_replacements()
        else:
            spark.sql(create_sql + " LOCATION {folder}", folder=new_scratch_path(spark))

    def qualified(self, name: str) -> str:
        """Return the quoted, fully qualified table name for use in SQL."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Refresh and read the table, picking up external writes. Partition columns come last."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def read_partitions(self, name: str, affected_df: DataFrame) -> DataFrame:
        """Read only the partitions whose values appear in ``affected_df``."""
        partition_key = self._partition_label(name)
        return self.read(name).filter(
            partition_key.isin(_collect_distinct(affected_df, partition_key))
        )

    def version(self, name: str) -> str | None:
        """Return the version set when the table was last replaced, or None if it does not exist."""
        return self._options(name).get(_VERSION) if self.has(name) else None

    def buckets(self, name: str) -> int:
        """Return the table's bucket count, or 0 if it is not bucketed."""
        return self._description(name).get("num_buckets", 0)

    def snapshot_table(
        self, name: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> DataFrame:
        """Create the table from ``df`` if it does not exist, and return the stored table."""
        if not self.has(name):
            self._rename(self._draft(name, df, layout, ""), name)
        return self.read(name)

    def replace(
        self,
        name: str,
        df: DataFrame,
        layout: TableLayout = TableLayout(),
        version: str = "",
    ) -> DataFrame:
        """Replace the table with ``df``. Readers see the old rows until all new rows are written."""
        if exists := self.has(name):
            self.require_own(name)
        staging_table = self._draft(name, df, layout, version)
        if exists:
            self._rename(name, _OUTGOING_PREFIX + name)
        self._rename(staging_table, name)
        if exists:
            self.drop(_OUTGOING_PREFIX + name)
        return self.read(name)

    def append_rows(self, name: str, df: DataFrame) -> None:
        """Append ``df``, which must have the table's columns. They are matched by name, not position."""
        self._insert("INTO", name, df)

    def overwrite_partitions(self, name: str, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``, which may read from the same table."""
        self.require_own(name)
        self._insert("OVERWRITE", name, df)

    def rewrite_partitions(
        self,
        name: str,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions present in ``affected_df`` by applying ``transform`` to their rows.

        Rows may move between those partitions. Any partition left empty is dropped.
        """
        partition_key = self._partition_label(name)
        if not (input_partitions := _collect_distinct(affected_df, partition_key)):
            return
        rewritten_df = transform(
            self.read(name).filter(partition_key.isin(input_partitions))
        )
        output_partitions = _collect_distinct(rewritten_df, partition_key)
        if unread_partitions := output_partitions - input_partitions:
            raise InvalidInput(
                f"the rows would replace a partition not read: {min(unread_partitions)}"
            )
        self.overwrite_partitions(name, rewritten_df)
        self._drop_partitions(
            name, map(json.loads, input_partitions - output_partitions)
        )

    def drop_partition(self, name: str, column: str, value: str | int) -> None:
        """Drop the partitions where ``column`` equals ``value``, without rewriting any others."""
        self.require_own(name)
        # Build full partition specs, since not every catalog accepts a partial one.
        partitions = (
            dict(map(unquote, segment.split("=")) for segment in path.split("/"))
            for (path,) in self.spark.sql(
                f"SHOW PARTITIONS {self.qualified(name)}"
            ).collect()
        )
        self._drop_partitions(
            name, (spec for spec in partitions if spec[column] == str(value))
        )

    def drop(self, name: str) -> None:
        """Drop the table if it exists."""
        if self.has(name):
            self.require_own(name)
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")

    @contextmanager
    def work_table(self, name: str) -> Iterator[str]:
        """Yield a work table name and drop that table on exit."""
        try:
            yield WORK_PREFIX + name
        finally:
            self.drop(WORK_PREFIX + name)

    def require_own(self, name: str) -> None:
        """Raise ``PublishConflictError`` unless this is a managed table created by Lootsmith."""
        if _OWNED not in self._options(name):
            raise PublishConflictError(
                f"{self.database}.{name} was not made by Lootsmith, so it stays"
            )

    def _description(self, name: str) -> dict[str, Any]:
        metadata_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON"
        )
        return json.loads(metadata_df.first()[0])

    def _options(self, name: str) -> dict[str, str]:
        metadata = self._description(name)
        return (
            metadata.get("storage_properties", {})
            if metadata.get("type") == "MANAGED"
            else {}
        )

    def _partition_label(self, name: str) -> Column:
        """Return a column that encodes each row's partition values as a JSON object."""
        values = F.struct(*map(quoted, self._description(name)["partition_columns"]))
        return F.to_json(values, {"ignoreNullFields": "false"})

    def _drop_partitions(
        self, name: str, partitions: Iterable[Mapping[str, object]]
    ) -> None:
        def format_partition_spec(values: Mapping[str, object]) -> str:
            pairs = (
                f"{quoted(column)} = {_sql_literal(value)}"
                for column, value in values.items()
            )
            return f"PARTITION ({', '.join(pairs)})"

        if specs := ", ".join(map(format_partition_spec, partitions)):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS {specs}")

    def _settle_stopped_replacements(self) -> None:
        backup_tables = self.spark.sql(
            f"SHOW TABLES IN {quoted(self.database)} LIKE '{_OUTGOING_PREFIX}*'"
        )
        for _, backup_name, is_temporary in backup_tables.collect():
            if is_temporary or _OWNED not in self._options(backup_name):
                continue
            if self.has(name := backup_name.removeprefix(_OUTGOING_PREFIX)):
                self.drop(backup_name)
            else:
                self._rename(backup_name, name)

    def _draft(
        self, name: str, df: DataFrame, layout: TableLayout, version: str
    ) -> str:
        """Write ``df`` to a staging table, created empty first so a retry can find a partial write."""
        staging_table = f"{WORK_PREFIX}draft_{name}"
        self.drop(staging_table)
        options = {
            _OWNED: "true",
            _VERSION: version,
            "partitionOverwriteMode": "dynamic",
        }
        writer = empty_table(self.spark, df.schema).write.partitionBy(
            *layout.partitions
        )
        if layout.buckets:
            writer = writer.bucketBy(layout.buckets, *layout.keys).sortBy(*layout.keys)
        writer.saveAsTable(
            self.qualified(staging_table), "parquet", "errorifexists", **options
        )
        self.append_rows(staging_table, df)
        return staging_table

    def _rename(self, old_name: str, name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(old_name)} RENAME TO {self.qualified(name)}"
        )

    def _insert(self, mode: str, name: str, df: DataFrame) -> None:
        table = self.qualified(name)
        actual, expected = (
            set(map(str.lower, x.columns)) for x in (df, self.spark.table(table))
        )
        if actual != expected:
            mismatched_columns = ", ".join(sorted(actual ^ expected))
            raise InvalidInput(
                f"the rows and {name} differ in the column(s) {mismatched_columns}"
            )
        # A streaming micro-batch has its own session, and only that session can reference it in SQL.
        df.sparkSession.sql(
            f"INSERT {mode} {table} BY NAME SELECT * FROM {{rows}}", rows=df
        )
