"""Tests for Warehouse, which manages Spark catalog tables, including bucketed join inputs."""

from __future__ import annotations

import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput, PublishConflictError
from lootsmith.session import get_run_folder, write_scratch
from lootsmith.sources.warehouse import TableLayout, Warehouse


@pytest.fixture
def warehouse(spark, database) -> Warehouse:
    return Warehouse(spark, database)


def ids(spark, table: str) -> list[int]:
    return sorted(row["id"] for row in spark.sql(f"SELECT id FROM {table}").collect())


def make_failing_df(spark):
    return spark.range(0, 9, 1, 2).selectExpr(
        "IF(id = 8, raise_error('stopped'), id) AS id"
    )


def test_snapshot_is_atomic_and_never_overwritten(spark, warehouse, database):
    with pytest.raises(Exception, match="stopped"):
        warehouse.snapshot_table("backup", make_failing_df(spark))
    assert not warehouse.has("backup")

    warehouse.snapshot_table("backup", spark.range(3))
    warehouse.snapshot_table("backup", spark.range(5))

    assert ids(spark, f"{database}.backup") == [0, 1, 2]
    assert [table.name for table in spark.catalog.listTables(database)] == ["backup"]


def test_failed_replace_preserves_existing_rows(spark, warehouse, database):
    warehouse.replace("live", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace("live", make_failing_df(spark))
    assert ids(spark, f"{database}.live") == [0, 1]

    warehouse.replace("live", warehouse.read("live").selectExpr("id + 5 AS id"))
    assert ids(spark, f"{database}.live") == [5, 6]


@pytest.mark.parametrize(("renames", "expected"), [(1, [0, 1]), (2, [0, 1, 2])])
def test_recovers_from_interrupted_table_swap(
    spark, warehouse, database, monkeypatch, renames, expected
):
    warehouse.replace("live", spark.range(2))
    spark.range(1).write.saveAsTable(f"{database}.outgoing_mail")
    completed_renames = []
    original_rename = Warehouse._rename

    def rename_then_fail(*args):
        completed_renames.append(original_rename(*args))
        if len(completed_renames) == renames:
            raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="by the test"
    ):
        patch.setattr(Warehouse, "_rename", rename_then_fail)
        warehouse.replace("live", spark.range(3))

    reopened = Warehouse(spark, database)
    assert ids(spark, f"{database}.live") == expected
    reopened.replace("live", spark.range(1))
    assert {table.name for table in spark.catalog.listTables(database)} == {
        "live",
        "outgoing_mail",
    }


def test_append_resolves_columns_by_name(spark, warehouse, database):
    warehouse.snapshot_table("t", spark.sql("SELECT 1L AS id, 10 AS low, 20 AS high"))
    warehouse.append_rows("t", spark.sql("SELECT 40 AS HIGH, 2 AS id, 30 AS low"))
    assert sorted(spark.table(f"{database}.t").collect()) == [(1, 10, 20), (2, 30, 40)]
    with pytest.raises(InvalidInput, match="high, more"):
        warehouse.append_rows("t", spark.sql("SELECT 3 AS id, 1 AS low, 2 AS more"))


def test_rejects_destructive_operations_on_unowned_table(spark, warehouse, database):
    unowned_df = spark.range(2).withColumn("part", F.lit(1))
    unowned_df.write.partitionBy("part").saveAsTable(f"{database}.t")
    df = warehouse.read("t").limit(1)
    for operation in (
        lambda: warehouse.replace("t", df),
        lambda: warehouse.overwrite_partitions("t", df),
        lambda: warehouse.drop_partition("t", "part", 1),
        lambda: warehouse.drop("t"),
    ):
        with pytest.raises(PublishConflictError):
            operation()
    assert ids(spark, f"{database}.t") == [0, 1]
    with pytest.raises(InvalidInput):
        Warehouse(spark, "a; b")


def test_only_partitions_with_new_rows_are_overwritten(spark, warehouse, database):
    df = spark.range(3).selectExpr("id", "nullif(id, 0) AS part")
    stored_df = warehouse.replace("t", df, TableLayout(("part",)))
    warehouse.overwrite_partitions(
        "t", stored_df.filter("id < 2").withColumn("id", F.expr("id + 10"))
    )
    assert ids(spark, f"{database}.t") == [2, 10, 11]


def test_rewrite_moves_rows_and_drops_empty_partitions(spark, warehouse, database):
    df = spark.range(4).selectExpr("id", "nullif(id, 0) AS part")
    warehouse.replace("t", df, TableLayout(("part",)))
    unaffected_files = {
        file for file in warehouse.read("t").inputFiles() if "part=3" in file
    }
    affected_df = df.filter("id < 3")

    def move_to_partition(part: int):
        return lambda partition_df: partition_df.withColumn("part", F.lit(part))

    with pytest.raises(InvalidInput, match="not read"):
        warehouse.rewrite_partitions("t", affected_df, move_to_partition(3))
    warehouse.rewrite_partitions("t", affected_df, move_to_partition(2))

    assert sorted(spark.table(f"{database}.t").collect()) == [
        (0, 2),
        (1, 2),
        (2, 2),
        (3, 3),
    ]
    warehouse.rewrite_partitions(
        "t", affected_df, lambda partition_df: partition_df.limit(0)
    )
    assert set(warehouse.read("t").inputFiles()) == unaffected_files != set()


def test_scratch_data_is_written_under_run_folder(spark):
    scratch_dfs = write_scratch(spark.range(1)), Warehouse(spark).replace(
        "t", spark.range(1)
    )
    folder = f"/lootsmith/{spark.sparkContext.applicationId}"
    assert get_run_folder(spark).endswith(folder)
    assert all(f"{folder}/" in file for df in scratch_dfs for file in df.inputFiles())
