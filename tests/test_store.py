"""Tests for TableStore publishing and source table resolution."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput, PublishConflictError
from lootsmith.plans.stages import get_eligible_items
from lootsmith.reports.preflight import validate_items
from lootsmith.schemas import ITEMS
from lootsmith.session import compilable_code, run_concurrently, get_shared_folder
from lootsmith.sources.store import Partitioning, TableStore
from tests.helpers import to_dataframe, assert_same_rows, session_settings
from tests.worlds import item


def ids(df) -> list[int]:
    return sorted(row["id"] for row in df.collect())


def test_release_publishes_all_tables_atomically(spark, store):
    writer = TableStore(spark, store)
    previous_df = writer.replace("a", spark.range(1))
    with writer.release():
        writer.replace_all({"a": spark.range(2), "b": spark.range(3)})
        writer.set_mark("step", 1)
        assert ids(writer.read("a")) == [0, 1]
        assert ids(TableStore(spark, store).read("a")) == [0]
        assert not TableStore(spark, store).has("b")
    reader = TableStore(spark, store)
    assert (ids(reader.read("a")), ids(reader.read("b"))) == ([0, 1], [0, 1, 2])
    assert reader.mark("step") == 1
    assert ids(previous_df) == [0]


def test_failed_release_is_not_visible_to_readers(spark, store):
    writer = TableStore(spark, store)
    with pytest.raises(Exception, match="broken row"):
        failing_df = spark.range(1).filter("boolean(raise_error('broken row'))")
        writer.replace_all({"a": spark.range(2), "b": failing_df})
    assert not writer.has("a")
    assert not TableStore(spark, store).has("a")


def test_writes_to_different_tables_do_not_conflict(spark, store):
    first_writer = TableStore(spark, store)
    second_writer = TableStore(spark, store)
    first_writer.replace("a", spark.range(1))
    first_writer.set_mark("step", 1)
    second_writer.replace("b", spark.range(2))
    first_writer.append_rows("a", spark.range(5, 6))
    reader = TableStore(spark, store)
    assert (ids(reader.read("a")), ids(reader.read("b"))) == ([0, 5], [0, 1])
    assert reader.mark("step") == 1


def test_concurrent_writers_do_not_lose_updates(spark, store):
    def write_marks(name: str) -> None:
        writer = TableStore(spark, store)
        for step in range(10):
            writer.set_mark(f"{name}{step}", True)

    run_concurrently(spark, *(partial(write_marks, name) for name in "abcd"))
    reader = TableStore(spark, store)
    assert all(reader.mark(f"{name}{step}") for name in "abcd" for step in range(10))


@pytest.mark.parametrize("target", ["a", "b"])
def test_stale_read_raises_publish_conflict(spark, store, target):
    first_writer = TableStore(spark, store)
    first_writer.replace("a", spark.range(1))
    second_writer = TableStore(spark, store)
    first_writer.replace_all({"a": spark.range(2)})
    with pytest.raises(PublishConflictError, match="changed a"):
        second_writer.replace(target, second_writer.read("a"))
    assert ids(TableStore(spark, store).read("a")) == [0, 1]
    assert not TableStore(spark, store).has("b")


def test_repeated_appends_compact_partition(spark, store, monkeypatch):
    monkeypatch.setattr("lootsmith.sources.store._MOST_PIECES", 2)
    table_store = TableStore(spark, store)
    table_store.declare("a", "id bigint", Partitioning("tens", "id div 10"))
    for key in (0, 10, 1, 2):
        table_store.append_rows("a", spark.range(key, key + 1))
    assert ids(table_store.read("a")) == [0, 1, 2, 10]
    assert len(table_store.read("a").inputFiles()) == 2


def test_append_conforms_rows_to_table_schema(spark, store):
    table_store = TableStore(spark, store)
    table_store.declare("a", "id bigint, name string")
    df = spark.createDataFrame([("x", 1, True)], "NAME string, id int, more boolean")
    table_store.append_rows("a", df)
    stored_df = TableStore(spark, store).read("a")
    assert (stored_df.dtypes, stored_df.collect()) == (
        [("id", "bigint"), ("name", "string")],
        [(1, "x")],
    )
    with pytest.raises(InvalidInput, match="name"):
        table_store.append_rows("a", spark.range(1))


def test_replace_partitions_preserves_other_partition_files(spark, store):
    table_store = TableStore(spark, store)
    table_store.replace(
        "a", spark.range(30), Partitioning("tens", "nullif(id div 10, 2)")
    )
    assert table_store.partitions("a") == {"0", "1", "none"}
    unaffected_files = table_store.read("a", ["0"]).inputFiles()

    table_store.replace_partitions("a", spark.range(10, 12), ["1", "none"])

    assert ids(TableStore(spark, store).read("a")) == list(range(12))
    assert table_store.read("a", ["0"]).inputFiles() == unaffected_files


def test_jobs_can_read_from_a_catalog_schema(spark):
    rows = [item(1), item(2, item_class=0)]
    spark.sql("CREATE SCHEMA realm")
    to_dataframe(spark, ITEMS, rows).write.saveAsTable(f"realm.{ITEMS}")
    assert_same_rows(get_eligible_items(spark, "catalog:realm"), rows[:1])


def test_validation_reports_all_missing_and_mistyped_columns(spark, tmp_path):
    items_df = (
        to_dataframe(spark, ITEMS, [item(1)])
        .drop("delay")
        .withColumn("quality", F.lit("epic"))
    )
    items_df.write.parquet(str(tmp_path / f"{ITEMS}.parquet"))
    with pytest.raises(
        InvalidInput, match="quality is string, not int; column delay is missing"
    ):
        validate_items(spark, str(tmp_path))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidInput, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_huge_method_limit_override_is_temporary_and_respects_user_config(spark):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    with session_settings(spark, {config_key: "9000"}):
        with compilable_code(spark):
            assert spark.conf.get(config_key) == "9000"
        spark.conf.unset(config_key)
        with compilable_code(spark):
            assert int(spark.conf.get(config_key)) <= 8000
        assert spark.conf.get(config_key, None) is None
