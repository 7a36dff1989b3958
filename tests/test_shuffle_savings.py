"""Tests for avoiding unnecessary shuffles and collecting metrics during writes."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lootsmith.operators import bloom
from lootsmith.operators.expansion import write_with_high_water
from lootsmith.operators.rotation import remap_with_retries
from lootsmith.plans.maintenance import uninstall_variants
from lootsmith.plans.nightly import nightly_update
from lootsmith.plans.relocation import relocate_variant_keys
from lootsmith.profiles import GEAR, LOOT
from lootsmith.reports.nested_loot import flatten_nested_loot
from lootsmith.schemas import (
    INSTANCES,
    ITEM_CHANGES,
    ITEMS,
    LINEAGE,
    LIVE_LOOT,
    LOOT_BACKUPS,
    LOOT_EDITS,
)
from lootsmith.session import write_scratch
from lootsmith.sources.store import TableStore
from lootsmith.sources.tables import empty_table
from lootsmith.streaming.edits import stream_rotate_loot_edits
from tests import by_hand, worlds
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    read_published_loot,
    recorded_writes,
    shuffled_bytes,
)
from tests.worlds import START, make_row, write_world

BULKY_ROWS, TEXT_BYTES = 2_000, 500
SHUFFLE_BYTES_LIMIT = BULKY_ROWS * TEXT_BYTES // 10


@pytest.fixture(scope="module")
def bulky_world() -> worlds.World:
    """Build a dataset with a few variant-related rows and many rows padded with random text."""
    rng = random.Random(0)
    texts = {100 + n: rng.randbytes(TEXT_BYTES // 2).hex() for n in range(BULKY_ROWS)}
    edit = {
        "edit_id": 1,
        "edited_at": START,
        "edit_kind": "delete",
        "loot_table": "creature",
    }
    return {
        ITEMS: [
            *(worlds.item(key) for key in (1, 10, 11, 12)),
            *(worlds.item(key, 7, description=text) for key, text in texts.items()),
        ],
        LINEAGE: [
            make_row(LINEAGE, *values)
            for values in [(10, 2, 1), (11, 1, 1), (12, 2, 2)]
        ],
        LIVE_LOOT["creature"]: [
            *(worlds.loot(1, key) for key in (1, 11, 11, None)),
            *(worlds.loot(key, key, remark=text) for key, text in texts.items()),
        ],
        LIVE_LOOT["reference"]: [worlds.loot(1, 12)],
        INSTANCES: [make_row(INSTANCES, 1, 1, 11, START, True)],
        ITEM_CHANGES: [],
        LOOT_EDITS: [edit | worlds.loot(100, 100)],
    }


@pytest.fixture(scope="module")
def bulky_tables(bulky_world, tmp_path_factory) -> str:
    return write_world(tmp_path_factory.mktemp("bulky"), bulky_world)


def remap_loot_items(world: worlds.World, key_map: dict[int, int]) -> list[dict]:
    return [
        row | {"item": key_map.get(row["item"], row["item"])}
        for row in by_hand.loot_rows(world)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    predicate = bloom.build_bloom_filter(spark.range(-30_000, 30_000, 3).toDF("key"))
    filtered = (
        spark.range(-30_000, 30_000).selectExpr("int(id) AS key").where(predicate)
    )
    assert filtered.where("key % 3 = 0").count() == 20_000
    assert filtered.where("key % 3 != 0").count() < 0.01 * 40_000


def test_bloom_filter_matches_nothing_when_empty_and_is_skipped_when_oversized(
    spark, monkeypatch
):
    assert spark.range(100).where(bloom.build_bloom_filter(spark.range(0))).isEmpty()
    monkeypatch.setattr(bloom, "MOST_WORDS", 3)
    assert bloom.build_bloom_filter(spark.range(32)) is not None
    assert bloom.build_bloom_filter(spark.range(33)) is None


@pytest.mark.parametrize("most_words", [0, 50, 1 << 20])
def test_bypass_join_matches_plain_join(spark, at_scale, monkeypatch, most_words):
    monkeypatch.setattr(bloom, "MOST_WORDS", most_words)
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN int(id % 2000) END AS key"
    facts = spark.range(9_000).selectExpr("id div 6 AS id", key_expr)
    lookup = spark.range(520).selectExpr("nullif(id % 500, 0) AS key", "id AS value")
    joined = bloom.bypass_join(facts, lookup, "key")
    assert ("Union" in get_final_plan(joined)) == bool(most_words)
    assert joined.columns == ["id", "key", "value"]
    assert_same_rows(joined, facts.join(lookup, "key", "left"))


def test_loot_without_variants_is_not_shuffled(spark, at_scale, monkeypatch):
    loot = spark.range(60_000).selectExpr(
        "'creature' AS loot_table",
        "id AS entry",
        "id % 900 AS item",
        "md5(string(id)) AS remark",
    )
    lineage = spark.range(15_000).selectExpr(
        "id + 1000 AS new_entry", "id % 300 * 3 AS entry", "int(id div 300) AS value"
    )
    with_bloom = remap_with_retries(loot, lineage, LOOT, 1)
    monkeypatch.setattr(bloom, "MOST_WORDS", 0)
    without_bloom = remap_with_retries(loot, lineage, LOOT, 1)

    assert 0 < shuffled_bytes(with_bloom) < 0.45 * shuffled_bytes(without_bloom)
    assert with_bloom.toArrow().sort_by("entry") == without_bloom.toArrow().sort_by(
        "entry"
    )


@pytest.mark.parametrize(
    ("keys", "highest"), [([3, None, 2**40], 2**40), ([-5, -9], -5), ([], 0)]
)
def test_write_high_water_mark_includes_filtered_out_rows(spark, keys, highest):
    keys_df = (
        spark.createDataFrame(zip(keys), "key long")
        if keys
        else empty_table(spark, "key long")
    )
    tracker = spark.sparkContext.statusTracker()

    def write_filtered(df):
        return write_scratch(df.where("key = 3"))

    spark.sparkContext.setJobGroup(f"high water {highest}", "one write")
    try:
        written, high_water_mark = write_with_high_water(keys_df, "key", write_filtered)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (high_water_mark, written.columns, written.count()) == (
        highest,
        ["key"],
        keys.count(3),
    )
    assert len(tracker.getJobIdsForGroup(f"high water {highest}")) == 1


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_bypass_join_supports_each_join_type(spark, at_scale, how, null_safe):
    facts = spark.range(900).selectExpr(
        "string(id % 2) AS kind", "int(nullif(id % 90, 0)) AS key"
    )
    lookup = spark.range(50).selectExpr(
        "string(id % 3) AS kind", "nullif(id % 15, 0) AS key", "id"
    )
    equality_op = "<=>" if null_safe else "="
    condition = F.expr(f"kind {equality_op} a AND key {equality_op} b")
    expected = facts.join(lookup.toDF("a", "b", "id"), condition, how).drop("a", "b")
    joined = bloom.bypass_join(facts, lookup, ("kind", "key"), how, null_safe=null_safe)
    assert joined.columns == expected.columns
    assert_same_rows(joined, expected)


def test_flattening_heavily_referenced_list_bounds_partition_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "lootsmith.session._GROUPED_ROWS_PER_TASK", 1_000, raising=False
    )
    tables = {
        LINEAGE: [make_row(LINEAGE, 1_000 + n, n, 1) for n in range(100)],
        LIVE_LOOT["creature"]: [worlds.loot(n, 0, 7) for n in range(400)],
        LIVE_LOOT["reference"]: [worlds.loot(7, n) for n in range(100)],
    }
    flattened = flatten_nested_loot(spark, write_world(tmp_path, tables))
    pdf = flattened.withColumn("task", F.spark_partition_id()).toPandas()
    assert pdf.groupby(["min_depth", "n_lists"]).size().to_dict() == {
        (0, 2): 400,
        (1, 1): 39_600,
    }
    assert pdf.groupby("task").size().max() < 1_300


def test_uninstall_shuffles_only_loot_referencing_variants(
    spark, bulky_world, bulky_tables, store, at_scale
):
    with recorded_writes() as writes:
        uninstall_variants(spark, bulky_tables, store)
    assert sum(map(shuffled_bytes, writes[LIVE_LOOT["creature"]])) < SHUFFLE_BYTES_LIMIT
    assert LOOT_BACKUPS["creature"] not in writes
    expected = remap_loot_items(bulky_world, {11: 1, 12: 2})
    for table_names in (LIVE_LOOT, LOOT_BACKUPS):
        assert_same_rows(read_published_loot(spark, store, table_names), expected)


def test_relocation_shuffles_only_rows_referencing_variants(
    spark, bulky_world, bulky_tables, store, at_scale
):
    with recorded_writes() as writes:
        relocate_variant_keys(spark, bulky_tables, store, headroom=900)
    for table_name in (ITEMS, LIVE_LOOT["creature"]):
        assert sum(map(shuffled_bytes, writes[table_name])) < SHUFFLE_BYTES_LIMIT
    assert LOOT_BACKUPS["creature"] not in writes
    expected = remap_loot_items(bulky_world, {11: 3_001, 12: 3_002})
    for table_names in (LIVE_LOOT, LOOT_BACKUPS):
        assert_same_rows(read_published_loot(spark, store, table_names), expected)


def test_streaming_edits_write_each_table_once_and_join_only_edited_lists(
    spark, bulky_world, bulky_tables, store, at_scale
):
    with recorded_writes() as writes:
        stream_rotate_loot_edits(spark, bulky_tables, store)
    expected = [
        row for row in bulky_world[LIVE_LOOT["creature"]] if row["entry"] != 100
    ]
    for table_names in (LIVE_LOOT, LOOT_BACKUPS):
        assert len(writes[table_names["creature"]]) == 1
        assert shuffled_bytes(writes[table_names["creature"]][0]) < SHUFFLE_BYTES_LIMIT
        assert_same_rows(
            TableStore(spark, store).read(table_names["creature"]), expected
        )


def test_nightly_update_does_not_shuffle_unchanged_loot_or_items(
    spark, bulky_world, bulky_tables, store, at_scale
):
    with recorded_writes() as writes:
        nightly_update(
            spark, bulky_tables, store, now=START, profile=replace(GEAR, effects=None)
        )
    for table_name in (ITEMS, LOOT_BACKUPS["creature"]):
        assert sum(map(shuffled_bytes, writes[table_name])) < SHUFFLE_BYTES_LIMIT
    expected_items = [row for row in bulky_world[ITEMS] if row["entry"] not in (10, 12)]
    assert_same_rows(TableStore(spark, store).read(ITEMS), expected_items)
    expected_loot = [
        row for row in by_hand.loot_rows(bulky_world) if row["entry"] != 100
    ]
    assert_same_rows(read_published_loot(spark, store, LOOT_BACKUPS), expected_loot)
