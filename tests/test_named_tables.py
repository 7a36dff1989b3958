"""Tests for game tables published to a catalog database, as read by an external SQL client."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest

from lootsmith.cli import main
from lootsmith.errors import InvalidInput, PublishConflictError
from lootsmith.plans import history, named_tables
from lootsmith.schemas import (
    CATALOG,
    ITEM_CHANGES,
    ITEMS,
    LINEAGE,
    LIVE_LOOT,
    LOOT_BACKUPS,
    LOOT_EDITS,
)
from lootsmith.session import get_run_folder
from lootsmith.sources.files import list_names
from lootsmith.sources.game import stack_loot
from lootsmith.sources.warehouse import Warehouse
from tests import by_hand
from tests.by_hand import Rotation, pick
from tests.helpers import assert_same_rows
from tests.worlds import START, item, loot, make_weapon, write_world


def read_loot(spark, database: str, table_names: dict[str, str]):
    return stack_loot(
        {kind: spark.table(f"{database}.{name}") for kind, name in table_names.items()}
    )


def list_input_files(spark, database: str, name: str, substring: str = "") -> set[str]:
    return {
        file
        for file in spark.table(f"{database}.{name}").inputFiles()
        if substring in file
    }


def expected_live_rows(
    rows: list[dict], lineage: list[dict], day: int, seed: int = 42
) -> list[dict]:
    rotation = Rotation(lineage, seed=seed)
    return [pick(rotation.of(row, day), *row) for row in rows]


def expected_tables(world, day: int, seed: int) -> dict[str, list[dict]]:
    originals = by_hand.originals(world)
    lineage = by_hand.rebuild_lineage(world)
    variants = by_hand.variants(originals, lineage, world[CATALOG], seed=seed)
    tables = {ITEMS: originals + variants, LINEAGE: lineage}
    live_rows = expected_live_rows(by_hand.loot_rows(world), lineage, day, seed)
    for kind, name in LIVE_LOOT.items():
        tables[LOOT_BACKUPS[kind]] = world[name]
        tables[name] = [
            pick(row, *loot(0)) for row in live_rows if row["loot_table"] == kind
        ]
    return tables


def assert_published(spark, database: str, expected: dict[str, list[dict]]):
    for name, rows in expected.items():
        assert_same_rows(
            spark.sql(f"SELECT * FROM {database}.{name}").drop("origin"), rows
        )


def expected_summary(tables: dict[str, list[dict]]) -> list[dict]:
    source_by_variant = {x["new_entry"]: x["entry"] for x in tables[LINEAGE]}
    groups = defaultdict(list)
    for name, rows in tables.items():
        for row in rows:
            key = row[{ITEMS: "entry", LINEAGE: "new_entry"}.get(name, "item")]
            groups[name, source_by_variant.get(key, key)].append(key)
    return [
        {
            "table_name": name,
            "source_item": source,
            "n_rows": len(keys),
            "n_variant_rows": sum(key in source_by_variant for key in keys),
            "min_key": min(set(keys)),
            "max_key": max(set(keys)),
        }
        for (name, source), keys in groups.items()
    ]


@pytest.fixture
def small_game(world) -> dict:
    change = {"change_id": 1, "changed_at": START, "change_kind": "upsert"}
    return {
        ITEMS: [make_weapon(1), item(2), item(3, None), make_weapon(5), make_weapon(6)],
        LINEAGE: by_hand.build_lineage([1], 3, copies=2),
        CATALOG: world[CATALOG],
        ITEM_CHANGES: [
            change | make_weapon(1, spellid_1=701),
            change | make_weapon(2, spellid_1=702),
        ],
        LIVE_LOOT["creature"]: [loot(1, 1), loot(2, 2), loot(3, None, 1)],
        LIVE_LOOT["reference"]: [],
    }


@pytest.fixture
def small_source(small_game, tmp_path) -> str:
    return write_world(tmp_path / "source", small_game)


def test_publish_and_rerun_with_different_seed(
    spark, world, world_tables, database, at_scale
):
    def list_preserved_files() -> list[set[str]]:
        backup_files = [
            list_input_files(spark, database, name) for name in LOOT_BACKUPS.values()
        ]
        return [
            *backup_files,
            list_input_files(spark, database, ITEMS, "origin=original"),
        ]

    def list_tables_and_run_files() -> tuple[set, set]:
        tables = {
            row.tableName for row in spark.sql(f"SHOW TABLES IN {database}").collect()
        }
        return tables, set(list_names(spark, get_run_folder(spark)))

    summary_df = named_tables.publish_named_tables(spark, world_tables, database)

    expected = expected_tables(world, day=1, seed=42)
    assert_published(spark, database, expected)
    assert_same_rows(summary_df, expected_summary(expected))
    for name in (ITEMS, LINEAGE, *LIVE_LOOT.values()):
        source_df = spark.read.parquet(f"{world_tables}/{name}.parquet")
        assert dict(spark.table(f"{database}.{name}").drop("origin").dtypes) == dict(
            source_df.dtypes
        )
    files = list_preserved_files()
    artifacts = list_tables_and_run_files()

    named_tables.publish_named_tables(
        spark, world_tables, database, rotation_days=[4], seed=7
    )

    assert_published(spark, database, expected_tables(world, day=4, seed=7))
    assert all(files) and (list_preserved_files(), list_tables_and_run_files()) == (
        files,
        artifacts,
    )
    assert all(name.startswith("work_") for name in artifacts[0] - expected.keys())


def test_interrupted_rerun_leaves_no_dangling_loot_and_can_be_retried(
    spark, small_game, small_source, database, monkeypatch
):
    named_tables.refresh_named_loot(spark, small_source, database)
    original_append = Warehouse.append_rows

    def append_then_fail(self, name, rows):
        original_append(self, name, rows)
        if name == ITEMS:
            raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="by the test"
    ):
        patch.setattr(Warehouse, "append_rows", append_then_fail)
        named_tables.publish_named_tables(spark, small_source, database)
    assert_same_rows(
        read_loot(spark, database, LIVE_LOOT), by_hand.loot_rows(small_game)
    )

    options = ["--database", database, "--rotation-days", "2"]
    assert main(["publish_named_tables", small_source, *options]) == 0
    assert_published(spark, database, expected_tables(small_game, day=2, seed=42))


def test_publish_rejects_invalid_input_and_conflicting_table(
    spark, small_game, database, tmp_path
):
    source = write_world(tmp_path / "source", small_game | {CATALOG: []})
    with pytest.raises(InvalidInput, match="catalogue is empty"):
        named_tables.publish_named_tables(spark, source, database)
    spark.range(1).write.saveAsTable(f"{database}.{ITEMS}")
    with pytest.raises(PublishConflictError):
        named_tables.publish_named_tables(spark, source, database)


def test_publish_handles_empty_tables(spark, small_game, tmp_path):
    tables = {name: [] for name in small_game} | pick(small_game, CATALOG)
    source = write_world(tmp_path, tables)
    assert (
        named_tables.publish_named_tables(spark, source, rotation_days=[0]).collect()
        == []
    )


def test_refresh_applies_external_edits_to_backup_tables(
    spark, small_game, small_source, database
):
    named_tables.refresh_named_loot(spark, small_source, database)
    for table in (LOOT_BACKUPS["reference"], LIVE_LOOT["creature"]):
        spark.sql(
            f"INSERT INTO {database}.{table} VALUES (9, 1, NULL, 50, 0, 0, 1, 1, NULL)"
        )

    live_df = named_tables.refresh_named_loot(spark, small_source, database, day=1)

    rows = [*by_hand.loot_rows(small_game), {"loot_table": "reference", **loot(9, 1)}]
    assert_same_rows(live_df, expected_live_rows(rows, small_game[LINEAGE], 1))
    assert_same_rows(
        named_tables.snapshot_named_loot(spark, small_source, database), rows
    )


def test_patch_and_purge_modify_only_affected_partitions(
    spark, small_game, small_source, database
):
    named_tables.refresh_named_loot(spark, small_source, database)
    files_before = list_input_files(spark, database, ITEMS)
    original_weapon_files = list_input_files(
        spark, database, ITEMS, "origin=original/class=2/"
    )

    patched_df = named_tables.patch_named_weapons(spark, small_source, database)

    assert dict(patched_df.select("entry", "spellid_1").collect()) == {
        1: 701,
        2: 0,
        3: 0,
        5: 0,
        6: 0,
    }
    assert (
        files_before - list_input_files(spark, database, ITEMS)
        == original_weapon_files
        != set()
    )
    original_item_files = list_input_files(spark, database, ITEMS, "origin=original")

    remaining_df = named_tables.purge_named_variants(spark, small_source, database)

    assert sorted(row["entry"] for row in remaining_df.collect()) == [1, 2, 3]
    assert list_input_files(spark, database, ITEMS) == original_item_files
    assert spark.table(f"{database}.{LINEAGE}").isEmpty()
    assert_same_rows(
        read_loot(spark, database, LIVE_LOOT), by_hand.loot_rows(small_game)
    )


def make_item_change(
    change_id: int, row: dict, kind: str = "upsert", day: int = 0
) -> dict:
    changed_at = START + timedelta(days=day)
    return {
        "change_id": change_id,
        "changed_at": changed_at,
        "change_kind": kind,
        **row,
    }


def test_merge_rewrites_only_changed_class_partitions(
    spark, small_game, database, tmp_path
):
    changes = [
        make_item_change(1, make_weapon(1)),
        make_item_change(2, item(2, 9), day=1),
        make_item_change(3, item(2, name="arrives later, but is older")),
        make_item_change(4, item(3), "delete"),
        make_item_change(5, item(5, 9, name="under a variant's key")),
        make_item_change(6, item(77), "delete"),
    ]
    source = write_world(tmp_path, small_game | {ITEM_CHANGES: changes * 2})
    named_tables.refresh_named_loot(spark, source, database)
    weapon_files = list_input_files(spark, database, ITEMS, "class=2/")

    named_tables.merge_named_item_changes(spark, source, database)

    assert_published(
        spark,
        database,
        {ITEMS: [make_weapon(1), item(2, 9), make_weapon(5), make_weapon(6)]},
    )
    files = list_input_files(spark, database, ITEMS)
    named_tables.merge_named_item_changes(spark, source, database)
    assert list_input_files(spark, database, ITEMS) == files > weapon_files != set()

    named_tables.purge_named_variants(spark, source, database)
    merged_df = named_tables.merge_named_item_changes(spark, source, database)
    assert_same_rows(
        merged_df,
        [make_weapon(1), item(2, 9), item(5, 9, name="under a variant's key")],
    )


def test_refresh_applies_merged_edits_and_rerun_reuses_bucket_files(
    spark, small_game, database, tmp_path
):
    def make_edit(edit_id: int, table: str, row: dict, kind: str = "upsert") -> dict:
        return {
            "edit_id": edit_id,
            "edited_at": START,
            "edit_kind": kind,
            "loot_table": table,
        } | row

    edits = [
        make_edit(1, "creature", loot(7, 1)),
        make_edit(2, "creature", loot(3, None, 1), "delete"),
        make_edit(3, "reference", loot(1, 1), "delete"),
    ]
    source = write_world(tmp_path, small_game | {LOOT_EDITS: edits})
    rows = [
        {"loot_table": "creature", **x} for x in (loot(1, 1), loot(2, 2), loot(7, 1))
    ]
    bucket_files = []
    for day in (0, 1):
        assert_same_rows(
            named_tables.merge_named_loot_edits(spark, source, database), rows
        )
        live_df = named_tables.refresh_named_loot(spark, source, database, day=day)
        assert_same_rows(live_df, expected_live_rows(rows, small_game[LINEAGE], day))
        bucket_files.append(list_input_files(spark, database, "work_loot_facts"))
    assert bucket_files[0] == bucket_files[1] != set()


def test_timestamped_rebuilds_recover_from_interruption_and_match_replayed_history(
    spark, small_game, database, tmp_path, monkeypatch
):
    changes = [
        make_item_change(1, item(2), "delete", day=1),
        make_item_change(2, make_weapon(6), day=3),
    ]
    source = write_world(tmp_path, small_game | {ITEM_CHANGES: changes})
    first_ts, second_ts = (START + timedelta(days=days) for days in (1, 3))

    def simulate_failure(*args):
        raise RuntimeError("stopped by the test")

    named_tables.rebuild_named_variants(spark, source, database, now=first_ts)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="by the test"
    ):
        patch.setattr(history, "record_rebuild", simulate_failure)
        named_tables.rebuild_named_variants(spark, source, database, now=second_ts)
    assert_same_rows(
        read_loot(spark, database, LIVE_LOOT), by_hand.loot_rows(small_game)
    )
    files = list_input_files(spark, database, ITEMS)

    options = ["--database", database, "--now", second_ts.isoformat()]
    assert main(["rebuild_named_variants", source, *options]) == 0

    with pytest.raises(InvalidInput, match="cannot follow"):
        named_tables.rebuild_named_variants(spark, source, database, now=first_ts)
    with pytest.raises(PublishConflictError, match="history"):
        named_tables.publish_named_tables(spark, source, database)
    assert list_input_files(spark, database, ITEMS) == files
    current_tables = small_game | {
        ITEMS: [make_weapon(1), item(3, None), make_weapon(6)],
        LINEAGE: [],
    }
    assert_published(spark, database, expected_tables(current_tables, day=3, seed=42))
    replayed_df = history.lineage_history(spark, source, rebuilds=[first_ts, second_ts])
    assert_same_rows(history.lineage_history(spark, source, database), replayed_df)


def test_purge_closes_open_history_records(spark, small_source, database):
    options = ["--database", database, "--purged-at", START.isoformat()]
    for _ in range(2):
        assert main(["purge_named_variants", small_source, *options]) == 0

    history_df = history.lineage_history(spark, small_source, database)
    assert sorted(history_df.select("new_entry", "valid_to").collect()) == [
        (5, START),
        (6, START),
    ]
    with pytest.raises(PublishConflictError, match="needs its time"):
        named_tables.purge_named_variants(spark, small_source, database)
