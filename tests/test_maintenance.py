"""Tests for tables published by maintenance jobs. Return values are checked against SQL elsewhere."""

from __future__ import annotations

from dataclasses import replace

import pytest

from lootsmith.plans import feeds, generation, maintenance
from lootsmith.reports import preflight
from lootsmith.schemas import ITEMS, LINEAGE, LOOT_BACKUPS
from lootsmith.sources.store import TableStore
from tests.helpers import (
    assert_same_rows,
    read_published_loot,
    collect_rows,
    stopped_after_writing,
)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (feeds.merge_item_changes, ITEMS),
        (feeds.patch_weapon_effects, ITEMS),
        (generation.variant_lineage, LINEAGE),
        (preflight.validate_items, preflight.ITEM_FINDINGS),
        (preflight.validate_loot_rows, preflight.LOOT_FINDINGS),
    ],
)
def test_publish_survives_interruption_and_is_idempotent(
    spark, world_tables, store, job, table
):
    initial_rows = collect_rows(job(spark, world_tables, store))
    with stopped_after_writing(table):
        job(spark, world_tables, store)
    assert_same_rows(TableStore(spark, store).read(table), initial_rows)
    assert_same_rows(job(spark, world_tables, store), initial_rows)


def test_merged_loot_edits_are_persisted_to_backups(spark, world_tables, store):
    merged_df = feeds.merge_loot_edits(spark, world_tables, store)
    assert_same_rows(
        read_published_loot(spark, store, LOOT_BACKUPS), merged_df.drop("edit_id")
    )
    assert preflight.find_edits_missing_from_backups(
        spark, world_tables, store
    ).isEmpty()
    assert_same_rows(feeds.merge_loot_edits(spark, world_tables, store), merged_df)


def test_propagation_updates_only_returned_rows(spark, world, world_tables, store):
    updated_rows = collect_rows(
        maintenance.propagate_source_changes(spark, world_tables, store)
    )
    expected = {row["entry"]: row for row in world[ITEMS] + updated_rows}
    assert_same_rows(TableStore(spark, store).read(ITEMS), expected.values())
    assert maintenance.propagate_source_changes(spark, world_tables, store).isEmpty()


def test_purge_removes_unused_variants_from_items_and_lineage(
    spark, world, world_tables, store
):
    purged_df = maintenance.purge_unused_variants(spark, world_tables, store)
    purged_keys = {row["entry"] for row in collect_rows(purged_df)}
    table_store = TableStore(spark, store)
    remaining_items = [row for row in world[ITEMS] if row["entry"] not in purged_keys]
    assert_same_rows(table_store.read(ITEMS), remaining_items)
    remaining_lineage = [
        row for row in world[LINEAGE] if row["new_entry"] not in purged_keys
    ]
    assert_same_rows(table_store.read(LINEAGE), remaining_lineage)
