"""Idempotent jobs that merge change feeds into the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lootsmith.operators.changes import (
    ITEM_FEED,
    LOOT_FEED,
    apply_changes,
    get_latest_changes,
    apply_patch,
)
from lootsmith.profiles import GEAR, Effects, VariantProfile
from lootsmith.schemas import ITEM_CHANGES, ITEMS, LOOT_BACKUPS, LOOT_EDITS
from lootsmith.session import materialize, write_scratch
from lootsmith.sources.game import GameTables, unstack_loot
from lootsmith.sources.tables import conform_to_schema

APPLIED_CHANGES = "applied_item_changes"


def apply_item_changes(tables: GameTables) -> DataFrame:
    """Apply the latest change per item, then publish and return the item table.

    Skips changes applied by an earlier run, since their keys may now belong to variants.
    """
    store, items = tables.store, tables.items
    latest = get_latest_changes(tables.read(ITEM_CHANGES), ITEM_FEED)
    with store.release():
        store.declare(APPLIED_CHANGES, f"{ITEM_FEED.sequence} bigint")
        pending = write_scratch(
            latest.join(store.read(APPLIED_CHANGES), ITEM_FEED.sequence, "anti")
        )
        store.append_rows(APPLIED_CHANGES, pending)
        return store.replace(
            ITEMS,
            conform_to_schema(apply_changes(items, pending, ITEM_FEED), items.schema),
        )


def apply_loot_edits(tables: GameTables) -> DataFrame:
    """Publish both loot backups with the latest edit per key. Returns the rows with ``edit_id``."""
    latest = materialize(get_latest_changes(tables.read(LOOT_EDITS), LOOT_FEED))
    merged = apply_changes(tables.loot, latest, LOOT_FEED)
    tables.store.replace_all(
        {
            name: conform_to_schema(
                unstack_loot(merged, kind), tables.backup(kind).schema
            )
            for kind, name in LOOT_BACKUPS.items()
        }
    )
    return merged


def get_effect_patches(tables: GameTables, effects: Effects) -> DataFrame:
    """Return the effect slots from each item's latest upsert."""
    upserts = tables.read(ITEM_CHANGES).filter(ITEM_FEED.is_upsert)
    slots = upserts.select(
        "entry", ITEM_FEED.time, ITEM_FEED.sequence, *effects.columns
    )
    return get_latest_changes(slots, ITEM_FEED)


def merge_item_changes(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Apply each item's latest upsert or delete, then publish and return the merged item table."""
    return apply_item_changes(GameTables(spark, source, store))


def patch_weapon_effects(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Update only the effect slots of each weapon from its latest upsert.

    Publishes and returns the full item table.
    """
    tables = GameTables(spark, source, store, profile)
    effects = profile.needed_effects
    patches = get_effect_patches(tables, effects)
    patched = apply_patch(
        tables.items, patches, "entry", effects.columns, effects.applies_to
    )
    return tables.store.replace(ITEMS, patched)


def merge_loot_edits(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Merge manual edits into both loot backups so that the next refresh preserves them.

    Returns the merged rows, each with the ``edit_id`` that wrote it, if any.
    """
    return apply_loot_edits(GameTables(spark, source, store))
