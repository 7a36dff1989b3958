"""The nightly job, which ingests the day's change feeds and publishes the next day's loot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lootsmith.functions.periods import get_current_period
from lootsmith.plans.feeds import apply_item_changes, apply_loot_edits
from lootsmith.plans.generation import (
    check_generation_inputs,
    complete_generation,
    sync_generation,
)
from lootsmith.plans.refresh import day_table, publish_day, read_day
from lootsmith.profiles import DEFAULT_SEED, GEAR, LOOT, RotationProfile, VariantProfile
from lootsmith.session import run_concurrently
from lootsmith.sources.game import GameTables

REHEARSED_NIGHT = datetime(2023, 12, 11, 4)


def nightly_update(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    now: datetime | None = None,
    profile: VariantProfile = GEAR,
    rotation: RotationProfile = LOOT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply item changes and loot edits, sync the variants and rotate the loot.

    Keys are never reassigned. ``now`` is required and determines the rotation day. All changes are
    published in a single release, and a day that has already been processed is skipped. Returns
    the day's loot rows with ``rotation_day``, ``source_item`` and ``copy_no``.
    """
    day = get_current_period(rotation, now)
    rotation.check_suits(profile)
    tables = GameTables(spark, source, store, profile)
    success_marker = day_table("nightly_update", day)

    def update_items() -> None:
        apply_item_changes(tables)
        check_generation_inputs(tables)
        sync_generation(tables, seed)
        complete_generation(tables, seed)

    if not tables.store.mark(success_marker):
        with tables.store.release():
            run_concurrently(spark, update_items, lambda: apply_loot_edits(tables))
            publish_day(tables, rotation, day, seed)
            tables.store.set_mark(success_marker, True)
    return read_day(tables.store, day)


def rehearse_nightly_update(
    spark: SparkSession,
    source: str,
    *,
    profile: VariantProfile = GEAR,
    rotation: RotationProfile = LOOT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Dry-run ``nightly_update`` on a scratch store, at a fixed time so runs are comparable."""
    run_at = max(REHEARSED_NIGHT, rotation.start)
    return nightly_update(
        spark, source, now=run_at, profile=profile, rotation=rotation, seed=seed
    )
