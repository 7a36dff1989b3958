"""Jobs that maintain the game's tables in a Spark catalog database, for any SQL client to query.

A table is imported from the source on first use; after that the database is the source of truth.
The item table gets an ``origin`` column and is partitioned by ``origin`` and ``class``, so a job
writes only the partitions that it changes.

Tables are updated one at a time, in an order that preserves two invariants if a job is interrupted:
the lineage is written only after its variants, and loot is rotated only to variants in the lineage.
To recover from an interruption, rerun the job.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.errors import PublishConflictError
from lootsmith.functions.periods import get_current_period
from lootsmith.operators.changes import (
    ITEM_FEED,
    LOOT_FEED,
    ChangeFeed,
    apply_changes,
    compute_change_diff,
    get_latest_changes,
    apply_patch,
)
from lootsmith.operators.effects import check_catalog
from lootsmith.operators.expansion import write_with_high_water
from lootsmith.operators.joins import require_unique
from lootsmith.operators.lineage import flag_variants
from lootsmith.operators.rotation import draw_candidate
from lootsmith.operators.selection import union_all_by_name
from lootsmith.operators.variants import make_variants
from lootsmith.plans import history
from lootsmith.plans.feeds import get_effect_patches
from lootsmith.plans.refresh import bucketed_loot_with_candidates
from lootsmith.profiles import DEFAULT_SEED, GEAR, LOOT, RotationProfile, VariantProfile
from lootsmith.schemas import (
    ITEM_CHANGES,
    ITEMS,
    LINEAGE,
    LIVE_LOOT,
    LOOT_BACKUPS,
    LOOT_EDITS,
    check_schema,
)
from lootsmith.session import compilable_code, run_concurrently
from lootsmith.sources.game import GameTables, stack_loot, unstack_loot
from lootsmith.sources.tables import conform_to_schema
from lootsmith.sources.warehouse import TableLayout, Warehouse

ORIGIN = "origin"
ORIGINAL = "original"
GENERATED = "generated"

_ITEM_LAYOUT = TableLayout((ORIGIN, "class"))
_ITEM_KEYS = {
    ITEMS: "entry",
    LINEAGE: "new_entry",
    **dict.fromkeys([*LOOT_BACKUPS.values(), *LIVE_LOOT.values()], "item"),
}


def _with_origin(items: DataFrame, origin: str) -> DataFrame:
    return items.withColumn(ORIGIN, F.lit(origin))


def _filter_originals(items: DataFrame) -> DataFrame:
    return items.filter(F.col(ORIGIN) == ORIGINAL).drop(ORIGIN)


def _get_or_create_backups(
    raw: GameTables, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Return both loot backups by kind, creating missing ones only after both pass validation."""
    validated = {
        name: (
            check_schema(warehouse.read(name), name)
            if warehouse.has(name)
            else raw.backup(kind)
        )
        for kind, name in LOOT_BACKUPS.items()
    }
    snapshots = (
        partial(warehouse.snapshot_table, *table) for table in validated.items()
    )
    return dict(zip(LOOT_BACKUPS, run_concurrently(raw.spark, *snapshots)))


def _get_or_import_items(raw: GameTables, warehouse: Warehouse) -> DataFrame:
    """Return the item table, importing it with its existing variants and lineage if missing."""
    if not warehouse.has(ITEMS):
        require_unique(raw.lineage, "new_entry", LINEAGE)
        origin = F.when(F.col("is_variant"), GENERATED).otherwise(ORIGINAL)
        flagged = flag_variants(raw.items, raw.lineage).withColumn(ORIGIN, origin)
        warehouse.drop(LINEAGE)
        warehouse.snapshot_table(ITEMS, flagged.drop("is_variant"), _ITEM_LAYOUT)
    if not warehouse.has(LINEAGE):
        warehouse.snapshot_table(LINEAGE, raw.lineage)
    warehouse.require_own(ITEMS)
    return warehouse.read(ITEMS)


def _replace_live_loot(warehouse: Warehouse, loot: dict[str, DataFrame]) -> None:
    writes = (
        partial(warehouse.replace, LIVE_LOOT[kind], df) for kind, df in loot.items()
    )
    run_concurrently(warehouse.spark, *writes)


def _refresh_live_loot(
    raw: GameTables,
    warehouse: Warehouse,
    rotation: RotationProfile,
    days: Iterable[int],
    seed: int,
) -> None:
    backups = _get_or_create_backups(raw, warehouse)
    lineage = warehouse.read(LINEAGE)
    joined = bucketed_loot_with_candidates(
        warehouse, stack_loot(backups), lineage, rotation
    )
    for day in days:
        rotated = draw_candidate(joined, rotation, seed, day)
        live = {
            kind: conform_to_schema(unstack_loot(rotated, kind), df.schema)
            for kind, df in backups.items()
        }
        _replace_live_loot(warehouse, live)


def _retire_variants(raw: GameTables, warehouse: Warehouse) -> None:
    """Remove variants from the live loot, the lineage and the item table, in that order."""
    if any(map(warehouse.has, LIVE_LOOT.values())):
        _replace_live_loot(warehouse, _get_or_create_backups(raw, warehouse))
    warehouse.replace(LINEAGE, raw.lineage.limit(0))
    if warehouse.has(ITEMS):
        warehouse.drop_partition(ITEMS, ORIGIN, GENERATED)


def _apply_and_conform(df: DataFrame, last: DataFrame, feed: ChangeFeed) -> DataFrame:
    return conform_to_schema(apply_changes(df, last, feed), df.schema)


def _merge_into_originals(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Merge changes, rewriting only the class partitions that differ, and return all originals."""
    items = warehouse.read(ITEMS)
    is_original = F.col(ORIGIN) == ORIGINAL
    lineage_keys = warehouse.read(LINEAGE).select("new_entry")
    variant_keys = items.filter(~is_original).select("entry").union(lineage_keys)
    applicable = get_latest_changes(changes, ITEM_FEED).join(
        variant_keys, "entry", "anti"
    )
    with warehouse.work_table("item_changes") as staging_table, warehouse.work_table(
        "altered"
    ) as diff_table:
        staged = warehouse.replace(staging_table, _with_origin(applicable, ORIGINAL))
        diff = compute_change_diff(items.filter(is_original), staged, ITEM_FEED)
        affected = warehouse.replace(
            diff_table, diff.select("entry", *_ITEM_LAYOUT.partitions)
        )
        net_changes = staged.join(affected, "entry", "semi")
        warehouse.rewrite_partitions(
            ITEMS, affected, lambda df: _apply_and_conform(df, net_changes, ITEM_FEED)
        )
    return _filter_originals(warehouse.read(ITEMS))


def _require_replaceable(warehouse: Warehouse) -> None:
    for name in filter(warehouse.has, (ITEMS, LINEAGE, *LIVE_LOOT.values())):
        warehouse.require_own(name)


def _rebuild_variants(
    raw: GameTables,
    warehouse: Warehouse,
    seed: int,
    changes: DataFrame | None = None,
    version: str = "",
) -> None:
    """Replace all variants. Any ``changes`` are merged into originals once variant keys are free."""
    profile = raw.profile
    is_rerun = warehouse.has(ITEMS)
    high_water = None
    originals = _filter_originals(warehouse.read(ITEMS)) if is_rerun else raw.originals
    require_unique(originals, "entry", ITEMS)
    catalog = raw.catalog if profile.effects else None
    if profile.effects:
        check_catalog(catalog)

    _retire_variants(raw, warehouse)
    if changes is not None and is_rerun:
        originals = _merge_into_originals(warehouse, changes)
    elif changes is not None:
        originals = _apply_and_conform(
            originals, get_latest_changes(changes, ITEM_FEED), ITEM_FEED
        )
    if not is_rerun:
        writer = partial(warehouse.snapshot_table, ITEMS, layout=_ITEM_LAYOUT)
        stored, high_water = write_with_high_water(
            _with_origin(originals, ORIGINAL), "entry", writer
        )
        originals = _filter_originals(stored)
    generation = make_variants(originals, profile, seed, catalog, high_water=high_water)
    with compilable_code(raw.spark):
        warehouse.append_rows(ITEMS, _with_origin(generation.variants, GENERATED))
    warehouse.replace(LINEAGE, generation.lineage, version=version)


def _build_summary(warehouse: Warehouse) -> DataFrame:
    """Summarize the tables, pre-aggregating so that a hot key adds at most six rows to the join."""
    keys = (
        warehouse.read(name).selectExpr(
            f"'{name}' AS table_name", f"bigint({key}) AS new_entry"
        )
        for name, key in _ITEM_KEYS.items()
    )
    counts = union_all_by_name(*keys).groupBy("table_name", "new_entry").count()
    return (
        counts.join(warehouse.read(LINEAGE), "new_entry", "left")
        .groupBy("table_name", F.coalesce("entry", "new_entry").alias("source_item"))
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(IF(entry IS NULL, 0, count)) AS n_variant_rows"),
            F.expr("min(new_entry) AS min_key"),
            F.expr("max(new_entry) AS max_key"),
        )
    )


def publish_named_tables(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    *,
    rotation_days: Iterable[int] = (0, 1),
    profile: VariantProfile = GEAR,
    rotation: RotationProfile = LOOT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish items, lineage, backups and live loot as six catalog tables queryable with SQL.

    New variants are appended to the originals, and the loot is then refreshed for each of the
    ``rotation_days``. A rerun replaces variants, lineage and live loot without rewriting the files
    of originals or backups. Returns the row count, variant row count, and minimum and maximum key
    per table and source item.

    Raises if the database has a lineage history, which an undated rebuild would invalidate.
    """
    rotation.check_suits(profile)
    raw = GameTables(spark, source, profile=profile)
    warehouse = Warehouse(spark, database)
    _require_replaceable(warehouse)
    if warehouse.has(history.REBUILDS):
        raise PublishConflictError(
            f"{database} keeps a lineage history; use rebuild_named_variants"
        )
    backups = _get_or_create_backups(raw, warehouse)
    _rebuild_variants(raw, warehouse, seed)
    if days := list(rotation_days):
        _refresh_live_loot(raw, warehouse, rotation, days, seed)
    else:
        _replace_live_loot(warehouse, backups)
    return _build_summary(warehouse)


def rebuild_named_variants(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    *,
    now: datetime = history.DEFAULT_REBUILDS[0],
    profile: VariantProfile = GEAR,
    rotation: RotationProfile = LOOT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rebuild the named tables as of ``now``, retaining the previous lineage in the history.

    Merges item changes up to ``now``, generates and records new variants, and only then rotates
    the loot to them. A rerun with the same timestamp does not regenerate variants; an earlier
    timestamp is rejected. Returns each stored variant with its copy's ``previous_key`` and a
    ``key_reused`` flag, set if its key was previously assigned to another copy.
    """
    rotation.check_suits(profile)
    day = get_current_period(rotation, now)
    version = now.isoformat()
    raw = GameTables(spark, source, profile=profile)
    warehouse = Warehouse(spark, database)
    _require_replaceable(warehouse)
    _get_or_create_backups(raw, warehouse)
    history.initialize_history(raw, warehouse)
    if warehouse.version(LINEAGE) != version:
        history.require_latest(history.get_recorded_rebuilds(warehouse), now)
        _rebuild_variants(
            raw, warehouse, seed, history.get_changes_until(raw, now), version
        )
    history.record_rebuild(warehouse, warehouse.read(LINEAGE), now)
    _refresh_live_loot(raw, warehouse, rotation, [day], seed)

    is_latest = F.col("generation") == len(history.get_recorded_rebuilds(warehouse))
    variants = warehouse.read(ITEMS).filter(F.col(ORIGIN) == GENERATED)
    stored = variants.selectExpr("entry AS new_entry", "class", "name")
    history_columns = ["generation", "entry", "value", "previous_key", "key_reused"]
    lineage = (
        warehouse.read(history.HISTORY)
        .filter(is_latest)
        .select("new_entry", *history_columns)
    )
    return stored.join(lineage, "new_entry")


def snapshot_named_loot(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Back up both loot tables as named tables, and return the backups.

    An existing backup is never overwritten; a partially written one is treated as missing.
    """
    return stack_loot(
        _get_or_create_backups(GameTables(spark, source), Warehouse(spark, database))
    )


def refresh_named_loot(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    *,
    rotation: RotationProfile = LOOT,
    day: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the daily refresh on named tables, rebuilding both live loot tables from their backups.

    No shuffle is needed while the backups and lineage are unchanged. An edit to either, by any
    client, is detected and applied. Returns the live rows.
    """
    raw = GameTables(spark, source)
    warehouse = Warehouse(spark, database)
    if not warehouse.has(LINEAGE):
        _get_or_import_items(raw, warehouse)
    _refresh_live_loot(raw, warehouse, rotation, [day], seed)
    return stack_loot({kind: warehouse.read(name) for kind, name in LIVE_LOOT.items()})


def append_named_items(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Append the feed's new items to the named item table, and return all its originals.

    An item is new if its latest change is an upsert, and its key is neither in the table nor in the
    lineage. Columns are matched by name, and no existing file is rewritten.
    """
    raw = GameTables(spark, source)
    warehouse = Warehouse(spark, database)
    changes = raw.read(ITEM_CHANGES)
    items = _get_or_import_items(raw, warehouse)
    used_keys = items.select("entry").union(warehouse.read(LINEAGE).select("new_entry"))
    inserts = (
        get_latest_changes(changes, ITEM_FEED)
        .filter(ITEM_FEED.is_upsert)
        .join(used_keys, "entry", "anti")
    )
    metadata_columns = ITEM_FEED.time, ITEM_FEED.sequence, ITEM_FEED.kind
    warehouse.append_rows(
        ITEMS, _with_origin(inserts.drop(*metadata_columns), ORIGINAL)
    )
    return _filter_originals(warehouse.read(ITEMS))


def merge_named_item_changes(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Apply each item's latest upsert or delete to the named item table; return its originals.

    Only class partitions that differ are rewritten, so a rerun writes no items. Variants are left
    unchanged, and a change to a variant's key is deferred until a purge or rebuild frees that key.
    """
    raw = GameTables(spark, source)
    warehouse = Warehouse(spark, database)
    changes = raw.read(ITEM_CHANGES)
    _get_or_import_items(raw, warehouse)
    return _merge_into_originals(warehouse, changes)


def merge_named_loot_edits(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Merge each loot row's latest manual edit into the named backups, and return the backups.

    A backup is rewritten only if the edits change it. If neither changes, the next refresh reuses
    the existing buckets and avoids a shuffle.
    """
    raw = GameTables(spark, source)
    warehouse = Warehouse(spark, database)
    edits = raw.read(LOOT_EDITS)

    def merge_edits(kind: str, backup: DataFrame, last: DataFrame) -> None:
        loot = stack_loot({kind: backup})
        table_edits = last.filter(F.col("loot_table") == kind)
        if not compute_change_diff(loot, table_edits, LOOT_FEED).isEmpty():
            warehouse.replace(
                LOOT_BACKUPS[kind],
                _apply_and_conform(loot, table_edits, LOOT_FEED).drop("loot_table"),
            )

    with warehouse.work_table("loot_edits") as staging_table:
        staged = warehouse.replace(staging_table, get_latest_changes(edits, LOOT_FEED))
        run_concurrently(
            spark,
            *(
                partial(merge_edits, *x, staged)
                for x in _get_or_create_backups(raw, warehouse).items()
            ),
        )
    return stack_loot(_get_or_create_backups(raw, warehouse))


def purge_named_variants(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    *,
    purged_at: datetime | None = None,
) -> DataFrame:
    """Remove all variants from the named item table by dropping their partition.

    No original is read or written. Live loot is first restored from its backups, and the lineage is
    truncated. ``purged_at`` records an empty generation in the lineage history, and is required if
    the database has such a history. Returns the remaining items.
    """
    raw = GameTables(spark, source)
    warehouse = Warehouse(spark, database)
    if purged_at is None and warehouse.has(history.REBUILDS):
        raise PublishConflictError(
            f"{database} keeps a lineage history, so a purge needs its time"
        )
    _get_or_import_items(raw, warehouse)
    if purged_at is not None:
        history.initialize_history(raw, warehouse)
        history.record_purge(warehouse, purged_at)
    _retire_variants(raw, warehouse)
    return warehouse.read(ITEMS).drop(ORIGIN)


def patch_named_weapons(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Overwrite the effect slots of weapons in the named item table from their latest upsert.

    Only the partitions that contain a patched row are rewritten. Returns the whole table.
    """
    raw = GameTables(spark, source, profile=profile)
    effects = profile.needed_effects
    patches = get_effect_patches(raw, effects)
    warehouse = Warehouse(spark, database)
    targets = (
        _get_or_import_items(raw, warehouse)
        .filter(effects.applies_to)
        .join(patches, "entry", "semi")
    )
    affected = warehouse.read_partitions(ITEMS, targets)
    warehouse.overwrite_partitions(
        ITEMS,
        apply_patch(affected, patches, "entry", effects.columns, effects.applies_to),
    )
    return warehouse.read(ITEMS).drop(ORIGIN)
