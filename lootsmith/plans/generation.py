"""Jobs that create, complete or remove a generation of variants."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.operators.effects import check_catalog
from lootsmith.operators.expansion import (
    allocate_keys,
    get_high_water_mark,
    build_lineage,
    write_with_high_water,
)
from lootsmith.operators.joins import flag_members, require_unique
from lootsmith.operators.lineage import (
    build_copies_from_lineage,
    find_missing_variants,
    filter_variants,
    exclude_variants,
)
from lootsmith.operators.selection import (
    filter_eligible,
    split_by_class,
    union_all_by_name,
)
from lootsmith.operators.variants import (
    compute_eligibility_by_key,
    make_variants,
    roll_variants,
)
from lootsmith.plans.held_items import migrate_with_rebuild
from lootsmith.profiles import DEFAULT_SEED, GEAR, VariantProfile
from lootsmith.session import compilable_code, run_concurrently, write_scratch
from lootsmith.sources.game import AWAITS_REBUILD, VariantTables

ORPHANED_VARIANTS = "variants_without_source"

logger = logging.getLogger(__name__)


def _get_catalog(tables: VariantTables) -> DataFrame | None:
    return tables.catalog if tables.profile.effects else None


def _append_variants(tables: VariantTables, variants: DataFrame) -> DataFrame:
    with compilable_code(tables.spark):
        return tables.store.append_rows(tables.profile.table, variants)


def _unrolled_marker_name(tables: VariantTables) -> str:
    return f"{tables.profile.lineage_table}_is_unrolled"


def require_rolled(tables: VariantTables) -> None:
    """Raise if the generation has allocated keys but its variants have not been rolled yet."""
    if tables.store.mark(_unrolled_marker_name(tables)):
        raise InvalidInput(
            "the listed variants are not rolled yet; run resume_interrupted_publish"
        )


def check_generation_inputs(tables: VariantTables) -> None:
    """Raise on a schema mismatch, duplicate keys or an invalid catalog when one is required."""
    profile = tables.profile
    checks = [
        lambda: require_unique(tables.items, profile.key, profile.table),
        lambda: require_unique(tables.lineage, "new_entry", profile.lineage_table),
    ]
    if profile.effects:
        checks.append(lambda: check_catalog(tables.catalog))
    run_concurrently(tables.spark, *checks)


def publish_generation(
    tables: VariantTables, seed: int, migrate: bool = False
) -> DataFrame:
    """Replace the stored variants and their lineage in one release. Returns the new variants."""
    store, profile = tables.store, tables.profile
    with store.release():
        migrate_with_rebuild(tables, migrate)
        write_items = partial(store.replace, profile.table)
        catalog = _get_catalog(tables)
        originals, high_water = write_with_high_water(
            tables.originals, profile.key, write_items
        )
        generation = make_variants(
            originals, profile, seed, catalog, high_water=high_water
        )
        variants, _ = run_concurrently(
            tables.spark,
            lambda: _append_variants(tables, generation.variants),
            lambda: store.replace(profile.lineage_table, generation.lineage),
        )
        store.set_mark(_unrolled_marker_name(tables), False)
    return variants


def remove_generation(tables: VariantTables) -> DataFrame:
    """Publish the item table without its variants, then clear the lineage. Returns the items."""
    store, profile = tables.store, tables.profile
    require_unique(tables.lineage, "new_entry", profile.lineage_table)
    with store.release():
        originals = store.replace(profile.table, tables.originals)
        store.replace(profile.lineage_table, tables.lineage.limit(0))
        store.set_mark(_unrolled_marker_name(tables), False)
        if profile.is_for_game_items:
            # The old keys are now invalid, so any migration run ahead of a rebuild is final.
            store.set_mark(AWAITS_REBUILD, False)
    return originals


def generate_variants(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate variants of every eligible item and publish them with their lineage.

    Each variant gets a new key, jittered values, and possibly new sockets and weapon effects.
    Variants are appended to a stored copy of the originals. Returns only the variants.
    """
    tables = VariantTables(spark, source, store, profile)
    check_generation_inputs(tables)
    return publish_generation(tables, seed)


def generate_variants_without_effects(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate variants that keep their sources' effects, for games without an effect catalog."""
    no_effects_profile = replace(profile, effects=None)
    return generate_variants(
        spark, source, store, profile=no_effects_profile, seed=seed
    )


def rebuild_variants(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
    seed: int = DEFAULT_SEED,
    migrate: bool = False,
) -> DataFrame:
    """Replace the previous run's variants and return the full republished item table.

    Freed keys are reused and may be assigned to different items. With ``migrate``, or after
    ``migrate_held_items``, players' items are migrated in the same release. Run
    ``refresh_references`` after this job.
    """
    tables = VariantTables(spark, source, store, profile)
    check_generation_inputs(tables)
    publish_generation(tables, seed, migrate)
    return tables.items


def purge_variants(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Delete every variant in the lineage and return the remaining items."""
    return remove_generation(VariantTables(spark, source, store, profile))


def variant_lineage(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Allocate keys for a new generation and publish its lineage without rolling the variants.

    The previous run's variants are deleted in the same release, since they are not in the new
    lineage. Loot rotation is blocked until ``resume_interrupted_publish`` rolls the variants for
    the new keys.
    """
    tables = VariantTables(spark, source, store, profile)
    originals = tables.originals
    keys = compute_eligibility_by_key(originals, profile)
    high_water = get_high_water_mark(keys, profile.key)
    copies = allocate_keys(
        keys.filter("eligible"), profile.key, profile.copies, high_water
    )
    with tables.store.release():
        migrate_with_rebuild(tables)
        tables.store.replace_all(
            {
                profile.lineage_table: build_lineage(copies, profile.key),
                profile.table: originals,
            }
        )
        tables.store.set_mark(_unrolled_marker_name(tables), True)
    return tables.lineage


def complete_generation(tables: VariantTables, seed: int) -> DataFrame:
    """Roll, append and return variants that are in the lineage but missing from the item table."""
    store = tables.store
    profile = tables.profile
    items = tables.items
    lineage = tables.lineage
    missing = write_scratch(find_missing_variants(lineage, items, profile.key))
    with_source, orphaned = split_by_class(missing, "source_exists", True)
    copies = build_copies_from_lineage(with_source, items, profile.key)
    existing_variants = filter_variants(items, lineage, profile.key)
    with store.release():
        variants, _, orphaned = run_concurrently(
            tables.spark,
            lambda: roll_variants(
                copies, profile, seed, _get_catalog(tables), existing_variants
            ),
            lambda: tables.ensure_published(profile.table),
            lambda: store.replace(ORPHANED_VARIANTS, orphaned.drop("source_exists")),
        )
        appended = _append_variants(tables, variants)
        store.set_mark(_unrolled_marker_name(tables), False)
    if not orphaned.isEmpty():
        logger.warning(
            "some listed variants have no source; see the table %s", ORPHANED_VARIANTS
        )
    return appended


def resume_interrupted_publish(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Roll and append variants that are in the lineage but missing from the item table.

    Existing rows and the lineage are unchanged. Missing variants whose source item was deleted
    cannot be rolled and are written to ``variants_without_source``. Returns the appended rows.
    """
    tables = VariantTables(spark, source, store, profile)
    check_generation_inputs(tables)
    return complete_generation(tables, seed)


def sync_generation(tables: VariantTables, seed: int) -> DataFrame:
    """Retire and add variants by current eligibility. Returns the lineage with ``sync_action``."""
    profile = tables.profile
    key = tables.profile.key
    items = tables.items
    lineage = tables.lineage
    eligible = write_scratch(filter_eligible(tables.originals, profile.rule))
    flagged_lineage = write_scratch(
        flag_members(lineage, "entry", eligible.select(key), "eligible")
        .withColumn(
            "sync_action", F.when(F.col("eligible"), "keep").otherwise("retire")
        )
        .drop("eligible")
    )
    retained, retired = split_by_class(flagged_lineage, "sync_action", "keep")

    source_keys = lineage.select("entry").distinct().toDF(key)
    newly_eligible = write_scratch(eligible.join(source_keys, key, "anti"))
    high_water = get_high_water_mark(
        items.select(key).union(lineage.select("new_entry")), key
    )
    copies = allocate_keys(newly_eligible, key, profile.copies, high_water)
    added = build_lineage(copies, key)
    existing_variants = filter_variants(items, retained, key)
    updated_tables = {
        profile.table: exclude_variants(items, retired, key),
        profile.lineage_table: union_all_by_name(retained.drop("sync_action"), added),
    }
    with tables.store.release():
        variants, _ = run_concurrently(
            tables.spark,
            lambda: roll_variants(
                copies, profile, seed, _get_catalog(tables), existing_variants
            ),
            lambda: tables.store.replace_all(updated_tables),
        )
        _append_variants(tables, variants)
    return union_all_by_name(
        flagged_lineage, added.withColumn("sync_action", F.lit("add"))
    )


def sync_variants_incremental(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Incrementally sync variants with the currently eligible items without reassigning keys.

    Newly eligible items get variants with unused keys. Variants of items that are no longer
    eligible are deleted, even if players hold them. Returns old and new lineage rows with a
    ``sync_action`` of ``keep``, ``retire`` or ``add``.
    """
    tables = VariantTables(spark, source, store, profile)
    check_generation_inputs(tables)
    return sync_generation(tables, seed)
