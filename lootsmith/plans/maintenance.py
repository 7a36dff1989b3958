"""Maintenance jobs for a generation whose variants are already held by players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.functions.columns import quoted
from lootsmith.operators.changes import apply_patch
from lootsmith.operators.joins import flag_members, lookup_join, prune_lookup
from lootsmith.operators.lineage import (
    revert_references,
    get_variants_with_lineage,
    join_variants_to_sources,
)
from lootsmith.operators.rotation import is_drawable
from lootsmith.operators.selection import union_all_by_name
from lootsmith.plans.generation import remove_generation
from lootsmith.plans.held_items import undo_early_migration
from lootsmith.plans.refresh import LIVE_DAY
from lootsmith.profiles import GEAR, LOOT, RotationProfile, VariantProfile
from lootsmith.schemas import INSTANCES, ITEMS, LINEAGE, LIVE_LOOT
from lootsmith.session import run_concurrently, materialize_if_large, write_scratch
from lootsmith.sources.game import GameTables


def propagate_source_changes(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Propagate source item updates, such as a new name, to their variants without rerolling.

    All non-key columns that are not rolled are inherited from the source. Publishes the item table
    and returns the updated variants.
    """
    tables = GameTables(spark, source, store, profile)
    items = tables.items
    excluded_cols = {name.lower() for name in ("entry", *profile.rolled_columns)}
    inherited_cols = [
        name for name in items.columns if name.lower() not in excluded_cols
    ]
    packed = items.select(
        "entry", F.struct(*map(quoted, inherited_cols)).alias("copied")
    )
    joined = join_variants_to_sources(packed, tables.lineage, ["copied"])
    outdated = joined.filter("copied != source_copied")
    patches = write_scratch(outdated.select("entry", "source_copied.*"))
    patched = tables.store.replace(
        ITEMS, apply_patch(items, patches, "entry", inherited_cols)
    )
    return patched.join(patches, "entry", "semi")


def purge_unused_variants(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    rotation: RotationProfile = LOOT,
) -> DataFrame:
    """Delete and return the variants that no player holds and that cannot drop as loot.

    The ``reason`` is ``source_not_in_loot``, or ``copy_never_drawn`` for copies that the rotation
    never selects, such as copy 0.
    """
    tables = GameTables(spark, source, store)
    items, lineage = tables.items, tables.lineage
    loot_items = tables.loot.select("item").distinct()
    referenced = loot_items.union(tables.instances.select("item").distinct()).toDF(
        "entry"
    )
    unreferenced = get_variants_with_lineage(items.select("entry"), lineage).join(
        referenced, "entry", "anti"
    )
    source_keys = lineage.selectExpr("entry AS source_entry")
    reason = F.when(F.col("in_loot"), "copy_never_drawn").otherwise(
        "source_not_in_loot"
    )
    unused = write_scratch(
        flag_members(
            unreferenced, "source_entry", loot_items, "in_loot", skewed_like=source_keys
        )
        .filter(~(F.col("in_loot") & is_drawable(rotation, "copy_no")))
        .select("entry", "source_entry", "copy_no", reason.alias("reason"))
    )
    unused_keys = unused.select("entry")
    tables.store.replace_all(
        {
            ITEMS: lookup_join(items, unused_keys, "entry", "anti"),
            LINEAGE: lookup_join(
                lineage, unused_keys.toDF("new_entry"), "new_entry", "anti"
            ),
        }
    )
    return unused


def uninstall_variants(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Revert loot and held-item references to their source items, then remove all variants.

    Reverted backups are also published so that later refreshes cannot reintroduce variant
    references. Returns one row per table and resulting item, with the reference count, the number
    of reverted references and whether the item exists.
    """
    tables = GameTables(spark, source, store)
    lineage = tables.lineage
    referencing_dfs = {name: tables.read(name) for name in LIVE_LOOT.values()}
    referencing_dfs[INSTANCES] = tables.instances

    def revert_loot(loot: DataFrame) -> DataFrame:
        pruned_lineage = prune_lookup(lineage, "new_entry", loot, "item")
        return revert_references(loot, pruned_lineage, "item").drop("reverted")

    def revert_held_items() -> None:
        reverted = revert_references(referencing_dfs[INSTANCES], lineage, "item")
        tables.store.replace(INSTANCES, reverted.drop("reverted"))

    with tables.store.release():
        undo_early_migration(tables.store)
        tables.store.set_mark(LIVE_DAY, None)
        run_concurrently(
            spark, lambda: tables.rewrite_loot(revert_loot), revert_held_items
        )
        originals = remove_generation(tables)
    references = union_all_by_name(
        *(
            df.selectExpr(f"'{name}' AS table_name", "item")
            for name, df in referencing_dfs.items()
        )
    )
    counts = materialize_if_large(references.groupBy("table_name", "item").count())
    summary = (
        revert_references(counts, lineage, "item")
        .groupBy("table_name", "item")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(IF(reverted, count, 0)) AS n_reverted"),
        )
    )
    existing_items = originals.selectExpr("entry AS item", "true AS item_exists")
    return (
        summary.join(existing_items, "item", "left")
        .fillna({"item_exists": False})
        .select(*summary.columns, "item_exists")
    )
