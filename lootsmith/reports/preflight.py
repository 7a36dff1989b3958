"""Data quality checks and impact reports to run before a rebuild or a backup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.functions.columns import matching_labels, quoted
from lootsmith.operators.changes import LOOT_FEED, get_latest_changes
from lootsmith.operators.expansion import first_free_key
from lootsmith.operators.joins import flag_members, lookup_join, lookup_scalar
from lootsmith.operators.lineage import flag_variants
from lootsmith.operators.selection import (
    first_failed_test,
    is_eligible,
    union_all_by_name,
)
from lootsmith.profiles import GEAR, Effects, VariantProfile
from lootsmith.schemas import IS_GEAR, IS_WEAPON, LOOT_EDITS
from lootsmith.session import materialize
from lootsmith.sources.catalog_csv import load_catalog_csv
from lootsmith.sources.game import GameTables

ITEM_FINDINGS = "item_findings"
LOOT_FINDINGS = "loot_findings"

_RULE_INPUT_COLUMNS = (
    "class",
    "name",
    "quality",
    "itemlevel",
    "bonding",
    "requiredlevel",
    "requiredreputationfaction",
)


def _build_effect_checks(effects: Effects) -> dict[str, str]:
    """Build SQL predicates for problems that block a weapon from gaining effects or valid rates."""
    low = effects.damage_low
    high = effects.damage_high
    delay = effects.delay_ms

    def any_slot_matches(template: str) -> str:
        return " OR ".join(
            f"({template.format(**slot._asdict())})" for slot in effects.slots
        )

    has_placeholder = f"{{rate}} = {effects.placeholder_rate!r}D"
    checks = {
        "no_subclass": f"{effects.group} IS NULL",
        "no_dps": f"coalesce({delay}, 0) = 0 OR {low} IS NULL OR {high} IS NULL",
        "blocked_slot": any_slot_matches("{effect} IS NULL OR {effect} < 0"),
        "placeholder_rate": any_slot_matches(has_placeholder),
        "unresolvable_rate": any_slot_matches(
            has_placeholder + " AND listed_{effect} IS NULL"
        ),
    }
    return {
        name: f"({effects.applies_to}) AND ({check})" for name, check in checks.items()
    }


def validate_items(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Find weapons and armor whose data would make a run skip them or roll them incorrectly.

    Returns one row per item and problem, also published as the table ``item_findings``. Without an
    effects stage, the catalogue is not read and effect-specific checks are skipped.
    """
    tables = GameTables(spark, source, store, profile)
    gear = tables.items.filter(f"{IS_GEAR} OR class IS NULL")
    checks = {
        "null_rule_input": " OR ".join(
            f"{name} IS NULL" for name in _RULE_INPUT_COLUMNS
        ),
        "blank_name": "trim(name) = ''",
        "inverted_damage": f"{IS_WEAPON} AND dmg_min1 > dmg_max1",
    }
    if profile.effects:
        checks |= _build_effect_checks(profile.effects)
        lookup_keys = {f"listed_{name}": F.col(name) for name in profile.effect_columns}
        gear = lookup_scalar(gear, tables.catalog, "spell_id", "spell_id", lookup_keys)
    findings = gear.select("entry", F.explode(matching_labels(checks)).alias("problem"))
    return tables.store.replace(ITEM_FINDINGS, findings)


def validate_loot_rows(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Find broken references, duplicate keys and rows that already reference a variant.

    Returns one row per loot key and problem, also published as the table ``loot_findings``.
    """
    tables = GameTables(spark, source, store)
    loot = tables.loot
    item_flags = (
        tables.items.selectExpr("entry AS item", "true AS known", "false AS variant")
        .union(tables.lineage.selectExpr("new_entry", "false", "true"))
        .groupBy("item")
        .agg(
            F.bool_or("known").alias("item_known"),
            F.bool_or("variant").alias("is_variant"),
        )
    )
    shared_lists = tables.backup("reference").select("entry").distinct()
    keys = loot.groupBy(*LOOT_FEED.key).agg(F.count("*").alias("n_rows"))
    keys = lookup_join(keys, item_flags, "item", skewed_like=loot)
    keys = flag_members(keys, "reference", shared_lists, "list_known", skewed_like=loot)
    checks = {
        "no_target": "item IS NULL AND reference IS NULL",
        "unknown_item": "item IS NOT NULL AND item_known IS NOT TRUE",
        "already_variant": "is_variant",
        "unknown_reference": "reference IS NOT NULL AND NOT list_known",
        "repeated_key": "n_rows > 1",
    }
    problem = F.explode(matching_labels(checks)).alias("problem")
    return tables.store.replace(
        LOOT_FINDINGS, keys.select(*LOOT_FEED.key, problem, "n_rows")
    )


def eligibility_funnel(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Count the originals by class, quality and first failed eligibility check."""
    outcome = F.coalesce(first_failed_test(profile.rule), F.lit("eligible")).alias(
        "outcome"
    )
    originals = GameTables(spark, source, store, profile).originals
    return originals.groupBy("class", "quality", outcome).agg(
        F.count("*").alias("n_items")
    )


def rebuild_dry_run(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Return a one-row summary of a rebuild's impact without writing anything.

    Reports the items that would be deleted and added, the new key range, how many of those keys
    currently belong to other variants, and how many loot rows would rotate.
    """
    tables = GameTables(spark, source, store, profile)
    lineage = tables.lineage
    items = flag_variants(tables.items, lineage).select(
        "entry",
        "is_variant",
        (~F.col("is_variant") & is_eligible(profile.rule)).alias("eligible"),
    )
    n_originals, n_eligible, n_purged, max_original_key = items.selectExpr(
        "count_if(NOT is_variant)",
        "count_if(eligible)",
        "count_if(is_variant)",
        "max(entry) FILTER (WHERE NOT is_variant)",
    ).first()
    n_variants = n_eligible * profile.copies
    first_key = first_free_key(max_original_key) if n_variants else None
    last_key = first_key + n_variants - 1 if n_variants else None
    metrics = {
        "n_originals": n_originals,
        "n_eligible": n_eligible,
        "n_purged": n_purged,
        "n_variants": n_variants,
        "n_items_after": n_originals + n_variants,
        "first_key": first_key,
        "last_key": last_key,
    }
    reused_keys = lineage.filter(F.col("new_entry").between(first_key, last_key))
    eligible_items = items.filter("eligible").selectExpr("entry AS item")
    loot_counts = (
        tables.loot.groupBy("item").count().join(eligible_items, "item", "semi")
    )
    return union_all_by_name(
        reused_keys.selectExpr("1L AS reused", "0L AS mentions"),
        loot_counts.selectExpr("0L AS reused", "count AS mentions"),
    ).select(
        *(F.lit(value).cast("bigint").alias(name) for name, value in metrics.items()),
        F.expr("coalesce(sum(reused), 0) AS n_keys_reused"),
        F.expr("coalesce(sum(mentions), 0) AS n_loot_rows"),
    )


def find_edits_missing_from_backups(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Find manual edits to live loot that the backups lack and the next refresh would revert.

    ``difference`` indicates whether the edit ``added``, ``removed`` or ``changed`` its rows.
    """
    tables = GameTables(spark, source, store)
    loot, join_keys = tables.loot, list(LOOT_FEED.key)
    values_sql = ", ".join(
        quoted(name) for name in loot.columns if name.lower() not in join_keys
    )
    edits = materialize(get_latest_changes(tables.read(LOOT_EDITS), LOOT_FEED))
    backup_matches = (
        lookup_join(
            loot,
            edits.selectExpr(*join_keys, f"struct({values_sql}) AS edit"),
            join_keys,
            "inner",
            null_safe=True,
        )
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"every(struct({values_sql}) = edit) AS same"),
        )
    )
    difference = (
        F.when(~LOOT_FEED.is_upsert, F.when(F.isnotnull("n_rows"), "removed"))
        .when(F.isnull("n_rows"), "added")
        .when(F.expr("n_rows > 1 OR NOT same"), "changed")
    )
    return (
        lookup_join(edits, backup_matches, join_keys, null_safe=True)
        .select(
            *join_keys,
            "edit_id",
            "edited_at",
            difference.alias("difference"),
            F.expr("coalesce(n_rows, 0) AS n_backup_rows"),
        )
        .filter("difference IS NOT NULL")
    )


def catalog_file_impact(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    file: str | None = None,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Diff a catalogue ``file`` against the current catalogue and count the affected item slots.

    Validation fails on the first error and reports its line number, so this job can gate a release.
    Each effect in either catalogue is ``added``, ``withdrawn``, ``repowered`` or ``unchanged``,
    with counts of the original and variant slots that use it. Nothing is published.
    """
    if file is None:
        raise InvalidInput("name the catalogue file to check")
    tables = GameTables(spark, source, store, profile)
    new_catalog = load_catalog_csv(spark, file).toDF(
        "spell_id", "new_name", "new_power"
    )
    effect = F.explode(F.array(*profile.needed_effects.effect_columns)).alias(
        "spell_id"
    )
    slots = flag_variants(tables.items, tables.lineage).select("is_variant", effect)
    slot_counts = slots.groupBy("spell_id").agg(
        F.expr("count_if(NOT is_variant) AS on_originals"),
        F.expr("count_if(is_variant) AS on_variants"),
    )
    change_type = """CASE WHEN power IS NULL THEN 'added' WHEN new_power IS NULL THEN 'withdrawn'
        WHEN power != new_power THEN 'repowered' ELSE 'unchanged' END"""
    return (
        tables.catalog.join(new_catalog, "spell_id", "full")
        .join(slot_counts, "spell_id", "left")
        .selectExpr(
            "spell_id",
            "coalesce(new_name, name) AS name",
            f"{change_type} AS change",
            "power AS old_power",
            "new_power",
            "coalesce(on_originals, 0) AS n_original_slots",
            "coalesce(on_variants, 0) AS n_variant_slots",
        )
    )
