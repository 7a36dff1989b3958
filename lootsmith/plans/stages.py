"""Individual generation stages that run on the current item table without publishing anything.

Use them to preview a rule or a constant before running a full generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.functions.draws import KeyedRandom
from lootsmith.functions.scoring import damage_per_second
from lootsmith.operators.effects import (
    assign_effects,
    attach_flags,
    check_catalog,
    fill_effect_slots,
    flag_columns,
    flag_slots,
    resolve_sentinel_rate,
    unpivot_slots,
)
from lootsmith.operators.expansion import COPY, expand_variants, promote_key
from lootsmith.operators.joins import lookup_join, lookup_scalar, require_unique
from lootsmith.operators.perturbation import (
    fill_empty_sockets,
    jitter_columns,
    add_jitter_factors,
)
from lootsmith.operators.scoring import (
    GROUP_MAX,
    THRESHOLD,
    attach_thresholds,
    is_effect_eligible,
)
from lootsmith.operators.selection import exclude_name_patterns, filter_eligible
from lootsmith.operators.variants import make_copy_draws, copy_eligible
from lootsmith.profiles import DEFAULT_SEED, GEAR, NameFilter, VariantProfile
from lootsmith.schemas import CATALOG
from lootsmith.session import materialize, choose_num_partitions, write_scratch
from lootsmith.sources.game import GameTables, VariantTables


def get_eligible_items(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Return the originals that pass the profile's rule and would get variants."""
    return filter_eligible(
        VariantTables(spark, source, store, profile).originals, profile.rule
    )


def items_excluded_by_name(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Return the originals excluded only by a name filter, to help find overly broad patterns."""
    predicates = {
        label: check for label, check in profile.rule.items() if isinstance(check, str)
    }
    allowed = candidates = filter_eligible(
        GameTables(spark, source, store, profile).originals, predicates
    )
    for check in profile.rule.values():
        if isinstance(check, NameFilter):
            allowed = exclude_name_patterns(allowed, check)
    return candidates.join(allowed, "entry", "anti").select(
        "entry", "name", "class", "itemlevel"
    )


def unrolled_copies(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Return each variant before randomization, with its source's values and its new key."""
    originals = write_scratch(VariantTables(spark, source, store, profile).originals)
    return promote_key(copy_eligible(originals, profile), profile.key)


def preview_roll_factors(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the jitter factor that this seed produces for each measure of each copy."""
    source_keys = get_eligible_items(spark, source, store, profile=profile).select(
        profile.key
    )
    repartitioned = source_keys.repartition(
        choose_num_partitions(source_keys), profile.key
    )
    copies = expand_variants(repartitioned, profile.key, profile.copies)
    factors = add_jitter_factors(copies, profile.jitter, make_copy_draws(profile, seed))
    return factors.withColumnsRenamed({profile.key: "source_entry", COPY: "copy_no"})


def jitter_item_stats(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Multiply every item's damage, armor, block and stat values by independent random factors."""
    items = VariantTables(spark, source, store, profile).items
    measures = items.select(profile.key, *profile.jitter.columns)
    return jitter_columns(measures, profile.jitter, KeyedRandom(seed, [profile.key]))


def add_random_sockets(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly fill each item's empty sockets, counting how many were empty and how many added."""
    socket_columns = list(profile.sockets.colours)
    n_empty = F.expr(
        " + ".join(f"IF({name} > 0, 0, 1)" for name in socket_columns) or "0"
    )
    items = VariantTables(spark, source, store, profile).items
    sockets = items.select(profile.key, *socket_columns, n_empty.alias("n_empty"))
    filled = fill_empty_sockets(
        sockets, profile.sockets, KeyedRandom(seed, [profile.key])
    )
    return filled.withColumn("n_added", F.col("n_empty") - n_empty)


def subclass_max_dps(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Return each weapon subclass's maximum damage per second, which sets its effect probabilities.

    Subclass numbers are reused across classes, so where ``max_dps`` exceeds ``weapon_max_dps`` a
    non-weapon item is lowering the weapons' probabilities.
    """
    effects = profile.needed_effects
    dps = damage_per_second(effects)
    is_weapon = F.expr(effects.applies_to)
    return (
        GameTables(spark, source, store, profile)
        .items.filter(F.isnotnull(effects.group))
        .groupBy(effects.group)
        .agg(
            F.count_if(is_weapon).alias("n_weapons"),
            F.max(dps).alias("max_dps"),
            F.max(F.when(is_weapon, dps)).alias("weapon_max_dps"),
        )
        .filter("n_weapons > 0")
    )


def weapon_effect_thresholds(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Return each weapon's probability that a slot stays empty, from its subclass-relative DPS."""
    items = GameTables(spark, source, store, profile).items
    effects = profile.needed_effects
    return attach_thresholds(
        items.filter(is_effect_eligible(effects)), effects, peers=items
    ).select(
        "entry",
        effects.group,
        damage_per_second(effects).alias("dps"),
        F.col(GROUP_MAX).alias("max_dps"),
        F.col(THRESHOLD).alias("threshold"),
    )


def compute_effect_slot_flags(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each weapon's threshold and a ``flag_<n>`` per slot, 1 if its draw exceeded it."""
    items = GameTables(spark, source, store, profile).items
    effects = profile.needed_effects
    weapons = items.filter(is_effect_eligible(effects))
    flagged = flag_slots(weapons, effects, KeyedRandom(seed, ["entry"]), peers=items)
    output_columns = ["entry", THRESHOLD, *flag_columns(effects)]
    return flagged.select(output_columns).toDF(
        *(name.lstrip("_") for name in output_columns)
    )


def fill_flagged_slots(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    flags: DataFrame | None = None,
    profile: VariantProfile = GEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the slots of the weapons in ``flags``, with flagged ones filled but rates unresolved.

    ``flags`` has the same schema as the output of ``compute_effect_slot_flags``, and can be edited
    to guarantee some weapons an effect. If omitted, it is computed here.
    """
    tables = GameTables(spark, source, store, profile)
    effects = profile.needed_effects
    check_catalog(tables.catalog)
    if flags is None:
        flags = materialize(
            compute_effect_slot_flags(spark, source, store, profile=profile, seed=seed)
        )
    flag_names = [name.lstrip("_") for name in flag_columns(effects)]
    flagged = attach_flags(tables.items, flags, "entry")
    filled = fill_effect_slots(
        flagged, tables.catalog, effects, flag_names, KeyedRandom(seed, ["entry"])
    )
    return filled.select("entry", *effects.columns)


def assign_weapon_effects(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return every weapon's effect slots after randomly filling empty ones from the catalog."""
    tables = GameTables(spark, source, store, profile)
    effects = profile.needed_effects
    items, catalog = tables.items, tables.catalog
    check_catalog(catalog)
    weapons = items.filter(effects.applies_to)
    assigned = assign_effects(
        weapons, catalog, effects, KeyedRandom(seed, ["entry"]), peers=items
    )
    return assigned.select("entry", *effects.columns)


def resolve_placeholder_rates(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resolve the activation rate of each weapon slot that still has the placeholder rate."""
    tables = GameTables(spark, source, store, profile)
    effects = profile.needed_effects
    require_unique(tables.catalog, "spell_id", CATALOG)
    pending = F.array(
        [F.col(slot.rate) == effects.placeholder_rate for slot in effects.slots]
    )
    weapons = (
        tables.items.filter(is_effect_eligible(effects))
        .withColumn("pending", pending)
        .filter("array_contains(pending, true)")
    )
    resolved = resolve_sentinel_rate(
        weapons, tables.catalog, effects, KeyedRandom(seed, ["entry"])
    )
    slots = unpivot_slots(resolved, effects, "entry", "pending").filter(
        "element_at(pending, slot)"
    )
    lookup_keys = {"power": F.col("spell_id")}
    with_power = lookup_scalar(slots, tables.catalog, "spell_id", "power", lookup_keys)
    return with_power.select("entry", "slot", "spell_id", "power", "rate")


def item_effect_lookup(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Return every occupied effect slot, with the effect's name and power if in the catalog."""
    tables = GameTables(spark, source, store, profile)
    require_unique(tables.catalog, "spell_id", CATALOG)
    occupied = unpivot_slots(tables.items, profile.needed_effects, "entry").filter(
        "spell_id != 0"
    )
    effects = tables.catalog.selectExpr("spell_id", "name AS effect_name", "power")
    return lookup_join(occupied, effects, "spell_id")
