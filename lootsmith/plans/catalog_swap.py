"""Deploy a new effect catalogue without a rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.functions.columns import quoted, update_columns
from lootsmith.functions.draws import KeyedRandom
from lootsmith.operators.effects import add_random_picks, unpivot_slots
from lootsmith.operators.joins import lookup_join, lookup_scalar, require_unique
from lootsmith.operators.lineage import join_variants_to_sources
from lootsmith.plans.exchange import publish_catalog
from lootsmith.profiles import DEFAULT_SEED, GEAR, Effects, VariantProfile
from lootsmith.schemas import CATALOG, ITEMS
from lootsmith.session import write_scratch
from lootsmith.sources.game import GameTables


def _find_gained_effects(tables: GameTables, effects: Effects) -> DataFrame:
    """Return the slots where a weapon variant has a catalogue effect and its source has none."""
    items = tables.items.withColumn("is_weapon", F.expr(effects.applies_to))
    carried = [name for name in effects.columns if name not in effects.effect_columns]
    pairs = join_variants_to_sources(
        items, tables.lineage, effects.effect_columns, [*carried, "is_weapon"]
    )
    was_empty = F.array(
        [F.col(f"source_{name}") == 0 for name in effects.effect_columns]
    )
    weapons = pairs.filter("is_weapon").withColumn("was_empty", was_empty)
    slots = unpivot_slots(weapons, effects, "entry", "was_empty").filter(
        "was_empty[slot - 1]"
    )
    gained_effects = lookup_join(
        slots, tables.catalog.select("spell_id", "power"), "spell_id", "inner"
    )
    return gained_effects.selectExpr(
        "entry",
        "slot",
        "spell_id AS old_spell_id",
        "rate AS old_rate",
        "power AS old_power",
    )


def _swap_effects(
    gained_effects: DataFrame, catalog: DataFrame, effects: Effects, seed: int
) -> DataFrame:
    draws = KeyedRandom(seed, ["entry", "slot", "old_spell_id"])
    with_picks = add_random_picks(gained_effects, catalog, "spell_id", ["pick"], draws)
    lookup_keys = {"kept_power": F.col("old_spell_id"), "picked_power": F.col("pick")}
    in_catalog = F.isnotnull("kept_power")
    rescaled_rate = F.col("old_rate") * (F.col("old_power") / F.col("kept_power"))
    redrawn_rate = draws.uniform("rate", effects.rate_low, effects.rate_high) / F.col(
        "picked_power"
    )
    return lookup_scalar(with_picks, catalog, "spell_id", "power", lookup_keys).select(
        *gained_effects.drop("old_power").columns,
        F.when(in_catalog, "kept").otherwise("redrawn").alias("outcome"),
        F.when(in_catalog, F.col("old_spell_id"))
        .otherwise(F.col("pick"))
        .alias("spell_id"),
        F.coalesce("kept_power", "picked_power").alias("power"),
        F.when(in_catalog, rescaled_rate).otherwise(redrawn_rate).alias("rate"),
    )


def _update_slots(
    items: DataFrame, slot_changes: DataFrame, effects: Effects
) -> DataFrame:
    slot_map = F.expr(
        "map_from_entries(collect_list(struct(slot, struct(spell_id, rate)))) AS _slots"
    )
    updates = {
        name: F.expr(
            f"nvl2(_slots[{slot_no}], _slots[{slot_no}].{field}, {quoted(name)})"
        )
        for slot_no, slot in enumerate(effects.slots, 1)
        for name, field in ((slot.effect, "spell_id"), (slot.rate, "rate"))
    }
    joined = lookup_join(items, slot_changes.groupBy("entry").agg(slot_map), "entry")
    return update_columns(joined, updates).drop("_slots")


def swap_effect_catalog(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    file: str | None = None,
    profile: VariantProfile = GEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load a catalogue like ``load_effect_catalog`` and migrate the effects that variants gained.

    Effects still in the catalogue are ``kept``, with their rate rescaled for the new power. Removed
    effects are ``redrawn``. The catalogue and items are published in a single release, and the job
    is idempotent. Returns those slots with their old and new values.
    """
    tables = GameTables(spark, source, store, profile)
    effects = profile.needed_effects
    require_unique(tables.catalog, "spell_id", CATALOG)
    gained_effects = _find_gained_effects(tables, effects)
    with tables.store.release():
        publish_catalog(tables, file)
        slot_changes = write_scratch(
            _swap_effects(gained_effects, tables.catalog, effects, seed)
        )
        tables.store.replace(ITEMS, _update_slots(tables.items, slot_changes, effects))
    return slot_changes
