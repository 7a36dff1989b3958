"""Reports on how variant rolls affect weapon balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.functions.columns import row_sum
from lootsmith.functions.rolls import inversion_chance
from lootsmith.functions.scoring import damage_per_second, fill_chance
from lootsmith.operators.joins import lookup_join
from lootsmith.operators.lineage import flag_variants, get_variants_with_lineage
from lootsmith.operators.ranking import count_higher_levels, add_running_totals
from lootsmith.operators.rotation import (
    draw_candidate,
    is_drawable,
    build_rotation_candidates,
)
from lootsmith.operators.scoring import score_weapons
from lootsmith.operators.selection import split_by_class
from lootsmith.profiles import DEFAULT_SEED, GEAR, LOOT, RotationProfile, VariantProfile
from lootsmith.schemas import IS_WEAPON, STAT_VALUES
from lootsmith.session import materialize
from lootsmith.sources.game import GameTables

_DPS_MARGIN = 1e-9
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def _get_weapons_with_dps(tables: GameTables) -> DataFrame:
    weapons = tables.items.filter(IS_WEAPON).withColumn("dps", damage_per_second())
    return flag_variants(weapons.filter("dps IS NOT NULL"), tables.lineage)


def damage_inversion_risk(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Find original weapons whose damage range is narrow enough for a roll to put min above max.

    Each row includes the exact inversion probability and the number of inverted stored variants.
    """
    tables = GameTables(spark, source, store, profile)
    jitter = profile.jitter
    spread_numerator, spread_denominator = jitter.spread.as_integer_ratio()
    at_risk = tables.originals.filter(
        f"{IS_WEAPON} AND dmg_min1 > 0 AND dmg_max1 > 0"
        f" AND {spread_numerator} * dmg_min1 > {spread_denominator} * dmg_max1"
    )
    inversion_counts = (
        get_variants_with_lineage(tables.items, tables.lineage)
        .groupBy(F.col("source_entry").alias("entry"))
        .agg(
            F.count("*").alias("n_variants"),
            F.expr("count_if(dmg_min1 > dmg_max1) AS n_inverted"),
        )
    )
    chance = inversion_chance(F.col("dmg_min1"), F.col("dmg_max1"), jitter)
    risks = at_risk.select("entry", chance.alias("inversion_chance"))
    return risks.join(inversion_counts, "entry", "left").fillna(
        0, ["n_variants", "n_inverted"]
    )


def best_variants_per_item(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    rotation: RotationProfile = LOOT,
    size: int = 3,
) -> DataFrame:
    """Return the top ``size`` drawable variants per item, ranked by damage, stats, then defence."""
    tables = GameTables(spark, source, store)
    totals = {
        "damage_total": row_sum(["dmg_min1", "dmg_max1"]),
        "stat_total": row_sum(STAT_VALUES, "bigint"),
        "defence_total": row_sum(["armor", "block"], "bigint"),
    }
    scored = tables.items.withColumns(totals).select("entry", *totals)
    # A source has at most one drawable variant per copy number, which bounds the window size.
    rank_window = Window.partitionBy("source_entry").orderBy(
        *map(F.desc, totals), "entry"
    )
    return (
        get_variants_with_lineage(scored, tables.lineage.filter(is_drawable(rotation)))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= size)
        .select("source_entry", "place", "entry", "copy_no", *totals)
    )


def weapon_tier_overlap(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Count the higher-level original weapons that each variant outperforms.

    For each weapon variant, ``n_higher`` counts the original weapons of its subclass with a higher
    item level, and ``n_beaten`` counts how many of those deal less damage per second.
    """
    tier_columns = ["subclass", "itemlevel"]
    weapons = _get_weapons_with_dps(GameTables(spark, source, store)).dropna(
        subset=tier_columns
    )
    weapons = materialize(weapons.select("entry", *tier_columns, "dps", "is_variant"))
    variants, originals = split_by_class(weapons, "is_variant", True)
    probes = variants.withColumn("to_beat", F.col("dps") - _DPS_MARGIN)
    counts = count_higher_levels(
        probes.select(*tier_columns, "to_beat"), originals.select(*tier_columns, "dps")
    )
    return lookup_join(probes, counts, [*tier_columns, "to_beat"], "inner").select(
        "entry", *tier_columns, "dps", "n_higher", F.col("n_below").alias("n_beaten")
    )


def rank_daily_weapons(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    rotation: RotationProfile = LOOT,
    day: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank the creatures that drop each weapon by the DPS of their assigned variant on ``day``.

    Creatures with equal DPS share a rank. Ranks are computed from counts pre-aggregated by variant,
    which avoids sorting every row of a skewed weapon key in a single task.
    """
    tables = GameTables(spark, source, store)
    items = tables.items.withColumnRenamed("entry", "item")
    weapons = items.filter(IS_WEAPON).select("item")
    candidates = build_rotation_candidates(tables.lineage, rotation).join(
        weapons, "item", "semi"
    )
    drops = tables.loot.filter("loot_table = 'creature'").select(
        "loot_table", "entry", "item"
    )
    rotated = draw_candidate(
        lookup_join(drops, candidates, "item", "inner"), rotation, seed, day
    )
    assignments = materialize(rotated.select("source_item", "entry", "item").distinct())

    cumulative_window = Window.partitionBy("source_item").orderBy(
        F.desc_nulls_last("dps")
    )
    ties_window = cumulative_window.rangeBetween(Window.currentRow, Window.currentRow)
    rank = F.sum("count").over(cumulative_window) - F.sum("count").over(ties_window) + 1
    variant_ranks = (
        assignments.groupBy("source_item", "item")
        .count()
        .join(items.select("item", damage_per_second().alias("dps")), "item", "left")
        .select(
            "source_item",
            "item",
            "dps",
            F.when(F.isnotnull("dps"), rank).alias("place"),
        )
    )
    return lookup_join(assignments, variant_ranks, ["source_item", "item"])


def calibrate_effect_base(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
    target: float = 0.1,
) -> DataFrame:
    """Solve for each subclass's curve base so that open slots fill with mean chance ``target``.

    The slots with a chance above the curve's floor always belong to the strongest weapons. Each
    possible cutoff gives a linear equation for the base, and the largest solution is correct.
    """
    items = GameTables(spark, source, store, profile).items
    effects = profile.needed_effects
    curve = effects.curve
    floor = 1 - effects.curve.cap
    if not floor < target <= 1:
        raise InvalidInput(
            f"the target chance must lie above {floor:.4f} and at most at 1"
        )
    n_open = F.expr(
        " + ".join(f"IF({name} = 0, 1, 0)" for name in effects.effect_columns)
    )
    standing = F.col("standing")
    totals_by_standing = materialize(
        score_weapons(items, effects, peers=items)
        .filter(n_open > 0)
        .groupBy(effects.group, (-standing).alias("weakness"))
        .agg(
            F.sum(n_open).alias("slots"),
            F.sum(n_open * standing * (curve.slope / curve.pivot)).alias("bonus"),
            F.sum(n_open * fill_chance(standing, curve)).alias("chance"),
        )
    )
    surplus = F.col("running_bonus") - (target - floor) * F.col("total_slots")
    return (
        add_running_totals(
            totals_by_standing, [effects.group], "weakness", "slots", "bonus"
        )
        .withColumn("base", curve.cap + surplus / F.col("running_slots"))
        .groupBy(effects.group)
        .agg(
            F.sum("slots").alias("n_open_slots"),
            (F.sum("chance") / F.sum("slots")).alias("current_chance"),
            F.max("base").alias("tuned_base"),
        )
    )


def approx_dps_quantiles(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Estimate DPS quantiles per subclass, separately for originals and variants.

    The quantiles come from mergeable sketches, and are within 0.05% of their exact rank.
    """
    quantiles = F.percentile_approx("dps", list(_QUANTILES.values()), accuracy=2000)
    return (
        _get_weapons_with_dps(GameTables(spark, source, store))
        .groupBy("subclass", "is_variant")
        .agg(F.count("*").alias("n_weapons"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.get("quantiles", index) for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )
