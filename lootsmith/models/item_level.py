"""Estimate an item's effective level from its stats."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.functions.columns import row_sum
from lootsmith.functions.scoring import damage_per_second
from lootsmith.models.features import build_feature_vector, assign_train_test_split
from lootsmith.operators.joins import lookup_join
from lootsmith.operators.lineage import flag_variants
from lootsmith.schemas import IS_GEAR, IS_WEAPON, STAT_VALUES
from lootsmith.session import materialize
from lootsmith.sources.game import GameTables

_ITEM_TYPE_COLUMNS = ["class", "subclass", "inventorytype"]
_MIN_EXAMPLES = 3

# The strongest predictor of item level. Weapons with negligible damage are cosmetic and get null.
_PRIMARY_METRIC_SQL = f"""CASE
    WHEN {IS_WEAPON} THEN IF(dmg_min1 > 5 AND dps > 0, dps, NULL)
    WHEN armor > 0 THEN armor
END"""
_NUMERIC_COLUMNS = ["quality", "armor", "block", "dps", "stats", "main"]

# Higher quality raises all stats at a given level, so each base feature gets a quality interaction.
_BASE_FEATURES = (
    "implied",
    "stats",
    "IF(implied IS NULL, stats, 0)",
    "int(implied IS NULL)",
)
_FEATURES = (
    *_BASE_FEATURES,
    *(f"{feature} * (quality - 3D)" for feature in _BASE_FEATURES),
    *("dps", "armor", "block", "quality", "quality IS NULL", "stats != 0", IS_WEAPON),
)


def _compute_median_rates(train_df: DataFrame) -> DataFrame:
    """Compute the median ratio of primary metric to level per item type, such as plate legs."""
    return (
        train_df.filter("main > 0 AND itemlevel > 0")
        .groupBy(*_ITEM_TYPE_COLUMNS)
        .agg(
            F.expr("percentile_approx(main / itemlevel, 0.5) AS rate"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") >= _MIN_EXAMPLES)
        .drop("n")
    )


def _with_features(gear: DataFrame, rates: DataFrame, upper_bound: float) -> DataFrame:
    implied_level = F.col("main") / F.col("rate")
    valid_level = F.when(implied_level <= upper_bound, implied_level)
    enriched = lookup_join(gear, rates, _ITEM_TYPE_COLUMNS).withColumn(
        "implied", valid_level
    )
    return enriched.select(
        "entry", "split", "itemlevel", build_feature_vector(_FEATURES)
    )


def estimate_item_level(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Estimate the level of every weapon and armor piece from its numeric attributes alone.

    Training uses 80% of the original items. It first estimates damage or armor per level for each
    item type, then fits a regression on the implied level and the stats. The model is linear in the
    rolled values, so even a slightly better roll gives a variant a higher ``effective_level``.
    """
    tables = GameTables(spark, source, store)
    split = F.when(F.col("is_variant"), "variant").otherwise(
        assign_train_test_split("entry")
    )
    gear = (
        flag_variants(
            tables.items.filter(f"{IS_GEAR} AND itemlevel IS NOT NULL"), tables.lineage
        )
        .withColumns(
            {"split": split, "dps": damage_per_second(), "stats": row_sum(STAT_VALUES)}
        )
        .withColumn("main", F.expr(_PRIMARY_METRIC_SQL))
        .select("entry", "split", "itemlevel", *_ITEM_TYPE_COLUMNS, *_NUMERIC_COLUMNS)
    )
    train_df = materialize(gear.filter("split = 'train'"))
    min_level, max_level = train_df.agg(F.min("itemlevel"), F.max("itemlevel")).first()
    if min_level is None:
        return gear.selectExpr("entry", "split", "itemlevel", "0D AS effective_level")
    # Levels far outside the training range come from data entry errors, not from high rolls.
    lower_bound = min_level - abs(min_level) / 2
    upper_bound = max_level + abs(max_level) / 2
    rates = materialize(_compute_median_rates(train_df))
    regression = LinearRegression(labelCol="itemlevel", solver="normal", regParam=1e-3)
    model = regression.fit(_with_features(train_df, rates, upper_bound))
    level = F.least(F.greatest("prediction", F.lit(lower_bound)), F.lit(upper_bound))
    scored = model.transform(_with_features(gear, rates, upper_bound))
    return scored.select("entry", "split", "itemlevel", level.alias("effective_level"))
