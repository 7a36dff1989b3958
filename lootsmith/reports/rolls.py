"""Statistics for validating that stored variants follow the configured roll distributions.

Reports use variant-source pairs: lineage rows whose variant and source are both in the item table.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.functions.columns import array_literal
from lootsmith.functions.rolls import roll_factor
from lootsmith.functions.scoring import fill_chance
from lootsmith.operators.lineage import filter_variants, join_variants_to_sources
from lootsmith.operators.scoring import score_weapons
from lootsmith.profiles import GEAR, VariantProfile
from lootsmith.session import materialize
from lootsmith.sources.game import GameTables


def _unpivot_factors(tables: GameTables, profile: VariantProfile) -> DataFrame:
    """Return one row per non-null factor, with its ``measure`` index and its pair's ``factors``."""
    measures = profile.jitter.columns
    return (
        join_variants_to_sources(tables.items, tables.lineage, measures)
        .select(F.array([roll_factor(name) for name in measures]).alias("factors"))
        .selectExpr("factors", "posexplode(factors) AS (measure, factor)")
        .filter("factor IS NOT NULL")
    )


def roll_factor_profile(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Summarize stored variants' roll factors per measure to show bias, spread and inflation."""
    measure_names = array_literal(profile.jitter.columns, "string")
    metrics = {
        "n_factors": "count(*)",
        "min_factor": "min(factor)",
        "max_factor": "max(factor)",
        "mean_factor": "avg(factor)",
        "sd_factor": "stddev_pop(factor)",
        "n_weaker": "count_if(factor < 1)",
        "n_same": "count_if(factor = 1)",
        "n_stronger": "count_if(factor > 1)",
    }
    return (
        _unpivot_factors(GameTables(spark, source, store, profile), profile)
        .groupBy("measure")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in metrics.items()))
        .select(F.get(measure_names, "measure").alias("column_name"), *metrics)
    )


def roll_factor_correlation(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Compute pairwise Pearson correlations of roll factors, near 0 if rolls are independent.

    The correlation is null if fewer than two variants have both factors, or either is constant.
    """
    measures = profile.jitter.columns
    measure_names = array_literal(measures, "string")
    observed_df = (
        _unpivot_factors(GameTables(spark, source, store, profile), profile)
        .selectExpr("measure AS a", "factor AS x", "posexplode(factors) AS (b, y)")
        .filter("a < b AND y IS NOT NULL")
    )
    # Add a null placeholder row per measure pair so pairs with no observations stay in the result.
    measure_pairs = [{"a": a, "b": b} for a, b in combinations(range(len(measures)), 2)]
    placeholder_df = spark.range(1).select(
        F.inline(array_literal(measure_pairs, "struct<a:int,b:int>"))
    )
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return (
        observed_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("a", "b")
        .agg(
            F.count("x").alias("n_pairs"),
            F.expr(
                f"IF(min(x) < max(x) AND min(y) < max(y), {pearson}, NULL) AS correlation"
            ),
        )
        .select(
            F.get(measure_names, "a").alias("column_a"),
            F.get(measure_names, "b").alias("column_b"),
            "n_pairs",
            "correlation",
        )
    )


def socket_gain_rates(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Compute how often variants gained each socket their source lacks, by source item class.

    ``z_score`` is the deviation from the configured probability, in standard errors.
    """
    tables = GameTables(spark, source, store, profile)
    colours = profile.sockets.colours
    chance = profile.sockets.chance
    stack_args = ", ".join(
        f"{socket_number}, coalesce(source_{name}, 0) <= 0, {name} = {colour}"
        for socket_number, (name, colour) in enumerate(colours.items(), 1)
    )
    n_empty = F.col("n_empty")
    n_gained = F.col("n_gained")
    standard_error = F.sqrt(chance * (1 - chance) / n_empty)
    return (
        join_variants_to_sources(tables.items, tables.lineage, ["class", *colours])
        .selectExpr(
            "source_class AS class",
            f"stack({len(colours)}, {stack_args}) AS (socket, empty, gained)",
        )
        .filter("empty")
        .groupBy("class", "socket")
        .agg(F.count("*").alias("n_empty"), F.count_if("gained").alias("n_gained"))
        .withColumn("gain_rate", n_gained / n_empty)
        .withColumn(
            "z_score", F.try_divide(F.col("gain_rate") - chance, standard_error)
        )
    )


def effect_gain_by_standing(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Compare actual and expected effect gains across ten equal-width ``standing`` buckets.

    ``standing`` is a variant's damage relative to the best variant in its subclass.
    """
    tables = GameTables(spark, source, store, profile)
    effects = profile.needed_effects
    items = tables.items
    lineage = tables.lineage
    slots = effects.effect_columns
    pairs_df = join_variants_to_sources(
        items, lineage, slots, carried=items.drop("entry", *slots).columns
    )
    n_open = F.expr(" + ".join(f"IF(source_{name} = 0, 1, 0)" for name in slots))
    n_gained = F.expr(
        " + ".join(f"IF(source_{name} = 0 AND {name} > 0, 1, 0)" for name in slots)
    )
    # The epsilon stops floating-point error from putting a value like 0.3 in the bucket below.
    bucket = F.expr("int(least(floor(10 * standing + 1e-9), 9))")
    return (
        score_weapons(pairs_df, effects, peers=filter_variants(items, lineage))
        .groupBy(bucket.alias("band"))
        .agg(
            F.count("*").alias("n_variants"),
            F.sum(n_open).alias("n_open_slots"),
            F.sum(n_gained).alias("n_gained"),
            F.sum(n_open * fill_chance(F.col("standing"), effects.curve)).alias(
                "expected_gained"
            ),
        )
    )


def effect_pick_frequency(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Report each catalogue effect's number of empty slots filled, variant count and mean rate.

    ``relative_frequency`` is the effect's pick count divided by the mean across the catalogue.
    """
    tables = GameTables(spark, source, store, profile)
    effects = profile.needed_effects
    rate_cols = [slot.rate for slot in effects.slots]
    gained_sql = ", ".join(
        f"IF(source_{name} = 0, {name}, NULL)" for name in effects.effect_columns
    )
    picks_df = (
        join_variants_to_sources(
            tables.items, tables.lineage, effects.effect_columns, carried=rate_cols
        )
        .selectExpr(
            f"array({gained_sql}) AS gained", f"array({', '.join(rate_cols)}) AS rates"
        )
        .selectExpr("*", "posexplode(gained) AS (slot, spell_id)")
        .groupBy("spell_id")
        .agg(
            F.count("*").alias("n_picks"),
            F.expr(
                "count_if(array_position(gained, spell_id) = slot + 1) AS n_variants"
            ),
            F.expr("avg(rates[slot]) AS mean_rate"),
        )
    )
    counts_df = materialize(
        tables.catalog.join(picks_df, "spell_id", "left").fillna(
            0, ["n_picks", "n_variants"]
        )
    )
    (mean_picks,) = counts_df.agg(F.avg("n_picks")).first()
    frequency = F.try_divide("n_picks", F.lit(mean_picks or 0.0)).alias(
        "relative_frequency"
    )
    return counts_df.select(
        "spell_id", "power", "n_picks", "n_variants", frequency, "mean_rate"
    )
