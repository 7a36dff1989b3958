"""Audits that reconcile the stored variants with their lineage and source items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lootsmith.functions.draws import KeyedRandom
from lootsmith.functions.rolls import is_within_jitter
from lootsmith.operators.joins import find_duplicates, lookup_join
from lootsmith.operators.lineage import (
    get_variants_with_lineage,
    join_variants_to_sources,
)
from lootsmith.operators.lookalikes import find_possible_sources
from lootsmith.operators.rotation import is_drawable
from lootsmith.profiles import DEFAULT_SEED, GEAR, LOOT, RotationProfile, VariantProfile
from lootsmith.schemas import IS_GEAR
from lootsmith.session import materialize, get_parallelism, write_scratch
from lootsmith.sources.game import GameTables, VariantTables

_IDENTITY_COLUMNS = ("name", "class", "subclass", "quality", "itemlevel", "delay")
_DISCRIMINATING_MEASURES = (
    "dmg_min1",
    "armor",
    "stat_value1",
    "stat_value2",
    "stat_value3",
)


def audit_lineage(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    rotation: RotationProfile = LOOT,
) -> DataFrame:
    """Check that each source item in the lineage and its variants exist, and count its loot rows.

    The ``status`` is the first of ``no_variants``, ``incomplete``, ``no_source`` and ``ok`` that
    applies. ``n_missing_drawable`` counts missing variants a refresh could assign to loot rows.
    """
    tables = GameTables(spark, source, store)
    stored_items = tables.items.selectExpr("entry", "true AS stored")
    is_missing = F.isnull("stored")
    copy_counts = (
        tables.lineage.join(
            stored_items.withColumnRenamed("entry", "new_entry"), "new_entry", "left"
        )
        .groupBy("entry")
        .agg(
            F.count("*").alias("n_copies"),
            F.count_if(F.col("value").between(0, rotation.copies - 1)).alias(
                "n_in_range"
            ),
            F.count_if(is_missing).alias("n_missing"),
            F.count_if(is_missing & is_drawable(rotation)).alias("n_missing_drawable"),
        )
    )
    loot_counts = tables.loot.groupBy(F.col("item").alias("entry")).count()
    has_all_copies = f"n_copies = {rotation.copies} AND n_in_range = n_copies"
    status = (
        F.when(F.expr("n_missing = n_copies"), "no_variants")
        .when(F.expr(f"n_missing > 0 OR NOT ({has_all_copies})"), "incomplete")
        .when(is_missing, "no_source")
        .otherwise("ok")
    )
    return (
        copy_counts.join(stored_items, "entry", "left")
        .join(loot_counts, "entry", "left")
        .select(
            "entry",
            (~is_missing).alias("source_exists"),
            "n_copies",
            "n_missing",
            "n_missing_drawable",
            F.expr("coalesce(count, 0) AS n_loot_rows"),
            status.alias("status"),
        )
    )


def audit_variant_rolls(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Find stored variant values that could not have been rolled from the current source item.

    Returns one row per variant and failing column. A failure indicates that the variant was edited
    manually or that its source changed after the roll.
    """
    tables = VariantTables(spark, source, store, profile)
    effects = profile.effects
    checks = {
        name: is_within_jitter(name, profile.jitter) for name in profile.jitter.columns
    }
    for name, colour in profile.sockets.colours.items():
        was_added = f"{name} <=> {colour} AND coalesce(source_{name}, 0) <= 0"
        checks[name] = F.expr(f"{name} <=> source_{name} OR ({was_added})")
    for name in profile.effect_columns:
        was_added = f"{name} > 0 AND source_{name} = 0 AND source_is_weapon"
        checks[name] = F.expr(f"{name} <=> source_{name} OR ({was_added}) IS TRUE")

    is_weapon = F.expr(effects.applies_to if effects else "false").alias("is_weapon")
    items = tables.items.select(F.col(profile.key).alias("entry"), *checks, is_weapon)
    pairs = join_variants_to_sources(items, tables.lineage, [*checks, "is_weapon"])
    failure_template = """struct(
        '{0}' AS column_name, double({0}) AS variant_value, double(source_{0}) AS source_value)"""
    failures = [
        F.when(~check, F.expr(failure_template.format(name)))
        for name, check in checks.items()
    ]
    return (
        pairs.select(
            "entry", "source_entry", F.explode(F.array(failures)).alias("failure")
        )
        .filter("failure IS NOT NULL")
        .select("entry", "source_entry", "failure.*")
    )


def duplicate_variants(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Find variants whose rolled values duplicate a lower-keyed variant of the same source.

    Duplicates occur when an item has few or small values to roll. ``kept_entry`` is the lowest key
    in each duplicate group. Only a hash of the rolled values is shuffled to find candidates, which
    are then compared in full.
    """
    tables = GameTables(spark, source, store, profile)
    rolled_columns = profile.rolled_columns
    hashes = tables.items.select("entry", F.xxhash64(*rolled_columns).alias("hash"))
    hashes = materialize(get_variants_with_lineage(hashes, tables.lineage))
    candidates = find_duplicates(hashes, ["source_entry", "hash"]).select(
        "entry", "source_entry"
    )
    variants = materialize(
        tables.items.join(write_scratch(candidates), "entry").select(
            "entry", F.struct("source_entry", *rolled_columns).alias("roll")
        )
    )
    duplicate_groups = variants.groupBy("roll").agg(
        F.min("entry").alias("kept_entry"), F.count("*").alias("n_twins")
    )
    return (
        lookup_join(variants, duplicate_groups, "roll", "inner")
        .filter("entry != kept_entry")
        .select("entry", "roll.source_entry", "kept_entry", "n_twins")
    )


def recover_lost_lineage(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Find orphaned variants missing from the lineage, which a rebuild would copy as originals.

    An original is flagged if an item with a lower key has the same name, class, subclass, quality,
    level and delay, and values from which its own could have been rolled. ``source_entry`` is the
    lowest matching key and ``n_sources`` is the number of matches.
    """
    gear = GameTables(spark, source, store, profile).originals.filter(
        f"{IS_GEAR} AND name IS NOT NULL"
    )
    measure_columns = [
        name for name in _DISCRIMINATING_MEASURES if name in profile.jitter.columns
    ]
    return find_possible_sources(
        gear, _IDENTITY_COLUMNS, profile.jitter, measure_columns
    )


def sample_variants_for_review(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    size: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a stratified sample of up to ``size`` stored variants per class, subclass and quality.

    Selects the variants with the lowest uniform random draws. Each task emits at most ``size`` rows
    per stratum, so a large stratum is never shuffled into a single partition.
    """
    tables = GameTables(spark, source, store)
    stratum_columns = ["class", "subclass", "quality"]
    variants = get_variants_with_lineage(tables.items, tables.lineage).select(
        "entry", "source_entry", "copy_no", *stratum_columns, "name"
    )

    def limit_per_group(df: DataFrame, *extra_keys: Column) -> DataFrame:
        window = Window.partitionBy(*stratum_columns, *extra_keys).orderBy(
            "draw", "entry"
        )
        return df.withColumn("place", F.row_number().over(window)).filter(
            F.col("place") <= size
        )

    candidates = variants.withColumn(
        "draw", KeyedRandom(seed, ["entry"]).uniform("sample")
    )
    if size > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        # Above this threshold Spark skips its pre-shuffle limit, so limit salted groups first.
        candidates = limit_per_group(
            candidates, F.pmod(F.hash("entry"), F.lit(get_parallelism(spark)))
        )
    sample = limit_per_group(candidates)
    stratum_sizes = variants.groupBy(
        F.struct(*stratum_columns).alias("stratum")
    ).count()
    sample_with_sizes = sample.join(
        stratum_sizes, F.struct(*stratum_columns) == F.col("stratum")
    )
    return sample_with_sizes.select(
        *variants.columns, F.col("count").alias("stratum_size")
    )
