"""Reports on loot rotation coverage and player drop activity."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.functions.periods import rotation_day
from lootsmith.operators.joins import lookup_join
from lootsmith.operators.rotation import (
    draw_candidate,
    filter_rotating,
    is_drawable,
    get_rotating_keys,
    build_rotation_candidates,
)
from lootsmith.profiles import DEFAULT_SEED, LOOT, RotationProfile
from lootsmith.schemas import DROPS
from lootsmith.session import get_parallelism
from lootsmith.sources.game import GameTables

_SKETCH_BITS = 14


def compute_loot_list_coverage(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    rotation: RotationProfile = LOOT,
) -> DataFrame:
    """Count the rotating rows in each loot list and the distinct variants they can be assigned."""
    tables = GameTables(spark, source, store)
    loot = tables.loot
    item_counts = loot.groupBy("loot_table", "entry", "item").count()
    return (
        lookup_join(
            item_counts,
            get_rotating_keys(tables.lineage, rotation),
            "item",
            skewed_like=loot,
        )
        .groupBy("loot_table", "entry")
        .agg(
            F.sum("count").alias("n_rows"),
            F.expr("sum(IF(n_variants > 0, count, 0)) AS n_rotating"),
            F.expr("sum(IF(n_variants > 0, count, 0)) / sum(count) AS rotating_share"),
            F.expr("coalesce(sum(n_variants), 0) AS n_variants"),
        )
    )


def late_drops_by_day(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    rotation: RotationProfile = LOOT,
) -> DataFrame:
    """Count, per rotation day, the drops logged after the day ended or before their event time.

    ``max_days_late`` indicates how long a day's assignments must be retained.
    """
    drops = (
        GameTables(spark, source, store).read(DROPS).filter("dropped_at IS NOT NULL")
    )
    return (
        drops.select("drop_id", "dropped_at", "logged_at")
        .distinct()
        .withColumn("rotation_day", rotation_day("dropped_at", rotation))
        .withColumn(
            "days_late", rotation_day("logged_at", rotation) - F.col("rotation_day")
        )
        .groupBy("rotation_day")
        .agg(
            F.count("*").alias("n_drops"),
            F.expr("count_if(days_late > 0) AS n_late"),
            F.expr("count_if(logged_at < dropped_at) AS n_early"),
            F.expr("greatest(max(days_late), 0) AS max_days_late"),
        )
    )


def approx_weekly_looters(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    rotation: RotationProfile = LOOT,
    days: int = 7,
) -> DataFrame:
    """Estimate the distinct players who looted each rotating item in a rolling ``days``-day window.

    Returns one row per item and day on which it dropped. Drops are read once into a HyperLogLog
    sketch per item and day, with a standard error under 1%. Each window unions its daily sketches.
    """
    tables = GameTables(spark, source, store)
    drops = tables.read(DROPS).select("item", "player_id", "dropped_at").dropna()
    return (
        filter_rotating(drops, tables.lineage, rotation)
        .groupBy("item", rotation_day("dropped_at", rotation).alias("drop_day"))
        .agg(F.hll_sketch_agg("player_id", _SKETCH_BITS).alias("players"))
        .withColumn(
            "rotation_day",
            F.expr(f"explode(sequence(drop_day, drop_day + {days - 1}))"),
        )
        .groupBy("item", "rotation_day")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("players")).alias("n_players"),
            F.max("drop_day").alias("last_drop_day"),
        )
        .filter("last_drop_day = rotation_day")
        .drop("last_drop_day")
    )


def approx_frequent_loot_items(
    spark: SparkSession, source: str, store: str | None = None, *, share: float = 0.001
) -> DataFrame:
    """Find the heavy hitters: items referenced by at least ``share`` of all loot rows.

    Builds a fixed-size frequent-items sketch in one pass, without shuffling the rows. There are no
    false negatives, but frequencies can be overestimated by less than ``share / 2``, so items just
    below the threshold may be included.
    """
    tables = GameTables(spark, source, store)
    top_k = math.ceil(2 / share)
    # The final merge processes one sketch per task, so cap the partition count first.
    loot_items = (
        tables.loot.select("item").dropna().coalesce(4 * get_parallelism(spark))
    )
    frequent_items = (
        loot_items.selectExpr(
            f"approx_top_k(item, {top_k}, {5 * top_k}) AS top", "count(*) AS n_total"
        )
        .selectExpr("inline(top) AS (item, n_rows)", "n_total")
        .filter(F.col("n_rows") / F.col("n_total") >= share)
    )
    sources = tables.lineage.selectExpr(
        "entry AS item", "true AS has_variants"
    ).distinct()
    return frequent_items.join(sources, "item", "left").fillna({"has_variants": False})


def compute_rotation_copy_shares(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    rotation: RotationProfile = LOOT,
    day: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Count the loot rows and distinct items assigned to each copy number on ``day``.

    Low copy numbers are tried first and so are favoured. Rows left unassigned after every pass are
    counted under a null ``copy_no``.
    """
    tables = GameTables(spark, source, store)
    loot = tables.loot.select("loot_table", "entry", "item")
    rotating = lookup_join(
        loot, build_rotation_candidates(tables.lineage, rotation), "item", "inner"
    )
    return (
        draw_candidate(rotating, rotation, seed, day)
        .groupBy("copy_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("source_item").alias("n_items"),
        )
    )


def find_dangling_rotated_loot(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    rotation: RotationProfile = LOOT,
    day: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find assignments on ``day`` that would reference a variant missing from the item table.

    Those rows would drop nothing. Run this before the refresh; ``resume_interrupted_publish``
    backfills the missing variants.
    """
    tables = GameTables(spark, source, store)
    lineage = tables.lineage
    loot = tables.loot.select("loot_table", "entry", "item")
    stored_keys = tables.items.selectExpr("entry AS new_entry")
    missing_copies = (
        lineage.filter(is_drawable(rotation))
        .join(stored_keys, "new_entry", "anti")
        .groupBy(F.col("entry").alias("item"))
        .agg(F.collect_list("value").alias("missing_copies"))
    )
    at_risk = build_rotation_candidates(lineage, rotation).join(missing_copies, "item")
    return (
        draw_candidate(lookup_join(loot, at_risk, "item", "inner"), rotation, seed, day)
        .filter("array_contains(missing_copies, copy_no)")
        .groupBy("loot_table", "entry", "source_item", "item", "copy_no")
        .agg(F.count("*").alias("n_rows"))
    )
