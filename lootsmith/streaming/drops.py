"""Streaming jobs on the drop log. Each counts a drop exactly once, even if late or redelivered."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.functions.periods import rotation_day
from lootsmith.operators.joins import flag_members, lookup_join
from lootsmith.operators.rotation import (
    get_rotation_period,
    draw_candidate,
    get_rotating_keys,
    build_rotation_candidates,
)
from lootsmith.operators.selection import split_by_class
from lootsmith.operators.sessions import merge_spans
from lootsmith.profiles import DEFAULT_SEED, LOOT, RotationProfile
from lootsmith.schemas import DROPS, declared_schema
from lootsmith.session import cached, run_concurrently, materialize, write_scratch
from lootsmith.sources.game import GameTables
from lootsmith.sources.store import Partitioning, TableStore
from lootsmith.streaming.runner import (
    BY_ROTATION_DAY,
    StreamConfig,
    deduplicate_drops,
    merge_into,
    run_stream,
)

RESOLVED_DROPS = "resolved_drops"
LANDED_DROPS = "landed_drops"
QUARANTINED_DROPS = "quarantined_drops"
DAILY_TOTALS = "daily_variant_drops"
SESSIONS = "farming_sessions"

_RESOLVED_SCHEMA = """drop_id bigint, dropped_at timestamp_ntz, rotation_day int,
    loot_table string, entry bigint, source_item bigint, item bigint, copy_no int"""
_LANDED_SCHEMA = f"{declared_schema(DROPS)}, rotation_day int, status string"
_TOTALS_SCHEMA = """rotation_day int, item bigint, n_drops bigint, total_quantity bigint,
    first_at timestamp_ntz, last_at timestamp_ntz"""
_SESSION_SCHEMA = """player_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz,
    n_drops bigint, level_sum bigint, n_levels bigint"""
_END_DATE_PARTITIONING = Partitioning("ended", "unix_date(date(ended_at))")


def stream_rotate_drops(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    rotation: RotationProfile = LOOT,
    seed: int = DEFAULT_SEED,
    pacing: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Append each incoming drop to ``resolved_drops`` with the variant active at its event time.

    The output matches ``rotate_drops_by_day`` for the same seed.
    """
    tables = GameTables(spark, source, store)
    tables.store.declare(RESOLVED_DROPS, _RESOLVED_SCHEMA, BY_ROTATION_DAY)
    candidates = materialize(build_rotation_candidates(tables.lineage, rotation))

    def resolve_batch(batch_df: DataFrame) -> None:
        drops = batch_df.select(
            "drop_id", "dropped_at", "loot_table", "entry", "item"
        ).withColumn("rotation_day", get_rotation_period("dropped_at", rotation))
        new_drops = deduplicate_drops(tables.store, [RESOLVED_DROPS], drops)
        joined_df = lookup_join(new_drops, candidates, "item", skewed_like=batch_df)
        resolved_df = draw_candidate(joined_df, rotation, seed, F.col("rotation_day"))
        tables.store.append_rows(RESOLVED_DROPS, resolved_df)

    run_stream(tables, RESOLVED_DROPS, DROPS, resolve_batch, pacing)
    return tables.store.read(RESOLVED_DROPS)


def stream_land_drops(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    rotation: RotationProfile = LOOT,
    pacing: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Ingest drops into ``landed_drops`` or ``quarantined_drops``, partitioned by rotation day.

    Invalid drops are quarantined as ``no_time``, ``unknown_item`` or ``bad_quantity``. Returns the
    union of both tables, including each row's ``status``.
    """
    tables = GameTables(spark, source, store)
    table_store = tables.store
    known_items = tables.items.select("entry")
    with table_store.release():
        table_store.declare(LANDED_DROPS, _LANDED_SCHEMA, BY_ROTATION_DAY)
        table_store.declare(QUARANTINED_DROPS, _LANDED_SCHEMA, BY_ROTATION_DAY)
    status = (
        F.when(F.isnull("dropped_at"), "no_time")
        .when(~F.col("known"), "unknown_item")
        .when(F.expr("quantity IS NULL OR quantity < 1"), "bad_quantity")
        .otherwise("ok")
    )

    def ingest_batch(batch_df: DataFrame) -> None:
        drops = batch_df.withColumn(
            "rotation_day", rotation_day("dropped_at", rotation)
        )
        new_drops = deduplicate_drops(
            table_store, [LANDED_DROPS, QUARANTINED_DROPS], drops
        )
        flagged_df = flag_members(
            new_drops, "item", known_items, "known", skewed_like=batch_df
        )
        with cached(flagged_df.withColumn("status", status)) as classified_df:
            valid_df, invalid_df = split_by_class(classified_df, "status", "ok")
            run_concurrently(
                spark,
                lambda: table_store.append_rows(LANDED_DROPS, valid_df),
                lambda: table_store.append_rows(QUARANTINED_DROPS, invalid_df),
            )

    run_stream(tables, LANDED_DROPS, DROPS, ingest_batch, pacing)
    return table_store.read(LANDED_DROPS).unionByName(
        table_store.read(QUARANTINED_DROPS)
    )


def _process_deduplicated_drops(
    tables: GameTables,
    job_name: str,
    select_drops: Callable[[DataFrame], DataFrame],
    process_drops: Callable[[DataFrame], None],
    rotation: RotationProfile,
    pacing: StreamConfig,
) -> None:
    """Pass each selected drop to ``process_drops`` once, tracking processed IDs in a ledger table."""
    ledger_table = f"{job_name}_ledger"
    tables.store.declare(
        ledger_table, "drop_id bigint, rotation_day int", BY_ROTATION_DAY
    )

    def process_batch(batch_df: DataFrame) -> None:
        drops = select_drops(
            batch_df.withColumn("rotation_day", rotation_day("dropped_at", rotation))
        )
        with cached(
            deduplicate_drops(tables.store, [ledger_table], drops)
        ) as new_drops:
            run_concurrently(
                tables.spark,
                lambda: process_drops(new_drops),
                lambda: tables.store.append_rows(ledger_table, new_drops),
            )

    run_stream(tables, job_name, DROPS, process_batch, pacing)


def stream_daily_variant_drops(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    rotation: RotationProfile = LOOT,
    pacing: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain ``daily_variant_drops``: daily totals per rotating item since the first rotation."""
    tables = GameTables(spark, source, store)
    tables.store.declare(DAILY_TOTALS, _TOTALS_SCHEMA, BY_ROTATION_DAY)
    rotating_items = materialize(
        get_rotating_keys(tables.lineage, rotation).select("item")
    )

    def select_drops(drops: DataFrame) -> DataFrame:
        filtered_df = drops.filter("rotation_day >= 0")
        projected_df = filtered_df.select(
            "drop_id", "rotation_day", "item", "quantity", "dropped_at"
        )
        return lookup_join(projected_df, rotating_items, "item", "semi")

    def update_totals(drops: DataFrame) -> None:
        increments = drops.selectExpr(
            "rotation_day",
            "item",
            "1L AS n_drops",
            "greatest(quantity, 0L) AS total_quantity",
            "dropped_at AS first_at",
            "dropped_at AS last_at",
        )

        def merge_totals(totals: DataFrame) -> DataFrame:
            return (
                totals.unionByName(increments)
                .groupBy("rotation_day", "item")
                .agg(
                    F.sum("n_drops").alias("n_drops"),
                    F.sum("total_quantity").alias("total_quantity"),
                    F.min("first_at").alias("first_at"),
                    F.max("last_at").alias("last_at"),
                )
            )

        merge_into(tables.store, DAILY_TOTALS, increments, merge_totals)

    _process_deduplicated_drops(
        tables, DAILY_TOTALS, select_drops, update_totals, rotation, pacing
    )
    return tables.store.read(DAILY_TOTALS)


def _merge_sessions(store: TableStore, spans: DataFrame, gap: timedelta) -> None:
    """Merge ``spans`` with stored sessions within ``gap``, rewriting only the affected partitions."""
    sum_columns = ["n_drops", "level_sum", "n_levels"]
    join_keys = ["player_id", "started_at"]
    spans = write_scratch(merge_spans(spans, "player_id", gap, sum_columns))
    padded_spans = spans.select(
        "player_id",
        (F.col("started_at") - F.lit(gap)).alias("earliest"),
        (F.col("ended_at") + F.lit(gap)).alias("latest"),
    )
    (first_date,) = padded_spans.selectExpr("unix_date(date(min(earliest)))").first()
    if first_date is None:
        return
    recent_sessions = store.read(
        SESSIONS, {day for day in store.partitions(SESSIONS) if int(day) >= first_date}
    )
    # Join on player and date to avoid comparing against every session of a highly active player.
    date_expr = "explode(sequence(date({}), date({}))) AS date"
    matched_df = write_scratch(
        recent_sessions.selectExpr("*", date_expr.format("started_at", "ended_at"))
        .join(
            padded_spans.selectExpr("*", date_expr.format("earliest", "latest")),
            ["player_id", "date"],
        )
        .filter("started_at <= latest AND ended_at >= earliest")
        .select(recent_sessions.columns)
        .distinct()
    )
    affected_partitions = _END_DATE_PARTITIONING.touched_by(matched_df)
    merged_df = merge_spans(
        matched_df.unionByName(spans), "player_id", gap, sum_columns
    )
    unmatched_df = store.read(SESSIONS, affected_partitions).join(
        matched_df, join_keys, "anti"
    )
    store.replace_partitions(
        SESSIONS, unmatched_df.unionByName(merged_df), affected_partitions
    )


def stream_farming_sessions(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    rotation: RotationProfile = LOOT,
    gap: timedelta = timedelta(minutes=30),
    pacing: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain ``farming_sessions`` by sessionizing each player's drops of rotating items.

    Consecutive drops in a session are at most ``gap`` apart. Long sessions with a low
    ``mean_itemlevel`` indicate that easy content is being farmed for rolls. A late-arriving drop
    can extend a stored session or merge two sessions.
    """
    tables = GameTables(spark, source, store)
    table_store = tables.store
    table_store.declare(SESSIONS, _SESSION_SCHEMA, _END_DATE_PARTITIONING)
    item_levels = materialize(
        get_rotating_keys(tables.lineage, rotation)
        .select("item")
        .join(tables.items.selectExpr("entry AS item", "itemlevel"), "item", "left")
    )

    def select_drops(drops: DataFrame) -> DataFrame:
        projected_df = drops.select(
            "drop_id", "rotation_day", "item", "player_id", "dropped_at"
        )
        return lookup_join(projected_df.dropna(), item_levels, "item", "inner")

    def update_sessions(drops: DataFrame) -> None:
        spans = drops.selectExpr(
            "player_id",
            "dropped_at AS started_at",
            "dropped_at AS ended_at",
            "1L AS n_drops",
            "coalesce(itemlevel, 0L) AS level_sum",
            "bigint(itemlevel IS NOT NULL) AS n_levels",
        )
        _merge_sessions(table_store, spans, gap)

    _process_deduplicated_drops(
        tables, SESSIONS, select_drops, update_sessions, rotation, pacing
    )
    sessions = table_store.read(SESSIONS)
    mean_level = F.try_divide("level_sum", "n_levels")
    return sessions.withColumn("mean_itemlevel", mean_level).drop(
        "level_sum", "n_levels"
    )
