"""Streaming job on the item instances that players acquire."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.functions.scoring import damage_per_second
from lootsmith.operators.joins import lookup_join
from lootsmith.operators.lineage import get_variants_with_lineage
from lootsmith.schemas import INSTANCES, IS_WEAPON
from lootsmith.session import write_scratch
from lootsmith.sources.game import GameTables
from lootsmith.streaming.runner import StreamConfig, merge_into, run_stream

BEST_HELD_WEAPONS = "best_held_weapons"

_KEY = ("player_id", "source_entry")
_SCHEMA = """player_id bigint, source_entry bigint, n_held bigint, guid bigint, item bigint,
    dps double, acquired_at timestamp_ntz"""


def _select_best_per_key(rolls: DataFrame) -> DataFrame:
    sort_key = "struct(-dps, acquired_at IS NULL, acquired_at, guid)"
    best_roll = F.expr(
        f"min_by(struct(guid, item, dps, acquired_at), {sort_key}) AS best"
    )
    aggregated_df = rolls.groupBy(*_KEY).agg(F.sum("n_held").alias("n_held"), best_roll)
    return aggregated_df.select(*_KEY, "n_held", "best.*")


def stream_best_held_weapon(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    pacing: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Maintain ``best_held_weapons``: the roll count and best roll per player and source weapon.

    The best roll has the highest damage per second, with ties broken by earliest acquisition.
    """
    tables = GameTables(spark, source, store)
    tables.store.declare(BEST_HELD_WEAPONS, _SCHEMA, pacing.by_key("player_id"))
    weapons = tables.items.filter(IS_WEAPON).select(
        "entry", damage_per_second().alias("dps")
    )
    variants = write_scratch(
        get_variants_with_lineage(weapons.dropna(), tables.lineage).selectExpr(
            "entry AS item", "source_entry", "dps"
        )
    )

    def upsert_best_weapons(batch_df: DataFrame) -> None:
        holdings = batch_df.filter("player_id IS NOT NULL").selectExpr(
            "player_id", "guid", "item", "acquired_at", "1L AS n_held"
        )
        rolls = lookup_join(holdings, variants, "item", "inner")
        merge_into(
            tables.store,
            BEST_HELD_WEAPONS,
            holdings,
            lambda df: _select_best_per_key(df.unionByName(rolls)),
        )

    run_stream(tables, BEST_HELD_WEAPONS, INSTANCES, upsert_best_weapons, pacing)
    return tables.store.read(BEST_HELD_WEAPONS)
