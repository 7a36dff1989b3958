"""Relocate all variant keys to avoid collisions with new items."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.functions.columns import update_columns
from lootsmith.operators.bloom import bypass_join
from lootsmith.operators.changes import ITEM_FEED, get_latest_changes
from lootsmith.operators.expansion import get_high_water_mark
from lootsmith.operators.joins import flag_members, prune_lookup, require_unique
from lootsmith.operators.ranking import number_rows
from lootsmith.operators.selection import union_all_by_name
from lootsmith.schemas import INSTANCES, ITEM_CHANGES, ITEMS, LINEAGE, LIVE_LOOT
from lootsmith.session import run_concurrently, write_scratch
from lootsmith.sources.game import AWAITS_REBUILD, GameTables


def _get_key_usage(tables: GameTables) -> DataFrame:
    """Return each stored or referenced ``old_key`` with ``is_stored`` and its reference counts."""
    live_tables = map(tables.read, LIVE_LOOT.values())
    references = union_all_by_name(
        tables.items.selectExpr("entry AS old_key", "'item' AS use"),
        tables.read(INSTANCES).selectExpr("item AS old_key", "'held' AS use"),
        *(df.selectExpr("item AS old_key", "'loot' AS use") for df in live_tables),
        tables.loot.selectExpr("item AS old_key", "'backup' AS use"),
    )
    return write_scratch(
        references.groupBy("old_key").agg(
            F.expr("any(use = 'item') AS is_stored"),
            F.expr("count_if(use = 'loot') AS n_loot_rows"),
            F.expr("count_if(use = 'held') AS n_held"),
        )
    )


def _plan_key_moves(tables: GameTables, headroom: int) -> DataFrame:
    key_usage = _get_key_usage(tables)
    changes = tables.read(ITEM_CHANGES).select(
        "entry", ITEM_FEED.time, ITEM_FEED.sequence, ITEM_FEED.kind
    )
    variants = tables.lineage.selectExpr(
        "new_entry AS old_key", "entry AS source_entry", "value AS copy_no"
    )
    other_keys = key_usage.join(variants, "old_key", "anti").select("old_key")
    reserved_keys = other_keys.union(changes.select("entry")).union(
        variants.select("source_entry")
    )
    key_offset = get_high_water_mark(reserved_keys, "old_key") + headroom
    numbered, _ = number_rows(variants, "old_key", "place")
    upsert_keys = (
        get_latest_changes(changes, ITEM_FEED)
        .filter(ITEM_FEED.is_upsert)
        .select("entry")
    )
    with_usage = numbered.join(key_usage, "old_key", "left")
    return write_scratch(
        flag_members(
            with_usage, "old_key", upsert_keys, "is_claimed", skewed_like=variants
        ).selectExpr(
            "old_key",
            f"place + {key_offset}L AS new_key",
            "source_entry",
            "copy_no",
            "is_stored IS TRUE AS is_stored",
            "is_claimed",
            "zeroifnull(n_loot_rows) AS n_loot_rows",
            "zeroifnull(n_held) AS n_held",
        )
    )


def _remap_keys(df: DataFrame, column: str, key_mapping: DataFrame) -> DataFrame:
    joined = bypass_join(
        df, key_mapping.select("old_key", "new_key").toDF(column, "_moved"), column
    )
    return update_columns(joined, {column: F.coalesce("_moved", column)}).drop("_moved")


def relocate_variant_keys(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    headroom: int = 1_000_000,
) -> DataFrame:
    """Assign all variants contiguous keys, leaving ``headroom`` above every other known key.

    New items then neither overwrite variants nor get deleted with them. Items, lineage, live loot,
    backups and held items are rekeyed in one release, and the job is idempotent. Returns the key
    mapping with reference counts and ``is_claimed``, set if a pending upsert targets the old key.
    """
    tables = GameTables(spark, source, store)
    if headroom < 0:
        raise InvalidInput(f"the headroom cannot be negative, as {headroom} is")
    if tables.store.mark(AWAITS_REBUILD):
        raise InvalidInput(
            "held items were migrated for a rebuild, which must come first"
        )
    require_unique(tables.lineage, "new_entry", LINEAGE)
    moves = _plan_key_moves(tables, headroom)
    key_mapping = moves.select("old_key", "new_key")

    def rekey_table(name: str, df: DataFrame, column: str) -> None:
        tables.store.replace(name, _remap_keys(df, column, key_mapping))

    def rekey_loot(loot: DataFrame) -> DataFrame:
        return _remap_keys(
            loot, "item", prune_lookup(key_mapping, "old_key", loot, "item")
        )

    with tables.store.release():
        run_concurrently(
            spark,
            partial(rekey_table, ITEMS, tables.items, "entry"),
            partial(rekey_table, LINEAGE, tables.lineage, "new_entry"),
            partial(rekey_table, INSTANCES, tables.read(INSTANCES), "item"),
            partial(tables.rewrite_loot, rekey_loot),
        )
    return moves
