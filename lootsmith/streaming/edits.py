"""Streaming jobs on change data capture (CDC) feeds. Each stores the latest change per key,
including deletes, so that an out-of-order change never overwrites a newer one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.operators.bloom import bypass_join
from lootsmith.operators.changes import (
    ITEM_FEED,
    LOOT_FEED,
    ChangeFeed,
    apply_changes,
    get_latest_changes,
)
from lootsmith.operators.joins import flag_members, lookup_join
from lootsmith.operators.lineage import build_copies_from_lineage
from lootsmith.operators.rotation import draw_candidate, build_rotation_candidates
from lootsmith.operators.selection import union_all_by_name
from lootsmith.operators.variants import roll_variants
from lootsmith.plans.generation import require_rolled
from lootsmith.plans.refresh import LIVE_DAY
from lootsmith.plans.remapping import assignment_first
from lootsmith.profiles import DEFAULT_SEED, GEAR, LOOT, RotationProfile, VariantProfile
from lootsmith.schemas import ITEM_CHANGES, LINEAGE, LIVE_LOOT, LOOT_BACKUPS, LOOT_EDITS
from lootsmith.session import (
    cached,
    run_concurrently,
    materialize,
    materialize_if_large,
    write_scratch,
)
from lootsmith.sources.game import GameTables, unstack_loot
from lootsmith.sources.tables import conform_to_schema
from lootsmith.streaming.runner import StreamConfig, merge_into, run_stream

REROLLED_VARIANTS = "rerolled_variants"
LAST_ITEM_CHANGES = "last_item_changes"
LAST_LOOT_EDITS = "last_loot_edits"

_ROW_KEY = ("entry", "item", "reference")


def _stream_latest_changes(
    tables: GameTables,
    feed_table: str,
    feed: ChangeFeed,
    state_table: str,
    process_changes: Callable[[DataFrame], None],
    pacing: StreamConfig,
) -> DataFrame:
    """Maintain and return ``state_table``, which holds the latest change per key.

    Each incoming change that becomes the latest for its key is passed to ``process_changes``.
    """
    store = tables.store
    schema = tables.read(feed_table).schema
    store.declare(state_table, schema, pacing.by_key("entry"))

    def process_batch(batch_df: DataFrame) -> None:
        affected_partitions = store.partitioning(state_table).touched_by(batch_df)
        existing_df = store.read(state_table, affected_partitions)
        flagged_dfs = (
            df.withColumn("_new", F.lit(df is batch_df))
            for df in (existing_df, batch_df)
        )
        # Break ties in favor of the stored row so that a redelivered change is not applied again.
        tiebreak_feed = replace(feed, sequence=f"{feed.sequence}, NOT _new")
        latest_changes = write_scratch(
            get_latest_changes(union_all_by_name(*flagged_dfs), tiebreak_feed)
        )
        run_concurrently(
            tables.spark,
            lambda: process_changes(latest_changes.filter("_new").drop("_new")),
            lambda: store.replace_partitions(
                state_table, latest_changes, affected_partitions
            ),
        )

    run_stream(
        tables,
        state_table,
        feed_table,
        process_batch,
        pacing,
        schema,
        follows_others=True,
    )
    return store.read(state_table)


def stream_reroll_changed_items(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
    seed: int = DEFAULT_SEED,
    pacing: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Reroll variant values and sockets when their source item changes, preserving variant keys.

    Maintains ``rerolled_variants`` and deletes the variants of deleted source items. Random factors
    are deterministic per copy, so a high roll stays high. Effects are copied, not rerolled.
    """
    tables = GameTables(spark, source, store, profile)
    no_effects_profile = replace(profile, effects=None)
    changes = tables.read(ITEM_CHANGES)
    items = changes.drop(ITEM_FEED.time, ITEM_FEED.sequence, ITEM_FEED.kind)
    tables.store.declare(REROLLED_VARIANTS, items.schema, pacing.by_key("entry"))

    def reroll_variants(new_changes: DataFrame) -> None:
        with cached(
            roll_variants(
                build_copies_from_lineage(tables.lineage, new_changes),
                no_effects_profile,
                seed,
            )
        ) as variants:
            merge_variants = partial(apply_changes, last=variants, feed=ITEM_FEED)
            merge_into(tables.store, REROLLED_VARIANTS, variants, merge_variants)

    _stream_latest_changes(
        tables, ITEM_CHANGES, ITEM_FEED, LAST_ITEM_CHANGES, reroll_variants, pacing
    )
    return tables.store.read(REROLLED_VARIANTS)


def _get_affected_live_keys(
    edits: DataFrame, candidates: DataFrame, lineage: DataFrame
) -> DataFrame:
    """Return the keys that edited rows may have in a live table.

    Each key is directly ``edited``, a rotation candidate of an edited key, or both. A backup row
    may reference a variant directly. If only that row is edited, its key is flagged as ``shared``,
    because rows of the source item that are currently rotated to that variant have the same key.
    """
    key_columns = LOOT_FEED.key
    edited_keys = edits.selectExpr(*key_columns, "true AS edited")
    rotated_keys = lookup_join(
        edits.select(*key_columns), candidates, "item", "inner"
    ).selectExpr(
        "loot_table", "entry", "explode(_keys) AS item", "reference", "false AS edited"
    )
    flag_aggs = F.expr("any(edited) AS edited"), F.expr("any(NOT edited) AS rotated")
    keys_df = (
        edited_keys.unionByName(rotated_keys).groupBy(*key_columns).agg(*flag_aggs)
    )
    flagged_df = flag_members(
        keys_df, "item", lineage.select("new_entry"), "variant", skewed_like=edits
    )
    return write_scratch(
        flagged_df.selectExpr(
            *key_columns, "edited", "variant AND NOT rotated AS shared"
        )
    )


def _get_unedited_live_rows(
    live_df: DataFrame,
    backup_df: DataFrame,
    live_keys: DataFrame,
    edited_entries: DataFrame,
) -> DataFrame:
    """Return live rows whose backup key was not edited, shuffling only rows in ``edited_entries``.

    Backup rows that reference a variant directly never rotate, so they are identical in both tables.
    """
    join = partial(bypass_join, on=_ROW_KEY, how="semi", null_safe=True)
    shared_keys = materialize_if_large(live_keys.filter("shared"))
    return union_all_by_name(
        join(live_df, live_keys, how="anti", screen=edited_entries),
        join(live_df, shared_keys).exceptAll(join(backup_df, shared_keys)),
        join(backup_df, live_keys.filter("NOT edited"), screen=edited_entries),
    )


def _apply_loot_edits(
    tables: GameTables,
    kind: str,
    pacing: StreamConfig,
    edits: DataFrame,
    upserts: DataFrame,
    live_keys: DataFrame,
) -> None:
    """Apply one loot table's edits to its backup, and its rotated ``upserts`` to its live table.

    An unpartitioned table is updated and partitioned by ``entry`` in the same write.
    """
    if edits.isEmpty():
        return
    store = tables.store
    backup_name = LOOT_BACKUPS[kind]
    live_name = LIVE_LOOT[kind]
    backup_df = tables.backup(kind)
    if partitioning := store.partitioning(backup_name):
        backup_df = store.read(backup_name, partitioning.touched_by(edits))

    def apply_backup_edits(df: DataFrame) -> DataFrame:
        return apply_changes(df, edits, replace(LOOT_FEED, key=_ROW_KEY))

    def apply_live_edits(df: DataFrame) -> DataFrame:
        unedited_df = _get_unedited_live_rows(
            df, backup_df, live_keys, edits.select("entry").distinct()
        )
        return unedited_df.union(upserts.select(df.columns))

    def write_table(
        name: str, df: DataFrame, apply_edits: Callable[[DataFrame], DataFrame]
    ) -> None:
        if store.partitioning(name):
            merge_into(store, name, edits, apply_edits)
        else:
            store.replace(
                name,
                conform_to_schema(apply_edits(df), df.schema),
                pacing.by_key("entry"),
            )

    run_concurrently(
        store.spark,
        partial(write_table, backup_name, backup_df, apply_backup_edits),
        partial(write_table, live_name, tables.read(live_name), apply_live_edits),
    )


def stream_rotate_loot_edits(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    rotation: RotationProfile = LOOT,
    seed: int = DEFAULT_SEED,
    pacing: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Apply incoming loot edits to the backups and, after assigning variants, to the live tables.

    Edited rows get a variant for the rotation day that is live on arrival, or day 0 before the first
    refresh. Other rows are unchanged. Returns the live row of each key whose latest edit is an upsert.
    """
    tables = GameTables(spark, source, store)

    @lru_cache(maxsize=1)
    def load_candidates(lineage_version: str) -> DataFrame:
        return materialize(build_rotation_candidates(tables.lineage, rotation))

    def get_candidates() -> DataFrame:
        require_rolled(tables)
        return load_candidates(tables.store.version(LINEAGE))

    def rotate_upserts(edits: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            edits.filter(LOOT_FEED.is_upsert), get_candidates(), "item"
        )
        return draw_candidate(
            joined_df, rotation, seed, tables.store.mark(LIVE_DAY) or 0
        )

    def process_changes(changes: DataFrame) -> None:
        dfs = (
            changes,
            rotate_upserts(changes),
            _get_affected_live_keys(changes, get_candidates(), tables.lineage),
        )
        tasks = [
            partial(
                _apply_loot_edits,
                tables,
                kind,
                pacing,
                *(unstack_loot(df, kind) for df in dfs),
            )
            for kind in LIVE_LOOT
        ]
        run_concurrently(spark, *tasks)

    latest_edits = _stream_latest_changes(
        tables, LOOT_EDITS, LOOT_FEED, LAST_LOOT_EDITS, process_changes, pacing
    )
    return assignment_first(
        rotate_upserts(latest_edits).drop(LOOT_FEED.time, LOOT_FEED.kind), "edit_id"
    )
