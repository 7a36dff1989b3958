"""A catalog table of all drops, each resolved to a variant using the lineage as of its event time.

The table is the stream's only state. Each batch appends only the drops missing from their target
partitions, so writes are idempotent under redelivery and batch replay. The table is partitioned by
rotation day and generation, so the partitions affected by a newly recorded rebuild can be
identified from their partition values.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.functions.columns import array_literal
from lootsmith.functions.periods import rotation_day
from lootsmith.operators.intervals import VALIDITY_COLUMNS, get_epoch_index
from lootsmith.operators.rotation import (
    get_rotation_period,
    draw_as_of,
    build_rotation_candidates,
)
from lootsmith.plans.history import (
    HISTORY,
    read_history,
    get_recorded_rebuilds,
    update_history,
)
from lootsmith.profiles import DEFAULT_SEED, GEAR, LOOT, RotationProfile, VariantProfile
from lootsmith.schemas import DROPS
from lootsmith.sources.buckets import file_version
from lootsmith.sources.game import GameTables
from lootsmith.sources.tables import empty_table
from lootsmith.sources.warehouse import WORK_PREFIX, TableLayout, Warehouse
from lootsmith.streaming.runner import StreamConfig, consume_feed

DROP_LEDGER = "drop_ledger"

_CANDIDATES = f"{WORK_PREFIX}ledger_candidates"
_DROP_LOG_COLUMNS = (
    "drop_id",
    "dropped_at",
    "player_id",
    "loot_table",
    "entry",
    "item",
)
_PARTITION_COLUMNS = ("rotation_day", "generation")
_SCHEMA = """drop_id bigint, dropped_at timestamp_ntz, player_id bigint, loot_table string,
    entry bigint, item bigint, source_item bigint, copy_no int, rotation_day int, generation int"""


class _Ledger:
    def __init__(
        self, warehouse: Warehouse, rotation: RotationProfile, seed: int
    ) -> None:
        self._warehouse = warehouse
        self._rotation = rotation
        self._seed = seed
        self._rebuilds: list[datetime] | None = None
        if not warehouse.has(DROP_LEDGER):
            empty_df = empty_table(warehouse.spark, _SCHEMA)
            warehouse.replace(
                DROP_LEDGER, empty_df, TableLayout(_PARTITION_COLUMNS), uuid.uuid4().hex
            )
        warehouse.require_own(DROP_LEDGER)

    @property
    def checkpoint(self) -> str:
        """The checkpoint location, keyed by table version so that a dropped ledger is backfilled."""
        database = self._warehouse.spark.catalog.getDatabase(self._warehouse.database)
        return f"{database.locationUri}/_streams/{self._warehouse.version(DROP_LEDGER)}"

    def follow_rebuilds(self) -> None:
        """Refresh candidates and correct stale drops if rebuilds were recorded since the last call."""
        if (rebuilds := get_recorded_rebuilds(self._warehouse)) != self._rebuilds:
            self._rebuilds = rebuilds
            self._store_candidates()
            self._correct_overtaken_drops()

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the drops in ``batch_df`` that are not already stored, ignoring ``batch_id``."""
        self.follow_rebuilds()
        drops = batch_df.select(*_DROP_LOG_COLUMNS)
        existing_ids = self._warehouse.read_partitions(
            DROP_LEDGER, self._filed(drops)
        ).select("drop_id")
        new_drops = drops.join(existing_ids, "drop_id", "anti").distinct()
        self._warehouse.append_rows(DROP_LEDGER, self._resolved(new_drops, drops))

    def _filed(self, drops: DataFrame) -> DataFrame:
        day = get_rotation_period("dropped_at", self._rotation)
        generation = F.when(
            day.isNotNull(), get_epoch_index("dropped_at", self._rebuilds)
        )
        return drops.withColumns(dict(zip(_PARTITION_COLUMNS, (day, generation))))

    def _resolved(self, drops: DataFrame, skewed_like: DataFrame) -> DataFrame:
        candidates = self._warehouse.read(_CANDIDATES)
        rotation = self._rotation
        seed = self._seed
        resolved_df = draw_as_of(
            drops, candidates, rotation, seed, "dropped_at", skewed_like=skewed_like
        )
        output_df = self._filed(resolved_df).select(
            *_DROP_LOG_COLUMNS, "source_item", "copy_no", *_PARTITION_COLUMNS
        )
        # Rebalance to write few files per day while still splitting a skewed day across many tasks.
        return output_df.hint("rebalance", "rotation_day")

    def _store_candidates(self) -> None:
        warehouse = self._warehouse
        latest_generation = len(self._rebuilds)
        version = f"{file_version(warehouse.read(HISTORY))} {latest_generation} {self._rotation.copies}"
        if warehouse.version(_CANDIDATES) != version:
            candidates = build_rotation_candidates(
                read_history(warehouse, latest_generation),
                self._rotation,
                VALIDITY_COLUMNS,
            )
            warehouse.replace(_CANDIDATES, candidates, version=version)

    def _correct_overtaken_drops(self) -> None:
        """Reprocess drops that occurred after a rebuild but were stored before it was recorded."""
        generation_end_times = array_literal(self._rebuilds, "timestamp_ntz")
        stale_drops = (
            self._warehouse.read(DROP_LEDGER)
            .withColumn("ended_at", F.get(generation_end_times, F.col("generation")))
            .filter(F.col("rotation_day") >= rotation_day("ended_at", self._rotation))
            .filter("dropped_at >= ended_at")
        )

        def reprocess_drops(df: DataFrame) -> DataFrame:
            raw_drops = df.withColumn("item", F.col("source_item")).select(
                *_DROP_LOG_COLUMNS
            )
            return self._resolved(raw_drops.distinct(), raw_drops)

        affected_df = stale_drops.union(self._filed(stale_drops))
        self._warehouse.rewrite_partitions(DROP_LEDGER, affected_df, reprocess_drops)


def stream_drops_across_rebuilds(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    *,
    rebuilds: Iterable[datetime] | None = None,
    profile: VariantProfile = GEAR,
    rotation: RotationProfile = LOOT,
    seed: int = DEFAULT_SEED,
    pacing: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Write each incoming drop to ``drop_ledger`` exactly once, with the variant of its generation.

    A drop that occurred before a rebuild but arrives after it still gets the pre-rebuild variant.
    A drop stored before its rebuild was recorded is corrected. The output therefore matches
    ``resolve_drops_across_rebuilds``, without ``current_key``, regardless of arrival order.
    """
    rotation.check_suits(profile)
    tables = GameTables(spark, source, profile=profile)
    warehouse = Warehouse(spark, database)
    update_history(tables, warehouse, rebuilds)
    ledger = _Ledger(warehouse, rotation, seed)
    ledger.follow_rebuilds()
    consume_feed(tables, DROPS, ledger.append, ledger.checkpoint, pacing)
    return warehouse.read(DROP_LEDGER)
