"""Lineage history (SCD Type 2) for variant keys, and jobs that use it for point-in-time lookups.

A rebuild reuses the previous generation's keys and discards its lineage. The ``lineage_history``
table retains every generation in its own partition, along with its validity interval.
``lineage_rebuilds`` logs every fully recorded rebuild, including those that produced no variants.

These jobs replay past ``rebuilds`` from the item change feed. If the database contains the game's
named tables, nothing is replayed by default because ``rebuild_named_variants`` records its own
rebuilds.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.operators.changes import ITEM_FEED, apply_changes, get_latest_changes
from lootsmith.operators.expansion import (
    allocate_keys,
    build_lineage,
    write_with_high_water,
)
from lootsmith.operators.intervals import (
    VALIDITY_COLUMNS,
    as_of_join,
    get_epoch_index,
    timestamp_ntz_literal,
)
from lootsmith.operators.joins import require_unique
from lootsmith.operators.rotation import rotate_as_of
from lootsmith.operators.selection import is_eligible
from lootsmith.profiles import DEFAULT_SEED, GEAR, LOOT, RotationProfile, VariantProfile
from lootsmith.schemas import DROPS, INSTANCES, ITEM_CHANGES, ITEMS, LINEAGE
from lootsmith.sources.game import GameTables
from lootsmith.sources.tables import empty_table
from lootsmith.sources.warehouse import TableLayout, Warehouse

HISTORY = "lineage_history"
REBUILDS = "lineage_rebuilds"
RESOLVED_DROPS = "resolved_drops"

DEFAULT_REBUILDS = (datetime(2023, 11, 19, 3, 45), datetime(2023, 11, 29, 3, 45))
"""One rebuild every tenth rotation day, at refresh time. Scheduled runs pass their own times."""

_COPY_KEY = ["entry", "value"]
_HISTORY_COLUMNS = [
    "generation",
    "new_entry",
    *_COPY_KEY,
    *VALIDITY_COLUMNS,
    "previous_key",
    "key_reused",
]


def _with_validity(
    lineage: DataFrame, generation: int, valid_from: datetime | None
) -> DataFrame:
    typed = lineage.selectExpr("bigint(new_entry)", "bigint(entry)", "int(value)")
    validity = dict(
        zip(
            VALIDITY_COLUMNS,
            (timestamp_ntz_literal(valid_from), timestamp_ntz_literal(None)),
        )
    )
    return typed.withColumns({"generation": F.lit(generation), **validity})


def _with_key_history(
    lineage: DataFrame, history: DataFrame, previous: DataFrame
) -> DataFrame:
    """Add each copy's ``previous_key``, and set ``key_reused`` if another copy ever had its key."""
    copy_key = F.struct(*_COPY_KEY)
    bounds = history.groupBy("new_entry").agg(
        F.min(copy_key).alias("low"), F.max(copy_key).alias("high")
    )
    is_reused = F.coalesce(
        (F.col("low") != copy_key) | (F.col("high") != copy_key), F.lit(False)
    )
    return (
        lineage.join(
            previous.selectExpr(*_COPY_KEY, "new_entry AS previous_key"),
            _COPY_KEY,
            "left",
        )
        .join(bounds, "new_entry", "left")
        .withColumn("key_reused", is_reused)
        .select(_HISTORY_COLUMNS)
    )


def initialize_history(tables: GameTables, warehouse: Warehouse) -> None:
    """If no history exists, record the current lineage as generation 0 with unbounded validity."""
    if not warehouse.has(REBUILDS):
        lineage = warehouse.read(LINEAGE) if warehouse.has(LINEAGE) else tables.lineage
        require_unique(lineage, "new_entry", LINEAGE)
        defaults = {
            "previous_key": F.lit(None).cast("bigint"),
            "key_reused": F.lit(False),
        }
        initial_history = _with_validity(lineage, 0, None).withColumns(defaults)
        warehouse.snapshot_table(HISTORY, initial_history, TableLayout(("generation",)))
        schema = "generation int, rebuilt_at timestamp_ntz"
        warehouse.snapshot_table(REBUILDS, empty_table(warehouse.spark, schema))


def get_recorded_rebuilds(warehouse: Warehouse) -> list[datetime]:
    """Return the start time of each generation from 1 onward, in ascending order."""
    return sorted(row["rebuilt_at"] for row in warehouse.read(REBUILDS).collect())


def require_latest(rebuild_times: list[datetime], rebuilt_at: datetime) -> None:
    """Raise unless ``rebuilt_at`` is later than all of the sorted ``rebuild_times``."""
    if rebuild_times and rebuilt_at <= rebuild_times[-1]:
        raise InvalidInput(
            f"a rebuild at {rebuilt_at} cannot follow the one at {rebuild_times[-1]}"
        )


def read_history(warehouse: Warehouse, latest_generation: int) -> DataFrame:
    """Read the history as of ``latest_generation``, ignoring writes from an interrupted run."""
    generation = F.col("generation")
    history = (
        warehouse.read(HISTORY)
        .filter(generation <= latest_generation)
        .select(_HISTORY_COLUMNS)
    )
    return history.withColumn(
        "valid_to", F.when(generation < latest_generation, F.col("valid_to"))
    )


def record_rebuild(
    warehouse: Warehouse, lineage: DataFrame, rebuilt_at: datetime
) -> None:
    """Close the current generation and open one for ``lineage``, unless already recorded.

    Only those two partitions are written. The rebuild is logged last so that an interrupted run
    is reprocessed on retry.
    """
    rebuild_times = get_recorded_rebuilds(warehouse)
    if rebuilt_at in rebuild_times:
        return
    require_latest(rebuild_times, rebuilt_at)
    generation = len(rebuild_times) + 1
    warehouse.drop_partition(HISTORY, "generation", generation)
    history = warehouse.read(HISTORY)
    previous = history.filter(F.col("generation") == generation - 1)
    closed = previous.withColumn("valid_to", timestamp_ntz_literal(rebuilt_at))
    opened = _with_key_history(
        _with_validity(lineage, generation, rebuilt_at), history, previous
    )
    warehouse.overwrite_partitions(HISTORY, opened.unionByName(closed))
    log_entry = warehouse.spark.range(1).select(
        F.lit(generation), timestamp_ntz_literal(rebuilt_at)
    )
    warehouse.append_rows(
        REBUILDS, log_entry.toDF("generation", "rebuilt_at").coalesce(1)
    )


def record_purge(warehouse: Warehouse, purged_at: datetime) -> None:
    """Open an empty generation, unless the current one is already empty."""
    rebuild_times = get_recorded_rebuilds(warehouse)
    current = warehouse.read(HISTORY).filter(F.col("generation") == len(rebuild_times))
    if not current.isEmpty():
        require_latest(rebuild_times, purged_at)
        record_rebuild(warehouse, current.limit(0), purged_at)


def get_changes_until(tables: GameTables, as_of: datetime) -> DataFrame:
    """Return the item changes up to and including ``as_of``."""
    return tables.read(ITEM_CHANGES).filter(
        F.col(ITEM_FEED.time) <= timestamp_ntz_literal(as_of)
    )


def _get_keys_as_of(tables: GameTables, as_of: datetime) -> DataFrame:
    """Return each original item's key and ``eligible`` flag after the changes up to ``as_of``."""
    eligible = is_eligible(tables.profile.rule).alias("eligible")
    feed = ITEM_FEED
    changes = get_changes_until(tables, as_of)
    projected = changes.select("entry", eligible, feed.time, feed.sequence, feed.kind)
    return apply_changes(
        tables.originals.select("entry", eligible),
        get_latest_changes(projected, feed),
        feed,
    )


def _replay_rebuild(
    tables: GameTables, warehouse: Warehouse, rebuilt_at: datetime
) -> None:
    def write_eligible_keys(name: str, keys: DataFrame) -> DataFrame:
        return warehouse.replace(name, keys.filter("eligible").select("entry"))

    with warehouse.work_table("rebuild_sources") as name:
        keys = _get_keys_as_of(tables, rebuilt_at)
        sources, high_water = write_with_high_water(
            keys, "entry", partial(write_eligible_keys, name)
        )
        copies = allocate_keys(sources, "entry", tables.profile.copies, high_water)
        record_rebuild(warehouse, build_lineage(copies, "entry"), rebuilt_at)


def update_history(
    tables: GameTables, warehouse: Warehouse, rebuilds: Iterable[datetime] | None
) -> list[datetime]:
    """Replay any unrecorded ``rebuilds`` and return all recorded rebuild times."""
    if rebuilds is None:
        rebuilds = () if warehouse.has(ITEMS) else DEFAULT_REBUILDS
    initialize_history(tables, warehouse)
    for rebuilt_at in sorted(
        set(rebuilds).difference(get_recorded_rebuilds(warehouse))
    ):
        _replay_rebuild(tables, warehouse, rebuilt_at)
    return get_recorded_rebuilds(warehouse)


def _with_current_keys(warehouse: Warehouse, latest_generation: int) -> DataFrame:
    history = read_history(warehouse, latest_generation)
    current = history.filter(F.col("generation") == latest_generation)
    return history.join(
        current.selectExpr(*_COPY_KEY, "new_entry AS current_key"), _COPY_KEY, "left"
    )


def lineage_history(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    *,
    rebuilds: Iterable[datetime] | None = None,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Record variant key assignments across a series of rebuilds and return the history.

    Generation 0 is initialized from the current lineage. Each unrecorded rebuild in ``rebuilds``
    allocates keys using the item state at that time, reconstructed from the change feed. Each row
    has its copy's ``previous_key``, and ``key_reused`` is true if an earlier generation assigned
    its key to a different copy.
    """
    tables = GameTables(spark, source, profile=profile)
    warehouse = Warehouse(spark, database)
    return read_history(warehouse, len(update_history(tables, warehouse, rebuilds)))


def resolve_drops_across_rebuilds(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    *,
    rebuilds: Iterable[datetime] | None = None,
    profile: VariantProfile = GEAR,
    rotation: RotationProfile = LOOT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Resolve each drop's variant using the lineage valid at drop time; write ``resolved_drops``.

    Any new ``rebuilds`` are added to the database's history first. ``current_key`` is the same
    copy's key in the latest generation, if any. It is the only column that a rebuild changes for
    earlier drops.
    """
    rotation.check_suits(profile)
    tables = GameTables(spark, source, profile=profile)
    warehouse = Warehouse(spark, database)
    output_cols = ["drop_id", "dropped_at", "player_id", "loot_table", "entry"]
    drops = tables.read(DROPS).select(*output_cols, "item")
    rebuild_times = update_history(tables, warehouse, rebuilds)
    rotated = rotate_as_of(
        drops.distinct(),
        _with_current_keys(warehouse, len(rebuild_times)),
        rotation,
        seed,
        "dropped_at",
        carry=["current_key"],
        skewed_like=drops,
    )
    generation = F.when(
        F.isnotnull("rotation_day"), get_epoch_index("dropped_at", rebuild_times)
    )
    output_cols += [
        "source_item",
        "rotation_day",
        "generation",
        "item",
        "copy_no",
        "current_key",
    ]
    resolved = rotated.withColumn("generation", generation).select(output_cols)
    return warehouse.replace(RESOLVED_DROPS, resolved)


def trace_held_items_across_rebuilds(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    *,
    rebuilds: Iterable[datetime] | None = None,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Resolve each held variant to its copy at acquisition time and report its current status.

    Use this to repair a game that was rebuilt without migrating players' items. ``fate`` is
    ``intact`` if the key still maps to that copy, ``moved`` if the copy was reassigned to
    ``current_key``, and ``retired`` otherwise. Items are excluded if their key was not a variant
    key when acquired, or if their acquisition time is unknown.
    """
    tables = GameTables(spark, source, profile=profile)
    warehouse = Warehouse(spark, database)
    held_items = tables.read(INSTANCES).select(
        "guid", "player_id", "item", "acquired_at"
    )
    rebuild_times = update_history(tables, warehouse, rebuilds)
    history = _with_current_keys(warehouse, len(rebuild_times)).withColumnRenamed(
        "new_entry", "item"
    )
    status_sql = "CASE WHEN current_key = item THEN 'intact' WHEN current_key != item THEN 'moved'"
    return (
        as_of_join(held_items, history, "item", "acquired_at")
        .filter("generation IS NOT NULL")
        .selectExpr(
            *held_items.columns,
            "generation",
            "entry AS source_entry",
            "value AS copy_no",
            "current_key",
            f"{status_sql} ELSE 'retired' END AS fate",
        )
    )
