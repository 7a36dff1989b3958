"""Per-job access to the game's source and published tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lootsmith.errors import InvalidInput
from lootsmith.functions.columns import is_integer
from lootsmith.operators.lineage import exclude_variants
from lootsmith.operators.selection import union_all_by_name
from lootsmith.profiles import GEAR, VariantProfile
from lootsmith.schemas import (
    CATALOG,
    INSTANCES,
    LINEAGE,
    LIVE_LOOT,
    LOOT_BACKUPS,
    UNMIGRATED_INSTANCES,
    check_schema,
    declared_schema,
)
from lootsmith.session import run_concurrently
from lootsmith.sources.store import TableStore
from lootsmith.sources.tables import (
    empty_table,
    scan_table,
    table_exists,
    table_location,
)

AWAITS_REBUILD = "held_items_await_rebuild"
"""Store metadata key flagging that item instances already use the next generation's keys."""


def stack_loot(dfs_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Union several loot tables, labelling each row with its table's kind in ``loot_table``."""
    labelled_dfs = (
        df.selectExpr(f"'{kind}' AS loot_table", "*")
        for kind, df in dfs_by_kind.items()
    )
    return union_all_by_name(*labelled_dfs)


def unstack_loot(loot_df: DataFrame, kind: str) -> DataFrame:
    """Filter the union to one loot table. Spark prunes the scan of the other table."""
    return loot_df.filter(f"loot_table = '{kind}'").drop("loot_table")


class VariantTables:
    """The raw tables in ``source``, overlaid with the tables earlier jobs published to ``store``.

    ``source`` is read-only. Once a job has published a table, later jobs on the same store read
    that version, as they would in a database. ``profile`` specifies which table holds the items.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        store: str | None = None,
        profile: VariantProfile = GEAR,
    ) -> None:
        self._admit(profile)
        self.profile = profile
        self.spark = spark
        self.source = source
        self.store = TableStore(spark, store)
        self._raw: dict[str, DataFrame] = {}

    def _admit(self, profile: VariantProfile) -> None:
        """Profile validation hook. The base class supports any table with an integer key."""

    def _checked(self, df: DataFrame, name: str) -> DataFrame:
        if name != self.profile.table or self.profile.is_for_game_items:
            return check_schema(
                df, LINEAGE if name == self.profile.lineage_table else name
            )
        if not is_integer(df, self.profile.key):
            raise InvalidInput(f"{name}: the key {self.profile.key} must be an integer")
        return df

    def has(self, name: str) -> bool:
        """Return whether the table exists in the store or the source."""
        return self.store.has(name) or table_exists(
            self.spark, table_location(self.source, name)
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table and validate its schema."""
        if self.store.has(name):
            return self._checked(self.store.read(name), name)
        return self._read_raw(name)

    def ensure_published(self, name: str) -> None:
        """Copy a table from the source into the store, unless it is already there."""
        if not self.store.has(name):
            self.store.replace(name, self._read_raw(name))

    def _read_raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            raw_df = scan_table(self.spark, table_location(self.source, name))
            self._raw[name] = self._checked(raw_df, name)
        return self._raw[name]

    @property
    def items(self) -> DataFrame:
        """The item table: originals and stored variants."""
        return self.read(self.profile.table)

    @property
    def lineage(self) -> DataFrame:
        """The variant lineage table, or an empty DataFrame before the first run creates it."""
        if self.has(self.profile.lineage_table):
            return self.read(self.profile.lineage_table)
        return empty_table(self.spark, declared_schema(LINEAGE))

    @property
    def originals(self) -> DataFrame:
        """The items that are not variants."""
        return exclude_variants(self.items, self.lineage, self.profile.key)

    @property
    def catalog(self) -> DataFrame:
        """The effect catalogue."""
        return self.read(CATALOG)


class GameTables(VariantTables):
    """The item table plus the loot tables and item instances that reference it."""

    def _admit(self, profile: VariantProfile) -> None:
        if not profile.is_for_game_items:
            raise InvalidInput(
                f"this job is for the game's items by entry, not {profile.table} by {profile.key}"
            )

    @property
    def instances(self) -> DataFrame:
        """The item instances with current-generation keys, even if migrated ahead of a rebuild."""
        if self.store.mark(AWAITS_REBUILD):
            return self.store.read(UNMIGRATED_INSTANCES)
        return self.read(INSTANCES)

    def backup(self, kind: str) -> DataFrame:
        """Read a pre-rotation loot table from its backup, falling back to the source table."""
        if self.has(LOOT_BACKUPS[kind]):
            return self.read(LOOT_BACKUPS[kind])
        return self._read_raw(LIVE_LOOT[kind])

    @property
    def loot(self) -> DataFrame:
        """The union of both pre-rotation loot tables, with a ``loot_table`` column."""
        return stack_loot({kind: self.backup(kind) for kind in LOOT_BACKUPS})

    def rewrite_loot(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` to both live loot tables and their backups, and publish the results.

        A backup that reads the same files as its live table is linked to the new files, not copied.
        """

        def rewrite_table(kind: str) -> None:
            live_df = self.read(LIVE_LOOT[kind])
            backup_df = self.backup(kind)
            self.store.replace(LIVE_LOOT[kind], transform(live_df))
            if backup_df.schema == live_df.schema and backup_df.sameSemantics(live_df):
                self.store.link(LOOT_BACKUPS[kind], LIVE_LOOT[kind])
            else:
                self.store.replace(LOOT_BACKUPS[kind], transform(backup_df))

        with self.store.release():
            run_concurrently(
                self.spark, *(partial(rewrite_table, kind) for kind in LIVE_LOOT)
            )
