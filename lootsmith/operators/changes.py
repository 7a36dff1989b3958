"""Change data capture (CDC) operators that handle late, duplicate and out-of-order changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootsmith.functions.columns import quoted, update_columns
from lootsmith.operators.bloom import bypass_join
from lootsmith.operators.joins import lookup_join


@dataclass(frozen=True)
class ChangeFeed:
    """The key and metadata columns of a change feed. Comparisons on ``key`` are null-safe."""

    key: tuple[str, ...]
    time: str
    sequence: str
    kind: str

    @property
    def is_upsert(self) -> Column:
        """True unless the change type is exactly ``delete``."""
        return F.expr(f"{self.kind} IS DISTINCT FROM 'delete'")


ITEM_FEED = ChangeFeed(("entry",), "changed_at", "change_id", "change_kind")
LOOT_FEED = ChangeFeed(
    ("loot_table", "entry", "item", "reference"), "edited_at", "edit_id", "edit_kind"
)


def get_latest_changes(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the latest change for each key, by time and then by sequence number.

    Partial aggregation leaves one change per key in each task before the shuffle, regardless of how
    often a key changed.
    """
    value_cols = [name for name in changes.columns if name.lower() not in feed.key]
    payload = f"struct({', '.join(map(quoted, value_cols))})"
    latest = F.expr(f"max_by({payload}, struct({feed.time}, {feed.sequence})) AS _last")
    projection = [
        f"_last.{quoted(name)}" if name in value_cols else name
        for name in changes.columns
    ]
    return changes.groupBy(*feed.key).agg(latest).selectExpr(*projection)


def apply_changes(target: DataFrame, last: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Merge ``last``, the output of ``get_latest_changes``, into ``target``.

    An upsert replaces all rows for its key with exactly one row, and a delete removes them all.
    The feed's sequence column is null on unaffected rows.
    """
    unchanged = bypass_join(
        target, last.select(*feed.key), feed.key, "anti", null_safe=True
    )
    upserts = last.filter(feed.is_upsert).select(*target.columns, feed.sequence)
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def compute_change_diff(
    target: DataFrame, last: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Return the distinct rows that ``apply_changes`` would add or remove; empty for a no-op.

    Only rows whose key appears in ``last`` are compared.
    """
    before = lookup_join(
        target, last.select(*feed.key), feed.key, "semi", null_safe=True
    )
    return _symmetric_difference(
        before, last.filter(feed.is_upsert).select(*map(quoted, target.columns))
    )


def apply_patch(
    target: DataFrame,
    patch: DataFrame,
    key: str,
    columns: Sequence[str],
    where: str = "true",
) -> DataFrame:
    """Overwrite ``columns`` in the rows of ``target`` that match ``patch`` and satisfy ``where``.

    Nulls in the patch also overwrite. No rows are added or removed. Patch keys must be unique.
    """
    patch_structs = patch.select(key, F.struct(*map(quoted, columns)).alias("_patch"))
    condition = f"_patch IS NOT NULL AND ({where})"
    updates = {
        name: F.expr(f"IF({condition}, _patch.{quoted(name)}, {quoted(name)})")
        for name in columns
    }
    return update_columns(lookup_join(target, patch_structs, key), updates).drop(
        "_patch"
    )


def find_changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The distinct keys whose rows differ between two versions of a table, repeats counted."""
    return _symmetric_difference(before, after).select(key).distinct()


def _symmetric_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    signed = before.withColumn("_sign", F.lit(-1)).unionByName(
        after.withColumn("_sign", F.lit(1))
    )
    net_counts = signed.groupBy(after.columns).agg(F.sum("_sign").alias("_balance"))
    return net_counts.filter("_balance != 0").drop("_balance")
