"""Operators that expand rows into variants and assign them surrogate keys.

Between ``allocate_keys`` and ``promote_key`` a variant still has its source's key, with its variant
index in ``COPY`` and its new key in ``NEW_KEY``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lootsmith.functions.columns import quoted, update_columns
from lootsmith.operators.ranking import number_rows

COPY = "_copy"
NEW_KEY = "_new_key"

_PADDING = "_padding"


def variant_sequence(copies: int) -> Column:
    """Return the variant indices ``0..copies-1`` as an array."""
    return F.sequence(F.lit(0), F.lit(copies - 1), F.lit(1))


def expand_variants(df: DataFrame, key: str, copies: int) -> DataFrame:
    """Explode each row with a non-null key into one row per variant index, without a shuffle."""
    return df.filter(F.isnotnull(key)).withColumn(
        COPY, F.explode(variant_sequence(copies))
    )


def get_high_water_mark(df: DataFrame, key: str) -> int:
    """Return the largest key in use, or 0 for an empty table."""
    return df.agg(F.max(key)).first()[0] or 0


def write_with_high_water(
    df: DataFrame, key: str, write_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Return ``write_fn(df)`` and the high-water mark of ``key``, observed during the write.

    ``write_fn`` must evaluate its input once, without a shuffle; it may filter the rows. A retried
    task reports its rows again, which does not affect the maximum.
    """
    # Spark optimizes away a plan that it knows is empty, along with its observation. A dummy row,
    # dropped after it is observed, prevents this.
    padded = df.unionByName(df.sparkSession.range(0, 1, 1, 1).toDF(_PADDING), True)
    observation = Observation()
    observed = padded.observe(observation, F.max(key).alias("high_water"))
    written = write_fn(observed.filter(F.isnull(_PADDING)).drop(_PADDING))
    return written, observation.get["high_water"] or 0


def first_free_key(high_water: int) -> int:
    """Return the first variant key, leaving one unused key between variants and other rows."""
    return high_water + 2


def assign_base_keys(
    sources: DataFrame, key: str, high_water: int, keys_df: DataFrame | None = None
) -> tuple[DataFrame, int]:
    """Return the sources with the key of variant 0 in ``NEW_KEY``, and the stride per variant."""
    numbered, stride = number_rows(
        sources.filter(F.isnotnull(key)), key, NEW_KEY, keys_df
    )
    return (
        numbered.withColumn(NEW_KEY, F.col(NEW_KEY) + (first_free_key(high_water) - 1)),
        stride,
    )


def allocate_keys(
    sources: DataFrame,
    key: str,
    copies: int,
    high_water: int,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Expand sources into variants with contiguous new keys, ordered by variant index, then source key.

    Only the sources are ranked and shuffled; variant keys are computed from each source's base key.
    If ``keys_df`` provides the sources' non-null keys, the ranking is planned from it alone.
    """
    numbered, stride = assign_base_keys(sources, key, high_water, keys_df)
    expanded = expand_variants(numbered, key, copies)
    return expanded.withColumn(NEW_KEY, F.expr(f"{NEW_KEY} + {COPY} * {stride}L"))


def build_lineage(copies: DataFrame, key: str) -> DataFrame:
    """Map each variant's key (``new_entry``) to its source key (``entry``) and index (``value``)."""
    return copies.selectExpr(
        f"{NEW_KEY} AS new_entry", f"bigint({quoted(key)}) AS entry", f"{COPY} AS value"
    )


def promote_key(copies: DataFrame, key: str) -> DataFrame:
    """Replace each variant's source key with its new key, restoring the source table's schema."""
    return update_columns(copies, {key: F.col(NEW_KEY)}).drop(NEW_KEY, COPY)
