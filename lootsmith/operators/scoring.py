"""Score rows relative to their group's maximum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootsmith.functions.scoring import (
    cap_threshold,
    damage_per_second,
    relative_threshold,
    saturating_decimal,
)
from lootsmith.operators.joins import lookup_scalar
from lootsmith.profiles import Effects

GROUP_MAX = "_group_max"
THRESHOLD = "_threshold"


def compute_group_max(df: DataFrame, by: str, metric: Column) -> DataFrame:
    """Compute the maximum non-null ``metric`` of each group as ``GROUP_MAX``."""
    return df.groupBy(by).agg(F.max(metric).alias(GROUP_MAX))


def attach_group_max(
    df: DataFrame, by: str, metric: Column, peers: DataFrame
) -> DataFrame:
    """Add ``GROUP_MAX``, the maximum ``metric`` among the ``peers`` in each row's group.

    Uses a lookup because a window function would move an entire group to one partition. Rows with
    a null group key get null.
    """
    maxima = compute_group_max(peers, by, metric)
    return lookup_scalar(df, maxima, by, GROUP_MAX, {GROUP_MAX: F.col(by)})


def is_effect_eligible(effects: Effects) -> Column:
    """Return a predicate for rows the effects stage may change: weapons with a non-null group."""
    return F.expr(effects.applies_to) & F.isnotnull(effects.group)


def attach_thresholds(df: DataFrame, effects: Effects, peers: DataFrame) -> DataFrame:
    """Add ``GROUP_MAX`` and ``THRESHOLD``, the probability that an empty slot stays empty.

    The maximum covers all peers, including non-weapons. The threshold is null where the relative
    score is undefined or the row is not eligible for effects.
    """
    dps = damage_per_second(effects)
    raw_threshold = relative_threshold(dps, F.col(GROUP_MAX), effects.curve)
    capped_threshold = saturating_decimal(
        cap_threshold(raw_threshold, effects.curve.cap)
    )
    with_max = attach_group_max(df, effects.group, dps, peers)
    return with_max.withColumn(
        THRESHOLD, F.when(is_effect_eligible(effects), capped_threshold)
    )


def score_weapons(df: DataFrame, effects: Effects, peers: DataFrame) -> DataFrame:
    """Return the weapons with a valid ``standing``: their DPS divided by the maximum peer DPS."""
    dps = damage_per_second(effects)
    weapons = df.filter(is_effect_eligible(effects) & (dps >= 0))
    with_max = attach_group_max(weapons, effects.group, dps, peers).filter(
        f"{GROUP_MAX} > 0"
    )
    return with_max.withColumn("standing", F.try_divide(dps, GROUP_MAX))
