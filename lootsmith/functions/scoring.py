"""Formulas that derive a weapon's probability of gaining an effect from its stats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lootsmith.functions.columns import quoted
from lootsmith.profiles import GEAR, EffectCurve, Effects


def midpoint_rate(low_col: str, high_col: str, period_ms_col: str) -> Column:
    """Return the range midpoint per second; null if the period is 0 or any operand is null."""
    midpoint = f"(double({quoted(low_col)}) + {quoted(high_col)}) / 2"
    return F.expr(f"try_divide({midpoint}, {quoted(period_ms_col)}) * 1000")


def damage_per_second(effects: Effects = GEAR.effects) -> Column:
    """Return an item's mean damage per second."""
    return midpoint_rate(effects.damage_low, effects.damage_high, effects.delay_ms)


def relative_threshold(metric: Column, group_max: Column, curve: EffectCurve) -> Column:
    """Return the raw probability of no effect, which falls as ``metric`` nears ``group_max``."""
    return curve.base - F.try_divide(metric, group_max * curve.pivot) * curve.slope


def fill_chance(relative_score: Column, curve: EffectCurve) -> Column:
    """Return the unrounded probability that an empty slot gains an effect, for a non-null score."""
    return 1 - cap_threshold(
        relative_threshold(relative_score, F.lit(1.0), curve), curve.cap
    )


def saturating_decimal(value: Column, precision: int = 4, scale: int = 4) -> Column:
    """Round to a decimal type, clamping values to its representable range."""
    max_value = (10**precision - 1) / 10**scale
    clamped = (
        F.when(value > max_value, max_value)
        .when(value < -max_value, -max_value)
        .otherwise(value)
    )
    return clamped.cast(f"decimal({precision},{scale})")


def cap_threshold(value: Column, cap: float) -> Column:
    """Clamp values to at most ``cap``. Unlike ``least``, this preserves nulls."""
    return F.when(value > cap, cap).otherwise(value)
