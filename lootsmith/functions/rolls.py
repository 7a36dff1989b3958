"""Expressions that compare a rolled value with its original in the ``source_<name>`` column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lootsmith.functions.columns import quoted
from lootsmith.profiles import Jitter

ROUNDING_TOLERANCE = 0.51
"""Allowed deviation of a stored value from the exact range: 0.5 for rounding, plus a margin."""


def roll_factor(name: str) -> Column:
    """Return the ratio of a value to its source; null if either is null or the source is 0."""
    return F.expr(f"try_divide({quoted(name)}, {quoted(f'source_{name}')})")


def is_within_jitter(name: str, jitter: Jitter) -> Column:
    """Check whether the value is within its source's jitter range. Null only matches null."""
    value = quoted(name)
    source = quoted(f"source_{name}")
    bounds = f"{jitter.low!r}D * {source}, {jitter.high!r}D * {source}"
    range_sql = f"least({bounds}) - {ROUNDING_TOLERANCE}D AND greatest({bounds}) + {ROUNDING_TOLERANCE}D"
    return F.expr(f"coalesce({value} BETWEEN {range_sql}, {value} <=> {source})")


def inversion_chance(low: Column, high: Column, jitter: Jitter) -> Column:
    """Return the probability that a positive ``low`` exceeds ``high`` after independent jitter.

    The two factors are uniformly distributed over a square. The smaller value exceeds the larger
    one in a triangular region at one corner.
    """
    ratio = F.least(low, high) / F.greatest(low, high)
    side = ratio * jitter.high - jitter.low
    square_area = (jitter.high - jitter.low) ** 2
    inversion_prob = F.when(
        side > 0, side * side / (2 * ratio * square_area)
    ).otherwise(0.0)
    return F.when(low <= high, inversion_prob).otherwise(1 - inversion_prob)
