"""Random perturbations of row values. Each is a single projection with no shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootsmith.functions.columns import get_field, update_columns
from lootsmith.functions.draws import KeyedRandom
from lootsmith.profiles import Jitter, Sockets

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def add_uniform_draws(
    df: DataFrame, ranges: Mapping[str, range | tuple[float, float]], draws: KeyedRandom
) -> DataFrame:
    """Add independent uniform columns: integers for a ``range``, else floats in ``[low, high)``."""
    return df.withColumns(
        {
            name: (
                draws.integer(name, bounds.start, bounds.stop)
                if isinstance(bounds, range)
                else draws.uniform(name, *bounds)
            )
            for name, bounds in ranges.items()
        }
    )


def _factor_name(column: str) -> str:
    return f"{column}_factor"


def add_jitter_factors(df: DataFrame, jitter: Jitter, draws: KeyedRandom) -> DataFrame:
    """Add the factors that ``jitter_columns`` applies for these draws as ``<column>_factor``."""
    bounds = jitter.low, jitter.high
    return add_uniform_draws(
        df, {_factor_name(name): bounds for name in jitter.columns}, draws
    )


def jitter_columns(df: DataFrame, jitter: Jitter, draws: KeyedRandom) -> DataFrame:
    """Multiply each value by an independent random factor, leaving zeros and nulls unchanged.

    Integer columns are rounded to the nearest integer and clamped to the range of their type.
    """
    updates = {}
    for name in jitter.columns:
        value = F.col(name)
        scaled = value * draws.uniform(_factor_name(name), jitter.low, jitter.high)
        bits = _INTEGER_BITS.get(get_field(df, name).dataType.simpleString())
        if bits:
            limit = 2.0 ** (bits - 1)
            scaled = F.least(
                F.greatest(F.rint(scaled), F.lit(-limit)), F.lit(limit - 1)
            )
        updates[name] = F.when(value != 0, scaled).otherwise(value)
    return update_columns(df, updates)


def fill_empty_sockets(
    df: DataFrame, sockets: Sockets, draws: KeyedRandom
) -> DataFrame:
    """Randomly fill each zero, negative or null socket with its colour, using independent draws."""
    updates = {}
    for name, colour in sockets.colours.items():
        value = F.col(name)
        should_fill = draws.uniform(f"socket {name}") <= sockets.chance
        updates[name] = (
            F.when(value > 0, value).when(should_fill, colour).otherwise(value)
        )
    return update_columns(df, updates)
