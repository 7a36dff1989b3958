"""Rotation period arithmetic. Period 0 begins at the profile's start; each lasts one interval."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.functions.columns import quoted
from lootsmith.profiles import RotationProfile


def period_index(timestamp_col: str, start: datetime, interval: timedelta) -> Column:
    """Return the number of intervals since ``start``, rounded down (negative before ``start``).

    Uses wall-clock microseconds, so the result is exact at period boundaries and independent of
    the session time zone.
    """
    interval_us = interval // timedelta(microseconds=1)
    delta = f"CAST({quoted(timestamp_col)} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '{start.isoformat(' ')}'"
    elapsed_us = f"(({delta}) div INTERVAL '0.000001' SECOND)"
    return F.expr(
        f"int(({elapsed_us} - pmod({elapsed_us}, {interval_us}L)) div {interval_us}L)"
    )


def rotation_day(timestamp_col: str, rotation: RotationProfile) -> Column:
    """Return the rotation period containing each timestamp."""
    return period_index(timestamp_col, rotation.start, rotation.every)


def get_elapsed_periods(rotation: RotationProfile, now: datetime) -> range:
    """Return the rotation periods that have started as of ``now``."""
    return range((now - rotation.start) // rotation.every + 1)


def get_current_period(rotation: RotationProfile, now: datetime | None) -> int:
    """Return the period containing ``now``. Raise if it is None or before the rotation start."""
    if now is None or now < rotation.start:
        raise InvalidInput(
            f"a rotation needs a time from {rotation.start} on, not {now}"
        )
    return get_elapsed_periods(rotation, now)[-1]
