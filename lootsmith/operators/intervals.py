"""Point-in-time (as-of) joins between facts and versioned rows.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null is unbounded.
The start and end timestamps of all versions divide time into numbered epochs. Both sides find their
epoch by binary search, which turns the range join into an equi-join. Each fact is thus compared to
one version however long its key's history is, and hot keys can be salted as in any other join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.functions.columns import count_thresholds_reached
from lootsmith.operators.bloom import bypass_join

VALIDITY_COLUMNS = ("valid_from", "valid_to")

MAX_BOUNDARIES = 100_000
"""Maximum distinct validity boundaries. Versions must change in batches, such as at a rebuild."""

_EPOCH = "_epoch"


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, which is independent of the session time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def get_epoch_index(time_col: str, boundaries: Sequence[datetime]) -> Column:
    """Count the ascending ``boundaries`` at or before ``time_col``; null for a null timestamp."""
    ts = F.col(time_col).cast("timestamp_ntz")
    return F.when(
        ts.isNotNull(), count_thresholds_reached(ts, boundaries, "timestamp_ntz")
    )


def _collect_boundaries(versions: DataFrame) -> list[datetime]:
    endpoints = F.explode(
        F.array_compact(F.array(*VALIDITY_COLUMNS).cast("array<timestamp_ntz>"))
    )
    boundaries = sorted(
        row[0] for row in versions.select(endpoints).distinct().take(MAX_BOUNDARIES + 1)
    )
    if len(boundaries) > MAX_BOUNDARIES:
        raise InvalidInput(
            f"the versions change at more than {MAX_BOUNDARIES} different moments"
        )
    return boundaries


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    on: str,
    time_col: str,
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Left join each fact to the version of its integer key ``on`` that was valid at ``time_col``.

    The version columns are null if the key or timestamp is null, or if no version was valid then.
    If a key's versions overlap, the fact appears once per matching version.
    """
    boundaries = _collect_boundaries(versions)
    first = F.zeroifnull(get_epoch_index("valid_from", boundaries))
    last = F.coalesce(
        get_epoch_index("valid_to", boundaries) - 1, F.lit(len(boundaries))
    )
    epoch_versions = versions.withColumn(
        _EPOCH, F.explode(F.when(first <= last, F.sequence(first, last)))
    )
    epoch_facts, sample_source = (
        df.withColumn(_EPOCH, get_epoch_index(time_col, boundaries))
        for df in (facts, facts if skewed_like is None else skewed_like)
    )
    return bypass_join(
        epoch_facts, epoch_versions, [on, _EPOCH], skewed_like=sample_source
    ).drop(_EPOCH)
