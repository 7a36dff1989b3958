"""Remap foreign keys to randomly selected variants.

Each pass tries a key's candidates in copy number order, accepting each with probability
``1 / (copies - 1)``; later passes retry the rows that were not remapped. Together, the passes form
one sequence of independent trials, so a single geometric draw gives the first success, and from it
the candidate and the pass. Any number of passes therefore costs one join, with one match per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootsmith.functions.columns import is_integer, update_columns
from lootsmith.functions.draws import KeyedRandom
from lootsmith.functions.periods import rotation_day
from lootsmith.operators.bloom import bypass_join
from lootsmith.operators.intervals import VALIDITY_COLUMNS, as_of_join
from lootsmith.profiles import RotationProfile
from lootsmith.session import materialize_if_large, write_scratch

CANDIDATE_COLUMNS = ("_copies", "_keys")


def is_drawable(rotation: RotationProfile, copy_number: str = "value") -> Column:
    """Return a predicate for the copies that a rotation can select, which excludes copy 0."""
    return F.expr(f"{copy_number} BETWEEN 1 AND {rotation.copies - 1}")


def get_rotating_keys(lineage: DataFrame, rotation: RotationProfile) -> DataFrame:
    """Return each foreign key value that has drawable variants, with their count ``n_variants``."""
    counts = lineage.filter(is_drawable(rotation)).groupBy("entry").count()
    return counts.toDF(rotation.foreign_key, "n_variants")


def filter_rotating(
    facts: DataFrame, lineage: DataFrame, rotation: RotationProfile
) -> DataFrame:
    """Return the rows whose foreign key has drawable variants."""
    keys = materialize_if_large(get_rotating_keys(lineage, rotation).drop("n_variants"))
    return bypass_join(facts, keys, rotation.foreign_key, "semi")


def filter_remappable(
    facts: DataFrame, lineage: DataFrame, foreign_key: str
) -> DataFrame:
    """Return the rows whose foreign key has at least one variant."""
    source_keys = materialize_if_large(
        lineage.select("entry").distinct().toDF(foreign_key)
    )
    return bypass_join(facts, source_keys, foreign_key, "semi")


def build_rotation_candidates(
    lineage: DataFrame,
    rotation: RotationProfile,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build one row per foreign key value with its drawable variants, at most one per copy number.

    The ``by`` columns are extra grouping keys that distinguish multiple lineages. Each ``carry``
    column is collected into its own array.
    """
    fields = ["value", "new_entry", *carry]
    return (
        lineage.filter(is_drawable(rotation))
        .groupBy("entry", *by)
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("listed"))
        .select("entry", *by, *(F.col("listed")[name] for name in fields))
        .toDF(rotation.foreign_key, *by, *CANDIDATE_COLUMNS, *carry)
    )


def _draw_failures_before_success(
    rotation: RotationProfile, draws: KeyedRandom
) -> Column:
    if rotation.copies == 2:
        return F.lit(0)
    log_failure_prob = math.log1p(-1 / (rotation.copies - 1))
    return F.floor(F.log1p(-draws.uniform("rotation")) / log_failure_prob)


def draw_candidate(
    joined: DataFrame, rotation: RotationProfile, seed: int, period: int | Column | None
) -> DataFrame:
    """Apply the ``remap_with_retries`` draw to rows joined to ``build_rotation_candidates`` output.

    ``CANDIDATE_COLUMNS`` are retained so that one join can be reused for several periods.
    """
    key = rotation.foreign_key
    non_integer_keys = [
        name for name in rotation.row_key if not is_integer(joined, name)
    ]
    draws = KeyedRandom(
        seed, (*rotation.row_key, key, "_period"), verbatim=non_integer_keys
    )
    trial = _draw_failures_before_success(rotation, draws)
    with_trial = joined.withColumn("_period", F.lit(period).cast("int")).withColumn(
        "_trial", F.when(F.expr("_keys IS NOT NULL AND _period IS NOT NULL"), trial)
    )
    within_limit = (
        "true"
        if rotation.passes is None
        else f"_trial < {rotation.passes}L * size(_keys)"
    )
    selected_index = f"IF({within_limit}, _trial % size(_keys), NULL)"
    traced = with_trial.withColumns(
        {
            rotation.source_column: F.col(key),
            "copy_no": F.expr(f"int(_copies[{selected_index}])"),
            "pass_no": F.expr(
                f"IF({within_limit}, int(_trial div size(_keys) + 1), NULL)"
            ),
        }
    )
    remapped = update_columns(
        traced, {key: F.coalesce(F.expr(f"_keys[{selected_index}]"), key)}
    )
    return remapped.drop("_period", "_trial")


def remap_with_retries(
    facts: DataFrame,
    lineage: DataFrame,
    rotation: RotationProfile,
    seed: int,
    period: int | Column = 0,
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Remap each foreign key to a random variant, retrying up to the profile's number of passes.

    Keeps every row and adds the profile's source column, ``copy_no`` and ``pass_no``. The last two
    are null if the key is unchanged: it has no variants, every pass failed, or the period is null.
    Rows whose key has no variants skip the shuffle whenever ``bypass_join`` can identify them.
    """
    candidates = build_rotation_candidates(lineage, rotation)
    joined = bypass_join(
        facts, candidates, rotation.foreign_key, skewed_like=skewed_like
    )
    return draw_candidate(joined, rotation, seed, period).drop(*CANDIDATE_COLUMNS)


def remap_once(
    facts: DataFrame,
    lineage: DataFrame,
    rotation: RotationProfile,
    seed: int,
    period: int = 0,
) -> DataFrame:
    """Remap foreign keys in a single pass. With 50 copies, about 64% are remapped."""
    return remap_with_retries(facts, lineage, replace(rotation, passes=1), seed, period)


def get_rotation_period(time_column: str, rotation: RotationProfile) -> Column:
    """Return a timestamp's rotation period, or null if it is null or before the first rotation."""
    day = rotation_day(time_column, rotation)
    return F.when(day >= 0, day)


def rotate_by_period(
    facts: DataFrame,
    lineage: DataFrame,
    rotation: RotationProfile,
    seed: int,
    time_column: str,
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``rotation_day`` and remap each row to the variant active at its ``time_column``.

    This is stateless, so ``facts`` may be a streaming DataFrame. For timestamps before the last
    rebuild, use ``rotate_as_of``.
    """
    with_period = facts.withColumn(
        "rotation_day", get_rotation_period(time_column, rotation)
    )
    day = F.col("rotation_day")
    return remap_with_retries(
        with_period, lineage, rotation, seed, day, skewed_like=skewed_like
    )


def rotate_as_of(
    facts: DataFrame,
    history: DataFrame,
    rotation: RotationProfile,
    seed: int,
    time_column: str,
    *,
    carry: Sequence[str] = (),
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Remap like ``rotate_by_period``, using the lineage valid at each row's ``time_column``.

    ``history`` holds lineage rows with ``valid_from`` and ``valid_to``, shared by all copies of a
    source. Its ``carry`` columns are taken from the selected variant without another join.
    """
    candidates = write_scratch(
        build_rotation_candidates(history, rotation, VALIDITY_COLUMNS, carry)
    )
    return draw_as_of(
        facts,
        candidates,
        rotation,
        seed,
        time_column,
        carry=carry,
        skewed_like=skewed_like,
    )


def draw_as_of(
    facts: DataFrame,
    candidates: DataFrame,
    rotation: RotationProfile,
    seed: int,
    time_column: str,
    *,
    carry: Sequence[str] = (),
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Remap like ``rotate_as_of``, using precomputed candidates that can be reused across batches.

    ``candidates`` is the output of ``build_rotation_candidates`` grouped by validity interval.
    """
    with_period = facts.withColumn(
        "rotation_day", get_rotation_period(time_column, rotation)
    )
    joined = as_of_join(
        with_period,
        candidates,
        rotation.foreign_key,
        time_column,
        skewed_like=skewed_like,
    )
    remapped = draw_candidate(joined, rotation, seed, F.col("rotation_day"))
    selected_index = F.expr("int(array_position(_copies, copy_no)) - 1")
    enriched = remapped.withColumns(
        {name: F.get(name, selected_index) for name in carry}
    )
    return enriched.drop(*CANDIDATE_COLUMNS, *VALIDITY_COLUMNS)
