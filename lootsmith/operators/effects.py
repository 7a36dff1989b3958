"""Operators that fill empty effect slots from a catalog of ``(spell_id, power)`` rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.functions.columns import array_literal, quoted, update_columns
from lootsmith.functions.draws import KeyedRandom
from lootsmith.operators.joins import (
    INLINE_ROWS,
    lookup_join,
    lookup_scalar,
    require_unique,
)
from lootsmith.operators.ranking import number_rows
from lootsmith.operators.scoring import (
    GROUP_MAX,
    THRESHOLD,
    attach_thresholds,
    is_effect_eligible,
)
from lootsmith.profiles import Effects


def _slot_column_names(prefix: str, effects: Effects) -> list[str]:
    return [f"{prefix}_{number}" for number in range(1, len(effects.slots) + 1)]


def check_catalog(catalog: DataFrame) -> None:
    """Raise if the catalog is empty or has a duplicate or null ``spell_id``."""
    if catalog.isEmpty():
        raise InvalidInput("the effect catalogue is empty")
    require_unique(catalog, "spell_id", "the effect catalogue")


def add_bernoulli_flags(
    df: DataFrame, threshold: Column, flag_cols: Sequence[str], rng: KeyedRandom
) -> DataFrame:
    """Add independent 0/1 flags, set to 1 where a uniform draw exceeds a non-null ``threshold``."""
    return df.withColumns(
        {
            name: F.when(threshold < rng.uniform(name), 1).otherwise(0)
            for name in flag_cols
        }
    )


def attach_flags(df: DataFrame, flags_df: DataFrame, key: str) -> DataFrame:
    """Inner join externally supplied flags, such as a designer's, dropping unmatched rows."""
    require_unique(flags_df, key, "the flag table")
    return lookup_join(df, flags_df, key, "inner")


def add_random_picks(
    df: DataFrame,
    catalog: DataFrame,
    value_col: str,
    pick_cols: Sequence[str],
    rng: KeyedRandom,
) -> DataFrame:
    """Add ``pick_cols``, each sampled independently and uniformly from a numeric catalog column."""
    choices = catalog.select(value_col).dropna()
    values = sorted(row[0] for row in choices.take(INLINE_ROWS + 1))
    if not values:
        raise InvalidInput(f"there is no {value_col} to pick from")
    if len(values) > INLINE_ROWS:
        numbered, num_choices = number_rows(choices, value_col, "_position")
        positions = {name: rng.integer(name, 1, num_choices + 1) for name in pick_cols}
        return lookup_scalar(df, numbered, "_position", value_col, positions)
    value_array = array_literal(values, choices.dtypes[0][1])
    return df.withColumns(
        {name: value_array[rng.integer(name, 0, len(values))] for name in pick_cols}
    )


def fill_effect_slots(
    df: DataFrame,
    catalog: DataFrame,
    effects: Effects,
    flag_cols: Sequence[str],
    rng: KeyedRandom,
) -> DataFrame:
    """Assign a random effect and the placeholder rate to each flagged slot whose effect is 0."""
    pick_cols = _slot_column_names("_pick", effects)
    updates = {}
    for slot, flag_col, pick_col in zip(
        effects.slots, flag_cols, pick_cols, strict=True
    ):
        should_fill = F.expr(f"{quoted(slot.effect)} = 0 AND {quoted(flag_col)} = 1")
        fill_values = (
            F.col(pick_col),
            effects.trigger,
            effects.placeholder_rate,
            effects.cooldown,
        )
        for column, value in zip(slot, fill_values):
            updates[column] = F.when(should_fill, value).otherwise(F.col(column))
    return update_columns(
        add_random_picks(df, catalog, "spell_id", pick_cols, rng), updates
    ).drop(*pick_cols)


def resolve_sentinel_rate(
    df: DataFrame, catalog: DataFrame, effects: Effects, rng: KeyedRandom
) -> DataFrame:
    """Replace placeholder rates on weapons with a uniform draw divided by the effect's power.

    The rate becomes null if the effect is missing from the catalog or has power 0.
    """
    power_cols = dict(zip(_slot_column_names("_power", effects), effects.slots))
    lookup_keys = {
        power_col: F.col(slot.effect) for power_col, slot in power_cols.items()
    }
    is_eligible = is_effect_eligible(effects)
    updates = {}
    for power_col, slot in power_cols.items():
        rate = F.col(slot.rate)
        base_rate = rng.uniform(
            f"rate {slot.rate}", effects.rate_low, effects.rate_high
        )
        needs_rate = is_eligible & (rate == effects.placeholder_rate)
        updates[slot.rate] = F.when(
            needs_rate, F.try_divide(base_rate, power_col)
        ).otherwise(rate)
    with_powers = lookup_scalar(df, catalog, "spell_id", "power", lookup_keys)
    return update_columns(with_powers, updates).drop(*power_cols)


def flag_columns(effects: Effects) -> list[str]:
    """Return the names of the flag columns that ``flag_slots`` adds, one per slot."""
    return _slot_column_names("_flag", effects)


def flag_slots(
    df: DataFrame, effects: Effects, rng: KeyedRandom, peers: DataFrame
) -> DataFrame:
    """Add ``THRESHOLD`` and the ``flag_columns``, which mark the slots to fill if empty.

    The closer a weapon is to the best of its ``peers``, the more likely each flag is to be set.
    """
    scored = attach_thresholds(df, effects, peers).drop(GROUP_MAX)
    # Cast once per row to avoid a slow decimal-to-double conversion for each flag.
    scored = scored.withColumn("_bar", F.col(THRESHOLD).cast("double"))
    return add_bernoulli_flags(scored, F.col("_bar"), flag_columns(effects), rng).drop(
        "_bar"
    )


def assign_effects(
    df: DataFrame,
    catalog: DataFrame,
    effects: Effects,
    rng: KeyedRandom,
    peers: DataFrame,
) -> DataFrame:
    """Run the full effects stage: flag slots, fill the empty ones and assign their rates.

    Occupied slots keep their effect, and non-weapon rows pass through unchanged.
    """
    flag_cols = flag_columns(effects)
    flagged = flag_slots(df, effects, rng, peers)
    filled = fill_effect_slots(flagged, catalog, effects, flag_cols, rng)
    return resolve_sentinel_rate(
        filled.drop(THRESHOLD, *flag_cols), catalog, effects, rng
    )


def unpivot_slots(df: DataFrame, effects: Effects, *id_cols: str) -> DataFrame:
    """Return one row per slot: ``id_cols``, ``slot, spell_id, spell_trigger, rate, cooldown``."""
    stack_args = ", ".join(
        f"{number}, {', '.join(map(quoted, slot))}"
        for number, slot in enumerate(effects.slots, 1)
    )
    aliases = "slot, spell_id, spell_trigger, rate, cooldown"
    return df.selectExpr(
        *map(quoted, id_cols),
        f"stack({len(effects.slots)}, {stack_args}) AS ({aliases})",
    )
