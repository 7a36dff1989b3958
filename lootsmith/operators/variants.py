"""Generate variants of any table with an integer key, as configured by a profile."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.functions.draws import KeyedRandom
from lootsmith.operators.effects import assign_effects
from lootsmith.operators.expansion import (
    COPY,
    allocate_keys,
    get_high_water_mark,
    build_lineage,
    promote_key,
)
from lootsmith.operators.perturbation import fill_empty_sockets, jitter_columns
from lootsmith.operators.scoring import is_effect_eligible
from lootsmith.operators.selection import (
    filter_eligible,
    is_eligible,
    split_by_class,
    union_all_by_name,
)
from lootsmith.profiles import VariantProfile
from lootsmith.session import cached, materialize


class Generation(NamedTuple):
    """Generated variants, in the schema of their source table, and their lineage."""

    variants: DataFrame
    lineage: DataFrame


def _flag_eligible_keys(originals: DataFrame, profile: VariantProfile) -> DataFrame:
    eligible = F.coalesce(is_eligible(profile.rule), F.lit(False))
    return originals.select(profile.key, eligible.alias("eligible"))


def compute_eligibility_by_key(
    originals: DataFrame, profile: VariantProfile
) -> DataFrame:
    """Materialize every key with its ``eligible`` flag, which is all that key allocation needs."""
    return materialize(_flag_eligible_keys(originals, profile))


def copy_eligible(
    originals: DataFrame, profile: VariantProfile, high_water: int | None = None
) -> DataFrame:
    """Create unmodified copies of the eligible rows, with new keys above those in ``originals``.

    A single scan of ``originals`` provides the maximum key and the range boundaries and counts for
    ranking. If the ``high_water`` mark is already known, the scan can skip ineligible rows.
    """
    sources = filter_eligible(originals, profile.rule)
    key = profile.key
    rows_to_scan = originals if high_water is None else sources
    with cached(
        _flag_eligible_keys(rows_to_scan, profile).filter(F.isnotnull(key))
    ) as keys:
        if high_water is None:
            high_water = get_high_water_mark(keys, key)
        return allocate_keys(
            sources, key, profile.copies, high_water, keys.filter("eligible")
        )


def make_copy_draws(profile: VariantProfile, seed: int) -> KeyedRandom:
    """Create the random draws for a generation. They are keyed by source key and copy number, not
    the new key, so rolling a subset of the copies gives the same values as a full run.
    """
    return KeyedRandom(seed, (profile.key, COPY))


def roll_variants(
    copies: DataFrame,
    profile: VariantProfile,
    seed: int,
    catalog: DataFrame | None = None,
    stored_peers: DataFrame | None = None,
) -> DataFrame:
    """Turn keyed copies into variants: jitter values, fill sockets, then assign effects.

    Effect probabilities are relative to the other new variants and to ``stored_peers``.
    """
    draws = make_copy_draws(profile, seed)
    jittered = jitter_columns(copies, profile.jitter, draws)
    variants = fill_empty_sockets(jittered, profile.sockets, draws)
    if profile.effects:
        if catalog is None:
            raise InvalidInput("a profile with effects needs an effect catalogue")
        peer_dfs = [jittered] if stored_peers is None else [jittered, stored_peers]
        peers = union_all_by_name(
            *(df.select(profile.effects.scoring_columns) for df in peer_dfs)
        )
        # Most variants are armor, so split them off to skip the expensive effects stage.
        is_weapon = F.coalesce(is_effect_eligible(profile.effects), F.lit(False))
        weapons, others = split_by_class(
            variants.withColumn("_weapon", is_weapon), "_weapon", True
        )
        weapons = assign_effects(weapons, catalog, profile.effects, draws, peers)
        variants = union_all_by_name(weapons, others).drop("_weapon")
    return promote_key(variants, profile.key)


def make_variants(
    originals: DataFrame,
    profile: VariantProfile,
    seed: int,
    catalog: DataFrame | None = None,
    *,
    trace: bool = False,
    high_water: int | None = None,
) -> Generation:
    """Generate variants of every eligible row in ``originals``, whose keys must be unique.

    If ``trace`` is set, each variant also includes its ``source_key`` and ``copy_no``.
    """
    copies = copy_eligible(originals, profile, high_water)
    if trace:
        copies = copies.withColumns(
            {"source_key": F.col(profile.key), "copy_no": F.col(COPY)}
        )
    variants = roll_variants(copies, profile, seed, catalog)
    return Generation(variants, build_lineage(copies, profile.key))
