"""Unit tests for the variant generation operators, using hand-computed expected values."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.functions.draws import KeyedRandom
from lootsmith.operators import (
    changes,
    effects,
    expansion,
    lineage,
    perturbation,
    scoring,
    selection,
)
from lootsmith.profiles import GEAR, Jitter, NameFilter
from lootsmith.schemas import CATALOG, ITEMS, LINEAGE
from tests.by_hand import SLOT_FIELDS
from tests.helpers import to_dataframe, assert_binomial, assert_same_rows, collect_rows
from tests.worlds import item, make_row, make_weapon


@dataclass(frozen=True)
class ConstantDraws(KeyedRandom):
    """KeyedRandom stub whose uniform draws return ``luck`` scaled to the requested range."""

    luck: float

    def uniform(self, purpose, low=0.0, high=1.0):
        return F.lit(low + self.luck * (high - low))


def make_constant_draws(value: float) -> KeyedRandom:
    return ConstantDraws(0, (), value)


def column(df, name: str) -> list:
    return [row[name] for row in collect_rows(df)]


@pytest.fixture
def catalog(spark):
    return to_dataframe(
        spark,
        CATALOG,
        [make_row(CATALOG, 8, "Gale", 0), make_row(CATALOG, 7, "Spark", 2)],
    )


def test_eligibility(spark):
    cases = [
        ({}, True),
        ({"class": 0}, False),
        ({"class": 2, "dmg_min1": 5.0}, False),
        ({"class": 2, "dmg_min1": 5.5}, True),
        ({"quality": 3, "itemlevel": 115}, True),
        ({"quality": 3, "itemlevel": 116}, False),
        ({"quality": 2, "itemlevel": 199}, False),
        ({"quality": None, "itemlevel": 200}, True),
        ({"itemlevel": None}, True),
        ({"bonding": 2}, False),
        ({"requiredlevel": 80}, False),
        ({"bonding": 2, "requiredlevel": 80, "itemlevel": 200}, True),
        ({"name": "Old GLADIATOR Helm"}, False),
        ({"name": "Axe of the High Warlords"}, False),
        ({"name": "grand marshal's Aegis"}, False),
        ({"name": "Grand  Marshal"}, True),
        ({"name": "Chancellor's Helm"}, False),
        ({"name": "Lost Chancellor's Helm"}, True),
        ({"name": ""}, True),
        ({"name": None}, False),
        ({"requiredreputationfaction": 900}, False),
    ]
    items = to_dataframe(
        spark, ITEMS, [item(n) | overrides for n, (overrides, _) in enumerate(cases)]
    )
    eligible_keys = column(selection.filter_eligible(items, GEAR.rule), "entry")
    assert eligible_keys == [n for n, (_, eligible) in enumerate(cases) if eligible]


def test_name_patterns_treat_wildcards_as_literals(spark):
    names = ["100% Wool", "100 Wool", "a_b", "axb"]
    names_df = spark.createDataFrame([(name,) for name in names], "name string")
    patterns = NameFilter("name", contains=("0%",), starts_with=("A_",))
    assert column(selection.exclude_name_patterns(names_df, patterns), "name") == [
        "100 Wool",
        "axb",
    ]


def test_split_by_class_drops_rows_with_null_class(spark):
    rows = [make_weapon(1), item(2), item(2), item(3, item_class=None)]
    weapons, non_weapons = selection.split_by_class(
        to_dataframe(spark, ITEMS, rows), "class", 2
    )
    assert column(weapons, "entry") == [1]
    reordered = non_weapons.select(non_weapons.columns[::-1])
    assert_same_rows(selection.union_all_by_name(weapons, reordered), rows[:3])


def test_allocates_sequential_keys_ordered_by_copy_then_source(spark):
    sources = spark.createDataFrame(
        [("b", 7), ("a", 3), ("keyless", None)], "name string, id long"
    )
    copies = expansion.allocate_keys(sources, "id", copies=2, high_water=10)
    expected_lineage = [(12, 3, 0), (13, 7, 0), (14, 3, 1), (15, 7, 1)]
    assert sorted(expansion.build_lineage(copies, "id").collect()) == expected_lineage
    expected_promoted = [("a", 12), ("a", 14), ("b", 13), ("b", 15)]
    assert sorted(expansion.promote_key(copies, "id").collect()) == expected_promoted
    assert expansion.get_high_water_mark(sources, "id") == 7


@pytest.mark.parametrize(
    ("luck", "before", "after"),
    [
        (0.5, [100, -20, 0, None], [105, -21, 0, None]),
        (0.0, [12, 1], [11, 1]),
        (0.9, [2**31 - 1, -(2**31)], [2**31 - 1, -(2**31)]),
    ],
)
def test_jitter_rounds_integers_and_clamps_to_type_range(spark, luck, before, after):
    df = spark.createDataFrame([(value,) for value in before], "x int")
    assert (
        column(
            perturbation.jitter_columns(df, Jitter(("x",)), make_constant_draws(luck)),
            "x",
        )
        == after
    )


@pytest.mark.parametrize(
    ("luck", "after"), [(0.2, [8, 2, 8, 8]), (0.21, [0, 2, None, -1])]
)
def test_fills_only_empty_sockets(spark, luck, after):
    items = to_dataframe(
        spark, ITEMS, [item(1, socketcolor_1=color) for color in (0, 2, None, -1)]
    )
    filled = perturbation.fill_empty_sockets(
        items, GEAR.sockets, make_constant_draws(luck)
    )
    assert column(filled, "socketcolor_1") == after


def test_uniform_draws_stay_within_half_open_ranges(spark):
    ranges = {"whole": range(1, 50), "real": (1.0, 4.0)}
    draws_df = perturbation.add_uniform_draws(
        spark.range(5000), ranges, KeyedRandom(1, ["id"])
    )
    assert set(column(draws_df, "whole")) == set(range(1, 50))
    assert all(1 <= value < 4 for value in column(draws_df, "real"))


def test_threshold_decreases_as_dps_approaches_peer_maximum(spark):
    damage_ranges = [
        (150.0, 250.0),
        (100.0, 180.0),
        (80.0, 120.0),
        (60.0, 100.0),
        (30.0, 50.0),
    ]
    rows = [make_weapon(1, *damage) for damage in damage_ranges]
    rows += [make_weapon(1, delay=0), make_weapon(1, subclass=None)]
    weapons = to_dataframe(spark, ITEMS, rows)
    scored = scoring.attach_thresholds(weapons, GEAR.effects, peers=weapons)
    expected = map(Decimal, ["0.8607", "0.9250", "0.9679", "0.9750", "0.9750"])
    assert column(scored, scoring.THRESHOLD) == [*expected, None, None]


def test_peer_maximum_includes_armor_of_same_subclass(spark):
    high_dps_armor = item(2, dmg_min1=300.0, dmg_max1=500.0, delay=2000)
    gear = to_dataframe(spark, ITEMS, [make_weapon(1, 150.0, 250.0), high_dps_armor])
    scored = scoring.attach_thresholds(gear, GEAR.effects, peers=gear)
    assert column(scored, scoring.THRESHOLD) == [Decimal("0.9679"), None]


@pytest.mark.parametrize(("luck", "flags"), [(0.975, [0, 0]), (0.98, [1, 0])])
def test_sets_flag_only_when_draw_exceeds_threshold(spark, luck, flags):
    df = spark.createDataFrame([(0.975,), (None,)], "threshold double")
    flagged = effects.add_bernoulli_flags(
        df, F.col("threshold"), ["flag"], make_constant_draws(luck)
    )
    assert column(flagged, "flag") == flags


def test_fills_only_flagged_slots_with_zero_spell_id(spark, catalog):
    rows = [
        make_weapon(entry, spellid_1=spell_id)
        for entry, spell_id in enumerate([0, 0, 5, None, 0])
    ]
    items = to_dataframe(spark, ITEMS, rows)
    flags = spark.createDataFrame(
        [(0, 1), (1, 0), (2, 1), (3, 1)], "entry long, flag int"
    )
    flagged = effects.attach_flags(items, flags, "entry")
    filled = effects.fill_effect_slots(
        flagged, catalog, GEAR.effects, ["flag"] * 5, make_constant_draws(0.1)
    )
    slots = (
        filled.orderBy("entry")
        .select(*(f"{field}_1" for field in SLOT_FIELDS))
        .collect()
    )
    assert slots == [(7, 2, 99, 100), (0, 0, 0, -1), (5, 0, 0, -1), (None, 0, 0, -1)]
    with pytest.raises(InvalidInput, match="flag table"):
        effects.attach_flags(items, flags.union(flags), "entry")


def test_random_picks_are_independent_across_rows_and_columns(spark, catalog):
    df = spark.range(4000)
    draws = KeyedRandom(1, ["id"])
    picks_df = effects.add_random_picks(df, catalog, "spell_id", ["a", "b"], draws)
    pair_counts = picks_df.groupBy("a", "b").count().collect()
    assert sorted(row[:2] for row in pair_counts) == [(7, 7), (7, 8), (8, 7), (8, 8)]
    for row in pair_counts:
        assert_binomial(row["count"], 4000, 0.25)


def test_resolves_sentinel_rates_only_for_weapons(spark, catalog):
    rows = [
        make_weapon(1, spellid_1=spell_id, spellppmrate_1=99.0)
        for spell_id in (7, 8, 9, None)
    ]
    rows += [
        make_weapon(1, spellid_1=7, spellppmrate_1=3.0),
        item(1, spellid_1=7, spellppmrate_1=99.0),
    ]
    items = to_dataframe(spark, ITEMS, rows)
    resolved = effects.resolve_sentinel_rate(
        items, catalog, GEAR.effects, make_constant_draws(0.5)
    )
    assert column(resolved, "spellppmrate_1") == [1.25, None, None, None, 3.0, 99.0]
    with pytest.raises(InvalidInput, match="spell_id"):
        effects.resolve_sentinel_rate(
            items, catalog.union(catalog), GEAR.effects, make_constant_draws(0.5)
        )


@pytest.mark.parametrize(
    "listed", [[], [3, 4, 5], [3, 5]], ids=["none", "gap-free", "with a gap"]
)
def test_variants_match_lineage_keys_exactly(spark, listed):
    items = spark.range(1, 8).toDF("entry")
    lineage_df = to_dataframe(
        spark, LINEAGE, [make_row(LINEAGE, key, 1, key) for key in listed]
    )
    non_variant_keys = [key for key in range(1, 8) if key not in listed]
    assert column(lineage.filter_variants(items, lineage_df), "entry") == listed
    assert (
        column(lineage.exclude_variants(items, lineage_df), "entry") == non_variant_keys
    )
    assert (
        column(
            lineage.flag_variants(items, lineage_df).filter("NOT is_variant"), "entry"
        )
        == non_variant_keys
    )


def test_patch_overwrites_with_null_without_inserting_or_deleting_rows(spark):
    target = spark.createDataFrame(
        [(1, 10, 2), (2, 20, 2), (3, 30, 4)], "id int, x int, kind int"
    )
    patch = spark.createDataFrame([(1, None, 0), (3, 33, 0), (9, 99, 0)], target.schema)
    patched = changes.apply_patch(target, patch, "id", ["x"], where="kind = 2")
    assert sorted(patched.collect()) == [(1, None, 2), (2, 20, 2), (3, 30, 4)]


def test_find_changed_keys_handles_nulls_and_duplicates(spark):
    before = spark.createDataFrame([(1, None), (2, 5), (3, 5), (4, 5)], "id int, x int")
    after = spark.createDataFrame(
        [(1, None), (2, 5), (2, 5), (3, None), (5, 5)], before.schema
    )
    assert sorted(column(changes.find_changed_keys(before, after, "id"), "id")) == [
        2,
        3,
        4,
        5,
    ]
