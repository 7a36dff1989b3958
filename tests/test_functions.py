"""Unit tests for column expressions, using manually computed expected values."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lootsmith.functions.draws import KeyedRandom
from lootsmith.functions.periods import get_elapsed_periods, rotation_day
from lootsmith.functions.rolls import is_within_jitter, inversion_chance
from lootsmith.functions.scoring import cap_threshold, midpoint_rate, saturating_decimal
from lootsmith.profiles import GEAR, LOOT
from tests.by_hand import pack_long, make_row_rng
from tests.helpers import assert_binomial, session_settings
from tests.worlds import START

ONE_MICROSECOND = timedelta(microseconds=1)


def evaluate(spark, column, schema: str, *rows) -> list:
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0] for row in spark.createDataFrame(tuples, schema).select(column).collect()
    ]


def test_keyed_random_depends_only_on_seed_purpose_and_key(spark):
    samples_df = (
        spark.range(50)
        .repartition(7)
        .select("id", KeyedRandom(5, ["id"]).uniform("luck"))
    )
    assert dict(samples_df.collect()) == {
        key: make_row_rng(pack_long(key), seed=5)("luck") for key in range(50)
    }


def test_keyed_random_is_uniform_and_independent_across_purposes_and_seeds(spark):
    first = KeyedRandom(1, ["id"]).integer("a", 0, 5)
    for second in (
        KeyedRandom(1, ["id"]).integer("b", 10, 15),
        KeyedRandom(2, ["id"]).integer("a", 10, 15),
    ):
        pair_counts = spark.range(100_000).groupBy(first, second).count().collect()
        assert sorted(row[:2] for row in pair_counts) == list(
            product(range(5), range(10, 15))
        )
        for row in pair_counts:
            assert_binomial(row["count"], 100_000, 1 / 25)


def test_keyed_random_distinguishes_null_positions_in_composite_keys(spark):
    random_col = KeyedRandom(1, ["a", "b"]).uniform("luck")
    samples = evaluate(
        spark, random_col, "a long, b long", (None, 5), (5, None), (None, None)
    )
    assert len(set(samples)) == 3


def test_midpoint_rate_is_null_for_zero_period_or_null_input(spark):
    rows = (150.0, 250.0, 2000), (30.0, 50.0, 0), (None, 50.0, 10), (30.0, 50.0, None)
    rates = evaluate(
        spark, midpoint_rate("a", "b", "c"), "a double, b double, c int", *rows
    )
    assert rates == [100.0, None, None, None]


def test_saturating_decimal_rounds_clamps_and_preserves_nulls(spark):
    inputs = 0.86071, 0.99996, 7.0, -3.0, None
    values = evaluate(spark, saturating_decimal(F.col("x")), "x double", *inputs)
    assert values == [*map(Decimal, ["0.8607", "0.9999", "0.9999", "-0.9999"]), None]


def test_cap_threshold_preserves_nulls(spark):
    capped = evaluate(
        spark, cap_threshold(F.col("x"), 0.975), "x double", 0.9, 0.99, None
    )
    assert capped == [0.9, 0.975, None]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Athens"])
def test_rotation_day_boundaries_are_exact_in_any_time_zone(spark, zone):
    athens_dst_gap_time = datetime(2024, 3, 31, 3, 44)
    expected_days = {
        START - timedelta(days=1) - ONE_MICROSECOND: -2,
        START - timedelta(days=1): -1,
        START - ONE_MICROSECOND: -1,
        START: 0,
        START + timedelta(days=1) - ONE_MICROSECOND: 0,
        START + timedelta(days=1): 1,
        athens_dst_gap_time: 142,
        None: None,
    }
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = evaluate(
            spark, rotation_day("at", LOOT), "at timestamp_ntz", *expected_days
        )
    assert actual == list(expected_days.values())


def test_elapsed_periods_include_period_at_its_start_time():
    assert list(get_elapsed_periods(LOOT, START - ONE_MICROSECOND)) == []
    assert list(get_elapsed_periods(LOOT, START)) == [0]
    assert list(get_elapsed_periods(LOOT, datetime(2023, 11, 12))) == [0, 1, 2]


def test_is_within_jitter_handles_bounds_and_nulls(spark):
    cases = {
        (90, 100): True,
        (89, 100): False,
        (120, 100): True,
        (121, 100): False,
        (-120, -100): True,
        (-89, -100): False,
        (0, 0): True,
        (1, 0): False,
        (None, None): True,
        (None, 1): False,
        (0, None): False,
    }
    actual = evaluate(
        spark, is_within_jitter("x", GEAR.jitter), "x int, source_x int", *cases
    )
    assert actual == list(cases.values())


def test_inversion_chance_matches_numerical_integration(spark):
    lows = [10.0, 75.0, 80.0, 100.0, 110.0, 133.0, 500.0]
    factors = 0.9 + 0.3 * (np.arange(100_000) + 0.5) / 100_000
    expected = [np.clip((low * factors / 100 - 0.9) / 0.3, 0, 1).mean() for low in lows]
    chance = inversion_chance(F.col("low"), F.lit(100.0), GEAR.jitter)
    assert evaluate(spark, chance, "low double", *lows) == pytest.approx(
        expected, abs=1e-9
    )
