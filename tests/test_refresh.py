"""Tests for loot rotation, the daily refresh and its backups."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.operators.rotation import remap_once, remap_with_retries
from lootsmith.plans import other_tables
from lootsmith.profiles import LOOT, RotationProfile
from lootsmith.reports import balance
from lootsmith.reports import loot as loot_reports
from lootsmith.schemas import ITEMS, LINEAGE
from tests import by_hand
from tests.by_hand import Rotation, pack_long, loot_rows, pick
from tests.helpers import (
    to_dataframe,
    assert_binomial,
    assert_same_rows,
)
from tests.worlds import loot

ROW_KEYED_PROFILE = RotationProfile(foreign_key="item", row_key=("id",))


def rotated_loot(world, day=0, lineage=None, **settings) -> list[dict]:
    rotation = Rotation(lineage or world[LINEAGE], **settings)
    return [rotation.of(row, day) for row in loot_rows(world)]


def to_stored_rows(rotated_rows: list[dict]) -> list[dict]:
    return [pick(row, *row.keys() - {"source_item", "copy_no"}) for row in rotated_rows]


class TestDraw:
    @pytest.fixture
    def facts(self, spark):
        return spark.range(60_000).withColumn("item", F.lit(1).cast("bigint"))

    def test_single_pass_matches_sequential_trial_distribution(self, spark, facts):
        lineage = to_dataframe(spark, LINEAGE, by_hand.build_lineage([1], 1))
        rotated = remap_once(facts, lineage, ROW_KEYED_PROFILE, seed=3)
        actual_counts = dict(rotated.groupBy("copy_no").count().collect())
        rng = random.Random(3)
        simulated_counts = Counter(
            next(
                (copy_no for copy_no in range(1, 50) if rng.randint(1, 49) == copy_no),
                None,
            )
            for _ in range(60_000)
        )
        assert actual_counts.keys() == simulated_counts.keys()
        for copy_no, count in simulated_counts.items():
            assert abs(actual_counts[copy_no] - count) < 5 * math.sqrt(
                actual_counts[copy_no] + count
            )
        assert_binomial(actual_counts[None], 60_000, (48 / 49) ** 49)

    def test_fewer_candidates_leave_more_rows_unmapped(self, spark, facts):
        lineage = to_dataframe(spark, LINEAGE, by_hand.build_lineage([1], 1, copies=4))
        unmapped_count = (
            remap_with_retries(facts, lineage, ROW_KEYED_PROFILE, seed=3)
            .filter("copy_no IS NULL")
            .count()
        )
        assert_binomial(unmapped_count, 60_000, (48 / 49) ** 30)

    def test_draws_are_independent_across_days(self, spark, facts):
        lineage = to_dataframe(spark, LINEAGE, by_hand.build_lineage([1], 1))
        before, after = (
            remap_with_retries(facts, lineage, ROW_KEYED_PROFILE, 3, day)
            for day in (0, 1)
        )
        probabilities = [(48 / 49) ** n / 49 / (1 - (48 / 49) ** 49) for n in range(49)]
        unchanged_count = before.join(after, ["id", "item"]).count()
        assert_binomial(unchanged_count, 60_000, sum(p**2 for p in probabilities))

    def test_two_copies_always_select_the_only_candidate(self, spark, facts):
        lineage = to_dataframe(spark, LINEAGE, by_hand.build_lineage([1], 1))
        rotated = remap_once(
            facts, lineage, replace(ROW_KEYED_PROFILE, copies=2), seed=3
        )
        assert rotated.select("item", "copy_no").distinct().collect() == [(4, 1)]

    @pytest.mark.parametrize(
        "setting", [{"copies": 1}, {"passes": 0}, {"every": timedelta(0)}]
    )
    def test_rejects_invalid_profiles(self, setting):
        with pytest.raises(InvalidInput):
            replace(LOOT, **setting)


@pytest.mark.usefixtures("at_scale")
class TestRotatedRows:

    def test_weapon_ranking(self, spark, world, world_tables):
        items = {row["entry"]: row for row in world[ITEMS]}
        candidates = Rotation(world[LINEAGE]).candidates
        weapon_keys = {
            key for key, row in items.items() if row["class"] == 2 and candidates[key]
        }
        weapon_drops = {
            (
                row["source_item"],
                row["entry"],
                row["item"],
                by_hand.dps(items.get(row["item"])),
            )
            for row in rotated_loot(world)
            if row["loot_table"] == "creature" and row["source_item"] in weapon_keys
        }
        expected = []
        for source, entry, key, dps in weapon_drops:
            peer_dps = [
                other[3]
                for other in weapon_drops
                if other[0] == source and other[3] is not None
            ]
            rank = (
                None
                if dps is None
                else 1 + sum(other_dps > dps for other_dps in peer_dps)
            )
            values = source, entry, key, dps, rank
            expected.append(
                dict(zip(["source_item", "entry", "item", "dps", "place"], values))
            )
        assert_same_rows(balance.rank_daily_weapons(spark, world_tables), expected)

    def test_copy_shares(self, spark, world, world_tables):
        candidates = Rotation(world[LINEAGE]).candidates
        rows = [row for row in rotated_loot(world) if candidates[row["source_item"]]]
        expected = []
        for copy_no in {row["copy_no"] for row in rows}:
            source_items = [
                row["source_item"] for row in rows if row["copy_no"] == copy_no
            ]
            expected.append(
                {
                    "copy_no": copy_no,
                    "n_rows": len(source_items),
                    "n_items": len(set(source_items)),
                }
            )
        assert_same_rows(
            loot_reports.compute_rotation_copy_shares(spark, world_tables), expected
        )

    def test_remaps_fact_table_with_different_schema(self, spark, world, world_tables):
        large_part_keys = [
            row["p_partkey"] for row in world["part"] if (row["p_size"] or 0) > 25
        ]
        lineage = by_hand.build_lineage(
            large_part_keys, world["part"][-1]["p_partkey"], copies=10
        )
        rotation = Rotation(lineage, copies=10, passes=3)
        expected = []
        for row in world["lineitem"]:
            source_key = row["l_partkey"]
            row_key = pack_long(row["l_orderkey"]), pack_long(row["l_linenumber"])
            new_key, copy_no, _ = rotation.winner(source_key, *row_key)
            expected.append(
                {
                    **row,
                    "l_partkey": new_key,
                    "source_key": source_key,
                    "copy_no": copy_no,
                }
            )
        assert_same_rows(
            other_tables.reassign_lineitem_parts(spark, world_tables), expected
        )
