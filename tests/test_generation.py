"""Tests for jobs that generate variants, resume generation or purge variants."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.plans import generation, other_tables, stages
from lootsmith.profiles import GEAR, Jitter, Sockets
from lootsmith.schemas import CATALOG, ITEMS, LINEAGE
from lootsmith.sources.store import TableStore
from tests import by_hand
from tests.by_hand import pack_long, make_row_rng, pick
from tests.helpers import (
    assert_binomial,
    assert_same_rows,
    collect_rows,
    stopped_after_writing,
)
from tests.worlds import MEASURES, item, make_weapon, write_world


@pytest.fixture(scope="module")
def expected_variants(world):
    return by_hand.variants(
        world[ITEMS], by_hand.rebuild_lineage(world), world[CATALOG]
    )


def test_generation_publishes_variants_originals_and_lineage(
    spark, world, world_tables, store, expected_variants
):
    variants_df = generation.generate_variants(spark, world_tables, store)

    table_store = TableStore(spark, store)
    assert_same_rows(variants_df, expected_variants)
    assert_same_rows(table_store.read(LINEAGE), by_hand.rebuild_lineage(world))
    assert_same_rows(
        table_store.read(ITEMS), by_hand.originals(world) + expected_variants
    )
    assert (
        variants_df.dtypes
        == spark.read.parquet(f"{world_tables}/{ITEMS}.parquet").dtypes
    )


def test_variants_do_not_depend_on_row_order_or_join_strategy(
    spark, world, tmp_path, at_scale, monkeypatch, expected_variants
):
    monkeypatch.setattr("lootsmith.operators.joins.INLINE_ROWS", 2)
    monkeypatch.setattr("lootsmith.operators.effects.INLINE_ROWS", 2)
    reversed_world = {name: world[name][::-1] for name in (ITEMS, LINEAGE, CATALOG)}
    variants_df = generation.generate_variants(
        spark, write_world(tmp_path, reversed_world)
    )
    assert_same_rows(variants_df, expected_variants)


def test_generation_without_effects_needs_no_catalog_and_respects_seed(
    spark, world, tmp_path
):
    source = write_world(tmp_path, pick(world, ITEMS, LINEAGE))
    lineage = by_hand.rebuild_lineage(world)
    expected = by_hand.variants(world[ITEMS], lineage, seed=7)
    assert_same_rows(
        generation.generate_variants_without_effects(spark, source, seed=7), expected
    )
    assert expected != by_hand.variants(world[ITEMS], lineage)


def test_generated_values_match_expected_distributions(spark, world, tmp_path):
    weapons = [make_weapon(entry, 100.0, 100.0, armor=10_000) for entry in range(400)]
    catalog = [effect for effect in world[CATALOG] if effect["power"]]
    source = write_world(tmp_path, {ITEMS: weapons, CATALOG: catalog})
    variants = generation.generate_variants(spark, source).toPandas()

    factors = np.array(
        [variants.dmg_min1 / 100, variants.dmg_max1 / 100, variants.armor / 10_000]
    )
    assert 0.9 <= factors.min() and factors.max() <= 1.2
    for count in np.histogram(factors[:2], bins=10, range=(0.9, 1.2))[0]:
        assert_binomial(count, 2 * len(variants), 0.1)
    assert np.abs(np.corrcoef(factors) - np.eye(3)).max() < 5 / len(variants) ** 0.5
    has_socket_1 = variants.socketcolor_1 == 8
    has_socket_3 = variants.socketcolor_3 == 2
    assert_binomial(has_socket_1.sum(), len(variants), 0.2)
    assert_binomial((has_socket_1 & has_socket_3).sum(), len(variants), 0.04)

    damage = variants.dmg_min1 + variants.dmg_max1
    chance = (0.15 * damage / damage.max() / 0.7 - 0.075).mean()
    spell_counts = Counter(
        key for n in range(1, 6) for key in variants[f"spellid_{n}"] if key
    )
    assert_binomial(spell_counts.total(), 5 * len(variants), chance)
    for effect in catalog:
        assert_binomial(
            spell_counts[effect["spell_id"]], spell_counts.total(), 1 / len(catalog)
        )
        samples = (
            variants.spellppmrate_2[variants.spellid_2 == effect["spell_id"]]
            * effect["power"]
        )
        assert samples.between(1, 4).all()
        assert_binomial((samples < 2).sum(), len(samples), 1 / 3)


def test_profile_sets_rule_copies_and_constants(spark, tmp_path):
    profile = replace(
        GEAR,
        rule={"cheap": "sellprice < 50"},
        copies=3,
        jitter=Jitter(("block",), 2, 2.001),
        sockets=Sockets({"socketcolor_2": 1}, chance=1),
        effects=None,
    )
    cheap_item = item(3, sellprice=10, block=100, armor=100)
    source = write_world(tmp_path, {ITEMS: [cheap_item, item(10)]})
    expected = [
        {**cheap_item, "entry": key, "block": 200, "socketcolor_2": 1}
        for key in (12, 13, 14)
    ]
    assert_same_rows(
        generation.generate_variants(spark, source, profile=profile), expected
    )


def test_generation_preserves_column_case_types_and_extra_columns(
    spark, world, tmp_path
):
    base_source = write_world(tmp_path / "plain", {ITEMS: [make_weapon(1, block=120)]})
    items_df = (
        spark.read.parquet(f"{base_source}/{ITEMS}.parquet")
        .withColumnsRenamed(
            {"itemlevel": "ItemLevel", "socketcolor_1": "socketColor_1"}
        )
        .withColumns({"entry": F.expr("int(entry)"), "block": F.expr("tinyint(block)")})
        .withColumns({"value": F.expr("map('a', array(1))"), "odd.name": F.lit("kept")})
    )
    source = write_world(tmp_path / "source", pick(world, CATALOG))
    items_df.write.parquet(f"{source}/{ITEMS}.parquet")

    variants_df = generation.generate_variants(spark, source)

    assert variants_df.dtypes == items_df.dtypes
    rows = variants_df.collect()
    assert [(row["value"], row["odd.name"]) for row in rows] == [
        ({"a": [1]}, "kept")
    ] * 50
    assert max(row["block"] for row in rows) == 127


def test_rebuild_without_eligible_items_leaves_table_unchanged(
    spark, world, tmp_path, store
):
    ineligible_items = [item(1, item_class=7)]
    source = write_world(
        tmp_path / "source", {ITEMS: ineligible_items, CATALOG: world[CATALOG]}
    )
    assert_same_rows(
        generation.rebuild_variants(spark, source, store), ineligible_items
    )
    assert TableStore(spark, store).read(LINEAGE).isEmpty()


@pytest.mark.parametrize(
    ("flaw", "message"),
    [
        (lambda world: {CATALOG: []}, "catalogue is empty"),
        (
            lambda world: {CATALOG: world[CATALOG] + world[CATALOG][:1]},
            "spell_id = 701",
        ),
        (lambda world: {ITEMS: [item(5), item(5)]}, "entry = 5"),
        (lambda world: {ITEMS: [item(None)]}, "entry = None"),
    ],
)
def test_invalid_input_is_rejected_before_any_write(
    spark, world, tmp_path, store, flaw, message
):
    source = write_world(
        tmp_path / "source", {**pick(world, ITEMS, CATALOG), **flaw(world)}
    )
    with pytest.raises(InvalidInput, match=message):
        generation.rebuild_variants(spark, source, store)
    assert not (tmp_path / "store").exists()


def test_interrupted_rebuild_changes_nothing_and_rerun_reuses_keys(
    spark, world, world_tables, store, expected_variants
):
    initial_rows = collect_rows(
        generation.rebuild_variants(spark, world_tables, store, seed=1)
    )
    with stopped_after_writing(LINEAGE):
        generation.rebuild_variants(spark, world_tables, store)
    assert_same_rows(TableStore(spark, store).read(ITEMS), initial_rows)

    rebuilt_df = generation.rebuild_variants(spark, world_tables, store)

    assert_same_rows(rebuilt_df, by_hand.originals(world) + expected_variants)
    assert_same_rows(
        TableStore(spark, store).read(LINEAGE), by_hand.rebuild_lineage(world)
    )


def test_purge_removes_variants_and_lineage_atomically(
    spark, world, world_tables, store
):
    with stopped_after_writing(ITEMS):
        generation.purge_variants(spark, world_tables, store)
    assert not TableStore(spark, store).has(LINEAGE)
    for _ in range(2):
        remaining_df = generation.purge_variants(spark, world_tables, store)
        assert_same_rows(remaining_df, by_hand.originals(world))
    assert TableStore(spark, store).read(LINEAGE).isEmpty()


def test_resume_after_key_allocation_matches_uninterrupted_run(
    spark, world_tables, store, expected_variants
):
    generation.variant_lineage(spark, world_tables, store)
    resumed_df = generation.resume_interrupted_publish(spark, world_tables, store)
    assert_same_rows(resumed_df, expected_variants)


def test_resume_appends_only_missing_variants(spark, world, world_tables, store):
    items = {row["entry"]: row for row in world[ITEMS]}
    existing_variants = [
        items[row["new_entry"]] for row in world[LINEAGE] if row["new_entry"] in items
    ]
    missing = [row for row in world[LINEAGE] if row["new_entry"] not in items]
    recoverable = [row for row in missing if row["entry"] in items]
    expected = by_hand.variants(
        world[ITEMS], recoverable, world[CATALOG], existing_variants
    )

    assert_same_rows(
        generation.resume_interrupted_publish(spark, world_tables, store), expected
    )
    assert generation.resume_interrupted_publish(spark, world_tables, store).isEmpty()

    table_store = TableStore(spark, store)
    assert_same_rows(table_store.read(ITEMS), world[ITEMS] + expected)
    orphans = [row for row in missing if row not in recoverable]
    assert orphans
    assert_same_rows(table_store.read(generation.ORPHANED_VARIANTS), orphans)
    assert not table_store.has(LINEAGE)


def test_incremental_sync_keeps_retires_and_adds_variants(
    spark, world, world_tables, store
):
    actions = collect_rows(
        generation.sync_variants_incremental(spark, world_tables, store)
    )

    retained_keys = {
        row["new_entry"] for row in actions if row["sync_action"] == "keep"
    }
    retained_variants = [row for row in world[ITEMS] if row["entry"] in retained_keys]
    new_lineage = [row for row in actions if row["sync_action"] == "add"]
    new_variants = by_hand.variants(
        world[ITEMS], new_lineage, world[CATALOG], retained_variants
    )
    expected = by_hand.originals(world) + retained_variants + new_variants
    assert_same_rows(TableStore(spark, store).read(ITEMS), expected)
    rerun_df = generation.sync_variants_incremental(spark, world_tables, store)
    remaining = [row for row in actions if row["sync_action"] != "retire"]
    assert_same_rows(rerun_df, [{**row, "sync_action": "keep"} for row in remaining])


def test_generates_variants_for_custom_schema(spark, world, world_tables):
    parts = {
        row["p_partkey"]: row
        for row in world["part"]
        if (row["p_size"] or 0) > 25 and row["p_name"] in ("bolt", "gear")
    }
    expected = []
    for lineage_row in by_hand.build_lineage(
        parts, world["part"][-1]["p_partkey"], copies=10
    ):
        rng = make_row_rng(
            pack_long(lineage_row["entry"]), pack_long(lineage_row["value"])
        )
        row = by_hand.apply_jitter(
            parts[lineage_row["entry"]], rng, ["p_size", "p_retailprice"], 0.8, 1.1
        )
        keys = dict(zip(["p_partkey", "source_key", "copy_no"], lineage_row.values()))
        expected.append({**row, **keys})
    assert_same_rows(
        other_tables.augment_parts_custom_profile(spark, world_tables), expected
    )


class TestSingleStages:
    @pytest.fixture
    def rows(self, world):
        return [(row, make_row_rng(pack_long(row["entry"]))) for row in world[ITEMS]]

    def test_jitter(self, spark, world_tables, rows):
        expected = [
            pick(by_hand.apply_jitter(*row), "entry", *MEASURES) for row in rows
        ]
        assert_same_rows(stages.jitter_item_stats(spark, world_tables), expected)

    def test_preview_factors_match_generation(self, spark, world, world_tables):
        unit_stats = dict.fromkeys(MEASURES, 1.0)
        expected = []
        for row in by_hand.rebuild_lineage(world):
            jittered = by_hand.apply_jitter(
                unit_stats,
                make_row_rng(pack_long(row["entry"]), pack_long(row["value"])),
            )
            factors = {f"{name}_factor": value for name, value in jittered.items()}
            expected.append(
                {"source_entry": row["entry"], "copy_no": row["value"], **factors}
            )
        assert_same_rows(stages.preview_roll_factors(spark, world_tables), expected)

    def test_sockets(self, spark, world_tables, rows):
        socket_cols = [f"socketcolor_{n}" for n in range(1, 4)]
        expected = []
        for row, rng in rows:
            updated_row = pick(by_hand.roll_sockets(row, rng), "entry", *socket_cols)
            n_empty = sum((row[name] or 0) <= 0 for name in socket_cols)
            n_added = sum(updated_row[name] != row[name] for name in socket_cols)
            expected.append({**updated_row, "n_empty": n_empty, "n_added": n_added})
        assert_same_rows(stages.add_random_sockets(spark, world_tables), expected)

    def test_effect_flags_slot_filling_and_proc_rates(
        self, spark, world, world_tables, rows
    ):
        max_dps = by_hand.max_dps_by_subclass(world[ITEMS])
        catalog = world[CATALOG]
        flagged, filled, assigned = [], [], []
        for row, rng in rows:
            with_effects = by_hand.fill_effect_slots(row, rng, max_dps, catalog)
            if row["class"] == 2:
                with_rates = by_hand.roll_proc_rates(with_effects, rng, catalog)
                assigned.append(pick(with_rates, "entry", *by_hand.EFFECT_COLUMNS))
            if by_hand.can_gain_effects(row):
                flags = enumerate(by_hand.flags(row, rng, max_dps), 1)
                flagged.append(
                    {"entry": row["entry"], **{f"flag_{n}": flag for n, flag in flags}}
                )
                filled.append(pick(with_effects, "entry", *by_hand.EFFECT_COLUMNS))
        assert_same_rows(
            stages.compute_effect_slot_flags(spark, world_tables).drop("threshold"),
            flagged,
        )
        assert_same_rows(stages.fill_flagged_slots(spark, world_tables), filled)
        assert_same_rows(stages.assign_weapon_effects(spark, world_tables), assigned)

    def test_placeholder_rates(self, spark, world, world_tables, rows):
        power_by_spell = {
            effect["spell_id"]: effect["power"] for effect in world[CATALOG]
        }
        expected = [
            {
                "entry": row["entry"],
                "slot": n,
                "spell_id": row[f"spellid_{n}"],
                "power": power_by_spell.get(row[f"spellid_{n}"]),
                "rate": by_hand.roll_proc_rates(row, rng, world[CATALOG])[
                    f"spellppmrate_{n}"
                ],
            }
            for row, rng in rows
            for n in range(1, 6)
            if by_hand.can_gain_effects(row) and row[f"spellppmrate_{n}"] == 99
        ]
        assert_same_rows(
            stages.resolve_placeholder_rates(spark, world_tables), expected
        )
