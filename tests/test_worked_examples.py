"""Report tests using small synthetic inputs, one row per rule, and hand-computed results."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from functools import partial

import pytest

from lootsmith.errors import InvalidInput
from lootsmith.plans import stages
from lootsmith.reports import audits, balance, nested_loot, preflight, rolls
from lootsmith.reports.loot import late_drops_by_day, compute_loot_list_coverage
from lootsmith.schemas import CATALOG, DROPS, ITEMS, LINEAGE, LIVE_LOOT
from tests.helpers import assert_same_rows
from tests.worlds import START, item, loot, make_row, make_weapon, write_world

ONE_OPEN_SLOT = {f"spellid_{n}": 9 for n in range(2, 6)}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(
        job,
        items=(),
        lineage=(),
        creature_loot=(),
        reference_loot=(),
        catalog=(),
        drops=(),
    ):
        tables = {
            ITEMS: list(items),
            LINEAGE: [make_row(LINEAGE, *link) for link in lineage],
            LIVE_LOOT["creature"]: list(creature_loot),
            LIVE_LOOT["reference"]: list(reference_loot),
            CATALOG: [make_row(CATALOG, *effect) for effect in catalog],
            DROPS: list(drops),
        }
        return job(spark, write_world(tmp_path, tables))

    return run_job


def assert_rows(result, *expected_rows: tuple):
    assert_same_rows(
        result, [dict(zip(result.columns, row, strict=True)) for row in expected_rows]
    )


def make_weapon_with_dps(entry: int, dps: float | None, **values) -> dict:
    return make_weapon(entry, dps, dps, **{"delay": 1000, **values})


def test_effect_base_calibration(run):
    items = [
        make_weapon_with_dps(
            1, 70, **ONE_OPEN_SLOT
        ),  # 70% of max DPS: chance = 1.15 - base
        make_weapon_with_dps(
            2, 0, **ONE_OPEN_SLOT
        ),  # minimum chance until the base is 0.975
        make_weapon_with_dps(3, 100)
        | {"class": 4},  # armor sets the maximum but has no open slot
        make_weapon_with_dps(4, -1),
        make_weapon_with_dps(5, None),
        make_weapon_with_dps(6, 50, subclass=None),
        make_weapon_with_dps(7, 0, subclass=1),  # no positive maximum
        make_weapon_with_dps(
            8, 10, subclass=2
        ),  # max DPS in its subclass, with five open slots
    ]
    result = run(balance.calibrate_effect_base, items).collect()
    assert sorted(result) == [
        pytest.approx((0, 2, (0.075 + 0.025) / 2, 0.975)),
        pytest.approx((2, 5, 3 / 14 - 0.075, 0.9 + 3 / 14)),
    ]


def test_expected_drops(run):
    creature_loot = [
        *[loot(1, 7, chance=25.0)] * 2,  # duplicate rows are counted
        loot(1, 7, chance=250.0),  # probability is capped at 1
        loot(1, 7, chance=-5.0),
        loot(1, 7, chance=None),
        loot(2, 8),  # an item with only copy 0 is not rotated
        loot(2, reference=99),  # dangling reference
        loot(3, 7, reference=1),  # counts as both a direct drop and a reference
        loot(
            4, reference=2, chance=100.0
        ),  # a self-referencing list is counted ten times
    ]
    reference_loot = [loot(1, 7, chance=20.0), loot(2, 7, reference=2, chance=100.0)]
    result = run(
        nested_loot.expected_variant_drops,
        (),
        [(20, 7, 1), (21, 8, 0)],
        creature_loot,
        reference_loot,
    )
    assert_rows(result, (1, 1.5, 1.5), (2, 0.0, 0.0), (3, 0.5, 0.6), (4, 0.0, 10.0))


def test_flattened_loot(run):
    creature_loot = [
        loot(1, 7, reference=1),
        loot(1, 7),
        loot(2, reference=99),
        loot(3, reference=3),
    ]
    reference_loot = [
        loot(
            1, 7, reference=2, chance=0.0
        ),  # distinct from creature list 1; chance is ignored
        loot(1, reference=3),
        loot(
            2, 9, reference=3
        ),  # a longer path to list 3, and an item that is not rotated
        *[loot(3, 8, reference=2)] * 2,  # reference cycle
    ]
    lineage = [(20, 7, 1), (21, 8, 49), (22, 9, 50)]
    result = run(
        nested_loot.flatten_nested_loot, (), lineage, creature_loot, reference_loot
    )
    assert_rows(result, (1, 7, 0, 2), (1, 8, 2, 1), (3, 8, 1, 1))


def test_unobtainable_items(run):
    lineage = [(20, 5, 0), (21, 6, 1), (22, 7, 1), (23, 7, 2), (24, 8, 1)]
    creature_loot = [loot(1, 5), loot(1, reference=1, chance=0.0), loot(3, 24)]
    reference_loot = [
        loot(1, reference=2),
        loot(2, 6),
        loot(3, 7, 4),
        loot(4, 7, 3),
        loot(4, 7),
    ]
    result = run(
        nested_loot.unobtainable_variant_items,
        (),
        lineage,
        creature_loot,
        reference_loot,
    )
    assert_rows(result, (7, 2, 2, "unreached"), (8, 1, 0, "unlisted"))


def test_lineage_audit(run):
    copies = {1: range(50), 2: range(50), 3: range(50), 4: range(1, 51), 5: [0, 1]}
    lineage = [
        (100 * source + n, source, n)
        for source, values in copies.items()
        for n in values
    ]
    stored_ids = {1, 3, 4, *(key for key, _, _ in lineage)} - {300, 301, 500, 501}
    result = run(
        audits.audit_lineage,
        map(item, stored_ids),
        lineage,
        [loot(1, 1)] * 2,
        [loot(1, 1)],
    )
    assert_rows(
        result,
        (1, True, 50, 0, 0, 3, "ok"),
        (2, False, 50, 0, 0, 0, "no_source"),
        (3, True, 50, 2, 1, 0, "incomplete"),
        (4, True, 50, 0, 0, 0, "incomplete"),
        (5, False, 2, 2, 1, 0, "no_variants"),
    )


def test_dry_run(run):
    items = [
        item(1),
        make_weapon(2),
        make_weapon(3, 5.0),
        item(10, name="GLADIATOR Helm"),
        item(12),
    ]
    lineage = [(key, 1, copy) for copy, key in enumerate([11, 12, 111, 112])]
    creature_loot = [loot(1, 1), loot(1, 1), loot(1, 3), loot(1, 12)]
    result = run(preflight.rebuild_dry_run, items, lineage, creature_loot, [loot(1, 2)])
    assert_rows(result, (4, 2, 1, 100, 104, 12, 111, 2, 3))


def test_dry_run_without_eligible_items(run):
    assert_rows(
        run(preflight.rebuild_dry_run, [item(1, 7)]), (1, 0, 0, 0, 1, None, None, 0, 0)
    )


def test_duplicate_variants(run):
    variants = [
        (item(10, armor=None), 1),
        (
            item(11, armor=None, name="Renamed"),
            1,
        ),  # comparison is null-safe and ignores names
        (item(12, armor=None), 1),
        (item(13, armor=0), 1),
        (item(14, armor=None, spellcooldown_5=100), 1),
        (item(15, armor=None), 2),  # different source item
    ]
    lineage = [(row["entry"], source, row["entry"]) for row, source in variants]
    result = run(audits.duplicate_variants, [row for row, _ in variants], lineage)
    assert_rows(result, (11, 1, 10, 3), (12, 1, 10, 3))


def test_effect_gains_by_dps_band(run):
    items = [
        make_weapon_with_dps(
            1, 900, spellid_3=5, spellid_4=-1, spellid_5=None
        ),  # two open slots; excluded from max DPS
        make_weapon_with_dps(
            10, 100, spellid_1=701, spellid_3=5
        ),  # max DPS is in band 9, not 10
        make_weapon_with_dps(11, 70, spellid_1=701, spellid_2=702),
        make_weapon_with_dps(12, 0, spellid_1=-1),
        make_weapon_with_dps(13, -5),
        make_weapon_with_dps(14, 50) | {"class": 4},
        make_weapon_with_dps(15, 50),  # source item is missing
    ]
    lineage = [(key, 1 if key < 15 else 2, key) for key in range(10, 16)]
    result = run(rolls.effect_gain_by_standing, items, lineage)
    assert_rows(
        result, (9, 1, 2, 1, 3 / 7 - 0.15), (7, 1, 2, 2, 0.15), (0, 1, 2, 0, 0.05)
    )


def test_effect_pick_frequency(run):
    items = [
        make_weapon(1, spellid_3=703),
        make_weapon(
            10, spellid_1=701, spellppmrate_1=1.0, spellid_2=701, spellppmrate_2=2.0
        ),
        make_weapon(
            11, spellid_1=701, spellppmrate_1=None, spellid_2=999, spellid_3=703
        ),
        make_weapon(12, spellid_5=702, spellppmrate_5=None),
    ]
    catalog = [(701, "Thrice", 1), (702, "Once", 2), (703, "Inherited", 3)]
    result = run(
        rolls.effect_pick_frequency,
        items,
        [(n, 1, n) for n in (10, 11, 12)],
        catalog=catalog,
    )
    assert_rows(
        result,
        (701, 1, 3, 2, 2.25, 1.5),
        (702, 2, 1, 1, 0.75, None),
        (703, 3, 0, 0, 0.0, None),
    )


def test_factor_correlations(run):
    def make_armor(entry: int, armor: int, block: int | None, stat: int | None) -> dict:
        return item(entry, armor=armor, block=block, stat_value1=stat, stat_value2=10)

    items = [
        make_armor(1, 10, 10, 10),
        make_armor(10, 9, 9, 11),
        make_armor(11, 10, 11, None),
        make_armor(12, 11, 10, None),
    ]
    items.append(make_armor(13, 12, None, 9))
    result = run(
        rolls.roll_factor_correlation, items, [(n, 1, n) for n in range(10, 14)]
    )
    assert result.count() == 91
    assert_rows(
        result.filter("n_pairs > 0 OR correlation IS NOT NULL"),
        ("armor", "block", 3, 0.5),
        ("armor", "stat_value1", 2, -1.0),
        ("block", "stat_value1", 1, None),  # too few pairs
        ("armor", "stat_value2", 4, None),  # one factor has zero variance
        ("block", "stat_value2", 3, None),
        ("stat_value1", "stat_value2", 2, None),
    )


PEERS = [
    make_weapon_with_dps(1, 70),
    make_weapon_with_dps(2, 100)
    | {"class": None},  # not a weapon, but still sets the maximum
    make_weapon_with_dps(3, 10),  # threshold is 1.0536 before capping
    make_weapon_with_dps(4, 999, delay=0),
    make_weapon_with_dps(5, 999, subclass=None),
    make_weapon_with_dps(6, 0, subclass=1),
    make_weapon_with_dps(7, 1, subclass=2),
    make_weapon_with_dps(8, None, subclass=3),
    item(9, subclass=4),
    make_weapon_with_dps(10, -1, subclass=5),
    make_weapon_with_dps(11, -50, subclass=5),  # 50 times the negative subclass maximum
]


def test_subclass_max_dps(run):
    expected = (
        (0, 3, 100.0, 70.0),
        (1, 1, 0.0, 0.0),
        (2, 1, 1.0, 1.0),
        (3, 1, None, None),
    )
    assert_rows(run(stages.subclass_max_dps, PEERS), *expected, (5, 2, -1.0, -1.0))


def test_effect_thresholds(run):
    assert_rows(
        run(stages.weapon_effect_thresholds, PEERS),
        (1, 0, 70.0, 100.0, Decimal("0.9250")),
        (3, 0, 10.0, 100.0, Decimal("0.9750")),
        (4, 0, None, 100.0, None),
        (6, 1, 0.0, 0.0, None),
        (7, 2, 1.0, 1.0, Decimal("0.8607")),
        (8, 3, None, None, None),
        (10, 5, -1.0, -1.0, Decimal("0.8607")),
        (11, 5, -50.0, -1.0, Decimal("-0.9999")),
    )


def test_effect_lookup(run):
    slots = {"spellid_1": 7, "spellid_2": None, "spellid_3": -1, "spellid_5": 7}
    items = [item(1, **slots, spelltrigger_1=2, spellppmrate_5=None), item(2)]
    assert_rows(
        run(stages.item_effect_lookup, items, catalog=[(7, "Spark", 3)]),
        (1, 1, 7, 2, 0.0, -1, "Spark", 3),
        (1, 3, -1, 0, 0.0, -1, None, None),
        (1, 5, 7, 0, None, -1, "Spark", 3),
    )


def test_eligibility_funnel_name_exclusions_and_unrolled_copies(run):
    items = [
        make_weapon(1, 5.0, name="Gladiator"),  # only the first failed check is counted
        item(2, quality=3),
        item(3, quality=3, itemlevel=115),
        item(4, name="Old HIGH Warlord Cap", requiredreputationfaction=9),
        item(5, name="chancellor's Cap"),
        item(6, name="A Chancellor's Cap"),
        item(7, name=None),
        item(8, requiredreputationfaction=None),
        item(9, None, quality=None),
        item(500),
    ]
    tables = items, [(500, 3, 0)]
    assert_rows(
        run(preflight.eligibility_funnel, *tables),
        *[
            (2, 4, "kind", 1),
            (None, None, "kind", 1),
            (4, 3, "level", 1),
            (4, 4, "name", 3),
        ],
        *[(4, 4, "reputation", 1), (4, 3, "eligible", 1), (4, 4, "eligible", 1)],
    )
    excluded_df = run(stages.items_excluded_by_name, *tables)
    assert_rows(excluded_df, (5, "chancellor's Cap", 4, 120), (7, None, 4, 120))
    expected_copies = [
        items[2 if key % 2 else 5] | {"entry": key} for key in range(11, 111)
    ]
    assert_same_rows(run(stages.unrolled_copies, *tables), expected_copies)


def test_late_drops(run):
    def make_drop(drop_id: int, dropped_day: float | None, logged_day: float) -> dict:
        timestamps = (
            days if days is None else START + timedelta(days)
            for days in (dropped_day, logged_day)
        )
        return make_row(DROPS, drop_id, *timestamps, 1, "creature", 1, 1, 1)

    drops = [
        make_drop(1, -0.001, 0),
        *[make_drop(2, 0, 0.999)] * 2,
        make_drop(3, 0.5, 3),
        make_drop(4, 1, 0.5),
    ]
    result = run(late_drops_by_day, drops=[*drops, make_drop(5, None, 9)])
    assert_rows(result, (-1, 1, 1, 0, 1), (0, 2, 1, 0, 3), (1, 1, 0, 1, 0))


def test_roll_factors_and_socket_gains(run):
    items = [
        item(
            1,
            armor=10,
            block=None,
            socketcolor_1=-1,
            socketcolor_2=None,
            socketcolor_3=2,
        ),
        item(10, armor=5, block=3, stat_value1=3, socketcolor_1=8, socketcolor_2=8),
        item(11, armor=10, socketcolor_3=2),
        item(12, armor=30),
        item(13, armor=None),
        item(14, armor=77, socketcolor_1=8),  # source item is missing
    ]
    tables = items, [*((10 + n, 1, n) for n in range(4)), (14, 2, 0), (15, 1, 5)]
    factors_df = run(rolls.roll_factor_profile, *tables)
    assert_rows(factors_df, ("armor", 3, 0.5, 3.0, 1.5, (3.5 / 3) ** 0.5, 1, 1, 1))
    gains_df = run(rolls.socket_gain_rates, *tables)
    assert_rows(gains_df, (4, 1, 4, 1, 0.25, 0.25), (4, 2, 4, 0, 0.0, -1.0))


def test_inversion_risk(run):
    items = [
        make_weapon(1, 90.0, 90.0),
        make_weapon(2, 90.0, 120.0),
        make_weapon(3, 80.0, 60.0),
    ]
    items += [
        make_weapon(4, 0.0, 0.0),
        make_weapon(5, 100.0, 125.0),
        make_weapon(10, 9.0, 8.0),
        make_weapon(11),
    ]
    # For item 5, the region U > 1.25 V is a triangle with legs 0.075 and 0.06 in a 0.3 x 0.3 square.
    result = run(
        balance.damage_inversion_risk, items, [(10, 1, 0), (11, 1, 1), (12, 1, 2)]
    )
    assert_rows(result, (1, 0.5, 2, 1), (3, 1.0, 0, 0), (5, 0.025, 0, 0))


def test_best_variants(run):
    items = [
        make_weapon(10),
        item(11, armor=9),
        item(12, block=4, armor=5),
        item(13, stat_value7=1),
    ]
    items += [item(14, dmg_min1=None, dmg_max1=1.0), item(20)]
    lineage = [*((10 + n, 1, n) for n in range(5)), (20, 2, 49)]
    assert_rows(
        run(balance.best_variants_per_item, items, lineage),
        *[(1, 1, 14, 4, 1.0, 0, 0), (1, 2, 13, 3, 0.0, 1, 0), (1, 3, 11, 1, 0.0, 0, 9)],
        (2, 1, 20, 49, 0.0, 0, 0),
    )


def test_tier_overlap(run):
    higher_tier = [
        make_weapon_with_dps(n, dps, itemlevel=200)
        for n, dps in enumerate([40, 40, 50, 60, None])
    ]
    other_weapons = [
        make_weapon_with_dps(5, 1),
        make_weapon_with_dps(6, 1, itemlevel=200, subclass=1),
    ]
    variants = [
        make_weapon_with_dps(10, 50),
        make_weapon_with_dps(11, 1, itemlevel=200),
        make_weapon_with_dps(12, 50, itemlevel=None),
    ]
    lineage = [(10 + n, 5, n) for n in range(3)]
    result = run(
        balance.weapon_tier_overlap, higher_tier + other_weapons + variants, lineage
    )
    assert_rows(result, (10, 0, 120, 50.0, 4, 2), (11, 0, 200, 1.0, 0, 0))


def test_reference_cycles(run):
    edges = [
        (9, 1),
        (1, 2),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 2),
        (3, 4),
        (4, 99),
        (5, 5),
        (6, None),
    ]
    result = run(
        nested_loot.reference_cycles,
        reference_loot=[loot(src, None, dst) for src, dst in edges],
    )
    assert_rows(result, (1, 1, 3, 3), (2, 1, 3, 2), (3, 1, 3, 2), (5, 5, 1, 1))


def test_catalog_file_impact(run, tmp_path):
    csv_path = tmp_path / "effects.csv"
    job = partial(preflight.catalog_file_impact, file=str(csv_path))
    items = [
        item(1, spellid_1=7, spellid_2=7, spellid_3=99),
        item(10, spellid_1=7, spellid_5=8),
    ]
    tables = {
        "lineage": [(10, 1, 0)],
        "catalog": [(6, "Same", 1), (7, "Old", 2), (8, "Gone", 3)],
    }
    csv_path.write_text(
        "name,spell_id,power\r\nSame,6,1\r\n\r\nRenamed,7,5\r\nNew,9,4\r\n"
    )
    assert_rows(
        run(job, items, **tables),
        (6, "Same", "unchanged", 1, 1, 0, 0),
        (7, "Renamed", "repowered", 2, 5, 2, 1),
        (8, "Gone", "withdrawn", 3, None, 0, 1),
        (9, "New", "added", None, 4, 0, 0),
    )
    csv_path.write_text("name,spell_id,power\nSame,6,1\nAgain,6,2\n")
    with pytest.raises(InvalidInput, match="line 3: duplicate"):
        run(job, items, **tables)
