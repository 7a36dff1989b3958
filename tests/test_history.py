"""Tests for lineage history and point-in-time lookups."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.operators.intervals import as_of_join
from lootsmith.plans import history
from lootsmith.profiles import GEAR
from lootsmith.schemas import DROPS, ITEM_CHANGES, ITEMS, LINEAGE
from lootsmith.sources.warehouse import Warehouse
from lootsmith.streaming.ledger import DROP_LEDGER, stream_drops_across_rebuilds
from tests import by_hand
from tests.helpers import assert_same_rows, collect_rows, session_settings
from tests.worlds import START, append_stream_file, item, write_world

ONE_MICROSECOND = timedelta(microseconds=1)


def day(number: float):
    return START + timedelta(days=number)


def make_change(number: int, changed_at, kind: str, row: dict) -> dict:
    return {"change_id": number, "changed_at": changed_at, "change_kind": kind, **row}


def lineage_as_of(world, timestamp) -> list[dict]:
    items = {row["entry"]: row for row in by_hand.originals(world)}
    changes = [row for row in world[ITEM_CHANGES] if row["changed_at"] <= timestamp]
    items |= {
        x["entry"]: x
        for x in by_hand.latest_per_key(changes, ("entry",), "changed_at", "change_id")
    }
    rows = [row for row in items.values() if row.get("change_kind") != "delete"]
    return by_hand.rebuild_lineage({ITEMS: rows, LINEAGE: []})


def test_as_of_join_matches_range_join(spark, at_scale):
    rng, versions = random.Random(3), []
    for key in range(30):
        bounds = [None, *map(day, sorted(rng.choices(range(12), k=4))), None]
        versions += [
            (key, *interval, rng.random())
            for interval in pairwise(bounds)
            if rng.randrange(5)
        ]
    timestamps = [
        None,
        *(
            day(n) + ONE_MICROSECOND * offset
            for n in range(-1, 13)
            for offset in (-1, 0, 1)
        ),
    ]
    keys = [None, 99, *[7] * 15, *range(30)]
    rows = [(n, rng.choice(keys), rng.choice(timestamps)) for n in range(3_000)]
    facts_df = spark.createDataFrame(rows, "id long, key int, at timestamp_ntz")
    versions_df = spark.createDataFrame(
        versions,
        "key long, valid_from timestamp_ntz, valid_to timestamp_ntz, value double",
    )
    condition = "key = other AND at >= coalesce(valid_from, at) AND (at < valid_to OR valid_to IS NULL)"
    expected_df = facts_df.join(
        versions_df.withColumnRenamed("key", "other"), F.expr(condition), "left"
    ).drop("other")
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_same_rows(as_of_join(facts_df, versions_df, "key", "at"), expected_df)


def test_lineage_history_records_rebuilds_incrementally(
    spark, tmp_path, database, monkeypatch
):
    changes = [
        make_change(1, day(2), "upsert", item(2)),
        make_change(2, day(2) + ONE_MICROSECOND, "delete", item(1)),
        make_change(3, day(3), "delete", item(2)),
        make_change(4, day(4), "upsert", item(1)),
    ]
    tables = {
        ITEMS: [item(1), item(3, 7), item(5), item(6)],
        LINEAGE: by_hand.build_lineage([1], 3, copies=2),
        ITEM_CHANGES: changes * 2,
    }
    source = write_world(tmp_path, tables)
    profile = replace(GEAR, copies=2)

    def record_rebuilds(*days: float) -> list:
        timestamps = map(day, days)
        history_df = history.lineage_history(
            spark, source, database, rebuilds=timestamps, profile=profile
        )
        return sorted(history_df.collect())

    def list_history_files() -> set[str]:
        return set(spark.table(f"{database}.{history.HISTORY}").inputFiles())

    def overwrite_then_fail(self, name, rows, overwrite=Warehouse.overwrite_partitions):
        overwrite(self, name, rows)
        raise RuntimeError("stopped by the test")

    assert record_rebuilds(1)[-1] == (1, 6, 1, 1, day(1), None, 6, False)
    closed_generation_files = {
        file for file in list_history_files() if "generation=0" in file
    }
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="by the test"
    ):
        patch.setattr(Warehouse, "overwrite_partitions", overwrite_then_fail)
        record_rebuilds(1.5)
    assert record_rebuilds()[-1] == (1, 6, 1, 1, day(1), None, 6, False)

    expected = [
        (0, 5, 1, 0, None, day(1), None, False),
        (0, 6, 1, 1, None, day(1), None, False),
        (1, 5, 1, 0, day(1), day(2), 5, False),
        (1, 6, 1, 1, day(1), day(2), 6, False),
        (2, 5, 1, 0, day(2), day(3), 5, False),
        (2, 6, 2, 0, day(2), day(3), None, True),
        (2, 7, 1, 1, day(2), day(3), 6, False),
        (2, 8, 2, 1, day(2), day(3), None, False),
        (4, 5, 1, 0, day(4), None, None, False),
        (4, 6, 1, 1, day(4), None, None, True),
    ]
    assert record_rebuilds(4, 2, 3, 2) == expected
    files = list_history_files()
    assert (
        record_rebuilds(3) == expected
        and list_history_files() == files > closed_generation_files != set()
    )
    with pytest.raises(InvalidInput, match="cannot follow"):
        record_rebuilds(0)


def expected_drops(world, drops: list[dict], rebuilds: list) -> list[dict]:
    lineages = [
        world[LINEAGE],
        *(lineage_as_of(world, rebuilt_at) for rebuilt_at in rebuilds),
    ]
    current_keys = {(x["entry"], x["value"]): x["new_entry"] for x in lineages[-1]}
    rotations = list(map(by_hand.Rotation, lineages))
    expected = []
    for drop in by_hand.latest_per_key(drops, ("drop_id",), "drop_id"):
        generation = sum(
            rebuilt_at <= (drop["dropped_at"] or START) for rebuilt_at in rebuilds
        )
        [row] = rotations[generation].of_drops([drop])
        row["generation"] = None if row["rotation_day"] is None else generation
        row["current_key"] = current_keys.get((row["source_item"], row["copy_no"]))
        expected.append(row | by_hand.pick(drop, "player_id"))
    return expected


def test_drops_resolve_to_variant_active_at_event_time(
    spark, world, world_tables, database, at_scale
):
    rebuilds = [day(2), day(5) + timedelta(minutes=45)]
    expected = expected_drops(world, world[DROPS], rebuilds)
    job = history.resolve_drops_across_rebuilds

    initial_rows = collect_rows(
        job(spark, world_tables, database, rebuilds=rebuilds[:1])
    )
    job(spark, world_tables, database, rebuilds=rebuilds[1:])

    assert_same_rows(spark.table(f"{database}.{history.RESOLVED_DROPS}"), expected)
    assert {row["generation"] for row in expected if row["copy_no"]} == {0, 1, 2}
    historical_drops = {
        (row["drop_id"], row["item"]) for row in expected if row["generation"] != 2
    }
    assert historical_drops < {(row["drop_id"], row["item"]) for row in initial_rows}


def test_ledger_is_independent_of_drop_and_rebuild_arrival_order(
    spark, world, database, tmp_path, monkeypatch, at_scale
):
    source = write_world(tmp_path, by_hand.pick(world, ITEMS, LINEAGE, ITEM_CHANGES))
    rebuilds = [day(2), day(5) + timedelta(minutes=45)]
    first_batch = world[DROPS][::2]

    def run_and_assert_ledger(drops: list[dict], known_rebuilds: list) -> None:
        stream_drops_across_rebuilds(spark, source, database, rebuilds=known_rebuilds)
        ledger_df = spark.table(f"{database}.{DROP_LEDGER}")
        expected = expected_drops(world, drops, known_rebuilds)
        assert_same_rows(
            ledger_df, [by_hand.pick(row, *ledger_df.columns) for row in expected]
        )

    def run_and_fail_after(method_name: str, known_rebuilds: list) -> None:
        def write_then_fail(self, name, rows, write=getattr(Warehouse, method_name)):
            write(self, name, rows)
            if name == DROP_LEDGER:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="by the test"
        ):
            patch.setattr(Warehouse, method_name, write_then_fail)
            stream_drops_across_rebuilds(
                spark, source, database, rebuilds=known_rebuilds
            )

    def list_first_generation_files() -> set[str]:
        files = Warehouse(spark, database).read(DROP_LEDGER).inputFiles()
        return {file for file in files if "generation=0" in file}

    append_stream_file(source, DROPS, first_batch * 2)
    run_and_assert_ledger(first_batch, rebuilds[:1])
    append_stream_file(source, DROPS, world[DROPS])
    run_and_fail_after("append_rows", rebuilds[:1])
    files_before = list_first_generation_files()
    run_and_fail_after("overwrite_partitions", rebuilds)
    run_and_assert_ledger(world[DROPS], rebuilds)
    assert list_first_generation_files() == files_before != set()


def test_ledger_is_empty_without_drops_variants_or_rebuilds(spark, tmp_path):
    source = write_world(tmp_path, {DROPS: []})
    assert stream_drops_across_rebuilds(spark, source, rebuilds=[]).collect() == []
