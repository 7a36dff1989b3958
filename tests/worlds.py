"""Small synthetic game databases for tests, including intentionally invalid rows."""

from __future__ import annotations

import random
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2023, 11, 9, 3, 45)
STATS = [f"stat_value{n}" for n in range(1, 11)]
MEASURES = ["dmg_min1", "dmg_max1", "armor", "block", *STATS]
HOT_ITEM = 1

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "\\N",
    "\\\\N",
    "\\n is no line break",
    'a, "b"\tc',
    "line\nfeed and\r\nreturn\r",
    " padded ",
    "ends in \\",
    "nul\0byte",
    "Ünïcödé 剣 🗡",
    "\N{BYTE ORDER MARK}mark",
]

INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
TEXT, TIME = pa.string(), pa.timestamp("us")

# The type and the default value of each column. The default item is eligible armor.
_SLOT_FIELDS = {
    "spellid": (LONG, 0),
    "spelltrigger": (INT, 0),
    "spellppmrate": (DOUBLE, 0.0),
    "spellcooldown": (INT, -1),
}
_ITEM_FIELDS = {
    "entry": (LONG, None),
    "class": (INT, 4),
    "subclass": (INT, 0),
    "name": (TEXT, "Plain Helm"),
    "quality": (INT, 4),
    "sellprice": (LONG, 100),
    "inventorytype": (INT, 1),
    "itemlevel": (INT, 120),
    "requiredlevel": (INT, 70),
    "requiredreputationfaction": (INT, 0),
    "bonding": (INT, 1),
    **dict.fromkeys(["dmg_min1", "dmg_max1"], (DOUBLE, 0.0)),
    **dict.fromkeys(["delay", "armor", "block"], (INT, 0)),
    **{
        f"stat_{suffix}{n}": (INT, 0)
        for n in range(1, 11)
        for suffix in ("type", "value")
    },
    **{f"socketcolor_{n}": (INT, 0) for n in range(1, 4)},
    **{f"{name}_{n}": spec for n in range(1, 6) for name, spec in _SLOT_FIELDS.items()},
    "description": (TEXT, ""),
}
_LOOT_FIELDS = {
    "entry": (LONG, None),
    "item": (LONG, None),
    "reference": (LONG, None),
    "chance": (DOUBLE, 50.0),
    **dict.fromkeys(["questrequired", "groupid"], (INT, 0)),
    **dict.fromkeys(["mincount", "maxcount"], (INT, 1)),
    "remark": (TEXT, None),
}
_ITEM_TYPES = {name: dtype for name, (dtype, _) in _ITEM_FIELDS.items()}
_LOOT_TYPES = {name: dtype for name, (dtype, _) in _LOOT_FIELDS.items()}

TABLE_SCHEMAS = {
    "item_template": _ITEM_TYPES,
    "variable_loot_ref": {"new_entry": LONG, "entry": LONG, "value": INT},
    "proc_spell": {"spell_id": LONG, "name": TEXT, "power": INT},
    "proc_spell_csv": {"line_no": LONG, "raw_line": TEXT},
    "creature_loot_template": _LOOT_TYPES,
    "reference_loot_template": _LOOT_TYPES,
    "item_changes": {
        "change_id": LONG,
        "changed_at": TIME,
        "change_kind": TEXT,
        **_ITEM_TYPES,
    },
    "loot_edits": {
        "edit_id": LONG,
        "edited_at": TIME,
        "edit_kind": TEXT,
        "loot_table": TEXT,
        **_LOOT_TYPES,
    },
    "loot_drops": {
        "drop_id": LONG,
        "dropped_at": TIME,
        "logged_at": TIME,
        "player_id": LONG,
        "loot_table": TEXT,
        "entry": LONG,
        "item": LONG,
        "quantity": INT,
    },
    "item_instance": {
        "guid": LONG,
        "player_id": LONG,
        "item": LONG,
        "acquired_at": TIME,
        "equipped": pa.bool_(),
    },
    "part": {"p_partkey": LONG, "p_name": TEXT, "p_size": INT, "p_retailprice": DOUBLE},
    "lineitem": {
        "l_orderkey": LONG,
        "l_partkey": LONG,
        "l_linenumber": INT,
        "l_shipdate": TIME,
    },
}

World = dict[str, list[dict]]


def item(entry: int, item_class: int | None = 4, **values) -> dict:
    defaults = {name: default for name, (_, default) in _ITEM_FIELDS.items()}
    return {**defaults, "entry": entry, "class": item_class, **values}


def make_weapon(
    entry: int, low: float | None = 100.0, high: float | None = 180.0, **values
) -> dict:
    return item(
        entry, 2, **{"dmg_min1": low, "dmg_max1": high, "delay": 2000, **values}
    )


def loot(
    entry: int, item: int | None = None, reference: int | None = None, **values
) -> dict:
    defaults = {name: default for name, (_, default) in _LOOT_FIELDS.items()}
    return {**defaults, "entry": entry, "item": item, "reference": reference, **values}


def make_row(table: str, *values) -> dict:
    return dict(zip(TABLE_SCHEMAS[table], values, strict=True))


def to_arrow(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(TABLE_SCHEMAS[table]))


def write_world(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write only the given tables to a source folder as Parquet and return its path."""
    folder.mkdir(exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(to_arrow(table, rows), folder / f"{table}.parquet")
    return str(folder)


def append_stream_file(source: str, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to a streaming source table."""
    folder = Path(source) / f"{table}.parquet"
    folder.mkdir(exist_ok=True)
    # Spark ignores underscore-prefixed files, so a running stream never reads a partial write.
    temp_path = folder / "_unfinished"
    pq.write_table(to_arrow(table, rows), temp_path)
    temp_path.rename(folder / f"part-{len(list(folder.iterdir()))}.parquet")


def _inject_nulls(
    rng: random.Random, row: dict, null_rate: float, required_cols: tuple[str, ...]
) -> dict:
    return {
        name: None if name not in required_cols and rng.random() < null_rate else value
        for name, value in row.items()
    }


def _random_item(rng: random.Random, entry: int) -> dict:
    low = rng.choice(
        [3.0, 5.0, -20.0, *(float(rng.randint(40, 300)) for _ in range(12))]
    )
    names = [
        "Twin Blade",
        "Twin Blade",
        f"Relic {entry}",
        f"Relic {entry}",
        f"Charm {entry}",
    ]
    name_filter_cases = [
        "Old GLADIATOR Helm",
        "chancellor's Cap",
        "Lost Chancellor's Cap",
        "Chancellor’s Cap",
    ]
    row = item(
        entry,
        rng.choice([2, 2, 2, 4, 4, 7]),
        subclass=rng.choice([0, 0, 0, 1, 7]),
        name=rng.choice(
            [*names, *names, rng.choice(name_filter_cases), rng.choice(EDGE_CASE_TEXTS)]
        ),
        quality=rng.choice([2, 3, 4, 4]),
        itemlevel=rng.choice([115, 116, 199, 200, 245, 264]),
        requiredreputationfaction=rng.choice([0] * 15 + [900]),
        dmg_min1=low,
        dmg_max1=low * rng.choice([0.5, 0.9, 1, 1.25, 4 / 3, 1.8]),
        delay=rng.choice([0, 1500, 2000, 2000, 2600, 3400]),
        armor=rng.choice([0, 1, 900]),
        description=rng.choice(EDGE_CASE_TEXTS),
    )
    for n in range(1, rng.randint(1, 6)):
        row[f"stat_type{n}"], row[f"stat_value{n}"] = rng.randint(0, 6), rng.randint(
            -10, 90
        )
    for n in range(1, 4):
        row[f"socketcolor_{n}"] = rng.choice([0, 0, 0, -1, 1, 8])
    for n in range(1, 6):
        if rng.random() < 0.25:
            row[f"spellid_{n}"] = rng.choice([-1, 0, 701, 702, 707, 999_999])
            row[f"spellppmrate_{n}"] = rng.choice([1.5, 99.0])
    return _inject_nulls(rng, row, 0.03, ("entry",))


def make_random_variant(rng: random.Random, source: dict, entry: int) -> dict:
    row = {**source, "entry": entry}
    for name in MEASURES:
        if row[name]:
            scaled = row[name] * rng.uniform(0.9, 1.2)
            row[name] = scaled if name.startswith("dmg") else round(scaled)
    for n, color in enumerate([8, 4, 2], 1):
        if rng.random() < 0.2:
            row[f"socketcolor_{n}"] = color
    for n in range(1, 6):
        if rng.random() < 0.15:
            row[f"spellid_{n}"], row[f"spellppmrate_{n}"] = rng.randint(
                701, 704
            ), rng.uniform(0, 4)
    return row


def _generate_items_and_lineage(rng: random.Random) -> tuple[list[dict], list[dict]]:
    source_items = [
        make_weapon(HOT_ITEM, stat_type1=3, stat_value1=40),
        item(2, armor=1),
        make_weapon(3, subclass=None, spellid_1=701, spellppmrate_1=99.0),
        make_weapon(4, 10.0, -10.0, subclass=9),
        make_weapon(5, subclass=8, delay=-1000),
        make_weapon(6, 900.0, 990.0, subclass=8, delay=-100),
        *(_random_item(rng, entry) for entry in rng.sample(range(10, 900), 90)),
    ]
    orphan_variants = [
        make_random_variant(rng, source_items[0], entry)
        for entry in range(1000, 1030, 2)
    ]
    duplicates = [
        {**rng.choice(orphan_variants[:3]), "entry": entry}
        for entry in range(1001, 1040, 2)
    ]
    boundary_items = [
        item(2000, armor=2**31 - 1, stat_value1=-(2**31), stat_value2=-(2**31)),
        make_weapon(2001, itemlevel=2**31 - 1),
        make_weapon(2002, itemlevel=-5),
        item(2**33 + 1),
    ]
    items = [*source_items, *orphan_variants, *duplicates, *boundary_items]
    lineage = []
    copy_number_sets = [range(50)] * 4 + [
        [0],
        [7],
        range(0, 50, 9),
        [-1, 3, 50],
        range(1, 51),
    ]
    for index, source in enumerate(
        [*source_items[:20], item(950), *source_items[20:24]]
    ):
        values = (
            range(300)
            if index == 0
            else copy_number_sets[index % len(copy_number_sets)]
        )
        for value in values:
            variant_id = 2**33 + 2 + len(lineage) if lineage else 2**33
            lineage.append(
                make_row("variable_loot_ref", variant_id, source["entry"], value)
            )
            if index % 3 == 1 or (index != 9 and rng.random() < 0.9):
                items.append(
                    _inject_nulls(
                        rng,
                        make_random_variant(rng, source, variant_id),
                        0.002,
                        ("entry",),
                    )
                )
    rng.shuffle(items)
    return items, lineage


def _generate_loot_tables(
    rng: random.Random, item_ids: list[int | None]
) -> tuple[list[dict], list[dict]]:
    def make_loot_row(entry: int, reference: int | None = None) -> dict:
        item_id = (
            rng.choice(item_ids) if reference is None or rng.random() < 0.2 else None
        )
        chance = rng.choice([None, -5.0, 0.0, 12.5, 50.0, 80.0, 100.0, 250.0])
        return loot(
            entry,
            item_id,
            reference,
            chance=chance,
            remark=rng.choice([None, "", "Note"]),
        )

    chain_edges = [(n, n + 1) for n in range(1, 13)]
    cycle_edges = [
        (20, 21),
        (21, 22),
        (22, 23),
        (23, 24),
        (24, 20),
        (22, 20),
        (24, 30),
        (2, 21),
    ]
    other_edges = [
        (30, 31),
        (31, 30),
        (31, 31),
        (31, 999),
        (40, 41),
        (41, 40),
        (41, 20),
        (1, 3),
        (1, 3),
    ]
    reference_loot = [
        make_loot_row(*edge) for edge in chain_edges + cycle_edges + other_edges
    ]
    reference_loot += [
        make_loot_row(rng.choice([*range(1, 14), 20, 23, 31, 40, 50]))
        for _ in range(70)
    ]
    reference_loot += [loot(40, 4), loot(50, 4), loot(50, 4), loot(13, 5)]
    creature_loot = [
        make_loot_row(rng.choice([1, rng.randint(1, 150), rng.randint(1, 150)]))
        for _ in range(700)
    ]
    creature_loot += [
        make_loot_row(rng.randint(1, 170), rng.choice([1, 1, 7, 22, 31, 998]))
        for _ in range(90)
    ]
    return creature_loot + creature_loot[::20], reference_loot


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order, with about 20% of them duplicated."""
    with_duplicates = rows + rng.sample(rows, len(rows) // 5)
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp within a microsecond of a quarter hour, to test ties and boundaries."""
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, -1, 1]))
    return (
        START
        + timedelta(days=rng.randint(-2, 8), minutes=15 * rng.randint(-6, 9))
        + jitter
    )


def _random_change_kind(rng: random.Random) -> str:
    return rng.choice(["upsert", "upsert", "upsert", "DELETE", "delete"])


def make_edge_case_world() -> World:
    """Build a test database with nulls, duplicates and dangling references throughout.

    The loot tables are skewed: about a third of their rows reference a single item.
    """
    rng = random.Random(7)
    items, lineage = _generate_items_and_lineage(rng)
    source_ids = sorted({row["entry"] for row in lineage})
    variant_ids = [row["new_entry"] for row in lineage]
    listed_ids = [item_id for item_id in source_ids if item_id not in (4, 5, 6)]
    item_ids = (
        [HOT_ITEM] * 16
        + listed_ids
        + [*variant_ids[1:4], *rng.sample(variant_ids, 3), 1000, 77_777, None]
    )
    creature_loot, reference_loot = _generate_loot_tables(rng, item_ids)

    changes, edits, drops, instances = [], [], [], []
    for event_id in range(70):
        entry = rng.choice(
            [
                HOT_ITEM,
                rng.choice(source_ids),
                rng.choice([*variant_ids[:3], 5000, 5001]),
            ]
        )
        metadata = {
            "change_id": event_id,
            "changed_at": _random_timestamp(rng),
            "change_kind": _random_change_kind(rng),
        }
        changes.append({**metadata, **_random_item(rng, entry)})
    for event_id in range(200):
        loot_table, loot_rows = rng.choice(
            [("creature", creature_loot[:120]), ("reference", reference_loot)]
        )
        row = {
            **rng.choice(loot_rows),
            **rng.choice([{}, {"chance": 1.0}, {"item": rng.choice(item_ids)}]),
        }
        metadata = {
            "edit_id": event_id,
            "edited_at": _random_timestamp(rng),
            "edit_kind": _random_change_kind(rng),
        }
        edits.append({**metadata, "loot_table": loot_table, **row})
    for event_id in range(900):
        loot_table, loot_rows = rng.choice(
            [("creature", creature_loot), ("reference", reference_loot)]
        )
        row, dropped_at, player_id = (
            rng.choice(loot_rows),
            _random_timestamp(rng),
            rng.choice([1, rng.randint(1, 9)]),
        )
        logged_at = dropped_at + timedelta(hours=rng.choice([-1, 0, 0, 5, 60]))
        drop = (
            event_id,
            dropped_at,
            logged_at,
            player_id,
            loot_table,
            row["entry"],
            row["item"],
            rng.randint(-1, 4),
        )
        required_cols = ("drop_id", "logged_at", "loot_table", "entry")
        drops.append(
            _inject_nulls(rng, make_row("loot_drops", *drop), 0.04, required_cols)
        )
    for guid in range(600):
        item_id = rng.choice(
            [
                variant_ids[5],
                rng.choice(variant_ids),
                rng.choice([*variant_ids, *item_ids]),
            ]
        )
        instance = (
            guid,
            rng.randint(1, 6),
            item_id,
            _random_timestamp(rng),
            rng.random() < 0.4,
        )
        instances.append(
            _inject_nulls(rng, make_row("item_instance", *instance), 0.08, ("guid",))
        )

    csv_lines = [
        "\N{BYTE ORDER MARK}name,spell_id,power\r",
        *(
            "Spark,11,9\r",
            "Spark,11,2\r",
            " Écho's  Veil , 012 , 5 ",
            "Again,12,1",
            "Again,0011,3",
        ),
        *("", "  \r", "\t", "\r\r", "Twice,13,1\r\r"),
        *("Short,14", "Long,15,1,", ",16,1", "Zero,17,0"),
        *(
            '"Quoted, name",18,1',
            '"Quoted",19,1',
            "Big,1234567890,1",
            "Digits,٢٠,1",
            "Sign,+21,1",
        ),
        "name,spell_id,power",
    ]
    parts = [
        make_row(
            "part", 3 * n, rng.choice(["Big WIDGET", "bolt", "gear"]), n % 50, 10.0 + n
        )
        for n in range(80)
    ]
    order_lines = [
        make_row(
            "lineitem", n // 3, rng.choice([120, rng.randint(0, 250)]), n % 3, START
        )
        for n in range(500)
    ]
    return {
        "item_template": items,
        "variable_loot_ref": lineage,
        "proc_spell": [
            make_row("proc_spell", 701 + n, f"Effect {n}", (n + 1) % 7)
            for n in range(7)
        ],
        "proc_spell_csv": [
            make_row("proc_spell_csv", 5 + 2 * n, line)
            for n, line in enumerate(csv_lines)
        ],
        "creature_loot_template": creature_loot,
        "reference_loot_template": reference_loot,
        "item_changes": _shuffle_with_duplicates(rng, changes),
        "loot_edits": _shuffle_with_duplicates(rng, edits),
        "loot_drops": _shuffle_with_duplicates(rng, drops),
        "item_instance": instances,
        "part": [_inject_nulls(rng, row, 0.05, ("p_partkey",)) for row in parts],
        "lineitem": _shuffle_with_duplicates(
            rng, [_inject_nulls(rng, row, 0.05, ("l_orderkey",)) for row in order_lines]
        ),
    }
