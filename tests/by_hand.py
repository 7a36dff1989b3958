"""Row-by-row reference implementations of the randomized jobs, with defaults hard-coded."""

from __future__ import annotations

import hashlib
import math
import struct
from collections import defaultdict

import xxhash

from tests.worlds import MEASURES, START

SEED = 42
SLOT_FIELDS = ("spellid", "spelltrigger", "spellppmrate", "spellcooldown")
EFFECT_COLUMNS = [f"{field}_{n}" for n in range(1, 6) for field in SLOT_FIELDS]


def pack_long(value: int | None) -> bytes | None:
    return None if value is None else struct.pack("<q", value)


def make_row_rng(*keys: bytes | None, seed: int = SEED):
    """Return a deterministic uniform sampler for the row identified by ``keys``."""

    def draw(purpose: str, low: float = 0.0, high: float = 1.0) -> float:
        salt = int(
            hashlib.blake2b(f"{seed}|{purpose}".encode(), digest_size=7).hexdigest(), 16
        )
        state = 42
        for key in keys:
            for part in (pack_long(salt), key):
                if part is not None:
                    state = xxhash.xxh64_intdigest(part, state)
        return low + (state >> 11) * ((high - low) / 2**53)

    return draw


def pick(row: dict, *columns: str) -> dict:
    return {name: row[name] for name in columns}


def originals(world) -> list[dict]:
    variant_keys = {row["new_entry"] for row in world["variable_loot_ref"]}
    return [row for row in world["item_template"] if row["entry"] not in variant_keys]


def is_eligible(row: dict) -> bool:
    if row["name"] is None or row["requiredreputationfaction"] != 0:
        return False
    name = row["name"].lower()
    is_excluded = any(
        text in name for text in ("gladiator", "high warlord", "grand marshal")
    )
    class_ok = row["class"] == 4 or (row["class"] == 2 and (row["dmg_min1"] or 0) > 5)
    quality_ok = row["quality"] == 4 or (row["quality"], row["itemlevel"]) == (3, 115)
    binding_ok = (row["bonding"], row["requiredlevel"]) == (1, 70)
    level_ok = (row["itemlevel"] or 0) > 199 or (binding_ok and quality_ok)
    return (
        class_ok
        and level_ok
        and not is_excluded
        and not name.startswith("chancellor's")
    )


def dps(row: dict | None) -> float | None:
    if row is None or not row["delay"] or None in (row["dmg_min1"], row["dmg_max1"]):
        return None
    return (row["dmg_min1"] + row["dmg_max1"]) / 2 / row["delay"] * 1000


def max_dps_by_subclass(rows) -> dict[int, float]:
    by_subclass = defaultdict(list)
    for row in rows:
        if dps(row) is not None:
            by_subclass[row["subclass"]].append(dps(row))
    return {subclass: max(values) for subclass, values in by_subclass.items()}


def apply_jitter(row: dict, draw, columns=MEASURES, low=0.9, high=1.2) -> dict:
    result = dict(row)
    for name in columns:
        if row[name] is not None:
            value = row[name] * draw(f"{name}_factor", low, high)
            int_value = min(max(round(value), -(2**31)), 2**31 - 1)
            result[name] = int_value if isinstance(row[name], int) else value
    return result


def roll_sockets(row: dict, draw) -> dict:
    result = dict(row)
    for name, colour in {
        "socketcolor_1": 8,
        "socketcolor_2": 4,
        "socketcolor_3": 2,
    }.items():
        if (row[name] or 0) <= 0 and draw(f"socket {name}") <= 0.2:
            result[name] = colour
    return result


def can_gain_effects(row: dict) -> bool:
    return row["class"] == 2 and row["subclass"] is not None


def flags(row: dict, draw, max_dps: dict[int, float]) -> list[int]:
    if (
        not can_gain_effects(row)
        or dps(row) is None
        or not max_dps.get(row["subclass"])
    ):
        return [0] * 5
    threshold = 1.075 - dps(row) / (max_dps[row["subclass"]] * 0.7) * 0.15
    return [
        int(draw(f"_flag_{n}") > min(round(threshold, 4), 0.975)) for n in range(1, 6)
    ]


def fill_effect_slots(
    row: dict, draw, max_dps: dict[int, float], catalog: list[dict]
) -> dict:
    result = dict(row)
    spell_ids = sorted(effect["spell_id"] for effect in catalog)
    for n, flag in enumerate(flags(row, draw, max_dps), 1):
        if flag and row[f"spellid_{n}"] == 0:
            values = spell_ids[int(draw(f"_pick_{n}", 0, len(spell_ids)))], 2, 99.0, 100
            result |= {
                f"{field}_{n}": value for field, value in zip(SLOT_FIELDS, values)
            }
    return result


def roll_proc_rates(row: dict, draw, catalog: list[dict]) -> dict:
    result = dict(row)
    powers = {effect["spell_id"]: effect["power"] for effect in catalog}
    for n in range(1, 6):
        rate_col = f"spellppmrate_{n}"
        power = powers.get(row[f"spellid_{n}"])
        if can_gain_effects(row) and row[rate_col] == 99:
            result[rate_col] = draw(f"rate {rate_col}", 1, 4) / power if power else None
    return result


def build_lineage(source_keys, high_water_mark: int, copies: int = 50) -> list[dict]:
    pairs = [(value, entry) for value in range(copies) for entry in sorted(source_keys)]
    return [
        {"new_entry": high_water_mark + 2 + position, "entry": entry, "value": value}
        for position, (value, entry) in enumerate(pairs)
    ]


def rebuild_lineage(world) -> list[dict]:
    rows = originals(world)
    eligible_keys = [row["entry"] for row in rows if is_eligible(row)]
    return build_lineage(eligible_keys, max(row["entry"] for row in rows))


def variants(
    source_rows, lineage, catalog=None, existing_rows=(), seed: int = SEED
) -> list[dict]:
    """Generate one randomized variant per lineage row, adding effects if ``catalog`` is given."""
    by_key = {row["entry"]: row for row in source_rows}
    rolls = []
    for record in lineage:
        draw = make_row_rng(
            pack_long(record["entry"]), pack_long(record["value"]), seed=seed
        )
        variant = {**by_key[record["entry"]], "entry": record["new_entry"]}
        rolls.append((roll_sockets(apply_jitter(variant, draw), draw), draw))
    if catalog is None:
        return [row for row, _ in rolls]
    max_dps = max_dps_by_subclass([*existing_rows, *(row for row, _ in rolls)])
    return [
        roll_proc_rates(fill_effect_slots(row, draw, max_dps, catalog), draw, catalog)
        for row, draw in rolls
    ]


def loot_rows(world) -> list[dict]:
    return [
        {"loot_table": kind, **row}
        for kind in ("creature", "reference")
        for row in world[f"{kind}_loot_template"]
    ]


def latest_per_key(changes, keys: tuple[str, ...], *order_by: str) -> list[dict]:
    ordered = sorted(changes, key=lambda change: [change[name] for name in order_by])
    return list(
        {tuple(change[name] for name in keys): change for change in ordered}.values()
    )


class Rotation:
    def __init__(self, lineage, copies: int = 50, passes: float = 10, seed: int = SEED):
        self.copies = copies
        self.passes = passes
        self.seed = seed
        self.candidates = defaultdict(list)
        for record in sorted(lineage, key=lambda record: record["value"]):
            if 1 <= record["value"] < copies:
                self.candidates[record["entry"]].append(record)

    def winner(self, key: int | None, *row_key: bytes | None, day: int | None = 0):
        """Simulate the trials in order and return the selected key, copy number and pass number."""
        draw = make_row_rng(*row_key, pack_long(key), pack_long(day), seed=self.seed)(
            "rotation"
        )
        miss_probability, pass_no = 1.0, 1
        while day is not None and self.candidates[key] and pass_no <= self.passes:
            for candidate in self.candidates[key]:
                miss_probability *= 1 - 1 / (self.copies - 1)
                if draw < 1 - miss_probability:
                    return candidate["new_entry"], candidate["value"], pass_no
            pass_no += 1
        return key, None, None

    def of(self, row: dict, day: int | None = 0) -> dict:
        row_key = row["loot_table"].encode(), pack_long(row["entry"])
        key, copy_no, pass_no = self.winner(row["item"], *row_key, day=day)
        extra = {"pass_no": pass_no} if math.isinf(self.passes) else {}
        return {
            **row,
            "source_item": row["item"],
            "item": key,
            "copy_no": copy_no,
            **extra,
        }

    def of_drops(self, drops) -> list[dict]:
        resolved = []
        for drop in latest_per_key(drops, ("drop_id",), "drop_id"):
            timestamp = drop["dropped_at"]
            day = (
                (timestamp - START).days
                if timestamp is not None and timestamp >= START
                else None
            )
            row = pick(drop, "drop_id", "dropped_at", "loot_table", "entry", "item")
            resolved.append({**self.of(row, day), "rotation_day": day})
        return resolved
