"""Table names, declared schemas and schema validation for the game's tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lootsmith.errors import InvalidInput

ITEMS = "item_template"
LINEAGE = "variable_loot_ref"
CATALOG = "proc_spell"
CATALOG_LINES = "proc_spell_csv"
ITEM_CHANGES = "item_changes"
LOOT_EDITS = "loot_edits"
DROPS = "loot_drops"
INSTANCES = "item_instance"
UNMIGRATED_INSTANCES = "unmigrated_item_instance"

# Both mappings are keyed by the value of the ``loot_table`` column.
LIVE_LOOT = {
    "creature": "creature_loot_template",
    "reference": "reference_loot_template",
}
LOOT_BACKUPS = {
    "creature": "creature_loot_backup",
    "reference": "reference_loot_backup",
}

# The game's item classes: 2 is a weapon and 4 is armor.
IS_WEAPON = "class = 2"
IS_GEAR = "class IN (2, 4)"

STAT_TYPES = [f"stat_type{n}" for n in range(1, 11)]
STAT_VALUES = [f"stat_value{n}" for n in range(1, 11)]

_SLOT_FIELDS = {
    "spellid": "bigint",
    "spelltrigger": "int",
    "spellppmrate": "double",
    "spellcooldown": "int",
}
_ITEM_COLUMNS = {
    "entry": "bigint",
    "class": "int",
    "subclass": "int",
    "name": "string",
    "quality": "int",
    "sellprice": "bigint",
    "inventorytype": "int",
    "itemlevel": "int",
    "requiredlevel": "int",
    "requiredreputationfaction": "int",
    "bonding": "int",
    "dmg_min1": "double",
    "dmg_max1": "double",
    "delay": "int",
    "armor": "int",
    "block": "int",
    **dict.fromkeys([*STAT_TYPES, *STAT_VALUES], "int"),
    **{f"socketcolor_{n}": "int" for n in range(1, 4)},
    **{
        f"{field}_{n}": dtype
        for n in range(1, 6)
        for field, dtype in _SLOT_FIELDS.items()
    },
}
_LOOT_COLUMNS = {
    "entry": "bigint",
    "item": "bigint",
    "reference": "bigint",
    "chance": "double",
}

# Required columns for each table. Batch jobs pass any extra columns through.
COLUMNS: Mapping[str, Mapping[str, str]] = {
    ITEMS: _ITEM_COLUMNS,
    LINEAGE: {"new_entry": "bigint", "entry": "bigint", "value": "int"},
    CATALOG: {"spell_id": "bigint", "name": "string", "power": "int"},
    CATALOG_LINES: {"line_no": "bigint", "raw_line": "string"},
    **dict.fromkeys([*LIVE_LOOT.values(), *LOOT_BACKUPS.values()], _LOOT_COLUMNS),
    ITEM_CHANGES: {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_kind": "string",
        **_ITEM_COLUMNS,
    },
    LOOT_EDITS: {
        "edit_id": "bigint",
        "edited_at": "timestamp_ntz",
        "edit_kind": "string",
        "loot_table": "string",
        **_LOOT_COLUMNS,
    },
    DROPS: {
        "drop_id": "bigint",
        "dropped_at": "timestamp_ntz",
        "logged_at": "timestamp_ntz",
        "player_id": "bigint",
        "loot_table": "string",
        "entry": "bigint",
        "item": "bigint",
        "quantity": "int",
    },
    INSTANCES: {
        "guid": "bigint",
        "player_id": "bigint",
        "item": "bigint",
        "acquired_at": "timestamp_ntz",
        "equipped": "boolean",
    },
}

# Type widths vary between databases, so any type in the declared family is accepted.
_TYPE_FAMILIES = {
    "bigint": IntegralType,
    "int": IntegralType,
    "double": FractionalType,
    "string": StringType,
    "boolean": BooleanType,
    "timestamp_ntz": (TimestampNTZType, TimestampType),
}


def declared_schema(table: str) -> str:
    """Return the declared schema of ``table`` as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table].items())


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the declared schema of ``table`` and return it unchanged.

    Raises ``InvalidInput`` listing every missing column and type mismatch.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for name, dtype in COLUMNS[table].items():
        if name not in actual_types:
            errors.append(f"column {name} is missing")
        elif not isinstance(actual_types[name], _TYPE_FAMILIES[dtype]):
            errors.append(
                f"column {name} is {actual_types[name].simpleString()}, not {dtype}"
            )
    if errors:
        raise InvalidInput(f"{table}: {'; '.join(errors)}")
    return df
