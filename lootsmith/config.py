"""Load profiles by applying overrides from a TOML file to the defaults."""

from __future__ import annotations

import tomllib
from dataclasses import fields, is_dataclass, replace
from datetime import timedelta
from pathlib import Path
from typing import Any

from lootsmith.errors import InvalidInput
from lootsmith.profiles import (
    GEAR,
    LOOT,
    EffectSlot,
    NameFilter,
    RotationProfile,
    VariantProfile,
)


def _parse_rule_condition(spec: str | dict[str, Any]) -> str | NameFilter:
    return spec if isinstance(spec, str) else _apply_overrides(NameFilter("name"), spec)


_CONVERTERS = {
    "rule": lambda specs: {
        label: _parse_rule_condition(spec) for label, spec in specs.items()
    },
    "slots": lambda slots: tuple(EffectSlot(**slot) for slot in slots),
    "every": lambda interval: timedelta(**interval),
}


def _apply_overrides(defaults: Any, overrides: dict[str, Any]) -> Any:
    field_names = [field.name for field in fields(defaults)]
    changes = {}
    for name, value in overrides.items():
        if name not in field_names:
            raise InvalidInput(
                f"unknown setting {name}; expected one of {', '.join(field_names)}"
            )
        if name in _CONVERTERS:
            changes[name] = _CONVERTERS[name](value)
        elif name == "effects" and value is False:
            changes[name] = None
        elif is_dataclass(getattr(defaults, name)):
            changes[name] = _apply_overrides(getattr(defaults, name), value)
        else:
            changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(defaults, **changes)


def load_profiles(path: str) -> tuple[VariantProfile, RotationProfile]:
    """Return the default profiles with the file's ``[variants]`` and ``[rotation]`` overrides.

    A ``rule`` replaces the default rule entirely, and ``effects = false`` disables the effects
    stage. The rotation inherits ``copies`` from the variant profile unless overridden.
    """
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    profile = _apply_overrides(GEAR, settings.pop("variants", {}))
    rotation = _apply_overrides(
        LOOT, {"copies": profile.copies, **settings.pop("rotation", {})}
    )
    if settings:
        raise InvalidInput(
            f"unknown setting {', '.join(settings)}; expected variants or rotation"
        )
    return profile, rotation
