"""User-facing configuration: eligibility rules, column names and constants.

``GEAR`` and ``LOOT`` are the defaults for a game's item and loot tables. Derive other profiles with
``dataclasses.replace``, or build new ones for tables of any schema.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from fractions import Fraction
from typing import NamedTuple

from lootsmith.errors import InvalidInput
from lootsmith.schemas import ITEMS, LINEAGE

DEFAULT_SEED = 42


@dataclass(frozen=True)
class NameFilter:
    """Case-insensitive name patterns to exclude. Patterns are literal text, without wildcards."""

    column: str
    contains: tuple[str, ...] = ()
    starts_with: tuple[str, ...] = ()


Rule = Mapping[str, str | NameFilter]
"""Named conditions that a row must all satisfy, each an SQL predicate or a name filter."""


@dataclass(frozen=True)
class Jitter:
    """Columns that are each multiplied by an independent uniform factor in ``[low, high)``."""

    columns: tuple[str, ...]
    low: float = 0.9
    high: float = 1.2

    def __post_init__(self) -> None:
        if not 0 < self.low < self.high:
            raise InvalidInput(
                f"factors need 0 < low < high, not [{self.low}, {self.high})"
            )

    @property
    def spread(self) -> Fraction:
        """The ratio ``high / low``, as an exact fraction of the given decimal values."""
        return Fraction(str(self.high)) / Fraction(str(self.low))


@dataclass(frozen=True)
class Sockets:
    """Socket columns that, when empty, are set to their colour with probability ``chance``."""

    colours: Mapping[str, int]
    chance: float = 0.2

    def __post_init__(self) -> None:
        if not 0 <= self.chance <= 1:
            raise InvalidInput(f"a chance lies between 0 and 1, not at {self.chance}")


class EffectSlot(NamedTuple):
    """The four columns that describe one effect of an item."""

    effect: str
    trigger: str
    rate: str
    cooldown: str


@dataclass(frozen=True)
class EffectCurve:
    """The probability that a slot stays empty: ``min(base - relative_dps / pivot * slope, cap)``.

    ``relative_dps`` is a row's damage per second divided by its group's maximum. With the defaults,
    the fill probability ranges from 2.5% for weak weapons to 13.93% for the best one.
    """

    base: float = 1.075
    pivot: float = 0.7
    slope: float = 0.15
    cap: float = 0.975


@dataclass(frozen=True)
class Effects:
    """Settings for assigning catalog effects: eligible rows, probabilities and values to write."""

    slots: tuple[EffectSlot, ...]
    applies_to: str = "class = 2"
    group: str = "subclass"
    damage_low: str = "dmg_min1"
    damage_high: str = "dmg_max1"
    delay_ms: str = "delay"
    curve: EffectCurve = EffectCurve()
    trigger: int = 2
    cooldown: int = 100
    placeholder_rate: float = 99.0
    rate_low: float = 1.0
    rate_high: float = 4.0

    @property
    def columns(self) -> list[str]:
        """All columns of all slots."""
        return [column for slot in self.slots for column in slot]

    @property
    def effect_columns(self) -> list[str]:
        """The effect ID column of each slot."""
        return [slot.effect for slot in self.slots]

    @property
    def scoring_columns(self) -> list[str]:
        """The columns used to compute a row's DPS relative to its group."""
        return [self.group, self.damage_low, self.damage_high, self.delay_ms]


@dataclass(frozen=True)
class VariantProfile:
    """Settings for generating variants from ``table``, whose integer key column is ``key``."""

    key: str
    rule: Rule
    jitter: Jitter
    copies: int = 50
    sockets: Sockets = Sockets({})
    effects: Effects | None = None
    table: str = ITEMS

    def __post_init__(self) -> None:
        if self.copies < 1:
            raise InvalidInput(f"at least one copy is needed, not {self.copies}")

    @property
    def lineage_table(self) -> str:
        """The name of the table that lists the variants of ``table``."""
        return LINEAGE if self.table == ITEMS else f"{self.table}_lineage"

    @property
    def is_for_game_items(self) -> bool:
        """Whether this profile targets the game's item table, keyed by ``entry``."""
        return (self.table, self.key.lower()) == (ITEMS, "entry")

    @property
    def needed_effects(self) -> Effects:
        """The effects settings, for jobs that require them. Raises if the profile has none."""
        if self.effects is None:
            raise InvalidInput("this job is about effects, but the profile has none")
        return self.effects

    @property
    def effect_columns(self) -> list[str]:
        """The columns in which a variant may gain an effect; empty if ``effects`` is not set."""
        return self.effects.effect_columns if self.effects else []

    @property
    def rolled_columns(self) -> list[str]:
        """The non-key columns in which a variant may differ from its source."""
        effect_columns = self.effects.columns if self.effects else []
        return [*self.jitter.columns, *self.sockets.colours, *effect_columns]


@dataclass(frozen=True)
class RotationProfile:
    """Settings for remapping the ``foreign_key`` column to random variants each period.

    Rows that differ in ``row_key`` or in their foreign key draw independently. The original foreign
    key is preserved in ``source_column``. ``passes=None`` retries until every row has succeeded.
    """

    foreign_key: str
    row_key: tuple[str, ...]
    source_column: str = "source_key"
    copies: int = 50
    passes: int | None = 10
    start: datetime = datetime(2023, 11, 9, 3, 45)
    every: timedelta = timedelta(days=1)

    def __post_init__(self) -> None:
        if self.copies < 2:
            raise InvalidInput(
                "copy 0 is never drawn, so a rotation needs at least two copies"
            )
        if self.passes is not None and self.passes < 1:
            raise InvalidInput(f"at least one pass is needed, not {self.passes}")
        if self.every <= timedelta(0):
            raise InvalidInput(
                f"the rotation interval must be positive, not {self.every}"
            )

    def check_suits(self, profile: VariantProfile) -> None:
        """Raise if this rotation's copy count differs from that of ``profile``."""
        if profile.copies != self.copies:
            raise InvalidInput(
                f"{profile.copies} copies would be made but {self.copies} rotated"
            )


# Endgame gear: armor (class 4) and real weapons (class 2), excluding player-versus-player rewards,
# unobtainable items and items sold for reputation.
GEAR = VariantProfile(
    key="entry",
    rule={
        "kind": "class = 4 OR (class = 2 AND dmg_min1 > 5)",
        "level": (
            "itemlevel > 199 OR (bonding = 1 AND requiredlevel = 70"
            " AND (quality = 4 OR (quality = 3 AND itemlevel = 115)))"
        ),
        "name": NameFilter(
            "name",
            contains=("gladiator", "high warlord", "grand marshal"),
            starts_with=("chancellor's",),
        ),
        "reputation": "requiredreputationfaction = 0",
    },
    jitter=Jitter(
        (
            "dmg_min1",
            "dmg_max1",
            "armor",
            "block",
            *(f"stat_value{n}" for n in range(1, 11)),
        )
    ),
    # The game's colour codes: 8 is blue, 4 yellow and 2 red.
    sockets=Sockets({"socketcolor_1": 8, "socketcolor_2": 4, "socketcolor_3": 2}),
    effects=Effects(
        tuple(
            EffectSlot(
                f"spellid_{n}",
                f"spelltrigger_{n}",
                f"spellppmrate_{n}",
                f"spellcooldown_{n}",
            )
            for n in range(1, 6)
        )
    ),
)

LOOT = RotationProfile(
    foreign_key="item", row_key=("loot_table", "entry"), source_column="source_item"
)
