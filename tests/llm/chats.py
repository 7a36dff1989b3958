"""Brute-force reference implementation of conversation repair."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import pairwise

ROLES = ("user", "assistant")


def find_faults(rows: list[tuple]) -> list[str | None]:
    seen, faults = set(), []
    for _, role, text in rows:
        stripped = text.strip(" \t\n\x0b\x0c\r")
        if not stripped:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def find_min_cost_repair(
    rows: list[tuple], rerole=1, delete=2, insert=5, truncated=5
) -> tuple[int, str, list]:
    """Search all edit sequences for the cheapest repair of ordered ``(turn, role, text)`` rows.

    Return the cost, the audit string and the repaired ``(role, text)`` turns.
    """
    faults, best = find_faults(rows), (delete * len(rows), "D" * len(rows), [])

    def search(index: int, cost: int, audit: str, turns: list) -> None:
        nonlocal best
        role_initials = "".join(role[:1] or "?" for role, _ in turns)
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", role_initials):
            return
        if index == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            best = min(best, (cost, audit, turns))
        if index < len(rows):
            _, role, text = rows[index]
            if faults[index] in (None, "truncated"):
                keep_cost = cost + truncated * (faults[index] == "truncated")
                search(index + 1, keep_cost, audit + "K", [*turns, (role, text)])
                for new_role in ROLES:
                    search(
                        index + 1,
                        keep_cost + rerole,
                        audit + "R",
                        [*turns, (new_role, text)],
                    )
            search(index + 1, cost + delete, audit + "D", turns)
        for new_role in ROLES:
            search(index, cost + insert, audit + "I", [*turns, (new_role, "")])

    search(0, 0, "", [])
    return best


def build_repair_report(rows: list[tuple], **costs: int) -> tuple[dict, list]:
    """Return the metrics and repaired turns for one conversation's ``(turn, role, text)`` rows."""
    filled = [(turn, role or "", text or "") for turn, role, text in rows]
    rows = sorted(filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_ids = {turn for turn, _, _ in rows} - {None}
    faults = find_faults(rows)
    transitions = [a[1][:1] + b[1][:1] for a, b in pairwise(rows)]
    cost, audit, turns = find_min_cost_repair(rows, **costs)
    return {
        "gaps": max(turn_ids) - min(turn_ids) + 1 - len(turn_ids) if turn_ids else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            transition not in ("su", "ua", "au") for transition in transitions
        ),
        "cost": cost,
        "audit": audit,
    }, turns


def hash_turns(turns: list[tuple[str, str]]) -> str:
    return sha256(
        "\n".join(f"{role}:{text}" for role, text in turns).encode()
    ).hexdigest()
