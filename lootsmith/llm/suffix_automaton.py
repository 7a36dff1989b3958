"""Minimum-cost edits that make conversation signatures match the grammar ``(s?(ua)+)?``.

A signature has one symbol per row: ``s``, ``u``, ``a`` or ``o`` for the system, user, assistant or
any other role, uppercase if the row is truncated, and ``x`` for a row that must be deleted. The
optimal remaining edits depend only on the remaining suffix and the grammar state. Signatures are
therefore merged from the end into an acyclic automaton with one node per distinct suffix, and each
node is solved once per state.

Spark sorts the distinct signatures by their reversed string, so those with a common suffix are
adjacent. As in Daciuk et al., "Incremental Construction of Minimal Acyclic Finite-State Automata"
(2000), a node not shared with the next signature is never needed again, so each task keeps a single
automaton path in memory. Only the path at a partition boundary is also solved by the adjacent task.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput

MUST_DELETE = "x"

_STATES = _START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
# Transition table, indexed by state: the expected role and the next state.
_DUE = "uuau"
_THEN = (_AFTER_USER, _AFTER_USER, _AFTER_ASSISTANT, _AFTER_USER)
_NO_WAY, _DONE = 1 << 60, "."


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free; retaining a ``truncated`` row adds a penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise InvalidInput(
                "no cost may be negative, and an insert must cost something"
            )


class _SuffixPath:
    """The automaton nodes for one signature, ordered from its end to its start.

    For each state, a node stores the cost-to-go, the first edit of the optimal edit sequence and
    the next state. The sequence continues in the next node, or in the same node after an insert.
    """

    def __init__(self, costs: EditCosts) -> None:
        self._costs, self._backwards = costs, ""
        self._to_go = array("q")
        self._edits = bytearray()
        self._next = bytearray()
        accepting = (_START, _AFTER_ASSISTANT)
        self._add_node(
            [(0 if state in accepting else _NO_WAY, _DONE, state) for state in _STATES]
        )

    def _add_node(self, best: list[tuple[int, str, int]]) -> None:
        for state in (_AFTER_USER, _AFTER_ASSISTANT, _START, _AFTER_SYSTEM):
            insertion = self._costs.insert + best[_THEN[state]][0], "I", _THEN[state]
            best[state] = min(best[state], insertion)
        for cost, edit, next_state in best:
            self._to_go.append(cost)
            self._edits.append(ord(edit))
            self._next.append(next_state)

    def _best_edit(self, symbol: str, state: int) -> tuple[int, str, int]:
        """Return the minimum-cost edit for a row. The distinct edit codes break any tie."""
        role = symbol.lower()
        penalty = self._costs.truncated * symbol.isupper()
        candidates = [(self._costs.delete, "D", state)]
        if role == _DUE[state]:
            candidates.append((penalty, "K", _THEN[state]))
        elif role != MUST_DELETE:
            candidates.append((penalty + self._costs.rerole, "R", _THEN[state]))
        if role == "s" and state == _START:
            candidates.append((penalty, "K", _AFTER_SYSTEM))
        cost_to_go = self._to_go[-len(_STATES) :]
        return min(
            (cost + cost_to_go[target], edit, target)
            for cost, edit, target in candidates
        )

    def follow(self, signature: str) -> int:
        """Update the path to match ``signature`` and return the number of nodes added."""
        reversed_signature = signature[::-1]
        shared_length = len(commonprefix([reversed_signature, self._backwards]))
        for values in (self._to_go, self._edits, self._next):
            del values[(shared_length + 1) * len(_STATES) :]
        for symbol in reversed_signature[shared_length:]:
            self._add_node([self._best_edit(symbol, state) for state in _STATES])
        self._backwards = reversed_signature
        return len(reversed_signature) - shared_length

    def repair(self) -> tuple[int, str]:
        """Return the minimum cost and edit sequence for the current signature."""
        offset = len(self._backwards) * len(_STATES)
        cost = self._to_go[offset + _START]
        edits = bytearray()
        state = _START
        while (edit := self._edits[offset + state]) != ord(_DONE):
            edits.append(edit)
            state = self._next[offset + state]
            if edit != ord("I"):
                offset -= len(_STATES)
        return cost, edits.decode()


def find_min_cost_repairs(
    signatures: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Return ``(signature, new_nodes, cost, audit)`` for each distinct ``signature`` value.

    ``audit`` is the sequence of edit codes: K (keep), R (rerole), D (delete) and I (insert). Ties
    on cost are broken by ASCII order. ``new_nodes`` counts the nodes that were not already solved
    for an earlier signature.
    """
    column_names = ["signature", "new_nodes", "cost", "audit"]

    def solve_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = _SuffixPath(costs)
        for batch in batches:
            rows = [
                (x, path.follow(x), *path.repair())
                for x in batch["signature"].to_pylist()
            ]
            yield pa.record_batch(list(map(list, zip(*rows))), column_names)

    sorted_by_suffix = (
        signatures.select("signature").distinct().orderBy(F.reverse("signature"))
    )
    schema = "signature string, new_nodes long, cost long, audit string"
    return sorted_by_suffix.mapInArrow(solve_partition, schema)
