"""Deterministic random numbers derived only from a seed and a row key.

Spark's ``rand`` depends on partitioning and row order, so a retried task can produce different
values than the original attempt. Hashing the key gives the same value on any executor, in any
order, in both batch and streaming, and does not block predicate pushdown.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from lootsmith.functions.columns import quoted

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class KeyedRandom:
    """Deterministic random number generator for rows identified by the ``keys`` columns.

    Keys are cast to bigint, so integer width has no effect. List non-integer keys in ``verbatim``.
    """

    seed: int
    keys: Sequence[str]
    verbatim: Sequence[str] = field(default=(), kw_only=True)

    def uniform(self, namespace: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly from ``[low, high)``. Different namespaces give independent draws."""
        digest = hashlib.blake2b(
            f"{self.seed}|{namespace.lower()}".encode(), digest_size=7
        )
        salt = int(digest.hexdigest(), 16)
        # xxhash64 skips nulls, so salt each key to distinguish (null, 5) from (5, null).
        hash_args = ", ".join(
            f"{salt}L, {quoted(key) if key in self.verbatim else f'bigint({quoted(key)})'}"
            for key in self.keys
        )
        bits = f"shiftrightunsigned(xxhash64({hash_args}), {64 - _DOUBLE_BITS})"
        return F.expr(f"{float(low)!r}D + {bits} * {(high - low) / 2**_DOUBLE_BITS!r}D")

    def integer(self, namespace: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``[low, high)``."""
        return F.floor(self.uniform(namespace, 0, high - low)) + low
