"""Skew-aware joins that stay balanced when one key accounts for a large share of the rows.

These joins never force a broadcast. A side is either small by Spark's own size estimate, checked
against a fixed row limit, or shuffled with its hot keys salted across all tasks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.functions.columns import array_literal, is_integer, quoted
from lootsmith.session import is_small, get_parallelism, write_scratch

INLINE_ROWS = 1024
"""Lookup tables of up to this many rows are inlined as literals in the query plan."""

_SAMPLED_SHARE = 0.01
_FACTS_PER_TASK = 500_000
_SALT = "_salt"


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to ``lookup`` on the columns ``on``.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. The result has the columns of ``facts`` in
    their original order, followed by the non-key columns of ``lookup``.

    When neither side is small, hot keys are detected by sampling. Their fact rows, including exact
    duplicates, are salted across all tasks, and only their lookup rows are replicated. If there are
    too many facts for the session's shuffle partitions, the task count increases to keep rows per
    task bounded. Sampling affects only load balance, never the result. If ``facts`` is expensive to
    compute, pass a cheaper DataFrame with the same hot keys as ``skewed_like`` to be sampled
    instead; its row count then also determines the number of tasks.
    """
    keys = [on] if isinstance(on, str) else list(on)
    num_tasks = parallelism = get_parallelism(facts.sparkSession)
    if both_are_large(facts, lookup):
        num_tasks, hot_hashes = _estimate_tasks_and_hot_keys(
            facts if skewed_like is None else skewed_like, keys
        )
        if hot_hashes:
            facts, lookup = _salt_hot_keys(facts, lookup, keys, hot_hashes, num_tasks)
            keys.append(_SALT)
    key_aliases = {key: f"_lookup_{position}" for position, key in enumerate(keys)}
    lookup = lookup.withColumnsRenamed(key_aliases)
    if num_tasks > parallelism:
        # Spark co-partitions the facts if the lookup is partitioned by the exact join expressions.
        fact_exprs = _normalize_join_keys(facts, key_aliases, null_safe)
        lookup_exprs = _normalize_join_keys(lookup, key_aliases.values(), null_safe)
        lookup = lookup.repartition(num_tasks, *map(F.expr, lookup_exprs))
        conditions = [
            f"{left} = {right}" for left, right in zip(fact_exprs, lookup_exprs)
        ]
    else:
        equality_op = "<=>" if null_safe else "="
        conditions = [
            f"{quoted(key)} {equality_op} {alias}" for key, alias in key_aliases.items()
        ]
    joined = facts.join(lookup, F.expr(" AND ".join(conditions)), how)
    return joined.drop(_SALT, *key_aliases.values())


def both_are_large(facts: DataFrame, lookup: DataFrame) -> bool:
    """Return whether this is a batch join in which neither side is small enough to broadcast."""
    return not (facts.isStreaming or is_small(lookup) or is_small(facts))


def prune_lookup(
    lookup: DataFrame, key: str, facts: DataFrame, foreign_key: str
) -> DataFrame:
    """Drop ``lookup`` rows that no fact references, if both sides are large.

    Pruning does not change the join result, and finding the referenced rows shuffles only keys. The
    pruned table may fit a broadcast or a Bloom filter when the full table does not.
    """
    if not both_are_large(facts, lookup):
        return lookup
    return write_scratch(
        lookup.join(facts.select(foreign_key).distinct().toDF(key), key, "semi")
    )


def _normalize_join_keys(
    df: DataFrame, keys: Iterable[str], null_safe: bool = False
) -> list[str]:
    """Return SQL per key, with integers as bigint; if ``null_safe``, wrapped so nulls match."""
    exprs = [
        f"bigint({quoted(key)})" if is_integer(df, key) else quoted(key) for key in keys
    ]
    return [f"array({expr})" for expr in exprs] if null_safe else exprs


def key_hash(df: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL for a hash of the key columns that is independent of integer width."""
    return f"xxhash64({', '.join(_normalize_join_keys(df, keys))})"


def _estimate_tasks_and_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[int, list[int]]:
    """Estimate the task count for ``df`` and the hashes of keys with over half a task's rows."""
    parallelism = get_parallelism(df.sparkSession)
    sample = df.selectExpr(f"{key_hash(df, keys)} AS key").sample(
        _SAMPLED_SHARE, seed=0
    )
    key_counts = sample.rollup("key").count().orderBy(F.desc("count"))
    top_counts = key_counts.take(2 * parallelism + 1)
    sample_size = top_counts[0]["count"] if top_counts else 0
    num_tasks = max(
        parallelism, math.ceil(sample_size / _SAMPLED_SHARE / _FACTS_PER_TASK)
    )
    threshold = max(1, sample_size / (2 * num_tasks))
    if num_tasks > parallelism and top_counts[-1]["count"] > threshold:
        top_counts = key_counts.take(2 * num_tasks + 1)
    return num_tasks, [
        key for key, count in top_counts if key is not None and count > threshold
    ]


def salt_hash(df: DataFrame) -> str:
    """Return SQL for a hash of a row's contents and its partition ID.

    A retried task produces the same hash regardless of row order. Floating-point columns are
    excluded because a recomputed sum may differ in its last digit.
    """
    stable_cols = [
        name for name, dtype in df.dtypes if not re.search("double|float|map<", dtype)
    ]
    return f"hash({', '.join([*map(quoted, stable_cols), 'spark_partition_id()'])})"


def _salt_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_hashes: Sequence[int],
    num_tasks: int,
) -> tuple[DataFrame, DataFrame]:
    num_salts = 4 * num_tasks
    hashes_sql = ", ".join(f"{value}L" for value in hot_hashes)
    salt_bucket = f"pmod({salt_hash(facts)}, {num_salts})"
    fact_salt = f"IF({key_hash(facts, keys)} IN ({hashes_sql}), {salt_bucket}, 0)"
    max_salt = f"IF({key_hash(lookup, keys)} IN ({hashes_sql}), {num_salts - 1}, 0)"
    return (
        facts.withColumn(_SALT, F.expr(fact_salt)),
        lookup.withColumn(_SALT, F.expr(f"explode(sequence(0, {max_salt}))")),
    )


def require_unique(df: DataFrame, key: str, table_label: str) -> None:
    """Raise if ``key`` has duplicate or null values in ``df``."""
    counts = df.groupBy(F.col(key).alias("key")).count()
    violation = counts.filter("count > 1 OR key IS NULL").orderBy("key").first()
    if violation is not None:
        raise InvalidInput(
            f"{table_label} has {violation['count']} row(s) with {key} = {violation['key']}"
        )


def find_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that share their non-null ``keys`` with another row."""
    duplicate_keys = df.groupBy(*keys).count().filter("count > 1").drop("count")
    return lookup_join(df, duplicate_keys, keys, "semi")


def lookup_scalar(
    df: DataFrame,
    table: DataFrame,
    on: str,
    value: str,
    lookup_keys: Mapping[str, Column],
) -> DataFrame:
    """Add a column per ``lookup_keys`` entry: the ``value`` in ``table`` whose ``on`` matches it.

    Unmatched keys give null, and duplicate keys in ``table`` raise an error. A table of at most
    ``INLINE_ROWS`` rows is inlined, so ``df`` is not shuffled; a larger one is joined.
    """
    pairs = table.select(F.col(on).alias("_key"), value).filter("_key IS NOT NULL")
    rows = pairs.take(INLINE_ROWS + 1)
    if len(rows) > INLINE_ROWS:
        require_unique(pairs.toDF(on, "_value"), on, "the lookup table")
        # Materialize both sides first so that hot key sampling does not recompute earlier joins.
        materialized = joined = write_scratch(df)
        pairs = write_scratch(pairs)
        for name, key in lookup_keys.items():
            with_key = joined.withColumn("_key", key)
            keys_df = materialized.select(key.alias("_key"))
            joined = lookup_join(
                with_key, pairs.toDF("_key", name), "_key", skewed_like=keys_df
            )
        return joined.drop("_key")
    entries = dict(rows)
    if len(entries) < len(rows):
        raise InvalidInput(f"the lookup table has several rows with the same {on}")
    (_, key_type), (_, value_type) = pairs.dtypes
    lookup_map = F.map_from_arrays(
        array_literal(list(entries), key_type),
        array_literal(list(entries.values()), value_type),
    )
    return df.withColumns(
        {name: F.try_element_at(lookup_map, key) for name, key in lookup_keys.items()}
    )


def flag_members(
    df: DataFrame,
    column: str,
    members: DataFrame,
    flag_col: str,
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag_col``, true where ``column`` is in ``members``, a DataFrame of distinct keys."""
    flagged_members = members.toDF(column).withColumn(flag_col, F.lit(True))
    joined = lookup_join(df, flagged_members, column, skewed_like=skewed_like)
    return joined.withColumn(flag_col, F.isnotnull(flag_col))
