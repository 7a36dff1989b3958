"""Filters and joins between an item table and its lineage of ``(new_entry, entry, value)`` rows.

The lineage has one row per variant key (``new_entry``), with its source key and copy number. Copy
numbers are unique per source, and a source is never itself a variant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootsmith.functions.columns import quoted, update_columns
from lootsmith.operators.bloom import bypass_join
from lootsmith.operators.expansion import COPY, NEW_KEY
from lootsmith.operators.joins import flag_members, lookup_join


def _in_variant_range(lineage: DataFrame, key: str) -> Column | None:
    """Return a range predicate for the variant keys, or None if they are not contiguous.

    The keys of a single generation are contiguous. In that case the predicate replaces a join,
    which avoids shuffling the wide item rows and allows file skipping.
    """
    min_key, max_key, count = lineage.selectExpr(
        "min(new_entry)", "max(new_entry)", "count(*)"
    ).first()
    if not count:
        return F.lit(False)
    return (
        F.col(key).between(min_key, max_key) if max_key - min_key + 1 == count else None
    )


def _join_variant_keys(
    items: DataFrame, lineage: DataFrame, key: str, how: str
) -> DataFrame:
    variant_keys = lineage.selectExpr(f"new_entry AS {NEW_KEY}")
    return items.join(variant_keys, F.expr(f"{quoted(key)} = {NEW_KEY}"), how)


def exclude_variants(
    items: DataFrame, lineage: DataFrame, key: str = "entry"
) -> DataFrame:
    """Return the original items: rows whose key is not a variant key in the lineage."""
    is_variant = _in_variant_range(lineage, key)
    if is_variant is None:
        return bypass_join(items, lineage.select("new_entry").toDF(key), key, "anti")
    return items.filter(~is_variant)


def filter_variants(
    items: DataFrame, lineage: DataFrame, key: str = "entry"
) -> DataFrame:
    """Return the stored variants: rows whose key is a variant key in the lineage."""
    is_variant = _in_variant_range(lineage, key)
    if is_variant is None:
        return _join_variant_keys(items, lineage, key, "semi")
    return items.filter(is_variant)


def flag_variants(
    items: DataFrame, lineage: DataFrame, key: str = "entry"
) -> DataFrame:
    """Add an ``is_variant`` flag to every row."""
    is_variant = _in_variant_range(lineage, key)
    if is_variant is None:
        items = _join_variant_keys(items, lineage, key, "left")
        is_variant = F.isnotnull(NEW_KEY)
    return items.withColumn("is_variant", is_variant).drop(NEW_KEY)


def get_variants_with_lineage(items: DataFrame, lineage: DataFrame) -> DataFrame:
    """Return stored variants with ``source_entry`` and ``copy_no``. The source may be missing."""
    source_map = lineage.selectExpr(
        "new_entry AS entry", "entry AS source_entry", "value AS copy_no"
    )
    return items.join(source_map, "entry")


def join_variants_to_sources(
    items: DataFrame,
    lineage: DataFrame,
    compared: Sequence[str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Inner join the stored variants to their source items.

    The result has ``entry``, ``source_entry``, ``copy_no``, the variant's ``compared`` and
    ``carried`` columns, and the source's ``compared`` columns prefixed with ``source_``.
    """
    variants = get_variants_with_lineage(
        items.select("entry", *compared, *carried), lineage
    )
    source_columns = ["entry", *compared]
    originals = exclude_variants(items.select(source_columns), lineage)
    sources = originals.toDF(*(f"source_{name}" for name in source_columns))
    source_keys = lineage.selectExpr("entry AS source_entry")
    return lookup_join(
        variants, sources, "source_entry", "inner", skewed_like=source_keys
    )


def find_missing_variants(
    lineage: DataFrame, items: DataFrame, key: str = "entry"
) -> DataFrame:
    """Return the lineage rows whose variant is not in ``items``, with a ``source_exists`` flag."""
    missing = lineage.join(items.select(key).toDF("new_entry"), "new_entry", "anti")
    return flag_members(missing, "entry", items.select(key), "source_exists")


def build_copies_from_lineage(
    lineage: DataFrame, sources: DataFrame, key: str = "entry"
) -> DataFrame:
    """Build keyed copies of ``sources``, reusing the keys already assigned in the lineage."""
    keys = lineage.selectExpr("entry", "int(value)", "new_entry").toDF(
        key, COPY, NEW_KEY
    )
    return lookup_join(keys, sources, key, "inner").select(
        *sources.columns, COPY, NEW_KEY
    )


def revert_references(
    facts: DataFrame, lineage: DataFrame, foreign_key: str
) -> DataFrame:
    """Replace variant foreign keys with their source keys and flag those rows as ``reverted``."""
    source_map = lineage.select("new_entry", "entry").toDF(foreign_key, "_source")
    joined = bypass_join(facts, source_map, foreign_key)
    reverted = update_columns(joined, {foreign_key: F.coalesce("_source", foreign_key)})
    return reverted.withColumn("reverted", F.isnotnull("_source")).drop("_source")
