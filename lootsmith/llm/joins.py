"""Join helpers that avoid shuffling document text when the other side is known to be small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootsmith.functions.columns import quoted
from lootsmith.llm.columns import unique_column_name
from lootsmith.operators.joins import lookup_join

MAX_BROADCAST_IDS = 1_000_000
"""Maximum number of integer IDs to broadcast (about 32 MB as a hash table)."""


def filter_by_ids(docs: DataFrame, key: str, ids: DataFrame, how: str) -> DataFrame:
    """Return the rows whose ``key`` is (``semi``) or is not (``anti``) in ``ids``.

    ``ids`` should be a materialized, single-column DataFrame, as it is counted before the join. It
    is broadcast if it has at most ``MAX_BROADCAST_IDS`` rows; otherwise both sides are shuffled.
    """
    id_col = unique_column_name(docs, "listed")
    lookup_ids = ids.toDF(id_col)
    if lookup_ids.count() <= MAX_BROADCAST_IDS:
        lookup_ids = F.broadcast(lookup_ids)
    return docs.join(lookup_ids, F.col(key) == F.col(id_col), how)


def pack_row(docs: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(*map(quoted, docs.columns)).alias("row")


def unpack_row(packed: DataFrame, outputs: dict[str, Column]) -> DataFrame:
    """Expand the ``row`` struct and add ``outputs``, replacing any columns of the same name."""
    output_cols = {name.lower(): value.alias(name) for name, value in outputs.items()}
    field_names = packed.schema["row"].dataType.names
    row_cols = [
        output_cols.pop(name.lower(), F.col("row")[name].alias(name))
        for name in field_names
    ]
    return packed.select(*row_cols, *output_cols.values())


def left_join_packed(
    docs: DataFrame, join_key: Column, lookup: DataFrame, on: str
) -> DataFrame:
    """Pack each document into ``row`` and left join ``lookup`` where ``on`` equals ``join_key``.

    The join is null-safe, unmatched documents get nulls, and hot keys are salted.
    """
    packed = docs.select(pack_row(docs), join_key.alias(on))
    return lookup_join(packed, lookup, on, null_safe=True)
