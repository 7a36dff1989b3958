"""Exact ranks and running totals without moving a table or large group to a single partition.

The sort column is split into ranges of roughly equal size. Window functions run within each range,
then the totals of preceding ranges are added. Boundaries are approximate, but results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lootsmith.functions.columns import array_literal, count_thresholds_reached
from lootsmith.session import materialize, choose_num_partitions

_RANGE = "_range"
_RANGES_PER_TASK = 8


def _quantile_range_index(df: DataFrame, column: str) -> Column:
    """Return the quantile range index of ``column``, which is non-decreasing in its value."""
    num_ranges = _RANGES_PER_TASK * choose_num_partitions(df)
    probabilities = [n / num_ranges for n in range(1, num_ranges)]
    boundaries = sorted(
        set(df.approxQuantile(column, probabilities, 0.25 / num_ranges))
    )
    return count_thresholds_reached(F.col(column).cast("double"), boundaries, "double")


def number_rows(
    df: DataFrame, key: str, output_column: str, keys: DataFrame | None = None
) -> tuple[DataFrame, int]:
    """Number the rows from 1 by their unique numeric ``key``. Also returns the row count.

    The result is evenly partitioned, ready for a step that explodes its rows. Range boundaries and
    counts are computed from ``keys`` if given: a cheaper DataFrame with exactly the same keys.
    """
    keys = df if keys is None else keys
    range_index = _quantile_range_index(keys, key)
    with_range = df.withColumn(_RANGE, range_index)
    sizes = dict(
        keys.select(range_index.alias(_RANGE)).groupBy(_RANGE).count().collect()
    )
    ordered_sizes = [sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)]
    offset = F.get(
        array_literal(list(accumulate(ordered_sizes, initial=0)), "bigint"), _RANGE
    )
    local_rank = F.row_number().over(Window.partitionBy(_RANGE).orderBy(key))
    partitioned = with_range.repartition(choose_num_partitions(df), _RANGE)
    return partitioned.withColumn(output_column, offset + local_rank).drop(_RANGE), sum(
        ordered_sizes
    )


def add_running_totals(
    df: DataFrame, by: Sequence[str], order_by: str, *weights: str
) -> DataFrame:
    """Add the per-group cumulative sum ``running_<weight>`` and group total ``total_<weight>``.

    Rows are sorted by the numeric column ``order_by``, with ties broken by ascending weight. A row
    of weight 0 therefore gets the total weight strictly below its value. Columns must be non-null.
    """
    with_range = df.withColumn(_RANGE, _quantile_range_index(df, order_by))
    group_window = Window.partitionBy(*by)
    preceding_ranges = group_window.orderBy(_RANGE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_window = (
        Window.partitionBy(*by, _RANGE)
        .orderBy(order_by, *weights)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets, running = {}, {}
    for weight in weights:
        offsets[f"running_{weight}"] = F.zeroifnull(
            F.sum(weight).over(preceding_ranges)
        )
        offsets[f"total_{weight}"] = F.sum(weight).over(group_window)
        running[f"running_{weight}"] = F.col(f"running_{weight}") + F.sum(weight).over(
            local_window
        )
    subtotals = with_range.groupBy(*by, _RANGE).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    with_offsets = with_range.join(
        subtotals.withColumns(offsets).drop(*weights), [*by, _RANGE]
    )
    return with_offsets.withColumns(running).drop(_RANGE)


def count_higher_levels(probes: DataFrame, points: DataFrame) -> DataFrame:
    """Compare two DataFrames of non-null ``(group, level, value)`` without a pairwise join.

    Each distinct probe gets ``n_higher``, the number of points in its group with a higher integer
    level, and ``n_below``, the number of those with a strictly lower value.

    One level exceeds another if and only if, after a common binary prefix, it has a 1 where the
    other has a 0. Points are keyed by the prefix of each 1 bit and probes by the prefix of each 0
    bit, so every qualifying pair shares exactly one key and can be counted with a running total.
    """
    combined = probes.selectExpr("*", "0 AS is_point").union(
        points.selectExpr("*", "1")
    )
    events = materialize(
        combined.toDF("group", "level", "value", "is_point")
        .groupBy("group", "level", "value", "is_point")
        .agg(F.sum("is_point").alias("weight"))
    )
    min_level, max_level = (
        level or 0 for level in events.agg(F.min("level"), F.max("level")).first()
    )
    # Allow for one level above the maximum so that every probe has at least one 0 bit.
    num_bits = (max_level - min_level + 1).bit_length()
    offset = f"level - {min_level}L"
    with_prefix = (
        events.withColumn("bit", F.explode(array_literal(range(num_bits), "int")))
        .filter(f"getbit({offset}, bit) = is_point")
        .withColumn("prefix", F.expr(f"shiftright({offset}, bit + 1)"))
    )
    return (
        add_running_totals(with_prefix, ["group", "bit", "prefix"], "value", "weight")
        .filter("is_point = 0")
        .groupBy("group", "level", "value")
        .agg(F.sum("total_weight"), F.sum("running_weight"))
        .toDF(*probes.columns, "n_higher", "n_below")
    )
