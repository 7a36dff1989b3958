"""Helpers for columns whose names and types are only known at runtime."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from lootsmith.errors import InvalidInput


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def get_field(df: DataFrame, name: str) -> StructField:
    """Look up a schema field by name, matching Spark's case-insensitive resolution."""
    for field in df.schema:
        if field.name.lower() == name.lower():
            return field
    raise InvalidInput(f"column {name} is missing")


def is_integer(df: DataFrame, name: str) -> bool:
    """Return whether the column has an integral type of any width."""
    return isinstance(get_field(df, name).dataType, IntegralType)


def update_columns(df: DataFrame, updates: Mapping[str, Column]) -> DataFrame:
    """Update existing columns in one projection, preserving their position, name case and type."""
    cast_columns = {}
    for name, value in updates.items():
        field = get_field(df, name)
        cast_columns[field.name] = value.cast(field.dataType.simpleString())
    return df.withColumns(cast_columns)


def array_literal(values: Sequence[object], element_type: str) -> Column:
    """Build a numeric or string array literal, sent to Spark in one call regardless of length."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def count_thresholds_reached(
    value: Column, thresholds: Sequence[object], data_type: str
) -> Column:
    """Count the ascending ``thresholds`` of ``data_type`` that are <= ``value``; 0 for null."""
    threshold_array = array_literal(thresholds, data_type)

    def binary_search_step(acc: Column, step: Column) -> Column:
        is_reached = F.try_element_at(threshold_array, acc + step) <= value
        return F.when(is_reached, acc + step).otherwise(acc)

    step_sizes = [2**power for power in reversed(range(len(thresholds).bit_length()))]
    return F.aggregate(array_literal(step_sizes, "int"), F.lit(0), binary_search_step)


def row_sum(columns: Iterable[str], data_type: str = "double") -> Column:
    """Sum ``columns`` row-wise as ``data_type``, treating nulls as 0."""
    return F.expr(
        " + ".join(
            f"coalesce(CAST({quoted(name)} AS {data_type}), 0)" for name in columns
        )
    )


def matching_labels(conditions: Mapping[str, str]) -> Column:
    """Return an array of the labels whose SQL condition is true."""
    labels = ", ".join(
        f"IF({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return F.expr(f"array_compact(array({labels}))")
