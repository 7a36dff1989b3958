"""Filter, split and union DataFrames."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootsmith.profiles import NameFilter, Rule


def _name_filter_condition(test: str | NameFilter) -> Column:
    if isinstance(test, str):
        return F.expr(test)
    name = F.lower(test.column)
    conditions = [~name.contains(substring.lower()) for substring in test.contains]
    conditions += [~name.startswith(prefix.lower()) for prefix in test.starts_with]
    return reduce(operator.and_, conditions, F.isnotnull(test.column))


def is_eligible(rule: Rule) -> Column:
    """Return a predicate: true if a row passes every test in ``rule``, otherwise false or null."""
    return reduce(
        operator.and_, map(_name_filter_condition, rule.values()), F.lit(True)
    )


def first_failed_test(rule: Rule) -> Column:
    """Return the name of the first test that a row fails, or null if it passes them all."""
    first_failure = F.lit(None).cast("string")
    for name, test in reversed(list(rule.items())):
        first_failure = F.when(_name_filter_condition(test), first_failure).otherwise(
            name
        )
    return first_failure


def filter_eligible(df: DataFrame, rule: Rule) -> DataFrame:
    """Return the rows that pass every test in ``rule``. A null result counts as a failure."""
    return df.filter(is_eligible(rule))


def exclude_name_patterns(df: DataFrame, name_filter: NameFilter) -> DataFrame:
    """Return the rows whose name is not null and matches none of the patterns."""
    return df.filter(_name_filter_condition(name_filter))


def split_by_class(
    df: DataFrame, column: str, value: object
) -> tuple[DataFrame, DataFrame]:
    """Split into rows where ``column`` equals ``value`` and where it differs, dropping nulls."""
    matches = F.col(column) == value
    return df.filter(matches), df.filter(~matches)


def union_all_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), others, first)
