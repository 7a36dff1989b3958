"""Text column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches a word: a run of characters other than ASCII whitespace, as in ``bytes.split``."""

WHITESPACE = " \t\n\x0b\x0c\r"


def null_to_empty(text: str | Column) -> Column:
    """Cast ``text`` to a string and replace null with the empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit(""))


def extract_matches(text: Column, pattern: str | Column) -> Column:
    """Return all matches of ``pattern`` in ``text``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: str | Column) -> Column:
    """Return the number of words in ``text``, or 0 for null."""
    return F.size(extract_matches(null_to_empty(text), WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression used inside an array function for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name
