"""Test helpers for comparing results, inspecting query plans and injecting job failures."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from lootsmith.sources.game import stack_loot
from lootsmith.sources.store import TableStore
from tests.worlds import to_arrow


def to_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows))


def read_published_loot(
    spark: SparkSession, store_path: str, tables: Mapping[str, str]
) -> DataFrame:
    """Read and union the two published loot tables as an independent reader would see them."""
    store = TableStore(spark, store_path)
    return stack_loot({kind: store.read(name) for kind, name in tables.items()})


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the Parquet files in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row: dict) -> list[str]:
    values = (row[name] for name in sorted(row))
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in values
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
):
    """Assert that rows match in any order, including duplicates, with a 1e-9 float tolerance."""
    actual_rows, expected_rows = (
        list(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    float_cols = {
        name
        for row in actual_rows
        for name, value in row.items()
        if isinstance(value, float)
    }

    def row_key(row: dict) -> tuple:
        exact_values = {
            name: value for name, value in row.items() if name not in float_cols
        }
        return _sort_key(exact_values), _sort_key(row)

    for left, right in zip(
        sorted(actual_rows, key=row_key), sorted(expected_rows, key=row_key)
    ):
        assert left.keys() == right.keys()
        mismatched_cols = [
            name for name in left if not _values_match(left[name], right[name])
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ between {left} and {right}"


def assert_binomial(successes: int, trials: int, p: float):
    """Assert that ``successes`` is within five standard deviations of the binomial mean."""
    assert abs(successes - trials * p) <= 5 * math.sqrt(trials * p * (1 - p))


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffle bytes written by its exchanges."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        is_exchange = node.nodeName() == "Exchange"
        children = node.children()
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value() if is_exchange else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(n)) for n in range(children.size())
        )

    df.toArrow()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def plans_for_large_tables(spark: SparkSession) -> Iterator[None]:
    """Force large-table plans on small inputs: disable auto-broadcast and salt hot keys."""
    no_broadcasts = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, no_broadcasts):
        patch.setattr("lootsmith.operators.joins._SAMPLED_SHARE", 1.0)
        yield


@contextmanager
def stopped_after_writing(table: str) -> Iterator[None]:
    """Inject and expect a failure after ``table`` is written but before it is published."""
    original_write = TableStore._write

    def write_then_fail(self, name, *args):
        output_dirs = original_write(self, name, *args)
        if name == table:
            raise RuntimeError("stopped by the test")
        return output_dirs

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(TableStore, "_write", write_then_fail)
        yield


@contextmanager
def recorded_writes() -> Iterator[dict[str, list[DataFrame]]]:
    """Capture the DataFrames written to a store within the block, keyed by table name."""
    original_write = TableStore._write
    writes_by_table = {}

    def record_and_write(self, name, df, partition_by):
        writes_by_table.setdefault(name, []).append(df)
        return original_write(self, name, df, partition_by)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TableStore, "_write", record_and_write)
        yield writes_by_table
