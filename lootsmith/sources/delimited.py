"""Lossless tab-separated text files, compatible with the ``LOAD DATA INFILE`` defaults.

Spark's CSV format is not used because it cannot distinguish null from a string equal to its null
marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType

from lootsmith.errors import InvalidInput
from lootsmith.functions.columns import quoted
from lootsmith.functions.text import BACKSLASH, ESCAPES, escape_text, unescape_text
from lootsmith.sources import files

FORMAT_FILE = "_format.json"
_DELIMITER = "\t"
_LINE_END = "\n"
_NULL = r"\N"
_SUPPORTED_TYPES = (NumericType, StringType, DateType, TimestampNTZType)


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory. The format file is written last, as a success marker."""
    unsupported = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _SUPPORTED_TYPES)
    ]
    if unsupported:
        raise InvalidInput(
            f"delimited text cannot hold the column(s) {', '.join(unsupported)}"
        )
    escaped = {
        name: escape_text(F.col(name)) for name, dtype in df.dtypes if dtype == "string"
    }
    fields = [
        F.expr(f"coalesce(string({quoted(name)}), r'{_NULL}')") for name in df.columns
    ]
    lines_df = df.withColumns(escaped).select(
        F.concat_ws(_DELIMITER, *fields).alias("line")
    )
    lines_df.write.text(path, lineSep=_LINE_END)
    metadata = {
        "encoding": "UTF-8",
        "delimiter": _DELIMITER,
        "line_end": _LINE_END,
        "null": _NULL,
        "escapes": {BACKSLASH: 2 * BACKSLASH, **ESCAPES},
        "columns": dict(df.dtypes),
    }
    files.write_json(df.sparkSession, f"{path}/{FORMAT_FILE}", metadata)


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``write_delimited`` export, restoring the column types from its format file."""
    if not files.exists(spark, f"{path}/{FORMAT_FILE}"):
        raise InvalidInput(f"{path} holds no complete export")
    columns = files.read_json(spark, f"{path}/{FORMAT_FILE}")["columns"]
    cast_exprs = [
        f"CAST(nullif(fields[{index}], r'{_NULL}') AS {dtype}) AS {quoted(name)}"
        for index, (name, dtype) in enumerate(columns.items())
    ]
    unescaped = {
        name: unescape_text(F.col(name))
        for name, dtype in columns.items()
        if dtype == "string"
    }
    return (
        spark.read.text(path, lineSep=_LINE_END)
        .select(F.split("value", _DELIMITER).alias("fields"))
        .selectExpr(*cast_exprs)
        .withColumns(unescaped)
    )
