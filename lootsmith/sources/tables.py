"""Helpers for reading tables and conforming DataFrames to a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lootsmith.errors import InvalidInput
from lootsmith.sources import files

CATALOG_PREFIX = "catalog:"


def table_location(source: str, name: str) -> str:
    """Return a table's location: ``<source>/<name>.parquet`` or ``catalog:<schema>.<name>``."""
    if source.startswith(CATALOG_PREFIX):
        return f"{source}.{name}"
    return f"{source.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a table exists at ``location``."""
    if location.startswith(CATALOG_PREFIX):
        return spark.catalog.tableExists(location.removeprefix(CATALOG_PREFIX))
    return files.exists(spark, location)


def scan_table(spark: SparkSession, location: str) -> DataFrame:
    """Read all columns of a Parquet file or directory, or of ``catalog:[<schema>.]<table>``."""
    if not table_exists(spark, location):
        raise InvalidInput(f"there is no table at {location}")
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    return spark.read.parquet(location)


def stream_table(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    max_files_per_trigger: int,
) -> DataFrame:
    """Read the table at ``location`` as a stream that picks up new files as they arrive."""
    if not table_exists(spark, location):
        raise InvalidInput(f"there is no table at {location}")
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    if location.startswith(CATALOG_PREFIX):
        return reader.table(location.removeprefix(CATALOG_PREFIX))
    if not files.is_folder(spark, location):
        # The file stream source requires a directory or a glob, so pass a single file as a glob.
        parent, _, file_name = location.rpartition("/")
        location = f"{parent}/{{{file_name}}}"
    return reader.schema(schema).parquet(location)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast the columns of ``df`` to ``schema``, matching them by name."""
    input_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in schema.names if name.lower() not in input_cols]
    if missing_cols:
        raise InvalidInput(f"the rows lack the column(s) {', '.join(missing_cols)}")
    return df.to(schema.toNullable())
