"""The hand-edited effect catalogue: a header, then lines of ``name,spell_id,power``, unquoted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.operators.joins import lookup_join
from lootsmith.operators.ranking import number_rows
from lootsmith.sources import files

HEADER = ["name", "spell_id", "power"]
LOWEST_POWER, HIGHEST_POWER = 1, 5

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_INTEGER_PATTERN = r"\A[0-9]{1,9}\z"


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single UTF-8 file as ``(line_no, raw_line)`` rows, numbered from 1."""
    if not files.exists(spark, path) or files.is_folder(spark, path):
        raise InvalidInput(f"there is no file at {path}")
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "value AS raw_line",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS read_order",
    )
    # A block of n bytes has at most n + 1 lines, so positions increase across the whole file.
    row_in_block = F.row_number().over(
        Window.partitionBy("block").orderBy("read_order")
    )
    positioned_df = lines_df.select(
        "raw_line", (2 * F.col("block") + row_in_block).alias("position")
    )
    numbered_df, _ = number_rows(positioned_df, "position", "line_no")
    return numbered_df.select("line_no", "raw_line")


def _strip_header(lines_df: DataFrame) -> DataFrame:
    header_row = lines_df.orderBy("line_no").first()
    if header_row is None:
        raise InvalidInput("the catalogue file is empty")
    header = header_row["raw_line"].removeprefix(_BYTE_ORDER_MARK).removesuffix("\r")
    if [field.strip(" ") for field in header.split(",")] != HEADER:
        raise InvalidInput(
            f"the catalogue must begin with {','.join(HEADER)}, not {header!r}"
        )
    return lines_df.filter(F.col("line_no") > header_row["line_no"])


def parse_catalog_lines(lines_df: DataFrame) -> DataFrame:
    """Validate the header and parse each remaining line into a status and typed fields.

    The status is ``blank``, ``malformed``, ``bad_power``, ``duplicate`` (an earlier valid line has
    the same id) or ``ok``. Fields are null if the line cannot be parsed.
    """
    split_df = (
        _strip_header(lines_df)
        .select("line_no", F.regexp_replace("raw_line", r"\r\z", "").alias("text"))
        .withColumn("fields", F.split("text", ","))
    )
    name, spell_id, power = (
        F.trim(F.get("fields", index)) for index in range(len(HEADER))
    )
    is_well_formed = (
        (F.size("fields") == len(HEADER))
        & (name != "")
        & spell_id.rlike(_INTEGER_PATTERN)
        & power.rlike(_INTEGER_PATTERN)
    )
    typed_df = split_df.select(
        "line_no",
        (F.trim("text") == "").alias("blank"),
        F.when(is_well_formed, name).alias("name"),
        F.when(is_well_formed, spell_id).cast("bigint").alias("spell_id"),
        F.when(is_well_formed, power).cast("int").alias("power"),
    )
    in_range = F.col("power").between(LOWEST_POWER, HIGHEST_POWER)
    first_seen_df = (
        typed_df.filter(in_range)
        .groupBy("spell_id")
        .agg(F.min("line_no").alias("first_line"))
    )
    status = (
        F.when(F.col("blank"), "blank")
        .when(F.isnull("name"), "malformed")
        .when(~in_range, "bad_power")
        .when(F.col("line_no") > F.col("first_line"), "duplicate")
        .otherwise("ok")
    )
    return lookup_join(typed_df, first_seen_df, "spell_id").select(
        "line_no", status.alias("status"), *HEADER
    )


def load_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the typed catalogue, skipping blank lines and failing on the first invalid line."""
    parsed_df = parse_catalog_lines(read_numbered_lines(spark, path))
    invalid_row = (
        parsed_df.filter("status NOT IN ('ok', 'blank')").orderBy("line_no").first()
    )
    if invalid_row is not None:
        raise InvalidInput(
            f"{path}, line {invalid_row['line_no']}: {invalid_row['status']}"
        )
    return parsed_df.filter("status = 'ok'").select("spell_id", "name", "power")
