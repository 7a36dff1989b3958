"""Tests for text import and export. Catalog lines are synthetic, some deliberately malformed."""

from __future__ import annotations

import json
from itertools import product

import pytest

from lootsmith.errors import InvalidInput
from lootsmith.plans import exchange
from lootsmith.schemas import CATALOG, CATALOG_LINES
from lootsmith.sources.catalog_csv import load_catalog_csv
from lootsmith.sources.delimited import FORMAT_FILE, read_delimited, write_delimited
from lootsmith.sources.store import TableStore
from tests.by_hand import pick
from tests.helpers import assert_same_rows, collect_rows, session_settings


def write_catalog_file(directory, text: str) -> str:
    path = directory / "effects.csv"
    path.write_bytes(text.encode())
    return str(path)


def test_file_read_in_many_partitions_matches_table(
    spark, world, world_tables, tmp_path
):
    lines = world[CATALOG_LINES]
    path = write_catalog_file(
        tmp_path, "".join(f"{line['raw_line']}\n" for line in lines)
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        file_rows = collect_rows(
            exchange.load_effect_catalog(spark, world_tables, file=path)
        )
    renumbered = [
        {**row, "line_no": lines[row["line_no"] - 1]["line_no"]} for row in file_rows
    ]
    assert_same_rows(renumbered, exchange.load_effect_catalog(spark, world_tables))


def test_publishes_valid_lines_and_quarantines_invalid_lines(
    spark, world, world_tables, store
):
    lines = collect_rows(exchange.load_effect_catalog(spark, world_tables, store))
    raw_lines = {line["line_no"]: line["raw_line"] for line in world[CATALOG_LINES]}
    table_store = TableStore(spark, store)
    valid_rows = [(11, "Spark", 2), (12, "Écho's  Veil", 5), (19, '"Quoted"', 1)]
    assert sorted(table_store.read(CATALOG).collect()) == valid_rows
    rejected_rows = [
        {**pick(line, "line_no", "status"), "raw_line": raw_lines[line["line_no"]]}
        for line in lines
        if line["status"] not in ("ok", "blank")
    ]
    assert_same_rows(table_store.read(exchange.CATALOG_QUARANTINE), rejected_rows)


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("", "empty"),
        ("spell_id,name,power\n1,Spark,2\n", "must begin with"),
        ("name,spell_id,power\nSpark,1,9\n", "no usable line"),
    ],
)
def test_invalid_files_raise_and_publish_nothing(spark, tmp_path, store, text, message):
    with pytest.raises(InvalidInput, match=message):
        exchange.load_effect_catalog(
            spark, str(tmp_path), store, file=write_catalog_file(tmp_path, text)
        )
    assert not TableStore(spark, store).has(CATALOG)


def test_strict_loader_reports_first_invalid_line(spark, tmp_path):
    text = "\N{BYTE ORDER MARK}name,spell_id,power\r\nOwl's Gaze,7,2\r\n\r\n"
    assert load_catalog_csv(spark, write_catalog_file(tmp_path, text)).collect() == [
        (7, "Owl's Gaze", 2)
    ]
    with pytest.raises(InvalidInput, match="line 4: duplicate"):
        load_catalog_csv(
            spark, write_catalog_file(tmp_path, text + "Gale,7,1\r\nGust\r\n")
        )


def test_special_characters_round_trip(spark, tmp_path):
    special_chars = "\\Nnt0\t\n\r\0"
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in product(special_chars, repeat=size)
    ]
    df = spark.createDataFrame(list(enumerate([None, *texts])), "id int, text string")
    write_delimited(df, str(tmp_path / "out"))
    assert (
        sorted(read_delimited(spark, str(tmp_path / "out")).collect()) == df.collect()
    )


def test_doubles_round_trip_exactly(spark, tmp_path):
    values = [
        0.1 + 0.2,
        1 / 3,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        2e23,
        123456789.125,
    ]
    df = spark.createDataFrame([(value,) for value in values], "x double")
    write_delimited(df, str(tmp_path / "out"))
    actual = [
        row["x"].hex() for row in read_delimited(spark, str(tmp_path / "out")).collect()
    ]
    assert sorted(actual) == sorted(value.hex() for value in values)


def test_export_writes_format_metadata_and_refuses_to_overwrite(
    spark, world_tables, tmp_path
):
    export_dir = tmp_path / "export"
    exported = exchange.export_variants_text(
        spark, world_tables, folder=str(export_dir)
    )

    metadata = json.loads((export_dir / FORMAT_FILE).read_text())
    assert list(metadata["columns"].items()) == exported.dtypes
    lines = b"".join(
        part.read_bytes() for part in export_dir.glob("part-*")
    ).splitlines()
    assert len(lines) == exported.count()
    field_counts = {len(line.split(metadata["delimiter"].encode())) for line in lines}
    assert field_counts == {len(exported.columns)}
    with pytest.raises(Exception, match="already exists"):
        exchange.export_variants_text(spark, world_tables, folder=str(export_dir))
