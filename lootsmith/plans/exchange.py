"""Jobs that import and export text files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lootsmith.errors import InvalidInput
from lootsmith.operators.lineage import filter_variants
from lootsmith.operators.selection import split_by_class
from lootsmith.schemas import CATALOG, CATALOG_LINES
from lootsmith.session import materialize
from lootsmith.sources.catalog_csv import parse_catalog_lines, read_numbered_lines
from lootsmith.sources.delimited import read_delimited, write_delimited
from lootsmith.sources.game import GameTables

CATALOG_QUARANTINE = "proc_spell_quarantine"
LAST_EXPORT = "last_export"
"""Store marker holding the folder of the latest completed text export."""


def publish_catalog(tables: GameTables, file: str | None) -> DataFrame:
    """Overwrite the catalog and its quarantine table, and return the parsed lines."""
    lines = (
        tables.read(CATALOG_LINES)
        if file is None
        else read_numbered_lines(tables.spark, file)
    )
    parsed = materialize(parse_catalog_lines(lines))
    valid, invalid = split_by_class(parsed, "status", "ok")
    if valid.isEmpty():
        raise InvalidInput("the catalogue has no usable line")
    rejected = (
        invalid.filter("status != 'blank'")
        .select("line_no", "status")
        .join(lines, "line_no")
    )
    tables.store.replace_all(
        {
            CATALOG: valid.select("spell_id", "name", "power"),
            CATALOG_QUARANTINE: rejected,
        }
    )
    return parsed


def load_effect_catalog(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    file: str | None = None,
) -> DataFrame:
    """Publish the valid lines of a catalog file as the effect catalog.

    Reads ``file`` if given, otherwise the ``proc_spell_csv`` table. Invalid lines are quarantined
    in ``proc_spell_quarantine``, and input with no valid lines raises ``InvalidInput``.
    Returns every line after the header with its status.
    """
    return publish_catalog(GameTables(spark, source, store), file)


def export_variants_text(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Export the stored variants as TSV for bulk loading, then read back and return the export.

    ``folder`` must not already exist. It defaults to a new folder under ``exports`` in the store.
    """
    tables = GameTables(spark, source, store)
    folder = folder or f"{tables.store.root}/exports/{uuid.uuid4().hex}"
    write_delimited(filter_variants(tables.items, tables.lineage), folder)
    tables.store.set_mark(LAST_EXPORT, folder)
    return read_delimited(spark, folder)
