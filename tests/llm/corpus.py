"""Small synthetic test corpora and brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_intdigest

from tests.by_hand import pack_long, make_row_rng

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "a b c",
    "ΟΔΟΣ İß 😀 é",
    "\x00\x1c",
]
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]


def generate_words(word_count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(word_count)
    ]


def prose(word_count: int, seed: object) -> str:
    return " ".join(generate_words(word_count, seed))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the column name as its value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def extra_copy_draw(doc_id: int | None, text: str | None) -> float:
    """Return the uniform draw that decides whether a data mix gets an extra copy of a document."""
    state = 42
    for part in (pack_long(doc_id), None if text is None else text.encode()):
        state = state if part is None else xxh64_intdigest(part, state)
    return make_row_rng(state.to_bytes(8, "little"), pack_long(0), seed=0)("extra copy")


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
