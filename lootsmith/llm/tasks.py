"""Ways to run Python inside tasks while holding only a bounded part of a partition."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lootsmith.llm.columns import null_to_empty

_SLICE_BYTES = 1 << 20


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in runs of about a megabyte. A text is never cut."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // _SLICE_BYTES)) + 1
    for start, stop in pairwise(sorted({0, *cuts, len(texts)})):
        yield texts[start:stop]


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """What white space separates in UTF-8 ``texts``, and for each word the number of its text."""
    lists = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
    filled = pc.not_equal(lists.values, "")
    return (
        lists.values.filter(filled),
        pc.list_parent_indices(lists).filter(filled).to_numpy(),
    )


def to_list_array(
    values: pa.Array | np.ndarray, owners: np.ndarray, count: int
) -> pa.Array:
    """One list for each of ``count`` texts, from values whose ``owners`` are in ascending order."""
    starts = np.searchsorted(owners, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(starts, values)


def map_texts(
    text: str | Column,
    prepare: Callable[[], Callable[[list[str]], pa.Array | list]],
    result: pa.DataType,
) -> Column:
    """A column that Python computes from whole texts, with null read as the empty text.

    ``prepare`` runs once per task and returns a function from a list of texts to as many values.
    Bytes that are not UTF-8, as crawls have them, reach it as U+FFFD.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = prepare()
        for batch in batches:
            for texts in iter_text_slices(batch):
                yield pa.array(compute(texts.to_pylist()), result)

    return F.arrow_udf(run, from_arrow_type(result))(
        F.make_valid_utf8(null_to_empty(text))
    )


def map_blocks(
    members: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Bring the rows of each integer ``key`` together and pass many such blocks at a time.

    ``compute`` gets a batch and the slices of its whole blocks. For blocks of a few dozen rows this
    is far cheaper than a call per group. The caller must bound the size of a block.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = []
        for batch in batches:
            rows = pa.concat_batches([*unfinished, batch])
            keys = rows[key].to_numpy()
            starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1)]
            unfinished = [rows[starts[-1] :]]
            if starts[-1]:
                yield compute(
                    rows[: starts[-1]], [slice(*ends) for ends in pairwise(starts)]
                )
        for rows in unfinished:
            yield compute(rows, [slice(0, len(rows))])

    return members.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
