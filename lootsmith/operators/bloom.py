"""Bloom filter pre-filtering that keeps unmatched rows out of a join's shuffle.

A lookup table that is too large to broadcast may still have keys that fit into a Bloom filter. This
module uses a blocked Bloom filter: all bits of a key are in one 64-bit word, so it is built with a
plain aggregation and probed with one hash and one array access, inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootsmith.operators.joins import both_are_large, key_hash, lookup_join
from lootsmith.session import materialize

MOST_WORDS = 1 << 20
"""Maximum size, in words, of a filter sent to the executors: 8 MB, enough for 11 million keys."""

_WANTED_BITS_PER_KEY, _LEAST_BITS_PER_KEY = 16, 6
_BITS_SET, _WORD_BITS, _POSITION_BITS = 5, 64, 6


def _hash_to_word_and_mask(
    df: DataFrame, keys: Sequence[str], num_words: int
) -> tuple[Column, Column]:
    hash_sql = key_hash(df, keys)
    shifts = range(0, _BITS_SET * _POSITION_BITS, _POSITION_BITS)
    bits = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {n}) & {_WORD_BITS - 1}))"
        for n in shifts
    )
    word_index = f"int(shiftrightunsigned({hash_sql}, {shifts.stop}) % {num_words})"
    return F.expr(word_index), F.expr(" | ".join(bits))


def build_bloom_filter(keys_df: DataFrame) -> Column | None:
    """Build a membership predicate for ``keys_df``, or return None if it has too many rows.

    The predicate references columns with the same names as those of ``keys_df``. It has no false
    negatives and is never null. The false positive rate is under 1% up to 4 million rows, and about
    8% at the size limit. Equal integers match regardless of width.
    """
    num_keys = keys_df.count()
    if num_keys * _LEAST_BITS_PER_KEY > MOST_WORDS * _WORD_BITS:
        return None
    num_words = min(num_keys * _WANTED_BITS_PER_KEY // _WORD_BITS + 1, MOST_WORDS)
    word_index, mask = _hash_to_word_and_mask(keys_df, keys_df.columns, num_words)
    zero_words = keys_df.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    word_masks = zero_words.union(keys_df.select(word_index, mask))
    words = word_masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitset = materialize(
        words.selectExpr("sort_array(collect_list(struct(word, bits))).bits")
    )
    # A scalar subquery sends the array to the tasks without inlining it in every query plan.
    return F.get(bitset.scalar(), word_index).bitwiseAND(mask).eqNullSafe(mask)


def bypass_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    skewed_like: DataFrame | None = None,
    screen: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup_join`` on integer or string keys, shuffling only facts that pass a Bloom filter.

    Left and anti joins read the remaining facts in a second scan, without shuffling them. Falls
    back to a plain ``lookup_join`` if either side is small enough to broadcast or ``lookup`` is too
    large for a filter. Pass ``screen`` to build the filter from a smaller DataFrame: a subset of
    the key columns, containing every value that ``lookup`` has in those columns.
    """
    keys = [on] if isinstance(on, str) else list(on)
    join = partial(lookup_join, lookup=lookup, on=keys, how=how, null_safe=null_safe)
    keys_df = lookup.select(keys) if screen is None else screen
    may_match = build_bloom_filter(keys_df) if both_are_large(facts, lookup) else None
    if may_match is None:
        return join(facts, skewed_like=skewed_like)
    sample_source = (facts if skewed_like is None else skewed_like).filter(may_match)
    joined = join(facts.filter(may_match), skewed_like=sample_source)
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(facts.filter(~may_match), allowMissingColumns=True)
