"""Mix sources to target weights by upsampling or downsampling their documents.

A source's sampling rate is its target size divided by its actual size. Each document is emitted
``floor(rate)`` times, plus once more if its hash falls below the fractional part of the rate.
Per-source data stays in a DataFrame, so this scales to as many sources as there are web hosts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.functions.columns import array_literal
from lootsmith.functions.draws import KeyedRandom
from lootsmith.llm.columns import word_count
from lootsmith.llm.joins import left_join_packed, unpack_row
from lootsmith.operators.joins import lookup_join
from lootsmith.session import write_scratch

_ROW_BITS = 33


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a data mixture. Sizes are word counts.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    assigned round-robin to the sources in code-point order, nulls last. The total target size is
    ``budget`` times the corpus size. Each source is capped at ``max_epochs`` epochs, and any excess
    is redistributed among the other sources by weight.

    Each extra copy is sampled independently, so one long document can make a small source miss its
    target. If accurate totals matter more than unbiased sampling, increase ``seeds``: each source
    tries that many seeds and uses the one that comes closest to its target.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5.0, 2.0, 1.0)
    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0
    seeds: int = 1

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget, self.max_epochs) < 0
            or self.seeds < 1
        ):
            raise InvalidInput(
                "a mixture needs weights and a seed, and nothing may be negative"
            )


def _rank_sources(source_sizes: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` to each source, collecting only partition counts to the driver."""
    sorted_sources = source_sizes.orderBy(F.asc_nulls_last("source"))
    indexed = write_scratch(
        sorted_sources.withColumn("place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("place", _ROW_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    partition_offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    offset = F.get(array_literal(list(partition_offsets), "bigint"), partition_id)
    return indexed.withColumn("rank", offset + F.col("place") % (1 << _ROW_BITS))


def _assign_weights(
    source_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: weight for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            array_literal(list(named_weights), "string"),
            array_literal(list(named_weights.values()), "double"),
        )
        weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
            F.zeroifnull(F.try_element_at(weight_map, "source"))
        )
    else:
        source_sizes = _rank_sources(source_sizes)
        weight = F.get(
            array_literal(weights, "double"), (F.col("rank") % len(weights)).cast("int")
        )
    return write_scratch(
        source_sizes.select("source", "source_size", weight.alias("weight"))
    )


def _with_sampling_rates(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``target`` and ``rate``, iteratively redistributing capped sources' excess by weight."""
    max_target = F.col("source_size") * float(config.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_target
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight")).cast("decimal(38,18)")),
        ).first()
        if not uncapped_weight:
            break
        next_words_per_weight = (
            total_size * config.budget - capped_size * config.max_epochs
        ) / float(uncapped_weight)
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = F.when(is_capped, max_target).otherwise(F.col("weight") * words_per_weight)
    rate = F.when(is_capped, float(config.max_epochs)).otherwise(
        target / F.col("source_size")
    )
    return sources.withColumns(
        {"target": target, "rate": F.when(target > 0, rate).otherwise(0.0)}
    )


def _copies(config: MixtureConfig) -> Column:
    """Compute a row's copy count from its ``rate``, ``document`` and ``seed`` columns."""
    random_value = KeyedRandom(config.seed, ["document", "seed"]).uniform("extra copy")
    return F.floor("rate") + (random_value < F.col("rate") - F.floor("rate")).cast(
        "long"
    )


def _compute_document_sizes(
    docs: DataFrame, key: str, source: str, text: str
) -> DataFrame:
    """Return the key, source, hash and word count of each document."""
    return docs.select(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        F.xxhash64(key, text).alias("document"),
        word_count(text).alias("size"),
    )


def _build_plan(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = _with_sampling_rates(_assign_weights(source_sizes, config.weights), config)
    if config.seeds == 1:
        return rates.withColumn("seed", F.lit(0))
    seed_trials = (
        lookup_join(doc_sizes, rates, "source", "inner", null_safe=True)
        .withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(config.seeds - 1))))
        .groupBy(*rates.columns, "seed")
        .agg(F.sum(_copies(config) * F.col("size")).alias("taken"))
    )
    best_seed = F.expr("min_by(seed, struct(abs(taken - target), seed)) AS seed")
    return write_scratch(seed_trials.groupBy(*rates.columns).agg(best_seed))


def build_mixing_plan(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    *,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return ``source_size``, ``weight``, ``target``, ``rate`` and hash ``seed`` per ``source``."""
    doc_sizes = _compute_document_sizes(docs, key, source, text)
    return _build_plan(
        write_scratch(doc_sizes) if config.seeds > 1 else doc_sizes, config
    )


def build_mixing_manifest(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    *,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key`` and the columns added by ``assign_copies``.

    Edge cases are handled as in ``assign_copies``. No other columns are returned, so each text is
    read and counted only once, regardless of its length.
    """
    doc_sizes = write_scratch(_compute_document_sizes(docs, key, source, text))
    docs_with_plan = lookup_join(
        doc_sizes, _build_plan(doc_sizes, config), "source", null_safe=True
    )
    return docs_with_plan.withColumn("copies", _copies(config)).select(
        F.col("key").alias(key),
        "size",
        "source_size",
        "target",
        F.expr("copies * size AS taken"),
        "copies",
    )


def _apply_plan(
    docs: DataFrame, config: MixtureConfig, key: str, source: str, text: str
) -> DataFrame:
    plan = build_mixing_plan(docs, config, key=key, source=source, text=text)
    return (
        left_join_packed(docs, F.col(source), plan, "source")
        .withColumn("document", F.xxhash64(F.col("row")[key], F.col("row")[text]))
        .withColumn("copies", _copies(config))
    )


def assign_copies(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    *,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, the number of words it
    contributes to the mixture (``taken``), and its number of ``copies``.

    Null sources are grouped as one source, and null text has size 0. A source with no words gets no
    copies. Sampling is keyed only on a row's key and text, even if null, so it is deterministic
    across reruns and duplicate rows. Each duplicate is counted. The new columns overwrite existing
    columns of the same name. Empty input returns an empty DataFrame.
    """
    docs_with_plan = _apply_plan(docs, config, key, source, text)
    docs_with_size = docs_with_plan.withColumn("size", word_count(F.col("row")[text]))
    output_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unpack_row(
        docs_with_size,
        output_columns | {"taken": F.expr("copies * size"), "copies": F.col("copies")},
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    *,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged once per copy given by ``assign_copies``."""
    docs_with_plan = _apply_plan(docs, config, key, source, text)
    return unpack_row(
        docs_with_plan.selectExpr("row", "explode(array_repeat(0, int(copies)))"), {}
    )
