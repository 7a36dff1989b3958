"""Shared classifier utilities: holdout splits, sampling, optimization and model persistence.

Models are small and are fitted in NumPy on a sample of configurable size. Scoring then runs on the
executors over the full text of every document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.llm.columns import null_to_empty
from lootsmith.llm.tasks import map_texts
from lootsmith.session import write_scratch

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: ``per_label`` texts per label and ``max_bytes`` in total."""

    per_label: int = 5_000
    max_bytes: int = 32_000_000


@dataclass(frozen=True)
class TrainingSample:
    """Untruncated texts, their binary labels, and the positive class prior before sampling."""

    texts: list[str]
    labels: np.ndarray
    prior: float

    @property
    def weights(self) -> np.ndarray:
        """Sample weights with mean 1 that restore the original class distribution."""
        class_weights = np.array([1 - self.prior, self.prior]) / np.bincount(
            self.labels, None, 2
        ).clip(1)
        return class_weights[self.labels] * len(self.labels)


def is_held_out(key: str = "doc_id", folds: int = 5) -> Column:
    """Check whether the CRC-32 of the key as a string is divisible by ``folds``. False for null."""
    return F.coalesce(
        F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0, F.lit(False)
    )


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    limits: SampleLimits = SampleLimits(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> TrainingSample:
    """Sample labeled documents by key hash so that the result is reproducible.

    Labels other than 0 and 1, null keys and labels with no matching document are ignored. Duplicate
    keys resolve to the maximum label and the lexicographically greatest text. Null texts become
    empty strings. Texts that exceed the remaining ``max_bytes`` budget are skipped, not truncated.
    """
    typed_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label")
    )
    valid_labels = write_scratch(
        typed_labels.filter("label IN (0, 1)")
        .groupBy("key")
        .agg(F.max("label").alias("label"))
        .join(docs.select(F.col(key).alias("key")), "key", "semi")
        .withColumn("turn", F.xxhash64(F.col("key").cast("string")))
    )
    num_labels, num_positive = valid_labels.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    negatives, positives = (
        valid_labels.filter(f"label = {n}").orderBy("turn").limit(limits.per_label)
        for n in (0, 1)
    )
    candidates = write_scratch(
        docs.select(F.col(key).alias("key"), null_to_empty(text).alias("text"))
        .join(F.broadcast(negatives.union(positives)), "key")
        .groupBy(F.xxhash64("turn").alias("turn"), "label")
        .agg(F.max("text").alias("text"))
    )
    remaining_bytes, selected = limits.max_bytes, []
    for key_hash, size in sorted(
        candidates.select("turn", F.octet_length("text")).collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
            selected.append(f"{key_hash}L")
    rows = sorted(
        candidates.filter(
            f"turn IN ({', '.join(selected) or 'NULL'})"
        ).toLocalIterator()
    )
    return TrainingSample(
        [row.text for row in rows],
        np.array([row.label for row in rows], np.int64),
        (num_positive + 0.1) / (num_labels + 1),
    )


def optimize_with_adam(
    weights: Weights, gradient_fn: Callable[[Weights], Weights], steps: int, rate: float
) -> Weights:
    """Update ``weights`` in place with Adam (Kingma and Ba, 2015), decaying ``rate`` to zero."""
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(weights).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


def write_arrays(spark: SparkSession, arrays: Weights, path: str) -> None:
    """Write a model's named arrays to a new Parquet table, one row per array."""
    columns = {
        "name": list(arrays),
        "type": [array.dtype.name for array in arrays.values()],
        "shape": pa.array(
            [array.shape for array in arrays.values()], pa.list_(pa.int32())
        ),
        "values": [array.astype(float).ravel() for array in arrays.values()],
    }
    spark.createDataFrame(pa.table(columns)).repartition(1).write.parquet(path)


def read_arrays(spark: SparkSession, path: str) -> Weights:
    """Read arrays saved by ``write_arrays``, restoring their exact values, dtypes and shapes."""
    rows = spark.read.parquet(path).toArrow().to_pylist()
    return {
        row["name"]: np.array(row["values"], row["type"]).reshape(row["shape"])
        for row in rows
    }


def with_predictions(
    docs: DataFrame,
    score_fn: Callable[[list[str]], np.ndarray],
    threshold: float,
    text: str,
) -> DataFrame:
    """Add each text's ``score`` and ``predicted`` label (1 if ``score >= threshold``, else 0)."""
    scored = docs.withColumn("score", map_texts(text, lambda: score_fn, pa.float64()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
