"""Shared model utilities: feature vectors and a deterministic train/test split."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

_HOLDOUT_MODULUS = 5


def build_feature_vector(features: Iterable[str]) -> Column:
    """Build the ``features`` column from numeric or boolean SQL expressions, with nulls as 0."""
    values = ", ".join(f"coalesce(double({feature}), 0)" for feature in features)
    return array_to_vector(F.expr(f"array({values})")).alias("features")


def assign_train_test_split(key: str) -> Column:
    """Assign keys divisible by five to the held-out ``test`` split and the rest to ``train``."""
    return F.expr(f"IF({key} % {_HOLDOUT_MODULUS} = 0, 'test', 'train')")
