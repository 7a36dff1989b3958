"""Predict whether players equip the variants they receive."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.models.features import build_feature_vector, assign_train_test_split
from lootsmith.operators.joins import lookup_join
from lootsmith.operators.lineage import join_variants_to_sources
from lootsmith.profiles import GEAR, VariantProfile
from lootsmith.schemas import IS_WEAPON
from lootsmith.session import materialize
from lootsmith.sources.game import GameTables

_MIN_PROBABILITY = 1e-6


def _build_roll_features(tables: GameTables, profile: VariantProfile) -> DataFrame:
    """Build features per variant (``item``): roll ratio, added sockets and effects, weapon flag."""
    jitter_cols = profile.jitter.columns
    socket_cols = list(profile.sockets.colours)
    effect_cols = profile.effect_columns

    def sum_abs(prefix: str) -> str:
        return " + ".join(
            f"coalesce(abs(double({prefix}{name})), 0)" for name in jitter_cols
        )

    def count_added(names: list[str]) -> str:
        indicators = (
            f"IF({name} > 0 AND coalesce(source_{name}, 0) <= 0, 1, 0)"
            for name in names
        )
        return " + ".join(indicators) or "0"

    # Rolls never halve or double an item's values, so more extreme ratios come from manual edits.
    # Clamp them to avoid skewing the fit.
    roll_ratio = f"least(greatest(coalesce(try_divide({sum_abs('')}, {sum_abs('source_')}), 1), 0.5), 2)"
    features = [
        roll_ratio,
        count_added(socket_cols),
        count_added(effect_cols),
        IS_WEAPON,
    ]
    pairs = join_variants_to_sources(
        tables.items,
        tables.lineage,
        [*jitter_cols, *socket_cols, *effect_cols],
        ["class"],
    )
    return pairs.select(F.col("entry").alias("item"), build_feature_vector(features))


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Return the predicted probability for ``features``, clamped to exclude 0 and 1.

    Only the weights are sent to the executors. The model's training summary references the session,
    which cannot be serialized once any of its jobs has observed a metric.
    """
    features = vector_to_array("features")
    terms = (
        features[i] * weight
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    probability = 1 / (1 + F.exp(-(sum(terms) + model.intercept)))
    return F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )


def predict_equip_probability(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
) -> DataFrame:
    """Predict each owned variant's equip probability using logistic regression on roll features.

    The model is trained on 80% of the labeled instances. These are pre-aggregated by variant and
    label, so training uses at most two weighted rows per variant regardless of the instance count.
    """
    tables = GameTables(spark, source, store, profile)
    variants = materialize(_build_roll_features(tables, profile))
    split = F.when(F.isnull("equipped"), "missing").otherwise(
        assign_train_test_split("guid")
    )
    instances = tables.instances.select(
        "guid", "item", split.alias("split"), "equipped"
    )
    outcomes = instances.filter("split = 'train'").groupBy(
        "item", F.expr("double(equipped) AS label")
    )
    train_df = materialize(outcomes.count().join(variants, "item"))
    if train_df.isEmpty():
        predictions = variants.selectExpr("item", "0.5D AS equip_chance")
    else:
        regression = LogisticRegression(
            family="binomial", weightCol="count", regParam=1e-4
        )
        predictions = variants.select(
            "item", _predict_probability(regression.fit(train_df)).alias("equip_chance")
        )
    return lookup_join(instances, predictions, "item", "inner")
