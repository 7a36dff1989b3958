"""Imputation of missing item quality values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.functions.columns import row_sum
from lootsmith.models.features import assign_train_test_split
from lootsmith.operators.joins import lookup_join
from lootsmith.schemas import IS_GEAR, STAT_VALUES
from lootsmith.session import write_scratch
from lootsmith.sources.game import GameTables

# Quality correlates with an item's bonus count and with its stats and price relative to its level.
_FEATURES = {
    "bonuses": " + ".join(f"IF({name} != 0, 1, 0)" for name in STAT_VALUES),
    "strength": "floor(8 * ln(try_divide(stats, itemlevel)))",
    "price": "floor(4 * ln(try_divide(sellprice, power(itemlevel, 2))))",
    "level": "floor(4 * ln(itemlevel))",
    "bonding": "bonding",
}
# Feature combinations used to group similar items, from coarsest to finest.
_GROUPING_SETS = (
    (),
    ("bonuses",),
    ("bonuses", "strength"),
    ("bonuses", "price"),
    ("strength", "price"),
    ("bonuses", "level", "bonding"),
    ("bonuses", "strength div 2", "level div 2"),
    ("bonuses", "strength div 2", "price div 2", "bonding"),
)
_SMOOTHING = 3


def _groups(examples: DataFrame) -> DataFrame:
    """Explode each row into one row per grouping set, with its grouping key in ``group``."""
    group_keys = (
        f"array({', '.join([f'{set_id}L', *(f'traits.{feature}' for feature in features)])})"
        for set_id, features in enumerate(_GROUPING_SETS)
    )
    return examples.selectExpr("*", f"explode(array({', '.join(group_keys)})) AS group")


def impute_item_quality(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Predict the quality of original weapons and armor, as a null can put an item out of scope.

    The model trains on 80% of the labeled items by counting qualities within groups of similar
    items. The prediction is the most frequent quality in the item's highest-confidence group, with
    smoothing to penalize small groups. Because the model is a table of exact counts, it supports
    any number of classes and is deterministic across clusters. Rows in the ``test`` split are for
    evaluation; rows in the ``missing`` split are the ones to impute.
    """
    split = F.when(F.isnull("quality"), "missing").otherwise(
        assign_train_test_split("entry")
    )
    features = F.struct(*(F.expr(expr).alias(name) for name, expr in _FEATURES.items()))
    examples = write_scratch(
        GameTables(spark, source, store)
        .originals.filter(IS_GEAR)
        .withColumn("stats", row_sum(STAT_VALUES))
        .select("entry", split.alias("split"), "quality", features.alias("traits"))
    )
    class_counts = (
        _groups(examples.filter("split = 'train'")).groupBy("group", "quality").count()
    )
    group_modes = class_counts.groupBy("group").agg(
        F.expr("min_by(quality, struct(-count, quality)) AS quality"),
        F.expr(f"max(count) / (sum(count) + {_SMOOTHING}) AS agreement"),
    )
    predictions = (
        lookup_join(
            _groups(examples.select("traits").distinct()), group_modes, "group", "inner"
        )
        .groupBy("traits")
        .agg(
            F.expr("min_by(quality, struct(-agreement, quality)) AS predicted_quality")
        )
    )
    return lookup_join(examples, predictions, "traits").drop("traits")
