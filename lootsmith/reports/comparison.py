"""Report on how a planned rebuild would change the variants that players hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.operators.bloom import build_bloom_filter
from lootsmith.operators.variants import make_variants
from lootsmith.plans.generation import check_generation_inputs
from lootsmith.profiles import DEFAULT_SEED, GEAR, VariantProfile
from lootsmith.session import compilable_code, write_scratch
from lootsmith.sources.game import GameTables


def compare_generations(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = GEAR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare the rolled values of each player-held variant before and after a planned rebuild.

    ``new_item`` is the key for the same source and copy number after the rebuild, or null if there
    would be none. Values are null on any side where the variant is missing. Nothing is published.
    """
    tables = GameTables(spark, source, store, profile)
    check_generation_inputs(tables)
    slots = (profile.effects or GEAR.effects).slots
    value_columns = [*profile.jitter.columns, *profile.sockets.colours]
    value_columns += [name for slot in slots for name in (slot.effect, slot.rate)]
    values = F.array([F.col(name).cast("double") for name in value_columns])

    instance_counts = (
        tables.instances.groupBy("item").count().toDF("old_item", "n_held")
    )
    held_variants = write_scratch(
        tables.lineage.selectExpr(
            "new_entry AS old_item", "entry AS source_entry", "value AS copy_no"
        )
        .join(instance_counts, "old_item")
        .join(
            tables.items.select("entry", values).toDF("old_item", "old_value"),
            "old_item",
            "left",
        )
    )
    catalog = tables.catalog if profile.effects else None
    planned = make_variants(
        write_scratch(tables.originals), profile, seed, catalog, trace=True
    )
    new_variants = planned.variants.select("source_key", "copy_no", "entry", values)
    new_variants = new_variants.toDF("source_entry", "copy_no", "new_item", "new_value")
    if (
        bloom_filter := build_bloom_filter(
            held_variants.select("source_entry", "copy_no")
        )
    ) is not None:
        new_variants = new_variants.filter(bloom_filter)
    with compilable_code(spark):
        joined = write_scratch(
            held_variants.join(new_variants, ["source_entry", "copy_no"], "left")
        )
    context_columns = ["source_entry", "copy_no", "n_held", "new_item"]
    return (
        joined.select(
            "*", F.posexplode(F.lit(value_columns)).alias("at", "column_name")
        )
        .withColumns({name: F.get(name, "at") for name in ("old_value", "new_value")})
        .select("old_item", "column_name", *context_columns, "old_value", "new_value")
        .withColumn("changed", F.expr("old_value IS DISTINCT FROM new_value"))
    )
