"""Example jobs that apply the same operators to non-game tables: parts and order lines.

Use them as templates for your own jobs. Table-specific columns appear only in the profiles.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lootsmith.operators.joins import require_unique
from lootsmith.operators.rotation import remap_with_retries
from lootsmith.operators.selection import union_all_by_name
from lootsmith.operators.variants import Generation, make_variants
from lootsmith.plans.generation import (
    generate_variants,
    purge_variants,
    sync_variants_incremental,
)
from lootsmith.profiles import (
    DEFAULT_SEED,
    Jitter,
    NameFilter,
    RotationProfile,
    Rule,
    VariantProfile,
)
from lootsmith.reports.audits import audit_variant_rolls
from lootsmith.session import new_scratch_path
from lootsmith.sources.game import VariantTables
from lootsmith.sources.tables import scan_table, table_location

LARGE_PARTS = VariantProfile(
    table="part",
    key="p_partkey",
    rule={"size": "p_size > 25"},
    jitter=Jitter(("p_retailprice", "p_size"), low=0.8, high=1.1),
    copies=10,
)
LARGE_PARTS_EXCLUDING_WIDGETS = replace(
    LARGE_PARTS,
    rule={**LARGE_PARTS.rule, "name": NameFilter("p_name", contains=("widget",))},
)
REPRICED_PARTS = replace(LARGE_PARTS, jitter=Jitter(("p_retailprice",)))
MEDIUM_SIZES = {"size": "p_size BETWEEN 11 AND 40"}
ORDER_LINES = RotationProfile(
    foreign_key="l_partkey", row_key=("l_orderkey", "l_linenumber"), copies=10, passes=3
)


def _make_part_variants(
    spark: SparkSession, source: str, profile: VariantProfile, seed: int
) -> Generation:
    parts = scan_table(spark, table_location(source, "part"))
    require_unique(parts, profile.key, "part")
    return make_variants(parts, profile, seed, trace=True)


def augment_parts_custom_profile(
    spark: SparkSession,
    source: str,
    *,
    profile: VariantProfile = LARGE_PARTS_EXCLUDING_WIDGETS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate part variants from a custom profile, each with ``source_key`` and ``copy_no``."""
    variants = _make_part_variants(spark, source, profile, seed).variants
    key_columns = [profile.key, "source_key", "copy_no"]
    return variants.select(*key_columns, *variants.drop(*key_columns).columns)


def reassign_lineitem_parts(
    spark: SparkSession,
    source: str,
    *,
    profile: VariantProfile = LARGE_PARTS,
    rotation: RotationProfile = ORDER_LINES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Remap order lines to random variants of their parts, adding ``source_key`` and ``copy_no``."""
    lineage = _make_part_variants(spark, source, profile, seed).lineage
    order_lines = scan_table(spark, table_location(source, "lineitem"))
    return remap_with_retries(order_lines, lineage, rotation, seed).drop("pass_no")


def maintain_parts_custom_profile(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    profile: VariantProfile = REPRICED_PARTS,
    later_rule: Rule = MEDIUM_SIZES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the variant lifecycle on parts: ``generate``, ``sync`` to a new rule, then ``reset``.

    Reuses the game's jobs with a different profile. Values that no valid roll could produce are
    published as ``part_findings_after_<stage>``. Returns the stored table after each ``stage``,
    with ``source_key`` and ``copy_no`` for its variants.
    """
    job_args = (spark, source, store or new_scratch_path(spark))
    key = profile.key

    def audit_and_read_parts(stage: str) -> DataFrame:
        tables = VariantTables(*job_args, profile)
        findings = audit_variant_rolls(*job_args, profile=profile)
        tables.store.replace(f"{profile.table}_findings_after_{stage}", findings)
        lineage = tables.lineage.toDF(key, "source_key", "copy_no")
        parts_with_lineage = lineage.join(tables.items, key, "right")
        return parts_with_lineage.selectExpr(f"'{stage}' AS stage", "*")

    generate_variants(*job_args, profile=profile, seed=seed)
    generated = audit_and_read_parts("generate")
    sync_variants_incremental(
        *job_args, profile=replace(profile, rule=later_rule), seed=seed
    )
    synced = audit_and_read_parts("sync")
    purge_variants(*job_args, profile=profile)
    return union_all_by_name(generated, synced, audit_and_read_parts("reset"))
