"""Reports that traverse references from loot lists to the shared lists they include.

A list consists of the rows of one loot table with the same ``entry``. A row's ``reference`` points
to a list in the shared table; null or unknown references contribute nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.operators.graph import (
    find_edges_leading_to,
    compute_hop_distances,
    find_shortest_cycles,
    find_strongly_connected_components,
)
from lootsmith.operators.joins import lookup_join
from lootsmith.operators.rotation import filter_rotating, get_rotating_keys
from lootsmith.profiles import LOOT, RotationProfile
from lootsmith.session import (
    materialize,
    repartition_for_grouping,
    materialize_if_large,
)
from lootsmith.sources.game import GameTables

MAX_NESTING_DEPTH = 10


def _build_inclusion_edges(loot: DataFrame) -> DataFrame:
    return loot.selectExpr("entry AS node", "reference AS next").dropna().distinct()


def flatten_nested_loot(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    rotation: RotationProfile = LOOT,
) -> DataFrame:
    """Return every rotating item that each creature can drop, directly or through shared lists.

    ``min_depth`` is the shortest path to the item in inclusions, and ``n_lists`` counts the
    reachable lists that contain it. Each shared list is traversed once, however many creatures
    include it, and only along edges that lead to a rotating item. The joins fan out, so the number
    of aggregation partitions scales with their output row count.
    """
    tables = GameTables(spark, source, store)
    creatures = tables.backup("creature")
    shared = tables.backup("reference")
    lineage = tables.lineage
    root_edges = materialize_if_large(
        _build_inclusion_edges(creatures).toDF("entry", "origin")
    )
    shared_items = filter_rotating(
        shared.selectExpr("entry AS node", "item"), lineage, rotation
    )
    shared_items = materialize(shared_items.distinct())

    start_nodes = root_edges.selectExpr("origin", "origin AS node").distinct()
    distances = compute_hop_distances(
        start_nodes,
        find_edges_leading_to(
            materialize(_build_inclusion_edges(shared)), shared_items
        ),
    )
    target_distances = lookup_join(
        distances, shared_items.select("node").distinct(), "node", "semi"
    )
    paths = lookup_join(
        root_edges, materialize_if_large(target_distances), "origin", "inner"
    ).drop("origin")
    reachable = materialize(
        repartition_for_grouping(paths, "entry", "node")
        .groupBy("entry", "node")
        .agg((F.min("hops") + 1).alias("depth"))
    )
    nested = lookup_join(reachable, shared_items, "node", "inner").select(
        "entry", "item", "depth"
    )
    direct = filter_rotating(
        creatures.selectExpr("entry", "item", "0 AS depth"), lineage, rotation
    )
    return (
        repartition_for_grouping(nested.unionByName(direct), "entry", "item")
        .groupBy("entry", "item")
        .agg(
            F.min("depth").alias("min_depth"),
            F.expr("count_if(depth > 0) + int(min(depth) = 0) AS n_lists"),
        )
    )


def _sum_direct_yields(loot: DataFrame, rotating_keys: DataFrame) -> DataFrame:
    """Sum the drop chances of the rotating items in each list."""
    joined = lookup_join(loot.select("entry", "item", "p"), rotating_keys, "item")
    return joined.groupBy("entry").agg(
        F.expr("sum(IF(n_variants > 0, p, 0)) AS direct_yield")
    )


def _sum_inclusion_chances(loot: DataFrame) -> DataFrame:
    """Sum the inclusion chances for each (list, referenced list) pair."""
    reference_rows = loot.filter("reference IS NOT NULL AND p > 0")
    return reference_rows.groupBy("entry", "reference").agg(F.sum("p").alias("p"))


def _propagate_yields(
    direct_yields: DataFrame, inclusions: DataFrame, child_yields: DataFrame
) -> DataFrame:
    """Compute each list's ``total_yield`` as its direct yield plus chance-weighted child yields."""
    yields_by_reference = child_yields.selectExpr("entry AS reference", "total_yield")
    inherited_yields = lookup_join(
        inclusions, yields_by_reference, "reference", "inner"
    )
    return (
        direct_yields.selectExpr("entry", "direct_yield", "direct_yield AS total_yield")
        .union(inherited_yields.selectExpr("entry", "0D", "p * total_yield"))
        .groupBy("entry")
        .agg(*(F.sum(name).alias(name) for name in ("direct_yield", "total_yield")))
    )


def expected_variant_drops(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    rotation: RotationProfile = LOOT,
    levels: int = MAX_NESTING_DEPTH,
) -> DataFrame:
    """Compute the expected number of rotating items dropped per kill of each creature.

    ``direct_yield`` comes from the creature's own rows, and ``total_yield`` adds the shared lists
    up to ``levels`` inclusions deep. The depth limit also terminates cycles. Yields propagate from
    child to parent lists, so the cost scales with the number of rows rather than paths.
    """
    tables = GameTables(spark, source, store)
    rotating_keys = get_rotating_keys(tables.lineage, rotation)
    chance = F.expr("least(greatest(coalesce(chance, 0) / 100, 0), 1)")
    creatures = tables.backup("creature").withColumn("p", chance)
    shared = tables.backup("reference").withColumn("p", chance)

    direct_yields = materialize(
        _sum_direct_yields(shared, rotating_keys).filter("direct_yield > 0")
    )
    inclusions = materialize(_sum_inclusion_chances(shared))
    yields = direct_yields.toDF("entry", "total_yield").limit(0)
    for _ in range(levels):
        yields = _propagate_yields(direct_yields, inclusions, yields)
    creature_yields = _sum_direct_yields(creatures, rotating_keys)
    return _propagate_yields(creature_yields, _sum_inclusion_chances(creatures), yields)


def reference_cycles(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Find shared lists that include themselves, directly or transitively.

    Each group is a strongly connected component, identified by its lowest ``entry``.
    ``shortest_cycle`` is the minimum number of inclusions from a list back to itself.
    """
    edges = materialize(
        _build_inclusion_edges(GameTables(spark, source, store).backup("reference"))
    )
    components = materialize(find_strongly_connected_components(edges))
    component_sizes = components.groupBy("component").count()
    cycles = find_shortest_cycles(edges, components).join(components, "node")
    return lookup_join(
        cycles, component_sizes, "component", skewed_like=components
    ).selectExpr(
        "node AS entry",
        "component AS group_entry",
        "count AS group_size",
        "length AS shortest_cycle",
    )


def unobtainable_variant_items(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Find items with variants that no creature can drop, even through shared lists.

    The ``reason`` is ``unlisted`` if no list contains the item, and ``unreached`` if it appears
    only in lists that are unreachable from any creature.
    """
    tables = GameTables(spark, source, store)
    creatures = tables.backup("creature")
    shared = tables.backup("reference")
    start_nodes = (
        creatures.selectExpr("0 AS origin", "reference AS node").dropna().distinct()
    )
    reachable = compute_hop_distances(
        start_nodes, materialize(_build_inclusion_edges(shared))
    )
    shared_items = shared.selectExpr("entry AS node", "item").dropna()
    item_reachability = (
        lookup_join(
            shared_items.distinct(), reachable, "node", skewed_like=shared_items
        )
        .selectExpr("item AS entry", "hops IS NOT NULL AS live")
        .union(creatures.filter("item IS NOT NULL").selectExpr("item", "true"))
        .groupBy("entry")
        .agg(F.bool_or("live").alias("obtainable"), F.count("*").alias("n_lists"))
    )
    return (
        tables.lineage.groupBy("entry")
        .agg(F.count("*").alias("n_variants"))
        .join(item_reachability, "entry", "left")
        .filter("obtainable IS NOT TRUE")
        .selectExpr(
            "entry",
            "n_variants",
            "coalesce(n_lists, 0) AS n_dead_lists",
            "IF(n_lists IS NULL, 'unlisted', 'unreached') AS reason",
        )
    )
