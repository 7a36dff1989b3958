"""Cluster gear into play style archetypes by stat mix.

A mix is a sparse vector of an item's stat proportions, and centroids are stored with one row per
stat type, so any number of stat types is supported.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.functions.columns import array_literal
from lootsmith.functions.draws import KeyedRandom
from lootsmith.operators.joins import lookup_join
from lootsmith.profiles import DEFAULT_SEED
from lootsmith.schemas import IS_GEAR, STAT_TYPES, STAT_VALUES
from lootsmith.session import write_scratch
from lootsmith.sources.game import GameTables

_MIX_SAMPLE_SIZE = 1_500
_STARTS, _STEPS_PER_START = 20, 15
_CONVERGENCE_TOLERANCE = 0.002
_MAX_ITERATIONS = 200


def _compute_stat_mixes(gear: DataFrame) -> DataFrame:
    """Compute the ``mix`` (sorted stat types and proportions) of each item with a positive stat."""
    stat_structs = ", ".join(
        f"struct({type_col} AS kind, bigint({value_col}) AS amount)"
        for type_col, value_col in zip(STAT_TYPES, STAT_VALUES)
    )
    positive_stats = (
        f"filter(array({stat_structs}), stat -> stat.kind > 0 AND stat.amount > 0)"
    )
    total = "aggregate(stats, 0L, (sum, stat) -> sum + stat.amount)"
    type_total = "aggregate(stats, 0L, (sum, stat) -> sum + IF(stat.kind = kind, stat.amount, 0))"
    component = f"named_struct('kind', kind, 'share', {type_total} / {total})"
    return (
        gear.selectExpr("entry", f"{positive_stats} AS stats")
        .filter("size(stats) > 0")
        .selectExpr(
            "entry",
            f"sort_array(transform(array_distinct(stats.kind), kind -> {component}))",
        )
        .toDF("entry", "mix")
    )


def _compute_dot_products(sample: list[Row]) -> np.ndarray:
    entries_by_type = {}
    dot_products = np.zeros((len(sample), len(sample)))
    for index, row in enumerate(sample):
        for stat_type, share in row.mix:
            entries_by_type.setdefault(stat_type, []).append((index, share))
    for entries in entries_by_type.values():
        indices, shares = zip(*entries)
        dot_products[np.ix_(indices, indices)] += np.outer(shares, shares)
    return dot_products


def _cluster_sample(
    sample: list[Row], weights: np.ndarray, num_clusters: int, seed: int
) -> list[int]:
    """Return labels from the best of several weighted k-means++ runs, using only dot products."""
    dot_products = _compute_dot_products(sample)
    rng = np.random.default_rng(abs(seed))
    squared_norms = dot_products.diagonal()[:, None]
    pairwise_distances = (squared_norms - 2 * dot_products + squared_norms.T).clip(
        1e-30
    )

    def fit() -> tuple[float, list[int]]:
        centroid_indices = []
        for _ in range(num_clusters):
            sampling_weights = weights * pairwise_distances[:, centroid_indices].min(
                axis=1, initial=2
            )
            centroid_indices.append(
                rng.choice(len(sample), p=sampling_weights / sampling_weights.sum())
            )
        distances = pairwise_distances[:, centroid_indices]
        for _ in range(_STEPS_PER_START):
            membership = (
                np.eye(num_clusters)[distances.argmin(axis=1)] * weights[:, None]
            )
            membership /= membership.sum(axis=0).clip(1)
            centroid_dots = dot_products @ membership
            distances = (
                squared_norms
                - 2 * centroid_dots
                + (membership * centroid_dots).sum(axis=0)
            )
        return weights @ distances.min(axis=1), distances.argmin(axis=1).tolist()

    return min(fit() for _ in range(_STARTS))[1]


def _initialize_clusters(mixes: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Assign an initial ``archetype`` to a bounded priority sample that favors common mixes."""
    priority = F.col("weight") / (1 - KeyedRandom(seed, ["id"]).uniform("sample"))
    ranked = mixes.withColumn("priority", priority).orderBy(F.desc("priority"), "id")
    sample = ranked.take(_MIX_SAMPLE_SIZE + 1)
    priority_threshold = (
        sample.pop().priority if len(sample) > _MIX_SAMPLE_SIZE else 1.0
    )
    weights = np.maximum([row.weight for row in sample], priority_threshold)
    cluster_by_id = F.map_from_arrays(
        array_literal([row.id for row in sample], "bigint"),
        array_literal(_cluster_sample(sample, weights, num_clusters, seed), "int"),
    )
    return mixes.withColumn("archetype", F.try_element_at(cluster_by_id, "id"))


def _with_centroid_distances(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``squares`` column with each mix's squared distance to every centroid.

    Aggregations across rows use decimals so that the results do not depend on row order.
    """

    def sum_per_cluster(term: str) -> str:
        sums = (
            f"sum(CAST({term.format(n=n)} AS decimal(38, 20)))"
            for n in range(num_clusters)
        )
        return f"CAST(array({', '.join(sums)}) AS array<double>)"

    (cluster_sizes,) = assignments.selectExpr(
        sum_per_cluster("IF(archetype = {n}, weight, 0)")
    ).first()
    components = assignments.selectExpr("id", "weight", "archetype", "inline(mix)")
    totals = F.expr(sum_per_cluster("IF(archetype = {n}, weight * share, 0)"))
    means = F.zip_with(
        totals, array_literal(cluster_sizes, "double"), F.try_divide
    ).alias("means")
    centroids = write_scratch(components.groupBy("kind").agg(means))
    (squared_norms,) = centroids.selectExpr(
        sum_per_cluster("means[{n}] * means[{n}]")
    ).first()

    def sum_squares(term: str) -> str:
        return f"aggregate(parts, 0D, (total, part) -> total + power({term}, 2))"

    absent_types_term = f"round(norm - {sum_squares('part.means[n]')}, 14)"
    squared_distance = f"{sum_squares('part.share - part.means[n]')} + greatest({absent_types_term}, 0)"
    return (
        lookup_join(components, centroids, "kind", "inner")
        .groupBy("id", "weight", "archetype")
        .agg(F.expr("sort_array(collect_list(struct(kind, share, means))) AS parts"))
        .withColumn("norms", array_literal(squared_norms, "double"))
        .withColumn(
            "mix", F.expr("transform(parts, part -> struct(part.kind, part.share))")
        )
        .withColumn(
            "squares", F.expr(f"transform(norms, (norm, n) -> {squared_distance})")
        )
        .drop("parts", "norms")
    )


def _run_kmeans(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Reassign mixes to the nearest centroid until the share of items moved is within tolerance."""
    nearest = F.expr("int(array_position(squares, array_min(squares)) - 1)")
    reassigned_weight = F.when(
        ~nearest.eqNullSafe(F.col("archetype")), F.col("weight")
    ).otherwise(0)
    for _ in range(_MAX_ITERATIONS):
        distances = write_scratch(_with_centroid_distances(assignments, num_clusters))
        reassigned_fraction, num_unassigned = distances.agg(
            F.sum(reassigned_weight) / F.sum("weight"),
            F.count_if(F.isnull("archetype")),
        ).first()
        if reassigned_fraction <= _CONVERGENCE_TOLERANCE and not num_unassigned:
            return distances.selectExpr(
                "mix", "archetype", "sqrt(squares[archetype]) AS distance"
            )
        assignments = distances.withColumn("archetype", nearest)
    raise InvalidInput(
        f"the archetypes have not settled in {_MAX_ITERATIONS} rounds; try another seed"
    )


def cluster_stat_archetypes(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    archetypes: int = 6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster original weapons and armor by stat mix using k-means.

    Random initialization often splits one play style and merges two others, so clusters are
    initialized from the best of many runs on a sample. ``distance`` is an item's distance to its
    archetype's centroid and indicates how unusual the item is.
    """
    items = write_scratch(
        _compute_stat_mixes(GameTables(spark, source, store).originals.filter(IS_GEAR))
    )
    if items.isEmpty():
        return items.selectExpr("entry", "0 AS archetype", "0D AS distance")
    mix_counts = items.groupBy("mix").agg(F.expr("bigint(min(entry))"), F.count("*"))
    mixes = write_scratch(mix_counts.toDF("mix", "id", "weight"))
    assignments = _run_kmeans(_initialize_clusters(mixes, archetypes, seed), archetypes)
    return lookup_join(items, assignments, "mix", "inner").drop("mix")
