"""Count similarity links in dense clusters of vectors without materializing the pairs.

Dense (``crowded``) nodes are grouped into balls. A ball's candidates are the nodes connected to its
cluster in the neighbour graph, plus the members of nearby balls found by a forest over the centres.
By the triangle inequality, a candidate near the centre links to every member and a distant one to
none. Only those in between are compared with the members, in tiles of two bounded slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootsmith.llm.components import with_component
from lootsmith.llm.tasks import map_blocks
from lootsmith.llm.vector_blocks import normalize_vectors
from lootsmith.operators.joins import lookup_join
from lootsmith.session import write_scratch

SLICE_NODES = 2_048
_ROUNDING_TOLERANCE = 1e-6
"""An angle this close to a bound is inconclusive, so the pairs are compared directly."""

_BALL_PAIR_SCHEMA = "ball long, nearby long"

LeafAssigner = Callable[[DataFrame], DataFrame]
"""Replicates rows with ``space`` and ``vector`` columns once per tree, adding their ``leaf``."""


def _compute_angles(vectors: pa.Array, centres: pa.Array) -> pa.Array:
    dims = vectors.value_lengths().to_numpy()
    cosines = np.empty(len(vectors))
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        cosines[rows] = (
            normalize_vectors(vectors.take(rows))
            * normalize_vectors(centres.take(rows))
        ).sum(axis=1)
    return pa.array(np.arccos(cosines.clip(-1, 1)))


def _build_balls(
    dense_nodes: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the balls, keyed by their minimum node, and ``dense_nodes`` with each node's ``ball``.

    A component yields at most two balls: the core, within half the threshold angle of its densest
    member, and the remainder. All core members are linked to each other, so a tight cluster of any
    size needs only one sum.
    """
    centre_expr = F.expr(
        "max_by(vector, struct(array_min(list.cosine), digest)) AS centre"
    )
    centres = write_scratch(dense_nodes.groupBy("component").agg(centre_expr))
    angle = F.arrow_udf(_compute_angles, "double")("vector", "centre").alias("angle")
    with_angles = write_scratch(
        lookup_join(dense_nodes, centres, "component", "inner").select(
            "space", "component", "node", "vector", "weight", angle
        )
    ).withColumn(
        "core", F.col("angle") < math.acos(threshold) / 2 - _ROUNDING_TOLERANCE
    )
    balls = write_scratch(
        with_angles.groupBy("space", "component", "core")
        .agg(
            *map(
                F.expr,
                ("min(node) AS ball", "max(angle) AS radius", "sum(weight) AS total"),
            )
        )
        .join(centres, "component")
    )
    ball_ids = balls.select("component", "core", "ball")
    members = lookup_join(with_angles, ball_ids, ["component", "core"], "inner")
    return balls, members.select("ball", "node", "vector", "weight")


def _assign_tiles(queries: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    """Replicate both sides so that each query row (flagged ``guest``) shares one ``tile`` with
    every target row that has the same ``key``.
    """
    rows = queries.withColumn("guest", F.lit(True)).unionByName(
        targets.withColumn("guest", F.lit(False)), allowMissingColumns=True
    )
    slice_counts = rows.groupBy(key).agg(
        F.expr(f"ceil(count_if(guest) / {SLICE_NODES}) AS guests"),
        F.expr(f"ceil(count_if(NOT guest) / {SLICE_NODES}) AS hosts"),
    )
    joined = lookup_join(
        rows,
        write_scratch(slice_counts.filter("guests > 0 AND hosts > 0")),
        key,
        "inner",
    )
    tile_expr = (
        f"xxhash64({key}, IF(guest, slice, facing), IF(guest, facing, slice)) AS tile"
    )
    return joined.selectExpr(
        *rows.columns,
        "pmod(xxhash64(node), IF(guest, guests, hosts)) AS slice",
        "explode(sequence(0, IF(guest, hosts, guests) - 1)) AS facing",
    ).selectExpr(*rows.columns, tile_expr)


def _iter_tile_cosines(
    rows: pa.RecordBatch, tiles: list[slice]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each tile's query row indices, target row indices and cosine similarity matrix."""
    is_query = rows["guest"].to_numpy(zero_copy_only=False)
    for tile in tiles:
        unit_vectors = normalize_vectors(rows["vector"][tile])
        query_mask = is_query[tile]
        indices = np.arange(tile.start, tile.stop)
        yield indices[query_mask], indices[~query_mask], unit_vectors[
            query_mask
        ] @ unit_vectors[~query_mask].T


def _find_nearby_ball_pairs(
    rows: pa.RecordBatch, tiles: list[slice], threshold: float
) -> pa.RecordBatch:
    """Return the pairs of balls that are close enough for some of their members to link."""
    ball_ids = rows["node"].to_numpy()
    radii = rows["radius"].to_numpy()
    pairs = []
    for queries, targets, cosines in _iter_tile_cosines(rows, tiles):
        excess_angles = np.arccos(cosines.clip(-1, 1)) - math.acos(threshold)
        query_idx, target_idx = (
            excess_angles <= radii[queries, None] + radii[targets] + _ROUNDING_TOLERANCE
        ).nonzero()
        pairs.append((ball_ids[queries[query_idx]], ball_ids[targets[target_idx]]))
    return pa.record_batch(list(map(np.concatenate, zip(*pairs))), ["ball", "nearby"])


def _find_graph_candidates(
    nodes: DataFrame, dense_nodes: DataFrame, balls: DataFrame
) -> DataFrame:
    """Return ``(node, ball)`` for nodes in a ball's component or with a dense neighbour in it."""
    edges = nodes.selectExpr("node", "explode(list.other) AS other")
    dense_edges = lookup_join(
        edges, dense_nodes.selectExpr("node AS other", "component"), "other", "inner"
    )
    node_components = write_scratch(
        nodes.select("node", "component").union(dense_edges.drop("other")).distinct()
    )
    candidates = lookup_join(
        node_components, balls.select("component", "ball"), "component", "inner"
    )
    return candidates.select("node", "ball")


def _find_nearby_candidates(
    balls: DataFrame, members: DataFrame, threshold: float, assign_leaves: LeafAssigner
) -> DataFrame:
    """Return ``(node, ball)`` for members of nearby balls whose centres share a leaf with it."""
    centres = assign_leaves(
        balls.selectExpr("space", "ball AS node", "centre AS vector", "radius")
    )
    centres = write_scratch(centres.select("leaf", "node", "vector", "radius"))
    find_pairs = partial(_find_nearby_ball_pairs, threshold=threshold)
    pairs = map_blocks(
        _assign_tiles(centres, centres, "leaf"), "tile", find_pairs, _BALL_PAIR_SCHEMA
    )
    distinct_pairs = write_scratch(pairs.filter("ball != nearby").distinct())
    candidates = lookup_join(
        members.select("node", "ball"), distinct_pairs, "ball", "inner"
    )
    return candidates.selectExpr("node", "nearby AS ball")


def _filter_candidates(
    candidates: DataFrame, nodes: DataFrame, balls: DataFrame, threshold: float
) -> DataFrame:
    """Keep candidates that may link to their ball. ``whole`` flags those sure to link to all of it."""
    # Zero a dense candidate's weight: the members already count it as candidates of its own ball.
    weighted_nodes = nodes.selectExpr(
        "node", "vector", "IF(crowded, 0, weight) AS weight"
    )
    ball_bounds = balls.select("ball", "centre", "radius")
    joined = lookup_join(
        candidates.join(weighted_nodes, "node"),
        ball_bounds,
        "ball",
        skewed_like=candidates,
    )
    excess_angle = F.arrow_udf(_compute_angles, "double")(
        "vector", "centre"
    ) - math.acos(threshold)
    with_angles = write_scratch(
        joined.withColumn("beyond", excess_angle).drop("centre")
    )
    return with_angles.filter(
        F.col("beyond") <= F.col("radius") + _ROUNDING_TOLERANCE
    ).selectExpr(
        "node",
        "ball",
        "vector",
        "weight",
        f"beyond < -radius - {_ROUNDING_TOLERANCE} AS whole",
    )


def _count_tile_links(
    rows: pa.RecordBatch, tiles: list[slice], threshold: float
) -> pa.RecordBatch:
    weights = rows["weight"].to_numpy()
    linked_weights = np.zeros(len(rows), np.int64)
    for queries, targets, cosines in _iter_tile_cosines(rows, tiles):
        adjacency = cosines >= threshold
        linked_weights[queries], linked_weights[targets] = (
            adjacency @ weights[targets],
            weights[queries] @ adjacency,
        )
    return (
        rows.select(["node", "ball"])
        .append_column("linked", linked_weights)
        .filter(linked_weights > 0)
    )


def find_dense_cluster_links(
    nodes: DataFrame,
    components: DataFrame,
    threshold: float,
    assign_leaves: LeafAssigner,
) -> tuple[DataFrame, DataFrame]:
    """Find the exact links between each ball and its candidates, within or across ``components``.

    Returns ``(node, linked)`` rows that sum, per node, to the total weight of its linked nodes, and
    bridging edges that, together with ``components``, span all of those links.
    """
    labelled_nodes = with_component(nodes, components)
    dense_nodes = write_scratch(labelled_nodes.filter("crowded"))
    balls, members = _build_balls(dense_nodes, threshold)
    nearby = _find_nearby_candidates(balls, members, threshold, assign_leaves)
    candidates = write_scratch(
        _find_graph_candidates(labelled_nodes, dense_nodes, balls)
        .union(nearby)
        .distinct()
    )
    filtered_candidates = _filter_candidates(candidates, nodes, balls, threshold)
    tile_links = write_scratch(
        map_blocks(
            _assign_tiles(
                filtered_candidates.filter("NOT whole").drop("whole"), members, "ball"
            ),
            "tile",
            partial(_count_tile_links, threshold=threshold),
            "node long, ball long, linked long",
        )
    )
    fully_linked = filtered_candidates.filter("whole")
    candidate_weights = write_scratch(
        fully_linked.groupBy("ball").agg(F.sum("weight").alias("brought"))
    )
    candidate_links = lookup_join(
        fully_linked, balls.select("ball", "total"), "ball", "inner"
    )
    links = tile_links.union(candidate_links.select("node", "ball", "total"))
    # Every member is also a candidate of its own ball, so subtract its self-link.
    member_links = lookup_join(members, candidate_weights, "ball").selectExpr(
        "node", "zeroifnull(brought) - weight"
    )
    return links.select("node", "linked").union(member_links), links.select(
        "node", "ball"
    )
