"""Connected components of an undirected graph over integer nodes.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014) turn every component into a star rooted at its minimum node. The iteration count
grows with the logarithm of a component's size, not with its diameter. No step collects a node's
adjacency list.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootsmith.operators.joins import lookup_join
from lootsmith.session import write_scratch

_EDGES_IN_MEMORY = 500_000


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node in the component of each node ``0 .. size - 1``."""
    roots = np.arange(size)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.concat_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([edges["high"], edges["low"]]), return_inverse=True
    )
    roots = nodes[find_component_roots(len(nodes), *np.split(endpoints, 2))]
    return pa.record_batch(
        {"high": nodes[roots != nodes], "low": roots[roots != nodes]}
    )


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars in bounded chunks, which saves most iterations."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_IN_MEMORY:
            yield _build_star_edges(buffer)
            buffer = []
    if buffer:
        yield _build_star_edges(buffer)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbours(edges).toDF("low", "lowest")
    return lookup_join(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    joined = lookup_join(edges, _min_neighbours(edges), "high", "inner")
    return joined.selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")


def _are_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_leaf) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each non-root node in the two-column ``edge_list``.

    A component's id is its minimum node, the root, which gets no row. Self-loops, duplicate edges
    and edges with a null endpoint are ignored. The input is read twice, first to count the edges so
    that each partition gets a bounded share. Each iteration is written to shared scratch storage.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("bigint(greatest(a, b)) AS high", "bigint(least(a, b)) AS low")
    )
    num_partitions = max(math.ceil(edges.count() / _EDGES_IN_MEMORY), 1)
    while True:
        contracted = edges.coalesce(num_partitions).mapInArrow(
            _contract_partition, "high long, low long"
        )
        edges = write_scratch(contracted)
        if num_partitions == 1 or _are_stars(edges):
            return edges.toDF("node", "component")
        edges = _small_star(write_scratch(_large_star(edges))).distinct()


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))
