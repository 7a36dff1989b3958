"""NumPy routines for nearest neighbor search on blocks of vectors grouped by Spark."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lootsmith.llm.components import find_component_roots

CANDIDATE_SCHEMA = "node long, other long, weight long, cosine double"


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension into rows of a float64 matrix."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def compute_leaf_ids(
    vectors: pa.Array, trees: range, depth: int, seed: int
) -> np.ndarray:
    """Compute each vector's leaf ID in each random projection tree, with one bit per hyperplane."""
    rows = normalize_vectors(vectors)
    bits = 1 << np.arange(depth)
    hyperplanes = (
        np.random.default_rng([seed, tree]).normal(size=(depth, rows.shape[1]))
        for tree in trees
    )
    return np.stack([(rows @ normals.T > 0) @ bits for normals in hyperplanes], axis=1)


def _find_existing_neighbors(
    nodes: np.ndarray, neighbor_lists: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a block's pairs already in the row's neighbor list."""
    neighbors = neighbor_lists.flatten().to_numpy()
    order = np.argsort(nodes)
    rows = np.repeat(np.arange(len(nodes)), neighbor_lists.value_lengths().to_numpy())
    columns = order[np.searchsorted(nodes, neighbors, sorter=order) % len(nodes)]
    return rows[nodes[columns] == neighbors], columns[nodes[columns] == neighbors]


def compare_members(
    members: pa.RecordBatch,
    blocks: list[slice],
    threshold: float,
    fewest: int,
    most: int,
) -> pa.RecordBatch:
    """Compare all pairs in each block and return candidate neighbors as ``CANDIDATE_SCHEMA`` rows.

    A candidate must score above the member's ``floor`` and not already be in ``listed``. Each
    member gets its top ``fewest`` candidates, or up to ``most`` if they reach ``threshold``. Rows
    with a null cosine are spanning edges from a node to its component root within the block. They
    keep components connected even when an edge does not fit in any neighbor list.
    """
    nodes, weights, min_scores = (
        members[name].to_numpy() for name in ("node", "weight", "floor")
    )
    vectors = members["vector"]
    neighbor_lists = members["listed"]
    roots, edges = np.arange(len(nodes)), []
    for block in blocks:
        unit_vectors = normalize_vectors(vectors[block])
        similarities = unit_vectors @ unit_vectors.T
        np.fill_diagonal(similarities, -np.inf)
        adjacency = similarities >= threshold
        if adjacency.any():
            roots[block] = block.start + find_component_roots(
                len(unit_vectors), *np.triu(adjacency).nonzero()
            )
        similarities[_find_existing_neighbors(nodes[block], neighbor_lists[block])] = (
            -np.inf
        )
        top_k = np.argpartition(
            -similarities, min(most, len(unit_vectors) - 1), axis=1
        )[:, :most]
        scores = np.take_along_axis(similarities, top_k, axis=1)
        cutoffs = np.minimum(
            np.sort(scores, axis=1)[:, -min(fewest, len(unit_vectors))], threshold
        )
        rows, cols = (
            (scores >= cutoffs[:, None]) & (scores > min_scores[block, None])
        ).nonzero()
        edges.append(
            (rows + block.start, top_k[rows, cols] + block.start, scores[rows, cols])
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    edges.append((non_roots, roots[non_roots], np.full(len(non_roots), np.nan)))
    rows, neighbors, scores = map(np.concatenate, zip(*edges))
    arrays = [
        nodes[rows],
        nodes[neighbors],
        weights[neighbors],
        pa.array(scores, from_pandas=True),
    ]
    return pa.record_batch(arrays, ["node", "other", "weight", "cosine"])


def sum_neighbor_weights(
    queries: np.ndarray, unit_vectors: np.ndarray, weights: np.ndarray, threshold: float
) -> np.ndarray:
    """For each query, sum the weights of the vectors with similarity of at least ``threshold``."""
    batch_size = max(1, 2_000_000 // len(unit_vectors))
    batches = (
        queries[start : start + batch_size]
        for start in range(0, len(queries), batch_size)
    )
    return np.concatenate(
        [(batch @ unit_vectors.T >= threshold) @ weights for batch in batches]
    )
