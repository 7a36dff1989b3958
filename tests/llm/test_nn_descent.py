from __future__ import annotations

import math

import numpy as np
import pytest

from lootsmith.errors import InvalidInput
from lootsmith.llm import crowds, nn_descent
from lootsmith.llm.nn_descent import NNDescentConfig, find_near_duplicate_vectors
from tests.llm.corpus import connected_components, with_extra_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(sizes: list[int], noise_std: float, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(len(sizes), 24)).repeat(sizes, axis=0)
    return centroids + rng.normal(scale=noise_std, size=centroids.shape)


def brute_force_deduplicate(vectors: np.ndarray) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.93
    roots = connected_components(range(len(normalized)), zip(*adjacency.nonzero()))
    return [
        (n, adjacency[n].sum() - 1, roots[n], roots[n] == n)
        for n in range(len(normalized))
    ]


def search(spark, vectors: np.ndarray, config: NNDescentConfig) -> list[tuple]:
    df = spark.createDataFrame(
        [(n, x, 0) for n, x in enumerate(vectors.tolist())], SCHEMA
    )
    return sorted(find_near_duplicate_vectors(df, config).drop("recall").collect())


def test_pairs_exact_duplicates_and_dense_clusters_match_brute_force(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(crowds, "SLICE_NODES", 40)
    vectors = np.vstack(
        [
            make_clustered_vectors([1] * 400 + [2] * 80 + [5, 10, 20], 0.2, 1),
            make_clustered_vectors([300, 2], 0, 2),
            make_clustered_vectors([400], 0.01, 3),
            make_clustered_vectors([150], 0.13, 4),
        ]
    )
    actual = search(spark, vectors, NNDescentConfig(leaf_size=32))
    expected = brute_force_deduplicate(vectors)
    assert all(
        row[1] <= ref[1] and row[2] >= ref[2] for row, ref in zip(actual, expected)
    )
    assert sum(row != ref for row, ref in zip(actual, expected)) <= 2
    assert actual[-852:] == expected[-852:]


def test_large_cluster_links_to_border_points_and_adjacent_cluster(spark, monkeypatch):
    monkeypatch.setattr(crowds, "SLICE_NODES", 400)
    rng = np.random.default_rng(5)

    def make_cluster(angle: float, axis: int, size: int) -> np.ndarray:
        centroid = math.cos(angle) * np.eye(24)[0] + math.sin(angle) * np.eye(24)[axis]
        return centroid + rng.normal(scale=0.002 * (size > 1), size=(size, 24))

    max_angle = math.acos(0.93)
    border = [make_cluster(max_angle + 0.005, axis, 1) for axis in (2, *range(2, 24))]
    vectors = np.vstack(
        [make_cluster(0, 1, 1_500), make_cluster(max_angle + 0.011, 1, 300), *border]
    )
    expected = brute_force_deduplicate(vectors)
    assert {row[2] for row in expected} == {0}
    assert search(spark, vectors, NNDescentConfig(leaf_size=16)) == expected


def test_compares_all_pairs_in_oversized_leaf(spark, monkeypatch):
    vectors = make_clustered_vectors([2] * 150, 0.1, 6)
    forest_sizes = nn_descent._forest_sizes
    monkeypatch.setattr(
        nn_descent,
        "_forest_sizes",
        lambda *args: forest_sizes(*args).selectExpr(
            "space", "0L AS depth", "1L AS trees"
        ),
    )
    monkeypatch.setattr(nn_descent, "_descended", lambda graph, config: graph)
    assert search(
        spark, vectors, NNDescentConfig(leaf_size=4, attempts=1)
    ) == brute_force_deduplicate(vectors)


def test_descent_recovers_edges_missed_by_small_forest(spark, monkeypatch):
    vectors = make_clustered_vectors([25] * 20, 0.15, 1)
    forest_sizes = nn_descent._forest_sizes
    monkeypatch.setattr(
        nn_descent,
        "_forest_sizes",
        lambda *args: forest_sizes(*args).selectExpr("space", "depth", "2L AS trees"),
    )
    config = NNDescentConfig(leaf_size=4, attempts=1, recall=0.93)
    edge_count = sum(row[1] for row in search(spark, vectors, config))
    assert edge_count >= 0.93 * sum(row[1] for row in brute_force_deduplicate(vectors))

    monkeypatch.setattr(nn_descent, "_descended", lambda graph, config: graph)
    with pytest.raises(InvalidInput, match="recall is only"):
        search(spark, vectors, config)


def test_descent_with_two_trees_finds_isolated_pairs_near_threshold(spark, monkeypatch):
    vectors = make_clustered_vectors([1] * 4_000, 0, 7)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    anchors = vectors[:500]
    orthogonal = vectors[500:1_000]
    orthogonal -= (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    vectors[500:1_000] = 0.935 * anchors + math.sqrt(1 - 0.935**2) * orthogonal
    config = NNDescentConfig(trees=2, attempts=1)
    assert sum(row[1] for row in search(spark, vectors, config)) >= 0.9 * 1_000

    monkeypatch.setattr(nn_descent, "_descended", lambda graph, config: graph)
    with pytest.raises(InvalidInput, match="recall is only 0.8"):
        search(spark, vectors, config)


def test_ground_truth_sample_grows_to_find_edges_and_recall_is_null_without_any(spark):
    def make_points(sizes: list[int]):
        vectors = make_clustered_vectors(sizes, 0.05, 8).tolist()
        df = spark.createDataFrame([(n, x, 0) for n, x in enumerate(vectors)], SCHEMA)
        return df, nn_descent._build_points(
            nn_descent._with_vector_keys(df, "vec_id", "embedding", None)
        )

    config = NNDescentConfig(audited=10, most_audited=640, audited_links=10)
    ground_truth, is_conclusive = nn_descent._sample_ground_truth(
        make_points([1] * 960 + [2] * 20)[1], config
    )
    assert is_conclusive and 10 <= ground_truth.count() < 40

    df, points = make_points([1] * 1_000)
    assert not nn_descent._sample_ground_truth(points, config)[1]
    assert {
        row.recall for row in find_near_duplicate_vectors(df, config).collect()
    } == {None}


def test_edge_case_rows(spark):
    def vector_with_cosine(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    cases = [
        ((1, [1.0, 0.0], 0), (3, 1)),
        ((2, [1e300, 0.0], 0), (3, 1)),
        ((3, vector_with_cosine(0.9300001), 0), (3, 1)),
        ((3, vector_with_cosine(0.9300001), 0), (3, 1)),
        ((4, [1.0, 0.0], 1), (0, 4)),
        ((5, vector_with_cosine(0.9299999), 1), (0, 5)),
        ((6, [1.0, 0.0, 0.0], 0), (0, 6)),
        ((7, [1.0, 0.0], None), (0, 7)),
        ((8, [1.0, 0.0], None), (0, 8)),
        ((None, [1.0, 0.0], 0), (0, None)),
        *(((n, vector, 0), (0, n)) for n, vector in enumerate(invalid_vectors, 10)),
    ]
    df = with_extra_columns(
        spark.createDataFrame([row for row, _ in cases], SCHEMA), "id", "node"
    )
    actual = find_near_duplicate_vectors(df, group="label").collect()
    expected = [
        (row[0], degree, root, row[0] == root, 1.0) for row, (degree, root) in cases
    ]
    assert sorted(repr(tuple(row)) for row in actual) == sorted(map(repr, expected))


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )
