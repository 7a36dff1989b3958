"""Find near-duplicate embeddings with NN-descent (Dong et al., "Efficient K-Nearest Neighbor Graph
Construction for Generic Similarity Measures", 2011).

1. Deduplicate identical vectors into weighted nodes, and initialise their neighbour lists from a
   few random projection trees.
2. In each iteration, compare every node's forward and reverse neighbours with each other (the local
   join) and keep the best candidates. A neighbour list that fills up with links doubles in length.
3. When an iteration finds no new links, estimate recall against a brute-force search on a sample of
   nodes. If recall is too low, build a larger forest and continue.
4. Links are the pairs at or above the similarity threshold. A node is marked ``crowded`` if links
   fill its list at the maximum length, so the list may not hold them all. Its links are counted
   rather than stored, and still contribute to the connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.llm.components import connected_components, with_component
from lootsmith.llm.crowds import find_dense_cluster_links
from lootsmith.llm.tasks import map_blocks
from lootsmith.llm.vector_blocks import (
    CANDIDATE_SCHEMA,
    compare_members,
    compute_leaf_ids,
    sum_neighbor_weights,
    normalize_vectors,
)
from lootsmith.operators.joins import lookup_join
from lootsmith.session import write_scratch

_POINT_COLUMNS = ("node", "space", "digest", "vector", "weight")
_NEIGHBOUR_LIST_TYPE = (
    "array<struct<cosine: double, other: long, weight: long, new: boolean>>"
)
_LEAF_OVERFLOW_FACTOR = 8


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. Vectors are linked if their cosine similarity is at least ``threshold``.

    Neighbour lists start with ``neighbours`` entries and double up to ``longest_list``. The initial
    forest has ``trees`` trees with about ``leaf_size`` nodes per leaf. Up to ``attempts`` forests
    are built until the estimated recall reaches ``recall``; the job fails if it ends below
    ``least_recall``. Later forests are full-size: they have enough trees for a pair at the
    threshold to share a leaf with probability ``recall``.

    Recall is estimated on a sample of ``audited`` nodes, which grows up to ``most_audited`` until
    it contains ``audited_links`` linked nodes. If the largest sample still has too few, the initial
    forest is also full-size.
    """

    threshold: float = 0.93
    neighbours: int = 6
    longest_list: int = 48
    trees: int = 3
    leaf_size: int = 256
    recall: float = 0.99
    least_recall: float = 0.9
    audited: int = 1_000
    most_audited: int = 16_000
    audited_links: int = 100
    attempts: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.neighbours,
            self.longest_list - self.neighbours + 1,
            self.leaf_size,
        )
        sizes += (self.trees, self.audited, self.attempts)
        if min(sizes) < 1 or not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise InvalidInput(
                "sizes must be positive, and threshold and recall between 0 and 1"
            )


@dataclass(frozen=True)
class _NeighbourGraph:
    """``nodes`` with their neighbour lists, and spanning edges (``bridges``) for all known links."""

    nodes: DataFrame
    bridges: DataFrame


def _with_vector_keys(
    vectors: DataFrame, key: str, vector: str, group: str | None
) -> DataFrame:
    """Return each vector with its ``id``, ``space`` and content ``digest`` (null if invalid)."""
    values = F.col(vector)
    group_key = F.col(group) if group else F.lit(0)
    is_finite = F.forall(
        values, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        is_finite
        & F.exists(values, lambda x: x != 0)
        & group_key.isNotNull()
        & F.isnotnull(key)
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), group_key, values).alias(salt) for salt in "ab")
    )
    return vectors.select(
        F.col(key).cast("long").alias("id"),
        F.xxhash64(group_key, F.size(values)).alias("space"),
        F.when(is_valid, digest).alias("digest"),
        values.alias("vector"),
    )


def _build_points(keyed_vectors: DataFrame) -> DataFrame:
    """Deduplicate vectors into weighted nodes.

    Node IDs follow digest order, so ties are broken the same way on any cluster.
    """
    distinct_vectors = (
        keyed_vectors.filter("digest IS NOT NULL")
        .groupBy("space", "digest", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("weight"))
        .orderBy("digest")
    )
    return write_scratch(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id())
    )


def _forest_sizes(points: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Compute the tree ``depth`` and number of ``trees`` for each space with at least two nodes."""
    same_side_prob = 1 - math.acos(descent.threshold) / math.pi
    depth = F.greatest(F.ceil(F.log2(F.col("count") / descent.leaf_size)), F.lit(0))
    num_trees = F.ceil(
        math.log(1 - descent.recall) / F.log1p(-F.pow(F.lit(same_side_prob), depth))
    )
    space_sizes = points.groupBy("space").count().filter("count > 1")
    return write_scratch(
        space_sizes.select(
            "space",
            depth.alias("depth"),
            F.coalesce(num_trees, F.lit(1)).alias("trees"),
        )
    )


def _assign_leaves(
    rows: DataFrame, forest_sizes: DataFrame, attempt: int, descent: NNDescentConfig
) -> DataFrame:
    """Explode ``rows`` to one row per tree in their ``space``, adding each vector's ``leaf``."""

    def compute_batch_leaves(
        vectors: pa.Array, depths: pa.Array, tree_counts: pa.Array
    ) -> pa.Array:
        shapes = np.stack([vectors.value_lengths(), depths, tree_counts], axis=1)
        offsets = np.append(0, np.cumsum(tree_counts)).astype(np.int32)
        leaves = np.empty(offsets[-1], np.int64)
        for dim, depth, num_trees in np.unique(shapes, axis=0):
            row_indices = np.flatnonzero(
                (shapes == (dim, depth, num_trees)).all(axis=1)
            )
            tree_ids = range(attempt * num_trees, (attempt + 1) * num_trees)
            leaf_ids = compute_leaf_ids(
                vectors.take(row_indices), tree_ids, depth, descent.seed
            )
            leaves[offsets[row_indices, None] + np.arange(num_trees)] = leaf_ids
        return pa.ListArray.from_arrays(offsets, leaves)

    leaves = F.arrow_udf(compute_batch_leaves, "array<long>")(
        "vector", "depth", "trees"
    )
    return (
        lookup_join(rows, forest_sizes, "space", "inner")
        .select("*", F.posexplode(leaves).alias("tree", "leaf"))
        .withColumn("leaf", F.xxhash64("space", "tree", "leaf"))
    )


def _pieces(members: DataFrame, size: int) -> DataFrame:
    return members.groupBy("leaf").agg(F.ceil(F.count("*") / size).alias("pieces"))


def _build_leaf_blocks(members: DataFrame, size: int) -> DataFrame:
    """Split each leaf into chunks and assign a ``block`` per chunk pair to cover all node pairs."""
    chunk_counts = write_scratch(_pieces(members, size))
    return (
        lookup_join(members, chunk_counts, "leaf", "inner")
        .withColumn("piece", F.expr("pmod(xxhash64(digest, leaf), pieces)"))
        .withColumn("facing", F.expr("explode(sequence(0, pieces - 1))"))
        .filter("piece != facing OR pieces = 1")
        .withColumn("block", F.expr("xxhash64(leaf, sort_array(array(piece, facing)))"))
    )


def _neighbourhood_members(
    nodes: DataFrame, min_cosine: float, descent: NNDescentConfig
) -> DataFrame:
    """Build a block of forward and reverse neighbours for each node that has a new neighbour with
    a similarity of at least ``min_cosine``.
    """
    edges = nodes.filter("NOT crowded").selectExpr("node", "inline(list)")
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (block, node)", "cosine", "new"
    )
    active_blocks = (
        symmetric_edges.filter(F.col("new") & (F.col("cosine") >= min_cosine))
        .select("block")
        .distinct()
    )
    similarity_window = Window.partitionBy("block").orderBy(F.desc("cosine"), "node")
    top_neighbours = (
        symmetric_edges.withColumn("place", F.row_number().over(similarity_window))
        .filter(F.col("place") <= 2 * descent.longest_list)
        .select("block", "node")
        .distinct()
        .join(active_blocks, "block", "semi")
    )
    return lookup_join(
        top_neighbours,
        _to_block_members(nodes, descent),
        "node",
        "inner",
        skewed_like=symmetric_edges,
    )


def _to_block_members(nodes: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return nodes with their neighbour IDs and the similarity ``floor`` candidates must exceed."""
    cutoff = F.least(
        F.array_min("list.cosine"), F.lit(math.nextafter(descent.threshold, 0))
    )
    floor = F.when(F.col("crowded"), 2.0).when(
        F.size("list") >= descent.neighbours, cutoff
    )
    return nodes.select(
        *_POINT_COLUMNS,
        floor.otherwise(-2.0).alias("floor"),
        F.col("list.other").alias("listed"),
    )


def _update_neighbour_lists(
    nodes: DataFrame, candidates: DataFrame, descent: NNDescentConfig, keep_new: bool
) -> DataFrame:
    """Merge ``candidates`` into the neighbour lists, keeping the most similar entries.

    A list doubles in length while it is full of links. With ``keep_new``, existing entries that
    have not been explored yet stay marked as new.
    """
    existing = nodes.selectExpr("node", "inline(list)").withColumn(
        "new", F.col("new") & keep_new
    )
    similarity_window = Window.partitionBy("node").orderBy(
        F.desc("cosine"), F.desc("other")
    )
    candidate_pools = (
        existing.unionByName(candidates.withColumn("new", F.lit(True)))
        .groupBy("node", "other", "weight")
        .agg(F.max("cosine").alias("cosine"), F.bool_and("new").alias("new"))
        .withColumn("place", F.row_number().over(similarity_window))
        .filter(F.col("place") <= descent.longest_list)
        .groupBy("node")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(cosine, other, weight, new)), false) AS pool"
            ),
            F.count_if(F.col("cosine") >= descent.threshold).alias("links"),
        )
    )
    doublings = F.greatest(
        F.ceil(F.log2((F.col("links") + 1) / descent.neighbours)), F.lit(0)
    )
    list_length = (descent.neighbours * F.pow(F.lit(2), doublings)).cast("int")
    return nodes.join(candidate_pools, "node", "left").select(
        *_POINT_COLUMNS,
        F.coalesce(F.slice("pool", 1, list_length), F.array()).alias("list"),
        (F.zeroifnull("links") >= descent.longest_list).alias("crowded"),
    )


def _refine_graph(
    graph: _NeighbourGraph,
    members: DataFrame,
    descent: NNDescentConfig,
    keep_new: bool = False,
) -> _NeighbourGraph:
    compare = partial(
        compare_members,
        threshold=descent.threshold,
        fewest=descent.neighbours,
        most=descent.longest_list,
    )
    block_rows = members.select("block", "node", "vector", "weight", "floor", "listed")
    candidates = write_scratch(
        map_blocks(block_rows, "block", compare, CANDIDATE_SCHEMA)
    )
    return _NeighbourGraph(
        write_scratch(
            _update_neighbour_lists(
                graph.nodes, candidates.filter("cosine IS NOT NULL"), descent, keep_new
            )
        ),
        graph.bridges.union(
            candidates.filter("cosine IS NULL").select("node", "other")
        ),
    )


def _refine_with_forest(
    graph: _NeighbourGraph,
    forest_sizes: DataFrame,
    attempt: int,
    descent: NNDescentConfig,
) -> _NeighbourGraph:
    """Refine the graph with a new forest, comparing all uncrowded nodes that share a leaf.

    Oversized leaves are first compared within each chunk, which detects crowded nodes at linear
    cost. Their links are counted later, so only the remaining nodes are compared across chunks.
    """
    members = _assign_leaves(
        _to_block_members(graph.nodes, descent), forest_sizes, attempt, descent
    )
    block_size = _LEAF_OVERFLOW_FACTOR * descent.leaf_size
    oversized_leaves = write_scratch(_pieces(members, block_size).filter("pieces > 1"))
    chunk_id = F.pmod(F.xxhash64("digest", "tree", F.lit(attempt)), "pieces")
    block_members = lookup_join(members, oversized_leaves, "leaf").withColumn(
        "block", F.xxhash64("leaf", chunk_id)
    )
    graph = _refine_graph(graph, block_members, descent)
    if oversized_leaves.isEmpty():
        return graph
    uncrowded = _to_block_members(graph.nodes.filter("NOT crowded"), descent)
    leaf_assignments = _assign_leaves(uncrowded, forest_sizes, attempt, descent)
    remaining_members = write_scratch(
        lookup_join(leaf_assignments, oversized_leaves, "leaf", "semi")
    )
    return _refine_graph(
        graph,
        _build_leaf_blocks(remaining_members, block_size // 2),
        descent,
        keep_new=True,
    )


def _extract_neighbour_links(nodes: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return the links of uncrowded nodes, whose neighbour lists can hold all of their links."""
    entries = nodes.filter("NOT crowded").selectExpr("node", "inline(list)")
    return entries.filter(F.col("cosine") >= descent.threshold)


def _descended(graph: _NeighbourGraph, descent: NNDescentConfig) -> _NeighbourGraph:
    """Refine the graph until an iteration adds no links. After the first iteration, only new
    neighbours within twice the threshold angle trigger comparisons.
    """
    min_cosine = -1.0
    while True:
        graph = _refine_graph(
            graph, _neighbourhood_members(graph.nodes, min_cosine, descent), descent
        )
        if _extract_neighbour_links(graph.nodes, descent).filter("new").isEmpty():
            return graph
        min_cosine = 2 * descent.threshold**2 - 1


def _compute_components_and_degrees(
    graph: _NeighbourGraph, descent: NNDescentConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the connected components and the weighted degrees as ``(node, linked)``.

    ``linked`` is the number of vectors in other nodes that the node links to.
    """

    def assign_centre_leaves(centres: DataFrame) -> DataFrame:
        return _assign_leaves(centres, _forest_sizes(centres, descent), 0, descent)

    components = connected_components(graph.bridges)
    links = _extract_neighbour_links(graph.nodes, descent)
    crowded_nodes = graph.nodes.filter("crowded").selectExpr("node AS other")
    partial_degrees = links.selectExpr("node", "weight AS linked")
    if not crowded_nodes.isEmpty():
        dense_degrees, spanning_edges = find_dense_cluster_links(
            graph.nodes, components, descent.threshold, assign_centre_leaves
        )
        partial_degrees = dense_degrees.union(
            lookup_join(links, crowded_nodes, "other", "anti").select("node", "weight")
        )
        components = connected_components(components.union(spanning_edges))
    return components, write_scratch(
        partial_degrees.groupBy("node").agg(F.sum("linked").alias("linked"))
    )


def _count_exact_links(
    points: DataFrame, sample: pa.Table, descent: NNDescentConfig
) -> DataFrame:
    """Count each sampled node's links (``due``) by brute force, omitting nodes with no links."""

    def count_batch_links(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space in np.intersect1d(batch["space"], sample["space"]):
                query_rows, batch_rows = (
                    x.filter(x["space"].to_numpy() == space) for x in (sample, batch)
                )
                query_vectors = normalize_vectors(query_rows["vector"].combine_chunks())
                batch_vectors = normalize_vectors(batch_rows["vector"])
                link_counts = sum_neighbor_weights(
                    query_vectors,
                    batch_vectors,
                    batch_rows["weight"].to_numpy(),
                    descent.threshold,
                )
                link_counts -= (
                    np.isin(query_rows["node"], batch_rows["node"])
                    * query_rows["weight"].to_numpy()
                )
                yield pa.record_batch(
                    {"node": query_rows["node"].to_numpy(), "due": link_counts}
                )

    partial_counts = points.mapInArrow(count_batch_links, "node long, due long").filter(
        "due > 0"
    )
    return write_scratch(partial_counts.groupBy("node").agg(F.sum("due").alias("due")))


def _sample_ground_truth(
    points: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, bool]:
    """Return exact link counts for a sample, and whether it is sufficient to estimate recall."""
    sample_size = descent.audited
    while True:
        sample = points.orderBy("node").limit(sample_size).toArrow()
        ground_truth = _count_exact_links(points, sample, descent)
        num_linked = ground_truth.filter(F.col("due") < descent.longest_list).count()
        is_sufficient = num_linked >= descent.audited_links or len(sample) < sample_size
        if is_sufficient or sample_size >= descent.most_audited:
            return ground_truth, is_sufficient
        sample_size = min(4 * sample_size, descent.most_audited)


def _estimate_recall(
    ground_truth: DataFrame, found: DataFrame, descent: NNDescentConfig
) -> float | None:
    """Return the mean per-node recall over the sample, or None if no sampled node has a link.

    Nodes inside and outside dense clusters are averaged separately and the lower mean is returned,
    because dense clusters would otherwise mask missed links.
    """
    strata = ground_truth.join(found, "node", "left").groupBy(
        F.col("due") < descent.longest_list
    )
    mean_recalls = strata.agg(
        F.expr("avg(least(zeroifnull(linked) / due, 1)) AS recall")
    )
    return mean_recalls.agg(F.min("recall")).first()[0]


def _run_nn_descent(
    points: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, DataFrame, float | None]:
    """Run NN-descent and return the connected components, weighted degrees and estimated recall."""
    full_sizes, (ground_truth, is_sufficient) = _forest_sizes(
        points, descent
    ), _sample_ground_truth(points, descent)
    forest_sizes = (
        full_sizes.withColumn("trees", F.least("trees", F.lit(descent.trees)))
        if is_sufficient
        else full_sizes
    )
    initial_nodes = points.select(
        *_POINT_COLUMNS,
        F.array().cast(_NEIGHBOUR_LIST_TYPE).alias("list"),
        F.expr("false AS crowded"),
    )
    graph = _NeighbourGraph(
        initial_nodes, points.selectExpr("node", "node AS other").limit(0)
    )
    for attempt in range(descent.attempts):
        graph = _descended(
            _refine_with_forest(graph, forest_sizes, attempt, descent), descent
        )
        forest_sizes = full_sizes
        components, degrees = _compute_components_and_degrees(graph, descent)
        if (
            recall := _estimate_recall(ground_truth, degrees, descent)
        ) is None or recall >= descent.recall:
            break
    if recall is not None and recall < descent.least_recall:
        raise InvalidInput(
            f"recall is only {recall:.3f}; allow more attempts or larger leaves"
        )
    return components, degrees, recall


def find_near_duplicate_vectors(
    vectors: DataFrame,
    descent: NNDescentConfig = NNDescentConfig(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    group: str | None = None,
) -> DataFrame:
    """Return each row's integer ``key``, ``n_links``, ``component_id``, ``kept`` and ``recall``.

    Rows with the same ``group`` and vector dimension are compared in double precision. Pairs below
    the threshold are never linked. A component's ID is its lowest key, which identifies the row to
    keep. A row has no links if its key, group or vector is null, or if the vector is zero or has a
    null or non-finite element. Rows with a null key get a null component and are kept.

    Each row counts as a separate vector, so duplicate rows link to each other. Similarity ties are
    broken by a hash of the vectors. Other columns are not read, and empty input returns an empty
    DataFrame. The recall is null if the sample has no links between distinct vectors.
    """
    keyed_vectors = _with_vector_keys(vectors, key, vector, group)
    points = _build_points(keyed_vectors)
    components, degrees, recall = _run_nn_descent(points, descent)
    labelled_nodes = write_scratch(
        with_component(points.drop("vector", "space"), components)
    )
    component_ids = labelled_nodes.groupBy("component").agg(F.min("id").alias("lowest"))
    node_results = lookup_join(
        labelled_nodes, component_ids, "component", "inner"
    ).join(degrees, "node", "left")
    return (
        lookup_join(
            keyed_vectors.select("id", "digest"), node_results.drop("id"), "digest"
        )
        .selectExpr(
            "id",
            "zeroifnull(linked) + zeroifnull(weight - 1)",
            "coalesce(lowest, id)",
            "coalesce(lowest = id, true)",
            "double(NULL)" if recall is None else f"{recall!r}D",
        )
        .toDF(key, "n_links", "component_id", "kept", "recall")
    )
