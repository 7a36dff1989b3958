"""Unbounded-depth traversals of a directed graph of distinct ``(node, next)`` edges.

Each traversal runs one Spark iteration per hop and then checkpoints its state to the shared
directory, so query plans stay short and a lost executor costs at most one hop. Cycle detection uses
pointer doubling to traverse long chains in a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootsmith.operators.joins import lookup_join
from lootsmith.operators.selection import union_all_by_name
from lootsmith.session import materialize, write_scratch

_HOPS_PER_REWRITE = 16
_HOPS_WITHOUT_SHORTCUTS = 3
_DIRECTION_FILTERS = {"ahead": "forward", "behind": "NOT forward"}


def _checkpoint_state(state: DataFrame, hop: int) -> DataFrame:
    """Checkpoint ``state``, periodically as a table to reset size estimates that joins multiply."""
    return write_scratch(state) if hop % _HOPS_PER_REWRITE == 0 else materialize(state)


def compute_hop_distances(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` to each node reachable from distinct ``(origin, node)`` starts.
    The breadth-first search expands only unvisited nodes, so it terminates on cyclic graphs.
    """
    visited = frontier = materialize(start_nodes.withColumn("hops", F.lit(0)))
    for hop in count(1):
        neighbors = lookup_join(frontier, edges, "node", "inner").selectExpr(
            "origin", "next AS node", "hops + 1 AS hops"
        )
        frontier = _checkpoint_state(
            neighbors.distinct().join(visited, ["origin", "node"], "anti"), hop
        )
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier)
        if hop % _HOPS_PER_REWRITE == 0:
            visited = write_scratch(visited)


def find_edges_leading_to(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the edges on a path to any ``node`` in ``targets``, using one backward search."""
    start_nodes = targets.selectExpr("0 AS origin", "node").distinct()
    ancestors = compute_hop_distances(
        start_nodes, edges.selectExpr("next AS node", "node AS next")
    )
    return write_scratch(
        lookup_join(edges, ancestors.selectExpr("node AS next"), "next", "semi")
    )


def _make_bidirectional(edges: DataFrame) -> DataFrame:
    directions = "stack(2, true, node, next, false, next, node)"
    return edges.selectExpr(f"{directions} AS (forward, node, next)")


def _trim_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Prune edges from source nodes or to sink nodes until a pass removes less than 5% of edges."""
    num_edges = edges.count()
    while num_edges:
        with_predecessor = lookup_join(
            edges, edges.selectExpr("next AS node").distinct(), "node", "semi"
        )
        non_sinks = edges.selectExpr("node AS next").distinct()
        edges = materialize(
            lookup_join(with_predecessor, non_sinks, "next", "semi", skewed_like=edges)
        )
        prev_num_edges = num_edges
        num_edges = edges.count()
        if num_edges > 0.95 * prev_num_edges:
            break
    return edges, num_edges


def _iter_arcs_with_shortcuts(arcs: DataFrame, size: int) -> Iterator[DataFrame]:
    """Yield the arcs for each hop, adding pointer-doubling shortcuts after the first few hops."""
    yield from repeat(arcs, _HOPS_WITHOUT_SHORTCUTS)
    shortcuts = (
        arcs.filter("node != next")
        .groupBy("forward", "node")
        .agg(F.min("next").alias("next"))
    )
    for _ in range(size.bit_length()):
        successors = shortcuts.toDF("forward", "next", "beyond")
        doubled = lookup_join(shortcuts, successors, ["forward", "next"], "inner")
        shortcuts = write_scratch(
            doubled.selectExpr("forward", "node", "beyond AS next")
        )
        arcs = arcs.union(shortcuts)
        yield arcs
    yield from repeat(write_scratch(arcs.distinct()))


def _propagate_min_labels(edges: DataFrame, size: int) -> DataFrame:
    """Find each node's minimum ancestor (``above``) and descendant (``below``), itself included."""
    arcs = _make_bidirectional(edges)
    labels = (
        arcs.select("node")
        .distinct()
        .withColumn("forward", F.explode(F.lit([True, False])))
        .withColumns({"label": F.col("node"), "fell": F.lit(True)})
    )
    for hop, hop_arcs in enumerate(_iter_arcs_with_shortcuts(arcs, size), 1):
        messages = lookup_join(
            hop_arcs, labels.filter("fell"), ["forward", "node"], "inner"
        )
        candidates = messages.selectExpr(
            "forward", "next AS node", "label", "NULL AS held"
        ).unionByName(labels.selectExpr("forward", "node", "label", "label AS held"))
        min_labels = candidates.groupBy("forward", "node").agg(
            F.min("label").alias("label"), F.expr("min(label) < min(held) AS fell")
        )
        labels = _checkpoint_state(min_labels, hop)
        if labels.filter("fell").isEmpty():
            break
    return labels.groupBy("node").agg(
        F.expr("min(label) FILTER (WHERE forward) AS above"),
        F.expr("min(label) FILTER (WHERE NOT forward) AS below"),
    )


def _filter_intra_group_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep edges whose endpoints share a group in the two-column node-to-group table ``groups``."""
    with_src_group = lookup_join(edges, groups.toDF("node", "group"), "node", "inner")
    with_groups = lookup_join(
        with_src_group, groups.toDF("next", "other"), "next", "inner", skewed_like=edges
    )
    return write_scratch(with_groups.filter("group = other").select("node", "next"))


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for at least every node on a cycle.

    A component is identified by its minimum node. A node whose minimum ancestor is also its minimum
    descendant belongs to that node's component. Nodes that differ in either label cannot share a
    component, so the edges between them are dropped and the search repeats on the remaining graph.
    """
    results = [edges.selectExpr("node", "node AS component").limit(0)]
    while True:
        edges, num_edges = _trim_edges(edges)
        if not num_edges:
            return union_all_by_name(*results)
        labels = _propagate_min_labels(edges, num_edges)
        results.append(
            labels.filter("above = below").selectExpr("node", "above AS component")
        )
        unassigned = labels.filter("above != below").selectExpr(
            "node", "struct(above, below)"
        )
        edges = _filter_intra_group_edges(edges, unassigned)


def _contract_chains(edges: DataFrame) -> DataFrame:
    """Map each node with in-degree and out-degree 1 to the end of its chain of such nodes.

    ``next`` is the first downstream junction, ``hops`` is the distance to it, and ``chain`` is the
    last node before that junction.
    """
    degrees = _make_bidirectional(edges).groupBy("node").count()
    chain_edges = edges.join(degrees.filter("count = 2"), "node", "semi")
    chains = write_scratch(
        chain_edges.selectExpr("node", "node AS chain", "next", "1 AS hops")
    )
    while True:
        joined = chains.join(
            chains.toDF("next", "later", "beyond", "more"), "next", "left"
        )
        if joined.filter("beyond IS NOT NULL").isEmpty():
            return chains
        doubling_exprs = (
            "coalesce(later, chain)",
            "coalesce(beyond, next)",
            "hops + zeroifnull(more)",
        )
        chains = write_scratch(
            joined.selectExpr("node", *doubling_exprs).toDF(*chains.columns)
        )


def _frontier(offers: DataFrame, step: int) -> DataFrame:
    """Return the candidates whose ``hops`` improve on their direction's best distance (``held``).

    Rows are tagged with ``step``. If the opposite search has also reached the node, ``length`` is
    the length of the resulting cycle.
    """
    distances = offers.groupBy("origin", "node").agg(
        *(
            F.expr(f"min({name}) FILTER (WHERE {predicate}) AS {name}_{direction}")
            for direction, predicate in _DIRECTION_FILTERS.items()
            for name in ("hops", "held")
        )
    )
    by_direction = distances.selectExpr(
        "origin",
        "node",
        "least(hops_ahead, held_ahead) + least(hops_behind, held_behind) AS length",
        "stack(2, true, hops_ahead, held_ahead, false, hops_behind, held_behind)"
        " AS (forward, hops, held)",
        f"{step} AS step",
    )
    return write_scratch(
        by_direction.filter("coalesce(hops < held, hops IS NOT NULL)").drop("held")
    )


def _summarize_search_progress(open_nodes: DataFrame) -> DataFrame:
    """Return each origin's shortest ``length`` so far, whether it is ``final``, and summaries of
    its ``cheaper`` and ``waiting`` directions. A summary can replace its direction's open nodes.
    """
    summaries = open_nodes.groupBy("origin").agg(
        F.expr("int(min(length)) AS length"),
        *(
            F.struct(
                F.lit(direction == "ahead").alias("forward"),
                F.expr(f"min(step) FILTER (WHERE {predicate}) AS step"),
                F.expr(f"min(hops) FILTER (WHERE {predicate}) AS hops"),
                F.expr(f"sum(count) FILTER (WHERE {predicate}) AS count"),
            ).alias(direction)
            for direction, predicate in _DIRECTION_FILTERS.items()
        ),
    )
    # Any undiscovered cycle includes an open node from each direction and an edge between them.
    lower_bound = "ahead.hops + behind.hops + 1"
    return summaries.selectExpr(
        "origin",
        "length",
        f"coalesce(length <= {lower_bound}, {lower_bound} IS NULL) AS final",
        "IF(ahead.count <= behind.count, ahead, behind) AS cheaper",
        "IF(ahead.count <= behind.count, behind, ahead) AS waiting",
    )


def _run_bidirectional_search(
    start_nodes: DataFrame, weighted_edges: DataFrame
) -> DataFrame:
    """Return ``(origin, length)`` for each origin's shortest forward-node-to-backward-node path.

    Each search expands its cheaper direction, so both directions meet at a hub instead of
    enumerating its neighbors once per origin. Each step stores only nodes whose distance improved.
    """
    directions = (
        "stack(2, true, node, next, false, next, node) AS (forward, node, next)"
    )
    arcs = weighted_edges.selectExpr(directions, "hops AS more")
    results = []
    degrees = arcs.groupBy("forward", "node").count()

    def with_degrees(nodes: DataFrame) -> DataFrame:
        return lookup_join(nodes, degrees, ["forward", "node"], "inner").drop("node")

    visited = _frontier(start_nodes.selectExpr("*", "int(NULL) AS held"), 0)
    open_nodes = with_degrees(visited)
    for step in count(1):
        progress = write_scratch(_summarize_search_progress(open_nodes))
        results.append(progress.filter("final").select("origin", "length"))
        unfinished = progress.filter("NOT final")
        if unfinished.isEmpty():
            return union_all_by_name(*results)
        active = lookup_join(
            visited, unfinished.select("origin", "cheaper"), "origin", "inner"
        )
        if step % _HOPS_PER_REWRITE == 0:
            active = write_scratch(active)
            visited = active.drop("cheaper")
        to_expand = active.filter("forward = cheaper.forward AND step = cheaper.step")
        neighbors = lookup_join(to_expand, arcs, ["forward", "node"], "inner")
        known_distances = active.selectExpr(
            "origin", "forward", "node", "NULL AS hops", "hops AS held"
        )
        candidates = neighbors.selectExpr(
            "origin", "forward", "next", "hops + more", "NULL"
        )
        frontier = _frontier(known_distances.union(candidates), step)
        visited = visited.unionByName(frontier)
        waiting = unfinished.select("origin", "length", "waiting.*")
        open_nodes = with_degrees(frontier).unionByName(waiting)


def _find_junction_cycles(edges: DataFrame) -> DataFrame:
    """Find shortest cycles in components with junctions, contracting chains to weighted edges."""
    chains = _contract_chains(edges)
    weighted_edges = write_scratch(
        edges.join(chains, "node", "anti")
        .join(chains.toDF("next", "chain", "beyond", "more"), "next", "left")
        .selectExpr(
            "node",
            "chain",
            "coalesce(beyond, next) AS next",
            "1 + zeroifnull(more) AS hops",
        )
    )
    start_nodes = weighted_edges.selectExpr(
        "explode(array_compact(array(node, chain))) AS origin", "*"
    ).selectExpr(
        "origin", "stack(2, true, next, hops, false, node, 0) AS (forward, node, hops)"
    )
    shortest_edges = weighted_edges.groupBy("node", "next").agg(
        F.min("hops").alias("hops")
    )
    cycle_lengths = _run_bidirectional_search(start_nodes, shortest_edges)
    origins = chains.selectExpr("node", "chain AS origin")
    origins = origins.union(weighted_edges.select("node", "node").distinct())
    return lookup_join(origins, cycle_lengths, "origin", "inner").drop("origin")


def find_shortest_cycles(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(node, length)`` of the shortest cycle through each node that is on a cycle.

    A component with as many edges as nodes is a simple cycle and needs no search. In all other
    components, a bidirectional search runs from each junction and each chain.
    """
    intra_edges = lookup_join(
        _filter_intra_group_edges(edges, components), components, "node", "inner"
    )
    component_sizes = intra_edges.groupBy("component").agg(
        F.expr("int(count(*)) AS length"),
        F.expr("count(DISTINCT node) = count(*) AS is_ring"),
    )
    with_sizes = write_scratch(
        lookup_join(intra_edges, component_sizes, "component", "inner")
    )
    rings = with_sizes.filter("is_ring").select("node", "length")
    non_rings = with_sizes.filter("NOT is_ring")
    if non_rings.isEmpty():
        return rings
    return rings.union(_find_junction_cycles(non_rings.select("node", "next")))
