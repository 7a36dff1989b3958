"""Correctness and load balancing tests for the operators that handle large, skewed tables."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.functions import boxes
from lootsmith.operators import graph, joins, lookalikes, ranking
from lootsmith.operators.variants import make_variants
from lootsmith.plain_sql import get_plain_sql
from lootsmith.plans import stages
from lootsmith.profiles import GEAR, Jitter
from lootsmith.reports import audits
from lootsmith.schemas import ITEMS, LINEAGE
from lootsmith.sources.game import GameTables
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    collect_rows,
    run_sql,
    session_settings,
)
from tests.worlds import item, make_random_variant, make_weapon, write_world


class TestLookupJoin:
    @pytest.fixture
    def facts(self, spark):
        """Return a skewed fact table where a third of the keys are 7 and a third are null."""
        key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN int(id % 1000) END AS key"
        return spark.range(30_000).selectExpr("id", key_expr)

    @pytest.fixture
    def lookup(self, spark):
        return spark.range(600).selectExpr("nullif(id % 500, 0) AS key", "id AS value")

    @pytest.mark.parametrize("null_safe", [False, True])
    @pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
    def test_salted_join_matches_plain_join(
        self, at_scale, facts, lookup, how, null_safe
    ):
        condition = F.expr("key <=> other" if null_safe else "key = other")
        expected = facts.join(
            lookup.withColumnRenamed("key", "other"), condition, how
        ).drop("other")
        salted = joins.lookup_join(facts, lookup, "key", how, null_safe=null_safe)
        assert "_salt" in get_final_plan(salted)
        assert salted.columns == expected.columns
        assert_same_rows(salted, expected)

    def test_hot_keys_are_spread_across_all_partitions(self, spark, facts, lookup):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
        with session_settings(spark, settings):
            joined = joins.lookup_join(facts, lookup, "key")
            partition_sizes = dict(
                joined.groupBy(F.spark_partition_id()).count().collect()
            )
        assert len(partition_sizes) == 8
        assert max(partition_sizes.values()) < 0.2 * sum(partition_sizes.values())

    def test_duplicate_rows_are_split_by_aqe_skew_join(self, spark, at_scale):
        facts = spark.range(0, 300_000, 1, 8).selectExpr(
            "IF(id % 10 < 9, 7, id % 1000) AS key"
        )
        lookup = spark.range(2000).groupBy(F.expr("id % 1000 AS key")).count()
        settings = {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
        with session_settings(spark, settings):
            assert "skew=true" in get_final_plan(
                joins.lookup_join(facts, lookup, "key")
            )

    def test_duplicate_rows_are_split_without_aqe(self, spark, at_scale):
        facts = spark.range(0, 64_000, 1, 64).selectExpr(
            "IF(id % 10 < 9, 7, id % 1000) AS key"
        )
        lookup = spark.range(1000).selectExpr("id AS key")
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            joined = joins.lookup_join(facts, lookup, "key", "inner")
            partition_sizes = dict(
                joined.groupBy(F.spark_partition_id()).count().collect()
            )
        assert sum(partition_sizes.values()) == 64_000
        assert max(partition_sizes.values()) < 64_000 / 3

    def test_partition_size_is_bounded_for_large_fact_table(self, spark):
        facts = spark.range(3_000_000).selectExpr(
            "id", "IF(id % 3 = 0, 7, id % 1000) AS key"
        )
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
        with session_settings(spark, settings):
            joined = joins.lookup_join(facts, spark.range(1000).toDF("key"), "key")
            partition_sizes = dict(
                joined.groupBy(F.spark_partition_id()).count().collect()
            )
        assert sum(partition_sizes.values()) == 3_000_000
        assert max(partition_sizes.values()) < 1_000_000

    @pytest.mark.parametrize("null_safe", [False, True])
    @pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
    def test_higher_partition_count_preserves_results_without_extra_shuffle(
        self, at_scale, facts, lookup, how, null_safe, monkeypatch
    ):
        monkeypatch.setattr(joins, "_FACTS_PER_TASK", 2_500)
        condition = F.expr("key <=> other" if null_safe else "key = other")
        expected = facts.join(
            lookup.withColumnRenamed("key", "other"), condition, how
        ).drop("other")
        joined = joins.lookup_join(facts, lookup, "key", how, null_safe=null_safe)
        exchanges = re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), ", get_final_plan(joined)
        )
        assert exchanges == ["12", "12"]
        assert joined.dtypes == expected.dtypes
        assert_same_rows(joined, expected)

    def test_higher_partition_count_detects_more_hot_keys(
        self, spark, at_scale, monkeypatch
    ):
        monkeypatch.setattr(joins, "_FACTS_PER_TASK", 1_000)
        facts = spark.range(30_000).selectExpr("id", "id % 6 AS key")
        lookup = spark.range(6).selectExpr("int(id) AS key")
        with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            joined = joins.lookup_join(facts, lookup, "key")
            partition_sizes = dict(
                joined.groupBy(F.spark_partition_id()).count().collect()
            )
        assert sum(partition_sizes.values()) == 30_000
        assert max(partition_sizes.values()) < 2_000

    @pytest.mark.parametrize("size", [10, joins.INLINE_ROWS + 10])
    def test_scalar_lookups_inline_only_small_tables(self, spark, size):
        lookup_df = spark.range(size).selectExpr("id AS key", "id / 3 AS third")
        probes = spark.createDataFrame([(1,), (-1,), (None,)], "probe int")
        result = joins.lookup_scalar(
            probes, lookup_df, "key", "third", {"found": F.col("probe")}
        )
        assert dict(result.collect()) == {1: 1 / 3, -1: None, None: None}
        assert ("Join" in get_final_plan(result)) == (size > joins.INLINE_ROWS)
        with pytest.raises(InvalidInput, match="lookup table"):
            duplicated_df = lookup_df.union(lookup_df)
            joins.lookup_scalar(
                probes, duplicated_df, "key", "third", {"found": F.col("probe")}
            )


class TestRanking:
    def test_row_numbering_balances_partitions_with_clustered_keys(self, spark):
        keys = [-(2**62), *range(20_000), *range(2**62, 2**62 + 40)]
        shuffled_keys = random.Random(1).sample(keys, len(keys))
        df = spark.createDataFrame([(key,) for key in shuffled_keys], "key long")
        numbered, count = ranking.number_rows(df, "key", "place")
        assert count == len(keys)
        assert dict(numbered.collect()) == {
            key: rank for rank, key in enumerate(keys, 1)
        }
        partition_sizes = dict(
            numbered.groupBy(F.spark_partition_id()).count().collect()
        )
        assert max(partition_sizes.values()) < 0.25 * count

    def test_count_higher_levels_matches_brute_force(self, spark):
        rng = random.Random(2)
        schema = "kind int, level int, value double"

        def generate_rows(count: int) -> list[tuple]:
            levels = [-(2**31), 2**31 - 1, *range(-3, 40)]
            return [
                (rng.randint(0, 2), rng.choice(levels), rng.randint(0, 30) / 2)
                for _ in range(count)
            ]

        probes = [*generate_rows(300), (9, 1, 1.0)]
        points = generate_rows(500)
        expected = set()
        for kind, level, value in probes:
            higher = [
                point[2] for point in points if point[0] == kind and point[1] > level
            ]
            expected.add(
                (
                    kind,
                    level,
                    value,
                    len(higher),
                    sum(other < value for other in higher),
                )
            )
        dfs = (spark.createDataFrame(rows, schema) for rows in (probes, points))
        assert sorted(ranking.count_higher_levels(*dfs).collect()) == sorted(expected)


def shortest_hop_counts(start: int, edges: set[tuple[int, int]]) -> dict[int, int]:
    """Return the minimum hop count (at least one) from ``start`` to each reachable node."""
    successors, distances = defaultdict(set), {}
    for node, next_node in edges:
        successors[node].add(next_node)
    frontier, hops = {start}, 0
    while frontier:
        hops += 1
        frontier = {
            other for node in frontier for other in successors[node]
        } - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


def random_edges(seed: int) -> set[tuple[int, int]]:
    rng = random.Random(seed)
    return {(rng.randrange(30), rng.randrange(30)) for _ in range(48)}


class TestGraphs:
    def test_components_and_cycles_match_reference_bfs(self, spark):
        long_cycle = {(n, (n + 7) % 18) for n in range(18)}
        chained_cycles = {
            (5, 6),
            (6, 5),
            (6, 3),
            (3, 4),
            (4, 3),
            (4, 0),
            (0, 8),
            (8, 9),
            (9, 8),
        }
        subgraphs = [
            random_edges(1),
            long_cycle,
            chained_cycles | {(9, 9)},
            {(1, 2), (2, 3), (1, 3)},
        ]
        subgraphs += [
            *map(random_edges, range(2, 12)),
            long_cycle | {(0, 5), (3, 3)},
            {(1, 1)},
        ]
        edges = {
            (100 * n + a, 100 * n + b)
            for n, subgraph in enumerate(subgraphs)
            for a, b in subgraph
        }
        reachable = {
            node: shortest_hop_counts(node, edges) for edge in edges for node in edge
        }
        expected = {
            node: (
                min(other for other in distances if node in reachable[other]),
                distances[node],
            )
            for node, distances in reachable.items()
            if node in distances
        }
        edges_df = spark.createDataFrame(sorted(edges), "node long, next long")
        components = graph.find_strongly_connected_components(edges_df)
        cycles = (
            graph.find_shortest_cycles(edges_df, components)
            .join(components, "node")
            .collect()
        )
        assert {
            row["node"]: (row["component"], row["length"]) for row in cycles
        } == expected

    def test_finds_cycles_through_hub_without_enumerating_all_pairs(self, spark):
        triangles = "stack(3, 0L, id, id, -id, -id, 0L) AS (node, next)"
        edges = spark.range(1, 20_001).selectExpr(triangles)
        cycles = graph.find_shortest_cycles(
            edges, graph.find_strongly_connected_components(edges)
        )
        assert cycles.groupBy("length").count().collect() == [(3, 40_001)]

    def test_finds_long_cycles_in_logarithmic_steps(self, spark, monkeypatch):
        steps = []
        for name in ("materialize", "write_scratch"):
            original = getattr(graph, name)
            monkeypatch.setattr(
                graph,
                name,
                lambda df, original=original: steps.append(df) or original(df),
            )
        nodes = random.Random(1).sample(range(1_000), 1_000)
        cycle = list(zip(nodes, nodes[1:] + nodes[:1]))
        cycle_with_chord = [
            (2_000 + n, 2_000 + (n - 1) % 1_000) for n in range(1_000)
        ] + [(2_000, 2_299)]
        edges = spark.createDataFrame(cycle + cycle_with_chord, "node long, next long")

        lengths = dict(
            graph.find_shortest_cycles(
                edges, graph.find_strongly_connected_components(edges)
            ).collect()
        )

        assert lengths == {
            node: 300 if 2_000 <= node < 2_300 else 1_000 for node, _ in edges.collect()
        }
        assert len(steps) < 60

    @pytest.mark.parametrize("hops_per_rewrite", [3, 16])
    def test_cycle_search_stores_each_visited_node_once(
        self, spark, monkeypatch, hops_per_rewrite
    ):
        frontiers, original_frontier = [], graph._frontier

        def record_frontier(candidates, step):
            frontiers.append(original_frontier(candidates, step))
            return frontiers[-1]

        monkeypatch.setattr(graph, "_frontier", record_frontier)
        monkeypatch.setattr(graph, "_HOPS_PER_REWRITE", hops_per_rewrite)
        edges = spark.range(13).selectExpr(
            "id AS node", "explode(array(id + 1, id + 2)) AS next"
        )
        components = spark.range(13).selectExpr("id AS node", "0L AS component")

        cycles = graph.find_shortest_cycles(
            edges.withColumn("next", F.col("next") % 13), components
        )

        assert sorted(cycles.collect()) == [(node, 7) for node in range(13)]
        visited = [
            (row.origin, row.forward, row.node)
            for df in frontiers
            for row in df.collect()
        ]
        assert len(frontiers) > 3 and len(visited) == len(set(visited))

    def test_pruning_dead_end_hub_edges_keeps_state_linear(self, spark):
        edges = spark.range(1, 1_001).selectExpr(
            "stack(2, -id, 0L, 0L, id) AS (node, next)"
        )
        pruned_edges = graph.find_edges_leading_to(
            edges, spark.range(7, 8).toDF("node")
        )
        start_nodes = spark.range(-1_000, 0).selectExpr("id AS origin", "id AS node")
        assert graph.compute_hop_distances(start_nodes, pruned_edges).count() == 3_000

    def test_search_has_no_depth_limit(self, spark):
        edges = spark.range(35).selectExpr("id AS node", "(id + 1) % 35 AS next")
        start_nodes = spark.createDataFrame([("start", 0)], "origin string, node long")
        distances = (
            graph.compute_hop_distances(start_nodes, edges)
            .select("node", "hops")
            .collect()
        )
        assert sorted(distances) == [(node, node) for node in range(35)]


@pytest.mark.parametrize(("tile_rows", "boxes_at_once"), [(100, 70), (65_536, 2048)])
def test_lineage_recovery_for_large_family_matches_all_pairs_sql(
    spark, tmp_path, monkeypatch, tile_rows, boxes_at_once
):
    monkeypatch.setattr("lootsmith.operators.lookalikes._TILE_ROWS", tile_rows)
    monkeypatch.setattr("lootsmith.operators.lookalikes._BOXES_AT_ONCE", boxes_at_once)
    rng = random.Random(4)
    base_items = [
        make_weapon(0, stat_value1=40, armor=armor) for armor in (None, 0, -30, 1)
    ]
    family = [
        (
            make_random_variant(rng, rng.choice(base_items), key)
            if key % 3
            else {**base_items[0], "entry": key}
        )
        for key in range(2**60, 2**60 + 600)
    ]
    source = write_world(tmp_path, {ITEMS: family, LINEAGE: []})
    job = audits.recover_lost_lineage
    assert_same_rows(job(spark, source), run_sql(source, get_plain_sql(job)))


def mean_replication_factor(spark, num_rows: int, measures: dict[str, str]) -> float:
    """Return the mean number of tiles that each row of an oversized cell is replicated to."""
    measure_exprs = [f"double({expr}) AS {name}" for name, expr in measures.items()]
    cell_df = spark.range(num_rows).selectExpr(
        "'a' AS cell", "id % 2 = 0 AS is_source", "id div 2 AS entry", *measure_exprs
    )
    oversized_df = cell_df.join(lookalikes._find_oversized_cells(cell_df), "cell")
    tiled_df, _ = lookalikes._assign_tiles(oversized_df, Jitter(tuple(measures)))
    return tiled_df.count() / num_rows


def test_shuffle_size_scales_linearly_with_family_size(spark):
    measures = {name: f"900 + pmod(hash(id div 2, '{name}'), 300)" for name in "abc"}
    assert all(
        mean_replication_factor(spark, size, measures) <= 4
        for size in (100_000, 200_000, 400_000)
    )


def test_fully_matching_and_disjoint_slices_are_not_paired(spark, monkeypatch):
    monkeypatch.setattr(lookalikes, "_TILE_ROWS", 1_000)
    monkeypatch.setattr(lookalikes, "_LARGEST_TILE_ROWS", 1_000)
    assert (
        mean_replication_factor(
            spark, 12_000, {"armor": "1000 + pmod(hash(id div 2), 50)"}
        )
        <= 3
    )


def generate_variant_boxes(
    size: int, n_axes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower bounds, upper bounds and values for distinct variants of one item."""
    values = np.random.default_rng(size).uniform(900, 1200, (n_axes, size))
    return 0.9 * values, 1.2 * values, values


@pytest.mark.parametrize(
    ("n_axes", "leaf"), [(0, 4), (1, 1), (2, 4), (5, 16), (14, 70)]
)
def test_divide_and_conquer_box_counts_match_brute_force(n_axes, leaf):
    lows, highs, values = (
        array.round(-1) for array in generate_variant_boxes(500, n_axes)
    )
    for array in (lows, highs, values):
        array[:1, ::7] = np.inf
    limits = np.random.default_rng(0).integers(0, 501, 500)
    in_bounds = (lows[:, None] <= values[..., None]) & (
        values[..., None] <= highs[:, None]
    )
    matches = in_bounds.all(axis=0) & (np.arange(500) < limits[:, None])

    counts, first_indices = boxes.count_earlier_boxes(lows, highs, values, limits, leaf)

    assert counts.tolist() == matches.sum(axis=1).tolist()
    assert (
        first_indices[counts > 0].tolist()
        == matches.argmax(axis=1)[counts > 0].tolist()
    )


@pytest.mark.parametrize(("n_axes", "growth"), [(1, 2.1), (2, 2.6)])
def test_comparison_count_scales_near_linearly_with_family_size(
    monkeypatch, n_axes, growth
):
    compare = boxes.containing_boxes
    comparison_counts = []

    def record_comparisons(axes):
        comparison_counts[-1] += len(axes[0][0]) * len(axes[0][2])
        return compare(axes)

    monkeypatch.setattr(boxes, "containing_boxes", record_comparisons)
    for size in (8_000, 16_000, 32_000):
        comparison_counts.append(0)
        boxes.count_earlier_boxes(
            *generate_variant_boxes(size, n_axes), np.arange(size), 64
        )
    assert all(
        after <= growth * before for before, after in pairwise(comparison_counts)
    )


def test_oversized_source_only_cell_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(lookalikes, "_TILE_ROWS", 10)
    # Four clusters surround one grid cell. Their jitter ranges all overlap it, but no row is in it.
    centers = [(540, 750), (1_020, 750), (750, 540), (750, 1_020)]
    rows = [(n, "ring", *centers[n % 4]) for n in range(16)]
    items = spark.createDataFrame(rows, "entry long, name string, a int, b int")
    jitter = Jitter(("a", "b"))
    cells_df = lookalikes._assign_grid_cells(
        items.withColumnRenamed("name", "family"), jitter.columns, jitter
    )
    assert [
        cell.room for cell in lookalikes._find_oversized_cells(cells_df).collect()
    ] == [None]

    result = lookalikes.find_possible_sources(items, ["name"], jitter, jitter.columns)

    assert sorted(result.collect()) == [(n, n % 4, n // 4) for n in range(4, 16)]


def test_counts_identical_items_without_pairwise_comparison(spark, tmp_path):
    source = write_world(
        tmp_path, {ITEMS: [item(entry, armor=50) for entry in range(50_000)]}
    )
    actual = collect_rows(audits.recover_lost_lineage(spark, source))
    expected = [
        {"entry": n, "source_entry": 0, "n_sources": n} for n in range(1, 50_000)
    ]
    assert_same_rows(actual, expected)


class TestPlans:
    def test_generation_shuffles_sources_once_and_never_shuffles_variants(
        self, spark, world_tables
    ):
        tables = GameTables(spark, world_tables)
        plan = get_final_plan(
            make_variants(tables.items, GEAR, 1, tables.catalog).variants
        )
        plan_nodes = re.findall(
            r"- (?:\*\(\d+\) )?(Generate|Exchange|ReusedExchange)", plan
        )
        assert plan_nodes == ["Generate", "Exchange", "Generate", "ReusedExchange"]
        for unwanted in ("Join", "SinglePartition", "Python"):
            assert unwanted not in plan

    def test_scan_uses_predicate_pushdown_and_column_pruning(self, spark, world_tables):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            filtered_plan = get_final_plan(
                stages.get_eligible_items(spark, world_tables)
            )
            pruned_plan = get_final_plan(
                stages.assign_weapon_effects(spark, world_tables)
            )
        assert "GreaterThan(itemlevel,199)" in filtered_plan
        assert "description" not in pruned_plan

    def test_sampling_applies_partial_group_limit_before_shuffle(
        self, spark, world_tables
    ):
        plan = get_final_plan(audits.sample_variants_for_review(spark, world_tables))
        assert re.search(r"WindowGroupLimit .* Partial", plan)

    def test_large_sample_uses_two_window_stages(self, spark, world_tables):
        expected = collect_rows(audits.sample_variants_for_review(spark, world_tables))
        with session_settings(
            spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}
        ):
            two_stage_sample = audits.sample_variants_for_review(spark, world_tables)
            assert get_final_plan(two_stage_sample).count("Window ") == 2
            assert_same_rows(two_stage_sample, expected)
