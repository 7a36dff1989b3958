from __future__ import annotations

import random

from lootsmith.llm import components
from tests.helpers import session_settings
from tests.llm.corpus import connected_components


def test_long_paths_and_hubs_converge_quickly_across_partitions(
    spark, at_scale, monkeypatch
):
    shuffled = random.Random(1).sample(range(2_000, 3_000), 1_000)
    edges = [*zip(range(999), range(1, 1_000)), *zip(shuffled, shuffled[1:])]
    edges += [(9_000, leaf) for leaf in range(5_000, 6_000)] + [
        (-3, -3),
        (-2, -1),
        (-1, -2),
    ]
    rounds, are_stars = [], components._are_stars
    monkeypatch.setattr(
        components, "_are_stars", lambda x: rounds.append(x) or are_stars(x)
    )
    monkeypatch.setattr(components, "_EDGES_IN_MEMORY", 400)

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        edges_df = spark.createDataFrame(
            [*edges, (None, 1)], "a long, b long"
        ).repartition(8, "b")
        actual = dict(components.connected_components(edges_df).collect())

    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in expected.items() if node != root}
    assert 1 < len(rounds) <= 12
