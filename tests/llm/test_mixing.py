from __future__ import annotations

import math
from collections import Counter
from itertools import cycle

import pyarrow.parquet as pq
import pytest

from lootsmith.llm.mixing import (
    MixtureConfig,
    assign_copies,
    mix_sources,
    build_mixing_manifest,
    build_mixing_plan,
)
from lootsmith.llm.queries import source_mix
from tests.helpers import assert_binomial, session_settings
from tests.llm.corpus import (
    documents,
    extra_copy_draw,
    prose,
    with_extra_columns,
    split_words,
)


def test_targets_match_hand_computed_values(spark):
    # In code-point order, B, a, b, é and null get weights 5, 2, 1, 5 and 2; budget: 100,000 words.
    rows = [
        (1, prose(1_000, 1), "B"),
        (2, prose(90_000, 2), "a"),
        (3, None, "é"),
        (4, "", "a"),
    ]
    rows += [(5, prose(1_000, 5), None)] * 2 + [(None, prose(7_000, 6), "b")]
    docs = with_extra_columns(documents(spark, rows), "rate", "seed", "size", "row")
    result = assign_copies(docs).collect()

    targets = {row.source: (row.source_size, row.target) for row in result}
    assert targets == {
        "B": (1_000, 3_000),
        "a": (90_000, 70_000),
        "b": (7_000, 21_000),
        "é": (0, 0),
        None: (2_000, 6_000),
    }
    sampled_words = sorted(row.taken for row in result if row.doc_id != 2)
    assert sampled_words == [0, 0, 3_000, 3_000, 3_000, 21_000]
    assert {(row.rate, row.seed, row.row) for row in result} == {
        ("rate", "seed", "row")
    }


@pytest.mark.parametrize("seeds", [1, 4])
def test_manifest_matches_assigned_copies_without_rescanning_input(
    spark, tmp_path, seeds
):
    rows = [(n, prose(20 + n, n), "abc"[n % 3]) for n in range(30)]
    rows += [(30, None, "d"), (31, "", "a"), (None, prose(50_000, 1), "b")]
    rows += [(32, prose(40, 2), None)] * 2
    path = str(tmp_path / "documents")
    with_extra_columns(documents(spark, rows), "key", "size", "document").write.parquet(
        path
    )
    docs = spark.read.parquet(path)
    config = MixtureConfig(seeds=seeds)

    manifest = build_mixing_manifest(docs, config)

    expected = assign_copies(docs, config).select(manifest.columns)
    assert Counter(manifest.collect()) == Counter(expected.collect())
    assert set(manifest.inputFiles()).isdisjoint(docs.inputFiles())


def test_seed_ties_resolve_to_lowest_seed(spark):
    plan = build_mixing_plan(
        documents(spark, [(1, "two words", "a")]), MixtureConfig(seeds=4)
    )
    assert plan.select("rate", "seed").collect() == [(1.0, 0)]


def test_copies_match_sampling_rate_regardless_of_partitioning(spark, at_scale):
    docs = documents(
        spark,
        [(n, "two words", "ab"[n % 2]) for n in range(4_000)] + [(-1, "x y", "c")],
    )
    config = MixtureConfig({"a": 23, "b": 7}, budget=12_000 / 8_002)
    copies = dict(assign_copies(docs, config).select("doc_id", "copies").collect())

    assert copies.pop(-1) == 0
    for parity, rate in enumerate((2.3, 0.7)):
        counts = Counter(count for key, count in copies.items() if key % 2 == parity)
        assert counts.keys() == {math.floor(rate), math.ceil(rate)}
        assert_binomial(counts[math.ceil(rate)], 2_000, rate % 1)
    mixed = mix_sources(docs.repartition(5), config)
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == Counter(copies)


def test_weights_are_assigned_round_robin_across_many_sources(spark, at_scale):
    docs = documents(spark, [(n, "word", f"host{n:04}") for n in range(3_000)])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan = sorted(build_mixing_plan(docs).collect())
    assert [row.weight for row in plan] == [5, 2, 1] * 1_000
    assert sum(row.target for row in plan) == pytest.approx(3_000)


def test_source_mix_matches_reference_implementation(spark, sample_tables):
    docs = pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    sizes, targets = Counter(), {}
    for row in docs:
        sizes[row["source"]] += len(split_words(row["text"]))
    weights = dict(zip(sorted(sizes), cycle([5, 2, 1])))
    while weights:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            name: 3 * sizes[name]
            for name, x in weights.items()
            if x * scale > 3 * sizes[name]
        }
        targets |= capped or {name: weight * scale for name, weight in weights.items()}
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }

    rows_by_id = {row.doc_id: row for row in source_mix(spark, sample_tables).collect()}
    sampled, variance = Counter(), Counter()
    for row in docs:
        source = row["source"]
        size = len(split_words(row["text"]))
        actual = rows_by_id[row["doc_id"]]
        base_copies, fraction = divmod(targets[source] / sizes[source], 1)
        random_draw = extra_copy_draw(row["doc_id"], row["text"])
        assert (actual.size, actual.source_size) == (size, sizes[source])
        assert actual.target == pytest.approx(targets[source])
        assert actual.taken == size * (base_copies + (random_draw < fraction))
        sampled[source] += actual.taken
        variance[source] += size**2 * fraction * (1 - fraction)
    assert all(
        abs(sampled[name] - targets[name]) <= 4 * variance[name] ** 0.5
        for name in sizes
    )


def test_seed_search_keeps_small_sources_near_target(spark, sample_tables):
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet")
    mixed = assign_copies(docs, MixtureConfig(seeds=16)).toPandas()
    sources = mixed.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (sources.taken / sources.target).between(0.9, 1.1).all()
    assert (mixed.taken <= 3 * mixed["size"]).all()


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words(spark, rows):
    docs = documents(spark, rows)
    assert mix_sources(docs).collect() == []
    assert [row.taken for row in build_mixing_manifest(docs).collect()] == [0] * len(
        rows
    )
