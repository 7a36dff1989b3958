from __future__ import annotations

from concurrent.futures import ProcessPoolExecutor
from functools import partial
from multiprocessing import get_context
from pathlib import Path
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pandas as pd
import pytest

from lootsmith.llm import quality_classifier as network
from lootsmith.llm import toxicity as subword_model
from lootsmith.llm.quality_classifier import fit_quality, score_quality
from lootsmith.llm.queries import quality_scores, toxicity_scores
from lootsmith.llm.toxicity import fit_toxicity, score_toxicity
from lootsmith.llm.training import TrainingSample, SampleLimits, draw_sample
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_extra_columns


def make_synthetic_sample(corrupt, corrupted_label: int) -> TrainingSample:
    """Build a synthetic training sample, applying ``corrupt`` to every second text."""
    texts = [
        corrupt(prose(30 + n, n)) if n % 2 else prose(30 + n, n) for n in range(200)
    ]
    return TrainingSample(
        texts, np.array([1 - corrupted_label, corrupted_label] * 100), 0.5
    )


@pytest.fixture(scope="module")
def toxicity():
    return fit_toxicity(
        make_synthetic_sample(lambda text: f"{text} worthless nincompoop", 1)
    )


@pytest.fixture(scope="module")
def quality():
    return fit_quality(
        make_synthetic_sample(lambda text: text.replace(" ", "$$$ "), 0), steps=150
    )


def test_toxicity_detects_unseen_misspellings_at_end_of_long_text(toxicity):
    long_text = prose(50_000, "long")
    scores = toxicity.score(
        [long_text, f"{long_text} W0RTHLESS nincompooop!", "nincompops"]
    )
    assert scores[0] < 0.1 and min(scores[1:]) > 0.9


def test_toxicity_learns_long_tail_insults():
    # The synthetic insults are random strings. Each appears in 12 to 112 training texts.
    letters = np.random.default_rng(1).choice(list(ascii_lowercase), (400, 8))
    insults = ["".join(word) for word in letters]
    occurrences = [
        word for rank, word in enumerate(insults, 1) for _ in range(12 + 100 // rank)
    ]
    toxic = [f"{prose(20, n)} {word}" for n, word in enumerate(occurrences)]
    clean = [prose(21, ("clean", n)) for n in range(len(occurrences))]
    model = fit_toxicity(
        TrainingSample(toxic + clean, np.repeat([1, 0], len(occurrences)), 0.5)
    )

    unseen = [prose(60, ("unseen", word)) for word in insults]
    detected = (
        model.score([f"{text} {word}" for text, word in zip(unseen, insults)]) >= 0.5
    )
    assert detected.mean() >= 0.99
    assert (model.score([f"{word[:-1]}0" for word in insults]) >= 0.5).mean() >= 0.95
    assert (model.score(unseen) >= 0.5).mean() <= 0.01


def test_toxicity_matches_reference_subword_average(toxicity):
    weights = toxicity.weights

    def reference_score(text: str) -> float:
        weighted_sum, total_weight = np.zeros(4), 30.0
        for word in text.lower().replace(",", " ").split():
            buckets, _ = subword_model.hash_subwords([word])
            assert len(buckets) == 1 + sum(
                max(len(word) + 3 - n, 0) for n in range(3, 7)
            )
            vector = weights["embeddings"][:, buckets].mean(axis=1, dtype=float)
            attention = np.exp(weights["attention"] @ vector)
            weighted_sum = weighted_sum + attention * vector
            total_weight = total_weight + attention
        exp_logits = np.exp(
            weighted_sum / total_weight @ weights["output"] + weights["bias"]
        )
        return exp_logits[1] / exp_logits.sum()

    texts = ["", "A, ünseen Nincompoop", *(prose(n, "plain") for n in (1, 5, 50, 500))]
    scores = toxicity.score(texts)
    assert (
        list(scores) == pytest.approx(list(map(reference_score, texts)))
        and len(set(scores)) == 6
    )
    trained_buckets, _ = subword_model.hash_subwords(prose(30, 0).split())
    assert weights["embeddings"][:, trained_buckets].all(axis=0).mean() > 0.99


def test_toxicity_gradients_match_finite_differences(toxicity):
    rng = np.random.default_rng(1)
    labels = np.array([0, 1, 1])
    texts = ["", "a b a", prose(60, 1)]
    weights = {
        name: rng.normal(0, 2, value.shape) for name, value in toxicity.weights.items()
    }

    def loss(overrides: dict) -> float:
        scores = subword_model.ToxicityModel(weights | overrides).score(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).sum()

    for name, gradient in subword_model.gradients(
        weights, texts, labels, np.ones(3)
    ).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_chunks_overlap_and_cover_every_byte():
    for size in (0, 1, 128, 129, 248, 249, 1_000):
        text = prose(400, size)[:size]
        chunks = [bytes(chunk) for chunk in network.chunk_text(text)]
        windows = (text[i : i + network.OVERLAP].encode() for i in range(size))
        assert chunks and all(
            any(window in chunk for chunk in chunks) for window in windows
        )


def test_quality_matches_reference_convolution(quality):
    weights = {name: value.astype(float) for name, value in quality.weights.items()}

    def encode_chunk(chunk: bytes) -> np.ndarray:
        windows = (
            weights["embedding"][list(chunk[i : i + 5])].ravel() for i in range(124)
        )
        pooled = np.max([window @ weights["filters"] for window in windows], axis=0)
        return np.maximum(pooled @ weights["dense"] + weights["dense_bias"], 0)

    def reference_score(text: str) -> float:
        data = text.encode().ljust(128, b"\xff")
        starts = [*range(0, len(data) - 128, 120), len(data) - 128]
        chunk_features = np.array([encode_chunk(data[i : i + 128]) for i in starts])
        doc_features = np.concatenate(
            [chunk_features.mean(axis=0), chunk_features.max(axis=0)]
        )
        return 1 / (1 + np.exp(-doc_features @ weights["output"] - weights["bias"][0]))

    texts = [
        "",
        "é$$$ 😀",
        *(prose(90, size)[:size] for size in (128, 129, 248, 249, 500)),
    ]
    assert list(quality.score(texts)) == pytest.approx(
        list(map(reference_score, texts)), rel=1e-4
    )


def test_quality_score_is_independent_of_batch_position(quality, monkeypatch):
    # Rounding in OpenBLAS's AVX2 kernels depends on row position. Selecting them needs a new process.
    if {"AVX2", "X86_V3"} & set(
        np.show_config("dicts")["SIMD Extensions"].get("found", [])
    ):
        monkeypatch.setenv("OPENBLAS_CORETYPE", "Haswell")
    texts = [prose(n, "batch") for n in range(70)]
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        batched, *unbatched = pool.map(
            quality.score, [texts, *([text] for text in texts)]
        )
    assert list(batched) == list(np.concatenate(unbatched))


def test_noise_after_long_clean_prefix_lowers_quality_score(quality):
    clean = prose(5_000, "long")
    scores = quality.score([clean, f"{clean} {clean.replace(' ', '$$$ ')}"])
    assert scores[0] > 0.9 and scores[1] < 0.3


def test_quality_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    texts = ["", prose(60, 1)]
    labels = np.array([0, 1])
    initial_weights = fit_quality(TrainingSample([], labels[:0], 0.5)).weights
    weights = {
        name: rng.normal(0, 0.3, value.shape) for name, value in initial_weights.items()
    }

    def loss(overrides: dict) -> float:
        scores = network.QualityModel(weights | overrides).score(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    chunks = [network.chunk_text(text) for text in texts]
    for name, gradient in network.compute_gradients(
        weights, chunks, labels, np.ones(2)
    ).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


@pytest.mark.parametrize(
    ("model", "score"), [("toxicity", score_toxicity), ("quality", score_quality)]
)
def test_batched_scores_match_unbatched_on_edge_cases(spark, request, model, score):
    model, texts = request.getfixturevalue(model), [
        *EDGE_CASE_TEXTS * 2,
        "x" * 1_500_000,
        prose(90, 1),
    ]
    docs = with_extra_columns(
        documents(spark, [(None, x) for x in texts]), "score", "predicted"
    )
    expected = [model.score([text or ""])[0] for text in texts]
    rows = (
        score(docs.coalesce(1), model, threshold=expected[0])
        .select("score", "predicted")
        .collect()
    )
    assert rows == [(value, int(value >= expected[0])) for value in expected]
    assert all(0 <= value <= 1 for value in expected)
    assert score(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("name", ["toxicity", "quality"])
def test_save_and_load_preserves_scores(spark, request, tmp_path, name):
    model = request.getfixturevalue(name)
    path = str(tmp_path / "model")
    texts = ["", prose(200, 1), "worthless $$$ nincompoop"]
    model.save(spark, path)
    assert list(type(model).load(spark, path).score(texts)) == list(model.score(texts))


@pytest.mark.parametrize("fit", [fit_toxicity, partial(fit_quality, steps=100)])
@pytest.mark.parametrize("labels", [[], [1], [0, 1]])
def test_predicts_prior_with_too_few_labels(fit, labels):
    model = fit(TrainingSample([""] * len(labels), np.array(labels, int), 0.25))
    assert model.score([""]) == pytest.approx([0.25], abs=0.02)


@pytest.mark.parametrize("job", [toxicity_scores, quality_scores])
def test_jobs_handle_empty_tables(spark, tmp_path, job):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert job(spark, str(tmp_path)).collect() == []


def test_samples_are_bounded_untruncated_and_deterministic(spark):
    docs = documents(
        spark, [(n, f"{n:010}") for n in range(300)] + [(0, "x" * 9_000), (1, None)]
    )
    rows = [(n, int(n < 10)) for n in range(400)] + [
        (None, 1),
        (20, None),
        (21, 7),
        (2, 0),
    ]
    labels = spark.createDataFrame(rows, "doc_id long, toxic int")
    limits = SampleLimits(50, 1_000)
    sample = draw_sample(docs, labels, "toxic", limits)
    assert list(np.bincount(sample.labels)) == [50, 9]
    assert [int(int(text) < 10) for text in sample.texts] == list(sample.labels)
    assert (sample.weights * sample.labels).mean() == pytest.approx(10 / 300, rel=0.02)
    assert (
        draw_sample(docs.repartition(3), labels, "toxic", limits).texts == sample.texts
    )
    assert draw_sample(docs.limit(0), labels, "toxic").texts == []


@pytest.mark.parametrize(
    ("job", "label"), [(toxicity_scores, "toxic"), (quality_scores, "quality")]
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_tables, job, label, monkeypatch
):
    source = Path(sample_tables).with_name("sf0.1")
    train_ids = set()

    def draw_sample_spy(docs, labels, *args):
        train_ids.update(row.doc_id for row in labels.collect())
        return draw_sample(docs, labels, *args)

    monkeypatch.setattr("lootsmith.llm.queries.draw_sample", draw_sample_spy)
    scores = (
        job(spark, str(source))
        .toPandas()
        .merge(pd.read_parquet(source / "labels.parquet"))
    )

    assert list(scores.held_out) == [
        crc32(str(key).encode()) % 5 == 0 for key in scores.doc_id
    ]
    assert train_ids == set(scores.doc_id[~scores.held_out])
    held_out = scores[scores.held_out]
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() >= 0.9
