"""Text quality classification with a small byte-level convolutional network.

Each text is split into overlapping chunks. A chunk is encoded by a convolution over its byte
embeddings, max pooling and a dense layer. The chunk features are then mean- and max-pooled to
predict one probability, so the score reflects both the overall quality of a long document and any
single low-quality passage. The model needs no tokenizer and is language-agnostic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession

from lootsmith.llm.training import (
    TrainingSample,
    Weights,
    optimize_with_adam,
    read_arrays,
    with_predictions,
    write_arrays,
)

CHUNK, OVERLAP = 128, 8
_WIDTH = 5
_EMBEDDING = 6
_FILTERS = 24
_HIDDEN = 16
_PAD_BYTE = 0xFF  # This byte never occurs in UTF-8.
_CHUNKS_PER_BATCH = 32


def chunk_text(text: str) -> np.ndarray:
    """Split ``text`` into overlapping rows of ``CHUNK`` bytes. The last is end-aligned or padded."""
    data = np.frombuffer(text.encode().ljust(CHUNK, bytes([_PAD_BYTE])), np.uint8)
    starts = np.arange(0, len(data) - OVERLAP, CHUNK - OVERLAP).clip(
        max=len(data) - CHUNK
    )
    return sliding_window_view(data, CHUNK)[starts]


def _embed_windows(chunks: np.ndarray, weights: Weights) -> np.ndarray:
    """Return sliding windows of byte embeddings with shape ``(chunk, position, input)``."""
    embedded = weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
    return sliding_window_view(embedded, _WIDTH * _EMBEDDING, axis=1)[:, ::_EMBEDDING]


def _convolve(chunks: np.ndarray, weights: Weights) -> np.ndarray:
    """Return the filter activations with shape ``(position, chunk, filter)``."""
    return _embed_windows(chunks, weights).transpose(1, 0, 2) @ weights["filters"]


def _encode_pooled(pooled: np.ndarray, weights: Weights) -> np.ndarray:
    return np.maximum(pooled @ weights["dense"] + weights["dense_bias"], 0)


def _encode_chunks_independently(chunks: np.ndarray, weights: Weights) -> np.ndarray:
    """Encode each chunk with separate matrix products, so results do not depend on batching.

    On some processors, the rounding of a row in a product depends on its position in the matrix.
    """
    windows = np.ascontiguousarray(_embed_windows(chunks, weights))
    activations = np.empty((windows.shape[1], len(chunks), _FILTERS), windows.dtype)
    np.matmul(windows, weights["filters"], out=activations.transpose(1, 0, 2))
    return _encode_pooled(activations.max(axis=0)[:, None], weights)[:, 0]


def _pool_chunk_features(
    chunk_features: np.ndarray, chunk_counts: np.ndarray
) -> np.ndarray:
    starts = np.cumsum(chunk_counts) - chunk_counts
    means = (
        np.add.reduceat(chunk_features, starts, dtype=np.float64)
        / chunk_counts[:, None]
    )
    return np.hstack([means, np.maximum.reduceat(chunk_features, starts)])


def _predict_probability(doc_features: np.ndarray, weights: Weights) -> np.ndarray:
    return np.exp(
        -np.logaddexp(
            0, -((doc_features * weights["output"]).sum(axis=1) + weights["bias"])
        )
    )


def compute_gradients(
    weights: Weights,
    chunked_texts: list[np.ndarray],
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> Weights:
    """Compute the gradients of the weighted mean cross-entropy loss over ``chunked_texts``."""
    chunks = np.concatenate(chunked_texts)
    chunk_counts = np.array([len(text) for text in chunked_texts])
    activations = _convolve(chunks, weights)
    pooled = activations.max(axis=0)
    chunk_features = _encode_pooled(pooled, weights)
    doc_features = _pool_chunk_features(chunk_features, chunk_counts)
    grad_logits = (
        (_predict_probability(doc_features, weights) - labels)
        * sample_weights
        / len(labels)
    )

    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    is_max = chunk_features == doc_features[doc_indices, _HIDDEN:]
    n_maxima = np.add.reduceat(
        is_max, np.cumsum(chunk_counts) - chunk_counts, dtype=np.int64
    )
    grad_mean, grad_max = np.hsplit(grad_logits[:, None] * weights["output"], 2)
    grad_chunk = (grad_mean / chunk_counts[:, None])[doc_indices] + (
        grad_max / n_maxima
    )[doc_indices] * is_max
    grad_chunk *= chunk_features > 0
    grad_pooled = grad_chunk @ weights["dense"].T

    positions = np.arange(len(activations), dtype=np.uint8)[:, None, None]
    argmax_positions = ((activations == pooled) * positions).max(axis=0)
    window_bytes = chunks[
        np.arange(len(chunks))[:, None, None],
        argmax_positions[..., None] + np.arange(_WIDTH),
    ]
    bin_indices = (
        np.arange(_FILTERS * _WIDTH).reshape(_FILTERS, _WIDTH) * 256 + window_bytes
    )
    grad_byte = np.bincount(
        bin_indices.ravel(), grad_pooled.repeat(_WIDTH), _FILTERS * _WIDTH * 256
    )
    grad_byte = grad_byte.reshape(_FILTERS * _WIDTH, 256)
    return {
        "embedding": grad_byte.T @ weights["filters"].T.reshape(-1, _EMBEDDING),
        "filters": (grad_byte @ weights["embedding"]).reshape(_FILTERS, -1).T,
        "dense": pooled.T @ grad_chunk,
        "dense_bias": grad_chunk.sum(axis=0),
        "output": doc_features.T @ grad_logits,
        "bias": grad_logits.sum(keepdims=True),
    }


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier with about 3,000 parameters."""

    weights: Weights

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so later corpora can be scored consistently."""
        write_arrays(spark, self.weights, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load the model saved at ``path``."""
        return cls(read_arrays(spark, path))

    def score(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is high quality. ``texts`` must not be empty."""
        chunked_texts = [chunk_text(text) for text in texts]
        chunk_counts = np.array([len(chunks) for chunks in chunked_texts])
        batch_size = _CHUNKS_PER_BATCH
        batches = np.split(
            np.concatenate(chunked_texts),
            range(batch_size, chunk_counts.sum(), batch_size),
        )
        chunk_features = np.concatenate(
            [_encode_chunks_independently(batch, self.weights) for batch in batches]
        )
        return _predict_probability(
            _pool_chunk_features(chunk_features, chunk_counts), self.weights
        )


def fit_quality(
    sample: TrainingSample, steps: int = 1_500, batch: int = 16, seed: int = 0
) -> QualityModel:
    """Train the network on ``steps`` class-balanced batches of whole texts.

    Every second low-quality text is augmented with up to as many chunks from a high-quality one, so
    the model learns to reject texts that are only partly clean. If the sample lacks either class,
    the model predicts the positive class prior for every text.
    """
    rng = np.random.default_rng(seed)
    initial_weights = {
        "embedding": rng.normal(0, 0.3, (256, _EMBEDDING)),
        "filters": rng.normal(
            0, (_WIDTH * _EMBEDDING) ** -0.5, (_WIDTH * _EMBEDDING, _FILTERS)
        ),
        "dense": rng.normal(0, 0.1, (_FILTERS, _HIDDEN)),
        "dense_bias": np.full(_HIDDEN, 0.1),
        "output": np.zeros(2 * _HIDDEN),
        "bias": np.log([sample.prior / (1 - sample.prior)]),
    }
    weights = {
        name: value.astype(np.float32) for name, value in initial_weights.items()
    }
    rows_by_label = [np.flatnonzero(sample.labels == label) for label in (0, 1)]
    if not all(map(len, rows_by_label)):
        return QualityModel(weights)
    chunked_texts = [chunk_text(text) for text in sample.texts]
    n_per_class = max(batch // 2, 1)
    labels = np.repeat([0, 1], n_per_class)
    sample_weights = 2 * np.array([1 - sample.prior, sample.prior])[labels]

    def compute_batch_gradients(weights: Weights) -> Weights:
        negatives, positives = (
            [chunked_texts[row] for row in rng.choice(rows, n_per_class)]
            for rows in rows_by_label
        )
        negatives[::2] = [
            np.vstack([neg, pos[: len(neg)]])
            for neg, pos in zip(negatives[::2], positives)
        ]
        return compute_gradients(weights, negatives + positives, labels, sample_weights)

    return QualityModel(
        optimize_with_adam(weights, compute_batch_gradients, steps, rate=0.02)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3, *, text: str = "text"
) -> DataFrame:
    """Add a ``score`` for each full text, and ``predicted``, which is 1 if ``score >= threshold``.

    A null or empty text is scored as one chunk of padding. Long texts are processed in batches of
    chunks. Rows are scored independently, so duplicates get the same score and empty input gives
    empty output. The new columns overwrite any with the same name; only ``text`` is read.
    """
    return with_predictions(docs, model.score, threshold, text)
