"""A bag-of-subwords toxicity classifier, based on Joulin et al., "Bag of Tricks" (2017).

Each text is represented by its words and their character n-grams, hashed into buckets with one
embedding each. The embeddings are averaged and fed to a linear softmax layer, and both are trained
jointly. A misspelled insult shares most n-grams, and so most embeddings, with the usual spelling.

Mean pooling would dilute a few insults in a long text, so the model uses attention pooling: each
word's weight grows with its vector's projection onto a jointly trained attention vector. Weights
are never zero, and every subword contributes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lootsmith.llm.training import (
    TrainingSample,
    Weights,
    read_arrays,
    with_predictions,
    write_arrays,
)

_BUCKET_BITS = 19
_SHORTEST, _LONGEST = 3, 6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Split on ASCII, Latin-1, general and East Asian punctuation, and after every 64 word characters.
_WORD_RE = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\xBF\u2000-\u206F\u3000-\u303F]{1,64}")
_WORDS_PER_BATCH = 8_192
_BATCH_TEXTS, _LEAST_BATCHES = 64, 32
_DROPOUT = 0.25
# Every text is padded with zero-vector tokens; training randomizes the count, up to a million.
_FILLER, _MOST_FILLER = 30.0, 1e6
# AdaGrad (learning rate, epsilon) per parameter. Gradients below epsilon give smaller steps.
_OPTIMIZER_PARAMS = {
    "embeddings": (0.3, 1e-7),
    "attention": (0.1, 0.01),
    "output": (0.1, 0.01),
    "bias": (0.1, 1.0),
}


def hash_subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash words and their character n-grams, returning the bucket and word index of each."""
    code_points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
    is_word_char = code_points != ord(" ")
    codes = code_points.astype(np.uint64)
    char_word_ids = np.cumsum(~is_word_char, dtype=np.int32) - 1
    hashes = (codes[:-1] * _HASH_MULTIPLIER + codes[1:]) * _HASH_MULTIPLIER
    is_valid = np.ones(len(codes) - 1, bool)
    subword_hashes, word_ids = [], []
    for length in range(_SHORTEST, _LONGEST + 1):
        hashes = (
            (hashes[:-1] >> np.uint64(7)) + codes[length - 1 :]
        ) * _HASH_MULTIPLIER
        is_valid = is_valid[:-1] & is_word_char[length - 2 : -1]
        subword_hashes.append(hashes[is_valid])
        word_ids.append(char_word_ids[: len(is_valid)][is_valid])
    # A word has one trigram per character, so the sum of their hashes serves as the word's hash.
    subword_hashes.append(
        np.add.reduceat(
            subword_hashes[0], word_ids[0].searchsorted(np.arange(len(words)))
        )
        * _HASH_MULTIPLIER
    )
    word_ids.append(np.arange(len(words), dtype=np.int32))
    buckets = np.concatenate(subword_hashes) >> np.uint64(64 - _BUCKET_BITS)
    return buckets.view(np.int64), np.concatenate(word_ids).astype(np.int64)


def _tokens(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the vocabulary of ``texts``, plus each token's vocabulary index and text index."""
    tokens = pa.array(
        [_WORD_RE.findall(text.lower()) for text in texts], pa.list_(pa.string())
    )
    encoded = tokens.values.dictionary_encode()
    text_ids = tokens.value_parent_indices().to_numpy()
    return (
        encoded.dictionary.to_pylist(),
        encoded.indices.to_numpy().astype(np.int64),
        text_ids,
    )


def _sum_by_group(
    group_ids: np.ndarray, rows: Iterable[np.ndarray], num_groups: int
) -> np.ndarray:
    """Sum the values in each row by group ID."""
    return np.array([np.bincount(group_ids, row, num_groups) for row in rows], float)


def _attention_weights(
    logits: np.ndarray, text_ids: np.ndarray, pad_counts: np.ndarray
) -> np.ndarray:
    """Compute a softmax over each text's tokens, including ``pad_counts`` zero-vector tokens."""
    max_logits = np.zeros(len(pad_counts))
    np.maximum.at(max_logits, text_ids, logits)
    weights = np.exp(logits - max_logits[text_ids])
    return (
        weights
        / (
            np.bincount(text_ids, weights, len(pad_counts))
            + pad_counts * np.exp(-max_logits)
        )[text_ids]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class ToxicityModel:
    """Model weights: ``embeddings`` (a column per bucket), ``attention``, ``output``, ``bias``."""

    weights: Weights

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later corpora can be scored consistently."""
        write_arrays(spark, self.weights, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a saved model from ``path``."""
        return cls(read_arrays(spark, path))

    def _word_vectors(self, words: list[str]) -> np.ndarray:
        buckets, word_ids = hash_subwords(words)
        sums = _sum_by_group(
            word_ids, (row[buckets] for row in self.weights["embeddings"]), len(words)
        )
        return sums / np.bincount(word_ids, minlength=len(words))

    def score(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        vocab, token_ids, text_ids = _tokens(texts)
        starts = range(0, len(vocab) + 1, _WORDS_PER_BATCH)
        vectors = np.hstack(
            [self._word_vectors(vocab[i : i + _WORDS_PER_BATCH]) for i in starts]
        )
        # Avoid matrix products: their rounding would make a text's score depend on the batch size.
        attn_logits = sum(map(np.multiply, self.weights["attention"], vectors))
        attn_weights = _attention_weights(
            attn_logits[token_ids], text_ids, np.full(len(texts), _FILLER)
        )
        hidden = _sum_by_group(
            text_ids, (row[token_ids] * attn_weights for row in vectors), len(texts)
        )
        logits = sum(map(np.outer, self.weights["output"], hidden))
        return _softmax(logits + self.weights["bias"][:, None])[1]


def gradients(
    weights: Weights,
    texts: list[str],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    rng: np.random.Generator | None = None,
) -> Weights:
    """Compute the gradients of the summed, weighted cross-entropy loss.

    If ``rng`` is given, apply subword dropout to simulate misspellings, and add random padding so
    that the model learns to detect a word in a text of any length.
    """
    vocab, token_ids, text_ids = _tokens(texts)
    (buckets, word_ids), pad_counts = hash_subwords(vocab), np.full(len(texts), _FILLER)
    subword_counts = np.bincount(word_ids, minlength=len(vocab))
    if rng:
        keep_mask = rng.random(len(buckets), np.float32) >= _DROPOUT
        buckets, word_ids = buckets[keep_mask], word_ids[keep_mask]
        subword_counts = subword_counts * (1 - _DROPOUT)
        pad_counts *= (_MOST_FILLER / _FILLER) ** rng.random(len(texts))
    vectors = (
        _sum_by_group(
            word_ids, (row[buckets] for row in weights["embeddings"]), len(vocab)
        )
        / subword_counts
    )
    token_vectors = vectors[:, token_ids]
    attn_weights = _attention_weights(
        weights["attention"] @ token_vectors, text_ids, pad_counts
    )
    hidden = _sum_by_group(text_ids, token_vectors * attn_weights, len(texts))
    probabilities = _softmax(weights["output"].T @ hidden + weights["bias"][:, None])

    grad_logits = (probabilities - np.eye(2)[:, labels]) * sample_weights
    grad_tokens = (weights["output"] @ grad_logits)[:, text_ids] * attn_weights
    grad_attn_logits = (grad_tokens * (token_vectors - hidden[:, text_ids])).sum(axis=0)
    grad_tokens += np.outer(weights["attention"], grad_attn_logits)
    grad_words = _sum_by_group(token_ids, grad_tokens, len(vocab)) / subword_counts
    return {
        "embeddings": _sum_by_group(
            buckets, (row[word_ids] for row in grad_words), 1 << _BUCKET_BITS
        ),
        "attention": token_vectors @ grad_attn_logits,
        "output": hidden @ grad_logits.T,
        "bias": grad_logits.sum(axis=1),
    }


def fit_toxicity(
    sample: TrainingSample, dimensions: int = 4, epochs: int = 4, seed: int = 0
) -> ToxicityModel:
    """Jointly train the embeddings, attention and softmax layer on ``sample`` with AdaGrad.

    With small batches, a subword's total update scales roughly with the square root of the number
    of texts that agree on it, so rare insults are learned faster than common words or spurious
    correlations. Unless the sample contains both classes, the model predicts the toxic class prior
    for every text.
    """
    rng = np.random.default_rng(seed)
    # Initialize attention along the toxic output direction: one insult makes a text toxic, but no
    # single word makes it non-toxic.
    direction = rng.choice([-1, 1], dimensions) / dimensions**0.5
    weights = {
        "embeddings": np.zeros((dimensions, 1 << _BUCKET_BITS), np.float32),
        "attention": direction + rng.normal(0, 0.1, dimensions),
        "output": np.outer(direction, [-0.5, 0.5])
        + rng.normal(0, 0.1, (dimensions, 2)),
        "bias": np.log([1 - sample.prior, sample.prior]),
    }
    if len(set(sample.labels)) < 2:
        return ToxicityModel(weights)
    squared_grad_sums = {name: np.zeros_like(value) for name, value in weights.items()}
    num_texts = len(sample.texts)
    sample_weights = sample.weights
    num_batches = min(max(num_texts // _BATCH_TEXTS, _LEAST_BATCHES), num_texts // 2)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(num_texts), num_batches):
            texts = [sample.texts[i] for i in batch]
            grads = gradients(
                weights, texts, sample.labels[batch], sample_weights[batch], rng
            )
            for name, values in weights.items():
                (rate, eps), gradient = _OPTIMIZER_PARAMS[name], grads[name].astype(
                    values.dtype
                )
                squared_grad_sums[name] += gradient**2
                values -= rate * gradient / (np.sqrt(squared_grad_sums[name]) + eps)
    return ToxicityModel(weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, *, text: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` and a ``predicted`` label (1 if ``score >= threshold``, else 0).

    Texts are never truncated. Null or empty texts are scored from the softmax bias alone. Rows are
    scored independently, so duplicates get the same score and empty input gives empty output. The
    new columns overwrite any with the same name, and only the ``text`` column is read.
    """
    return with_predictions(docs, model.score, threshold, text)
