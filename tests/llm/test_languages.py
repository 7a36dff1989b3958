"""Tests for language identification, using synthetic languages."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import pandas as pd
import pytest
import regex

from lootsmith.llm import languages
from lootsmith.llm.languages import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from lootsmith.llm.queries import document_languages
from tests.helpers import plans_for_large_tables
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_extra_columns

SYLLABLES = {
    "north": ["sk", "ar", "ön", "ve", "la"],
    "south": ["ci", "ón", "ar", "mo", "la"],
    "east": ["ши", "ко", "на", "कि", "la"],
}


def generate_text(
    language: str, word_count: int, seed: object, longest: int = 3
) -> str:
    rng = random.Random(f"{language}{seed}")
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, longest))
        for _ in range(word_count)
    )
    return ", ".join(map("".join, words)).capitalize()


TRAINING_ROWS = [
    (n, generate_text(language, 20 + 5 * index, n), language)
    for index, language in enumerate(SYLLABLES)
    for n in range(8)
]


def split_words(text: str | None) -> list[str]:
    has_letter = regex.search(r"\p{L}", text or "")
    return regex.findall(r"[\p{L}\p{M}]+", text.lower()) if has_letter else []


def features(word: str, level: int) -> list[str]:
    """Return the whole word at level 6, or its character n-grams at lower levels."""
    padded = f" {word} "
    return (
        [word]
        if level == 6
        else [padded[n : n + level] for n in range(len(padded) + 1 - level)]
    )


class ReferenceLanguageModel:
    def __init__(self, rows):
        self.counts = {level: defaultdict(Counter) for level in range(6, 0, -1)}
        for _, text, label in rows:
            for word in split_words(text) if label else []:
                for level, counts in self.counts.items():
                    counts[label].update(x for x in features(word, level) if x != " ")
        self.names = sorted(
            self.counts[6], key=lambda name: (-self.counts[6][name].total(), name)
        )

    def gain(self, word: str, language: str) -> int:
        for level, counts in self.counts.items():
            ngrams, freqs = features(word, level), counts[language]
            if any(x in vocab for vocab in counts.values() for x in ngrams):
                floor, total = (
                    0.1 / max(vocab.total() for vocab in counts.values()),
                    freqs.total(),
                )
                gains = (
                    round(1000 * math.log(freqs[x] / total / floor))
                    for x in ngrams
                    if freqs[x]
                )
                return sum(gains) // len(ngrams)
        return 0

    def judge(self, text: str | None) -> tuple[str, float]:
        if not (words := Counter(split_words(text))):
            return "und", 0.0
        scores = [
            sum(n * self.gain(x, name) for x, n in words.items()) for name in self.names
        ]
        odds = (
            math.exp((x - max(scores)) / 1000 / math.sqrt(words.total()))
            for x in scores
        )
        return self.names[scores.index(max(scores))], pytest.approx(1 / sum(odds))


@pytest.fixture(scope="module")
def model(spark):
    ignored = [(None, "unlabelled zzz", None), (1, None, "mute"), (2, "1 2 3", "mute")]
    docs = with_extra_columns(
        documents(spark, TRAINING_ROWS + ignored), "label", "word", "count"
    )
    return fit_language_model(docs, label="source")


def predict_languages(spark, model, texts) -> list[tuple]:
    docs = with_extra_columns(
        documents(spark, enumerate(texts)), "row", "key", "score", "x"
    )
    return [row[1:3] for row in sorted(identify_languages(docs, model).collect())]


@pytest.mark.parametrize("common", [0, 25, 200_000])
def test_scores_match_reference_for_any_common_word_limit(
    spark, model, monkeypatch, common
):
    monkeypatch.setattr(languages, "COMMON_WORDS", common)
    texts = [
        generate_text(name, n, "new", longest=6)
        for name in SYLLABLES
        for n in (1, 2, 3, 30)
    ]
    # Words that back off to n-grams of length 5, 4, 3, 2 and 1, and one with no known n-grams.
    texts += [
        "skönskönskön",
        "qsarskq",
        "qönvq",
        "qónq",
        "qшq",
        "qqq",
        "la",
        "ar—la",
        "́ 1",
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text('north', 20_000, 1)} {generate_text('south', 30_000, 1)}",
        "ö" * 50_000,
    ]
    with plans_for_large_tables(spark):
        assert predict_languages(spark, model, texts) == list(
            map(ReferenceLanguageModel(TRAINING_ROWS).judge, texts)
        )


def test_known_word_overrides_ngrams_and_ties_go_to_larger_language(spark):
    rows = [(1, "aaa aaaaa aaaaaa aa", "x"), (2, "aaaa b b b b", "y")]
    small_model = fit_language_model(documents(spark, rows), label="source")
    predictions = predict_languages(spark, small_model, ["aaaa", "aaaaaaaa", "語"])
    assert [name for name, _ in predictions] == ["y", "x", "y"] and predictions[2][
        1
    ] == 0.5


def test_reloaded_model_classifies_rows_with_duplicate_and_null_keys(
    spark, model, tmp_path
):
    model.save(str(tmp_path / "model"))
    loaded = LanguageModel.load(spark, str(tmp_path / "model"))
    docs = documents(
        spark, [(1, "skön"), (1, "skön"), (1, "cimo"), (None, "шико"), (None, None)]
    )
    assert loaded.languages == ("east", "south", "north")
    assert Counter(
        row[:2] for row in identify_languages(docs, loaded).collect()
    ) == Counter(
        [(1, "north"), (1, "north"), (1, "south"), (None, "east"), (None, "und")]
    )


def test_empty_tables(spark, model):
    assert predict_languages(spark, model, []) == []
    untrained = fit_language_model(documents(spark, []), label="source")
    assert predict_languages(spark, untrained, ["skön", None]) == [("und", 0.0)] * 2


def test_held_out_rows_are_predicted_without_label_leakage(
    spark, sample_tables, tmp_path
):
    docs = pd.read_parquet(f"{sample_tables}/documents.parquet").sort_values("doc_id")
    held_out = [crc32(str(key).encode()) % 5 == 0 for key in docs.doc_id]
    docs.assign(lang=docs.lang.mask(held_out, "hidden")).to_parquet(
        tmp_path / "documents.parquet"
    )

    result = document_languages(spark, str(tmp_path)).orderBy("doc_id").toPandas()

    assert list(result.held_out) == held_out and result.score.between(0, 1).all()
    assert (result.lang_pred.to_numpy() == docs.lang.to_numpy())[
        held_out
    ].mean() >= 0.95
