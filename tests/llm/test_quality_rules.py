from __future__ import annotations

import random
import re
from collections import Counter

import pandas as pd
import pytest

from lootsmith.errors import InvalidInput
from lootsmith.llm import quality_rules as rules
from lootsmith.llm.queries import quality_ledger
from tests.helpers import get_final_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_extra_columns,
    split_words,
)

# Synthetic low-quality texts, each failing exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": prose(9, 1),
    "repeated_phrases": f"{prose(6, 1)} {prose(40, 2)} {prose(6, 1)}",
    "repeated_lines": f"{prose(20, 1)}\nagain\nagain\nagain\nagain",
    "symbols": prose(20, 1).replace(" ", "# "),
    "short_words": " ".join("abcdefghijkl"),
    "long_words": " ".join(prose(6, n).replace(" ", "") for n in range(12)),
    "few_letters": " ".join(map(str, range(100, 120))),
    "shouting": prose(20, 1).upper(),
    "bullet_list": "\n".join(f" - {prose(8, n)}" for n in range(4)),
    "teasers": f"{prose(8, 1)}... \n{prose(8, 2)}…\n{prose(8, 3)}\n{prose(8, 4)}",
}


def measured_by_hand(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab😀#  \n\r", k=rng.randint(0, 90))) for _ in range(200)
    ]
    texts += [" ".join(rng.choices("abc", k=n)) for n in range(60)]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "a " * 6,
        "a " * 50_000,
        f"{prose(50_000, 1)} {prose(9, 1)}",
    ]
    docs = with_extra_columns(
        documents(spark, [(None, x) for x in texts]), "n_words", "row"
    )
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert rules.evaluate_rules(docs).select(metrics).collect() == list(
        map(measured_by_hand, texts)
    )


def test_each_rule_sets_its_own_bit_and_policies_filter_by_their_rules(spark):
    boundary_text = f"{prose(5, 1)} {prose(40, 2)} {prose(5, 1)}"
    rows = [
        (None, text, name)
        for name, text in {**LOW_QUALITY_TEXTS, "clean": boundary_text}.items()
    ]
    docs = with_extra_columns(documents(spark, rows), "failed_rules")
    bitmasks = dict(
        rules.evaluate_rules(docs).select("source", "failed_rules").collect()
    )
    assert bitmasks == {name: 1 << bit for bit, name in enumerate(rules.RULES)} | {
        "clean": 0
    }
    for policy in rules.POLICIES:
        filtered = rules.filter_by_rules(docs, policy)
        assert filtered.collect() == [
            row for row in docs.collect() if row.source not in policy.rules
        ]
    assert not re.search("Exchange|Python", get_final_plan(filtered))


def test_ablations_count_data_recovered_by_dropping_a_rule(spark):
    rows = [(0, 50), (1, 3), (1, 4), (3, 9), (2 | 8, 70)]
    rule_results = spark.createDataFrame(rows, "failed_rules long, n_words long")
    report = {
        row[:2]: row[2:] for row in rules.compute_rule_ablations(rule_results).collect()
    }
    assert report[1, "too_short"] == (3, 2, 7, 1)
    assert report[1, "repeated_phrases"] == (2, 1, 70, 2)
    assert report[2, "repeated_phrases"] == (2, 0, 0, 2)
    assert report[2, "symbols"] == (1, 0, 0, 2 | 8)
    assert report[3, "shouting"] == (0, 0, 0, None)


def test_handles_empty_input_and_rejects_unknown_rules(spark):
    assert (
        rules.compute_rule_ablations(
            rules.evaluate_rules(documents(spark, []))
        ).collect()
        == []
    )
    with pytest.raises(InvalidInput):
        rules.QualityPolicy(4, ("too_dull",))


def test_sample_filtering_matches_quality_labels(spark, sample_tables):
    labels = pd.read_parquet(f"{sample_tables}/labels.parquet")
    result = quality_ledger(spark, sample_tables).toPandas().merge(labels)
    assert not result.kept[result.base_failed | (result.quality == 0)].any()
    assert result.kept[~result.base_failed & (result.quality == 1)].all()
