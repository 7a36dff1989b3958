from __future__ import annotations

import random
from collections import Counter

import pytest

from lootsmith.llm import boilerplate
from lootsmith.llm.boilerplate import drop_boilerplate_lines, extract_host
from tests.helpers import get_final_plan, plans_for_large_tables
from tests.llm.corpus import documents, prose, with_extra_columns


@pytest.fixture(params=["inlined", "joined"])
def either_path(request, spark, monkeypatch):
    if request.param == "inlined":
        yield
        return
    monkeypatch.setattr(boilerplate, "INLINE_LINES", 0)
    with plans_for_large_tables(spark):
        yield


def test_drops_frequent_lines_per_host(spark, either_path):
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    cases = [
        ((1, "menu\nfirst\n\n menu\r\nhalf", "a"), "first\n\nhalf"),
        ((2, "half\nmenu", "a"), "half"),
        ((3, "menu", "a"), ""),
        ((4, None, "a"), None),
        ((5, "menu\nmenu\nmenu", "b"), "menu\nmenu\nmenu"),
        ((6, "", "b"), ""),
        ((7, "alone", "c"), "alone"),
        ((8, "twice\nfooter", None), "twice"),
        ((8, "twice\nfooter", None), "twice"),
        ((None, "footer\n\n", None), "\n"),
        ((9, f"{long_text}\nfooter", None), long_text),
    ]
    docs = with_extra_columns(
        documents(spark, [row for row, _ in cases]), "row", "n_lines", "page"
    )
    result = drop_boilerplate_lines(docs, ratio=0.5)
    rows = result.collect()

    assert result.columns == [*docs.columns, "n_dropped_lines"]
    assert sorted(repr(row[:2]) for row in rows) == sorted(
        repr((r[0], text)) for r, text in cases
    )
    assert {(row.row, row.page) for row in rows} == {("row", "page")}
    counts = {row.doc_id: (row.n_lines, row.n_dropped_lines) for row in rows}
    assert (counts[1], counts[4], counts[9]) == ((5, 2), (0, 0), (30_001, 1))


def test_ratio_threshold_is_independent_of_host_size(spark, either_path):
    drop_cases = [
        (2, 2),
        (2, 3),
        (4, 4),
        (4, 7),
        (2, 5),
        (4, 10),
        (8, 20),
        (2, 50),
        (20, 500),
    ]
    keep_cases = [(1, 1), (1, 2), (2, 100), (4, 200), (10, 500)]
    rows, expected = [], []
    for footers, pages in drop_cases + keep_cases:
        for page in range(pages):
            text = f"page {page}\nfooter" if page < footers else f"page {page}"
            expected.append(
                (len(rows), f"page {page}" if (footers, pages) in drop_cases else text)
            )
            rows.append((len(rows), text, f"{footers} of {pages}"))
    cleaned = drop_boilerplate_lines(documents(spark, rows))
    assert sorted(cleaned.select("doc_id", "text").collect()) == expected


def test_matches_reference_on_random_hosts(spark, either_path):
    rng = random.Random(2)
    hosts = [f"host {int(rng.paretovariate(0.7))}" for _ in range(1_500)]
    pages = [[f"line {int(rng.paretovariate(0.4))}" for _ in range(6)] for _ in hosts]
    sizes = Counter(hosts)
    doc_freq = Counter(
        (host, line) for host, page in zip(hosts, pages) for line in set(page)
    )
    dropped = {
        key
        for key, count in doc_freq.items()
        if count > 1 and count / sizes[key[0]] > 0.02
    }
    expected = [
        [x for x in page if (host, x) not in dropped]
        for host, page in zip(hosts, pages)
    ]
    docs = documents(spark, zip(range(len(pages)), map("\n".join, pages), hosts))
    cleaned = sorted(drop_boilerplate_lines(docs).collect())
    assert [row.text for row in cleaned] == list(map("\n".join, expected))


def test_copy_share_preserves_duplicate_articles_and_drops_footer(spark, either_path):
    bodies = [prose(80, min(n, 95)) for n in range(100)]
    docs = documents(
        spark, [(n, f"{body}\nfooter", "a") for n, body in enumerate(bodies)]
    )
    cleaned = sorted(drop_boilerplate_lines(docs, copy_share=0.8).collect())
    assert [row.text for row in cleaned] == bodies


def test_small_boilerplate_set_avoids_text_shuffle(spark):
    docs = documents(spark, [(n, f"menu\n{n}", "a") for n in range(10)])
    assert "Exchange" not in get_final_plan(drop_boilerplate_lines(docs))


def test_handles_empty_input(spark):
    assert drop_boilerplate_lines(documents(spark, [])).collect() == []


def test_extracts_host_from_url(spark):
    urls = documents(
        spark, enumerate(["https://WWW.Example.org/a?b#c", "not a url", None])
    )
    assert [row[0] for row in urls.select(extract_host("text")).collect()] == [
        "example.org",
        None,
        None,
    ]
