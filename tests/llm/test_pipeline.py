from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lootsmith.llm import queries
from lootsmith.llm.bpe import BpeTokenizer
from lootsmith.plain_sql import get_plain_sql
from lootsmith.session import write_scratch
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    extra_copy_draw,
    prose,
    with_extra_columns,
    split_words,
)


@pytest.mark.parametrize(
    "job", [queries.documents_without_boilerplate, queries.near_duplicate_documents]
)
def test_exact_jobs_match_plain_sql(spark, sample_tables, job):
    assert_same_rows(
        job(spark, sample_tables), run_sql(sample_tables, get_plain_sql(job))
    )


def test_tokenized_output_reflects_every_stage(spark, tmp_path):
    bodies = {n: prose(100, n) for n in range(14)}
    rows = [
        (n, f"{body}\nAll rights reserved.", "b") for n, body in bodies.items() if n > 1
    ]
    rows += [(0, bodies[0], "a"), (1, bodies[1], "a"), (20, f"{bodies[0]} more", "a")]
    rows += [(21, "too short", "a"), (22, None, "a")]
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert sorted(row.doc_id for row in result if row.source == "a") == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    # Source b's target is 800 of its 1,200 words, so each document is sampled with probability 2/3.
    sampled_ids = [n for n in range(2, 14) if extra_copy_draw(n, bodies[n]) < 2 / 3]
    assert sorted(row.doc_id for row in result if row.source == "b") == sampled_ids
    texts = [bodies[row.doc_id] for row in result]
    expected = BpeTokenizer(queries.load_word_vocabulary()).encode(texts).to_pylist()
    assert [row.token_ids for row in result] == expected
    assert [row.n_chars for row in result] == list(map(len, texts))


def test_dedup_stages_keep_one_copy_and_drop_emptied_rows(spark):
    footer = prose(12, "footer")
    rows = [(n, f"{prose(80, min(n, 95))}\n{footer}", "a") for n in range(100)]
    docs = documents(spark, [*rows, (100, footer, "a")])
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = write_scratch(stage(spark, docs, ""))
    assert sorted(docs.collect()) == [(n, prose(80, n), "a") for n in range(96)]


def expected_mix_ids(rows: list[tuple]) -> list[int | None]:
    """Return the IDs expected from mixing source ``a`` (weight 5) with rows that have no source."""
    sizes, ids = Counter(), []
    for _, text, *source in rows:
        sizes[bool(source)] += len(split_words(text))
    for doc_id, text, *source in rows:
        base_copies, fraction = divmod(
            (5 if source else 2) / 7 * sizes.total() / sizes[bool(source)], 1
        )
        ids += [doc_id] * int(base_copies + (extra_copy_draw(doc_id, text) < fraction))
    return ids


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_preserves_columns(spark, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(20_000, 1), "a"),
        *[(9, prose(9_000, 2))] * 2,
    ]
    colliding_cols = [
        "row",
        "node",
        "kept",
        "n_words",
        "n_lines",
        "size",
        "copies",
        "odd.name",
    ]
    docs = with_extra_columns(documents(spark, rows), *colliding_cols)
    result = write_scratch(stage(spark, docs, ""))
    assert {
        tuple(row[name] for name in colliding_cols) for row in result.collect()
    } == {tuple(colliding_cols)}
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes
    expected = {
        "quality_rules": [None, 9, 9],
        "line_dedup": [3, 4, 5, 6, None, 9, 9],
        "minhash_near_dedup": [*range(7), None, 9],
        "source_mixing": expected_mix_ids(rows),
        "bpe_encoding": [*range(7), None, 9, 9],
    }
    assert Counter(row.doc_id for row in result.collect()) == Counter(expected[name])


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_invalid_utf8_bytes_become_replacement_characters(spark, tmp_path):
    body = prose(100, 1)
    docs = documents(spark, [(1, body), (2, f"{body} more")])
    # Simulate corruption by prepending an invalid UTF-8 byte.
    corrupt_docs = docs.withColumn("text", F.expr("concat(string(X'FF20'), text)"))
    corrupt_docs.write.parquet(str(tmp_path / "documents.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "token_ids")

    [expected] = (
        BpeTokenizer(queries.load_word_vocabulary())
        .encode([f"\ufffd {body}"])
        .to_pylist()
    )
    assert result.collect() == [(1, expected)]
