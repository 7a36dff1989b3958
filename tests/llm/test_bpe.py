from __future__ import annotations

import json
import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lootsmith.errors import InvalidInput
from lootsmith.llm import bpe
from lootsmith.llm.bpe_merges import MergeTable
from lootsmith.llm.queries import token_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_extra_columns

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module", params=[WORDS, BYTES])
def path(request) -> str:
    return get_tokenizer_path(request.param)


def test_encode_and_decode_match_tokenizers_library(path):
    tokenizer = bpe.BpeTokenizer(bpe.load_vocabulary(path))
    reference = Tokenizer.from_file(path)
    parts = st.text() | st.sampled_from(
        ["<|endoftext|>", "<|ENDOFTEXT|>", "'LL", " ", "\n", "́"]
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(parts).map("".join))
    def assert_matches_reference(text: str) -> None:
        expected = reference.encode(text, add_special_tokens=False).ids
        ids = tokenizer.encode([text])
        assert ids.to_pylist() == [expected]
        assert tokenizer.decode(ids).to_pylist() == [reference.decode(expected, False)]

    assert_matches_reference()


def test_encoding_matches_reference_across_basic_multilingual_plane():
    path = get_tokenizer_path(WORDS)
    code_points = (*range(0xD800), *range(0xE000, 0x10000))
    texts = [
        f"A{chr(point)}b 1{chr(point)}!\u0323{chr(point)}\u0301"
        for point in code_points
    ]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    actual = bpe.BpeTokenizer(bpe.load_vocabulary(path)).encode(texts)
    assert actual.to_pylist() == [encoding.ids for encoding in expected]


def test_scan_merge_matches_heap_merge(path):
    vocabulary = bpe.load_vocabulary(path)
    merges = MergeTable(vocabulary.merges)
    for word in ("a", "aaaaaaaaaaa", "abababababa", prose(200, 1).replace(" ", "")):
        symbols = vocabulary.byte_ids[list(word.encode())]
        steps = merges.scan(symbols, np.array([0]), np.array([len(word)]))
        assert [list(row) for _, ids in steps for row in ids] == [
            merges.by_heap(symbols.tolist())
        ]


def test_encodes_and_decodes_edge_case_documents(spark, path):
    texts = [*EDGE_CASE_TEXTS, "one", "ab" * 100_000, prose(200_000, 1)]
    docs = with_extra_columns(
        documents(spark, [(None, x) for x in texts]), "coded", "n_tokens"
    )
    vocabulary = bpe.load_vocabulary(path)
    reference = Tokenizer.from_file(path)
    rows = bpe.decode_documents(
        bpe.encode_documents(docs, vocabulary), vocabulary
    ).collect()

    assert [row.text for row in rows] == texts
    for row in rows:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.n_tokens, row.coded) == (len(row.token_ids), "coded")
        assert row.decoded == reference.decode(row.token_ids, False)
        assert path.endswith(WORDS) or row.decoded == (row.text or "")
    assert bpe.encode_documents(docs.limit(0), vocabulary).collect() == []


def test_unknown_ids_are_skipped(spark):
    ids = spark.createDataFrame(
        [([64, None, -1, 2**40, 65],), (None,)], "token_ids array<long>"
    )
    decoded = bpe.decode_documents(ids, bpe.load_vocabulary(get_tokenizer_path(BYTES)))
    assert [row.decoded for row in decoded.collect()] == ["ab", ""]


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(Path(get_tokenizer_path(BYTES)).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(json.dumps(config | {"pre_tokenizer": None}))
    with pytest.raises(InvalidInput):
        bpe.load_vocabulary(tmp_path / "other.json")


def test_token_digests_match_reference_on_sample_documents(spark, sample_tables):
    docs = pd.read_parquet(f"{sample_tables}/documents.parquet")
    reference = Tokenizer.from_file(get_tokenizer_path(WORDS))

    def compute_digests(doc_id: int, text: str) -> tuple:
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = (" ".join(map(str, ids)), reference.decode(ids, False))
        return doc_id, len(ids), *(sha256(x.encode()).hexdigest() for x in hash_inputs)

    expected = map(compute_digests, docs.doc_id, docs.text)
    assert sorted(token_digests(spark, sample_tables).collect()) == sorted(expected)
