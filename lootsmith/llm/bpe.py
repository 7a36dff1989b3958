"""Byte-pair encoding and decoding using the vocabulary from a ``tokenizer.json`` file.

Each task encodes its own rows, so there is no shuffle. Within each megabyte of text, words are
deduplicated and merged once, using contiguous rank arrays. The ``tokenizers`` package is only used
to normalize and pre-tokenize texts that Python's own Unicode tables might split differently.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lootsmith.errors import InvalidInput
from lootsmith.llm.bpe_merges import MAX_SHORT_WORD_LENGTH, MergeTable
from lootsmith.llm.joins import unpack_row, pack_row
from lootsmith.llm.tasks import map_texts

_SPECIAL_TOKEN_MARKER = (
    b"\xff"  # Prefix for special tokens; this byte never occurs in UTF-8.
)
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Normalizer and pre-tokenizer config for a lowercasing word tokenizer.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Latin, Greek, Cyrillic, punctuation, kana and common Han are stable in recent Unicode versions.
_VERSION_DEPENDENT_CHAR_RE = re.compile(
    r"[^\x00-\u052f\u2000-\u206f\u3040-\u30ff\u4e00-\u9fa5]"
)


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable, else the next unused one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]


def _get_pretokenizers(file: dict) -> list[dict]:
    pretokenizer = file["pre_tokenizer"] or {}
    return pretokenizer.get("pretokenizers", [pretokenizer])


def _is_supported_tokenizer(file: dict) -> bool:
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        file["model"]["type"] == "BPE"
        and _get_pretokenizers(file)[-1].get("type") == "ByteLevel"
        and (file["decoder"] is None or file["decoder"]["type"] == "ByteLevel")
        and not any(file["model"].get(option) for option in model_options)
        and not any(
            token[option] for token in file["added_tokens"] for option in token_options
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's tokens and merges. Its size depends on the tokenizer file, not the corpus."""

    tokens: list[str | None]
    special_ids: dict[str, int]
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    merges: np.ndarray
    preparation: str
    lowers_words: bool
    decodes_bytes: bool


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a ``tokenizer.json`` file, which only needs to exist on the submitting machine."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_supported_tokenizer(config):
        raise InvalidInput(f"{path} is not a plain BPE tokenizer on bytes")
    model = config["model"]
    pretokenizers = _get_pretokenizers(config)
    vocab = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_token = {token_id: token for token, token_id in (vocab | special_ids).items()}
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    empty_vocab_config = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    return Vocabulary(
        tokens=[id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
        special_ids=special_ids,
        byte_ids=np.int32([vocab[char] for char in _build_byte_alphabet()]),
        last_byte_ids=np.int32(
            [vocab[char + word_suffix] for char in _build_byte_alphabet()]
        ),
        merges=np.int32(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        ).reshape(-1, 3),
        preparation=json.dumps(config | empty_vocab_config),
        lowers_words=pretokenizers[0] == _WORD_PRETOKENIZER
        and (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS,
        decodes_bytes=config["decoder"] is not None,
    )


class BpeTokenizer:
    """Per-task BPE encoder and decoder."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokens = pa.array(vocabulary.tokens, pa.string())
        self._bytes = {
            ord(char): byte for byte, char in enumerate(_build_byte_alphabet())
        }
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        preprocessor = Tokenizer.from_str(vocabulary.preparation)
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._find_words = regex.compile(_WORD_PRETOKENIZER["pattern"]["Regex"]).findall
        self._merges = MergeTable(vocabulary.merges)

    def _bytes_of(self, byte_level_text: str) -> bytes:
        return byte_level_text.translate(self._bytes).encode("latin-1")

    def _words_of(self, text: str) -> list[str | bytes]:
        if self._vocabulary.lowers_words and not _VERSION_DEPENDENT_CHAR_RE.search(
            text
        ):
            # Tokenizers lowercase one character at a time, so sigma never takes its final form.
            normalized = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            return self._find_words(normalized, concurrent=False)
        return [self._bytes_of(word) for word, _ in self._split(self._normalize(text))]

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        vocabulary = self._vocabulary
        lengths = pc.binary_length(words).to_numpy()
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(words.buffers()[2], np.uint8)
        symbols = vocabulary.byte_ids[data]
        last_indices = starts + lengths - 1
        symbols[last_indices] = vocabulary.last_byte_ids[data[last_indices]]
        is_special = data[starts] == ord(_SPECIAL_TOKEN_MARKER)
        is_short = (lengths <= MAX_SHORT_WORD_LENGTH) & ~is_special
        merged = [*self._merges.scan(symbols, starts, lengths * is_short)]
        for i in np.flatnonzero(~is_short):
            if is_special[i]:
                ids = [vocabulary.special_ids[words[i].as_py()[1:].decode()]]
            else:
                ids = self._merges.by_heap(
                    symbols[starts[i] : last_indices[i] + 1].tolist()
                )
            merged.append((np.array([i]), np.int32([ids])))
        counts = np.zeros(len(words) + 1, np.int32)
        for word_indices, ids in merged:
            counts[word_indices + 1] = ids.shape[1]
        offsets = np.cumsum(counts, dtype=np.int32)
        flat_ids = np.empty(counts.sum(), np.int32)
        for word_indices, ids in merged:
            flat_ids[offsets[word_indices, None] + np.arange(ids.shape[1])] = ids
        return pa.ListArray.from_arrays(offsets, flat_ids)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks = [pa.array([], pa.binary())]
        chunk_offsets = [0]
        for text in texts:
            for i, segment in enumerate(self._special.split(text)):
                words = (
                    [_SPECIAL_TOKEN_MARKER + segment.encode()]
                    if i % 2
                    else self._words_of(segment)
                )
                chunks.append(pa.array(words, pa.binary()))
            chunk_offsets.append(len(chunks) - 1)
        words = pa.concat_arrays(chunks).dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        word_offsets = np.cumsum([len(chunk) for chunk in chunks])[chunk_offsets]
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets), ids_by_word.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = np.cumsum(np.append(0, ids.value_lengths().fill_null(0)))
        valid_offsets = np.cumsum(np.append(0, tokens.is_valid()), dtype=np.int32)
        token_lists = pa.ListArray.from_arrays(
            valid_offsets[offsets], tokens.drop_null()
        )
        if not self._vocabulary.decodes_bytes:
            return pc.binary_join(token_lists, " ")
        byte_level_texts = pc.binary_join(token_lists, "").to_pylist()
        return pa.array(
            [self._bytes_of(x).decode(errors="replace") for x in byte_level_texts],
            pa.string(),
        )


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each text without truncation, adding ``token_ids`` and ``n_tokens`` columns.

    Special tokens are not inserted, but those already in the text are mapped to their ids. If
    ``decoded`` is true, the ``decode_documents`` output column is added in the same pass. Null text
    is treated as empty and has no tokens. Rows are encoded independently, so duplicates get the
    same tokens and empty input produces empty output. The new columns overwrite any of the same
    name, and all others pass through.
    """
    result_type = pa.struct(
        {"token_ids": _TOKEN_IDS_TYPE} | ({"decoded": pa.string()} if decoded else {})
    )

    def make_encoder() -> Callable[[list[str]], pa.Array]:
        tokenizer = BpeTokenizer(vocabulary)

        def encode_batch(texts: list[str]) -> pa.Array:
            ids = tokenizer.encode(texts)
            columns = [ids, tokenizer.decode(ids)] if decoded else [ids]
            return pa.StructArray.from_arrays(columns, fields=list(result_type))

        return encode_batch

    encoded_df = docs.select(
        pack_row(docs), map_texts(text, make_encoder, result_type).alias("coded")
    )
    output_cols = {field.name: F.col("coded")[field.name] for field in result_type}
    return unpack_row(
        encoded_df, output_cols | {"n_tokens": F.size("coded.token_ids").cast("long")}
    )


def decode_documents(
    docs: DataFrame, vocabulary: Vocabulary, *, ids: str = "token_ids"
) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` text column, overwriting it if present.

    A byte-level vocabulary round-trips the original text exactly. A word vocabulary loses case and
    spacing, so its tokens are joined with spaces, including end-of-word suffixes. Null and unknown
    ids are skipped, and a null list decodes to an empty string.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        return BpeTokenizer(vocabulary).decode(id_lists)

    return docs.withColumn(
        "decoded", F.arrow_udf(decode, "string")(F.col(ids).cast("array<long>"))
    )
