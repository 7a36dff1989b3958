"""Queries that run each operator on its full source table with production settings."""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.llm.boilerplate import drop_boilerplate_lines
from lootsmith.llm.bpe import Vocabulary, encode_documents, load_vocabulary
from lootsmith.llm.conversations import repair_conversations
from lootsmith.llm.languages import fit_language_model, identify_languages
from lootsmith.llm.main_text import extract_main_text
from lootsmith.llm.minhash import MinHashConfig, find_near_duplicate_texts
from lootsmith.llm.mixing import build_mixing_manifest
from lootsmith.llm.nn_descent import find_near_duplicate_vectors
from lootsmith.llm.pii import replace_personal_data
from lootsmith.llm.quality_classifier import fit_quality, score_quality
from lootsmith.llm.quality_rules import BASE_POLICY, apply_policy, evaluate_rules
from lootsmith.llm.search import search_documents
from lootsmith.llm.toxicity import fit_toxicity, score_toxicity
from lootsmith.llm.training import TrainingSample, draw_sample, is_held_out
from lootsmith.session import estimate_size_bytes
from lootsmith.sources.tables import scan_table, table_location

_ROW_GROUP_BYTES = 128 << 20
_SECRET_CONFIG_KEY = "spark.lootsmith.secret"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` from a directory of Parquet tables or from ``catalog:<schema>``."""
    return scan_table(spark, table_location(source, name))


def read_texts(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    """Read a table like ``read_table``, repartitioning it if needed for CPU-bound processing.

    A table stored as one small file often has a single row group, which would leave all but one
    core idle, so it is repartitioned. Other tables keep their input partitioning.
    """
    table = read_table(spark, source, name)
    if estimate_size_bytes(table) > _ROW_GROUP_BYTES or len(table.inputFiles()) != 1:
        return table
    return table.repartition(spark.sparkContext.defaultParallelism)


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InvalidInput(
            "set TOKENIZER_DIR to the folder that holds word_bpe_49k.json"
        )
    return load_vocabulary(Path(tokenizer_dir) / "word_bpe_49k.json")


def documents_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the lines that recur in more than 2% of its source's documents."""
    cleaned = drop_boilerplate_lines(read_table(spark, source, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")


def page_articles(spark: SparkSession, source: str) -> DataFrame:
    """Extract each web page's article text and its length in code points."""
    pages = extract_main_text(read_texts(spark, source, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def pseudonymous_documents(
    spark: SparkSession, source: str, secret: str | None = None
) -> DataFrame:
    """Replace the PII in each document with surrogates keyed by ``secret``.

    The secret defaults to the session's ``spark.lootsmith.secret``. If that is also unset, it is
    set to a random value, and other sessions cannot reproduce the surrogates.
    """
    if secret is None:
        secret = spark.conf.get(_SECRET_CONFIG_KEY, None) or secrets.token_hex()
        spark.conf.set(_SECRET_CONFIG_KEY, secret)
    pseudonymized = replace_personal_data(read_texts(spark, source), secret)
    return pseudonymized.select("doc_id", "text", "n_replaced")


def token_digests(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_texts(spark, source)
    return encode_documents(
        docs, load_word_vocabulary(tokenizers), decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's links (same label, cosine similarity >= 0.93) and its cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, source, "embeddings"), group="label"
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share 80% of their 4-word shingles."""
    return find_near_duplicate_texts(
        read_table(spark, source, "documents"), MinHashConfig(width=4)
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count the words sampled per document, with source weights cycling 5, 2, 1, up to 3 epochs."""
    return build_mixing_manifest(read_table(spark, source, "documents"))


def quality_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's metrics, its failed rules and whether it passes the latest policy."""
    docs = read_texts(spark, source).select("doc_id", "text")
    rule_results = apply_policy(evaluate_rules(docs)).withColumn(
        "base_failed", ~BASE_POLICY.keeps()
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return rule_results.select(
        *leading_cols, *rule_results.drop("text", *leading_cols).columns
    )


def _load_training_sample(
    spark: SparkSession, source: str, label: str
) -> TrainingSample:
    labels = read_table(spark, source, "labels").filter(~is_held_out())
    return draw_sample(read_table(spark, source, "documents"), labels, label)


def _with_holdout_flag(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the 20% holdout set."""
    model = fit_toxicity(_load_training_sample(spark, source, "toxic"))
    return _with_holdout_flag(score_toxicity(read_texts(spark, source), model))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's quality with a model trained without the 20% holdout set."""
    model = fit_quality(_load_training_sample(spark, source, "quality"))
    return _with_holdout_flag(score_quality(read_texts(spark, source), model))


def benchmark_matches(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    return search_documents(
        read_texts(spark, source), read_table(spark, source, "benchmark")
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language with a model trained without the 20% holdout set."""
    docs = read_texts(spark, source)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def repaired_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Return each conversation's turns after fixing its role order with minimum-cost edits."""
    return repair_conversations(read_table(spark, source, "conversations")).turns
