"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage reads the previous stage's output as Parquet from the shared directory. This limits
recomputation after an executor failure to part of one stage and keeps query plans short. Every
stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.functions.columns import update_columns
from lootsmith.llm.boilerplate import drop_boilerplate_lines
from lootsmith.llm.bpe import encode_documents
from lootsmith.llm.columns import WORD_PATTERN
from lootsmith.llm.minhash import drop_near_duplicates
from lootsmith.llm.mixing import mix_sources
from lootsmith.llm.quality_rules import filter_by_rules
from lootsmith.llm.queries import read_texts, load_word_vocabulary
from lootsmith.session import write_scratch

_NEAR_DUPLICATE_RATIO = 0.5


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text.

    Each text is evaluated independently and without truncation, so duplicate rows get the same
    result. Other columns pass through regardless of name. Empty input produces empty output.
    """
    return filter_by_rules(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source, update ``n_chars``, and drop rows with no words left.

    Pages consisting mostly of recurring lines are treated as near-duplicates and excluded from
    boilerplate detection, so the next stage can keep one intact copy. Null sources are grouped
    together, and duplicate rows are counted separately. Texts are not truncated. Other columns pass
    through regardless of name. Empty input produces empty output.
    """
    stripped_df = drop_boilerplate_lines(
        docs, copy_share=_NEAR_DUPLICATE_RATIO, counts=False
    )
    non_empty_df = stripped_df.filter(F.col("text").rlike(WORD_PATTERN))
    if "n_chars" not in non_empty_df.columns:
        return non_empty_df
    return update_columns(non_empty_df, {"n_chars": F.length("text")})


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents sharing 80% of their 5-word shingles, keeping the lowest id per group.

    Rows with no words or a null id are never grouped and are always kept. Texts are not truncated.
    Other columns pass through regardless of name. Empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to source weights cycling through 5, 2, 1, preserving ids.

    Null sources are grouped together and ordered last. Null or empty texts have zero weight, long
    texts are not truncated, and duplicate rows get the same random draw. Other columns pass through
    regardless of name. Empty input produces empty output.
    """
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``, without truncation.

    Null or empty texts have no tokens, and duplicate rows get the same tokens. The new columns
    overwrite any of the same name, and all others pass through. Empty input produces empty output.
    """
    return encode_documents(docs, load_word_vocabulary()).drop("text")


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", keep_one_of_each),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``.

    The caller persists the final stage's output, so the token ids are written only once.
    """
    docs = read_texts(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = write_scratch(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
