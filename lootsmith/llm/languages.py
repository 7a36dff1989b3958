"""Word-based language identification, following Jauhiainen et al., "HeLI" (2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary
(OOV) word backs off to the mean score of its character n-grams, using the longest n-gram length
with a match. Log frequencies are stored as *gains* over a floor value for unseen entries, so the
tables are sparse. Gains are integers, which makes sums independent of aggregation order.

The model consists of two unpruned tables built from all labelled texts. The most frequent words
are broadcast, so most of each text is scored map-side; the remaining words are scored with a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.functions.columns import array_literal
from lootsmith.llm.columns import null_to_empty
from lootsmith.llm.tasks import to_list_array, map_texts, split_words, iter_text_slices
from lootsmith.operators.joins import lookup_join
from lootsmith.session import write_scratch
from lootsmith.sources.tables import empty_table

UNDETERMINED = "und"

COMMON_WORDS = 200_000
"""Maximum number of words to broadcast. Affects the query plan but not the results."""

_COMMON_GAINS, _COMMON_WORD_BYTES = 4_000_000, 32
_MAX_LANGUAGES = 10_000
_MAX_NGRAM_LENGTH = 5
_UNITS_PER_NAT, _UNSEEN_COUNT = 1_000, 0.1

_LETTER_RE = regex.compile(r"\p{L}")
_NON_ASCII_SEPARATOR_RE = regex.compile(r"[^\x00-\x7F\p{L}\p{M}]+")
_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)
_WORD_SCORES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "gains": pa.list_(pa.int64()),
        "rare": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Tables of ``(word, language, count, gain)`` and ``(gram, length, language, count, gain)``.

    ``language`` is an index into ``languages``, which is sorted by descending training word count.
    """

    languages: tuple[str, ...]
    words: DataFrame
    grams: DataFrame

    def save(self, path: str) -> None:
        """Write the model to a new directory so that later corpora can be scored consistently."""
        language_names = F.posexplode(array_literal(self.languages, "string")).alias(
            "language", "name"
        )
        self.words.write.parquet(f"{path}/words")
        self.grams.write.parquet(f"{path}/grams")
        self.words.sparkSession.range(1).select(language_names).write.parquet(
            f"{path}/languages"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model from ``path``."""
        language_rows = sorted(spark.read.parquet(f"{path}/languages").collect())
        tables = (spark.read.parquet(f"{path}/{table}") for table in ("words", "grams"))
        return cls(tuple(name for _, name in language_rows), *tables)


def _normalize_text(text: str) -> bytes:
    if not _LETTER_RE.search(text):
        return b""
    lowercased = (
        text.lower()
        if text.isascii()
        else _NON_ASCII_SEPARATOR_RE.sub(" ", text.lower())
    )
    return lowercased.encode().translate(_SEPARATORS_TO_SPACES)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group_keys = ["word", "label"]
    for batch in batches:
        counts, offset = [], 0
        for texts in iter_text_slices(batch["text"]):
            words, text_indices = split_words(
                list(map(_normalize_text, texts.to_pylist()))
            )
            labelled_words = pa.table(
                [words, batch["label"].take(text_indices + offset)], group_keys
            )
            counts.append(
                labelled_words.group_by(group_keys, use_threads=False).aggregate(
                    [([], "count_all")]
                )
            )
            offset += len(texts)
        grouped = pa.concat_tables(counts).group_by(group_keys, use_threads=False)
        totals = grouped.aggregate([("count_all", "sum")]).select(
            [*group_keys, "count_all_sum"]
        )
        yield from totals.rename_columns([*group_keys, "count"]).to_batches()


def _char_ngrams(quantifier: str) -> Column:
    """Extract overlapping n-grams from space-padded ``word``, sized by the regex ``quantifier``."""
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    return F.regexp_extract_all(padded, F.lit(f"(?=(.{{{quantifier}}}))"), 1)


def _log_frequency_gain(total: Column, max_total: Column) -> Column:
    """Return the log frequency of ``count`` minus that of a 0.1 count in the largest language."""
    ratio = F.col("count") / total * max_total / _UNSEEN_COUNT
    return F.round(_UNITS_PER_NAT * F.log(ratio)).cast("long")


def _build_ngram_table(words: DataFrame, n_languages: int) -> DataFrame:
    """Build the n-gram table by counting the longest n-gram at each position, then its prefixes."""

    def count_ngrams(df: DataFrame, ngrams: Column) -> DataFrame:
        exploded = df.select(F.explode(ngrams).alias("gram"), "language", "count")
        return exploded.groupBy("gram", "language").agg(F.sum("count").alias("count"))

    longest_ngrams = count_ngrams(words, _char_ngrams(f"1,{_MAX_NGRAM_LENGTH}"))
    ngrams = count_ngrams(
        longest_ngrams,
        F.expr("transform(sequence(1, length(gram)), n -> left(gram, n))"),
    )
    ngrams = write_scratch(
        ngrams.filter("gram != ' '").withColumn("length", F.length("gram"))
    )
    totals = np.ones((_MAX_NGRAM_LENGTH + 1, n_languages or 1), np.int64)
    for length, language, total in (
        ngrams.groupBy("length", "language").sum("count").collect()
    ):
        totals[length, language] = total
    length_totals = array_literal(totals.tolist(), "array<bigint>")[F.col("length")]
    return ngrams.withColumn(
        "gain",
        _log_frequency_gain(
            length_totals[F.col("language")], F.array_max(length_totals)
        ),
    )


def fit_language_model(
    docs: DataFrame, *, label: str = "lang", text: str = "text"
) -> LanguageModel:
    """Fit a model by counting words and n-grams in the full text of every row with a ``label``.

    A word is a lowercased sequence of letters and combining marks. Duplicate rows are counted each
    time. Labels whose texts are all null or contain no letters are omitted, and empty input
    produces a model with no languages. No other columns are read.
    """
    labelled = docs.select(
        F.col(label).cast("string").alias("label"),
        F.make_valid_utf8(null_to_empty(text)).alias("text"),
    )
    word_counts = write_scratch(
        labelled.filter("label IS NOT NULL")
        .mapInArrow(_count_words, "word string, label string, count bigint")
        .groupBy("word", "label")
        .agg(F.sum("count").alias("count"))
    )
    label_totals = word_counts.groupBy("label").agg(F.sum("count").alias("total"))
    label_totals = label_totals.orderBy(F.desc("total"), "label").take(
        _MAX_LANGUAGES + 1
    )
    if len(label_totals) > _MAX_LANGUAGES:
        raise InvalidInput(
            f"{label} has over {_MAX_LANGUAGES} values, so they are not languages"
        )
    languages = tuple(row.label for row in label_totals)
    totals = [row.total for row in label_totals]
    language_index = (
        F.array_position(array_literal(languages, "string"), F.col("label")) - 1
    ).cast("int")
    words = word_counts.select("word", language_index.alias("language"), "count")
    gain = _log_frequency_gain(
        array_literal(totals, "bigint")[F.col("language")],
        F.lit(max(totals, default=1)),
    )
    return LanguageModel(
        languages,
        words.withColumn("gain", gain),
        _build_ngram_table(words, len(totals)),
    )


def _collect_common_words(model: LanguageModel) -> tuple[pa.Array, np.ndarray]:
    """Collect a bounded vocabulary of frequent words and its gain matrix (one row per language)."""
    max_words = min(COMMON_WORDS, _COMMON_GAINS // max(len(model.languages), 1))
    short_words = model.words.filter(F.octet_length("word") <= _COMMON_WORD_BYTES)
    histogram = (
        short_words.groupBy("count")
        .agg(F.count("*"))
        .orderBy(F.desc("count"))
        .take(max_words + 1)
    )
    within_limit = np.cumsum([n_rows for _, n_rows in histogram]) <= max_words
    count_cutoff = 0 if within_limit.all() else histogram[within_limit.sum()][0]
    common_words = short_words.filter(F.col("count") > count_cutoff).select("word")
    entries = (
        model.words.join(F.broadcast(common_words), "word", "semi")
        .drop("count")
        .toArrow()
    )
    words = entries["word"].combine_chunks().dictionary_encode()
    gains = np.zeros((len(model.languages), len(words.dictionary)), np.int32)
    gains[entries["language"].to_numpy(), words.indices.to_numpy()] = entries[
        "gain"
    ].to_numpy()
    return words.dictionary, gains


def _score_common_words(
    docs: DataFrame, model: LanguageModel, key: str, text: str
) -> DataFrame:
    """Compute ``n_words``, common-word ``gains`` and the remaining ``rare`` words per ``row``."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        _collect_common_words(model)
    )

    def score_batch(texts: list[str]) -> pa.Array:
        (common_words, gains), n_texts = broadcast_vocab.value, len(texts)
        words, text_indices = split_words(list(map(_normalize_text, texts)))
        word_ids = pc.index_in(words, common_words).fill_null(-1).to_numpy()
        is_rare = word_ids < 0
        common_text_indices, word_ids = text_indices[~is_rare], word_ids[~is_rare]
        gain_sums = np.array(
            [np.bincount(common_text_indices, row[word_ids], n_texts) for row in gains],
            np.int64,
        )
        fields = [
            pa.array(np.bincount(text_indices, minlength=n_texts)),
            to_list_array(
                gain_sums.T.ravel(), np.repeat(np.arange(n_texts), len(gains)), n_texts
            ),
            to_list_array(words.filter(is_rare), text_indices[is_rare], n_texts),
        ]
        return pa.StructArray.from_arrays(fields, fields=list(_WORD_SCORES_TYPE))

    scores = docs.select(
        F.col(key).alias("key"),
        map_texts(text, lambda: score_batch, _WORD_SCORES_TYPE).alias("x"),
    )
    return write_scratch(
        scores.select(F.monotonically_increasing_id().alias("row"), "key", "x.*")
    )


def _word_digest() -> Column:
    """Hash ``word`` to a fixed-size key for its n-gram rows, as a word can be as long as a text."""
    return F.unhex(F.md5("word")).alias("digest")


def _score_with_backoff(oov_words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(digest, language, gain)`` for distinct words, backing off to shorter n-grams."""
    scores = empty_table(
        oov_words.sparkSession, "digest binary, language int, gain bigint"
    )
    oov_words = oov_words.select(
        "word", _word_digest(), F.length("word").alias("letters")
    )
    for length in range(_MAX_NGRAM_LENGTH, 0, -1):
        oov_words = write_scratch(oov_words)
        if oov_words.isEmpty():
            break
        ngrams = oov_words.select(
            "digest", "letters", F.explode(_char_ngrams(str(length))).alias("gram")
        )
        ngram_gains = model.grams.filter(F.col("length") == length).select(
            "gram", "language", "gain"
        )
        mean_gains = write_scratch(
            lookup_join(ngrams, ngram_gains, "gram", "inner")
            .groupBy("digest", "language")
            .agg(F.expr(f"sum(gain) div (max(letters) + 3 - {length}) AS gain"))
        )
        scores = scores.union(mean_gains)
        oov_words = oov_words.join(mean_gains, "digest", "anti")
    return scores


def _score_rare_words(common_scores: DataFrame, model: LanguageModel) -> DataFrame:
    """Return a map from language to total rare-word gain for each ``row``."""
    rare_words = common_scores.select("row", F.explode("rare").alias("word"))
    word_gains = write_scratch(
        lookup_join(rare_words, model.words.drop("count"), "word")
        .groupBy(
            "row", "language", F.when(F.isnull("language"), F.col("word")).alias("word")
        )
        .agg(F.sum("gain").alias("gain"), F.count("*").alias("uses"))
    )
    oov_words = word_gains.filter("language IS NULL").select("row", "word", "uses")
    backoff_gains = _score_with_backoff(oov_words.select("word").distinct(), model)
    oov_gains = lookup_join(
        oov_words.select("row", "uses", _word_digest()),
        backoff_gains,
        "digest",
        "inner",
    )
    return (
        word_gains.filter("language IS NOT NULL")
        .select("row", "language", "gain")
        .union(oov_gains.selectExpr("row", "language", "gain * uses"))
        .groupBy("row", "language")
        .agg(F.sum("gain").alias("gain"))
        .groupBy("row")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(language, gain))) AS rare_gains"
            )
        )
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``(key, lang_pred, score, n_words)`` per row, scoring full texts without shuffling them.

    The score is the normalized likelihood of the predicted language. Words are far from
    independent, so the square root of the word count is used as the effective sample size. Ties
    (e.g. for an unknown script) are broken by highest training word count, then by language name.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Rows are scored independently of each other and of their keys, so
    duplicates get identical results and empty input gives empty output. No other columns are read.
    """
    common_scores = _score_common_words(docs, model, key, text)
    gains_sql = "transform(gains, (gain, n) -> gain + coalesce(try_element_at(rare_gains, n), 0))"
    odds_sql = f"exp((gain - best) / {_UNITS_PER_NAT} / sqrt(n_words))"
    scores = (
        common_scores.join(_score_rare_words(common_scores, model), "row", "left")
        .withColumn("gains", F.expr(gains_sql))
        .withColumn("best", F.expr("IF(n_words > 0, array_max(gains), NULL)"))
    )
    best_index = F.expr("int(array_position(gains, best)) - 1")
    language = F.get(array_literal(model.languages, "string"), best_index)
    softmax_sql = f"1 / aggregate(gains, 0D, (total, gain) -> total + {odds_sql})"
    return scores.select(
        F.col("key").alias(key),
        F.coalesce(language, F.lit(UNDETERMINED)).alias("lang_pred"),
        F.expr(f"IF(best IS NULL, 0D, {softmax_sql}) AS score"),
        "n_words",
    )
