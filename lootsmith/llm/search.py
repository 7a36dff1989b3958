"""Exact BM25 top-k search over a full corpus for a set of queries.

One scan tokenizes each text and stores the frequencies of terms that occur in any query. Spark
aggregates the corpus statistics from that table. Each task then searches its partition one segment
at a time using term presence masks, and only its top hits per query are shuffled. Texts and
postings are never shuffled, so a term that occurs in every document does not create a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lootsmith.errors import InvalidInput
from lootsmith.llm.columns import null_to_empty
from lootsmith.llm.search_masks import TopK, IndexSegment
from lootsmith.llm.tasks import to_list_array, map_texts, split_words
from lootsmith.session import new_scratch_path, write_scratch
from lootsmith.sources.files import exists
from lootsmith.sources.tables import empty_table

TERMS_PER_BLOCK = 50_000
"""Queries are sent to executors in blocks. A block is closed once it reaches this many terms."""

_DOCUMENTS_PER_SEGMENT = 8_192
_MERGE_TASKS = 32
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    ascii_uppercase.encode() + _SEPARATORS,
    ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_MATCHES_TYPE = pa.struct(
    {
        "n_terms": pa.int64(),
        "terms": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class Bm25:
    """Parameters for integer BM25, whose sums are order-independent. Defaults: k1 = 0.8, b = 0.9.

    Given ``N`` documents with ``L`` terms in total, a term with document frequency ``df`` that
    occurs ``tf`` times in a document of length ``n`` contributes
    ``w * (10^9 * tf div (1000 * tf + k1_tenths * m))`` to its score, where
    ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and ``m = 100 - b + (b * n * N div L)``.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise InvalidInput(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )


@dataclass(frozen=True)
class _Scorer:
    """BM25 parameters and the corpus-wide statistics needed for scoring."""

    ranking: Bm25
    n_documents: int
    n_terms: int
    weights: np.ndarray

    def segment(self, matches: pa.RecordBatch) -> IndexSegment:
        k1 = self.ranking.k1_tenths
        b = self.ranking.b_percent
        lengths = matches["n_terms"].to_pylist()
        norms = np.array(
            [100 - b + b * n * self.n_documents // self.n_terms for n in lengths]
        )
        doc_indices = np.repeat(
            np.arange(len(matches)), matches["terms"].value_lengths()
        )
        terms = matches["terms"].flatten().to_numpy()
        term_freqs = matches["counts"].flatten().to_numpy().astype(np.int64)
        impacts = self.weights[terms] * (
            10**9 * term_freqs // (1000 * term_freqs + k1 * norms[doc_indices])
        )
        return IndexSegment(matches["document"].to_numpy(), doc_indices, terms, impacts)


def _normalize_text(text: str) -> bytes:
    return text.encode().translate(_NORMALIZATION_TABLE)


def _iter_query_blocks(queries: DataFrame) -> Iterator[dict[object, set[bytes]]]:
    """Yield size-bounded blocks that map each query id to its distinct terms."""
    block, n_terms = {}, 0
    for query_id, text in queries.orderBy("query").toLocalIterator():
        if n_terms >= TERMS_PER_BLOCK and query_id not in block:
            yield block
            block, n_terms = {}, 0
        if terms := set(_normalize_text(text).split()):
            block.setdefault(query_id, set()).update(terms)
            n_terms += len(terms)
    if block:
        yield block


def _match_terms(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Materialize each document's ``n_terms`` and the ids and ``counts`` of its vocabulary ``terms``."""
    vocab_array = pa.array(vocabulary, pa.string())

    def count_terms(texts: list[str]) -> pa.Array:
        words, doc_indices = split_words(list(map(_normalize_text, texts)))
        term_ids = pc.index_in(words, vocab_array).fill_null(-1).to_numpy()
        posting_keys, counts = np.unique(
            (doc_indices * len(vocab_array) + term_ids)[term_ids >= 0],
            return_counts=True,
        )
        posting_docs, terms = np.divmod(posting_keys, len(vocab_array))
        list_arrays = (
            to_list_array(x.astype(np.int32), posting_docs, len(texts))
            for x in (terms, counts)
        )
        lengths = pa.array(np.bincount(doc_indices, minlength=len(texts)))
        return pa.StructArray.from_arrays(
            [lengths, *list_arrays], fields=list(_MATCHES_TYPE)
        )

    matches = map_texts("text", lambda: count_terms, _MATCHES_TYPE).alias("found")
    return write_scratch(docs.select("document", matches).select("document", "found.*"))


def _build_scorer(matches: DataFrame, vocab_size: int, ranking: Bm25) -> _Scorer:
    totals = matches.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms"))
    (n_documents, n_terms), idf_weights = totals.first(), np.zeros(vocab_size, np.int64)
    doc_freqs = matches.select(F.explode("terms").alias("term")).groupBy("term").count()
    for term, doc_freq in doc_freqs.collect():
        idf_weights[term] = math.floor(
            1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1))
        )
    return _Scorer(ranking, n_documents, n_terms, idf_weights)


def _search_partitions(
    docs: DataFrame,
    block: dict[object, set[bytes]],
    k: int,
    ranking: Bm25,
    schema: StructType,
) -> DataFrame:
    vocabulary = sorted(set().union(*block.values()))
    term_to_id = {term: term_id for term_id, term in enumerate(vocabulary)}
    queries = {
        query_id: sorted(map(term_to_id.get, terms))
        for query_id, terms in block.items()
    }
    matches = _match_terms(docs, vocabulary)
    scorer = _build_scorer(matches, len(vocabulary), ranking)
    arrow_schema = to_arrow_schema(schema)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k_by_query = {query_id: TopK(k) for query_id in queries}
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENTS_PER_SEGMENT):
                segment = scorer.segment(batch.slice(start, _DOCUMENTS_PER_SEGMENT))
                for query_id, terms in queries.items():
                    segment.search(terms, top_k_by_query[query_id])
        if rows := [
            (query_id, *hit)
            for query_id, top_k in top_k_by_query.items()
            for hit in top_k.hits()
        ]:
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return matches.where("document IS NOT NULL AND size(terms) > 0").mapInArrow(
        search_partition, schema
    )


def _rank_top_hits(hits: DataFrame, k: int, *partition_cols: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("score"), "document")
    )
    return hits.withColumn("rank", rank).where(F.col("rank") <= k)


def _merged(hits: DataFrame, k: int) -> DataFrame:
    """Merge the top ``k`` hits in two stages, salting so no task receives all of a query's hits."""
    salted_hits = hits.withColumn("share", F.pmod(F.hash("document"), _MERGE_TASKS))
    top_hits = _rank_top_hits(
        _rank_top_hits(salted_hits, k, "query", "share"), k, "query"
    )
    return top_hits.select("query", "rank", "document", "score")


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    ranking: Bm25 = Bm25(),
    *,
    key: str = "doc_id",
    query_key: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(query_key, rank, key, score)`` for each query's top ``k`` documents scoring above 0.

    A term is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. Terms are
    deduplicated within each query. Ties are broken by ascending integer ``key``. Texts are never
    truncated. The corpus is scanned once per block of ``TERMS_PER_BLOCK`` query terms.

    A null or empty text has no terms: such documents are excluded from the statistics, and such
    queries return no hits. An empty corpus also returns no hits. Every row of ``docs`` counts as a
    document, including duplicates; rows with a null key count in the statistics but are not
    returned. Rows of ``queries`` with the same key, including null, are merged into one query. Only
    the key and text columns are read.
    """
    if k < 1:
        raise InvalidInput(f"a search returns at least one document per query, not {k}")
    corpus = docs.select(
        F.col(key).cast("long").alias("document"), F.col(text).alias("text")
    )
    query_texts = queries.select(
        F.col(query_key).alias("query"), F.make_valid_utf8(null_to_empty(text))
    )
    schema = StructType().add("query", query_texts.schema[0].dataType)
    schema = schema.add("document", "long").add("score", "long")
    spark = docs.sparkSession
    top_hits = _merged(empty_table(spark, schema), k)
    scratch_dir = new_scratch_path(spark)
    # Each block's ranking is final, so write it out to keep memory use and query plans bounded.
    for block_index, block in enumerate(_iter_query_blocks(query_texts)):
        hits = _search_partitions(corpus, block, k, ranking, schema)
        _merged(hits, k).write.parquet(f"{scratch_dir}/{block_index}")
    if exists(spark, scratch_dir):
        top_hits = spark.read.schema(top_hits.schema).parquet(
            scratch_dir, recursiveFileLookup=True
        )
    return top_hits.toDF(query_key, "rank", key, "score")
