"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

1. Compute and store each text's band keys in a single pass. Texts with identical shingle sets are
   linked immediately and collapsed to one representative.
2. Verify each member of an LSH bucket against the bucket's leader only, so a group of thousands of
   near duplicates takes thousands of comparisons rather than millions.
3. A bucket that still spans multiple components may contain missed matches. Run its members through
   a prefix filter (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008),
   which is exact and prunes texts that only share a common passage.

Buckets are never capped or expanded into all pairs. Only texts that share a bucket are read again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lootsmith.errors import InvalidInput
from lootsmith.llm.components import connected_components, with_component
from lootsmith.llm.joins import filter_by_ids, unpack_row, pack_row
from lootsmith.llm.shingles import (
    CirculantMinHash,
    hash_rows,
    shingle_hashes,
    shingle_set,
)
from lootsmith.llm.tasks import map_texts
from lootsmith.operators.joins import lookup_join
from lootsmith.session import write_scratch

_HASH_LIST_TYPE = pa.list_(pa.int64())
_SKETCH_TYPE = pa.struct(
    {"size": pa.int64(), "digest": pa.binary(), "buckets": _HASH_LIST_TYPE}
)


@dataclass(frozen=True)
class MinHashConfig:
    """Shingling, similarity threshold and LSH settings.

    Texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent``. With the default bands, the probability that a pair shares no bucket is about 3e-6
    at exactly 80% similarity and about 2e-9 at 85%. Lower thresholds need fewer ``rows`` per band.
    """

    width: int = 5
    percent: int = 80
    bands: int = 42
    rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.width, self.bands, self.rows) < 1 or not 0 < self.percent <= 100:
            raise InvalidInput(
                "width, bands and rows must be positive, and percent from 1 to 100"
            )


def _make_sketcher(similarity: MinHashConfig) -> Callable[[list[str]], list[tuple]]:
    minhash = CirculantMinHash(similarity.bands * similarity.rows, similarity.seed)

    def sketch_batch(texts: list[str]) -> list[tuple]:
        shingle_sets = [shingle_hashes(text, similarity.width) for text in texts]
        bands = np.reshape(
            [minhash.signature(hashes) for hashes in shingle_sets],
            (-1, similarity.rows),
        )
        buckets = hash_rows(bands, np.arange(len(bands)) % similarity.bands).view(
            np.int64
        )
        return list(
            zip(
                map(len, shingle_sets),
                map(xxh3_128_digest, shingle_sets),
                buckets.reshape(len(shingle_sets), -1),
            )
        )

    return sketch_batch


def _compute_sketches(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    sketch = map_texts("text", partial(_make_sketcher, similarity), _SKETCH_TYPE)
    sketches = docs.select("node", sketch.alias("sketch")).select("node", "sketch.*")
    return write_scratch(sketches.withColumn("number", F.monotonically_increasing_id()))


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return ``(number, node, leader)``, linking duplicate shingle sets to their lowest node."""
    leaders = (
        sketches.groupBy("digest")
        .agg(F.min("node").alias("leader"), F.max("node").alias("last"))
        .filter("leader < last")
    )
    duplicates = lookup_join(
        sketches.select("number", "node", "digest"), leaders, "digest", "inner"
    )
    return write_scratch(
        duplicates.filter("node > leader").select("number", "node", "leader")
    )


def _find_shared_buckets(sketches: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return ``(node, leader, crowded)`` for each distinct leader of a node's shared buckets.

    A bucket's leader is its lowest node. ``crowded`` is true if any of those buckets has more than
    two members, in which case comparing against the leader does not cover every pair.
    """
    # Skip sets so small that only an identical set could meet the threshold.
    eligible = sketches.filter(f"100 * size >= {similarity.percent} * (size + 1)")
    members = eligible.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(
            F.min("node").alias("leader"),
            F.max("node").alias("last"),
            F.count("*").alias("size"),
        )
        .filter("leader < last")
    )
    return write_scratch(
        lookup_join(
            members, write_scratch(shared_buckets.drop("last")), "bucket", "inner"
        )
        .groupBy("node", "leader")
        .agg(F.expr("max(size) > 2 AS crowded"))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the ``(node, leader)`` pairs whose unhashed shingle sets meet the Jaccard threshold."""

    def verify_batch(node_texts: pa.Array, leader_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=4)(
            partial(shingle_set, width=similarity.width)
        )

        def meets_threshold(a: set, b: set) -> bool:
            overlap = len(a & b)
            return 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap) > 0

        matches = [
            meets_threshold(get_shingles(a.as_py()), get_shingles(b.as_py()))
            for a, b in zip(node_texts, leader_texts)
        ]
        return pa.array(matches, pa.bool_())

    with_node_text = pairs.select("node", "leader").join(texts, "node")
    leader_texts = texts.toDF("leader", "leading")
    text_pairs = lookup_join(
        with_node_text, leader_texts, "leader", "inner", skewed_like=pairs
    )
    utf8_cols = map(F.make_valid_utf8, ("text", "leading"))
    is_match = F.arrow_udf(verify_batch, "boolean")(*utf8_cols).alias("linked")
    return (
        write_scratch(text_pairs.select("node", "leader", is_match))
        .filter("linked")
        .drop("linked")
    )


def _merged(components: DataFrame, edges: DataFrame) -> DataFrame:
    return (
        components if edges.isEmpty() else connected_components(components.union(edges))
    )


def _find_unresolved_nodes(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes in each leader's ``crowded`` buckets if they span multiple components."""
    members = write_scratch(with_component(buckets.filter("crowded"), components))
    leader_status = members.groupBy("leader").agg(
        F.expr("min(component) < max(component) AS mixed")
    )
    unresolved = lookup_join(members, leader_status.filter("mixed"), "leader", "semi")
    return write_scratch(unresolved.select("node").distinct())


def _build_prefix_index(texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Build ``(node, size, shingle, rest)`` for shingles that could be the rarest a match shares.

    All sets use the same global order, rarest shingle first. ``rest`` counts a shingle and those
    after it, so it is an upper bound on the overlap with any set that shares no earlier shingle.
    Shingles unique to one text sort first and are omitted, so a mostly unique text has no entries.
    """

    def make_hasher() -> Callable[[list[str]], list[np.ndarray]]:
        return lambda texts: [
            shingle_hashes(x, similarity.width).view(np.int64) for x in texts
        ]

    hashes = map_texts("text", make_hasher, _HASH_LIST_TYPE).alias("hashes")
    shingle_sets = write_scratch(
        texts.select("node", F.xxhash64("text").alias("text"), hashes)
    )
    shingles = shingle_sets.selectExpr(
        "node", "text", "size(hashes) AS size", "explode(hashes) AS shingle"
    )
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("node", "text").orderBy(
        F.desc("count"), "shingle"
    )
    return write_scratch(
        lookup_join(shingles, shared_shingles, "shingle", "inner")
        .withColumn("rest", F.row_number().over(frequency_window))
        .selectExpr("node", "bigint(size) AS size", "shingle", "bigint(rest) AS rest")
        .filter(f"100 * rest >= {similarity.percent} * size")
    )


def _filter_candidate_pairs(
    candidates: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the distinct cross-component pairs whose overlap upper bound meets the threshold."""
    percent = similarity.percent
    bound_sql = (
        f"{100 + percent} * least(rest, other.rest) >= {percent} * (size + other.size)"
    )
    pairs = candidates.filter(f"component != other.component AND {bound_sql}")
    return write_scratch(pairs.selectExpr("node", "other.node AS leader").distinct())


def _pair_with_representative(prefixes: DataFrame) -> DataFrame:
    """Pair each row with ``other``, its shingle's entry with the lowest fraction of rarer shingles."""
    representative = F.expr(
        "max_by(struct(node, size, rest, component), struct(rest / size, node))"
    )
    representatives = prefixes.groupBy("shingle").agg(representative.alias("other"))
    return lookup_join(prefixes, representatives, "shingle", "inner")


def _pair_across_components(
    prefixes: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Pair each row with every candidate ``other`` that shares its shingle in another component.

    Components are joined before their members, so no pairs are generated within a component. The
    smaller set of a matching pair must contain the shingle in an even shorter prefix.
    """
    percent = similarity.percent
    short_prefixes = prefixes.filter(
        f"{100 + percent} * rest >= {2 * percent} * size"
    ).selectExpr(
        "shingle", "component AS rival", "struct(node, size, rest, component) AS other"
    )
    shingle_components = short_prefixes.select("shingle", "rival").distinct()
    component_pairs = lookup_join(prefixes, shingle_components, "shingle", "inner")
    cross_component = write_scratch(component_pairs.filter("rival != component"))
    candidates = lookup_join(
        cross_component, short_prefixes, ["shingle", "rival"], "inner"
    )
    return candidates.filter(
        "other.size < size OR other.size = size AND other.node < node"
    )


def _resolve_components(
    texts: DataFrame, components: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Extend ``components`` with all matches among ``texts``, checking the likeliest pairs first."""
    prefixes = _build_prefix_index(texts, similarity)
    for generate_candidates in (
        _pair_with_representative,
        partial(_pair_across_components, similarity=similarity),
    ):
        labelled_prefixes = write_scratch(with_component(prefixes, components))
        pairs = _filter_candidate_pairs(
            generate_candidates(labelled_prefixes), similarity
        )
        if not pairs.isEmpty():
            components = _merged(components, _verify_pairs(pairs, texts, similarity))
    return components


def _find_duplicate_components(
    docs: DataFrame, sketches: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    valid_sketches = sketches.filter("node IS NOT NULL AND size > 0")
    exact_duplicates = _link_exact_duplicates(valid_sketches)
    distinct_sketches = filter_by_ids(
        valid_sketches, "number", exact_duplicates.select("number"), "anti"
    )
    buckets = _find_shared_buckets(distinct_sketches, similarity)
    candidate_docs = filter_by_ids(
        docs, "node", write_scratch(buckets.select("node").distinct()), "semi"
    )
    texts = write_scratch(candidate_docs.filter("text IS NOT NULL").distinct())
    components = connected_components(
        _verify_pairs(buckets.filter("node > leader"), texts, similarity)
    )
    unresolved_nodes = _find_unresolved_nodes(buckets, components)
    if not unresolved_nodes.isEmpty():
        unresolved_texts = filter_by_ids(texts, "node", unresolved_nodes, "semi")
        components = _resolve_components(unresolved_texts, components, similarity)
    return _merged(components, exact_duplicates.select("node", "leader"))


def find_near_duplicate_texts(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Matching texts form connected components, each identified by its lowest key, which is the one
    marked ``kept``. The similarity threshold is inclusive. Texts that are null or contain no words
    have no shingles and no matches. Rows with a null key have no matches, get a null component and
    are kept. Rows that share a key are treated as one document with the matches of all their texts,
    but each gets its own output row. Texts are never truncated. No other columns are read, and
    empty input gives empty output.
    """
    docs = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
    sketches = _compute_sketches(docs, similarity)
    components = _find_duplicate_components(docs, sketches, similarity)
    assignments = with_component(sketches.select("node", "size"), components)
    results = assignments.selectExpr("node", "size", "component", "node <=> component")
    return results.toDF(key, "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` to one unchanged row per ``find_near_duplicate_texts`` component.

    If several rows share the kept key, the one whose text sorts last is retained. All rows with a
    null key are retained.
    """
    assignments = find_near_duplicate_texts(docs, similarity, key=key, text=text)
    affected_keys = write_scratch(
        assignments.groupBy(F.col(key).alias("node"))
        .agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("node IS NOT NULL AND (rows > 1 OR NOT kept)")
    )
    unaffected_docs = filter_by_ids(docs, key, affected_keys.select("node"), "anti")
    if affected_keys.filter("kept").isEmpty():
        return unaffected_docs
    duplicate_key_docs = filter_by_ids(
        docs, key, affected_keys.filter("kept").select("node"), "semi"
    )
    sort_key = F.struct(F.col("row")[text], F.to_json("row"))
    grouped = duplicate_key_docs.select(pack_row(docs)).groupBy(
        F.col("row")[key].alias("node")
    )
    return unaffected_docs.union(
        unpack_row(grouped.agg(F.max_by("row", sort_key).alias("row")), {})
    )
