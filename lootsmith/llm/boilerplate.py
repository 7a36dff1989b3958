"""Remove boilerplate lines that repeat across a site's pages.

Frequency is computed per host: a line is removed if it appears on more than a given fraction of
that host's pages, but is kept on other hosts that only quote it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootsmith.llm.columns import WHITESPACE, null_to_empty
from lootsmith.llm.joins import left_join_packed, unpack_row, pack_row
from lootsmith.operators.joins import lookup_join
from lootsmith.session import write_scratch

INLINE_LINES = 5_000
"""Maximum number of boilerplate lines to inline as literals in the plan to avoid shuffling text."""


def extract_host(url: str | Column) -> Column:
    """Return a URL's lowercase host without a ``www.`` or ``m.`` prefix; null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def _line_hashes(host: Column, text: Column) -> Column:
    """Hash each trimmed line with its host, preserving order. Blank lines map to null."""
    trimmed = F.transform(
        F.split(null_to_empty(text), "\n"), lambda x: F.trim(x, F.lit(WHITESPACE))
    )
    return F.transform(trimmed, lambda line: F.when(line != "", F.xxhash64(host, line)))


def find_boilerplate_lines(
    docs: DataFrame, ratio: float, *, host: str = "source", text: str = "text"
) -> DataFrame:
    """Return ``(host, line, pages, host_pages)`` for each boilerplate line; ``line`` is its hash.

    Each page also emits a null sentinel line, so one scan yields both line counts and host totals.
    Only hashes are shuffled, after map-side aggregation.
    """
    keys = F.array_union(
        _line_hashes(F.col(host), F.col(text)), F.array(F.lit(None).cast("long"))
    )
    counts = write_scratch(
        docs.select(F.col(host).alias("host"), F.explode(keys).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    totals_df = counts.filter("line IS NULL").selectExpr("host", "pages AS host_pages")
    frequency_df = lookup_join(
        counts.filter("line IS NOT NULL"), totals_df, "host", "inner", null_safe=True
    )
    return frequency_df.filter(F.col("pages") / F.col("host_pages") > ratio)


def _flag_lines_by_literal(
    docs: DataFrame, hashes: list[int], host: Column, text: Column
) -> DataFrame:
    predicate = (
        f"key IN ({', '.join(f'{line_hash}L' for line_hash in hashes)})"
        if hashes
        else "false"
    )
    return docs.select(
        pack_row(docs), _line_hashes(host, text).alias("keys")
    ).selectExpr(
        "row",
        f"array_compact(transform(keys, (key, at) -> IF({predicate}, at, NULL))) AS dropped",
    )


def _flag_lines_by_join(
    docs: DataFrame, boilerplate_df: DataFrame, host: Column, text: Column
) -> DataFrame:
    page_key = F.unhex(F.md5(F.concat_ws(" ", F.xxhash64(host), text)))
    lines_df = docs.select(
        page_key.alias("page"), host.alias("host"), text.alias("text")
    ).select(
        "page",
        "host",
        F.posexplode(_line_hashes(F.col("host"), F.col("text"))).alias("at", "line"),
    )
    matched_df = lookup_join(
        lines_df.filter("line IS NOT NULL"),
        boilerplate_df,
        ["host", "line"],
        "semi",
        null_safe=True,
    )
    positions_df = matched_df.groupBy("page").agg(F.collect_set("at").alias("dropped"))
    return left_join_packed(docs, page_key, positions_df, "page")


def _flag_boilerplate_lines(
    docs: DataFrame, reference_docs: DataFrame, ratio: float, host: str, text: str
) -> DataFrame:
    """Return each ``row``, its ``lines`` and ``dropped`` indices, based on ``reference_docs``."""
    boilerplate_df = write_scratch(
        find_boilerplate_lines(reference_docs, ratio, host=host, text=text)
    )
    hashes = [row.line for row in boilerplate_df.select("line").take(INLINE_LINES + 1)]
    if len(hashes) <= INLINE_LINES:
        flagged_df = _flag_lines_by_literal(docs, hashes, F.col(host), F.col(text))
    else:
        flagged_df = _flag_lines_by_join(
            docs, boilerplate_df.select("host", "line"), F.col(host), F.col(text)
        )
    # The explode stops the optimizer from re-evaluating the split for every retained line.
    return flagged_df.select(
        "row",
        F.expr("coalesce(dropped, array()) AS dropped"),
        F.explode(F.array(F.split(F.col("row")[text], "\n"))).alias("lines"),
    )


def drop_boilerplate_lines(
    docs: DataFrame,
    ratio: float = 0.02,
    *,
    copy_share: float | None = None,
    host: str = "source",
    text: str = "text",
    counts: bool = True,
) -> DataFrame:
    """Remove lines from ``text`` that repeat on more than ``ratio`` of their host's pages.

    The same ratio applies regardless of host size, but a line found on only one page is always
    kept. Lines are split on ``\\n`` and trimmed for comparison. A line is counted once per page,
    but all its occurrences are removed. Blank lines and lines exactly at ``ratio`` are kept.

    Lines in duplicated articles also repeat. If ``copy_share`` is set, pages that would lose at
    least that fraction of their text are treated as duplicates, and line counts are recomputed
    without them. They lose the site boilerplate but keep the article for near-duplicate detection.

    Every row, including duplicates, counts as a page and is returned. Empty input produces empty
    output. Texts are not truncated. Null hosts are grouped together. Null text stays null and
    counts as a page with no lines. If ``counts`` is true, ``n_lines`` and ``n_dropped_lines`` are
    added, overwriting any columns with those names. All other columns pass through.
    """
    flagged_df = _flag_boilerplate_lines(docs, docs, ratio, host, text)
    if copy_share is not None:
        dropped_bytes = F.expr(
            "aggregate(dropped, 0L, (sum, at) -> sum + octet_length(lines[at]) + 1)"
        )
        is_duplicate = dropped_bytes >= copy_share * (
            F.octet_length(null_to_empty(F.col("row")[text])) + 1
        )
        flagged_df = _flag_boilerplate_lines(
            docs, unpack_row(flagged_df.filter(~is_duplicate), {}), ratio, host, text
        )
    content_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at])"
    )
    output_cols = {
        text: F.when(F.isnotnull("lines"), F.array_join(content_lines, "\n"))
    }
    if counts:
        output_cols["n_lines"] = F.expr("bigint(coalesce(array_size(lines), 0))")
        output_cols["n_dropped_lines"] = F.expr("bigint(size(dropped))")
    return unpack_row(flagged_df, output_cols)
