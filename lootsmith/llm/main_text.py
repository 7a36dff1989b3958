"""Main content extraction from web pages using text-to-tag ratios.

Based on Weninger et al., "CETR: Content Extraction via Tag Ratios" (2010): compute each line's
character-to-tag ratio, smooth the ratios with a Gaussian kernel, and cluster them to find the
threshold for dense lines. Links and definite boilerplate count as tags without text.

The article consists of the highest-scoring dense region, all dense regions that continue it
regardless of size, and the headings and short lines in the same elements. It ends at an explicit
content boundary or a navigation menu. A boilerplate-like element name lowers a region's score but
never removes the article's main prose.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootsmith.llm.furniture import (
    PAGE_TAGS,
    BoilerplateEvidence,
    collect_boilerplate_evidence,
    is_boilerplate_label,
    is_running_text,
)
from lootsmith.llm.html_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    find_nearest_ancestors,
    parse_html_lines,
)
from lootsmith.llm.tasks import map_texts

# Cap line density and box weight so that a single long text cannot dominate the page.
_FULL_RATIO, _FULL_BOX_CHARS = 200, 1_000
_EVIDENCE_FACTOR, _MOST_DOUBTS = 8, 10
_STORY_CHARS, _MENU_LINKS = 200, 3
_LINKABLE_TAGS = HEADING_TAGS | {"p"}
_ENTRY_TAGS = frozenset("li dt dd th td".split())


@dataclass(frozen=True)
class _Page:
    """A parsed page. Removing boilerplate blanks its ``lines`` so that indices stay stable."""

    elements: list[Element]
    lines: list[Line]
    evidence: BoilerplateEvidence

    def without(self, boilerplate: set[Element]) -> _Page:
        if not boilerplate:
            return self
        boilerplate_ancestors = find_nearest_ancestors(self.elements, boilerplate)

        def strip_boilerplate(line: Line) -> Line:
            pieces = [
                piece
                for piece in line.pieces
                if boilerplate_ancestors[piece[1]] is None
            ]
            return (
                line
                if len(pieces) == len(line.pieces)
                else Line(line.block, pieces, line.tags)
            )

        return _Page(
            self.elements, list(map(strip_boilerplate, self.lines)), self.evidence
        )


def gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``ratios`` with a Gaussian kernel of ``sigma`` lines, using symmetric padding."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(
        np.pad(ratios, radius, "symmetric"), kernel / kernel.sum(), "valid"
    )


def cluster_threshold(values: np.ndarray) -> float:
    """Return the 2-means decision boundary of ``values``, with the markup centroid fixed at zero."""
    threshold = 0.0
    while (boundary := values[values >= threshold].mean() / 2) > threshold:
        threshold = boundary
    return threshold


def _dense_line_mask(page: _Page, sigma: float) -> np.ndarray:
    """Flag dense lines, considering only declared content if it has an ``h1`` or enough text."""
    lines = page.lines
    signed_ancestors = find_nearest_ancestors(page.elements, page.evidence.signed)
    char_counts = np.array([line.plain_chars for line in lines])
    content_chars = char_counts * [
        line.block.in_content and not signed_ancestors[line.block] for line in lines
    ]
    has_title = any(line.block.tag == "h1" and line.block.in_content for line in lines)
    if content_chars.any() and (
        has_title or 4 * content_chars.sum() >= char_counts.sum()
    ):
        char_counts = content_chars
    ratios = char_counts / np.maximum([line.tags for line in lines], 1)
    densities = np.sqrt(gaussian_smooth(np.minimum(ratios, _FULL_RATIO), sigma))
    return (densities >= cluster_threshold(densities)) & (char_counts > 0)


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _count_suspect_ancestors(
    page: _Page, prose_start: int
) -> dict[Element | None, int]:
    """Count suspects among each element and its ancestors. Those after ``prose_start`` count twice."""
    counts = {None: 0}
    for element in page.elements:
        counts[element] = counts[element.parent]
        if element in page.evidence.suspect:
            counts[element] += 1 + (page.evidence.contents[element].start > prose_start)
    return counts


def _find_anchor(page: _Page, sigma: float) -> Element | None:
    """Return the longest block in the box with the most dense text, weighted by the evidence.

    A box suspected of being boilerplate is ignored unless it follows a heading or has at least
    ``_STORY_CHARS`` characters.
    """
    prose_start = next(
        (i for i, x in enumerate(page.lines) if is_running_text(x)), len(page.lines)
    )
    evidence = page.evidence
    penalties = _count_suspect_ancestors(page, prose_start)
    page = page.without(
        {x for x in evidence.signed if evidence.contents[x].start > prose_start}
    )
    boxes = find_nearest_ancestors(
        page.elements, {element for element in page.elements if element.is_box}
    )
    char_counts, best_lines, box_headings, active_headings = Counter(), {}, {}, {}
    for line, is_dense in zip(page.lines, _dense_line_mask(page, sigma)):
        box, is_heading = boxes[line.block], line.block.tag in HEADING_TAGS
        if line.text and is_heading:
            active_headings[line.block.tag] = penalties[line.block]
        if is_dense and not is_heading:
            char_counts[box] += line.plain_chars
            candidates = best_lines.get(box, line), line
            best_lines[box] = max(
                candidates, key=lambda x: (-penalties[x.block], x.plain_chars)
            )
        box_headings.setdefault(box, set()).update(active_headings)
        if is_running_text(line):
            # Keep a heading active across an ad so that it applies to the text that follows.
            active_headings = {
                tag: penalty
                for tag, penalty in active_headings.items()
                if penalty < penalties[line.block]
            }

    def score_box(box: Element) -> float:
        penalty = penalties[best_lines[box].block]
        if penalty and not box_headings[box] and char_counts[box] < _STORY_CHARS:
            return 0
        net_evidence = ("h1" in box_headings[box]) - min(penalty, _MOST_DOUBTS)
        return min(char_counts[box], _FULL_BOX_CHARS) * _EVIDENCE_FACTOR**net_evidence

    if best_box := max(filter(score_box, char_counts), key=score_box, default=None):
        return best_lines[best_box].block
    return next(
        (x.block for x in page.lines if x.plain_chars and not penalties[x.block]), None
    )


def _remove_suspects(page: _Page, anchor: Element) -> _Page:
    """Remove suspect elements unless they contain the anchor or are ambiguous and article-like."""
    evidence = page.evidence
    ancestors = set(_iter_ancestors(anchor))

    def is_article_like(element: Element) -> bool:
        span = evidence.contents[element]
        first_lines = page.lines[span.start : min(span.start + 3, span.stop)]
        is_content = element.in_content or element.tag == "section"
        has_enough_prose = span.prose >= evidence.contents[anchor].prose
        return (is_content or has_enough_prose) and any(
            map(is_running_text, first_lines)
        )

    retained = ancestors.union(filter(is_article_like, evidence.ambiguous))
    return page.without(evidence.suspect - retained)


def _find_container(page: _Page, anchor: Element, dense_mask: np.ndarray) -> Element:
    """Return the anchor's declared content element, or else expand outward until reaching a menu."""
    ancestors = list(_iter_ancestors(anchor))
    contents = page.evidence.contents
    if content_ancestors := [element for element in ancestors if element.in_content]:
        return next(
            (element for element in content_ancestors if element.tag == "article"),
            content_ancestors[-1],
        )
    is_text = dense_mask | [
        line.plain_chars > 0 and line.block.tag in PROSE_TAGS for line in page.lines
    ]
    container = anchor
    prefix_sums = np.append(0, np.cumsum(is_text))
    for parent in ancestors[1:]:
        inner, outer = contents[container], contents[parent]
        has_menu = container.is_box and outer.links - inner.links >= _MENU_LINKS
        if parent.tag in PAGE_TAGS or has_menu:
            break
        inner_count, outer_count = (
            prefix_sums[x.stop] - prefix_sums[x.start] for x in (inner, outer)
        )
        if outer_count > inner_count or not container.is_box:
            container = parent
    return container


def _find_continuation(
    page: _Page, anchor: Element, dense_mask: np.ndarray, line_indices: Iterable[int]
) -> list[int]:
    """Return the ``line_indices`` that continue the article, up to the last dense element.

    Stop at the first element that contains a menu or whose markup differs from the article text.
    """
    ancestors = set(_iter_ancestors(anchor))
    accepted = []
    pending = []
    branches = find_nearest_ancestors(
        page.elements, {x for x in page.elements if x.parent in ancestors} | ancestors
    )
    for branch, group in groupby(line_indices, lambda i: branches[page.lines[i].block]):
        if not (text_indices := [i for i in group if page.lines[i].plain_chars]):
            continue
        blocks, anchor_markup = (page.lines[i].block for i in text_indices), (
            anchor.tag,
            anchor.names,
        )
        has_article_markup = any(
            x.tag in PROSE_TAGS or (x.tag, x.names) == anchor_markup for x in blocks
        )
        if (
            not has_article_markup
            or page.evidence.contents[branch].links >= _MENU_LINKS
        ):
            break
        pending += text_indices
        if dense_mask[text_indices].any() or (
            not branch.is_box and branch.parent is anchor.parent
        ):
            accepted += pending
            pending = []
    return accepted


def _is_navigation(line: Line, page: _Page) -> bool:
    """Check whether a line is mostly links and is not part of a sentence or plain-text list or row."""
    if not line.is_mostly_links or line.block.tag in _LINKABLE_TAGS:
        return False
    if line.block.tag not in _ENTRY_TAGS:
        return True
    parent_contents = page.evidence.contents[line.block.parent]
    return not parent_contents.prose or parent_contents.links >= _MENU_LINKS


def _select_article_lines(
    page: _Page, anchor: Element, dense_mask: np.ndarray
) -> list[Line]:
    """Select the article's lines from its container, excluding navigation.

    Unless the container is declared content, also include continuation lines from the title onward.
    """
    container = _find_container(page, anchor, dense_mask)
    span = page.evidence.contents[container]
    lines = page.lines
    line_indices = list(range(span.start, span.stop))
    if not container.in_content:
        title_index = max(
            (i for i in range(span.stop) if lines[i].block.tag == "h1"), default=0
        )
        preceding_lines = enumerate(lines[: span.start])
        menu_indices = [
            i
            for i, line in preceding_lines
            if line.block.tag == "li" and not line.plain_chars
        ]
        preceding_indices = range(
            span.start - 1, max(title_index, *menu_indices, 0) - 1, -1
        )
        line_indices += _find_continuation(page, anchor, dense_mask, preceding_indices)
        line_indices += _find_continuation(
            page, anchor, dense_mask, range(span.stop, len(lines))
        )
    selected = (lines[i] for i in sorted(line_indices) if lines[i].text)
    return [line for line in selected if not _is_navigation(line, page)]


def _strip_comment_section(lines: list[Line]) -> list[Line]:
    """Remove a trailing section whose heading indicates comments or ads."""
    end, top_heading = len(lines), "h7"
    for i, line in reversed(list(enumerate(lines))):
        if line.block.tag in HEADING_TAGS and line.block.tag < top_heading:
            top_heading = line.block.tag
            if is_boilerplate_label(line) and any(map(is_running_text, lines[:i])):
                end = i
    return lines[:end]


def _trim_boilerplate(lines: list[Line], page: _Page, anchor: Element) -> list[Line]:
    """Trim signed entries after the body, leading and trailing link lines, and orphaned headings."""
    signed_ancestors = find_nearest_ancestors(
        page.elements, page.evidence.signed.difference(_iter_ancestors(anchor))
    )
    prose_indices = (
        i
        for i, x in enumerate(lines)
        if not signed_ancestors[x.block] and is_running_text(x)
    )
    end = max(prose_indices, default=len(lines))
    lines = lines[:end] + [
        line for line in lines[end:] if not signed_ancestors[line.block]
    ]
    retained = set(lines)
    orphaned = {
        line
        for line, next_line in zip(page.lines, page.lines[1:])
        if next_line not in retained
    }
    text_indices = [
        i for i, x in enumerate(lines) if x.block.tag == "h1" or not x.is_mostly_links
    ]
    while (
        len(text_indices) > 1
        and lines[text_indices[-1]].block.tag in HEADING_TAGS
        and lines[text_indices[-1]] in orphaned
    ):
        text_indices.pop()
    return lines[text_indices[0] : text_indices[-1] + 1] if text_indices else lines


def _find_preceding_title(
    lines: list[Line], page: _Page, page_with_suspects: _Page
) -> list[Line]:
    """Return the title that precedes ``lines``, unless it appears to be the site name.

    It is treated as the site name if at least two signals hold: it is inside a suspect element, a
    menu follows it, or the article starts with its own heading.
    """
    if not lines or any(line.block.tag == "h1" for line in lines):
        return []
    preceding_lines = page_with_suspects.lines[: page.lines.index(lines[0])]
    if not (
        title_indices := [
            i for i, x in enumerate(preceding_lines) if x.block.tag == "h1" and x.text
        ]
    ):
        return []
    site_name_signals = (
        not page.lines[title_indices[-1]].text,
        any(
            line.block.tag in ("li", "nav")
            for line in preceding_lines[title_indices[-1] :]
        ),
        lines[0].block.tag in HEADING_TAGS,
    )
    return [preceding_lines[title_indices[-1]]] if sum(site_name_signals) < 2 else []


def extract_article(html: str, sigma: float = 1.0) -> str:
    """Return a page's article text, one block per line in document order, or an empty string."""
    elements, lines = parse_html_lines(html)
    evidence = collect_boilerplate_evidence(elements, lines)
    page_with_suspects = _Page(elements, lines, evidence).without(evidence.certain)
    if not lines or not (anchor := _find_anchor(page_with_suspects, sigma)):
        return ""
    page = _remove_suspects(page_with_suspects, anchor)
    candidate_lines = _select_article_lines(page, anchor, _dense_line_mask(page, sigma))
    article_lines = _trim_boilerplate(
        _strip_comment_section(candidate_lines), page, anchor
    )
    return "\n".join(
        line.text
        for line in _find_preceding_title(article_lines, page, page_with_suspects)
        + article_lines
    )


def extract_main_text(
    pages: DataFrame, sigma: float = 1.0, *, html: str = "html"
) -> DataFrame:
    """Add each page's article ``text`` and its length ``n_chars``, without a shuffle.

    Character references are decoded and whitespace within a block is collapsed. Malformed HTML is
    parsed on a best-effort basis, in time linear in the page size. Null, empty and boilerplate-only
    pages produce an empty string, and ties between regions go to the first. Rows are processed
    independently, so duplicates get identical results and empty input gives empty output. The new
    columns replace any existing columns of the same name.
    """

    def extract_batch(texts: list[str]) -> list[str]:
        return [extract_article(page, sigma) for page in texts]

    extracted = pages.withColumn(
        "text", map_texts(html, lambda: extract_batch, pa.string())
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
