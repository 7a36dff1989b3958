"""Collect evidence of boilerplate from the names and structure of a page's elements.

Some evidence is conclusive, such as a ``nav`` element or a container with only links. A name is
only a weak signal, since the wrapper of a whole article may be called "sidebar-left". A single
bottom-up pass collects both kinds.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache

from lootsmith.llm.html_lines import HEADING_TAGS, PROSE_TAGS, Element, Line

# Tags and id, class or role tokens that mark content outside the article.
_BOILERPLATE_TAGS = frozenset("nav aside footer menu".split())
_ADVERT_NAMES = frozenset("ad ads advert advertisement sponsor sponsored promo".split())
_BOILERPLATE_NAMES = _ADVERT_NAMES | frozenset(
    "nav navbar navigation menu pagination toolbar topbar masthead banner contentinfo copyright "
    "foot complementary rail recommended share sharing cookie cookies consent gdpr notice popup "
    "modal dialog subscribe signup login form reply replies disqus".split()
)
# Stems that indicate boilerplate even inside a longer word, as in "sitefooter".
_BOILERPLATE_STEM_RE = re.compile(
    "comment(?!ary)|footer|sidebar|advert|adsby|breadcrumb|newsletter"
)
# Names that are also used for article content.
_AMBIGUOUS_NAMES = frozenset(
    "widget side aside related social alert search discussion".split()
)
# Modifier classes describe what an element contains or is about, not what it is.
_MODIFIER_RE = re.compile(
    r"(?:^|(?<=[\s_-]))(?:has|with|without|no|tag|category)[-_]\S*"
)
# First-line labels of advert and comment containers, in English, German, French and Spanish.
_ADVERT_PATTERN = "advert(?:isement)?|sponsored|anzeige|werbung|publicité|publicidad"
_COMMENTS_PATTERN = (
    r"(?:readers?\W+|user )?comments|replies|\d (?:comment|responses?)|leave a (?:comment|reply)"
    r"|kommentare|commentaires|comentarios"
)
_BOILERPLATE_LABEL_RE = re.compile(
    rf"[\W\d]*(?:ads?|{_ADVERT_PATTERN}|{_COMMENTS_PATTERN})[\W\d]*", re.IGNORECASE
)
_ADVERT_LABEL_RE = re.compile(rf"\W*(?:{_ADVERT_PATTERN})\W*", re.IGNORECASE)
# Labels for an article's steps and notes, which must not be mistaken for comment bylines.
_SECTION_LABEL_RE = re.compile(
    r"(?:step|part|stage|phase|tip|note|warning|example|summary|conclusion|schritt|étape|paso"
    r"|one|two|three|four|five|first|second|third|next|then|finally)\b|\d\d?(?:$|[.):](?!\d))",
    re.IGNORECASE,
)
_BYLINE_RE = re.compile(
    r"(?i)\b(?:says|said|wrote|posted|replied|ago|schrieb|écrit|dijo)\b"
)
_ARTICLE_NAMES = frozenset("article entry post story".split())
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

PAGE_TAGS = frozenset(["", "html", "body"])
_FORM_TAGS = frozenset("form input textarea select button".split())
_EMBEDDED_CONTENT_TAGS = frozenset("pre table figure".split())
_QUOTE_TAGS = frozenset("blockquote figure".split())
_BYLINE_CHARS, _PROMPT_CHARS = 60, 300


@dataclass(slots=True)
class ContentStats:
    """Content statistics for an element's lines, from ``start`` to ``stop`` (exclusive).

    ``prose`` counts characters outside links, headings and definite boilerplate. ``links`` counts
    standalone links, as in a menu. A form control propagates only to the nearest container, and a
    footer only to its parent.
    """

    start: int
    stop: int = 0
    prose: int = 0
    links: int = 0
    has_title: bool = False
    has_exhibit: bool = False
    has_control: bool = False
    has_clutter: bool = False
    has_footer: bool = False


@dataclass(frozen=True)
class BoilerplateEvidence:
    """Elements classified as definite (``certain``) or possible (``suspect``) boilerplate.

    ``ambiguous`` holds the suspects whose only evidence is an inconclusive name. ``signed`` holds
    elements with a byline, which count as comments or teasers unless the article continues after
    them.
    """

    contents: dict[Element, ContentStats]
    certain: set[Element] = field(default_factory=set)
    suspect: set[Element] = field(default_factory=set)
    ambiguous: set[Element] = field(default_factory=set)
    signed: set[Element] = field(default_factory=set)


def is_running_text(line: Line) -> bool:
    """Return whether a line is at least a sentence, rather than a heading, label or link."""
    is_sentence = len(line.text) > _BYLINE_CHARS or line.text.endswith(
        (".", "!", "?", "。")
    )
    return (
        is_sentence and line.block.tag not in HEADING_TAGS and not line.is_mostly_links
    )


def is_boilerplate_label(line: Line) -> bool:
    """Return whether a line is only a label introducing adverts or comments."""
    return (
        len(line.text) <= _BYLINE_CHARS
        and _BOILERPLATE_LABEL_RE.fullmatch(line.text) is not None
    )


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(
        map(str.lower, _NAME_TOKEN_RE.findall(_MODIFIER_RE.sub("", names)))
    )


def _has_boilerplate_name(element: Element) -> bool:
    if not element.names and element.tag not in ("header", "form"):
        return False
    tokens = _tokenize_names(f"{element.tag} {element.names}")
    if tokens & _BOILERPLATE_NAMES or _BOILERPLATE_STEM_RE.search(" ".join(tokens)):
        return True
    context_tokens = tokens | _tokenize_names(element.parent.names)
    return "header" in tokens and not (
        element.in_content or context_tokens & _ARTICLE_NAMES
    )


def _name_matches_heading(element: Element, first_line: Line) -> bool:
    """Return whether an element's name just repeats its heading, as in a "market-share" section."""
    tokens = _tokenize_names(element.names)
    is_neutral = not (
        tokens & _ADVERT_NAMES or _BOILERPLATE_STEM_RE.search(" ".join(tokens))
    )
    matches_heading = (
        first_line.block.tag in HEADING_TAGS
        and tokens == _tokenize_names(first_line.text)
    )
    return matches_heading and is_neutral and not tokens <= _BOILERPLATE_NAMES


def _find_inline_elements(elements: list[Element], lines: list[Line]) -> set[Element]:
    """Return elements that belong to the surrounding text, excluding those named as adverts.

    These are words within a sentence, code tokens and quote attributions.
    """
    text_elements = {
        owner for line in lines for text, owner in line.pieces if not text.isspace()
    }

    def is_inline(element: Element) -> bool:
        if element.block is element:
            return element.tag == "footer" and element.parent.tag in _QUOTE_TAGS
        in_sentence = (
            element.parent in text_elements and element.block.tag in PROSE_TAGS
        )
        return element.block.tag == "pre" or (in_sentence and not element.in_link)

    return {
        x
        for x in elements[1:]
        if is_inline(x) and not _tokenize_names(x.names) & _ADVERT_NAMES
    }


def _is_byline(line: Line) -> bool:
    if line.is_mostly_links:
        return not line.text.endswith(".")
    if (
        is_running_text(line)
        or line.block.tag in HEADING_TAGS
        or _SECTION_LABEL_RE.match(line.text)
    ):
        return False
    return line.block.tag != "p" or _BYLINE_RE.search(line.text) is not None


def _has_byline(element: Element, stats: ContentStats, lines: list[Line]) -> bool:
    if element.tag == "article" and stats.has_footer and not stats.has_title:
        if any(
            x and x.tag == "article" for x in (element.parent, element.parent.parent)
        ):
            return True
    if stats.stop - stats.start < 2 or stats.has_title or stats.has_exhibit:
        return False
    first_line = lines[stats.start]
    starts_with_list = (
        first_line.block.tag in ("li", "dt") and first_line.block is not element
    )
    return (
        element.tag in ("div", "li", "article")
        and not starts_with_list
        and _is_byline(first_line)
    )


def _has_boilerplate_structure(
    element: Element, stats: ContentStats, first_line: Line
) -> bool:
    """Return whether a container has links or forms but no prose, or starts with a boilerplate label.

    A paragraph or single-value table cell is boilerplate only if it is an advert label.
    """
    if element.is_box and first_line.text.startswith("©"):
        return True
    is_value_cell = (
        element.tag == "td" and stats.stop - stats.start == 1 and stats.links <= 1
    )
    if is_value_cell or not element.is_box:
        return (
            stats.stop - stats.start == 1
            and _ADVERT_LABEL_RE.fullmatch(first_line.text) is not None
        )
    return (stats.has_clutter and not stats.prose) or is_boilerplate_label(first_line)


def _is_subheading(element: Element, stats: ContentStats, lines: list[Line]) -> bool:
    """Return whether a "header" is a single heading within running text, not the page header."""
    if stats.stop - stats.start != 1 or stats.start == 0 or stats.stop == len(lines):
        return False
    prev_line, line, next_line = lines[stats.start - 1 : stats.stop + 1]
    is_header = line.block.tag in HEADING_TAGS and "header" in _tokenize_names(
        f"{element.tag} {element.names}"
    )
    return (
        is_header
        and not stats.has_title
        and is_running_text(prev_line)
        and is_running_text(next_line)
    )


def _compute_direct_stats(
    elements: list[Element], lines: list[Line]
) -> dict[Element, ContentStats]:
    stats_by_element = {element: ContentStats(len(lines)) for element in elements}
    for i, line in enumerate(lines):
        stats = stats_by_element[line.block]
        stats.start, stats.stop, stats.has_title = (
            min(stats.start, i),
            i + 1,
            line.block.tag == "h1",
        )
        if line.block.tag in HEADING_TAGS:
            continue
        if line.is_mostly_links and line.block.tag != "p":
            stats.has_clutter = True
            stats.links += sum(owner.in_link for _, owner in line.pieces)
        else:
            stats.prose += max(line.plain_chars, 1)
    return stats_by_element


def _merge_stats_into_parent(
    element: Element,
    stats: ContentStats,
    parent_stats: ContentStats,
    is_boilerplate: bool,
) -> None:
    parent_stats.start, parent_stats.stop = min(parent_stats.start, stats.start), max(
        parent_stats.stop, stats.stop
    )
    parent_stats.links += stats.links
    parent_stats.has_footer |= element.tag == "footer"
    parent_stats.has_control |= element.tag in _FORM_TAGS or element.is_paid_link
    if is_boilerplate:
        parent_stats.has_clutter |= stats.has_clutter or element.tag == "form"
        return
    parent_stats.prose += stats.prose
    parent_stats.has_title |= stats.has_title or element.tag == "main"
    parent_stats.has_exhibit |= (
        stats.has_exhibit or element.tag in _EMBEDDED_CONTENT_TAGS
    )
    parent_stats.has_control |= stats.has_control and not element.is_box
    parent_stats.has_clutter |= stats.has_clutter


def collect_boilerplate_evidence(
    elements: list[Element], lines: list[Line]
) -> BoilerplateEvidence:
    """Collect boilerplate evidence for each element of a page."""
    evidence = BoilerplateEvidence(_compute_direct_stats(elements, lines))
    boilerplate_starts = set()
    inline_elements = _find_inline_elements(elements, lines)
    for element in reversed(elements[1:]):
        stats = evidence.contents[element]
        is_text = element in inline_elements or _is_subheading(element, stats, lines)
        if element.tag not in PAGE_TAGS and element.tag != "main" and not is_text:
            is_untitled_box = element.is_box and stats.stop > 0 and not stats.has_title
            is_call_to_action = (
                stats.has_control
                and stats.prose <= _PROMPT_CHARS
                and not stats.has_exhibit
            )
            has_suspect_name = _has_boilerplate_name(element)
            first_line = lines[stats.start] if stats.stop else None
            is_topic = (
                has_suspect_name
                and is_untitled_box
                and _name_matches_heading(element, first_line)
            )
            is_flagged = (has_suspect_name and not is_topic) or (
                is_untitled_box and is_call_to_action
            )
            is_suspect = (
                is_flagged
                or is_topic
                or bool(_tokenize_names(element.names) & _AMBIGUOUS_NAMES)
            )
            # A first line is evidence for its own container, not every ancestor that starts with it.
            is_candidate = is_untitled_box or (
                element.tag == "p" and first_line is not None
            )
            should_check_structure = is_candidate and (
                stats.start not in boilerplate_starts or not stats.prose
            )
            if (
                element.tag in _BOILERPLATE_TAGS
                or (is_suspect and not stats.stop)
                or (
                    should_check_structure
                    and _has_boilerplate_structure(element, stats, first_line)
                )
            ):
                evidence.certain.add(element)
                if element.tag != "p":
                    boilerplate_starts.add(stats.start)
            elif is_suspect:
                evidence.suspect.add(element)
                if not is_flagged:
                    evidence.ambiguous.add(element)
            if stats.start not in boilerplate_starts and _has_byline(
                element, stats, lines
            ):
                evidence.signed.add(element)
        _merge_stats_into_parent(
            element,
            stats,
            evidence.contents[element.parent],
            element in evidence.certain,
        )
    return evidence
