"""Parse a web page into lines, one per block of text, using a streaming HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags for running text, followed by those for page layout.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption table caption thead tbody tfoot tr th "
    "address details summary hgroup".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "html head body main article section div td center header footer nav aside menu form fieldset "
    "dialog br hr".split()
)
_CONTENT_TAGS = frozenset(["article", "main"])
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is never rendered as prose.
_SKIPPED_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video select textarea "
    "button dialog".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_ADVERT_ATTRIBUTES = frozenset(
    "data-ad data-ad-slot data-ad-client data-ad-unit".split()
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with ``names`` extracted from its attributes.

    ``is_box`` marks a layout container. ``in_content`` marks an element within a declared article
    or main section.
    """

    tag: str
    names: str
    parent: Element | None
    is_box: bool = True
    is_paid_link: bool = False
    unread: bool = False
    in_link: bool = False
    in_content: bool = False
    block: Element | None = None


class Line:
    """The text fragments (``pieces``) of one ``block``, and the count of ``tags`` since the last line."""

    __slots__ = ("block", "pieces", "plain_chars", "tags", "text")

    def __init__(
        self, block: Element, pieces: list[tuple[str, Element]], tag_count: int
    ) -> None:
        self.block = block
        self.pieces = pieces
        self.tags = tag_count
        self.text = " ".join("".join([text for text, _ in pieces]).split())
        link_chars = sum([len(text.strip()) for text, owner in pieces if owner.in_link])
        self.plain_chars = max(len(self.text) - link_chars, 0)

    @property
    def is_mostly_links(self) -> bool:
        """Whether more than half of the text is link text."""
        return 2 * self.plain_chars < len(self.text)


def find_nearest_ancestors(
    elements: list[Element], marked: set[Element]
) -> dict[Element, Element | None]:
    """Map each element to its nearest ancestor-or-self in ``marked``, or None if there is none."""
    ancestors = {}
    for element in elements:
        ancestors[element] = (
            element if element in marked else ancestors.get(element.parent)
        )
    return ancestors


def _extract_element_names(tag: str, attributes: dict[str, str]) -> str:
    """Extract an element's names from its attributes. Heading ids only repeat the text, so skip them."""
    names = [
        attributes[name] for name in ("class", "role", "itemprop") if name in attributes
    ]
    if "id" in attributes and tag not in HEADING_TAGS:
        names.append(attributes["id"])
    if (
        attributes.keys() & _ADVERT_ATTRIBUTES
        or attributes.get("aria-label", "").lower() == "advertisement"
    ):
        names.append("advert")
    return " ".join(names)


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._open = root = Element("", "", None)
        root.block = root
        self.elements, self.lines = [root], []
        self._open_tags = Counter()
        self._pieces = []
        self._tags = 0

    def _end_line(self) -> None:
        if any(not text.isspace() for text, _ in self._pieces):
            self.lines.append(Line(self._open.block, self._pieces, self._tags))
            self._tags = 0
        self._pieces = []

    def _close(self, tag: str) -> None:
        while True:
            element = self._open
            if element.block is element:
                self._end_line()
            self._open_tags[element.tag] -= 1
            self._open = element.parent
            if element.tag == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            tags_to_close = (
                set() if tag == "br" else {"p", "head", *_IMPLIED_END_TAGS.get(tag, ())}
            )
            while self._open.block.tag in tags_to_close:
                self._close(self._open.block.tag)
        self._tags += 1
        if tag in _VOID_TAGS:
            if (
                tag == "input"
                and ("type", "hidden") not in attrs
                and "disabled" not in dict(attrs)
            ):
                control = Element(
                    tag, "", self._open, is_box=False, block=self._open.block
                )
                self.elements.append(control)
            return
        attributes = {name: value or "" for name, value in attrs}
        parent = self._open
        is_hidden = bool(attributes) and (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_RE.search(attributes.get("style", "")) is not None
        )
        self._open = Element(
            tag,
            _extract_element_names(tag, attributes) if attributes else "",
            parent,
            is_box=tag in _BLOCK_TAGS and tag not in PROSE_TAGS,
            is_paid_link="sponsored" in attributes.get("rel", ""),
            unread=parent.unread
            or tag in _SKIPPED_TAGS
            or is_hidden
            and tag not in ("html", "body"),
            in_link=parent.in_link or tag == "a" and "href" in attributes,
            in_content=parent.in_content
            or tag in _CONTENT_TAGS
            or attributes.get("role") in _CONTENT_TAGS,
        )
        self._open.block = self._open if tag in _BLOCK_TAGS else parent.block
        self._open_tags[tag] += 1
        self.elements.append(self._open)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if data and not self._open.unread:
            self._pieces.append((data, self._open))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._end_line()


def parse_html_lines(html: str) -> tuple[list[Element], list[Line]]:
    """Return a page's elements (parents first) and visible lines, both in document order."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.elements, parser.lines
