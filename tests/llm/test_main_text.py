"""Tests for main text extraction, using synthetic HTML pages."""

from __future__ import annotations

import html
import random
import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lootsmith.llm.main_text import (
    cluster_threshold,
    extract_main_text,
    extract_article,
    gaussian_smooth,
)
from lootsmith.llm.queries import page_articles
from tests.llm.corpus import documents, prose, with_extra_columns

FIRST = prose(60, 1)
SECOND = prose(40, 2)
ASIDE = prose(14, 3)
BODY = (
    f"<h1>Title</h1><p>{FIRST}</p><h2>Part</h2><p>Short.</p><p>{SECOND}</p><p>End.</p>"
)
ARTICLE = f"Title\n{FIRST}\nPart\nShort.\n{SECOND}\nEnd."
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENTS = "".join(f"<div><b>reader</b><p>{prose(70, n)}</p></div>" for n in range(5))
COMMENT_LIST = f"<h3>Remarks</h3><ol>{COMMENTS.replace('div>', 'li>')}</ol>"
TEASERS = "".join(
    f"<article><h3><a href=/{n}>More</a></h3><p>{ASIDE}</article>" for n in range(9)
)
TOP, BOTTOM = BODY.replace("<h2>", "|<h2>").split("|")

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f"<section id=comments><article>{COMMENTS}</article></section></main><aside>{ASIDE}</aside>",
    "named": f"<div class=cookieNotice>{ASIDE}</div><div class='page has-sidebar'><div>{BODY}"
    f"<div class=ad-slot>{ASIDE}</div></div><div id=sidebar>{ASIDE}</div></div>",
    "unnamed": f"<div>{MENU}</div><div>{ASIDE}</div><div>{MENU}</div><div>{BODY}</div>"
    f"<div><h3>Remarks</h3>{COMMENTS}</div><div>{MENU}{ASIDE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td colspan=2>{ASIDE}</table>",
    "in a form": f"<form><div>{BODY}</div></form><form><p>{ASIDE}<button>Send</button></form>",
    "title apart": f"<div><h1>Title</h1></div><div>{BODY.removeprefix('<h1>Title</h1>')}</div>",
    "titled post": f"<div class=post><header><h1>Title</h1></header>"
    f"{BODY.partition('</h1>')[2]}</div>",
    "titled site": f"<div><h1>Site</h1>{MENU}</div><div class=a>{prose(30, 4)}</div>"
    f"{MENU}<div>{BODY}",
    "remarks inside": f"<div>{MENU}</div><div>{BODY}<div><h3>Remarks</h3>{COMMENTS}</div></div>",
    "boxed paragraphs": f"<div>{BODY.replace('<p>', '<div class=x>').replace('</p>', '</div>')}"
    f"</div><div class=y>{ASIDE}</div>",
    "sections": f"<div>{MENU}</div><div><section><h1>Title</h1><p>{FIRST}</section><section>"
    f"<h2>Part</h2><p>Short.</section><section><p>{SECOND}<p>End.</section></div>",
    "line breaks": f"<div>{MENU}</div><div>{ARTICLE.replace(chr(10), '<br>')}</div>",
    "hidden": f"<title>{ASIDE}</title><script>let a = '<p>{ASIDE}</p>'</script><div>{BODY}{MENU}"
    f"<p hidden>{ASIDE}<p style='display: none'>{ASIDE}</p><!-- {ASIDE} --></div>",
    "anchored heading": f"<article>{BODY.replace('<h2>', '<h2 id=related-work>')}</article>",
    "tagged post": f"<article class='tag-social has-comments'>{BODY}</article><div>{COMMENTS}</div>",
    "listed remarks inside": f"<div>{BODY}<div>{COMMENT_LIST}</div></div>",
    "listed remarks outside": f"<div>{BODY}</div><div>{COMMENT_LIST}</div>",
    "remarks as articles": f"<article>{BODY}<section>{COMMENTS.replace('div>', 'article>')}",
    "remarks as a section": f"<main><section>{BODY}</section><section><h3>Yours</h3>{COMMENTS}",
    "one long remark": f"<div class=a>{BODY}</div><div><div><b>reader</b><p>{prose(1_500, 9)}",
    "split by an advert": f"<div><div class=a>{TOP}</div><div class=ad>{ASIDE}</div>"
    f"<div class=b>{BOTTOM}</div></div>",
    "lead in a box": f"<div><h1>Title</h1><div class=a><p>{FIRST}</div><div class=b>{BOTTOM}",
    "teasers": f"<div>{MENU}</div><div>{BODY}</div><div>{TEASERS}</div>",
    "long notice": f"<div class=a><p>{prose(200, 9)}<button>OK</button></div><div>{BODY}</div>",
    "captioned advert": f"<article>{TOP}<div><i>Anzeige</i><p>{ASIDE}</div>{BOTTOM}</article>",
    "paid link": f"<article>{TOP}<div>{ASIDE} <a rel=sponsored href=x>Buy</a></div>{BOTTOM}",
    "advert slots": f"<article>{TOP}<div data-ad-slot=3>{ASIDE}</div>"
    f"<div aria-label=Advertisement>{ASIDE}</div>{BOTTOM}</article>",
    "compound names": f"<div>{BODY}<p class=commentlist>{ASIDE}<div id=sitefooter>{ASIDE}",
    "no box of its own": f"<div>{ASIDE}</div>{MENU}{BODY}<hr><div>&copy; {ASIDE}</div>",
    "site name as h1": f"<div><h1>Site</h1>{MENU}</div><div>{BODY.replace('h1>', 'h2>')}</div>",
    "rows of links": f"<div><p><a href=/>Home</a> / <a href=n>News</a>{BODY}<p><a href=p>Print</a>",
    "headed links": f"<article>{TOP}<div><h3>More</h3>{MENU}</div>{BOTTOM}<h3>More</h3>{MENU}",
    "loose controls": f"<article>{BODY}<div><p>{ASIDE}</p><label>Mail</label><input></div>",
    "headed form": f"<div>{BODY}<div><h3>Write to us</h3><form><textarea></textarea></form></div>",
    "advert label": f"<article>{TOP}<p>Advertisement</p>{BOTTOM}</article>",
    "labelled advert": f"<article>{TOP}<div><p>Advertisement<p>{ASIDE}</div>{BOTTOM}</article>",
    "advert in a sentence": f"<div>{BODY.replace('End.', 'End. <span class=ad>Buy</span>')}</div>",
    "loose comments": f"<div>{BODY}<h3>Reader comments</h3><p>{ASIDE}<h4>Jo</h4><p>{ASIDE}</div>",
    "counted responses": f"<div>{BODY}<div><h3>2 Responses</h3><p>{ASIDE}</div></div>",
    "remarks signed below": f"<article>{BODY}<div><article><p>{ASIDE}</p><footer>Jo</footer>",
    "short names": f"<div>{BODY}</div><div class=right-rail><p>{ASIDE}</div><p id=foot>{ASIDE}",
    "twin sidebar": f"<div><div>{BODY}</div><div><h3>About</h3><p>{prose(80, 8)}</p>{MENU}</div>",
}

# Article elements that resemble boilerplate, paired with their expected output lines.
INSETS = {
    "steps": (
        f"<ol><li><b>One</b><p>{ASIDE}<li><b>Two</b><p>{ASIDE}</ol>",
        ["One", ASIDE, "Two", ASIDE],
    ),
    "boxed steps": (
        f"<div><div><b>One</b><p>{ASIDE}</div><div><b>Two</b><p>{ASIDE}</div></div>",
        ["One", ASIDE, "Two", ASIDE],
    ),
    "code": ("<div><button>Copy</button><pre>a  =\n1</pre></div>", ["a = 1"]),
    "table": ("<table><tr><th>a<th>b<tr><td>1<td>2</table>", ["a", "b", "1", "2"]),
    "figure": (
        "<figure><img src=x><figcaption>A view</figcaption></figure>",
        ["A view"],
    ),
    "quotation": (f"<blockquote><p>{ASIDE}</blockquote>", [ASIDE]),
    "linked sentence": (
        "<p><a href=x>See the whole report.</a></p>",
        ["See the whole report."],
    ),
    "commentary": (f"<div class=commentary><p>{ASIDE}</div>", [ASIDE]),
    "coloured code": (
        "<pre><b>a</b> <i class=hljs-comment># set</i></pre>",
        ["a # set"],
    ),
    "named words": (
        "<p>It has <span class=market-share>42%</span>.</p>",
        ["It has 42%."],
    ),
    "quoted author": (
        f"<blockquote><p>{ASIDE}<footer>Ann</footer></blockquote>",
        [ASIDE, "Ann"],
    ),
    "linked entry": (
        "<ul><li><a href=x>The study</a><li>A talk</ul>",
        ["The study", "A talk"],
    ),
    "telling cells": (
        "<table><tr><td>Comments<td><a href=x>12</a></table>",
        ["Comments", "12"],
    ),
    "ticked list": (
        "<div><ul><li><input type=checkbox disabled> Milk</ul></div>",
        ["Milk"],
    ),
    "boxed heading": (
        "<div><h2>Notes</h2><span class=toolbar>Edit</span></div>",
        ["Notes"],
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_article(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == ARTICLE


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize("inset", INSETS)
def test_keeps_article_elements_that_resemble_boilerplate(inset, wrapper):
    markup, lines = INSETS[inset]
    actual = extract_article(
        f"<body>{MENU}<{wrapper}>{TOP}{markup}{BOTTOM}</{wrapper}><div>{COMMENTS}"
    )
    assert actual == ARTICLE.replace("Part", "\n".join([*lines, "Part"]))


PARAGRAPHS = [f"{prose(count, count)}." for count in (90, 12, 35, 8)]
A, B, C, D = (f"<p>{text}</p>" for text in PARAGRAPHS)
# All text in these pages is article content, except between ``<!--(-->`` and ``<!--)-->``.
WHOLE_ARTICLES = {
    "grid": "<main>"
    + "".join(f"<div class=row><div class=col>{x}</div></div>" for x in (A, B, C, D)),
    "closing sections": f"<article><h1>T</h1>{A}<div><div><h2>U</h2>{B}</div><div><h2>V</h2>{C}",
    "intro and outro": f"<div><div class=intro>{PARAGRAPHS[3]}</div><div class=body>{A}{C}</div>"
    f"<div class=outro>{PARAGRAPHS[1]}</div></div>",
    "unwrapped parts": f"<h1>T</h1><div class=intro>{D}</div><div>{A}</div><div class=outro>{B}",
    "scholarly sections": f"<article><h1>T</h1>{A}<section id=discussion><h2>Discussion</h2>{B}"
    f"</section><section id=related-work><h2>Related work</h2>{C}</section></article>",
    "topical section": f"<article><h1>T</h1>{A}<section id=market-share><h2>Market share</h2>{B}",
    "section on comments": f"<article><h1>T</h1>{A}<h2>Comments</h2>{B}<h2>Variables</h2>{C}",
    "section headers": f"<div><h1>T</h1>{A}<h2 class=section-header>U</h2>{B}"
    f"<section><header><h2>V</h2></header>{C}</section></div>",
    "modified wrapper": f"<div class='content has-sidebar'><h2>T</h2>{A}{B}</div>",
    "suspect wrapper": f"<div class=sidebar-left><h2>T</h2>{A}{B}<!--(--><div id=sidebar>{C}",
    "page-wide form": f"<form><div><h2>T</h2>{A}{B}</div></form>",
    "tagged body": f"<h1>T</h1><article class='post tag-social'>{A}{B}</article>",
    "widget body": f"<h1>T</h1><div class=text-widget-container>{A}{B}</div>",
    "lead and widget": f"<div><h1>T</h1>{C}<div class=widget>{A}{B}</div></div>",
    "own header": f"<div><header><h1>T</h1></header>{A}{B}</div>",
    "closing steps": f"<article><h1>T</h1>{A}<div><div><b>Step 1</b>{B}</div><div><b>Step 2</b>{C}",
    "closing list": f"<div><h1>T</h1>{A}<div><ul>{'<li>item' * 30}</ul></div></div>",
    "one comment": f"<div><h1>T</h1>{A}{B}<!--(--><div><div><b>reader42</b>{C}</div></div>",
    "one signed comment": f"<article><h1>T</h1>{A}<!--(--><div><p>Jo wrote:</p>{C}</div>",
    "advert first": f"<div><!--(--><div><i>Advertisement</i>{B}</div><!--)--><h2>T</h2>{A}{C}",
    "comments outweigh": f"<h1>T</h1>{D}<!--(--><div id=comments><div>{A}{A}{A}</div></div>",
    "advert and no article": f"<!--(--><div class=ad>{PARAGRAPHS[1]}</div><article></article>",
    "first of equals": f"<article>{A}</article><!--(--><article>{A.upper()}</article>",
}


@pytest.mark.parametrize("name", WHOLE_ARTICLES)
def test_keeps_all_article_parts_regardless_of_size_structure_or_name(name):
    article = re.sub(r"<!--\(-->.*?(<!--\)-->|$)", "", WHOLE_ARTICLES[name])
    expected = "\n".join(filter(None, re.split("<.*?>", article)))
    assert extract_article(f"<body><nav>{MENU}</nav>{WHOLE_ARTICLES[name]}") == expected


def random_layout(rng: random.Random) -> tuple[str, str]:
    """Return a page with random nesting and class names, and its expected article text."""
    neutral_classes = [
        "",
        "row",
        "col-8",
        "x7f",
        "text",
        "has-sidebar",
        "tag-social",
        "no-ads",
    ]
    misleading_classes = [
        *neutral_classes,
        "widget",
        "sidebar-right",
        "comments-open",
        "search",
        "ad-free",
    ]
    boilerplate = [
        f"<div class=ad>{ASIDE}</div>",
        f"<aside>{ASIDE}</aside>",
        *[""] * 12,
    ]

    def wrap(markup: str, class_names: list[str]) -> str:
        tag = rng.choice(["div", "div", "section"])
        return f"<{tag} class='{rng.choice(class_names)}'>{markup}</{tag}>"

    def nest_blocks(blocks: list[str]) -> str:
        split_index = rng.randrange(len(blocks))
        if not split_index:
            return "".join(blocks)
        parts = (
            nest_blocks(part) for part in (blocks[:split_index], blocks[split_index:])
        )
        sections = (
            wrap(part, neutral_classes) if rng.randrange(3) else part for part in parts
        )
        return rng.choice(boilerplate).join(sections)

    lines = [(rng.choice(["h1", "h2"]), "Title")]
    for _ in range(rng.randint(2, 9)):
        lines += [("h3", prose(3, rng.random()))] * (rng.random() < 0.2)
        lines.append(("p", f"{prose(rng.choice([4, 15, 40, 120]), rng.random())}."))
    page = nest_blocks([f"<{tag}>{text}</{tag}>" for tag, text in lines])
    page = rng.choice(
        ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"]
    ).format(page)
    for _ in range(rng.randrange(3)):
        page = wrap(page, misleading_classes)
    comments = rng.choice(
        [f"<div id=comments>{COMMENTS}</div>", f"<div>{COMMENTS}</div>", ""]
    )
    return f"<div>{MENU}</div>{page}{comments}<footer>{ASIDE}", "\n".join(
        text for _, text in lines
    )


def test_extracts_article_from_random_layouts():
    layouts = {seed: random_layout(random.Random(seed)) for seed in range(1_000)}
    assert [
        seed for seed, (page, text) in layouts.items() if extract_article(page) != text
    ] == []


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<p> fish\n&amp;\t<b>ch</b>ips &#x263A; &lt;b&gt; <a href=x>here</a> </p><p> </p>"
    assert extract_article(page) == "fish & chips ☺ <b> here"


def test_smoothing_preserves_sum_and_threshold_separates_clusters():
    smoothed = gaussian_smooth(np.array([0.0, 0, 0, 90, 0, 0, 0]), 1.0)
    assert (
        smoothed.sum() == pytest.approx(90)
        and smoothed[2] == smoothed[4] > smoothed[1] > 0
    )
    assert 3 < cluster_threshold(np.array([0.0, 1, 2, 3, 20, 22, 30])) < 20


FRAGMENTS = [
    *"<p> </p> <div> </div> <td> <h1> <nav> <![x <!-- < &# a <a".split(),
    *"<article> <main> <header> <body> <ul> <li> <h2> <form> <input> </a> Comments".split(),
    *["<a href=x>", "<div class=ad>", FIRST],
]


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_yields_normalized_lines(parts):
    assert all(
        line == " ".join(line.split())
        for line in extract_article(" ".join(parts)).split("\n")
    )


def test_edge_case_pages(spark):
    paragraphs = [f"{n} {ASIDE}" for n in range(10_000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{ASIDE}</nav>", ""),
        ("plain", "plain"),
        ("plain", "plain"),
        ("<div><b>" * 5_000 + "deep", "deep"),
        ("<p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    pages = documents(spark, [(None, page) for page, _ in cases]).withColumnRenamed(
        "text", "html"
    )
    result = extract_main_text(with_extra_columns(pages, "text", "n_chars"))
    assert result.select("text", "n_chars").collect() == [
        (text, len(text)) for _, text in cases
    ]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_sample_page_text_matches_article_elements(spark, sample_tables):
    def get_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = pd.read_parquet(f"{sample_tables}/pages.parquet")
    actual = dict(
        page_articles(spark, sample_tables).select("page_id", "text").collect()
    )
    assert actual == dict(zip(pages.page_id, map(get_article_text, pages.html)))
