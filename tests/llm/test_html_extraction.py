"""Tests for HTML main-text extraction. All sites and pages are synthetic."""

from __future__ import annotations

import html
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import jobs
from duebook.llm.html_blocks import FURNITURE, parse_blocks
from duebook.llm.html_extraction import TemplateRules, extract_main_text
from duebook.llm.suffix_array import TokenStream, build_suffix_array
from tests.llm.support import (
    create_df,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)


def extract_texts(spark, pages, **options):
    pages_df = create_df(spark, "pages", [(n, *page) for n, page in enumerate(pages)])
    return [
        row.text
        for row in extract_main_text(pages_df, **options).orderBy("page_id").collect()
    ]


def make_non_semantic_page(n, paragraphs):
    """Build a page with no semantic markup, so its template is detectable only by repetition."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"""<div><div>Home</div><div>News</div><div>About us</div></div>
        <div>{prose(1000 + n % 3, 12)}</div><div>{body}</div>
        <div>{prose(999, 90)} Page {n}</div>"""


def test_extracts_exact_article_text_from_sample_pages(spark, samples):
    expected = {}
    for page in pq.read_table(samples / "sf0.1/pages.parquet").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            re.sub("<br?>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    result_df = jobs.main_texts(spark, str(samples / "sf0.1"))
    rows = result_df.collect()
    assert {row.page_id: row[1:4] for row in rows} == expected
    assert (
        sum(row.template_chars for row in rows)
        > sum(row.furniture_chars for row in rows)
        > 0
    )
    assert "ReusedExchange" in get_physical_plan(result_df)


@pytest.mark.parametrize("shard_pages", [1000, 7])
def test_removes_template_by_repetition_regardless_of_shard_size(
    spread_spark, shard_pages
):
    articles = [[prose(n, 30), "Short.", prose(100 + n, 20)] for n in range(40)]
    articles[1] = articles[2] = articles[0]
    articles[4].append(articles[3][0])
    pages = [
        (f"http://A.test/{n}", make_non_semantic_page(n, article))
        for n, article in enumerate(articles)
    ]
    # Templates are detected per host, so the same text counts as content on another host.
    pages.append(("https://b.test:80/", f"<p>{prose(999, 90)}</p>"))
    expected = ["\n".join(article) for article in articles] + [prose(999, 90)]
    assert extract_texts(spread_spark, pages, shard_pages=shard_pages) == expected


@pytest.mark.parametrize("shard_pages", [1000, 40, 3])
def test_sharded_host_page_counts_are_exact_at_threshold(spread_spark, shard_pages):
    def make_page(n):
        # Each pair of notes uses different pages: one is on exactly 10%, the other on one fewer.
        positions = [(k, (n + 7 * k) % 200) for k in range(30)]
        frequent_notes = [
            prose(500 + k, 8) for k, position in positions if position < 20
        ]
        rare_notes = [
            prose(600 + k, 8) for k, position in positions if 20 <= position < 39
        ]
        asides = "".join(
            f"<aside>{note}</aside><nav>{n}</nav>"
            for note in frequent_notes + rare_notes
        )
        return f"<article>Story {n}</article>{asides}", sum(map(len, frequent_notes))

    htmls, expected = zip(*map(make_page, range(200)), strict=True)
    pages_df = create_df(
        spread_spark, "pages", [(n, "a.test", markup) for n, markup in enumerate(htmls)]
    )
    result_df = extract_main_text(pages_df, TemplateRules(min_share=0.1), shard_pages)
    assert (
        tuple(row.template_chars for row in result_df.orderBy("page_id").collect())
        == expected
    )


@pytest.mark.parametrize("shard_pages", [5000, 300])
def test_removes_templates_from_small_sections_of_large_host(spread_spark, shard_pages):
    banner = f"<div>{prose(998, 20)}</div>"
    promo = f"<p>{prose(997, 10)}</p>"
    cases = [
        (f"{banner}<div><p>{prose(n, 30)}</div>", [prose(n, 30)])
        for n in range(2000, 4000)
    ]
    articles = [[prose(n, 30), "Short.", prose(100 + n, 20)] for n in range(40)]
    articles[1] = articles[2] = articles[0]
    articles[4].append(articles[3][0])
    cases += [
        (banner * (n % 2) + make_non_semantic_page(n, article), article)
        for n, article in enumerate(articles)
    ]
    cases += [
        (f"<main><p>{prose(n, 30)}</p>{promo}</main>", [prose(n, 30)])
        for n in range(50, 56)
    ]
    # Near-duplicate pages keep their shared article even though each has a unique comment.
    duplicate = f"<div><h1>Title</h1><p>{prose(996, 90)}</p></div>"
    cases += [
        (f"{duplicate}<q>{prose(n, 30)}</q>", ["Title", prose(996, 90)])
        for n in range(60, 70)
    ]
    pages = [("a.test", page) for page, _ in cases]
    texts = extract_texts(spread_spark, pages, shard_pages=shard_pages)
    assert texts == ["\n".join(article) for _, article in cases]


def test_detects_text_shared_by_two_pages_across_shards(spread_spark):
    notes = [prose(500 + n // 2, 8) for n in range(300)]
    rows = [
        (n, "a.test", f"<p>{n}</p><aside>{note}</aside>")
        for n, note in enumerate(notes)
    ]
    result_df = extract_main_text(
        create_df(spread_spark, "pages", rows), shard_pages=20
    )
    assert [row.template_chars for row in result_df.orderBy("page_id").collect()] == [
        *map(len, notes)
    ]


def test_removes_unique_text_far_from_headline_without_markup_hints(spark):
    def make_page(n):
        return f"""<div>{prose(999, 300)}</div><div>{prose(200 + n, 8)}</div>
            <div><div><h1>Title {n}</h1></div><div><p>{prose(n)}<ul><li>Item {n}</ul></div></div>
            <div><div><b>Reader {n}</b> {prose(300 + n, 20)}</div></div>"""

    texts = extract_texts(spark, [("a.test", make_page(n)) for n in range(3)])
    assert texts == [f"Title {n}\n{prose(n)}\nItem {n}" for n in range(3)]


def test_removes_site_wide_text_from_articles_but_keeps_duplicate_articles(spark):
    promo = "<p>Please support this site with a small monthly gift</p>"
    pages = [
        ("a.test", f"<article><p>{prose(n)}</p>{promo}</article>") for n in range(6)
    ]
    pages += [("b.test", f"<article>{prose(9)}</article>Visitor {n}") for n in range(6)]
    pages += [("c.test", f"<p>{prose(9)}</p>")] * 3
    assert extract_texts(spark, pages) == [*map(prose, range(6)), *[prose(9)] * 9]


def test_removes_marked_up_boilerplate_from_single_page(spark):
    page = """<!DOCTYPE html><title>Tab</title><body class="has-sidebar"><header>Site</header>
        <div id="cookie-notice">We use cookies</div><div class="layout with-sidebar"><main><article>
        <header><h1>Fish &amp; <i>chips</i></h1><p>By someone</p></header>
        <script>var end = "</p>";</script><style>p {}</style><!-- <p>draft</p> -->
        <p title="a > b">One   t<b>w</b>o<br>three <span class="ad">buy <span>it</span> now</span>
        <p>1 < 2 &#x1F600; &lt;p&gt;<p hidden>unseen<ul><li>first<li><a href=x>second</a></ul>
        <div class="ad-slot">Buy</div><form><label>Email</label></form><aside>Related</aside>
        <section id="comments"><article><p>Nice post</p></article></section>
        <footer>Tags</footer></article><p>Next story</p></main></div><footer>Imprint</footer>"""
    assert extract_texts(spark, [("x.test", page)]) == [
        "Fish & chips\nOne two three\n1 < 2 😀 <p>\nfirst\nsecond"
    ]


def test_page_wrapper_is_not_treated_as_boilerplate(spark):
    article = f"<h1>Title</h1><p>{prose(1)}</p><form>Search</form>"
    header = "<header><h1>Site</h1></header>"
    sidebar = f'<div class="sidebar">{prose(2, 20)}</div>'
    htmls = [
        f"<form>{header}<div>{article}</div>{sidebar}</form>",
        f'{header}<div class="content-sidebar-wrap"><article>{article}</article>{sidebar}</div>',
        "<form><h1>Sign in</h1><p>Have you forgotten your password?</p></form>",
        f"<aside>{article}</aside>",
    ]
    pages = [(f"site{n}.test", markup) for n, markup in enumerate(htmls)]
    assert extract_texts(spark, pages) == [f"Title\n{prose(1)}"] * 2 + ["", ""]


def test_removes_teasers_and_interprets_classes_and_ids_in_context(spark):
    article = f"<h1>Title</h1><p>{prose(1)}</p>"
    teaser = "<article><h3>Next</h3>Read on</article>"
    htmls = [
        f"<article>{article}</article>{teaser}",
        f"<div>{article}</div>{teaser}",
        f'<main><div class="sidebar-wrap"><article>{article}</article></div><p>Top</p></main>',
        f'<article>{article}<div id="commentList">Nice</div><video>No player</video></article>',
        f"""<article>{article}<h2 id="related-work">Related work</h2>
            <pre><span class="comment"># one</span> x</pre></article>""",
    ]
    pages = [(f"site{n}.test", markup) for n, markup in enumerate(htmls)]
    text = f"Title\n{prose(1)}"
    assert extract_texts(spark, pages) == [text] * 4 + [
        f"{text}\nRelated work\n# one x"
    ]


COMMENT_HTML = f"<article><p>{prose(7, 40)}</p></article>"
TEASER_HTML = f"<article><h3>Next</h3><p>{prose(8, 30)}</p></article>"
# Maps each HTML layout to its expected text; "{}" is the placeholder for the article body.
EXPECTED_TEXT_BY_LAYOUT = {
    "<form><h1>T</h1><p>{}</p></form>": "T\n{}",
    '<form><input type="hidden"><input name="q"><div><h1>T</h1><p>{}</p></div></form>': "T\n{}",
    "<form><h1>T</h1><p>{}</p><label>Mail</label><input><input></form>": "T\n{}",
    '<article><p>{}<table class="share-prices"><tr><td>T<td>42</table></article>': "{}\nT\n42",
    f"<article><h1>T</h1><p>{{}}<section><h2>Views</h2><div><b>Ann</b><p>{prose(7)}": "T\n{}",
    f"<main><h1>T</h1><p>{{}}<section><div>{prose(7)}</div><form><textarea></textarea>": "T\n{}",
    "<form><article><h2>T</h2><p>{}</p></article></form>": "T\n{}",
    f"<form><h1>T</h1><p>{{}}</p></form>{TEASER_HTML}": "T\n{}",
    f"<div><h1>T</h1><p>{{}}</p></div>{TEASER_HTML}": "T\n{}",
    f"{TEASER_HTML}<div><h1>T</h1><p>{{}}</p></div>": "T\n{}",
    f"{TEASER_HTML}<article><h2>T</h2><p>{{}}</p></article>{TEASER_HTML}": "T\n{}",
    '<h1>T</h1><div class="content sidebar-left"><article><p>{}</p></article></div>': "T\n{}",
    '<h1>T</h1><div class="content sidebar-left"><p>{}</p></div>': "T\n{}",
    '<h1>T</h1><div class="sidebar-wrap"><article><p>{}</p></article></div>': "T\n{}",
    '<div class="layout sidebar-right"><article><h2>T</h2><p>{}</p></article></div>': "T\n{}",
    '<article><h1>T</h1>T up.<section id="social-impact"><h2>U</h2><p>{}': "T\nT up.\nU\n{}",
    '<div><h1>T</h1>T up.<section id="social-impact"><h2>U</h2><p>{}': "T\nT up.\nU\n{}",
    '<article><p>At <span class="share-price">42 EUR</span> {}</article>': "At 42 EUR {}",
    "<article><header><h1>T</h1><p>{}</p></header><p>The rest.</p></article>": "T\n{}\nThe rest.",
    "<div><h1>T</h1><p>By me</p></div><article><p>{}</p></article>": "T\n{}",
    f"<article><h1>T</h1><p>{{}}</p>{COMMENT_HTML}</article>": "T\n{}",
    f"<article><h2>T</h2><p>{{}}</p><section>{COMMENT_HTML * 2}</section></article>": "T\n{}",
    f'<article><h1>T</h1><p>{{}}</p></article><section id="discussion">{COMMENT_HTML * 9}': "T\n{}",
    f'<div><h1>T</h1><p>{{}}</p></div><section id="discussion">{COMMENT_HTML}</section>': "T\n{}",
    f'<article><h1>T</h1><p>{{}}<section id="discussion"><h2>Views</h2>{COMMENT_HTML}': "T\n{}",
    f'<article><h1>T</h1><p>{{}}</p><div class="comment-list">{prose(7)}</div>': "T\n{}",
    f'<div><h1>T</h1><p>{{}}</p><div class="sidebar-left">{prose(7)}</div></div>': "T\n{}",
    '<main><h1><a href="/x">T</a></h1><p>{}</p></main>': "T\n{}",
    '<div><h2><a href="/x">T</a></h2><p>{}</p></div><h2><a href="/y">Next</a></h2>': "T\n{}",
    '<main><h1>T</h1><h2><a href="#u">U</a></h2><p>{}</p></main>': "T\nU\n{}",
    '<div><h1>T</h1><a name="top"><p>{}</p></div>': "T\n{}",
    "<header><h1>Site</h1></header><div><header><h1>T</h1>By me</header><p>{}</div>": "T\n{}",
    "<section><header><h1>T</h1></header><div><p>{}</p></div></section>": "T\n{}",
    "<article><blockquote><p>{}<footer>T</footer></blockquote><footer>End</article>": "{}\nT",
    '<article><p>{}<table><tr class="header"><th>T<tr><td>42</table></article>': "{}\nT\n42",
    '<script src="a.js"/><iframe src="a" /><!--><article><h1>T</h1><p>{}</article>': "T\n{}",
    '<body style="display: none"><h1>T</h1><p>{}</p></body>': "T\n{}",
    '<div aria-hidden="true"><h1>T</h1><p>{}</p></div>': "T\n{}",
    f'<article><h1>T</h1><div aria-hidden="true">{prose(7)}</div><p>{{}}</article>': "T\n{}",
    '<article><h1>T</h1><div aria-label="Advertisement">Buy T.</div><p>{}</article>': "T\n{}",
    "<article><h1>T</h1><div class=ad data-from=/x/>Buy T.</div><p>{}</article>": "T\n{}",
    "<article><h1>T</h1><p>{}<section><h2>Comments</h2><p>I like T.</section></article>": "T\n{}",
    "<div><h1>T</h1><p>{}<h3>2 replies</h3><h4>Ann</h4><p>I like T.<h4>Bo</h4><p>No.": "T\n{}",
    "<main><h1>T</h1><p>{}<div><div><b>Ann</b><p>I like T.</div><textarea></textarea>": "T\n{}",
    "<main><h1>T</h1>T up.<h2>Comments</h2><p>{}<h2>U</h2>": "T\nT up.\nComments\n{}\nU",
    '<div><h1><a href="/">Site</a></h1><p>All our news.</div><article><h2>T</h2><p>{}': "T\n{}",
    "<div><header><h1>Site</h1></header><p>All our news.<article><h1>T</h1><p>{}": "T\n{}",
    "<div>Buy.</div><main><h1>T</h1><div><p>By T<p>{}</div><textarea></textarea>": "T\nBy T\n{}",
    "<div>Buy now.</div><article><h1>T</h1><h4>3 comments</h4><p>{}": "T\n3 comments\n{}",
    "<article><h1>T</h1><p>T up.<h4>3 comments</h4><p>{}": "T\nT up.\n3 comments\n{}",
    '<article><h1><span class="header-text">T</span></h1><p>{}': "T\n{}",
    '<article><p>See <a class="popup" href="/x">T</a> {}': "See T {}",
    '<article><p>See <code><span class="comment"># T</span></code> {}': "See # T {}",
    '<span class="sidebar-wrap"><article><h1>T</h1><p>{}</article></span>': "T\n{}",
    '<article><h1>T</h1>T up.<section id="cookies"><h2>Cookies</h2><p>{}': "T\nT up.\nCookies\n{}",
    '<article><h1>T</h1>T up.<section id="ad-hoc"><h2>Ad hoc</h2><p>{}': "T\nT up.\nAd hoc\n{}",
    '<article><h1>T</h1><p>{}<section id="sponsored"><h2>Sponsored</h2><p>Buy T.': "T\n{}",
    '<article><h1>T</h1><p>{}<section id="related"><h2>Related</h2><p><a href="/x">T 2': "T\n{}",
    '<article><h1>T</h1><p>{}<section id="discussion"><p>I like T.</section></article>': "T\n{}",
    '<h1>T</h1><p>{}<section id="discussion"><h2>Discussion</h2><p>I like T.': "T\n{}",
    '<main><section><h2>T</h2><p>T up.</section><section id="discussion"><h2>U</h2><p>{}': (
        "T\nT up.\nU\n{}"
    ),
    '<main><h1>T</h1><p>T up.<div id="discussion"><p>{}</div><p>T out.': "T\nT up.\n{}\nT out.",
    '<article><h1>T</h1><p>{}<div class="post-comments-area"><p>I like T.': "T\n{}",
    '<article><h1>T</h1><p>{}<ol class="box comment-list"><li>I like T.<li>Not T.': "T\n{}",
    '<article><h1>T</h1><p>T up.<div class="body comments-open"><p>{}': "T\nT up.\n{}",
    '<h1>T</h1><div class="discussion"><p>{}</div>': "T\n{}",
    '<article><h1>T</h1><p>{}<div itemtype="https://schema.org/Comment">I like T.': "T\n{}",
    "<article><h1>T</h1><amp-ad>Buy T.</amp-ad><p>{}<comment-list><p>I like T.": "T\n{}",
    "<app-header>Site T.</app-header><h1>T</h1><p>{}<app-footer>End T.</app-footer>": "T\n{}",
    "<sidebar-layout><h1>T</h1><p>{}</sidebar-layout>": "T\n{}",
    "<article><p>At <share-price>42 EUR</share-price></br>{}": "At 42 EUR {}",
    '<main><h1>T</h1><div role="search">Find T.</div><search>Find T.</search><p>{}': "T\n{}",
    "<main><h1>T</h1><p>{}<noframes>No T.</noframes><datalist><option>T 2</datalist>": "T\n{}",
}


@pytest.mark.parametrize("n_words", [2, 20, 300])
def test_extracts_article_of_any_length_from_every_layout(spark, n_words):
    pages, expected = [], []
    for layout_id, (markup, text) in enumerate(EXPECTED_TEXT_BY_LAYOUT.items()):
        # Test each layout on a single-page host and on a host with 30 distinct articles.
        for n in range(31):
            body = f"{prose(100 + n, n_words - 1)} no{n}."
            page, expected_text = (
                part.replace("T", f"Title{n}").format(body) for part in (markup, text)
            )
            pages.append((f"site{layout_id}-{min(n, 1)}.test", page))
            expected.append(expected_text)
    results = zip(pages, extract_texts(spark, pages), expected, strict=True)
    assert {
        url: text[:40]
        for (url, _), text, expected_text in results
        if text != expected_text
    } == {}


def test_keeps_headline_and_lead_before_article_but_removes_site_name(spark):
    body = f"<p>{prose(1)}</p>"
    htmls = [
        f"<h1>Title</h1><p>It leads.</p><section><article>{body}</article></section>",
        f'<div class="post-header"><h1>Title</h1></div><div class="post-body">It leads.{body}',
        f"<h1>Site</h1><p>Its motto.</p><article><h2>Title</h2>It leads.{body}</article>",
    ]
    pages = [(f"{n}.test", markup) for n, markup in enumerate(htmls)]
    assert extract_texts(spark, pages) == [f"Title\nIt leads.\n{prose(1)}"] * 3


def test_removes_blocks_with_ambiguous_class_names_only_when_repeated(spark):
    def make_page(n):
        note = f'<div class="share-note">{prose(min(n, 8) + 50, 12)}</div>'
        return f'<article><p>{prose(n)}</p>{note}<p class="share-count">7 times</p></article>'

    texts = extract_texts(spark, [("a.test", make_page(n)) for n in range(10)])
    assert texts == [f"{prose(n)}\n{prose(n + 50, 12)}" for n in range(8)] + [
        prose(8),
        prose(9),
    ]


def test_excludes_input_forms_and_image_comments(spark):
    htmls = [
        "<form><h1>Sign in</h1><p>Enter your name and password.</p><input><input type=password>",
        "<nav>Home</nav><form><p>Subscribe to hear from us every week.</p><input></form>",
        f'<h1>Sunset</h1><img src="x"><div class="comment-list"><p>{prose(1)}</p></div>',
    ]
    pages = [(f"{n}.test", markup) for n, markup in enumerate(htmls)]
    assert extract_texts(spark, pages) == ["", "", "Sunset"]


@pytest.mark.parametrize("shard_pages", [1000, 9])
def test_extraction_matches_brute_force_window_counting(spread_spark, shard_pages):
    rng = random.Random(0)
    phrases = [prose(n, rng.randint(4, 14)) for n in range(400)]
    pages = [
        [" ".join(rng.sample(phrases, rng.randint(1, 3))) + "." for _ in range(3)]
        for _ in range(120)
    ]
    streams = [
        [word for block in blocks for word in ["<div>", *block.split()]]
        for blocks in pages
    ]
    pages_by_window = defaultdict(set)
    for n, stream in enumerate(streams):
        for pos in range(len(stream) - 5):
            pages_by_window[n % 2, *stream[pos : pos + 6]].add(n)
    htmls, expected = [], []
    for n, (blocks, stream) in enumerate(zip(pages, streams)):
        starts = [
            pos
            for pos in range(len(stream))
            if len(pages_by_window[n % 2, *stream[pos : pos + 6]]) > 1
        ]
        covered = {pos + k for pos in starts for k in range(6)}
        content_blocks = [f"Story{n}."]
        offset = 0
        for block in blocks:
            span = range(offset, offset := offset + len(block.split()) + 1)
            is_duplicate = sum(block in other for other in pages[n % 2 :: 2]) > 1
            content_blocks += [block] * (
                not is_duplicate and len(covered.intersection(span)) < 0.7 * len(span)
            )
        markup = "".join(f'<div class="share-note">{block}</div>' for block in blocks)
        htmls.append((f"{n % 2}.test", f"<article><p>Story{n}.</p>{markup}</article>"))
        expected.append("\n".join(content_blocks))
    assert 150 < sum(text.count("\n") for text in expected) < 300
    assert extract_texts(spread_spark, htmls, shard_pages=shard_pages) == expected


def test_returns_one_row_per_edge_case_page(spread_spark):
    long_text = prose(1, 100_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "::", "plain"),
        (None, "a.test", "<nav>x</nav>"),
    ]
    rows += [
        (4, "b.test", f"<p>{long_text}"),
        (5, "c.test", "<p>same"),
        (5, "c.test", "<p>same"),
    ]
    rows += [(6, "d.test", "<div>" * 20_000 + "deep"), (7, "e.test", None)]
    pages_df = with_conflicting_columns(
        create_df(spread_spark, "pages", rows), "host", "text", "shard", "blocks"
    )
    texts = ["", "", "plain", "", long_text, "same", "same", "deep", ""]
    assert sorted(
        (row[:3] for row in extract_main_text(pages_df).collect()), key=str
    ) == sorted(
        ((*row[:2], text) for row, text in zip(rows, texts, strict=True)), key=str
    )
    assert extract_texts(spread_spark, []) == []


def test_keeps_headline_before_body_and_handles_oversized_character_reference(spark):
    page = f'<p>Home</p><h1>Title</h1><nav>Share</nav><div class="post-body">&#{"9" * 5000};</div>'
    assert extract_texts(spark, [("x.test", page)]) == ["Title\n\ufffd"]


def test_classifies_link_list_as_boilerplate():
    blocks = parse_blocks(
        "<div><a href=/>Home</a> | <a href=/b>Contact</a></div><p>See <a>me</a>"
    )
    assert [(block.text, block.zone == FURNITURE) for block in blocks] == [
        ("Home | Contact", True),
        ("See me", False),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p <b <!-- --> <script = \" ' & &#9 99 x / \n".split(" ")
        )
    )
)
def test_malformed_html_yields_normalized_non_empty_blocks(parts):
    for block in parse_blocks("".join(parts)):
        assert block.text == " ".join(block.text.split()) != ""


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=14), max_size=5), st.integers(1, 6)
)
def test_suffix_array_repeats_match_brute_force(pages, width):
    pages_by_window = defaultdict(set)
    for n, page in enumerate(pages):
        for pos in range(len(page) - width + 1):
            pages_by_window[tuple(page[pos : pos + width])].add(n)

    def compute_coverage(page, pos):
        starts = range(max(pos - width + 1, 0), min(pos, len(page) - width) + 1)
        max_pages = max(
            (len(pages_by_window[tuple(page[s : s + width])]) for s in starts),
            default=0,
        )
        return max_pages if max_pages >= 2 else 0

    tokens = np.array([token for page in pages for token in page], np.uint64)
    page_ids = np.array([n for n, page in enumerate(pages) for _ in page], np.int64)
    stream = TokenStream(tokens, page_ids, width)
    windows, n_pages = stream.shared_windows(min_pages=2)
    assert sorted(n_pages) == sorted(
        len(ids) for ids in pages_by_window.values() if len(ids) > 1
    )
    coverage = stream.coverage(windows, n_pages)
    assert coverage.tolist() == [
        compute_coverage(page, pos) for page in pages for pos in range(len(page))
    ]


@pytest.mark.parametrize("n_distinct", [50, 2_200_000])
def test_suffix_sort_is_stable_regardless_of_vocabulary_size(n_distinct):
    tokens = np.append(np.arange(n_distinct), [0, 1, 0, 1]).astype(np.uint64)
    starts, ranks = build_suffix_array(tokens, depth=2)
    assert starts[:3].tolist() == [0, n_distinct, n_distinct + 2]
    assert ranks[:4].tolist() == [1, 1, 1, 2]
