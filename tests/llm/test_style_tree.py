"""All pages in these tests are synthetic, including the deliberately malformed ones."""

from __future__ import annotations

import html
import re
from collections import Counter
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import strategies as st

from strongroom.llm.page_tree import parse_page
from strongroom.llm.queries import page_main_texts
from strongroom.llm.style_tree import extract_main_texts
from strongroom.sources.tables import read_source
from tests.llm.support import random_text, with_colliding_columns
from tests.support import to_multiset, make_df

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <td> <li> <a> <svg> </svg> <![ <! < > & x".split()
)


def extract_page_texts(spark, pages, **options):
    """Return the main text of each (host, html) pair, in input order."""
    rows = [
        (i, f"https://{host}/{i}", source) for i, (host, source) in enumerate(pages)
    ]
    texts = extract_main_texts(make_df(spark, PAGE_SCHEMA, rows), **options)
    return [row.text for row in texts.sort("page_id").collect()]


def article(source):
    inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


def test_query_extracts_article_from_every_page(spark, medium_sources):
    pages = read_source(spark, medium_sources, "pages").collect()
    expected = [
        (page_id, url, article(source), len(article(source)))
        for page_id, url, source in pages
    ]
    assert to_multiset(page_main_texts(spark, medium_sources)) == to_multiset(expected)


def test_entropy_removes_boilerplate_without_markup_hints(spark):
    def make_page(i):
        return f"""<div>{random_text("menu", 12)}</div>
            <table><tr><td><div>{random_text(f"teaser {i % 3}", 25)}</div>
            <td><div><h2>{random_text(f"title {i}", 4)}</h2></div><p>{random_text(i, 15)}<p>The end.</table>
            <div><div>{random_text("small print", 80)}</div><div>{i} views</div></div>"""

    other_site_page = (
        f"<div>{random_text('menu', 12)}</div><p>{random_text('other', 30)}"
    )
    pages = [("a.example", make_page(i)) for i in range(12)] + [
        ("b.example", other_site_page)
    ]
    assert extract_page_texts(spark, pages, markup_hints=False) == [
        *(
            f"{random_text(f'title {i}', 4)} {random_text(i, 15)} The end."
            for i in range(12)
        ),
        f"{random_text('menu', 12)} {random_text('other', 30)}",
    ]


def test_entropy_finds_articles_on_large_sites_without_markup_hints(
    spark, large_sources
):
    pages = read_source(spark, large_sources, "pages")
    texts = dict(
        extract_main_texts(pages, markup_hints=False)
        .select("page_id", "text")
        .collect()
    )
    pages = pages.collect()
    pages_per_host = Counter(urlparse(page.url).hostname for page in pages)
    large_site_pages = [
        page for page in pages if pages_per_host[urlparse(page.url).hostname] >= 70
    ]
    assert large_site_pages
    assert all(texts[page.page_id] == article(page.html) for page in large_site_pages)


def test_removes_rotating_teasers_but_keeps_recurring_article_headings(spark):
    def make_teaser(i):
        return random_text(f"teaser {i % 20}", 8)

    div_pages = [
        f"<div>{make_teaser(i)}</div><div>{random_text(i, 40)}</div>" for i in range(60)
    ]
    article_pages = [
        f"<article><h2 class=topic>{make_teaser(i)}</h2>{random_text(i, 40)}"
        for i in range(60)
    ]
    pages = [("a.example", page) for page in div_pages] + [
        ("b.example", page) for page in article_pages
    ]
    assert extract_page_texts(spark, pages) == [
        *(random_text(i, 40) for i in range(60)),
        *(f"{make_teaser(i)} {random_text(i, 40)}" for i in range(60)),
    ]


def test_markup_hints_remove_non_repeating_boilerplate(spark):
    body = random_text("body", 20)
    expected_by_html = {
        f"""<header>Site</header><div id="cookieNotice">Accept</div><div>Weather</div>
            <main><article><header><h1>Title</h1></header><p>{body}<aside>Box</aside>
            <p>Go <span class="ad">buy <span>it</span> now</span>on<p hidden>Unseen</article>
            <section class="comments"><article>{random_text("reader", 90)}</article></section>
            <form>Name <button>Send</button></form></main>""": f"Title {body} Go on",
        f"""<form><div class="has-sidebar"><div><h1>Title</h1>{body}</div>
            <div><a href=1>One story</a> | <a href=2>Another</a></div>
            </div></form>""": f"Title {body}",
        """<title>T</title><script>"</p>"</script><P>Fish &amp;\n ch<b>i</b>ps&#33;<br>&lt;3
            <![if x]><ul><li>a<li>b</ul></div></p>😀<!-- open""": "Fish & chips! <3 a b 😀",
        f"""<div>Half price today</div><div><h1>Title</h1><p>{body}</div>
            <div><div>Well said</div><div>I disagree</div></div>""": f"Title {body}",
        f"<section><h1>Title</h1>{body}</section><section>More</section>": f"Title {body} More",
        "<nav>Only a menu</nav><footer>and a footer</footer>": "",
    }
    pages = [(f"site{i}.example", source) for i, source in enumerate(expected_by_html)]
    assert extract_page_texts(spark, pages) == list(expected_by_html.values())


def test_keeps_article_repeated_on_every_page_of_site(spark):
    source = "<nav>Menu</nav><article><h1>Title</h1><p>Same text</article>"
    assert (
        extract_page_texts(spark, [("a.example", source)] * 5)
        == ["Title Same text"] * 5
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<div><button>Menu</div><article><p>Body</article>", ["Body"]),
        ("<section><svg><path></section>Body", ["Body"]),
        ("<div><button><div>Open</div> the menu</li></button>Body</div>", ["Body"]),
        ("<div><script>'</div>' + x</script>Body</div>", ["Body"]),
        ("One<legend>Two<select><option>Three</legend>Four", ["One", "Two", "Four"]),
    ],
)
def test_unclosed_element_ends_with_enclosing_block(source, blocks):
    assert [text for _, text, *_ in parse_page(source)[1]] == blocks


def test_parses_numeric_character_references_of_any_length():
    nines, zeros = "9" * 5000, "0" * 5000
    _, blocks = parse_page(
        f"<p title='&#{nines};'>&#{nines}; &#{zeros}65; &#{zeros}; &#128512;"
    )
    assert [text for _, text, *_ in blocks] == ["\ufffd A \ufffd 😀"]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_parses_to_valid_tree(fragments):
    nodes, blocks = parse_page("".join(fragments))
    assert all(parent < i for i, (_, parent, *_) in enumerate(nodes))
    assert all(0 <= node_idx < len(nodes) and text for node_idx, text, *_ in blocks)


def test_handles_edge_case_rows(spark):
    long_text = random_text("long", 100_000)
    rows = [
        (1, None, None, ""),
        (2, "no host", "", ""),
        (None, None, "plain text", "plain text"),
        *[(3, "http://a.example/", "<p>twice", "twice")] * 2,
        (4, "http://b.example/", f"{'<div><b>' * 5000}{long_text}", long_text),
    ]
    pages = with_colliding_columns(make_df(spark, PAGE_SCHEMA, rows)).selectExpr(
        "*", "1 text", "2 site", "3 tree"
    )
    assert to_multiset(extract_main_texts(pages)) == to_multiset(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )
    assert extract_main_texts(make_df(spark, PAGE_SCHEMA, [])).collect() == []
