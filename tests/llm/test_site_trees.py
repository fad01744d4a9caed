"""Main text of web pages. All pages here are made up for the tests."""

import random

import pytest

from roadwatch.llm.site_trees import PageReader, main_text
from tests.llm.conftest import sentence

SCHEMA = "page_id long, url string, html string, text string, site string"


def extracted(spark, pages):
    rows = [(i, url, html, "extra", "extra") for i, url, html in pages]
    return {r.page_id: r for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_pages_that_name_their_parts(spark):
    page = """<!doctype html><title>T</title><style>p > b {}</style><header><h1>Site</h1></header>
      <nav><a href="/">Home</a></nav><div class="left-sidebar"><p>Popular</div>
      <div class="has-sidebar"><article><header><h1>A &amp; B</h1></header><p class=notice>Cookies!</p>
      <p>One <b>two<br>three</b>&nbsp;&lt;four&gt;\n five<p>Six <span class="ad">buy</span>seven<!-- <p>no --> <script>"</p>"</script>
      <ul><li>x<li>y</ul><form>Name <input></form><div id="comments-2"><p>First!</div></article></div><p>after</p><footer>&copy;</footer>"""
    text = "A & B\nOne two three <four> five\nSix seven\nx\ny"
    got = extracted(spark, [(1, "https://one.example/a", page), (2, None, page), (3, "", f"<form>{page}</form>")])
    assert {r.text for r in got.values()} == {text} and got[1].n_chars == len(text)


@pytest.mark.parametrize("pages", [3, 40, 400])
def test_pages_that_name_nothing(spark, draw, pages):
    """Menus and notices are told from content by what the site's pages have in common."""
    menu = '<div class="c1"><div><a href="/a">News</a></div><div><a href="/b">Sport</a></div></div>'
    rows, expected = [], {}
    for i in range(pages):
        parts = [sentence(draw, 12) for _ in range(2 + i % 7)]
        expected[i] = "\n".join(parts)
        content = "".join(f"<p>{p}</p>" for p in parts)
        rows.append((i, f"http://soup.example/{i}", f'{menu}<div class="c2">{content}</div><div class="c3">All rights reserved</div>'))
    # Another site has one of these texts on a page of its own.
    rows.append((pages, "http://other.example/", '<div class="c3">All rights reserved</div>'))
    got = extracted(spark, rows)
    assert {i: got[i].text for i in expected} == expected
    assert got[pages].text == "All rights reserved"


def test_copies_of_an_article_keep_their_text(spark):
    page = "<nav>Menu</nav><article><h1>Title</h1><p>The same text on every page</p></article>"
    got = extracted(spark, [(i, f"http://copies.example/{i}", page) for i in range(50)])
    assert {r.text for r in got.values()} == {"Title\nThe same text on every page"}


def test_odd_pages(spark):
    long = "word " * 300_000
    odd = [None, "", " ", "plain text", "</p></div>", "<", "<p", "a < b", '<p title="x>y">z', "<!-- open", "<script>open", f"<p>{long}", "<div>" * 3_000 + "deep"]
    got = extracted(spark, [*((i, f"http://{i}.example", page) for i, page in enumerate(odd)), (None, None, "no id")])
    texts = ["", "", "", "plain text", "", "<", "", "a < b", "z", "", "", long.strip(), "deep"]
    assert [got[i].text for i in range(len(odd))] == texts and got[None].text == "no id"
    assert extracted(spark, []) == {}


def test_reading_takes_no_longer_for_broken_markup():
    draw = random.Random(1)
    for pieces in (["<a ", '"', "'"], ["<a", " x='"], ["<!--", "<p>"], ["</", "<b>", "<i>"]):
        PageReader("".join(draw.choice(pieces) for _ in range(20_000)))
