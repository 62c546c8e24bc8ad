"""Main text of pages that are made up for the test."""

from __future__ import annotations

import pytest

from filingflow.llm.html_extraction import Page, extract_main_text

SCHEMA = "page_id long, url string, html string, site string, page string, `a.b` int"


def texts(spark, pages):
    rows = [(i, url, html, "s", "p", 1) for i, (url, html) in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["page_id", "url", "site", "page", "a.b", "main_text"]
    return [r["main_text"] for r in found.orderBy("page_id").collect()]


def test_blocks_follow_the_markup():
    html = """<body>Hi <b>th</b>ere<br>b<table><tr><td>x<td>y<tr><td>z</table><ul><li>q<li>r</ul>end<p>u<div>v</div>
    <a title="a>b" href='>'>k</a><script>if (a<b) "</p>"</script><!-- <p>no</p> --> l<textarea>t</textarea>&copy;&nbsp;&#49;"""
    assert [text for _, text in Page(html).blocks] == ["Hi there b", "x", "y", "z", "q", "r", "end", "u", "v", "k l© 1"]


def test_what_a_site_repeats_is_removed(spark):
    # Nothing in the markup tells the menu and the notice from the article.
    page = "<div class=x><div>Home</div><div>Contact</div></div><div class=y><div>{0} opens {0}</div><div>It ends with {0}.</div><div>All of us agree.</div></div><div class=z>We use small files.</div>"
    pages = [("http://a.example/" + str(i), page.format(f"story {i}")) for i in range(60)]
    alone = ("http://b.example/", page.format("one"))
    found = texts(spark, [*pages, alone])
    assert found[:-1] == [f"story {i} opens story {i}\nIt ends with story {i}.\nAll of us agree." for i in range(60)]
    assert found[-1] == "Home\nContact\none opens one\nIt ends with one.\nAll of us agree.\nWe use small files."


def test_comments_go_although_they_are_new_on_every_page(spark):
    page = "<header>Top</header><main><header><h1>T{0}</h1></header><p>Text {0}</p><section id=comments><p>I like {0}</p></section></main><aside>More</aside>"
    found = texts(spark, [("http://a.example/" + str(i), page.format(i)) for i in range(50)])
    assert found == [f"T{i}\nText {i}" for i in range(50)]


def test_copies_of_an_article_stay(spark):
    page = "<nav>Menu</nav><article><p>The same text.</p></article>"
    assert texts(spark, [("http://a.example/x", page)] * 40) == ["The same text."] * 40


@pytest.mark.parametrize("url", [None, "no host", "http:///"])
def test_odd_pages(spark, url):
    long = "<p>" + "word " * 200_000
    pages = [(url, None), (url, ""), (url, "plain  text"), (url, "<nav>m</nav><p>a</p><!-- open"), (url, long), (url, "<div " * 500)]
    assert texts(spark, pages)[:5] == ["", "", "plain text", "a", ("word " * 200_000).strip()]
    assert texts(spark, []) == []
