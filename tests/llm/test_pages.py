"""Main texts of invented pages, and of whole tables against the text between the article's tags."""

from __future__ import annotations

import html
import os
import re
from collections import Counter

import pytest

from tests.conftest import data_root
from tests.llm.texts import words
from tidemark.llm import pages

FIELDS = "page_id bigint, url string, html string, text string, host int, part int, parts int"


def article(seed: int, paragraphs: int = 4) -> list[str]:
    return [" ".join(words(12, seed * 100 + i, 5000)) for i in range(paragraphs)]


def test_unmarked_template_is_found_by_alignment():
    texts = [article(i, 2 + i % 5) for i in range(12)]

    def page(i: int) -> str:
        links = "".join(f"<div><a href='/{w}'>{w} {w}</a></div>" for w in words(6, i))
        body = "".join(f"<p>{p}</p><div>Read more below.</div>" if not k else f"<p>{p}" for k, p in enumerate(texts[i][1:]))
        return (
            f"<body><div>Our shop is open <b>every</b> day</div><div>{links}</div>"
            f"<div><h1>{texts[i][0]}</h1>{body}</div><div>Seen {i} times</div><div>All rights reserved</div>"
        )

    assert pages.main_texts([page(i) for i in range(12)]) == ["\n".join(t) for t in texts]


def test_marked_parts_are_left_out_even_on_a_single_page():
    page = """<html><head><title>No</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
      <form id=all><nav><ul><li>Menu</ul></nav><main><article><header><h1>Caf&eacute; &amp; bar</h1></header>
      <p>One <b>two</b><i>three</i><br>four&nbsp;five<script>var x = "</p>";</script> six
      <p class="share">Tell a friend<p>Seven &lt;b&gt; &#128512; &amp<ul><li>eight<li>nine <a href=x>ten</a></ul>
      <table><tr><td>eleven<td>twelve</table><aside>Aside</aside><div id="comments"><p>First!</p></div>after</article></main>
      <div class="cookie-notice">We bake</div></form><footer>&copy; us</footer><!-- <p>gone</p> -->"""
    assert pages.main_texts([page]) == [
        "Café & bar\nOne twothree four five six\nSeven <b> 😀 &\neight\nnine ten\neleven\ntwelve\nafter"
    ]


def test_copies_do_not_look_like_template():
    same = "<div><h1>Title</h1>" + "".join(f"<p>{p}</p>" for p in article(1)) + "</div>"
    edited = [same.replace("</h1>", f" {i}</h1>") for i in range(5)]
    assert pages.main_texts([same] * 5 + edited)[0] == "\n".join(["Title", *article(1)])


def test_odd_pages():
    deep, long = "<div>" * 3_000 + "deep", "<p>word " * 20_000
    mixed = "".join(f"<div class=a>a{i}</div><div class=b>b{i}</div>" for i in range(2_000))
    found = pages.main_texts(["", "plain", "<", "</p></div>x", deep, long, mixed, "<p>cut <b", "<script>never closed"])
    assert found[:5] == ["", "plain", "<", "x", "deep"] and found[5].count("\n") == 19_999 and found[6].count("\n") == 3_999
    assert found[7:] == ["cut", ""]


def test_rows_are_kept(spark):
    rows = [(1, "http://a.b/c", "<p>x</p>"), (1, "http://a.b/c", "<p>x</p>"), (2, None, "<p>y</p>"), (3, "not a url", None), (None, "http://a.b", "")]
    rows += [(i, f"HTTP://Large.host/{i}", f"<div>Menu</div><p>{article(i)[0]}</p>") for i in range(10, 210)]
    found = pages.extract_text(spark.createDataFrame([(*r, "old", 1, 2, 3) for r in rows], FIELDS)).collect()
    expected = Counter({(1, "x"): 2, (2, "y"): 1, (3, ""): 1, (None, ""): 1}) + Counter((i, article(i)[0]) for i in range(10, 210))
    assert Counter((r.page_id, r.text) for r in found) == expected
    assert pages.extract_text(spark.createDataFrame([], FIELDS)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_whole_table(spark, folder):
    base = os.path.join(data_root(), folder)

    def plain(page: str | None) -> str:
        inside = re.search("<article>(.*)</article>", page or "", re.S)
        blocks = re.split("</?(?:p|h1)>", re.sub("<br>", " ", inside[1])) if inside else []
        return "\n".join(b for b in (" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks) if b)

    expected = [(r.page_id, r.url, plain(r.html), len(plain(r.html))) for r in spark.read.parquet(f"{base}/pages.parquet").collect()]
    assert Counter(tuple(r) for r in pages.page_texts(spark, base).collect()) == Counter(expected)
