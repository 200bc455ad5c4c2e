"""Main texts of pages: invented pages of many layouts, and the given pages against their article elements."""

from __future__ import annotations

import html
import re

import pytest

from faceoff.llm import queries
from faceoff.llm.main_text import main_text, with_main_text

LONG = "The harbour was rebuilt after the storm, and most of the old sheds were replaced by brick halls."
MENU = '<nav><ul><li><a href="/a">Start</a><li><a href="/b">News</a></ul></nav>'

PAGES = {
    "declared article": (
        f"<html><head><title>T</title><style>p{{}}</style></head><body>{MENU}<div class=ad>Buy now</div><article><h1>Harbour</h1><p>{LONG}</p>"
        f"<p>Short.</p></article><footer>&copy; Example</footer></body></html>", ["Harbour", LONG, "Short."]),
    "one word in the article": (
        f"<body><header>A long site name that nobody reads</header><article><p>Yes</p></article><aside>{LONG}{LONG}</aside>", ["Yes"]),
    "no declared part": (
        f"<body>{MENU}<div id=content><h1>Harbour</h1><p>{LONG}</p><p>Then.</p><p>{LONG}</p></div><div class='page-footer'>Imprint</div>",
        ["Harbour", LONG, "Then.", LONG]),
    "text in two containers": (
        f"<div><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div><p>Between.</p><div><p>{LONG}</p><p>{LONG}</p></div><p>x</p>", [LONG] * 3 + ["Between."] + [LONG] * 2),
    "reader comments as articles": (
        f"<article><p>{LONG}</p><section id='comments'><article class='comment'><p>{LONG} I agree.</p></article></section></article>", [LONG]),
    "wrapper named after its side bar": (
        f"<div class='layout with-sidebar'><main><h1>A</h1><p>{LONG}</p></main><div class=sidebar>{LONG}</div></div>", ["A", LONG]),
    "whole page in a form": (f"<form><h1>A</h1><p>{LONG}</p><select><option>x</select><button>Send</button></form>", ["A", LONG]),
    "header inside the article": (f"<header><h1>Site</h1></header><article><header class=entry-header><h1>A</h1></header><p>{LONG}</p></article>", ["A", LONG]),
    "unclosed tags": (f"<article><h1>A</h1><p><b>{LONG}<br><p>Two<ul><li>x<li>y</ul>after", ["A", LONG, "Two", "x", "y", "after"]),
    "tables": ("<article><table><tr><td>a<td>b<tr><td>c</table></article>", ["a b", "c"]),
    "character references and white space": ("<article><p>a &lt;b&gt; &amp;amp; &#x41;&eacute;\n\t c&nbsp;d &amp</p></article>", ["a <b> &amp; Aé c d &"]),
    "markup as text": ("<article><p>a<script>var t='</p>';</script><!-- <p>no</p> -->b</p></article>", ["ab"]),
    "unclosed head": (f"<head><meta charset=utf-8><title>T</title><p>{LONG}", [LONG]),
    "plain text": ("Only text", ["Only text"]),
    "no text": ("<nav>Menu</nav><img src=x>", []),
    "truncated tag": ("<article><p>abc</p><p cla", ["abc"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_layouts(name):
    page, lines = PAGES[name]
    assert main_text(page) == "\n".join(lines)


def test_deep_and_long_pages():
    assert main_text("<div>" * 5000 + "deep") == "deep"
    assert main_text("<article>" + "<p>ab c</p>" * 50_000) == "\n".join(["ab c"] * 50_000)


def test_missing_pages_and_other_columns(spark):
    frame = spark.createDataFrame([(1, None, "x"), (None, "", "y"), (2, "<p>a</p>", None), (2, "<p>a</p>", None)], "page_id long, html string, chars string")
    assert sorted(r.main_text for r in with_main_text(frame).collect()) == ["", "", "a", "a"]
    assert with_main_text(frame.where("page_id > 5")).count() == 0


def test_given_pages(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        want = []
        for r in spark.read.parquet(f"{folder}/pages.parquet").collect():
            inside = re.search("<article>(.*)</article>", r.html or "", re.S)
            blocks = re.split("</?(?:p|h1)>", inside[1]) if inside else []
            text = "\n".join(filter(None, (" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks)))
            want.append((r.page_id, r.url, text, len(text)))
        assert sorted(map(tuple, queries.page_texts(spark, folder).collect()), key=str) == sorted(want, key=str)
