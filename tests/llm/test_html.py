"""Article text of pages that are made up for the tests."""

from __future__ import annotations

import pytest

from pagewise.llm import html
from pagewise.llm.html import main_text, with_main_text

LONG = "This sentence, like the others here, is long enough to be prose. " * 4
SAID = LONG.strip()
MENU = "<nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News, all of it</a></ul></nav>"

PAGES = [
    (f"<html><head><title>T</title><style>p{{}}</style></head><body>{MENU}<article><h1>Head</h1><p><b>{LONG}<br><p>Yes.</article><footer>&copy; us</footer>", f"Head {SAID} Yes."),
    (f"<body><div class='site-header'>Site, name.</div><div id=content><h1>A &amp; B</h1><div class=text><p>{LONG}</p><p>S<i>hor</i>t.</p></div></div><div class='cookie-notice'><p>{LONG}</p></div>", f"A & B {SAID} Short."),
    (f"<main><article><header><h1>Head</h1></header><p>{LONG}</p><aside>More</aside><form><p>Mail</p></form><section class=comments><article><p>{LONG * 3}</p></article></section></article></main>", f"Head {SAID}"),
    (f"<table><tr><td>{MENU}<td><p>{LONG}<p>a&nbsp;&#98;\n\t c &lt;p&gt;<script>if (a<b) '</p>'</script><!-- <p>no</p> --></table>", f"{SAID} a b c <p>"),
    (f"<div class='layout with-sidebar'><article><p>{LONG}</p></article></div><div class=comments><article><p>{LONG * 3}</p></article></div>", SAID),
    (f"<form id=search class=menu><div><p>{LONG}</p></div></form>", SAID),
    (f"<article><h2 id='sharing-data'>Head</h2><p>{LONG}</p><section id=search><p>{LONG}</p></section><section class=related><p>{LONG}</p></section></article>", f"Head {SAID} {SAID} {SAID}"),
    (f"<body><div><ul class=share><li>Mail</li><li>Post</li></ul><h1>Head</h1><p>{LONG}</p></div><div><p>{LONG * 5}</p></div><div><ul><li>Home</li><li>News</li></ul></div>", f"Head {SAID} {(LONG * 5).strip()}"),
    (f"<article><p>{LONG}</p><p class=banner>{LONG}</p><section class=login-guide><p>{LONG}</p></section><p>So <math><mi>x</mi></math>.</p></article>", f"{SAID} {SAID} {SAID} So x."),
    (f"<article><p>{LONG}</p><div class=menu><p>Home</p><p>News</p></div></article>", SAID),
    (f"<main>{MENU}<article><p>{LONG * 2}</p></article><article><p>{LONG}</p></article></main>", f"{(LONG * 2).strip()} {SAID}"),
    ("plain text, no tags", "plain text, no tags"),
    (MENU, ""),
    ("<p", "<p"),
    ("", ""),
    ("<script>never closed <p>text</p>", ""),
]


@pytest.mark.parametrize("page, text", PAGES)
def test_article(page, text):
    assert main_text(page) == text


def test_long_and_deep_pages_end():
    assert main_text("<article>" + "<p>word, " * 20_000).count("word") == 20_000
    assert main_text("<div>" * 3000 + LONG) == SAID


def test_table_with_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, PAGES[0][0], "y"), (2, PAGES[0][0], "y")], "page_id long, html string, text string")
    assert [r.text for r in with_main_text(pages).orderBy("page_id").collect()] == ["", PAGES[0][1], PAGES[0][1]]
    assert with_main_text(pages.where("false")).count() == 0


def test_path_scores_decide(monkeypatch):
    page = f"<article><p>{LONG}</p><div class=related><p>One</p><p>Two</p></div></article>"
    assert main_text(page) == SAID
    monkeypatch.setattr(html, "_content_paths", lambda blocks: {b.element.path for b in blocks})
    assert main_text(page) == f"{SAID} One Two"
