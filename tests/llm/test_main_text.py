"""Main text of pages made up for the test."""

from __future__ import annotations

import time

import pytest

from pyspark.sql import functions as F

from marksman.llm.main_text import inherit, main_text, main_text_of

LONG = "This is the running text of an article that goes on for a while, as it has to be long enough to be told from a menu. " * 2
LONG = LONG.strip()

PAGE = f"""<!DOCTYPE html><html><head><title>Site &amp; title</title><script>var t = "</p>";</script></head>
<body class="has-sidebar"><header><a href="/">Home</a></header><nav><ul><li><a href="/a>b">Menu</a></li></ul></nav>
<!-- <p>hidden</p> --><div class="cookie-notice">We use cookies and that is the law in this land, as you know.</div>
<article><h1>Caf&eacute; &lt;open&gt;</h1><p><b>{LONG}<br>  More&nbsp;of it.<p>Short.</p><p>{LONG}
<p>End.</p><ul><li><a href="/x">Read this next</a></li></ul>
<section id="comments"><p>{LONG} I disagree.</p></section></article>
<aside>{LONG}</aside><form><p>{LONG}</p></form><footer>&copy; {LONG}</footer>"""


def test_article_alone_is_kept():
    assert main_text_of(PAGE).split("\n") == ["Café <open>", f"{LONG} More of it.", "Short.", LONG, "End."]


def test_undecided_blocks_take_the_nearest_label():
    assert inherit([None, True, None, None, None, False, None]) == [True, True, True, True, False, False, False]
    assert inherit([None, None]) == [True, True]
    assert inherit([None, False, None]) == [True, False, True]
    assert inherit([]) == []


LINKS = '<div><a href="/">One link and</a> <a href="/b">another</a></div>'


@pytest.mark.parametrize("text", ["Это длинный текст статьи о погоде и людях. " * 9, "这是一篇关于天气和人们的长文章。" * 20, "A short line."])
def test_link_blocks_do_not_empty_a_page(text):
    for page in (f"{LINKS}<p>{text}</p>{LINKS}", f"{LINKS}<article>{LINKS}<p>{text}</p></article>"):
        assert main_text_of(page) == text.strip()
    title = f"{LINKS}<article><h1>Title</h1><p>Monday</p><p>{LONG}</p></article>"
    assert main_text_of(title) == f"Title\nMonday\n{LONG}"


def test_short_blocks_with_a_link_stay_in_the_article():
    page = f'<article><p>{LONG}</p><h2>More</h2><p>See <a href="/r">the full report</a> for details.</p><h2>End</h2><p>{LONG}</p></article>'
    assert main_text_of(page) == f"{LONG}\nMore\nSee the full report for details.\nEnd\n{LONG}"


@pytest.mark.parametrize("start, end", [
    ('<form id="aspnetForm" action="./">', "</form>"), ('<form class="form">', "</form>"), ('<div class="content-sidebar-wrap">', "</div>"),
    ('<div class="page-with-sidebar">', "</div>"), ('<form><div id="content-sidebar-wrap">', "</div></form>"),
])
def test_wrapper_of_the_whole_page(start, end):
    menu, aside = "<nav>Menu</nav>", f'<div class="sidebar"><p>{LONG}</p></div>'
    comments = f'<article class="comment"><p>{LONG}</p></article><div class="related"><article><p>{LONG}</p></article></div>'
    for body in (f"<article><h1>Title</h1><p>{LONG}</p></article>", f"<main><h1>Title</h1><p>{LONG}</p></main>", f"<div><h1>Title</h1><p>{LONG}</p></div>"):
        assert main_text_of(f"<body>{start}{menu}{body}{aside}{comments}{end}") == f"Title\n{LONG}"


@pytest.mark.parametrize("page", [None, "", " ", "<p></p>", "<script>only code", "<nav>menu</nav>"])
def test_pages_without_text(spark, page):
    row = spark.createDataFrame([(page, "x")], "html string, text string").select(main_text(F.col("html")).alias("t")).first()
    assert row["t"] == ""


def test_broken_markup():
    assert main_text_of("plain text & no markup < 3") == "plain text & no markup < 3"
    assert main_text_of('<p>one <a href="open>two</p>') != ""
    assert main_text_of("<div>" * 20_000 + "deep") == "deep"


def test_linked_headings_and_parts_about_their_subject_stay():
    parts = "".join(f'<div class="{name}"><p>{name}: {LONG}</p></div>' for name in ("share-price", "search-results-explained", "author-note"))
    page = f'<article><h1><a href="/a">Linked title</a></h1><p>{LONG}</p><h2><a href="#s">Section</a></h2>{parts}</article>'
    named = [f"{name}: {LONG}" for name in ("share-price", "search-results-explained", "author-note")]
    assert main_text_of(page).split("\n") == ["Linked title", LONG, "Section", *named]


@pytest.mark.parametrize("name", ["share-buttons", "author-bio", "comments", "comment-list", "related-posts", "ad-slot-top", "newsletter-for-readers"])
def test_page_furniture_in_the_article_goes(name):
    assert main_text_of(f'<article><p>{LONG}</p><div class="{name}"><p>{LONG} Away.</p></div></article>') == LONG


def test_buttons_and_labels_go_wherever_they_stand():
    page = f"<article><p>{LONG}<button type=button><span>Copy</span></button> goes on.</p><label for=x>Your name</label><p>{LONG}<button> not closed</p></article>"
    assert main_text_of(page) == f"{LONG} goes on.\n{LONG} not closed"


@pytest.mark.parametrize("page", [
    "<div>" * 100_000 + "</ul>" * 100_000, "<a " * 350_000, '<a href="' * 110_000, "<a href='x\" " * 90_000 + ">", "<!" * 500_000, "<button>" * 125_000,
    "<p>x</p><!--" * 80_000, '<a b="<" ' * 110_000 + ">",
], ids=range(8))
def test_broken_markup_takes_linear_time(page):
    start = time.process_time()
    main_text_of(page)
    assert time.process_time() - start < 3  # a second each on an idle machine


def test_an_unclosed_comment_hides_the_rest():
    assert main_text_of("<p>seen</p><!-- <p>hidden</p> and more") == "seen"
