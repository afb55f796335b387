"""Main text of pages made up for the tests and of the stored pages."""

from __future__ import annotations

import html
import re
import time

import pytest

from kirana.llm import html_text
from kirana.sources.tables import read_table
from tests.conftest import data_dir

LONG = "A long paragraph that tells the story at some length, so that there is much text between two tags."

PAGES = {
    "article": (
        f"<html><body class='has-sidebar'><header><h1>Site</h1></header><nav><a>Home</a></nav><article><header><h1>Title &amp; more</h1></header><p>{LONG}<p>No."
        f"<ul><li>one<li>two</ul><aside>Buy</aside><form>Name <input></form><div class='ad-box'>Ad</div><p>last<br>line</article>"
        f"<section id='comments'><p>{LONG}</p></section><footer><p>{LONG}</p></footer>",
        f"Title & more\n{LONG}\nNo.\none\ntwo\nlast line",
    ),
    "no article": (
        f"<body><div class='top-menu'>Menu</div><h2>Heading</h2><div><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div><div class='cookie-notice'>{LONG}</div></body>",
        f"Heading\n{LONG}\n{LONG}\n{LONG}",
    ),
    "comments inside": (f"<main><p>{LONG}</p><article class='comment'><p>{LONG} I agree.</p></article></main>", LONG),
    "wrapper named after a sidebar": (
        f"<div class='layout has-sidebar'><article><p>{LONG}</p></article><div class='sidebar'><p>{LONG} Not this.</p></div></div>",
        LONG,
    ),
    "wrapper named after comments": (f"<div id='page' class='comments-open'><div><p>{LONG}</p><p>{LONG}</p></div></div><footer>End</footer>", f"{LONG}\n{LONG}"),
    "wrapper of main": (f"<div class='social'><main><p>{LONG}</p></main></div><div><p>{LONG}</p><p>{LONG}</p></div>", f"{LONG}"),
    "form around the page": (f"<form id='page'><p>{LONG}</p><form class='search'>Find <input></form></form>", LONG),
    "titles as ids": (
        f"<article><h2 id='related-work'>Related work</h2><p>{LONG}</p><h2 id='search'>Search</h2><p>{LONG}</p><h2><span id='Notices'>Notices</span></h2>"
        f"<section id='social-history'><h3>Social history</h3><p>{LONG}</p></section><div class='section' id='comment-syntax'><p>Short.</p></div></article>",
        f"Related work\n{LONG}\nSearch\n{LONG}\nNotices\nSocial history\n{LONG}\nShort.",
    ),
    "several posts": (f"<div class='post no-comments'><article>{LONG} {LONG}</article></div><div class='post no-comments'><article>{LONG}</article></div>", f"{LONG} {LONG}\n{LONG}"),
    "related articles": (f"<article><p>{LONG} {LONG}</p></article><div class='related'><article><p>{LONG}</p></article></div>", f"{LONG} {LONG}"),
    "article with long comments": (f"<article><p>{LONG}</p><section id='comments'><p>{LONG}</p><p>{LONG}</p></section></article>", LONG),
    "text in divs beside teaser cards": (
        f"<div class='story'><h1>Title</h1><div>By <a>A. Writer</a></div><div>{LONG} {LONG}</div><div>{LONG}</div><div>{LONG}</div><div>Good night.</div></div>"
        f"<article class='card'><a>Other news</a><p>A few words on something else that happened.</p></article><article class='card'><a>More</a><p>Yet another story.</p></article>",
        f"Title\nBy A. Writer\n{LONG} {LONG}\n{LONG}\n{LONG}\nGood night.",
    ),
    "teaser cards in main": (
        f"<main><div><h1>Title</h1><p>{LONG} {LONG}</p><p>{LONG}</p></div><article class='card'><h3><a>Other news</a></h3><p>A few words.</p></article></main>",
        f"Title\n{LONG} {LONG}\n{LONG}",
    ),
    "teaser cards beside an article": (
        f"<article class='post'><h1>Title</h1><p>{LONG} {LONG} {LONG}</p><p>{LONG} {LONG}</p></article><article class='card'><p>{LONG}</p></article>",
        f"Title\n{LONG} {LONG} {LONG}\n{LONG} {LONG}",
    ),
    "plain page": (
        f"<body><div><a>Home</a> <a>News</a> <a>About</a></div><h1>Title</h1><p>By A. Writer, 3 May</p><p>A short lead.</p><p>{LONG}</p><p>{LONG}</p><h2>Next</h2>"
        f"<p>{LONG}</p><p>The end.</p><p>© A. Writer</p></body>",
        f"Title\nBy A. Writer, 3 May\nA short lead.\n{LONG}\n{LONG}\nNext\n{LONG}\nThe end.",
    ),
    "title above the text's element": (
        f"<body><div><a>Home</a> <a>News</a></div><div><h1>Title</h1><div>3 May</div><div><p>{LONG}</p><p>{LONG}</p><p>Ends.</p></div><div><a>Tweet</a></div></div><div>Call us</div></body>",
        f"Title\n3 May\n{LONG}\n{LONG}\nEnds.",
    ),
    "short section beside a long one": (f"<main><div id='lead'><p>{LONG}</p></div><div id='text'>{f'<p>{LONG}</p>' * 9}</div></main>", "\n".join([LONG] * 10)),
    "title above the article": (f"<main><div><a>News</a></div><h1>Title</h1><p>3 May</p><article><p>{LONG}</p><h2>Next</h2><p>{LONG}</p></article></main>", f"Title\n3 May\n{LONG}\nNext\n{LONG}"),
    "last section in an element of its own": (
        f"<body><div><h1>Title</h1><p>{LONG} {LONG} {LONG}</p><p>{LONG}</p></div><div><h2>Next</h2><p>{LONG}</p></div><div><a>Call us</a></div></body>",
        f"Title\n{LONG} {LONG} {LONG}\n{LONG}\nNext\n{LONG}",
    ),
    "script": (f"<article><script>if (a < b) document.write('<p>x</p>')</script><style>p {{}}</style><p>a&nbsp; b\n\tc<!-- not this --></p></article>", "a b c"),
    "cut off": (f"<article><p>{LONG}</p><p>unfinished &amp", f"{LONG}\nunfinished &"),
    "plain": ("just text", "just text"),
    "empty": ("", ""),
    "only menus": ("<nav>Home</nav><footer>End</footer>", ""),
    "deep": ("<div>" * 3000 + "x" + "</div>" * 3000, "x"),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, want = PAGES[name]
    assert html_text.main_text(page) == want


@pytest.mark.parametrize(
    "piece",
    ["<b>x", "<b>x</i>", "<main>x", "<main>x</div>", "<div class='menu'>x</p>", "<p><i>x</li>", "<article>x</section>", "<li>x<ul>", "</p>x", "<a>x<td>"],
)
def test_malformed_pages_take_time_in_proportion(piece):
    start = time.process_time()
    html_text.main_text(piece * 50_000)
    assert time.process_time() - start < 10


def test_odd_rows(spark):
    rows = [(1, "u", None, 1), (None, None, "<p>a</p>", 1), (2, "v", "<p>a</p>", None), (2, "v", "<p>a</p>", None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text long")
    got = sorted(map(tuple, html_text.extract(table).collect()), key=repr)
    assert got == sorted([(1, "u", "", 0), (None, None, "a", 1), (2, "v", "a", 1), (2, "v", "a", 1)], key=repr)
    assert html_text.extract(table.limit(0)).collect() == []


def test_stored_pages_give_their_articles(spark):
    pages = {r.page_id: r.html for r in read_table(spark, data_dir("sf0.01"), "pages").collect()}
    for r in html_text.extract_pages(spark, data_dir("sf0.01")).collect():
        article = re.search("<article>(.*)</article>", pages[r.page_id], re.S)[1]
        blocks = (" ".join(html.unescape(re.sub("<[^>]+>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        assert r.text == "\n".join(b for b in blocks if b)
