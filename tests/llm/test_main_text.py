"""Main text of pages; the pages in here are made up for the tests."""

import html
import re
import time

import pytest

from factorframe.sources.tables import read_table
from llm.main_text import extract_main_text, main_text, main_text_of_pages

BODY = "A long enough sentence about the matter at hand, with all that belongs to it."


def test_articles_of_the_pages_table(spark, sf001):
    pages = dict(read_table(spark, sf001, "pages").select("page_id", "html").collect())
    rows = main_text_of_pages(spark, sf001).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search("<article>(.*?)(</article>|<footer>|$)", pages[row.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " " if "br" in b else "", b)).split())
                  for b in re.split("</?(?:p|h1)>", article)]
        assert row.text == "\n\n".join(b for b in blocks if b)
        assert row.n_chars == len(row.text)


@pytest.mark.parametrize("page, text", [
    ("", ""), ("plain words", "plain words"), ("<p>a&amp;b &lt;i&gt;&nbsp; c<p>d", "a&b <i> c\n\nd"),
    ("<nav>only menus</nav>", ""), ("<script>var a = '<p>no</p>'</script>", ""),
    (f"<body class='has-sidebar'><header>Site</header><div id=nav>Home</div><div class=post>"
     f"<h1>Title</h1><div class=entry><p>{BODY}</p><p>Short.</p><p>{BODY}</p></div></div>"
     f"<div class='comments'><p>{BODY}</p></div><div class=cookie-notice>{BODY}</div></body>",
     f"Title\n\n{BODY}\n\nShort.\n\n{BODY}"),
    (f"<main><article><header><h1>Title</h1></header><p>{BODY}<form>Name <input></form></p>"
     f"<aside>See also</aside><ul><li>One<li>Two</ul></article></main><footer>c</footer>",
     f"Title\n\n{BODY}\n\nOne\n\nTwo"),
    (f"<article><p>{BODY}</p></article><article class='comment'><p>{BODY} me too</p></article>", BODY),
    (f"<body><div><h1>Title</h1>{f'<p>{BODY}</p>' * 9}</div><div><p>{BODY} The end.</p></div></body>",
     "\n\n".join(["Title", *[BODY] * 9, f"{BODY} The end."])),
    (f"<body><form id=aspnetForm><div class=menu>Home</div><div><p>{BODY}</p><p>{BODY}</p></div></form></body>",
     f"{BODY}\n\n{BODY}"),
    (f"<div class='layout-sidebar'><div class='elementor-widget'><p>{BODY}</p><p>{BODY}</p></div>"
     f"<div class=sidebar>See also</div></div>", f"{BODY}\n\n{BODY}"),
    *[(f"<body><{tag}><h1>Title</h1><p>{BODY}</p><p>{BODY}</p></{tag}><div id=comments class=comments-area>"
       + f"<div class=comment><p>{BODY} I agree.</p></div>" * 12 + "</div></body>", f"Title\n\n{BODY}\n\n{BODY}")
      for tag in ("article", "div")],
    (f"<div class='post comments-open'><h1>Title</h1><p>{BODY}</p></div>", f"Title\n\n{BODY}"),
    (f"<div>{f'<div class=elementor-widget><p>{BODY}</p><p>{BODY}</p></div>' * 3}</div>", "\n\n".join([BODY] * 6)),
    (f"<article><h1>Title</h1><p>{BODY}</p><h2 id=related-work>Related work</h2><p>{BODY}</p>"
     f"<section id=cookies><h2>Cookies</h2><p>{BODY}</p></section><div id=comments><p>{BODY} No.</p></div></article>",
     f"Title\n\n{BODY}\n\nRelated work\n\n{BODY}\n\nCookies\n\n{BODY}"),
])
def test_pages(page, text):
    assert main_text(page) == text


def test_rows(spark):
    df = spark.createDataFrame([(1, None, 5), (1, "<p>x", 6), (None, "", None)],
                               "page_id long, html string, text int")
    assert [r.text for r in extract_main_text(df).collect()] == ["", "x", ""]
    assert extract_main_text(df.limit(0)).count() == 0


def test_deep_and_long_pages():
    began = time.process_time()
    assert main_text("<div>" * 20_000 + BODY) == BODY
    assert main_text("<p>word " * 100_000).count("word") == 100_000
    assert time.process_time() - began < 20
