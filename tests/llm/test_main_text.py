"""Main text of web pages; all pages are made up for the tests."""

from __future__ import annotations

import pytest

from ledger_recon.llm.main_text import extract_main_text, main_text

SENTENCES = "The first sentence, with a comma, says little. The second one says more; it ends here."

PAGES = {
    "marked article": (
        f"<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><a href=/>Home</a></nav>"
        f"<article><header><h1>Big &amp; small</h1><span>By A. Writer</span></header><p>{SENTENCES}<p>Short.<ul><li>One<li>Two</ul>"
        f"<div class='ad-box'>Buy now!</div></article><footer>&copy; 2024</footer></body></html>",
        f"Big & small\n{SENTENCES}\nShort.\nOne\nTwo"),
    "no marks at all": (
        f"<div><ul><li><a href=a>Home</a><li><a href=b>News</a><li><a href=c>About</a></ul></div>"
        f"<div><h2>Title</h2><p>{SENTENCES}</p><p>{SENTENCES}</p><p>Brief</p></div><div>All rights reserved</div>",
        f"Title\n{SENTENCES}\n{SENTENCES}\nBrief"),
    "reader comments": (
        f"<main><p>{SENTENCES}</p><section id=comments><p>{SENTENCES}</p><p>Great, really, great!</p></section></main>", SENTENCES),
    "names that only mention comments": (f"<article class='post comments-open'><div class='has-sidebar'><p>{SENTENCES}</p></div></article>", SENTENCES),
    "white space": ("<p>a\n\t b&nbsp;&nbsp;c<br>d <b>e</b>f</p>", "a b c d ef"),
    "broken markup": ("<article><p><b>One<br><p>Two</i></div><p>Three < four", "One\nTwo\nThree < four"),
    "plain text": ("no markup", "no markup"),
    "only a menu": ("<nav><a href=/>Home</a></nav><form><input value=x><p>Name</p></form>", ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, expected = PAGES[name]
    assert main_text(html) == expected


def test_pages_table(spark):
    rows = [(1, "u", "<p>é</p>", "x"), (1, "u", "<p>é</p>", "x"), (2, None, None, "x"), (3, "v", "<p>" + "long text. " * 200_000, "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    result = sorted((r.page_id, r.url, r.n_chars) for r in found.collect())
    assert result == [(1, "u", 1), (1, "u", 1), (2, None, 0), (3, "v", 2_199_999)]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
