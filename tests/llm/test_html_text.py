"""Texts of pages that are malformed, very long or deeply nested. All pages are made up for these tests."""

from __future__ import annotations

import time

import pytest

from wattline.llm import html_text
from wattline.session import ship_library

DEEP = "<div>" * 250


def test_what_deep_elements_hide_stays_hidden():
    page = html_text.page_text
    assert page(DEEP + "<i hidden>secret</i>shown") == "shown"
    assert page(DEEP + "a<i style='visibility:hidden'>no<b style='visibility:visible'>yes</b>no</i>b") == "ayesb"
    assert page(DEEP + "<details>no<summary>title</summary>no</details>x<script>no</script><p>y<br>z") == "title\nx\ny\nz"
    assert page("<i hidden>" + DEEP + "no" + "</div>" * 250 + "</i>yes") == "yes"


def test_end_tags_close_their_own_deep_elements():
    assert html_text.page_text("<p hidden>" + "<b>" * 300 + "no" + "</b>" * 300 + "</p>yes") == "yes"


def test_quotes_in_tags():
    page = html_text.page_text
    assert page("<a title='x > y'>link</a>") == page("<a title=it's>link</a>") == "link"
    assert page('<a title="x>a<b>b</b>') == "ab"
    assert page("1 <a b") == "1 <a b"


@pytest.mark.parametrize("piece", ["<a ", '<a "', '<a ">"', "<b>", "<ul><li>", "<i></b>", "<!-- ", "<script></script "])
def test_a_long_malformed_page_takes_no_longer_than_its_length(piece):
    def seconds(size: int) -> float:
        start = time.process_time()
        html_text.page_text(piece * (size // len(piece)))
        return time.process_time() - start

    assert seconds(1_000_000) < 30


def test_every_row_of_the_table_gets_its_text(spark):
    ship_library(spark)
    rows = [(1, "<p>a", "x"), (1, "<p>a", "x"), (2, None, "y"), (3, "", None), (None, "b", "z"), (4, "<p>" + "word " * 200_000, "")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    got = sorted(((r.page_id or 0, r.text) for r in html_text.extract_text(pages).collect()), key=lambda r: r[0])
    assert got == [(0, "b"), (1, "a"), (1, "a"), (2, ""), (3, ""), (4, ("word " * 200_000).strip())]
    assert html_text.extract_text(pages.limit(0)).count() == 0
