"""Main text of pages with the layouts that tend to lose articles. All pages are made up for the test."""

from __future__ import annotations

import time

import pytest

from hazeline.llm import html_text

FIRST = "The first half of the story tells what happened on that day."
SECOND = "The second half of it tells what people did about it later."
ARTICLE = f"<div class='post'><h1>News</h1><p>{FIRST}</p><p>{SECOND}</p></div>"
TEXT = f"News\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize("page", [
    f"<body><form id='page' action='/'><nav><a href='/'>Home</a></nav>{ARTICLE}<label>Your name</label><input></form></body>",
    f"<body><nav><a href='/'>Home</a> <a href='/b'>Before</a>{ARTICLE}<footer>Imprint</footer></body>",
    f"<body><nav><ul><li><a href='/'>Home</a></ul><article>{ARTICLE}</article><aside>Also read this",
    f"<body>{ARTICLE}<form>Get our letters by mail <input></form><footer><p>Imprint</p></body>",
])
def test_forms_and_open_menus_do_not_swallow_the_article(page):
    assert html_text.main_text(page, None) == TEXT


def test_an_article_in_columns_is_whole():
    page = f"<body><div class='row'><div class='left'><p>{FIRST}</p></div><div class='right'><p>{SECOND}</p></div></div><div class='legal'>Imprint</div></body>"
    assert html_text.main_text(page, None) == f"{FIRST}\n{SECOND}"
    assert html_text.main_text(page, [html_text.best_path(page)]) == f"{FIRST}\n{SECOND}"


def test_only_the_hosts_vote_finds_a_short_article(spark):
    long = "<div class='terms'>" + "These words stand on one page only and are no article. " * 2 + "</div>"
    short = f"<body><div class='story'><p>{FIRST}</p></div>{long}</body>"
    rows = [(i, "http://a.example/x", f"<body><div class='story'><p>{FIRST}</p><p>{SECOND}</p></div></body>") for i in range(20)]
    rows += [(20, "http://a.example/y", short)]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{FIRST}\n{SECOND}" for i in range(20)} | {20: FIRST}
    assert html_text.main_text(short, None) != FIRST


def test_time_grows_with_the_length_of_deeply_nested_pages():
    def seconds(depth: int) -> float:
        page = "".join(f"<div class='ad-{i} x{i}'>" for i in range(depth)) + f"<p>{FIRST}</p>" + "</div>" * depth
        start = time.process_time()
        assert html_text.main_text(page, None) == FIRST
        return time.process_time() - start

    seconds(100)
    assert seconds(16000) < 10 * seconds(4000) + 0.5
