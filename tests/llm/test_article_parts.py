"""Parts of articles that look like boilerplate, and broken pages.  All pages here are made up for the tests."""

from __future__ import annotations

import time

from heatlens.llm.main_text import extract_main_text, main_text, page_features


def test_names_that_belong_to_the_text_stay():
    page = """<article><h2 id="discussion">Discussion</h2><p class="share-price">It rose.</p><section id="related-work"><p>Others</p></section>
        <div id="related">Chapter</div><div class="share-buttons">Share</div><ul id="comments"><li>Nice</ul><p class="ad">Buy</p>
        <div class="RelatedPosts">More</div><p class="sidebar">Aside</p></article>"""
    assert main_text(page) == "Discussion\n\nIt rose.\n\nOthers\n\nChapter"


def test_headings_that_every_page_has_stay(spark):
    page = "<div class=top>Best recipes</div><div class=c><h2>Ingredients</h2><p>{0} eggs</p><h2>Method</h2><p>Boil {0} minutes</p></div>"
    rows = [(i, f"http://food.test/{i}", page.format(i)) for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.main_text for r in extract_main_text(pages).collect()}
    assert found == {i: f"Ingredients\n\n{i} eggs\n\nMethod\n\nBoil {i} minutes" for i in range(12)}


def test_broken_pages_are_read_in_time():
    start = time.monotonic()
    assert main_text("a<b " * 250_000) == ("a<b " * 250_000).strip()
    assert main_text("<p>x</p> a<b <!-- a<b " + "c<d " * 250_000) == "x\n\na<b"
    assert main_text("<div>x" * 50_000) == "\n\n".join("x" * 50_000)
    page_features("<div>x" * 50_000)
    assert time.monotonic() - start < 60
