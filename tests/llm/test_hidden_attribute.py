"""Which elements of a page count as hidden.  All pages here are made up for the tests."""

from __future__ import annotations

from heatlens.llm.main_text import main_text


def test_only_the_attribute_named_hidden_hides():
    page = """<p>See <a href="/hidden-gems">these gems</a> and <a href=/x/hidden>those</a></p><p title="a hidden valley">Valley</p>
        <div aria-hidden="false">Block</div><p data-x='class="ad"'>Data</p><img alt="hidden"/>"""
    assert main_text(page) == "See these gems and those\n\nValley\n\nBlock\n\nData"
    assert main_text("<p hidden>a</p><p HIDDEN=''>b</p><p id=x hidden=until-found>c</p><p title='t'hidden>d</p>e") == "e"
