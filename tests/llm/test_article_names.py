"""Articles whose class names resemble those of boilerplate.  All pages here are made up for the tests."""

from __future__ import annotations

from heatlens.llm.main_text import main_text

STORY = "A long story about a river and the town beside it."


def test_names_do_not_hide_the_article():
    for page in (f'<div class="content-sidebar-wrap"><main><p>{STORY}</p></main><div class="sidebar">Links</div></div>',
                 f'<article class="post comments-open"><p>{STORY}</p><div class="share">Share it</div></article>',
                 f'<div class="page-header-wrap"><div role="main" class="social">{STORY}</div></div>',
                 f'<div id="menu-page"><main><article class="post tag-share"><div itemprop="articleBody" class="widget">{STORY}</div>'
                 '</article><div class="comments"><article class="comment">Nice one</article></div></main></div>',
                 f'<div class="sidebar"><article>Teaser</article></div><article class="comments-open">{STORY}</article>'
                 f'<div class="related"><article>{STORY}</article></div>'):
        assert main_text(page) == STORY


def test_words_inside_a_sentence_stay_with_it():
    page = '<div class="sidebar-wrap"><main><p>A <a class="x" href="/">linked</a> word <span class="ad">buy</span> here</p></main></div>'
    assert main_text(page) == "A linked word here"


def test_posts_of_a_list_may_share_their_names():
    posts = "".join(f'<article class="post comments-open">{STORY} {i}</article>' for i in range(3))
    assert main_text(posts) == "\n\n".join(f"{STORY} {i}" for i in range(3))
    assert main_text('<div class="comments">Only this</div>') == ""
