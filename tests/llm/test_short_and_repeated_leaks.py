"""Short benchmark items, scripts without spaces, and long repetitive texts.  All texts are made up for the tests."""

from __future__ import annotations

import random
import tracemalloc

import pytest

from heatlens.llm.decontamination import BenchmarkIndex


def found(items: list[str], text: str | None) -> list[tuple]:
    return sorted(BenchmarkIndex(list(enumerate(items))).search(text))


def test_items_of_a_few_words_are_found_word_for_word():
    items = ["quokka", "green teapot", "who sold the teapot", "", None, "?!"]
    assert found(items, "Who sold the teapot? A quokka.") == [(0, 1, 0, 5), (2, 4, 0, 0)]
    assert found(items, "who sold a green, green teapot") == [(1, 2, 0, 4)]
    assert found(items, "") == found(items, None) == found([], "quokka") == []


@pytest.mark.parametrize("words", [5, 6, 7, 9, 10, 14, 20, 40])
def test_items_with_as_many_edits_as_allowed_are_found(words):
    draw = random.Random(words)
    texts, items = [], []
    for number in range(100):
        item = [f"w{draw.randrange(5000)}" for _ in range(words)]
        edited = list(item)
        for at in draw.sample(range(words), words // 5):
            edited[at] = f"x{number}"
        items.append(" ".join(item))
        texts.append(" ".join(["before", *edited, "after"]))
    index = BenchmarkIndex(list(enumerate(items)))
    assert sum(any(leak[0] == number for leak in index.search(text)) for number, text in enumerate(texts)) >= 98


def test_characters_count_as_words_in_scripts_without_spaces():
    items = ["水在多少度时会沸腾", "น้ำเดือดที่กี่องศา"]
    assert found(items, "问题：水在多少度时会沸腾？答案") == [(0, 9, 0, 2)]
    assert found(items, "水在多少度才会沸腾") == [(0, 9, 1, 0)]
    assert [leak[0] for leak in found(items, "ถามว่าน้ำเดือดที่กี่องศาครับ")] == [1]
    assert found(items, "今天的天气很好，我们去公园散步") == []


def test_memory_stays_bounded_in_a_text_that_repeats_an_item():
    item = " ".join(f"w{i}" for i in range(40))
    index = BenchmarkIndex([(1, item)])
    text = " ".join([item] * 2000)
    tracemalloc.start()
    assert list(index.search(text)) == [(1, 40, 0, 0)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300e6
