"""Rare insults among many ordinary words.  All texts and insults here are made up for the tests."""

from __future__ import annotations

from heatlens.llm import toxicity


def test_rare_insults_are_not_crowded_out_by_ordinary_words(spark):
    """Every text has the same 300 words; eight toxic ones of 40 share an insult."""
    letters = "abcdefghij"
    ordinary = " ".join(a + b + c + "word" for a in letters for b in letters for c in "xyz")
    rows = [(ordinary + (" grumblot" if i < 8 else ""), int(i < 40)) for i in range(80)]
    sample = spark.createDataFrame(rows, "text string, toxic int")
    assert toxicity.telling_stems(sample, 40, 40, most=5) == ["grum"]
