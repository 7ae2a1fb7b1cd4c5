"""Word beginnings that tell toxic texts.  All texts and insults here are made up for the tests."""

from __future__ import annotations

import random

from heatlens.llm import toxicity


def test_insults_that_begin_like_ordinary_words_are_found(spark):
    """The first eight letters say nothing; a very long word and short ones do no harm."""
    draw = random.Random(5)
    calm = "mountainside mountainlake river stone garden window letter music".split()
    filler = lambda: " ".join(draw.choice(calm) for _ in range(30)) + " mountainside"
    texts = [filler() + (" mountainwolt" + "abc"[i % 3] if i % 4 == 0 else "") for i in range(240)]
    texts[0] += " " + "ha" * 100_000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    asked = spark.createDataFrame([(0, filler()), (1, filler() + " mountainwoltzz")], "doc_id long, text string")
    clean, toxic = (r.toxicity for r in toxicity.score_toxicity(asked, model).orderBy("doc_id").collect())
    assert clean < toxicity.THRESHOLD <= toxic
