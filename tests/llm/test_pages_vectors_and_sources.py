"""Operators on pages, vectors, sources and shards, with small and odd rows.

All pages, addresses and vectors here are made up for the tests.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from heatlens.llm import byte_shards, host_reputation, main_text, nearest_vectors, source_mix


def test_main_text_without_boilerplate():
    page = """<body class="has-sidebar"><header>Site</header><nav>menu</nav><div id="cookie-notice">We use</div>
        <div><h1>A &amp; B</h1><p>One<br>two &nbsp; three<p>Four <span class="ad">buy</span> five<ul><li>x<li>y</ul>
        <script>var t = "<p>no</p>"</script></div><div class=comments><p>hi</div><form>mail</form><footer>end</footer>"""
    assert main_text.main_text(page) == "A & B\n\nOne two three\n\nFour five\n\nx\n\ny"
    assert main_text.main_text("<div>out</div><article><header><h1>T</h1></header>in</article>") == "T\n\nin"
    assert [main_text.main_text(x) for x in (None, "", "<nav>a</nav>", "plain", "<p>a < b", "<")] == ["", "", "", "plain", "a < b", "<"]


def test_site_template_is_learned_and_removed(spark):
    page = "<div class=top>Daily News {0}</div><div class=c><p>Story {1} of the day<p>More about {1}</div><div class=z>All rights</div>"
    rows = [(i, f"http://a.test/{i}", page.format("now", i)) for i in range(12)] + [(50, None, None), (51, "http://b.test", page.format("", 1))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("mine"))
    found = {r.page_id: r.main_text for r in main_text.extract_main_text(pages).collect()}
    assert found[3] == "Story 3 of the day\n\nMore about 3"
    assert found[50] == "" and "All rights" in found[51]


def test_url_rules_and_host_reputation(spark):
    urls = ["http://A.Example.org/en/12?x", "https://example.org/es/", "http://x.com/de/1#a", "http://x.com", "http://org", None, "nothing",
            "http://notexample.org/es/x", *(f"http://bad.com/de/{i}" for i in range(60)), "http://bad.com/other", "http://new.net/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_reputation.filter_urls(pages).collect()}
    assert rows[0] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert rows[1][2:] == ("example.org/es/", "block") and rows[2][:3] == ("x.com", "/de/1", "com/de/")
    assert rows[4][:3] == ("org", "", None)
    assert rows[5][:3] == rows[6][:3] == ("", "", None) and rows[7][2:] == ("org/", "allow")
    assert rows[len(urls) - 2][2:] == (None, "block")
    assert host_reputation.filter_urls(pages.limit(0)).count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, "abc"[i % 3] if i % 7 else None, 5 + i % 40) for i in range(900)] + [(5000, "a", 0), (None, "b", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    mixed = source_mix.mix_sources(docs, "words").toPandas()
    again = source_mix.mix_sources(docs.repartition(5), "words").toPandas()
    assert len(mixed) == len(rows) and mixed["copies"].between(0, 3).all()
    taken = (mixed["words"] * mixed["copies"]).groupby(mixed["source"], dropna=False).sum()
    target = mixed.groupby("source", dropna=False)["target"].first()
    assert (taken - target).abs().max() <= 45
    assert abs(target.sum() - docs.agg(F.sum("words")).first()[0]) < 1e-6
    order = ["doc_id", "source", "words"]
    assert mixed.sort_values(order)["copies"].tolist() == again.sort_values(order)["copies"].tolist()
    assert source_mix.mix_sources(docs.limit(0), "words").count() == 0


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 10, 1), ("b", 100, 1), (None, 890, 1)], "source string, source_size long, documents long")
    found = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    assert found == {"a": 30.0, "b": 300.0, None: 670.0}


def test_shards_are_contiguous_and_even(spark):
    rows = [(i, i * 7919 % 1000, 10 + i % 30) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, place long, size long").withColumn("shard", F.lit("old"))
    out = byte_shards.shard_by_bytes(docs, "size", ["place", "doc_id"], 7).toPandas().sort_values(["place", "doc_id"])
    assert out["shard"].is_monotonic_increasing and len(out) == 2000
    sums = out.groupby("shard")["size"].sum()
    assert len(sums) == 7 and sums.max() - sums.min() < 80
    for _, part in out.groupby("shard"):
        assert part["slot"].tolist() == list(range(len(part)))
    wide = byte_shards.assign_shards(docs, "size", ["place", "doc_id"], 7).toPandas().sort_values(["place", "doc_id"])
    assert wide["shard"].tolist() == out["shard"].tolist()
    assert byte_shards.shard_by_bytes(docs.limit(0), "size", ["place"], 7).count() == 0


def test_nearest_vectors_reach_the_recall(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(1500, 16))
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    index = nearest_vectors.build_index(table, "vec_id", "embedding", keep=6, shard_rows=600)
    found = nearest_vectors.nearest(index, table.where("vec_id % 50 = 0"), "vec_id", "embedding", 5).toPandas()
    assert set(found["query_id"]) == set(range(0, 1500, 50))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, part in found.groupby("query_id"):
        near = units @ units[query]
        near[query] = -2
        best = np.lexsort((np.arange(1500), -near.round(12)))[:5]
        hits += len(set(best) & set(part["vec_id"]))
        assert np.allclose(part.sort_values("rank")["score"], near[part.sort_values("rank")["vec_id"]])
    assert hits >= 0.9 * 5 * 30
    assert found[found["query_id"] == 100].sort_values("rank")["vec_id"].tolist() == [0, 101, 102, 103, 104]


def test_every_stage_takes_odd_documents(spark, tiny):
    schema = "doc_id long, text string, lang string, source string, n_chars long, part string"
    rows = [(1, "the river and the stone " * 5, "en", "a", 1, "x"), (1, "the river and the stone " * 5, "en", "a", 1, "x"),
            (None, None, None, None, None, None), (3, "", "de", None, 0, "y"), (4, "der fluss und der stein " * 5, "de", "b", 9, None)]
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES:
        for given in (docs, docs.limit(0)):
            out = stage(spark, given, tiny)
            assert out.columns[:len(docs.columns)] == docs.columns
            assert out.count() >= 0
