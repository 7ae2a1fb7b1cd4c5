"""Leaked documents without an id.  All texts here are made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_documents_without_id_are_judged_by_their_own_text(spark, tmp_path):
    item = "seven grey boats left the old harbour before the morning bell rang twice over town"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"so {item} again"), (None, "a clean text"), (None, None), (5, item), (6, "another clean text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_leaked_benchmarks(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {(None, "a clean text"), (None, None), (6, "another clean text")}
