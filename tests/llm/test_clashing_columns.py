"""Corpus steps on tables whose extra columns bear the names that the steps use themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from heatlens.llm.byte_shards import shard_by_bytes
from heatlens.llm.host_reputation import filter_urls
from heatlens.llm.source_mix import mix_sources

NAMES = ["key", "size", "digest", "copies", "mix_id", "mix_source", "shard", "slot", "part", "total", "row", "first_row", "doc",
         "place_0", "at", "file", "bit", "col", "blocked_host", "component_id", "fingerprint", "lang_pred", "lang_score", "_key"]


@pytest.fixture(scope="module")
def crowded(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    return docs.withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in NAMES})


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_extra_columns(spark, tiny, crowded, tmp_path, name, stage):
    stage(spark, crowded, tiny).write.parquet(f"{tmp_path}/out")
    kept = spark.read.parquet(f"{tmp_path}/out")
    added = {"shard"} if name == "sharding" else set()
    assert sorted(kept.columns) == sorted(crowded.columns)
    assert kept.count() > 0
    assert kept.where(" or ".join(f"`{n}` <> concat('{n}', doc_id)" for n in NAMES if n not in added)).count() == 0


def test_operators_keep_extra_columns(spark, crowded):
    sized = crowded.withColumn("bytes", F.length("text").cast("long"))
    sharded = shard_by_bytes(sized, "bytes", ["doc_id"], 4)
    mixed = mix_sources(sized, "bytes")
    judged = filter_urls(crowded.withColumn("url", F.lit("https://example.org/x")))
    for result, replaced in ((sharded, {"shard", "slot"}), (mixed, {"copies"}), (judged, set())):
        assert result.count() == crowded.count()
        assert result.where(" or ".join(f"`{n}` <> concat('{n}', doc_id)" for n in NAMES if n not in replaced)).count() == 0
