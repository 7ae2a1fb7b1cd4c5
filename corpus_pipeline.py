"""A training corpus from raw documents, in five stages.

Documents without a recognisable language go, near-duplicates are reduced to
one, documents that leak benchmark items go, sources are mixed to target
weights, and the result is cut into shards of equal bytes.  Every stage takes
``(spark, docs, data_dir)``, works on all documents that the one before it
kept, and returns the columns of ``documents``; the last one adds
``shard``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens.llm.byte_shards import ROW_OVERHEAD, assign_shards
from heatlens.llm.decontamination import find_leaks
from heatlens.llm.language_id import UNKNOWN, fit_languages, identify_languages
from heatlens.llm.row_marks import position, repeat_rows, with_positions
from heatlens.llm.simhash import drop_near_duplicates
from heatlens.llm.source_mix import MOST_COPIES, mix_sources, word_count
from heatlens.llm.storage import table, unused_name
from heatlens.sources.stored import written

#: A document goes if no language is more likely than this.
LEAST_CERTAINTY = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those no language fits better than all others together.

    The model is learned from the documents' own ``lang`` where it is set.
    If it is set nowhere, all documents stay.
    """
    model = fit_languages(docs.select("text", F.col("lang").alias("language")))
    if not model.languages:
        return docs
    aside = {c: unused_name(docs, c) for c in ("lang_pred", "lang_score")}
    judged = identify_languages(docs.withColumnsRenamed(aside), model)
    known = judged.where(F.col("lang_pred") != UNKNOWN).where(F.col("lang_score") >= LEAST_CERTAINTY)
    return known.drop(*aside).withColumnsRenamed({new: c for c, new in aside.items()}).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    A document without ``doc_id`` is known by its text.
    """
    own = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    key = unused_name(docs, "key")
    keyed = docs.withColumn(key, F.coalesce("doc_id", own))
    leaks = find_leaks(keyed, table(spark, data_dir, "benchmark"), key=key).select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(written(leaks, "leaked-documents"), key, "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights in words."""
    docs = with_positions(docs)
    words = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), position().alias("at")), "document-words")
    return repeat_rows(docs, mix_sources(words, "size").select("at", "copies"), MOST_COPIES)


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of every document; shards have nearly equal bytes.

    A column that is already named ``shard`` is replaced.
    """
    docs, text = docs.drop("shard"), F.col("text")
    size, digest = unused_name(docs, "size"), unused_name(docs, "digest")
    sized = docs.withColumns({size: F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD,
                              digest: F.xxhash64(text)})
    return assign_shards(sized, size, [digest, "doc_id"]).select(*docs.columns, "shard")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("source mixing", mix_to_weights),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "corpus-stage")
    return docs
