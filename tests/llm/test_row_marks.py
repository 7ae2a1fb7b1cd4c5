"""Rows kept, dropped and repeated by their position in files."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from heatlens.llm.row_marks import position, repeat_rows, with_positions


def test_rows_come_as_often_as_marked(spark, tmp_path):
    # more rows than one bitmap has, in several files, with columns named like those used inside
    table = spark.range(0, 120_000, numPartitions=2).select("id", F.lit("x").alias("file"), F.lit(None).cast("int").alias("doc"), F.lit(1).alias("copies"), F.lit(2).alias("a.b"))
    table.write.parquet(str(tmp_path / "docs"))
    for docs in (spark.read.parquet(str(tmp_path / "docs")), table.where("id % 3 = 0").union(table.where("id < 10"))):
        docs = with_positions(docs)
        wanted = (F.xxhash64("id") % 5).cast("int")
        marks = docs.select(position().alias("at"), wanted.alias("copies")).where("copies >= 0")
        got = repeat_rows(docs, marks, 3)
        assert got.columns == docs.columns
        want = Counter()
        for r in docs.select("id", wanted.alias("n")).collect():
            want[r.id] += min(max(r.n, 0), 3)
        assert Counter(r.id for r in got.select("id").collect()) == +want
        assert repeat_rows(docs, marks.limit(0), 3).isEmpty()
