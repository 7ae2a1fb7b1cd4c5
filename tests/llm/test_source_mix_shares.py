"""Chance in mixing sources.  All documents here are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from heatlens.llm import source_mix


def test_long_documents_are_taken_as_often_as_short_ones(spark):
    """Each source has one document 20 times as long as its 47 others."""
    units = spark.range(600 * 48).select(
        (F.col("id") % 600).cast("string").alias("source"), "id",
        F.when(F.col("id") < 600, 200.0).otherwise(10.0).alias("size"), F.lit(0.5).alias("share"))
    taken = source_mix.round_copies(units).groupBy((F.col("id") < 600).alias("long")).agg(F.avg("extra"), F.count("*"))
    rates = {r[0]: r[1:] for r in taken.collect()}
    assert rates[True][1] == 600 and rates[False][1] == 600 * 47
    assert abs(rates[True][0] - 0.5) < 0.08 and abs(rates[False][0] - 0.5) < 0.02
