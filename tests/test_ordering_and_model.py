"""Row numbering, seeded splits and folds, and R² by group."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from heatlens.operators.model import exact_split, fold_assignment, r2_by_group
from heatlens.operators.ordering import renumber


def test_renumber_is_consecutive_in_order(spark):
    rows = [(i % 7, 100 - i) for i in range(53)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(5)
    got = renumber(df, ["a", "b"], "n").orderBy("n").collect()
    expected = sorted(rows)
    assert [r["n"] for r in got] == list(range(len(rows)))
    assert [(r["a"], r["b"]) for r in got] == expected


def test_renumber_empty(spark):
    df = spark.createDataFrame([], "a int")
    assert renumber(df, ["a"]).count() == 0


def test_exact_split_sizes_and_repeatability(spark):
    df = spark.range(101).withColumnRenamed("id", "k")
    one = exact_split(df, "k").collect()
    two = exact_split(df.repartition(7), "k").collect()
    tests = sorted(r["k"] for r in one if r["split"] == "test")
    assert len(tests) == math.ceil(0.3 * 101)
    assert tests == sorted(r["k"] for r in two if r["split"] == "test")


def test_folds_cover_all_rows_evenly(spark):
    df = spark.range(23).withColumnRenamed("id", "k")
    got = fold_assignment(df, "k", 5).groupBy("fold").count().collect()
    sizes = sorted(r["count"] for r in got)
    assert sum(sizes) == 23 and len(sizes) == 5
    assert sizes[-1] - sizes[0] <= 1


def test_r2_by_group_matches_formula(spark):
    rows = [("a", 1.0, 1.5), ("a", 2.0, 1.5), ("a", 3.0, 3.5), ("b", 5.0, 5.0), ("b", 5.0, 5.0)]
    df = spark.createDataFrame(rows, "g string, y double, prediction double")
    got = {r["g"]: r["r2"] for r in r2_by_group(df, "y", "g").collect()}
    ys = [1.0, 2.0, 3.0]
    ps = [1.5, 1.5, 3.5]
    mean = sum(ys) / 3
    sse = sum((y - p) ** 2 for y, p in zip(ys, ps))
    sst = sum((y - mean) ** 2 for y in ys)
    assert math.isclose(got["a"], 1 - sse / sst)
    # A constant label predicted exactly scores 1.
    assert got["b"] == 1.0
    assert df.where(F.col("g") == "b").count() == 2
