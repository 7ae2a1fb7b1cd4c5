"""Quantiles of a growing table from stored sketches, against numpy."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatlens.operators import sketched_quantiles as sketched
from heatlens.operators.profile import to_long
from heatlens.sources.tables import WEATHER_MEASURES, read_table

QUANTILES = [0.0, 0.25, 0.5, 0.9, 1.0]


def expected(long) -> dict:
    groups = defaultdict(list)
    for r in long.where("value is not null").collect():
        groups[r["column"]].append(r["value"])
    return {(c, q): pytest.approx(np.quantile(v, q)) for c, v in groups.items() for q in QUANTILES}


def got(long, sketch_dir) -> dict:
    rows = sketched.sketched_quantiles(long, ["column"], "value", QUANTILES, sketch_dir).collect()
    assert len(rows) == len({(r["column"], r["q"]) for r in rows})
    return {(r["column"], r["q"]): r["quantile"] for r in rows}


def refuse(*_):
    raise AssertionError("the sketches should have been enough")


def test_deliveries_of_weather_rows_update_the_brackets(spark, tiny, tmp_path, monkeypatch):
    sketches = f"{tmp_path}/sketches"
    obs = read_table(spark, tiny, "weather_obs")
    first, second = (to_long(obs.where(F.col("obs_id") % 3 == 0), WEATHER_MEASURES), to_long(obs.where(F.col("obs_id") % 3 != 0), WEATHER_MEASURES))
    monkeypatch.setattr(sketched, "exact_quantiles", refuse)
    sketched.add_delivery(first, ["column"], "value", sketches, "first")
    assert got(first, sketches) == expected(first)
    for _ in range(2):  # the repeated delivery counts once
        sketched.add_delivery(second, ["column"], "value", sketches, "second")
    assert got(first.unionByName(second), sketches) == expected(first.unionByName(second))


def test_large_groups_with_ties(spark, tmp_path, monkeypatch):
    rows = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, "ties").otherwise("spread").alias("column"),
        F.when(F.col("id") % 3 == 0, F.floor(F.col("id") / 90_000)).otherwise(F.xxhash64("id") % 1_000_003).cast("double").alias("value"))
    sketched.add_delivery(rows, ["column"], "value", f"{tmp_path}/sketches", "all")
    monkeypatch.setattr(sketched, "exact_quantiles", refuse)
    assert got(rows, f"{tmp_path}/sketches") == expected(rows)


def test_forgotten_deliveries_and_missing_values(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1.0), ("a", 5.0), ("a", None), ("b", None), (None, 3.0)], "column string, value double")
    more = spark.createDataFrame([("a", 9.0), ("c", 2.0)], "column string, value double")
    assert got(rows.where("column = 'a'"), f"{tmp_path}/none") == expected(rows.where("column = 'a'"))
    sketched.add_delivery(rows, ["column"], "value", f"{tmp_path}/sketches", "rows")
    assert got(rows, f"{tmp_path}/sketches") == expected(rows.where("column is not null"))
    everything = rows.unionByName(more)
    assert got(everything, f"{tmp_path}/sketches") == expected(everything.where("column is not null"))
