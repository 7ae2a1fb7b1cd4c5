"""Pairing stored tables by position."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from heatlens.operators.ordering import number_in_file_order, zip_by_position


def stored(spark, path: str, rows: int, column: str, files: int):
    spark.range(0, rows, 1, files).select((F.col("id") * 7).alias(column)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("split", ["128m", "200"])
def test_tables_without_ids_are_paired_in_file_order(spark, tmp_path, split):
    left = stored(spark, f"{tmp_path}/left", 1000, "a", 7)
    right = stored(spark, f"{tmp_path}/right", 1003, "b", 3)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = sorted(tuple(r) for r in zip_by_position(left, right).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == [(i, 7 * i if i < 1000 else None, 7 * i) for i in range(1003)]


def test_numbers_of_an_empty_table_and_clashing_names(spark, tmp_path):
    empty = stored(spark, f"{tmp_path}/empty", 0, "file", 1)
    some = stored(spark, f"{tmp_path}/some", 3, "row", 2)
    assert number_in_file_order(empty).count() == 0
    assert sorted(tuple(r) for r in zip_by_position(empty, some).collect()) == [(0, None, 0), (1, None, 7), (2, None, 14)]
    with pytest.raises(ValueError, match="row"):
        zip_by_position(some, some)
