"""Tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatlens.session import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back.

    This computes the rows once, cuts the lineage in a way that survives lost
    executors, and tells the optimizer the true size of the table, so joins
    with it are broadcast only when it is small.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
