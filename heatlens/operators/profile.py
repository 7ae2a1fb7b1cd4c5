"""Table profiling: summary statistics, missing values, column info, histograms.

Every statistic is one aggregate over the table (partial aggregation on the
map side); wide summaries are computed on a long ``(column, value)`` view so
one pass serves all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatlens.operators.quantiles import exact_quantiles

DESCRIBE_QUANTILES = [0.25, 0.5, 0.75]


def to_long(df: DataFrame, columns: list[str], ids: list[str] | None = None,
            name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` (cast to double) into ``(ids..., name, value)`` rows."""
    cast = df.select(*(ids or []), *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(ids or [], columns, name, value)


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, std (sample), min, p25, p50, p75 and max per column.

    Nulls are skipped; quantiles interpolate linearly at ``q·(count − 1)``;
    std is null below two values and every statistic is null without values.
    One row per column, in the order given.
    """
    long = to_long(df, columns)
    spark = df.sparkSession
    names = spark.createDataFrame([(i, c) for i, c in enumerate(columns)], "ord int, column string")
    basic = long.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    qs = exact_quantiles(long, ["column"], "value", DESCRIBE_QUANTILES)
    wide = qs.groupBy("column").agg(*[
        F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(n)
        for q, n in zip(DESCRIBE_QUANTILES, ["p25", "p50", "p75"])])
    out = names.join(basic, "column", "left").join(wide, "column", "left")
    n = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return out.orderBy("ord").select(
        "column", n.alias("count"), "mean",
        F.when(n >= 2, F.col("std")).alias("std"),
        F.col("min").cast("double").alias("min"), "p25", "p50", "p75",
        F.col("max").cast("double").alias("max"))


def null_counts(df: DataFrame, nan_as_null: bool = False) -> DataFrame:
    """Missing values per column, one row per column in table order."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if nan_as_null and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        exprs.append(F.count_if(missing).alias(f.name))
    counts = df.agg(*exprs)
    return counts.unpivot([], [f.name for f in df.schema.fields], "column", "null_count").select(
        "column", F.col("null_count").cast("bigint"))


def column_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type name and non-null count per column."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f.name) for f in fields])
    types = F.create_map(*[x for f in fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    pos = F.create_map(*[x for i, f in enumerate(fields) for x in (F.lit(f.name), F.lit(i))])
    long = counts.unpivot([], [f.name for f in fields], "column", "non_null")
    return long.select(pos[F.col("column")].cast("int").alias("position"), "column",
                       types[F.col("column")].alias("data_type"),
                       F.col("non_null").cast("bigint"))


def equal_width_histogram(values: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum.

    The last bin is closed.  Equal minimum and maximum widen to ±0.5.  Every
    bin appears, empty ones with count 0; no values gives no rows.  Bounds
    are two scalars read once, so the binning is a map-side projection.
    """
    v = values.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    spark = values.sparkSession
    schema = "bin int, lower double, upper double, count bigint"
    mn, mx = v.agg(F.min("v"), F.max("v")).first()
    if mn is None:
        return spark.createDataFrame([], schema)
    lo, hi = (mn - 0.5, mx + 0.5) if mn == mx else (mn, mx)
    width = hi - lo
    idx = F.least(F.floor(F.lit(float(bins)) * (F.col("v") - F.lit(lo)) / F.lit(width)),
                  F.lit(bins - 1))
    counts = v.groupBy(idx.cast("int").alias("bin")).agg(F.count("*").alias("count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = all_bins.join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width) / bins).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width) / bins).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
