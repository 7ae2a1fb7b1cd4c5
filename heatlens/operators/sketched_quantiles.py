"""Exact quantiles of a table that grows by deliveries.

Each delivery adds one small KLL sketch per group to a sketch table; older
rows are not read again for it.  The merged sketches tell between which two
values each quantile lies.  One pass over the values then counts those below
and tallies those between, which gives the exact order statistics.

A sketch can be wrong by more than its margin, though rarely, and a delivery
may have been forgotten.  Both show in the counts of the pass; such groups
are worked out by :func:`heatlens.operators.quantiles.exact_quantiles`.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens import session
from heatlens.operators.ordering import running_totals
from heatlens.operators.quantiles import exact_quantiles
from heatlens.sources.stored import written

#: Size parameter of the sketches. About 100 kB per group; ranks are off by less than 0.1 % nearly always.
SKETCH_SIZE = 4096
#: Part of a group's rows that a bracket reaches beyond the wanted rank on either side.
MARGIN = 0.002


def _values(long: DataFrame, keys: list[str], value: str) -> DataFrame:
    given = reduce(and_, (F.col(c).isNotNull() for c in [*keys, value]))
    return long.where(given).select(*keys, F.col(value).cast("double").alias("_v"))


def add_delivery(long: DataFrame, keys: list[str], value: str, sketch_dir: str, delivery: str) -> None:
    """Add the sketches of one delivery, given as one row per group and value.

    A delivery that is added again, say after a failure, counts once.
    """
    sketches = _values(long, keys, value).groupBy(*keys).agg(
        F.kll_sketch_agg_double("_v", SKETCH_SIZE).alias("_sketch"), F.count("*").alias("_n"))
    sketches.withColumn("_delivery", F.lit(delivery)).write.mode("append").parquet(sketch_dir)


def _brackets(spark: SparkSession, keys: list[str], qs: list[float], sketch_dir: str) -> DataFrame:
    """For each group and quantile: rows, position, and the two values it lies between."""
    once = spark.read.parquet(sketch_dir).groupBy(*keys, "_delivery").agg(F.any_value(F.struct("_sketch", "_n")).alias("_s"))
    merged = once.groupBy(*keys).agg(F.kll_merge_agg_double("_s._sketch", SKETCH_SIZE).alias("_sketch"), F.sum("_s._n").alias("_n"))
    # a small group is tallied whole, as a rank there is more than the margin
    small = F.col("_n") <= SKETCH_SIZE

    def bound(rank: float, end: float) -> Column:
        inner = F.kll_sketch_get_quantile_double("_sketch", F.lit(min(1.0, max(0.0, rank))))
        return F.when(small, F.kll_sketch_get_quantile_double("_sketch", F.lit(end))).otherwise(inner)

    wanted = F.array(*(F.struct(F.lit(i).alias("_i"), F.lit(float(q)).alias("q"), bound(q - MARGIN, 0.0).alias("_lo"),
                                bound(q + MARGIN, 1.0).alias("_hi")) for i, q in enumerate(qs)))
    place = F.col("q") * (F.col("_n") - 1)
    return merged.select(*keys, "_n", F.explode(wanted).alias("_w")).select(*keys, "_n", "_w.*").withColumns(
        {"_f": F.floor(place), "_part": place - F.floor(place)})


def sketched_quantiles(long: DataFrame, keys: list[str], value: str, qs: list[float], sketch_dir: str) -> DataFrame:
    """Linear-interpolation quantiles of ``value`` per group, with the help of stored sketches.

    ``long`` holds the rows of all deliveries.  The result is that of
    ``exact_quantiles``: ``keys``, ``q`` and ``quantile``.  Groups without
    values and rows with a null key are left out.
    """
    spark = long.sparkSession
    values = _values(long, keys, value)
    if not session.path_exists(spark, sketch_dir):
        return exact_quantiles(values, keys, "_v", qs)
    brackets = written(_brackets(spark, keys, qs, sketch_dir), "quantile-brackets")
    side = F.when(F.col("_v") < F.col("_lo"), -1).when(F.col("_v") > F.col("_hi"), 1).otherwise(0)
    spot = F.struct(side.alias("_side"), F.when(side == 0, F.col("_v")).alias("_at"))
    tallies = (values.join(brackets.select(*keys, "_i", "_lo", "_hi"), keys, "left")
               .groupBy(F.struct(*keys, "_i").alias("bracket"), spot.alias("spot")).agg(F.count("*").alias("own")))
    # a bracket's values may be many, so their running total is spread over tasks
    totals = running_totals(tallies.withColumn("upto", F.col("own")), "bracket", "spot", ["upto"])
    totals = written(totals.select("bracket.*", "spot.*", "own", "upto"), "quantile-tallies")

    def ranked(rank: Column) -> Column:
        return F.max(F.when((F.col("upto") - F.col("own") < rank) & (rank <= F.col("upto")), F.col("_at")))

    found = totals.join(brackets, [*keys, "_i"]).groupBy(*keys, "q", "_n", "_part").agg(
        F.max("upto").alias("_rows"), ranked(F.col("_f") + 1).alias("_low"),
        ranked(F.least(F.col("_f") + 2, F.col("_n"))).alias("_high"))
    found = written(found.where("_rows = _n and _low is not null and _high is not null"), "quantiles-found")
    settled = found.groupBy(*keys).count().where(F.col("count") == len(qs))
    quantile = F.col("_low") + (F.col("_high") - F.col("_low")) * F.col("_part")
    result = found.join(settled, keys, "left_semi").select(*keys, "q", quantile.alias("quantile"))
    rest = written(totals.select(*keys).distinct().join(settled, keys, "left_anti"), "groups-without-bracket")
    if rest.isEmpty():
        return result
    return result.unionByName(exact_quantiles(values.join(rest, keys, "left_semi"), keys, "_v", qs))
