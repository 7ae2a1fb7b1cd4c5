"""Ground readings: typed targets, quality checks and profiles.

The readings come from a vehicle traverse logger: repeated rows of a
reading are exact copies, some times are unreadable, some coordinates or
labels are missing and a few points are GPS glitches far outside the study
area.  These jobs make the typed target layer and describe those problems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatlens import session
from heatlens.functions.parsing import DAY_FIRST_PATTERN, parse_day_first
from heatlens.functions.projection import EPSG_2263, with_projected
from heatlens.operators import profile
from heatlens.operators.catalog import STUDY_BOX
from heatlens.plans.readings import distinct_readings
from heatlens.sources.sinks import write_point_layer
from heatlens.sources.tables import read_table

TARGET_COLUMNS = ["reading_id", "longitude", "latitude", "observed_at", "uhi_index",
                  "x_ft", "y_ft", "epsg"]
# Map cells of the heat grid: squares of 0.005 degrees.
CELL_DEGREES = 0.005


def time_problem(text) -> F.Column:
    """Why a reading's time text is rejected, or null when it is valid."""
    c = F.col(text) if isinstance(text, str) else text
    return (F.when(c.isNull(), F.lit("missing time"))
            .when(F.trim(c) == "", F.lit("empty time"))
            .when(c != F.trim(c), F.lit("surrounding spaces"))
            .when(~c.rlike(DAY_FIRST_PATTERN), F.lit("unrecognised layout"))
            .when(parse_day_first(c).isNull(), F.lit("impossible date or time")))


def typed_targets(readings: DataFrame) -> DataFrame:
    """Distinct readings with valid time, wall-clock time and EPSG:2263 points."""
    typed = distinct_readings(readings).withColumn("observed_at", parse_day_first("datetime"))
    good = typed.where(F.col("observed_at").isNotNull())
    return with_projected(good).withColumn("epsg", F.lit(EPSG_2263).cast("int")).select(
        *TARGET_COLUMNS)


def quarantined_readings(readings: DataFrame) -> DataFrame:
    """Distinct readings whose time text is invalid, with the reason."""
    return (distinct_readings(readings).withColumn("reason", time_problem("datetime"))
            .where(F.col("reason").isNotNull()))


def write_targets(spark: SparkSession, readings: DataFrame, out_dir: str) -> DataFrame:
    """Write the target point layer and the quarantine; return the layer."""
    write_point_layer(typed_targets(readings), f"{out_dir}/targets", "x_ft", "y_ft", EPSG_2263)
    quarantined_readings(readings).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/targets")


def prepare_targets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ground readings as an EPSG:2263 point layer (written, then read back)."""
    out_dir = out_dir or session.fresh_dir(spark, "prepare_targets")
    return write_targets(spark, read_table(spark, data_dir, "heat_readings"), out_dir).select(
        *TARGET_COLUMNS)


def readings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each data-quality problem in the ground readings."""
    raw = read_table(spark, data_dir, "heat_readings")
    d = distinct_readings(raw)
    lon, lat = F.col("longitude"), F.col("latitude")
    min_x, min_y, max_x, max_y = STUDY_BOX
    outside = (lon.isNotNull() & lat.isNotNull()
               & ((lon < min_x) | (lon > max_x) | (lat < min_y) | (lat > max_y)))
    per = d.agg(
        F.count("*").alias("n_distinct"),
        F.count_if(time_problem("datetime").isNotNull()).alias("invalid_time"),
        F.count_if(lon.isNull() | lat.isNull()).alias("null_coordinate"),
        F.count_if(F.col("uhi_index").isNull()).alias("null_label"),
        F.count_if(outside).alias("outside_box"))
    total = raw.agg(F.count("*").alias("n_rows"))
    rows = per.select(
        F.lit(0).alias("k"), "n_distinct", "invalid_time", "null_coordinate", "null_label",
        "outside_box").join(total.select(F.lit(0).alias("k"), "n_rows"), "k")
    rows = rows.withColumn("repeated_row", F.col("n_rows") - F.col("n_distinct"))
    issues = ["repeated_row", "invalid_time", "null_coordinate", "null_label", "outside_box"]
    return rows.unpivot([], issues, "issue", "n_rows").select(
        "issue", F.col("n_rows").cast("bigint"))


def head_readings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` distinct readings by reading id, columns unchanged."""
    return distinct_readings(read_table(spark, data_dir, "heat_readings")).orderBy(
        "reading_id").limit(n)


def column_info_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, type and non-null count of every ground-reading column."""
    return profile.column_info(read_table(spark, data_dir, "heat_readings"))


def describe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of longitude, latitude and the heat index, as stored."""
    return profile.describe(read_table(spark, data_dir, "heat_readings"),
                            ["longitude", "latitude", "uhi_index"])


def uhi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heat index in 30 equal-width bins, repeats included."""
    return profile.equal_width_histogram(read_table(spark, data_dir, "heat_readings"), "uhi_index", 30)


# The histogram in SQL: bounds from one aggregate, every bin listed, empty bins 0.
UHI_HISTOGRAM_SQL = """
WITH v AS (SELECT uhi_index AS v FROM heat_readings WHERE uhi_index IS NOT NULL),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi,
             count(*) AS c FROM v),
counted AS (
  SELECT CAST(LEAST(29, FLOOR(30 * (v.v - r.lo) / (r.hi - r.lo))) AS INTEGER) AS bin, count(*) AS n
  FROM v, r GROUP BY 1),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(30))
SELECT bins.bin, r.lo + bins.bin * (r.hi - r.lo) / 30 AS lower,
       r.lo + (bins.bin + 1) * (r.hi - r.lo) / 30 AS upper, COALESCE(counted.n, 0) AS count
FROM bins, r LEFT JOIN counted ON counted.bin = bins.bin
WHERE r.c > 0
"""


def labelled_located(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_readings(read_table(spark, data_dir, "heat_readings")).where(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
        & F.col("uhi_index").isNotNull())


def map_cell(lon="longitude", lat="latitude"):
    return (F.floor(F.col(lon) / CELL_DEGREES).cast("bigint").alias("cell_x"),
            F.floor(F.col(lat) / CELL_DEGREES).cast("bigint").alias("cell_y"))


def uhi_spatial_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat index by 0.005-degree map cell: count, mean, minimum and maximum."""
    cx, cy = map_cell()
    return labelled_located(spark, data_dir).groupBy(cx, cy).agg(
        F.count("*").alias("n"), F.avg("uhi_index").alias("mean_uhi"),
        F.min("uhi_index").alias("min_uhi"), F.max("uhi_index").alias("max_uhi"))


# The heat grid in SQL: one row per reading_id, located and labelled, per 0.005° cell.
UHI_SPATIAL_GRID_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM heat_readings),
l AS (SELECT * FROM r WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND uhi_index IS NOT NULL)
SELECT CAST(FLOOR(longitude / 0.005) AS BIGINT) AS cell_x, CAST(FLOOR(latitude / 0.005) AS BIGINT) AS cell_y,
       count(*) AS n, avg(uhi_index) AS mean_uhi, min(uhi_index) AS min_uhi, max(uhi_index) AS max_uhi
FROM l GROUP BY 1, 2
"""


def hotspot_top_cells(spark: SparkSession, data_dir: str, k: int = 10,
                      min_readings: int = 5) -> DataFrame:
    """The ``k`` hottest map cells by mean heat index among cells with enough readings."""
    cells = uhi_spatial_grid(spark, data_dir).where(F.col("n") >= min_readings)
    order = [F.col("mean_uhi").desc(), F.col("cell_y").asc(), F.col("cell_x").asc()]
    top = cells.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "cell_x", "cell_y", F.col("n").cast("bigint"), "mean_uhi")


# The ten hottest cells with at least five readings, in SQL over the heat grid.
HOTSPOT_TOP_CELLS_SQL = f"""
WITH g AS ({UHI_SPATIAL_GRID_SQL}),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY mean_uhi DESC, cell_y, cell_x) AS INTEGER) AS rank,
                  cell_x, cell_y, n, mean_uhi FROM g WHERE n >= 5)
SELECT * FROM ranked WHERE rank <= 10
"""


def readings_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and mean heat index per minute, with a running count.

    The running count is a window over the per-minute table, which has one
    row per distinct minute, not per reading.
    """
    t = typed_targets(read_table(spark, data_dir, "heat_readings")).where(
        F.col("uhi_index").isNotNull())
    per = t.groupBy("observed_at").agg(F.count("*").alias("n"), F.avg("uhi_index").alias("mean_uhi"))
    w = Window.orderBy("observed_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select("observed_at", F.col("n").cast("bigint"), "mean_uhi",
                      F.sum("n").over(w).cast("bigint").alias("cum_n"))


# The per-minute profile in SQL: one row per reading_id with a strictly valid time.
READINGS_TIME_PROFILE_SQL = r"""
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM heat_readings),
t AS (SELECT uhi_index,
             CASE WHEN regexp_full_match(datetime, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{2}')
                  THEN try_strptime(datetime, '%d-%m-%Y %H:%M') END AS observed_at
      FROM r),
per AS (SELECT observed_at, count(*) AS n, avg(uhi_index) AS mean_uhi FROM t
        WHERE observed_at IS NOT NULL AND uhi_index IS NOT NULL GROUP BY observed_at)
SELECT observed_at, n, mean_uhi, CAST(sum(n) OVER (ORDER BY observed_at) AS BIGINT) AS cum_n FROM per
"""


def approx_distinct_locations(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (longitude, latitude) pairs of readings and sites.

    HyperLogLog++ with a 1 % relative standard deviation: one small sketch
    per partition, merged on the driver side of the aggregate.
    """
    def count(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name).where(
            F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        return df.agg(F.approx_count_distinct(F.struct("longitude", "latitude"), rsd)
                      .alias("n_distinct")).select(F.lit(name).alias("table"),
                                                   F.col("n_distinct").cast("bigint"))
    return count("heat_readings").unionByName(count("score_sites"))
