"""Station weather: one typed table of all sheets, profiles and matches.

Each station workbook sheet holds five-minute observations in one of three
text time layouts.  The typed table tags every row with its sheet name and
parses the time as wall-clock time; unreadable times stay null rather than
failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens import session
from heatlens.functions.parsing import parse_station_time
from heatlens.functions.projection import with_projected
from heatlens.functions.spectral import surface_temperature_c
from heatlens.operators import catalog, ordering, profile, sampling
from heatlens.operators.asof import asof_latest
from heatlens.operators.proximity import nearest_k
from heatlens.operators.regression import least_squares
from heatlens.plans.readings import distinct_readings
from heatlens.plans.targets import typed_targets
from heatlens.sources.stored import written
from heatlens.sources.tables import WEATHER_MEASURES, read_table

WEATHER_COLUMNS = ["obs_id", "location", "observed_at", *WEATHER_MEASURES]
# Measurements whose influence on the heat index is taken off.
NORMALISED_MEASURES = ["wind_speed_ms", "solar_flux_wm2", "rel_humidity_pct"]
# Wind below 2 m/s is calm; solar flux above 600 W/m² is strong sun.
CALM_WIND_MS = 2.0
SUNNY_FLUX_WM2 = 600.0
# The hour of the ground campaign, wall-clock time.
CAMPAIGN_HOUR_START = "2021-07-24 15:00:00"
CAMPAIGN_HOUR_END = "2021-07-24 16:00:00"


def typed_weather(obs: DataFrame) -> DataFrame:
    """Weather rows tagged with their sheet name and a parsed observation time."""
    return obs.select("obs_id", F.col("sheet").alias("location"),
                      parse_station_time("date_time").alias("observed_at"), *WEATHER_MEASURES)


def prepare_weather(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed table of all station sheets, written and read back."""
    out_dir = out_dir or session.fresh_dir(spark, "prepare_weather")
    typed_weather(read_table(spark, data_dir, "weather_obs")).write.mode("overwrite").parquet(
        f"{out_dir}/weather")
    return spark.read.parquet(f"{out_dir}/weather").select(*WEATHER_COLUMNS)


# The typed weather table in SQL: trimmed time text read in one of the three layouts.
PREPARE_WEATHER_SQL = r"""
WITH t AS (SELECT *, trim(date_time) AS tt FROM weather_obs)
SELECT obs_id, sheet AS location,
       CASE WHEN regexp_full_match(tt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( EDT)?')
              THEN try_strptime(substr(tt, 1, 19), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(tt, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2} (AM|PM)')
              THEN try_strptime(tt, '%m/%d/%Y %I:%M %p')
       END AS observed_at,
       air_temp_c, rel_humidity_pct, wind_speed_ms, wind_dir_deg, solar_flux_wm2
FROM t
"""


def describe_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the five measurements over all sheets."""
    return profile.describe(read_table(spark, data_dir, "weather_obs"), WEATHER_MEASURES)


def null_counts_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw station sheets."""
    return profile.null_counts(read_table(spark, data_dir, "weather_obs"))


def weather_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet: rows, unreadable times, repeated observations, incomplete rows."""
    obs = read_table(spark, data_dir, "weather_obs")
    incomplete = F.lit(False)
    for m in WEATHER_MEASURES:
        incomplete = incomplete | F.col(m).isNull()
    per_sheet = obs.groupBy("sheet").agg(
        F.count("*").alias("n_rows"),
        F.count_if(parse_station_time("date_time").isNull()).alias("n_bad_time"),
        F.count_if(incomplete).alias("n_incomplete"))
    repeats = (obs.groupBy("sheet", "date_time", *WEATHER_MEASURES).agg(F.count("*").alias("_n"))
               .groupBy("sheet").agg(F.sum(F.col("_n") - 1).alias("n_repeated")))
    return per_sheet.join(repeats, "sheet", "left").select(
        "sheet", F.col("n_rows").cast("bigint"), F.col("n_bad_time").cast("bigint"),
        F.coalesce("n_repeated", F.lit(0)).cast("bigint").alias("n_repeated"),
        F.col("n_incomplete").cast("bigint"))


# Hourly station weather in SQL over the typed table, equal observations once.
WEATHER_HOURLY_SUMMARY_SQL = f"""
WITH w AS ({PREPARE_WEATHER_SQL}),
d AS (SELECT DISTINCT location, observed_at, air_temp_c, rel_humidity_pct, wind_speed_ms,
             wind_dir_deg, solar_flux_wm2 FROM w WHERE observed_at IS NOT NULL)
SELECT location, date_trunc('hour', observed_at) AS hour_start, count(*) AS n_obs,
       avg(air_temp_c) AS mean_air_temp_c, avg(wind_speed_ms) AS mean_wind_speed_ms,
       max(solar_flux_wm2) AS max_solar_flux_wm2
FROM d GROUP BY 1, 2
"""


def distinct_observations(typed: DataFrame) -> DataFrame:
    """Rows with a time, counting once those equal in location, time and measurements."""
    return typed.where(F.col("observed_at").isNotNull()).dropDuplicates(
        ["location", "observed_at", *WEATHER_MEASURES])


def hourly_summary(typed: DataFrame) -> DataFrame:
    """Hourly count, mean temperature and wind, and peak solar flux per location."""
    at = F.col("observed_at")
    # built from the wall-clock fields, as date_trunc would go through the session's time zone
    hour = F.make_timestamp_ntz(F.year(at), F.month(at), F.dayofmonth(at), F.hour(at), F.lit(0), F.lit(0))
    return distinct_observations(typed).groupBy("location", hour.alias("hour_start")).agg(
        F.count("*").cast("bigint").alias("n_obs"),
        F.avg("air_temp_c").alias("mean_air_temp_c"),
        F.avg("wind_speed_ms").alias("mean_wind_speed_ms"),
        F.max("solar_flux_wm2").alias("max_solar_flux_wm2"))


def weather_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather per station sheet."""
    return hourly_summary(typed_weather(read_table(spark, data_dir, "weather_obs")))


def station_heat_index_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's air temperature relative to the mean of all locations, hour by hour.

    This extends the heat index of the ground campaign to every observed hour.
    """
    hourly = weather_hourly_summary(spark, data_dir).where(F.col("mean_air_temp_c").isNotNull())
    hourly = written(hourly.select("location", "hour_start", "mean_air_temp_c"), "hourly-temperature")
    city = hourly.groupBy("hour_start").agg(F.count("*").alias("n_locations"), F.avg("mean_air_temp_c").alias("city_mean_c"))
    return hourly.join(city, "hour_start").select(
        "location", "hour_start", "n_locations", "city_mean_c",
        F.try_divide("mean_air_temp_c", "city_mean_c").alias("uhi_index"))


# Air temperature relative to the city mean in SQL over the hourly table.
STATION_HEAT_INDEX_BY_HOUR_SQL = f"""
WITH h AS ({WEATHER_HOURLY_SUMMARY_SQL}),
c AS (SELECT hour_start, count(*) AS n_locations, avg(mean_air_temp_c) AS city_mean_c
      FROM h WHERE mean_air_temp_c IS NOT NULL GROUP BY hour_start)
SELECT h.location, h.hour_start, c.n_locations, c.city_mean_c, h.mean_air_temp_c / nullif(c.city_mean_c, 0) AS uhi_index
FROM h JOIN c ON c.hour_start = h.hour_start WHERE h.mean_air_temp_c IS NOT NULL
"""


def renumber_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row numbers 0..n−1 over all sheets, sheet by sheet, then by obs_id."""
    obs = read_table(spark, data_dir, "weather_obs").select("sheet", "obs_id")
    return ordering.renumber(obs, ["sheet", "obs_id"]).select("obs_id", "row_no")


def observed_stations(spark: SparkSession, data_dir: str, typed: DataFrame) -> DataFrame:
    """Stations that have observations, projected to EPSG:2263 feet."""
    st = read_table(spark, data_dir, "weather_stations")
    seen = typed.select(F.col("location").alias("sheet")).distinct()
    return with_projected(st.join(seen, "sheet", "left_semi"), x="rx", y="ry")


def weather_at_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest station's latest observation at or before each reading's time."""
    readings = typed_targets(read_table(spark, data_dir, "heat_readings")).where(
        F.col("x_ft").isNotNull()).select("reading_id", "observed_at",
                                          F.col("x_ft").alias("x"), F.col("y_ft").alias("y"))
    typed = typed_weather(read_table(spark, data_dir, "weather_obs"))
    obs = typed.where(F.col("observed_at").isNotNull())
    stations = observed_stations(spark, data_dir, obs).select("station_id", "sheet", "rx", "ry")
    near = nearest_k(readings, stations, 1, "reading_id", "station_id")
    cols = ["reading_id", "station_id", "location", "observed_at", "air_temp_c",
            "rel_humidity_pct", "wind_speed_ms", "solar_flux_wm2"]
    if near is None:
        return readings.select("reading_id", *[F.lit(None).alias(c) for c in cols[1:]]).select(
            "reading_id", F.col("station_id").cast("bigint"), F.col("location").cast("string"),
            F.col("observed_at").cast("timestamp_ntz"),
            *[F.col(c).cast("double") for c in cols[4:]])
    matched = near.select("reading_id", "station_id", F.col("sheet").alias("location"),
                          F.col("observed_at").alias("reading_time"))
    payload = ["observed_at", "obs_id", "air_temp_c", "rel_humidity_pct", "wind_speed_ms",
               "solar_flux_wm2"]
    got = asof_latest(matched, obs, "reading_id", "location", "reading_time", "observed_at",
                      payload, "obs_id")
    return (readings.select("reading_id").join(matched, "reading_id", "left")
            .join(got, "reading_id", "left").select(*cols))


def weather_normalised_uhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat index of each reading without the influence of the weather at its time.

    Wind, sun and humidity change while the readings are taken.  What a linear
    fit expects from them is taken off, so that places compare fairly.
    Readings without one of the three have no adjusted value.
    """
    labels = distinct_readings(read_table(spark, data_dir, "heat_readings")).where(F.col("uhi_index").isNotNull())
    matched = written(weather_at_readings(spark, data_dir).select("reading_id", *NORMALISED_MEASURES).join(
        labels.select("reading_id", "uhi_index"), "reading_id"), "weathered-readings")
    fit = least_squares(matched, NORMALISED_MEASURES, "uhi_index")
    expected = F.lit(None).cast("double") if fit is None else fit.expected()
    adjusted = F.col("uhi_index") - F.col("uhi_expected") + F.lit(fit and fit.label_mean).cast("double")
    return matched.withColumn("uhi_expected", expected).select("reading_id", "uhi_index", "uhi_expected", adjusted.alias("uhi_adjusted"))


def calm_sunny_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calm-wind and strong-sun flags at each reading's matched weather."""
    w = weather_at_readings(spark, data_dir)
    calm = F.col("wind_speed_ms") < F.lit(CALM_WIND_MS)
    sunny = F.col("solar_flux_wm2") > F.lit(SUNNY_FLUX_WM2)
    return w.select("reading_id", calm.alias("calm"), sunny.alias("sunny"),
                    (calm & sunny).alias("calm_and_sunny"))


def station_lst_vs_air_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satellite surface temperature at each station against its campaign-hour air temperature."""
    stations = with_projected(read_table(spark, data_dir, "weather_stations"))
    scene = catalog.chosen_scene(read_table(spark, data_dir, "scenes"), "landsat")
    if scene is None or scene.grid is None:
        with_lst = stations.withColumn("lst", F.lit(None).cast("double"))
    else:
        with_lst = sampling.sample_pixels(
            stations, read_table(spark, data_dir, "landsat_pixels"), scene.scene_id, scene.grid,
            ["lwir11"]).withColumn("lst", surface_temperature_c("lwir11"))
    typed = typed_weather(read_table(spark, data_dir, "weather_obs"))
    hour = typed.where((F.col("observed_at") >= F.lit(CAMPAIGN_HOUR_START).cast("timestamp_ntz"))
                       & (F.col("observed_at") < F.lit(CAMPAIGN_HOUR_END).cast("timestamp_ntz"))
                       & F.col("air_temp_c").isNotNull())
    per = distinct_observations(hour).groupBy(F.col("location").alias("sheet")).agg(
        F.count("*").alias("n_obs"), F.avg("air_temp_c").alias("air_temp_c"))
    out = with_lst.join(per, "sheet", "left")
    return out.select("station_id", "lst", F.coalesce("n_obs", F.lit(0)).cast("bigint").alias("n_obs"),
                      "air_temp_c", (F.col("lst") - F.col("air_temp_c")).alias("diff_c"))
