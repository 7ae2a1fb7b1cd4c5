"""Hourly station weather maintained from a stream of sheet rows.

Sheet rows land as files; the stream types them as the batch weather table
does, drops rows without a readable time, counts rows equal in location,
time and all five measurements once (streaming deduplication, whatever batch
the copy arrives in) and keeps a running aggregate per location and hour.
There is no watermark: a row for an old hour still updates that hour, so no
row is lost for arriving late; the state holds one entry per (location,
hour) plus the keys of seen observations.

Every micro-batch writes the hours it changed, with the batch id, to a
folder named by that id (update output mode).  The current table is the
newest row per (location, hour) across batches; re-running a batch after a
failure rewrites the same folder with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatlens.plans.weather import hourly_summary, typed_weather
from heatlens.sources.tables import SCHEMAS

HOURLY_COLUMNS = ["location", "hour_start", "n_obs", "mean_air_temp_c", "mean_wind_speed_ms",
                  "max_solar_flux_wm2"]


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id}"))
    return write


def start_hourly_weather(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the hourly weather stream from ``landing_dir`` into ``out_dir``."""
    reader = spark.readStream.schema(SCHEMAS["weather_obs"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hourly = hourly_summary(typed_weather(reader.parquet(landing_dir)))
    writer = (hourly.writeStream.outputMode("update").foreachBatch(_write_batch(out_dir))
              .option("checkpointLocation", checkpoint).queryName("hourly_weather"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_hourly_weather(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest value of every (location, hour) written by the stream."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    rest = [c for c in HOURLY_COLUMNS if c not in ("location", "hour_start")]
    latest = updates.groupBy("location", "hour_start").agg(
        F.max_by(F.struct(*rest), F.col("batch_id")).alias("_r"))
    return latest.select("location", "hour_start", *[F.col(f"_r.{c}").alias(c) for c in rest])


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per batch, the observations that came for hours an earlier batch had already written."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    before = F.lag("n_obs").over(Window.partitionBy("location", "hour_start").orderBy("batch_id"))
    return (updates.select("batch_id", (F.col("n_obs") - before).alias("late"))
            .groupBy("batch_id").agg(F.coalesce(F.sum("late"), F.lit(0)).alias("n_late_rows")))
