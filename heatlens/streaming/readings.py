"""Streaming ingest of ground readings into the typed target layer.

Reading files land in a folder; a Structured Streaming query reads them
with the declared schema, keeps the first row of every ``reading_id`` (the
deduplication state lives in the state store, hash-partitioned by id, and is
checkpointed with the offsets), types the rows exactly as the batch target
job does and writes two outputs per micro-batch: valid readings to the
target layer and rows with invalid time text to the quarantine.

Each micro-batch writes into folders named by its batch id with overwrite.
A batch that is re-run after a failure (same id, same input, same state
version) replaces its own earlier partial output, so the targets hold every
reading exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatlens.functions.parsing import parse_day_first
from heatlens.functions.projection import EPSG_2263, with_projected
from heatlens.plans.targets import TARGET_COLUMNS, time_problem
from heatlens.sources.sinks import wkb_point
from heatlens.sources.tables import SCHEMAS


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # both outputs are written from one evaluation of the stream's stateful part
        batch.persist()
        try:
            write_both(batch, batch_id)
        finally:
            batch.unpersist()

    def write_both(batch: DataFrame, batch_id: int) -> None:
        typed = batch.withColumn("observed_at", parse_day_first("datetime"))
        good = (with_projected(typed.where(F.col("observed_at").isNotNull()))
                .withColumn("epsg", F.lit(EPSG_2263).cast("int")).select(*TARGET_COLUMNS))
        good = good.withColumn("geometry", wkb_point("x_ft", "y_ft"))
        good.write.mode("overwrite").parquet(f"{out_dir}/targets/batch_id={batch_id}")
        bad = batch.withColumn("reason", time_problem("datetime")).where(F.col("reason").isNotNull())
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
    return write


def start_readings_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream from ``landing_dir`` into ``out_dir``.

    ``checkpoint`` must be a shared, durable folder; restarting with the same
    folder resumes after the last committed batch.  With ``available_now``
    the query processes what has landed and stops; otherwise it keeps
    running until stopped.
    """
    reader = spark.readStream.schema(SCHEMAS["heat_readings"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir).dropDuplicates(["reading_id"])
    writer = (stream.writeStream.foreachBatch(_write_batch(out_dir))
              .option("checkpointLocation", checkpoint).queryName("readings_ingest"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_targets(spark: SparkSession, out_dir: str) -> DataFrame:
    """The target layer written by the stream so far."""
    return spark.read.parquet(f"{out_dir}/targets").select(*TARGET_COLUMNS)


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows with invalid time text, one per reading id, with the reason."""
    return spark.read.parquet(f"{out_dir}/quarantine").drop("batch_id")
