"""Incremental, idempotent loading of decoded Sentinel-2 pixels.

The store is Parquet partitioned by ``scene_id`` and then by delivery
batch, so a scene's pixels can arrive in several batches and each batch
lands in its own folder.  Loading a batch overwrites only its own folder
(dynamic partition overwrite): a repeated delivery replaces what it wrote
before and a load stopped half-way is repeated from the start of that
batch.  Reads prune to the scenes they need through the partition column.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens.sources.tables import SENTINEL_BANDS

#: Rows of a scene that one task writes into one file.
ROWS_PER_FILE = 1024
PIXEL_COLUMNS = ["scene_id", "px_row", "px_col", *SENTINEL_BANDS]
_BATCH_ID = re.compile(r"^[A-Za-z0-9_.-]+$")


def load_pixel_batch(batch: DataFrame, store_dir: str, batch_id: str) -> None:
    """Store one delivered batch of pixel rows under ``batch_id``."""
    if not _BATCH_ID.match(batch_id):
        raise ValueError(f"batch id must be a plain name: {batch_id!r}")
    rows = batch.select(*PIXEL_COLUMNS).withColumn("batch", F.lit(batch_id))
    # blocks of rows, so that a large scene is written by several tasks and a small one to a single file
    (rows.repartition("scene_id", F.floor(F.col("px_row") / ROWS_PER_FILE)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("scene_id", "batch").parquet(store_dir))


def stored_pixels(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every stored cell once (copies of a cell from several batches collapse)."""
    return spark.read.parquet(store_dir).dropDuplicates(["scene_id", "px_row", "px_col"])


def scene_holdings(spark: SparkSession, store_dir: str, scenes: DataFrame) -> DataFrame:
    """Per stored scene: distinct cells held and whether its grid is complete."""
    cells = stored_pixels(spark, store_dir).groupBy("scene_id").agg(
        F.count("*").cast("bigint").alias("n_cells"))
    grids = scenes.select("scene_id", (F.col("grid.width").cast("bigint")
                                       * F.col("grid.height").cast("bigint")).alias("_size"))
    out = cells.join(grids, "scene_id", "left")
    return out.select("scene_id", "n_cells",
                      F.coalesce(F.col("n_cells") == F.col("_size"), F.lit(False)).alias("complete"))
