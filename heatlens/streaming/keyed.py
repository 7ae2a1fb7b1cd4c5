"""Merging station rows into a weather table keyed by location and time.

A merge never rewrites what is stored.  Each delivered batch is reduced to
one row per key (the highest ``obs_id``) and written, with overwrite, to a
folder named by the batch's id; a repeated delivery of the same batch
replaces that folder, and a merge interrupted half-way is simply run again.
The table is the row with the highest ``obs_id`` per key over all stored
batches — ``max_by`` is a partial aggregate, so the read shuffles one row
per key and batch.  Because taking the maximum is idempotent and
order-free, the result does not depend on batching, order or repeats.

:func:`compact_weather_table` folds the batches into one snapshot so reads
stay cheap as batches pile up; the snapshot is published by a manifest
written only after it is complete.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens import session
from heatlens.sources.tables import WEATHER_MEASURES

KEY = ["location", "observed_at"]
VALUE_COLUMNS = ["obs_id", *WEATHER_MEASURES]
TABLE_COLUMNS = [*KEY, *VALUE_COLUMNS]
_BATCH_ID = re.compile(r"^[A-Za-z0-9_.-]+$")


def _latest_per_key(rows: DataFrame) -> DataFrame:
    kept = rows.groupBy(*KEY).agg(F.max_by(F.struct(*VALUE_COLUMNS), F.col("obs_id")).alias("_r"))
    return kept.select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in VALUE_COLUMNS])


def merge_weather_batch(typed_batch: DataFrame, table_dir: str, batch_id: str) -> None:
    """Merge one batch of typed weather rows (as the weather table has them).

    Rows without ``observed_at`` are not merged.
    """
    if not _BATCH_ID.match(batch_id):
        raise ValueError(f"batch id must be a plain name: {batch_id!r}")
    rows = typed_batch.where(F.col("observed_at").isNotNull()).select(*TABLE_COLUMNS)
    _latest_per_key(rows).write.mode("overwrite").parquet(f"{table_dir}/batches/batch={batch_id}")


def _manifest(spark: SparkSession, table_dir: str) -> tuple[str | None, set[str]]:
    path = f"{table_dir}/_snapshot"
    if not session.path_exists(spark, path):
        return None, set()
    lines = [ln for ln in session.read_text(spark, path).splitlines() if ln]
    return lines[0], set(lines[1:])


def _finished_batches(spark: SparkSession, table_dir: str) -> list[str]:
    """Ids of batches whose write was completed; an interrupted one awaits its rerun."""
    stored = [b for b in session.list_dirs(spark, f"{table_dir}/batches") if b.startswith("batch=")]
    return sorted(b[len("batch="):] for b in stored
                  if session.path_exists(spark, f"{table_dir}/batches/{b}/_SUCCESS"))


def weather_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table: one row per (location, observed_at), highest obs_id."""
    snapshot, covered = _manifest(spark, table_dir)
    batches = [b for b in _finished_batches(spark, table_dir) if b not in covered]
    parts = [spark.read.parquet(f"{table_dir}/batches/batch={b}").select(*TABLE_COLUMNS) for b in batches]
    if snapshot:
        parts.append(spark.read.parquet(f"{table_dir}/snapshots/{snapshot}").select(*TABLE_COLUMNS))
    if not parts:
        return spark.createDataFrame([], typed_schema())
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return _latest_per_key(rows)


def compact_weather_table(spark: SparkSession, table_dir: str) -> None:
    """Fold every stored batch into a new snapshot and publish it."""
    batches = _finished_batches(spark, table_dir)
    name = f"s-{uuid.uuid4().hex[:12]}"
    current = weather_table(spark, table_dir)
    current.write.mode("overwrite").parquet(f"{table_dir}/snapshots/{name}")
    session.write_text(spark, f"{table_dir}/_snapshot", "\n".join([name, *batches]) + "\n")


def typed_schema() -> str:
    return ("location string, observed_at timestamp_ntz, obs_id bigint, air_temp_c double, "
            "rel_humidity_pct double, wind_speed_ms double, wind_dir_deg double, "
            "solar_flux_wm2 double")
