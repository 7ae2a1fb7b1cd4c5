"""The training table: satellite features and the heat label per reading.

Each labelled reading is projected into the chosen Sentinel-2 scene's grid,
takes the bands of the pixel under it (edge pixel for points outside), and
gets its vegetation index.  Readings that share a feature tuple
``(b01, b04, b06, b08, ndvi)`` are reduced to the one with the lowest
reading id, as the model's training data is deduplicated on features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens.functions.spectral import ndvi
from heatlens.operators import catalog, sampling
from heatlens.plans.readings import located_readings
from heatlens.sources.tables import read_table

FEATURE_BANDS = ["b01", "b04", "b06", "b08"]
TUPLE_COLUMNS = ["b01", "b04", "b06", "b08", "ndvi"]


def sampled_features(spark: SparkSession, data_dir: str, points: DataFrame,
                     bands=FEATURE_BANDS) -> DataFrame:
    """Bands of the chosen Sentinel-2 scene under each point, plus ndvi."""
    scene = catalog.chosen_scene(read_table(spark, data_dir, "scenes"), "sentinel")
    if scene is None or scene.grid is None:
        out = sampling.empty_bands(points, bands)
    else:
        out = sampling.sample_pixels(points, read_table(spark, data_dir, "sentinel_pixels"),
                                     scene.scene_id, scene.grid, bands)
    return out.withColumn("ndvi", ndvi("b08", "b04"))


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible labelled reading with its sampled feature tuple."""
    points = located_readings(spark, data_dir, require_label=True)
    return sampled_features(spark, data_dir, points)


def dedup_first_by_tuple(df: DataFrame, keys=TUPLE_COLUMNS, order: str = "reading_id") -> DataFrame:
    """Keep the row with the lowest ``order`` per distinct key tuple (nulls equal).

    ``min_by`` is a partial aggregate, so a tuple shared by a large share of
    the rows is reduced on the map side before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    kept = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.col(order)).alias("_r"))
    return kept.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated features and label: reading_id, b01, b06, ndvi, uhi_index."""
    feats = labelled_features(spark, data_dir).select(
        "reading_id", *TUPLE_COLUMNS, "uhi_index")
    return dedup_first_by_tuple(feats).select(
        "reading_id", "b01", "b06", "ndvi", "uhi_index")


def dedup_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many labelled readings the feature deduplication discards."""
    feats = labelled_features(spark, data_dir).select("reading_id", *TUPLE_COLUMNS)
    per_tuple = feats.groupBy(*TUPLE_COLUMNS).agg(F.count("*").alias("n"))
    return per_tuple.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_readings"),
        F.count("*").cast("bigint").alias("n_kept"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count("*")).cast("bigint").alias("n_dropped"),
        F.count_if(F.col("n") >= 2).cast("bigint").alias("n_shared_tuples"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("max_per_tuple"))


def _sql():
    from heatlens.plans.readings import LOCATED_READINGS_SQL, clamped_pixel_sql
    from heatlens.plans.scenes import SCENE_SEARCH_SQL
    row, col = clamped_pixel_sql("r.x_ft", "r.y_ft", "c.grid")
    features = SCENE_SEARCH_SQL + "," + LOCATED_READINGS_SQL + f""",
labelled_features AS (
  SELECT r.reading_id, p.b01, p.b04, p.b06, p.b08,
         (p.b08 - p.b04)::DOUBLE / nullif((p.b08 + p.b04)::DOUBLE, 0) AS ndvi, r.uhi_index
  FROM located_readings r
  LEFT JOIN chosen_sentinel c ON TRUE
  LEFT JOIN sentinel_pixels p
    ON p.scene_id = c.scene_id AND p.px_row = {row} AND p.px_col = {col}
  WHERE r.uhi_index IS NOT NULL
)"""
    table = features + """
SELECT reading_id, b01, b06, ndvi, uhi_index FROM (
  SELECT *, row_number() OVER (PARTITION BY b01, b04, b06, b08, ndvi ORDER BY reading_id) AS rn
  FROM labelled_features) WHERE rn = 1
"""
    loss = features + """
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_readings, CAST(count(*) AS BIGINT) AS n_kept,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS n_dropped,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS n_shared_tuples,
       CAST(coalesce(max(n), 0) AS BIGINT) AS max_per_tuple
FROM (SELECT b01, b04, b06, b08, ndvi, count(*) AS n FROM labelled_features GROUP BY ALL)
"""
    return features, table, loss


# DuckDB statements: labelled features, the training table, and the
# deduplication loss report.
LABELLED_FEATURES_SQL, TRAINING_TABLE_SQL, DEDUP_LOSS_REPORT_SQL = _sql()
