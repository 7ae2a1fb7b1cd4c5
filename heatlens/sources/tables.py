"""Declared schemas of the study tables, and a reader that enforces them.

Every job reads its inputs through :func:`read_table`, so the schema is
declared rather than inferred, and Catalyst can prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GRID_TYPE = T.StructType([
    T.StructField("epsg", T.IntegerType()),
    T.StructField("x0", T.DoubleType()),
    T.StructField("y0", T.DoubleType()),
    T.StructField("dx", T.DoubleType()),
    T.StructField("dy", T.DoubleType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
])

ASSET_TYPE = T.ArrayType(T.StructType([
    T.StructField("band", T.StringType()),
    T.StructField("href", T.StringType()),
]))

# Sentinel-2 band columns, in table order.
SENTINEL_BANDS = ["b01", "b02", "b03", "b04", "b05", "b06", "b07", "b08", "b8a", "b11", "b12"]
# Landsat band columns, in table order.
LANDSAT_BANDS = ["red", "green", "blue", "nir08", "lwir11"]
# Text attribute columns of a footprint export, in table order.
FOOTPRINT_TEXT_COLUMNS = [
    "base_bbl", "bin", "cnstrct_yr", "doitt_id", "feat_code", "geomsource",
    "globalid", "groundelev", "heightroof", "lstmoddate", "lststatype",
    "mpluto_bbl", "name", "shape_area", "shape_len", "geometry",
]
# The five station measurements, in table order.
WEATHER_MEASURES = ["air_temp_c", "rel_humidity_pct", "wind_speed_ms", "wind_dir_deg", "solar_flux_wm2"]


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in pairs])


SCHEMAS: dict[str, T.StructType] = {
    "heat_readings": _fields(
        ("reading_id", T.LongType()), ("longitude", T.DoubleType()),
        ("latitude", T.DoubleType()), ("datetime", T.StringType()),
        ("uhi_index", T.DoubleType())),
    "score_sites": _fields(
        ("site_id", T.LongType()), ("longitude", T.DoubleType()),
        ("latitude", T.DoubleType()), ("uhi_index", T.DoubleType())),
    "footprints": _fields(("feature_id", T.LongType()),
                          *[(c, T.StringType()) for c in FOOTPRINT_TEXT_COLUMNS]),
    "scenes": _fields(
        ("scene_id", T.LongType()), ("item_id", T.StringType()),
        ("collection", T.StringType()), ("platform", T.StringType()),
        ("acquired_at", T.TimestampType()), ("cloud_cover", T.DoubleType()),
        ("bbox", T.ArrayType(T.DoubleType())), ("footprint", T.StringType()),
        ("native_epsg", T.IntegerType()), ("grid", GRID_TYPE), ("assets", ASSET_TYPE)),
    "sentinel_pixels": _fields(
        ("scene_id", T.LongType()), ("px_row", T.IntegerType()), ("px_col", T.IntegerType()),
        *[(b, T.IntegerType()) for b in SENTINEL_BANDS]),
    "landsat_pixels": _fields(
        ("scene_id", T.LongType()), ("px_row", T.IntegerType()), ("px_col", T.IntegerType()),
        *[(b, T.IntegerType()) for b in LANDSAT_BANDS]),
    "weather_stations": _fields(
        ("station_id", T.LongType()), ("sheet", T.StringType()),
        ("longitude", T.DoubleType()), ("latitude", T.DoubleType()),
        ("elevation_m", T.DoubleType())),
    "weather_obs": _fields(
        ("obs_id", T.LongType()), ("sheet", T.StringType()), ("date_time", T.StringType()),
        *[(m, T.DoubleType()) for m in WEATHER_MEASURES]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one study table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
