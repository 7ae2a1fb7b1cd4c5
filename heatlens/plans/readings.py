"""Shared preparation of ground readings and scoring sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens.functions.projection import with_projected
from heatlens.sources.tables import read_table


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per ``reading_id``; repeated rows of a reading are identical.

    This is a hash aggregate with map-side partial aggregation, so a reading
    repeated many times collapses before the shuffle.
    """
    return readings.dropDuplicates(["reading_id"])


def located_readings(spark: SparkSession, data_dir: str, require_label: bool = False) -> DataFrame:
    """Distinct readings with both coordinates, projected to EPSG:2263 feet."""
    df = distinct_readings(read_table(spark, data_dir, "heat_readings"))
    cond = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    if require_label:
        cond = cond & F.col("uhi_index").isNotNull()
    return with_projected(df.where(cond))


def projected_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring site, projected to EPSG:2263 feet."""
    return with_projected(read_table(spark, data_dir, "score_sites"))


def _projection_sql(lon: str, lat: str) -> tuple[str, str]:
    """DuckDB text of the EPSG:2263 projection, for reference statements."""
    from heatlens.functions import projection as p
    t = (f"(tan(pi() / 4 - radians({lat}) / 2) / pow((1 - {p.E!r} * sin(radians({lat}))) / "
         f"(1 + {p.E!r} * sin(radians({lat}))), {p.E / 2!r}))")
    rho = f"({p.RADIUS_K_FT!r} * pow({t}, {p.CONE_N!r}))"
    theta = f"({p.CONE_N!r} * (radians({lon}) - {p.LON_0_RAD!r}))"
    x = f"({p.FALSE_EASTING_FT!r} + {rho} * sin({theta}))"
    y = f"({p.FALSE_NORTHING_FT + p.RHO_0_FT!r} - {rho} * cos({theta}))"
    return x, y


_X_SQL, _Y_SQL = _projection_sql("longitude", "latitude")

# DuckDB statement of the distinct located readings, projected to EPSG:2263.
LOCATED_READINGS_SQL = f"""
located_readings AS (
  SELECT reading_id, longitude, latitude, datetime, uhi_index,
         {_X_SQL} AS x_ft, {_Y_SQL} AS y_ft
  FROM (SELECT DISTINCT * FROM heat_readings)
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL
)"""

# DuckDB statement of every scoring site, projected to EPSG:2263.
PROJECTED_SITES_SQL = f"""
projected_sites AS (
  SELECT site_id, longitude, latitude, {_X_SQL} AS x_ft, {_Y_SQL} AS y_ft FROM score_sites
)"""


def clamped_pixel_sql(x: str, y: str, grid: str) -> tuple[str, str]:
    """DuckDB text of the clamped pixel row and column of a point in a grid."""
    row = (f"CAST(least(greatest(ceil(({grid}.y0 - {y}) / {grid}.dy) - 1, 0), "
           f"{grid}.height - 1) AS INTEGER)")
    col = (f"CAST(least(greatest(floor(({x} - {grid}.x0) / {grid}.dx), 0), "
           f"{grid}.width - 1) AS INTEGER)")
    return row, col
