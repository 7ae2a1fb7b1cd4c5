"""Heat by the kind of ground: land cover classes, cells that are hot because they are dark, and temperature refined by vegetation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens.functions.spectral import ndvi, ndwi, surface_temperature_c
from heatlens.operators import catalog, sampling
from heatlens.plans.rasters import (CLOUD_BLUE_LIMIT, CLOUD_REFLECTANCE, LOW_VEGETATION_NDVI, chosen_pixels, clear_landsat,
                                    usable)
from heatlens.plans.readings import LOCATED_READINGS_SQL, clamped_pixel_sql, located_readings
from heatlens.plans.scenes import SCENE_SEARCH_SQL
from heatlens.plans.training import sampled_features
from heatlens.sources.stored import written
from heatlens.sources.tables import read_table

# Raw Sentinel-2 values are reflectance times this.
REFLECTANCE_UNITS = 10_000
# A vegetation index that varies less than this between coarse pixels is constant but for rounding.
LEAST_SPREAD = 1e-12


def uhi_by_land_cover_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, mean and spread of the heat index on vegetation, water and built-up ground."""
    readings = located_readings(spark, data_dir, require_label=True)
    sampled = sampled_features(spark, data_dir, readings, ["b02", "b03", "b04", "b08"])
    land_cover = (F.when(~F.coalesce(usable(), F.lit(False)), "unknown").when(ndwi("b03", "b08") > 0, "water")
                  .when(F.col("ndvi") >= LOW_VEGETATION_NDVI, "vegetation").otherwise("built-up"))
    return sampled.groupBy(land_cover.alias("land_cover")).agg(
        F.count("*").alias("n"), F.avg("uhi_index").alias("mean_uhi"), F.stddev_samp("uhi_index").alias("std_uhi"))


def visible_albedo() -> F.Column:
    """Reflectivity of a Sentinel-2 pixel, taken from its blue and red bands."""
    return (F.col("b02") + F.col("b04")) / (2 * REFLECTANCE_UNITS)


def heat_trap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landsat cells of the chosen scene that are both hotter and darker than the average cell."""
    cells = chosen_pixels(spark, data_dir, "landsat").select("px_row", "px_col", surface_temperature_c("lwir11").alias("lst"))
    landsat = catalog.chosen_scene(read_table(spark, data_dir, "scenes"), "landsat")
    if landsat is None or landsat.grid is None:
        return cells.withColumns({"albedo": F.lit(None).cast("double"), "heat_trap": F.lit(None).cast("boolean")})
    albedo = chosen_pixels(spark, data_dir).where(usable()).groupBy(
        sampling.containing_row(F.col("y"), landsat.grid).alias("px_row"),
        sampling.containing_col(F.col("x"), landsat.grid).alias("px_col")).agg(F.avg(visible_albedo()).alias("albedo"))
    cells = written(cells.join(albedo, ["px_row", "px_col"], "left"), "heat-trap-cells")
    mean = cells.dropna(subset=["lst", "albedo"]).agg(F.avg("lst").alias("lst"), F.avg("albedo").alias("albedo")).first()
    known = F.col("lst").isNotNull() & F.col("albedo").isNotNull()
    trap = (F.col("lst") > F.lit(mean["lst"])) & (F.col("albedo") < F.lit(mean["albedo"]))
    return cells.withColumn("heat_trap", F.when(known, trap))


def sharpen_surface_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface temperature at every pixel of the chosen Sentinel-2 scene, refined by its vegetation index.

    One slope of temperature on vegetation is fitted over the coarse Landsat
    pixels.  Each fine pixel then departs from its coarse pixel by as much as
    its vegetation does, so the mean over a coarse pixel stays as measured.
    Clouds and fill have no temperature.
    """
    fine = chosen_pixels(spark, data_dir).withColumn("ndvi", F.when(usable(), ndvi("b08", "b04")))
    landsat = catalog.chosen_scene(read_table(spark, data_dir, "scenes"), "landsat")
    if landsat is None or landsat.grid is None:
        return fine.select("px_row", "px_col", *(F.lit(None).cast("double").alias(c) for c in ("lst_coarse", "lst_fine")))
    fine = fine.select("px_row", "px_col", "ndvi", sampling.containing_row(F.col("y"), landsat.grid).alias("coarse_row"),
                       sampling.containing_col(F.col("x"), landsat.grid).alias("coarse_col"))
    lst = chosen_pixels(spark, data_dir, "landsat").where(clear_landsat()).select(
        F.col("px_row").alias("coarse_row"), F.col("px_col").alias("coarse_col"), surface_temperature_c("lwir11").alias("lst_coarse"))
    means = fine.where(F.col("ndvi").isNotNull()).groupBy("coarse_row", "coarse_col").agg(F.avg("ndvi").alias("mean_ndvi"))
    coarse = written(lst.join(means, ["coarse_row", "coarse_col"]), "coarse-temperature")
    fit = coarse.agg(F.regr_slope("lst_coarse", "mean_ndvi").alias("slope"), F.stddev_pop("mean_ndvi").alias("spread")).first()
    slope = fit["slope"] if (fit["spread"] or 0.0) > LEAST_SPREAD else 0.0
    known = F.col("ndvi").isNotNull()
    return fine.join(coarse, ["coarse_row", "coarse_col"], "left").select(
        "px_row", "px_col", F.when(known, F.col("lst_coarse")).alias("lst_coarse"),
        F.when(known, F.col("lst_coarse") + slope * (F.col("ndvi") - F.col("mean_ndvi"))).alias("lst_fine"))


_ROW, _COL = clamped_pixel_sql("r.x_ft", "r.y_ft", "c.grid")

# DuckDB statement of the heat index per land cover class.
UHI_BY_LAND_COVER_CLASS_SQL = SCENE_SEARCH_SQL + "," + LOCATED_READINGS_SQL + f"""
SELECT CASE WHEN p.b02 IS NULL OR p.b02 >= {CLOUD_BLUE_LIMIT} OR p.b08 + p.b04 <= 0 THEN 'unknown'
            WHEN p.b03 > p.b08 THEN 'water'
            WHEN (p.b08 - p.b04)::DOUBLE / (p.b08 + p.b04) >= {LOW_VEGETATION_NDVI} THEN 'vegetation'
            ELSE 'built-up' END AS land_cover,
       count(*) AS n, avg(r.uhi_index) AS mean_uhi, stddev_samp(r.uhi_index) AS std_uhi
FROM located_readings r LEFT JOIN chosen_sentinel c ON TRUE
LEFT JOIN sentinel_pixels p ON p.scene_id = c.scene_id AND p.px_row = {_ROW} AND p.px_col = {_COL}
WHERE r.uhi_index IS NOT NULL GROUP BY 1
"""

# DuckDB statement of hot, dark Landsat cells.
HEAT_TRAP_CELLS_SQL = SCENE_SEARCH_SQL + f""", albedo AS (
  SELECT floor((l.grid.y0 - (s.grid.y0 - (p.px_row + 0.5) * s.grid.dy)) / l.grid.dy) AS px_row,
         floor((s.grid.x0 + (p.px_col + 0.5) * s.grid.dx - l.grid.x0) / l.grid.dx) AS px_col,
         avg((p.b02 + p.b04) / {2.0 * REFLECTANCE_UNITS}) AS albedo
  FROM sentinel_pixels p JOIN chosen_sentinel s ON s.scene_id = p.scene_id CROSS JOIN chosen_landsat l
  WHERE p.b02 < {CLOUD_BLUE_LIMIT} AND p.b08 + p.b04 > 0 GROUP BY 1, 2
), cells AS (
  SELECT p.px_row, p.px_col, a.albedo,
         CASE WHEN p.lwir11 <> 0 THEN p.lwir11 * 0.00341802e0 + 149.0 - 273.15 END AS lst
  FROM landsat_pixels p JOIN chosen_landsat l ON l.scene_id = p.scene_id
  LEFT JOIN albedo a ON a.px_row = p.px_row AND a.px_col = p.px_col
)
SELECT px_row, px_col, lst, albedo,
       CASE WHEN lst IS NOT NULL AND albedo IS NOT NULL
            THEN lst > (SELECT avg(lst) FROM cells WHERE albedo IS NOT NULL)
                 AND albedo < (SELECT avg(albedo) FROM cells WHERE lst IS NOT NULL) END AS heat_trap
FROM cells
"""

# DuckDB statement of surface temperature refined by vegetation.
SHARPEN_SURFACE_TEMPERATURE_SQL = SCENE_SEARCH_SQL + f""", fine AS (
  SELECT p.px_row, p.px_col,
         floor((l.grid.y0 - (s.grid.y0 - (p.px_row + 0.5) * s.grid.dy)) / l.grid.dy) AS coarse_row,
         floor((s.grid.x0 + (p.px_col + 0.5) * s.grid.dx - l.grid.x0) / l.grid.dx) AS coarse_col,
         CASE WHEN p.b02 < {CLOUD_BLUE_LIMIT} AND p.b08 + p.b04 > 0
              THEN (p.b08 - p.b04)::DOUBLE / (p.b08 + p.b04) END AS ndvi
  FROM sentinel_pixels p JOIN chosen_sentinel s ON s.scene_id = p.scene_id LEFT JOIN chosen_landsat l ON TRUE
), coarse AS (
  SELECT p.px_row, p.px_col, any_value(p.lwir11) * 0.00341802e0 + 149.0 - 273.15 AS lst, avg(f.ndvi) AS mean_ndvi
  FROM landsat_pixels p JOIN chosen_landsat l ON l.scene_id = p.scene_id
  JOIN fine f ON f.coarse_row = p.px_row AND f.coarse_col = p.px_col AND f.ndvi IS NOT NULL
  WHERE p.lwir11 <> 0 AND p.blue <> 0 AND p.blue * 0.0000275e0 - 0.2 < {CLOUD_REFLECTANCE} GROUP BY 1, 2
), fit AS (SELECT coalesce(regr_slope(lst, mean_ndvi), 0) AS slope FROM coarse)
SELECT f.px_row, f.px_col, CASE WHEN f.ndvi IS NOT NULL THEN c.lst END AS lst_coarse,
       c.lst + fit.slope * (f.ndvi - c.mean_ndvi) AS lst_fine
FROM fine f CROSS JOIN fit LEFT JOIN coarse c ON c.px_row = f.coarse_row AND c.px_col = f.coarse_col
"""
