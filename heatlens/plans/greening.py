"""What green ground does to heat: the cooling of existing green spaces, and that of planting more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens.functions.projection import FEET_PER_METRE, lon_lat_of_2263
from heatlens.functions.spectral import ndvi, ndwi
from heatlens.operators import catalog, sampling
from heatlens.operators.model import with_prediction
from heatlens.operators.proximity import nearest_k
from heatlens.plans.model import MODEL_FEATURES, saved_model
from heatlens.plans.rasters import LOW_VEGETATION_NDVI, chosen_pixels, usable
from heatlens.plans.readings import located_readings
from heatlens.plans.targets import map_cell
from heatlens.plans.zones import pixel_bodies
from heatlens.sources.stored import written
from heatlens.sources.tables import read_table

# How far from a green space readings are compared with those inside it.
NEAR_GREEN_M = 500.0


def land_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixels of the chosen Sentinel-2 scene that are neither cloud, fill nor water, with ``x``, ``y`` and ``ndvi``."""
    water = F.coalesce(ndwi("b03", "b08") > 0, F.lit(False))
    return chosen_pixels(spark, data_dir).where(usable() & ~water).withColumn("ndvi", ndvi("b08", "b04"))


def green_space_cooling(spark: SparkSession, data_dir: str, near_m: float = NEAR_GREEN_M) -> DataFrame:
    """Heat index inside every connected green space against the readings around it.

    A reading outside all green spaces counts for the nearest one, up to
    ``near_m`` metres away, so none counts twice.  A green space is named by
    its first pixel.
    """
    green = land_pixels(spark, data_dir).where(F.col("ndvi") >= LOW_VEGETATION_NDVI).select("px_row", "px_col", "x", "y")
    schema = "first_row int, first_col int, n_pixels bigint, n_inside bigint, n_near bigint, uhi_inside double, uhi_near double, cooling double"
    scene = catalog.chosen_scene(read_table(spark, data_dir, "scenes"), "sentinel")
    if scene is None or scene.grid is None:
        return spark.createDataFrame([], schema)
    place = ["first_row", "first_col"]
    green = written(green.join(pixel_bodies(green.select("px_row", "px_col")), ["px_row", "px_col"]), "green-pixels")
    readings = located_readings(spark, data_dir, require_label=True).select(
        "reading_id", "uhi_index", "x_ft", "y_ft", sampling.pixel_row(F.col("y_ft"), scene.grid, clamp=False).alias("px_row"),
        sampling.pixel_col(F.col("x_ft"), scene.grid, clamp=False).alias("px_col"))
    readings = written(readings.join(green.select("px_row", "px_col", *place), ["px_row", "px_col"], "left"), "green-readings")
    inside = readings.where(F.col("first_row").isNotNull()).select(*place, F.col("uhi_index").alias("inside"), F.lit(None).cast("double").alias("near"))
    # of equally near pixels the first by row, then column
    pixels = green.select((F.col("px_row").cast("long") * scene.grid.width + F.col("px_col")).alias("pixel"), *place, F.col("x").alias("rx"), F.col("y").alias("ry"))
    outside = readings.where(F.col("first_row").isNull()).select("reading_id", "uhi_index", F.col("x_ft").alias("x"), F.col("y_ft").alias("y"))
    around = nearest_k(outside, pixels, 1, "reading_id", "pixel", max_distance=near_m * FEET_PER_METRE)
    if around is None:
        return spark.createDataFrame([], schema)
    heat = inside.unionByName(around.select(*place, F.lit(None).cast("double").alias("inside"), F.col("uhi_index").alias("near"))).groupBy(*place).agg(
        F.count("inside").alias("n_inside"), F.count("near").alias("n_near"), F.avg("inside").alias("uhi_inside"), F.avg("near").alias("uhi_near"))
    return green.groupBy(*place).agg(F.count("*").alias("n_pixels")).join(heat, place, "left").select(
        *place, "n_pixels", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_inside", "n_near")),
        "uhi_inside", "uhi_near", (F.col("uhi_near") - F.col("uhi_inside")).alias("cooling"))


def greening_scenario(spark: SparkSession, data_dir: str, planted_ndvi: float = LOW_VEGETATION_NDVI) -> DataFrame:
    """Predicted change of the heat index per map cell if sparse land were planted up to ``planted_ndvi``.

    The saved heat model predicts every land pixel twice: as it is, and with a
    lower vegetation index raised to that value.
    """
    fitted, _ = saved_model(spark, data_dir)
    longitude, latitude = lon_lat_of_2263(F.col("x"), F.col("y"))
    land = land_pixels(spark, data_dir).select(F.struct(*MODEL_FEATURES).alias("now"), longitude.alias("longitude"), latitude.alias("latitude"))
    land = land.select("now", *map_cell())
    now = {c: F.col(f"now.{c}") for c in MODEL_FEATURES}
    predicted = with_prediction(fitted, land, "uhi_now", now)
    predicted = with_prediction(fitted, predicted, "uhi_greened", now | {"ndvi": F.greatest(now["ndvi"], F.lit(planted_ndvi))})
    cells = predicted.groupBy("cell_x", "cell_y").agg(
        F.count("*").alias("n_land"), F.count_if(now["ndvi"] < planted_ndvi).alias("n_greened"),
        F.avg("uhi_now").alias("uhi_now"), F.avg("uhi_greened").alias("uhi_greened"))
    return cells.withColumn("change", F.col("uhi_greened") - F.col("uhi_now"))
