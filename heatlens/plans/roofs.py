"""Heat and reflectivity of roofs: satellite pixels weighed by the part of each building they cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens.functions.spectral import surface_temperature_c
from heatlens.operators import catalog
from heatlens.operators.coverage import cell_shares
from heatlens.plans.buildings import building_outlines
from heatlens.plans.rasters import chosen_pixels, clear_landsat, usable
from heatlens.plans.surfaces import visible_albedo
from heatlens.sources.stored import written
from heatlens.sources.tables import read_table


def roof_means(roofs: DataFrame, pixels: DataFrame, grid: catalog.Grid | None, value: str) -> DataFrame:
    """Per ``feature_id``: the mean of the pixels' ``value`` under its ``geometry``, and ``<value>_share`` of the roof they cover.

    Pixels count by the area of the roof inside them.  A missing pixel or
    value lowers the share and leaves the mean to the others.
    """
    if grid is None:
        return roofs.select("feature_id", F.lit(None).cast("double").alias(value), F.lit(0.0).alias(f"{value}_share"))
    known = F.when(F.col(value).isNotNull(), F.col("share"))
    return cell_shares(roofs, "feature_id", "geometry", grid).join(pixels, ["px_row", "px_col"], "left").groupBy("feature_id").agg(
        (F.sum(F.col("share") * F.col(value)) / F.sum(known)).alias(value),
        F.coalesce(F.sum(known) / F.sum("share"), F.lit(0.0)).alias(f"{value}_share"))


def roof_heat_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface temperature and reflectivity of every roof, and whether it is hotter and darker than the average roof.

    Hot, dark roofs gain most from a light coating.  Clouds and fill don't
    count, and a roof that only such pixels cover has no value.
    """
    roofs = building_outlines(read_table(spark, data_dir, "footprints"))
    scenes = read_table(spark, data_dir, "scenes")
    found = {name: catalog.chosen_scene(scenes, name) for name in ("landsat", "sentinel")}
    warm = chosen_pixels(spark, data_dir, "landsat").where(clear_landsat()).select(
        "px_row", "px_col", surface_temperature_c("lwir11").alias("lst"))
    bright = chosen_pixels(spark, data_dir).where(usable()).select("px_row", "px_col", visible_albedo().alias("albedo"))
    grids = {name: scene.grid if scene else None for name, scene in found.items()}
    measured = written(roofs.select("feature_id").join(roof_means(roofs, warm, grids["landsat"], "lst"), "feature_id", "left")
                       .join(roof_means(roofs, bright, grids["sentinel"], "albedo"), "feature_id", "left"), "roof-means")
    mean = measured.dropna(subset=["lst", "albedo"]).agg(F.avg("lst").alias("lst"), F.avg("albedo").alias("albedo")).first()
    known = F.col("lst").isNotNull() & F.col("albedo").isNotNull()
    hot_dark = (F.col("lst") > F.lit(mean["lst"])) & (F.col("albedo") < F.lit(mean["albedo"]))
    return measured.select("feature_id", F.col("lst").alias("roof_lst"), F.coalesce("lst_share", F.lit(0.0)).alias("lst_share"),
                           F.col("albedo").alias("roof_albedo"), F.coalesce("albedo_share", F.lit(0.0)).alias("albedo_share"),
                           F.when(known, hot_dark).alias("hot_dark"))
