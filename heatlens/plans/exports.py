"""Layers for use outside the study: in satellite products' own grids and in formats of GIS tools."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens import session
from heatlens.functions.geometry import geojson_type
from heatlens.functions.projection import EPSG_2263
from heatlens.functions.utm import central_meridian
from heatlens.operators import catalog
from heatlens.operators.regrid import on_other_system
from heatlens.plans.buildings import clean_buildings
from heatlens.plans.rasters import lst_points, ndvi_points
from heatlens.plans.targets import typed_targets
from heatlens.sources.geoparquet import GEOMETRY, KIND, layer_facts, write_layer
from heatlens.sources.tables import SENTINEL_BANDS, read_table

#: Cell size of the products with ten-metre bands.
NATIVE_CELL_M = 10


def native_grid_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The Sentinel-2 scene nearest the campaign on the 10 m UTM grid of its original product.

    One row per cell whose centre falls in a decoded pixel, with that pixel's
    values, fill included.  The layer is written and read back.  A product
    in any other system than a northern UTM zone raises an error that names it.
    """
    out_dir = out_dir or session.fresh_dir(spark, "native_grid_export")
    scenes = read_table(spark, data_dir, "scenes")
    chosen = catalog.chosen_scene(scenes, "sentinel")
    columns = [F.col("easting").cast("bigint"), F.col("northing").cast("bigint"), *SENTINEL_BANDS]
    pixels = read_table(spark, data_dir, "sentinel_pixels").where(F.col("scene_id") == (chosen.scene_id if chosen else None))
    epsg = scenes.where(F.col("scene_id") == chosen.scene_id).first()["native_epsg"] if chosen else None
    if chosen:
        central_meridian(epsg)
    if chosen and chosen.grid:
        layer = on_other_system(pixels, chosen.grid, epsg, NATIVE_CELL_M)
    else:
        layer = pixels.withColumns({"easting": F.lit(0), "northing": F.lit(0)}).where(F.lit(False))
    path = f"{out_dir}/native_grid"
    layer.select(F.lit(epsg).cast("int").alias("epsg"), *columns).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _as_points(layer: DataFrame, x: str, y: str) -> DataFrame:
    """A point layer for :func:`write_layer`; rows without coordinates have no geometry."""
    vertex = F.struct(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    located = F.col(x).isNotNull() & F.col(y).isNotNull()
    return layer.withColumns({GEOMETRY: F.when(located, F.array(F.array(F.array(vertex)))), KIND: F.lit("Point")})


def publish_geoparquet_layers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish readings, buildings, vegetation and temperature as GeoParquet, with a catalog of the layers.

    Each layer is a folder of ``out_dir``, which all executors must reach.  The
    catalog has one row per layer, taken from the footers of its files.
    """
    out_dir = out_dir or session.fresh_dir(spark, "geoparquet_layers")
    footprints = read_table(spark, data_dir, "footprints")
    layers = {
        "targets": _as_points(typed_targets(read_table(spark, data_dir, "heat_readings")), "x_ft", "y_ft"),
        "buildings": clean_buildings(footprints.withColumn(KIND, geojson_type("geometry")), keep=[KIND]),
        "ndvi": _as_points(ndvi_points(spark, data_dir), "x", "y"),
        "lst": _as_points(lst_points(spark, data_dir), "x", "y"),
    }
    found = []
    for name, layer in layers.items():
        write_layer(layer, f"{out_dir}/{name}")
        facts = layer_facts(spark, f"{out_dir}/{name}")
        found.append(facts.agg(
            F.lit(name).alias("layer"), F.lit(EPSG_2263).alias("epsg"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.sum("n_geometries"), F.lit(0)).alias("n_geometries"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("geometry_types")))).alias("geometry_types"),
            *(F.min(c).alias(c) for c in ("min_x", "min_y")), *(F.max(c).alias(c) for c in ("max_x", "max_y"))))
    return reduce(DataFrame.unionByName, found)
