"""Satellite layers: vegetation and temperature layers, indices, overviews.

Scenes are chosen on the catalog first; pixel scans are then filtered to
those scene ids with literals, so Parquet row groups (or scene partitions)
of other scenes are skipped.  Grids of the chosen scenes are written first, so
Spark knows their true size when it chooses how to join them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens import session
from heatlens.functions.projection import EPSG_2263, box_2263, lon_lat_of_2263, metres_to_feet
from heatlens.functions.spectral import (all_zero, ndbi, ndvi, ndwi, scale_reflectance,
                                         surface_temperature_c)
from heatlens.operators import catalog, sampling
from heatlens.operators.catalog import Grid
from heatlens.operators.quantiles import approx_rank_quantiles
from heatlens.operators.regrid import on_grid
from heatlens.sources.pixel_store import within_places
from heatlens.sources.sinks import write_point_layer
from heatlens.sources.stored import written
from heatlens.sources.tables import SENTINEL_BANDS, read_table

# Regridding target: EPSG:2263 grid with 30 m cells over the study area.
REGRID_X0 = 981470.0
REGRID_Y0 = 259920.0
REGRID_CELL_M = 30.0
REGRID_WIDTH = 422
REGRID_HEIGHT = 482
# Overview blocks are 16 × 16 pixels.
OVERVIEW_BLOCK = 16
# Cloud test for gap filling: blue (b02) at or above 3000 is cloud.
CLOUD_BLUE_LIMIT = 3000
# Blue reflectance from which a Landsat pixel counts as cloud.
CLOUD_REFLECTANCE = 0.3
# Saturated raw value of decoded bands.
SATURATED = 65535
# Low vegetation: NDVI below 0.3.
LOW_VEGETATION_NDVI = 0.3


def _scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenes")


def nearest_scene_grids(spark: SparkSession, data_dir: str, search: str) -> DataFrame:
    """Grids and times of the nearest scenes of a search (a few rows)."""
    return (catalog.nearest_scene(_scenes(spark, data_dir)).where(F.col("search") == search)
            .select("scene_id", "acquired_at", "grid"))


def _ids(df: DataFrame) -> list[int]:
    return [int(r["scene_id"]) for r in df.select("scene_id").collect()]


def _pixels_of(spark: SparkSession, data_dir: str, table: str, ids: list[int]) -> DataFrame:
    return read_table(spark, data_dir, table).where(F.col("scene_id").isin(ids))


def with_centres(pixels: DataFrame, grids: DataFrame) -> DataFrame:
    """Pixel centres in the grid's CRS, from a written table of scene grids."""
    g = F.col("grid")
    return (pixels.join(grids, "scene_id")
            .withColumn("x", sampling.pixel_centre_x(F.col("px_col"), g))
            .withColumn("y", sampling.pixel_centre_y(F.col("px_row"), g)))


def ndvi_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDVI at every pixel of the nearest Sentinel-2 scenes, with pixel centres."""
    grids = written(nearest_scene_grids(spark, data_dir, "sentinel"), "scene-grids")
    pix = _pixels_of(spark, data_dir, "sentinel_pixels", _ids(grids)).select(
        "scene_id", "px_row", "px_col", "b04", "b08")
    return with_centres(pix, grids).select(
        "scene_id", "px_row", "px_col", "x", "y", "acquired_at", ndvi("b08", "b04").alias("ndvi"))


def prepare_ndvi(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """NDVI point layer of the Sentinel-2 scene nearest the campaign (written, read back)."""
    out_dir = out_dir or session.fresh_dir(spark, "prepare_ndvi")
    write_point_layer(ndvi_points(spark, data_dir), f"{out_dir}/ndvi", "x", "y", EPSG_2263)
    return spark.read.parquet(f"{out_dir}/ndvi").select(
        "scene_id", "px_row", "px_col", "x", "y", "acquired_at", "ndvi")


def lst_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land surface temperature (°C) at every pixel of the nearest Landsat-8 scenes."""
    grids = written(nearest_scene_grids(spark, data_dir, "landsat"), "scene-grids")
    pix = _pixels_of(spark, data_dir, "landsat_pixels", _ids(grids)).select(
        "scene_id", "px_row", "px_col", "lwir11")
    return with_centres(pix, grids).select(
        "scene_id", "px_row", "px_col", "x", "y", surface_temperature_c("lwir11").alias("lst"))


def prepare_lst(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """LST point layer of the Landsat-8 scene nearest the campaign (written, read back)."""
    out_dir = out_dir or session.fresh_dir(spark, "prepare_lst")
    write_point_layer(lst_points(spark, data_dir), f"{out_dir}/lst", "x", "y", EPSG_2263)
    return spark.read.parquet(f"{out_dir}/lst").select(
        "scene_id", "px_row", "px_col", "x", "y", "lst")


def _data_key(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def ndvi_layers_all_scenes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """NDVI of every pixel of every matching Sentinel-2 scene, one partition per scene.

    The layer is written with dynamic partition overwrite into a folder that
    stays the same across runs, so a rerun replaces each scene's partition
    instead of appending to it.
    """
    out_dir = out_dir or session.stable_dir(spark, f"ndvi_layers/{_data_key(data_dir)}")
    found = (catalog.search_scenes(_scenes(spark, data_dir)).where(F.col("search") == "sentinel")
             .select("scene_id", "acquired_at"))
    ids = _ids(found)
    pix = _pixels_of(spark, data_dir, "sentinel_pixels", ids).select(
        "scene_id", "px_row", "px_col", "b04", "b08")
    layer = pix.join(written(found, "scene-times"), "scene_id").select(
        "scene_id", "px_row", "px_col", "acquired_at", ndvi("b08", "b04").alias("ndvi"))
    (layer.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("scene_id").parquet(out_dir))
    if not ids:
        return layer
    back = spark.read.parquet(out_dir).where(F.col("scene_id").isin(ids))
    return back.select(F.col("scene_id").cast("bigint"), "px_row", "px_col", "acquired_at", "ndvi")


def spectral_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vegetation, built-up and water indices and a low-vegetation flag per pixel."""
    grids = nearest_scene_grids(spark, data_dir, "sentinel")
    pix = _pixels_of(spark, data_dir, "sentinel_pixels", _ids(grids))
    v = ndvi("b08", "b04")
    return pix.select("scene_id", "px_row", "px_col", v.alias("ndvi"),
                      ndbi("b11", "b08").alias("ndbi"), ndwi("b03", "b08").alias("ndwi"),
                      (v < F.lit(LOW_VEGETATION_NDVI)).alias("low_vegetation"))


def landsat_reflectance_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface reflectance of red, green, blue and nir08 for the nearest Landsat-8 scenes."""
    grids = nearest_scene_grids(spark, data_dir, "landsat")
    pix = _pixels_of(spark, data_dir, "landsat_pixels", _ids(grids))
    return pix.select("scene_id", "px_row", "px_col",
                      *[scale_reflectance(b).alias(b) for b in ["red", "green", "blue", "nir08"]])


def _chosen(spark: SparkSession, data_dir: str, search: str = "sentinel"):
    return catalog.chosen_scene(_scenes(spark, data_dir), search)


def chosen_pixels(spark: SparkSession, data_dir: str, search: str = "sentinel") -> DataFrame:
    """Every pixel of the chosen scene of a search, with its centre ``x, y``; none if no scene matches."""
    scene = _chosen(spark, data_dir, search)
    pixels = _pixels_of(spark, data_dir, f"{search}_pixels", [scene.scene_id] if scene else [])
    if scene is None or scene.grid is None:
        return pixels.withColumns({"x": F.lit(None).cast("double"), "y": F.lit(None).cast("double")})
    return pixels.withColumns({"x": sampling.pixel_centre_x(F.col("px_col"), scene.grid),
                               "y": sampling.pixel_centre_y(F.col("px_row"), scene.grid)})


def raster_overview(spark: SparkSession, data_dir: str, block: int = OVERVIEW_BLOCK) -> DataFrame:
    """Block means of the four model bands over the chosen Sentinel-2 scene."""
    scene = _chosen(spark, data_dir)
    ids = [scene.scene_id] if scene else []
    pix = _pixels_of(spark, data_dir, "sentinel_pixels", ids)
    return pix.groupBy(F.floor(F.col("px_row") / block).cast("int").alias("block_row"),
                       F.floor(F.col("px_col") / block).cast("int").alias("block_col")).agg(
        F.count("*").alias("n_cells"), F.count_if(all_zero(SENTINEL_BANDS)).alias("n_fill"),
        *[F.avg(b).alias(f"mean_{b}") for b in ["b01", "b04", "b06", "b08"]])


def scene_band_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scene and band: cells, fill and saturated counts, and valid range and mean.

    One wide aggregate per scene (no row multiplication), unpivoted after.
    """
    pix = read_table(spark, data_dir, "sentinel_pixels")
    aggs = [F.count("*").alias("n_cells")]
    for b in SENTINEL_BANDS:
        c = F.col(b)
        valid = (c >= 1) & (c <= SATURATED - 1)
        aggs += [F.count_if(c == 0).alias(f"{b}__fill"),
                 F.count_if(c == SATURATED).alias(f"{b}__sat"),
                 F.min(F.when(valid, c)).alias(f"{b}__min"),
                 F.max(F.when(valid, c)).alias(f"{b}__max"),
                 F.avg(F.when(valid, c)).alias(f"{b}__mean")]
    wide = pix.groupBy("scene_id").agg(*aggs)
    per_band = F.array(*[F.struct(
        F.lit(b).alias("band"), F.col(f"{b}__fill").alias("n_fill"),
        F.col(f"{b}__sat").alias("n_saturated"), F.col(f"{b}__min").alias("min_valid"),
        F.col(f"{b}__max").alias("max_valid"), F.col(f"{b}__mean").alias("mean_valid"))
        for b in SENTINEL_BANDS])
    return wide.select("scene_id", "n_cells", F.explode(per_band).alias("s")).select(
        "scene_id", "s.band", F.col("n_cells").cast("bigint").alias("n_cells"),
        F.col("s.n_fill").cast("bigint").alias("n_fill"),
        F.col("s.n_saturated").cast("bigint").alias("n_saturated"),
        F.col("s.min_valid").cast("int").alias("min_valid"),
        F.col("s.max_valid").cast("int").alias("max_valid"), "s.mean_valid")


def grid_cells(spark: SparkSession, g: Grid) -> DataFrame:
    """Every cell of a grid with its centre, generated by ``spark.range``."""
    n = g.width * g.height
    cells = spark.range(n).select((F.col("id") / g.width).cast("int").alias("px_row"),
                                  (F.col("id") % g.width).cast("int").alias("px_col"))
    return cells.withColumns({"x": sampling.pixel_centre_x(F.col("px_col"), g),
                              "y": sampling.pixel_centre_y(F.col("px_row"), g)})


def median_mosaic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cell median NDVI over all matching Sentinel-2 scenes, on the chosen grid."""
    target = _chosen(spark, data_dir)
    if target is None or target.grid is None:
        return spark.createDataFrame([], "px_row int, px_col int, n_scenes bigint, ndvi_median double")
    cells = grid_cells(spark, target.grid)
    pix = read_table(spark, data_dir, "sentinel_pixels").select("scene_id", "px_row", "px_col", ndvi("b08", "b04").alias("ndvi"))
    scenes = catalog.gridded_scenes(_scenes(spark, data_dir), "sentinel")
    vals = on_grid(pix, scenes, target.grid).groupBy("px_row", "px_col").agg(
        F.count("ndvi").alias("n_scenes"), F.median("ndvi").alias("ndvi_median"))
    return cells.select("px_row", "px_col").join(vals, ["px_row", "px_col"], "left").select(
        "px_row", "px_col", F.coalesce("n_scenes", F.lit(0)).cast("bigint").alias("n_scenes"),
        "ndvi_median")


def usable() -> F.Column:
    """The pixel is neither cloud nor fill."""
    return (F.col("b02") < CLOUD_BLUE_LIMIT) & ((F.col("b08") + F.col("b04")) > 0)


def clear_landsat() -> F.Column:
    """The Landsat pixel is neither cloud nor fill."""
    return (F.col("lwir11") != 0) & (F.col("blue") != 0) & (scale_reflectance("blue") < CLOUD_REFLECTANCE)


def cloud_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDVI of the chosen scene with cloudy or fill pixels taken from the nearest clear date."""
    target = _chosen(spark, data_dir)
    schema = "px_row int, px_col int, ndvi double, source_scene_id bigint"
    if target is None or target.grid is None:
        return spark.createDataFrame([], schema)
    sp = read_table(spark, data_dir, "sentinel_pixels")
    own = sp.where(F.col("scene_id") == target.scene_id).select(
        "px_row", "px_col", usable().alias("_ok"), ndvi("b08", "b04").alias("ndvi"))
    kept = own.where("_ok").select("px_row", "px_col", "ndvi",
                                   F.lit(target.scene_id).cast("bigint").alias("source_scene_id"))
    gaps = own.where(~F.col("_ok")).select("px_row", "px_col")
    others = _scenes(spark, data_dir).where(
        (F.col("collection") == "sentinel-2-l2a") & F.col("grid").isNotNull() & (F.col("scene_id") != target.scene_id))
    clear = sp.where(usable()).select("scene_id", "px_row", "px_col", ndvi("b08", "b04").alias("ndvi"))
    offers = on_grid(clear, others.select("scene_id", F.unix_micros("acquired_at").alias("t_us"), "grid"), target.grid)
    closest = F.struct(F.abs(F.col("t_us") - target.acquired_us), "t_us", "scene_id")
    best = offers.join(gaps, ["px_row", "px_col"], "left_semi").groupBy("px_row", "px_col").agg(
        F.min_by(F.struct("ndvi", F.col("scene_id").alias("source_scene_id")), closest).alias("b"))
    filled = gaps.join(best, ["px_row", "px_col"], "left").select(
        "px_row", "px_col", F.col("b.ndvi").alias("ndvi"),
        F.col("b.source_scene_id").cast("bigint").alias("source_scene_id"))
    return kept.unionByName(filled)


def regrid_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-neighbour resampling of the chosen scene onto a 30 m EPSG:2263 grid."""
    cell = metres_to_feet(REGRID_CELL_M)
    target = Grid(EPSG_2263, REGRID_X0, REGRID_Y0, cell, cell, REGRID_WIDTH, REGRID_HEIGHT)
    cells = grid_cells(spark, target)
    src = _chosen(spark, data_dir)
    if src is None or src.grid is None:
        return cells.select("px_row", "px_col", F.lit(None).cast("int").alias("b04"),
                            F.lit(None).cast("int").alias("b08"))
    g = src.grid
    keyed = cells.select("px_row", "px_col",
                         sampling.containing_row(F.col("y"), g).alias("sr"),
                         sampling.containing_col(F.col("x"), g).alias("sc"))
    pix = read_table(spark, data_dir, "sentinel_pixels").where(
        F.col("scene_id") == src.scene_id).select(
        F.col("px_row").alias("sr"), F.col("px_col").alias("sc"), "b04", "b08")
    joined = keyed.join(pix, ["sr", "sc"], "left")
    return joined.select("px_row", "px_col",
                         F.when(F.col("b04") != 0, F.col("b04")).alias("b04"),
                         F.when(F.col("b08") != 0, F.col("b08")).alias("b08"))


def approx_band_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th NDVI percentiles per matching Sentinel-2 scene."""
    qs = [0.1, 0.5, 0.9]
    ids = _ids(catalog.search_scenes(_scenes(spark, data_dir)).where(F.col("search") == "sentinel"))
    pix = _pixels_of(spark, data_dir, "sentinel_pixels", ids).select(
        "scene_id", ndvi("b08", "b04").alias("ndvi"))
    found = approx_rank_quantiles(pix, ["scene_id"], "ndvi", qs).withColumnRenamed("value", "ndvi")
    grid = spark.createDataFrame([(i, q) for i in ids for q in qs], "scene_id bigint, quantile double")
    return grid.join(found.withColumnRenamed("q", "quantile"), ["scene_id", "quantile"], "left")


def layer_crs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate reference system of every input layer, with row counts."""
    def wgs84(name: str) -> DataFrame:
        return read_table(spark, data_dir, name).agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("layer"), F.lit(4326).alias("epsg"), F.col("n_rows").cast("bigint"))
    scenes = _scenes(spark, data_dir).select("scene_id", F.col("grid.epsg").alias("epsg"))
    parts = [wgs84(n) for n in ["heat_readings", "score_sites", "footprints", "weather_stations"]]
    for name in ["sentinel_pixels", "landsat_pixels"]:
        per_scene = read_table(spark, data_dir, name).groupBy("scene_id").agg(
            F.count("*").alias("n"))
        parts.append(per_scene.join(scenes, "scene_id", "left")
                     .groupBy("epsg").agg(F.sum("n").alias("n_rows"))
                     .select(F.lit(name).alias("layer"), "epsg", F.col("n_rows").cast("bigint")))
    parts.append(scenes.groupBy("epsg").agg(F.count("*").alias("n_rows")).select(
        F.lit("scenes").alias("layer"), "epsg", F.col("n_rows").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("layer", F.col("epsg").cast("int"), "n_rows")


def _spans(box: tuple[float, float, float, float]) -> list[Column]:
    """First and last row and column of a scene's ``grid`` in which a box in feet can have pixels."""
    grid, (min_x, min_y, max_x, max_y) = F.col("grid"), box
    return [sampling.containing_row(F.lit(max_y), grid).alias("top"), sampling.containing_row(F.lit(min_y), grid).alias("bottom"),
            sampling.containing_col(F.lit(min_x), grid).alias("left"), sampling.containing_col(F.lit(max_x), grid).alias("right")]


def clip_raster(spark: SparkSession, data_dir: str, box=catalog.STUDY_BOX, store: str | None = None) -> DataFrame:
    """Pixels of all matching Sentinel-2 scenes whose centre lies in a longitude-latitude box.

    Pixels keep their place in their scene's grid, fill included.  The box is
    first turned into a span of rows and columns of each scene, and only
    pixels inside it are projected.  The widest spans of all scenes go to the
    Parquet scan.  With ``store``, a folder of
    :func:`heatlens.sources.pixel_store.write_pixel_store`, the scan also skips
    other parts of the scenes.
    """
    bounds = box_2263(*box)
    found = catalog.search_scenes(_scenes(spark, data_dir)).where((F.col("search") == "sentinel") & F.col("grid").isNotNull())
    scenes = written(found.select("scene_id", "grid", *_spans(bounds)), "scene-grids")
    # one row, whatever the number of scenes
    widest = scenes.agg(F.min("scene_id").alias("first"), F.max("scene_id").alias("last"), *(F.min(c).alias(c) for c in ("top", "left")),
                        *(F.max(c).alias(c) for c in ("bottom", "right"))).first()
    pixels = spark.read.parquet(store).where(within_places(bounds)).drop("place") if store else read_table(spark, data_dir, "sentinel_pixels")
    row, col = F.col("px_row"), F.col("px_col")
    near = pixels.where(F.col("scene_id").between(widest["first"], widest["last"]) & row.between(widest["top"], widest["bottom"])
                        & col.between(widest["left"], widest["right"]))
    centred = with_centres(near, scenes).where(row.between(F.col("top"), F.col("bottom")) & col.between(F.col("left"), F.col("right")))
    longitude, latitude = lon_lat_of_2263(F.col("x"), F.col("y"))
    west, south, east, north = box
    return (centred.withColumns({"longitude": longitude, "latitude": latitude})
            .where(F.col("longitude").between(west, east) & F.col("latitude").between(south, north))
            .select("scene_id", "px_row", "px_col", "longitude", "latitude", *SENTINEL_BANDS))
