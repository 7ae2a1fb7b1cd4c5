"""Point features: rasters sampled at readings and sites, neighbourhoods.

Every lookup of a raster at a point is an equi-join on the pixel key; every
neighbourhood is a match on square cells followed by a distance filter.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens.functions.projection import FEET_PER_METRE, METRES_PER_US_FOOT, with_projected
from heatlens.functions.spectral import all_zero, ndvi, ndwi, surface_temperature_c
from heatlens.operators import catalog, sampling
from heatlens.operators.catalog import Grid
from heatlens.operators.proximity import met_by_tile, nearest_k, pairs_within
from heatlens.plans import buildings
from heatlens.plans.readings import LOCATED_READINGS_SQL, located_readings, projected_sites
from heatlens.session import checkpoint_dir
from heatlens.sources.stored import written
from heatlens.sources.tables import SENTINEL_BANDS, read_table

FOCAL_RADII_M = [50, 100, 150]
FOCAL_BANDS = ["b01", "b04", "b06", "b08"]
# Runs of pixels that a task sums at once.
MOST_RUNS = 200_000
DENSITY_RADIUS_M = 100.0
KERNEL_SIGMA_M = 100.0
KERNEL_CUTOFF_M = 300.0
WATER_MAX_M = 1000.0
KNN_K = 10
# Side of the map tiles on which points meet scenes.
MAP_TILE_FT = 20_000


def _scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenes")


def _grid_literal(g: Grid) -> F.Column:
    return F.struct(F.lit(g.epsg).alias("epsg"), F.lit(g.x0).alias("x0"), F.lit(g.y0).alias("y0"),
                    F.lit(g.dx).alias("dx"), F.lit(g.dy).alias("dy"),
                    F.lit(g.width).alias("width"), F.lit(g.height).alias("height"))


def _scene_array(scenes: list) -> F.Column:
    """A literal array of (scene_id, acquired_at micros, cloud, grid) structs."""
    return F.array(*[F.struct(F.lit(sid).cast("bigint").alias("sid"),
                              F.lit(int(t_us)).alias("t_us"),
                              _grid_literal(g).alias("g"))
                     for sid, t_us, g, _ in scenes])


def sample_bands_at_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eleven Sentinel-2 bands of the chosen scene at every reading and site."""
    readings = located_readings(spark, data_dir).select(
        F.lit("reading").alias("source"), F.col("reading_id").alias("point_id"), "x_ft", "y_ft")
    sites = projected_sites(spark, data_dir).select(
        F.lit("site").alias("source"), F.col("site_id").alias("point_id"), "x_ft", "y_ft")
    points = readings.unionByName(sites)
    scene = catalog.chosen_scene(_scenes(spark, data_dir), "sentinel")
    if scene is None or scene.grid is None:
        out = sampling.empty_bands(points, SENTINEL_BANDS)
    else:
        out = sampling.sample_pixels(points, read_table(spark, data_dir, "sentinel_pixels"),
                                     scene.scene_id, scene.grid, SENTINEL_BANDS)
    return out.select("source", "point_id", "px_row", "px_col", *SENTINEL_BANDS)


def lst_at(spark: SparkSession, data_dir: str, points: DataFrame) -> DataFrame:
    """Chosen Landsat-8 scene's surface temperature under each point (clamped)."""
    scene = catalog.chosen_scene(_scenes(spark, data_dir), "landsat")
    if scene is None or scene.grid is None:
        return points.withColumn("lst", F.lit(None).cast("double"))
    out = sampling.sample_pixels(points, read_table(spark, data_dir, "landsat_pixels"),
                                 scene.scene_id, scene.grid, ["lwir11"])
    return out.withColumn("lst", surface_temperature_c("lwir11")).drop("lwir11", "px_row", "px_col")


def sample_lst_at_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land surface temperature of the chosen Landsat-8 scene at each reading."""
    return lst_at(spark, data_dir, located_readings(spark, data_dir)).select("reading_id", "lst")


def _map_tile(x: F.Column, y: F.Column) -> tuple[F.Column, F.Column]:
    return F.floor(x / MAP_TILE_FT).cast("long"), F.floor(y / MAP_TILE_FT).cast("long")


def points_in_scenes(points: DataFrame, scenes: DataFrame) -> DataFrame:
    """Every point with each scene whose grid contains it, and its pixel there.

    ``points`` has ``x_ft, y_ft`` and ``scenes`` has ``grid``; other columns are
    kept.  Both are joined on the coarse map tiles that a grid covers, so a
    point meets only scenes near it, however long the catalog.
    """
    g = F.col("grid")
    west, north = _map_tile(g["x0"], g["y0"])
    east, south = _map_tile(g["x0"] + g["width"] * g["dx"], g["y0"] - g["height"] * g["dy"])
    covered = scenes.withColumn("tile_x", F.explode(F.sequence(west, east))).withColumn(
        "tile_y", F.explode(F.sequence(south, north)))
    tile_x, tile_y = _map_tile(F.col("x_ft"), F.col("y_ft"))
    met = points.withColumns({"tile_x": tile_x, "tile_y": tile_y}).join(
        written(covered, "scene-tiles"), ["tile_x", "tile_y"])
    return (met.where(sampling.inside_grid(F.col("x_ft"), F.col("y_ft"), g))
            .withColumns({"px_row": sampling.pixel_row(F.col("y_ft"), g, clamp=False),
                          "px_col": sampling.pixel_col(F.col("x_ft"), g, clamp=False)})
            .drop("tile_x", "tile_y", "grid"))


def ndvi_time_series_at_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDVI at each reading in every Sentinel-2 L2A scene whose grid contains it."""
    pixels = read_table(spark, data_dir, "sentinel_pixels").select(
        "scene_id", "px_row", "px_col", ndvi("b08", "b04").alias("ndvi"))
    scenes = _scenes(spark, data_dir).where((F.col("collection") == "sentinel-2-l2a") & F.col("grid").isNotNull()).join(
        pixels.select("scene_id").distinct(), "scene_id", "left_semi")
    probes = points_in_scenes(located_readings(spark, data_dir).select("reading_id", "x_ft", "y_ft"),
                              scenes.select("scene_id", "acquired_at", "cloud_cover", "grid"))
    return probes.join(pixels, ["scene_id", "px_row", "px_col"], "left").select(
        "reading_id", "scene_id", "acquired_at", "cloud_cover", "ndvi")


def _corr_per_scene(spark: SparkSession, data_dir: str, search: str, table: str,
                    value_of) -> DataFrame:
    sc = _scenes(spark, data_dir)
    searched = catalog.search_scenes(sc).where(F.col("search") == search)
    meta = searched.select("scene_id", "acquired_at")
    found = searched.select("scene_id", F.unix_micros("acquired_at").alias("t_us"), "grid").collect()
    schema = "scene_id bigint, acquired_at timestamp, n_pairs bigint, corr double"
    if not found:
        return spark.createDataFrame([], schema)
    gridded = [(int(f["scene_id"]), int(f["t_us"]), catalog._to_grid(f["grid"]), None)
               for f in found if f["grid"] is not None]
    if gridded:
        r = located_readings(spark, data_dir, require_label=True).select(
            "reading_id", "x_ft", "y_ft", "uhi_index")
        probes = r.withColumn("s", F.explode(_scene_array(gridded))).select(
            "uhi_index", F.col("s.sid").alias("scene_id"),
            sampling.pixel_row(F.col("y_ft"), F.col("s.g")).alias("px_row"),
            sampling.pixel_col(F.col("x_ft"), F.col("s.g")).alias("px_col"))
        pix = read_table(spark, data_dir, table).where(
            F.col("scene_id").isin([g[0] for g in gridded])).select(
            "scene_id", "px_row", "px_col", value_of().alias("v"))
        # Readings × scenes is small next to the pixel table.  Written first, its
        # true size tells Spark whether pixels can be matched without a shuffle.
        pairs = pix.join(written(probes, "scene-probes"), ["scene_id", "px_row", "px_col"]).where(
            F.col("v").isNotNull())
        stats = pairs.groupBy("scene_id").agg(
            F.count("*").alias("n_pairs"), F.corr("v", "uhi_index").alias("_c"),
            F.stddev_pop("v").alias("_sv"), F.stddev_pop("uhi_index").alias("_su"))
    else:
        stats = spark.createDataFrame([], "scene_id bigint, n_pairs bigint, _c double, _sv double, _su double")
    ok = (F.col("n_pairs") >= 2) & (F.col("_sv") > 0) & (F.col("_su") > 0)
    return meta.join(stats, "scene_id", "left").select(
        "scene_id", "acquired_at", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
        F.when(ok, F.col("_c")).alias("corr"))


def ndvi_uhi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matching Sentinel-2 scene: correlation of NDVI at readings with the heat index."""
    return _corr_per_scene(spark, data_dir, "sentinel", "sentinel_pixels", lambda: ndvi("b08", "b04"))


def lst_uhi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matching Landsat-8 scene: correlation of LST at readings with the heat index."""
    return _corr_per_scene(spark, data_dir, "landsat", "landsat_pixels",
                           lambda: surface_temperature_c("lwir11"))


def score_sites_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each site lies inside the prediction grids, and repeated site locations."""
    sites = projected_sites(spark, data_dir)
    sc = _scenes(spark, data_dir)
    cols = {}
    for name, search in [("in_sentinel_grid", "sentinel"), ("in_landsat_grid", "landsat")]:
        scene = catalog.chosen_scene(sc, search)
        if scene is None or scene.grid is None:
            cols[name] = F.lit(False)
        else:
            cols[name] = F.coalesce(sampling.inside_grid(F.col("x_ft"), F.col("y_ft"), scene.grid),
                                    F.lit(False))
    same = sites.groupBy("longitude", "latitude").agg(F.count("*").alias("n_same_location"))
    return (sites.withColumns(cols).join(same, ["longitude", "latitude"])
            .select("site_id", "in_sentinel_grid", "in_landsat_grid",
                    F.col("n_same_location").cast("bigint")))


def _disc_sums(radii_m: list[int], grid: Grid):
    """Sums over the discs around the readings of one map tile, given the pixels near that tile.

    A disc covers one run of columns in each pixel row, so running totals along the rows give its sums.
    """
    names = ["n_pixels", *FOCAL_BANDS, "n_ndvi", "ndvi"]

    def sums(readings: pd.DataFrame, pixels: pd.DataFrame) -> pd.DataFrame:
        pixels = pixels.sort_values(["px_row", "px_col"])
        cells = pixels["px_row"].to_numpy(np.int64) * grid.width + pixels["px_col"].to_numpy(np.int64)
        known = pixels["ndvi"].notna()
        values = np.column_stack([np.ones(len(pixels)), pixels[FOCAL_BANDS], known, pixels["ndvi"].where(known, 0.0)]).astype(float)
        running = np.vstack([np.zeros(len(names)), values.cumsum(axis=0)])
        rows = np.unique(pixels["px_row"].to_numpy(np.int64))
        row_y = grid.y0 - (rows + 0.5) * grid.dy
        step = max(1, MOST_RUNS // max(1, len(rows)))
        found = [pd.DataFrame(columns=["reading_id", "radius_m", *names])]
        for start in range(0, len(readings), step):
            near = readings.iloc[start:start + step]
            away = row_y - near[["y_ft"]].to_numpy()
            for radius in radii_m:
                reach = radius * FEET_PER_METRE
                at, k = np.nonzero(np.abs(away) <= reach)
                x, dy = near["x_ft"].to_numpy()[at], away[at, k]
                half = np.sqrt(reach * reach - dy * dy)

                def outside(col: np.ndarray) -> np.ndarray:
                    return np.sqrt((grid.x0 + (col + 0.5) * grid.dx - x) ** 2 + dy * dy) > reach

                # the outermost columns are measured, so that rounding moves no pixel over the edge
                first = np.ceil((x - half - grid.x0) / grid.dx - 0.5 - 1e-6)
                last = np.floor((x + half - grid.x0) / grid.dx - 0.5 + 1e-6)
                first = np.clip(first + outside(first), 0, grid.width).astype(np.int64)
                last = np.clip(last - outside(last), -1, grid.width - 1).astype(np.int64)
                begin = np.searchsorted(cells, rows[k] * grid.width + first)
                end = np.maximum(begin, np.searchsorted(cells, rows[k] * grid.width + last, side="right"))
                run = running[end] - running[begin]
                found.append(pd.DataFrame({"reading_id": near["reading_id"].to_numpy(), "radius_m": radius} | {
                    name: np.bincount(at, run[:, i], len(near)) for i, name in enumerate(names)}))
        return pd.concat(found[1:] or found)
    return sums


def focal_buffer_means(spark: SparkSession, data_dir: str, radii_m=FOCAL_RADII_M) -> DataFrame:
    """Mean bands and NDVI of the non-fill pixels within each radius of each reading.

    Readings meet the pixels around them tile by tile: a pixel is sent to the
    tiles within the largest radius, and only sums per disc leave a task.
    """
    readings = located_readings(spark, data_dir).select("reading_id", "x_ft", "y_ft")
    radii = [int(r) for r in radii_m]
    scene = catalog.chosen_scene(_scenes(spark, data_dir), "sentinel")
    if scene is None or scene.grid is None:
        none = [F.lit(None).cast("double").alias(f"mean_{b}") for b in [*FOCAL_BANDS, "ndvi"]]
        return readings.select("reading_id", F.explode(F.array(*map(F.lit, radii))).alias("radius_m"),
                               F.lit(0).cast("bigint").alias("n_pixels"), *none)
    pixels = (read_table(spark, data_dir, "sentinel_pixels")
              .where((F.col("scene_id") == scene.scene_id) & ~all_zero(SENTINEL_BANDS))
              .select("px_row", "px_col", *FOCAL_BANDS, ndvi("b08", "b04").alias("ndvi"),
                      sampling.pixel_centre_x(F.col("px_col"), scene.grid).alias("rx"),
                      sampling.pixel_centre_y(F.col("px_row"), scene.grid).alias("ry")))
    sums = met_by_tile(readings, pixels, max(radii) * FEET_PER_METRE, "reading_id", _disc_sums(radii, scene.grid), (
        "reading_id bigint, radius_m int, n_pixels double, " + ", ".join(f"{b} double" for b in FOCAL_BANDS) + ", n_ndvi double, ndvi double"), x="x_ft", y="y_ft")
    return sums.select("reading_id", "radius_m", F.col("n_pixels").cast("bigint"),
                       *[F.try_divide(b, "n_pixels").alias(f"mean_{b}") for b in FOCAL_BANDS],
                       F.try_divide("ndvi", "n_ndvi").alias("mean_ndvi"))


def _building_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building centroids, materialised once: the geometry work is done a single
    time instead of inside every cell probe of the distance join."""
    checkpoint_dir(spark)
    return buildings.building_points(spark, data_dir).select(
        "feature_id", "calculated_area_sqm", "heightroof",
        F.col("cx").alias("rx"), F.col("cy").alias("ry")).checkpoint(eager=True)


def buildings_near(spark: SparkSession, data_dir: str, points: DataFrame, key: str, radius_m: float = DENSITY_RADIUS_M) -> DataFrame:
    """Per point ``key, x, y``: number, area and mean height of the buildings whose centroid is within ``radius_m``."""
    pairs = pairs_within(points.select(key, "x", "y"), _building_rows(spark, data_dir), radius_m * FEET_PER_METRE)
    found = pairs.groupBy(key).agg(F.count("*").alias("n_buildings"), F.sum("calculated_area_sqm").alias("area_sqm"),
                                   F.avg("heightroof").alias("mean_height_ft"))
    return points.select(key).join(found, key, "left").select(
        key, F.coalesce("n_buildings", F.lit(0)).cast("bigint").alias("n_buildings"),
        F.coalesce("area_sqm", F.lit(0.0)).alias("area_sqm"), "mean_height_ft")


def building_density_at_points(spark: SparkSession, data_dir: str,
                               radius_m: float = DENSITY_RADIUS_M) -> DataFrame:
    """Buildings whose centroid is within ``radius_m`` of each reading."""
    readings = located_readings(spark, data_dir).select(
        "reading_id", F.col("x_ft").alias("x"), F.col("y_ft").alias("y"))
    return buildings_near(spark, data_dir, readings, "reading_id", radius_m).select(
        "reading_id", "n_buildings", "area_sqm",
        (F.col("area_sqm") / F.lit(math.pi * radius_m * radius_m)).alias("built_fraction"), "mean_height_ft")


def building_density_uhi_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of a Gaussian kernel density of building area with the heat index."""
    readings = located_readings(spark, data_dir, require_label=True).select(
        "reading_id", "uhi_index", F.col("x_ft").alias("x"), F.col("y_ft").alias("y"))
    pairs = pairs_within(readings, _building_rows(spark, data_dir), KERNEL_CUTOFF_M * FEET_PER_METRE)
    d_m = F.col("dist") * F.lit(METRES_PER_US_FOOT)
    dens = pairs.groupBy("reading_id").agg(F.sum(
        F.col("calculated_area_sqm") * F.exp(-(d_m * d_m) / F.lit(2 * KERNEL_SIGMA_M ** 2)))
        .alias("density"))
    per = readings.join(dens, "reading_id", "left").withColumn(
        "density", F.coalesce("density", F.lit(0.0)))
    stats = per.agg(F.count("*").alias("n_readings"), F.corr("density", "uhi_index").alias("_c"),
                    F.stddev_pop("density").alias("_sd"), F.stddev_pop("uhi_index").alias("_su"))
    ok = (F.col("n_readings") >= 2) & (F.col("_sd") > 0) & (F.col("_su") > 0)
    return stats.select(F.col("n_readings").cast("bigint"), F.when(ok, F.col("_c")).alias("corr"))


def water_pixels(spark: SparkSession, data_dir: str):
    """Water pixel centres (NDWI > 0) of the chosen Sentinel-2 scene, and the scene."""
    scene = catalog.chosen_scene(_scenes(spark, data_dir), "sentinel")
    if scene is None or scene.grid is None:
        return None, scene
    g = scene.grid
    w = ndwi("b03", "b08")
    pix = (read_table(spark, data_dir, "sentinel_pixels")
           .where((F.col("scene_id") == scene.scene_id)).select("px_row", "px_col", w.alias("ndwi"))
           .where(F.col("ndwi") > 0)
           .withColumn("rx", sampling.pixel_centre_x(F.col("px_col"), g))
           .withColumn("ry", sampling.pixel_centre_y(F.col("px_row"), g)))
    return pix, scene


def water_distance(spark: SparkSession, data_dir: str, points: DataFrame, key: str) -> DataFrame:
    """Per point ``key, x, y``: metres to the nearest water pixel centre, null beyond 1 km."""
    unknown = points.select(key, F.lit(None).cast("double").alias("water_distance_m"))
    water, scene = water_pixels(spark, data_dir)
    if water is None:
        return unknown
    water = water.withColumn("wid", F.col("px_row").cast("long") * scene.grid.width + F.col("px_col"))
    near = nearest_k(points.select(key, "x", "y"), water.select("wid", "rx", "ry"), 1, key, "wid",
                     max_distance=WATER_MAX_M * FEET_PER_METRE)
    if near is None:
        return unknown
    return points.select(key).join(near.select(key, (F.col("dist") * F.lit(METRES_PER_US_FOOT)).alias("water_distance_m")), key, "left")


def distance_to_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each reading to the nearest water pixel centre within 1 km."""
    readings = located_readings(spark, data_dir).select(
        "reading_id", F.col("x_ft").alias("x"), F.col("y_ft").alias("y"))
    return water_distance(spark, data_dir, readings, "reading_id")


def knn_uhi_at_sites(spark: SparkSession, data_dir: str, k: int = KNN_K) -> DataFrame:
    """Mean heat index of the ``k`` nearest readings of each scoring site."""
    readings = located_readings(spark, data_dir, require_label=True).select(
        "reading_id", "uhi_index", F.col("x_ft").alias("rx"), F.col("y_ft").alias("ry"))
    sites = with_projected(read_table(spark, data_dir, "score_sites"), x="x", y="y").select(
        "site_id", "x", "y")
    near = nearest_k(sites, readings, k, "site_id", "reading_id")
    if near is None:
        return sites.select("site_id", *[F.lit(None).cast("double").alias(c)
                                         for c in ["uhi_knn", "nearest_m", "farthest_m"]])
    agg = near.groupBy("site_id").agg(
        F.avg("uhi_index").alias("uhi_knn"),
        (F.min("dist") * F.lit(METRES_PER_US_FOOT)).alias("nearest_m"),
        (F.max("dist") * F.lit(METRES_PER_US_FOOT)).alias("farthest_m"))
    return sites.select("site_id").join(agg, "site_id", "left")


# DuckDB statement of the vegetation index at readings in every scene that covers them.
NDVI_TIME_SERIES_AT_POINTS_SQL = f"""WITH {LOCATED_READINGS_SQL}, probes AS (
  SELECT r.reading_id, s.scene_id, s.acquired_at, s.cloud_cover, s.grid,
         floor((r.x_ft - s.grid.x0) / s.grid.dx) AS px_col, ceil((s.grid.y0 - r.y_ft) / s.grid.dy) - 1 AS px_row
  FROM located_readings r CROSS JOIN scenes s
  WHERE s.collection = 'sentinel-2-l2a' AND s.grid IS NOT NULL
    AND s.scene_id IN (SELECT scene_id FROM sentinel_pixels)
)
SELECT q.reading_id, q.scene_id, q.acquired_at, q.cloud_cover,
       (p.b08 - p.b04)::DOUBLE / nullif((p.b08 + p.b04)::DOUBLE, 0) AS ndvi
FROM probes q LEFT JOIN sentinel_pixels p
  ON p.scene_id = q.scene_id AND p.px_row = q.px_row AND p.px_col = q.px_col
WHERE q.px_col BETWEEN 0 AND q.grid.width - 1 AND q.px_row BETWEEN 0 AND q.grid.height - 1
"""
