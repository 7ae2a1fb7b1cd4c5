"""Scene catalog search and scene choice.

The catalog is one row per scene.  A search is a set of filters on flat
columns (collection, platform, cloud cover, time) plus an exact footprint
test against the study box; choosing a scene happens on the catalog before
any pixel is read, so pixel scans can be pruned to the chosen scene ids.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatlens.functions import geometry

UTC = dt.timezone.utc

# Study box in WGS84 degrees: longitude −74.01 to −73.86, latitude 40.75 to 40.88.
STUDY_BOX = (-74.01, 40.75, -73.86, 40.88)
# Search window: 1 June 2021 up to and including 1 September 2021 (UTC).
SEARCH_START = dt.datetime(2021, 6, 1, tzinfo=UTC)
SEARCH_END_EXCLUSIVE = dt.datetime(2021, 9, 2, tzinfo=UTC)
# Date of the ground campaign; scenes are ranked by distance from its midnight.
CAMPAIGN_TARGET = dt.datetime(2021, 7, 24, tzinfo=UTC)


@dataclass(frozen=True)
class SceneSearch:
    """One catalog search: collection, optional platforms and a cloud limit."""
    name: str
    collection: str
    max_cloud: float
    platforms: tuple[str, ...] | None = None


# The two searches of the study: Sentinel-2 L2A below 30 % cloud, and
# Landsat Collection 2 L2 from Landsat 8 below 50 % cloud.
SENTINEL_SEARCH = SceneSearch("sentinel", "sentinel-2-l2a", 30.0)
LANDSAT_SEARCH = SceneSearch("landsat", "landsat-c2-l2", 50.0, ("landsat-8",))
DEFAULT_SEARCHES = (SENTINEL_SEARCH, LANDSAT_SEARCH)


def epoch_micros(t: dt.datetime) -> int:
    """Microseconds since the epoch of an aware datetime."""
    delta = t - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def footprint_polygons(scenes: DataFrame) -> DataFrame:
    """Add ``_shape``: the footprint, or the bbox as a rectangle when missing."""
    b = F.col("bbox")
    rect = F.array(F.array(F.array(
        F.struct(b[0].alias("x"), b[1].alias("y")), F.struct(b[2].alias("x"), b[1].alias("y")),
        F.struct(b[2].alias("x"), b[3].alias("y")), F.struct(b[0].alias("x"), b[3].alias("y")),
        F.struct(b[0].alias("x"), b[1].alias("y")))))
    parsed = geometry.parse_geojson_polygons(F.col("footprint"))
    return scenes.withColumn("_shape", F.coalesce(parsed, rect))


def footprints_touching_box(shaped: DataFrame, box=STUDY_BOX) -> DataFrame:
    """Scene ids whose ``_shape`` intersects or touches an axis-aligned box.

    Edges are exploded into rows so each test is flat column arithmetic: a
    vertex inside the box, a box corner inside a part (even-odd crossings),
    or a polygon edge meeting a box edge.
    """
    min_x, min_y, max_x, max_y = box
    edges = (shaped.select("scene_id", F.posexplode("_shape").alias("pi", "part"))
             .select("scene_id", "pi", F.explode("part").alias("ring"))
             .select("scene_id", "pi", F.explode(geometry.ring_edges(F.col("ring"))).alias("e"))
             .select("scene_id", "pi", "e.*"))
    return (edges.groupBy("scene_id", "pi").agg(*geometry.box_edge_aggregates(box))
            .where(geometry.box_touch_condition())
            .select("scene_id").distinct())


def search_scenes(scenes: DataFrame, searches=DEFAULT_SEARCHES, box=STUDY_BOX,
                  start=SEARCH_START, end_exclusive=SEARCH_END_EXCLUSIVE) -> DataFrame:
    """Scenes matching each search, tagged with the search name.

    Footprints must intersect or touch the box; ``acquired_at`` lies in
    ``[start, end_exclusive)``; cloud cover is strictly below the limit (a
    null never matches); text comparisons are exact.
    """
    # constants of the column's own type, so that the filter reaches the Parquet scan
    first, end = (F.timestamp_micros(F.lit(epoch_micros(t))) for t in (start, end_exclusive))
    conds = []
    for s in searches:
        cond = (F.col("collection") == s.collection) & (F.col("cloud_cover") < F.lit(s.max_cloud))
        if s.platforms is not None:
            cond = cond & F.col("platform").isin(list(s.platforms))
        conds.append((s.name, cond))
    any_search = F.lit(False)
    for _, cond in conds:
        any_search = any_search | cond
    # Flat filters first, so only candidate scenes have their footprints parsed.
    candidates = scenes.where((F.col("acquired_at") >= first) & (F.col("acquired_at") < end)
                              & any_search)
    touching = footprints_touching_box(footprint_polygons(candidates), box)
    touched = candidates.join(touching, "scene_id", "left_semi")
    names = [F.when(cond, F.lit(name)) for name, cond in conds]
    return (touched
            .withColumn("search", F.explode(F.array_compact(F.array(*names)))))


def scene_search(scenes: DataFrame) -> DataFrame:
    """Matching scenes in the published column layout."""
    return search_scenes(scenes).select(
        "search", "scene_id", "item_id", "collection", "platform", "acquired_at", "cloud_cover")


def count_scenes(scenes: DataFrame, searches=DEFAULT_SEARCHES) -> DataFrame:
    """Number of matching scenes per search, 0 for a search with no match."""
    spark = scenes.sparkSession
    names = spark.createDataFrame([(s.name,) for s in searches], "search string")
    counts = search_scenes(scenes, searches).groupBy("search").agg(F.count("*").alias("n_scenes"))
    return (names.join(counts, "search", "left")
            .select("search", F.coalesce("n_scenes", F.lit(0)).cast("bigint").alias("n_scenes")))


def _distance_micros(target: dt.datetime):
    return F.abs(F.unix_micros(F.col("acquired_at")) - F.lit(epoch_micros(target)))


def nearest_scene(scenes: DataFrame, target: dt.datetime = CAMPAIGN_TARGET,
                  searches=DEFAULT_SEARCHES) -> DataFrame:
    """Per search, every matching scene acquired at the winning time.

    The winning time has the smallest absolute distance from ``target``; on
    equal distance the earlier time wins.  Tiles sharing that timestamp are
    all returned.
    """
    found = search_scenes(scenes, searches).withColumn("_d", _distance_micros(target))
    best = found.groupBy("search").agg(
        F.min_by("acquired_at", F.struct("_d", "acquired_at")).alias("_win"))
    return (found.join(best, "search")
            .where(F.col("acquired_at") == F.col("_win"))
            .select("search", "scene_id", "acquired_at",
                    (F.col("_d") / F.lit(1e6)).alias("distance_s"), "grid"))


def least_cloudy_scene(scenes: DataFrame, target: dt.datetime = CAMPAIGN_TARGET,
                       searches=DEFAULT_SEARCHES) -> DataFrame:
    """Per search, the matching scene with the lowest cloud cover.

    Ties go to the smaller time distance from ``target``, then the lower id.
    """
    found = search_scenes(scenes, searches).withColumn("_d", _distance_micros(target))
    return (found.groupBy("search").agg(F.min_by(
        F.struct("scene_id", "cloud_cover", "acquired_at"),
        F.struct("cloud_cover", "_d", "scene_id")).alias("s"))
        .select("search", "s.scene_id", "s.cloud_cover", "s.acquired_at"))


@dataclass(frozen=True)
class Grid:
    """A raster grid: EPSG code, outer top-left corner, cell size, shape.

    Rows run south; the centre of ``(px_row, px_col)`` is
    ``(x0 + (px_col + 0.5)·dx, y0 − (px_row + 0.5)·dy)``.
    """
    epsg: int
    x0: float
    y0: float
    dx: float
    dy: float
    width: int
    height: int


@dataclass(frozen=True)
class ChosenScene:
    """A chosen scene: id, acquisition time in epoch microseconds, grid."""
    scene_id: int
    acquired_us: int
    grid: Grid | None


def _to_grid(row) -> Grid | None:
    if row is None:
        return None
    return Grid(row["epsg"], row["x0"], row["y0"], row["dx"], row["dy"], row["width"], row["height"])


def chosen_scene(scenes: DataFrame, search: str = "sentinel",
                 target: dt.datetime = CAMPAIGN_TARGET) -> ChosenScene | None:
    """The lowest scene id among the nearest scenes of one search.

    Only this one catalog row reaches the driver; its grid becomes literal
    constants in the pixel queries, so pixel scans prune to one scene.
    """
    rows = (nearest_scene(scenes, target).where(F.col("search") == search)
            .select("scene_id", F.unix_micros("acquired_at").alias("t_us"), "grid")
            .orderBy("scene_id").limit(1).collect())
    if not rows:
        return None
    r = rows[0]
    return ChosenScene(int(r["scene_id"]), int(r["t_us"]), _to_grid(r["grid"]))


def gridded_scenes(scenes: DataFrame, search: str) -> DataFrame:
    """``scene_id, acquired_at, grid`` of the matching scenes that have a grid."""
    found = search_scenes(scenes).where((F.col("search") == search) & F.col("grid").isNotNull())
    return found.select("scene_id", "acquired_at", "grid")
