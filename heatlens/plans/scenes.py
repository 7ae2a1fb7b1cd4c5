"""Catalog jobs: scene search, counts, nearest and least cloudy scene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatlens.operators import catalog
from heatlens.sources.tables import read_table

# DuckDB statement of the two catalog searches, used by tests as an
# independent statement of the result.  The footprint (or the bbox when it is
# missing) must intersect or touch the study box: a vertex inside the box, a
# box corner inside the polygon (even-odd rule), or a polygon edge meeting a
# box edge.
SCENE_SEARCH_SQL = r"""
WITH shaped AS (
  SELECT s.*,
    CASE
      WHEN footprint IS NULL OR json_extract_string(footprint, '$.type') IS NULL THEN
        [[[[bbox[1], bbox[2]], [bbox[3], bbox[2]], [bbox[3], bbox[4]], [bbox[1], bbox[4]], [bbox[1], bbox[2]]]]]
      WHEN json_extract_string(footprint, '$.type') = 'Polygon' THEN
        [CAST(json_extract(footprint, '$.coordinates') AS DOUBLE[][][])]
      WHEN json_extract_string(footprint, '$.type') = 'MultiPolygon' THEN
        CAST(json_extract(footprint, '$.coordinates') AS DOUBLE[][][][])
    END AS parts
  FROM scenes s
), rings AS (
  SELECT scene_id, pi, ri, ring
  FROM (SELECT scene_id, pi, unnest(part) AS ring, generate_subscripts(part, 1) AS ri
        FROM (SELECT scene_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS pi FROM shaped))
), edges AS (
  SELECT scene_id, pi, ri,
         ring[k][1] AS ax, ring[k][2] AS ay,
         ring[CASE WHEN k = len(ring) THEN 1 ELSE k + 1 END][1] AS ex,
         ring[CASE WHEN k = len(ring) THEN 1 ELSE k + 1 END][2] AS ey
  FROM (SELECT scene_id, pi, ri, ring, generate_series AS k
        FROM rings, generate_series(1, len(ring)))
), corners(cx, cy) AS (
  VALUES (-74.01e0, 40.75e0), (-73.86e0, 40.75e0), (-73.86e0, 40.88e0), (-74.01e0, 40.88e0)
), box_edges(px, py, qx, qy) AS (
  VALUES (-74.01e0, 40.75e0, -73.86e0, 40.75e0), (-73.86e0, 40.75e0, -73.86e0, 40.88e0),
         (-73.86e0, 40.88e0, -74.01e0, 40.88e0), (-74.01e0, 40.88e0, -74.01e0, 40.75e0)
), vertex_in AS (
  SELECT DISTINCT scene_id FROM edges
  WHERE ax BETWEEN -74.01e0 AND -73.86e0 AND ay BETWEEN 40.75e0 AND 40.88e0
), corner_in AS (
  SELECT DISTINCT scene_id FROM (
    SELECT scene_id, pi, cx, cy,
           sum(CASE WHEN ((ay > cy) <> (ey > cy))
                     AND cx < (ex - ax) * (cy - ay) / (ey - ay) + ax THEN 1 ELSE 0 END) AS n
    FROM edges, corners GROUP BY scene_id, pi, cx, cy)
  WHERE n % 2 = 1
), edge_hit AS (
  SELECT DISTINCT scene_id FROM (
    SELECT scene_id,
      ((ex - ax) * (py - ay) - (ey - ay) * (px - ax)) AS o1,
      ((ex - ax) * (qy - ay) - (ey - ay) * (qx - ax)) AS o2,
      ((qx - px) * (ay - py) - (qy - py) * (ax - px)) AS o3,
      ((qx - px) * (ey - py) - (qy - py) * (ex - px)) AS o4,
      greatest(least(ax, ex), least(px, qx)) <= least(greatest(ax, ex), greatest(px, qx))
      AND greatest(least(ay, ey), least(py, qy)) <= least(greatest(ay, ey), greatest(py, qy)) AS boxes
    FROM edges, box_edges)
  WHERE o1 * o2 <= 0 AND o3 * o4 <= 0 AND boxes
), touching AS (
  SELECT scene_id FROM vertex_in UNION SELECT scene_id FROM corner_in UNION SELECT scene_id FROM edge_hit
), searched AS (
  SELECT 'sentinel' AS search, s.* FROM scenes s
  WHERE collection = 'sentinel-2-l2a' AND cloud_cover < 30
  UNION ALL
  SELECT 'landsat' AS search, s.* FROM scenes s
  WHERE collection = 'landsat-c2-l2' AND cloud_cover < 50 AND platform = 'landsat-8'
), scene_search AS (
  SELECT search, scene_id, item_id, collection, platform, acquired_at, cloud_cover, grid
  FROM searched
  WHERE scene_id IN (SELECT scene_id FROM touching)
    AND epoch_us(acquired_at) >= epoch_us(TIMESTAMPTZ '2021-06-01 00:00:00+00')
    AND epoch_us(acquired_at) < epoch_us(TIMESTAMPTZ '2021-09-02 00:00:00+00')
), scene_distance AS (
  SELECT *, abs(epoch_us(acquired_at) - epoch_us(TIMESTAMPTZ '2021-07-24 00:00:00+00')) AS d_us
  FROM scene_search
), winning_time AS (
  SELECT search, min(acquired_at) AS win FROM (
    SELECT *, min(d_us) OVER (PARTITION BY search) AS best_d FROM scene_distance)
  WHERE d_us = best_d GROUP BY search
), nearest_scene AS (
  SELECT s.search, s.scene_id, s.acquired_at, s.d_us / 1e6 AS distance_s, s.grid
  FROM scene_distance s JOIN winning_time w ON s.search = w.search AND s.acquired_at = w.win
), chosen_sentinel AS (
  SELECT scene_id, grid FROM nearest_scene WHERE search = 'sentinel' ORDER BY scene_id LIMIT 1
), chosen_landsat AS (
  SELECT scene_id, grid FROM nearest_scene WHERE search = 'landsat' ORDER BY scene_id LIMIT 1
)
"""

SCENE_SEARCH_RESULT_SQL = SCENE_SEARCH_SQL + """
SELECT search, scene_id, item_id, collection, platform, acquired_at, cloud_cover FROM scene_search
"""

COUNT_SCENES_SQL = SCENE_SEARCH_SQL + """
SELECT n.search, CAST(count(s.scene_id) AS BIGINT) AS n_scenes
FROM (VALUES ('sentinel'), ('landsat')) n(search) LEFT JOIN scene_search s ON s.search = n.search
GROUP BY n.search
"""

NEAREST_SCENE_SQL = SCENE_SEARCH_SQL + """
SELECT search, scene_id, acquired_at, distance_s FROM nearest_scene
"""

LEAST_CLOUDY_SCENE_SQL = SCENE_SEARCH_SQL + """
SELECT search, scene_id, cloud_cover, acquired_at FROM (
  SELECT *, row_number() OVER (PARTITION BY search ORDER BY cloud_cover,
         abs(epoch_us(acquired_at) - epoch_us(TIMESTAMPTZ '2021-07-24 00:00:00+00')), scene_id) AS rn
  FROM scene_search) WHERE rn = 1
"""


def scene_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog scenes matching the Sentinel-2 and Landsat searches."""
    return catalog.scene_search(read_table(spark, data_dir, "scenes"))


def count_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of scenes found by each search."""
    return catalog.count_scenes(read_table(spark, data_dir, "scenes"))


def nearest_scene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search, the scenes acquired closest to the campaign date."""
    return catalog.nearest_scene(read_table(spark, data_dir, "scenes")).drop("grid")


def least_cloudy_scene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search, the matching scene with the least cloud cover."""
    return catalog.least_cloudy_scene(read_table(spark, data_dir, "scenes"))


def layer_counts(df: DataFrame, layer: str, epsg) -> DataFrame:
    return df.groupBy(epsg.alias("epsg")).agg(F.count("*").alias("n_rows")).select(
        F.lit(layer).alias("layer"), F.col("epsg").cast("int"), F.col("n_rows").cast("bigint"))
