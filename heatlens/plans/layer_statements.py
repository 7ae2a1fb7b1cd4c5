"""DuckDB statements of the raster layers and point features, one set-based description per job.

They compare every point with every scene, pixel or reading, so they suit
small tables only.
"""

from __future__ import annotations

from heatlens.plans.readings import LOCATED_READINGS_SQL, PROJECTED_SITES_SQL, clamped_pixel_sql
from heatlens.plans.scenes import SCENE_SEARCH_SQL
from heatlens.sources.tables import SENTINEL_BANDS

_FEET = "(3937e0 / 1200)"
_NDVI = "(p.b08 - p.b04)::DOUBLE / nullif((p.b08 + p.b04)::DOUBLE, 0)"
_LST = "CASE WHEN p.lwir11 <> 0 THEN p.lwir11 * 0.00341802e0 + 149.0 - 273.15 END"
_USABLE = "p.b02 < 3000 AND p.b08 + p.b04 > 0"
_X = "n.grid.x0 + (p.px_col + 0.5) * n.grid.dx"
_Y = "n.grid.y0 - (p.px_row + 0.5) * n.grid.dy"
_BANDS = ", ".join(f"p.{b}" for b in SENTINEL_BANDS)
_FILL = " AND ".join(f"p.{b} = 0" for b in SENTINEL_BANDS)
_ROW, _COL = clamped_pixel_sql("r.x_ft", "r.y_ft", "c.grid")


def _pixels(search: str, scenes: str = "nearest_scene") -> str:
    return f"{search}_pixels p JOIN {scenes} n ON n.scene_id = p.scene_id AND n.search = '{search}'"


def _cells(x0: str, y0: str, step: str, width: str, height: str, source: str = "") -> str:
    """Every cell of a target grid with its centre."""
    return f"""cells AS (
  SELECT i // {width} AS px_row, i % {width} AS px_col,
         {x0} + (i % {width} + 0.5) * {step} AS x, {y0} - (i // {width} + 0.5) * {step} AS y
  FROM (SELECT {source and "c.grid, "}unnest(range({width} * {height})) AS i {source}) c)"""


def _chosen_cells(search: str) -> str:
    return _cells("c.grid.x0", "c.grid.y0", "c.grid.dx", "c.grid.width", "c.grid.height", f"FROM chosen_{search} c")


def _offers(search: str, value: str, condition: str) -> str:
    """The pixel of each matching scene that a target cell's centre falls in."""
    return f"""offers AS (
  SELECT t.px_row, t.px_col, s.scene_id, s.acquired_at, {value} AS v
  FROM cells t JOIN scene_search s ON s.search = '{search}' AND s.grid IS NOT NULL
  JOIN {search}_pixels p ON p.scene_id = s.scene_id AND p.px_col = floor((t.x - s.grid.x0) / s.grid.dx)
    AND p.px_row = floor((s.grid.y0 - t.y) / s.grid.dy)
  WHERE {condition})"""


PREPARE_NDVI_SQL = f"""{SCENE_SEARCH_SQL}
SELECT p.scene_id, p.px_row, p.px_col, {_X} AS x, {_Y} AS y, n.acquired_at, {_NDVI} AS ndvi FROM {_pixels("sentinel")}"""

PREPARE_LST_SQL = f"""{SCENE_SEARCH_SQL}
SELECT p.scene_id, p.px_row, p.px_col, {_X} AS x, {_Y} AS y, {_LST} AS lst FROM {_pixels("landsat")}"""

SPECTRAL_INDICES_SQL = f"""{SCENE_SEARCH_SQL}
SELECT p.scene_id, p.px_row, p.px_col, {_NDVI} AS ndvi, (b11 - b08)::DOUBLE / nullif((b11 + b08)::DOUBLE, 0) AS ndbi,
       (b03 - b08)::DOUBLE / nullif((b03 + b08)::DOUBLE, 0) AS ndwi, {_NDVI} < 0.3e0 AS low_vegetation
FROM {_pixels("sentinel")}"""

LANDSAT_REFLECTANCE_LAYER_SQL = f"""{SCENE_SEARCH_SQL}
SELECT p.scene_id, p.px_row, p.px_col, {", ".join(f"nullif({b}, 0) * 0.0000275e0 - 0.2 AS {b}" for b in ("red", "green", "blue", "nir08"))}
FROM {_pixels("landsat")}"""

RASTER_OVERVIEW_SQL = f"""{SCENE_SEARCH_SQL}
SELECT p.px_row // 16 AS block_row, p.px_col // 16 AS block_col, count(*) AS n_cells, count(*) FILTER ({_FILL}) AS n_fill,
       avg(b01) AS mean_b01, avg(b04) AS mean_b04, avg(b06) AS mean_b06, avg(b08) AS mean_b08
FROM sentinel_pixels p JOIN chosen_sentinel c ON c.scene_id = p.scene_id GROUP BY 1, 2"""

SCENE_BAND_STATISTICS_SQL = f"""
SELECT scene_id, band, count(*) AS n_cells, count(*) FILTER (v = 0) AS n_fill, count(*) FILTER (v = 65535) AS n_saturated,
       min(v) FILTER (v BETWEEN 1 AND 65534) AS min_valid, max(v) FILTER (v BETWEEN 1 AND 65534) AS max_valid,
       avg(v) FILTER (v BETWEEN 1 AND 65534) AS mean_valid
FROM (UNPIVOT (SELECT scene_id, {_BANDS} FROM sentinel_pixels p) ON {", ".join(SENTINEL_BANDS)} INTO NAME band VALUE v)
GROUP BY ALL"""

MEDIAN_MOSAIC_SQL = f"""{SCENE_SEARCH_SQL}, {_chosen_cells("sentinel")}, {_offers("sentinel", _NDVI, "TRUE")}
SELECT t.px_row, t.px_col, count(o.v) AS n_scenes, median(o.v) AS ndvi_median
FROM cells t LEFT JOIN offers o ON o.px_row = t.px_row AND o.px_col = t.px_col GROUP BY ALL"""

NDVI_SEASONAL_CHANGE_SQL = f"""{SCENE_SEARCH_SQL}, {_chosen_cells("sentinel")}, {_offers("sentinel", _NDVI, _USABLE)},
dated AS (
  SELECT px_row, px_col, acquired_at, arg_min(v, scene_id) AS v FROM offers GROUP BY ALL
), ends AS (
  SELECT px_row, px_col, min(acquired_at) AS first_at, arg_min(v, acquired_at) AS first_ndvi,
         max(acquired_at) AS last_at, arg_max(v, acquired_at) AS last_ndvi FROM dated GROUP BY ALL
)
SELECT t.px_row, t.px_col, first_at, first_ndvi, last_at, last_ndvi,
       CASE WHEN first_at <> last_at THEN last_ndvi - first_ndvi END AS ndvi_change
FROM cells t LEFT JOIN ends e ON e.px_row = t.px_row AND e.px_col = t.px_col"""

REGRID_RASTER_SQL = f"""{SCENE_SEARCH_SQL}, {_cells("981470", "259920", f"(30 * {_FEET})", "422", "482")}
SELECT t.px_row, t.px_col, nullif(p.b04, 0) AS b04, nullif(p.b08, 0) AS b08
FROM cells t LEFT JOIN chosen_sentinel c ON TRUE
LEFT JOIN sentinel_pixels p ON p.scene_id = c.scene_id AND p.px_col = floor((t.x - c.grid.x0) / c.grid.dx)
  AND p.px_row = floor((c.grid.y0 - t.y) / c.grid.dy)"""

CLOUD_GAP_FILL_SQL = f"""{SCENE_SEARCH_SQL}, own AS (
  SELECT p.*, {_NDVI} AS ndvi, {_USABLE} AS clear, c.grid, s.acquired_at
  FROM sentinel_pixels p JOIN chosen_sentinel c ON c.scene_id = p.scene_id JOIN scenes s ON s.scene_id = c.scene_id
), found AS (
  SELECT o.px_row, o.px_col, {_NDVI} AS ndvi, s.scene_id, row_number() OVER (PARTITION BY o.px_row, o.px_col
         ORDER BY abs(epoch_us(s.acquired_at) - epoch_us(o.acquired_at)), s.acquired_at, s.scene_id) AS place
  FROM own o JOIN scenes s ON s.collection = 'sentinel-2-l2a' AND s.scene_id <> o.scene_id
  JOIN sentinel_pixels p ON p.scene_id = s.scene_id
    AND p.px_col = floor((o.grid.x0 + (o.px_col + 0.5) * o.grid.dx - s.grid.x0) / s.grid.dx)
    AND p.px_row = floor((s.grid.y0 - (o.grid.y0 - (o.px_row + 0.5) * o.grid.dy)) / s.grid.dy)
  WHERE NOT o.clear AND {_USABLE}
)
SELECT o.px_row, o.px_col, CASE WHEN o.clear THEN o.ndvi ELSE f.ndvi END AS ndvi,
       CASE WHEN o.clear THEN o.scene_id ELSE f.scene_id END AS source_scene_id
FROM own o LEFT JOIN found f ON f.px_row = o.px_row AND f.px_col = o.px_col AND f.place = 1"""

SAMPLE_BANDS_AT_POINTS_SQL = f"""{SCENE_SEARCH_SQL}, {LOCATED_READINGS_SQL}, {PROJECTED_SITES_SQL}, points AS (
  SELECT 'reading' AS source, reading_id AS point_id, x_ft, y_ft FROM located_readings
  UNION ALL SELECT 'site', site_id, x_ft, y_ft FROM projected_sites
)
SELECT r.source, r.point_id, {_ROW} AS px_row, {_COL} AS px_col, {_BANDS}
FROM points r LEFT JOIN chosen_sentinel c ON TRUE
LEFT JOIN sentinel_pixels p ON p.scene_id = c.scene_id AND p.px_row = {_ROW} AND p.px_col = {_COL}"""

SAMPLE_LST_AT_POINTS_SQL = f"""{SCENE_SEARCH_SQL}, {LOCATED_READINGS_SQL}
SELECT r.reading_id, {_LST} AS lst FROM located_readings r LEFT JOIN chosen_landsat c ON TRUE
LEFT JOIN landsat_pixels p ON p.scene_id = c.scene_id AND p.px_row = {_ROW} AND p.px_col = {_COL}"""


def _correlation(search: str, value: str) -> str:
    return f"""{SCENE_SEARCH_SQL}, {LOCATED_READINGS_SQL}, pairs AS (
  SELECT c.scene_id, {value} AS v, r.uhi_index AS u
  FROM scene_search c CROSS JOIN located_readings r
  JOIN {search}_pixels p ON p.scene_id = c.scene_id AND p.px_row = {_ROW} AND p.px_col = {_COL}
  WHERE c.search = '{search}' AND r.uhi_index IS NOT NULL
)
SELECT c.scene_id, c.acquired_at, count(v) AS n_pairs,
       CASE WHEN count(DISTINCT v) > 1 AND count(DISTINCT u) FILTER (v IS NOT NULL) > 1 THEN corr(v, u) END AS corr
FROM scene_search c LEFT JOIN pairs q ON q.scene_id = c.scene_id WHERE c.search = '{search}' GROUP BY ALL"""


NDVI_UHI_CORRELATION_SQL = _correlation("sentinel", _NDVI)
LST_UHI_CORRELATION_SQL = _correlation("landsat", _LST)

FOCAL_BUFFER_MEANS_SQL = f"""{SCENE_SEARCH_SQL}, {LOCATED_READINGS_SQL}, centres AS (
  SELECT p.*, {_NDVI} AS ndvi, {_X} AS x, {_Y} AS y
  FROM sentinel_pixels p JOIN chosen_sentinel n ON n.scene_id = p.scene_id WHERE NOT ({_FILL})
)
SELECT r.reading_id, m.radius_m, count(p.b01) AS n_pixels, avg(p.b01) AS mean_b01, avg(p.b04) AS mean_b04,
       avg(p.b06) AS mean_b06, avg(p.b08) AS mean_b08, avg(p.ndvi) AS mean_ndvi
FROM located_readings r CROSS JOIN (VALUES (50), (100), (150)) m(radius_m)
LEFT JOIN centres p ON sqrt(pow(p.x - r.x_ft, 2) + pow(p.y - r.y_ft, 2)) <= m.radius_m * {_FEET}
GROUP BY ALL"""

DISTANCE_TO_WATER_SQL = f"""{SCENE_SEARCH_SQL}, {LOCATED_READINGS_SQL}, water AS (
  SELECT {_X} AS x, {_Y} AS y FROM sentinel_pixels p JOIN chosen_sentinel n ON n.scene_id = p.scene_id WHERE p.b03 > p.b08
), nearest AS (
  SELECT r.reading_id, min(sqrt(pow(w.x - r.x_ft, 2) + pow(w.y - r.y_ft, 2))) / {_FEET} AS metres
  FROM located_readings r LEFT JOIN water w ON TRUE GROUP BY ALL
)
SELECT reading_id, CASE WHEN metres <= 1000 THEN metres END AS water_distance_m FROM nearest"""

KNN_UHI_AT_SITES_SQL = f"""WITH {LOCATED_READINGS_SQL}, {PROJECTED_SITES_SQL}, ranked AS (
  SELECT s.site_id, r.uhi_index, sqrt(pow(s.x_ft - r.x_ft, 2) + pow(s.y_ft - r.y_ft, 2)) AS feet,
         row_number() OVER (PARTITION BY s.site_id ORDER BY feet, r.reading_id) AS place
  FROM projected_sites s LEFT JOIN located_readings r ON r.uhi_index IS NOT NULL
)
SELECT site_id, avg(uhi_index) AS uhi_knn, min(feet) / {_FEET} AS nearest_m, max(feet) / {_FEET} AS farthest_m
FROM ranked WHERE place <= 10 GROUP BY ALL"""
