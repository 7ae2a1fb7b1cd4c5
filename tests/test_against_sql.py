"""Catalog, training, reading-profile and weather queries against their DuckDB statements.

The statements are independent, set-based descriptions of the same results;
both run over the small tables and over the copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from heatlens.plans import points, scenes, surfaces, targets, training, weather

TABLES = ["heat_readings", "score_sites", "footprints", "scenes", "sentinel_pixels",
          "landsat_pixels", "weather_stations", "weather_obs"]

CASES = [
    ("scene_search", scenes.scene_search, scenes.SCENE_SEARCH_RESULT_SQL),
    ("count_scenes", scenes.count_scenes, scenes.COUNT_SCENES_SQL),
    ("nearest_scene", scenes.nearest_scene, scenes.NEAREST_SCENE_SQL),
    ("least_cloudy_scene", scenes.least_cloudy_scene, scenes.LEAST_CLOUDY_SCENE_SQL),
    ("training_table", training.training_table, training.TRAINING_TABLE_SQL),
    ("dedup_loss_report", training.dedup_loss_report, training.DEDUP_LOSS_REPORT_SQL),
    ("uhi_histogram", targets.uhi_histogram, targets.UHI_HISTOGRAM_SQL),
    ("uhi_spatial_grid", targets.uhi_spatial_grid, targets.UHI_SPATIAL_GRID_SQL),
    ("hotspot_top_cells", targets.hotspot_top_cells, targets.HOTSPOT_TOP_CELLS_SQL),
    ("readings_time_profile", targets.readings_time_profile, targets.READINGS_TIME_PROFILE_SQL),
    ("prepare_weather", weather.prepare_weather, weather.PREPARE_WEATHER_SQL),
    ("weather_hourly_summary", weather.weather_hourly_summary, weather.WEATHER_HOURLY_SUMMARY_SQL),
    ("uhi_by_land_cover_class", surfaces.uhi_by_land_cover_class, surfaces.UHI_BY_LAND_COVER_CLASS_SQL),
    ("heat_trap_cells", surfaces.heat_trap_cells, surfaces.HEAT_TRAP_CELLS_SQL),
    ("sharpen_surface_temperature", surfaces.sharpen_surface_temperature, surfaces.SHARPEN_SURFACE_TEMPERATURE_SQL),
    ("station_heat_index_by_hour", weather.station_heat_index_by_hour, weather.STATION_HEAT_INDEX_BY_HOUR_SQL),
    ("ndvi_time_series_at_points", points.ndvi_time_series_at_points, points.NDVI_TIME_SERIES_AT_POINTS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.replace(microsecond=0)
    return v


def _duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, folder, name, query, sql):
    path = str(data_root / folder)
    df = query(spark, path)
    cols, want = _duck(path, sql)
    got = df.select(*cols).collect()
    key = lambda r: tuple((x is None, str(x)) for x in r)
    got_n = sorted((tuple(_norm(v) for v in r) for r in got), key=key)
    want_n = sorted((tuple(_norm(v) for v in r) for r in want), key=key)
    assert got_n == want_n
