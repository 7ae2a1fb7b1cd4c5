"""Jobs end to end on small tables, against plain Python and NumPy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatlens.functions.geometry import parse_geojson_polygons
from heatlens.functions.parsing import parse_day_first, parse_station_time
from heatlens.functions.projection import lcc_2263_xy, lon_lat_of_2263
from heatlens.operators import model as ml
from heatlens.operators import quantiles
from heatlens.plans import rasters, weather
from heatlens.streaming import keyed, weather as weather_stream

FEATURES = ["b01", "b06", "ndvi"]


def test_a_final_line_break_makes_a_time_unreadable(spark):
    rows = spark.createDataFrame([("24-07-2021 15:53", "2021-07-24 15:53:00"), ("24-07-2021 15:53\n", "x\n")], "a string, b string")
    got = [r[0] for r in rows.select(parse_day_first("a")).collect()]
    assert got == [dt.datetime(2021, 7, 24, 15, 53), None]
    assert [r[0] is None for r in rows.select(parse_station_time("b")).collect()] == [False, True]


def test_a_polygon_without_coordinates_is_no_polygon(spark):
    rows = spark.createDataFrame([('{"type":"Polygon"}',), ('{"type":"Polygon","coordinates":[[[0,0],[1,0],[0,1],[0,0]]]}',)], "g string")
    assert [r[0] is None for r in rows.select(parse_geojson_polygons("g")).collect()] == [True, False]


def test_projection_and_its_inverse_agree(spark):
    points = [(-74.01, 40.75), (-73.86, 40.88), (-73.5, 41.2), (-74.0, 40.0 + 1 / 6)]
    rows = spark.createDataFrame([(*p, *lcc_2263_xy(*p)) for p in points], "lon double, lat double, x double, y double")
    for r in rows.select("lon", "lat", *lon_lat_of_2263(F.col("x"), F.col("y"))).collect():
        assert r[2] == pytest.approx(r[0], abs=1e-10) and r[3] == pytest.approx(r[1], abs=1e-10)


def test_projection_of_the_published_origin():
    """False easting 984250 ft lies at 74°W, 40°10'N by the definition of EPSG:2263."""
    assert lcc_2263_xy(-74.0, 40.0 + 10.0 / 60.0) == pytest.approx((984250.0, 0.0), abs=1e-3)


def test_hours_are_wall_clock_times(spark, tiny):
    """Also in a zone whose clock skips the hour."""
    assert dict(weather.weather_hourly_summary(spark, tiny).dtypes)["hour_start"] == "timestamp_ntz"
    typed = spark.createDataFrame([("s", dt.datetime(2021, 3, 14, 2, 30), 1.0, 1.0, 1.0, 1.0, 1.0)], "location string, "
                                  "observed_at timestamp_ntz, air_temp_c double, rel_humidity_pct double, wind_speed_ms double, "
                                  "wind_dir_deg double, solar_flux_wm2 double")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert weather.hourly_summary(typed).first()["hour_start"] == dt.datetime(2021, 3, 14, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_an_unfinished_batch_waits_for_its_rerun(spark, tmp_path):
    """The folder without a completion marker stands for a merge that was stopped half-way."""
    row = ("s", dt.datetime(2021, 7, 24, 15), 1, 20.0, None, None, None, None)
    batch = spark.createDataFrame([row], keyed.typed_schema())
    keyed.merge_weather_batch(batch, str(tmp_path), "a")
    (tmp_path / "batches" / "batch=b" / "_temporary").mkdir(parents=True)
    assert keyed.weather_table(spark, str(tmp_path)).count() == 1
    keyed.compact_weather_table(spark, str(tmp_path))
    later = spark.createDataFrame([(*row[:2], 2, 21.0, *row[4:])], keyed.typed_schema())
    keyed.merge_weather_batch(later, str(tmp_path), "b")
    assert [r.air_temp_c for r in keyed.weather_table(spark, str(tmp_path)).collect()] == [21.0]


def test_late_rows_are_counted_one_by_one(spark, tmp_path):
    hour = dt.datetime(2021, 7, 24, 15)
    for batch, n in ((0, 5), (1, 8), (2, 9)):
        spark.createDataFrame([("s", hour, n, batch)], "location string, hour_start timestamp_ntz, n_obs long, batch_id long").write.parquet(
            f"{tmp_path}/updates/part{batch}")
    spark.conf.set("spark.sql.sources.ignoreMissingFiles", "false")
    merged = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/updates")
    merged.write.parquet(f"{tmp_path}/all/updates")
    assert {r.batch_id: r.n_late_rows for r in weather_stream.late_rows(spark, f"{tmp_path}/all").collect()} == {0: 0, 1: 3, 2: 1}


def test_quantiles_by_narrowing_brackets(spark, monkeypatch):
    """With small limits every target needs several rounds; a third of the values are equal."""
    monkeypatch.setattr(quantiles, "SORT_LIMIT", 5)
    draw = np.random.default_rng(1)
    values = np.concatenate([draw.normal(size=4000), np.full(2000, 0.25)])
    rows = spark.createDataFrame([("a", float(v)) for v in values], "name string, v double")
    got = {r.q: r.quantile for r in quantiles.exact_quantiles(rows, ["name"], "v", [0.01, 0.5, 0.6, 0.987]).collect()}
    for q, value in got.items():
        assert value == pytest.approx(np.quantile(values, q), abs=1e-12)
    assert len(got) == 4


def test_the_forest_does_not_depend_on_partitioning(spark):
    draw = np.random.default_rng(2)
    rows = [(i, *map(float, draw.normal(size=3)), float(draw.normal())) for i in range(300)]
    table = spark.createDataFrame(rows, "reading_id long, b01 double, b06 double, ndvi double, uhi_index double")

    def predictions(given):
        fixed = ml.training_partitions(given, "reading_id")
        assert fixed.rdd.getNumPartitions() > 1
        fitted = ml.fit_forest(fixed, FEATURES, "uhi_index", trees=5)
        return [r.prediction for r in fitted.transform(table).orderBy("reading_id").collect()]

    assert predictions(table.coalesce(1)) == pytest.approx(predictions(table.repartition(7)), abs=1e-9)


def test_clipped_pixels_lie_in_the_box(spark, tiny):
    clipped = rasters.clip_raster(spark, tiny).toPandas()
    found = rasters.catalog.search_scenes(spark.read.parquet(f"{tiny}/scenes.parquet")).where("search = 'sentinel'").select("scene_id", "grid").collect()
    grids = {r.scene_id: r.grid for r in found if r.grid}
    pixels = spark.read.parquet(f"{tiny}/sentinel_pixels.parquet").toPandas()
    pixels = pixels[pixels["scene_id"].isin(grids)]
    corners = [lcc_2263_xy(lon, lat) for lon in (-74.01, -73.86) for lat in (40.75, 40.88)]
    x = np.array([grids[s].x0 + (c + 0.5) * grids[s].dx for s, c in zip(pixels["scene_id"], pixels["px_col"])])
    y = np.array([grids[s].y0 - (r + 0.5) * grids[s].dy for s, r in zip(pixels["scene_id"], pixels["px_row"])])
    surely = ((x > max(c[0] for c in corners[:2])) & (x < min(c[0] for c in corners[2:]))
              & (y > max(c[1] for c in corners[::2])) & (y < min(c[1] for c in corners[1::2])))
    assert surely.sum() <= len(clipped) <= surely.sum() * 1.1 + 20
    back = np.array([lcc_2263_xy(*p) for p in clipped[["longitude", "latitude"]].head(50).to_numpy()])
    first = clipped.head(50)
    assert np.allclose(back[:, 0], [grids[s].x0 + (c + 0.5) * grids[s].dx for s, c in zip(first["scene_id"], first["px_col"])], atol=1e-3)
