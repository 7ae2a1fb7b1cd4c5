"""Column functions: projection, text parsing, geometry, indices, WKB points."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from heatlens.functions import geometry as G
from heatlens.functions import parsing, projection, spectral
from heatlens.sources.sinks import decode_wkb_point, wkb_point


def test_projection_origin_and_column_form(spark):
    # The projection origin (central meridian, latitude of origin) maps to
    # the false easting and northing.
    x, y = projection.lcc_2263_xy(-74.0, 40.0 + 10.0 / 60.0)
    assert x == pytest.approx(984250.0, abs=1e-6)
    assert y == pytest.approx(0.0, abs=1e-6)
    pts = [(-73.97, 40.81), (-73.9, 40.76), (None, 40.8)]
    df = spark.createDataFrame(pts, "longitude double, latitude double")
    got = projection.with_projected(df).collect()
    for (lon, lat), r in zip(pts, got):
        if lon is None:
            assert r["x_ft"] is None and r["y_ft"] is None
            continue
        ex, ey = projection.lcc_2263_xy(lon, lat)
        assert r["x_ft"] == pytest.approx(ex, abs=1e-6)
        assert r["y_ft"] == pytest.approx(ey, abs=1e-6)


def test_parse_day_first(spark):
    cases = [
        ("24-07-2021 15:01", dt.datetime(2021, 7, 24, 15, 1)),
        ("4-7-2021 9:05", dt.datetime(2021, 7, 4, 9, 5)),
        ("31-02-2021 10:00", None),
        ("24-07-2021 25:00", None),
        (" 24-07-2021 15:01", None),
        ("2021-07-24 15:01", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parsing.parse_day_first("t")).collect()]
    assert got == [e for _, e in cases]


def test_parse_station_time(spark):
    cases = [
        ("2021-07-24 06:00:00 EDT", dt.datetime(2021, 7, 24, 6, 0)),
        ("2021-07-24 15:05:00", dt.datetime(2021, 7, 24, 15, 5)),
        ("7/24/2021 12:00 AM", dt.datetime(2021, 7, 24, 0, 0)),
        ("7/24/2021 12:30 PM", dt.datetime(2021, 7, 24, 12, 30)),
        ("7/24/2021 1:15 PM", dt.datetime(2021, 7, 24, 13, 15)),
        ("  2021-07-24 15:05:00  ", dt.datetime(2021, 7, 24, 15, 5)),
        ("7/24/2021 13:15 PM", None),
        ("not a time", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parsing.parse_station_time("t")).collect()]
    assert got == [e for _, e in cases]


def test_parse_decimal(spark):
    cases = [("12.5", 12.5), (" -3 ", -3.0), (".5", 0.5), ("1e3", 1000.0), ("abc", None),
             ("", None), ("1.2.3", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parsing.parse_decimal("t")).collect()]
    assert got == [e for _, e in cases]


def _shoelace(ring):
    return sum(ring[i][0] * ring[i + 1][1] - ring[i + 1][0] * ring[i][1]
               for i in range(len(ring) - 1)) / 2.0


def test_polygon_measures(spark):
    shell = [[0, 0], [0, 10], [10, 10], [10, 0], [0, 0]]          # clockwise
    hole = [[2, 2], [4, 2], [4, 4], [2, 4], [2, 2]]
    other = [[20, 20], [23, 20], [23, 24], [20, 20]]                # counter-clockwise
    rows = [
        (1, json.dumps({"type": "Polygon", "coordinates": [shell, hole]})),
        (2, json.dumps({"type": "MultiPolygon", "coordinates": [[shell], [other]]})),
        (3, json.dumps({"type": "Point", "coordinates": [1, 2]})),
        (4, "{broken"),
    ]
    df = spark.createDataFrame(rows, "id int, g string").withColumn(
        "p", G.parse_geojson_polygons("g"))
    got = {r["id"]: r for r in df.select(
        "id", G.polygon_area("p").alias("area"), G.count_parts("p").alias("parts"),
        G.count_rings("p").alias("rings"), G.count_vertices("p").alias("verts"),
        G.rings_valid("p").alias("valid"), G.shell_clockwise("p").alias("cw"),
        G.polygon_centroid("p").alias("c")).collect()}
    assert got[1]["area"] == pytest.approx(100 - 4)
    assert (got[1]["parts"], got[1]["rings"], got[1]["verts"]) == (1, 2, 10)
    assert got[1]["valid"] and got[1]["cw"]
    assert got[2]["area"] == pytest.approx(100 + abs(_shoelace(other)))
    assert (got[2]["parts"], got[2]["rings"], got[2]["verts"]) == (2, 2, 9)
    # centroid of the square with a hole, by moments
    cx = (100 * 5 - 4 * 3) / 96
    assert got[1]["c"]["x"] == pytest.approx(cx)
    assert got[1]["c"]["y"] == pytest.approx(cx)
    assert got[3]["area"] is None and got[4]["area"] is None


def test_spectral_indices(spark):
    df = spark.createDataFrame([(3000, 1000), (0, 0), (None, 5)], "nir int, red int")
    got = [r[0] for r in df.select(spectral.ndvi("nir", "red")).collect()]
    assert got[0] == pytest.approx(0.5)
    assert got[1] is None or math.isnan(got[1])
    assert got[2] is None


def test_wkb_point_round_trip(spark):
    pts = [(1.5, -2.25), (984250.0, 216000.125), (None, 1.0)]
    df = spark.createDataFrame(pts, "x double, y double").repartition(2)
    got = df.select("x", "y", wkb_point("x", "y").alias("g")).collect()
    for r in got:
        if r["x"] is None:
            assert r["g"] is None
        else:
            assert decode_wkb_point(bytes(r["g"])) == (r["x"], r["y"])
    assert df.where(F.col("x").isNull()).count() == 1
