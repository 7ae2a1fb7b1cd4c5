"""The pixel store: its curve against plain Python, and what a clip reads and returns."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from heatlens.functions.projection import box_2263, lcc_2263_xy
from heatlens.plans.rasters import clip_raster
from heatlens.sources.pixel_store import BEFORE_ORIGIN, TILE_FT, place, place_ranges, within_places, write_pixel_store
from heatlens.sources.tables import SENTINEL_BANDS


def tile_position(x: float, y: float) -> int:
    """Bits of row and column in turn, written as text."""
    column, row = (min(max(int(v // TILE_FT) + BEFORE_ORIGIN, 0), 65535) for v in (x, y))
    return int("".join(r + c for r, c in zip(f"{row:016b}", f"{column:016b}")), 2)


def test_positions_and_ranges(spark):
    rnd = random.Random(8)
    points = [(rnd.uniform(-4e7, 4e7), rnd.uniform(-4e7, 4e7)) for _ in range(200)] + [(0.0, 0.0), (-0.5, 1024.0)]
    got = spark.createDataFrame(points, "x double, y double").select("x", "y", place(F.col("x"), F.col("y")).alias("p")).collect()
    assert all(r.p == tile_position(r.x, r.y) for r in got)
    for _ in range(30):
        x, y, width, height = rnd.uniform(0, 1e6), rnd.uniform(0, 1e6), rnd.uniform(0, 60_000), rnd.uniform(0, 60_000)
        for most in (1, 8, 1000):
            ranges = place_ranges(x, y, x + width, y + height, most)
            assert len(ranges) <= most and ranges == sorted(ranges)
            inside = {tile_position(x + width * i / 70, y + height * j / 70) for i in range(71) for j in range(71)}
            assert all(any(a <= p <= b for a, b in ranges) for p in inside)
        # without a limit the ranges hold no other tile
        assert sum(b - a + 1 for a, b in ranges) == len(inside)


def test_a_box_in_feet_encloses_its_edges():
    rnd = random.Random(2)
    for west, east in ((-74.5, -73.2), (-73.9, -73.1), (-75.0, -74.2)):
        min_x, min_y, max_x, max_y = box_2263(west, 40.3, east, 41.2)
        edge = [p for t in (rnd.random() for _ in range(300)) for p in
                ((west + t * (east - west), 40.3), (west + t * (east - west), 41.2), (west, 40.3 + 0.9 * t), (east, 40.3 + 0.9 * t))]
        assert all(min_x - 1e-6 <= x <= max_x + 1e-6 and min_y - 1e-6 <= y <= max_y + 1e-6 for x, y in (lcc_2263_xy(*p) for p in edge))


def test_a_clip_reads_its_region_only(spark, data_root, tmp_path):
    data = str(data_root / "sf0.01")
    pixels, scenes = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("sentinel_pixels", "scenes"))
    write_pixel_store(pixels, scenes, str(tmp_path / "store"))
    stored = spark.read.parquet(str(tmp_path / "store"))
    assert stored.drop("place").exceptAll(pixels).isEmpty() and stored.count() == pixels.count()

    box = (-73.95, 40.80, -73.93, 40.81)
    clipped = clip_raster(spark, data, box, str(tmp_path / "store"))
    everything = clip_raster(spark, data, (-76.0, 39.0, -72.0, 43.0))
    want = everything.where(F.col("longitude").between(box[0], box[2]) & F.col("latitude").between(box[1], box[3]))
    rows = clipped.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, want.collect())) == sorted(map(tuple, clip_raster(spark, data, box).collect())) and rows
    assert clipped.columns == ["scene_id", "px_row", "px_col", "longitude", "latitude", *SENTINEL_BANDS]

    assert stored.where(within_places(box_2263(*box))).count() < stored.count() / 20
    # plans are shown with short filters otherwise
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = clip_raster(spark, data, box, str(tmp_path / "store"))._jdf.queryExecution().toString()
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line and "place" in line)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(place," in pushed and "LessThanOrEqual(px_row," in pushed
    # files are sorted, so their parts have narrow ranges that the scan can skip by
    for file in (tmp_path / "store").glob("*.parquet"):
        table = pq.read_table(file, columns=["scene_id", "place"]).to_pylist()
        assert [(r["scene_id"], r["place"]) for r in table] == sorted((r["scene_id"], r["place"]) for r in table)
