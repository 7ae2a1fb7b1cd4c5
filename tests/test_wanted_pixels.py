"""Which pixels take part in sampling."""

from __future__ import annotations

import random

from heatlens.operators.catalog import Grid
from heatlens.operators.sampling import sample_pixels, wanted_pixels


def test_only_pixels_with_a_point_are_joined(spark):
    rnd = random.Random(6)
    # 120,000 cells take several bitmaps
    grid = Grid(2263, 0.0, 300.0, 1.0, 1.0, 400, 300)
    pixels = spark.range(120_000).selectExpr("1L scene_id", "CAST(id DIV 400 AS int) px_row", "CAST(id % 400 AS int) px_col", "CAST(id AS int) v").where("v % 7 > 0")
    places = [(i, rnd.uniform(-20, 420), rnd.uniform(-20, 320)) for i in range(500)] + [(900, None, 5.0), (901, 7.5, 7.5), (902, 7.5, 7.5)]
    points = spark.createDataFrame(places, "id long, x_ft double, y_ft double")
    for clamp in (True, False):
        rows = sample_pixels(points, pixels, 1, grid, ["v"], clamp=clamp).collect()
        assert sorted(r.id for r in rows) == sorted(p[0] for p in places)
        for r in rows:
            cell = None if r.px_row is None or r.px_col is None else r.px_row * 400 + r.px_col
            there = cell is not None and 0 <= r.px_row < 300 and 0 <= r.px_col < 400 and cell % 7
            assert r.v == (cell if there else None)
        kept = {p.v for p in wanted_pixels(pixels, spark.createDataFrame(rows), grid).collect()}
        sampled = {r.v for r in rows if r.v is not None}
        # a point beside the grid shares its number with a cell at the other side
        assert kept == sampled if clamp else sampled <= kept and len(kept) <= len(rows)
