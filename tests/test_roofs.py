"""Roofs weighed by the pixels they cover, against clipping each outline to each cell."""

from __future__ import annotations

import numpy as np
import pytest

from heatlens.operators.catalog import Grid
from heatlens.operators.coverage import cell_shares
from heatlens.plans import roofs
from heatlens.plans.buildings import building_points

GRID = Grid(2263, 1000.0, 2000.0, 30.0, 40.0, 20, 20)
SCHEMA = "feature_id long, geometry array<array<array<struct<x double, y double>>>>"


def clipped_area(ring: list[tuple], box: tuple) -> float:
    """Area of a ring inside a box: the ring is cut along one side of the box after the other."""
    for axis, limit, above in ((0, box[0], True), (0, box[2], False), (1, box[1], True), (1, box[3], False)):
        kept = []
        for p, q in zip(ring, ring[1:] + ring[:1]):
            inside = [(v[axis] >= limit) == above or v[axis] == limit for v in (p, q)]
            if inside[0]:
                kept.append(p)
            if inside[0] != inside[1]:
                t = (limit - p[axis]) / (q[axis] - p[axis])
                kept.append((p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])))
        ring = kept
        if not ring:
            return 0.0
    x, y = np.array(ring).T
    x, y = x - x[0], y - y[0]
    return abs(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1))) / 2


def brute_shares(parts: list, grid: Grid) -> dict[tuple, float]:
    found = {}
    for row in range(-3, grid.height + 3):
        for col in range(-3, grid.width + 3):
            left, top = grid.x0 + col * grid.dx, grid.y0 - row * grid.dy
            box = (left, top - grid.dy, left + grid.dx, top)
            area = sum((1 if i == 0 else -1) * clipped_area(ring, box) for part in parts for i, ring in enumerate(part))
            if area > 1e-6:
                found[row, col] = area / (grid.dx * grid.dy)
    return found


def blob(x: float, y: float, size: float, corners: int, draw) -> list[tuple]:
    """A closed star-shaped ring."""
    angles = np.sort(draw.uniform(0, 2 * np.pi, corners))
    reach = size * draw.uniform(0.5, 1, corners)
    ring = list(zip((x + reach * np.cos(angles)).tolist(), (y + reach * np.sin(angles)).tolist()))
    return [*ring, ring[0]]


def test_shares_equal_clipped_areas(spark):
    draw = np.random.default_rng(5)
    square = [(1030.0, 1960.0), (1150.0, 1960.0), (1150.0, 1800.0), (1030.0, 1800.0), (1030.0, 1960.0)]
    shapes = [[[square]],  # exactly on cell borders
              [[square, [(1060.0, 1900.0), (1061.0, 1900.0), (1061.0, 1850.0), (1060.0, 1900.0)]]],
              [[[(1005.0, 1990.0), (1006.0, 1990.0), (1006.0, 1989.0)]]],  # inside one cell, not closed
              [[blob(1000, 2000, 70, 12, draw)]],  # partly beside the grid
              [[[(1010.0, 1700.0), (1500.0, 1700.0 + 1e-9), (1500.0, 1650.0), (1010.0, 1650.0)]]]]
    for i in range(25):
        outer = blob(1300, 1600, 250, 40, draw)
        shapes.append([[outer[::-1] if i % 2 else outer, blob(1300, 1600, 30, 9, draw)], [blob(1100, 1900, 20, 7, draw)]])
    rows = [(i, [[[{"x": x, "y": y} for x, y in ring] for ring in part] for part in parts]) for i, parts in enumerate(shapes)]
    got: dict[int, dict] = {i: {} for i in range(len(shapes))}
    for r in cell_shares(spark.createDataFrame(rows, SCHEMA), "feature_id", "geometry", GRID).collect():
        assert (r.px_row, r.px_col) not in got[r.feature_id]
        got[r.feature_id][r.px_row, r.px_col] = r.share
    for i, parts in enumerate(shapes):
        assert got[i] == pytest.approx(brute_shares(parts, GRID), abs=1e-9), i


def test_roof_means_leave_out_missing_pixels(spark):
    left, right = 1000.0, 1060.0
    ring = [{"x": x, "y": y} for x, y in ((left, 2000.0), (right, 2000.0), (right, 1980.0), (left, 1980.0), (left, 2000.0))]
    far = [{"x": v["x"] + 5000, "y": v["y"]} for v in ring]
    shapes = spark.createDataFrame([(1, [[ring]]), (2, [[far]])], SCHEMA)
    pixels = spark.createDataFrame([(0, 0, 30.0), (0, 1, None)], "px_row int, px_col int, lst double")
    found = {r.feature_id: tuple(r)[1:] for r in roofs.roof_means(shapes, pixels, GRID, "lst").collect()}
    assert found == {1: (pytest.approx(30.0), pytest.approx(0.5)), 2: (None, 0.0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_building_has_one_row(spark, data_root, folder):
    found = roofs.roof_heat_by_building(spark, str(data_root / folder)).toPandas()
    standing = building_points(spark, str(data_root / folder)).toPandas()
    assert len(found) and sorted(found["feature_id"]) == sorted(standing["feature_id"])
    for value, share in (("roof_lst", "lst_share"), ("roof_albedo", "albedo_share")):
        assert found[share].between(0, 1 + 1e-12).all() and (found[value].isna() == (found[share] == 0)).all()
    both = found.dropna(subset=["roof_lst", "roof_albedo"])
    expected = (both["roof_lst"] > both["roof_lst"].mean()) & (both["roof_albedo"] < both["roof_albedo"].mean())
    assert (both["hot_dark"].astype(bool) == expected).all() and found["hot_dark"].notna().sum() == len(both)
