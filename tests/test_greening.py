"""Green spaces and planting, against plain NumPy over the same pixels and readings."""

from __future__ import annotations

import numpy as np
import pytest

from heatlens.operators import catalog
from heatlens.plans import greening
from heatlens.plans.readings import located_readings
from heatlens.sources.tables import read_table

REACH_FT = 500 * 3937 / 1200


def brute_cooling(pixels, readings, grid) -> dict[tuple, tuple]:
    """Flood fill of the green pixels, then each reading against all of them."""
    green = pixels[(pixels["b02"] < 3000) & (pixels["b08"] + pixels["b04"] > 0) & (pixels["b03"] <= pixels["b08"])]
    green = green[(green["b08"] - green["b04"]) / (green["b08"] + green["b04"]) >= 0.3].sort_values(["px_row", "px_col"])
    left, space_of = set(zip(green["px_row"], green["px_col"])), {}
    for first in sorted(left):
        todo = [first] if first in left else []
        left.discard(first)
        while todo:
            row, col = todo.pop()
            space_of[row, col] = first
            for near in ((row - 1, col), (row + 1, col), (row, col - 1), (row, col + 1)):
                if near in left:
                    left.remove(near)
                    todo.append(near)
    places = list(zip(green["px_row"], green["px_col"]))
    x, y = grid.x0 + (green["px_col"].to_numpy() + 0.5) * grid.dx, grid.y0 - (green["px_row"].to_numpy() + 0.5) * grid.dy
    found = {first: (0, [], []) for first in space_of.values()}
    for first in space_of.values():
        found[first] = (found[first][0] + 1, *found[first][1:])
    for r in readings:
        pixel = int(np.ceil((grid.y0 - r.y_ft) / grid.dy)) - 1, int(np.floor((r.x_ft - grid.x0) / grid.dx))
        if pixel in space_of:
            found[space_of[pixel]][1].append(r.uhi_index)
            continue
        away = np.hypot(x - r.x_ft, y - r.y_ft)
        if len(away) and away.min() <= REACH_FT:
            found[space_of[places[int(np.argmin(away))]]][2].append(r.uhi_index)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_green_spaces_equal_a_flood_fill(spark, data_root, folder):
    path = str(data_root / folder)
    grid = catalog.chosen_scene(read_table(spark, path, "scenes"), "sentinel").grid
    want = brute_cooling(greening.chosen_pixels(spark, path).toPandas(), located_readings(spark, path, require_label=True).collect(), grid)
    got = {(r.first_row, r.first_col): r for r in greening.green_space_cooling(spark, path).collect()}
    assert got.keys() == want.keys() and len(got) > 1
    for first, (size, inside, near) in want.items():
        r = got[first]
        assert (r.n_pixels, r.n_inside, r.n_near) == (size, len(inside), len(near))
        assert r.uhi_inside == (pytest.approx(np.mean(inside)) if inside else None)
        assert r.uhi_near == (pytest.approx(np.mean(near)) if near else None)
        assert r.cooling == (pytest.approx(np.mean(near) - np.mean(inside), abs=1e-12) if inside and near else None)
