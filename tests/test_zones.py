"""Water bodies against a flood fill."""

from __future__ import annotations

import random

from heatlens.plans.zones import water_bodies


def _flood_fill(pixels):
    left, bodies = set(pixels), set()
    while left:
        body, open_pixels = set(), [left.pop()]
        while open_pixels:
            row, col = open_pixels.pop()
            body.add((row, col))
            for near in ((row + 1, col), (row - 1, col), (row, col + 1), (row, col - 1)):
                if near in left:
                    left.remove(near)
                    open_pixels.append(near)
        bodies.add((*min(body), len(body)))
    return bodies


def test_water_bodies_match_a_flood_fill(spark):
    rnd = random.Random(12)
    pixels = [(r, c) for r in range(30) for c in range(30) if rnd.random() < 0.58]
    # a spiral arm and a ring, whose parts meet only far from their first pixel
    pixels += [(40, c) for c in range(20)] + [(r, 19) for r in range(41, 60)] + [(59, c) for c in range(19)]
    pixels += [(r, c) for r in range(70, 76) for c in range(6) if r in (70, 75) or c in (0, 5)]
    got = water_bodies(spark.createDataFrame(pixels, "px_row int, px_col int")).collect()
    assert {tuple(r) for r in got} == _flood_fill(pixels)
