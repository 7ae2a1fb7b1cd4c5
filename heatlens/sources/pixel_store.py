"""A pixel store in which a region's pixels lie together.

Pixels of a scene are sorted along the Z-order curve of square ground tiles.
Neighbouring tiles mostly follow one another on the curve, so each part of
a file covers a small piece of ground.  A box on the map becomes a few
ranges of the curve, the same ones for every scene, and Parquet skips all
parts outside them by their smallest and largest ``place``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatlens.operators import sampling

#: Side of a ground tile in feet.
TILE_FT = 1024
#: Tiles are counted from this many west and south of the system's origin, so that numbers are not negative.
TILE_BITS = 16
BEFORE_ORIGIN = 1 << (TILE_BITS - 1)
#: Most ranges that a box is turned into. More fit it more closely.
MOST_RANGES = 32


def _spread(value: Column) -> Column:
    """The bits of a number below 2**16, a zero before each."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask).cast("long"))
    return value


def place(x: Column, y: Column) -> Column:
    """Position on the curve of the tile that holds a point in EPSG:2263 feet."""
    column, row = (F.least(F.greatest(F.floor(c / TILE_FT) + BEFORE_ORIGIN, F.lit(0)), F.lit(2 * BEFORE_ORIGIN - 1)).cast("long") for c in (x, y))
    return _spread(column).bitwiseOR(F.shiftleft(_spread(row), 1))


def _position(column: int, row: int) -> int:
    return sum((column >> i & 1) << 2 * i | (row >> i & 1) << 2 * i + 1 for i in range(TILE_BITS))


def place_ranges(min_x: float, min_y: float, max_x: float, max_y: float, most: int = MOST_RANGES) -> list[tuple[int, int]]:
    """At most ``most`` ranges of the curve, ends included, that hold all tiles of a box in feet.

    The ground is quartered again and again where the box's edge runs.
    """
    west, south, east, north = (min(max(int(v // TILE_FT) + BEFORE_ORIGIN, 0), 2 * BEFORE_ORIGIN - 1) for v in (min_x, min_y, max_x, max_y))
    squares, side = [(0, 0, 1 << TILE_BITS)], 1 << TILE_BITS
    while side > 1:
        side //= 2
        finer = []
        for column, row, size in squares:
            if size == 2 * side and not (west <= column and south <= row and column + size - 1 <= east and row + size - 1 <= north):
                finer += [(c, r, side) for r in (row, row + side) for c in (column, column + side)
                          if c <= east and r <= north and c + side > west and r + side > south]
            else:
                finer.append((column, row, size))
        if len(finer) > most:
            break
        squares = finer
    ranges: list[tuple[int, int]] = []
    for first, last in sorted((_position(c, r), _position(c, r) + size * size - 1) for c, r, size in squares):
        if ranges and ranges[-1][1] + 1 == first:
            first = ranges.pop()[0]
        ranges.append((first, last))
    return ranges


def write_pixel_store(pixels: DataFrame, scenes: DataFrame, path: str) -> None:
    """Write pixels with their ``place``, in order of scene and place, to a new folder.

    ``scenes`` has ``scene_id`` and ``grid``.  Pixels of scenes without a grid have
    no place on the ground and are left out.  Large scenes are cut between tiles.
    """
    grid = F.col("grid")
    x, y = sampling.pixel_centre_x(F.col("px_col"), grid), sampling.pixel_centre_y(F.col("px_row"), grid)
    placed = pixels.join(scenes.where(grid.isNotNull()).select("scene_id", "grid"), "scene_id").withColumn("place", place(x, y))
    order = ["scene_id", "place", "px_row", "px_col"]
    placed.drop("grid").repartitionByRange(*order[:2]).sortWithinPartitions(*order).write.parquet(path)


def within_places(box: tuple[float, float, float, float]) -> Column:
    """Whether ``place`` may lie in a box ``min_x, min_y, max_x, max_y`` in feet; reaches the Parquet scan."""
    first, *others = (F.col("place").between(*r) for r in place_ranges(*box))
    for other in others:
        first = first | other
    return first
