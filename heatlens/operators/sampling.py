"""Sampling a raster at points, as an equi-join on the pixel key.

A nearest-pixel lookup is rewritten as arithmetic: each point computes the
``(px_row, px_col)`` of the pixel that contains it, and a left equi-join on
``(scene_id, px_row, px_col)`` fetches the bands.  No distance search and no
Cartesian product is needed, and Catalyst picks broadcast or sort-merge
from the sides' sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatlens.functions import bitmaps
from heatlens.functions.projection import EPSG_2263, lon_lat_of_2263
from heatlens.functions.systems import from_lon_lat
from heatlens.operators.catalog import Grid

#: Largest grid whose wanted cells are sent to every task, in bytes: two thousand million cells.
MOST_BITMAP_BYTES = 1 << 28


def _g(grid, field: str) -> Column:
    if isinstance(grid, Grid):
        return F.lit(getattr(grid, field))
    if field != "x0":
        return grid[field]
    # a scene in another system would get wrong pixels without notice
    other = F.concat(F.lit("the scene's grid is in EPSG:"), grid["epsg"].cast("string"), F.lit(f", not EPSG:{EPSG_2263}"))
    return F.when(grid["epsg"] != EPSG_2263, F.raise_error(other).cast("double")).otherwise(grid[field])


def pixel_col(x: Column, grid, clamp: bool = True) -> Column:
    """Column index ``floor((x − x0)/dx)``, clamped into the grid when asked."""
    c = F.floor((x - _g(grid, "x0")) / _g(grid, "dx"))
    if clamp:
        c = F.least(F.greatest(c, F.lit(0)), _g(grid, "width") - 1)
    return c.cast("int")


def pixel_row(y: Column, grid, clamp: bool = True) -> Column:
    """Row index ``ceil((y0 − y)/dy) − 1`` (rows run south), clamped when asked.

    A point on a pixel border goes to the pixel on its north/east side, the
    tie rule of a nearest-coordinate lookup.
    """
    r = F.ceil((_g(grid, "y0") - y) / _g(grid, "dy")) - 1
    if clamp:
        r = F.least(F.greatest(r, F.lit(0)), _g(grid, "height") - 1)
    return r.cast("int")


def inside_grid(x: Column, y: Column, grid) -> Column:
    """The point falls in a cell of the grid (no clamping)."""
    c = pixel_col(x, grid, clamp=False)
    r = pixel_row(y, grid, clamp=False)
    return ((c >= 0) & (c < _g(grid, "width")) & (r >= 0) & (r < _g(grid, "height")))


def containing_col(x: Column, grid) -> Column:
    """``floor((x − x0)/dx)``: the column whose cell contains ``x``."""
    return F.floor((x - _g(grid, "x0")) / _g(grid, "dx")).cast("int")


def containing_row(y: Column, grid) -> Column:
    """``floor((y0 − y)/dy)``: the row whose cell contains ``y``."""
    return F.floor((_g(grid, "y0") - y) / _g(grid, "dy")).cast("int")


def pixel_centre_x(px_col: Column, grid) -> Column:
    return _g(grid, "x0") + (px_col + 0.5) * _g(grid, "dx")


def pixel_centre_y(px_row: Column, grid) -> Column:
    return _g(grid, "y0") - (px_row + 0.5) * _g(grid, "dy")


def sample_pixels(points: DataFrame, pixels: DataFrame, scene_id: int, grid: Grid,
                  bands: list[str], x: str = "x_ft", y: str = "y_ft",
                  clamp: bool = True) -> DataFrame:
    """Attach the bands of the pixel under each point; one row per point.

    Points keep every column; ``px_row``/``px_col`` and ``bands`` are added.
    ``x`` and ``y`` are in EPSG:2263 feet; the grid may also be in a UTM zone.
    The pixel scan is filtered to one scene with a literal, so the Parquet
    reader prunes it, and only the needed bands are read.  Pixels without a
    point are dropped where they are read.
    """
    east, north = F.col(x), F.col(y)
    if grid.epsg != EPSG_2263:
        east, north = from_lon_lat(*lon_lat_of_2263(east, north), grid.epsg)
    keyed = points.withColumns({"px_row": pixel_row(north, grid, clamp), "px_col": pixel_col(east, grid, clamp)})
    pix = pixels.where(F.col("scene_id") == F.lit(scene_id)).select("px_row", "px_col", *bands)
    return keyed.join(wanted_pixels(pix, keyed, grid), ["px_row", "px_col"], "left")


def wanted_pixels(pixels: DataFrame, points: DataFrame, grid: Grid) -> DataFrame:
    """The pixels of one scene that some point lies in, found before anything is shuffled.

    Both tables have ``px_row`` and ``px_col``.  The wanted cells are sent to every
    task as bitmaps, which take a bit per cell of the grid however many points there are.
    Points beside the grid may keep a pixel each that the join then leaves out.
    """
    cell = F.col("px_row").cast("long") * grid.width + F.col("px_col")
    wanted = points.groupBy(bitmaps.part(cell).alias("_part")).agg(bitmaps.bitmap_of(cell).alias("_wanted"))
    if grid.width * grid.height // 8 <= MOST_BITMAP_BYTES:
        wanted = F.broadcast(wanted)
    return (pixels.withColumn("_part", bitmaps.part(cell)).join(wanted, "_part")
            .where(bitmaps.holds(F.col("_wanted"), cell)).select(pixels.columns))


def empty_bands(points: DataFrame, bands: list[str], band_type: str = "int") -> DataFrame:
    """Points with null pixel keys and bands, for when no scene matched."""
    cols = {"px_row": F.lit(None).cast("int"), "px_col": F.lit(None).cast("int")}
    cols.update({b: F.lit(None).cast(band_type) for b in bands})
    return points.withColumns(cols)
