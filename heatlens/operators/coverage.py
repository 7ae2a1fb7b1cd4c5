"""Exact shares of raster cells that polygons cover.

Each polygon edge is cut where it crosses the grid's lines.  A piece tells how
much of its own cell lies to its left, and that all cells further left in its
row lie to its left.  Summed over a closed ring, with edges going up counted
against edges going down, this leaves the area inside.  So the work grows with
the length of the outlines, not with vertices times cells, and a polygon never
meets a cell that it doesn't touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatlens.functions.geometry import ring_edges, ring_signed_area2
from heatlens.operators.catalog import Grid

#: Smaller shares of a cell than this are rounding, left where an outline runs along a cell's border.
LEAST_SHARE = 1e-9


def _outline_pieces(shapes: DataFrame, key: str, polygons: str, grid: Grid) -> DataFrame:
    """Outlines cut into pieces within one row: ends ``left, right`` in columns, and signed ``height`` in rows."""
    rings = shapes.select(key, F.explode(polygons).alias("part")).select(key, F.posexplode("part").alias("place", "ring"))
    adds = F.when(F.col("place") == 0, 1.0).otherwise(-1.0) * F.signum(ring_signed_area2(F.col("ring")))
    # in a step of its own, or every edge would measure its whole ring again
    edges = rings.withColumn("adds", adds).select(key, "adds", F.explode(ring_edges(F.col("ring"))).alias("e")).select(
        key, "adds", *(((F.col(f"e.{end}x") - grid.x0) / grid.dx).alias(f"{end}_col") for end in "ab"),
        *(((grid.y0 - F.col(f"e.{end}y")) / grid.dy).alias(f"{end}_row") for end in "ab"))
    top, bottom = F.least("a_row", "b_row"), F.greatest("a_row", "b_row")
    rows = edges.where("a_row != b_row").withColumn("px_row", F.explode(F.sequence(F.floor(top).cast("int"), F.floor(bottom).cast("int"))))
    start, end = F.greatest(top, F.col("px_row")), F.least(bottom, F.col("px_row") + 1)

    def column_at(row: F.Column) -> F.Column:
        """Where the edge crosses a row; kept between its ends, as nearly level edges magnify rounding."""
        along = F.col("a_col") + (row - F.col("a_row")) / (F.col("b_row") - F.col("a_row")) * (F.col("b_col") - F.col("a_col"))
        return F.greatest(F.least(along, F.greatest("a_col", "b_col")), F.least("a_col", "b_col"))

    ends = rows.select(key, "px_row", (F.col("adds") * F.signum(F.col("a_row") - F.col("b_row")) * (end - start)).alias("height"),
                       column_at(start).alias("one"), column_at(end).alias("other"))
    return ends.select(key, "px_row", "height", F.least("one", "other").alias("left"), F.greatest("one", "other").alias("right"))


def cell_shares(shapes: DataFrame, key: str, polygons: str, grid: Grid) -> DataFrame:
    """``key, px_row, px_col, share``: the part of each cell, 0 to 1, that a polygon covers.

    Shells add, holes subtract and parts add, whichever way their rings wind, so
    overlapping parts can exceed 1.  Cells may lie beside the grid: the shares
    of a polygon always sum to its area in cells.  ``key`` must be unique.
    """
    pieces = _outline_pieces(shapes, key, polygons, grid).withColumn(
        "px_col", F.explode(F.sequence(F.floor("left").cast("int"), F.floor("right").cast("int"))))
    start, end = F.greatest("left", "px_col"), F.least(F.col("right"), F.col("px_col") + 1)
    height = F.col("height") * F.when(F.col("right") > F.col("left"), (end - start) / (F.col("right") - F.col("left"))).otherwise(1.0)
    crossed = pieces.groupBy(key, "px_row", "px_col").agg(
        F.sum(height * ((start + end) / 2 - F.col("px_col"))).alias("own"), F.sum(height).alias("passed"))
    from_right = Window.partitionBy(key, "px_row").orderBy(F.desc("px_col"))
    # cells between two crossed ones have no piece of their own: they are covered wholly or not at all
    swept = crossed.select(key, "px_row", "px_col", "own", "passed", F.sum("passed").over(from_right).alias("swept"),
                           F.lead("px_col").over(from_right).alias("next"))
    between = F.when(F.col("next") < F.col("px_col") - 1, F.sequence(F.col("next") + 1, F.col("px_col") - 1))
    own = F.struct("px_col", (F.col("own") + F.col("swept") - F.col("passed")).alias("share"))
    cells = F.concat(F.array(own), F.coalesce(
        F.transform(between, lambda c: F.struct(c.alias("px_col"), F.col("swept").alias("share"))), F.array().cast("array<struct<px_col:int,share:double>>")))
    return swept.select(key, "px_row", F.explode(cells).alias("cell")).select(key, "px_row", "cell.*").where(F.col("share") > LEAST_SHARE)
