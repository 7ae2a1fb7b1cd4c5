"""Connected zones: contiguous hot map cells and separate water bodies.

Touching cells (or pixels) become graph edges through an equi-join on the
neighbour's key; components come from :mod:`heatlens.operators.components`.
Vertex ids are built so that the smallest id in a zone is the zone's cell
with the lowest row (``cell_y`` / ``px_row``), then the lowest column, which
is the cell that names the zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatlens.functions.projection import METRES_PER_US_FOOT
from heatlens.operators.components import connected_components
from heatlens.plans.points import water_pixels
from heatlens.plans.targets import uhi_spatial_grid
from heatlens.sources.stored import written

HOT_MEAN_UHI = 1.0
# Cell ids: (row + 2^30) · 2^31 + (column + 2^30), ordered by row, then column.
_SHIFT = 1 << 30


def _cell_id(y, x) -> F.Column:
    return ((y.cast("long") + F.lit(_SHIFT)) * F.lit(1 << 31) + (x.cast("long") + F.lit(_SHIFT)))


def neighbour_edges(cells: DataFrame, row: str, col: str, offsets) -> DataFrame:
    """Edges between cells and their present neighbours at the given offsets."""
    offs = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc")) for dr, dc in offsets])
    probes = cells.select(_cell_id(F.col(row), F.col(col)).alias("src"),
                          F.explode(offs).alias("o"), row, col).select(
        "src", (F.col(row) + F.col("o.dr")).alias(row), (F.col(col) + F.col("o.dc")).alias(col))
    return probes.join(cells.select(row, col), [row, col]).select(
        "src", _cell_id(F.col(row), F.col(col)).alias("dst"))


def hot_zone_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones of touching (eight-neighbour) map cells with mean heat index above 1.0."""
    hot = written(uhi_spatial_grid(spark, data_dir).where(F.col("mean_uhi") > HOT_MEAN_UHI).select(
        "cell_x", "cell_y", "n"), "hot-cells")
    # Half of the eight neighbours suffice: edges are undirected.
    edges = neighbour_edges(hot, "cell_y", "cell_x", [(0, 1), (1, -1), (1, 0), (1, 1)])
    verts = hot.select(_cell_id(F.col("cell_y"), F.col("cell_x")).alias("id"), "cell_x", "cell_y", "n")
    comp = connected_components(verts.select("id"), edges)
    joined = verts.join(comp, "id")
    zones = joined.groupBy("component").agg(
        F.count("*").alias("zone_cells"), F.sum("n").alias("zone_readings"),
        F.min_by(F.struct("cell_x", "cell_y"), F.col("id")).alias("z"))
    return joined.join(zones, "component").select(
        "cell_x", "cell_y", F.col("z.cell_x").alias("zone_x"), F.col("z.cell_y").alias("zone_y"),
        F.col("zone_cells").cast("bigint"), F.col("zone_readings").cast("bigint"))


def _linked_runs(pixels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pixels ``px_row, px_col`` with the ``id`` of their run within the row, and the ``component`` of every run.

    Neighbours within a row are merged into runs first.  The graph then has one
    vertex per run, and two runs are linked where one lies below the other.
    """
    in_row = Window.partitionBy("px_row").orderBy("px_col")
    start = F.min("px_col").over(Window.partitionBy("px_row", "_run"))
    pixels = pixels.withColumn("_run", F.col("px_col") - F.dense_rank().over(in_row)).select(
        "px_row", "px_col", start.alias("first_col"), _cell_id(F.col("px_row"), start).alias("id"))
    pixels = written(pixels, "pixel-runs")
    below = pixels.select((F.col("px_row") - 1).alias("px_row"), "px_col", F.col("id").alias("dst"))
    links = pixels.select("px_row", "px_col", F.col("id").alias("src")).join(below, ["px_row", "px_col"])
    return pixels, connected_components(pixels.select("id").distinct(), links.select("src", "dst").distinct())


def pixel_bodies(pixels: DataFrame) -> DataFrame:
    """Every pixel with ``first_row, first_col`` of the edge-connected body it belongs to."""
    runs, bodies = _linked_runs(pixels)
    # a body's component is the id of its first run, which starts with its first pixel
    row, col = F.shiftright("component", 31) - _SHIFT, F.col("component") % (1 << 31) - _SHIFT
    return runs.join(bodies, "id").select("px_row", "px_col", row.cast("int").alias("first_row"), col.cast("int").alias("first_col"))


def water_bodies(water: DataFrame) -> DataFrame:
    """Edge-connected bodies of pixels ``px_row, px_col``: their first pixel and ``n_pixels``."""
    pixels, bodies = _linked_runs(water)
    runs = pixels.groupBy("id", "px_row", "first_col").agg(F.count("*").alias("n"))
    return runs.join(bodies, "id").groupBy("component").agg(
        F.min(F.struct("px_row", "first_col")).alias("first"), F.sum("n").alias("n_pixels")).select(
        F.col("first.px_row").alias("first_row"), F.col("first.first_col").alias("first_col"), "n_pixels")


def water_body_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge-connected water pixels of the chosen Sentinel-2 scene, with size and area."""
    water, scene = water_pixels(spark, data_dir)
    if water is None:
        return spark.createDataFrame([], "first_row int, first_col int, n_pixels bigint, area_m2 double")
    cell_m2 = scene.grid.dx * scene.grid.dy * METRES_PER_US_FOOT * METRES_PER_US_FOOT
    return water_bodies(water.select("px_row", "px_col")).select(
        F.col("first_row").cast("int"), F.col("first_col").cast("int"), "n_pixels",
        (F.col("n_pixels") * F.lit(cell_m2)).alias("area_m2"))
