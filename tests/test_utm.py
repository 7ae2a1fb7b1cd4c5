"""UTM coordinates against the projection's definition, worked out with complex numbers."""

from __future__ import annotations

import cmath
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatlens.functions.projection import with_projected
from heatlens.functions.utm import central_meridian, lon_lat_of_utm, utm_of_lon_lat
from heatlens.operators.catalog import Grid
from heatlens.operators.sampling import sample_pixels
from heatlens.plans.exports import native_grid_export
from heatlens.plans.rasters import with_centres

ZONE_18 = 32618
FLATTENING = 1 / 298.257222101
E2 = FLATTENING * (2 - FLATTENING)


def defined_utm(longitude: float, latitude: float) -> tuple[float, float]:
    """Length of the meridian, continued to the complex latitude that belongs to a point beside it."""
    e = math.sqrt(E2)

    def isometric(phi):
        return cmath.atanh(cmath.sin(phi)) - e * cmath.atanh(e * cmath.sin(phi))

    wanted = isometric(math.radians(latitude)) + 1j * math.radians(longitude + 75)
    phi = complex(math.radians(latitude))
    for _ in range(50):
        slope = (1 - E2) / ((1 - E2 * cmath.sin(phi) ** 2) * cmath.cos(phi))
        phi -= (isometric(phi) - wanted) / slope
    nodes, weights = np.polynomial.legendre.leggauss(60)
    along = phi * (nodes + 1) / 2
    length = 6378137.0 * (1 - E2) * (weights * (1 - E2 * np.sin(along) ** 2) ** -1.5).sum() * phi / 2
    return 500_000 + 0.9996 * length.imag, 0.9996 * length.real


def test_projection_and_inverse_are_exact(spark):
    points = [(lon, lat) for lon in (-78.0, -75.0, -74.01, -73.86, -72.0) for lat in (0.0, 12.5, 40.75, 40.88, 70.0, 83.9)]
    table = spark.createDataFrame(points, "lon double, lat double")
    placed = table.select("lon", "lat", *(c.alias(n) for c, n in zip(utm_of_lon_lat(F.col("lon"), F.col("lat"), ZONE_18), "xy")))
    back = placed.select("*", *(c.alias(n) for c, n in zip(lon_lat_of_utm(F.col("x"), F.col("y"), ZONE_18), ("lon2", "lat2"))))
    for row in back.collect():
        assert (row.x, row.y) == pytest.approx(defined_utm(row.lon, row.lat), abs=1e-6, rel=0)
        # 1e-11 degrees are about a thousandth of a millimetre
        assert (row.lon2, row.lat2) == pytest.approx((row.lon, row.lat), abs=1e-11, rel=0)


def test_other_systems_are_refused_by_name():
    assert (central_meridian(32601), central_meridian(32618), central_meridian(32660)) == (-177, -75, 177)
    for epsg in (32600, 32661, 32718, 2263, 3857):
        with pytest.raises(ValueError, match=str(epsg)):
            central_meridian(epsg)


def test_points_find_their_pixel_on_a_utm_grid(spark):
    lon, lat = -73.95, 40.8
    east, north = defined_utm(lon, lat)
    grid = Grid(ZONE_18, east - 25.0, north + 35.0, 10.0, 10.0, 8, 8)
    pixels = spark.createDataFrame([(1, r, c, 10 * r + c) for r in range(8) for c in range(8)], "scene_id long, px_row int, px_col int, v int")
    points = with_projected(spark.createDataFrame([(lon, lat)], "longitude double, latitude double"))
    assert sample_pixels(points, pixels, 1, grid, ["v"]).first().v == 32


def test_scenes_in_another_system_are_not_mixed(spark):
    scenes = spark.sql("SELECT 1L scene_id, named_struct('epsg', 32618, 'x0', 0D, 'y0', 0D, 'dx', 1D, 'dy', 1D, 'width', 1, 'height', 1) grid")
    pixels = spark.createDataFrame([(1, 0, 0)], "scene_id long, px_row int, px_col int")
    with pytest.raises(Exception, match="EPSG:32618"):
        with_centres(pixels, scenes).collect()


def test_native_export_names_an_unsupported_system(spark, tiny, tmp_path):
    layer = native_grid_export(spark, tiny, str(tmp_path / "good"))
    assert layer.columns[:3] == ["epsg", "easting", "northing"] and dict(layer.dtypes)["easting"] == "bigint"
    assert layer.select("easting", "northing").distinct().count() == layer.count() > 0
    assert layer.where("epsg != 32618 or easting % 10 != 5 or northing % 10 != 5").isEmpty()
    for name in ("scenes", "sentinel_pixels"):
        table = spark.read.parquet(f"{tiny}/{name}.parquet")
        table = table.withColumn("native_epsg", F.lit(32718)) if name == "scenes" else table
        table.write.parquet(str(tmp_path / "south" / f"{name}.parquet"))
    with pytest.raises(ValueError, match="32718"):
        native_grid_export(spark, str(tmp_path / "south"), str(tmp_path / "none"))
