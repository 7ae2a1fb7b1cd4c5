"""Map projection as column expressions.

The study works in EPSG:2263 (NAD83 / New York Long Island, US survey feet),
a Lambert conformal conic projection with two standard parallels.  The
formulas are those of Snyder, *Map Projections: A Working Manual* (USGS
Professional Paper 1395, 1987), eq. 15-1 to 15-4 and 14-15.  WGS84 and NAD83
are treated as one datum.  Everything is plain column arithmetic, so it runs
inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid.
SEMI_MAJOR_M = 6378137.0
INVERSE_FLATTENING = 298.257222101
# One US survey foot is 1200/3937 metre.
METRES_PER_US_FOOT = 1200.0 / 3937.0
FEET_PER_METRE = 3937.0 / 1200.0

# EPSG:2263 parameters: standard parallels 41°02'N and 40°40'N, latitude of
# origin 40°10'N, central meridian 74°W, false easting 984250 ft.
EPSG_2263 = 2263
EPSG_4326 = 4326
LAT_1 = 41.0 + 2.0 / 60.0
LAT_2 = 40.0 + 40.0 / 60.0
LAT_0 = 40.0 + 10.0 / 60.0
LON_0 = -74.0
FALSE_EASTING_FT = 984250.0
FALSE_NORTHING_FT = 0.0

_F = 1.0 / INVERSE_FLATTENING
E2 = 2 * _F - _F * _F
E = math.sqrt(E2)


def _m(phi: float) -> float:
    return math.cos(phi) / math.sqrt(1.0 - E2 * math.sin(phi) ** 2)


def _t(phi: float) -> float:
    s = math.sin(phi)
    return math.tan(math.pi / 4.0 - phi / 2.0) / ((1.0 - E * s) / (1.0 + E * s)) ** (E / 2.0)


_phi1, _phi2, _phi0 = (math.radians(v) for v in (LAT_1, LAT_2, LAT_0))
CONE_N = (math.log(_m(_phi1)) - math.log(_m(_phi2))) / (math.log(_t(_phi1)) - math.log(_t(_phi2)))
# Radius scale a·F of Snyder 15-3, expressed in US survey feet.
RADIUS_K_FT = SEMI_MAJOR_M * _m(_phi1) / (CONE_N * _t(_phi1) ** CONE_N) * FEET_PER_METRE
RHO_0_FT = RADIUS_K_FT * _t(_phi0) ** CONE_N
LON_0_RAD = math.radians(LON_0)


def lcc_2263_xy(lon_deg: float, lat_deg: float) -> tuple[float, float]:
    """Project one WGS84 point to EPSG:2263 feet in plain Python."""
    phi = math.radians(lat_deg)
    rho = RADIUS_K_FT * _t(phi) ** CONE_N
    theta = CONE_N * (math.radians(lon_deg) - LON_0_RAD)
    return (FALSE_EASTING_FT + rho * math.sin(theta),
            FALSE_NORTHING_FT + RHO_0_FT - rho * math.cos(theta))


def box_2263(west: float, south: float, east: float, north: float) -> tuple[float, float, float, float]:
    """``min_x, min_y, max_x, max_y`` in feet around a box in degrees, up to 90 degrees from the central meridian.

    Parallels bend away from the central meridian, so the lowest point of the
    southern edge is the one nearest to it.  All other extremes are corners.
    """
    lowest = min(max(LON_0, west), east), south
    xs, ys = zip(*(lcc_2263_xy(*p) for p in ((west, south), (east, south), (west, north), (east, north), lowest)))
    return min(xs), min(ys), max(xs), max(ys)


def _rho(lat: Column) -> Column:
    phi = F.radians(lat)
    s = F.sin(phi)
    t = F.tan(F.lit(math.pi / 4.0) - phi / 2.0) / F.pow((1.0 - E * s) / (1.0 + E * s), F.lit(E / 2.0))
    return F.lit(RADIUS_K_FT) * F.pow(t, F.lit(CONE_N))


def lcc_2263_x(lon: Column, lat: Column) -> Column:
    """Easting in US survey feet of a WGS84 longitude/latitude."""
    theta = F.lit(CONE_N) * (F.radians(lon) - F.lit(LON_0_RAD))
    return F.lit(FALSE_EASTING_FT) + _rho(lat) * F.sin(theta)


def lcc_2263_y(lon: Column, lat: Column) -> Column:
    """Northing in US survey feet of a WGS84 longitude/latitude."""
    theta = F.lit(CONE_N) * (F.radians(lon) - F.lit(LON_0_RAD))
    return F.lit(FALSE_NORTHING_FT + RHO_0_FT) - _rho(lat) * F.cos(theta)


# Coefficients of the series from conformal to geodetic latitude (Snyder 3-5), for sines of 2, 4, 6 and 8 times it.
LATITUDE_SERIES = (
    E2 / 2 + 5 * E2**2 / 24 + E2**3 / 12 + 13 * E2**4 / 360,
    7 * E2**2 / 48 + 29 * E2**3 / 240 + 811 * E2**4 / 11520,
    7 * E2**3 / 120 + 81 * E2**4 / 1120,
    4279 * E2**4 / 161280,
)


def lon_lat_of_2263(x: Column, y: Column) -> tuple[Column, Column]:
    """WGS84 longitude and latitude in degrees of a point in EPSG:2263 feet."""
    east, south = x - FALSE_EASTING_FT, F.lit(RHO_0_FT + FALSE_NORTHING_FT) - y
    longitude = F.degrees(F.atan2(east, south) / CONE_N) + LON_0
    t = F.pow(F.sqrt(east * east + south * south) / RADIUS_K_FT, F.lit(1.0 / CONE_N))
    conformal = F.lit(math.pi / 2) - 2 * F.atan(t)
    series = [F.sin(2 * k * conformal) * c for k, c in enumerate(LATITUDE_SERIES, 1)]
    return longitude, F.degrees(sum(series, conformal))


def project_point(lon: Column, lat: Column) -> Column:
    """``struct(x, y)`` in EPSG:2263 feet; null when either input is null."""
    x = lcc_2263_x(lon, lat)
    y = lcc_2263_y(lon, lat)
    ok = lon.isNotNull() & lat.isNotNull()
    return F.when(ok, F.struct(x.alias("x"), y.alias("y")))


def with_projected(df, lon: str = "longitude", lat: str = "latitude",
                   x: str = "x_ft", y: str = "y_ft"):
    """Add EPSG:2263 coordinates; both are null when either input is null."""
    ok = F.col(lon).isNotNull() & F.col(lat).isNotNull()
    return df.withColumns({
        x: F.when(ok, lcc_2263_x(F.col(lon), F.col(lat))),
        y: F.when(ok, lcc_2263_y(F.col(lon), F.col(lat))),
    })


def feet_to_metres(c: Column) -> Column:
    return c * F.lit(METRES_PER_US_FOOT)


def metres_to_feet(metres: float) -> float:
    return metres * FEET_PER_METRE
