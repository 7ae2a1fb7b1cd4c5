"""UTM coordinates as column expressions.

Satellite products come on grids in the UTM zone of their tile.  UTM is a
transverse Mercator projection on 60 meridians.  The series of Krueger (1912)
in the third flattening, cut after the fourth power, are exact to less than a
thousandth of a millimetre within a zone.  WGS84 and NAD83 are treated as one
datum, as in :mod:`heatlens.functions.projection`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatlens.functions.projection import E, INVERSE_FLATTENING, SEMI_MAJOR_M

#: EPSG codes of the northern zones are this number plus the zone.
NORTHERN_ZONES = 32600
SCALE = 0.9996
FALSE_EASTING_M = 500_000.0

THIRD_FLATTENING = 1 / (2 * INVERSE_FLATTENING - 1)
#: Metres on the central meridian per radian of rectifying latitude.
RADIUS_M = SCALE * SEMI_MAJOR_M / (1 + THIRD_FLATTENING) * (1 + THIRD_FLATTENING**2 / 4 + THIRD_FLATTENING**4 / 64)

# Coefficients of the powers 1, 2, ... of the third flattening, for sines of 2, 4, 6 and 8 times the angle.
TO_GRID = ((1 / 2, -2 / 3, 5 / 16, 41 / 180), (0, 13 / 48, -3 / 5, 557 / 1440), (0, 0, 61 / 240, -103 / 140), (0, 0, 0, 49561 / 161280))
FROM_GRID = ((1 / 2, -2 / 3, 37 / 96, -1 / 360), (0, 1 / 48, 1 / 15, -437 / 1440), (0, 0, 17 / 480, -37 / 840), (0, 0, 0, 4397 / 161280))
# The same from conformal to geodetic latitude, with the fifth power and 10 times the angle.
TO_LATITUDE = ((2, -2 / 3, -2, 116 / 45, 26 / 45), (0, 7 / 3, -8 / 5, -227 / 45, 2704 / 315), (0, 0, 56 / 15, -136 / 35, -1262 / 105),
               (0, 0, 0, 4279 / 630, -332 / 35), (0, 0, 0, 0, 4174 / 315))


def _amplitudes(series: tuple[tuple[float, ...], ...]) -> list[tuple[int, float]]:
    """Multiples of the angle with the size of their term."""
    return [(2 * k, sum(c * THIRD_FLATTENING**p for p, c in enumerate(powers, 1))) for k, powers in enumerate(series, 1)]


def central_meridian(epsg: int) -> float:
    """Longitude of the middle of a northern UTM zone; an error for any other system."""
    zone = epsg - NORTHERN_ZONES
    if not 1 <= zone <= 60:
        raise ValueError(f"EPSG:{epsg} is not supported: it is not one of the northern UTM zones EPSG:32601 to EPSG:32660")
    return 6.0 * zone - 183.0


def utm_of_lon_lat(longitude: Column, latitude: Column, epsg: int) -> tuple[Column, Column]:
    """Easting and northing in metres of a WGS84 point in degrees."""
    away, sine = F.radians(longitude - central_meridian(epsg)), F.sin(F.radians(latitude))
    t = F.sinh(F.atanh(sine) - E * F.atanh(E * sine))
    north, east = F.atan2(t, F.cos(away)), F.asinh(F.sin(away) / F.sqrt(t * t + F.cos(away) * F.cos(away)))
    terms = _amplitudes(TO_GRID)
    return (FALSE_EASTING_M + RADIUS_M * sum((a * F.cos(k * north) * F.sinh(k * east) for k, a in terms), east),
            RADIUS_M * sum((a * F.sin(k * north) * F.cosh(k * east) for k, a in terms), north))


def lon_lat_of_utm(easting: Column, northing: Column, epsg: int) -> tuple[Column, Column]:
    """WGS84 longitude and latitude in degrees of a point in metres."""
    east, north = (easting - FALSE_EASTING_M) / RADIUS_M, northing / RADIUS_M
    terms = _amplitudes(FROM_GRID)
    across = sum((-a * F.cos(k * north) * F.sinh(k * east) for k, a in terms), east)
    along = sum((-a * F.sin(k * north) * F.cosh(k * east) for k, a in terms), north)
    conformal = F.asin(F.sin(along) / F.cosh(across))
    latitude = sum((a * F.sin(k * conformal) for k, a in _amplitudes(TO_LATITUDE)), conformal)
    return central_meridian(epsg) + F.degrees(F.atan2(F.sinh(across), F.cos(along))), F.degrees(latitude)
