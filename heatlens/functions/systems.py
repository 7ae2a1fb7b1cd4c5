"""Coordinates in any system that raster grids come in: EPSG:2263 feet and the northern UTM zones."""

from __future__ import annotations

from pyspark.sql import Column

from heatlens.functions.projection import EPSG_2263, FEET_PER_METRE, lcc_2263_x, lcc_2263_y, lon_lat_of_2263
from heatlens.functions.utm import central_meridian, lon_lat_of_utm, utm_of_lon_lat


def from_lon_lat(longitude: Column, latitude: Column, epsg: int) -> tuple[Column, Column]:
    """``x, y`` of a WGS84 point in degrees; an error for an unsupported system."""
    if epsg == EPSG_2263:
        return lcc_2263_x(longitude, latitude), lcc_2263_y(longitude, latitude)
    return utm_of_lon_lat(longitude, latitude, epsg)


def to_lon_lat(x: Column, y: Column, epsg: int) -> tuple[Column, Column]:
    """WGS84 longitude and latitude in degrees; an error for an unsupported system."""
    return lon_lat_of_2263(x, y) if epsg == EPSG_2263 else lon_lat_of_utm(x, y, epsg)


def units_per_metre(epsg: int) -> float:
    """Length of a metre in the system's unit; an error for an unsupported system."""
    if epsg == EPSG_2263:
        return FEET_PER_METRE
    central_meridian(epsg)
    return 1.0
