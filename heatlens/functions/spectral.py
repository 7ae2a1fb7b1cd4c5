"""Spectral indices and radiometric scaling as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landsat Collection 2 Level-2 scale factors: reflectance = raw × 0.0000275 − 0.2,
# surface temperature in kelvin = raw × 0.00341802 + 149.0.
REFLECTANCE_SCALE = 0.0000275
REFLECTANCE_OFFSET = -0.2
THERMAL_SCALE = 0.00341802
THERMAL_OFFSET_K = 149.0
KELVIN_TO_CELSIUS = 273.15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_difference(a, b) -> Column:
    """``(a − b) / (a + b)`` in double precision; null when ``a + b`` is 0.

    Bands are cast to double before subtracting, so unsigned raw values
    never wrap around.
    """
    a = _col(a).cast("double")
    b = _col(b).cast("double")
    return F.try_divide(a - b, a + b)


def ndvi(nir="b08", red="b04") -> Column:
    """Normalised difference vegetation index."""
    return normalized_difference(nir, red)


def ndbi(swir="b11", nir="b08") -> Column:
    """Normalised difference built-up index."""
    return normalized_difference(swir, nir)


def ndwi(green="b03", nir="b08") -> Column:
    """Normalised difference water index (McFeeters)."""
    return normalized_difference(green, nir)


def scale_reflectance(raw, nodata: int | None = 0) -> Column:
    """Landsat surface reflectance from a raw band; ``nodata`` becomes null."""
    raw = _col(raw)
    value = raw.cast("double") * F.lit(REFLECTANCE_SCALE) + F.lit(REFLECTANCE_OFFSET)
    return value if nodata is None else F.when(raw != F.lit(nodata), value)


def surface_temperature_c(raw, nodata: int | None = 0) -> Column:
    """Landsat land surface temperature in °C; ``nodata`` becomes null."""
    raw = _col(raw)
    value = (raw.cast("double") * F.lit(THERMAL_SCALE) + F.lit(THERMAL_OFFSET_K)
             - F.lit(KELVIN_TO_CELSIUS))
    return value if nodata is None else F.when(raw != F.lit(nodata), value)


def nonfinite_to_null(c) -> Column:
    """Turn NaN and ±infinity into null."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def all_zero(cols: list[str]) -> Column:
    """True when every listed band is 0: the fill value of decoded scenes."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) == 0)
    return cond
