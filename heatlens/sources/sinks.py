"""Sinks: point layers with WKB geometry, and template-ordered CSV."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Well-known binary header of a little-endian 2-D point: byte order 1, type 1.
_WKB_POINT_DTYPE = np.dtype([("order", "u1"), ("kind", "<u4"), ("x", "<f8"), ("y", "<f8")])


@pandas_udf(T.BinaryType())
def _wkb_points(x: pd.Series, y: pd.Series) -> pd.Series:
    """Arrow-batched WKB encoding of 2-D points; null when either is null."""
    buf = np.zeros(len(x), dtype=_WKB_POINT_DTYPE)
    buf["order"] = 1
    buf["kind"] = 1
    buf["x"] = x.to_numpy(dtype="float64", na_value=np.nan)
    buf["y"] = y.to_numpy(dtype="float64", na_value=np.nan)
    raw = buf.tobytes()
    size = _WKB_POINT_DTYPE.itemsize
    out = [raw[i * size:(i + 1) * size] for i in range(len(x))]
    missing = (x.isna() | y.isna()).to_numpy()
    return pd.Series([None if m else b for b, m in zip(out, missing)], dtype=object)


def wkb_point(x, y) -> Column:
    """WKB point geometry column from two coordinate columns."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return _wkb_points(x.cast("double"), y.cast("double"))


def write_point_layer(df: DataFrame, path: str, x: str, y: str, epsg: int,
                      partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write a point layer: the columns plus ``geometry`` (WKB) and ``epsg``.

    Any GIS reader can rebuild the points from the WKB column; ``epsg`` names
    the coordinate reference system of every row.
    """
    out = df.withColumns({"geometry": wkb_point(x, y), "epsg": F.lit(epsg).cast("int")})
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def decode_wkb_point(data: bytes) -> tuple[float, float]:
    """Coordinates of a little-endian WKB point (for checks and readers)."""
    rec = np.frombuffer(data, dtype=_WKB_POINT_DTYPE, count=1)[0]
    return float(rec["x"]), float(rec["y"])


def write_template_csv(df: DataFrame, path: str, order: str,
                       columns: dict[str, str]) -> None:
    """Write a CSV with a header, rows in ``order`` and renamed columns.

    The sort is a range-partitioned global sort, so part files concatenated
    in name order are in ``order``.
    """
    out = df.orderBy(order).select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    out.write.mode("overwrite").option("header", True).csv(path)
