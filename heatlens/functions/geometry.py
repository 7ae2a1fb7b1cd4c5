"""Polygon geometry as column expressions over nested arrays.

A polygon layer is ``array<array<array<struct<x, y>>>>``: parts, rings,
vertices, with ring 0 of each part its shell.  GeoJSON text is parsed with
``from_json`` by geometry type, so Polygon and MultiPolygon rows can mix in
one column.  Area, centroid and intersection tests are higher-order array
functions evaluated on the executors; no per-row Python is involved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatlens.functions import projection

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)
MULTIPOLYGON = T.ArrayType(POLYGON)

_HEADER = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.StringType()),
])
_POLY_COORDS = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))
_MULTI_COORDS = T.ArrayType(_POLY_COORDS)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def geojson_type(text) -> Column:
    """The ``type`` member of GeoJSON text; null when unreadable."""
    return F.from_json(_col(text), _HEADER, {"mode": "PERMISSIVE"})["type"]


def _as_points(ring: Column) -> Column:
    return F.transform(ring, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))


def parse_geojson_polygons(text) -> Column:
    """GeoJSON Polygon or MultiPolygon text to parts of rings of ``(x, y)``.

    Returns null for any other geometry type or unreadable text.  Vertex
    order is kept as stored.
    """
    header = F.from_json(_col(text), _HEADER, {"mode": "PERMISSIVE"})
    gtype = header["type"]
    coords = header["coordinates"]
    poly = F.from_json(coords, _POLY_COORDS)
    multi = F.from_json(coords, _MULTI_COORDS)
    as_poly = F.when(poly.isNotNull(), F.array(F.transform(poly, _as_points)))
    as_multi = F.transform(multi, lambda p: F.transform(p, _as_points))
    return (F.when(gtype == "Polygon", as_poly)
            .when(gtype == "MultiPolygon", as_multi))


def project_polygons(polys) -> Column:
    """Project every vertex from WGS84 degrees to EPSG:2263 feet."""
    def vertex(v: Column) -> Column:
        return F.struct(projection.lcc_2263_x(v["x"], v["y"]).alias("x"),
                        projection.lcc_2263_y(v["x"], v["y"]).alias("y"))
    return F.transform(_col(polys), lambda p: F.transform(p, lambda r: F.transform(r, vertex)))


def _next_vertices(ring: Column) -> Column:
    """The ring rotated by one vertex, so ``zip_with`` pairs each edge."""
    return F.concat(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))),
                    F.slice(ring, 1, 1))


def ring_signed_area2(ring: Column) -> Column:
    """Twice the signed shoelace area (counter-clockwise positive).

    Coordinates are shifted to the first vertex to keep precision.  An
    unclosed ring is closed implicitly.
    """
    x0 = ring[0]["x"]
    y0 = ring[0]["y"]
    terms = F.zip_with(ring, _next_vertices(ring), lambda p, q: (
        (p["x"] - x0) * (q["y"] - y0) - (q["x"] - x0) * (p["y"] - y0)))
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)


def polygon_area(polys) -> Column:
    """Planar area: shells add, holes subtract, parts add; direction ignored."""
    def part_area(part: Column) -> Column:
        signed = F.transform(part, lambda r, i: F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
                             * F.abs(ring_signed_area2(r)))
        return F.aggregate(signed, F.lit(0.0), lambda acc, a: acc + a)
    areas = F.transform(_col(polys), part_area)
    return F.aggregate(areas, F.lit(0.0), lambda acc, a: acc + a) / 2.0


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is mentioned."""
    return F.transform(F.array(value), use)[0]


def polygon_centroid(polys) -> Column:
    """Area centroid ``struct(x, y)`` with holes removed and parts combined.

    Each ring contributes its area and first moments with the sign of a
    shell (+) or hole (−), whatever its winding.  Null when the area is 0.
    """
    polys = _col(polys)
    rx = polys[0][0][0]["x"]
    ry = polys[0][0][0]["y"]

    def ring_terms(ring: Column, is_shell: Column) -> Column:
        nxt = _next_vertices(ring)
        triples = F.zip_with(ring, nxt, lambda p, q: F.struct(
            ((p["x"] - rx) * (q["y"] - ry) - (q["x"] - rx) * (p["y"] - ry)).alias("c"),
            (p["x"] - rx + q["x"] - rx).alias("sx"),
            (p["y"] - ry + q["y"] - ry).alias("sy")))
        sums = F.aggregate(
            triples,
            F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
            lambda acc, t: F.struct((acc["a"] + t["c"]).alias("a"),
                                    (acc["mx"] + t["c"] * t["sx"]).alias("mx"),
                                    (acc["my"] + t["c"] * t["sy"]).alias("my")))
        sign = F.when(is_shell, F.lit(1.0)).otherwise(F.lit(-1.0))
        return _once(sums, lambda s: F.struct(*((s[c] * F.signum(s["a"]) * sign).alias(c) for c in ("a", "mx", "my"))))

    all_rings = F.flatten(F.transform(polys, lambda p: F.transform(
        p, lambda r, i: ring_terms(r, i == 0))))
    total = F.aggregate(
        all_rings,
        F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
        lambda acc, t: F.struct((acc["a"] + t["a"]).alias("a"), (acc["mx"] + t["mx"]).alias("mx"),
                                (acc["my"] + t["my"]).alias("my")))
    return _once(total, lambda t: F.when(t["a"] != 0, F.struct(
        (rx + t["mx"] / (3.0 * t["a"])).alias("x"), (ry + t["my"] / (3.0 * t["a"])).alias("y"))))


def count_parts(polys) -> Column:
    return F.size(_col(polys))


def count_rings(polys) -> Column:
    return F.aggregate(F.transform(_col(polys), F.size), F.lit(0), lambda a, n: a + n)


def count_vertices(polys) -> Column:
    return F.aggregate(F.transform(_col(polys), lambda p: F.aggregate(
        F.transform(p, F.size), F.lit(0), lambda a, n: a + n)), F.lit(0), lambda a, n: a + n)


def rings_valid(polys) -> Column:
    """Every ring has at least four vertices and ends on its first vertex."""
    return F.forall(F.flatten(_col(polys)), lambda r: (F.size(r) >= 4) & (
        r[0]["x"] == F.element_at(r, -1)["x"]) & (r[0]["y"] == F.element_at(r, -1)["y"]))


def shell_clockwise(polys) -> Column:
    """Ring 0 of the first part winds clockwise (negative signed area)."""
    return ring_signed_area2(_col(polys)[0][0]) < 0


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _segments_touch(p, q, a, b) -> Column:
    """Closed segments p-q and a-b share at least one point."""
    o1 = _orient(p["x"], p["y"], q["x"], q["y"], a["x"], a["y"])
    o2 = _orient(p["x"], p["y"], q["x"], q["y"], b["x"], b["y"])
    o3 = _orient(a["x"], a["y"], b["x"], b["y"], p["x"], p["y"])
    o4 = _orient(a["x"], a["y"], b["x"], b["y"], q["x"], q["y"])
    boxes = ((F.greatest(F.least(p["x"], q["x"]), F.least(a["x"], b["x"]))
              <= F.least(F.greatest(p["x"], q["x"]), F.greatest(a["x"], b["x"])))
             & (F.greatest(F.least(p["y"], q["y"]), F.least(a["y"], b["y"]))
                <= F.least(F.greatest(p["y"], q["y"]), F.greatest(a["y"], b["y"]))))
    return (o1 * o2 <= 0) & (o3 * o4 <= 0) & boxes


def ring_edges(ring: Column) -> Column:
    """Edges of a ring as ``struct(ax, ay, bx, by)``, closing edge included."""
    return F.zip_with(ring, _next_vertices(ring), lambda a, b: F.struct(
        a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")))


def box_edge_aggregates(box) -> list[Column]:
    """Aggregates over exploded edges (columns ax, ay, bx, by) of one part.

    ``_v``: some vertex lies in the box; ``_e``: some edge meets a box edge;
    ``_c0``..``_c3``: edge crossings of a ray from each box corner.
    """
    min_x, min_y, max_x, max_y = box
    ax, ay, bx, by = F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")
    corners = [(min_x, min_y), (max_x, min_y), (max_x, max_y), (min_x, max_y)]
    a = {"x": ax, "y": ay}
    b = {"x": bx, "y": by}
    vertex = (ax >= min_x) & (ax <= max_x) & (ay >= min_y) & (ay <= max_y)
    edge = F.lit(False)
    for i in range(4):
        (px, py), (qx, qy) = corners[i], corners[(i + 1) % 4]
        edge = edge | _segments_touch(a, b, {"x": F.lit(px), "y": F.lit(py)},
                                      {"x": F.lit(qx), "y": F.lit(qy)})
    aggs = [F.bool_or(vertex).alias("_v"), F.bool_or(edge).alias("_e")]
    for i, (cx, cy) in enumerate(corners):
        cross = ((ay > cy) != (by > cy)) & (
            F.lit(cx) < F.try_divide((bx - ax) * (F.lit(cy) - ay), by - ay) + ax)
        aggs.append(F.sum(F.when(cross, 1).otherwise(0)).alias(f"_c{i}"))
    return aggs


def box_touch_condition() -> Column:
    """Combine :func:`box_edge_aggregates` into "part touches the box"."""
    cond = F.col("_v") | F.col("_e")
    for i in range(4):
        cond = cond | (F.col(f"_c{i}") % 2 == 1)
    return cond
