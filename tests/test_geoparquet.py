"""GeoParquet layers: encoding, footers, and folders after failed and repeated tasks."""

from __future__ import annotations

import json
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from heatlens.plans.exports import publish_geoparquet_layers
from heatlens.sources.geoparquet import LayerWriter, encode_wkb, layer_facts, write_layer

SHAPES = "array<array<array<struct<x:double,y:double>>>>"


def read_wkb(data: bytes):
    """Type and coordinates of a shape, read as the format describes it."""
    at = 0

    def take(kind: str):
        nonlocal at
        values = struct.unpack_from("<" + kind, data, at)
        at += struct.calcsize("<" + kind)
        return values if len(values) > 1 else values[0]

    def shape():
        order, code = take("BI")
        assert order == 1
        if code == 1:
            return "Point", take("dd")
        if code == 3:
            return "Polygon", [[take("dd") for _ in range(take("I"))] for _ in range(take("I"))]
        assert code == 6
        return "MultiPolygon", [shape()[1] for _ in range(take("I"))]

    found = shape()
    assert at == len(data)
    return found


def test_shapes_are_read_back(spark):
    ring, hole, other = [(0.0, 0.0), (9.0, 0.0), (9.0, 9.0), (0.0, 0.0)], [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 1.0)], [(20.5, -3.0), (21.0, 0.0), (20.5, 1.0), (20.5, -3.0)]
    rows = [("Polygon", [[ring, hole]]), ("Point", [[[(3.0, 4.0)]]]), ("MultiPolygon", [[ring], [other, hole]]), ("Polygon", None),
            ("MultiPolygon", [[other]]), (None, None), ("Polygon", [[other]])]
    kind = pa.list_(pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))))
    shapes = pa.array([s and [[[{"x": x, "y": y} for x, y in r] for r in p] for p in s] for _, s in rows], kind)
    want = [s and (k, s[0] if k == "Polygon" else s[0][0][0] if k == "Point" else s) for k, s in rows]
    for start in (0, 2):
        got, x, _ = encode_wkb(shapes[start:], pa.array([k for k, _ in rows])[start:])
        assert [g and read_wkb(g) for g in got.to_pylist()] == want[start:]
        assert x.max() == 21.0
    assert encode_wkb(shapes[:0], pa.array([], pa.string()))[0].to_pylist() == []


def test_failed_and_repeated_tasks_leave_no_files(spark, tmp_path):
    points = spark.range(50, numPartitions=5).select("id", F.expr(f"CAST(array(array(array(struct(id * 1D, -id * 1D)))) AS {SHAPES})").alias("geometry"),
                                   F.lit("Point").alias("geometry_type"))
    broken = points.withColumn("id", F.when(F.col("id") == 49, F.raise_error(F.lit("no such reading")).cast("long")).otherwise(F.col("id")))
    path = tmp_path / "layer"
    with pytest.raises(Exception, match="no such reading"):
        write_layer(broken, str(path))
    assert not list(tmp_path.iterdir())
    write_layer(points, str(path))
    assert sum(r.n_rows for r in layer_facts(spark, str(path)).collect()) == 50 and [p.name for p in tmp_path.iterdir()] == ["layer"]

    # a task whose first attempt broke off and whose second one ran twice
    batch = pa.RecordBatch.from_pylist([{"id": 1, "geometry": [[[{"x": 1.0, "y": 2.0}]]], "geometry_type": "Point"}])
    writer = LayerWriter(str(tmp_path / "retried"))

    def breaks():
        yield batch
        raise OSError("lost")

    with pytest.raises(OSError):
        writer.write(breaks())
    writer.write(iter([batch]))
    writer.commit([writer.write(iter([batch])), None])
    assert [r[2:] for r in map(tuple, layer_facts(spark, str(tmp_path / "retried")).collect())] == [(1, 1, ["Point"], 1.0, 2.0, 1.0, 2.0)]
    assert sorted(p.name for p in tmp_path.iterdir()) == ["layer", "retried"]


def test_published_layers_hold_all_rows_and_say_so(spark, data_root, tmp_path):
    got = {r.layer: r for r in publish_geoparquet_layers(spark, str(data_root / "odd"), str(tmp_path)).collect()}
    assert sorted(got) == ["buildings", "lst", "ndvi", "targets"]
    for name, row in got.items():
        files = list((tmp_path / name).glob("*.parquet"))
        table = pa.concat_tables([pq.read_table(f) for f in files])
        shapes = [read_wkb(g) for g in table["geometry"].to_pylist() if g]
        corners = [v for kind, s in shapes for v in ([s] if kind == "Point" else [v for r in s for v in r] if kind == "Polygon" else
                                                     [v for p in s for r in p for v in r])]
        xs, ys = zip(*corners)
        assert (row.epsg, row.n_rows, row.n_geometries) == (2263, table.num_rows, len(shapes))
        assert row.geometry_types == sorted({kind for kind, _ in shapes})
        assert (row.min_x, row.min_y, row.max_x, row.max_y) == (min(xs), min(ys), max(xs), max(ys))
        for f in files:
            geo = json.loads(pq.read_metadata(f).metadata[b"geo"])
            assert geo["columns"]["geometry"]["crs"]["id"] == {"authority": "EPSG", "code": 2263}
    assert got["buildings"].geometry_types == ["MultiPolygon", "Polygon"]
