"""GeoParquet layers: Parquet files that GIS tools open as maps.

Each file tells in its footer which column holds the geometry, its types,
coordinate system and bounding box.  Spark's own Parquet writer cannot add
that, so layers are written by a data source with Arrow batches.  Tasks write
into a folder beside the layer.  Once all have succeeded, files of attempts
that failed or ran twice are dropped and the folder gets the layer's name, so
a layer is there as a whole or not at all.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from heatlens.functions import projection
from heatlens.session import local_path

GEOMETRY, KIND = "geometry", "geometry_type"
FORMAT_VERSION = "1.1.0"
WKB_CODES = {"Point": 1, "Polygon": 3, "MultiPolygon": 6}
#: Bytes that a task holds before it writes them as a row group.
ROW_GROUP_BYTES = 1 << 27
FACTS = "file string, epsg int, n_rows long, n_geometries long, geometry_types array<string>, min_x double, min_y double, max_x double, max_y double"


def crs_2263() -> dict:
    """EPSG:2263 as PROJJSON, the notation that GeoParquet asks for."""
    degree, foot = "degree", {"type": "LinearUnit", "name": "US survey foot", "conversion_factor": projection.METRES_PER_US_FOOT}

    def parameter(name: str, value: float, unit: str | dict, code: int) -> dict:
        return {"name": name, "value": value, "unit": unit, "id": {"authority": "EPSG", "code": code}}

    def axis(name: str, short: str, direction: str, unit: str | dict) -> dict:
        return {"name": name, "abbreviation": short, "direction": direction, "unit": unit}

    ellipsoid = {"name": "GRS 1980", "semi_major_axis": projection.SEMI_MAJOR_M, "inverse_flattening": projection.INVERSE_FLATTENING}
    return {
        "$schema": "https://proj.org/schemas/v0.7/projjson.schema.json", "type": "ProjectedCRS",
        "name": "NAD83 / New York Long Island (ftUS)",
        "base_crs": {"name": "NAD83", "datum": {"type": "GeodeticReferenceFrame", "name": "North American Datum 1983", "ellipsoid": ellipsoid},
                     "coordinate_system": {"subtype": "ellipsoidal", "axis": [
                         axis("Geodetic latitude", "Lat", "north", degree), axis("Geodetic longitude", "Lon", "east", degree)]},
                     "id": {"authority": "EPSG", "code": 4269}},
        "conversion": {"name": "New York Long Island zone", "method": {
            "name": "Lambert Conic Conformal (2SP)", "id": {"authority": "EPSG", "code": 9802}}, "parameters": [
            parameter("Latitude of false origin", projection.LAT_0, degree, 8821),
            parameter("Longitude of false origin", projection.LON_0, degree, 8822),
            parameter("Latitude of 1st standard parallel", projection.LAT_1, degree, 8823),
            parameter("Latitude of 2nd standard parallel", projection.LAT_2, degree, 8824),
            parameter("Easting at false origin", projection.FALSE_EASTING_FT, foot, 8826),
            parameter("Northing at false origin", projection.FALSE_NORTHING_FT, foot, 8827)]},
        "coordinate_system": {"subtype": "Cartesian", "axis": [axis("Easting", "X", "east", foot), axis("Northing", "Y", "north", foot)]},
        "id": {"authority": "EPSG", "code": projection.EPSG_2263}}


def _before(sizes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For members of groups, the sizes before each within its group; and each group's total."""
    ends, groups = np.append(0, np.cumsum(sizes)), np.append(0, np.cumsum(counts))
    return ends[:-1] - np.repeat(ends[groups[:-1]], counts), ends[groups[1:]] - ends[groups[:-1]]


def encode_wkb(shapes: pa.Array, kinds: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """WKB of shapes given as parts of rings of ``(x, y)``, and all their x and y.

    A point is one part of one ring of one vertex.  Shapes without parts become null.
    """
    counts, level = [], shapes
    for _ in range(3):
        counts.append(pc.list_value_length(level).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        level = level.flatten()
    parts, rings, vertices = counts
    x, y = (pc.struct_field(level, c).to_numpy(zero_copy_only=False) for c in "xy")
    kinds = np.asarray(kinds.fill_null("").to_pylist(), dtype=object)
    point, many = kinds == "Point", kinds == "MultiPolygon"

    # a header is a byte for the byte order and the type; a count follows unless it is a point
    simple = np.repeat(point, parts)
    ring_at, part_size = _before(np.where(np.repeat(simple, rings), 0, 4) + 16 * vertices, rings)
    part_head = np.where(simple, 5, 9)
    part_at, size = _before(part_size + part_head, parts)
    head = np.where(many & (parts > 0), 9, 0)
    starts = np.append(0, np.cumsum(size + head))
    part_start = np.repeat(starts[:-1] + head, parts) + part_at
    ring_start = np.repeat(part_start + part_head, rings) + ring_at
    counted = ~np.repeat(simple, rings)
    vertex_start = np.repeat(ring_start + np.where(counted, 4, 0), vertices) + _before(np.full(len(x), 16), vertices)[0]

    data = np.zeros(starts[-1], np.uint8)

    def put(at: np.ndarray, values: np.ndarray | int, kind: str) -> None:
        raw = np.broadcast_to(np.asarray(values, kind), len(at)).copy().view(np.uint8).reshape(len(at), np.dtype(kind).itemsize)
        data[at[:, None] + np.arange(raw.shape[1])] = raw

    for at, code in ((starts[:-1][head > 0], WKB_CODES["MultiPolygon"]), (part_start[simple], WKB_CODES["Point"]),
                     (part_start[~simple], WKB_CODES["Polygon"])):
        put(at, 1, "u1")
        put(at + 1, code, "<u4")
    put(starts[:-1][head > 0] + 5, parts[head > 0], "<u4")
    put(part_start[~simple] + 5, rings[~simple], "<u4")
    put(ring_start[counted], vertices[counted], "<u4")
    put(vertex_start, x, "<f8")
    put(vertex_start + 8, y, "<f8")
    valid = pa.array(parts > 0).buffers()[1]
    return pa.Array.from_buffers(pa.large_binary(), len(shapes), [valid, pa.py_buffer(starts), pa.py_buffer(data)]), x, y


@dataclass
class WrittenFile(WriterCommitMessage):
    """Name of the file that a successful task wrote."""

    name: str


class LayerWriter(DataSourceArrowWriter):
    """Writes one layer; see the module's description."""

    def __init__(self, path: str) -> None:
        self.path = path.rstrip("/")
        self.attempts = f"{self.path}-{uuid.uuid4().hex}"

    def _place(self, path: str) -> tuple[pyarrow.fs.FileSystem, str]:
        return pyarrow.fs.FileSystem.from_uri(local_path(path))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, folder = self._place(self.attempts)
        store.create_dir(folder)
        name = f"part-{uuid.uuid4().hex}.parquet"
        writer, held, size = None, [], 0
        kinds, low, high = set(), np.full(2, np.inf), np.full(2, -np.inf)
        with store.open_output_stream(f"{folder}/{name}") as out:
            for batch in iterator:
                shapes, x, y = encode_wkb(batch[GEOMETRY], batch[KIND])
                if len(x):
                    low, high = np.fmin(low, (np.nanmin(x), np.nanmin(y))), np.fmax(high, (np.nanmax(x), np.nanmax(y)))
                kinds |= set(pc.unique(batch[KIND].filter(shapes.is_valid())).to_pylist())
                table = pa.Table.from_batches([batch]).drop_columns([GEOMETRY, KIND]).append_column(GEOMETRY, shapes)
                writer = writer or pq.ParquetWriter(out, table.schema, compression="zstd")
                held.append(table)
                size += table.nbytes
                if size >= ROW_GROUP_BYTES:
                    writer.write_table(pa.concat_tables(held))
                    held, size = [], 0
            if writer is None:
                return WrittenFile("")
            writer.write_table(pa.concat_tables(held)) if held else None
            column = {"encoding": "WKB", "geometry_types": sorted(kinds), "crs": crs_2263()}
            if kinds:
                column["bbox"] = [*low.tolist(), *high.tolist()]
            writer.add_key_value_metadata({"geo": json.dumps(
                {"version": FORMAT_VERSION, "primary_column": GEOMETRY, "columns": {GEOMETRY: column}})})
            writer.close()
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, folder = self._place(self.attempts)
        store.create_dir(folder)
        kept = {m.name for m in messages if m}
        for found in store.get_file_info(pyarrow.fs.FileSelector(folder)):
            if found.base_name not in kept:
                store.delete_file(found.path)
        store.move(folder, self._place(self.path)[1])

    def abort(self, messages: list[WrittenFile | None]) -> None:
        store, folder = self._place(self.attempts)
        if store.get_file_info(folder).type == pyarrow.fs.FileType.Directory:
            store.delete_dir(folder)


class LayerSource(DataSource):
    """The data source behind :func:`write_layer`."""

    @classmethod
    def name(cls) -> str:
        return "heatlens_geoparquet"

    def writer(self, schema, overwrite: bool) -> LayerWriter:
        return LayerWriter(self.options["path"])


def write_layer(layer: DataFrame, path: str) -> None:
    """Write a layer in EPSG:2263 feet to a new folder that every executor can reach.

    ``geometry`` holds parts of rings of ``(x, y)``, or null, and ``geometry_type`` is
    Point, Polygon or MultiPolygon.  All other columns are kept as they are.
    """
    layer.sparkSession.dataSource.register(LayerSource)
    layer.write.format(LayerSource.name()).mode("append").option("path", path).save()


def _facts(file: str) -> tuple:
    """What the footer of a file says about its geometry; an error if it is no GeoParquet."""
    store, place = pyarrow.fs.FileSystem.from_uri(local_path(file))
    with store.open_input_file(place) as source:
        footer = pq.read_metadata(source)
    geo = json.loads((footer.metadata or {}).get(b"geo", b"{}"))
    column = geo.get("columns", {}).get(geo.get("primary_column"))
    if not column or column["encoding"] != "WKB":
        raise ValueError(f"{file} has no GeoParquet metadata")
    at = footer.schema.names.index(geo["primary_column"])
    groups = [footer.row_group(i) for i in range(footer.num_row_groups)]
    missing = sum(g.column(at).statistics.null_count for g in groups)
    box = column.get("bbox", [None] * 4)
    if (footer.num_rows > missing) != (box[0] is not None):
        raise ValueError(f"{file} has geometries without a bounding box, or a box without geometries")
    return file, column["crs"]["id"]["code"], footer.num_rows, footer.num_rows - missing, column["geometry_types"], *box


def layer_facts(spark: SparkSession, path: str) -> DataFrame:
    """The geometry metadata of every file of a layer, read back from the footers."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([_facts(f) for f in batch["path"]], columns=[c.split()[0] for c in FACTS.split(", ")])

    # only the names are read here, not the files' content
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select("path")
    return files.mapInPandas(read, FACTS).withColumn("file", F.element_at(F.split("file", "/"), -1))
