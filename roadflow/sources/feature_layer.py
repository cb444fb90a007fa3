"""Layers of GeoPackage files as a partitioned Python data source.

A GeoPackage is a SQLite database.  The source plans one input partition per
file and rowid range, so large files and many files both spread over
executors; each task opens its file read-only and yields its rows.  With a
bounding box, features are kept whose envelope meets the box.  Each feature's
envelope is looked up in the layer's R-tree index by rowid, so that a task's work
follows its own range and not the whole file; a file without the index has its
envelopes computed.  Features are not clipped.  Geometry comes out as WKT in the layer's
coordinate system, with that system's id in ``srid``.

Files must sit on a path every executor can open.

    spark.read.format("roadflow_gpkg").option("path", folder).option("layer", "road_link")
         .option("bbox", "503000,155000,561000,200000").load()
"""

from __future__ import annotations

import glob
import os
import sqlite3
import struct

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from roadflow.functions.geodesy import format_coordinate
from roadflow.session import ship_package

FORMAT_NAME = "roadflow_gpkg"
DEFAULT_ROWS_PER_PARTITION = 50_000

_SQLITE_TYPES = {"INTEGER": LongType(), "INT": LongType(), "REAL": DoubleType(), "DOUBLE": DoubleType(), "FLOAT": DoubleType()}
_KINDS = {1: "POINT", 2: "LINESTRING", 3: "POLYGON", 4: "MULTIPOINT", 5: "MULTILINESTRING", 6: "MULTIPOLYGON"}


def _files(path: str) -> list[str]:
    if os.path.isdir(path):
        return sorted(glob.glob(os.path.join(path, "*.gpkg")))
    return [path]


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _geometry_column(con: sqlite3.Connection, layer: str) -> tuple[str, int]:
    row = con.execute(
        "SELECT column_name, srs_id FROM gpkg_geometry_columns WHERE table_name = ?", (layer,)
    ).fetchone()
    if row is None:
        raise ValueError(f"no geometry column registered for layer {layer!r}")
    return row[0], int(row[1])


def _read_wkb(buf: memoryview, pos: int):
    """(kind, parts, next position) of the WKB geometry at ``pos``; parts are lists of (x, y)."""
    little = buf[pos] == 1
    end = "<" if little else ">"
    (code,) = struct.unpack_from(end + "I", buf, pos + 1)
    pos += 5
    base = code % 1000
    dims = {0: 2, 1: 3, 2: 3, 3: 4}[code // 1000]
    if code & 0x80000000 or code & 0x40000000:
        dims = 2 + bool(code & 0x80000000) + bool(code & 0x40000000)
        base = code & 0xFFFF

    def coords(count: int, at: int):
        vals = struct.unpack_from(end + "d" * (dims * count), buf, at)
        return [(vals[i * dims], vals[i * dims + 1]) for i in range(count)], at + 8 * dims * count

    if base == 1:
        pts, pos = coords(1, pos)
        return "POINT", [pts], pos
    if base == 2:
        (n,) = struct.unpack_from(end + "I", buf, pos)
        pts, pos = coords(n, pos + 4)
        return "LINESTRING", [pts], pos
    if base == 3:
        (rings,) = struct.unpack_from(end + "I", buf, pos)
        pos += 4
        parts = []
        for _ in range(rings):
            (n,) = struct.unpack_from(end + "I", buf, pos)
            pts, pos = coords(n, pos + 4)
            parts.append(pts)
        return "POLYGON", parts, pos
    if base in (4, 5, 6):
        (n,) = struct.unpack_from(end + "I", buf, pos)
        pos += 4
        members = []
        for _ in range(n):
            _, parts, pos = _read_wkb(buf, pos)
            members.append(parts)
        return _KINDS[base], members, pos
    raise ValueError(f"unsupported WKB geometry type {code}")


def _ring(pts) -> str:
    return ", ".join(f"{format_coordinate(x)} {format_coordinate(y)}" for x, y in pts)


def gpkg_to_wkt(blob: bytes | None) -> str | None:
    """WKT of a GeoPackage geometry blob (header, envelope, WKB); NULL for NULL or empty."""
    if blob is None:
        return None
    buf = memoryview(blob)
    if bytes(buf[:2]) != b"GP":
        raise ValueError("not a GeoPackage geometry")
    flags = buf[3]
    if flags & 0x10:
        return None
    envelope = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}[(flags >> 1) & 0x07]
    kind, parts, _ = _read_wkb(buf, 8 + envelope)
    if kind == "POINT":
        return f"POINT ({_ring(parts[0])})"
    if kind == "LINESTRING":
        return f"LINESTRING ({_ring(parts[0])})"
    if kind == "POLYGON":
        return "POLYGON (" + ", ".join(f"({_ring(r)})" for r in parts) + ")"
    if kind == "MULTIPOINT":
        return "MULTIPOINT (" + ", ".join(f"({_ring(m[0])})" for m in parts) + ")"
    if kind == "MULTILINESTRING":
        return "MULTILINESTRING (" + ", ".join(f"({_ring(m[0])})" for m in parts) + ")"
    return "MULTIPOLYGON (" + ", ".join("(" + ", ".join(f"({_ring(r)})" for r in m) + ")" for m in parts) + ")"


def _envelope_meets(blob: bytes, box) -> bool:
    buf = memoryview(blob)
    flags = buf[3]
    envelope = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}[(flags >> 1) & 0x07]
    _, parts, _ = _read_wkb(buf, 8 + envelope)
    flat = []
    stack = [parts]
    while stack:
        item = stack.pop()
        if item and isinstance(item[0], tuple):
            flat.extend(item)
        else:
            stack.extend(item)
    if not flat:
        return False
    xs = [p[0] for p in flat]
    ys = [p[1] for p in flat]
    return min(xs) <= box[2] and max(xs) >= box[0] and min(ys) <= box[3] and max(ys) >= box[1]


def layer_schema(path: str, layer: str) -> tuple[StructType, str, list[str]]:
    """Spark schema of a layer (attributes, then ``geometry`` WKT and ``srid``), its geometry column and attributes."""
    con = _connect(_files(path)[0])
    try:
        geom_col, _ = _geometry_column(con, layer)
        fields, names = [], []
        for _, name, decl, *_ in con.execute(f'PRAGMA table_info("{layer}")'):
            if name == geom_col:
                continue
            fields.append(StructField(name, _SQLITE_TYPES.get((decl or "").upper(), StringType())))
            names.append(name)
    finally:
        con.close()
    fields += [StructField("geometry", StringType()), StructField("srid", IntegerType())]
    return StructType(fields), geom_col, names


class _RowRange(InputPartition):
    def __init__(self, path: str, low: int, high: int):
        super().__init__(None)
        self.path = path
        self.low = low
        self.high = high


class FeatureLayerReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.layer = options["layer"]
        self.rows_per_partition = int(options.get("rows_per_partition", DEFAULT_ROWS_PER_PARTITION))
        box = options.get("bbox")
        self.box = tuple(float(v) for v in box.split(",")) if box else None
        self.schema = schema

    def partitions(self):
        parts = []
        for f in _files(self.path):
            con = _connect(f)
            try:
                lo, hi = con.execute(f'SELECT min(rowid), max(rowid) FROM "{self.layer}"').fetchone()
            finally:
                con.close()
            if lo is None:
                continue
            for start in range(int(lo), int(hi) + 1, self.rows_per_partition):
                parts.append(_RowRange(f, start, min(int(hi), start + self.rows_per_partition - 1)))
        return parts

    def read(self, partition: _RowRange):
        con = _connect(partition.path)
        try:
            geom_col, srid = _geometry_column(con, self.layer)
            attrs = [f.name for f in self.schema.fields if f.name not in ("geometry", "srid")]
            cols = ", ".join(f'f."{c}"' for c in attrs + [geom_col])
            args: list = [partition.low, partition.high]
            rtree = f"rtree_{self.layer}_{geom_col}"
            has_rtree = con.execute("SELECT 1 FROM sqlite_master WHERE name = ?", (rtree,)).fetchone() is not None
            sql = f'SELECT {cols} FROM "{self.layer}" AS f WHERE f.rowid BETWEEN ? AND ?'
            if self.box and has_rtree:
                # SQLite runs a CROSS JOIN in the order written: features first, then the envelope of each.
                sql = sql.replace(" WHERE ", f' CROSS JOIN "{rtree}" AS e ON e.id = f.rowid WHERE ')
                sql += " AND e.maxx >= ? AND e.minx <= ? AND e.maxy >= ? AND e.miny <= ?"
                args += [self.box[0], self.box[2], self.box[1], self.box[3]]
            for row in con.execute(sql, args):
                blob = row[-1]
                if self.box and (blob is None or (not has_rtree and not _envelope_meets(blob, self.box))):
                    continue
                yield tuple(row[:-1]) + (gpkg_to_wkt(blob), srid)
        finally:
            con.close()


class FeatureLayerSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self):
        return layer_schema(self.options["path"], self.options["layer"])[0]

    def reader(self, schema: StructType):
        return FeatureLayerReader(self.options, schema)


def register(spark) -> None:
    spark.dataSource.register(FeatureLayerSource)


def read_layer(spark, path: str, layer: str, bbox=None, rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION):
    """One layer of the GeoPackage file(s) at ``path``, optionally only features meeting ``bbox``."""
    register(spark)
    ship_package(spark)
    reader = spark.read.format(FORMAT_NAME).option("path", path).option("layer", layer)
    reader = reader.option("rows_per_partition", str(rows_per_partition))
    if bbox is not None:
        reader = reader.option("bbox", ",".join(str(float(v)) for v in bbox))
    return reader.load()
