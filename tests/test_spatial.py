"""Geometry operators on small hand-built shapes, including awkward ones."""

from __future__ import annotations

import numpy as np
import pytest

from roadflow.functions import geodesy
from roadflow.operators import spatial
from roadflow.sources import tables

# Area P: square (0,0)-(10,10) with a hole (4,4)-(6,6); Q: (10,0)-(20,10); R: (0,0)-(3,3).
AREAS = [
    (1, "P", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"),
    (2, "Q", "POLYGON ((10 0, 20 0, 20 10, 10 10, 10 0))"),
    (3, "R", "POLYGON ((0 0, 3 0, 3 3, 0 3, 0 0))"),
]

WITHIN_CASES = [
    ("a", "LINESTRING (5 1, 7 1)", {"P"}),
    ("b", "LINESTRING (8 2, 10 2)", {"P"}),  # touching the edge is allowed
    ("c", "LINESTRING (1 1, 2 1)", {"P", "R"}),
    ("d", "LINESTRING (8 1, 12 1)", set()),  # straddles P and Q
    ("e", "LINESTRING (1 5, 9 5)", set()),  # crosses the hole
    ("f", "LINESTRING (10 2, 10 8)", set()),  # only on the border
    ("g", "LINESTRING (1 1, 1 1)", {"P", "R"}),  # one distinct vertex: a point
    ("h", "MULTILINESTRING ((11 1, 12 1), (13 1, 14 2))", {"Q"}),
    ("i", "POINT (5 5)", set()),  # in the hole
    ("j", "not wkt", None),
]


def areas_frame(spark):
    df = spark.createDataFrame(AREAS, "boundary_id bigint, name string, geometry string")
    return spatial.areas_from_boundaries(df.withColumn("layer", df.name.substr(0, 0)), layers=("",))


def test_join_within_cases(spark):
    links = spark.createDataFrame([(i, g) for i, g, _ in WITHIN_CASES], "id string, geometry string")
    areas = areas_frame(spark)
    got: dict[str, set] = {}
    for r in spatial.spatial_join_within(links, areas, cell_m=4.0).collect():
        got.setdefault(r.id, set())
        if r.name is not None:
            got[r.id].add(r.name)
    want = {i: w for i, _, w in WITHIN_CASES if w is not None}
    assert got == want


def test_single_line(spark):
    rows = [
        ("m1", "MULTILINESTRING ((0 0, 1 0), (2 0, 1 0))"),
        ("m2", "MULTILINESTRING ((0 0, 3 0), (3 0, 6 0), (0 5, 4 5))"),
        ("m3", "MULTILINESTRING ((0 0, 1 0), (1 0, 2 0), (1 0, 1 1))"),  # three ends meet: no joint
        ("l1", "LINESTRING (0 0, 3 4)"),
        ("p1", "POINT (1 1)"),
    ]
    df = spark.createDataFrame(rows, "id string, geometry string")
    out = {r.id: r for r in spatial.coerce_single_line(df).collect()}
    assert set(out) == {"m1", "m2", "m3", "l1"}
    assert out["m1"].line_length_m == pytest.approx(2.0) and out["m1"].vertex_count == 3
    assert out["m2"].geometry == "LINESTRING (0 5, 4 5)"
    assert out["m3"].geometry == "LINESTRING (0 0, 1 0)"
    assert out["l1"].line_length_m == pytest.approx(5.0)


def test_repair_and_qa(spark):
    rows = [
        ("v", "MULTILINESTRING ((0 0, 1 0), (1 0, 2 0))", 2.0),
        ("x", "LINESTRING (1 1, 1 1)", 0.0),
        ("y", "MULTILINESTRING ((0 0, 0 0), (0 1, 2 1))", 3.0),
        ("z", None, 1.0),
    ]
    df = spark.createDataFrame(rows, "id string, geometry string, length double")
    rep = {r.id: r for r in spatial.repair_geometry(df).collect()}
    assert (rep["v"].is_valid, rep["v"].repaired_kind) == (True, "MULTILINESTRING")
    assert (rep["x"].is_valid, rep["x"].repaired_kind, rep["x"].repaired_vertex_count) == (False, "POINT", 1)
    assert rep["y"].repaired_kind == "GEOMETRYCOLLECTION" and rep["y"].repaired_vertex_count == 3
    valid_only = df.filter(df.id == "v").withColumn("name_1", df.id).withColumn("road_classification", df.id)
    kept = spatial.road_spatial_qa(valid_only).collect()
    assert kept[0].kind == "MULTILINESTRING"  # nothing invalid: rows stay unchanged
    mixed = df.withColumn("name_1", df.id).withColumn("road_classification", df.id)
    counts: dict = {}
    out = {r.id: r for r in spatial.road_spatial_qa(mixed, counts).collect()}
    assert set(out) == {"v"} and out["v"].kind == "LINESTRING" and out["v"].vertex_count == 3
    assert counts["invalid_rows"] == 2 and counts["null_geometry"] == 1


def test_backfill_length(spark):
    df = spark.createDataFrame([("a", "LINESTRING (0 0, 3 4)", None), ("b", "POINT (1 1)", None)], "id string, geometry string, length double")
    assert {r.id: r.length_m for r in spatial.backfill_length(df).collect()} == {"a": 5.0, "b": 0.0}
    part = spark.createDataFrame([("a", "LINESTRING (0 0, 3 4)", None), ("b", "POINT (1 1)", 7.0)], "id string, geometry string, length double")
    assert {r.id: r.length_m for r in spatial.backfill_length(part).collect()} == {"a": None, "b": 7.0}
    assert {r.id: r.length_m for r in spatial.backfill_length(part, "row").collect()} == {"a": 5.0, "b": 7.0}


def test_box_filter_edges(spark):
    rows = [
        ("in", "LINESTRING (1 1, 2 2)"),
        ("cross", "LINESTRING (-1 5, 11 5)"),  # no vertex inside
        ("touch", "LINESTRING (10 12, 12 10)"),  # no: passes the corner outside
        ("corner", "LINESTRING (10 10, 12 12)"),  # vertex on the corner
        ("out", "POINT (20 20)"),
        ("bad", "LINESTRING EMPTY"),
    ]
    df = spark.createDataFrame(rows, "id string, geometry string")
    kept = {r.id for r in spatial.filter_intersects_box(df, (0, 0, 10, 10)).collect()}
    assert kept == {"in", "cross", "corner"}


def test_reprojection_control_points():
    lon, lat = geodesy.grid_to_wgs84_arrays([530000.0, 651409.903], [180000.0, 313177.270])
    assert lon[0] == pytest.approx(-0.1283540, abs=1e-6) and lat[0] == pytest.approx(51.5039908, abs=1e-6)
    assert lon[1] == pytest.approx(1.7160519, abs=1e-6) and lat[1] == pytest.approx(52.6579786, abs=1e-6)
    e, n = geodesy.wgs84_to_grid_arrays(lon, lat)
    assert np.allclose(e, [530000.0, 651409.903], atol=0.01) and np.allclose(n, [180000.0, 313177.270], atol=0.01)


def test_normalize_crs_converts_degrees(spark):
    lon, lat = geodesy.grid_to_wgs84_arrays([530000.0, 531000.0, 531000.0, 530000.0], [180000.0, 180000.0, 181000.0, 181000.0])
    ring = ", ".join(f"{float(x)!r} {float(y)!r}" for x, y in zip(list(lon) + [lon[0]], list(lat) + [lat[0]]))
    rows = [
        (1, "district_borough_unitary", "Made Up", 4326, f"POLYGON (({ring}))"),
        (2, "district_borough_unitary", "Kept", None, "POLYGON ((0 0, 1 0, 1 1, 0 0))"),
        (3, "district_borough_unitary", "Broken", 27700, "POLYGON ((0 0, 1 0"),
    ]
    df = spark.createDataFrame(rows, tables.TABLE_SCHEMAS["boundaries"])
    out = {r.boundary_id: r for r in spatial.normalize_crs(df).collect()}
    assert set(out) == {1, 2} and out[2].geometry == rows[1][4] and out[1].srid == 27700
    coords = [tuple(map(float, c.split())) for c in out[1].geometry[len("POLYGON ((") : -2].split(", ")]
    want = [(530000.0, 180000.0), (531000.0, 180000.0), (531000.0, 181000.0), (530000.0, 181000.0), (530000.0, 180000.0)]
    assert np.allclose(coords, want, atol=0.01)
    bad = spark.createDataFrame([(9, "x", "y", 3857, "POLYGON ((0 0, 1 0, 1 1, 0 0))")], tables.TABLE_SCHEMAS["boundaries"])
    with pytest.raises(Exception, match="boundary_id 9"):
        spatial.normalize_crs(bad).collect()


def test_resolve_boundaries_order(spark):
    rows = [
        (1, "boundary_line_ceremonial_counties", "Far County", 27700, "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"),
        (2, "district_borough_unitary", "HARTWELL", 27700, "POLYGON ((10 10, 20 10, 20 20, 10 20, 10 10))"),
        (3, "district_borough_unitary", "Elsewhere", 27700, "POLYGON ((10 10, 20 10, 20 20, 10 20, 10 10))"),
    ]
    b = spark.createDataFrame(rows, tables.TABLE_SCHEMAS["boundaries"])
    lookup = spark.createDataFrame([("Hartwell", 1.0, 51.5, -0.1)], tables.TABLE_SCHEMAS["borough_areas"])
    got = spatial.resolve_boundaries(b, lookup, box=(5, 5, 30, 30)).collect()
    assert [(r.boundary_id, r.borough) for r in got] == [(2, "Hartwell")]  # the county misses the box
    with pytest.raises(ValueError, match="no boundary layer"):
        spatial.resolve_boundaries(b.filter("boundary_id = 1"), lookup, box=(5, 5, 30, 30))
    named = spatial.filter_named_areas(b, lookup).collect()
    assert [(r.boundary_id, r.name, r.borough) for r in named] == [(2, "HARTWELL", "Hartwell")]
