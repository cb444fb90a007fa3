"""Sources: page fetch retries, the paged API source, GeoPackage layers, stand-in rows, caching."""

from __future__ import annotations

import datetime as dt
import json
import os
import sqlite3
import struct
import tempfile

import pytest

from roadflow.plans import roads, traffic
from roadflow.sources import feature_layer, paged_api, synthetic, tables
from tests.conftest import data_dir


class Scripted:
    """A transport answering from a fixed list of (status, body) replies."""

    def __init__(self, replies):
        self.replies = list(replies)
        self.calls = 0

    def __call__(self, page, year):
        self.calls += 1
        return self.replies.pop(0)


def test_fetch_retries_only_rate_limits():
    waits = []
    ok = Scripted([(429, "{}"), (429, "{}"), (200, '{"data": [1]}')])
    answers = paged_api.fetch_page(ok, 1, 2023, sleep=waits.append)
    assert [a[0] for a in answers] == [429, 429, 200] and waits == [1, 2]
    waits.clear()
    with pytest.raises(paged_api.RateLimited):
        paged_api.fetch_page(Scripted([(429, "{}")] * 6), 1, 2023, sleep=waits.append)
    assert waits == [1, 2, 4, 8, 16]
    with pytest.raises(RuntimeError):
        paged_api.fetch_page(Scripted([(500, "oops")]), 1, 2023, sleep=waits.append)


# Made-up API pages for the test: two pages of records for any year, then an empty page.
def made_up_pages(page, year):
    if page <= 2:
        recs = [{"count_point_id": f"{year}-{page}-{i}", "region_name": "Caldermere", "year": year} for i in range(3)]
        return 200, json.dumps({"data": recs, "current_page": page})
    return 200, json.dumps({"data": [], "current_page": page})


def _gpkg_line(pts):
    env = (min(p[0] for p in pts), max(p[0] for p in pts), min(p[1] for p in pts), max(p[1] for p in pts))
    wkb = struct.pack("<BII", 1, 2, len(pts)) + b"".join(struct.pack("<dd", *p) for p in pts)
    return b"GP" + bytes([0, 0b00000011]) + struct.pack("<i", 27700) + struct.pack("<dddd", *env) + wkb, env


def test_feature_layer_box(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="gpkg-"), "links.gpkg")
    con = sqlite3.connect(path)
    con.executescript(
        """
        CREATE TABLE gpkg_geometry_columns (table_name TEXT, column_name TEXT, geometry_type_name TEXT,
            srs_id INTEGER, z TINYINT, m TINYINT);
        INSERT INTO gpkg_geometry_columns VALUES ('road_link', 'geom', 'LINESTRING', 27700, 0, 0);
        CREATE TABLE road_link (fid INTEGER PRIMARY KEY, id TEXT, length REAL, geom BLOB);
        CREATE VIRTUAL TABLE rtree_road_link_geom USING rtree(id, minx, maxx, miny, maxy);
        """
    )
    lines = {"in": [(1.0, 1.0), (2.0, 2.0)], "out": [(50.0, 50.0), (60.0, 60.0)], "edge": [(9.0, 5.0), (12.0, 5.0)]}
    for fid, (name, pts) in enumerate(lines.items(), start=1):
        blob, env = _gpkg_line(pts)
        con.execute("INSERT INTO road_link VALUES (?, ?, ?, ?)", (fid, name, 1.5, blob))
        con.execute("INSERT INTO rtree_road_link_geom VALUES (?, ?, ?, ?, ?)", (fid, *env))
    con.execute("INSERT INTO road_link VALUES (4, 'nogeom', NULL, NULL)")
    con.commit()
    con.close()
    every = feature_layer.read_layer(spark, path, "road_link", rows_per_partition=2)
    assert every.rdd.getNumPartitions() == 2
    got = {r.id: r for r in every.collect()}
    assert got["in"].geometry == "LINESTRING (1 1, 2 2)" and got["in"].srid == 27700 and got["nogeom"].geometry is None
    boxed = {r.id for r in feature_layer.read_layer(spark, path, "road_link", bbox=(0, 0, 10, 10)).collect()}
    assert boxed == {"in", "edge"}


def test_boxed_read_does_not_search_the_whole_file(monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="gpkg-"), "links.gpkg")
    con = sqlite3.connect(path)
    con.executescript(
        """
        CREATE TABLE gpkg_geometry_columns (table_name TEXT, column_name TEXT, srs_id INTEGER);
        INSERT INTO gpkg_geometry_columns VALUES ('road_link', 'geom', 27700);
        CREATE TABLE road_link (fid INTEGER PRIMARY KEY, id TEXT, geom BLOB);
        CREATE VIRTUAL TABLE rtree_road_link_geom USING rtree(id, minx, maxx, miny, maxy);
        """
    )
    for fid in range(1, 5001):
        blob, env = _gpkg_line([(fid % 70, 1.0), (fid % 70 + 1, 2.0)])
        con.execute("INSERT INTO road_link VALUES (?, ?, ?)", (fid, str(fid), blob))
        con.execute("INSERT INTO rtree_road_link_geom VALUES (?, ?, ?, ?, ?)", (fid, *env))
    con.commit()
    con.close()
    steps = []

    def counted(file):
        con = sqlite3.connect(file)
        con.set_progress_handler(lambda: steps.append(1) and None, 100)
        return con

    schema = feature_layer.layer_schema(path, "road_link")[0]
    options = {"path": path, "layer": "road_link", "bbox": "0,0,50,50", "rows_per_partition": "10"}
    reader = feature_layer.FeatureLayerReader(options, schema)
    part = reader.partitions()[6]
    monkeypatch.setattr(feature_layer, "_connect", counted)
    assert [r[1] for r in reader.read(part)] == [str(i) for i in range(61, 71) if i % 70 <= 50]
    assert len(steps) < 20


def test_generate_count_points(spark):
    names = ["Ashby and Marlow", "Calder Heath"]
    stamp = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    a = synthetic.generate_count_points(spark, 2024, names, 50, stamp)
    b = synthetic.generate_count_points(spark, 2024, names, 50, stamp).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert {r.count_point_id for r in rows} == {f"CP2024{i:04d}" for i in range(50)}
    for r in rows:
        assert 600 <= r.all_motor_vehicles < 25000 and 0 <= r.pedal_cycles < 500
        assert 51.28 <= r.latitude < 51.70 and r.local_authority_name in names
        assert r.estimation_method_detailed == "Synthetic" and r.region_id == 6
        assert r.geometry.startswith("POINT (")


def test_source_fallback(spark):
    root = data_dir("sf0.01")
    pages = tables.count_pages(spark, root)
    areas = tables.borough_areas(spark, root)
    with pytest.raises(ValueError, match="1999"):
        traffic.source_fallback(spark, pages, areas, [1999], tempfile.mkdtemp(prefix="fb-"))
    out = traffic.source_fallback(spark, pages, areas, [1999, 2023], tempfile.mkdtemp(prefix="fb-"), n=20, fallback=True)
    years = {r.year: r.estimation_method_detailed for r in out.filter("year = 1999").collect()}
    assert years == {1999: "Synthetic"} and out.filter("year = 1999").count() == 20
    assert out.filter("year = 2023").count() > 0


def test_cached_subset_reuses(spark):
    root = data_dir("sf0.001")
    cache = tempfile.mkdtemp(prefix="cache-")
    first = roads.cached_subset(spark, tables.table_path(root, "road_links"), cache_root=cache)
    second = roads.cached_subset(spark, tables.table_path(root, "road_links"), cache_root=cache)
    assert sorted(first.collect()) == sorted(second.collect())
    assert second.inputFiles() and all(cache in f for f in second.inputFiles())
    other = roads.cached_subset(spark, tables.table_path(root, "road_links"), box=(0, 0, 1, 1), cache_root=cache)
    assert other.count() == 0
