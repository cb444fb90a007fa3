"""Roads ingested again from longitude and latitude, and the network summary by district."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadflow.operators import marts, staging
from roadflow.plans import roads
from roadflow.sources import tables
from tests.conftest import data_dir

STAMP = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def test_links_in_degrees_give_the_rows_of_links_in_metres(spark, tmp_path):
    """The ingest's own output, fed back in as loaded roads, gets the same districts and values again."""
    root = data_dir("sf0.001")
    boundaries, lookup = tables.boundaries(spark, root), tables.borough_areas(spark, root)
    first = roads.ingest_roads(spark, tables.road_links(spark, root), boundaries, lookup, STAMP, layer_order=roads.DISTRICTS_FIRST)
    first.withColumn("borough", F.lit("forgotten")).write.parquet(f"{tmp_path}/road_loads.parquet")
    boundaries.write.parquet(f"{tmp_path}/boundaries.parquet")
    lookup.write.parquet(f"{tmp_path}/borough_areas.parquet")
    columns = ["road_id", "road_name", "road_type", "borough", "length_m"]
    again = roads.run_reingest_loaded_roads(spark, str(tmp_path), STAMP)
    want = {tuple(r) for r in first.select(*columns).collect()}
    got = {tuple(r) for r in again.select(*columns).collect()}
    assert len(want) > 100 and len(want ^ got) <= len(want) * 0.01  # a link within centimetres of a border may change sides
    before, after = ({r.road_id: r.geometry for r in df.collect()} for df in (first, again))
    numbers = lambda wkt: [float(x) for x in wkt.split("(", 1)[1].strip(")").replace(",", " ").replace("(", " ").replace(")", " ").split()]
    assert all(abs(a - b) < 1e-6 for i in after for a, b in zip(numbers(before[i]), numbers(after[i]), strict=True))


def test_summary_by_district(spark):
    root = data_dir("sf0.001")
    got = roads.run_district_network_summary(spark, root).collect()
    names = {r.borough for r in tables.borough_areas(spark, root).collect()}
    assert len(got) > 10 and {r.borough for r in got} <= names
    loaded = staging.stg_roads(roads.ingest_roads(spark, tables.road_links(spark, root), tables.boundaries(spark, root), tables.borough_areas(spark, root), STAMP, layer_order=roads.DISTRICTS_FIRST))
    assert sum(r.road_count for r in got) == marts.usable_roads(loaded).select("road_id").distinct().count()
