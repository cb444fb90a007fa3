"""How many rows the road ingest hands to its Python functions at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadflow.plans.roads import ingest_roads
from roadflow.sources import tables

ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_road_ingest_bounds_its_batches(spark, sf001):
    before = spark.conf.get(ROWS_AT_ONCE)
    spark.conf.set(ROWS_AT_ONCE, "10000")
    try:
        links = tables.road_links(spark, sf001).limit(20)
        rows = ingest_roads(spark, links, tables.boundaries(spark, sf001), tables.borough_areas(spark, sf001), dt.datetime(2024, 1, 1))
        assert int(spark.conf.get(ROWS_AT_ONCE)) == 1000
        assert rows.where(F.col("geometry").isNull()).isEmpty()
    finally:
        spark.conf.set(ROWS_AT_ONCE, before)
