"""The full refresh: both loads, both staged tables and all three marts, resumable.

Every step writes one table under the refresh folder and is skipped when that
table is already complete (its writer's ``_SUCCESS`` marker is there), so a
refresh stopped part-way resumes where it stopped without duplicating or
losing rows.  Both raw loads finish before any model runs, and each model
reads the tables just written rather than recomputing their lineage.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import sinks
from roadflow.functions.numeric import parse_decimal
from roadflow.operators import counts, marts, spatial, staging
from roadflow.plans.roads import ingest_roads
from roadflow.plans.traffic import DEFAULT_LOAD_TIME
from roadflow.session import new_run_dir, spread
from roadflow.sources import pages as page_source
from roadflow.sources import tables

log = logging.getLogger(__name__)

REFRESH_TABLES = [
    "traffic_counts_clean",
    "roads_clean",
    "stg_traffic_counts",
    "stg_roads",
    "mart_borough_traffic_summary",
    "mart_road_density_by_borough",
    "mart_borough_network_summary",
]


def refresh_all(spark: SparkSession, root: str, out_dir: str, loaded_at: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Rebuild every table under ``out_dir`` from the raw sources in ``root``; one row count per table."""
    areas = tables.borough_areas(spark, root)
    counts_out: dict[str, int] = {}

    def step(name: str, build, writer=None) -> DataFrame:
        path = f"{out_dir}/{name}"
        if sinks.write_finished(spark, path):
            log.info("%s already complete, reused", name)
            written = spark.read.parquet(path)
            counts_out[name] = written.count()
            return written
        written, n = (writer or sinks.write_table)(build(), path)
        counts_out[name] = n
        return written

    raw_counts = step("traffic_counts_clean", lambda: counts.ingest_traffic(tables.count_pages(spark, root)))
    raw_roads = step(
        "roads_clean",
        lambda: ingest_roads(
            spark, spread(tables.road_links(spark, root)), tables.boundaries(spark, root), areas, loaded_at
        ),
    )
    stg_counts = step("stg_traffic_counts", lambda: staging.stg_traffic_counts(raw_counts))
    stg_roads = step("stg_roads", lambda: staging.stg_roads(raw_roads))
    sinks.publish_view(stg_counts, "stg_traffic_counts")
    sinks.publish_view(stg_roads, "stg_roads")
    step(
        "mart_borough_traffic_summary",
        lambda: marts.borough_traffic_summary(stg_counts, areas),
        lambda df, p: sinks.write_clustered(df, p, ["borough"]),
    )
    step(
        "mart_road_density_by_borough",
        lambda: marts.road_density_by_borough(stg_roads, areas),
        lambda df, p: sinks.write_date_partitioned(df, p, "loaded_date", ["borough", "road_type"]),
    )
    step(
        "mart_borough_network_summary",
        lambda: marts.borough_network_summary(stg_roads),
        lambda df, p: sinks.write_clustered(df, p, ["borough"]),
    )
    rows = [(name, int(counts_out[name])) for name in REFRESH_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def run_refresh_all(spark: SparkSession, root: str, loaded_at: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    return refresh_all(spark, root, new_run_dir(spark, "refresh"), loaded_at)


def ingest_qa_counts(
    spark: SparkSession,
    pages: DataFrame,
    links: DataFrame,
    boundaries: DataFrame,
    lookup: DataFrame,
    out_dir: str,
    loaded_at: dt.datetime = DEFAULT_LOAD_TIME,
    region: str = counts.DEFAULT_REGION,
) -> DataFrame:
    """Quality counts of both loads as (job, measure, value)."""
    read, _ = page_source.read_records(pages)
    records = read.select("record")
    in_region = counts.region_match(F.col("record"), region)
    located = parse_decimal(F.col("record")["latitude"]).isNotNull() & parse_decimal(F.col("record")["longitude"]).isNotNull()
    t = records.agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(in_region).alias("region_records"),
        F.count_if(in_region & ~located).alias("missing_coords"),
        F.count_if(in_region & located).alias("rows_written"),
    ).first()
    qa: dict = {}
    in_box = spatial.filter_intersects_box(links).count()
    roads = ingest_roads(spark, links, boundaries, lookup, loaded_at, qa=qa)
    _, written = sinks.write_table(roads, f"{out_dir}/roads_clean")
    rows = [("traffic", m, int(t[m])) for m in ("records_read", "region_records", "missing_coords", "rows_written")]
    rows += [
        ("roads", "links_in_box", int(in_box)),
        ("roads", "joined_rows", int(qa["joined_rows"])),
        ("roads", "matched_rows", int(qa["matched_rows"])),
        ("roads", "null_geometry", int(qa["null_geometry"])),
        ("roads", "invalid_rows", int(qa["invalid_rows"])),
        ("roads", "not_line_dropped", int(qa["not_line_dropped"])),
        ("roads", "rows_written", int(written)),
    ]
    return spark.createDataFrame(rows, "job string, measure string, value bigint")


def run_ingest_qa_counts(spark: SparkSession, root: str) -> DataFrame:
    return ingest_qa_counts(
        spark,
        tables.count_pages(spark, root),
        spread(tables.road_links(spark, root)),
        tables.boundaries(spark, root),
        tables.borough_areas(spark, root),
        new_run_dir(spark, "ingest-qa"),
    )
