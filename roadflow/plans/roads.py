"""Road jobs: link-layer QA and geometry, area assignment, ingest and network summary."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import sinks
from roadflow.functions import geometry as geo
from roadflow.functions.geodesy import reprojected_wkt
from roadflow.functions.text import title_case
from roadflow.functions.wkt import keep_parsed
from roadflow.operators import marts, spatial, staging
from roadflow.plans.models import write_network_summary
from roadflow.plans.traffic import DEFAULT_LOAD_TIME
from roadflow.schemas import BNG, ROAD_LINK_SCHEMA
from roadflow.session import bound_batches, new_run_dir, shared_dir, spread
from roadflow.sources import tables

log = logging.getLogger(__name__)

CRS_SOURCE = "os_open_roads"
DISTRICTS_FIRST = (*spatial.DISTRICT_LAYERS, spatial.COUNTY_LAYER)


def district_areas(boundaries: DataFrame) -> DataFrame:
    """District polygons in the grid, named by title-cased name: boundary_id, name, area_name, geom."""
    grid = spatial.normalize_crs(boundaries)
    return spatial.areas_from_boundaries(grid)


def run_filter_intersects_box(spark: SparkSession, root: str, box=spatial.REGION_BOX) -> DataFrame:
    return spatial.filter_intersects_box(spread(tables.road_links(spark, root)), box)


def run_reproject_wgs84(spark: SparkSession, root: str) -> DataFrame:
    return spatial.vertices_wgs84(spread(tables.road_links(spark, root)))


def run_normalize_crs(spark: SparkSession, root: str) -> DataFrame:
    return spatial.normalize_crs(tables.boundaries(spark, root))


def run_filter_named_areas(spark: SparkSession, root: str) -> DataFrame:
    return spatial.filter_named_areas(tables.boundaries(spark, root), tables.borough_areas(spark, root))


def run_resolve_boundaries(
    spark: SparkSession, root: str, box=spatial.REGION_BOX, layer_order=spatial.DEFAULT_LAYER_ORDER
) -> DataFrame:
    return spatial.resolve_boundaries(tables.boundaries(spark, root), tables.borough_areas(spark, root), box, layer_order)


def run_repair_geometry(spark: SparkSession, root: str) -> DataFrame:
    return spatial.repair_geometry(spread(tables.road_links(spark, root)))


def run_coerce_single_line(spark: SparkSession, root: str) -> DataFrame:
    return spatial.coerce_single_line(spread(tables.road_links(spark, root)))


def run_backfill_length(spark: SparkSession, root: str, mode: str = "whole") -> DataFrame:
    return spatial.backfill_length(spread(tables.road_links(spark, root)), mode)


def run_road_spatial_qa(spark: SparkSession, root: str) -> DataFrame:
    counts: dict = {}
    out = spatial.road_spatial_qa(spread(tables.road_links(spark, root)), counts)
    log.info("road spatial QA counts: %s", counts)
    return out


def run_spatial_join_within(spark: SparkSession, root: str) -> DataFrame:
    """Road links left-joined to the district polygons that wholly contain them."""
    areas = district_areas(tables.boundaries(spark, root))
    return spatial.spatial_join_within(spread(tables.road_links(spark, root)), areas)


def run_count_points_within_areas(spark: SparkSession, root: str) -> DataFrame:
    """Staged count points located in the district polygons by grid coordinates."""
    points = staging.stg_traffic_counts(tables.count_loads(spark, root)).filter(
        F.col("easting").isNotNull() & F.col("northing").isNotNull()
    )
    areas = district_areas(tables.boundaries(spark, root))
    located = spatial.points_within_areas(points, areas, "easting", "northing")
    return located.select(
        "count_point_id", "year", "borough", "boundary_id", title_case(F.col("area_name")).alias("area_name")
    )


# ---------------------------------------------------------------- cached subset


def cache_key(location: str, box) -> str:
    payload = json.dumps({"input": location, "box": [float(v) for v in box]}, sort_keys=True)
    return hashlib.sha256(payload.encode()).hexdigest()[:24]


def cached_subset(spark: SparkSession, links_path: str, box=spatial.REGION_BOX, cache_root: str | None = None) -> DataFrame:
    """The box subset of a link layer, computed once per (input location, box) and reused.

    Each computation writes a new attempt folder; only an attempt with the
    writer's ``_SUCCESS`` marker is trusted, so a stopped write is recomputed
    and never read.  Nothing is deleted.
    """
    root = cache_root or f"{shared_dir(spark)}/roadflow-cache/box-subset"
    folder = f"{root}/{cache_key(links_path, box)}"
    done = sinks.complete_tables(spark, folder)
    if done:
        return spark.read.schema(ROAD_LINK_SCHEMA).parquet(done[0])
    links = spark.read.schema(ROAD_LINK_SCHEMA).parquet(links_path)
    subset = spatial.filter_intersects_box(links, box)
    written, n = sinks.write_table(subset, f"{folder}/attempt-{uuid.uuid4().hex[:12]}")
    log.info("cached %d links of %s in %s", n, links_path, folder)
    return written


def run_cached_subset(spark: SparkSession, root: str) -> DataFrame:
    return cached_subset(spark, tables.table_path(root, "road_links"))


# ---------------------------------------------------------------- ingest


def ingest_roads(
    spark: SparkSession,
    links: DataFrame,
    boundaries: DataFrame,
    lookup: DataFrame,
    loaded_at: dt.datetime,
    box=spatial.REGION_BOX,
    layer_order=spatial.DEFAULT_LAYER_ORDER,
    qa: dict | None = None,
) -> DataFrame:
    """Raw roads rows: box filter, containing areas, spatial QA, WGS84 WKT and load stamp.

    The joined rows are checkpointed (reliably, in the shared folder) before
    QA, because QA makes a whole-table decision and then reads them again.
    """
    bound_batches(spark)
    resolved = spatial.resolve_boundaries(boundaries, lookup, box, layer_order)
    areas = keep_parsed(
        resolved.select("boundary_id", F.col("borough").alias("name"), "geometry"),
        spatial.parse_grid_areas(F.col("geometry")),
        "geom",
    ).drop("geometry")
    # Each link is parsed once; the parsed geometry travels through the join
    # and the checkpoint into spatial QA.
    parsed = keep_parsed(links, spatial.parse_grid_lines(F.col("geometry")), "g")
    in_box = parsed.filter(geo.intersects_box(F.col("g"), box))
    shared_dir(spark)
    joined = spatial.join_within(in_box, areas).checkpoint()
    counts: dict = {}
    matched = {"matched_rows": F.count_if(F.col("area_name").isNotNull())}
    cleaned = spatial.spatial_qa(joined, keep=["area_name"], counts=counts, parsed="g", extra_counts=matched)
    if qa is not None:
        qa.update(
            matched_rows=counts["matched_rows"],
            joined_rows=counts["rows_in"],
            null_geometry=counts["null_geometry"],
            invalid_rows=counts["invalid_rows"],
            not_line_dropped=counts["not_line"] if counts["invalid_rows"] > 0 else 0,
        )
    log.info("road QA counts: %s", counts)
    return cleaned.select(
        F.col("id").alias("road_id"),
        F.col("name_1").alias("road_name"),
        F.col("road_classification").alias("road_type"),
        F.col("area_name").alias("borough"),
        "length_m",
        reprojected_wkt(F.col("g"), 4326).alias("geometry"),
        F.lit(CRS_SOURCE).alias("crs_source"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
    )


def write_raw_roads(rows: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    written, n = sinks.write_table(rows, f"{out_dir}/roads_clean")
    log.info("roads_clean: %d rows written", n)
    return written, n


def run_ingest_roads(spark: SparkSession, root: str, loaded_at: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    rows = ingest_roads(
        spark,
        spread(tables.road_links(spark, root)),
        tables.boundaries(spark, root),
        tables.borough_areas(spark, root),
        loaded_at,
    )
    written, _ = write_raw_roads(rows, new_run_dir(spark, "ingest-roads"))
    return written


def run_reingest_loaded_roads(spark: SparkSession, root: str, loaded_at: dt.datetime = DEFAULT_LOAD_TIME, layer_order=DISTRICTS_FIRST) -> DataFrame:
    """Raw roads rows made anew from the loaded roads: back on the grid, with districts and quality rules applied again."""
    staged = staging.stg_roads(tables.road_loads(spark, root))
    links = staged.select(
        F.col("road_id").alias("id"),
        F.col("road_name").alias("name_1"),
        F.col("road_type").alias("road_classification"),
        F.col("length_m").alias("length"),
        reprojected_wkt(F.col("geog"), BNG).alias("geometry"),
    )
    qa: dict = {}
    rows = ingest_roads(spark, links, tables.boundaries(spark, root), tables.borough_areas(spark, root), loaded_at, layer_order=layer_order, qa=qa)
    written, _ = write_raw_roads(rows, new_run_dir(spark, "reingest-roads"))
    return written


def run_district_network_summary(spark: SparkSession, root: str, loaded_at: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The network summary from the link layer, by district instead of the county that covers the region."""
    return run_roads_files_to_network_summary(spark, root, loaded_at, layer_order=DISTRICTS_FIRST)


def run_roads_files_to_network_summary(
    spark: SparkSession,
    root: str,
    loaded_at: dt.datetime = DEFAULT_LOAD_TIME,
    layer_order=spatial.DEFAULT_LAYER_ORDER,
) -> DataFrame:
    """Link layer and boundaries to raw roads, staged view and the network summary mart, in one run."""
    out_dir = new_run_dir(spark, "roads-files")
    rows = ingest_roads(
        spark,
        spread(tables.road_links(spark, root)),
        tables.boundaries(spark, root),
        tables.borough_areas(spark, root),
        loaded_at,
        layer_order=layer_order,
    )
    raw, _ = write_raw_roads(rows, out_dir)
    staged = sinks.publish_view(staging.stg_roads(raw), "stg_roads")
    written, _ = write_network_summary(marts.borough_network_summary(staged), out_dir)
    return written
