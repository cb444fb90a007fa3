"""Per-row geometry jobs: parse WKT, road centroids and count-point WKT."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions import geometry as geo
from roadflow.functions.wkt import parse_wkt, point_wkt
from roadflow.sources import tables


def run_import_wkt_safe(spark: SparkSession, root: str) -> DataFrame:
    """Every road-load row with its geometry text and the parsed WGS84 geometry (NULL if malformed)."""
    loads = tables.road_loads(spark, root)
    return loads.select("road_id", "loaded_at", "geometry", parse_wkt(F.col("geometry")).alias("geog"))


def run_line_centroid(spark: SparkSession, root: str) -> DataFrame:
    """Every road-load row with the length-weighted spherical centroid of its geometry."""
    loads = tables.road_loads(spark, root)
    c = geo.sphere_centroid(parse_wkt(F.col("geometry")))
    return loads.select("road_id", "loaded_at", c.alias("_c")).select(
        "road_id", "loaded_at", F.col("_c.latitude").alias("latitude"), F.col("_c.longitude").alias("longitude")
    )


def run_export_wkt(spark: SparkSession, root: str) -> DataFrame:
    """Every count-load row with its point written as WKT from longitude and latitude."""
    loads = tables.count_loads(spark, root)
    return loads.select("count_point_id", "year", "loaded_at", point_wkt(F.col("longitude"), F.col("latitude")).alias("wkt"))
