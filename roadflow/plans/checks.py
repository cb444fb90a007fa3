"""Quality-check jobs over the raw, staged and mart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import marts, quality, staging
from roadflow.sources import tables

# The declared checks: (table, columns) for not-null, (table, column) for unique.
DECLARED_NOT_NULL = {
    "road_loads": ["road_id", "geometry"],
    "count_loads": ["count_point_id", "year", "latitude", "longitude"],
    "stg_roads": ["road_id", "geog"],
    "stg_traffic_counts": ["count_point_id", "year", "borough", "geog"],
    "road_density_by_borough": ["borough", "road_type"],
    "borough_traffic_summary": ["borough", "year"],
    "borough_network_summary": ["borough"],
}
DECLARED_UNIQUE = [("road_loads", "road_id"), ("stg_roads", "road_id"), ("borough_network_summary", "borough")]


def run_check_not_null(spark: SparkSession, root: str, declarations: dict[str, list[str]] | None = None) -> DataFrame:
    """NULL counts per declared column of the raw tables."""
    decl = declarations or quality.RAW_NOT_NULL
    frames = [quality.check_not_null(tables.read_table(spark, root, t), t, cols) for t, cols in decl.items()]
    return quality.union_all(frames)


def run_check_unique(spark: SparkSession, root: str, declarations: list[tuple[str, str]] | None = None) -> DataFrame:
    """Repeated-value counts per declared key column of the raw tables."""
    decl = declarations or quality.RAW_UNIQUE
    frames = [quality.check_unique(tables.read_table(spark, root, t), t, c) for t, c in decl]
    return quality.union_all(frames)


def model_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Raw, staged and mart tables, lazily; the staged tables are cached for their several readers."""
    road_loads = tables.road_loads(spark, root)
    count_loads = tables.count_loads(spark, root)
    areas = tables.borough_areas(spark, root)
    stg_roads = staging.stg_roads(road_loads).persist()
    stg_counts = staging.stg_traffic_counts(count_loads).persist()
    return {
        "road_loads": road_loads,
        "count_loads": count_loads,
        "stg_roads": stg_roads,
        "stg_traffic_counts": stg_counts,
        "road_density_by_borough": marts.road_density_by_borough(stg_roads, areas),
        "borough_traffic_summary": marts.borough_traffic_summary(stg_counts, areas),
        "borough_network_summary": marts.borough_network_summary(stg_roads),
    }


def run_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All twenty declared checks; every check is reported, failing or not."""
    return quality.quality_report(model_tables(spark, root), DECLARED_NOT_NULL, DECLARED_UNIQUE)


# Cross-check SQL (DuckDB dialect) for the raw-table declarations.
CHECK_NOT_NULL_SQL = """
SELECT 'road_loads' AS table_name, c.column_name, c.failures, c.failures = 0 AS passed
FROM (SELECT unnest([
        {'column_name': 'road_id', 'failures': count_if(road_id IS NULL)},
        {'column_name': 'geometry', 'failures': count_if(geometry IS NULL)}]) AS c FROM road_loads)
UNION ALL
SELECT 'count_loads', c.column_name, c.failures, c.failures = 0
FROM (SELECT unnest([
        {'column_name': 'count_point_id', 'failures': count_if(count_point_id IS NULL)},
        {'column_name': 'year', 'failures': count_if(year IS NULL)},
        {'column_name': 'latitude', 'failures': count_if(latitude IS NULL)},
        {'column_name': 'longitude', 'failures': count_if(longitude IS NULL)}]) AS c FROM count_loads)
"""

CHECK_UNIQUE_SQL = """
SELECT 'road_loads' AS table_name, 'road_id' AS column_name, count(*) AS failures,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicate_rows, count(*) = 0 AS passed
FROM (SELECT road_id, count(*) AS n FROM road_loads WHERE road_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'count_loads', 'count_point_id', count(*), CAST(coalesce(sum(n), 0) AS BIGINT), count(*) = 0
FROM (SELECT count_point_id, count(*) AS n FROM count_loads WHERE count_point_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
"""
