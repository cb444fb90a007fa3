"""Jobs that build the staged tables and the three marts from the raw tables.

Each ``run_*`` function takes a session and the folder holding the raw
tables, runs one model end to end and returns its result.  Marts are written
to a fresh folder under the session's shared folder and returned as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow import sinks
from roadflow.operators import marts, staging
from roadflow.session import new_run_dir
from roadflow.sources import tables


def staged_counts(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_traffic_counts(tables.count_loads(spark, root))


def staged_roads(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_roads(tables.road_loads(spark, root))


def run_stg_traffic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Staged traffic counts, published as the view ``stg_traffic_counts``."""
    return sinks.publish_view(staged_counts(spark, root), "stg_traffic_counts")


def run_stg_roads(spark: SparkSession, root: str) -> DataFrame:
    """Staged roads, published as the view ``stg_roads``."""
    return sinks.publish_view(staged_roads(spark, root), "stg_roads")


def traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """The borough traffic summary, lazily, from the raw counts and the area lookup."""
    return marts.borough_traffic_summary(staged_counts(spark, root), tables.borough_areas(spark, root))


def write_traffic_summary(summary: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    return sinks.write_clustered(summary, f"{out_dir}/mart_borough_traffic_summary", ["borough"])


def write_road_density(density: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    return sinks.write_date_partitioned(
        density, f"{out_dir}/mart_road_density_by_borough", "loaded_date", ["borough", "road_type"]
    )


def write_network_summary(network: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    return sinks.write_clustered(network, f"{out_dir}/mart_borough_network_summary", ["borough"])


def run_borough_traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: per borough and year flow totals, means, cycle share and centroid, written clustered."""
    out, _ = write_traffic_summary(traffic_summary(spark, root), new_run_dir(spark, "traffic-summary"))
    return out


def run_road_density_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Road km per km² by borough and road type, written partitioned by load date."""
    density = marts.road_density_by_borough(staged_roads(spark, root), tables.borough_areas(spark, root))
    out, _ = write_road_density(density, new_run_dir(spark, "road-density"))
    return out


def run_borough_network_summary(spark: SparkSession, root: str) -> DataFrame:
    """Road count, road types, km and mean centroid per borough, written clustered."""
    network = marts.borough_network_summary(staged_roads(spark, root))
    out, _ = write_network_summary(network, new_run_dir(spark, "network-summary"))
    return out


# Cross-check SQL (DuckDB dialect) over the raw tables registered as views under
# their own names.  Written independently of the DataFrame code above.  DuckDB's
# round() is not half-up on the shortest decimal form, so values are rounded as
# decimals, and its sum(bigint) is a 128-bit integer, so sums are cast back.
_RAW_COUNT_COLS = ", ".join(staging.COUNT_LOAD_COLUMNS)
_COUNT_TIE = ", ".join(f"{c} ASC NULLS FIRST" for c in staging.COUNT_LOAD_COLUMNS if c not in ("count_point_id", "year", "loaded_at"))
_ROAD_TIE = ", ".join(f"{c} ASC NULLS FIRST" for c in staging.ROAD_LOAD_COLUMNS if c not in ("road_id", "loaded_at"))


def decimal_round_sql(expr: str, digits: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 12)), {digits}) AS DOUBLE)"


STAGED_COUNTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT {_RAW_COUNT_COLS},
         row_number() OVER (PARTITION BY count_point_id, year ORDER BY loaded_at DESC, {_COUNT_TIE}) AS rn
  FROM count_loads
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
) WHERE rn = 1
"""

BOROUGH_TRAFFIC_SUMMARY_SQL = f"""
WITH stg AS ({STAGED_COUNTS_SQL}),
typed AS (
  SELECT local_authority_name AS borough, year,
         CAST(round(all_motor_vehicles) AS BIGINT) AS all_motor_vehicles,
         CAST(round(cars_and_taxis) AS BIGINT) AS cars_and_taxis,
         CAST(round(pedal_cycles) AS BIGINT) AS pedal_cycles,
         CAST(round(buses_and_coaches) AS BIGINT) AS buses_and_coaches,
         CAST(round(lgvs) AS BIGINT) AS lgvs,
         CAST(round(all_hgvs) AS BIGINT) AS all_hgvs,
         CAST(round(two_wheeled_motor_vehicles) AS BIGINT) AS two_wheeled_motor_vehicles
  FROM stg WHERE local_authority_name IS NOT NULL
),
g AS (
  SELECT borough, year, count(*) AS count_points,
         CAST(sum(all_motor_vehicles) AS BIGINT) AS total_motor_vehicles,
         CAST(sum(cars_and_taxis) AS BIGINT) AS total_cars_and_taxis,
         CAST(sum(pedal_cycles) AS BIGINT) AS total_pedal_cycles,
         CAST(sum(buses_and_coaches) AS BIGINT) AS total_buses_and_coaches,
         CAST(sum(lgvs) AS BIGINT) AS total_lgvs,
         CAST(sum(all_hgvs) AS BIGINT) AS total_hgvs,
         CAST(sum(two_wheeled_motor_vehicles) AS BIGINT) AS total_two_wheeled_motor_vehicles,
         {decimal_round_sql("avg(all_motor_vehicles)", 1)} AS avg_motor_vehicles_per_point,
         {decimal_round_sql("avg(pedal_cycles)", 1)} AS avg_pedal_cycles_per_point
  FROM typed GROUP BY borough, year
),
lk AS (SELECT lower(borough) AS k, min(latitude) AS latitude, min(longitude) AS longitude FROM borough_areas GROUP BY 1)
SELECT g.*,
       CASE WHEN total_pedal_cycles + total_motor_vehicles = 0 THEN NULL
            ELSE {decimal_round_sql("total_pedal_cycles / (total_pedal_cycles + total_motor_vehicles) * 100.0", 2)} END
         AS cycle_share_pct,
       lk.latitude, lk.longitude
FROM g LEFT JOIN lk ON lower(g.borough) = lk.k
"""

STAGED_ROAD_ROWS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY road_id ORDER BY loaded_at DESC, {_ROAD_TIE}) AS rn
  FROM road_loads WHERE geometry IS NOT NULL
) WHERE rn = 1
"""

ROAD_DENSITY_BY_BOROUGH_SQL = f"""
WITH stg AS ({STAGED_ROAD_ROWS_SQL}),
g AS (
  SELECT borough, road_type, count(*) AS road_count,
         {decimal_round_sql("sum(length_m) / 1000.0", 3)} AS total_length_km,
         CAST(max(loaded_at) AT TIME ZONE 'UTC' AS DATE) AS loaded_date
  FROM stg
  WHERE borough IS NOT NULL AND borough <> 'Unknown' AND length_m IS NOT NULL AND length_m <> 0
  GROUP BY borough, road_type
),
lk AS (SELECT lower(borough) AS k, min(area_km2) AS area_km2, min(latitude) AS latitude, min(longitude) AS longitude
       FROM borough_areas GROUP BY 1)
SELECT g.borough, g.road_type, g.road_count, g.total_length_km, lk.area_km2,
       CASE WHEN lk.area_km2 IS NULL OR lk.area_km2 = 0 THEN NULL
            ELSE {decimal_round_sql("g.total_length_km / lk.area_km2", 4)} END AS road_density_km_per_km2,
       g.loaded_date, lk.latitude, lk.longitude
FROM g LEFT JOIN lk ON lower(g.borough) = lk.k
"""
