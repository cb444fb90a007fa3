"""Dashboard jobs: headline figures, rankings and composition for one year.

With no year given, a job reports the latest year present in the summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import reports
from roadflow.plans.models import BOROUGH_TRAFFIC_SUMMARY_SQL, decimal_round_sql, traffic_summary
from roadflow.session import shared_dir


def _resolved(summary: DataFrame, year: int | None):
    """The summary and the year to report; with no year, the latest one present.

    The summary (one row per borough and year) is checkpointed once, so the
    latest year, a single value, is read from that copy instead of the
    summary being computed twice.
    """
    if year is not None:
        return summary, year
    shared_dir(summary.sparkSession)
    pinned = summary.checkpoint()
    latest = pinned.agg(F.max("year").alias("y")).first()["y"]
    return pinned, latest


def run_kpi_summary(spark: SparkSession, root: str, year: int | None = None, borough: str | None = None) -> DataFrame:
    frame, y = _resolved(traffic_summary(spark, root), year)
    return reports.kpi_summary(frame, y, borough)


def run_top_boroughs(
    spark: SparkSession,
    root: str,
    year: int | None = None,
    k: int = 10,
    metric: str = "total_motor_vehicles",
    borough: str | None = None,
) -> DataFrame:
    frame, y = _resolved(traffic_summary(spark, root), year)
    return reports.top_boroughs(frame, y, k=k, metric=metric, borough=borough)


def run_vehicle_composition(
    spark: SparkSession, root: str, year: int | None = None, borough: str | None = None
) -> DataFrame:
    frame, y = _resolved(traffic_summary(spark, root), year)
    return reports.vehicle_composition(frame, y, borough)


def run_borough_rankings(
    spark: SparkSession,
    root: str,
    year: int | None = None,
    by: str = "total_motor_vehicles",
    ascending: bool = False,
    page: int = 1,
    size: int = 25,
    borough: str | None = None,
) -> DataFrame:
    frame, y = _resolved(traffic_summary(spark, root), year)
    return reports.borough_rankings(frame, y, by=by, ascending=ascending, page=page, size=size, borough=borough)


def run_borough_drilldown(
    spark: SparkSession, root: str, year: int | None = None, borough: str | None = None
) -> DataFrame:
    frame, y = _resolved(traffic_summary(spark, root), year)
    return reports.borough_drilldown(frame, y, borough)


def run_borough_leaders(
    spark: SparkSession, root: str, year: int | None = None, metric: str = "cycle_share_pct", k: int = 10
) -> DataFrame:
    frame, y = _resolved(traffic_summary(spark, root), year)
    return reports.borough_leaders(frame, y, metric=metric, k=k)


# Cross-check SQL (DuckDB dialect) for the default parameters: the latest year,
# all boroughs, k = 10, page 1 of 25.
_SUMMARY = f"({BOROUGH_TRAFFIC_SUMMARY_SQL})"
_YEAR = f"(SELECT * FROM {_SUMMARY} WHERE year = (SELECT max(year) FROM {_SUMMARY}))"


def _share_sql(c: str, m: str) -> str:
    return f"CASE WHEN {c} + {m} = 0 THEN NULL ELSE {decimal_round_sql(f'{c} / ({c} + {m}) * 100.0', 2)} END"


KPI_SUMMARY_SQL = f"""
SELECT CAST(sum(total_motor_vehicles) AS BIGINT) AS total_motor_vehicles,
       CAST(sum(total_pedal_cycles) AS BIGINT) AS total_pedal_cycles,
       CAST(sum(total_buses_and_coaches) AS BIGINT) AS total_buses_and_coaches,
       CAST(coalesce(sum(count_points), 0) AS BIGINT) AS count_points,
       {_share_sql("CAST(sum(total_pedal_cycles) AS BIGINT)", "CAST(sum(total_motor_vehicles) AS BIGINT)")} AS cycle_share_pct
FROM {_YEAR}
"""

TOP_BOROUGHS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_motor_vehicles DESC NULLS LAST, borough ASC) AS rank,
       borough, CAST(total_motor_vehicles AS DOUBLE) AS value
FROM {_YEAR}
ORDER BY rank LIMIT 10
"""

BOROUGH_LEADERS_SQL = f"""
SELECT row_number() OVER (ORDER BY cycle_share_pct DESC NULLS LAST, borough ASC) AS rank,
       borough, CAST(cycle_share_pct AS DOUBLE) AS value
FROM {_YEAR}
ORDER BY rank LIMIT 10
"""

BOROUGH_RANKINGS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_motor_vehicles DESC NULLS LAST, borough ASC) AS position, *
  FROM {_YEAR}
) WHERE position <= 25
"""

BOROUGH_DRILLDOWN_SQL = f"SELECT * FROM {_YEAR}"

VEHICLE_COMPOSITION_SQL = f"""
WITH t AS (
  SELECT CAST(coalesce(sum(total_cars_and_taxis), 0) AS BIGINT) AS cars_and_taxis,
         CAST(coalesce(sum(total_lgvs), 0) AS BIGINT) AS lgvs,
         CAST(coalesce(sum(total_hgvs), 0) AS BIGINT) AS hgvs,
         CAST(coalesce(sum(total_two_wheeled_motor_vehicles), 0) AS BIGINT) AS two_wheeled_motor_vehicles,
         CAST(coalesce(sum(total_pedal_cycles), 0) AS BIGINT) AS pedal_cycles,
         CAST(coalesce(sum(total_buses_and_coaches), 0) AS BIGINT) AS buses_and_coaches
  FROM {_YEAR}
), d AS (
  SELECT *, cars_and_taxis + lgvs + hgvs + two_wheeled_motor_vehicles + pedal_cycles + buses_and_coaches AS denom FROM t
), rows AS (
  SELECT 'cars_and_taxis' AS category, 'type' AS category_kind, cars_and_taxis AS total, denom FROM d
  UNION ALL SELECT 'lgvs', 'type', lgvs, denom FROM d
  UNION ALL SELECT 'hgvs', 'type', hgvs, denom FROM d
  UNION ALL SELECT 'two_wheeled_motor_vehicles', 'type', two_wheeled_motor_vehicles, denom FROM d
  UNION ALL SELECT 'pedal_cycles', 'type', pedal_cycles, denom FROM d
  UNION ALL SELECT 'buses_and_coaches', 'type', buses_and_coaches, denom FROM d
  UNION ALL SELECT 'commercial', 'group', lgvs + hgvs, denom FROM d
  UNION ALL SELECT 'active', 'group', pedal_cycles + buses_and_coaches, denom FROM d
)
SELECT category, category_kind, CAST(total AS BIGINT) AS total,
       CASE WHEN denom = 0 THEN NULL ELSE {decimal_round_sql("total / denom * 100.0", 2)} END AS pct
FROM rows
"""
