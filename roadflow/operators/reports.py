"""Dashboard queries over the borough traffic summary.

The summary has one row per (borough, year), so one year is a small table.
Orderings are total (metric, then borough in binary order), which makes top-k
and paging deterministic.  Top-k and paging run as ``TakeOrderedAndProject``
(a per-partition top-k merged on one task), bounded by k or page x size rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.numeric import safe_ratio
from roadflow.schemas import TRAFFIC_SUMMARY_COLUMNS

NUMERIC_SUMMARY_COLUMNS = [
    c for c in TRAFFIC_SUMMARY_COLUMNS if c not in ("borough",)
]
LEADER_METRICS = (
    "cycle_share_pct",
    "total_buses_and_coaches",
    "count_points",
    "avg_motor_vehicles_per_point",
    "avg_pedal_cycles_per_point",
)


def borough_drilldown(summary: DataFrame, year: int, borough: str | None = None) -> DataFrame:
    """The year's summary rows, or only the row of ``borough`` (matched exactly)."""
    out = summary.filter(F.col("year") == F.lit(year))
    if borough is not None:
        out = out.filter(F.col("borough") == F.lit(borough))
    return out


def kpi_summary(summary: DataFrame, year: int, borough: str | None = None) -> DataFrame:
    """One row of headline totals; the cycle share comes from the totals, not from row shares."""
    rows = borough_drilldown(summary, year, borough)
    return rows.agg(
        F.sum("total_motor_vehicles").alias("total_motor_vehicles"),
        F.sum("total_pedal_cycles").alias("total_pedal_cycles"),
        F.sum("total_buses_and_coaches").alias("total_buses_and_coaches"),
        F.coalesce(F.sum("count_points"), F.lit(0)).cast("bigint").alias("count_points"),
    ).withColumn(
        "cycle_share_pct",
        F.round(
            safe_ratio(F.col("total_pedal_cycles"), F.col("total_pedal_cycles") + F.col("total_motor_vehicles"))
            * 100.0,
            2,
        ),
    )


def _order(metric: str, ascending: bool = False) -> list[Column]:
    m = F.col(metric)
    first = m.asc_nulls_last() if ascending else m.desc_nulls_last()
    return [first, F.col("borough").asc_nulls_last()]


def top_boroughs(
    summary: DataFrame, year: int, k: int = 10, metric: str = "total_motor_vehicles", borough: str | None = None
) -> DataFrame:
    """The k leading boroughs by ``metric``, descending, NULLs last; rank, borough, value."""
    if metric not in NUMERIC_SUMMARY_COLUMNS:
        raise ValueError(f"metric must be a numeric summary column, not {metric!r}")
    if k < 0:
        raise ValueError("k must be non-negative")
    rows = borough_drilldown(summary, year, borough)
    top = rows.orderBy(*_order(metric)).limit(k)
    w = Window.orderBy(*_order(metric))
    return top.select(
        F.row_number().over(w).cast("bigint").alias("rank"),
        F.col("borough"),
        F.col(metric).cast("double").alias("value"),
    )


def borough_leaders(summary: DataFrame, year: int, metric: str = "cycle_share_pct", k: int = 10) -> DataFrame:
    """Top boroughs by one of the leader metrics; any other metric is an error."""
    if metric not in LEADER_METRICS:
        raise ValueError(f"metric must be one of {', '.join(LEADER_METRICS)}, not {metric!r}")
    return top_boroughs(summary, year, k=k, metric=metric)


def borough_rankings(
    summary: DataFrame,
    year: int,
    by: str = "total_motor_vehicles",
    ascending: bool = False,
    page: int = 1,
    size: int = 25,
    borough: str | None = None,
) -> DataFrame:
    """The year's summary sorted on ``by`` (NULLs last either way), numbered, one page of it."""
    if by not in TRAFFIC_SUMMARY_COLUMNS:
        raise ValueError(f"by must be a summary column, not {by!r}")
    if page < 1 or size < 0:
        raise ValueError("page starts at 1 and size is non-negative")
    rows = borough_drilldown(summary, year, borough)
    order = _order(by, ascending)
    head = rows.orderBy(*order).limit(page * size)
    w = Window.orderBy(*order)
    numbered = head.withColumn("position", F.row_number().over(w).cast("bigint"))
    return numbered.filter(F.col("position") > (page - 1) * size).select("position", *TRAFFIC_SUMMARY_COLUMNS)


_TYPES = [
    ("cars_and_taxis", "total_cars_and_taxis"),
    ("lgvs", "total_lgvs"),
    ("hgvs", "total_hgvs"),
    ("two_wheeled_motor_vehicles", "total_two_wheeled_motor_vehicles"),
    ("pedal_cycles", "total_pedal_cycles"),
    ("buses_and_coaches", "total_buses_and_coaches"),
]
_GROUPS = [("commercial", ["lgvs", "hgvs"]), ("active", ["pedal_cycles", "buses_and_coaches"])]


def vehicle_composition(summary: DataFrame, year: int, borough: str | None = None) -> DataFrame:
    """Eight rows: the share of six vehicle types and two groups in the year's total flow."""
    rows = borough_drilldown(summary, year, borough)
    totals = rows.agg(
        *[F.coalesce(F.sum(src), F.lit(0)).cast("bigint").alias(name) for name, src in _TYPES]
    )
    denom = sum((F.col(name) for name, _ in _TYPES), F.lit(0))
    entries = [F.struct(F.lit(n).alias("category"), F.lit("type").alias("category_kind"), F.col(n).alias("total")) for n, _ in _TYPES]
    entries += [
        F.struct(
            F.lit(g).alias("category"),
            F.lit("group").alias("category_kind"),
            sum((F.col(m) for m in members), F.lit(0)).alias("total"),
        )
        for g, members in _GROUPS
    ]
    exploded = totals.select(denom.alias("_denom"), F.inline(F.array(*entries)))
    return exploded.select(
        "category",
        "category_kind",
        F.col("total").cast("bigint").alias("total"),
        F.round(safe_ratio(F.col("total"), F.col("_denom")) * 100.0, 2).alias("pct"),
    )
