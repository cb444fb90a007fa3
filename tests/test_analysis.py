"""Hotspots, busiest roads, yearly change and forecasts: against SQL, hand-worked rows and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadflow.operators import forecast
from roadflow.plans.models import staged_counts
from tests.conftest import data_dir


def test_forecast_keeps_its_error_law(spark):
    """On the larger test tables, where the latest year has enough counted points."""
    counts = staged_counts(spark, data_dir("sf0.1")).checkpoint()
    rows = forecast.forecast_count_flows(counts).toPandas()
    latest = rows.year.min()
    assert set(rows.year) == {latest, latest + 1} and not rows.duplicated(["count_point_id", "year"]).any()
    assert rows.forecast_motor_vehicles.ge(0).all() and rows[rows.year > latest].actual_motor_vehicles.isna().all()
    known = rows[(rows.year == latest) & rows.actual_motor_vehicles.notna()].set_index("count_point_id")
    before = counts.where((F.col("year") < int(latest)) & F.col("all_motor_vehicles").isNotNull()).select("count_point_id", "year", "all_motor_vehicles").toPandas()
    newest = before.sort_values("year").groupby("count_point_id").all_motor_vehicles.last()
    error = lambda forecast: (known.actual_motor_vehicles.astype(float) - forecast).abs().mean()
    plain = min(error(before.all_motor_vehicles.mean()), error(newest.reindex(known.index)))
    assert error(known.forecast_motor_vehicles) <= 1.05 * plain


def test_forecast_ignores_the_target_year(spark):
    rows = [(p, y, "Major" if p < "c" else None, 100 * y % 700 + ord(p)) for p in "abcdef" for y in range(2015, 2021)] + [("new", 2020, "Minor", 7), ("gone", 2015, "Minor", -1)]
    counts = spark.createDataFrame(rows, "count_point_id string, year long, road_type string, all_motor_vehicles long")
    changed = counts.withColumn("all_motor_vehicles", F.when(F.col("year") == 2020, 10**6).otherwise(F.col("all_motor_vehicles")))
    pick = lambda df: {r.count_point_id: r.forecast_motor_vehicles for r in forecast.forecast_count_flows(df).where("year = 2020").collect()}
    assert pick(counts) == pick(changed) and set(pick(counts)) == {*"abcdef", "gone"}
    assert forecast.forecast_count_flows(counts.limit(0)).count() == 0
    one_year = {r.count_point_id: r.forecast_motor_vehicles for r in forecast.forecast_count_flows(counts.where("year = 2015")).collect()}
    assert set(one_year) == {*"abcdef", "gone"} and one_year["gone"] == 0
