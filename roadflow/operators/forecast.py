"""Forecasts of next year's motor traffic at every count point.

A forecast mixes three plain answers: the point's newest flow, the mean of its own flows, and the mean
flow of its road type.  How much each one counts is settled on years that are already known: for a target
year, all mixes forecast the years before it, each from still older rows only, and the mix with the least
mean absolute error is used.  No row of the target year or later takes part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.session import shared_dir

TRIAL_YEARS = 3
STEPS = 8
ANSWERS = ("newest", "own_mean", "type_mean")
# Shares of the three answers in steps of an eighth.
MIXES = [(a / STEPS, b / STEPS, (STEPS - a - b) / STEPS) for a in range(STEPS, -1, -1) for b in range(STEPS - a, -1, -1)]


def _histories(flows: DataFrame, targets: list[int]) -> DataFrame:
    """For each target year and point with older flows: the three plain answers, and the actual flow if known."""
    older = flows.withColumn("target", F.explode(F.array(*map(F.lit, targets)))).where(F.col("year") < F.col("target"))
    points = older.groupBy("target", "count_point_id").agg(
        F.max_by("flow", "year").alias("newest"), F.avg("flow").alias("own_mean"), F.max_by("road_type", "year").alias("road_type")
    )
    types = older.groupBy("target", "road_type").agg(F.avg("flow").alias("type_mean"))
    actual = flows.select("count_point_id", F.col("year").alias("target"), F.col("flow").alias("actual"))
    return points.join(types, ["target", "road_type"]).join(actual, ["count_point_id", "target"], "left")


def _mixed(mix: tuple[float, ...]) -> Column:
    total = sum((F.col(name) * share for name, share in zip(ANSWERS, mix)), F.lit(0.0))
    return F.greatest(total, F.lit(0.0))


def forecast_count_flows(counts: DataFrame) -> DataFrame:
    """The flow expected at each count point in the latest known year and in the one after it.

    The latest year is forecast as if it were not known, with the flow that was counted beside it.
    """
    shared_dir(counts.sparkSession)
    latest = counts.agg(F.max("year").alias("year")).first()["year"]
    columns = ["count_point_id", F.col("target").cast("long").alias("year"), F.col("forecast").alias("forecast_motor_vehicles"), F.col("actual").alias("actual_motor_vehicles")]
    kind = F.coalesce("road_type", F.lit("")).alias("road_type")
    flows = counts.where(F.col("year").isNotNull() & F.col("all_motor_vehicles").isNotNull())
    flows = flows.select("count_point_id", "year", kind, F.col("all_motor_vehicles").alias("flow"))
    first = latest if latest is not None else 0
    trials = [first - i for i in range(TRIAL_YEARS, 0, -1)]
    histories = _histories(flows, [*trials, first, first + 1]).checkpoint()

    errors = [F.sum(F.abs(_mixed(mix) - F.col("actual"))).alias(str(i)) for i, mix in enumerate(MIXES)]
    tried = {row["target"]: row for row in histories.where("actual IS NOT NULL").groupBy("target").agg(*errors).collect()}  # one row a year

    def best(target: int) -> Column:
        known = [row for year, row in tried.items() if year < target]
        totals = [sum(row[str(i)] for row in known) for i in range(len(MIXES))]
        return _mixed(MIXES[totals.index(min(totals))])

    wanted = histories.where(F.col("target") >= first)
    return wanted.withColumn("forecast", F.when(F.col("target") == first, best(first)).otherwise(best(first + 1))).select(*columns)
