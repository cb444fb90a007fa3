"""The three summary tables (marts) behind the dashboard.

Each mart groups staged rows with Spark's partial/final hash aggregate, so a
hot borough is pre-aggregated on every map task before the shuffle.  The area
lookup joins *after* aggregation, against at most one row per group; Spark's
size-checked broadcast (adaptive execution) picks a broadcast hash join for a
small lookup and falls back to a sort-merge join for a large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.numeric import safe_ratio
from roadflow.schemas import NETWORK_SUMMARY_COLUMNS, ROAD_DENSITY_COLUMNS, TRAFFIC_SUMMARY_COLUMNS


def lookup_by_name(areas: DataFrame) -> DataFrame:
    """One lookup row per lower-cased area name (the least name wins a case clash)."""
    keyed = areas.select(
        F.lower("borough").alias("_key"),
        F.struct("borough", "area_km2", "latitude", "longitude").alias("_row"),
    ).filter(F.col("_key").isNotNull())
    return keyed.groupBy("_key").agg(F.min("_row").alias("_row")).select(
        "_key",
        F.col("_row.area_km2").alias("area_km2"),
        F.col("_row.latitude").alias("latitude"),
        F.col("_row.longitude").alias("longitude"),
    )


def with_lookup(grouped: DataFrame, areas: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join lookup columns by case-insensitive borough name."""
    lk = lookup_by_name(areas).select("_key", *columns)
    return grouped.join(lk, F.lower(grouped["borough"]) == lk["_key"], "left").drop("_key")


def borough_traffic_summary(stg_counts: DataFrame, areas: DataFrame) -> DataFrame:
    """Per (borough, year): points, flow totals, mean flows, cycle share and centroid."""
    grouped = (
        stg_counts.filter(F.col("borough").isNotNull())
        .groupBy("borough", "year")
        .agg(
            F.count(F.lit(1)).alias("count_points"),
            F.sum("all_motor_vehicles").alias("total_motor_vehicles"),
            F.sum("cars_and_taxis").alias("total_cars_and_taxis"),
            F.sum("pedal_cycles").alias("total_pedal_cycles"),
            F.sum("buses_and_coaches").alias("total_buses_and_coaches"),
            F.sum("lgvs").alias("total_lgvs"),
            F.sum("all_hgvs").alias("total_hgvs"),
            F.sum("two_wheeled_motor_vehicles").alias("total_two_wheeled_motor_vehicles"),
            F.round(F.avg("all_motor_vehicles"), 1).alias("avg_motor_vehicles_per_point"),
            F.round(F.avg("pedal_cycles"), 1).alias("avg_pedal_cycles_per_point"),
        )
        .withColumn(
            "cycle_share_pct",
            F.round(
                safe_ratio(
                    F.col("total_pedal_cycles"), F.col("total_pedal_cycles") + F.col("total_motor_vehicles")
                )
                * 100.0,
                2,
            ),
        )
    )
    return with_lookup(grouped, areas, ["latitude", "longitude"]).select(*TRAFFIC_SUMMARY_COLUMNS)


def usable_roads(stg: DataFrame, exclude=()) -> DataFrame:
    """Roads with a borough (not in ``exclude``), geometry text and a non-zero length."""
    cond = F.col("borough").isNotNull() & ~F.col("is_null_geom") & ~F.col("is_zero_length")
    if exclude:
        cond = cond & ~F.col("borough").isin(*exclude)
    return stg.filter(cond)


def exact_metres(col: str = "length_m"):
    """A length as a decimal number of metres, whose sums don't depend on the order of rows."""
    return F.col(col).cast("decimal(20,6)")


def kilometres(total_metres):
    """A decimal sum of metres as kilometres, rounded half away from zero to 3 decimals."""
    return F.round(total_metres / F.lit(1000), 3).cast("double")


def road_length_km(col: str = "length_m"):
    return kilometres(F.sum(exact_metres(col)))


def utc_date(ts):
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def road_density_by_borough(stg: DataFrame, areas: DataFrame) -> DataFrame:
    """Per (borough, road_type): usable roads, km, latest load date, area and km per km²."""
    grouped = (
        usable_roads(stg, exclude=("Unknown",))
        .groupBy("borough", "road_type")
        .agg(
            F.count(F.lit(1)).alias("road_count"),
            road_length_km().alias("total_length_km"),
            utc_date(F.max("loaded_at")).alias("loaded_date"),
        )
    )
    joined = with_lookup(grouped, areas, ["area_km2", "latitude", "longitude"])
    return joined.withColumn(
        "road_density_km_per_km2", F.round(safe_ratio(F.col("total_length_km"), F.col("area_km2")), 4)
    ).select(*ROAD_DENSITY_COLUMNS)


def borough_network_summary(stg: DataFrame) -> DataFrame:
    """Per borough: usable roads, distinct road types, km and mean centroid position."""
    return (
        usable_roads(stg)
        .groupBy("borough")
        .agg(
            F.count(F.lit(1)).alias("road_count"),
            F.count_distinct("road_type").alias("road_type_count"),
            road_length_km().alias("total_road_length_km"),
            F.avg("latitude").alias("latitude"),
            F.avg("longitude").alias("longitude"),
        )
        .select(*NETWORK_SUMMARY_COLUMNS)
    )
