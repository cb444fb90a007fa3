"""Staging: newest load per key, strict types and parsed geometry.

Both staged tables keep, per key, the row of the newest load.  Loads stamp
every row with one time, so rows of one load tie; the tie goes to the row
whose remaining columns are least in table order (NULL first, numbers by
value, text in binary order).  That makes the survivor a pure function of
the input, whatever the partitioning, merge order or retry.

Plan shape: ``row_number() = 1`` over a window compiles to a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each map
task sends at most one row per key; a hot key costs no more shuffle than a
cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import geometry as geo
from roadflow.functions.numeric import round_to_long
from roadflow.functions.wkt import parse_wkt
from roadflow.schemas import COUNT_LOAD_COLUMNS, FLOW_COLUMNS, STG_COUNT_COLUMNS, STG_ROAD_COLUMNS

COUNT_KEYS = ["count_point_id", "year"]
ROAD_KEYS = ["road_id"]
ROAD_LOAD_COLUMNS = ["road_id", "road_name", "road_type", "borough", "length_m", "geometry", "crs_source", "loaded_at"]


def preference_order(columns: list[str], keys: list[str], stamp: str = "loaded_at") -> list[Column]:
    """Sort order that ranks the preferred row of a key first: newest stamp, then least remaining columns."""
    rest = [c for c in columns if c not in keys and c != stamp]
    return [F.col(stamp).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]


def newest_per_key(df: DataFrame, keys: list[str], columns: list[str], stamp: str = "loaded_at") -> DataFrame:
    """One row per key: the first under :func:`preference_order`.  NULL keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*preference_order(columns, keys, stamp))
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def located(df: DataFrame) -> DataFrame:
    """Rows with both coordinates present; NaN counts as missing."""
    return df.filter(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~F.isnan("latitude")
        & ~F.isnan("longitude")
    )


def type_counts(df: DataFrame, extra=()) -> DataFrame:
    """Strict staged types for deduplicated count rows, in staged column order (plus ``extra``)."""
    whole = {c: round_to_long(F.col(c)) for c in ["easting", "northing"] + FLOW_COLUMNS}
    cols = []
    for name in STG_COUNT_COLUMNS:
        if name == "borough":
            cols.append(F.col("local_authority_name").alias("borough"))
        elif name == "geog":
            cols.append(parse_wkt(F.col("geometry")).alias("geog"))
        elif name in whole:
            cols.append(whole[name].alias(name))
        elif name in ("year", "region_id", "local_authority_id"):
            cols.append(F.col(name).cast("bigint").alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols, *extra)


def stg_traffic_counts(count_loads: DataFrame) -> DataFrame:
    """Staged counts: located rows, newest per (count_point_id, year), typed, geometry parsed.

    Locating comes before ranking, so a newer row without coordinates never
    hides an older located one.
    """
    raw = count_loads.select(*COUNT_LOAD_COLUMNS)
    return type_counts(newest_per_key(located(raw), COUNT_KEYS, COUNT_LOAD_COLUMNS))


def road_derived(df: DataFrame, extra=()) -> DataFrame:
    """Parsed geometry, centroid and flags for deduplicated road rows, in staged column order (plus ``extra``)."""
    parsed = df.withColumn("geog", parse_wkt(F.col("geometry")))
    with_centroid = parsed.withColumn("_c", geo.sphere_centroid(F.col("geog")))
    return with_centroid.select(
        *[
            F.col("_c.latitude").alias("latitude")
            if c == "latitude"
            else F.col("_c.longitude").alias("longitude")
            if c == "longitude"
            else F.col("geometry").isNull().alias("is_null_geom")
            if c == "is_null_geom"
            else (F.col("length_m").isNull() | (F.col("length_m") == 0.0)).alias("is_zero_length")
            if c == "is_zero_length"
            else F.col(c)
            for c in STG_ROAD_COLUMNS
        ],
        *extra,
    )


def stg_roads(road_loads: DataFrame) -> DataFrame:
    """Staged roads: rows with geometry text, newest per road_id, parsed, centroid, QA flags."""
    raw = road_loads.select(*ROAD_LOAD_COLUMNS).filter(F.col("geometry").isNotNull())
    return road_derived(newest_per_key(raw, ROAD_KEYS, ROAD_LOAD_COLUMNS))
