"""Stand-in count points for a year with no fetched data.

Every value is a hash of (year, point index, column number) mapped to a
uniform draw, so the rows depend only on the parameters, never on how
``spark.range`` is partitioned or how often a task is retried.  Totals are
drawn independently of their parts, like the source's own stand-in rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.wkt import point_wkt
from roadflow.schemas import COUNT_LOAD_COLUMNS

# Integer ranges [low, high) of the stand-in values.
INTEGER_RANGES = {
    "local_authority_id": (1, 33),
    "easting": (503000, 561000),
    "northing": (155000, 200000),
    "pedal_cycles": (0, 500),
    "two_wheeled_motor_vehicles": (0, 300),
    "cars_and_taxis": (500, 20000),
    "buses_and_coaches": (10, 500),
    "lgvs": (50, 3000),
    "hgvs_2_rigid_axle": (0, 500),
    "hgvs_3_rigid_axle": (0, 200),
    "hgvs_4_or_more_rigid_axle": (0, 100),
    "hgvs_3_or_4_articulated_axle": (0, 150),
    "hgvs_5_articulated_axle": (0, 200),
    "hgvs_6_articulated_axle": (0, 100),
    "all_hgvs": (0, 1000),
    "all_motor_vehicles": (600, 25000),
}
# Real ranges [low, high).
REAL_RANGES = {"latitude": (51.28, 51.70), "longitude": (-0.51, 0.33), "link_length_km": (0.1, 5.0)}
ROAD_NUMBER_RANGE = (1, 400)
ROAD_CATEGORIES = ["PA", "PB", "TM", "TA", "TB", "TC", "U"]
ROAD_TYPES = ["Major", "Minor"]
ESTIMATION_METHODS = ["Counted", "Estimated"]
# Fixed values of every stand-in row.
FIXED = {
    "region_id": 6,
    "region_name": "Caldermere",
    "start_junction_road_name": "Junction A",
    "end_junction_road_name": "Junction B",
    "estimation_method_detailed": "Synthetic",
}
_LOWERED_WORDS = ("And", "Of", "Upon")
_MAX_NAMES = 10_000


def _uniform(year: int, salt: int) -> Column:
    """A draw in [0, 1) from (year, id, salt)."""
    h = F.xxhash64(F.lit(year), F.col("id"), F.lit(salt))
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


def _int_in(year: int, salt: int, low: int, high: int) -> Column:
    return (F.lit(low) + F.floor(_uniform(year, salt) * (high - low))).cast("bigint")


def _choice(year: int, salt: int, values: list[str]) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(_uniform(year, salt) * len(values)) + 1).cast("int"))


def area_names(areas: DataFrame) -> list[str]:
    """Lookup names with joining words lower-cased, as raw records spell them.

    The lookup is a fixed list of administrative areas; it is checked to be
    small before it is brought to the driver and embedded as a literal.
    """
    rows = areas.select("borough").where(F.col("borough").isNotNull()).distinct().limit(_MAX_NAMES + 1).collect()
    if len(rows) > _MAX_NAMES:
        raise ValueError("area lookup too large to embed")
    names = []
    for r in sorted(x.borough for x in rows):
        words = [w.lower() if w in _LOWERED_WORDS else w for w in r.split(" ")]
        names.append(" ".join(words))
    return names


def generate_count_points(
    spark: SparkSession, year: int, names: list[str], n: int = 500, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """``n`` stand-in count points for ``year``: ids CP<year><i:04d>, uniform values, fixed markers."""
    if loaded_at is None:
        raise ValueError("loaded_at is required")
    if not names:
        raise ValueError("at least one area name is needed")
    base = spark.range(n)
    salt = iter(range(1, 1000))
    cols: dict[str, Column] = {}
    for name in COUNT_LOAD_COLUMNS:
        if name == "count_point_id":
            cols[name] = F.format_string("CP%d%04d", F.lit(year), F.col("id"))
        elif name == "year":
            cols[name] = F.lit(year).cast("bigint")
        elif name in ("region_id",):
            cols[name] = F.lit(FIXED[name]).cast("bigint")
        elif name in FIXED:
            cols[name] = F.lit(FIXED[name])
        elif name == "local_authority_id":
            lo, hi = INTEGER_RANGES[name]
            cols[name] = _int_in(year, next(salt), lo, hi)
        elif name == "local_authority_name":
            cols[name] = _choice(year, next(salt), names)
        elif name == "road_name":
            lo, hi = ROAD_NUMBER_RANGE
            cols[name] = F.concat(F.lit("A"), _int_in(year, next(salt), lo, hi).cast("string"))
        elif name == "road_category":
            cols[name] = _choice(year, next(salt), ROAD_CATEGORIES)
        elif name == "road_type":
            cols[name] = _choice(year, next(salt), ROAD_TYPES)
        elif name == "estimation_method":
            cols[name] = _choice(year, next(salt), ESTIMATION_METHODS)
        elif name in INTEGER_RANGES:
            lo, hi = INTEGER_RANGES[name]
            cols[name] = _int_in(year, next(salt), lo, hi).cast("double")
        elif name in REAL_RANGES:
            lo, hi = REAL_RANGES[name]
            v = F.lit(lo) + _uniform(year, next(salt)) * (hi - lo)
            cols[name] = F.round(v, 3) if name == "link_length_km" else v
        elif name == "geometry":
            continue
        elif name == "loaded_at":
            cols[name] = F.lit(loaded_at).cast("timestamp")
    with_values = base.select("id", *[c.alias(k) for k, c in cols.items()])
    return with_values.withColumn("geometry", point_wkt(F.col("longitude"), F.col("latitude"))).select(
        *COUNT_LOAD_COLUMNS
    )
