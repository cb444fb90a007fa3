"""Declared data-quality checks: not-null and uniqueness, reported, never raised.

All not-null checks of one table run as a single aggregate pass
(``count_if`` per column).  A uniqueness check is a grouped count, partially
aggregated before its shuffle, so a value repeated in a third of the rows
costs one row per map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW_NOT_NULL = {"road_loads": ["road_id", "geometry"], "count_loads": ["count_point_id", "year", "latitude", "longitude"]}
RAW_UNIQUE = [("road_loads", "road_id"), ("count_loads", "count_point_id")]


def check_not_null(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per column: NULL count (NaN and '' are values) and pass flag."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(columns)])
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").cast("bigint").alias("failures"))
        for i, c in enumerate(columns)
    ]
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*entries))).withColumn(
        "passed", F.col("failures") == 0
    )


def check_unique(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Distinct non-NULL values seen in more than one row, and the rows carrying them."""
    dup = df.filter(F.col(column).isNotNull()).groupBy(column).count().filter(F.col("count") > 1)
    agg = dup.agg(
        F.count(F.lit(1)).cast("bigint").alias("failures"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        "failures",
        "duplicate_rows",
        (F.col("failures") == 0).alias("passed"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def checks_by_key(df: DataFrame, table_name: str, key: str, not_null: list[str]) -> DataFrame:
    """The uniqueness check on ``key`` and the not-null checks of ``not_null`` in one grouped pass.

    Rows are counted per key (partially aggregated before the shuffle, so a
    hot key costs one row per map task); the not-null counts are summed from
    the same per-key counts.  Output: (table_name, column_name, check_name,
    failures, passed).
    """
    k = F.col(key)
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null{i}") for i, c in enumerate(not_null)],
    )
    totals = per_key.agg(
        F.count_if(k.isNotNull() & (F.col("_n") > 1)).cast("bigint").alias("_dups"),
        *[F.coalesce(F.sum(f"_null{i}"), F.lit(0)).cast("bigint").alias(f"_null{i}") for i in range(len(not_null))],
    )
    entries = [F.struct(F.lit(key).alias("column_name"), F.lit("unique").alias("check_name"), F.col("_dups").alias("failures"))]
    entries += [
        F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("check_name"), F.col(f"_null{i}").alias("failures"))
        for i, c in enumerate(not_null)
    ]
    return totals.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*entries))).withColumn(
        "passed", F.col("failures") == 0
    )


def quality_report(tables: dict[str, DataFrame], not_null: dict[str, list[str]], unique: list[tuple[str, str]]) -> DataFrame:
    """Every declared check as (table_name, column_name, check_name, failures, passed).

    A table with a uniqueness check gets all its checks from one grouped
    pass; other tables get one aggregate pass for their not-null checks.
    """
    keyed = dict(unique)
    frames = []
    for table, col in unique:
        frames.append(checks_by_key(tables[table], table, col, not_null.get(table, [])))
    for table, cols in not_null.items():
        if table in keyed:
            continue
        frames.append(
            check_not_null(tables[table], table, cols).select(
                "table_name", "column_name", F.lit("not_null").alias("check_name"), "failures", "passed"
            )
        )
    return union_all(frames).select("table_name", "column_name", "check_name", "failures", "passed")
