"""Structured Streaming upkeep of the staged tables, and of the marts built on them.

The loads table is read as a file stream.  Per key, a streaming aggregation
keeps the preferred raw row in the state store (``min`` of a struct that
sorts newest stamp first, then least remaining columns), so late rows are
applied by their stamp, not by their arrival.  Each micro-batch's changed
keys are merged into the staged table (see :mod:`roadflow.streaming.upsert`).

Marts follow by signed changes.  Before a batch is merged, the staged rows that its keys have so far (-1) and
will have (+1) are written to a change log under the batch's number.  Summed up per group, they turn the
marts' state, a small table of counts and sums, into its next version.  Groups whose count reaches zero
disappear.  The changed parts of a mart are then rewritten from that version.

A batch that was stopped anywhere is run again by Spark with the same number.  Each step that had finished is
recognised by its number and read instead of repeated, and the last one, rewriting parts of the mart, can be repeated freely.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import marts
from roadflow.schemas import NETWORK_SUMMARY_COLUMNS, ROAD_DENSITY_COLUMNS, TABLE_SCHEMAS, TRAFFIC_SUMMARY_COLUMNS
from roadflow.session import shared_dir
from roadflow.sinks import complete_tables, table_written, write_table
from roadflow.sources import tables
from roadflow.streaming import upsert
from roadflow.streaming.upsert import StagedKind

_MAX_MICROS = (1 << 63) - 1


def preferred_row(kind: StagedKind):
    """A struct whose minimum is the preferred raw row of a key."""
    rest = [c for c in kind.raw_columns if c not in kind.keys and c != "loaded_at"]
    neg = F.coalesce(-F.unix_micros(F.col("loaded_at")), F.lit(_MAX_MICROS))
    return F.struct(neg.alias("_neg"), *[F.col(c) for c in rest], F.col("loaded_at"))


def stream_winners(stream: DataFrame, kind: StagedKind) -> DataFrame:
    """Streaming aggregation: per key, the preferred eligible raw row so far."""
    eligible = kind.eligible(stream.select(*kind.raw_columns))
    best = eligible.groupBy(*kind.keys).agg(F.min(preferred_row(kind)).alias("_best"))
    return best.select(
        *[F.col(c) if c in kind.keys else F.col("_best")[c].alias(c) for c in kind.raw_columns]
    )


def read_loads_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """The Parquet files of one loads table under ``folder``, read as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return tables.load_landed(spark, reader, folder, table)


def _change_log(spark: SparkSession, staged_path: str, changed: DataFrame, kind: StagedKind, number: int) -> DataFrame:
    """The staged rows that the changed keys had before the batch and have after it, with ``_sign`` -1 and 1."""
    path = f"{staged_path}_changes/batch-{number:09d}"
    if not table_written(spark, path):
        changes = kind.derive(changed).select(*kind.staged_columns, F.lit(1).alias("_sign"))
        if upsert.is_written(spark, staged_path):
            before = upsert.read_staged(spark, staged_path, kind, keys=changed)
            changes = changes.unionByName(before.withColumn("_sign", F.lit(-1)))
        write_table(changes, path)
    return spark.read.parquet(path)


def run_stream(
    spark: SparkSession,
    source_folder: str,
    table: str,
    kind: StagedKind,
    staged_path: str,
    checkpoint: str,
    on_change: Callable[[SparkSession, DataFrame, int], None] | None = None,
    max_files: int | None = None,
) -> None:
    """Process every file now available, then stop; rerunning resumes from the checkpoint.

    ``on_change`` gets each batch's signed changes and number, after they are merged.  The staged table must be
    this stream's alone, since its state decides which rows are the newest.
    """

    def apply(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        shared_dir(session)
        changed = batch.checkpoint()
        if changed.isEmpty():
            return
        changes = _change_log(session, staged_path, changed, kind, number) if on_change else None
        upsert.merge_rows(session, staged_path, changed, kind, number)
        if on_change:
            on_change(session, changes, number)

    query = (
        stream_winners(read_loads_stream(spark, source_folder, table, max_files), kind)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- mart state by signed changes


def _next_state(spark: SparkSession, state_path: str, deltas: DataFrame, keys: list[str], number: int) -> tuple[DataFrame | None, DataFrame]:
    """The state before and after batch ``number``; groups with no rows left are dropped."""
    path = f"{state_path}/batch-{number:09d}"
    earlier = [p for p in complete_tables(spark, state_path) if p.rsplit("/", 1)[1] < f"batch-{number:09d}"]
    state = spark.read.parquet(earlier[-1]) if earlier else None
    if not table_written(spark, path):
        merged = deltas
        if state is not None:
            cond = [state[k].eqNullSafe(deltas[k]) for k in keys]
            sums = [(F.coalesce(state[m], F.lit(0)) + F.coalesce(deltas[m], F.lit(0))).alias(m) for m in deltas.columns if m not in keys]
            merged = state.join(deltas, cond, "full_outer").select(*[F.coalesce(state[k], deltas[k]).alias(k) for k in keys], *sums)
        write_table(merged.where("n <> 0"), path)
    return state, spark.read.parquet(path)


_TRAFFIC_SUMS = [
    ("all_motor_vehicles", "total_motor_vehicles"),
    ("cars_and_taxis", "total_cars_and_taxis"),
    ("pedal_cycles", "total_pedal_cycles"),
    ("buses_and_coaches", "total_buses_and_coaches"),
    ("lgvs", "total_lgvs"),
    ("all_hgvs", "total_hgvs"),
    ("two_wheeled_motor_vehicles", "total_two_wheeled_motor_vehicles"),
]


def traffic_deltas(rows: DataFrame) -> DataFrame:
    s = F.col("_sign")
    aggs = [F.sum(s).cast("bigint").alias("n")]
    for src, _ in _TRAFFIC_SUMS:
        aggs.append(F.sum(F.col(src) * s).cast("bigint").alias(f"s_{src}"))
        aggs.append(F.sum(F.when(F.col(src).isNotNull(), s).otherwise(0)).cast("bigint").alias(f"c_{src}"))
    return rows.filter(F.col("borough").isNotNull()).groupBy("borough", "year").agg(*aggs)


def traffic_from_state(state: DataFrame, areas: DataFrame) -> DataFrame:
    cols = [F.col("borough"), F.col("year"), F.col("n").alias("count_points")]
    for src, name in _TRAFFIC_SUMS:
        cols.append(F.when(F.col(f"c_{src}") > 0, F.col(f"s_{src}")).alias(name))
    grouped = state.select(
        *cols,
        F.round(F.try_divide(F.col("s_all_motor_vehicles").cast("double"), F.nullif(F.col("c_all_motor_vehicles"), F.lit(0))), 1).alias(
            "avg_motor_vehicles_per_point"
        ),
        F.round(F.try_divide(F.col("s_pedal_cycles").cast("double"), F.nullif(F.col("c_pedal_cycles"), F.lit(0))), 1).alias(
            "avg_pedal_cycles_per_point"
        ),
    )
    share = marts.safe_ratio(F.col("total_pedal_cycles"), F.col("total_pedal_cycles") + F.col("total_motor_vehicles"))
    with_share = grouped.withColumn("cycle_share_pct", F.round(share * 100.0, 2))
    return marts.with_lookup(with_share, areas, ["latitude", "longitude"]).select(*TRAFFIC_SUMMARY_COLUMNS)


def density_deltas(rows: DataFrame) -> DataFrame:
    s = F.col("_sign")
    usable = marts.usable_roads(rows, exclude=("Unknown",))
    return usable.groupBy("borough", "road_type", "loaded_at").agg(
        F.sum(s).cast("bigint").alias("n"), F.sum(marts.exact_metres() * s).alias("s_len")
    )


def density_from_state(state: DataFrame, areas: DataFrame) -> DataFrame:
    grouped = state.groupBy("borough", "road_type").agg(
        F.sum("n").cast("bigint").alias("road_count"),
        marts.kilometres(F.sum("s_len")).alias("total_length_km"),
        marts.utc_date(F.max("loaded_at")).alias("loaded_date"),
    )
    joined = marts.with_lookup(grouped, areas, ["area_km2", "latitude", "longitude"])
    return joined.withColumn(
        "road_density_km_per_km2", F.round(marts.safe_ratio(F.col("total_length_km"), F.col("area_km2")), 4)
    ).select(*ROAD_DENSITY_COLUMNS)


def network_deltas(rows: DataFrame) -> DataFrame:
    s = F.col("_sign")
    usable = marts.usable_roads(rows)
    return usable.groupBy("borough", "road_type").agg(
        F.sum(s).cast("bigint").alias("n"),
        F.sum(marts.exact_metres() * s).alias("s_len"),
        F.sum(F.col("latitude") * s).alias("s_lat"),
        F.sum(F.when(F.col("latitude").isNotNull(), s).otherwise(0)).cast("bigint").alias("c_lat"),
        F.sum(F.col("longitude") * s).alias("s_lon"),
        F.sum(F.when(F.col("longitude").isNotNull(), s).otherwise(0)).cast("bigint").alias("c_lon"),
    )


def network_from_state(state: DataFrame) -> DataFrame:
    grouped = state.groupBy("borough").agg(
        F.sum("n").cast("bigint").alias("road_count"),
        F.count_distinct("road_type").cast("bigint").alias("road_type_count"),
        marts.kilometres(F.sum("s_len")).alias("total_road_length_km"),
        F.try_divide(F.sum("s_lat"), F.nullif(F.sum("c_lat"), F.lit(0)).cast("double")).alias("latitude"),
        F.try_divide(F.sum("s_lon"), F.nullif(F.sum("c_lon"), F.lit(0)).cast("double")).alias("longitude"),
    )
    return grouped.select(*NETWORK_SUMMARY_COLUMNS)


MART_SPECS = {
    "traffic": (["borough", "year"], traffic_deltas),
    "density": (["borough", "road_type", "loaded_at"], density_deltas),
    "network": (["borough", "road_type"], network_deltas),
}


MART_GROUP_BUCKETS = 16


def rewrite_partitions(mart: DataFrame, path: str, part_col: str, affected: DataFrame) -> None:
    """Rewrite the partitions of ``path`` named in ``affected``, from the full new mart.

    A partition that becomes empty gets one row without a borough, which readers skip, because an overwrite
    leaves alone what it writes no rows to.
    """
    touched = affected.select(part_col).distinct().checkpoint()
    markers = touched.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name != part_col else F.col(part_col) for f in mart.schema])
    rows = mart.join(touched, part_col, "left_semi").select(*mart.columns).unionByName(markers)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part_col).parquet(path)


def _group_bucket():
    return F.pmod(F.xxhash64(F.col("borough")), F.lit(MART_GROUP_BUCKETS)).cast("int")


def mart_updater(kind_name: str, state_path: str, mart_path: str, derive: Callable[[DataFrame], DataFrame], partition_by=None):
    """A change handler that folds signed changes into the state and rewrites the changed mart partitions.

    Marts partitioned by ``partition_by`` (the load date) rewrite the dates
    their changed groups had before or have now; the others are stored by a
    hash bucket of the borough and rewrite the buckets of changed boroughs.
    """
    keys, delta_fn = MART_SPECS[kind_name]

    def on_change(spark: SparkSession, changes: DataFrame, number: int) -> None:
        deltas = delta_fn(changes).checkpoint()
        before, after = _next_state(spark, state_path, deltas, keys, number)
        mart = derive(after)
        changed = deltas.select("borough", *([k for k in ("road_type", "year") if k in keys])).distinct()
        if partition_by:
            in_changed = lambda df: df.join(changed, [df[c].eqNullSafe(changed[c]) for c in changed.columns], "left_semi").select(partition_by)
            affected = in_changed(mart)
            if before is not None:
                affected = affected.unionByName(in_changed(derive(before)))
            rewrite_partitions(mart, mart_path, partition_by, affected)
        else:
            rewrite_partitions(mart.withColumn("_bucket", _group_bucket()), mart_path, "_bucket", changed.withColumn("_bucket", _group_bucket()))

    return on_change


def read_mart(spark: SparkSession, path: str, columns: list[str], schema=None) -> DataFrame:
    """A streamed mart as stored, in its published columns."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).where(F.col("borough").isNotNull()).select(*columns)
