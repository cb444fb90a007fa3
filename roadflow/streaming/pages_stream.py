"""Continuous ingest of landed count pages, one fetch run at a time.

Rows of the pages table arrive as a file stream in any order.  A stateful
function keyed by run keeps, per page number, only the newest successful
fetch's position, readability and stop count (a few numbers per page, never
the bodies).  As soon as pages 1 through the run's stop page are all present
the run is complete: its id is emitted once and the state remembers it, so
later stray pages, repeats or rate-limit answers never emit it again.

Each micro-batch then ingests its completed runs with the batch ingest code,
reading those runs' pages from the landed table, and writes them as one
folder per batch id.  A replayed batch overwrites its own folder, so a
restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadflow.operators import counts
from roadflow.schemas import COUNT_LOAD_COLUMNS, COUNT_PAGE_SCHEMA
from roadflow.session import shared_dir, ship_package
from roadflow.sources import pages as page_source
from roadflow.sources import tables

STATE_SCHEMA = T.StructType(
    [
        T.StructField("pages", T.ArrayType(T.LongType())),
        T.StructField("fetched", T.ArrayType(T.LongType())),
        T.StructField("fetch_ids", T.ArrayType(T.LongType())),
        T.StructField("good", T.ArrayType(T.BooleanType())),
        T.StructField("stops", T.ArrayType(T.LongType())),
        T.StructField("done", T.BooleanType()),
    ]
)
OUTPUT_SCHEMA = T.StructType([T.StructField("run_id", T.LongType())])


def run_complete(best: dict[int, tuple]) -> bool:
    """Whether pages 1..stop are all present: walk until a missing, unreadable or stop page."""
    p = 1
    while p in best:
        _, _, good, stop = best[p]
        if not good:
            return True
        if stop is not None and p >= stop:
            return True
        p += 1
    return False


def track_runs(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold a run's newly arrived fetches into its state; emit the run id once it completes."""
    if state.exists:
        pages, fetched, fids, good, stops, done = state.get
    else:
        pages, fetched, fids, good, stops, done = [], [], [], [], [], False
    best = {int(p): (int(f), int(i), bool(g), None if s is None or pd.isna(s) else int(s)) for p, f, i, g, s in zip(pages, fetched, fids, good, stops)}
    for pdf in batches:
        if done:
            continue
        ok = pdf[pdf["status"] == 200]
        for row in ok.itertuples(index=False):
            cand = (int(row.fetched), int(row.fetch_id), bool(row.good), None if pd.isna(row.stop_count) else int(row.stop_count))
            cur = best.get(int(row.page))
            if cur is None or (cand[0], cand[1]) > (cur[0], cur[1]):
                best[int(row.page)] = cand
    emit = False
    if not done and run_complete(best):
        done, emit = True, True
    keys = sorted(best)
    state.update(
        (
            keys,
            [best[k][0] for k in keys],
            [best[k][1] for k in keys],
            [best[k][2] for k in keys],
            [best[k][3] for k in keys],
            done,
        )
    )
    if emit:
        yield pd.DataFrame({"run_id": [int(key[0])]})


def completed_runs(stream: DataFrame) -> DataFrame:
    """Stream of run ids, each emitted once when the run's pages through its stop page have arrived."""
    flags = page_source.page_flags(stream, extra=["status", "fetch_id"]).select(
        "run_id", "page", "status", "fetch_id", F.unix_micros("fetched_at").alias("fetched"), "good", "stop_count"
    )
    return flags.groupBy("run_id").applyInPandasWithState(
        track_runs, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def read_pages_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(COUNT_PAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return tables.load_landed(spark, reader, folder, "count_pages")


def run_pages_stream(
    spark: SparkSession,
    source_folder: str,
    out_path: str,
    checkpoint: str,
    region: str = counts.DEFAULT_REGION,
    max_files: int | None = None,
) -> None:
    """Ingest every run completed by the files now available, then stop; reruns resume."""
    ship_package(spark)

    def apply(done_runs: DataFrame, batch_id: int) -> None:
        session = done_runs.sparkSession
        shared_dir(session)
        runs = done_runs.checkpoint()
        if not runs.isEmpty():
            landed = tables.load_landed(session, session.read.schema(COUNT_PAGE_SCHEMA), source_folder, "count_pages")
            pages = landed.join(F.broadcast(runs), "run_id", "left_semi")
            rows = counts.ingest_traffic(pages, region)
            rows.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    query = (
        completed_runs(read_pages_stream(spark, source_folder, max_files))
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    """All rows the stream has appended, in the raw traffic-count columns."""
    return spark.read.parquet(out_path).select(*COUNT_LOAD_COLUMNS)
