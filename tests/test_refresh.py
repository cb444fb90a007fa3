"""The full refresh resumes from completed tables and gives the same counts on a rerun."""

from __future__ import annotations

import os
import tempfile

from roadflow.plans import refresh
from tests.conftest import data_dir


def test_refresh_resumes_and_repeats(spark):
    root = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "tables")
    first = {r.table_name: r.row_count for r in refresh.refresh_all(spark, root, out).collect()}
    assert list(first) == refresh.REFRESH_TABLES and first["traffic_counts_clean"] > 0
    again = {r.table_name: r.row_count for r in refresh.refresh_all(spark, root, out).collect()}
    assert again == first
    # A refresh that stopped after its first table resumes there without duplicating rows.
    partial = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "tables")
    traffic = spark.read.parquet(os.path.join(out, "traffic_counts_clean"))
    traffic.write.parquet(os.path.join(partial, "traffic_counts_clean"))
    # Its partitioned table has one folder but no marker, as after a stop while it was written.
    density = spark.read.parquet(os.path.join(out, "mart_road_density_by_borough")).drop("loaded_date").limit(1)
    density.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        os.path.join(partial, "mart_road_density_by_borough", "loaded_date=2020-01-01")
    )
    resumed = {r.table_name: r.row_count for r in refresh.refresh_all(spark, root, partial).collect()}
    assert resumed == first
