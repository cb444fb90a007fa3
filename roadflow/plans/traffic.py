"""Traffic jobs: landed pages to the raw table, stand-in rows, and pages to summary."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow import sinks
from roadflow.operators import counts, marts, staging
from roadflow.plans.models import write_traffic_summary
from roadflow.session import new_run_dir
from roadflow.sources import pages as page_source
from roadflow.sources import synthetic, tables
from roadflow.schemas import COUNT_LOAD_COLUMNS

log = logging.getLogger(__name__)

# Load time stamped on written files when a job is run without one.
DEFAULT_LOAD_TIME = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_FALLBACK_YEARS = (2021, 2022, 2023, 2024, 2025)


def run_scan_paged_api(spark: SparkSession, root: str) -> DataFrame:
    """Every landed fetch of every run, rate-limit answers included.

    Rows are partitioned by run and page, and the answers to a page lie together in fetch order.
    """
    pages = tables.count_pages(spark, root).repartition("run_id", "page")
    return pages.sortWithinPartitions("run_id", "page", "fetched_at", "fetch_id")


def run_scan_paged_json(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every page each fetch run reads."""
    return page_source.scan_paged_json(tables.count_pages(spark, root))


def run_filter_region(spark: SparkSession, root: str, region: str = counts.DEFAULT_REGION) -> DataFrame:
    """Records of the requested region."""
    return counts.filter_region(run_scan_paged_json(spark, root), region)


def run_coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its numeric fields parsed."""
    return counts.coerce_numeric(run_scan_paged_json(spark, root))


def write_raw_traffic(rows: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    written, n = sinks.write_table(rows, f"{out_dir}/traffic_counts_clean")
    log.info("traffic_counts_clean: %d rows written", n)
    return written, n


def run_ingest_traffic(spark: SparkSession, root: str, region: str = counts.DEFAULT_REGION) -> DataFrame:
    """Landed pages to the raw traffic-count table, written whole; returns the written rows."""
    rows = counts.ingest_traffic(tables.count_pages(spark, root), region)
    written, _ = write_raw_traffic(rows, new_run_dir(spark, "ingest-traffic"))
    return written


def run_generate_count_points(
    spark: SparkSession, root: str, year: int = 2025, n: int = 500, loaded_at: dt.datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Stand-in count points for one year, named after the lookup's areas."""
    names = synthetic.area_names(tables.borough_areas(spark, root))
    return synthetic.generate_count_points(spark, year, names, n, loaded_at)


def source_fallback(
    spark: SparkSession,
    pages: DataFrame,
    areas: DataFrame,
    years,
    out_dir: str,
    n: int = 500,
    loaded_at: dt.datetime = DEFAULT_LOAD_TIME,
    fallback: bool = False,
    region: str = counts.DEFAULT_REGION,
) -> DataFrame:
    """Ingested rows of the listed run years; stand-in rows for empty years when ``fallback`` is on.

    The primary rows are written first, so the emptiness test reads the
    landed table instead of re-running the ingest.
    """
    years = [int(y) for y in years]
    rows = counts.ingest_traffic(pages, region, keep_run=True).filter(F.col("run_year").isin(*years))
    landed, _ = sinks.write_table(rows, f"{out_dir}/primary")
    present = {r.run_year for r in landed.select("run_year").distinct().collect()}
    missing = [y for y in years if y not in present]
    if missing and not fallback:
        raise ValueError(f"no ingested rows for year(s) {', '.join(map(str, missing))} and fallback is off")
    out = landed.select(*COUNT_LOAD_COLUMNS)
    if missing:
        log.warning("years with no ingested rows fall back to stand-in points: %s", missing)
        names = synthetic.area_names(areas)
        for y in missing:
            out = out.unionByName(synthetic.generate_count_points(spark, y, names, n, loaded_at))
    return out


def run_source_fallback(spark: SparkSession, root: str, years=DEFAULT_FALLBACK_YEARS, fallback: bool = False) -> DataFrame:
    return source_fallback(
        spark,
        tables.count_pages(spark, root),
        tables.borough_areas(spark, root),
        years,
        new_run_dir(spark, "source-fallback"),
        fallback=fallback,
    )


def run_traffic_files_to_summary(
    spark: SparkSession, root: str, loaded_at: dt.datetime = DEFAULT_LOAD_TIME, region: str = counts.DEFAULT_REGION
) -> DataFrame:
    """Pages to raw table, staged view, and the borough traffic summary mart, in one run.

    Rows carry each fetch run's own load stamp; ``loaded_at`` only labels the
    folder the run's tables are written to.
    """
    out_dir = new_run_dir(spark, f"traffic-files-{loaded_at.strftime('%Y%m%dT%H%M%S')}")
    raw, _ = write_raw_traffic(counts.ingest_traffic(tables.count_pages(spark, root), region), out_dir)
    staged = sinks.publish_view(staging.stg_traffic_counts(raw), "stg_traffic_counts")
    summary = marts.borough_traffic_summary(staged, tables.borough_areas(spark, root))
    written, _ = write_traffic_summary(summary, out_dir)
    return written
