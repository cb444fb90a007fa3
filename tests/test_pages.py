"""Page scanning and traffic ingest against a plain-Python reading of the same pages."""

from __future__ import annotations

import json
import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F
from roadflow.plans import traffic
from roadflow.sources import tables

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def py_decimal(v):
    if v is None or isinstance(v, (bool, dict, list)):
        return None
    if isinstance(v, (int, float)):
        return float(v) if math.isfinite(float(v)) else None
    s = v.strip()
    if not DECIMAL.match(s):
        return None
    f = float(s)
    return f if math.isfinite(f) else None


def stop_value(v):
    f = py_decimal(v)
    if f is None or f <= 0 or f != math.floor(f):
        return None
    return int(f)


def brute_read(pages: pd.DataFrame):
    """Pages each run reads, by walking them in order as the rules say."""
    ok = pages[pages.status == 200].sort_values(["run_id", "page", "fetched_at", "fetch_id"])
    latest = ok.groupby(["run_id", "page"]).tail(1)
    out = []
    for run_id, grp in latest.groupby("run_id"):
        by_page = {int(r.page): r for r in grp.itertuples()}
        p = 1
        while p in by_page:
            r = by_page[p]
            try:
                body = json.loads(r.body)
            except ValueError:
                break
            if not isinstance(body, dict) or not body.get("data"):
                break
            out.append((r, body))
            lp = body.get("last_page")
            if lp is None or lp == 0 or lp == "" or (py_decimal(lp) == 0):
                stop = stop_value(body.get("total_pages"))
            else:
                stop = stop_value(lp)
            if stop is not None and p >= stop:
                break
            p += 1
    return out


def test_scan_covers_every_run_and_keeps_pages_together(spark, sf001):
    got = traffic.run_scan_paged_api(spark, sf001).select("fetch_id", "run_id", "page", F.spark_partition_id().alias("part")).collect()
    landed = tables.count_pages(spark, sf001).select("fetch_id").collect()
    assert sorted(r.fetch_id for r in got) == sorted(r.fetch_id for r in landed)
    pages = {(r.run_id, r.page) for r in got}
    assert len({(r.run_id, r.page, r.part) for r in got}) == len(pages)
