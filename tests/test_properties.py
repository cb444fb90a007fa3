"""Property tests: Spark expressions against Python's own definitions, and staging laws."""

from __future__ import annotations

import math
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadflow.functions.numeric import parse_decimal, plain_decimal
from roadflow.functions.text import strip_unicode, title_case
from roadflow.functions.wkt import parse_wkt
from roadflow.operators import staging
from roadflow.sources import tables
from tests.conftest import data_dir, rows_of

SLOW = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


@SLOW
@given(st.lists(st.floats(min_value=-1e15, max_value=1e15, allow_nan=False).filter(lambda v: v == 0 or abs(v) > 1e-12), min_size=1, max_size=200))
def test_plain_decimal_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for r in df.select("v", plain_decimal(F.col("v")).alias("t")).collect():
        assert "e" not in r.t.lower() and float(r.t) == r.v
        digits = r.t.lstrip("-").replace(".", "").lstrip("0").rstrip("0") or "0"
        shortest = repr(abs(r.v)).split("e")[0].replace(".", "").lstrip("0").rstrip("0") or "0"
        assert len(digits) <= len(shortest)


WORDS = st.text(alphabet=st.sampled_from(list("abcXYZéÉ '-0 9\t")), max_size=20)


@SLOW
@given(st.lists(WORDS, min_size=1, max_size=100))
def test_title_and_strip_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", title_case(F.col("t")).alias("tc"), strip_unicode(F.col("t")).alias("st")).collect():
        assert r.tc == r.t.title()
        assert r.st == r.t.strip()


NUMBERISH = st.one_of(
    st.from_regex(DECIMAL, fullmatch=True),
    st.text(alphabet=st.sampled_from(list("0123456789.eE+-, abdNIf")), max_size=8),
)


@SLOW
@given(st.lists(NUMBERISH, min_size=1, max_size=200))
def test_parse_decimal_matches_rule(spark, texts):
    df = spark.createDataFrame([(" " + t + " ",) for t in texts], "t string")
    for r in df.select("t", parse_decimal(F.col("t")).alias("v")).collect():
        s = r.t.strip()
        want = float(s) if DECIMAL.match(s) and math.isfinite(float(s)) else None
        assert r.v == want


@SLOW
@given(st.lists(st.tuples(st.floats(-180, 180), st.floats(-90, 90)), min_size=2, max_size=30))
def test_wkt_export_parse_round_trip(spark, pts):
    text = "LINESTRING (" + ", ".join(f"{x!r} {y!r}" for x, y in pts) + ")"
    g = spark.createDataFrame([(text,)], "t string").select(parse_wkt(F.col("t")).alias("g")).first().g
    assert [(v.x, v.y) for v in g.parts[0]] == [(float(x), float(y)) for x, y in pts]


def test_staging_is_idempotent_and_partition_free(spark):
    loads = tables.count_loads(spark, data_dir("odd"))
    once = staging.stg_traffic_counts(loads)
    scattered = staging.stg_traffic_counts(loads.repartition(7, "loaded_at"))
    assert rows_of(once) == rows_of(scattered)
    roads = tables.road_loads(spark, data_dir("odd")).filter(F.col("geometry").isNotNull())
    winners = staging.newest_per_key(roads, staging.ROAD_KEYS, staging.ROAD_LOAD_COLUMNS)
    again = staging.newest_per_key(winners, staging.ROAD_KEYS, staging.ROAD_LOAD_COLUMNS)
    assert rows_of(winners) == rows_of(again)


def test_powers_of_two_have_no_spare_digit(spark):
    values = [sign * 2.0**-k for k in range(1, 40) for sign in (1, -1)] + [2.0**k / 10 for k in range(40)]
    for r in spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_decimal(F.col("v")).alias("t")).collect():
        assert float(r.t) == r.v and r.t == f"{Decimal(repr(r.v)):f}".removesuffix(".0")
