"""Staging and marts on small hand-built loads with every awkward case spelled out.

All names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from roadflow.operators import marts, quality, reports, staging
from roadflow.schemas import TRAFFIC_SUMMARY_COLUMNS
from roadflow.sources import tables

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 1, 2)
L1 = "LINESTRING (-0.14 51.53, -0.14 51.55)"
L2 = "LINESTRING (-0.12 51.51, -0.12 51.53)"


def areas(spark):
    rows = [("Hartwell", 21.8, 51.539, -0.1426), ("City Of Wexbridge", 2.9, 51.5155, -0.0922)]
    return spark.createDataFrame(rows, tables.TABLE_SCHEMAS["borough_areas"])


def count_loads(spark):
    def row(cp, year, name, lat, cyc, motor, ts):
        r = {c: None for c in staging.COUNT_LOAD_COLUMNS}
        r.update(count_point_id=cp, year=year, local_authority_name=name, latitude=lat,
                 longitude=None if lat is None else -0.14, pedal_cycles=cyc, all_motor_vehicles=motor, loaded_at=ts)
        return tuple(r[c] for c in staging.COUNT_LOAD_COLUMNS)

    rows = [
        row("A", 2023, "Hartwell", 51.5, 10.0, 900.0, T0),  # superseded
        row("A", 2023, "Hartwell", 51.5, 100.0, 1000.0, T1),  # newest wins
        row("B", 2023, "Hartwell", 51.5, 50.0, 2001.0, T0),  # survives
        row("B", 2023, "Hartwell", None, 999.0, 9999.0, T1),  # filtered before ranking
        row("C", 2023, "Hartwell", 51.5, None, 3000.0, T0),  # counted, skipped by the cycle mean
        row("A", 2022, "Hartwell", 51.5, 0.0, 0.0, T0),  # zero denominator
        row("D", 2023, "City of Wexbridge", 51.5, 25.0, 75.0, T0),  # case-insensitive lookup
        row("E", 2023, "Atlantis", 51.5, None, 10.0, T0),  # no lookup match; NULL sum
        row("F", 2023, None, 51.5, 5.0, 5.0, T0),  # staged, not in the mart
    ]
    return spark.createDataFrame(rows, tables.TABLE_SCHEMAS["count_loads"])


def road_loads(spark):
    rows = [
        ("r1", None, "A Road", "Hartwell", 1000.0, L1, "os_open_roads", T0),
        ("r1", None, "A Road", "Hartwell", 1500.0, L1, "os_open_roads", T1),
        ("r2", None, "A Road", "Hartwell", 680.0, "not wkt", "os_open_roads", T0),
        ("r3", None, "B Road", "Hartwell", 0.0, L1, "os_open_roads", T0),
        ("r4", None, None, "Hartwell", 500.0, L2, "os_open_roads", T0),
        ("r5", None, "A Road", "Unknown", 250.0, L2, "os_open_roads", T0),
        ("r6", None, "A Road", None, 100.0, L2, "os_open_roads", T0),
        ("r7", None, "A Road", "Hartwell", 100.0, None, "os_open_roads", T0),
        ("r8", None, "B Road", "Hartwell", None, L1, "os_open_roads", T0),
    ]
    return spark.createDataFrame(rows, tables.TABLE_SCHEMAS["road_loads"])


def test_traffic_summary_cases(spark):
    stg = staging.stg_traffic_counts(count_loads(spark))
    assert stg.count() == 7
    out = {(r.borough, r.year): r for r in marts.borough_traffic_summary(stg, areas(spark)).collect()}
    assert set(out) == {("Hartwell", 2023), ("Hartwell", 2022), ("City of Wexbridge", 2023), ("Atlantis", 2023)}
    c = out[("Hartwell", 2023)]
    assert (c.count_points, c.total_motor_vehicles, c.total_pedal_cycles) == (3, 6001, 150)
    assert (c.avg_motor_vehicles_per_point, c.avg_pedal_cycles_per_point, c.cycle_share_pct) == (2000.3, 75.0, 2.44)
    assert c.latitude == pytest.approx(51.539)
    assert out[("Hartwell", 2022)].cycle_share_pct is None
    assert out[("City of Wexbridge", 2023)].latitude == pytest.approx(51.5155)
    a = out[("Atlantis", 2023)]
    assert a.total_pedal_cycles is None and a.avg_pedal_cycles_per_point is None and a.latitude is None


def test_dashboard_cases(spark):
    summary = marts.borough_traffic_summary(staging.stg_traffic_counts(count_loads(spark)), areas(spark))
    kpi = reports.kpi_summary(summary, 2023).collect()[0]
    assert (kpi.total_motor_vehicles, kpi.total_pedal_cycles, kpi.count_points) == (6086, 175, 5)
    empty = reports.kpi_summary(summary, 1999).collect()[0]
    assert empty.count_points == 0 and empty.total_motor_vehicles is None and empty.cycle_share_pct is None
    top = reports.top_boroughs(summary, 2023, k=2).collect()
    assert [(r.rank, r.borough) for r in top] == [(1, "Hartwell"), (2, "City of Wexbridge")]
    leaders = reports.borough_leaders(summary, 2023).collect()
    assert [r.borough for r in leaders] == ["City of Wexbridge", "Hartwell", "Atlantis"]  # NULL share last
    with pytest.raises(ValueError):
        reports.borough_leaders(summary, 2023, metric="total_lgvs")
    page2 = reports.borough_rankings(summary, 2023, page=2, size=2).collect()
    assert [r.position for r in page2] == [3] and page2[0].borough == "Atlantis"
    comp = {r.category: r for r in reports.vehicle_composition(summary, 2023).collect()}
    assert len(comp) == 8 and comp["commercial"].category_kind == "group"
    assert reports.borough_drilldown(summary, 2023, "Hartwell").count() == 1


def test_road_marts_cases(spark):
    stg = staging.stg_roads(road_loads(spark))
    assert stg.count() == 7
    rows = {r.road_id: r for r in stg.collect()}
    assert rows["r2"].geog is None and rows["r2"].latitude is None
    assert rows["r8"].is_zero_length and rows["r3"].is_zero_length and not rows["r1"].is_zero_length
    assert rows["r1"].length_m == 1500.0
    density = {(r.borough, r.road_type): r for r in marts.road_density_by_borough(stg, areas(spark)).collect()}
    assert set(density) == {("Hartwell", "A Road"), ("Hartwell", None)}
    a = density[("Hartwell", "A Road")]
    assert (a.road_count, a.total_length_km, a.road_density_km_per_km2, a.loaded_date) == (2, 2.18, 0.1, dt.date(2024, 1, 2))
    n = density[("Hartwell", None)]
    assert (n.road_count, n.total_length_km, n.road_density_km_per_km2, n.loaded_date) == (1, 0.5, 0.0229, dt.date(2024, 1, 1))
    net = {r.borough: r for r in marts.borough_network_summary(stg).collect()}
    assert set(net) == {"Hartwell", "Unknown"}
    home = net["Hartwell"]
    assert (home.road_count, home.road_type_count, home.total_road_length_km) == (3, 1, 2.68)
    assert home.latitude == pytest.approx(51.53, abs=1e-6) and home.longitude == pytest.approx(-0.13, abs=1e-6)
    assert net["Unknown"].latitude == pytest.approx(51.52, abs=1e-6)


def test_checks_report_failures(spark):
    loads = road_loads(spark)
    nn = {r.column_name: r for r in quality.check_not_null(loads, "road_loads", ["road_id", "geometry"]).collect()}
    assert nn["geometry"].failures == 1 and not nn["geometry"].passed and nn["road_id"].passed
    uq = quality.check_unique(loads, "road_loads", "road_id").collect()[0]
    assert (uq.failures, uq.duplicate_rows, uq.passed) == (1, 2, False)


def test_rankings_nulls_last_both_ways(spark):
    def row(name, share):
        r = dict.fromkeys(TRAFFIC_SUMMARY_COLUMNS)
        r.update(borough=name, year=2024, count_points=1, cycle_share_pct=share)
        return tuple(r[c] for c in TRAFFIC_SUMMARY_COLUMNS)

    schema = ", ".join(
        f"{c} {'string' if c == 'borough' else 'double' if c.startswith(('avg', 'cycle', 'lat', 'lon')) else 'bigint'}"
        for c in TRAFFIC_SUMMARY_COLUMNS
    )
    summary = spark.createDataFrame([row("b", 2.0), row("a", None), row("c", 1.0), row("d", 2.0)], schema)
    up = [r.borough for r in reports.borough_rankings(summary, 2024, by="cycle_share_pct", ascending=True).collect()]
    down = [r.borough for r in reports.borough_rankings(summary, 2024, by="cycle_share_pct").collect()]
    assert up == ["c", "b", "d", "a"] and down == ["b", "d", "c", "a"]
    assert reports.borough_rankings(summary, 2024, page=3, size=2).count() == 0


def test_composition_and_borough_kpi(spark):
    summary = marts.borough_traffic_summary(staging.stg_traffic_counts(count_loads(spark)), areas(spark))
    comp = {r.category: r for r in reports.vehicle_composition(summary, 2023).collect()}
    types = [r for r in comp.values() if r.category_kind == "type"]
    total = sum(r.total for r in types)
    assert total > 0 and abs(sum(r.pct for r in types) - 100.0) < 0.05
    assert comp["active"].total == comp["pedal_cycles"].total + comp["buses_and_coaches"].total
    one = reports.kpi_summary(summary, 2023, "Hartwell").collect()[0]
    assert (one.count_points, one.total_motor_vehicles, one.cycle_share_pct) == (3, 6001, 2.44)
