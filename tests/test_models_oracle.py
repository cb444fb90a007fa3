"""Models and dashboard queries against their DuckDB cross-check SQL."""

from __future__ import annotations

import pytest

from roadflow.plans import checks, dashboard, models
from tests.conftest import assert_same_rows, duck

CASES = [
    (models.run_borough_traffic_summary, models.BOROUGH_TRAFFIC_SUMMARY_SQL),
    (models.run_road_density_by_borough, models.ROAD_DENSITY_BY_BOROUGH_SQL),
    (dashboard.run_kpi_summary, dashboard.KPI_SUMMARY_SQL),
    (dashboard.run_top_boroughs, dashboard.TOP_BOROUGHS_SQL),
    (dashboard.run_vehicle_composition, dashboard.VEHICLE_COMPOSITION_SQL),
    (dashboard.run_borough_rankings, dashboard.BOROUGH_RANKINGS_SQL),
    (dashboard.run_borough_drilldown, dashboard.BOROUGH_DRILLDOWN_SQL),
    (dashboard.run_borough_leaders, dashboard.BOROUGH_LEADERS_SQL),
    (checks.run_check_not_null, checks.CHECK_NOT_NULL_SQL),
    (checks.run_check_unique, checks.CHECK_UNIQUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)
