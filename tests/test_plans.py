"""Physical plan shapes that the jobs rely on for scale."""

from __future__ import annotations

import pytest

from roadflow.operators import marts, spatial, staging
from roadflow.plans import roads
from roadflow.sources import tables
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_staging_limits_before_shuffle(spark, root):
    plan = plan_of(staging.stg_traffic_counts(tables.count_loads(spark, root)))
    # A partial group limit below the exchange, a final one above it.
    assert plan.count("WindowGroupLimit") >= 2
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)]" in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_marts_stay_in_the_jvm_and_broadcast_lookups(spark, root):
    areas = tables.borough_areas(spark, root)
    stg_counts = staging.stg_traffic_counts(tables.count_loads(spark, root))
    stg_roads = staging.stg_roads(tables.road_loads(spark, root))
    for df in (
        marts.borough_traffic_summary(stg_counts, areas),
        marts.road_density_by_borough(stg_roads, areas),
        marts.borough_network_summary(stg_roads),
    ):
        df.collect()  # let adaptive execution settle the join strategy
        plan = plan_of(df)
        assert not any(n in plan for n in PYTHON_NODES)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    final = plan_of(marts.borough_traffic_summary(stg_counts, areas))
    assert "BroadcastHashJoin" in final or "BroadcastExchange" in final


def test_containment_join_is_an_equi_join(spark, root):
    df = roads.run_spatial_join_within(spark, root)
    df.collect()
    plan = plan_of(df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_box_filter_prunes_columns(spark, root):
    df = spatial.filter_intersects_box(tables.road_links(spark, root)).select("id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,geometry:string>" in plan
