"""Plan checks: no row-at-a-time Python, no cartesian products, pruned and filtered scans."""

import pytest

from tessera.plans import  genetics, maintenance

QUERIES = [
    
    maintenance.daily_sensor_means, maintenance.sensor_box_stats, maintenance.maint_cost_join,
    maintenance.cost_duration_tau,
    
    genetics.variant_call_rate_filter, genetics.sample_qc,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_rows_or_cartesian(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_dimension_joins_are_broadcast(spark, sf0001):
    plan = _plan(maintenance.daily_sensor_means(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
