"""Plan shape: no Python in the hot path and no nested-loop joins against the fact."""

import pytest

from stagelens import jobs

HEADLINE = ["station_daily_build", "before_after", "event_panel_build", "rolling_pm25", "station_summary", "daily_state_build"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEADLINE)
def test_no_python_udf_and_no_nested_loop(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert op not in text, (name, op)


def test_scan_prunes_columns(spark, sf001):
    text = jobs.station_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "no2_ugm3" not in text and "benzene_ugm3" not in text
