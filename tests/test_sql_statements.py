"""The Spark plans against the independent DuckDB statements of the same queries."""

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from stagelens import jobs
from stagelens.operators.state_sql import DAILY_STATE_SQL
from stagelens.plans import reports_sql
from stagelens.sources.feed_sql import STATION_DAILY_SQL
from stagelens.sources.tables import INPUT_TABLES

STATEMENTS = {
    "station_daily_build": (STATION_DAILY_SQL, ["station_id", "date"]),
    "daily_state_build": (DAILY_STATE_SQL, ["date"]),
    "season_state": (reports_sql.SEASON_STATE_SQL, ["date"]),
    "enriched_panel": (reports_sql.ENRICHED_PANEL_SQL, ["station_id", "date"]),
    "station_summary": (reports_sql.STATION_SUMMARY_SQL, ["station_id"]),
    "missingness": (reports_sql.MISSINGNESS_SQL, ["station_id", "year"]),
    "monthly_pm25": (reports_sql.MONTHLY_PM25_SQL, ["station_id", "year_month"]),
    "station_rankings": (reports_sql.STATION_RANKINGS_SQL, ["season", "station_id"]),
    "stage_summary": (reports_sql.STAGE_SUMMARY_SQL, ["active_stage"]),
    "station_vs_stage": (reports_sql.STATION_VS_STAGE_SQL, ["station_id", "active_stage"]),
    "weather_summary": (reports_sql.WEATHER_SUMMARY_SQL, ["season", "active_stage"]),
    "seasonal_comparison": (reports_sql.SEASONAL_COMPARISON_SQL, ["station_id", "season"]),
    "extreme_days": (reports_sql.EXTREME_DAYS_SQL, ["station_id", "season"]),
    "coverage_matrix": (reports_sql.COVERAGE_MATRIX_SQL, ["station_id", "year_month"]),
    "daily_state_panel": (reports_sql.DAILY_STATE_PANEL_SQL, ["date"]),
    "rolling_pm25": (reports_sql.ROLLING_PM25_SQL, ["station_id", "date"]),
    "worst_days": (reports_sql.WORST_DAYS_SQL, ["station_id", "date"]),
    "stage_transitions": (reports_sql.STAGE_TRANSITIONS_SQL, ["row_no"]),
    "before_after": (reports_sql.BEFORE_AFTER_SQL, ["row_no", "station_id"]),
    "before_after_pooled": (reports_sql.BEFORE_AFTER_POOLED_SQL, ["row_no"]),
    "event_window_series": (reports_sql.EVENT_WINDOW_SERIES_SQL, ["row_no", "rel_day"]),
}


def run_sql(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con.sql(sql).df()


def same(a: pd.DataFrame, b: pd.DataFrame, keys) -> None:
    b = b[list(a.columns)]
    a = a.sort_values(keys).reset_index(drop=True)
    b = b.sort_values(keys).reset_index(drop=True)
    assert len(a) == len(b)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            ok = np.isclose(x.astype(float), y.astype(float), equal_nan=True, rtol=1e-9, atol=1e-9)
        else:
            xs = x.map(lambda v: None if v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v)) else str(v)[:10] if hasattr(v, "year") else str(v))
            ys = y.map(lambda v: None if v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v)) else str(v)[:10] if hasattr(v, "year") else str(v))
            ok = (xs.fillna("<null>") == ys.fillna("<null>")).values
        assert ok.all(), (c, a.loc[~ok, keys + [c]].head(3).to_dict("records"), y[~ok].head(3).tolist())


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_equals_its_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    sql, keys = STATEMENTS[name]
    got = getattr(jobs, name)(spark, base).toPandas()
    same(got, run_sql(base, sql), keys)
