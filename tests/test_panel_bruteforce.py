"""Exploration and dashboard queries against brute-force pandas answers on the odd tables."""

import math

import numpy as np
import pandas as pd
import pytest

from stagelens import jobs
from stagelens.inputs import Inputs
from stagelens.plans import measures

MEASURES = ["pm25_ugm3", "pm10_ugm3", "air_temp_c", "rh_pct", "wind_speed_ms", "wind_dir_deg"]


def half_away(x, d):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(round(float(x), 10))).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def merged(spark, odd):
    df = Inputs(spark, odd).merged.toPandas()
    df["date"] = pd.to_datetime(df["date"])
    return df


def frame(spark, odd, name):
    return getattr(jobs, name)(spark, odd).toPandas()


def close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and (
            b is None or (isinstance(b, float) and math.isnan(b))
        )
    return abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_missing_by_column(spark, odd, merged):
    got = frame(spark, odd, "missing_by_column").set_index("column_name")
    assert len(got) == 16
    for c in got.index:
        n = int(merged[c].isna().sum())
        assert got.loc[c, "null_count"] == n
        assert close(got.loc[c, "null_pct"], half_away(100.0 * n / len(merged), 2))


def test_missing_by_group(spark, odd, merged):
    got = frame(spark, odd, "missing_by_group")
    for (grouping, value), row in got.set_index(["grouping", "group_value"]).iterrows():
        sub = merged[merged[grouping].astype(str) == value]
        assert row["n_rows"] == len(sub)
        assert row["pm25_null"] == sub["pm25_ugm3"].isna().sum()
        assert row["wind_dir_null"] == sub["wind_dir_deg"].isna().sum()


def test_impossible_values_and_duplicates(spark, odd, merged):
    got = dict(frame(spark, odd, "impossible_values")[["rule", "violations"]].values)
    assert got["PM2.5 < 0 (negative concentration)"] == (merged["pm25_ugm3"] < 0).sum()
    assert got["Humidity > 100%"] == (merged["rh_pct"] > 100).sum()
    assert got["Temperature below -20 C"] == (merged["air_temp_c"] < -20).sum()
    wd = merged["wind_dir_deg"]
    assert got["Wind Direction outside 0-360 degrees"] == ((wd < 0) | (wd > 360)).sum()
    dup = frame(spark, odd, "duplicate_rows").iloc[0]
    assert (dup["duplicate_rows"], dup["duplicate_keys"]) == (0, 0)


def test_station_statistics_and_leaderboards(spark, odd, merged):
    got = frame(spark, odd, "station_statistics").set_index("station_id")
    for sid, sub in merged.groupby("station_id"):
        v = sub["pm25_ugm3"].dropna()
        r = got.loc[sid]
        assert r["pm25_count"] == len(v)
        assert close(r["pm25_median"], half_away(v.median(), 2))
        assert close(r["pm25_mean"], half_away(v.mean(), 2))
        assert close(r["pm25_std"], half_away(v.std(ddof=1), 2))
    boards = frame(spark, odd, "station_leaderboards")
    top = boards[boards.board == "highest_mean"].sort_values("position")
    stats = got.reset_index().sort_values(["pm25_mean", "station_name", "station_id"], ascending=[False, True, True])
    assert top["station_id"].tolist() == stats["station_id"].tolist()
    low = boards[boards.board == "lowest_mean"].sort_values("position")
    assert low["value"].tolist() == sorted(low["value"].tolist())


def test_monthly_tables(spark, odd, merged):
    ym = merged["date"].dt.strftime("%Y-%m")
    counts = frame(spark, odd, "monthly_counts").set_index("year_month")
    n_st = merged["station_id"].nunique()
    for m, sub in merged.groupby(ym):
        r = counts.loc[m]
        days = pd.Period(m).days_in_month
        assert (r["n_rows"], r["days_in_month"], r["expected_rows"]) == (len(sub), days, n_st * days)
    means = frame(spark, odd, "monthly_means").set_index("year_month")
    for m, sub in merged.groupby(ym):
        assert close(means.loc[m, "pm25_mean"], sub["pm25_ugm3"].mean())
    yc = frame(spark, odd, "year_comparison").set_index(["measure", "month"])
    sub = merged[(merged.date.dt.year == 2022) & (merged.date.dt.month == 11)]
    assert close(yc.loc[("pm25_ugm3", 11), "mean_2022"], sub["pm25_ugm3"].mean())


def test_dashboard_measures(spark, odd, merged):
    ga = frame(spark, odd, "guarded_average").iloc[0]
    comp = merged["pm25_ugm3"].notna().mean()
    assert close(ga["completeness"], comp) and close(ga["avg_pm25"], merged["pm25_ugm3"].mean())
    kpi = frame(spark, odd, "kpi_counts").iloc[0]
    assert kpi["total_observations"] == len(merged) and kpi["monitoring_stations"] == merged["station_id"].nunique()
    trend = frame(spark, odd, "daily_trend").set_index("date")
    d0 = merged["date"].min()
    assert close(trend.loc[d0.date(), "pm25_mean"], merged.loc[merged.date == d0, "pm25_ugm3"].mean())
    tl = frame(spark, odd, "stage_timeline").set_index("date")
    sub = merged[merged.date == merged.date.max()]
    assert tl.loc[sub.date.iloc[0].date(), "stage_sum"] == sub["policy_stage"].sum()
    ms = frame(spark, odd, "measure_summary").iloc[0]
    assert close(ms["pm25_median"], merged["pm25_ugm3"].median()) and close(ms["pm10_max"], merged["pm10_ugm3"].max())
    dr = frame(spark, odd, "station_dense_rank").dropna(subset=["pm25_rank"]).sort_values("pm25_rank")
    assert dr["pm25_mean"].is_monotonic_decreasing and dr["pm25_rank"].iloc[0] == 1
    cov = frame(spark, odd, "date_coverage").iloc[0]
    assert cov["label"] == f"{merged.date.min():%b %Y} – {merged.date.max():%b %Y}"
    ctx = frame(spark, odd, "context_labels").iloc[0]
    assert ctx["season_label"] == "All Seasons" and ctx["data_as_of"] == f"{merged.date.max().day} {merged.date.max():%B %Y}"


def test_guard_thresholds_are_inclusive(spark):
    rows = [("a", 1.0), ("a", None), ("b", 1.0), ("b", 2.0), ("b", 3.0), ("b", 4.0), ("b", None)]
    df = spark.createDataFrame(rows, "station_name string, pm25_ugm3 double")
    got = measures.guarded_average(df, ["station_name"]).toPandas().set_index("group_key")
    assert got.loc["a", "avg_pm25_guarded"] == 1.0 and got.loc["a", "coverage_caveat"] == "Data completeness 50%"
    assert got.loc["b", "avg_pm25_guarded"] == 2.5 and got.loc["b", "coverage_caveat"] is None


def test_rolling_daily_mean(spark, odd):
    trend = frame(spark, odd, "daily_trend").sort_values("date")
    got = frame(spark, odd, "rolling_daily_mean").set_index("date")
    t = trend.set_index(pd.to_datetime(trend["date"]))["pm25_mean"]
    want = t.rolling("7D").mean()
    for d, v in want.items():
        assert close(got.loc[d.date(), "pm25_roll7"], v)


def test_column_cardinality(spark, odd, merged):
    got = frame(spark, odd, "column_cardinality").set_index("column_name")
    assert got.loc["station_id", "n_distinct"] == merged["station_id"].nunique()
    assert got.loc["season", "data_type"] == "string" and got.loc["date", "data_type"] == "date"
    seasons = list(got.loc["season", "values"])
    assert seasons[-1] == "NULL" and seasons[:-1] == sorted(merged["season"].dropna().unique())
    assert got.loc["pm25_ugm3", "values"] is None


def test_dataset_overview(spark, odd, merged):
    r = frame(spark, odd, "dataset_overview").iloc[0]
    assert r["n_rows"] == len(merged) and r["n_columns"] == 16
    assert list(r["stations"]) == sorted(merged["station_id"].unique())
    ev = sorted(merged.loc[merged.is_event_day == 1, "date"].dt.date.unique())
    assert list(r["event_dates"]) == ev
