"""Event-study and check queries against brute-force pandas answers on the odd tables."""

import math

import numpy as np
import pandas as pd
import pytest

from stagelens import jobs
from stagelens.inputs import Inputs


def close(a, b, tol=1e-6):
    na = a is None or (isinstance(a, float) and math.isnan(a))
    nb = b is None or (isinstance(b, float) and math.isnan(b))
    if na or nb:
        return na and nb
    return abs(a - b) <= tol * max(1.0, abs(b))


@pytest.fixture(scope="module")
def panel(spark, odd):
    return Inputs(spark, odd).event_panel(7).toPandas()


def run(spark, odd, name):
    return getattr(jobs, name)(spark, odd).toPandas()


def test_profiles_matrix_and_spread(spark, odd, panel):
    prof = run(spark, odd, "event_profiles").set_index(["row_no", "relative_day"])
    want = panel.groupby(["row_no", "relative_day"])[["pm25_ugm3", "rh_pct"]].mean()
    assert len(prof) == len(want)
    for k, r in want.iterrows():
        assert close(prof.loc[k, "pm25_mean"], r["pm25_ugm3"]) and close(prof.loc[k, "rh_mean"], r["rh_pct"])
    spread = run(spark, odd, "event_spread").set_index("relative_day")
    by_day = want["pm25_ugm3"].groupby(level="relative_day")
    for d, s in by_day:
        assert spread.loc[d, "n_events"] == s.notna().sum()
        assert abs(spread.loc[d, "spread"] - (s.max() - s.min())) <= 0.05 + 1e-9
    matrix = run(spark, odd, "event_matrix")
    assert len(matrix) == len(want) and not matrix.duplicated(["relative_day", "row_no"]).any()


def test_pre_post_and_missingness(spark, odd, panel):
    pp = run(spark, odd, "event_pre_post").set_index("row_no")
    for rn, sub in panel.groupby("row_no"):
        pre = sub.loc[sub.relative_day < 0, "pm25_ugm3"].mean()
        post = sub.loc[sub.relative_day > 0, "pm25_ugm3"].mean()
        assert abs(pp.loc[rn, "pre_mean"] - pre) <= 0.05 + 1e-9 and abs(pp.loc[rn, "post_mean"] - post) <= 0.05 + 1e-9
        assert close(pp.loc[rn, "difference"], pp.loc[rn, "post_mean"] - pp.loc[rn, "pre_mean"])
    miss = run(spark, odd, "event_missingness").set_index(["row_no", "measure"])
    for rn, sub in panel.groupby("row_no"):
        n = int(sub["wind_dir_deg"].isna().sum())
        assert miss.loc[(rn, "wind_dir_deg"), "null_count"] == n
        assert abs(miss.loc[(rn, "wind_dir_deg"), "null_pct"] - 100.0 * n / len(sub)) <= 0.05 + 1e-9


def test_pooled_and_weather_profiles(spark, odd, panel):
    pooled = run(spark, odd, "pooled_profile").set_index(["measure", "relative_day"])
    for d, sub in panel.groupby("relative_day"):
        v = sub["pm10_ugm3"].dropna()
        r = pooled.loc[("pm10_ugm3", d)]
        assert r["count"] == len(v) and abs(r["median"] - v.median()) <= 0.005 + 1e-9
        assert close(r["band_low"], r["mean"] - r["std"])
    weather = run(spark, odd, "weather_profile").set_index("relative_day")
    for d, sub in panel.groupby("relative_day"):
        assert close(weather.loc[d, "wind_mean"], sub["wind_speed_ms"].mean())


def test_window_measures_and_checks(spark, odd, panel):
    wm = run(spark, odd, "event_window_measures").set_index("group_key")
    for eid, sub in panel.groupby("event_id"):
        assert wm.loc[eid, "window_rows"] == len(sub)
        assert close(wm.loc[eid, "pm25_pre"], sub.loc[sub.relative_day < 0, "pm25_ugm3"].mean())
    checks = run(spark, odd, "event_panel_checks")
    whole = checks[checks.event_id.isna()].set_index("check")["value"]
    assert whole["observed_rows"] == len(panel) == whole["expected_rows"]
    assert whole["missing_pm25"] == panel["pm25_ugm3"].isna().sum()
    assert whole["duplicate_keys"] == 0 and whole["offsets_out_of_range"] == 0


def test_stage_queries(spark, odd):
    i = Inputs(spark, odd)
    merged = i.merged.toPandas()
    state = i.state.toPandas()
    obs = run(spark, odd, "stage_observations").set_index("policy_stage")
    joined = merged[["date"]].merge(state[["date", "policy_stage"]], on="date")
    for st, n in joined.groupby("policy_stage").size().items():
        assert obs.loc[st, "n_observations"] == n
    assert obs.loc[0, "stage_label"] == "No stage"
    active = run(spark, odd, "active_days").iloc[0]["active_days"]
    assert active == (state["policy_stage"] > 0).sum()
    overview = run(spark, odd, "build_overview").set_index("object")
    assert overview.loc["daily_state", "n_rows"] == len(state) and overview.loc["panel", "n_rows"] == len(merged)
    assert overview.loc["panel", "n_stations"] == merged["station_id"].nunique()


def test_city_stage_contrast(spark, odd):
    i = Inputs(spark, odd)
    enr = i.enriched.toPandas()
    cities = i.stations.toPandas()[["station_id", "city"]]
    rows = enr[enr.is_policy_season == 1].merge(cities, on="station_id")
    got = run(spark, odd, "city_stage_contrast").set_index(["city", "active_stage"])
    for k, sub in rows.groupby(["city", "active_stage"]):
        r = got.loc[k]
        comp = sub["pm25_ugm3"].notna().mean()
        assert r["n_station_days"] == len(sub) and r["n_stations"] == sub["station_id"].nunique()
        assert close(r["completeness"], comp) and close(r["pm25_mean"], sub["pm25_ugm3"].mean())
        assert (r["pm25_mean_guarded"] is None or np.isnan(r["pm25_mean_guarded"])) == (comp < 0.5)
