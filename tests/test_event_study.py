"""Event panel and event-study tables against brute-force pandas answers."""

import numpy as np
import pandas as pd
import pytest

from stagelens import jobs
from stagelens.inputs import Inputs
from stagelens.plans import event_study, profile


@pytest.fixture(scope="module")
def inputs(spark, odd):
    return Inputs(spark, odd)


def test_event_panel_is_dense_and_matches_a_left_join(inputs):
    panel = inputs.event_panel(7).toPandas()
    events = inputs.dated_events.toPandas()
    fact = inputs.fact.toPandas()
    stations = fact["station_id"].unique()
    assert len(panel) == len(events) * len(stations) * 15
    assert not panel.duplicated(["row_no", "station_id", "relative_day"]).any()
    grid = events[["row_no", "effective_date"]].merge(pd.DataFrame({"relative_day": range(-7, 8)}), how="cross")
    grid = grid.merge(pd.DataFrame({"station_id": stations}), how="cross")
    grid["calendar_date"] = (pd.to_datetime(grid["effective_date"]) + pd.to_timedelta(grid["relative_day"], unit="D")).dt.date
    want = grid.merge(
        fact[["station_id", "date", "pm25_ugm3"]].rename(columns={"date": "calendar_date"}),
        on=["station_id", "calendar_date"],
        how="left",
    )
    got = panel.merge(want, on=["row_no", "station_id", "relative_day"], suffixes=("", "_want"))
    assert len(got) == len(panel)
    assert np.allclose(got["pm25_ugm3"].astype(float), got["pm25_ugm3_want"].astype(float), equal_nan=True)
    assert (panel["is_before_event"] == (panel["relative_day"] < 0)).all()


def test_sensitivity_profiles_agree_on_shared_offsets(inputs):
    prof = event_study.sensitivity_profiles(inputs.event_panel(10)).toPandas()
    wide = prof.pivot(index="relative_day", columns="half_width", values="pm25_mean")
    shared = wide.loc[-5:5]
    assert np.allclose(shared[5], shared[7], equal_nan=True) and np.allclose(shared[7], shared[10], equal_nan=True)
    assert sorted(prof.groupby("half_width").size().tolist()) == [11, 15, 21]


def test_window_sensitivity_rows_grow_with_width(inputs):
    ws = event_study.window_sensitivity(inputs.event_panel(10)).toPandas()
    totals = ws.groupby("half_width")["total_rows"].first()
    n_ev = inputs.dated_events.count()
    n_st = inputs.fact.select("station_id").distinct().count()
    assert totals.to_dict() == {w: n_ev * n_st * (2 * w + 1) for w in (5, 7, 10)}
    assert set(ws["period"]) == {"Pre", "Post"}


def test_period_statistics_match_pandas(inputs):
    panel = inputs.event_panel(7).toPandas()
    got = event_study.period_statistics(inputs.event_panel(7)).toPandas().set_index(["measure", "period"])
    panel["period"] = np.select([panel.relative_day < 0, panel.relative_day == 0], ["Pre", "Event"], "Post")
    for (m, p), r in got.iterrows():
        v = panel.loc[panel.period == p, m].dropna().astype(float)
        assert r["count"] == len(v)
        assert abs(r["median"] - round(v.median() + 1e-12, 2)) <= 0.0100001
        assert abs(r["mean"] - v.mean()) <= 0.005 + 1e-9
        assert abs(r["std"] - v.std(ddof=1)) <= 0.005 + 1e-9


def test_histogram_matches_numpy(spark, odd, inputs):
    merged = inputs.merged.toPandas()
    got = jobs.histogram(spark, odd).toPandas()
    for m in profile.HISTOGRAM_MEASURES:
        v = merged[m].dropna().astype(float).to_numpy()
        counts, edges = np.histogram(v, bins=30)
        g = got[got.measure == m].sort_values("bin")
        assert g["count"].tolist() == counts.tolist(), m
        assert np.allclose(g["lower"], edges[:-1]) and np.allclose(g["upper"], edges[1:])


def test_histogram_of_a_constant_measure(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "pm25_ugm3 double")
    got = profile.histogram(df, ("pm25_ugm3",)).toPandas().sort_values("bin")
    counts, edges = np.histogram(np.array([5.0, 5.0]), bins=30)
    assert got["count"].tolist() == counts.tolist() and np.allclose(got["lower"], edges[:-1])


def test_box_stats_match_brute_force(spark, inputs):
    merged = inputs.merged.toPandas()
    long = profile.box_input(inputs.merged, "station_id")
    got = profile.box_stats(long).toPandas()
    for _, r in got.sample(10, random_state=1).iterrows():
        v = merged.loc[merged.station_id == r["group_value"], r["measure"]].dropna().astype(float).to_numpy()
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert r["n"] == len(v)
        assert np.isclose(r["q1"], q1) and np.isclose(r["median"], med) and np.isclose(r["q3"], q3)
        assert np.isclose(r["whisker_low"], v[v >= lo].min()) and np.isclose(r["whisker_high"], v[v <= hi].max())
        assert r["n_outliers"] == int(((v < lo) | (v > hi)).sum())


def test_describe_measures_match_pandas(spark, odd, inputs):
    merged = inputs.merged.toPandas()
    got = jobs.describe_measures(spark, odd).toPandas().set_index("measure")
    for m, r in got.iterrows():
        v = merged[m].dropna().astype(float)
        assert r["count"] == len(v)
        for col, want in (("q25", v.quantile(0.25)), ("median", v.median()), ("q75", v.quantile(0.75)), ("min", v.min())):
            assert abs(r[col] - want) <= 0.005 + 1e-9, (m, col)
