"""Overlapping events, ordinary days and the weather adjustment against brute force on small invented tables."""

import datetime as dt

import numpy as np
import pytest

from stagelens.plans import robustness

START = dt.date(2022, 10, 1)
EVENTS = [("A", 1, 20), ("B", 2, 26), ("C", 3, 60), ("D", 4, 60), ("E", 5, 85)]


@pytest.fixture(scope="module")
def readings():
    """Invented station-days of three stations, with gaps; the last station has no PM2.5."""
    random, rows = np.random.default_rng(5), {}
    for s in ("s1", "s2", "s3"):
        for d in range(100):
            if random.random() < 0.15:
                continue
            t, h, w = (float(x) for x in random.normal(20, 5, 3).round(1))
            pm = None if s == "s3" or random.random() < 0.2 else round(float(3 * t - h + random.normal(50, 9)), 1)
            rows[s, d] = (pm, None if pm is None else round(pm / 2, 1), t, h, w)
    return rows


@pytest.fixture(scope="module")
def fact(spark, readings):
    rows = [(s, START + dt.timedelta(d), *v, 0.0) for (s, d), v in readings.items()]
    schema = "station_id string, date date, pm25_ugm3 double, pm10_ugm3 double, air_temp_c double, rh_pct double, wind_speed_ms double, wind_dir_deg double"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="module")
def events(spark):
    rows = [(e, n, "2022-23", START + dt.timedelta(d), 0, 1, "activation") for e, n, d in EVENTS]
    return spark.createDataFrame(rows, "event_id string, row_no int, season string, effective_date date, stage_from int, stage_to int, event_direction string")


def side(readings, s, day, offsets, column=0):
    return [v[column] for o in offsets if (v := readings.get((s, day + o))) and v[column] is not None]


def change(readings, s, day, w=7):
    before, after = side(readings, s, day, range(-w, 0)), side(readings, s, day, range(1, w + 1))
    return np.mean(after) - np.mean(before) if before and after else None


def test_overlap_sensitivity(readings, fact, events):
    got = {(r.half_width, r.event_set, r.measure): r for r in robustness.overlap_sensitivity(fact, events).collect()}
    assert len(got) == 18
    for w in (3, 5, 7):
        near = {n for _, n, d in EVENTS if any(m != n and abs(d - x) <= 2 * w for _, m, x in EVENTS)}
        for name, inside in (("all", {1, 2, 3, 4, 5}), ("overlapping", near), ("isolated", {1, 2, 3, 4, 5} - near)):
            row, days = got[w, name, "pm25_ugm3"], [d for _, n, d in EVENTS if n in inside]
            pairs = [x for d in days for s in ("s1", "s2", "s3") if (x := change(readings, s, d, w)) is not None]
            before = [x for d in days for s in ("s1", "s2") for x in side(readings, s, d, range(-w, 0))]
            assert (row.n_events, row.n_pairs, row.n_pairs_lower) == (len(inside), len(pairs), sum(x < -1e-9 for x in pairs))
            assert row.mean_before == pytest.approx(np.mean(before)) if before else row.mean_before is None


def test_placebo_benchmark(spark, readings, fact, events):
    days = [(START + dt.timedelta(d), "2022-23" if d < 95 else None) for d in range(100)]
    state = spark.createDataFrame(days, "date date, season string")
    got = {(r.row_no, r.station_id): r for r in robustness.placebo_benchmark(fact, events, state).collect()}
    assert len(got) == 15
    for s in ("s1", "s2", "s3"):
        ordinary = [d for d in range(7, 93) if all(abs(d - x) > 7 for _, _, x in EVENTS)]
        changes = [x for d in ordinary if (x := change(readings, s, d)) is not None]
        for _, n, d in EVENTS:
            row, own = got[n, s], change(readings, s, d)
            assert row.n_placebos == len(changes)
            if changes:
                assert [row.placebo_min, row.placebo_median, row.placebo_max] == pytest.approx([min(changes), np.median(changes), max(changes)])
                assert row.share_lower == pytest.approx(np.mean([x < own - 1e-9 for x in changes]))
            else:
                assert row.pm25_delta is None and row.placebo_median is None and row.share_lower is None


def test_weather_adjustment(readings, fact, events, scratch):
    rows = {k: v for k, v in readings.items() if v[0] is not None}
    x = np.array([[1, *v[2:]] for v in rows.values()])
    y = np.array([v[0] for v in rows.values()])
    fit = np.linalg.lstsq(x, y, rcond=None)[0]
    left = {k: (r,) for k, r in zip(rows, y - x @ fit)}
    residuals = robustness.write_weather_adjustment(fact, scratch)
    assert residuals.count() == len(rows)
    got = robustness.weather_adjusted_before_after(residuals, events).collect()
    assert {r.station_id for r in got} == {"s1", "s2"}
    for r in got:
        day = EVENTS[r.row_no - 1][2]
        assert r.raw_delta == pytest.approx(change(rows, r.station_id, day))
        assert r.adjusted_delta == pytest.approx(change(left, r.station_id, day))


def test_no_adjustment_when_weather_measures_agree(fact):
    same = robustness.model_rows(fact).withColumn("rh_pct", 2 * fact.air_temp_c)
    assert robustness.fit_weather_model(same).coefficients is None
    assert robustness.fit_weather_model(same.limit(0)).n_rows == 0
