"""Prepared reports on a few station-days worked out by hand: ties, groups without values, season edges."""

import datetime as dt

import pytest

from stagelens.operators.panel import enriched_panel, event_windows
from stagelens.operators.state import calendar_dim, season_state, season_state_by_list
from stagelens.plans import reports

DAYS = [dt.date(2022, 12, 31), dt.date(2023, 1, 1), dt.date(2023, 2, 28), dt.date(2023, 3, 1), dt.date(2023, 10, 1)]
PM25 = {"S1": [100.0, 200.0, 300.0, 61.0, 60.0], "S2": [250.0, None, 150.0, None, 60.05], "S3": [None, None]}


@pytest.fixture(scope="module")
def fact(spark):
    """PM10 is twice PM2.5, humidity and wind direction are never measured."""
    rows = [
        (s, f"Station {s}", day, day.year, pm, pm and 2 * pm, 10.0, None, 1.25, None)
        for s, values in PM25.items()
        for day, pm in zip(DAYS, values)
    ]
    return spark.createDataFrame(
        rows,
        "station_id string, station_name string, date date, year int, pm25_ugm3 double, pm10_ugm3 double,"
        " air_temp_c double, rh_pct double, wind_speed_ms double, wind_dir_deg double",
    )


@pytest.fixture(scope="module")
def stations(spark):
    rows = [("S1", "Station S1", "urban", "X"), ("S2", "Station S2", "urban", "X"), ("S3", "Station S3", "rural", "Y"), ("S4", "Station S4", None, None)]
    return spark.createDataFrame(rows, "station_id string, station_name string, geographic_role string, city string")


@pytest.fixture(scope="module")
def events(spark):
    rows = [("e1", 1, "2022-23", DAYS[0], 0, 2, "up"), ("e2", 2, "2022-23", DAYS[2], 2, 1, "down"), ("e3", 3, "2023-24", DAYS[4], 0, 1, "up")]
    return spark.createDataFrame(
        rows, "event_id string, row_no int, season string, effective_date date, stage_from int, stage_to int, event_direction string"
    )


@pytest.fixture(scope="module")
def enriched(fact, stations, events):
    return enriched_panel(fact, stations, season_state_by_list(events)).cache()


@pytest.fixture(scope="module")
def windows(fact, events):
    return event_windows(fact, events, 60).cache()


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def same(df, expected, *columns):
    assert rows(df, *columns) == sorted(expected, key=str)


def test_station_summary(fact, stations):
    same(reports.station_summary(fact, stations), [
        ("S1", "Station S1", 5, 5, 100.0, 144.2, 60.0, 300.0, 288.4, 10.0, None, 1.25),
        ("S2", "Station S2", 5, 3, 60.0, 153.4, 60.1, 250.0, 306.7, 10.0, None, 1.25),
        ("S3", "Station S3", 2, 0, 0.0, None, None, None, None, 10.0, None, 1.25),
    ])


def test_missing_shares(fact):
    same(reports.missingness(fact), [
        (s, year, n, pm, pm, 0.0, 100.0, 0.0, 100.0)
        for s, year, n, pm in [("S1", 2022, 1, 0.0), ("S1", 2023, 4, 0.0), ("S2", 2022, 1, 0.0), ("S2", 2023, 4, 50.0), ("S3", 2022, 1, 100.0), ("S3", 2023, 1, 100.0)]
    ])


def test_months_and_their_coverage(enriched):
    s1 = [("S1", "2022-12", "2022-23", 1, 1, 100.0), ("S1", "2023-01", "2022-23", 1, 1, 200.0), ("S1", "2023-02", "2022-23", 1, 1, 300.0),
          ("S1", "2023-03", None, 0, 1, 61.0), ("S1", "2023-10", "2023-24", 1, 1, 60.0)]
    same(reports.monthly_pm25(enriched).filter("station_id = 'S1'"), s1)
    same(reports.coverage_matrix(enriched).filter("station_id != 'S1'"), [
        ("S2", "2022-12", 1, 1, 100.0), ("S2", "2023-01", 1, 0, 0.0), ("S2", "2023-02", 1, 1, 100.0), ("S2", "2023-03", 1, 0, 0.0),
        ("S2", "2023-10", 1, 1, 100.0), ("S3", "2022-12", 1, 0, 0.0), ("S3", "2023-01", 1, 0, 0.0),
    ])


def test_equal_means_share_a_rank(enriched):
    same(reports.station_rankings(enriched), [
        ("2022-23", "S1", 3, 200.0, 1), ("2022-23", "S2", 2, 200.0, 1), ("2022-23", "S3", 0, None, 3),
        ("2023-24", "S2", 1, 60.1, 1), ("2023-24", "S1", 1, 60.0, 2),
    ], "season", "station_id", "n_obs", "pm25_mean", "rank_dirtiest")


def test_stages(enriched, stations):
    same(reports.stage_summary(enriched), [(2, 6, 3, 183.3, 366.7, 1.25, 10.0, None), (1, 4, 4, 142.5, 285.0, 1.25, 10.0, None)])
    same(reports.station_vs_stage(enriched), [("S1", 2, 2, 150.0), ("S1", 1, 2, 180.0), ("S2", 2, 1, 250.0), ("S2", 1, 2, 105.0), ("S3", 2, 0, None)])
    same(reports.weather_summary(enriched), [
        (season, stage, n, n, 1.25, 1.25, 1.25, 10.0, None) for season, stage, n in [("2022-23", 2, 6), ("2022-23", 1, 2), ("2023-24", 1, 2)]
    ])
    contrast = reports.city_stage_contrast(enriched, stations)
    same(contrast, [("X", 2, 4, 2, 0.75), ("X", 1, 4, 2, 1.0), ("Y", 2, 2, 1, 0.0)], "city", "active_stage", "n_station_days", "n_stations", "completeness")
    means = {(r["city"], r["active_stage"]): r["pm25_mean_guarded"] for r in contrast.collect()}
    assert means[("X", 2)] == pytest.approx(550 / 3) and means[("Y", 2)] is None


def test_seasons_compare_their_first_three_months(enriched):
    same(reports.seasonal_comparison(enriched), [
        ("S1", "2022-23", 1, 100.0), ("S2", "2022-23", 1, 250.0), ("S3", "2022-23", 0, None), ("S1", "2023-24", 1, 60.0), ("S2", "2023-24", 1, 60.1),
    ])


def test_extreme_days_lie_strictly_above(enriched):
    same(reports.extreme_days(enriched), [
        ("S1", "2022-23", 3, 3, 2, 1, 66.7), ("S2", "2022-23", 2, 2, 2, 0, 100.0), ("S3", "2022-23", 0, 0, 0, 0, None),
        ("S1", "2023-24", 1, 0, 0, 0, 0.0), ("S2", "2023-24", 1, 1, 0, 0, 0.0),
    ])


def test_worst_days_keep_ties(spark, fact):
    same(reports.worst_days(fact, 2), [("S1", DAYS[2], 300.0, 1), ("S1", DAYS[1], 200.0, 2), ("S2", DAYS[0], 250.0, 1), ("S2", DAYS[2], 150.0, 2)])
    tied = spark.createDataFrame([("S", d, v) for d, v in zip(DAYS, [5.0, 9.0, 5.0, 1.0, None])], "station_id string, date date, pm25_ugm3 double")
    same(reports.worst_days(tied, 2), [("S", DAYS[1], 9.0, 1), ("S", DAYS[0], 5.0, 2), ("S", DAYS[2], 5.0, 2)])


def test_days_a_stage_held(events):
    same(reports.stage_transitions(events), [("e1", DAYS[2], 59), ("e2", None, 0), ("e3", None, 91)], "event_id", "next_event_date", "days_stage_active")


def test_state_and_stations_of_season_days(fact, events):
    calendar = calendar_dim(fact)
    same(calendar, [(DAYS[0], 6, 1), (DAYS[1], 0, 1), (DAYS[2], 2, 1), (DAYS[3], 3, 0), (DAYS[4], 0, 1)], "date", "dow", "is_policy_season")
    same(reports.daily_state_panel(season_state(calendar, events), fact), [
        (DAYS[0], "2022-23", 2, 2), (DAYS[1], "2022-23", 2, 1), (DAYS[2], "2022-23", 1, 2), (DAYS[4], "2023-24", 1, 2),
    ])


def test_before_and_after_leave_out_the_day_itself(windows):
    same(reports.before_after(windows, 60), [
        ("e1", "S1", None, 187.0, None), ("e1", "S2", None, 150.0, None), ("e1", "S3", None, None, None),
        ("e2", "S1", 150.0, 61.0, -89.0), ("e2", "S2", 250.0, None, None), ("e2", "S3", None, None, None),
        ("e3", "S1", None, None, None), ("e3", "S2", None, None, None),
    ], "event_id", "station_id", "pm25_before", "pm25_after", "pm25_delta")
    same(reports.before_after_pooled(windows, 60), [
        ("e1", 0, 4, None, 177.8, None), ("e2", 3, 1, 183.3, 61.0, -122.3), ("e3", 0, 0, None, None, None),
    ], "event_id", "n_before", "n_after", "pm25_before", "pm25_after", "pm25_delta")


def test_series_around_an_event(windows):
    same(reports.event_window_series(windows, 1), [
        ("e1", 0, 2, 175.0), ("e1", 1, 1, 200.0), ("e2", 0, 2, 225.0), ("e2", 1, 1, 61.0), ("e3", 0, 2, 60.0),
    ], "event_id", "rel_day", "n_stations_reporting", "pm25_mean_across_stations")


def test_rolling_means_span_calendar_days(fact):
    columns = ("station_id", "date", "pm25_roll7", "pm25_roll30", "n_obs_7", "n_obs_30")
    same(reports.rolling_pm25(fact).filter("station_id != 'S2'"), [
        ("S1", DAYS[0], 100.0, 100.0, 1, 1), ("S1", DAYS[1], 150.0, 150.0, 2, 2), ("S1", DAYS[2], 300.0, 300.0, 1, 1),
        ("S1", DAYS[3], 180.5, 180.5, 2, 2), ("S1", DAYS[4], 60.0, 60.0, 1, 1), ("S3", DAYS[0], None, None, 0, 0), ("S3", DAYS[1], None, None, 0, 0),
    ], *columns)
