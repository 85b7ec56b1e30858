"""Daily policy state on small calendars built here."""

import datetime as dt

import pytest

from stagelens.operators.state import daily_state

EV_SCHEMA = "event_id string, effective_date date, season string, stage_to int, row_no int"


def d(s):
    return dt.date.fromisoformat(s)


def state(spark, events, start="2022-09-25", end="2023-03-03"):
    ev = spark.createDataFrame(events, EV_SCHEMA)
    return {r["date"].isoformat(): r for r in daily_state(ev, start, end).collect()}


def test_no_events_gives_stage_zero(spark):
    s = state(spark, [])
    assert len(s) == (d("2023-03-03") - d("2022-09-25")).days + 1
    assert all(r["policy_stage"] == 0 and r["days_since_last_change"] is None for r in s.values())


def test_stage_carries_forward_and_resets_at_season_end(spark):
    s = state(spark, [("E1", d("2022-10-05"), "2022-23", 1, 1), ("E2", d("2022-10-19"), "2022-23", 2, 2)])
    assert s["2022-10-04"]["policy_stage"] == 0 and s["2022-10-04"]["days_until_next_change"] == 1
    assert s["2022-10-05"]["policy_stage"] == 1 and s["2022-10-05"]["active_event_id"] == "E1"
    assert s["2022-10-05"]["days_since_last_change"] == 0 and s["2022-10-05"]["days_until_next_change"] == 14
    assert s["2022-10-18"]["policy_stage"] == 1 and s["2022-10-18"]["days_since_last_change"] == 13
    assert s["2023-02-28"]["policy_stage"] == 2 and s["2023-02-28"]["days_until_next_change"] is None
    assert s["2023-03-01"]["policy_stage"] == 0 and s["2023-03-01"]["season"] is None
    assert s["2022-09-30"]["season"] is None and s["2022-10-01"]["season"] == "2022-23"


def test_two_events_on_one_date(spark):
    s = state(spark, [("A", d("2022-11-01"), "2022-23", 3, 5), ("B", d("2022-11-01"), "2022-23", 4, 6)])
    r = s["2022-11-01"]
    assert (r["policy_stage"], r["active_event_id"], r["is_event_day"]) == (4, "A", 1)


def test_off_season_event_marks_the_day_only(spark):
    s = state(spark, [("X", d("2023-03-02"), "2022-23", 2, 1)])
    assert s["2023-03-02"]["is_event_day"] == 1 and s["2023-03-02"]["policy_stage"] == 0
    assert s["2023-03-02"]["days_since_last_change"] == 0
    assert s["2023-02-28"]["policy_stage"] == 0


def test_event_season_must_match_the_date(spark):
    s = state(spark, [("Y", d("2022-10-10"), "2023-24", 3, 1)])
    assert s["2022-10-12"]["policy_stage"] == 0


def test_leap_february_is_in_season(spark):
    s = state(spark, [("Z", d("2023-12-01"), "2023-24", 2, 1)], "2024-02-27", "2024-03-01")
    assert s["2024-02-29"]["policy_stage"] == 2 and s["2024-02-29"]["season"] == "2023-24"
    assert s["2024-03-01"]["policy_stage"] == 0


def test_missing_stage_fails_the_job(spark):
    ev = spark.createDataFrame([("E", d("2022-10-05"), "2022-23", None, 1)], EV_SCHEMA)
    with pytest.raises(Exception):
        daily_state(ev, "2022-10-01", "2022-10-10").collect()
