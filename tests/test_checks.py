"""Table checks on small tables built here: each planted defect is counted."""

import datetime as dt

from stagelens.plans import profile, validation

STATE = "date date, policy_stage int, season string, is_event_day int"
EVENTS = "event_id string, effective_date date, stage_from int, stage_to int, row_no int"
PANEL = (
    "station_id string, station_name string, date date, year int, season string, policy_stage int, "
    "is_event_day int, source_file string"
)


def d(s):
    return dt.date.fromisoformat(s)


def checks(df, key="check"):
    return {r[key]: r for r in df.collect()}


def test_daily_state_checks_count_each_defect(spark):
    state = spark.createDataFrame(
        [
            (d("2022-10-01"), 0, "2022-23", 0),
            (d("2022-10-02"), 1, "2022-23", 1),
            (d("2022-10-02"), 1, "2022-23", 1),  # a repeated date: both copies count
            (d("2022-10-03"), 2, "2022-23", 0),  # a change without an order
            # 2022-10-04 is absent
            (d("2022-10-05"), 2, "2022-23", 1),
        ],
        STATE,
    )
    events = spark.createDataFrame(
        [("E1", d("2022-10-02"), 0, 1, 1), ("E2", d("2022-10-05"), 1, 3, 2)], EVENTS
    )
    got = checks(validation.daily_state_validation(state, events, "2022-10-01", "2022-10-05"))
    assert got["unique_dates"]["violations"] == 2
    assert got["complete_dates"]["violations"] == 1
    assert got["event_stage_to"]["violations"] == 1  # E2 says 3, the state says 2
    assert got["event_stage_from"]["violations"] == 0  # the day before E2 is absent: skipped
    assert got["continuity"]["violations"] == 1
    assert not got["continuity"]["passed"]
    first = validation.continuity_breaks(state, limit=5).collect()
    assert [r["date"] for r in first] == [d("2022-10-03")]


def test_panel_checks(spark):
    stations = spark.createDataFrame([("a",), ("b",)], "station_id string")
    rows = []
    for day in range(1, 4):
        date = d(f"2022-01-0{day}")
        rows.append(("a", "A", date, 2022, None, 0, 0, "f1"))
    rows.append(("b", "B", d("2022-01-01"), 2022, None, 0, 0, ""))  # blank provenance
    rows.append(("b", "B", d("2022-01-02"), 2023, None, None, 0, "f2"))  # wrong year, NULL stage
    panel = spark.createDataFrame(rows, PANEL)
    events = spark.createDataFrame([("E", d("2022-01-03"), 0, 1, 1)], EVENTS)
    v = checks(validation.merged_panel_validation(panel, stations, events, "2022-01-01", "2022-01-03"))
    assert (v["row_count"]["expected"], v["row_count"]["observed"]) == (6, 5)
    assert v["missing_dates"]["observed"] == 1 and v["stage_not_null"]["observed"] == 1
    assert v["stage_before_first_event"]["observed"] == 1 and v["off_season_rows"]["expected"] == 0
    e = checks(validation.panel_expectations(panel, stations, events, "2022-01-01", "2022-01-03"), "rule")
    assert e["provenance_present"]["violations"] == 1
    assert e["year_matches_date"]["violations"] == 1
    assert e["station_has_every_day"]["violations"] == 1
    assert e["stations_match_registry"]["violations"] == 0


def test_key_violations(spark):
    stations = spark.createDataFrame([("a", "A"), ("a", None), ("a", "A"), ("b", "B"), (None, "C"), (None, "C")], "station_id string, station_name string")
    day = d("2022-01-01")
    fact = spark.createDataFrame(
        [("a", day, 2022, "f"), ("a", day, None, "f"), ("z", day, 2022, None), (None, day, 2022, "f"), (None, day, 2022, "f"), ("a", None, 2022, "f"), ("a", None, 2022, "f")],
        "station_id string, date date, year int, source_file string",
    )
    events = spark.createDataFrame(
        [("E1 ", day, "2022-23"), ("E1", None, "2022-23"), ("E2", day, None), ("E2", day, None)], "event_id string, effective_date date, season string"
    )
    rows = validation.key_violations(stations, fact, events).collect()
    assert {(r["table_name"], r["rule"], r["column_name"]): (r["violations"], r["n_keys"]) for r in rows} == {
        ("monitor_stations", "duplicate_key", "station_id"): (2, 1),
        ("monitor_stations", "not_null", "station_id"): (2, None),
        ("monitor_stations", "not_null", "station_name"): (1, None),
        ("station_daily", "duplicate_key", "station_id, date"): (1, 1),  # keys without a station or day equal no other
        ("station_daily", "not_null", "station_id"): (2, None),
        ("station_daily", "not_null", "date"): (2, None),
        ("station_daily", "not_null", "year"): (1, None),
        ("station_daily", "not_null", "source_file"): (1, None),
        ("station_daily", "foreign_key", "station_id"): (3, None),
        ("verified_events", "duplicate_key", "event_id"): (2, 2),
        ("verified_events", "not_null", "effective_date"): (1, None),
        ("verified_events", "not_null", "season"): (2, None),
    }


def test_quality_summary_counts_each_defect(spark):
    """Station a has a repeated day and lacks one; b has all three days."""
    schema = "station_id string, date date, pm25_ugm3 double, pm10_ugm3 double, air_temp_c double, rh_pct double, wind_speed_ms double, wind_dir_deg double"
    rows = [
        ("a", d("2022-01-01"), -1.0, 5.0, 20.0, 101.0, 1.0, 90.0),  # two violations
        ("a", d("2022-01-01"), None, 5.0, 20.0, 50.0, 1.0, None),
        ("a", d("2022-01-03"), 7.0, 5.0, 61.0, 50.0, 1.0, 360.0),  # one violation; 360 is allowed
        ("b", d("2022-01-01"), 7.0, 5.0, 20.0, 0.0, 0.0, 0.0),
        ("b", d("2022-01-02"), None, None, None, None, None, None),
        ("b", d("2022-01-03"), 7.0, 5.0, 20.0, 50.0, 1.0, 90.0),
    ]
    got = {k: (r["result"], r["passed"]) for k, r in checks(profile.quality_summary(spark.createDataFrame(rows, schema))).items()}
    assert got == {
        "date_coverage": ("2022-01-01 to 2022-01-03", False),
        "duplicates": ("2", False),
        "violations": ("3", False),
        "missing_cells": ("8", False),
        "balanced_stations": ("equal", True),
    }
    empty = checks(profile.quality_summary(spark.createDataFrame([], schema)))
    assert [empty[k]["result"] for k in ("duplicates", "violations", "missing_cells")] == ["0"] * 3
    assert not empty["date_coverage"]["passed"]


def test_describe_measures_of_tied_and_absent_values(spark):
    rows = [(2.0, None), (2.0, None), (5.0, None), (None, None)]
    found = checks(profile.describe_measures(spark.createDataFrame(rows, "x double, y double"), ["x", "y"]), "measure")
    assert tuple(found["x"])[1:] == (3, 3.0, 1.73, 2.0, 2.0, 2.0, 3.5, 5.0)
    assert tuple(found["y"])[1:] == (0, None, None, None, None, None, None, None)
