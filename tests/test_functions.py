"""Parsing and rounding rules on small rows built here, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from stagelens.functions import mean, parse_day, parse_number, parse_stage, round_half_away, season_label, strip_ws


def test_parse_number_keeps_only_finite_decimals(spark):
    rows = [
        ("12",), (" -3.5 ",), (".5",), ("1e3",), ("\t7\n",), ("NA",), ("NaN",), ("",), (None,),
        ("12..4",), ("<LOD",), ("1e999",), ("Infinity",), ("1,5",), ("5d",),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_number("t")).collect()]
    assert got == [12.0, -3.5, 0.5, 1000.0, 7.0, None, None, None, None, None, None, None, None, None, None]


def test_parse_day_accepts_day_and_day_time_only(spark):
    rows = [("2022-03-01",), ("2022-03-01 00:00:00",), (" 2022-03-01 ",), ("01-03-2022",), ("",),
            ("Timestamp",), ("2022-02-30",), ("2022-3-1",), ("2022-03-01 25:00:00",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_day("t")).collect()]
    d = dt.date(2022, 3, 1)
    assert got == [d, d, d, None, None, None, None, None, None, None]


def test_round_half_away_from_zero_on_ties(spark):
    rows = [(0.125,), (-0.125,), (186.05,), (186.04999999999998,), (2.675,), (0.285,), (None,), (1.0,)]
    df = spark.createDataFrame(rows, "x double")
    got1 = [r[0] for r in df.select(round_half_away("x", 1)).collect()]
    got2 = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got1 == [0.1, -0.1, 186.1, 186.1, 2.7, 0.3, None, 1.0]
    assert got2 == [0.13, -0.13, 186.05, 186.05, 2.68, 0.29, None, 1.0]


def test_very_large_values_follow_the_same_rules(spark):
    df = spark.createDataFrame([(1e30,), (3e30,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x", 1)).collect()] == [1e30, 3e30, None]
    assert df.agg(mean("x")).first()[0] == 2e30


def test_stage_text_truncates_to_int(spark):
    rows = [("2.0",), ("3",), (" 4 ",), ("",), ("x",), ("2.7",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_stage("t")).collect()]
    assert got == [2, 3, 4, None, None, 2]


def test_season_label_rule(spark):
    days = ["2022-01-15", "2022-02-28", "2022-03-01", "2022-09-30", "2022-10-01", "2022-12-31", "2024-02-29", "2099-11-01"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(F.col("d").cast("date").alias("d"))
    got = [r[0] for r in df.select(season_label("d")).collect()]
    assert got == ["2021-22", "2021-22", None, None, "2022-23", "2022-23", "2023-24", "2099-00"]


def test_strip_removes_tabs_and_newlines(spark):
    got = spark.createDataFrame([("\t a \n",)], "t string").select(strip_ws("t")).collect()[0][0]
    assert got == "a"
