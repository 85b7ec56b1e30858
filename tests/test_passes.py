"""Runs that write or check several tables read the feed a fixed, small number of times."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stagelens.inputs import Inputs
from stagelens.plans import build, incremental, profile, validation
from stagelens.sources.feed import MEASURES
from stagelens.sources.tables import FEED_FILES, FEED_LINES, STATIONS

FILE = "raw_data_data_a_1,_town_-_agency_1D.csv"
N_DAYS = 40


def counted(df, column):
    """``df`` and a counter of how many of its rows Spark has worked out so far."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def note(_):
        seen.add(1)
        return True

    return df.filter(F.udf(note, "boolean")(column)), seen


@pytest.fixture()
def made_up(spark, sf001):
    """Forty days of one station, made up for the test, with the calendar of the small tables."""
    start = dt.date(2023, 1, 1)
    lines = [(FILE, "town", k, dt.datetime(2023, 3, 1), str(start + dt.timedelta(k)), *[str(k * k % 17)] * len(MEASURES)) for k in range(N_DAYS)]
    schema = "source_file string, city string, line_no int, received_at timestamp_ntz, reading_ts string, "
    lines = spark.createDataFrame(lines, schema + ", ".join(f"{m} string" for m in MEASURES))
    given = Inputs(spark, sf001)
    one = given.stations_raw.limit(1).withColumns({"station_id": F.lit("a_1"), "file_token": F.lit("a_1")})
    files = given.feed_files.limit(1).withColumn("source_file", F.lit(FILE))
    feed, seen = counted(lines, "line_no")
    return Inputs(spark, sf001, {FEED_LINES: feed, STATIONS: one, FEED_FILES: files}), seen


def test_the_first_build_of_a_store_types_the_lines_once(spark, made_up, scratch):
    inputs, seen = made_up
    store = incremental.FeedStore(spark, scratch)
    store.initialize(inputs.feed_lines, inputs.stations_raw)
    assert seen.value <= 2 * N_DAYS  # the line table and the latest arrival
    assert store.fact().count() == N_DAYS


def test_a_gated_build_reads_the_feed_once_for_all_audits(made_up, scratch):
    inputs, seen = made_up
    steps = build.gated_build(inputs, scratch).collect()
    assert steps[0]["detail"].startswith("1 files") and steps[2]["detail"].startswith(f"{N_DAYS} station-days")
    assert seen.value <= 4 * N_DAYS  # audits, fact, quarantine, and whether there are lines at all


def test_key_checks_read_the_fact_once(made_up):
    inputs, _ = made_up
    fact, seen = counted(inputs.fact, "station_id")
    assert validation.key_violations(inputs.stations_raw, fact, inputs.events).filter("table_name = 'station_daily'").isEmpty()
    assert seen.value == N_DAYS


def test_box_plots_of_stations_need_no_shuffle_and_equal_the_general_ones(made_up):
    panel = made_up[0].merged
    boxes = profile.station_box_stats(profile.station_readings(panel))
    assert "Exchange" not in boxes._jdf.queryExecution().executedPlan().toString()
    expected = profile.box_stats(profile.box_input(panel, "station_id")).select(*boxes.columns)
    assert sorted(boxes.collect()) == sorted(expected.collect())
