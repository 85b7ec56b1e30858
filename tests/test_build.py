"""Runs that write tables: gates refuse bad inputs, and a clean calendar builds to the end."""

import os

from pyspark.sql import functions as F

from stagelens.inputs import Inputs
from stagelens.plans import build, star
from stagelens.sources.tables import FEED_FILES, FEED_LINES, STAGE_ORDERS, STATIONS


def clean_calendar(inputs):
    """The verified, well-formed rows of the calendar, numbered again (a test input)."""
    orders = inputs.stage_orders
    keep = (
        (F.trim("verified") == "Yes")
        & F.col("effective_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & F.col("season").isin("2022-23")
        & F.col("action_type").isin("invoke", "escalate", "de_escalate", "revoke")
        & ~F.col("event_id").isin("E009")
    )
    return orders.filter(keep)


def test_gated_build_stops_at_the_contract_gate(spark, odd, scratch):
    steps = build.gated_build(Inputs(spark, odd), scratch).collect()
    names = [r["step"] for r in steps]
    assert names[:3] == ["inventory", "audit", "station_daily"]
    assert steps[-1]["status"] == "refused" and "ERROR" in steps[-1]["detail"]
    assert not any(n == "daily_state" for n in names)


def complete_inputs(spark, folder):
    """A made-up feed with a line for every day of 2022 and 2023 of two registry stations."""
    base = Inputs(spark, folder)
    stations = base.stations_raw.dropDuplicates(["station_id"]).orderBy("station_id").limit(2)
    days = F.explode(F.sequence(F.lit("2022-01-01").cast("date"), F.lit("2023-12-31").cast("date")))
    suffix = F.when(F.year("day") == 2022, "_22.csv").otherwise(".csv")
    made = {
        "source_file": F.concat(F.lit("raw_data_data_"), "file_token", F.lit(",_town_-_agency_1D"), suffix),
        "city": F.lit("town"),
        "line_no": F.dayofyear("day"),
        "received_at": F.col("day"),
        "reading_ts": F.col("day").cast("string"),
        "pm25_ugm3": F.dayofyear("day").cast("string"),
    }
    lines = stations.select("file_token", days.alias("day")).select(
        *[made.get(f.name, F.lit("5")).cast(f.dataType).alias(f.name) for f in base.feed_lines.schema]
    )
    header = base.feed_files.agg(F.max("header_line").alias("header_line"))
    files = lines.groupBy("source_file", "city").agg(F.lit(1000).alias("size_bytes"), F.min("received_at").alias("landed_at"))
    files = files.crossJoin(header).select(*base.feed_files.columns)
    orders = clean_calendar(base).filter("effective_date < '2023-01-01'")  # each order starts from the stage before it
    tables = {STAGE_ORDERS: orders, STATIONS: stations, FEED_LINES: lines, FEED_FILES: files}
    return Inputs(spark, folder, tables)


def test_gated_build_of_a_complete_feed_passes_every_gate(spark, odd, scratch):
    inputs = complete_inputs(spark, odd)
    steps = {r["step"]: r for r in build.gated_build(inputs, scratch).collect()}
    assert list(steps) == [
        "inventory", "audit", "station_daily", "contract", "daily_state", "state_checks", "merge", "panel_checks", "event_panel",
    ], steps
    run = os.path.join(scratch, os.listdir(scratch)[0])
    assert os.path.exists(os.path.join(run, build.MARKER))
    panel = spark.read.parquet(os.path.join(run, "station_daily_state"))
    assert panel.count() == 2 * 730 and panel.filter("policy_stage IS NULL").isEmpty()
    assert spark.read.parquet(os.path.join(run, "event_panel")).count() == inputs.dated_events.count() * 15 * 2


def test_star_schema_is_written_with_labels_and_joins(spark, odd, scratch):
    i = complete_inputs(spark, odd)
    tables = star.write_star_schema(star.star_schema(i.merged, i.event_panel(7), i.stations, i.events), scratch)
    assert sorted(os.listdir(scratch)) == sorted(tables) and len(tables) == 6
    assert tables["fact_station_daily"].count() == 2 * 730
    day = tables["dim_date"].filter("date = '2023-01-07'").first()
    assert (day["year_month"], day["month_short"], day["weekday_name"], day["dow"]) == ("2023-01", "Jan", "Saturday", 6)
    periods = {r["period"]: r["count"] for r in tables["fact_event_window"].groupBy("period").count().collect()}
    events = tables["dim_event"].count()
    assert sorted(periods.values()) == [2 * events, 14 * events, 14 * events]
    for fact, key, dimension in (
        ("fact_station_daily", "date", "dim_date"),
        ("fact_station_daily", "station_id", "dim_station"),
        ("fact_station_daily", "policy_stage", "dim_stage"),
        ("fact_event_window", "row_no", "dim_event"),
    ):
        assert tables[fact].join(tables[dimension], key, "left_anti").isEmpty()


def test_publish_is_refused_on_contract_errors(spark, odd, scratch):
    rows = build.warehouse_publish(Inputs(spark, odd), scratch).collect()
    assert rows and all(r["table_name"] == "gate" and r["status"] == "refused" and r["n_rows"] is None for r in rows)
    assert not os.listdir(scratch)


def test_readers_keep_the_last_complete_publish(spark, odd, scratch):
    base = Inputs(spark, odd)
    assert build.latest_warehouse(spark, scratch) == {}
    clean = {STAGE_ORDERS: clean_calendar(base), STATIONS: base.stations_raw.dropDuplicates(["station_id"])}
    for year in (2022, 2023):
        lines = base.feed_lines.filter(F.year("received_at") <= year)
        i = Inputs(spark, odd, clean | {FEED_LINES: lines})
        got = {r["table_name"]: r for r in build.warehouse_publish(i, scratch).collect()}
        tables = build.latest_warehouse(spark, scratch)
        assert set(tables) == set(build.WAREHOUSE_TABLES)
        assert {n: t.count() for n, t in tables.items()} == {n: got[n]["n_rows"] for n in tables}
        assert got["station_daily"]["n_rows"] == i.fact.count() > 0
        assert got["calendar_dim"]["n_rows"] == i.fact.select("date").distinct().count()
    assert {r["status"] for r in build.warehouse_publish(base, scratch).collect()} == {"refused"}
    after = build.latest_warehouse(spark, scratch)
    assert after["station_daily"].inputFiles() == tables["station_daily"].inputFiles()
