"""Reading raw daily CSV files and the calendar CSV written here (all values made up for the tests)."""

import os

from stagelens.plans import contract
from stagelens.sources.csv_files import (
    STANDARD_HEADERS,
    read_feed_lines,
    read_feed_listing,
    read_stage_calendar,
    write_csv,
)
from stagelens.sources.feed import build_station_daily

STANDARD = ",".join(h for h, _ in STANDARD_HEADERS)


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_daily_files_are_read_by_header_name(spark, scratch):
    filler = ",".join(["1"] * 23)
    a = os.path.join(scratch, "town", "raw_data_data_alpha_1,_town_-_ag_1D_22.csv")
    write(a, STANDARD + "\n" + f"2022-01-01 00:00:00,10.5,20,{filler}\n" + f"2022-01-02,NA,21,{filler}\n")
    # Two columns swapped and PM headers in lower case; one value quoted with a comma inside.
    swapped = STANDARD.replace("PM2.5 (µg/m³),PM10 (µg/m³)", "pm10 (µg/m³),pm2.5 (µg/m³)")
    b = os.path.join(scratch, "town", "raw_data_data_beta-2,_town_-_ag_1D.csv")
    write(b, swapped + "\n" + f'2023-01-01,30,"1,5",{filler}\n')
    lines = {(r["source_file"], r["line_no"]): r for r in read_feed_lines(spark, scratch).collect()}
    r = lines[("raw_data_data_alpha_1,_town_-_ag_1D_22.csv", 1)]
    assert (r["reading_ts"], r["pm25_ugm3"], r["pm10_ugm3"], r["city"]) == ("2022-01-01 00:00:00", "10.5", "20", "town")
    assert lines[("raw_data_data_alpha_1,_town_-_ag_1D_22.csv", 2)]["pm25_ugm3"] == "NA"
    r = lines[("raw_data_data_beta-2,_town_-_ag_1D.csv", 1)]
    assert (r["pm10_ugm3"], r["pm25_ugm3"], r["vws_ms"]) == ("30", "1,5", "1")
    listing = {r["source_file"]: r for r in read_feed_listing(spark, scratch).collect()}
    assert listing["raw_data_data_beta-2,_town_-_ag_1D.csv"]["header_line"] == swapped
    stations = spark.createDataFrame(
        [("alpha_1", "Alpha", "alpha_1"), ("beta_2", "Beta", "beta-2")], "station_id string, station_name string, file_token string"
    )
    fact = {(r["station_id"], r["date"].isoformat()): r for r in build_station_daily(read_feed_lines(spark, scratch), stations).fact.collect()}
    assert fact[("alpha_1", "2022-01-01")]["pm25_ugm3"] == 10.5
    assert fact[("beta_2", "2023-01-01")]["pm25_ugm3"] is None and fact[("beta_2", "2023-01-01")]["pm10_ugm3"] == 30.0


def test_calendar_csv_round_trip(spark, scratch):
    header = "event_id,order_date,effective_date,season,action_type,stage_from,stage_to,event_direction,immediate_effect,official_order_title,official_source,notes,verified"
    rows = [
        'E001,2022-10-05,2022-10-05,2022-23,invoke,0,1,activation,Yes,"Order, stage I",https://example.org/1,"said ""now""",Yes',
        "E002,2022-10-19,2022-10-19,2022-23,escalate,1,2,escalation,Yes,Order stage II,https://example.org/2,,Yes",
    ]
    path = os.path.join(scratch, "calendar.csv")
    write(path, header + "\n" + "\n".join(rows) + "\n")
    cal = read_stage_calendar(spark, path)
    got = {r["row_no"]: r for r in cal.collect()}
    assert got[1]["official_order_title"] == "Order, stage I" and got[1]["notes"] == 'said "now"'
    assert got[2]["notes"] == ""
    assert contract.event_contract_check(cal).count() == 0
    out = os.path.join(scratch, "out")
    write_csv(cal, out)
    back = spark.read.option("header", "true").csv(out)
    assert back.count() == 2 and "notes" in back.columns


def test_calendar_with_a_wrong_header_is_reported(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    write(path, "event_id,effective_date\nE1,2022-10-05\n")
    got = [(r["severity"], r["code"]) for r in contract.event_contract_check(read_stage_calendar(spark, path)).collect()]
    assert got == [("ERROR", "columns_mismatch")]


def test_wide_files_and_equal_names_in_two_folders(spark, scratch):
    """A column far to the right is read, and each file keeps its own header."""
    headers = [f"Extra {n}" for n in range(70)] + ["Timestamp", "AT (°C)"]
    name = "raw_data_data_gamma_3,_town_-_ag_1D.csv"
    write(os.path.join(scratch, "east", name), ",".join(headers) + "\n" + "," * 70 + '2023-05-01,"21"\n')
    write(os.path.join(scratch, "west", name), "AT (°C),Timestamp\n7,2023-05-02\n")
    rows = sorted((r["city"], r["reading_ts"], r["air_temp_c"], r["pm25_ugm3"]) for r in read_feed_lines(spark, scratch).collect())
    assert rows == [("east", "2023-05-01", "21", None), ("west", "2023-05-02", "7", None)]


def test_a_file_shared_by_several_tasks_keeps_its_line_numbers(spark, scratch):
    """Lines of different lengths, with blank lines and both kinds of line end, in blocks of a few hundred bytes."""
    days = [f"2023-{m:02}-{d:02}" for m in range(1, 13) for d in range(1, 29)]
    write(os.path.join(scratch, "east", "long.csv"), "Timestamp,AT (°C)\r\n" + "".join(f"{d},{'9' * (n % 40)}\r\n" for n, d in enumerate(days)))
    write(os.path.join(scratch, "west", "short.csv"), "AT (°C),Timestamp\n1,2023-01-01\n\n3,2023-01-03")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines = read_feed_lines(spark, scratch)
        rows = lines.collect()
        listing = {r["source_file"]: r["header_line"] for r in read_feed_listing(spark, scratch).collect()}
        tasks = spark.read.text(scratch, recursiveFileLookup=True).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks > 10
    got = {r["line_no"]: (r["reading_ts"], r["air_temp_c"]) for r in rows if r["source_file"] == "long.csv"}
    assert got == {n + 1: (d, "9" * (n % 40) or None) for n, d in enumerate(days)}
    short = {r["line_no"]: (r["reading_ts"], r["air_temp_c"]) for r in rows if r["source_file"] == "short.csv"}
    assert short == {1: ("2023-01-01", "1"), 2: (None, None), 3: ("2023-01-03", "3")}
    assert listing == {"long.csv": "Timestamp,AT (°C)", "short.csv": "AT (°C),Timestamp"}
