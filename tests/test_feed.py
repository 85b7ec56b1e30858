"""Feed file names and the station-day build on small feeds built here (made-up stations and files)."""

import datetime as dt

from stagelens.sources.feed import build_station_daily, parse_file_names

STATIONS = "station_id string, station_name string, file_token string"
FILES = "source_file string"
LINE_COLS = [
    "source_file", "line_no", "received_at", "reading_ts", "pm25_ugm3", "pm10_ugm3",
    "air_temp_c", "rh_pct", "wind_speed_ms", "wind_dir_deg",
]
LINES = (
    "source_file string, line_no int, received_at timestamp, reading_ts string, pm25_ugm3 string, "
    "pm10_ugm3 string, air_temp_c string, rh_pct string, wind_speed_ms string, wind_dir_deg string"
)


def registry(spark):
    return spark.createDataFrame(
        [
            ("alpha_1", "Alpha", "alpha_1"),
            ("beta_2", "Beta", "beta-2"),
            ("beta_2", "Beta", "beta-2"),  # an exact repeat of a registry row
        ],
        STATIONS,
    )


def test_file_names(spark):
    names = [
        "raw_data_data_alpha_1,_town_-_agency-x_1D_22.csv",
        "raw_data_data_beta-2,_big_city_-_ag_1D.csv",
        "raw_data_alpha_1,_town_-_agency-x_1D.csv",
        "raw_data_data_alpha_1,_town_-_agency-x_1D.CSV",
        "raw_data_data_mobile_unit_7,_town_-_ag_1D.csv",
        "raw_data_data_a,_b,_town_-_ag_1D_22.csv",
    ]
    files = spark.createDataFrame([(n,) for n in names], FILES)
    got = {r["source_file"]: r for r in parse_file_names(files, registry(spark)).collect()}
    r = got[names[0]]
    assert (r["token"], r["city_token"], r["agency_token"], r["station_id"], r["year"], r["status"]) == (
        "alpha_1", "town", "agency-x", "alpha_1", 2022, "ok")
    r = got[names[1]]
    assert (r["station_id"], r["station_name"], r["year"], r["city_token"], r["status"]) == (
        "beta_2", "Beta", 2023, "big_city", "ok")
    assert got[names[2]]["status"] == "bad_prefix" and got[names[2]]["token"] is None
    assert got[names[3]]["status"] == "bad_suffix" and got[names[3]]["year"] is None
    r = got[names[4]]
    assert (r["status"], r["token"], r["station_id"], r["year"]) == ("unknown_token", "mobile_unit_7", None, None)
    assert got[names[5]]["token"] == "a,_b"
    assert len(got) == len(names)


def test_station_daily_rules(spark):
    f22 = "raw_data_data_alpha_1,_town_-_ag_1D_22.csv"
    f23 = "raw_data_data_beta-2,_town_-_ag_1D.csv"
    bad = "raw_data_data_ghost,_town_-_ag_1D.csv"
    t = dt.datetime
    rows = [
        # a line corrected later: the later version wins
        (f22, 1, t(2022, 1, 2), "2022-01-01", "10", "20", "15", "50", "1.5", "90"),
        (f22, 1, t(2022, 3, 1), "2022-01-01", "11", "21", "15", "50", "1.5", "90"),
        # the same version delivered twice
        (f22, 2, t(2022, 1, 3), "2022-01-02 00:00:00", "NA", "x", "", None, "2", "45"),
        (f22, 2, t(2022, 1, 3), "2022-01-02 00:00:00", "NA", "x", "", None, "2", "45"),
        # two lines for one day: both set aside
        (f22, 3, t(2022, 1, 4), "2022-01-03", "1", "1", "1", "1", "1", "1"),
        (f22, 4, t(2022, 1, 4), "2022-01-03", "2", "2", "2", "2", "2", "2"),
        # a day that does not parse, a header line repeated inside the file
        (f22, 5, t(2022, 1, 5), "03-01-2022", "1", "1", "1", "1", "1", "1"),
        (f22, 6, t(2022, 1, 5), "Timestamp", "PM2.5", "PM10", "AT", "RH", "WS", "WD"),
        # a day of the neighbouring year keeps the file's year
        (f23, 1, t(2023, 1, 2), "2022-12-31", "5.25", "7", "-3", "101", "-1", "400"),
        # a file that does not resolve
        (bad, 1, t(2023, 1, 2), "2023-01-01", "5", "5", "5", "5", "5", "5"),
    ]
    feed = spark.createDataFrame(rows, LINES)
    out = build_station_daily(feed, registry(spark))
    fact = {(r["station_id"], r["date"].isoformat()): r for r in out.fact.collect()}
    assert set(fact) == {("alpha_1", "2022-01-01"), ("alpha_1", "2022-01-02"), ("beta_2", "2022-12-31")}
    assert fact[("alpha_1", "2022-01-01")]["pm25_ugm3"] == 11.0
    r = fact[("alpha_1", "2022-01-02")]
    assert (r["pm25_ugm3"], r["pm10_ugm3"], r["air_temp_c"], r["rh_pct"], r["wind_speed_ms"]) == (None, None, None, None, 2.0)
    r = fact[("beta_2", "2022-12-31")]
    assert (r["year"], r["pm25_ugm3"], r["rh_pct"], r["wind_dir_deg"], r["station_name"]) == (2023, 5.25, 101.0, 400.0, "Beta")
    reasons = sorted((r["line_no"], r["set_aside_reason"]) for r in out.quarantine.collect())
    assert reasons == [
        (1, "unresolved_file"),
        (3, "repeated_station_day"),
        (4, "repeated_station_day"),
        (5, "unparseable_date"),
        (6, "unparseable_date"),
    ]
