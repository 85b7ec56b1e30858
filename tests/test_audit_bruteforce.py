"""Feed audits against a pandas re-statement of the same rules on the odd tables."""

import calendar
import datetime as dt
import hashlib
import math
import os
import re

import pandas as pd
import pytest

from stagelens import jobs

NAME = re.compile(r"^raw_data_data_(.+),_(.+?)_-_(.+?)_1D(_22)?\.csv$")
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$")
MEASURES = ["pm25_ugm3", "pm10_ugm3", "air_temp_c", "rh_pct", "wind_speed_ms", "wind_dir_deg"]
MISSING = {"", "NA", "N/A", "NaN", "null", "None"}


def number(t):
    if t is None:
        return None
    s = t.strip(" \t\n\r\x0b\x0c")
    if not NUMBER.match(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def day(t):
    if t is None:
        return None
    s = t.strip(" \t\n\r\x0b\x0c")
    if not DAY.match(s):
        return None
    try:
        d = dt.datetime.strptime(s, "%Y-%m-%d" if len(s) == 10 else "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return d.date()


@pytest.fixture(scope="module")
def raw(odd):
    def load(t):
        return pd.read_parquet(os.path.join(odd, f"{t}.parquet"))

    files, stations, feed = load("feed_files"), load("monitor_stations"), load("aq_daily_feed")
    tokens = stations.drop_duplicates("station_id").set_index("file_token")
    resolved = {}
    for name in files["source_file"]:
        m = NAME.match(name)
        if m and m.group(1) in tokens.index:
            resolved[name] = (tokens.loc[m.group(1), "station_id"], 2022 if m.group(4) else 2023)
    latest = feed.sort_values("received_at", kind="stable").drop_duplicates(["source_file", "line_no"], keep="last")
    latest = latest[latest["source_file"].isin(resolved)]
    latest["date"] = latest["reading_ts"].map(day)
    return files, stations, latest, resolved


def test_inventory_and_structure(spark, odd, raw):
    files, _, latest, resolved = raw
    inv = jobs.feed_inventory(spark, odd).toPandas().set_index("source_file")
    audit = jobs.structural_audit(spark, odd).toPandas().set_index("source_file")
    assert set(inv.index) == set(resolved)
    headers = files.set_index("source_file")["header_line"]
    for name, (sid, year) in resolved.items():
        sub = latest[latest.source_file == name]
        dates = sub["date"]
        n_days = 366 if calendar.isleap(year) else 365
        distinct_with_null = dates.nunique(dropna=True) + (1 if dates.isna().any() else 0)
        in_year = {d for d in dates.dropna() if d.year == year}
        r = inv.loc[name]
        assert (r["station_id"], r["year"], r["row_count"]) == (sid, year, len(sub))
        assert r["column_count"] == len(headers[name].split(","))
        assert r["unparseable_timestamps"] == dates.isna().sum()
        assert r["duplicate_date_count"] == len(sub) - distinct_with_null
        assert r["dates_outside_year"] == sum(1 for d in dates if d is None or d.year != year)
        assert r["missing_calendar_dates"] == n_days - len(in_year)
        assert r["schema_signature"] == hashlib.md5("|".join(headers[name].split(",")).encode()).hexdigest()[:12]
        a = audit.loc[name]
        assert a["distinct_dates"] == dates.nunique(dropna=True)
        assert a["column_surplus"] == len(headers[name].split(",")) - 25


def test_quality_profile_and_flags(spark, odd, raw):
    _, _, latest, resolved = raw
    prof = jobs.feed_quality_audit(spark, odd).toPandas().set_index(["source_file", "variable"])
    assert len(prof) == 6 * len(resolved)
    flags = jobs.plausibility_flags(spark, odd).toPandas().set_index(["source_file", "variable"])
    bounds = {"pm25_ugm3": (0, None), "pm10_ugm3": (0, None), "air_temp_c": (-10, 55), "rh_pct": (0, 100),
              "wind_speed_ms": (0, None), "wind_dir_deg": (0, 360)}
    for name in resolved:
        sub = latest[latest.source_file == name]
        for m in MEASURES:
            vals = [number(t) for t in sub[m]]
            nums = [v for v in vals if v is not None]
            fails = sum(1 for t, v in zip(sub[m], vals) if v is None and t is not None and t.strip(" \t\n\r\x0b\x0c") not in MISSING)
            r = prof.loc[(name, m)]
            assert (r["non_null_count"], r["null_count"], r["numeric_coercion_failures"]) == (len(nums), len(sub) - len(nums), fails)
            if nums:
                assert r["min"] == min(nums) and r["max"] == max(nums)
                assert abs(r["median"] - pd.Series(nums).median()) < 1e-9
            lo, hi = bounds[m]
            bad = [v for v in nums if (lo is not None and v < lo) or (hi is not None and v > hi)]
            if bad:
                f = flags.loc[(name, m)]
                assert (f["n_flagged"], f["example_min"], f["example_max"]) == (len(bad), min(bad), max(bad))
            else:
                assert (name, m) not in flags.index


def test_signatures_and_gate(spark, odd, raw):
    files, stations, _, resolved = raw
    sig = jobs.schema_signatures(spark, odd).toPandas()
    assert sig["n_files"].sum() == len(files)
    missing = jobs.missing_station_years(spark, odd).toPandas()
    want = {(s, y) for s in stations["station_id"].unique() for y in (2022, 2023)} - set(resolved.values())
    assert set(map(tuple, missing[["station_id", "year"]].values)) == want
    gate = jobs.quality_gate(spark, odd).toPandas().iloc[0]
    assert gate["n_files"] == len(resolved) and gate["n_missing_station_years"] == len(want)
    assert gate["verdict"] == ("PASS" if (not want and gate["n_signatures"] == 1 and len(gate["failing_files"]) == 0) else "FAIL")
