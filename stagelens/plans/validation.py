"""Checks of the built tables: the daily state, the merged panel and table keys.

Each check returns rows ``(check, ..., passed)`` computed by aggregates and
anti joins; :func:`require_passed` turns a failed check into a failed run.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagelens.operators.state import STATE_END, STATE_START, date_spine
from stagelens.functions import strip_ws


class CheckFailed(RuntimeError):
    """Raised when a validation step finds violations."""


def _check_rows(rows: Sequence[tuple[str, Column]], base: DataFrame) -> DataFrame:
    """One row per ``(name, violations)`` computed from one-row aggregates of ``base``."""
    stack = F.explode(
        F.array(*[F.struct(F.lit(name).alias("check"), value.cast("long").alias("violations")) for name, value in rows])
    )
    return base.select(stack.alias("c")).select("c.check", (F.col("c.violations") == 0).alias("passed"), "c.violations")


def daily_state_validation(
    state: DataFrame, events: DataFrame, start: str = STATE_START, end: str = STATE_END
) -> DataFrame:
    """Unique and complete dates, the stage on and before each event date, and continuity."""
    spark = state.sparkSession
    dated = events.filter(F.col("effective_date").isNotNull())
    repeated = (
        state.groupBy("date").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(F.sum("n")).scalar()
    )
    absent = date_spine(spark, start, end).join(state.select("date"), on="date", how="left_anti").select(
        F.count(F.lit(1))
    ).scalar()
    st = state.select("date", "policy_stage")
    on_day = dated.join(F.broadcast(st), dated["effective_date"] == st["date"], "left")
    stage_to_bad = on_day.select(
        F.count_if(F.col("date").isNull() | ~F.col("policy_stage").eqNullSafe(F.col("stage_to")))
    ).scalar()
    prev = st.select(F.date_add("date", 1).alias("next_day"), F.col("policy_stage").alias("prev_stage"))
    before = dated.join(F.broadcast(prev), dated["effective_date"] == prev["next_day"], "inner")
    stage_from_bad = before.select(F.count_if(~F.col("prev_stage").eqNullSafe(F.col("stage_from")))).scalar()
    breaks = continuity_breaks(state).select(F.count(F.lit(1))).scalar()
    one = spark.range(1).select(
        F.coalesce(repeated, F.lit(0)).alias("unique_dates"),
        absent.alias("complete_dates"),
        stage_to_bad.alias("event_stage_to"),
        stage_from_bad.alias("event_stage_from"),
        breaks.alias("continuity"),
    )
    names = ("unique_dates", "complete_dates", "event_stage_to", "event_stage_from", "continuity")
    return _check_rows([(n, F.col(n)) for n in names], one)


def continuity_breaks(state: DataFrame, limit: int | None = None) -> DataFrame:
    """Consecutive in-season dates whose stage changes on a day that is not an event day.

    Each season is one window partition, bounded by its days.
    """
    w = Window.partitionBy("season").orderBy("date")
    steps = state.filter(F.col("season").isNotNull()).select(
        "season",
        "date",
        "policy_stage",
        "is_event_day",
        F.lag("policy_stage").over(w).alias("previous_stage"),
        F.lag("date").over(w).alias("previous_date"),
    )
    out = steps.filter(
        F.col("previous_date").isNotNull()
        & (F.col("policy_stage") != F.col("previous_stage"))
        & (F.col("is_event_day") != 1)
    )
    if limit is not None:
        out = out.orderBy("date").limit(limit)
    return out


def _station_totals(panel: DataFrame, start: str, end: str, rows: dict[str, Column]) -> DataFrame:
    """Per station of the panel: its rows, its different dates, those from ``start`` to ``end``, and sums of ``rows``.

    Days are counted first and stations then, so that no task holds a station's rows as they are.
    """
    days = panel.groupBy("station_id", "date").agg(F.count(F.lit(1)).alias("rows"), *[v.alias(k) for k, v in rows.items()])
    asked = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return days.groupBy("station_id").agg(
        F.sum("rows").alias("rows"),
        F.count("date").alias("dates"),
        F.count_if(F.col("date").isNull()).alias("dateless"),
        F.count_if(asked).alias("held"),
        *[F.sum(k).alias(k) for k in rows],
    )


def merged_panel_validation(
    panel: DataFrame, stations: DataFrame, events: DataFrame, start: str = STATE_START, end: str = STATE_END
) -> DataFrame:
    """Eight checks of the merged panel against the registry and the date range.

    The panel is read once: missing station-days follow from how many days each station has.
    """
    spine = date_spine(panel.sparkSession, start, end)
    n_days = spine.select(F.count(F.lit(1))).scalar()
    off_days = spine.filter(~F.month("date").isin(10, 11, 12, 1, 2)).select(F.count(F.lit(1))).scalar()
    first_event = events.select(F.min("effective_date")).scalar()
    keyless = F.col("station_id").isNull() | F.col("station_name").isNull() | F.col("date").isNull() | F.col("year").isNull()
    totals = _station_totals(
        panel,
        start,
        end,
        {
            "null_stage": F.count_if(F.col("policy_stage").isNull()),
            "off_season": F.count_if(F.col("season").isNull()),
            "null_keys": F.count_if(keyless),
            "null_before_first": F.count_if((F.col("date") < first_event) & F.col("policy_stage").isNull()),
        },
    )
    registered = stations.select("station_id").distinct().withColumn("registered", F.lit(1))
    both = totals.withColumn("found", F.lit(1)).join(registered, "station_id", "full")

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    n_registered = F.count("registered")
    pairs = (
        ("row_count", n_registered * n_days, total("rows")),
        ("station_count", n_registered, F.count(F.when(F.col("found") == 1, F.col("station_id")))),
        ("unique_key", F.lit(0), total("rows") - total("dates") - total("dateless")),
        ("stage_not_null", F.lit(0), total("null_stage")),
        ("off_season_rows", n_registered * off_days, total("off_season")),
        ("key_not_null", F.lit(0), total("null_keys")),
        ("missing_dates", F.lit(0), n_registered * n_days - F.coalesce(F.sum(F.when(F.col("registered") == 1, F.col("held"))), F.lit(0))),
        ("stage_before_first_event", F.lit(0), total("null_before_first")),
    )
    checks = [F.struct(F.lit(name).alias("check"), exp.cast("long").alias("expected"), obs.cast("long").alias("observed")) for name, exp, obs in pairs]
    return both.agg(F.array(*checks).alias("checks")).select(F.inline("checks")).withColumn("passed", F.col("expected").eqNullSafe(F.col("observed")))


def build_overview(state: DataFrame, panel: DataFrame, events: DataFrame) -> DataFrame:
    """One summary row for the daily state and one for the merged panel."""

    def common(df: DataFrame) -> list[Column]:
        return [
            F.count(F.lit(1)).alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_if(F.col("season").isNotNull()).alias("in_season_rows"),
            F.count_if(F.col("season").isNull()).alias("off_season_rows"),
            F.sort_array(F.collect_set(F.col("policy_stage").cast("int"))).alias("stages"),
            F.count_if(F.col("is_event_day") == 1).alias("event_day_rows"),
        ]

    n_events = events.select(F.count(F.lit(1))).scalar()
    s = state.agg(*common(state)).select(
        F.lit("daily_state").alias("object"),
        "*",
        n_events.alias("n_verified_events"),
        F.lit(None).cast("long").alias("n_stations"),
        F.lit(None).cast("long").alias("min_rows_per_station"),
        F.lit(None).cast("long").alias("max_rows_per_station"),
    )
    per_station = panel.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
    st = per_station.agg(
        F.count(F.lit(1)).alias("n_stations"), F.min("n").alias("min_rows_per_station"), F.max("n").alias("max_rows_per_station")
    )
    p = panel.agg(*common(panel)).select(
        F.lit("panel").alias("object"),
        "*",
        F.lit(None).cast("long").alias("n_verified_events"),
        st.select("n_stations").scalar().alias("n_stations"),
        st.select("min_rows_per_station").scalar().alias("min_rows_per_station"),
        st.select("max_rows_per_station").scalar().alias("max_rows_per_station"),
    )
    return s.unionByName(p)


def panel_expectations(
    panel: DataFrame, stations: DataFrame, events: DataFrame, start: str = STATE_START, end: str = STATE_END
) -> DataFrame:
    """Rule checks of the merged panel, read once; each rule gives its violation count."""
    first_event = events.select(F.min("effective_date")).scalar()
    n_days = date_spine(panel.sparkSession, start, end).select(F.count(F.lit(1))).scalar()
    rows = {
        "provenance_present": F.col("source_file").isNull() | (strip_ws("source_file") == ""),
        "stage_in_range": (F.col("policy_stage") < 0) | (F.col("policy_stage") > 4),
        "stage_zero_before_first_event": (F.col("date") < first_event) & (F.col("policy_stage") != 0),
        "flag_binary": ~F.col("is_event_day").isin(0, 1),
        "season_format": F.col("season").isNotNull() & ~F.col("season").rlike(r"^[0-9]{4}-[0-9]{2}$"),
        "year_matches_date": F.col("year") != F.year("date"),
    }
    totals = _station_totals(panel, start, end, {k: F.count_if(v) for k, v in rows.items()})
    registered = stations.select("station_id").distinct().withColumn("registered", F.lit(1))
    both = totals.withColumn("found", F.lit(1)).join(registered, "station_id", "full")
    one_sided = F.count_if(F.col("station_id").isNotNull() & (F.col("found").isNull() | F.col("registered").isNull()))
    missing = F.sum(F.when(F.col("station_id").isNotNull() & (F.col("found") == 1), n_days - F.col("held")))
    rules = {"stations_match_registry": one_sided, "station_has_every_day": missing, "day_has_every_station": missing}
    rules |= {k: F.sum(k) for k in rows}
    found = [F.struct(F.lit(k).alias("rule"), F.coalesce(v, F.lit(0)).cast("long").alias("violations")) for k, v in rules.items()]
    return both.agg(F.array(*found).alias("rules")).select(F.inline("rules")).withColumn("passed", F.col("violations") == 0)


# What identifies a row of each table, and which columns must be filled.
TABLE_KEYS = {
    "monitor_stations": (("station_id",), ("station_id", "station_name")),
    "station_daily": (("station_id", "date"), ("station_id", "date", "year", "source_file")),
    "verified_events": (("event_id",), ("event_id", "effective_date", "season")),
}


def key_violations(stations: DataFrame, fact: DataFrame, events: DataFrame) -> DataFrame:
    """Repeated keys, NULLs in columns that must be filled, and fact stations missing from the registry.

    One row per table, rule and column with a violation.  For repeated keys ``violations``
    counts the surplus rows and ``n_keys`` the keys that occur more than once; a key with a NULL
    part equals no other.  ``n_keys`` is NULL for the other rules.
    """

    def found(table: str, rule: str, column: Column, violations: Column, n_keys: Column) -> list[Column]:
        values = {"table_name": F.lit(table), "rule": F.lit(rule), "column_name": column}
        counts = {"violations": violations.cast("long"), "n_keys": n_keys.cast("long")}
        return [value.alias(name) for name, value in (values | counts).items()]

    no_keys, checks = F.lit(None), []
    tables = {"monitor_stations": stations, "station_daily": fact, "verified_events": events.withColumn("event_id", strip_ws("event_id"))}
    for table, (keys, filled) in TABLE_KEYS.items():
        # Each table is read once: rows are counted by key, then the keys by their first column.
        nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in filled]
        per_key = tables[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *nulls)
        again = (F.col("n") > 1) & reduce(and_, [F.col(k).isNotNull() for k in keys])
        sums = {"rows": F.sum("n"), "v": F.sum(F.when(again, F.col("n") - 1)), "k": F.count_if(again)}
        sums |= {f"null_{c}": F.sum(f"null_{c}") for c in filled}
        found_here = per_key.groupBy(keys[0]).agg(*[v.alias(k) for k, v in sums.items()])
        rules = [F.struct(*found(table, "duplicate_key", F.lit(", ".join(keys)), F.sum("v"), F.sum("k")))]
        rules += [F.struct(*found(table, "not_null", F.lit(c), F.sum(f"null_{c}"), no_keys)) for c in filled]
        if table == "station_daily":
            known = stations.select("station_id").distinct().withColumn("known", F.lit(1))
            found_here = found_here.join(known, "station_id", "left")
            strays = F.sum(F.when(F.col("known").isNull(), F.col("rows")))
            rules.append(F.struct(*found(table, "foreign_key", F.lit("station_id"), strays, no_keys)))
        checks.append(found_here.agg(F.array(*rules).alias("rules")).select(F.inline("rules")))
    return reduce(DataFrame.unionByName, checks).filter(F.col("violations") > 0)


def require_passed(checks: DataFrame, what: str) -> None:
    """Fail the run when any check row has ``passed`` false."""
    name = "check" if "check" in checks.columns else "rule"
    failed = [r[name] for r in checks.filter(~F.col("passed")).select(name).collect()]
    if failed:
        raise CheckFailed(f"{what}: failed checks {failed}")
