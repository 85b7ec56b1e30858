"""Event study over the dense event panel: profiles, pre/post contrasts and
window-width sensitivity.  Results are descriptive; no causal estimate is made.

Pooled statistics (over all events and stations) use the skew-safe exact
quantiles, since one period or offset can hold a large share of the panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagelens.functions import mean
from stagelens.functions import round_half_away as rnd
from stagelens.operators.stats import describe, describe_counts, quantile_column, unpivot_measures
from stagelens.session import ensure_checkpoint_dir
from stagelens.sources.feed import MEASURES

PERIOD_ORDER = ("Pre", "Event", "Post")
POLLUTANTS = ("pm25_ugm3", "pm10_ugm3")
WEATHER = ("air_temp_c", "rh_pct", "wind_speed_ms")
SENSITIVITY_MEASURES = ("pm25_ugm3", "air_temp_c", "rh_pct", "wind_speed_ms")
SENSITIVITY_WIDTHS = (5, 7, 10)


def period_label(offset: Column) -> Column:
    """``Pre`` below 0, ``Event`` at 0, ``Post`` above 0."""
    return F.when(offset < 0, F.lit("Pre")).when(offset == 0, F.lit("Event")).when(offset > 0, F.lit("Post"))


def event_cards(events: DataFrame) -> DataFrame:
    """One card per verified event: id, date, action, ``Stage a -> Stage b`` and title."""
    change = F.when(
        F.col("stage_from").isNotNull() & F.col("stage_to").isNotNull(),
        F.format_string("Stage %d -> Stage %d", F.col("stage_from"), F.col("stage_to")),
    )
    return events.select(
        "row_no", "event_id", "effective_date", "action_type", change.alias("stage_change"), "official_order_title"
    )


def event_profiles(panel: DataFrame) -> DataFrame:
    """Per event and day offset: mean across stations of five measures (unrounded)."""
    return panel.groupBy("event_id", "row_no", "relative_day").agg(
        mean("pm25_ugm3").alias("pm25_mean"),
        mean("pm10_ugm3").alias("pm10_mean"),
        mean("air_temp_c").alias("temp_mean"),
        mean("rh_pct").alias("rh_mean"),
        mean("wind_speed_ms").alias("wind_mean"),
    )


def event_missingness(panel: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per event and measure: missing values in the window, as a count and a share (1 dp)."""
    long = unpivot_measures(panel, ["event_id", "row_no"], measures)
    per = long.groupBy("event_id", "row_no", "measure").agg(
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.count(F.lit(1)).alias("_n"),
    )
    return per.select(
        "event_id",
        "row_no",
        "measure",
        "null_count",
        rnd(F.col("null_count") * 100.0 / F.col("_n"), 1).alias("null_pct"),
    )


def pooled_profile(panel: DataFrame, measures: Sequence[str] = POLLUTANTS) -> DataFrame:
    """Per measure and day offset over all events and stations: count, mean, median, std, band."""
    long = unpivot_measures(panel, ["relative_day"], measures)
    stats = describe(long, ["measure", "relative_day"], probs=(0.5,), digits=2)
    return stats.select(
        "measure",
        "relative_day",
        "count",
        "mean",
        F.col(quantile_column(0.5)).alias("median"),
        "std",
        (F.col("mean") - F.col("std")).alias("band_low"),
        (F.col("mean") + F.col("std")).alias("band_high"),
    )


def weather_profile(panel: DataFrame) -> DataFrame:
    """Per day offset: unrounded mean PM2.5, temperature, humidity and wind speed."""
    return panel.groupBy("relative_day").agg(
        mean("pm25_ugm3").alias("pm25_mean"),
        mean("air_temp_c").alias("temp_mean"),
        mean("rh_pct").alias("rh_mean"),
        mean("wind_speed_ms").alias("wind_mean"),
    )


def event_matrix(profiles: DataFrame) -> DataFrame:
    """Mean PM2.5 per day offset and event (1 dp), in long form: one cell per pair.

    The profile already has one row per (event, offset) of the dense grid, so
    every cell appears exactly once.
    """
    return profiles.select("relative_day", "event_id", "row_no", rnd("pm25_mean", 1).alias("pm25_mean"))


def event_spread(profiles: DataFrame) -> DataFrame:
    """Per day offset: highest minus lowest event mean PM2.5 (1 dp) and events counted."""
    return profiles.groupBy("relative_day").agg(
        F.count("pm25_mean").alias("n_events"),
        rnd(F.max("pm25_mean") - F.min("pm25_mean"), 1).alias("spread"),
    )


def event_pre_post(panel: DataFrame) -> DataFrame:
    """Per event: pooled Pre and Post mean PM2.5 (1 dp) and the difference of the rounded means."""
    rel = F.col("relative_day")
    per = panel.groupBy("event_id", "row_no").agg(
        rnd(mean(F.when(rel < 0, F.col("pm25_ugm3"))), 1).alias("pre_mean"),
        rnd(mean(F.when(rel > 0, F.col("pm25_ugm3"))), 1).alias("post_mean"),
    )
    return per.select(
        "event_id",
        "row_no",
        "pre_mean",
        "post_mean",
        (F.col("post_mean") - F.col("pre_mean")).alias("difference"),
        (F.col("post_mean") < F.col("pre_mean")).alias("post_lower"),
    )


def period_statistics(panel: DataFrame, measures: Sequence[str] = POLLUTANTS) -> DataFrame:
    """Per measure and period (Pre, Event, Post): count, mean, median and std (2 dp)."""
    long = unpivot_measures(
        panel.withColumn("period", period_label(F.col("relative_day"))), ["period"], measures
    )
    stats = describe(long, ["measure", "period"], probs=(0.5,), digits=2)
    return stats.select(
        "measure", "period", "count", "mean", F.col(quantile_column(0.5)).alias("median"), "std"
    )


def meteorological_summary(panel: DataFrame) -> DataFrame:
    """The period statistics of temperature, humidity and wind speed."""
    return period_statistics(panel, WEATHER)


def _widths_panel(widest: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Rows of the widest panel repeated once per width that contains them."""
    w = F.explode(F.array(*[F.lit(int(x)) for x in widths])).alias("half_width")
    return widest.select("*", w).filter(F.abs(F.col("relative_day")) <= F.col("half_width"))


def window_sensitivity(
    widest: DataFrame, widths: Sequence[int] = SENSITIVITY_WIDTHS, measures: Sequence[str] = SENSITIVITY_MEASURES
) -> DataFrame:
    """For each half-width: panel rows and Pre/Post statistics of four measures.

    A narrower panel is exactly the rows of ``widest`` with ``|relative_day| <= w``.  So values are
    counted per day offset in one pass over it, and the stored counts add up to any width.
    """
    ensure_checkpoint_dir(widest.sparkSession)
    long = unpivot_measures(widest, ["relative_day"], measures)
    counts = long.groupBy("relative_day", "measure", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    by_width = _widths_panel(counts, widths).withColumn("period", period_label(F.col("relative_day")))
    totals = by_width.filter(F.col("measure") == measures[0]).groupBy("half_width").agg(F.sum("n").alias("total_rows"))
    by_width = by_width.filter(F.col("period") != "Event").groupBy("half_width", "measure", "period", "value").agg(F.sum("n").alias("n"))
    stats = describe_counts(by_width, ["half_width", "measure", "period"])
    return stats.join(totals, on="half_width").select(
        F.col("half_width").cast("int").alias("half_width"),
        "measure",
        "period",
        "total_rows",
        "count",
        "mean",
        F.col(quantile_column(0.5)).alias("median"),
        "std",
    )


def sensitivity_profiles(
    widest: DataFrame, widths: Sequence[int] = SENSITIVITY_WIDTHS, measures: Sequence[str] = SENSITIVITY_MEASURES
) -> DataFrame:
    """Per width and offset: unrounded means of four measures.

    Means are taken per offset first and then repeated for each width that
    holds the offset, so shared offsets are equal across widths by construction.
    """
    names = {"pm25_ugm3": "pm25_mean", "air_temp_c": "temp_mean", "rh_pct": "rh_mean", "wind_speed_ms": "wind_mean"}
    per_offset = widest.groupBy("relative_day").agg(*[mean(m).alias(names[m]) for m in measures])
    return _widths_panel(per_offset, widths).select(
        F.col("half_width").cast("int").alias("half_width"), "relative_day", *[names[m] for m in measures]
    )


def event_panel_checks(panel: DataFrame, events: DataFrame, stations: DataFrame, half_width: int) -> DataFrame:
    """Integrity checks of the dense event panel built at ``half_width``.

    ``events`` are the events the panel was built for and ``stations`` the
    stations; the expected size is events x stations x (2h + 1).  The panel is read once:
    rows are counted per event, offset and station, then per event and offset, and these stored
    counts, a few for each event, give all checks.
    """
    ensure_checkpoint_dir(panel.sparkSession)
    n_events = events.select(F.count(F.lit(1))).scalar()
    n_stations = stations.select(F.count(F.lit(1))).scalar()
    width = 2 * half_width + 1
    cells = panel.groupBy("event_id", "row_no", "relative_day", "station_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("pm25_ugm3").isNull()).alias("missing")
    )
    days = cells.groupBy("event_id", "row_no", "relative_day").agg(
        F.sum("rows").alias("rows"), F.sum("missing").alias("missing"), F.count(F.lit(1)).alias("keys"), F.count("station_id").alias("stations")
    ).checkpoint()
    complete = days.groupBy("row_no").agg(F.count_distinct("relative_day").alias("offsets"))
    complete = complete.select(F.count_if(F.col("offsets") == width)).scalar()
    values = (
        ("expected_rows", n_events * n_stations * F.lit(width)),
        ("observed_rows", F.sum("rows")),
        ("events_all_offsets", complete),
        ("short_event_days", F.count_if(F.col("stations") < n_stations)),
        ("duplicate_keys", F.sum("rows") - F.sum("keys")),
        ("offsets_out_of_range", F.sum(F.when(F.abs("relative_day") > half_width, F.col("rows")).otherwise(0))),
        ("missing_pm25", F.sum("missing")),
    )
    checks = [F.struct(F.lit(name).alias("check"), F.coalesce(value, F.lit(0)).cast("long").alias("value")) for name, value in values]
    whole = days.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))
    per_event = days.groupBy("event_id").agg(F.sum("missing").alias("value")).withColumn("check", F.lit("missing_pm25"))
    whole = whole.select("check", F.lit(None).cast("string").alias("event_id"), "value")
    return whole.unionByName(per_event)
