"""Dashboard measures as grouped aggregates.

A dashboard evaluates a measure within a filter context: the slicers (years,
seasons, station names) and the axis of a visual.  Here the slicers are
arguments of :func:`slice_panel` and the axis is ``group_by``; each measure is
an ordinary grouped aggregate over the sliced panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagelens.functions import mean, mean_over
from stagelens.functions import round_half_away as rnd
from stagelens.operators.ranking import add_value_ranks
from stagelens.operators.stats import exact_quantiles, quantile_column

ALL = "all"

SLICE_COLUMNS = (
    "station_id",
    "station_name",
    "date",
    "year",
    "pm25_ugm3",
    "pm10_ugm3",
    "air_temp_c",
    "rh_pct",
    "wind_speed_ms",
    "wind_dir_deg",
    "season",
    "policy_stage",
    "is_event_day",
)

# Display labels of the policy stages.
STAGE_LABELS = ("No stage", "Stage I", "Stage II", "Stage III", "Stage IV")

# The season whose data end before the season does.
TRUNCATED_SEASON = "2023-24"

COMPLETENESS_GUARD = 0.5
COMPLETENESS_CAVEAT = 0.8


def slice_panel(panel: DataFrame, years=ALL, seasons=ALL, station_names=ALL) -> DataFrame:
    """Panel rows in the selected years, seasons and station names (each a set or ``all``).

    A NULL season matches only when all seasons are selected; names compare exactly.
    """
    out = panel
    if years != ALL:
        out = out.filter(F.col("year").isin(*list(years)))
    if seasons != ALL:
        out = out.filter(F.col("season").isin(*list(seasons)))
    if station_names != ALL:
        out = out.filter(F.col("station_name").isin(*list(station_names)))
    return out.select(*SLICE_COLUMNS)


def group_key(group_by: Sequence[str]) -> Column:
    """Text key of a grouping: the values joined by ``|``; NULL for the whole selection."""
    if not group_by:
        return F.lit(None).cast("string")
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in group_by])


def kpi_counts(sliced: DataFrame, events: DataFrame) -> DataFrame:
    """Rows and distinct stations of the selection, and verified events (unaffected by it)."""
    n_events = events.select(F.count(F.lit(1))).scalar()
    return sliced.agg(
        F.count(F.lit(1)).alias("total_observations"),
        F.count_distinct("station_id").alias("monitoring_stations"),
    ).select("*", n_events.alias("verified_events"))


def _completeness(value: str = "pm25_ugm3") -> Column:
    return F.try_divide(F.count(value).cast("double"), F.count(F.lit(1)).cast("double"))


def guarded_average(sliced: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Mean PM2.5 shown only when completeness is at least one half, with a caveat below 0.8."""
    per = sliced.groupBy(group_key(group_by).alias("group_key")).agg(
        _completeness().alias("completeness"), mean("pm25_ugm3").alias("avg_pm25")
    )
    if not group_by:
        per = sliced.agg(_completeness().alias("completeness"), mean("pm25_ugm3").alias("avg_pm25")).select(
            F.lit(None).cast("string").alias("group_key"), "*"
        )
    c = F.col("completeness")
    caveat = F.when(
        c < COMPLETENESS_CAVEAT,
        F.concat(F.lit("Data completeness "), rnd(c * 100.0, 0).cast("long").cast("string"), F.lit("%")),
    )
    return per.select(
        "group_key",
        "completeness",
        "avg_pm25",
        F.when(c >= COMPLETENESS_GUARD, F.col("avg_pm25")).alias("avg_pm25_guarded"),
        caveat.alias("coverage_caveat"),
    )


def date_coverage(panel: DataFrame, seasons=ALL) -> DataFrame:
    """First and last month of the panel in the selected seasons, as ``Jan 2022 – Dec 2023``.

    Selected years and stations do not narrow it, so it takes the whole panel.
    """
    span = slice_panel(panel, seasons=seasons).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    first = F.date_format("lo", "MMM yyyy")
    last = F.date_format("hi", "MMM yyyy")
    return span.select(
        first.alias("first_month"),
        last.alias("last_month"),
        F.concat(first, F.lit(" – "), last).alias("label"),
    )


def daily_trend(sliced: DataFrame) -> DataFrame:
    """Per date: mean PM2.5 across stations and the stations reporting it."""
    return sliced.groupBy("date").agg(
        mean("pm25_ugm3").alias("pm25_mean"), F.count("pm25_ugm3").alias("n_stations")
    )


def daily_weather_trend(sliced: DataFrame) -> DataFrame:
    """Per date: mean wind speed, humidity and temperature across stations."""
    return sliced.groupBy("date").agg(
        mean("wind_speed_ms").alias("wind_mean"),
        mean("rh_pct").alias("rh_mean"),
        mean("air_temp_c").alias("temp_mean"),
    )


def stage_timeline(sliced: DataFrame) -> DataFrame:
    """Per date: the highest stage in force and the stage summed over station rows."""
    return sliced.groupBy("date").agg(
        F.max("policy_stage").cast("int").alias("stage_max"),
        F.sum("policy_stage").cast("long").alias("stage_sum"),
    )


def date_hierarchy(panel: DataFrame) -> DataFrame:
    """Whole years spanning the panel dates, with year, quarter, month and day levels."""
    span = panel.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(
        F.explode(
            F.sequence(F.make_date(F.year("lo"), F.lit(1), F.lit(1)), F.make_date(F.year("hi"), F.lit(12), F.lit(31)))
        ).alias("date")
    )
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.concat(F.lit("Qtr "), F.quarter("date").cast("string")).alias("quarter_label"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.dayofmonth("date").alias("day"),
    )


def active_days(state: DataFrame) -> DataFrame:
    """Number of days with a policy stage above zero in force."""
    return state.agg(F.count_if(F.col("policy_stage") > 0).alias("active_days"))


def measure_summary(
    sliced: DataFrame, group_by: Sequence[str] = (), guard_column: str = "pm25_ugm3"
) -> DataFrame:
    """Per grouping: mean, median and max of both pollutants, guarded PM10 mean, weather means.

    The PM10 mean is shown only when the guard column (PM2.5 by default) is at
    least half complete.  Medians are exact and skew-safe.
    """
    keyed = sliced.withColumn("group_key", group_key(group_by))
    per = keyed.groupBy("group_key").agg(
        mean("pm25_ugm3").alias("pm25_mean"),
        F.max("pm25_ugm3").alias("pm25_max"),
        mean("pm10_ugm3").alias("pm10_mean"),
        F.max("pm10_ugm3").alias("pm10_max"),
        _completeness(guard_column).alias("_guard"),
        mean("air_temp_c").alias("temp_mean"),
        mean("rh_pct").alias("rh_mean"),
        mean("wind_speed_ms").alias("wind_mean"),
    )
    long = keyed.select(
        "group_key",
        F.explode(
            F.array(
                F.struct(F.lit("pm25").alias("m"), F.col("pm25_ugm3").alias("v")),
                F.struct(F.lit("pm10").alias("m"), F.col("pm10_ugm3").alias("v")),
            )
        ).alias("x"),
    ).select("group_key", "x.m", "x.v")
    med = exact_quantiles(long, ["group_key", "m"], "v", (0.5,))
    medians = med.groupBy("group_key").agg(
        F.max(F.when(F.col("m") == "pm25", F.col(quantile_column(0.5)))).alias("pm25_median"),
        F.max(F.when(F.col("m") == "pm10", F.col(quantile_column(0.5)))).alias("pm10_median"),
    )
    joined = per.join(medians, on=per["group_key"].eqNullSafe(medians["group_key"]), how="left").drop(
        medians["group_key"]
    )
    return joined.select(
        "group_key",
        "pm25_mean",
        "pm25_median",
        "pm25_max",
        "pm10_mean",
        "pm10_median",
        "pm10_max",
        F.when(F.col("_guard") >= COMPLETENESS_GUARD, F.col("pm10_mean")).alias("pm10_mean_guarded"),
        "temp_mean",
        "rh_mean",
        "wind_mean",
    )


def stage_label(stage: Column) -> Column:
    expr = None
    for k, label in enumerate(STAGE_LABELS):
        expr = F.when(stage == k, F.lit(label)) if expr is None else expr.when(stage == k, F.lit(label))
    return expr


def stage_observations(sliced: DataFrame, state: DataFrame) -> DataFrame:
    """Rows per policy stage of the row's date (via the daily state, which is broadcast)."""
    s = state.select("date", F.col("policy_stage").alias("_stage"))
    j = sliced.select("date").join(F.broadcast(s), on="date", how="inner")
    return j.groupBy(F.col("_stage").alias("policy_stage")).agg(F.count(F.lit(1)).alias("n_observations")).select(
        "policy_stage", stage_label(F.col("policy_stage")).alias("stage_label"), "n_observations"
    )


def event_window_measures(
    panel: DataFrame, events: DataFrame, stations: DataFrame, group_by: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Window rows and Pre/Post means of both pollutants per event or station attribute."""
    ev = events.select("row_no", "event_direction", "season")
    st = stations.select("station_id", "city", "geographic_role")
    j = panel.join(F.broadcast(ev), on="row_no", how="left").join(st, on="station_id", how="left")
    rel = F.col("relative_day")
    return j.groupBy(group_key(group_by).alias("group_key")).agg(
        F.count(F.lit(1)).alias("window_rows"),
        mean(F.when(rel < 0, F.col("pm25_ugm3"))).alias("pm25_pre"),
        mean(F.when(rel > 0, F.col("pm25_ugm3"))).alias("pm25_post"),
        mean(F.when(rel < 0, F.col("pm10_ugm3"))).alias("pm10_pre"),
        mean(F.when(rel > 0, F.col("pm10_ugm3"))).alias("pm10_post"),
    )


def context_labels(sliced: DataFrame, truncated_season: str = TRUNCATED_SEASON) -> DataFrame:
    """The selected season label, the data's last date and a truncated-season flag."""
    one = sliced.agg(
        F.count_distinct(F.coalesce(F.col("season"), F.lit("\u0000NULL"))).alias("_n_seasons"),
        F.max("season").alias("_season"),
        F.max("date").alias("_last"),
        F.coalesce(F.bool_or(F.col("season") == truncated_season), F.lit(False)).alias("truncated_season"),
    )
    label = F.when((F.col("_n_seasons") == 1) & F.col("_season").isNotNull(), F.col("_season")).otherwise(
        F.lit("All Seasons")
    )
    return one.select(
        label.alias("season_label"),
        F.date_format("_last", "d MMMM yyyy").alias("data_as_of"),
        "truncated_season",
    )


def station_dense_rank(sliced: DataFrame) -> DataFrame:
    """Dense rank of stations by unrounded mean PM2.5, highest first; NULL means get NULL."""
    per = sliced.groupBy("station_id").agg(mean("pm25_ugm3").alias("pm25_mean"))
    ranked = add_value_ranks(per, [], -F.col("pm25_mean"), dense="_dense")
    return ranked.select("station_id", "pm25_mean", F.when(F.col("pm25_mean").isNotNull(), F.col("_dense")).alias("pm25_rank"))


def rolling_daily_mean(trend: DataFrame) -> DataFrame:
    """Seven-day mean of the daily cross-station means (each day weighs equally).

    The input holds one row per day, a size set by the calendar, so one ordered
    window over all days is small.
    """
    w = Window.orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return trend.select("date", mean_over("pm25_mean", w).alias("pm25_roll7"))
