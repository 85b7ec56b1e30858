"""Prepared analytical reports over the station-day fact and the enriched panel.

Each report is one grouped aggregate (partial aggregation before the shuffle,
final after it) or one window, followed by rounding.  Means skip NULL and are
NULL for a group without values; rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagelens.functions import mean, mean_over
from stagelens.functions import round_half_away as rnd
from stagelens.functions import safe_pct
from stagelens.operators.ranking import add_value_ranks

# Season ends used to close the last stage spell of a season: the last day of
# the season, or the end of the data when the season is cut short.
SPELL_ENDS = {"2022-23": "2023-02-28", "2023-24": "2023-12-31"}

# Default PM2.5 thresholds (ug/m3) counted by the extreme-day report.
EXTREME_THRESHOLDS = (60, 120, 250)


def station_summary(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station: days, PM2.5 completeness and statistics, and mean weather."""
    agg = fact.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_station_days"),
        F.count("pm25_ugm3").alias("n_pm25_obs"),
        mean("pm25_ugm3").alias("pm25_mean"),
        F.min("pm25_ugm3").alias("pm25_min"),
        F.max("pm25_ugm3").alias("pm25_max"),
        mean("pm10_ugm3").alias("pm10_mean"),
        mean("air_temp_c").alias("temp_mean_c"),
        mean("rh_pct").alias("rh_mean_pct"),
        mean("wind_speed_ms").alias("wind_mean_ms"),
    )
    names = stations.select("station_id", "station_name")
    return agg.join(names, on="station_id", how="inner").select(
        "station_id",
        "station_name",
        "n_station_days",
        "n_pm25_obs",
        rnd(safe_pct(F.col("n_pm25_obs"), F.col("n_station_days")), 1).alias("pm25_completeness_pct"),
        rnd("pm25_mean", 1).alias("pm25_mean"),
        rnd("pm25_min", 1).alias("pm25_min"),
        rnd("pm25_max", 1).alias("pm25_max"),
        rnd("pm10_mean", 1).alias("pm10_mean"),
        rnd("temp_mean_c", 1).alias("temp_mean_c"),
        rnd("rh_mean_pct", 1).alias("rh_mean_pct"),
        rnd("wind_mean_ms", 2).alias("wind_mean_ms"),
    )


_MISSINGNESS = (
    ("pm25_ugm3", "pm25_null_pct"),
    ("pm10_ugm3", "pm10_null_pct"),
    ("air_temp_c", "temp_null_pct"),
    ("rh_pct", "rh_null_pct"),
    ("wind_speed_ms", "wind_speed_null_pct"),
    ("wind_dir_deg", "wind_dir_null_pct"),
)


def missingness(fact: DataFrame) -> DataFrame:
    """Per station and year: rows present and the null share of each measure (2 dp)."""
    n = F.count(F.lit(1))
    return fact.groupBy("station_id", "year").agg(
        n.alias("n_days"),
        *[rnd(safe_pct(n - F.count(m), n), 2).alias(name) for m, name in _MISSINGNESS],
    )


def monthly_pm25(enriched: DataFrame) -> DataFrame:
    """Per station and month: PM2.5 observations and mean, with the month's season.

    Season and flag are constant within a month (seasons start and end on month
    boundaries), so they join the grouping keys.
    """
    return enriched.groupBy("station_id", "year_month", "season", "is_policy_season").agg(
        F.count("pm25_ugm3").alias("n_obs"),
        rnd(mean("pm25_ugm3"), 1).alias("pm25_mean"),
    ).select("station_id", "year_month", "season", "is_policy_season", "n_obs", "pm25_mean")


def station_rankings(enriched: DataFrame) -> DataFrame:
    """Rank stations within each season by rounded in-season mean PM2.5, dirtiest first.

    Equal means share a rank and the next one is skipped; NULL means come last.  A season with
    very many stations is ranked by many tasks.
    """
    per = enriched.filter(F.col("season").isNotNull()).groupBy("season", "station_id", "station_name").agg(
        F.count("pm25_ugm3").alias("n_obs"),
        rnd(mean("pm25_ugm3"), 1).alias("pm25_mean"),
    )
    ranked = add_value_ranks(per, ["season"], -F.col("pm25_mean"), "rank_dirtiest")
    return ranked.select("season", "station_id", "station_name", "n_obs", "pm25_mean", "rank_dirtiest")


def stage_summary(enriched: DataFrame) -> DataFrame:
    """Per active stage over in-season station-days: counts and mean measures."""
    return enriched.filter(F.col("is_policy_season") == 1).groupBy("active_stage").agg(
        F.count(F.lit(1)).alias("n_station_days"),
        F.count("pm25_ugm3").alias("n_pm25_obs"),
        rnd(mean("pm25_ugm3"), 1).alias("pm25_mean"),
        rnd(mean("pm10_ugm3"), 1).alias("pm10_mean"),
        rnd(mean("wind_speed_ms"), 2).alias("wind_mean_ms"),
        rnd(mean("air_temp_c"), 1).alias("temp_mean_c"),
        rnd(mean("rh_pct"), 1).alias("rh_mean_pct"),
    )


def event_window_series(windows: DataFrame, max_offset: int = 14) -> DataFrame:
    """Per event and day offset within ``max_offset``: stations reporting PM2.5 and their mean."""
    return (
        windows.filter(F.abs(F.col("rel_day")) <= max_offset)
        .groupBy("event_id", "row_no", "rel_day")
        .agg(
            F.count("pm25_ugm3").alias("n_stations_reporting"),
            rnd(mean("pm25_ugm3"), 1).alias("pm25_mean_across_stations"),
        )
    )


def station_vs_stage(enriched: DataFrame) -> DataFrame:
    """Per station and active stage over in-season days: PM2.5 observations and mean."""
    return enriched.filter(F.col("is_policy_season") == 1).groupBy("station_id", "active_stage").agg(
        F.count("pm25_ugm3").alias("n_obs"),
        rnd(mean("pm25_ugm3"), 1).alias("pm25_mean"),
    )


def _before_after_aggs(days: int):
    rel = F.col("rel_day")
    before = mean(F.when(rel.between(-days, -1), F.col("pm25_ugm3")))
    after = mean(F.when(rel.between(1, days), F.col("pm25_ugm3")))
    return before, after


def before_after(windows: DataFrame, days: int = 7) -> DataFrame:
    """Per event and station: mean PM2.5 over the ``days`` before and after the change.

    The change day is ignored; the difference is taken before rounding.
    """
    before, after = _before_after_aggs(days)
    per = (
        windows.filter(F.abs(F.col("rel_day")) <= days)
        .groupBy("event_id", "row_no", "event_direction", "stage_from", "stage_to", "station_id")
        .agg(before.alias("b"), after.alias("a"))
    )
    return per.select(
        "event_id",
        "row_no",
        "event_direction",
        "stage_from",
        "stage_to",
        "station_id",
        rnd("b", 1).alias("pm25_before"),
        rnd("a", 1).alias("pm25_after"),
        rnd(F.col("a") - F.col("b"), 1).alias("pm25_delta"),
    )


def before_after_pooled(windows: DataFrame, days: int = 7) -> DataFrame:
    """Per event: before and after means over all station-days pooled."""
    before, after = _before_after_aggs(days)
    rel = F.col("rel_day")
    per = (
        windows.filter(F.abs(rel) <= days)
        .groupBy("event_id", "row_no", "event_direction", "stage_from", "stage_to")
        .agg(
            F.count(F.when(rel < 0, F.col("pm25_ugm3"))).alias("n_before"),
            F.count(F.when(rel > 0, F.col("pm25_ugm3"))).alias("n_after"),
            before.alias("b"),
            after.alias("a"),
        )
    )
    return per.select(
        "event_id",
        "row_no",
        "event_direction",
        "stage_from",
        "stage_to",
        "n_before",
        "n_after",
        rnd("b", 1).alias("pm25_before"),
        rnd("a", 1).alias("pm25_after"),
        rnd(F.col("a") - F.col("b"), 1).alias("pm25_delta"),
    )


def weather_summary(enriched: DataFrame) -> DataFrame:
    """Per season and active stage over in-season station-days: wind and mean weather."""
    return enriched.filter(F.col("is_policy_season") == 1).groupBy("season", "active_stage").agg(
        F.count(F.lit(1)).alias("n_station_days"),
        F.count("wind_speed_ms").alias("n_wind_obs"),
        rnd(mean("wind_speed_ms"), 2).alias("wind_mean_ms"),
        rnd(F.min("wind_speed_ms"), 2).alias("wind_min_ms"),
        rnd(F.max("wind_speed_ms"), 2).alias("wind_max_ms"),
        rnd(mean("air_temp_c"), 1).alias("temp_mean_c"),
        rnd(mean("rh_pct"), 1).alias("rh_mean_pct"),
    )


def rolling_pm25(fact: DataFrame) -> DataFrame:
    """Per station and day: trailing 7- and 30-calendar-day PM2.5 mean and observation count.

    Frames are ranges over the day number, so an absent day simply contributes
    nothing.  Both frames share one partitioning and ordering, so Spark sorts once.
    """
    day = F.unix_date("date")
    base = Window.partitionBy("station_id").orderBy(day)
    w7 = base.rangeBetween(-6, 0)
    w30 = base.rangeBetween(-29, 0)
    pm = F.col("pm25_ugm3")
    return fact.select(
        "station_id",
        "date",
        "pm25_ugm3",
        rnd(mean_over(pm, w7), 1).alias("pm25_roll7"),
        rnd(mean_over(pm, w30), 1).alias("pm25_roll30"),
        F.count(pm).over(w7).alias("n_obs_7"),
        F.count(pm).over(w30).alias("n_obs_30"),
    )


def seasonal_comparison(enriched: DataFrame) -> DataFrame:
    """Per station and season: PM2.5 over October-December only, comparable across seasons."""
    return (
        enriched.filter(F.col("season").isNotNull() & F.col("month").isin(10, 11, 12))
        .groupBy("station_id", "season")
        .agg(F.count("pm25_ugm3").alias("n_obs"), rnd(mean("pm25_ugm3"), 1).alias("pm25_mean"))
    )


def stage_transitions(events: DataFrame, spell_ends: dict[str, str] = SPELL_ENDS) -> DataFrame:
    """Per verified event: the next event date of its season and the days its stage held.

    The last spell of a season closes at the season end (or the data end); the
    closing day is not counted.
    """
    dated = events.filter(F.col("effective_date").isNotNull())
    w = Window.partitionBy("season").orderBy("effective_date", "row_no")
    nxt = F.lead("effective_date").over(w)
    end = None
    for season, last_day in spell_ends.items():
        cond = F.col("season") == season
        val = F.lit(last_day).cast("date")
        end = F.when(cond, val) if end is None else end.when(cond, val)
    with_next = dated.select(
        "event_id", "row_no", "season", "effective_date", "stage_from", "stage_to", nxt.alias("next_event_date")
    )
    return with_next.withColumn(
        "days_stage_active",
        F.datediff(F.coalesce(F.col("next_event_date"), end), F.col("effective_date")).cast("int"),
    )


def daily_state_panel(season_state: DataFrame, fact: DataFrame) -> DataFrame:
    """Per in-season date: season, stage and stations reporting PM2.5 (0 when none)."""
    per_day = fact.filter(F.col("pm25_ugm3").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("n")
    )
    return season_state.join(per_day, on="date", how="left").select(
        "date", "season", "active_stage", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_stations_pm25")
    )


def extreme_days(enriched: DataFrame, thresholds=EXTREME_THRESHOLDS) -> DataFrame:
    """Per station and season: observed days and days strictly above each threshold."""
    low, mid, high = thresholds
    pm = F.col("pm25_ugm3")
    per = enriched.filter(F.col("season").isNotNull()).groupBy("station_id", "season").agg(
        F.count(pm).alias("n_obs"),
        F.count_if(pm > low).alias("days_gt_60"),
        F.count_if(pm > mid).alias("days_gt_120"),
        F.count_if(pm > high).alias("days_gt_250"),
    )
    return per.withColumn(
        "pct_days_gt_120", rnd(safe_pct(F.col("days_gt_120"), F.col("n_obs")), 1)
    )


def worst_days(fact: DataFrame, k: int = 10) -> DataFrame:
    """Per station, the highest PM2.5 days up to rank ``k``, ties kept.

    A rank filter over a window is planned with a group limit, so each task keeps
    only its top rows per station before the shuffle.
    """
    w = Window.partitionBy("station_id").orderBy(F.col("pm25_ugm3").desc())
    ranked = fact.filter(F.col("pm25_ugm3").isNotNull()).select(
        "station_id", "date", "pm25_ugm3", F.rank().over(w).cast("int").alias("rank")
    )
    return ranked.filter(F.col("rank") <= k)


def coverage_matrix(enriched: DataFrame) -> DataFrame:
    """Per station and month: rows present, PM2.5 days and coverage (whole percent)."""
    per = enriched.groupBy("station_id", "year_month").agg(
        F.count(F.lit(1)).alias("calendar_days"),
        F.count("pm25_ugm3").alias("pm25_days"),
    )
    return per.withColumn(
        "pm25_coverage_pct", rnd(safe_pct(F.col("pm25_days"), F.col("calendar_days")), 0)
    )


def city_stage_contrast(enriched: DataFrame, stations: DataFrame, guard: float = 0.5) -> DataFrame:
    """Per city and active stage over in-season days: size, completeness and a guarded mean.

    A network can have one city holding a large share of all station-days, so the
    aggregate is two-level: first per (city, stage, station), which spreads a
    dominant city over its stations, then per (city, stage) over small partials.
    """
    cities = stations.select("station_id", "city")
    rows = enriched.filter(F.col("is_policy_season") == 1).join(cities, on="station_id", how="inner")
    pm = F.col("pm25_ugm3")
    per_station = rows.groupBy("city", "active_stage", "station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(pm).alias("n_pm"),
        F.sum(pm).alias("s_pm"),
    )
    per = per_station.groupBy("city", "active_stage").agg(
        F.sum("n").alias("n_station_days"),
        F.count(F.lit(1)).alias("n_stations"),
        F.sum("n_pm").alias("n_pm"),
        F.sum("s_pm").alias("s_pm"),
    )
    completeness = F.try_divide(F.col("n_pm").cast("double"), F.col("n_station_days").cast("double"))
    pm_mean = F.try_divide(F.col("s_pm"), F.col("n_pm").cast("double"))
    return per.select(
        "city",
        "active_stage",
        "n_station_days",
        "n_stations",
        completeness.alias("completeness"),
        pm_mean.alias("pm25_mean"),
        F.when(completeness >= guard, pm_mean).alias("pm25_mean_guarded"),
    )
