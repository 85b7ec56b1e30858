"""How far the before/after picture of a stage change can be trusted.

Three views of the same comparison: events with overlapping windows set apart, the
changes around ordinary days, and the change net of the weather.  All are descriptive.
Sums of doubles can differ in their last digits, so changes are compared after
rounding to nine decimals.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagelens.operators.panel import event_offsets, event_windows

POLLUTANTS = ("pm25_ugm3", "pm10_ugm3")
WEATHER = ("air_temp_c", "rh_pct", "wind_speed_ms")
PARTIAL = "partial adjustment: linear in temperature, humidity and wind speed only"


def _lower(a: Column, b: Column) -> Column:
    return F.round(a - b, 9) < 0


def overlapping_events(events: DataFrame, half_widths: Sequence[int]) -> DataFrame:
    """``row_no``, ``half_width`` and ``event_set``: isolated, or overlapping when another event is at most two half-widths away.

    ``events`` are the dated rows of the hand-kept calendar, so one ordered window holds them all.
    """
    order = Window.partitionBy(F.lit(0)).orderBy("effective_date", "row_no")
    date = F.col("effective_date")
    gap = F.least(F.datediff(date, F.lag(date).over(order)), F.datediff(F.lead(date).over(order), date))
    spaced = events.select("row_no", gap.alias("gap"))
    spaced = spaced.withColumn("half_width", F.explode(F.array(*[F.lit(w) for w in half_widths])))
    near = F.coalesce(F.col("gap") <= 2 * F.col("half_width"), F.lit(False))
    return spaced.select("row_no", "half_width", F.when(near, "overlapping").otherwise("isolated").alias("event_set"))


def overlap_sensitivity(fact: DataFrame, events: DataFrame, half_widths: Sequence[int] = (3, 5, 7)) -> DataFrame:
    """Before and after means per half-width for all, isolated and overlapping events.

    Every set has its rows, also one without events.  A reading counts once per event; a
    pair is an event and a station with readings on both sides.
    """
    windows = event_windows(fact, events, max(half_widths))
    day, sums, parts = F.col("rel_day"), [], []
    for w in half_widths:
        for m in POLLUTANTS:
            fields = []
            for side, inside in (("before", day.between(-w, -1)), ("after", day.between(1, w))):
                value, name = F.when(inside, F.col(m)), f"{side}_{w}_{m}"
                sums += [F.count(value).alias(f"n_{name}"), F.sum(value).alias(f"s_{name}")]
                fields += [F.col(f"n_{name}").alias(f"n_{side}"), F.col(f"s_{name}").alias(f"s_{side}")]
            parts.append(F.struct(F.lit(w).alias("half_width"), F.lit(m).alias("measure"), *fields))
    pairs = windows.groupBy("row_no", "station_id").agg(*sums).select("row_no", F.inline(F.array(*parts)))

    flags = overlapping_events(events, half_widths)
    flags = flags.withColumn("event_set", F.explode(F.array(F.lit("all"), F.col("event_set"))))
    keys = ["half_width", "event_set", "measure"]
    both = (F.col("n_before") > 0) & (F.col("n_after") > 0)
    lower = _lower(F.col("s_after") / F.col("n_after"), F.col("s_before") / F.col("n_before"))
    found = pairs.join(F.broadcast(flags), ["row_no", "half_width"]).groupBy(*keys).agg(
        F.count_if(both).alias("n_pairs"),
        F.count_if(F.when(both, lower)).alias("n_pairs_lower"),
        F.try_divide(F.sum("s_before"), F.sum("n_before")).alias("mean_before"),
        F.try_divide(F.sum("s_after"), F.sum("n_after")).alias("mean_after"),
    )
    rows = [(w, s, m) for w in half_widths for s in ("all", "isolated", "overlapping") for m in POLLUTANTS]
    grid = fact.sparkSession.createDataFrame(rows, "half_width int, event_set string, measure string")
    sizes = flags.groupBy("half_width", "event_set").agg(F.count(F.lit(1)).alias("n_events"))
    result = grid.join(sizes, ["half_width", "event_set"], "left").join(found, keys, "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_events", "n_pairs", "n_pairs_lower")]
    return result.select(*keys, *counts, "mean_before", "mean_after", (F.col("mean_after") - F.col("mean_before")).alias("delta"))


def _delta(value: str) -> Column:
    """Mean of a column after the event less its mean before it."""
    day = F.col("rel_day")
    return F.avg(F.when(day > 0, F.col(value))) - F.avg(F.when(day < 0, F.col(value)))


def placebo_benchmark(fact: DataFrame, events: DataFrame, state: DataFrame, days: int = 7) -> DataFrame:
    """Each event's change in PM2.5 at a station beside the changes around ordinary days there.

    An ordinary day is in season, more than ``days`` days from every event, and has its whole
    surroundings inside ``state``.  Each station's changes are one array, bounded by the calendar.
    """
    changes = event_windows(fact, events, days).groupBy("row_no", "event_id", "station_id").agg(_delta("pm25_ugm3").alias("pm25_delta"))

    first, last = state.select(F.min("date")).scalar(), state.select(F.max("date")).scalar()
    ordinary = state.filter(F.col("season").isNotNull()).select("date")
    ordinary = ordinary.filter(F.col("date").between(F.date_add(first, days), F.date_sub(last, days)))
    ordinary = ordinary.join(event_offsets(events.select("effective_date"), days).select("date"), "date", "left_anti")
    # Every station gets each day of the calendar once, so that days without a reading are looked around too.
    empty = fact.select("station_id").distinct().withColumn("date", F.explode(F.sequence(first, last)))
    rows = fact.select("station_id", "date", F.col("pm25_ugm3").alias("value"), F.lit(False).alias("asked"))
    rows = rows.unionByName(empty.select("station_id", "date", F.lit(None).cast("double").alias("value"), F.lit(True).alias("asked")))
    near = Window.partitionBy("station_id").orderBy(F.unix_date("date"))
    change = F.avg("value").over(near.rangeBetween(1, days)) - F.avg("value").over(near.rangeBetween(-days, -1))
    placebos = rows.withColumn("change", change).filter("asked AND change IS NOT NULL").join(F.broadcast(ordinary), "date", "left_semi")
    placebos = placebos.groupBy("station_id").agg(F.sort_array(F.collect_list("change")).alias("p"))

    p, delta = F.col("p"), F.col("pm25_delta")
    n = F.when(p.isNull(), 0).otherwise(F.size(p))
    middle = (F.get(p, F.floor((n - 1) / 2).cast("int")) + F.get(p, F.floor(n / 2).cast("int"))) / 2
    share = F.try_divide(F.size(F.filter(p, lambda x: _lower(x, delta))), n)
    return changes.join(placebos, "station_id", "left").select(
        "row_no",
        "event_id",
        "station_id",
        "pm25_delta",
        n.cast("long").alias("n_placebos"),
        F.array_min(p).alias("placebo_min"),
        middle.alias("placebo_median"),
        F.array_max(p).alias("placebo_max"),
        F.when((n > 0) & delta.isNotNull(), share).alias("share_lower"),
    )


@dataclass(frozen=True)
class WeatherModel:
    """Least-squares fit of PM2.5 on the weather; no coefficients when several fits are equally good."""

    n_rows: int
    intercept: float | None = None
    coefficients: tuple[float, ...] | None = None
    r_squared: float | None = None

    def residual(self) -> Column:
        if self.coefficients is None:
            return F.lit(None).cast("double")
        fitted = F.lit(self.intercept)
        for name, b in zip(WEATHER, self.coefficients):
            fitted = fitted + F.lit(b) * F.col(name)
        return F.col("pm25_ugm3") - fitted


def model_rows(fact: DataFrame) -> DataFrame:
    """Station-days with PM2.5 and all three weather measures."""
    return fact.dropna(subset=["pm25_ugm3", *WEATHER]).select("station_id", "date", "pm25_ugm3", *WEATHER)


def fit_weather_model(rows: DataFrame) -> WeatherModel:
    """One linear model for all rows, from their means and covariances: one row reaches the driver."""
    names = ["pm25_ugm3", *WEATHER]
    spread = [F.covar_pop(a, b).alias(f"{a}*{b}") for i, a in enumerate(names) for b in names[i:]]
    got = rows.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in names], *spread).first()
    if not got["n"]:
        return WeatherModel(0)
    cov = np.array([[got[f"{min(a, b, key=names.index)}*{max(a, b, key=names.index)}"] for b in names] for a in names])
    scale = np.sqrt(np.diag(cov))
    if not (scale[1:] > 0).all():
        return WeatherModel(got["n"])
    alike = cov[1:, 1:] / np.outer(scale[1:], scale[1:])
    if np.linalg.matrix_rank(alike, tol=1e-10, hermitian=True) < len(WEATHER):
        return WeatherModel(got["n"])
    slopes = np.linalg.solve(alike, cov[1:, 0] / scale[1:]) / scale[1:]
    intercept = got["pm25_ugm3"] - sum(b * got[c] for b, c in zip(slopes, WEATHER))
    r_squared = float(slopes @ cov[1:, 0] / cov[0, 0]) if cov[0, 0] > 0 else None
    return WeatherModel(got["n"], float(intercept), tuple(map(float, slopes)), r_squared)


def write_weather_adjustment(fact: DataFrame, run_dir: str) -> DataFrame:
    """Write the model (``weather_model``) and every model row's residual (``weather_residuals``); return the latter."""
    spark = fact.sparkSession
    rows = model_rows(fact)
    model = fit_weather_model(rows)
    slopes = model.coefficients or (None,) * len(WEATHER)
    report = [(model.n_rows, model.r_squared, model.intercept, *slopes, PARTIAL)]
    schema = f"n_rows long, r_squared double, intercept double, {', '.join(f'{c} double' for c in WEATHER)}, label string"
    spark.createDataFrame(report, schema).write.parquet(os.path.join(run_dir, "weather_model"))
    path = os.path.join(run_dir, "weather_residuals")
    rows.withColumn("residual", model.residual()).write.parquet(path)
    return spark.read.parquet(path)


def weather_adjusted_before_after(residuals: DataFrame, events: DataFrame, days: int = 7) -> DataFrame:
    """Per event and station: the change in PM2.5 and in its residual, over the same station-days."""
    offsets = event_offsets(events.select("row_no", "event_id", "effective_date"), days).withColumnRenamed("offset", "rel_day")
    day = F.col("rel_day")
    return residuals.join(F.broadcast(offsets), "date").groupBy("row_no", "event_id", "station_id").agg(
        F.count_if(day < 0).alias("n_before"),
        F.count_if(day > 0).alias("n_after"),
        _delta("pm25_ugm3").alias("raw_delta"),
        _delta("residual").alias("adjusted_delta"),
    )
