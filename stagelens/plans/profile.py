"""Exploratory statistics of the merged analysis panel.

Where an exploration would draw a chart, the function returns the table behind
it.  Whole-panel quantiles use the skew-safe exact quantiles; per-station ones
use Spark's percentile aggregate, since a station has at most one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagelens.functions import mean
from stagelens.functions import round_half_away as rnd
from stagelens.operators.ranking import add_positions
from stagelens.operators.stats import describe_counts, quantile_column, quantiles_of_counts, unpivot_measures, value_counts
from stagelens.session import ensure_checkpoint_dir
from stagelens.sources.feed import MEASURES

BOX_KEYS = ("grouping", "group_value", "measure")

HISTOGRAM_MEASURES = ("pm25_ugm3", "pm10_ugm3", "air_temp_c", "rh_pct", "wind_speed_ms")
HISTOGRAM_BINS = 30
CATEGORICAL_COLUMNS = ("season", "policy_stage", "is_event_day", "year")

# Physical plausibility rules of the exploration: (label, column, lower bound,
# upper bound); a value strictly below the lower or above the upper bound
# violates, NULL never does.  Temperature bounds here are -20..60 C.
IMPOSSIBLE_RULES = (
    ("PM2.5 < 0 (negative concentration)", "pm25_ugm3", 0, None),
    ("PM10 < 0 (negative concentration)", "pm10_ugm3", 0, None),
    ("Humidity < 0%", "rh_pct", 0, None),
    ("Humidity > 100%", "rh_pct", None, 100),
    ("Wind Speed < 0", "wind_speed_ms", 0, None),
    ("Temperature below -20 C", "air_temp_c", -20, None),
    ("Temperature above 60 C", "air_temp_c", None, 60),
    ("Wind Direction outside 0-360 degrees", "wind_dir_deg", 0, 360),
)


def _violates(column: str, lower, upper) -> Column:
    c = F.col(column)
    cond = F.lit(False)
    if lower is not None:
        cond = cond | (c < lower)
    if upper is not None:
        cond = cond | (c > upper)
    return cond


def dataset_overview(panel: DataFrame) -> DataFrame:
    """One row: size, stations, years, date range, station list and event dates."""
    return panel.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(panel.columns)).alias("n_columns"),
        F.count_distinct("station_id").alias("n_stations"),
        F.count_distinct("year").alias("n_years"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sort_array(F.collect_set("station_id")).alias("stations"),
        F.sort_array(F.collect_set(F.when(F.col("is_event_day") == 1, F.col("date")))).alias("event_dates"),
    )


def missing_by_column(panel: DataFrame) -> DataFrame:
    """Null count and share (2 dp) of every panel column, from one aggregate."""
    cols = panel.columns
    one = panel.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    long = one.unpivot(["_n"], cols, "column_name", "null_count")
    return long.select(
        "column_name",
        "null_count",
        rnd(F.try_divide(F.col("null_count") * 100.0, F.col("_n").cast("double")), 2).alias("null_pct"),
    )


_NULL_NAMES = (
    ("pm25_ugm3", "pm25_null"),
    ("pm10_ugm3", "pm10_null"),
    ("air_temp_c", "temp_null"),
    ("rh_pct", "rh_null"),
    ("wind_speed_ms", "wind_speed_null"),
    ("wind_dir_deg", "wind_dir_null"),
)


def missing_by_group(panel: DataFrame, groupings: Sequence[str] = ("station_id", "year")) -> DataFrame:
    """Rows and null counts of each measure per value of each grouping column."""
    parts = []
    for g in groupings:
        parts.append(
            panel.groupBy(F.col(g).cast("string").alias("group_value"))
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                *[F.count_if(F.col(m).isNull()).alias(n) for m, n in _NULL_NAMES],
            )
            .select(F.lit(g).alias("grouping"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_cardinality(panel: DataFrame, listed: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Per column: type, distinct non-NULL count, and the value list of small categorical columns.

    Values are unpivoted to text and made distinct per column first (a partial
    aggregate), then counted.
    """
    cols = panel.columns
    types = panel.sparkSession.createDataFrame(
        [(c, panel.schema[c].dataType.simpleString()) for c in cols], "column_name string, data_type string"
    )
    text = panel.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = text.unpivot([], cols, "column_name", "value")
    distinct = long.groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
    counts = distinct.groupBy("column_name").agg(F.count("value").alias("n_distinct"))
    sort_key = {c: panel.schema[c].dataType.simpleString() for c in listed if c in cols}
    lists = []
    for c in sort_key:
        vals = panel.select(F.col(c).alias("v")).distinct()
        lists.append(
            vals.agg(
                F.array_sort(F.collect_list(F.struct(F.col("v").isNull().alias("n"), F.col("v").alias("v")))).alias("s")
            ).select(
                F.lit(c).alias("column_name"),
                F.transform(
                    "s", lambda x: F.coalesce(x["v"].cast("string"), F.lit("NULL"))
                ).alias("values"),
            )
        )
    listed_df = lists[0]
    for item in lists[1:]:
        listed_df = listed_df.unionByName(item)
    return (
        types.join(counts, on="column_name", how="left")
        .join(listed_df, on="column_name", how="left")
        .select("column_name", "data_type", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"), "values")
    )


def impossible_values(panel: DataFrame, rules=IMPOSSIBLE_RULES) -> DataFrame:
    """Violation count of each plausibility rule, zero counts included."""
    one = panel.agg(
        *[F.count_if(_violates(col, lo, hi)).alias(f"r{k}") for k, (_, col, lo, hi) in enumerate(rules)]
    )
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(label).alias("rule"), F.col(f"r{k}").alias("violations"))
                for k, (label, *_rest) in enumerate(rules)
            ]
        )
    )
    return one.select(stack.alias("x")).select("x.rule", "x.violations")


def duplicate_rows(panel: DataFrame, keys: Sequence[str] = ("station_id", "date")) -> DataFrame:
    """Rows in key groups of size above one (every copy) and the number of such groups."""
    sizes = panel.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return sizes.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.count(F.lit(1)).alias("duplicate_keys"),
    )


def quality_summary(panel: DataFrame) -> DataFrame:
    """Five headline checks: date coverage, duplicates, violations, missing cells, balance.

    The panel is read once: rows are counted per station and day, then per station, then in all.
    """
    violations = sum((F.when(_violates(c, lo, hi), 1).otherwise(0) for _, c, lo, hi in IMPOSSIBLE_RULES), F.lit(0))
    missing = sum((F.col(m).isNull().cast("int") for m in MEASURES), F.lit(0))
    days = panel.groupBy("station_id", "date").agg(F.count(F.lit(1)).alias("n"), F.sum(violations).alias("viol"), F.sum(missing).alias("missing"))
    per_station = days.groupBy("station_id").agg(
        F.sum("n").alias("n"),
        F.count("date").alias("d"),
        F.min("date").alias("lo"),
        F.max("date").alias("hi"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("dup"),
        F.sum("viol").alias("viol"),
        F.sum("missing").alias("missing"),
    )
    base = per_station.agg(
        F.min("n").alias("min_n"),
        F.max("n").alias("max_n"),
        F.min("d").alias("min_d"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("dup", "viol", "missing")],
    ).withColumn("days", F.datediff("hi", "lo") + 1)
    checks = F.array(
        F.struct(
            F.lit("date_coverage").alias("check"),
            F.concat_ws(" to ", F.col("lo").cast("string"), F.col("hi").cast("string")).alias("result"),
            F.coalesce(F.col("min_d") == F.col("days"), F.lit(False)).alias("passed"),
        ),
        F.struct(
            F.lit("duplicates").alias("check"), F.col("dup").cast("string").alias("result"), (F.col("dup") == 0).alias("passed")
        ),
        F.struct(
            F.lit("violations").alias("check"),
            F.col("viol").cast("string").alias("result"),
            (F.col("viol") == 0).alias("passed"),
        ),
        F.struct(
            F.lit("missing_cells").alias("check"),
            F.col("missing").cast("string").alias("result"),
            (F.col("missing") == 0).alias("passed"),
        ),
        F.struct(
            F.lit("balanced_stations").alias("check"),
            F.when(F.col("min_n") == F.col("max_n"), F.lit("equal")).otherwise(F.lit("unequal")).alias("result"),
            F.coalesce(F.col("min_n") == F.col("max_n"), F.lit(False)).alias("passed"),
        ),
    )
    return base.select(F.explode(checks).alias("c")).select("c.*")


def describe_measures(panel: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Exact count, mean, std, min, quartiles and max of each measure (2 dp).

    All of them come from one stored table of values and their number of rows.
    """
    ensure_checkpoint_dir(panel.sparkSession)
    counts = unpivot_measures(panel, [], measures).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    stats = describe_counts(counts, ["measure"], probs=(0.25, 0.5, 0.75))
    return stats.select(
        "measure",
        "count",
        "mean",
        "std",
        "min",
        F.col(quantile_column(0.25)).alias("q25"),
        F.col(quantile_column(0.5)).alias("median"),
        F.col(quantile_column(0.75)).alias("q75"),
        "max",
    )


def describe_measures_approx(panel: DataFrame, measures: Sequence[str] = MEASURES, accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_measures` with quantiles from a mergeable sketch.

    ``percentile_approx`` returns a value of the data whose rank is within
    ``n / accuracy`` of the exact rank; the default keeps that well inside 1% of n.
    Count, min and max are exact; mean and std are exact up to summation order.
    """
    long = unpivot_measures(panel, [], measures)
    v = F.col("value")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    stats = long.groupBy("measure").agg(
        F.count(v).alias("count"),
        mean(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("q"),
        F.max(v).alias("max"),
    )
    return stats.select(
        "measure",
        "count",
        rnd("mean", 2).alias("mean"),
        rnd("std", 2).alias("std"),
        rnd("min", 2).alias("min"),
        rnd(F.col("q")[0], 2).alias("q25"),
        rnd(F.col("q")[1], 2).alias("median"),
        rnd(F.col("q")[2], 2).alias("q75"),
        rnd("max", 2).alias("max"),
    )


def histogram(panel: DataFrame, measures: Sequence[str] = HISTOGRAM_MEASURES, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins from min to max per measure, empty bins included.

    Edges are ``lo + i * (hi - lo) / bins`` with the last edge exactly ``hi``; a
    constant measure is widened to ``lo - 0.5 .. hi + 0.5``.  Bins are half-open
    and the maximum falls in the last bin.  The per-measure edges are a bounded
    table broadcast to the values.
    """
    long = unpivot_measures(panel, [], measures).filter(F.col("value").isNotNull())
    rng = long.groupBy("measure").agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    edges = rng.select(
        "measure",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.col("hi")).otherwise(i * F.col("step") + F.col("lo"))

    guess = F.least(F.greatest(F.floor((F.col("value") - F.col("lo")) / F.col("step")) + 1, F.lit(1)), F.lit(bins))
    located = long.join(F.broadcast(edges), on="measure", how="inner").withColumn("_b", guess.cast("int"))
    b = F.col("_b")
    fixed = (
        F.when((b > 1) & (F.col("value") < edge(b - 1)), b - 1)
        .when((b < bins) & (F.col("value") >= edge(b)), b + 1)
        .otherwise(b)
    )
    counts = located.select("measure", fixed.alias("bin")).groupBy("measure", "bin").agg(
        F.count(F.lit(1)).alias("count")
    )
    spine = edges.select("measure", "lo", "hi", "step", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return spine.join(counts, on=["measure", "bin"], how="left").select(
        "measure",
        "bin",
        edge(F.col("bin") - 1).alias("lower"),
        edge(F.col("bin")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def box_stats(long: DataFrame) -> DataFrame:
    """Box-plot figures per ``(grouping, group_value, measure)`` of a long table with ``value``."""
    return box_stats_of_counts(value_counts(long, BOX_KEYS, "value"))


def box_stats_of_counts(counted: DataFrame) -> DataFrame:
    """Box-plot figures per ``(grouping, group_value, measure)`` from each ``value`` and its number of rows ``n``.

    Quartiles are exact (skew-safe); whiskers are the furthest values within
    1.5 IQR of the quartiles; outliers are the values beyond the whiskers.  The counts are
    stored, so whatever they come from is worked out once.
    """
    ensure_checkpoint_dir(counted.sparkSession)
    key = F.struct(*BOX_KEYS).alias("key")  # one column, in which NULL equals NULL
    counts = counted.groupBy(key, "value").agg(F.sum("n").alias("n")).checkpoint()
    quartiles = quantiles_of_counts(counts, ["key"], "value", (0.25, 0.5, 0.75))
    quartiles = quartiles.toDF("key", "q1", "median", "q3").withColumn("reach", 1.5 * (F.col("q3") - F.col("q1")))
    v, low, high = F.col("value"), F.col("q1") - F.col("reach"), F.col("q3") + F.col("reach")
    found = counts.join(quartiles, "key").groupBy("key", "q1", "median", "q3").agg(
        F.sum("n").alias("n"),
        F.min(F.when(v >= low, v)).alias("whisker_low"),
        F.max(F.when(v <= high, v)).alias("whisker_high"),
        F.sum(F.when((v < low) | (v > high), F.col("n")).otherwise(0)).alias("n_outliers"),
    )
    return found.select("key.*", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def station_readings(panel: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Each station of the merged panel with its readings as ``days``, an array of at most one entry a day.

    The table is stored, so the panel is worked out once for all that is made from it.
    """
    ensure_checkpoint_dir(panel.sparkSession)
    day = F.struct(F.month("date").alias("month"), *[F.col(m).cast("double").alias(m) for m in measures])
    days = panel.select("station_id", day.alias("day")).repartition("station_id")
    return days.groupBy("station_id").agg(F.collect_list("day").alias("days")).checkpoint()


def station_box_stats(readings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Box-plot figures of each station and measure from :func:`station_readings`, without a further shuffle."""

    def values(m: str) -> Column:
        return F.sort_array(F.filter(F.transform("days", lambda d: d[m]), lambda v: v.isNotNull()))

    def quantile(p: float) -> Column:
        at = F.lit(p) * (F.size("v") - 1)
        low, high = F.get("v", F.floor(at).cast("int")), F.get("v", F.ceil(at).cast("int"))
        return low + (at - F.floor(at)) * (high - low)

    lists = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), values(m).alias("v")) for m in measures]))
    boxes = readings.select(F.col("station_id").cast("string").alias("group_value"), lists).filter(F.size("v") > 0)
    boxes = boxes.select("*", quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    boxes = boxes.withColumns({"low": F.col("q1") - reach, "high": F.col("q3") + reach})
    return boxes.select(
        F.lit("station_id").alias("grouping"),
        "group_value",
        "measure",
        F.size("v").cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        F.array_min(F.filter("v", lambda v: v >= F.col("low"))).alias("whisker_low"),
        F.array_max(F.filter("v", lambda v: v <= F.col("high"))).alias("whisker_high"),
        F.size(F.filter("v", lambda v: (v < F.col("low")) | (v > F.col("high")))).cast("long").alias("n_outliers"),
    )


def panel_box_counts(readings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Counts for :func:`box_stats_of_counts` of the whole panel and each month, from :func:`station_readings`.

    Values are counted per month first; the whole panel adds these counts up.
    """
    long = unpivot_measures(readings.select(F.inline("days")), ["month"], measures)
    counts = value_counts(long, ["month", "measure"], "value")
    groupings = {"none": F.lit(None), "month": F.col("month")}
    groups = [F.struct(F.lit(k).alias("grouping"), v.cast("string").alias("group_value")) for k, v in groupings.items()]
    return counts.select(F.inline(F.array(*groups)), "measure", "value", "n")


def box_input(panel: DataFrame, grouping: str, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Long ``(grouping, group_value, measure, value)`` rows for one grouping of the merged panel.

    ``none`` gives one group per measure (group_value NULL); ``station_id`` and
    ``month`` (1-12, any year) group by that value.
    """
    if grouping == "none":
        g = F.lit(None).cast("string")
    elif grouping == "month":
        g = F.month("date").cast("string")
    else:
        g = F.col(grouping).cast("string")
    base = panel.select(g.alias("group_value"), *[F.col(m).cast("double").alias(m) for m in measures])
    return base.unpivot(["group_value"], list(measures), "measure", "value").select(
        F.lit(grouping).alias("grouping"), "group_value", "measure", "value"
    )


def period_box_input(event_panel: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Long rows of the event panel grouped by period (Pre, Event, Post)."""
    from stagelens.plans.event_study import period_label

    base = event_panel.select(
        period_label(F.col("relative_day")).alias("group_value"), *[F.col(m).cast("double").alias(m) for m in measures]
    )
    return base.unpivot(["group_value"], list(measures), "measure", "value").select(
        F.lit("period").alias("grouping"), "group_value", "measure", "value"
    )


def station_statistics(panel: DataFrame) -> DataFrame:
    """Per station: PM2.5 and PM10 statistics and mean weather, rounded to 2 dp.

    A station contributes at most one row per day, so its exact median is a
    bounded per-group aggregate.
    """
    pm25, pm10 = F.col("pm25_ugm3"), F.col("pm10_ugm3")
    per = panel.groupBy("station_id").agg(
        F.first("station_name", ignorenulls=True).alias("station_name"),
        F.count(pm25).alias("pm25_count"),
        mean(pm25).alias("pm25_mean"),
        F.percentile(pm25, 0.5).alias("pm25_median"),
        F.stddev_samp(pm25).alias("pm25_std"),
        F.min(pm25).alias("pm25_min"),
        F.max(pm25).alias("pm25_max"),
        mean(pm10).alias("pm10_mean"),
        F.percentile(pm10, 0.5).alias("pm10_median"),
        F.stddev_samp(pm10).alias("pm10_std"),
        mean("air_temp_c").alias("temp_mean"),
        mean("rh_pct").alias("rh_mean"),
        mean("wind_speed_ms").alias("wind_mean"),
    )
    doubles = [c for c in per.columns if c not in ("station_id", "station_name", "pm25_count")]
    return per.select("station_id", "station_name", "pm25_count", *[rnd(c, 2).alias(c) for c in doubles])


# Leaderboards over the station statistics: (board, column, highest first).
LEADERBOARDS = (
    ("highest_mean", "pm25_mean", True),
    ("lowest_mean", "pm25_mean", False),
    ("highest_median", "pm25_median", True),
    ("highest_std", "pm25_std", True),
    ("highest_max", "pm25_max", True),
)


def station_leaderboards(stats: DataFrame, boards=LEADERBOARDS) -> DataFrame:
    """Five orderings of the stations; ties by name then id, NULL values last."""
    entries = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("board"), F.col(col).alias("value"), F.lit(desc).alias("desc"))
                for name, col, desc in boards
            ]
        )
    )
    long = stats.select("station_id", "station_name", entries.alias("e")).select(
        "station_id", "station_name", "e.board", "e.value", "e.desc"
    )
    sort_value = F.when(F.col("desc"), -F.col("value")).otherwise(F.col("value"))
    placed = add_positions(long, ["board"], sort_value, ["station_name", "station_id"])
    return placed.select("board", "position", "station_id", "station_name", "value")


def monthly_counts(panel: DataFrame) -> DataFrame:
    """Per month: rows against stations x days in the month."""
    n_stations = panel.select(F.count_distinct("station_id")).scalar()
    per = panel.groupBy(F.date_format("date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(F.dayofmonth(F.last_day("date"))).alias("days_in_month")
    )
    expected = (n_stations * F.col("days_in_month")).cast("long")
    return per.select(
        "year_month",
        "n_rows",
        F.col("days_in_month").cast("int").alias("days_in_month"),
        expected.alias("expected_rows"),
        (F.col("n_rows") == expected).alias("matches"),
    )


def monthly_means(panel: DataFrame) -> DataFrame:
    """Per month: pooled unrounded means of five measures."""
    return panel.groupBy(F.date_format("date", "yyyy-MM").alias("year_month")).agg(
        mean("pm25_ugm3").alias("pm25_mean"),
        mean("pm10_ugm3").alias("pm10_mean"),
        mean("air_temp_c").alias("temp_mean"),
        mean("rh_pct").alias("rh_mean"),
        mean("wind_speed_ms").alias("wind_mean"),
    )


def year_comparison(panel: DataFrame, years: Sequence[int] = (2022, 2023), measures=("pm25_ugm3", "pm10_ugm3")) -> DataFrame:
    """Mean of each measure by month of year, one column per year."""
    y = F.year("date")
    rows = panel.filter(y.isin(*years))
    long = unpivot_measures(rows.withColumn("_y", y).withColumn("month", F.month("date")), ["_y", "month"], measures)
    return long.groupBy("measure", "month").agg(
        *[mean(F.when(F.col("_y") == yr, F.col("value"))).alias(f"mean_{yr}") for yr in years]
    )
