"""Policy state per calendar day, and the calendar dimension of the fact.

Two season notions coexist on purpose:

* the *rule*: October-December of year Y and January-February of Y+1 form season
  ``Y-YY`` (used by the daily state and the merged panel);
* the *fixed list* of analysed seasons with explicit date ranges (used by the
  calendar dimension and the prepared reports).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagelens.functions import season_label
from stagelens.operators.asof import season_asof

# Default range of the daily state.
STATE_START = "2022-01-01"
STATE_END = "2023-12-31"

# The fixed list of analysed policy seasons: label, first day, last day.
POLICY_SEASONS = (
    ("2022-23", "2022-10-01", "2023-02-28"),
    ("2023-24", "2023-10-01", "2024-02-29"),
)

STATE_COLUMNS = (
    "date",
    "policy_stage",
    "season",
    "active_event_id",
    "is_event_day",
    "days_since_last_change",
    "days_until_next_change",
)


def date_spine(spark, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (column ``date``)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("date")
    )


def event_days(events: DataFrame) -> DataFrame:
    """Per date holding any dated event (whatever its season): the id with the smallest ``row_no``."""
    return (
        events.filter(F.col("effective_date").isNotNull())
        .groupBy(F.col("effective_date").alias("date"))
        .agg(F.min_by("event_id", "row_no").alias("active_event_id"))
        .withColumn("is_event_day", F.lit(1))
    )


def daily_state(events: DataFrame, start: str = STATE_START, end: str = STATE_END) -> DataFrame:
    """One row per day with the policy stage in force and the distance to stage changes.

    ``events`` are verified events; one with a NULL ``effective_date`` or
    ``stage_to`` fails the job.  A date's stage is ``stage_to`` of the latest
    same-season event on or before it (on a shared date the larger ``row_no``
    wins), else 0; off-season dates are 0.  The calendar is small and bounded,
    so the event-day lookup is broadcast.
    """
    checked = events.select(
        "event_id",
        "season",
        "stage_to",
        "row_no",
        F.when(
            F.col("effective_date").isNull() | F.col("stage_to").isNull(),
            F.raise_error(
                F.concat(
                    F.lit("verified event without effective_date or stage_to at row_no "),
                    F.col("row_no").cast("string"),
                )
            ).cast("date"),
        )
        .otherwise(F.col("effective_date"))
        .alias("effective_date"),
    )
    spark = events.sparkSession
    spine = date_spine(spark, start, end).withColumn("season", season_label("date"))
    carried = season_asof(spine, checked)
    last_date = F.col("last_event.effective_date")
    with_days = carried.join(F.broadcast(event_days(checked)), on="date", how="left")
    return with_days.select(
        "date",
        F.when(F.col("season").isNull(), F.lit(0))
        .otherwise(F.coalesce(F.col("last_event.stage_to"), F.lit(0)))
        .alias("policy_stage"),
        "season",
        "active_event_id",
        F.coalesce(F.col("is_event_day"), F.lit(0)).alias("is_event_day"),
        F.when(last_date < F.col("date"), F.datediff("date", last_date))
        .when(F.col("is_event_day") == 1, F.lit(0))
        .alias("days_since_last_change"),
        F.datediff("next_event_date", "date").alias("days_until_next_change"),
    )


def policy_season(d, seasons=POLICY_SEASONS):
    """Label of the fixed season list holding date ``d``, else NULL."""
    expr = None
    for label, first, last in seasons:
        cond = F.col(d).between(F.lit(first).cast("date"), F.lit(last).cast("date"))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def calendar_dim(fact: DataFrame, seasons=POLICY_SEASONS) -> DataFrame:
    """One row per distinct fact date with date parts and the fixed-list season.

    The distinct dates are a partial aggregate, so only a few rows per task cross
    the shuffle; the result is bounded by the number of days.
    """
    dates = fact.select("date").distinct()
    season = policy_season("date", seasons)
    return dates.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
        F.dayofmonth("date").alias("day"),
        (F.dayofweek("date") - 1).alias("dow"),
        season.alias("policy_season"),
        F.when(season.isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("is_policy_season"),
    )


def season_state(calendar: DataFrame, events: DataFrame) -> DataFrame:
    """In-season calendar dates with the stage in force (0 before the season's first change)."""
    in_season = calendar.filter(F.col("is_policy_season") == 1).select(
        "date", F.col("policy_season").alias("season")
    )
    carried = season_asof(in_season, events)
    return carried.select(
        "date",
        "season",
        F.coalesce(F.col("last_event.stage_to"), F.lit(0)).alias("active_stage"),
    )


def season_state_by_list(events: DataFrame, seasons=POLICY_SEASONS) -> DataFrame:
    """The in-season stage for every day of the fixed season list.

    Same rule as :func:`season_state`, over all days of the listed seasons rather
    than the fact's dates, so it needs nothing from the fact; a join on the date
    then gives each fact row its stage.  The result is bounded by the season days.
    """
    spark = events.sparkSession
    spans = None
    for label, first, last in seasons:
        part = date_spine(spark, first, last).withColumn("season", F.lit(label))
        spans = part if spans is None else spans.unionByName(part)
    carried = season_asof(spans, events)
    return carried.select(
        "date",
        "season",
        F.coalesce(F.col("last_event.stage_to"), F.lit(0)).alias("active_stage"),
    )
