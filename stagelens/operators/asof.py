"""As-of lookup of the stage change in force on each date.

Spark has no as-of join, and a band join between dates and events would be
planned as a nested loop.  Instead the event rows are unioned into the date
rows and one ordered window per season carries the latest event forward (and
the next one backward).  Each window partition is one season, whose size is
bounded by the days of a season plus its events, whatever the number of
stations or readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EVENT_KIND = 0
_DATE_KIND = 1


def season_asof(dates: DataFrame, events: DataFrame) -> DataFrame:
    """For each ``(date, season)`` row, find same-season events on or before it and after it.

    ``dates`` has columns ``date`` and ``season`` (NULL season: no event applies).
    ``events`` has ``effective_date``, ``season``, ``stage_to`` and ``row_no``; only
    events with a date and a season take part.

    Adds ``last_event`` (struct of the latest event with ``effective_date <= date``;
    on a shared date the larger ``row_no`` wins) and ``next_event_date`` (earliest
    event date strictly after ``date``).
    """
    ev = events.filter(F.col("effective_date").isNotNull() & F.col("season").isNotNull()).select(
        F.col("effective_date").alias("date"),
        F.col("season"),
        F.lit(_EVENT_KIND).alias("_kind"),
        F.col("row_no").alias("_row"),
        F.struct(
            F.col("effective_date").alias("effective_date"),
            F.col("stage_to").alias("stage_to"),
            F.col("row_no").alias("row_no"),
        ).alias("_event"),
    )
    days = dates.select(
        "*",
        F.lit(_DATE_KIND).alias("_kind"),
        F.lit(None).cast("int").alias("_row"),
        F.lit(None).cast(ev.schema["_event"].dataType).alias("_event"),
    )
    order = [F.col("date"), F.col("_kind"), F.col("_row")]
    past = Window.partitionBy("season").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    future = Window.partitionBy("season").orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
    both = days.unionByName(ev, allowMissingColumns=True)
    carried = both.select(
        *dates.columns,
        "_kind",
        F.last("_event", ignorenulls=True).over(past).alias("last_event"),
        F.first(F.col("_event.effective_date"), ignorenulls=True).over(future).alias("next_event_date"),
    )
    return carried.filter(F.col("_kind") == _DATE_KIND).drop("_kind")
