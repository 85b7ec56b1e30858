"""Panels built on the station-day fact: the merged analysis panel, the enriched
reporting panel, sparse event windows and the dense event panel.

Joins against per-date tables (daily state, calendar, season state) broadcast
those tables: they hold one row per day, a size set by the date range and not by
the number of stations or readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagelens.sources.feed import MEASURES

MERGED_COLUMNS = (
    "station_id",
    "station_name",
    "date",
    "year",
    *MEASURES,
    "season",
    "policy_stage",
    "is_event_day",
    "days_since_last_change",
    "days_until_next_change",
    "source_file",
)

ENRICHED_COLUMNS = (
    "station_id",
    "station_name",
    "geographic_role",
    "date",
    "year",
    "month",
    "year_month",
    "dow",
    "season",
    "is_policy_season",
    "active_stage",
    *MEASURES,
)


def merge_state(fact: DataFrame, state: DataFrame) -> DataFrame:
    """The analysis panel: each fact row with the policy state of its date.

    A left join, so every fact row stays; dates outside the state's range get NULL
    state columns.  ``active_event_id`` is not carried.
    """
    s = state.drop("active_event_id")
    return fact.join(F.broadcast(s), on="date", how="left").select(*MERGED_COLUMNS)


def enriched_panel(fact: DataFrame, stations: DataFrame, seasons: DataFrame, policy_seasons=None) -> DataFrame:
    """The reporting panel: fact rows of registry stations with calendar parts and the in-season stage.

    Calendar parts are functions of the date, so they are computed on the row
    instead of joining the calendar (which is itself derived from the fact).
    ``seasons`` gives the in-season stage per date (one row per day, broadcast).
    ``stations`` is the typed registry (one row per station); it grows with the
    network, so the planner decides at run time whether to broadcast it.
    """
    from stagelens.operators.state import POLICY_SEASONS, policy_season

    season = policy_season("date", policy_seasons or POLICY_SEASONS)
    reg = stations.select("station_id", "geographic_role")
    stage = seasons.select("date", "active_stage")
    joined = fact.join(reg, on="station_id", how="inner").join(F.broadcast(stage), on="date", how="left")
    return joined.select(
        "station_id",
        "station_name",
        "geographic_role",
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
        (F.dayofweek("date") - 1).alias("dow"),
        season.alias("season"),
        F.when(season.isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("is_policy_season"),
        F.when(season.isNotNull(), F.col("active_stage")).alias("active_stage"),
        *MEASURES,
    )


def period_of(offset: Column, labels=("before", "event_day", "after")) -> Column:
    """Label a day offset: negative, zero or positive."""
    return F.when(offset < 0, F.lit(labels[0])).when(offset == 0, F.lit(labels[1])).when(
        offset > 0, F.lit(labels[2])
    )


def event_offsets(events: DataFrame, half_width: int, date_col: str = "effective_date") -> DataFrame:
    """Each dated event repeated for offsets ``-h..h`` with the calendar date they reach.

    Size: events x (2h + 1), bounded by the calendar and the width.
    """
    return events.filter(F.col(date_col).isNotNull()).select(
        "*",
        F.explode(F.sequence(F.lit(-half_width), F.lit(half_width))).alias("offset"),
    ).withColumn("date", F.date_add(F.col(date_col), F.col("offset")))


def event_windows(fact: DataFrame, events: DataFrame, half_width: int = 30) -> DataFrame:
    """Fact rows within ``half_width`` days of each verified event.

    The band condition ``|date - effective_date| <= h`` is rewritten as an
    equi-join on the date after exploding the offsets, so Spark plans a broadcast
    hash join with the fact streaming through instead of a nested loop.  A reading
    appears once per window it falls in.
    """
    ev = event_offsets(
        events.select(
            "event_id", "row_no", "season", "effective_date", "stage_from", "stage_to", "event_direction"
        ),
        half_width,
    ).withColumnRenamed("offset", "rel_day")
    joined = fact.join(F.broadcast(ev), on="date", how="inner")
    return joined.select(
        "event_id",
        "row_no",
        "season",
        "effective_date",
        "stage_from",
        "stage_to",
        "event_direction",
        "station_id",
        "date",
        F.col("rel_day").cast("int").alias("rel_day"),
        period_of(F.col("rel_day")).alias("period"),
        *MEASURES,
    )


def event_panel(
    fact: DataFrame,
    events: DataFrame,
    stations: DataFrame,
    state: DataFrame,
    half_width: int = 7,
) -> DataFrame:
    """Dense event x offset x station grid, left-joined to readings and the policy stage.

    The window list (event, offset, date) is bounded by the calendar and the width;
    it is gathered into one array by a scalar subquery and exploded on every
    station row, which yields the grid without a join.  Only fact rows on window
    dates enter the shuffle join that attaches readings.
    """
    windows = event_offsets(events.select("event_id", "row_no", "effective_date"), half_width)
    window_list = windows.select(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("row_no"),
                    F.col("offset").cast("int").alias("relative_day"),
                    F.col("event_id"),
                    F.col("effective_date").alias("event_date"),
                    F.col("date").alias("calendar_date"),
                )
            )
        )
    ).scalar()
    station_ids = fact.select("station_id").distinct()
    names = stations.select("station_id", "station_name").dropDuplicates(["station_id"])
    grid = (
        station_ids.select("station_id", F.explode(window_list).alias("w"))
        .select("station_id", "w.*")
    )
    window_dates = windows.select(F.col("date")).distinct()
    readings = fact.join(F.broadcast(window_dates), on="date", how="left_semi").select(
        "station_id", F.col("date").alias("calendar_date"), *MEASURES
    )
    stage = state.select(F.col("date").alias("calendar_date"), "policy_stage")
    joined = (
        grid.join(readings, on=["station_id", "calendar_date"], how="left")
        .join(F.broadcast(stage), on="calendar_date", how="left")
        .join(names, on="station_id", how="left")
    )
    rel = F.col("relative_day")
    return joined.select(
        "event_id",
        "row_no",
        "event_date",
        "relative_day",
        "calendar_date",
        "station_id",
        "station_name",
        *MEASURES,
        "policy_stage",
        (rel < 0).alias("is_before_event"),
        (rel == 0).alias("is_event_day"),
        (rel > 0).alias("is_after_event"),
    )
