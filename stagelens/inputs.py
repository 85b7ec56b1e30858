"""The derived tables of one run, built lazily from the input tables under a directory.

``Inputs(spark, base_dir)`` gives every job the same building blocks (the
station-day fact, the daily state, the panels) as lazy DataFrames, so a job
composes plans rather than repeating them.  Nothing is computed until an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stagelens.operators import panel, state
from stagelens.sources import calendar, feed, registry, tables


class Inputs:
    """Lazy access to the input tables and the tables derived from them."""

    def __init__(self, spark: SparkSession, base_dir: str, overrides: dict[str, DataFrame] | None = None):
        """``overrides`` replaces input tables by name (e.g. a calendar kept elsewhere)."""
        self.spark = spark
        self.base_dir = base_dir
        self.overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return tables.read_table(self.spark, self.base_dir, name)

    @cached_property
    def stations_raw(self) -> DataFrame:
        return self.table(tables.STATIONS)

    @cached_property
    def feed_files(self) -> DataFrame:
        return self.table(tables.FEED_FILES)

    @cached_property
    def feed_lines(self) -> DataFrame:
        return self.table(tables.FEED_LINES)

    @cached_property
    def stage_orders(self) -> DataFrame:
        return self.table(tables.STAGE_ORDERS)

    @cached_property
    def stations(self) -> DataFrame:
        """Typed registry, one row per station."""
        return registry.typed_stations(self.stations_raw)

    @cached_property
    def station_daily(self) -> feed.StationDaily:
        return feed.build_station_daily(self.feed_lines, self.stations_raw)

    @property
    def fact(self) -> DataFrame:
        return self.station_daily.fact

    @cached_property
    def events(self) -> DataFrame:
        """Verified events, typed."""
        return calendar.verified_events(self.stage_orders)

    @cached_property
    def dated_events(self) -> DataFrame:
        return calendar.dated_events(self.stage_orders)

    def daily_state(self, start: str = state.STATE_START, end: str = state.STATE_END) -> DataFrame:
        return state.daily_state(self.events, start, end)

    @cached_property
    def state(self) -> DataFrame:
        return self.daily_state()

    @cached_property
    def calendar(self) -> DataFrame:
        return state.calendar_dim(self.fact)

    @cached_property
    def season_state(self) -> DataFrame:
        return state.season_state(self.calendar, self.events)

    @cached_property
    def merged(self) -> DataFrame:
        return panel.merge_state(self.fact, self.state)

    @cached_property
    def season_stage_by_day(self) -> DataFrame:
        """In-season stage for every day of the fixed season list (independent of the fact)."""
        return state.season_state_by_list(self.events)

    @cached_property
    def enriched(self) -> DataFrame:
        return panel.enriched_panel(self.fact, self.stations, self.season_stage_by_day)

    def event_windows(self, half_width: int = 30) -> DataFrame:
        return panel.event_windows(self.fact, self.dated_events, half_width)

    def event_panel(self, half_width: int = 7) -> DataFrame:
        return panel.event_panel(self.fact, self.dated_events, self.stations_raw, self.state, half_width)
