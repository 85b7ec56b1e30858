"""Runnable jobs: each function takes a Spark session and the directory holding the
input tables, and returns the job's result as a lazy DataFrame.

The functions only wire inputs to operators; the work is in ``sources``,
``operators`` and ``plans``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelens.inputs import Inputs
from stagelens.operators.stats import value_counts
from stagelens.plans import (
    build,
    contract,
    event_study,
    incremental,
    measures,
    profile,
    quality,
    reports,
    robustness,
    star,
    validation,
)
from stagelens.session import ensure_checkpoint_dir
from stagelens.sources import calendar, feed, registry, tables
from stagelens.sources.feed import FACT_COLUMNS
from stagelens.streaming import ingest


# --- building blocks -------------------------------------------------------------


def feed_filename_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolve every delivered file name to station, city, agency and year, or say why not."""
    i = Inputs(spark, base_dir)
    return feed.parse_file_names(i.feed_files, i.stations_raw)


def station_daily_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The station-day fact built from the latest versions of the raw feed lines."""
    return Inputs(spark, base_dir).fact


def station_registry_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed station registry, one row per station."""
    return registry.typed_stations(Inputs(spark, base_dir).stations_raw)


def verified_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verified stage orders with typed dates and stages."""
    return calendar.verified_events(Inputs(spark, base_dir).stage_orders)


def daily_state_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policy stage in force on every day of the default range."""
    return Inputs(spark, base_dir).state


def station_state_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The analysis panel: station-day fact with the daily policy state."""
    return Inputs(spark, base_dir).merged


def calendar_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar dimension over the fact's dates with the fixed season list."""
    return Inputs(spark, base_dir).calendar


def season_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-season dates with the stage in force."""
    return Inputs(spark, base_dir).season_state


def enriched_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows with registry, calendar and in-season stage: input of the reports."""
    return Inputs(spark, base_dir).enriched


def event_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows within 30 days of each verified event."""
    return Inputs(spark, base_dir).event_windows(30)


def event_panel_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense event x offset x station grid at +-7 days."""
    return Inputs(spark, base_dir).event_panel(7)


# --- prepared reports ------------------------------------------------------------


def station_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return reports.station_summary(i.fact, i.stations_raw.dropDuplicates(["station_id"]))


def missingness(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.missingness(Inputs(spark, base_dir).fact)


def monthly_pm25(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_pm25(Inputs(spark, base_dir).enriched)


def station_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.station_rankings(Inputs(spark, base_dir).enriched)


def stage_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.stage_summary(Inputs(spark, base_dir).enriched)


def event_window_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.event_window_series(Inputs(spark, base_dir).event_windows(14), 14)


def station_vs_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.station_vs_stage(Inputs(spark, base_dir).enriched)


def before_after(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.before_after(Inputs(spark, base_dir).event_windows(7), 7)


def before_after_pooled(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.before_after_pooled(Inputs(spark, base_dir).event_windows(7), 7)


def weather_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.weather_summary(Inputs(spark, base_dir).enriched)


def rolling_pm25(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rolling_pm25(Inputs(spark, base_dir).fact)


def seasonal_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.seasonal_comparison(Inputs(spark, base_dir).enriched)


def stage_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.stage_transitions(Inputs(spark, base_dir).events)


def daily_state_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return reports.daily_state_panel(i.season_state, i.fact)


def extreme_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.extreme_days(Inputs(spark, base_dir).enriched)


def worst_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.worst_days(Inputs(spark, base_dir).fact)


def coverage_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.coverage_matrix(Inputs(spark, base_dir).enriched)


def city_stage_contrast(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return reports.city_stage_contrast(i.enriched, i.stations)


# --- event study -----------------------------------------------------------------


def event_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_study.event_cards(Inputs(spark, base_dir).events)


def event_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_study.event_profiles(Inputs(spark, base_dir).event_panel(7))


def event_missingness(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_study.event_missingness(Inputs(spark, base_dir).event_panel(7))


def pooled_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_study.pooled_profile(Inputs(spark, base_dir).event_panel(7))


def weather_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_study.weather_profile(Inputs(spark, base_dir).event_panel(7))


def event_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_study.event_matrix(event_study.event_profiles(Inputs(spark, base_dir).event_panel(7)))


def event_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_study.event_spread(event_study.event_profiles(Inputs(spark, base_dir).event_panel(7)))


def event_pre_post(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_study.event_pre_post(Inputs(spark, base_dir).event_panel(7))


def period_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_study.period_statistics(Inputs(spark, base_dir).event_panel(7))


def meteorological_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_study.meteorological_summary(Inputs(spark, base_dir).event_panel(7))


def window_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    widths = event_study.SENSITIVITY_WIDTHS
    return event_study.window_sensitivity(Inputs(spark, base_dir).event_panel(max(widths)), widths)


def sensitivity_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    widths = event_study.SENSITIVITY_WIDTHS
    return event_study.sensitivity_profiles(Inputs(spark, base_dir).event_panel(max(widths)), widths)


# --- feed audits -----------------------------------------------------------------


def feed_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return quality.feed_inventory(i.feed_lines, i.feed_files, i.stations_raw)


def schema_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.schema_signatures(Inputs(spark, base_dir).feed_files)


def missing_station_years(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return quality.missing_station_years(i.feed_files, i.stations_raw)


def structural_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return quality.structural_audit(i.feed_lines, i.feed_files, i.stations_raw)


def feed_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return quality.feed_quality_audit(i.feed_lines, i.feed_files, i.stations_raw)


def plausibility_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return quality.plausibility_flags(i.feed_lines, i.feed_files, i.stations_raw)


def quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return quality.quality_gate(i.feed_lines, i.feed_files, i.stations_raw)


def worst_missingness(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return quality.worst_missingness(quality.feed_quality_audit(i.feed_lines, i.feed_files, i.stations_raw))


# --- stage-order contract --------------------------------------------------------


def contract_file_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return contract.contract_file_rules(Inputs(spark, base_dir).stage_orders)


def contract_field_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return contract.contract_field_rules(Inputs(spark, base_dir).stage_orders)


def contract_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return contract.contract_transitions(Inputs(spark, base_dir).stage_orders)


def event_contract_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return contract.event_contract_check(Inputs(spark, base_dir).stage_orders)


def contract_readiness(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = Inputs(spark, base_dir).stage_orders
    return contract.contract_readiness(contract.event_contract_check(orders), orders)


# --- exploration of the merged panel -----------------------------------------------


def dataset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.dataset_overview(Inputs(spark, base_dir).merged)


def missing_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.missing_by_column(Inputs(spark, base_dir).merged)


def missing_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.missing_by_group(Inputs(spark, base_dir).merged)


def column_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.column_cardinality(Inputs(spark, base_dir).merged)


def impossible_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.impossible_values(Inputs(spark, base_dir).merged)


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.duplicate_rows(Inputs(spark, base_dir).merged)


def quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.quality_summary(Inputs(spark, base_dir).merged)


def describe_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.describe_measures(Inputs(spark, base_dir).merged)


def describe_measures_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.describe_measures_approx(Inputs(spark, base_dir).merged)


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.histogram(Inputs(spark, base_dir).merged)


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures for the whole panel, per station, per month of year and per event period."""
    i = Inputs(spark, base_dir)
    periods = value_counts(profile.period_box_input(i.event_panel(7)), profile.BOX_KEYS, "value")
    readings = profile.station_readings(i.merged)
    pooled = profile.box_stats_of_counts(profile.panel_box_counts(readings).unionByName(periods))
    return pooled.unionByName(profile.station_box_stats(readings))


def station_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.station_statistics(Inputs(spark, base_dir).merged)


def station_leaderboards(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.station_leaderboards(profile.station_statistics(Inputs(spark, base_dir).merged))


def monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.monthly_counts(Inputs(spark, base_dir).merged)


def monthly_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.monthly_means(Inputs(spark, base_dir).merged)


def year_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.year_comparison(Inputs(spark, base_dir).merged)


# --- dashboard measures (whole selection by default) ----------------------------------


def _sliced(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.slice_panel(Inputs(spark, base_dir).merged)


def slice_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sliced(spark, base_dir)


def kpi_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return measures.kpi_counts(measures.slice_panel(i.merged), i.events)


def guarded_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.guarded_average(_sliced(spark, base_dir))


def date_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.date_coverage(Inputs(spark, base_dir).merged)


def daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.daily_trend(_sliced(spark, base_dir))


def daily_weather_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.daily_weather_trend(_sliced(spark, base_dir))


def stage_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.stage_timeline(_sliced(spark, base_dir))


def date_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.date_hierarchy(Inputs(spark, base_dir).merged)


def active_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.active_days(Inputs(spark, base_dir).state)


def measure_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.measure_summary(_sliced(spark, base_dir))


def stage_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return measures.stage_observations(measures.slice_panel(i.merged), i.state)


def event_window_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return measures.event_window_measures(i.event_panel(7), i.events, i.stations)


def context_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.context_labels(_sliced(spark, base_dir))


def station_dense_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.station_dense_rank(_sliced(spark, base_dir))


def rolling_daily_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return measures.rolling_daily_mean(measures.daily_trend(_sliced(spark, base_dir)))


def star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the reporting star schema below the session's warehouse folder; return its tables with their kind, size and columns."""
    i = Inputs(spark, base_dir)
    tables = star.star_schema(i.merged, i.event_panel(7), i.stations, i.events)
    return star.star_catalog(star.write_star_schema(tables, build.new_run_dir(build.default_target(spark), "star")))


# --- checks of the built tables ------------------------------------------------------


def daily_state_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return validation.daily_state_validation(i.state, i.events)


def merged_panel_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return validation.merged_panel_validation(i.merged, i.stations_raw, i.events)


def build_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return validation.build_overview(i.state, i.merged, i.events)


def panel_expectations(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return validation.panel_expectations(i.merged, i.stations_raw, i.events)


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return validation.key_violations(i.stations_raw, i.fact, i.events)


# --- runs that write tables -------------------------------------------------------------


def warehouse_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the warehouse tables below the session's warehouse folder, unless a gate refuses."""
    return build.warehouse_publish(Inputs(spark, base_dir), build.default_target(spark))


def overlap_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Before and after means with overlapping event windows set apart."""
    i = Inputs(spark, base_dir)
    return robustness.overlap_sensitivity(i.fact, i.dated_events)


def placebo_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's change in PM2.5 beside the changes around ordinary days at the station."""
    i = Inputs(spark, base_dir)
    return robustness.placebo_benchmark(i.fact, i.dated_events, i.state)


def weather_adjusted_before_after(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change in PM2.5 raw and net of the weather; the model and residuals are written below the warehouse folder."""
    i = Inputs(spark, base_dir)
    run = build.new_run_dir(build.default_target(spark), "weather-adjustment")
    return robustness.weather_adjusted_before_after(robustness.write_weather_adjustment(i.fact, run), i.dated_events)


def gated_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the gated build below the session's warehouse folder; one row per step reached."""
    return build.gated_build(Inputs(spark, base_dir), build.default_target(spark))


def feed_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build a store from the lines received in the first half of the arrival period, merge
    the rest, and return the merged fact (equal to a full rebuild)."""
    i = Inputs(spark, base_dir)
    store = incremental.new_store(spark, ensure_checkpoint_dir(spark), "upsert")
    cut = incremental.midpoint_cut(i.feed_lines)
    store.initialize(i.feed_lines.filter(F.col("received_at") <= F.lit(cut)), i.stations_raw)
    store.merge(i.feed_lines.filter(F.col("received_at") > F.lit(cut)), i.stations_raw)
    return store.fact().select(*FACT_COLUMNS)


def feed_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the raw feed into a fresh store and return the stored fact."""
    i = Inputs(spark, base_dir)
    root = os.path.join(ensure_checkpoint_dir(spark), f"stream-{uuid.uuid4().hex}")
    files = ingest.table_files(spark, tables.table_path(base_dir, tables.FEED_LINES))
    store = ingest.ingest_feed(spark, *files, i.stations_raw, root)
    return store.fact().select(*FACT_COLUMNS)


# --- further views of the build -------------------------------------------------------


def feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines the station-day build set aside, with the reason for each."""
    return Inputs(spark, base_dir).station_daily.quarantine


def unresolved_feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered file names that resolve to no registry station, with the reason."""
    i = Inputs(spark, base_dir)
    return quality.unresolved_files(i.feed_files, i.stations_raw)


def state_continuity_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every in-season day whose stage changes without a stage order that day."""
    return validation.continuity_breaks(Inputs(spark, base_dir).state)


def event_panel_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integrity checks of the dense event panel at +-7 days."""
    i = Inputs(spark, base_dir)
    return event_study.event_panel_checks(
        i.event_panel(7), i.dated_events, i.fact.select("station_id").distinct(), 7
    )
