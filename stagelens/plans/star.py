"""A star schema for reporting: two facts and four dimensions split from the flat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagelens.plans.event_study import period_label
from stagelens.plans.measures import STAGE_LABELS, date_hierarchy, stage_label
from stagelens.sources.feed import MEASURES


def star_schema(
    merged: DataFrame, event_panel: DataFrame, stations: DataFrame, events: DataFrame
) -> dict[str, DataFrame]:
    """Facts ``fact_station_daily`` and ``fact_event_window``; dimensions ``dim_date``,
    ``dim_station``, ``dim_event`` and ``dim_stage``."""
    spark = merged.sparkSession
    dim_date = date_hierarchy(merged).select(
        "*",
        F.date_format("date", "yyyy-MM").alias("year_month"),
        F.date_format("date", "MMM").alias("month_short"),
        F.date_format("date", "EEEE").alias("weekday_name"),
        (F.dayofweek("date") - 1).alias("dow"),
    )
    dim_station = stations
    dim_event = events.select(
        "row_no",
        "event_id",
        "effective_date",
        "season",
        "action_type",
        "event_direction",
        "stage_from",
        "stage_to",
        F.when(
            F.col("stage_from").isNotNull() & F.col("stage_to").isNotNull(),
            F.concat(stage_label(F.col("stage_from")), F.lit(" -> "), stage_label(F.col("stage_to"))),
        ).alias("transition_label"),
        "official_order_title",
    )
    dim_stage = spark.createDataFrame(list(enumerate(STAGE_LABELS)), "policy_stage int, stage_label string")
    fact_station_daily = merged.select(
        "station_id", "date", *MEASURES, "policy_stage", "is_event_day", "season", "source_file"
    )
    fact_event_window = event_panel.select(
        "row_no",
        "station_id",
        "relative_day",
        "calendar_date",
        *MEASURES,
        "policy_stage",
        period_label(F.col("relative_day")).alias("period"),
    )
    return {
        "fact_station_daily": fact_station_daily,
        "fact_event_window": fact_event_window,
        "dim_date": dim_date,
        "dim_station": dim_station,
        "dim_event": dim_event,
        "dim_stage": dim_stage,
    }


def star_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per star-schema table: kind, row count and column list."""
    parts = []
    for name, df in tables.items():
        kind = "fact" if name.startswith("fact_") else "dimension"
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                F.lit(kind).alias("kind"),
                "n_rows",
                F.array(*[F.lit(c) for c in df.columns]).alias("columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_star_schema(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write every table of the star schema as Parquet below ``folder`` and return the written tables."""
    written = {}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        written[name] = df.sparkSession.read.parquet(f"{folder}/{name}")
    return written
