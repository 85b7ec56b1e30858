"""The hand-entered calendar of policy stage changes.

The calendar is small and fixed by hand (tens of rows); it does not grow with
the readings, so joins against it may broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagelens.functions import blank_to_null, parse_iso_date, parse_stage, strip_ws

# The calendar's data columns, in the order the contract requires.
CALENDAR_COLUMNS = (
    "event_id",
    "order_date",
    "effective_date",
    "season",
    "action_type",
    "stage_from",
    "stage_to",
    "event_direction",
    "immediate_effect",
    "official_order_title",
    "official_source",
    "notes",
    "verified",
)

TEXT_COLUMNS = (
    "event_id",
    "season",
    "action_type",
    "event_direction",
    "immediate_effect",
    "official_order_title",
    "official_source",
    "notes",
    "verified",
)


def verified_events(orders: DataFrame) -> DataFrame:
    """Verified stage orders, typed.

    Keeps rows whose trimmed ``verified`` is exactly ``Yes``.  Text is trimmed and
    blank becomes NULL; dates must be ``yyyy-MM-dd``; stages are numbers truncated
    to int (``2.0`` is 2).  Ids are not de-duplicated; ``row_no`` identifies a row.
    """
    kept = orders.filter(strip_ws("verified") == "Yes").dropDuplicates(["row_no"])
    return kept.select(
        blank_to_null("event_id").alias("event_id"),
        parse_iso_date("order_date").alias("order_date"),
        parse_iso_date("effective_date").alias("effective_date"),
        blank_to_null("season").alias("season"),
        blank_to_null("action_type").alias("action_type"),
        parse_stage("stage_from").alias("stage_from"),
        parse_stage("stage_to").alias("stage_to"),
        blank_to_null("event_direction").alias("event_direction"),
        blank_to_null("immediate_effect").alias("immediate_effect"),
        blank_to_null("official_order_title").alias("official_order_title"),
        blank_to_null("official_source").alias("official_source"),
        blank_to_null("notes").alias("notes"),
        blank_to_null("verified").alias("verified"),
        F.col("row_no").cast("int").alias("row_no"),
    )


def dated_events(orders: DataFrame) -> DataFrame:
    """Verified events that carry an effective date (the ones analysed around)."""
    return verified_events(orders).filter(F.col("effective_date").isNotNull())
