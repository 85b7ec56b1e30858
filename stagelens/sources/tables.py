"""Reading the input tables.

The four inputs of the engine are stored as Parquet, one dataset per table, under
one directory.  Reads are lazy: the Parquet scan receives whatever columns and
filters the downstream plan needs (column pruning and predicate pushdown are
left to Catalyst).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

STATIONS = "monitor_stations"
FEED_FILES = "feed_files"
FEED_LINES = "aq_daily_feed"
STAGE_ORDERS = "stage_orders"

INPUT_TABLES = (STATIONS, FEED_FILES, FEED_LINES, STAGE_ORDERS)


def table_path(base_dir: str, name: str) -> str:
    """Location of one input table below ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily scan one input table."""
    return spark.read.parquet(table_path(base_dir, name))
