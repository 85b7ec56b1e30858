"""The station registry, typed for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagelens.functions import blank_to_null, parse_number, strip_ws

TEXT_COLUMNS = (
    "station_id",
    "station_name",
    "display_name",
    "operating_agency",
    "geographic_role",
)


def typed_stations(stations: DataFrame) -> DataFrame:
    """One row per station with trimmed text, ``selected`` as 0/1 and numeric coordinates.

    Repeated registry rows are exact copies and collapse.  ``selected`` is 1 only
    for ``true`` in any letter case; coordinates that are not a plain finite
    decimal (blank, ``NA``, a decimal comma) are NULL.
    """
    one_per_station = stations.dropDuplicates(["station_id"])
    return one_per_station.select(
        *[blank_to_null(c).alias(c) for c in TEXT_COLUMNS],
        F.when(F.lower(strip_ws("selected")) == "true", F.lit(1)).otherwise(F.lit(0)).alias("selected"),
        F.when(strip_ws("selection_reason") != "", F.col("selection_reason")).alias("selection_reason"),
        parse_number("latitude").alias("latitude"),
        parse_number("longitude").alias("longitude"),
        blank_to_null("city").alias("city"),
    )
