"""The raw daily feed: file names, line versions and the station-day fact.

A delivered file is named ``raw_data_data_<token>,_<city>_-_<agency>_1D[_22].csv``:
``_22`` marks the 2022 file and no suffix the 2023 file.  The token is the
station's spelling in file names (``file_token`` in the registry).

The feed table holds one row per version of a file line.  Lines are corrected
by re-sending them later, so the line in force is the version with the latest
``received_at``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagelens.functions import parse_day, parse_number

# The six measures of the panel, in reporting order.
MEASURES = (
    "pm25_ugm3",
    "pm10_ugm3",
    "air_temp_c",
    "rh_pct",
    "wind_speed_ms",
    "wind_dir_deg",
)

# The delivered file name, case-sensitive: token, city and agency between the
# separators, then the optional 2022 marker.
FILE_NAME_PATTERN = r"^raw_data_data_(.+),_(.+?)_-_(.+?)_1D(_22)?\.csv$"
FILE_NAME_PREFIX = "raw_data_data_"

FACT_COLUMNS = (
    "station_id",
    "station_name",
    "year",
    "date",
    *MEASURES,
    "source_file",
)


def file_name_parts(name: Column) -> dict[str, Column]:
    """Token, city, agency and year of a file name; NULLs when it does not match."""
    matches = name.rlike(FILE_NAME_PATTERN)

    def part(i: int) -> Column:
        return F.when(matches, F.regexp_extract(name, FILE_NAME_PATTERN, i))

    year = F.when(
        matches,
        F.when(F.regexp_extract(name, FILE_NAME_PATTERN, 4) == "_22", F.lit(2022)).otherwise(
            F.lit(2023)
        ),
    )
    return {
        "token": part(1),
        "city_token": part(2),
        "agency_token": part(3),
        "name_year": year,
        "name_matches": matches,
    }


def registry_tokens(stations: DataFrame) -> DataFrame:
    """Distinct ``(file_token, station_id, station_name)`` of the raw registry.

    Repeated registry rows are exact copies, so distinct rows are one per station.
    """
    return stations.select("file_token", "station_id", "station_name").dropDuplicates()


def parse_file_names(files: DataFrame, stations: DataFrame) -> DataFrame:
    """Resolve each delivered file name to its station and year, or say why not.

    Output: ``source_file, token, city_token, agency_token, station_id,
    station_name, year, status`` with status ``ok``, ``bad_prefix``,
    ``bad_suffix`` or ``unknown_token``.
    """
    name = F.col("source_file")
    parts = file_name_parts(name)
    parsed = files.select(
        "source_file",
        *[parts[k].alias(k) for k in ("token", "city_token", "agency_token", "name_year")],
    )
    tokens = registry_tokens(stations).withColumnRenamed("file_token", "token")
    joined = parsed.join(tokens, on="token", how="left")
    status = (
        F.when(~name.startswith(FILE_NAME_PREFIX), F.lit("bad_prefix"))
        .when(F.col("name_year").isNull(), F.lit("bad_suffix"))
        .when(F.col("station_id").isNull(), F.lit("unknown_token"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"
    return joined.select(
        "source_file",
        "token",
        "city_token",
        "agency_token",
        F.when(ok, F.col("station_id")).alias("station_id"),
        F.when(ok, F.col("station_name")).alias("station_name"),
        F.when(ok, F.col("name_year")).cast("int").alias("year"),
        status.alias("status"),
    )


def resolved_files(files: DataFrame, stations: DataFrame) -> DataFrame:
    """Listed files whose names resolve to a registry station."""
    return parse_file_names(files, stations).filter(F.col("status") == "ok")


def latest_lines(feed: DataFrame, columns: tuple[str, ...] = ("reading_ts", *MEASURES)) -> DataFrame:
    """The line version in force: per ``(source_file, line_no)`` the latest ``received_at``.

    Versions with the same ``received_at`` are identical copies, so any one of them
    stands for the line.  ``row_number() == 1`` lets Spark cut each group to one
    row before the shuffle (a partial window group limit), so repeated versions
    do not cross the network.
    """
    w = Window.partitionBy("source_file", "line_no").orderBy(F.col("received_at").desc())
    return (
        feed.select("source_file", "line_no", "received_at", *columns)
        .withColumn("_version", F.row_number().over(w))
        .filter(F.col("_version") == 1)
        .drop("_version")
    )


def resolve_lines(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach station, station name and file year to each line by parsing its file name.

    The name is parsed per line with a regular expression (no shuffle), then the
    token is looked up in the registry, which the planner may broadcast when it
    is small.  Lines of files that do not resolve keep NULL ``station_id``.
    """
    parts = file_name_parts(F.col("source_file"))
    tokens = registry_tokens(stations).withColumnRenamed("file_token", "_token")
    return lines.withColumn("_token", parts["token"]).withColumn(
        "year", parts["name_year"].cast("int")
    ).join(tokens, on="_token", how="left").drop("_token")


@dataclass(frozen=True)
class StationDaily:
    """Result of the station-day build: the fact and the lines set aside."""

    fact: DataFrame
    quarantine: DataFrame


def incomplete_key_spread() -> Column:
    """A key part that keeps lines without a station or day apart, so they never meet in one task.

    They are set aside whatever the number of their repeats.
    """
    incomplete = F.col("station_id").isNull() | F.col("date").isNull()
    return F.when(incomplete, F.xxhash64("source_file", "line_no"))


def build_station_daily(feed: DataFrame, stations: DataFrame) -> StationDaily:
    """Build the station-day fact from raw feed lines.

    1. Keep the latest version of every line.
    2. Resolve its file to a station and a year (from the name).
    3. Parse the reading day and coerce the six measures (bad values are NULL).
    4. Set aside lines whose file does not resolve, whose day does not parse, or
       whose ``(station_id, date)`` appears on more than one kept line (every copy
       is set aside, so no reading is chosen arbitrarily).

    Lines are shuffled once by line key and once by station-day; both keys are
    fine-grained, so a station or city with many lines does not form a hot task.
    """
    lines = resolve_lines(latest_lines(feed), stations)
    typed = lines.select(
        "source_file",
        "line_no",
        "received_at",
        "station_id",
        "station_name",
        "year",
        F.col("reading_ts"),
        parse_day("reading_ts").alias("date"),
        *[parse_number(m).alias(m) for m in MEASURES],
    )
    w = Window.partitionBy("station_id", "date", incomplete_key_spread())
    flagged = typed.withColumn(
        "set_aside_reason",
        F.when(F.col("station_id").isNull(), F.lit("unresolved_file"))
        .when(F.col("date").isNull(), F.lit("unparseable_date"))
        .when(F.count(F.lit(1)).over(w) > 1, F.lit("repeated_station_day")),
    )
    fact = flagged.filter(F.col("set_aside_reason").isNull()).select(*FACT_COLUMNS)
    quarantine = flagged.filter(F.col("set_aside_reason").isNotNull()).select(
        "source_file",
        "line_no",
        "received_at",
        "station_id",
        "date",
        "reading_ts",
        "set_aside_reason",
    )
    return StationDaily(fact=fact, quarantine=quarantine)
