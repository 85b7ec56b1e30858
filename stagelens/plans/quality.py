"""Audits of the raw feed: file inventory, header signatures, structural checks,
per-measure profiles, plausibility flags and the overall quality verdict.

Audits report and never repair.  They read the latest version of every line of
every resolved file; per-file aggregates are bounded by a file's length (a year
of days), so exact medians per file use Spark's own percentile aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagelens.functions import parse_day, parse_number, strip_ws
from stagelens.functions import round_half_away as rnd
from stagelens.sources.feed import MEASURES, latest_lines, parse_file_names, resolved_files

STANDARD_COLUMN_COUNT = 25
AUDIT_YEARS = (2022, 2023)

# Header names that must be present, exactly as delivered.
REQUIRED_HEADERS = (
    "Timestamp",
    "PM2.5 (µg/m³)",
    "PM10 (µg/m³)",
    "AT (°C)",
    "RH (%)",
    "WS (m/s)",
    "WD (deg)",
)

# Raw texts that mean "no reading" rather than a coercion failure.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null", "None")

# Physical plausibility: (measure, lower bound, upper bound, flag label); values
# strictly outside the bounds are flagged, bound values pass.
PLAUSIBILITY_BOUNDS = (
    ("pm25_ugm3", 0.0, None, "negative concentration"),
    ("pm10_ugm3", 0.0, None, "negative concentration"),
    ("air_temp_c", -10.0, 55.0, "temperature out of [-10, 55] C"),
    ("rh_pct", 0.0, 100.0, "RH out of [0, 100] %"),
    ("wind_speed_ms", 0.0, None, "negative wind speed"),
    ("wind_dir_deg", 0.0, 360.0, "wind direction out of [0, 360] deg"),
)

WEATHER_MEASURES = ("air_temp_c", "rh_pct", "wind_speed_ms", "wind_dir_deg")


def header_signature(header_line: Column) -> Column:
    """First 12 hex digits of the MD5 of the header names joined by ``|``."""
    return F.substring(F.md5(F.array_join(F.split(header_line, ",", -1), "|")), 1, 12)


def header_names(header_line: Column) -> Column:
    return F.split(header_line, ",", -1)


def days_in_year(year: Column) -> Column:
    return F.dayofyear(F.make_date(year, F.lit(12), F.lit(31)))


def file_lines(feed: DataFrame, files: DataFrame, stations: DataFrame) -> DataFrame:
    """Latest line versions of resolved files, with the file's station and year.

    The lines of a file lie in one task, so totals per file need no further shuffle.
    """
    rf = resolved_files(files, stations).select("source_file", "station_id", "station_name", "year")
    lines = latest_lines(feed.repartition("source_file"))
    return lines.join(rf, on="source_file", how="inner")


def file_totals(feed: DataFrame, files: DataFrame, stations: DataFrame) -> DataFrame:
    """What the audits need of each resolved file that has lines, from one pass over them.

    Per file: its rows, its dates, and in ``<measure>`` and ``<measure>_flags`` the profile of each
    measure and its values outside the plausible bounds.  A run of several audits can cache this
    small table; each audit alone works out only the columns it uses.
    """
    values = _measure_values(file_lines(feed, files, stations))
    outside_year = F.col("date").isNull() | (F.year("date") != F.col("year"))
    return values.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("date").isNull()).alias("unparseable_timestamps"),
        F.collect_set("date").alias("dates"),
        F.count_if(outside_year).alias("dates_outside_year"),
        *[_measure_profile(m).alias(m) for m in MEASURES],
        *[_measure_flags(*rule).alias(f"{rule[0]}_flags") for rule in PLAUSIBILITY_BOUNDS],
    )


def _file_structure(feed: DataFrame, files: DataFrame, stations: DataFrame) -> DataFrame:
    rf = resolved_files(files, stations).join(
        files.select("source_file", "header_line", "size_bytes"), on="source_file", how="inner"
    )
    j = rf.join(file_totals(feed, files, stations), on="source_file", how="left")
    zero = F.lit(0).cast("long")
    row_count = F.coalesce(F.col("row_count"), zero)
    dates = F.coalesce(F.col("dates"), F.array().cast("array<date>"))
    distinct_dates = F.size(dates).cast("long")
    in_year = F.size(F.filter(dates, lambda d: F.year(d) == F.col("year")))
    unparseable = F.coalesce(F.col("unparseable_timestamps"), zero)
    with_null = distinct_dates + F.when(unparseable > 0, 1).otherwise(0)
    return j.select(
        "source_file",
        "station_id",
        "station_name",
        "year",
        "header_line",
        "size_bytes",
        row_count.alias("row_count"),
        F.size(header_names(F.col("header_line"))).alias("column_count"),
        "first_date",
        "last_date",
        unparseable.alias("unparseable_timestamps"),
        distinct_dates.alias("distinct_dates"),
        (row_count - with_null).alias("duplicate_date_count"),
        (days_in_year(F.col("year")) - in_year).cast("long").alias("missing_calendar_dates"),
        F.coalesce(F.col("dates_outside_year"), zero).alias("dates_outside_year"),
    )


def feed_inventory(feed: DataFrame, files: DataFrame, stations: DataFrame) -> DataFrame:
    """Per resolved file: rows, columns, date range and date defects, signature, size, verdict."""
    s = _file_structure(feed, files, stations)
    passes = (
        (F.col("row_count") == days_in_year(F.col("year")))
        & (F.col("column_count") == STANDARD_COLUMN_COUNT)
        & (F.col("duplicate_date_count") == 0)
        & (F.col("missing_calendar_dates") == 0)
        & (F.col("dates_outside_year") == 0)
    )
    return s.select(
        "source_file",
        "station_id",
        "station_name",
        "year",
        "row_count",
        "column_count",
        "first_date",
        "last_date",
        "unparseable_timestamps",
        "duplicate_date_count",
        "missing_calendar_dates",
        "dates_outside_year",
        header_signature(F.col("header_line")).alias("schema_signature"),
        F.col("size_bytes").alias("file_size_bytes"),
        passes.alias("structural_pass"),
    )


def structural_audit(feed: DataFrame, files: DataFrame, stations: DataFrame) -> DataFrame:
    """Per resolved file: date counts, column surplus and missing required headers.

    ``structural_ok`` needs every required header and no repeated, missing or
    out-of-year date; the column count alone does not fail it.
    """
    s = _file_structure(feed, files, stations)
    names = header_names(F.col("header_line"))
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    missing = F.array_except(required, names)
    ok = (
        (F.size(missing) == 0)
        & (F.col("duplicate_date_count") == 0)
        & (F.col("missing_calendar_dates") == 0)
        & (F.col("dates_outside_year") == 0)
    )
    return s.select(
        "source_file",
        "station_id",
        "year",
        "row_count",
        "distinct_dates",
        "unparseable_timestamps",
        "duplicate_date_count",
        "missing_calendar_dates",
        "dates_outside_year",
        (F.col("column_count") - STANDARD_COLUMN_COUNT).cast("int").alias("column_surplus"),
        F.array_join(missing, ", ").alias("missing_core_columns"),
        ok.alias("structural_ok"),
    )


def schema_signatures(files: DataFrame) -> DataFrame:
    """Delivered files grouped by header signature, with their column count and names."""
    sig = files.select(
        "source_file",
        header_signature(F.col("header_line")).alias("schema_signature"),
        F.size(header_names(F.col("header_line"))).alias("column_count"),
    )
    return sig.groupBy("schema_signature").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.first("column_count").cast("int").alias("column_count"),
        F.sort_array(F.collect_list("source_file")).alias("files"),
    )


def missing_station_years(files: DataFrame, stations: DataFrame, years=AUDIT_YEARS) -> DataFrame:
    """Registry stations and audit years that no resolved file covers."""
    expected = stations.select("station_id").distinct().select(
        "station_id", F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year")
    )
    present = resolved_files(files, stations).select("station_id", "year")
    return expected.join(present, on=["station_id", "year"], how="left_anti")


def _measure_values(lines: DataFrame) -> DataFrame:
    """Per line, its date, each measure as a number under its own name, and in ``<measure>_missing`` whether its text means "no reading"."""

    def missing(m: str) -> Column:
        return F.col(m).isNull() | strip_ws(m).isin(*MISSING_TOKENS)

    return lines.select(
        "source_file", "year", parse_day("reading_ts").alias("date"), *[parse_number(m).alias(m) for m in MEASURES], *[missing(m).alias(f"{m}_missing") for m in MEASURES]
    )


def _measure_profile(m: str) -> Column:
    value = F.col(m)
    return F.struct(
        F.count(value).alias("numbers"),
        F.count_if(~F.col(f"{m}_missing") & value.isNull()).alias("failures"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.percentile(value, 0.5).alias("median"),
    )


def _measure_flags(m: str, lower: float | None, upper: float | None, label: str) -> Column:
    value, outside = F.col(m), F.lit(False)
    if lower is not None:
        outside = outside | (value < lower)
    if upper is not None:
        outside = outside | (value > upper)
    offender = F.when(outside, value)
    return F.struct(
        F.lit(label).alias("flag_type"),
        F.count(offender).alias("n_flagged"),
        F.min(offender).alias("example_min"),
        F.max(offender).alias("example_max"),
    )


def _per_measure(found: dict[str, Column]) -> Column:
    """One row for each measure from the struct that holds its aggregates."""
    return F.inline(F.array(*[F.struct(F.lit(m).alias("variable"), c.alias("found")) for m, c in found.items()]))


def feed_quality_audit(feed: DataFrame, files: DataFrame, stations: DataFrame) -> DataFrame:
    """Per resolved file and core measure: null, coercion-failure and range profile.

    Header-only files appear with zero counts.  Each file is aggregated once, all measures
    together; only the result has a row for each measure.
    """
    per = file_totals(feed, files, stations).withColumnRenamed("row_count", "lines")
    rf = resolved_files(files, stations).select("source_file", "station_id", "year")
    j = rf.join(per, on="source_file", how="left")
    j = j.select("source_file", "station_id", "year", F.coalesce("lines", F.lit(0)).alias("lines"), _per_measure({m: F.col(m) for m in MEASURES}))
    non_null = F.coalesce("found.numbers", F.lit(0))
    null_count = F.col("lines") - non_null
    return j.select(
        "source_file",
        "station_id",
        "year",
        "variable",
        non_null.alias("non_null_count"),
        null_count.alias("null_count"),
        rnd(F.try_divide(null_count.cast("double") * 100.0, F.col("lines").cast("double")), 2).alias("null_pct"),
        F.coalesce("found.failures", F.lit(0)).alias("numeric_coercion_failures"),
        "found.min",
        "found.max",
        "found.median",
    )


def plausibility_flags(feed: DataFrame, files: DataFrame, stations: DataFrame) -> DataFrame:
    """Per resolved file and measure with an offender: count and extremes of values outside bounds."""
    per = file_totals(feed, files, stations)
    per = per.select("source_file", _per_measure({m: F.col(f"{m}_flags") for m, *_ in PLAUSIBILITY_BOUNDS})).filter("found.n_flagged > 0")
    rf = resolved_files(files, stations).select("source_file", "station_id", "year")
    return per.join(rf, on="source_file", how="inner").select("source_file", "station_id", "year", "variable", "found.*")


def quality_gate(feed: DataFrame, files: DataFrame, stations: DataFrame) -> DataFrame:
    """One PASS/FAIL verdict for the feed: every station-year delivered, one header
    signature, and every resolved file structurally sound.  Plausibility flags do
    not count."""
    audit = structural_audit(feed, files, stations)
    sigs = resolved_files(files, stations).join(files.select("source_file", "header_line"), on="source_file").filter(
        strip_ws("header_line") != ""
    )
    n_sig = sigs.select(F.count_distinct(header_signature(F.col("header_line")))).scalar()
    n_missing = missing_station_years(files, stations).select(F.count(F.lit(1))).scalar()
    one = audit.agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sort_array(F.collect_list(F.when(~F.col("structural_ok"), F.col("source_file")))).alias("failing_files"),
    ).select("*", n_missing.alias("n_missing_station_years"), n_sig.alias("n_signatures"))
    passed = (
        (F.col("n_missing_station_years") == 0) & (F.col("n_signatures") == 1) & (F.size("failing_files") == 0)
    )
    return one.select(
        F.when(passed, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("verdict"),
        "n_files",
        "n_missing_station_years",
        "n_signatures",
        "failing_files",
    )


def worst_missingness(profile: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` files by PM2.5 null share, and top ``k`` file-measure pairs over the weather measures."""
    from pyspark.sql import Window

    board = F.when(F.col("variable") == "pm25_ugm3", F.lit("pm25")).when(
        F.col("variable").isin(*WEATHER_MEASURES), F.lit("weather")
    )
    rows = profile.select(board.alias("board"), "source_file", "variable", "null_pct").filter(
        F.col("board").isNotNull()
    )
    w = Window.partitionBy("board").orderBy(
        F.col("null_pct").desc_nulls_last(), F.col("source_file").asc(), F.col("variable").asc()
    )
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("board", "rank", "source_file", "variable", "null_pct")


def unresolved_files(files: DataFrame, stations: DataFrame) -> DataFrame:
    """Delivered file names that do not resolve, with the reason."""
    return parse_file_names(files, stations).filter(F.col("status") != "ok").select("source_file", "status")
