"""Raw CSV files: the daily station files and the stage calendar, and CSV output.

Daily files differ in header (a column missing, an extra column, two columns
swapped, PM headers in lower case), so columns are never bound by position.
Lines are read one by one and their values keyed by the file's own header names.  This
gives the same line table as the feed table: one row per file line, values as
text under the standard column names.  Spark cuts large files into blocks that different
tasks read; lines are numbered inside a block, and a small table of blocks tells how many
lines of the file come before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagelens.sources.calendar import CALENDAR_COLUMNS

# The standard header of a daily file, in order, and the column name each one
# takes in the line table.
STANDARD_HEADERS = (
    ("Timestamp", "reading_ts"),
    ("PM2.5 (µg/m³)", "pm25_ugm3"),
    ("PM10 (µg/m³)", "pm10_ugm3"),
    ("NO (µg/m³)", "no_ugm3"),
    ("NO2 (µg/m³)", "no2_ugm3"),
    ("NOx (ppb)", "nox_ppb"),
    ("NH3 (µg/m³)", "nh3_ugm3"),
    ("SO2 (µg/m³)", "so2_ugm3"),
    ("CO (mg/m³)", "co_mgm3"),
    ("Ozone (µg/m³)", "ozone_ugm3"),
    ("Benzene (µg/m³)", "benzene_ugm3"),
    ("Toluene (µg/m³)", "toluene_ugm3"),
    ("Xylene (µg/m³)", "xylene_ugm3"),
    ("O Xylene (µg/m³)", "o_xylene_ugm3"),
    ("Eth-Benzene (µg/m³)", "eth_benzene_ugm3"),
    ("MP-Xylene (µg/m³)", "mp_xylene_ugm3"),
    ("AT (°C)", "air_temp_c"),
    ("RH (%)", "rh_pct"),
    ("WS (m/s)", "wind_speed_ms"),
    ("WD (deg)", "wind_dir_deg"),
    ("RF (mm)", "rf_mm"),
    ("TOT-RF (mm)", "tot_rf_mm"),
    ("SR (W/mt2)", "sr_wm2"),
    ("BP (mmHg)", "bp_mmhg"),
    ("VWS (m/s)", "vws_ms"),
)

_FIELD = r'("(?:[^"]|"")*"|[^,]*)(?:,|$)'


def _line_fields(line: Column) -> Column:
    """The CSV fields of one line as an array of text (quotes honoured), NULL where a field is empty."""

    def plain(field: Column) -> Column:
        unquoted = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
        return F.when(field.startswith('"'), unquoted).when(field != "", field)

    return F.transform(F.regexp_extract_all(line, F.lit(_FIELD), F.lit(1)), plain)


def _files(spark: SparkSession, path: str, glob: str, kind: str) -> DataFrame:
    files = spark.read.format(kind).option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    return (files.option("lineSep", "\n") if kind == "text" else files).load(path)


def _numbered_lines(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """``(file_path, file_name, modified_at, pos, line, header)``: every line with its place in its file, from 0."""
    lines = _files(spark, path, glob, "text").select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.rtrim("value", F.lit("\r")).alias("line"),
        F.monotonically_increasing_id().alias("at"),  # rises by one from line to line of a block
    )
    blocks = lines.groupBy("file_path", "block").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("at", "line")).alias("first"))
    so_far = Window.partitionBy("file_path").orderBy("block")
    earlier = F.coalesce(F.sum("n").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.select("file_path", "block", (earlier - F.col("first.at")).alias("shift"), F.first("first.line").over(so_far).alias("header"))
    placed = lines.join(blocks, ["file_path", "block"])
    return placed.select("file_path", "file_name", "modified_at", (F.col("at") + F.col("shift")).alias("pos"), "line", "header")


def _split_lines(text: Column) -> Column:
    """Lines of a file's text, without the line ends and without a final empty line."""
    lines = F.split(F.regexp_replace(text, "\r\n", "\n"), "\n", -1)
    return F.when(F.element_at(lines, -1) == "", F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)


def _landing_folder(file_path: Column) -> Column:
    """The name of the folder a file landed in."""
    return F.element_at(F.split(file_path, "/"), -2)


def read_feed_listing(spark: SparkSession, path: str, glob: str = "*.[cC][sS][vV]") -> DataFrame:
    """The delivered-file listing of a folder of daily files: name, landing folder, header, size, time.

    Files without a single byte are not listed, as Spark reads none.
    """
    files = _files(spark, path, glob, "binaryFile").select("_metadata")  # the contents are not read
    headers = _numbered_lines(spark, path, glob).filter("pos = 0").select("file_path", "line")
    files = files.withColumn("file_path", F.col("_metadata.file_path")).join(headers, "file_path", "left")
    return files.select(
        F.col("_metadata.file_name").alias("source_file"),
        _landing_folder(F.col("file_path")).alias("city"),
        F.col("line").alias("header_line"),
        F.col("_metadata.file_size").cast("long").alias("size_bytes"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )


def read_feed_lines(spark: SparkSession, path: str, glob: str = "*.[cC][sS][vV]") -> DataFrame:
    """The data lines of a folder of daily files, shaped like the feed table.

    One row per data line: ``source_file``, ``city`` (landing folder),
    ``line_no`` (1-based), ``received_at`` (the file's modification time) and
    the 25 reading columns as text, each taken from the field under its header
    name however the file orders or spells it (letter case aside).  A column
    absent from a file's header is NULL for that file.  A large file is shared by several tasks.
    """
    lines = _numbered_lines(spark, path, glob).select(
        F.col("file_name").alias("source_file"),
        _landing_folder(F.col("file_path")).alias("city"),
        F.col("modified_at").cast("timestamp_ntz").alias("received_at"),
        F.transform(F.split("header", ",", -1), lambda h: F.lower(F.trim(h))).alias("names"),
        "pos",
        "line",
    )
    data = lines.filter(F.col("pos") > 0).withColumn("fields", _line_fields(F.col("line")))
    return data.select(
        "source_file",
        "city",
        F.col("pos").cast("int").alias("line_no"),
        "received_at",
        *[
            F.get("fields", (F.array_position("names", h.lower()) - 1).cast("int")).alias(name)
            for h, name in STANDARD_HEADERS
        ],
    )


def read_stage_calendar(spark: SparkSession, path: str) -> DataFrame:
    """The stage calendar CSV: every column as text under its header name, blanks as
    empty text, and the 1-based ``row_no`` of each data row in file order.

    The header (one line of a hand-kept file) is read first so that a file with
    wrong or reordered columns keeps them, for the contract check to report.
    """
    header = spark.read.text(path).limit(1).collect()
    names = [h.strip() for h in header[0][0].split(",")] if header else list(CALENDAR_COLUMNS)
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(_split_lines(F.col("value"))).alias("pos", "line"))
    schema = ", ".join(f"`{c}` string" for c in names)
    rows = lines.filter((F.col("pos") > 0) & (F.col("line") != "")).select(
        F.col("pos").cast("int").alias("row_no"),
        F.from_csv(F.col("line"), schema, {"escape": '"', "mode": "PERMISSIVE"}).alias("r"),
    )
    return rows.select(*[F.coalesce(F.col("r").getField(c), F.lit("")).alias(c) for c in names], "row_no")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as UTF-8 CSV with a header, ISO dates and blanks for NULL."""
    df.write.mode("errorifexists").option("header", "true").option("nullValue", "").option(
        "dateFormat", "yyyy-MM-dd"
    ).option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
