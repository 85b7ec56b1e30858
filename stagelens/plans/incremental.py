"""Incremental maintenance of the station-day fact.

The stored state of a feed is three tables written as numbered snapshots:

* ``lines``: the version in force of every feed line, typed (station, day,
  measures) but before the repeated-day rule;
* ``fact``: the station-day fact;
* ``quarantine``: the lines set aside, with the reason.

A merge takes newly received lines, keeps only versions strictly newer than the
stored ones (so replaying a batch changes nothing), finds the station-days those
lines touch (their new and their old day), recomputes just those station-days
from the line table and writes the next snapshot.  A small commit file, written
last, names the current snapshot and the high-water ``received_at``; a snapshot
without a commit file is never read, so a failed merge leaves the previous one
in force.  The result always equals a full rebuild over all lines received.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagelens.functions import parse_day, parse_number
from stagelens.sources.feed import FACT_COLUMNS, MEASURES, incomplete_key_spread, latest_lines, resolve_lines

COMMIT_DIR = "_commits"
LINE_KEY = ("source_file", "line_no")
DAY_KEY = ("station_id", "date")


def typed_lines(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Latest version per line key, resolved to its station and parsed."""
    resolved = resolve_lines(latest_lines(lines), stations)
    return resolved.select(
        "source_file",
        "line_no",
        "received_at",
        "station_id",
        "station_name",
        "year",
        "reading_ts",
        parse_day("reading_ts").alias("date"),
        *[parse_number(m).alias(m) for m in MEASURES],
    )


def station_days(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fact rows and set-aside lines from typed line versions (the repeated-day rule)."""
    w = Window.partitionBy(*DAY_KEY, incomplete_key_spread())
    flagged = lines.withColumn(
        "set_aside_reason",
        F.when(F.col("station_id").isNull(), F.lit("unresolved_file"))
        .when(F.col("date").isNull(), F.lit("unparseable_date"))
        .when(F.count(F.lit(1)).over(w) > 1, F.lit("repeated_station_day")),
    )
    fact = flagged.filter(F.col("set_aside_reason").isNull()).select(*FACT_COLUMNS)
    quarantine = flagged.filter(F.col("set_aside_reason").isNotNull()).select(
        "source_file", "line_no", "received_at", "station_id", "date", "reading_ts", "set_aside_reason", "year"
    )
    return fact, quarantine


_MEASURE_FIELDS = ", ".join(f"{m} double" for m in MEASURES)
# Stored schemas of the three tables.
SCHEMAS = {
    "lines": "source_file string, line_no int, received_at timestamp_ntz, station_id string, station_name string, "
    f"year int, reading_ts string, date date, {_MEASURE_FIELDS}",
    "fact": f"station_id string, station_name string, year int, date date, {_MEASURE_FIELDS}, source_file string",
    "quarantine": "source_file string, line_no int, received_at timestamp_ntz, station_id string, date date, "
    "reading_ts string, set_aside_reason string, year int",
}


@dataclass(frozen=True)
class Snapshot:
    """A committed state of the store: where each partition of each table lives."""

    version: int
    high_water: str | None
    parts: dict = field(default_factory=dict)


TABLES = ("lines", "fact", "quarantine")
NO_YEAR = "none"


def _part_of(year: str) -> Column:
    """The storage partition of a row: its file year, or ``none``."""
    return F.coalesce(F.col(year).cast("string"), F.lit(NO_YEAR))


def _part(df: DataFrame) -> DataFrame:
    """Tag rows with their storage partition."""
    return df.withColumn("part", _part_of("year"))


class FeedStore:
    """Snapshots of the line table, the fact and the quarantine under one folder.

    Each table is stored by file year.  A merge rewrites only the years it
    touches; the commit of a snapshot records, for every table and year, the
    snapshot folder that holds it, so untouched years are shared, not copied.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    # -- files --------------------------------------------------------------
    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), jvm

    def _commit_dir(self) -> str:
        return os.path.join(self.root, COMMIT_DIR)

    def snapshot(self) -> Snapshot | None:
        """The newest committed snapshot, or None before the first commit."""
        fs, jvm = self._fs()
        d = jvm.org.apache.hadoop.fs.Path(self._commit_dir())
        if not fs.exists(d):
            return None
        names = sorted(
            st.getPath().getName() for st in fs.listStatus(d) if st.getPath().getName().endswith(".json")
        )
        if not names:
            return None
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(self._commit_dir(), names[-1]))
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        c = json.loads(text)
        return Snapshot(c["version"], c.get("high_water"), c.get("parts", {}))

    def _write_commit(self, snap: Snapshot) -> None:
        """Publish a snapshot: its commit file appears whole, by renaming this run's own temporary file."""
        fs, jvm = self._fs()
        path = jvm.org.apache.hadoop.fs.Path
        tmp = path(self.root, f"_commit-{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        try:
            payload = {
                "version": snap.version,
                "high_water": snap.high_water,
                "parts": snap.parts,
            }
            out.write(bytearray(json.dumps(payload).encode("utf-8")))
        finally:
            out.close()
        fs.mkdirs(path(self._commit_dir()))
        target = path(self._commit_dir(), f"v{snap.version:06d}.json")
        if not fs.rename(tmp, target):
            raise RuntimeError(f"could not commit snapshot {snap.version} under {self.root}")

    def table_path(self, name: str, folder: str) -> str:
        return os.path.join(self.root, folder, name)

    def _paths(self, name: str, snap: Snapshot, parts=None) -> list[str]:
        held = snap.parts.get(name, {})
        keys = sorted(held) if parts is None else sorted(k for k in held if k in parts)
        return [os.path.join(self.table_path(name, held[k]), f"part={k}") for k in keys]

    def read(self, name: str, snap: Snapshot | None = None, parts=None) -> DataFrame:
        """A table of a snapshot (all partitions, or only ``parts``)."""
        snap = snap or self.snapshot()
        if snap is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        paths = self._paths(name, snap, parts)
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.parquet(*paths)

    def fact(self) -> DataFrame:
        return self.read("fact")

    def quarantine(self) -> DataFrame:
        return self.read("quarantine")

    def _new_folder(self, version: int) -> str:
        """A folder of its own for every attempt, so one that failed half way (and was never committed) does not block the next."""
        return f"v{version:06d}-{uuid.uuid4().hex[:12]}"

    def _write_table(self, name: str, folder: str, df: DataFrame) -> dict[str, str]:
        """Write partitions of a table into a snapshot folder; the partitions that got rows, with the folder."""
        _part(df).write.mode("errorifexists").partitionBy("part").parquet(self.table_path(name, folder))
        return dict.fromkeys(self._written_parts(name, folder), folder)

    def _write_version(self, version: int, tables: dict, high_water, previous: Snapshot) -> Snapshot:
        """Write the given partitions of each table into a new snapshot folder and commit."""
        folder = self._new_folder(version)
        parts = {t: dict(previous.parts.get(t, {})) for t in TABLES}
        for name, (df, touched) in tables.items():
            written = self._write_table(name, folder, df.filter(_part_of("year").isin(*touched)))
            parts[name] = {k: v for k, v in parts[name].items() if k not in touched} | written
        return self._commit(version, high_water, parts)

    def _commit(self, version: int, high_water, parts: dict) -> Snapshot:
        snap = Snapshot(version, None if high_water is None else str(high_water), parts)
        self._write_commit(snap)
        return snap

    def _written_parts(self, name: str, folder: str) -> set[str]:
        fs, jvm = self._fs()
        d = jvm.org.apache.hadoop.fs.Path(self.table_path(name, folder))
        if not fs.exists(d):
            return set()
        return {
            st.getPath().getName().split("=", 1)[1]
            for st in fs.listStatus(d)
            if st.isDirectory() and st.getPath().getName().startswith("part=")
        }

    # -- operations ---------------------------------------------------------
    def initialize(self, lines: DataFrame, stations: DataFrame) -> Snapshot:
        """Full build of the store from the given feed lines.

        The line table is written first; the fact and the quarantine are made from what is stored.
        """
        folder = self._new_folder(1)
        parts = {"lines": self._write_table("lines", folder, typed_lines(lines, stations))}
        fact, quarantine = station_days(self.read("lines", Snapshot(1, None, parts)))
        parts["fact"] = self._write_table("fact", folder, fact)
        parts["quarantine"] = self._write_table("quarantine", folder, quarantine)
        return self._commit(1, lines.select(F.max("received_at")).collect()[0][0], parts)

    def merge(self, new_lines: DataFrame, stations: DataFrame) -> Snapshot:
        """Apply newly received feed lines; replaying the same lines changes nothing.

        Stored versions of the incoming lines are looked up only in the incoming
        file years; touched station-days are recomputed from the lines of those
        days (a date-range filter reaches the Parquet scan); and only the years
        that change are written.  Stored lines of a station that has joined the
        registry since are resolved now, as if they had just arrived.
        """
        snap = self.snapshot()
        if snap is None:
            return self.initialize(new_lines, stations)
        # Incoming lines are used many times below, so they are worked out once and stored.
        arrived = os.path.join(self.root, f"arrived-{uuid.uuid4().hex}")
        typed_lines(new_lines, stations).write.parquet(f"{arrived}/typed")
        incoming = self.spark.read.parquet(f"{arrived}/typed")
        unknown = self.read("lines", snap).filter(F.col("station_id").isNull()).drop("station_id", "station_name", "year")
        known_now = resolve_lines(unknown, stations).filter(F.col("station_id").isNotNull())
        line_parts = sorted({*_distinct(_part(incoming), "part"), *_distinct(_part(known_now), "part")})
        stored_here = self.read("lines", snap, line_parts)
        stored_keys = stored_here.select(*LINE_KEY, F.col("received_at").alias("_stored_at"))
        newer = (
            incoming.join(stored_keys, on=list(LINE_KEY), how="left")
            .filter(F.col("_stored_at").isNull() | (F.col("received_at") > F.col("_stored_at")))
            .drop("_stored_at")
        )
        columns = newer.columns
        newer.write.parquet(f"{arrived}/newer")
        applied = self.spark.read.parquet(f"{arrived}/newer").select(*LINE_KEY)
        known_now.join(applied, on=list(LINE_KEY), how="left_anti").select(*columns).write.mode("append").parquet(f"{arrived}/newer")
        newer = self.spark.read.parquet(f"{arrived}/newer")
        newer_keys = newer.select(*LINE_KEY)
        replaced = stored_here.join(newer_keys, on=list(LINE_KEY), how="left_semi")
        touched_days = (
            newer.select(*DAY_KEY)
            .unionByName(replaced.select(*DAY_KEY))
            .filter(F.col("station_id").isNotNull() & F.col("date").isNotNull())
            .distinct()
        )
        lo, hi = touched_days.agg(F.min("date"), F.max("date")).collect()[0]
        in_range = (F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi)) if lo is not None else F.lit(False)
        all_lines = self.read("lines", snap)
        affected_lines = (
            all_lines.filter(in_range)
            .join(touched_days, on=list(DAY_KEY), how="left_semi")
            .join(newer_keys, on=list(LINE_KEY), how="left_anti")
            .unionByName(newer.join(touched_days, on=list(DAY_KEY), how="left_semi"))
        )
        re_fact, re_repeated = station_days(affected_lines)
        old_fact_days = self.read("fact", snap).filter(in_range).join(
            touched_days, on=list(DAY_KEY), how="left_semi"
        )
        fact_parts = sorted(
            set(_distinct(_part(re_fact), "part")) | set(_distinct(_part(old_fact_days), "part"))
        )
        fact_next = (
            self.read("fact", snap, fact_parts)
            .join(touched_days, on=list(DAY_KEY), how="left_anti")
            .unionByName(re_fact)
        )
        # Quarantine: line-level reasons follow each line's version in force;
        # repeated-day entries are recomputed for the touched days.
        _, new_line_level = station_days(newer.filter(F.col("station_id").isNull() | F.col("date").isNull()))
        old_q = self.read("quarantine", snap)
        old_repeat_days = old_q.filter(F.col("set_aside_reason") == "repeated_station_day").join(
            touched_days, on=list(DAY_KEY), how="left_semi"
        )
        q_parts = sorted(
            set(line_parts)
            | set(_distinct(_part(re_repeated), "part"))
            | set(_distinct(_part(old_repeat_days), "part"))
        )
        q_here = self.read("quarantine", snap, q_parts).join(newer_keys, on=list(LINE_KEY), how="left_anti")
        kept_q = q_here.filter(F.col("set_aside_reason") != "repeated_station_day").unionByName(
            q_here.filter(F.col("set_aside_reason") == "repeated_station_day").join(
                touched_days, on=list(DAY_KEY), how="left_anti"
            )
        )
        q_next = kept_q.unionByName(re_repeated).unionByName(new_line_level)
        lines_next = stored_here.join(newer_keys, on=list(LINE_KEY), how="left_anti").unionByName(newer)
        high_new = new_lines.select(F.max("received_at")).collect()[0][0]
        high = max(
            [h for h in (snap.high_water, None if high_new is None else str(high_new)) if h is not None], default=None
        )
        tables = {
            "lines": (lines_next, line_parts),
            "fact": (fact_next, fact_parts),
            "quarantine": (q_next, q_parts),
        }
        merged = self._write_version(snap.version + 1, tables, high, snap)
        fs, jvm = self._fs()
        fs.delete(jvm.org.apache.hadoop.fs.Path(arrived), True)
        return merged


def _distinct(df: DataFrame, col: str) -> list:
    """Distinct values of a column with few values (here: storage partitions, one per year)."""
    return [r[0] for r in df.select(col).distinct().collect()]


def new_store(spark: SparkSession, parent: str, name: str = "feed-store") -> FeedStore:
    """A store in a fresh folder below ``parent``."""
    return FeedStore(spark, os.path.join(parent, f"{name}-{uuid.uuid4().hex}"))


def midpoint_cut(lines: DataFrame):
    """The arrival time halfway between the first and the last line received."""
    row = lines.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).collect()[0]
    if row["lo"] is None:
        return None
    return row["lo"] + (row["hi"] - row["lo"]) / 2
