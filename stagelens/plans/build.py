"""Runs that write tables: the station-day build, the contract check, the gated
build from raw files to the analysis panel, and the warehouse publish.

Outputs go below a ``target`` folder given by the caller, one fresh sub-folder
per run, so a run never overwrites or removes what another run wrote.  A finished
build has a small ``_SUCCESS.json`` marker, written last; a finished warehouse
publish is recorded in ``_published``, where ``latest_warehouse`` finds the newest.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelens.inputs import Inputs
from stagelens.plans import contract, quality, validation
from stagelens.operators.panel import enriched_panel, event_panel, merge_state
from stagelens.operators.state import calendar_dim, season_state
from stagelens.sources.calendar import verified_events

MARKER = "_SUCCESS.json"


class GateRefused(RuntimeError):
    """Raised when a gate of a build fails."""


def new_run_dir(target: str, prefix: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(target, f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}")


def default_target(spark: SparkSession) -> str:
    """The session's warehouse folder, below which runs write their tables."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "stagelens")


def _write_marker(spark: SparkSession, run_dir: str, payload: dict) -> None:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(run_dir, MARKER)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(path, False)
    try:
        out.write(bytearray(json.dumps(payload, default=str).encode("utf-8")))
    finally:
        out.close()


def write_station_daily(inputs: Inputs, run_dir: str) -> dict[str, int]:
    """Build and write the fact (partitioned by year), the station dimension and the quarantine.

    Fails on an empty feed.  The fact is written once and counted from the
    written files.
    """
    spark = inputs.spark
    if inputs.feed_lines.isEmpty():
        raise GateRefused("the raw feed has no lines")
    fact_path = os.path.join(run_dir, "station_daily")
    inputs.fact.write.mode("errorifexists").partitionBy("year").parquet(fact_path)
    inputs.station_daily.quarantine.write.mode("errorifexists").parquet(os.path.join(run_dir, "quarantine"))
    inputs.stations.write.mode("errorifexists").parquet(os.path.join(run_dir, "stations"))
    return {
        "station_daily": spark.read.parquet(fact_path).count(),
        "quarantine": spark.read.parquet(os.path.join(run_dir, "quarantine")).count(),
        "stations": spark.read.parquet(os.path.join(run_dir, "stations")).count(),
    }


def check_contract(orders: DataFrame, run_dir: str) -> DataFrame:
    """Write the calendar findings and readiness summary; fail the run on any ERROR."""
    spark = orders.sparkSession
    findings_path = os.path.join(run_dir, "contract_findings")
    contract.event_contract_check(orders).write.mode("errorifexists").parquet(findings_path)
    findings = spark.read.parquet(findings_path)
    readiness = contract.contract_readiness(findings, orders)
    readiness.write.mode("errorifexists").parquet(os.path.join(run_dir, "contract_readiness"))
    n_error = findings.filter(F.col("severity") == "ERROR").count()
    if n_error:
        raise GateRefused(f"the stage calendar has {n_error} ERROR findings; see {findings_path}")
    return findings


def run_feed_inventory(inputs: Inputs, run_dir: str) -> dict:
    """Write the file inventory; report unresolved names, signatures and missing station-years."""
    inv_path = os.path.join(run_dir, "feed_inventory")
    quality.feed_inventory(inputs.feed_lines, inputs.feed_files, inputs.stations_raw).write.mode(
        "errorifexists"
    ).parquet(inv_path)
    inv = inputs.spark.read.parquet(inv_path)
    unresolved = quality.unresolved_files(inputs.feed_files, inputs.stations_raw)
    unresolved.write.mode("errorifexists").parquet(os.path.join(run_dir, "unresolved_files"))
    missing = quality.missing_station_years(inputs.feed_files, inputs.stations_raw)
    missing.write.mode("errorifexists").parquet(os.path.join(run_dir, "missing_station_years"))
    return {
        "files": inv.count(),
        "unresolved": inputs.spark.read.parquet(os.path.join(run_dir, "unresolved_files")).count(),
        "signatures": inv.select("schema_signature").distinct().count(),
        "missing_station_years": inputs.spark.read.parquet(os.path.join(run_dir, "missing_station_years")).count(),
    }


def run_feed_audit(inputs: Inputs, run_dir: str) -> dict:
    """Write the structural audit, the measure profile, the plausibility flags, the
    worst-missingness boards and the verdict; return the verdict."""
    spark = inputs.spark
    args = (inputs.feed_lines, inputs.feed_files, inputs.stations_raw)
    quality.structural_audit(*args).write.mode("errorifexists").parquet(os.path.join(run_dir, "structural_audit"))
    profile_path = os.path.join(run_dir, "variable_profile")
    quality.feed_quality_audit(*args).write.mode("errorifexists").parquet(profile_path)
    quality.plausibility_flags(*args).write.mode("errorifexists").parquet(os.path.join(run_dir, "plausibility_flags"))
    quality.worst_missingness(spark.read.parquet(profile_path)).write.mode("errorifexists").parquet(
        os.path.join(run_dir, "worst_missingness")
    )
    verdict_path = os.path.join(run_dir, "quality_verdict")
    quality.quality_gate(*args).write.mode("errorifexists").parquet(verdict_path)
    v = spark.read.parquet(verdict_path).collect()[0]
    return {"verdict": v["verdict"], "failing_files": len(v["failing_files"])}


@dataclass
class StepLog:
    """Outcome of each step of a gated build."""

    rows: list[tuple[int, str, str, str]] = field(default_factory=list)

    def add(self, step: str, status: str, detail: str) -> None:
        self.rows.append((len(self.rows) + 1, step, status, detail))

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, "step_no int, step string, status string, detail string")


def gated_build(inputs: Inputs, target: str, event_half_width: int = 7) -> DataFrame:
    """Build from raw files to the analysis panel in order, stopping at the first failed gate.

    Steps: inventory and audit (reported, not gates), station-day build, contract
    check, daily state, state checks, merge, panel checks and the event panel.
    Returns one row per step reached with its status.
    """
    spark = inputs.spark
    run = new_run_dir(target, "build")
    log = StepLog()
    # The inventory and the audits all start from these totals, one row per file.
    totals = quality.file_totals(inputs.feed_lines, inputs.feed_files, inputs.stations_raw).persist()
    try:
        inv = run_feed_inventory(inputs, run)
        log.add(
            "inventory",
            "reported",
            f"{inv['files']} files, {inv['unresolved']} names unresolved, {inv['signatures']} header signatures, "
            f"{inv['missing_station_years']} station-years without a file",
        )
        audit = run_feed_audit(inputs, run)
        log.add("audit", "reported", f"verdict {audit['verdict']}, {audit['failing_files']} failing files")
        counts = write_station_daily(inputs, run)
        log.add("station_daily", "passed", f"{counts['station_daily']} station-days, {counts['quarantine']} lines set aside")
        check_contract(inputs.stage_orders, run)
        log.add("contract", "passed", "no ERROR findings")
        state_path = os.path.join(run, "daily_state")
        inputs.state.write.mode("errorifexists").parquet(state_path)
        state = spark.read.parquet(state_path)
        log.add("daily_state", "passed", f"{state.count()} days")
        checks = validation.daily_state_validation(state, inputs.events)
        try:
            validation.require_passed(checks, "daily state")
        except validation.CheckFailed as failed:
            breaks = [r["date"].isoformat() for r in validation.continuity_breaks(state, limit=5).collect()]
            raise validation.CheckFailed(f"{failed}; first continuity breaks {breaks}") from failed
        log.add("state_checks", "passed", "all state checks pass")
        fact = spark.read.parquet(os.path.join(run, "station_daily"))
        merged_path = os.path.join(run, "station_daily_state")
        merge_state(fact, state).write.mode("errorifexists").parquet(merged_path)
        merged = spark.read.parquet(merged_path)
        log.add("merge", "passed", f"{merged.count()} panel rows")
        panel_checks = validation.merged_panel_validation(merged, inputs.stations_raw, inputs.events)
        validation.require_passed(panel_checks, "merged panel")
        log.add("panel_checks", "passed", "all panel checks pass")
        panel_path = os.path.join(run, "event_panel")
        event_panel(fact, inputs.dated_events, inputs.stations_raw, state, event_half_width).write.mode(
            "errorifexists"
        ).parquet(panel_path)
        log.add("event_panel", "passed", f"{spark.read.parquet(panel_path).count()} event-panel rows")
        _write_marker(spark, run, {"steps": log.rows})
    except (GateRefused, validation.CheckFailed) as gate:
        log.add("gate", "refused", str(gate))
    finally:
        totals.unpersist()
    return log.frame(spark)


WAREHOUSE_TABLES = ("stations", "station_daily", "verified_events", "season_state", "enriched_panel")
PUBLISHED = "_published"


def _published_names(spark: SparkSession, target: str) -> list[str]:
    """The files that record publishes, oldest first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(target, PUBLISHED)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(n for f in fs.listStatus(path) if (n := f.getPath().getName()).endswith(".json"))


def latest_warehouse(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables of the latest complete publish below ``target``, all from the same one; none before the first."""
    names = _published_names(spark, target)
    if not names:
        return {}
    record = spark.read.text(os.path.join(target, PUBLISHED, names[-1]), wholetext=True).first()[0]
    run = os.path.join(target, json.loads(record)["run"])
    return {name: spark.read.parquet(os.path.join(run, name)) for name in WAREHOUSE_TABLES}


def _switch_readers(spark: SparkSession, target: str, run: str) -> None:
    """Record ``run`` as the latest publish: its small file appears whole, by one rename."""
    number = int(names[-1].split(".")[0]) + 1 if (names := _published_names(spark, target)) else 1
    _write_marker(spark, run, {"run": os.path.basename(run)})
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(target).getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path(target, PUBLISHED))
    record = path(target, f"{PUBLISHED}/{number:09d}.json")
    if fs.exists(record) or not fs.rename(path(run, MARKER), record):
        raise RuntimeError(f"another publish below {target} took number {number}")


def _remove_own_run(spark: SparkSession, run: str) -> None:
    """Remove the fresh folder that this publish has made, as a refused publish leaves nothing behind."""
    path = spark._jvm.org.apache.hadoop.fs.Path(run)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def warehouse_publish(inputs: Inputs, target: str) -> DataFrame:
    """Full rebuild of the published tables, refused when the calendar contract has an
    ERROR or a key check fails.

    All five tables are written into a fresh run folder before readers switch to it at
    once; ``latest_warehouse`` opens them, and temporary views are registered over them.  A
    refused or failed publish leaves the one before in force.  Returns the row count of each
    table, or one ``refused`` row per failed gate.
    """
    spark = inputs.spark
    run = new_run_dir(target, "warehouse")

    def write(name: str, df: DataFrame, *parts: str) -> DataFrame:
        path = os.path.join(run, name)
        df.write.mode("errorifexists").partitionBy(*parts).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    findings = contract.event_contract_check(inputs.stage_orders)
    refused = [] if findings.filter(F.col("severity") == "ERROR").isEmpty() else [("gate", None, "refused")]
    # The fact is built once: what the key check reads is what readers get if it passes.
    fact = inputs.fact if refused else write("station_daily", inputs.fact, "year")
    if not validation.key_violations(inputs.stations_raw, fact, inputs.events).isEmpty():
        if not refused:
            _remove_own_run(spark, run)
        refused.append(("gate", None, "refused"))
    schema = "table_name string, n_rows bigint, status string"
    if refused:
        return spark.createDataFrame(refused, schema)

    stations = write("stations", inputs.stations)
    events = write("verified_events", verified_events(inputs.stage_orders))
    season = write("season_state", season_state(calendar_dim(fact), events))
    write("enriched_panel", enriched_panel(fact, stations, season))
    _switch_readers(spark, target, run)
    counts = []
    for name in WAREHOUSE_TABLES:
        table = spark.read.parquet(os.path.join(run, name))
        table.createOrReplaceTempView(name)
        counts.append((name, table.count(), "published"))
    calendar = calendar_dim(fact)
    calendar.createOrReplaceTempView("calendar_dim")
    counts.append(("calendar_dim", calendar.count(), "published"))
    counts.append(("events_in_file", inputs.stage_orders.count(), "published"))
    counts.append(("events_loaded", events.count(), "published"))
    return spark.createDataFrame(counts, schema)
