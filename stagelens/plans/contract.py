"""Validation of the stage-order calendar against its data contract.

Findings are rows ``(severity, code, row, message)``: ``ERROR`` blocks
publishing, ``NOT_READY`` marks rows not yet usable, ``FLAG`` asks for a human
look.  The validator reports and never repairs.  The calendar is hand-entered
and small, so ordering checks may use a window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagelens.functions import parse_number, strip_ws
from stagelens.sources.calendar import CALENDAR_COLUMNS

FINDING_SCHEMA = "severity string, code string, row int, message string"

# Fields that must not be blank.
REQUIRED_FIELDS = (
    "event_id",
    "effective_date",
    "season",
    "action_type",
    "official_order_title",
    "official_source",
    "verified",
)

# Controlled vocabularies of the calendar.
SEASONS = ("2022-23", "2023-24")
ACTION_TYPES = ("invoke", "escalate", "de_escalate", "revoke", "other")
EVENT_DIRECTIONS = ("activation", "escalation", "de_escalation", "full_revocation", "other")
YES_NO = ("Yes", "No")
STAGE_MIN, STAGE_MAX = 0, 4


def _finding(severity: str, code: str, row: Column, message: Column) -> Column:
    return F.struct(
        F.lit(severity).alias("severity"),
        F.lit(code).alias("code"),
        row.cast("int").alias("row"),
        message.alias("message"),
    )


def _empty(spark) -> DataFrame:
    return spark.createDataFrame([], FINDING_SCHEMA)


def _trimmed(orders: DataFrame) -> DataFrame:
    """One row per calendar row (copies of a ``row_no`` collapse), values trimmed, NULL as blank."""
    return orders.dropDuplicates(["row_no"]).select(
        F.col("row_no").cast("int").alias("row_no"),
        *[F.coalesce(strip_ws(c), F.lit("")).alias(c) for c in CALENDAR_COLUMNS],
    )


def real_date(text: Column) -> Column:
    """A real calendar date written year-month-day (month and day may be unpadded)."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(text, "yyyy-M-d")
    )


def whole_stage(text: Column) -> Column:
    """The stage as an int when the text is a whole number within 0..4, else NULL."""
    v = parse_number(text)
    return F.when(
        (v == F.floor(v)) & (v >= STAGE_MIN) & (v <= STAGE_MAX), v.cast("int")
    )


def _structure_findings(orders: DataFrame) -> DataFrame | None:
    """The header finding, decided from the schema; None when the header is right."""
    data_cols = [c for c in orders.columns if c != "row_no"]
    if data_cols != list(CALENDAR_COLUMNS):
        spark = orders.sparkSession
        return spark.createDataFrame(
            [("ERROR", "columns_mismatch", None, f"expected columns {list(CALENDAR_COLUMNS)}, found {data_cols}")],
            FINDING_SCHEMA,
        )
    return None


def _empty_file_finding(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == 0).select(
        F.lit("NOT_READY").alias("severity"),
        F.lit("empty_file").alias("code"),
        F.lit(None).cast("int").alias("row"),
        F.lit("the calendar has no rows").alias("message"),
    )


def contract_file_rules(orders: DataFrame) -> DataFrame:
    """File-level findings: header, empty file, reused ids and chronology.

    A wrong header or an empty file is the only finding reported.
    """
    header = _structure_findings(orders)
    if header is not None:
        return header
    empty = _empty_file_finding(orders)
    t = _trimmed(orders)
    dup = (
        t.filter(F.col("event_id") != "")
        .groupBy("event_id")
        .agg(F.sort_array(F.collect_list("row_no")).alias("rows"))
        .filter(F.size("rows") >= 2)
        .select(
            F.lit("ERROR").alias("severity"),
            F.lit("duplicate_event_id").alias("code"),
            F.lit(None).cast("int").alias("row"),
            F.format_string(
                "event_id %s is used on rows %s", F.col("event_id"), F.array_join(F.col("rows").cast("array<string>"), ", ")
            ).alias("message"),
        )
    )
    d = real_date(F.col("effective_date"))
    ordered = t.select("row_no", d.alias("d"))
    prev = F.lag("d").over(Window.orderBy("row_no"))
    steps = ordered.select("row_no", "d", prev.alias("prev"))
    chrono = (
        steps.agg(
            F.bool_and(F.col("d").isNotNull()).alias("all_dates"),
            F.min(F.when(F.col("d") < F.col("prev"), F.col("row_no"))).alias("first_fall"),
        )
        .filter(F.col("all_dates") & F.col("first_fall").isNotNull())
        .select(
            F.lit("ERROR").alias("severity"),
            F.lit("not_chronological").alias("code"),
            F.lit(None).cast("int").alias("row"),
            F.format_string("effective_date falls at row %d", F.col("first_fall")).alias("message"),
        )
    )
    # On an empty calendar both checks find nothing, so empty_file stays the only finding.
    return empty.unionByName(dup).unionByName(chrono)


def _row_findings(t: DataFrame) -> Column:
    """Every row-level finding of one trimmed calendar row, as an array of structs."""
    row = F.col("row_no")
    out = []
    for f in REQUIRED_FIELDS:
        out.append(
            F.when(F.col(f) == "", _finding("ERROR", "missing_required", row, F.lit(f"{f} is blank")))
        )
    out.append(
        F.when(
            F.col("effective_date") == "",
            _finding("ERROR", "missing_effective_date", row, F.lit("effective_date is blank")),
        )
    )
    for f, code in (("order_date", "bad_order_date"), ("effective_date", "bad_effective_date")):
        out.append(
            F.when(
                (F.col(f) != "") & real_date(F.col(f)).isNull(),
                _finding("ERROR", code, row, F.format_string(f"{f} '%s' is not a yyyy-M-d date", F.col(f))),
            )
        )
    for f, code, allowed in (
        ("season", "bad_season", SEASONS),
        ("action_type", "bad_action_type", ACTION_TYPES),
        ("event_direction", "bad_event_direction", EVENT_DIRECTIONS),
        ("immediate_effect", "bad_immediate_effect", YES_NO),
        ("verified", "bad_verified", YES_NO),
    ):
        out.append(
            F.when(
                (F.col(f) != "") & ~F.col(f).isin(*allowed),
                _finding("ERROR", code, row, F.format_string(f"{f} '%s' is not allowed", F.col(f))),
            )
        )
    for f, code in (("stage_from", "bad_stage_from"), ("stage_to", "bad_stage_to")):
        out.append(
            F.when(
                whole_stage(F.col(f)).isNull(),
                _finding(
                    "ERROR", code, row, F.format_string(f"{f} '%s' is not a stage {STAGE_MIN}..{STAGE_MAX}", F.col(f))
                ),
            )
        )
    out.append(
        F.when(
            F.col("verified").isin("No", ""),
            _finding("NOT_READY", "not_verified", row, F.lit("row is not verified")),
        )
    )
    src = F.col("official_source")
    out.append(
        F.when(
            (src != "") & ~(src.startswith("http://") | src.startswith("https://")),
            _finding("FLAG", "source_not_url", row, F.lit("official_source is not a URL")),
        )
    )
    return F.array_compact(F.array(*out))


def _transition_findings() -> Column:
    f = whole_stage(F.col("stage_from"))
    t = whole_stage(F.col("stage_to"))
    row = F.col("row_no")
    direction = F.col("event_direction")
    action = F.col("action_type")

    def consistent(kind: str) -> Column:
        return {
            "escalation": t > f,
            "de_escalation": (t >= 1) & (t < f),
            "activation": (f == 0) & (t >= 1),
            "full_revocation": t == 0,
        }[kind]

    dir_ok = (
        F.when(direction == "escalation", consistent("escalation"))
        .when(direction == "de_escalation", consistent("de_escalation"))
        .when(direction == "activation", consistent("activation"))
        .when(direction == "full_revocation", consistent("full_revocation"))
        .otherwise(F.lit(True))
    )
    act_ok = (
        F.when(action == "escalate", consistent("escalation"))
        .when(action == "de_escalate", consistent("de_escalation"))
        .when(action == "invoke", consistent("activation"))
        .when(action == "revoke", consistent("full_revocation"))
        .otherwise(F.lit(True))
    )
    change = F.format_string("%d -> %d", f, t)
    out = [
        F.when(f == t, _finding("FLAG", "no_state_change", row, F.concat(F.lit("stage unchanged: "), change))),
        F.when(t - f >= 2, _finding("FLAG", "multi_stage_escalation", row, F.concat(F.lit("jump "), change))),
        F.when(
            (f - t >= 2) & (t != 0),
            _finding("FLAG", "multi_stage_de_escalation", row, F.concat(F.lit("drop "), change)),
        ),
        F.when(
            ~dir_ok,
            _finding(
                "FLAG", "direction_stage_mismatch", row, F.format_string("direction %s with %s", direction, change)
            ),
        ),
        F.when(
            ~act_ok,
            _finding("FLAG", "action_stage_mismatch", row, F.format_string("action %s with %s", action, change)),
        ),
    ]
    valid = f.isNotNull() & t.isNotNull()
    return F.when(valid, F.array_compact(F.array(*out))).otherwise(F.array())


def _explode_findings(t: DataFrame, arr: Column) -> DataFrame:
    return t.select(F.explode(arr).alias("f")).select("f.*")


def contract_field_rules(orders: DataFrame) -> DataFrame:
    """Row-level findings: required fields, dates, vocabularies, stages, verification, source."""
    if _structure_findings(orders) is not None:
        return _empty(orders.sparkSession)
    t = _trimmed(orders)
    return _explode_findings(t, _row_findings(t))


def contract_transitions(orders: DataFrame) -> DataFrame:
    """FLAG findings on stage changes whose two stages are valid."""
    if _structure_findings(orders) is not None:
        return _empty(orders.sparkSession)
    t = _trimmed(orders)
    return _explode_findings(t, _transition_findings())


def event_contract_check(orders: DataFrame) -> DataFrame:
    """All findings of the calendar.  A wrong header or an empty file is the only finding."""
    header = _structure_findings(orders)
    if header is not None:
        return header
    t = _trimmed(orders)
    rows = _explode_findings(t, F.concat(_row_findings(t), _transition_findings()))
    return contract_file_rules(orders).unionByName(rows)


def contract_readiness(findings: DataFrame, orders: DataFrame) -> DataFrame:
    """Findings per severity and the verified rows free of row-level errors."""
    sev = F.col("severity")
    counts = findings.agg(
        F.count_if(sev == "ERROR").alias("n_error"),
        F.count_if(sev == "NOT_READY").alias("n_not_ready"),
        F.count_if(sev == "FLAG").alias("n_flag"),
        F.coalesce(F.bool_or((sev == "ERROR") & F.col("row").isNull()), F.lit(False)).alias("file_error"),
    )
    if "verified" in orders.columns:
        erred = findings.filter((sev == "ERROR") & F.col("row").isNotNull()).select(F.col("row").alias("row_no"))
        ready_rows = (
            orders.filter(strip_ws("verified") == "Yes")
            .select(F.col("row_no").cast("int").alias("row_no"))
            .dropDuplicates()
        )
        n_ready = ready_rows.join(erred, on="row_no", how="left_anti").select(F.count(F.lit(1))).scalar()
    else:
        n_ready = F.lit(0).cast("long")
    return counts.select(
        "n_error",
        "n_not_ready",
        "n_flag",
        n_ready.alias("n_ready"),
        "file_error",
        (F.col("n_error") == 0).alias("passed"),
    )
