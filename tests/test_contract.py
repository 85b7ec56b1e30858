"""Findings of the stage-calendar contract, one case for each code.

All orders here are invented for the tests.
"""

import datetime as dt

import pytest

from stagelens.plans import contract
from stagelens.sources.calendar import CALENDAR_COLUMNS

KINDS = {1: ("escalate", "escalation"), -1: ("de_escalate", "de_escalation")}


def order(number, before, after, **other):
    """A sound order that moves the stage from ``before`` to ``after``, three days after the one before it."""
    day = (dt.date(2023, 11, 6) + dt.timedelta(days=3 * number)).isoformat()
    action, direction = KINDS[1 if after > before else -1]
    if before == 0:
        action, direction = "invoke", "activation"
    elif after == 0:
        action, direction = "revoke", "full_revocation"
    sound = {
        "event_id": f"N-{number}",
        "order_date": day,
        "effective_date": day,
        "season": "2023-24",
        "action_type": action,
        "stage_from": str(before),
        "stage_to": str(after),
        "event_direction": direction,
        "immediate_effect": "No",
        "official_order_title": f"Notice {number}",
        "official_source": f"http://notices.invalid/{number}",
        "notes": "invented",
        "verified": "Yes",
    }
    return sound | other


def found(spark, orders, check=contract.event_contract_check):
    rows = [(*[o[c] for c in CALENDAR_COLUMNS], n) for n, o in enumerate(orders, 11)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CALENDAR_COLUMNS) + ", row_no int")
    return sorted((f["code"], f["severity"], f["row"]) for f in check(table).collect())


def test_a_sound_season_has_no_finding(spark):
    path = [0, 1, 2, 3, 2, 1, 0]
    assert found(spark, [order(n, a, b) for n, (a, b) in enumerate(zip(path, path[1:]))]) == []


FIELD_CASES = {
    "missing_required": ("ERROR", [("official_order_title", "  "), ("event_id", "")]),
    "missing_effective_date": ("ERROR", [("effective_date", "")]),
    "bad_order_date": ("ERROR", [("order_date", "2023-02-30"), ("order_date", "6 November")]),
    "bad_effective_date": ("ERROR", [("effective_date", "2023/11/06")]),
    "bad_season": ("ERROR", [("season", "2023-2024")]),
    "bad_action_type": ("ERROR", [("action_type", "Invoke")]),
    "bad_event_direction": ("ERROR", [("event_direction", "up")]),
    "bad_immediate_effect": ("ERROR", [("immediate_effect", "NO")]),
    "bad_verified": ("ERROR", [("verified", "true")]),
    "bad_stage_from": ("ERROR", [("stage_from", "1.5"), ("stage_from", "-1")]),
    "bad_stage_to": ("ERROR", [("stage_to", "IV"), ("stage_to", "")]),
    "not_verified": ("NOT_READY", [("verified", "No"), ("verified", " ")]),
    "source_not_url": ("FLAG", [("official_source", "ftp://notices.invalid/1")]),
}


@pytest.mark.parametrize("code", FIELD_CASES)
def test_each_field_rule(spark, code):
    severity, changes = FIELD_CASES[code]
    orders = [order(n, 1, 2, **dict([change])) for n, change in enumerate(changes)]
    rows = [row for c, s, row in found(spark, orders, contract.contract_field_rules) if (c, s) == (code, severity)]
    assert rows == [11 + n for n in range(len(changes))]


def test_stages_and_dates_may_be_written_loosely(spark):
    assert found(spark, [order(0, 1, 2, stage_to=" 2.0 ", effective_date="2023-11-6")], contract.contract_field_rules) == []


# (from, to, action, direction): codes beside a sound order
CHANGES = {
    (2, 2, "other", "other"): ["no_state_change"],
    (1, 4, "escalate", "escalation"): ["multi_stage_escalation"],
    (4, 1, "de_escalate", "de_escalation"): ["multi_stage_de_escalation"],
    (3, 0, "revoke", "full_revocation"): [],
    (2, 3, "escalate", "de_escalation"): ["direction_stage_mismatch"],
    (2, 1, "invoke", "de_escalation"): ["action_stage_mismatch"],
    (1, 0, "de_escalate", "other"): ["action_stage_mismatch"],
    (1, 7, "revoke", "activation"): [],
}


def test_each_stage_change(spark):
    orders = [order(n, 1, 2, stage_from=str(a), stage_to=str(b), action_type=c, event_direction=d) for n, (a, b, c, d) in enumerate(CHANGES)]
    expected = sorted((code, "FLAG", 11 + n) for n, codes in enumerate(CHANGES.values()) for code in codes)
    assert found(spark, orders, contract.contract_transitions) == expected


def test_file_rules(spark):
    first, second, third = order(0, 0, 1), order(1, 1, 2), order(2, 2, 3)
    reused = found(spark, [first, second | {"event_id": " N-0"}, third], contract.contract_file_rules)
    assert reused == [("duplicate_event_id", "ERROR", None)]
    assert found(spark, [second, first, third], contract.contract_file_rules) == [("not_chronological", "ERROR", None)]
    assert found(spark, [second, first, third | {"effective_date": "?"}], contract.contract_file_rules) == []
    same_day = second | {"effective_date": first["effective_date"]}
    assert found(spark, [first, same_day], contract.contract_file_rules) == []


def test_a_wrong_header_or_an_empty_file_stops_other_checks(spark):
    columns = [*CALENDAR_COLUMNS[::-1], "row_no"]
    swapped = spark.createDataFrame([("",) * len(CALENDAR_COLUMNS) + (1,)], ", ".join(f"{c} {'int' if c == 'row_no' else 'string'}" for c in columns))
    assert [f["code"] for f in contract.event_contract_check(swapped).collect()] == ["columns_mismatch"]
    assert found(spark, [order(0, 0, 1)], lambda t: contract.event_contract_check(t.limit(0))) == [("empty_file", "NOT_READY", None)]


def test_readiness(spark):
    orders = [order(0, 0, 1), order(1, 1, 2, verified="No"), order(2, 2, 3, season="?"), order(3, 3, 4)]

    def check(table):
        (row,) = contract.contract_readiness(contract.event_contract_check(table), table).collect()
        assert (row["n_error"], row["n_not_ready"], row["n_ready"], row["file_error"], row["passed"]) == (1, 1, 2, False, False)
        return table.limit(0)

    assert found(spark, orders, check) == []
