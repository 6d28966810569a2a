"""Reports and routing over verdicts that are made up here, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from cardsentry.plans import profiles, reports, scoring

A, B, C = "5000000000000001", "5000000000000002", "5000000000000003"
DAY1, DAY2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def at(day: dt.date, hour: int) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour)


VERDICTS = [
    # txn, card, member, amount, postcode, terminal, time, status, over limit, low score, too fast, last postcode, km, hours, speed
    (1, A, 1, 100, 10001, 71, at(DAY1, 10), "GENUINE", False, False, False, None, None, None, -1.0),
    (2, A, 1, 500, 10001, 72, at(DAY1, 11), "FRAUD", True, False, False, 10001, 0.0, 1.0, 0.0),
    (3, A, 1, 50, 90001, 71, at(DAY2, 0), "FRAUD", False, False, True, 10001, 39000.0, 10.0, 3900.0),
    (4, B, 1, 70, 10002, 71, at(DAY2, 1), "GENUINE", False, False, False, 10001, 20.0, 2.0, 10.0),
    (5, B, 2, None, 10002, 72, at(DAY2, 2), "error", False, False, False, 10002, 5.0, 1.0, 5.0),
    (6, None, None, 10, None, 72, None, "error", False, False, False, None, None, None, None),
    (7, C, 2, 5, 10002, 71, at(DAY2, 3), "FRAUD", True, True, False, None, None, None, -1.0),
]
SCHEMA = ("txn_id long, card_id string, member_id long, amount long, postcode int, pos_id long, transaction_dt timestamp, status string, "
          "over_ucl boolean, low_score boolean, too_fast boolean, last_postcode int, distance_km double, time_diff_hours_abs double, "
          "speed double")


@pytest.fixture()
def verdicts(spark, monkeypatch):
    rows = spark.createDataFrame(VERDICTS, SCHEMA)
    for module, name in ((reports, "sequential"), (scoring, "sequential"), (scoring, "arrival"), (profiles, "sequential")):
        monkeypatch.setattr(module, name, lambda *_: rows)
    return rows


@pytest.mark.parametrize("query, want", [
    (reports.fraud_daily_summary, {(DAY1, 2, 1, 1, 0, 1 / 2), (DAY2, 4, 2, 1, 1, 2 / 3), (None, 1, 0, 0, 1, None)}),
    (reports.card_risk_summary, {(A, 3, 2, 0, 100, 3900.0, "FRAUD"), (B, 2, 0, 1, 70, 10.0, "error"), (C, 1, 1, 0, 0, -1.0, "FRAUD")}),
    (reports.member_risk_summary, {(1, 2, 4, 2, 1 / 2), (2, 2, 2, 1, 1 / 2)}),
    (reports.pos_fraud_rate, {(71, 4, 3, 2, 1 / 2), (72, 3, 2, 1, 1 / 3)}),
    (reports.postcode_fraud_rate, {(10001, 2, 1, 1, 1 / 2), (90001, 1, 1, 1, 1.0), (10002, 3, 2, 1, 1 / 3)}),
    (reports.top_fraud_cards, {(1, A, 2, 3), (2, C, 1, 1)}),
    (scoring.rule_hit_overlap, {(False, False, False, 2), (True, False, False, 1), (False, False, True, 1), (True, True, False, 1)}),
    (scoring.impossible_travel_pairs, {(3, A, 10001, 90001, 39000.0, 10.0, 3900.0, "FRAUD")}),
    (scoring.route_by_status, {(i, s, s != "error", s == "GENUINE") for i, s in ((v[0], v[7]) for v in VERDICTS)}),
], ids=lambda v: getattr(v, "__name__", ""))
def test_report(spark, verdicts, query, want):
    got = [tuple(r) for r in query(spark, "unused").collect()]
    assert len(got) == len(want) and set(got) == want


def test_verdicts_that_feedback_changes(spark, verdicts, monkeypatch):
    alone = spark.createDataFrame([(*v[:7], "GENUINE" if v[0] == 3 else v[7], *v[8:]) for v in VERDICTS], SCHEMA)
    monkeypatch.setattr(scoring, "snapshot", lambda *_: alone)
    assert [tuple(r) for r in scoring.snapshot_sequential_diff(spark, "unused").collect()] == [(3, A, "GENUINE", "FRAUD")]


def test_ledger_holds_history_and_decided_verdicts(spark, verdicts, monkeypatch):
    old = spark.createDataFrame([(0, A, 1, 20, 10001, 71, at(DAY1, 1), "GENUINE")],
                                "row_id long, card_id string, member_id long, amount long, postcode int, pos_id long, "
                                "transaction_dt timestamp, status string")
    monkeypatch.setattr(scoring, "history", lambda *_: old)
    rows = scoring.ledger_union(spark, "unused").collect()
    assert sorted((r.source, r.card_id, r.amount, r.status) for r in rows) == sorted(
        [("history", A, 20, "GENUINE")] + [("stream", v[1], v[3], v[7]) for v in VERDICTS if v[7] != "error"])
    assert len({r.row_key for r in rows}) == 6 and next(r.row_key for r in rows if r.source == "history") == "0"
