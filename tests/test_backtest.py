"""The rule backtest equals a plain loop over each card's history."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from brute_force import _km
from cardsentry.operators.backtest import judge_history, rule_hits
from cardsentry.plans import inputs
from cardsentry.sources import tables as S


def plain_flags(rows, scores, places):
    """(over_ucl, low_score, too_fast) by row_id, for rows after their card's first genuine one."""
    out, past = {}, {}
    for r in sorted(rows, key=lambda r: (r.card_id, r.transaction_dt, r.row_id)):
        seen = past.setdefault(r.card_id, [])
        if seen:
            newest = [g.amount for g in seen[-10:]]
            limit = statistics.fmean(newest) + 3 * statistics.pstdev(newest)
            score, last = scores.get(r.member_id), seen[-1]
            hours = abs((r.transaction_dt - last.transaction_dt).total_seconds()) / 3600
            km = _km(*places.get(last.postcode, (None, None)), *places.get(r.postcode, (None, None)))
            out[r.row_id] = (r.amount > limit, score is not None and score < 200, bool(hours and km is not None and km / hours > 900))
        if r.status == "GENUINE":
            seen.append(r)
    return out


@pytest.mark.parametrize("parts", [1, 7, 90])
def test_backtest_equals_a_plain_loop(spark, tiny_dir, parts):
    history = inputs.history(spark, tiny_dir)
    busy = history.where("row_id % 3 = 0").withColumn("card_id", F.lit("7"))  # one card with a third of all rows
    history = history.where("row_id % 3 > 0").unionByName(busy).checkpoint()
    scores, coords = S.member_scores(spark, tiny_dir), inputs.coordinates(spark, tiny_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        judged = judge_history(history, scores, coords).checkpoint()
        got = {r.row_id: (r.over_ucl, r.low_score, r.too_fast) for r in judged.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    rows = [r for r in history.collect() if r.status in ("GENUINE", "FRAUD") and None not in (r.card_id, r.amount, r.transaction_dt)]
    want = plain_flags(rows, {r.member_id: r.score for r in scores.collect()}, {r.postcode: (r.lat, r.lon) for r in coords.collect()})
    assert got == want and len(want) > 300

    labels = {r.row_id: r.status for r in rows}
    for r in rule_hits(judged).collect():
        flagged = [i for i, f in want.items() if (any(f) if r["rule"] == "any" else f[("over_ucl", "low_score", "too_fast").index(r["rule"])])]
        hits = sum(labels[i] == "FRAUD" for i in flagged)
        assert (r.fraud_hits, r.genuine_hits, r.n_fraud + r.n_genuine) == (hits, len(flagged) - hits, len(want))
        assert r.precision == (hits / len(flagged) if flagged else None)


def test_backtest_without_history(spark, tiny_dir):
    history = inputs.history(spark, tiny_dir).limit(0)
    got = rule_hits(judge_history(history, S.member_scores(spark, tiny_dir), inputs.coordinates(spark, tiny_dir))).collect()
    assert [(r["rule"], r.n_fraud, r.recall) for r in got] == [(r, 0, None) for r in ("over_ucl", "low_score", "too_fast", "any")]
