"""Sequential scoring equals a plain per-card fold, however the rows are chunked."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import scoring as SC
from cardsentry.sources import tables as S
from brute_force import fold

COLS = ["txn_id", "card_id", "matched", "amount", "ucl", "score", "malformed", "transaction_dt", "lat", "lon",
        "last_transaction_dt", "last_lat", "last_lon", "kafka_ts"]


@pytest.fixture(scope="module")
def enriched(spark, small_dir):
    e = SC.enriched_messages(S.card_messages(spark, small_dir), S.lookup_rows(spark, small_dir),
                             S.gazetteer_rows(spark, small_dir), keep=("kafka_ts", "kafka_partition", "kafka_offset"))
    return e.checkpoint(eager=True)


@pytest.fixture(scope="module")
def expected(enriched):
    pdf = enriched.select(*COLS).toPandas()
    pdf["_late"] = pdf.transaction_dt.isna()
    return {
        "event": fold(pdf, ["_late", "transaction_dt", "txn_id"]),
        "arrival": fold(pdf, ["kafka_ts", "txn_id"]),
    }


@pytest.mark.parametrize("chunks", [1, 8, 61, 400])
def test_event_order_matches_brute_force(enriched, expected, chunks):
    got = {r.txn_id: r.status for r in SC.score_sequential(enriched, num_chunks=chunks).select("txn_id", "status")
           .collect()}
    assert got == expected["event"]


@pytest.mark.parametrize("chunks", [1, 7])
def test_whole_cards_match_brute_force(enriched, expected, chunks):
    scored = SC.score_sequential(enriched, num_chunks=chunks, whole_cards=True)
    assert {r.txn_id: r.status for r in scored.select("txn_id", "status").collect()} == expected["event"]


def test_arrival_order_matches_brute_force(enriched, expected):
    got = {r.txn_id: r.status for r in SC.score_arrival_order(enriched, num_chunks=23).select("txn_id", "status")
           .collect()}
    assert got == expected["arrival"]


def test_snapshot_is_order_free(enriched):
    a = SC.score_snapshot(enriched).select("txn_id", "status")
    b = SC.score_snapshot(enriched.repartition(5, "txn_id")).select("txn_id", "status")
    assert a.exceptAll(b).count() == 0 and a.count() == enriched.count()


def test_fraud_never_moves_state(enriched):
    s = SC.score_sequential(enriched, num_chunks=13)
    moved = s.where((F.col("status") != "GENUINE") & F.col("last_transaction_dt").isNotNull())
    # Each row's state is a genuine row or the profile: no FRAUD row is ever a state.
    genuine_times = s.where(F.col("status") == "GENUINE").select("card_id", F.col("transaction_dt").alias("t"))
    profile_times = enriched.select("card_id", F.col("last_transaction_dt").alias("t"))
    states = s.select("card_id", F.col("last_transaction_dt").alias("t")).where(F.col("t").isNotNull())
    assert states.join(genuine_times.unionByName(profile_times).distinct(), ["card_id", "t"], "left_anti").count() == 0
    assert moved.count() >= 0


def test_snapshot_matches_brute_force(enriched):
    from brute_force import snapshot

    pdf = enriched.select(*COLS).toPandas()
    want = snapshot(pdf)
    got = {r.txn_id: (r.status, r.speed) for r in SC.score_snapshot(enriched).select("txn_id", "status", "speed")
           .collect()}
    assert got.keys() == want.keys()
    for k, (status, speed) in want.items():
        assert got[k][0] == status
        assert (speed is None and got[k][1] is None) or abs(got[k][1] - speed) <= 1e-6 * max(1.0, abs(speed))
