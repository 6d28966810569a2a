"""Payload parsing and typing, retries and the offset audit."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from builders import T0, messages, payload
from cardsentry.operators import messages as M


def test_parse_variants(spark):
    # All payloads are made up for the test.
    good = payload("4000000000000001", "12", "10001", T0)
    once = json.dumps(good.decode()).encode()
    twice = json.dumps(once.decode()).encode()
    values = [
        good,
        once,
        twice,
        b"INFO gateway payload=" + good + b" ok",
        json.dumps(json.loads(good), indent=2).encode(),
        good[:-5],
        good + good,
        b'{"card_id": 4000000000000002, "amount": 1.2345E+04, "member_id": null}',
        None,
        b"\xff\xfe\xfd",
        b"{'card_id': '4000000000000003'}",
        b'{"Card_id": "4000000000000004", "amount": NaN}',
    ]
    rows = {r.txn_id: r for r in M.with_parsed_fields(messages(spark, values)).collect()}
    assert [rows[i].parsed for i in range(len(values))] == [True, True, False, True, False, False, True, True,
                                                            False, False, False, False]
    assert rows[7].card_id == "4000000000000002" and rows[7].member_id is None
    typed = {r.txn_id: r for r in M.typed_transactions(messages(spark, values)).collect()}
    assert typed[7].amount == 12345
    assert typed[0].transaction_dt == T0 and typed[0].amount == 12 and typed[0].postcode == 10001


def test_typed_fields(spark):
    values = [payload("4000000000000001.0", "1000.99", "00501", "01-02-2024 10:00:00", member="300.0",
                      pos="12O0")]
    r = M.typed_transactions(messages(spark, values)).first()
    assert (r.card_id, r.amount, r.postcode, r.member_id, r.pos_id) == ("4000000000000001", 1000, 501, 300, None)
    assert r.transaction_dt == dt.datetime(2024, 2, 1, 10)


def test_quarantine_reasons(spark):
    values = [b"junk", payload("4", None, "1", T0), payload("4", "1", "1", "2024-01-01"),
              payload(None, "5", "1", T0)]
    got = {r.txn_id: r.reason for r in M.quarantine_reasons(messages(spark, values)).collect()}
    assert got == {0: "unreadable", 1: "no_amount", 2: "no_time"}


def test_retries_collapse_to_earliest(spark):
    v = payload("4000000000000001", "12", "10001", T0)
    rows = [(5, "t", 0, 5, T0 + dt.timedelta(seconds=9), "k", v), (3, "t", 0, 3, T0 + dt.timedelta(seconds=1), "k", v),
            (4, "t", 1, 0, T0 + dt.timedelta(seconds=5), None, v), (6, "t", 1, 1, T0, None, v),
            (7, "t", 1, 2, T0, None, None)]
    df = spark.createDataFrame(rows, "msg_id long, topic string, kafka_partition int, kafka_offset long, "
                                     "kafka_ts timestamp, msg_key string, value binary")
    got = sorted((r.msg_id, r.msg_key, r.copies) for r in M.collapse_retries(df).collect())
    assert got == [(3, "k", 2), (6, None, 2)]


def test_offset_audit_matches_brute_force(spark, small_dir):
    from cardsentry.sources import tables as S

    raw = S.card_messages(spark, small_dir)
    audit = {r.kafka_partition: r for r in M.partition_offset_audit(raw).collect()}
    pdf = raw.select("kafka_partition", "kafka_offset", F.col("value").isNull().alias("tomb")).toPandas()
    for p, g in pdf.groupby("kafka_partition"):
        a = audit[p]
        assert a.records == len(g) and a.min_offset == g.kafka_offset.min() and a.max_offset == g.kafka_offset.max()
        assert a.gaps == a.max_offset - a.min_offset + 1 - len(g) and a.tombstones == int(g.tomb.sum())
