"""Live screening on shared tables equals a plain loop over loads and records in time order."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from brute_force import fold
from builders import T0, gazetteer, lookup, messages, payload, profile_row
from cardsentry.operators import messages as M
from cardsentry.operators import profiles as P
from cardsentry.operators import scoring as SC
from cardsentry.plans import inputs
from cardsentry.sources import tables as S
from cardsentry.streaming import screening as X


def plain_verdicts(spark, data_dir):
    """(status, loaded_at) per record: cards' loads and records in one order, a load replacing the profile."""
    loads = P.parse_profiles(S.lookup_rows(spark, data_dir)).where("card_id is not null").collect()
    places = inputs.coordinates(spark, data_dir).withColumnRenamed("postcode", "at")
    txns = M.typed_transactions(S.card_messages(spark, data_dir), ("kafka_ts",))
    txns = txns.join(places, F.col("postcode") == F.col("at"), "left").toPandas()
    where = {r["at"]: (r.lat, r.lon) for r in places.collect()}
    by_card: dict[str, list] = {}
    for r in sorted(loads, key=lambda r: (r.loaded_at, r.line_no, r.load_file)):
        by_card.setdefault(r.card_id, []).append(r)
    held = []
    for r in txns.itertuples():
        known = [p for p in by_card.get(r.card_id, []) if p.loaded_at <= r.kafka_ts]
        held.append(known[-1] if known else None)
    txns["matched"] = [p is not None for p in held]
    for name, default in (("score", 0.0), ("ucl", 0.0), ("last_transaction_dt", None), ("malformed", False)):
        txns[name] = [p[name] if p else default for p in held]
    txns["last_lat"], txns["last_lon"] = zip(*[where.get(p and p.last_postcode, (None, None)) for p in held])
    loaded = dict(zip(txns.txn_id, [p and p.loaded_at for p in held]))
    txns["card_id"] = [f"{c}/{p and (p.loaded_at, p.line_no, p.load_file)}" for c, p in zip(txns.card_id, held)]
    return {i: (status, loaded[i]) for i, status in fold(txns, ["kafka_ts", "txn_id"]).items()}


@pytest.mark.parametrize("batches", [1, 3])
def test_screening_equals_a_plain_loop(spark, tiny_dir, scratch, batches):
    tables = X.SharedTables(f"{scratch}/shared")
    files = S.lookup_rows(spark, tiny_dir)
    # Files in any order: the oldest one comes last.
    for r in files.select("load_file", "loaded_at").distinct().orderBy(F.desc("loaded_at")).collect():
        X.append_profile_files(files.where(F.col("load_file") == r.load_file), tables)
    X.append_profile_files(files, tables)  # loading again changes nothing
    process = X.screen_batch_fn(tables, inputs.coordinates(spark, tiny_dir))
    records = S.card_messages(spark, tiny_dir)
    share = records.withColumn("share", F.percent_rank().over(Window.orderBy("kafka_ts", "msg_id"))).checkpoint()
    for i in range(batches):
        part = share.where((F.col("share") >= i / batches) & ((F.col("share") < (i + 1) / batches) | F.lit(i + 1 == batches)))
        process(part.drop("share"), i)
        if i == 1:
            process(part.drop("share"), i)  # a replay
    got = {r.txn_id: (r.status, r.profile_loaded_at) for r in spark.read.parquet(tables.verdicts).collect()}
    assert got == plain_verdicts(spark, tiny_dir)
    ledger, versions = spark.read.parquet(tables.ledger), X.profile_versions(spark, tables)
    assert ledger.count() == sum(s != "error" for s, _ in got.values())
    assert versions.where("txn_id is not null").count() == sum(s == "GENUINE" for s, _ in got.values())
    assert versions.where("txn_id is null").count() == files.where("card_id is not null").count()
    current = {r.card_id: r.ucl for r in X.current_profiles(versions).collect()}
    assert current == {r.card_id: r.ucl for r in P.latest_profiles(P.parse_profiles(files)).collect()}


def test_refreshed_limit_counts_from_the_next_record_on(spark, scratch):
    # Made-up records of one card: five of 100, then 900 before and after the refresh.
    tables, card = X.SharedTables(f"{scratch}/refresh"), "5000000000000001"
    X.append_profile_files(lookup(spark, [profile_row(card)]), tables)
    records = messages(spark, [payload(card, a, 10001, T0 + dt.timedelta(minutes=i)) for i, a in enumerate([100, 100, 100, 100, 100, 900])])
    process = X.screen_batch_fn(tables, SC.gazetteer_coordinates(gazetteer(spark)))
    process(records.where("msg_id < 5"), 0)
    old = spark.createDataFrame([(1, card, 7, 200, 10001, 1, T0 - dt.timedelta(days=1), "GENUINE")],
                                "row_id long, card_id string, member_id long, amount long, postcode int, pos_id long, transaction_dt timestamp, status string")
    X.put_history(old, tables)
    scores = spark.createDataFrame([(1, 600)], "member_id long, score int")
    built = X.refresh_from_ledger(spark, tables, scores, "refresh", T0 + dt.timedelta(seconds=4, milliseconds=500)).first()
    amounts = [200, 100, 100, 100, 100, 100]
    assert (built.n_amounts, built.n_live, built.score, built.member_id) == (6, 5, 600.0, 1)
    assert built.ucl == pytest.approx(statistics.fmean(amounts) + 3 * statistics.pstdev(amounts))
    process(records.where("msg_id = 5"), 1)
    got = {r.txn_id: r.status for r in spark.read.parquet(tables.verdicts).collect()}
    assert got == dict.fromkeys(range(5), "GENUINE") | {5: "FRAUD"}
