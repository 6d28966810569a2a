"""Profile versions, the current profile, control limits and rebuilds."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from builders import lookup, profile_row
from cardsentry.operators import history as H
from cardsentry.operators import profiles as P

JAN8 = dt.datetime(2024, 1, 8, 2)


def test_versions_latest_and_as_of(spark):
    rows = [
        profile_row("4000000000000001.0", score="500.0", line=2),
        profile_row("4000000000000001.0", score="nan", line=3),
        profile_row("4000000000000002.0", ucl="abc", line=4),
        profile_row(None, line=5),
        profile_row("4000000000000001", score="610", line=2, load="look_up_table_20240108.csv", loaded_at=JAN8,
                    when="2024-01-05 10:00:00"),
    ]
    versions = P.parse_profiles(lookup(spark, rows))
    assert sorted(r.version for r in versions.collect()) == [1, 2, 3, 4, 5]
    latest = {r.card_id: r for r in P.latest_profiles(versions).collect()}
    assert latest["4000000000000001"].score == 610.0
    assert latest["4000000000000001"].last_transaction_dt == dt.datetime(2024, 1, 5, 10)
    assert latest["4000000000000002"].malformed is True and latest["4000000000000002"].ucl is None
    before = {r.card_id: r for r in P.profiles_as_of(versions, dt.datetime(2024, 1, 1)).collect()}
    assert before["4000000000000001"].score is None
    kept = P.newest_versions(versions, 1).collect()
    assert sorted((r.card_id, r.rank) for r in kept) == [("4000000000000001", 1), ("4000000000000002", 1)]


def test_control_limits_match_numpy(spark, small_dir):
    from cardsentry.sources import tables as S

    hist = H.load_history(S.history_lines(spark, small_dir))
    got = {r.card_id: r for r in P.control_limits(hist).collect()}
    pdf = hist.where((F.col("status") == "GENUINE") & F.col("card_id").isNotNull() & F.col("amount").isNotNull()
                     & F.col("transaction_dt").isNotNull()).toPandas()
    for card, g in pdf.groupby("card_id"):
        top = g.sort_values(["transaction_dt", "row_id"], ascending=False).head(10).amount.astype(float)
        want = top.mean() + 3 * np.std(top.to_numpy())
        assert got[card].n_amounts == len(top)
        assert abs(got[card].ucl - want) < 1e-6 * max(1.0, abs(want))
    assert len(got) == pdf.card_id.nunique()


def test_refresh_keeps_newer_stream_state(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    cur = spark.createDataFrame(
        [("a", 10.0, 300.0, 1, t2, True), ("b", 20.0, 400.0, 2, t1, False), ("c", 30.0, 500.0, 3, None, True)],
        "card_id string, ucl double, score double, last_postcode int, last_transaction_dt timestamp, malformed boolean")
    built = spark.createDataFrame(
        [("a", 11.0, 301.0, 9, t1), ("b", 21.0, 401.0, 8, t2), ("d", 41.0, 501.0, 7, t1)],
        "card_id string, ucl double, score double, last_postcode int, last_transaction_dt timestamp")
    got = {r.card_id: r for r in P.refresh_profiles(cur, built).collect()}
    assert (got["a"].ucl, got["a"].last_postcode, got["a"].malformed) == (11.0, 1, False)
    assert (got["b"].last_postcode, got["b"].last_transaction_dt) == (8, t2)
    assert (got["c"].ucl, got["c"].malformed) == (30.0, True)
    assert got["d"].last_postcode == 7
