"""Approximate aggregates against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cardsentry.operators import messages as M
from cardsentry.operators import sketches as K
from cardsentry.sources import tables as S


def test_heavy_hitters_exact_on_skewed_rows(spark):
    rows = [("hot",)] * 400 + [(f"c{i % 90}",) for i in range(600)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "card_id string").repartition(7)
    got = {r.card_id: r.est_count for r in K.heavy_hitters(df, "card_id", 0.01).collect()}
    counts = {"hot": 400}
    for i in range(600):
        counts[f"c{i % 90}"] = counts.get(f"c{i % 90}", 0) + 1
    want = {k: float(v) for k, v in counts.items() if v >= 0.01 * 1000}
    assert got == want


def test_distinct_and_quantiles_per_day(spark, small_dir):
    t = M.typed_transactions(S.card_messages(spark, small_dir)).where(
        F.col("card_id").isNotNull() & F.col("transaction_dt").isNotNull() & F.col("amount").isNotNull()
    ).select("card_id", "amount", F.to_date("transaction_dt").alias("day"))
    est = {r.day: r.estimate for r in K.distinct_per_day(t, "card_id", "day").collect()}
    exact = {r.day: r.n for r in t.groupBy("day").agg(F.count_distinct("card_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert est[d] == n if n < 100 else abs(est[d] - n) <= 0.1 * n
    q = {r.day: r for r in K.quantiles_per_day(t, "amount", "day", [0.5, 0.95, 0.99]).collect()}
    pdf = t.toPandas()
    for d, g in pdf.groupby("day"):
        vals = sorted(g.amount)
        n = len(vals)
        for p, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = getattr(q[d], name)
            target = math.ceil(p * n)
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol
