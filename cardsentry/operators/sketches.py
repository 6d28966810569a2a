"""Approximate aggregates that stay cheap over the full stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Theta sketches keep up to 2**DISTINCT_LOG hashes: exact below that, and within about 1% beyond.
DISTINCT_LOG = 14
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Keys that the frequent-items sketch follows; counts are off by at most a few rows in this many.
TRACKED = 10_000


def distinct_per_day(rows: DataFrame, key: str, day: str) -> DataFrame:
    """Estimated distinct keys per day, in one pass."""
    sketch = F.theta_sketch_agg(key, DISTINCT_LOG)
    return rows.groupBy(day).agg(F.theta_sketch_estimate(sketch).cast("double").alias("estimate"))


def quantiles_per_day(rows: DataFrame, value: str, day: str, qs: list[float]) -> DataFrame:
    """Per day: the exact count and approximate quantiles that are values of the data."""
    g = rows.groupBy(day).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, qs, QUANTILE_ACCURACY).alias("_q")
    )
    return g.select(day, "n", *[F.col("_q")[i].alias(f"p{round(q * 100)}") for i, q in enumerate(qs)])


def heavy_hitters(rows: DataFrame, key: str, share: float) -> DataFrame:
    """Keys carrying at least ``share`` of all non-null rows, with their estimated counts, in one pass."""
    top = rows.where(F.col(key).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k({key}, {int(1 / share) + 1}, {TRACKED})").alias("top"))
    return top.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= share * F.col("n")).select(
        F.col("t.item").alias(key), F.col("t.count").cast("double").alias("est_count"))
