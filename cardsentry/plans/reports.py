"""Reports over the sequential verdicts and the typed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.config import ERROR, FRAUD, GENUINE
from cardsentry.plans.inputs import sequential, session, typed



def _is_fraud():
    return F.col("status") == FRAUD


def fraud_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily FRAUD, GENUINE and error counts with the daily fraud rate."""
    session(spark)
    s = sequential(spark, data_dir).withColumn("day", F.to_date("transaction_dt"))
    g = s.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_total"), F.count_if(_is_fraud()).alias("n_fraud"),
        F.count_if(F.col("status") == GENUINE).alias("n_genuine"),
        F.count_if(F.col("status") == ERROR).alias("n_error"),
    )
    decided = F.col("n_fraud") + F.col("n_genuine")
    return g.withColumn("fraud_rate", F.when(decided > 0, F.col("n_fraud") / decided))


def card_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: transactions, frauds, errors, genuine spend, fastest travel and latest verdict."""
    session(spark)
    s = sequential(spark, data_dir).where(F.col("card_id").isNotNull())
    last = F.max(F.when(F.col("transaction_dt").isNotNull(), F.struct("transaction_dt", "txn_id", "status")))
    g = s.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n_txn"), F.count_if(_is_fraud()).alias("n_fraud"),
        F.count_if(F.col("status") == ERROR).alias("n_error"),
        F.coalesce(F.sum(F.when(F.col("status") == GENUINE, F.col("amount"))), F.lit(0)).cast("long")
        .alias("genuine_amount"),
        F.max("speed").alias("max_speed"),
        last.alias("_last"),
    )
    return g.withColumn("last_status", F.col("_last.status")).drop("_last")


def _rate_by(s: DataFrame, key: str, cards_name: str = "n_cards") -> DataFrame:
    g = s.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_txn"), F.count_distinct("card_id").alias(cards_name),
        F.count_if(_is_fraud()).alias("n_fraud"),
    )
    return g.withColumn("fraud_rate", F.col("n_fraud") / F.col("n_txn"))


def member_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card holder: cards used, transactions, frauds and fraud rate."""
    session(spark)
    return _rate_by(sequential(spark, data_dir), "member_id").select(
        "member_id", "n_cards", "n_txn", "n_fraud", "fraud_rate")


def pos_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point-of-sale terminal: transactions, distinct cards, frauds and fraud rate."""
    session(spark)
    return _rate_by(sequential(spark, data_dir), "pos_id").select("pos_id", "n_txn", "n_cards", "n_fraud",
                                                                  "fraud_rate")


def postcode_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction postcode: transactions, distinct cards, frauds and fraud rate."""
    session(spark)
    return _rate_by(sequential(spark, data_dir), "postcode").select("postcode", "n_txn", "n_cards", "n_fraud",
                                                                    "fraud_rate")


def top_fraud_cards(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` cards with the most FRAUD verdicts (ties broken by card id)."""
    session(spark)
    s = sequential(spark, data_dir).where(F.col("card_id").isNotNull())
    g = s.groupBy("card_id").agg(F.count_if(_is_fraud()).alias("n_fraud"), F.count(F.lit(1)).alias("n_txn")) \
        .where(F.col("n_fraud") > 0)
    # A global top-k: Spark plans it as a per-partition top-k followed by a merge of k rows each.
    top = g.orderBy(F.desc("n_fraud"), F.asc("card_id")).limit(k)
    w = Window.orderBy(F.desc("n_fraud"), F.asc("card_id"))
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "card_id", "n_fraud", "n_txn")


def card_spend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card and UTC day: transaction count, total and largest amount."""
    session(spark)
    t = typed(spark, data_dir).where(
        F.col("card_id").isNotNull() & F.col("amount").isNotNull() & F.col("transaction_dt").isNotNull())
    return t.groupBy("card_id", F.to_date("transaction_dt").alias("day")).agg(
        F.count(F.lit(1)).alias("n_txn"), F.try_sum("amount").alias("total_amount"), F.max("amount").alias("max_amount"),
    )


def approx_distinct_cards_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cards per UTC day (HyperLogLog++, exact on small days)."""
    from cardsentry.operators.sketches import distinct_per_day

    session(spark)
    t = typed(spark, data_dir).where(F.col("card_id").isNotNull() & F.col("transaction_dt").isNotNull())
    t = t.select("card_id", F.to_date("transaction_dt").alias("day"))
    return distinct_per_day(t, "card_id", "day").withColumnRenamed("estimate", "est_cards")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of amounts per UTC day."""
    from cardsentry.operators.sketches import quantiles_per_day

    session(spark)
    t = typed(spark, data_dir).where(F.col("amount").isNotNull() & F.col("transaction_dt").isNotNull())
    t = t.select("amount", F.to_date("transaction_dt").alias("day"))
    return quantiles_per_day(t, "amount", "day", [0.5, 0.95, 0.99])


def approx_hot_cards(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Cards carrying at least ``share`` of all records: the skew to plan per-card work for."""
    from cardsentry.operators.sketches import heavy_hitters

    session(spark)
    return heavy_hitters(typed(spark, data_dir), "card_id", share)
