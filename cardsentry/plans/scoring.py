"""Queries over the three rules and the snapshot and sequential verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.config import FRAUD, GENUINE
from cardsentry.functions.keys import ledger_row_key as row_key_col
from cardsentry.operators import profiles as P
from cardsentry.operators import rules as R
from cardsentry.operators.backtest import judge_history, rule_hits
from cardsentry.plans.inputs import arrival, coordinates, current_profiles, history, sequential, session, snapshot, typed
from cardsentry.session import new_work_dir
from cardsentry.sinks.tables import read_table, replace_table
from cardsentry.sources import tables as S

SCORED_COLUMNS = ["txn_id", "card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt"]


def rule_amount_over_ucl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose amount exceeds the card's control limit (equal passes)."""
    session(spark)
    looked = P.lookup_profile(typed(spark, data_dir), current_profiles(spark, data_dir))
    return looked.select("txn_id", "amount", "ucl", R.over_ucl(F.col("amount"), F.col("ucl")).alias("over_ucl"))


def rule_low_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose card credit score is below the minimum (the minimum passes)."""
    session(spark)
    looked = P.lookup_profile(typed(spark, data_dir), current_profiles(spark, data_dir))
    return looked.select("txn_id", "score", R.low_score(F.col("score")).alias("low_score"))


def rule_travel_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions implying travel faster than the maximum speed, with the speed."""
    session(spark)
    return snapshot(spark, data_dir).select("txn_id", "speed", "too_fast")


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three rule flags and the combined verdict of each transaction."""
    session(spark)
    return snapshot(spark, data_dir).select("txn_id", "over_ucl", "low_score", "too_fast", "malformed", "status")


def score_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record scored alone against the profiles as they stand."""
    session(spark)
    return snapshot(spark, data_dir).select(*SCORED_COLUMNS, "distance_km", "speed", "status")


def score_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record scored in event-time order with genuine verdicts moving the card state."""
    session(spark)
    return sequential(spark, data_dir).select(
        *SCORED_COLUMNS, "last_postcode", "last_transaction_dt", "distance_km", "speed", "status"
    )


def snapshot_sequential_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose snapshot and sequential verdicts differ."""
    session(spark)
    a = snapshot(spark, data_dir).select("txn_id", "card_id", F.col("status").alias("snapshot_status"))
    b = sequential(spark, data_dir).select("txn_id", F.col("status").alias("sequential_status"))
    return a.join(b, "txn_id").where(F.col("snapshot_status") != F.col("sequential_status"))


def rule_hit_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential FRAUD and GENUINE verdicts counted by which rules fired."""
    session(spark)
    s = sequential(spark, data_dir).where(F.col("status").isin(FRAUD, GENUINE))
    return s.groupBy(
        F.col("over_ucl").alias("amount_rule"), F.col("low_score").alias("score_rule"),
        F.col("too_fast").alias("speed_rule"),
    ).agg(F.count(F.lit(1)).alias("n"))


def impossible_travel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequentially scored transactions implying impossible travel, with both places."""
    session(spark)
    s = sequential(spark, data_dir).where(F.col("speed") > F.lit(R.RuleParams().max_speed_kmh))
    return s.select(
        "txn_id", "card_id", F.col("last_postcode").alias("from_postcode"), F.col("postcode").alias("to_postcode"),
        "distance_km", F.col("time_diff_hours_abs").alias("hours"), "speed", "status",
    )


def unknown_card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions on cards without a profile, and whether the card has history."""
    session(spark)
    looked = P.lookup_profile(typed(spark, data_dir), current_profiles(spark, data_dir)).where(~F.col("matched"))
    known = history(spark, data_dir).where(F.col("card_id").isNotNull()).select(
        F.col("card_id").alias("_hcard")).distinct().withColumn("_inh", F.lit(True))
    j = looked.join(known, looked["card_id"] == known["_hcard"], "left")
    return j.select("txn_id", "card_id", "amount", "transaction_dt",
                    F.coalesce("_inh", F.lit(False)).alias("in_history"))


def ucl_breach_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each over-limit transaction on a profiled card exceeds its limit."""
    session(spark)
    looked = P.lookup_profile(typed(spark, data_dir), current_profiles(spark, data_dir))
    hit = looked.where(F.col("matched") & F.col("amount").isNotNull() & (F.col("ucl") > 0)
                       & (F.col("amount") > F.col("ucl")))
    return hit.select("txn_id", "card_id", "amount", "ucl", (F.col("amount") / F.col("ucl")).alias("ratio"))


def route_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each sequential verdict goes: ledger for FRAUD and GENUINE, profile for GENUINE."""
    session(spark)
    s = sequential(spark, data_dir)
    return s.select(
        "txn_id", "status", F.col("status").isin(FRAUD, GENUINE).alias("to_ledger"),
        (F.col("status") == GENUINE).alias("to_profile"),
    )


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many labelled frauds each rule catches, and how many genuine transactions it would block.

    Every judged row is written to a table of its own first.
    """
    session(spark)
    judged = judge_history(history(spark, data_dir), S.member_scores(spark, data_dir), coordinates(spark, data_dir))
    root = new_work_dir(spark, "rule-backtest")
    replace_table(judged, root)
    return rule_hits(read_table(spark, root))


def ledger_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deterministic ledger key of every transaction with an event time."""
    session(spark)
    t = typed(spark, data_dir).where(F.col("transaction_dt").isNotNull())
    return t.select("txn_id", row_key_col(F.col("card_id"), F.col("member_id"), F.col("transaction_dt"),
                                          F.col("txn_id")).alias("row_key"))


def ledger_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows and streamed FRAUD and GENUINE verdicts in one ledger."""
    session(spark)
    from cardsentry.operators.ledger import ledger_rows

    return ledger_rows(history(spark, data_dir), arrival(spark, data_dir))
