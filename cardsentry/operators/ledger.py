"""The verdict ledger: history rows and scored transactions keyed for replay-safe writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.config import FRAUD, GENUINE
from cardsentry.functions.keys import ledger_row_key

LEDGER_COLUMNS = ["source", "row_key", "card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt",
                  "status"]


def history_ledger_rows(history: DataFrame, *more: Column) -> DataFrame:
    """History rows keyed by their row id, with any ``more`` columns."""
    return history.select(
        F.lit("history").alias("source"), F.col("row_id").cast("string").alias("row_key"),
        "card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt", "status", *more,
    )


def scored_ledger_rows(scored: DataFrame, *more: Column) -> DataFrame:
    """FRAUD and GENUINE verdicts keyed by card.member.time.txn, with any ``more`` columns; errors are left out."""
    s = scored.where(F.col("status").isin(FRAUD, GENUINE))
    return s.select(
        F.lit("stream").alias("source"),
        ledger_row_key(F.col("card_id"), F.col("member_id"), F.col("transaction_dt"), F.col("txn_id")).alias("row_key"),
        "card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt", "status", *more,
    )


def ledger_rows(history: DataFrame, scored: DataFrame) -> DataFrame:
    """Both parts in one ledger, matched by column name, without de-duplication."""
    return history_ledger_rows(history).unionByName(scored_ledger_rows(scored))
