"""Card keys and ledger row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsentry.config import LEDGER_TIME_FORMAT


def normalize_card_key(card: Column) -> Column:
    """Remove one trailing '.0' so float-formatted and plain card ids match.

    Nothing else changes: no trimming, case change or leading-zero handling,
    and normalising a normalised key changes nothing further for plain ids.
    """
    return F.when(card.endswith(".0"), card.substr(F.lit(1), F.length(card) - 2)).otherwise(card)


def ledger_row_key(card_id: Column, member_id: Column, transaction_dt: Column, txn_id: Column) -> Column:
    """card.member.yyyy-MM-dd HH:mm:ss.txn: deterministic, with '' for a null part."""
    parts = [
        card_id,
        member_id.cast("string"),
        F.date_format(transaction_dt, LEDGER_TIME_FORMAT),
        txn_id.cast("string"),
    ]
    return F.concat_ws(".", *[F.coalesce(p, F.lit("")) for p in parts])
