"""Card reads at point-of-sale terminals: bursts of cards and likely points of compromise.

A busy gate can hold a large share of all reads, so the work on a terminal or
card is cut into blocks of time; no task holds all rows of one of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.config import FRAUD
from cardsentry.functions.keys import normalize_card_key

HOUR = 3_600_000_000  # microseconds


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def _block(us: Column, width: int) -> Column:
    """Start of the block of ``width`` microseconds that holds ``us``."""
    return us - F.pmod(us, F.lit(width))


def card_reads(reads: DataFrame) -> DataFrame:
    """Usable reads as pos_id, card_id and ``us`` (microseconds); a read reported again counts once."""
    return reads.select("pos_id", normalize_card_key(F.col("card_id")).alias("card_id"),
                        F.unix_micros("read_at").alias("us")).dropna().distinct()


def terminal_bursts(reads: DataFrame, span: dt.timedelta = dt.timedelta(minutes=10), min_cards: int = 10) -> DataFrame:
    """Terminals that saw at least ``min_cards`` distinct cards within ``span``.

    A card counts from each read until ``span`` later or its next read there, so
    the distinct cards at any time are a running sum of such starts and ends.  Reads
    that still count in the next block of time are copied into it.
    """
    width = _micros(span)
    size = 6 * width
    rows = card_reads(reads).withColumn("own", _block(F.col("us"), size))
    rows = rows.withColumn("block", F.explode(F.sequence("own", _block(F.col("us") + F.lit(width - 1), size), F.lit(size).cast("long"))))
    again = F.lead("us").over(Window.partitionBy("pos_id", "block", "card_id").orderBy("us"))
    rows = rows.withColumn("end", F.least(again, F.col("us") + F.lit(width)))
    steps = rows.select("pos_id", "block", F.explode(F.array(
        F.struct(F.col("us").alias("at"), F.lit(1).alias("change"), (F.col("own") == F.col("block")).alias("read")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(False).alias("read")),
    )).alias("step")).select("pos_id", "block", "step.*")
    steps = steps.groupBy("pos_id", "block", "at").agg(F.sum("change").alias("change"), F.bool_or("read").alias("read"))
    cards = F.sum("change").over(Window.partitionBy("pos_id", "block").orderBy("at"))
    return (
        steps.withColumn("cards", cards).where("read").groupBy("pos_id")
        .agg(F.min(F.when(F.col("cards") >= min_cards, F.col("at"))).alias("first"),
             F.max(F.struct("cards", (-F.col("at")).alias("back"))).alias("most"))
        .where("first is not null")
        .select("pos_id", F.timestamp_micros("first").alias("first_burst_at"), F.col("most.cards").alias("max_cards"),
                F.timestamp_micros(-F.col("most.back")).alias("max_cards_at"))
    )


def nearest_frauds(reads: DataFrame, frauds: DataFrame) -> DataFrame:
    """``reads`` with the time of the card's latest fraud until then and of its first one after.

    Both tables have card_id and ``us``.  Within an hour the neighbours come from
    the rows themselves, beyond it from the first and last fraud of each hour.
    """
    rows = reads.withColumn("read", F.lit(True)).unionByName(
        frauds.select("card_id", "us").distinct().withColumn("read", F.lit(False)), allowMissingColumns=True)
    rows = rows.withColumn("hour", _block(F.col("us"), HOUR)).withColumn("fraud", F.when(~F.col("read"), F.col("us")))
    here = Window.partitionBy("card_id", "hour")
    # At equal times a fraud sorts before a read, so it counts as earlier both ways.
    near = rows.withColumn("before", F.max("fraud").over(here.orderBy("us", "read"))) \
        .withColumn("after", F.min("fraud").over(here.orderBy(F.desc("us"), F.desc("read"))))
    card = Window.partitionBy("card_id")
    past = card.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    coming = card.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("card_id", "hour").agg(F.min("fraud").alias("first"), F.max("fraud").alias("last")).select(
        "card_id", "hour", F.max("last").over(past).alias("earlier"), F.min("first").over(coming).alias("later"))
    return near.where("read").join(hours, ["card_id", "hour"]).select(
        *reads.columns, F.greatest("before", "earlier").alias("fraud_before"), F.least("after", "later").alias("fraud_after"))


def compromise_points(reads: DataFrame, ledger: DataFrame, days: int = 14) -> DataFrame:
    """How often cards without recent fraud turn fraudulent after their first read at each terminal.

    ``lift`` compares a terminal's rate with the rate over all terminals.
    """
    first = card_reads(reads).groupBy("pos_id", "card_id").agg(F.min("us").alias("us"))
    frauds = ledger.where((F.col("status") == FRAUD) & F.col("card_id").isNotNull() & F.col("transaction_dt").isNotNull()) \
        .select("card_id", F.unix_micros("transaction_dt").alias("us")).distinct().checkpoint()
    span = F.lit(_micros(dt.timedelta(days=days)))
    clean = nearest_frauds(first, frauds).where(F.col("fraud_before").isNull() | (F.col("fraud_before") < F.col("us") - span))
    points = clean.groupBy("pos_id").agg(
        F.count(F.lit(1)).alias("n_clean"), F.count_if(F.col("fraud_after") <= F.col("us") + span).alias("n_hit")).checkpoint()
    n_clean, n_hit = points.agg(F.sum("n_clean"), F.sum("n_hit")).first()
    rate = F.col("n_hit") / F.col("n_clean")
    lift = rate / F.lit(n_hit / n_clean) if n_hit else F.lit(None).cast("double")
    return points.select("pos_id", "n_clean", "n_hit", rate.alias("hit_rate"), lift.alias("lift"))
