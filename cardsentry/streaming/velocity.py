"""Alerts on cards whose hourly count or spend jumps far above their own history.

Each micro-batch stores the hourly sums of its own rows and then compares the
hours it touched, summed over all batches so far, with the card's limits.  An
alert is thus raised as soon as its hour passes a limit, late records count in
their own hour, and a replayed batch rewrites the same partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsentry.config import GENUINE
from cardsentry.operators.messages import typed_transactions
from cardsentry.sinks.tables import write_batch_partition
from cardsentry.streaming.dedup import keep_first_copies
from cardsentry.streaming.windows import hourly_sums


@dataclass(frozen=True)
class VelocityParams:
    """Deviations above the mean, history hours a card needs, and the least count that can alert."""

    sigmas: float = 6.0
    min_hours: int = 10
    min_txns: int = 3


def hourly_limits(history: DataFrame, params: VelocityParams = VelocityParams()) -> DataFrame:
    """Limits on count and spend per hour from each card's genuine history; repeated exports count once."""
    genuine = history.where(F.col("status") == GENUINE).drop("row_id").distinct()

    def limit(value: str):
        x = F.col(value).cast("double")
        return F.avg(x) + F.lit(params.sigmas) * F.stddev_pop(x)

    return hourly_sums(genuine).groupBy("card_id").agg(
        F.count(F.lit(1)).alias("hours"), limit("n_txn").alias("txn_limit"), limit("total_amount").alias("spend_limit")
    ).where(F.col("hours") >= params.min_hours).drop("hours")


def velocity_alerts(partials: DataFrame, limits: DataFrame, params: VelocityParams = VelocityParams()) -> DataFrame:
    """Hours above a limit, from the partial sums of any number of batches."""
    hours = partials.groupBy("card_id", "hour_start").agg(
        F.sum("n_txn").alias("n_txn"), F.sum("total_amount").cast("decimal(38,0)").alias("total_amount"))
    return hours.join(limits, "card_id").select(
        "card_id", "hour_start", "n_txn", "total_amount", "txn_limit", "spend_limit",
        ((F.col("n_txn") >= params.min_txns) & (F.col("n_txn") > F.col("txn_limit"))).alias("many_txns"),
        F.coalesce(F.col("total_amount").cast("double") > F.col("spend_limit"), F.lit(False)).alias("high_spend"),
    ).where("many_txns or high_spend")


def start_velocity_alerts(messages: DataFrame, limits: DataFrame, root: str, checkpoint: str,
                          params: VelocityParams = VelocityParams(), available_now: bool = True) -> StreamingQuery:
    """Stream alerts into ``root``/alerts and partial sums into ``root``/hours.

    Producer retries count once; ``root``/first-copies holds the records that count.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = keep_first_copies(batch, f"{root}/first-copies", batch_id)
        own = write_batch_partition(hourly_sums(typed_transactions(kept)), f"{root}/hours", batch_id)
        touched = spark.read.parquet(own).select("card_id", "hour_start")
        so_far = spark.read.parquet(f"{root}/hours").where(F.col("batch_id") <= batch_id)
        write_batch_partition(
            velocity_alerts(so_far.join(touched, ["card_id", "hour_start"], "left_semi"), limits, params),
            f"{root}/alerts", batch_id)

    w = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()
