"""A side output for records that arrive behind the event-time watermark.

Spark's own watermark silently drops late rows from stateful operators.  Here
the watermark is kept explicitly: after each batch, the largest event time seen
so far is recorded, and the watermark for the next batch is that maximum minus
the allowed delay.  Rows of a batch whose event time is behind the watermark
are written to the late-rows table instead of disappearing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardsentry.functions.times import exact_seconds_between
from cardsentry.operators.messages import typed_transactions
from cardsentry.sinks.tables import read_batches_before, write_batch_partition
from cardsentry.sources.tables import spread_scan

PROGRESS_SCHEMA = T.StructType([T.StructField("max_event_time", T.TimestampType()),
                                T.StructField("batch_id", T.LongType())])


def start_late_rows(messages: DataFrame, root: str, checkpoint: str, delay: str = "1 hour",
                    available_now: bool = True) -> StreamingQuery:
    """Stream late rows into ``root``/late and the running maximum into ``root``/progress."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Kept for the two writes below, so payloads are parsed once.
        typed = typed_transactions(spread_scan(batch), ("kafka_ts", "kafka_partition", "kafka_offset")).select(
            "txn_id", "kafka_partition", "kafka_offset", "kafka_ts", "card_id", "transaction_dt").persist()
        seen = read_batches_before(spark, f"{root}/progress", batch_id, PROGRESS_SCHEMA)
        # One scalar: the largest event time of all earlier batches.
        seen_max = seen.agg(F.max("max_event_time")).first()[0]
        watermark = F.lit(seen_max) - F.expr(f"INTERVAL {delay}") if seen_max is not None else F.lit(None)
        late = typed.withColumn("watermark", watermark.cast("timestamp")).where(
            F.col("transaction_dt") < F.col("watermark"))
        late = late.select(
            "txn_id", "kafka_partition", "kafka_offset", "kafka_ts", "card_id", "transaction_dt", "watermark",
            exact_seconds_between(F.col("watermark"), F.col("transaction_dt")).alias("behind_seconds"),
        )
        write_batch_partition(late, f"{root}/late", batch_id)
        write_batch_partition(typed.agg(F.max("transaction_dt").alias("max_event_time")), f"{root}/progress",
                              batch_id)
        typed.unpersist()

    w = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()
