"""Dropping producer retries from the live stream.

A retry carries the same key and the same payload bytes as its first copy.
Each micro-batch keeps the earliest record by (kafka_ts, msg_id) of every
(msg_key, payload) group, unless an earlier batch has kept one: the kept records
are themselves the memory of what was seen, so copies are dropped even days
later, and a replayed batch rewrites only its own partition.  Tombstones (null
payloads) each form their own group and pass unchanged.

Grouping and lookup are Spark aggregates and joins, so no state has to fit in
memory.  A batch reads the records kept before it; while the batch is small,
they are only scanned, not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardsentry.sinks.tables import path_exists, read_batches_before, write_batch_partition

KEPT_COLUMNS = ["msg_id", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value"]
KEPT_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()), T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()), T.StructField("value", T.BinaryType()),
])
_GROUP = ["msg_key", "value", "_tombstone"]


def _grouped(messages: DataFrame) -> DataFrame:
    """Records with the columns that copies of one another share."""
    return messages.select(*KEPT_COLUMNS, F.when(F.col("value").isNull(), F.col("msg_id")).alias("_tombstone"))


def _matching(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of two grouped frames; equal nulls match."""
    a, b = rows.alias("a"), others.select(*_GROUP).alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in _GROUP]
    return a.join(b, same, how)


def first_copies(messages: DataFrame) -> DataFrame:
    """The earliest record of each keyed payload, and every tombstone."""
    place = ["kafka_ts", "msg_id", "kafka_partition", "kafka_offset"]
    first = F.min(F.struct(F.col("kafka_ts").isNull().alias("_no_time"), *place)).alias("_first")
    return _grouped(messages).groupBy(*_GROUP).agg(first).select(*(f"_first.{c}" for c in place), *_GROUP)


def keep_first_copies(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Store the batch's records that are no copies as its partition of ``root``, and return them."""
    spark = batch.sparkSession
    kept = first_copies(batch)
    if path_exists(spark, root):
        # Finding the few groups seen before first lets Spark broadcast a small batch instead of shuffling ``root``.
        seen = _matching(_grouped(read_batches_before(spark, root, batch_id, KEPT_SCHEMA)), kept, "left_semi")
        kept = _matching(kept, seen, "left_anti")
    return spark.read.schema(KEPT_SCHEMA).parquet(write_batch_partition(kept.select(*KEPT_COLUMNS), root, batch_id))


def start_dedup(messages: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream the kept records into ``root`` (Parquet, one partition per micro-batch)."""

    def process(batch: DataFrame, batch_id: int) -> None:
        keep_first_copies(batch, root, batch_id)

    w = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()
