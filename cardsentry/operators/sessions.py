"""Activity sessions per card without sending a busy card to one task.

A session is a run of a card's rows, in time order, each less than the gap
after the previous one.  Rows are range-partitioned on (card, time), so a
busy card spans several partitions.  Each partition forms its sessions
locally; only a partition's first and last session can continue across its
edges, and those boundary sessions (at most two per partition) are merged in
one small pass.  Sessions inside a partition are already final.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.tasks import ship_with_tasks

ship_with_tasks(__name__)

_SESSION_SCHEMA = T.StructType([
    T.StructField("card_id", T.StringType()),
    T.StructField("start_us", T.LongType()),
    T.StructField("latest_us", T.LongType()),
    T.StructField("n_txn", T.LongType()),
    T.StructField("total_amount", T.LongType()),
    T.StructField("edge", T.BooleanType()),
    T.StructField("part", T.IntegerType()),
])


_ARROW_SCHEMA = pa.schema([("card_id", pa.string()), ("start_us", pa.int64()), ("latest_us", pa.int64()),
                           ("n_txn", pa.int64()), ("total_amount", pa.int64()), ("edge", pa.bool_()),
                           ("part", pa.int32())])


def _local_sessions(gap_us: int):
    def run(batches):
        part = TaskContext.get().partitionId()
        out = []
        cur = None
        for rb in batches:
            cards = rb.column("card_id").to_pylist()
            times = rb.column("_t").to_numpy(zero_copy_only=False)
            amounts = rb.column("amount").to_pylist()
            for i in range(rb.num_rows):
                t = int(times[i])
                a = amounts[i] or 0
                if cur is not None and cur[0] == cards[i] and t - cur[2] < gap_us:
                    cur[2] = t
                    cur[3] += 1
                    cur[4] += a
                else:
                    if cur is not None:
                        out.append(cur)
                    cur = [cards[i], t, t, 1, a]
        if cur is not None:
            out.append(cur)
        edge = np.zeros(len(out), dtype=bool)
        if out:
            edge[0] = edge[-1] = True
        cols = list(zip(*out)) if out else [[], [], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(cols[0], pa.string()), pa.array(cols[1], pa.int64()), pa.array(cols[2], pa.int64()),
             pa.array(cols[3], pa.int64()), pa.array(cols[4], pa.int64()), pa.array(edge),
             pa.array(np.full(len(out), part, dtype=np.int32))],
            schema=_ARROW_SCHEMA,
        )

    return run


def card_sessions(rows: DataFrame, gap_seconds: int = 1800, num_chunks: int | None = None) -> DataFrame:
    """Sessions of ``rows`` (card_id, transaction_dt, amount): start, latest + gap, count and amount sum."""
    spark = rows.sparkSession
    n = num_chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    gap_us = gap_seconds * 1_000_000
    keyed = rows.where(F.col("card_id").isNotNull() & F.col("transaction_dt").isNotNull()).select(
        "card_id", F.unix_micros("transaction_dt").alias("_t"), "amount")
    ranged = keyed.repartitionByRange(n, "card_id", "_t").sortWithinPartitions("card_id", "_t")
    # Partition ids tie edge sessions to their neighbours, so the local pass is checkpointed.
    local = ranged.mapInArrow(_local_sessions(gap_us), _SESSION_SCHEMA).checkpoint(eager=True)
    inner = local.where(~F.col("edge")).drop("edge", "part")
    # At most two edge sessions per partition, so these per-card windows stay small.
    order = Window.partitionBy("card_id").orderBy("start_us", "part")
    edges = local.where("edge").withColumn(
        "_prev_latest", F.max("latest_us").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    starts = F.col("_prev_latest").isNull() | (F.col("start_us") - F.col("_prev_latest") >= F.lit(gap_us))
    grouped = edges.withColumn("_grp", F.sum(starts.cast("long")).over(order.rowsBetween(
        Window.unboundedPreceding, 0)))
    merged = grouped.groupBy("card_id", "_grp").agg(
        F.min("start_us").alias("start_us"), F.max("latest_us").alias("latest_us"),
        F.sum("n_txn").alias("n_txn"), F.sum("total_amount").alias("total_amount")).drop("_grp")
    both = inner.unionByName(merged)
    return both.select(
        "card_id",
        F.timestamp_micros("start_us").alias("session_start"),
        F.timestamp_micros(F.col("latest_us") + F.lit(gap_us)).alias("session_end"),
        F.col("n_txn").cast("long").alias("n_txn"),
        F.col("total_amount").cast("long").alias("total_amount"),
    )
