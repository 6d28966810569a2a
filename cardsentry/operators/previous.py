"""The previous row of the same key in a total order, without a per-key window.

``lag()`` over a window partitioned by key sends all rows of one key to one
task.  Here rows are range-partitioned on (key, order), so a hot key spans
several partitions; each partition finds predecessors locally, and only its
first row looks across the boundary, through a table with one row per partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.tasks import ship_with_tasks

ship_with_tasks(__name__)


def _local_previous(key: str, values: list[str]):
    def run(batches):
        part, pos, last = TaskContext.get().partitionId(), 0, None
        for rb in batches:
            n = rb.num_rows
            if n == 0:
                continue
            columns = {c: rb.column(c) for c in (key, *values)}
            last = last or {c: pa.nulls(1, v.type) for c, v in columns.items()}
            # Every column moved down by one row, behind the last row of the batch before.
            above = {c: pa.concat_arrays([last[c], v.slice(0, n - 1)]) for c, v in columns.items()}
            same = pc.fill_null(pc.equal(above[key], columns[key]), False)
            at = np.arange(pos, pos + n)
            arrays = [pc.if_else(same, above[v], pa.scalar(None, above[v].type)) for v in values]
            arrays += [pa.array(at == 0), pa.array(np.full(n, part, dtype=np.int32)), pa.array(at)]
            names = [f"prev_{v}" for v in values] + ["_head", "_part", "_pos"]
            last, pos = {c: v.slice(n - 1) for c, v in columns.items()}, pos + n
            yield pa.RecordBatch.from_arrays(list(rb.columns) + arrays, names=list(rb.schema.names) + names)

    return run


def with_previous(df: DataFrame, key: str, order: list[str], values: list[str],
                  num_chunks: int | None = None) -> DataFrame:
    """Add ``prev_<v>`` for each of ``values``: the value on the previous row of the same ``key``.

    Rows are ordered by ``order`` within a key; null keys never have a
    predecessor.  The first row of a key has nulls.
    """
    spark = df.sparkSession
    n = num_chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order).sortWithinPartitions(key, *order)
    fields = {f.name: f for f in ranged.schema.fields}
    schema = T.StructType(
        ranged.schema.fields
        + [T.StructField(f"prev_{v}", fields[v].dataType, True) for v in values]
        + [T.StructField("_head", T.BooleanType()), T.StructField("_part", T.IntegerType()),
           T.StructField("_pos", T.LongType())]
    )
    # Partition ids are part of the result, so the local pass is checkpointed.
    local = ranged.mapInArrow(_local_previous(key, values), schema).checkpoint(eager=True)
    # One row per non-empty partition: its last row.  Each partition's head looks
    # at the nearest earlier non-empty partition.
    tails = local.groupBy("_part").agg(F.max(F.struct("_pos", key, *values)).alias("_t")).select(
        "_part", F.col(f"_t.{key}").alias("_tkey"), *[F.col(f"_t.{v}").alias(f"_t_{v}") for v in values]
    )
    w = Window.orderBy("_part")
    before = tails.select(
        F.col("_part"),
        F.lag("_tkey").over(w).alias("_bkey"),
        *[F.lag(f"_t_{v}").over(w).alias(f"_b_{v}") for v in values],
    )
    heads = local.where("_head").join(F.broadcast(before), "_part", "left")
    same = F.col("_bkey").isNotNull() & (F.col("_bkey") == F.col(key))
    for v in values:
        heads = heads.withColumn(f"prev_{v}", F.when(same, F.col(f"_b_{v}")))
    heads = heads.select(*local.columns)
    rest = local.where(~F.col("_head"))
    return rest.unionByName(heads).drop("_head", "_part", "_pos")
