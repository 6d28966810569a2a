"""Exact top-k search by inner product, with vectors grouped by length.

Vectors are sorted by length into buckets.  The longest ones give every query a
first bound on its k-th best score.  In each bucket this bound, divided by the
lengths, is a threshold on the cosine; it either rules out shorter vectors, or
confines the vector's coordinate along the query's main direction to an interval.
Whichever leaves fewer vectors is used, and their products are computed exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.storage import stored
from cardsentry.tasks import ship_with_tasks

ship_with_tasks(__name__)

# Vectors in a bucket and queries in a block.
BUCKET, BLOCK = 8192, 2048


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def best_products(queries: np.ndarray, query_ids: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Up to k best products of each query in one bucket, none below its bound: query row, vector row, product."""
    length = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-length, kind="stable")
    vectors, ids, length = vectors[order], ids[order], length[order]
    unit = vectors / np.maximum(length, 1e-300)[:, None]
    by_coordinate: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    out = []
    for row, (query, own, bound) in enumerate(zip(queries, query_ids, bounds, strict=True)):
        size = float(np.linalg.norm(query))
        cosine = bound / (size * length[0]) if size * length[0] > 0 else -1.0
        if cosine > 1 + 1e-9:
            continue
        # Length pruning: a vector shorter than bound / |query| can't reach the bound.
        n = len(ids) if bound <= 0 else int(np.searchsorted(-length, -(bound / size) * (1 - 1e-9), side="right"))
        rows = slice(0, n)
        if cosine > 0:
            axis = int(np.argmax(np.abs(query)))
            if axis not in by_coordinate:
                at = np.argsort(unit[:, axis], kind="stable")
                by_coordinate[axis] = at, unit[at, axis]
            at, values = by_coordinate[axis]
            middle, slack = query[axis] / size, 1 - min(cosine, 1.0) ** 2
            reach = np.sqrt(slack * max(0.0, 1 - middle**2)) + 1e-9
            # Beyond these limits the angle to the query is too wide; an end may lie past the axis itself.
            low = -1.0 if -middle >= cosine else middle * cosine - reach
            high = 1.0 if middle >= cosine else middle * cosine + reach
            a, b = np.searchsorted(values, [low - 1e-9, high + 1e-9])
            if b - a < n:
                rows = np.sort(at[a:b])
        product, names = vectors[rows] @ query, ids[rows]
        keep = np.flatnonzero((product >= bound) & (names != own))
        if len(keep) > k:
            level = np.partition(product[keep], len(keep) - k)[len(keep) - k]
            keep = keep[product[keep] >= level]
        keep = keep[np.lexsort((names[keep], -product[keep]))[:k]]
        out += [(row, int(names[i]), int(product[i])) for i in keep]
    return out


def _search(k: int):
    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            ids = left["id"].to_numpy()
            found = best_products(_matrix(left["v"]), ids, left["bound"].to_numpy(), _matrix(right["v"]), right["id"].to_numpy(), k)
        columns = zip(*((int(ids[q]), v, s) for q, v, s in found), strict=True) if found else ([], [], [])
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    return run


def top_products(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vector_col`` holds arrays of whole numbers; products up to 2**53 are exact.
    ``is_query`` marks the rows searched for.  Returns query_id, rank (from 1), vec_id and score; equal scores go to the
    smaller id.  Null or empty vectors, vectors with null parts and rows without an id take no part; vectors are
    compared with those of the same dimension, and ids must be unique.
    """
    rows = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & ~F.exists(vector_col, lambda x: x.isNull())).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("v"), is_query.alias("q"))
    rows = rows.withColumn("dim", F.size("v")).withColumn("long", F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    rows = stored(rows, "vectors")
    count = max(1, -(-rows.count() // BUCKET))
    # The bucket is the task of a range partition by length; ids split runs of equal vectors.
    rows = stored(rows.repartitionByRange(count, F.desc("long"), "id").withColumn("bucket", F.spark_partition_id()), "buckets")
    queries = rows.where("q")
    blocks = max(1, -(-queries.count() // BLOCK))
    queries = stored(queries.select("id", "v", "dim", F.pmod(F.xxhash64("id"), F.lit(blocks).cast("long")).alias("block")), "queries")
    buckets = rows.groupBy("dim", "bucket").agg(F.count(F.lit(1)).alias("n"))
    first = Window.partitionBy("dim").orderBy("bucket")
    # The first buckets that hold more than k vectors give every query its bound.
    buckets = stored(buckets.withColumn("seed", F.coalesce(F.sum("n").over(first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) <= k), "sizes")
    kind, key = "query_id long, vec_id long, score long", ["dim", "bucket", "block"]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def search(asked: DataFrame, seed: bool) -> DataFrame:
        part = buckets.where(F.col("seed") == seed).select("dim", "bucket")
        copies = rows.join(part, ["dim", "bucket"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        sent = asked.join(part, "dim").select(*key, "id", "v", "bound")
        return sent.groupBy(*key).cogroup(copies.select(*key, "id", "v").groupBy(*key)).applyInArrow(_search(k), kind)

    start = stored(search(queries.withColumn("bound", F.lit(-1e300)), True), "first-scores")
    bound = start.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("bound"))
    rest = search(queries.join(bound, "id", "left").withColumn("bound", F.coalesce("bound", F.lit(-1e300))), False)
    return start.union(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
