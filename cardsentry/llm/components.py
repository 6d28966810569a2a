"""Connected components of an edge table, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.storage import stored


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free checksum of an edge table."""
    row = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31)).cast("decimal(38,0)")).alias("h"),
    ).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node in ``edges`` (a, b): columns node, component.

    The component is named by its smallest node.  Each round first points all
    larger neighbours of a node to its smallest one, then does the same among
    smaller neighbours, until every component is a star; long chains shrink by
    a constant factor per round.  Hubs are aggregated before the shuffle and
    joined back with a plain shuffle join, which adaptive execution splits when
    one node has very many edges.  Self-loops keep lone nodes; null ends are
    ignored.
    """
    pairs = stored(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).dropna(), "edges")
    loops = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    cur = stored(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _fingerprint(cur)
    while before[0]:
        both = cur.union(cur.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.distinct(), "larger-neighbours")
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        ).select("e.a", "e.b")
        cur = stored(small.where("a <> b").distinct(), "links")
        after = _fingerprint(cur)
        if after == before:
            break
        before = after
    return loops.join(cur.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
