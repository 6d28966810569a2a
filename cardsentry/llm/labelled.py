"""Bounded samples of labelled texts to learn from, and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: CRC-32 of its id as text, modulo 4, is 2."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def share_of_ones(labels: DataFrame, label: str, id_col: str = "doc_id") -> float:
    """Share of label 1 among rows labelled 0 or 1 that are not held out; one half if there are none."""
    share = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col(id_col))).agg(F.avg(label)).first()[0]
    return 0.5 if share is None else float(share)


def training_texts(docs: DataFrame, labels: DataFrame, label: str, size: int, seed: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", longest: int = 100_000) -> DataFrame:
    """About ``size`` / 2 texts of each class (all, if fewer): doc_id, text, label.

    Held-out rows, labels other than 0 and 1, and texts of more than ``longest``
    characters are never taken, so the sample fits the driver.  Rows are drawn by a hash of their id, so the
    sample is the same in every run.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(F.col(id_col))).select(
        F.col(id_col).alias("doc_id"), F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for value, n in counts.items():
        chosen = chosen | ((F.col("label") == value) & (draw < size / 2 / n))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.where(F.length("text") <= longest)
    # At most about ``size`` ids, so they fit a broadcast.
    return texts.join(F.broadcast(known.where(chosen)), "doc_id")
