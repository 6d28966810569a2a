"""Exact de-duplication of whole texts that stays even when one text fills the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Partial groups that one text's copies are merged in before the last step.
SALTS = 64


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, which row of the same text stays.

    Returns ``id_col``, ``keep_id`` (smallest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256``.  Texts are equal when they are
    identical after ``normalised``.  Each scan task first reduces its own copies
    to one row, salted groups then merge the tasks' rows, and the salts' winners
    merge last.  All three steps group by the whole text beside its digest; a
    digest shared by different texts would stop the job.  Rows that repeat an id
    are all kept if that id stays; null ids are never chosen while a copy has one.
    """
    text = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("digest", F.sha2("text", 256))
    # The salt is constant within a task, so its partial aggregate holds one row for each text.
    merged = (
        rows.withColumn("salt", F.spark_partition_id() % SALTS)
        .groupBy("digest", "salt", "text").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
        .groupBy("digest", "text").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    )
    groups = merged.groupBy("digest").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.count(F.lit(1)).alias("texts")
    ).withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
        F.raise_error(F.lit("two different texts share a SHA-256 digest")).cast("long")))
    return rows.select("id", "digest").join(groups, "digest").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"),
    )
