"""Readers for the raw export files: history CSV, profile CSV and the gazetteer.

Files are read as text lines and numbered within each file in file order.
Order is captured at scan time, before any shuffle: each split of a file keeps
its lines in order, so a line's number is its position within its split plus
the number of lines in the file's earlier splits.  Splits are bounded in size,
so no task ever orders more than one split, however large a file is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.operators.history import split_lines

PROFILE_FIELDS = {"card_id": "card_id", "member_id": "member_id", "transaction_dt": "transaction_dt",
                  "score": "score", "postcode": "postcode", "ucl": "UCL"}
GAZETTEER_FIELDS = ["zip", "lat", "lon", "city", "state"]


def read_lines(spark: SparkSession, path: str, first_line: int = 1) -> DataFrame:
    """Every line of the files under ``path`` as (file_name, line_no, line, file_path).

    Only '\\n' ends a line, so a carriage return stays at the end of its line
    as in the raw export.  ``first_line`` is the number of each file's first line.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    sizes = raw.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    # One row per split: a file's running total of lines in earlier splits.
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    within = F.row_number().over(Window.partitionBy("file_path", "_block").orderBy("_pos")) - 1
    numbered = raw.withColumn("_in", within).join(offsets, ["file_path", "_block"])
    return numbered.select(
        F.regexp_extract("file_path", r"([^/]+)$", 1).alias("file_name"),
        (F.col("_off") + F.col("_in") + F.lit(first_line)).cast("long").alias("line_no"),
        "line",
        "file_path",
    )


def history_lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """History CSV exports as (file_name, line_no, line), lines numbered from 1."""
    return read_lines(spark, path).drop("file_path")


def gazetteer_rows_from_files(spark: SparkSession, path: str) -> DataFrame:
    """The headerless postcode file as rows of its five fields, lines numbered from 0."""
    lines = split_lines(read_lines(spark, path, first_line=0))
    return lines.select("line_no", *[F.col("fields")[i].alias(f) for i, f in enumerate(GAZETTEER_FIELDS)])


def lookup_rows_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Card-profile CSV files as one row per data line, columns found by header name.

    ``loaded_at`` is the file's modification time, the moment it was delivered.
    """
    lines = split_lines(read_lines(spark, path))
    meta = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("_mtime")).distinct()
    headers = lines.where(F.col("line_no") == 1).select("file_path", F.col("fields").alias("_header"))
    data = lines.where(F.col("line_no") > 1).join(headers, "file_path").join(meta, "file_path")
    return data.select(
        F.col("file_name").alias("load_file"), F.col("_mtime").alias("loaded_at"), "line_no",
        *[F.when(F.array_position("_header", F.lit(src)) > 0,
                 F.element_at("fields", F.array_position("_header", F.lit(src)).cast("int"))).alias(dst)
          for dst, src in PROFILE_FIELDS.items()],
    )
