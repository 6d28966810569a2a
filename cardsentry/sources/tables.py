"""Readers for the raw input tables, one Parquet dataset per table.

Each reader selects only the columns the jobs use, so the Parquet scan prunes
the rest, and leaves filtering to Catalyst, which pushes predicates into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs, as delivered.
CARD_MESSAGES = "card_messages"
HISTORY_LINES = "history_lines"
LOOKUP_ROWS = "lookup_rows"
GAZETTEER_ROWS = "gazetteer_rows"
MEMBER_SCORES = "member_scores"
TERMINALS = "terminals"
TERMINAL_READS = "terminal_reads"

CARD_MESSAGE_COLUMNS = ["msg_id", "topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value"]
HISTORY_LINE_COLUMNS = ["file_name", "line_no", "line"]
LOOKUP_ROW_COLUMNS = [
    "load_file", "loaded_at", "line_no", "card_id", "member_id", "transaction_dt", "score", "postcode", "ucl",
]
GAZETTEER_ROW_COLUMNS = ["line_no", "zip", "lat", "lon", "city", "state"]
MEMBER_SCORE_COLUMNS = ["member_id", "score", "updated_at"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` below ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` as it is stored."""
    return spark.read.parquet(table_path(data_dir, name))


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer splits than the cluster has.

    Parsing payloads and CSV lines is per-row work done before any shuffle, so
    its parallelism is the number of scan splits.  Large inputs have plenty;
    a few large row groups would leave most cores idle, so those rows are
    dealt round-robin to as many partitions as there are cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def card_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored transaction topic: one row per record with its Kafka coordinates."""
    return spread_scan(read_table(spark, data_dir, CARD_MESSAGES).select(*CARD_MESSAGE_COLUMNS))


def history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the history CSV exports, identified by file and line number."""
    return spread_scan(read_table(spark, data_dir, HISTORY_LINES).select(*HISTORY_LINE_COLUMNS))


def lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-profile CSV loads, one row per data line, all values as text."""
    return read_table(spark, data_dir, LOOKUP_ROWS).select(*LOOKUP_ROW_COLUMNS)


def gazetteer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headerless postcode file, one row per line."""
    return read_table(spark, data_dir, GAZETTEER_ROWS).select(*GAZETTEER_ROW_COLUMNS)


def terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register of point-of-sale terminals with their merchant category."""
    return read_table(spark, data_dir, TERMINALS).select("pos_id", "category")


def terminal_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card read that terminals reported, in any order."""
    return read_table(spark, data_dir, TERMINAL_READS).select("pos_id", "card_id", "read_at")


def member_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit score per card holder, as extracted from the relational store."""
    return read_table(spark, data_dir, MEMBER_SCORES).select(*MEMBER_SCORE_COLUMNS)
