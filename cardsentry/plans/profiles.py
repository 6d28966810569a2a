"""Queries over card profiles: parsing, versions, rebuilds and coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.config import GENUINE
from cardsentry.functions import keys as K
from cardsentry.functions import times as TM
from cardsentry.jobs import loads
from cardsentry.operators import profiles as P
from cardsentry.plans.inputs import current_profiles, history, sequential, session, stored_profile_table, typed
from cardsentry.plans.inputs import profile_versions as parsed_versions
from cardsentry.session import new_work_dir
from cardsentry.sinks.tables import read_table
from cardsentry.sources import tables as S

_VERSION_COLUMNS = ["card_id", "version", "score", "ucl", "last_postcode", "last_transaction_dt", "malformed"]


def _appended(spark: SparkSession, table: str, rows: DataFrame, load_name: str) -> DataFrame:
    """Append ``rows`` to the stored profile table as one load and read that load back."""
    loads.append_profile_versions(spark, table, rows, load_name)
    return read_table(spark, table).where(F.col("load_file") == load_name).select(*rows.columns)


def normalize_card_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw card id spelling in the profile files and its normalised key."""
    session(spark)
    raw = S.lookup_rows(spark, data_dir).where(F.col("card_id").isNotNull()).select(
        F.col("card_id").alias("raw_card_id")
    ).distinct()
    return raw.select("raw_card_id", K.normalize_card_key(F.col("raw_card_id")).alias("card_id"))


def parse_profile_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile last-transaction time text and its parse to whole UTC seconds."""
    session(spark)
    return S.lookup_rows(spark, data_dir).select(
        "load_file", "line_no", F.col("transaction_dt").alias("dt_text"),
        TM.parse_profile_time(F.col("transaction_dt")).alias("last_transaction_dt"),
    )


def profile_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile-file row typed, with its malformed flag and version."""
    session(spark)
    return parsed_versions(spark, data_dir).select(
        "load_file", "line_no", "card_id", "score", "ucl", "last_postcode", "last_transaction_dt", "malformed",
        "version",
    )


def profile_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current profile per card: its newest written row."""
    session(spark)
    return current_profiles(spark, data_dir)


def profile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current profiles of the stored table after loading every profile file into it."""
    session(spark)
    return loads.current_profiles(spark, stored_profile_table(spark, data_dir))


def profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's five newest versions, rank 1 the newest."""
    session(spark)
    return P.newest_versions(parsed_versions(spark, data_dir)).select(
        "card_id", "rank", "version", "score", "ucl", "last_postcode", "last_transaction_dt", "malformed"
    )


def profile_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = P.DEFAULT_AS_OF) -> DataFrame:
    """The profile per card as it stood at ``as_of``."""
    session(spark)
    return P.profiles_as_of(parsed_versions(spark, data_dir), as_of)


def profile_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored profile table after compaction to each card's five newest versions."""
    session(spark)
    table = stored_profile_table(spark, data_dir)
    loads.compact_profiles(spark, table)
    return read_table(spark, table).select(*_VERSION_COLUMNS)


def profile_ucl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper control limit per card from its ten newest genuine history amounts."""
    session(spark)
    return P.control_limits(history(spark, data_dir))


def profile_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles rebuilt from history and member scores, appended to the stored profile table as one load."""
    session(spark)
    built = P.build_profiles(history(spark, data_dir), S.member_scores(spark, data_dir)).checkpoint()
    loads.append_profile_versions(spark, stored_profile_table(spark, data_dir), built.withColumn("malformed", F.lit(False)), "build")
    return built


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded profiles compared with profiles rebuilt from history and scores."""
    session(spark)
    built = P.build_profiles(history(spark, data_dir), S.member_scores(spark, data_dir))
    return P.profile_drift(current_profiles(spark, data_dir), built)


def profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles refreshed from history and member scores, as appended to the stored table."""
    session(spark)
    table = stored_profile_table(spark, data_dir)
    built = P.build_profiles(history(spark, data_dir), S.member_scores(spark, data_dir))
    refreshed = P.refresh_profiles(loads.current_profiles(spark, table), built)
    return _appended(spark, table, refreshed, "refresh")


def lookup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with its card's current profile (score 0 and limit 0 when unknown)."""
    session(spark)
    return P.lookup_profile(typed(spark, data_dir), current_profiles(spark, data_dir)).select(
        "txn_id", "card_id", "matched", "score", "ucl", "last_postcode", "last_transaction_dt", "malformed"
    )


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which cards have a profile, history or live traffic."""
    session(spark)
    prof = current_profiles(spark, data_dir).select("card_id", F.lit(True).alias("in_profile"))
    hist = history(spark, data_dir).where(F.col("card_id").isNotNull()).select("card_id").distinct() \
        .withColumn("in_history", F.lit(True))
    live = typed(spark, data_dir).where(F.col("card_id").isNotNull()).groupBy("card_id") \
        .agg(F.count(F.lit(1)).alias("live_count"))
    j = prof.join(hist, "card_id", "full_outer").join(live, "card_id", "full_outer")
    return j.select(
        "card_id",
        F.coalesce("in_profile", F.lit(False)).alias("in_profile"),
        F.coalesce("in_history", F.lit(False)).alias("in_history"),
        F.coalesce("live_count", F.lit(0)).cast("long").alias("live_count"),
    )


def profile_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last genuine place and time moved forward by sequential scoring, as appended to the stored table."""
    session(spark)
    table = stored_profile_table(spark, data_dir)
    seq = sequential(spark, data_dir).where(F.col("status") == GENUINE)
    last = seq.groupBy("card_id").agg(
        F.max(F.struct("transaction_dt", "txn_id", "postcode")).alias("_g")
    ).select("card_id", F.col("_g.postcode").alias("last_postcode"), F.col("_g.transaction_dt").alias("last_transaction_dt"))
    prof = loads.current_profiles(spark, table).select("card_id", "score", "ucl", "malformed")
    moved = last.join(prof, "card_id", "inner").select(
        "card_id", "score", "ucl", "last_postcode", "last_transaction_dt", "malformed"
    )
    return _appended(spark, table, moved, "advance")


def member_score_ingest(spark: SparkSession, data_dir: str, num_ranges: int = 8) -> DataFrame:
    """The score table after reading the member-score extract in parallel member_id ranges."""
    session(spark)
    root = new_work_dir(spark, "member-scores")
    loads.ingest_member_scores(S.member_scores(spark, data_dir), root, num_ranges)
    return read_table(spark, root)


# DuckDB SQL stating the key normalisation and the score extract, over the raw tables as views.
PROFILE_CARD_KEYS_SQL = """
SELECT DISTINCT card_id AS raw_card_id,
       CASE WHEN ends_with(card_id, '.0') THEN left(card_id, length(card_id) - 2) ELSE card_id END AS card_id
FROM lookup_rows WHERE card_id IS NOT NULL
"""

MEMBER_SCORES_SQL = "SELECT member_id, score, updated_at FROM member_scores"

PROFILE_VERSION_ORDER_SQL = """
SELECT load_file, line_no,
       CASE WHEN ends_with(card_id, '.0') THEN left(card_id, length(card_id) - 2) ELSE card_id END AS card_id,
       row_number() OVER (ORDER BY loaded_at, line_no) AS version
FROM lookup_rows
"""
