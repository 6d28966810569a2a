"""Shared building blocks of the query plans: typed inputs read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.jobs import loads
from cardsentry.operators import gazetteer as G
from cardsentry.operators import history as H
from cardsentry.operators import messages as M
from cardsentry.operators import profiles as P
from cardsentry.operators import scoring as SC
from cardsentry.session import configure, new_work_dir
from cardsentry.sources import tables as S


def session(spark: SparkSession) -> SparkSession:
    """Apply the settings every plan relies on (UTC, adaptive execution)."""
    return configure(spark)


def typed(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed transactions of every stored record."""
    return M.typed_transactions(S.card_messages(spark, data_dir), keep)


def profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile-file row, typed and versioned."""
    return P.parse_profiles(S.lookup_rows(spark, data_dir))


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current profile per card, from the profile loads."""
    return P.latest_profiles(profile_versions(spark, data_dir))


def stored_profile_table(spark: SparkSession, data_dir: str) -> str:
    """Load every profile file into a new versioned profile table; returns its folder."""
    root = new_work_dir(spark, "profiles")
    loads.load_profile_files(spark, S.lookup_rows(spark, data_dir), root)
    return root


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded, typed and numbered history ledger rows."""
    return H.load_history(S.history_lines(spark, data_dir))


def gazetteer_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First gazetteer line per postcode, coordinates as read."""
    return G.first_match(G.parse_gazetteer(S.gazetteer_rows(spark, data_dir)))


def coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable coordinates per postcode, broadcast-ready."""
    return SC.gazetteer_coordinates(S.gazetteer_rows(spark, data_dir))


def enriched(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed transactions with profiles and coordinates attached."""
    return SC.enrich_transactions(typed(spark, data_dir, keep), current_profiles(spark, data_dir),
                                  coordinates(spark, data_dir))


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot verdicts of every record."""
    return SC.score_snapshot(enriched(spark, data_dir))


def sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential (feedback) verdicts of every record in event-time order."""
    return SC.score_sequential(enriched(spark, data_dir))


def arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential verdicts of every record in arrival order, as the stream scores them."""
    return SC.score_arrival_order(enriched(spark, data_dir, keep=("kafka_ts", "kafka_partition", "kafka_offset")))
