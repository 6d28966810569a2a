"""Snapshot and sequential scoring of typed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.config import RuleParams
from cardsentry.operators.enrich import coordinate_lookup, with_both_coordinates, with_movement
from cardsentry.operators.gazetteer import first_match, parse_gazetteer, usable_coordinates
from cardsentry.operators.messages import typed_transactions
from cardsentry.operators.profiles import latest_profiles, lookup_profile, parse_profiles
from cardsentry.operators.rules import with_rule_flags
from cardsentry.operators.sequential import score_with_feedback

# Rows without an event time are scored last within their card.
_LAST = 2**62


def gazetteer_coordinates(gazetteer_rows: DataFrame) -> DataFrame:
    """Usable coordinates per postcode, ready to broadcast into the transaction joins."""
    return coordinate_lookup(usable_coordinates(first_match(parse_gazetteer(gazetteer_rows))))


def enrich_transactions(txns: DataFrame, current_profiles: DataFrame, coords: DataFrame) -> DataFrame:
    """Typed transactions with their card profile and both postcodes' coordinates."""
    return with_both_coordinates(lookup_profile(txns, current_profiles), coords)


def enriched_messages(messages: DataFrame, lookup_rows: DataFrame, gazetteer_rows: DataFrame,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record typed, profiled against the current profiles and geocoded."""
    current = latest_profiles(parse_profiles(lookup_rows))
    return enrich_transactions(typed_transactions(messages, keep), current, gazetteer_coordinates(gazetteer_rows))


def score_snapshot(enriched: DataFrame, params: RuleParams = RuleParams()) -> DataFrame:
    """Score each row alone against the profiles as they stand; no verdict moves a profile."""
    return with_rule_flags(with_movement(enriched), params)


def score_sequential(enriched: DataFrame, params: RuleParams = RuleParams(),
                     num_chunks: int | None = None, whole_cards: bool = False) -> DataFrame:
    """Score each card's rows in (transaction_dt, txn_id) order, null times last, with feedback.

    ``whole_cards`` saves passes where every card's rows fit a task.
    """
    keyed = enriched.withColumn(
        "_order_time", F.coalesce(F.unix_seconds("transaction_dt"), F.lit(_LAST).cast("long"))
    )
    return score_with_feedback(keyed, ("_order_time", "txn_id"), params, num_chunks, whole_cards).drop("_order_time")


def score_arrival_order(enriched: DataFrame, params: RuleParams = RuleParams(),
                        num_chunks: int | None = None) -> DataFrame:
    """Score each card's rows in arrival order (kafka_ts, msg_id), as the stream sees them."""
    keyed = enriched.withColumn("_arrival", F.unix_micros("kafka_ts"))
    return score_with_feedback(keyed, ("_arrival", "txn_id"), params, num_chunks).drop("_arrival")
