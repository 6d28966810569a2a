"""Card profiles: parsing the profile loads, versions, the current profile and rebuilds.

A profile holds a card's upper control limit (UCL), credit score and the place
and time of its last genuine transaction.  Loads append new versions; the
newest version of a card is its current profile.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.config import PROFILE_VERSIONS_KEPT, UclParams
from cardsentry.functions.keys import normalize_card_key
from cardsentry.functions.numbers import lenient_double, malformed_number, truncated_integer
from cardsentry.functions.times import parse_profile_time
from cardsentry.operators.ordering import dense_index

PROFILE_COLUMNS = ["card_id", "score", "ucl", "last_postcode", "last_transaction_dt", "malformed", "version"]
DEFAULT_AS_OF = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)


def parse_profiles(rows: DataFrame) -> DataFrame:
    """Type every profile-file row and give it a version: its rank by (loaded_at, line_no).

    Blank or 'nan' scores and limits are absent (null); any other non-number is
    null and marks the row malformed, which later makes its card's verdicts errors.
    """
    typed = rows.select(
        "load_file",
        "loaded_at",
        "line_no",
        normalize_card_key(F.col("card_id")).alias("card_id"),
        lenient_double(F.col("score")).alias("score"),
        lenient_double(F.col("ucl")).alias("ucl"),
        truncated_integer(F.col("postcode"), "int").alias("last_postcode"),
        parse_profile_time(F.col("transaction_dt")).alias("last_transaction_dt"),
        (malformed_number(F.col("score")) | malformed_number(F.col("ucl"))).alias("malformed"),
    )
    return dense_index(typed, ["loaded_at"], "line_no", "version", start=1)


def latest_profiles(versions: DataFrame) -> DataFrame:
    """The current profile per card: all columns of its highest version, as they are.

    A hash aggregate of the max (version, ...) struct: partial aggregation keeps
    a card with many versions from landing on one task as raw rows.
    """
    cols = [c for c in PROFILE_COLUMNS if c not in ("card_id", "version")]
    return (
        versions.where(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(F.max(F.struct("version", *cols)).alias("_p"))
        .select("card_id", *[F.col(f"_p.{c}").alias(c) for c in cols], F.col("_p.version").alias("version"))
    )


def newest_versions(versions: DataFrame, keep: int = PROFILE_VERSIONS_KEPT) -> DataFrame:
    """Each card's ``keep`` newest versions with ``rank`` 1 for the newest.

    A rank filter over a window lets Spark limit each group map-side before the
    shuffle, so a card with very many versions ships at most ``keep`` per task.
    """
    w = Window.partitionBy("card_id").orderBy(F.desc("version"))
    return (
        versions.where(F.col("card_id").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= keep)
    )


def profiles_as_of(versions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The current profile per card as it stood at ``as_of`` (loads at or before it)."""
    return latest_profiles(versions.where(F.col("loaded_at") <= F.lit(as_of)))


def _eligible_history(history: DataFrame) -> DataFrame:
    return history.where(
        (F.col("status") == "GENUINE")
        & F.col("card_id").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("transaction_dt").isNotNull()
    )


def _recent_genuine(history: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("card_id").orderBy(F.desc("transaction_dt"), F.desc("row_id"))
    return _eligible_history(history).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)


def control_limits(history: DataFrame, params: UclParams = UclParams()) -> DataFrame:
    """UCL per card: mean + k population standard deviations of its n newest genuine amounts."""
    g = (
        _recent_genuine(history, params.n)
        .groupBy("card_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_amounts"),
            F.avg(F.col("amount").cast("double")).alias("mean_amount"),
            F.stddev_pop(F.col("amount").cast("double")).alias("std_amount"),
        )
    )
    return g.withColumn("ucl", F.col("mean_amount") + F.lit(params.k) * F.col("std_amount")).select(
        "card_id", "n_amounts", "mean_amount", "std_amount", "ucl"
    )


def category_limits(history: DataFrame, terminals: DataFrame, params: UclParams = UclParams()) -> DataFrame:
    """UCL per card and merchant category, from the n newest genuine amounts in each.

    Rows at terminals that are not registered or have no category are left out.
    """
    known = terminals.select("pos_id", F.regexp_replace("category", r"^[ \t\r\n]+|[ \t\r\n]+$", "").alias("category"))
    rows = _eligible_history(history).join(known.where("category <> ''"), "pos_id")
    w = Window.partitionBy("card_id", "category").orderBy(F.desc("transaction_dt"), F.desc("row_id"))
    amount = F.col("amount").cast("double")
    return (
        rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= params.n)
        .groupBy("card_id", "category")
        .agg(F.count(F.lit(1)).cast("int").alias("n_amounts"),
             (F.avg(amount) + F.lit(params.k) * F.stddev_pop(amount)).alias("ucl"))
    )


def build_profiles(history: DataFrame, scores: DataFrame, params: UclParams = UclParams(), **more: Column) -> DataFrame:
    """Profiles rebuilt from history and member scores, one per card with genuine history.

    ``more`` names further aggregates over the rows that the limit comes from.

    The limit comes from the n newest genuine amounts; the last place, time and
    member come from the newest genuine row; the score is the member's score.
    """
    g = (
        _recent_genuine(history, params.n)
        .groupBy("card_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_amounts"),
            F.avg(F.col("amount").cast("double")).alias("_mean"),
            F.stddev_pop(F.col("amount").cast("double")).alias("_std"),
            F.min(F.struct("_rn", "member_id", "postcode", "transaction_dt")).alias("_newest"),
            *[column.alias(name) for name, column in more.items()],
        )
    )
    member_score = scores.select("member_id", F.col("score").cast("double").alias("score"))
    return (
        g.select(
            "card_id",
            F.col("_newest.member_id").alias("member_id"),
            (F.col("_mean") + F.lit(params.k) * F.col("_std")).alias("ucl"),
            F.col("_newest.postcode").alias("last_postcode"),
            F.col("_newest.transaction_dt").alias("last_transaction_dt"),
            "n_amounts",
            *more,
        )
        .join(member_score, "member_id", "left")
        .select("card_id", "member_id", "ucl", "score", "last_postcode", "last_transaction_dt", "n_amounts", *more)
    )


def lookup_profile(txns: DataFrame, current: DataFrame) -> DataFrame:
    """Attach each transaction's current profile; unknown cards get score 0 and limit 0.

    A left equi-join on the normalised card key; a null card never matches.
    Adaptive execution splits the partition of a hot card if one dominates.
    """
    prof = current.select(
        F.col("card_id").alias("_pcard"),
        F.col("score").alias("_score"),
        F.col("ucl").alias("_ucl"),
        F.col("last_postcode").alias("_lpc"),
        F.col("last_transaction_dt").alias("_ldt"),
        F.col("malformed").alias("_mal"),
    )
    j = txns.join(prof, txns["card_id"] == prof["_pcard"], "left")
    matched = F.col("_pcard").isNotNull()
    return (
        j.withColumn("matched", matched)
        .withColumn("score", F.when(matched, F.col("_score")).otherwise(F.lit(0.0)))
        .withColumn("ucl", F.when(matched, F.col("_ucl")).otherwise(F.lit(0.0)))
        .withColumn("last_postcode", F.when(matched, F.col("_lpc")))
        .withColumn("last_transaction_dt", F.when(matched, F.col("_ldt")))
        .withColumn("malformed", F.when(matched, F.col("_mal")).otherwise(F.lit(False)))
        .drop("_pcard", "_score", "_ucl", "_lpc", "_ldt", "_mal")
    )


def profile_drift(current: DataFrame, built: DataFrame) -> DataFrame:
    """Loaded against rebuilt limits and scores for cards present in both."""
    L = current.select("card_id", F.col("ucl").alias("loaded_ucl"), F.col("score").alias("loaded_score"))
    B = built.select("card_id", F.col("ucl").alias("built_ucl"), F.col("score").alias("built_score"))
    ratio = F.when(F.col("built_ucl") != 0, F.col("loaded_ucl") / F.col("built_ucl"))
    changed = ~F.col("loaded_score").eqNullSafe(F.col("built_score"))
    return L.join(B, "card_id", "inner").select(
        "card_id", "loaded_ucl", "built_ucl", ratio.alias("ucl_ratio"), "loaded_score", "built_score",
        changed.alias("score_changed"),
    )


def refresh_profiles(current: DataFrame, built: DataFrame) -> DataFrame:
    """Merge rebuilt limits and scores into the current profiles.

    Limit and score come from the rebuild when the card has one.  The last place
    and time come from whichever side has the later time (ties and the no-time
    case favour the current profile), so newer stream-written state survives.
    """
    P = current.select(
        "card_id", F.lit(True).alias("_inP"), F.col("ucl").alias("p_ucl"), F.col("score").alias("p_score"),
        F.col("last_postcode").alias("p_pc"), F.col("last_transaction_dt").alias("p_dt"),
        F.col("malformed").alias("p_mal"),
    )
    B = built.select(
        "card_id", F.lit(True).alias("_inB"), F.col("ucl").alias("b_ucl"), F.col("score").alias("b_score"),
        F.col("last_postcode").alias("b_pc"), F.col("last_transaction_dt").alias("b_dt"),
    )
    j = P.join(B, "card_id", "full_outer")
    in_b = F.coalesce(F.col("_inB"), F.lit(False))
    in_p = F.coalesce(F.col("_inP"), F.lit(False))
    b_later = F.col("b_dt").isNotNull() & (F.col("p_dt").isNull() | (F.col("b_dt") > F.col("p_dt")))
    neither = F.col("b_dt").isNull() & F.col("p_dt").isNull()
    place_from_b = b_later | (neither & ~in_p)
    return j.select(
        "card_id",
        F.when(in_b, F.col("b_ucl")).otherwise(F.col("p_ucl")).alias("ucl"),
        F.when(in_b, F.col("b_score")).otherwise(F.col("p_score")).alias("score"),
        F.when(place_from_b, F.col("b_pc")).otherwise(F.col("p_pc")).alias("last_postcode"),
        F.when(place_from_b, F.col("b_dt")).otherwise(F.col("p_dt")).alias("last_transaction_dt"),
        F.when(in_b, F.lit(False)).otherwise(F.col("p_mal")).alias("malformed"),
    )
