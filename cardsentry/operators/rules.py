"""The three screening rules and the verdict that combines them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.config import ERROR, FRAUD, GENUINE, RuleParams


def over_ucl(amount: Column, ucl: Column) -> Column:
    """Amount above the control limit; equal passes and a null on either side passes."""
    return F.coalesce(amount > ucl, F.lit(False))


def low_score(score: Column, params: RuleParams = RuleParams()) -> Column:
    """Credit score below the minimum; the minimum itself and a null score pass."""
    return F.coalesce(score < F.lit(params.min_score), F.lit(False))


def too_fast(speed: Column, params: RuleParams = RuleParams()) -> Column:
    """Implied speed above the maximum; the maximum, -1 (no elapsed time) and null pass."""
    return F.coalesce(speed > F.lit(params.max_speed_kmh), F.lit(False))


def unusable(amount: Column, transaction_dt: Column, malformed: Column) -> Column:
    """Input that cannot be scored: no amount, no event time, or a malformed profile."""
    return amount.isNull() | transaction_dt.isNull() | F.coalesce(malformed, F.lit(False))


def verdict(is_unusable: Column, *flags: Column) -> Column:
    """'error' for unusable input, 'FRAUD' when any flag fires, else 'GENUINE'."""
    any_flag = flags[0]
    for f in flags[1:]:
        any_flag = any_flag | f
    return F.when(is_unusable, F.lit(ERROR)).when(any_flag, F.lit(FRAUD)).otherwise(F.lit(GENUINE))


def with_rule_flags(df: DataFrame, params: RuleParams = RuleParams()) -> DataFrame:
    """Add over_ucl, low_score, too_fast, is_error and status from enriched columns."""
    return (
        df.withColumn("over_ucl", over_ucl(F.col("amount"), F.col("ucl")))
        .withColumn("low_score", low_score(F.col("score"), params))
        .withColumn("too_fast", too_fast(F.col("speed"), params))
        .withColumn("is_error", unusable(F.col("amount"), F.col("transaction_dt"), F.col("malformed")))
        .withColumn("status", verdict(F.col("is_error"), F.col("over_ucl"), F.col("low_score"), F.col("too_fast")))
    )
