"""Timestamp parsing for the two text layouts the inputs use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsentry.config import (
    PROFILE_TIME_ISO_FORMAT,
    PROFILE_TIME_PLAIN_FORMAT,
    TRANSACTION_TIME_FORMAT,
)

# Shape checks make the parse strict: exact digit counts and nothing around them.
_DAY_FIRST_SHAPE = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}$"
_ISO_MILLIS_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
_PLAIN_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_transaction_time(text: Column) -> Column:
    """Read dd-MM-yyyy HH:mm:ss in the session zone (UTC); null when invalid.

    Impossible calendar dates (31-02-2024) and any other layout give null.
    """
    return F.when(
        text.rlike(_DAY_FIRST_SHAPE),
        F.try_to_timestamp(text, F.lit(TRANSACTION_TIME_FORMAT)),
    )


def parse_profile_time(text: Column) -> Column:
    """Read ISO with milliseconds and a literal Z, or date space time, to whole seconds."""
    iso = F.when(text.rlike(_ISO_MILLIS_SHAPE), F.try_to_timestamp(text, F.lit(PROFILE_TIME_ISO_FORMAT)))
    plain = F.when(text.rlike(_PLAIN_SHAPE), F.try_to_timestamp(text, F.lit(PROFILE_TIME_PLAIN_FORMAT)))
    return F.date_trunc("second", F.coalesce(iso, plain))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (negative when ``later`` is older)."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def exact_seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
