"""Lenient numeric parsing of text fields that stays valid under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for 20 integer digits and a fraction; exponents are accepted.
_DECIMAL = "decimal(38,18)"


# Digits with an optional fraction and exponent; a cast alone would also take '12d', '0x1p3' or 'inf'.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_BLANKS = " \t\n\r\f\v"


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(_BLANKS))


def truncated_integer(text: Column, to: str = "bigint") -> Column:
    """The number a text spells, truncated toward zero; null when it is not a number.

    Going through a decimal accepts fractions ('1000.99' gives 1000) and the
    exponent form ('1.2345E+04' gives 12345), which a direct integer cast
    rejects.  Values outside the target type give null.
    """
    return text.try_cast(_DECIMAL).try_cast(to)


def is_missing_text(text: Column) -> Column:
    """True for null, blank or 'nan' (any case): the value is simply absent."""
    t = F.lower(_trimmed(text))
    return text.isNull() | (t == "") | (t == "nan")


def lenient_double(text: Column) -> Column:
    """The text as a double; null when missing or not a number, and never NaN."""
    t = _trimmed(text)
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def malformed_number(text: Column) -> Column:
    """True when the text is present but spells no number (for example 'abc')."""
    return ~is_missing_text(text) & ~_trimmed(text).rlike(_NUMBER)
