"""Column helpers that turn a raw message payload into JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A backslash followed by a double quote, as a Java regular expression.
ESCAPED_QUOTE = r'\\"'
# From a brace to the last brace on the same line ('.' never crosses a line break).
JSON_OBJECT_SPAN = r"\{.*\}"


def decode_utf8(value: Column) -> Column:
    """Payload bytes as text; null for a null payload or bytes that are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def unescape_quotes(text: Column) -> Column:
    """Replace every backslash-quote pair by a plain quote, left to right without overlap."""
    return F.regexp_replace(text, ESCAPED_QUOTE, '"')


def extract_json_object(text: Column) -> Column:
    """The leftmost, longest single-line span from '{' to '}'; '' when there is none."""
    return F.regexp_extract(text, JSON_OBJECT_SPAN, 0)


def clean_payload(value: Column) -> Column:
    """Decode, unescape and cut out the JSON object of a raw payload."""
    return extract_json_object(unescape_quotes(decode_utf8(value)))
