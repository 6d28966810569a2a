"""History CSV exports: splitting, header and bad-line handling, numbering and typing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.keys import normalize_card_key
from cardsentry.functions.numbers import truncated_integer
from cardsentry.functions.times import parse_transaction_time
from cardsentry.operators.ordering import dense_index

HISTORY_FIELDS = ["card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt", "status"]
# One field behind a comma: quoted up to its closing quote, or else up to the next comma.
# Nothing is read twice, so the time is linear in the line's length.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'
_TRAILING_SPACE = r"\s+$"
HEADER_FIELD = "card_id"

HISTORY_LOAD_COLUMNS = ["row_id", "card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt", "status"]


def _unquote(field):
    """Strip one pair of surrounding quotes and undo doubled quotes, as CSV does."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (CSV fields of the right-trimmed line), ``n_fields`` and ``is_header``."""
    stripped = F.regexp_replace(F.col("line"), _TRAILING_SPACE, "")
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), stripped), F.lit(_FIELD), 1), _unquote)
    return (
        lines.withColumn("_stripped", stripped)
        .withColumn("fields", fields)
        .withColumn("n_fields", F.size("fields").cast("int"))
        .withColumn("is_header", F.coalesce(F.col("fields")[0] == F.lit(HEADER_FIELD), F.lit(False)))
    )


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop lines whose right-trimmed text has exactly 'card_id' before its first comma."""
    first = F.substring_index(F.regexp_replace(F.col("line"), _TRAILING_SPACE, ""), ",", 1)
    return lines.where(~(first == F.lit(HEADER_FIELD)))


def parse_history(lines: DataFrame) -> DataFrame:
    """The seven text fields of every accepted line (not a header, at least seven fields)."""
    df = split_lines(lines).where(~F.col("is_header") & (F.col("n_fields") >= 7))
    return df.select("file_name", "line_no", *[F.col("fields")[i].alias(f) for i, f in enumerate(HISTORY_FIELDS)])


def quarantine_history(lines: DataFrame) -> DataFrame:
    """Lines that cannot be loaded: blank, or fewer than seven fields, with the raw text."""
    df = split_lines(lines).where(~F.col("is_header") & (F.col("n_fields") < 7))
    reason = F.when(F.col("_stripped") == "", F.lit("blank")).otherwise(F.lit("short"))
    return df.select("file_name", "line_no", reason.alias("reason"), "n_fields", "line")


def number_history(parsed: DataFrame) -> DataFrame:
    """Add ``row_id``: 0, 1, 2, ... over accepted lines in (file_name, line_no) order."""
    return dense_index(parsed, ["file_name"], "line_no", "row_id", start=0)


def type_history(numbered: DataFrame) -> DataFrame:
    """Typed ledger rows: normalised card key, truncated numbers, parsed time, upper-case status."""
    return numbered.select(
        "row_id",
        normalize_card_key(F.col("card_id")).alias("card_id"),
        truncated_integer(F.col("member_id")).alias("member_id"),
        truncated_integer(F.col("amount")).alias("amount"),
        truncated_integer(F.col("postcode"), "int").alias("postcode"),
        truncated_integer(F.col("pos_id")).alias("pos_id"),
        parse_transaction_time(F.col("transaction_dt")).alias("transaction_dt"),
        F.upper(F.trim(F.col("status"))).alias("status"),
    )


def load_history(lines: DataFrame) -> DataFrame:
    """Accepted history lines as numbered, typed ledger rows.

    Numbering reads the accepted lines twice (block sizes, then positions), so
    they are checkpointed once instead of splitting every line twice.
    """
    return type_history(number_history(parse_history(lines).checkpoint(eager=True)))


def label_stats(history: DataFrame) -> DataFrame:
    """Per card: label counts, fraud share and first and last transaction time."""
    st = F.col("status")
    g = (
        history.where(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(st == "GENUINE").alias("n_genuine"),
            F.count_if(st == "FRAUD").alias("n_fraud"),
            F.count_if(~st.isin("GENUINE", "FRAUD") | st.isNull()).alias("n_other"),
            F.min("transaction_dt").alias("first_dt"),
            F.max("transaction_dt").alias("last_dt"),
        )
    )
    labelled = F.col("n_genuine") + F.col("n_fraud")
    share = F.when(labelled > 0, F.col("n_fraud") / labelled)
    return g.select("card_id", "n_rows", "n_genuine", "n_fraud", "n_other", share.alias("fraud_share"),
                    "first_dt", "last_dt")


def duplicate_exports(parsed_numbered: DataFrame) -> DataFrame:
    """Groups of accepted lines identical in all seven fields that occur more than once."""
    return (
        parsed_numbered.groupBy(*HISTORY_FIELDS)
        .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("first_row_id", "card_id", "transaction_dt", "copies")
    )
