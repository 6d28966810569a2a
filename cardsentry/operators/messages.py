"""From raw topic records to typed transactions.

A payload is decoded as UTF-8, unescaped, cut down to its single-line JSON
object and parsed with a fixed schema of six text fields; the fields are then
typed leniently, so bad values become null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.functions.keys import normalize_card_key
from cardsentry.functions.numbers import truncated_integer
from cardsentry.functions.text import decode_utf8, extract_json_object, unescape_quotes
from cardsentry.functions.times import parse_transaction_time

TRANSACTION_FIELDS = ["card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt"]
_CORRUPT = "_corrupt_record"
MESSAGE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), True) for f in TRANSACTION_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType(), True)]
)
# Strict JSON: Spark otherwise accepts single-quoted strings and NaN/Infinity tokens.
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false",
                 "allowNonNumericNumbers": "false"}

TYPED_COLUMNS = ["txn_id", "card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt"]


def with_payload_text(raw: DataFrame) -> DataFrame:
    """Add ``txn_id`` (the record id), ``cleaned`` and ``extracted`` text."""
    return (
        raw.withColumn("txn_id", F.col("msg_id"))
        .withColumn("cleaned", unescape_quotes(decode_utf8(F.col("value"))))
        .withColumn("extracted", extract_json_object(F.col("cleaned")))
    )


def with_parsed_fields(raw: DataFrame) -> DataFrame:
    """Add ``parsed`` and the six transaction fields as text (all null when unparsed).

    Only the leading object of the extracted span is read, so two objects back
    to back give the first one.  Anything that is not a JSON object (junk,
    truncated, multi-line or doubly escaped payloads) is ``parsed = false``.
    """
    df = with_payload_text(raw).withColumn("_json", F.from_json("extracted", MESSAGE_SCHEMA, _JSON_OPTIONS))
    parsed = F.col("_json").isNotNull() & F.col(f"_json.{_CORRUPT}").isNull()
    df = df.withColumn("parsed", F.coalesce(parsed, F.lit(False)))
    for f in TRANSACTION_FIELDS:
        df = df.withColumn(f, F.when(F.col("parsed"), F.col(f"_json.{f}")))
    return df.drop("_json")


def with_typed_fields(raw: DataFrame) -> DataFrame:
    """Add the typed transaction columns, keeping the raw ones (``*_text``) alongside.

    card_id loses one trailing '.0'; ids, amount and postcode are the number the
    text spells truncated toward zero; the event time is dd-MM-yyyy HH:mm:ss UTC.
    """
    df = with_parsed_fields(raw)
    for f in TRANSACTION_FIELDS:
        df = df.withColumnRenamed(f, f"{f}_text")
    return (
        df.withColumn("card_id", normalize_card_key(F.col("card_id_text")))
        .withColumn("member_id", truncated_integer(F.col("member_id_text")))
        .withColumn("amount", truncated_integer(F.col("amount_text")))
        .withColumn("postcode", truncated_integer(F.col("postcode_text"), "int"))
        .withColumn("pos_id", truncated_integer(F.col("pos_id_text")))
        .withColumn("transaction_dt", parse_transaction_time(F.col("transaction_dt_text")))
    )


def typed_transactions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed transaction per record; ``keep`` names raw columns to carry along."""
    return with_typed_fields(raw).select(*TYPED_COLUMNS, *keep)


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Records that can never be scored, with the first reason that applies.

    'unreadable' when the payload is not a JSON object, then 'no_amount', then
    'no_time'.  A missing card id is not a reason: the record is scored as an
    unknown card.
    """
    df = with_typed_fields(raw)
    reason = (
        F.when(~F.col("parsed"), F.lit("unreadable"))
        .when(F.col("amount").isNull(), F.lit("no_amount"))
        .when(F.col("transaction_dt").isNull(), F.lit("no_time"))
    )
    return (
        df.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("txn_id", "kafka_partition", "kafka_offset", "reason", "value")
    )


def collapse_retries(raw: DataFrame) -> DataFrame:
    """One row per (msg_key, exact payload bytes): the earliest record and the copy count.

    Tombstones (null payloads) are left out.  The grouping is a hash aggregate
    with map-side partial aggregation, so a hot key is combined before the shuffle.
    """
    return (
        raw.where(F.col("value").isNotNull())
        .groupBy("msg_key", "value")
        .agg(F.min(F.struct("kafka_ts", "msg_id")).alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(F.col("_first.msg_id").alias("msg_id"), "msg_key", "copies")
    )


def partition_offset_audit(raw: DataFrame) -> DataFrame:
    """Per topic partition: offset range, record count, gaps, tombstones, keyless records, times."""
    return (
        raw.groupBy("kafka_partition")
        .agg(
            F.min("kafka_offset").alias("min_offset"),
            F.max("kafka_offset").alias("max_offset"),
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("value").isNull()).alias("tombstones"),
            F.count_if(F.col("msg_key").isNull()).alias("keyless"),
            F.min("kafka_ts").alias("first_ts"),
            F.max("kafka_ts").alias("last_ts"),
        )
        .withColumn("gaps", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
        .select("kafka_partition", "min_offset", "max_offset", "records", "gaps", "tombstones", "keyless",
                "first_ts", "last_ts")
    )
