"""Live scoring: the transaction stream scored in arrival order with feedback.

Each micro-batch is scored inside ``foreachBatch`` by the same sequential fold
as the batch jobs, ordered by arrival (kafka_ts, msg_id).  Card state lives in
the profile table: a batch reads the loaded profiles plus the versions earlier
batches wrote, and writes its own versions, ledger rows and verdicts as
partitions named after its batch id.  A replayed batch therefore reads the
same state and overwrites exactly its own output, and the checkpoint makes a
restart resume after the last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardsentry.config import FRAUD, GENUINE, RuleParams
from cardsentry.operators.ledger import scored_ledger_rows
from cardsentry.operators.messages import typed_transactions
from cardsentry.operators.profiles import latest_profiles, parse_profiles
from cardsentry.operators.scoring import enrich_transactions, score_arrival_order
from cardsentry.sources.tables import spread_scan
from cardsentry.sinks.tables import path_exists, read_batches_before, read_table, replace_table, write_batch_partition

KAFKA_COLUMNS = ("kafka_ts", "kafka_partition", "kafka_offset")
VERDICT_COLUMNS = [
    "txn_id", "card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt", "status",
    "kafka_ts", "kafka_partition", "kafka_offset", "matched", "over_ucl", "low_score", "too_fast",
    "last_postcode", "last_transaction_dt", "time_diff_hours_abs", "distance_km", "speed",
]
EMIT_COLUMNS = ["txn_id", "card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt", "status"]
STATE_SCHEMA = T.StructType([
    T.StructField("card_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("ucl", T.DoubleType()),
    T.StructField("last_postcode", T.IntegerType()),
    T.StructField("last_transaction_dt", T.TimestampType()),
    T.StructField("malformed", T.BooleanType()),
    # The record that moved the profile; null for loaded profiles.
    T.StructField("moved_at", T.TimestampType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])
VERDICT_WINDOW = "10 minutes"


@dataclass(frozen=True)
class ScoringLayout:
    """Folders of one live-scoring deployment below ``root`` (a shared file system)."""

    root: str

    @property
    def loaded_profiles(self) -> str:
        return f"{self.root}/profiles/loaded"

    @property
    def stream_profiles(self) -> str:
        return f"{self.root}/profiles/stream"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def verdicts(self) -> str:
        return f"{self.root}/verdicts"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def verdict_counts(self) -> str:
        return f"{self.root}/verdict_counts"

    @property
    def emitted(self) -> str:
        return f"{self.root}/emitted"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def publish_starting_profiles(current: DataFrame, layout: ScoringLayout) -> None:
    """Store current profiles (one row per card) as the stream's starting state."""
    cols = ["card_id", "score", "ucl", "last_postcode", "last_transaction_dt", "malformed"]
    replace_table(current.select(*cols).withColumn("through_batch", F.lit(-1).cast("long")), layout.loaded_profiles)


def publish_loaded_profiles(lookup_rows: DataFrame, layout: ScoringLayout) -> None:
    """Store the current profiles of the raw profile loads as the stream's starting state."""
    publish_starting_profiles(latest_profiles(parse_profiles(lookup_rows)), layout)


def state_before(spark: SparkSession, layout: ScoringLayout, batch_id: int) -> DataFrame:
    """Current profile per card as batch ``batch_id`` must see it: loads, then earlier batches.

    The loaded snapshot already holds every batch up to its ``through_batch``,
    so only later batches' versions are read.
    """
    loaded = read_table(spark, layout.loaded_profiles)
    # One number: the last batch the snapshot folds in.
    through = loaded.agg(F.max("through_batch")).first()[0]
    through = -1 if through is None else int(through)
    loaded = loaded.withColumns({"batch_id": F.lit(-1).cast("long"), "moved_at": F.lit(None).cast("timestamp"),
                                 "txn_id": F.lit(None).cast("long")})
    streamed = read_batches_before(spark, layout.stream_profiles, batch_id, STATE_SCHEMA).where(
        F.col("batch_id") > F.lit(through))
    both = loaded.select(*STATE_SCHEMA.names).unionByName(streamed.select(*STATE_SCHEMA.names))
    cols = ["score", "ucl", "last_postcode", "last_transaction_dt", "malformed"]
    return both.groupBy("card_id").agg(F.max(F.struct("batch_id", "moved_at", "txn_id", *cols)).alias("_s")).select(
        "card_id", *[F.col(f"_s.{c}").alias(c) for c in cols]
    )


def compact_stream_state(spark: SparkSession, layout: ScoringLayout, through_batch: int) -> None:
    """Fold the versions of batches up to ``through_batch`` into a new loaded snapshot.

    Run it between micro-batches (or from the batch function) to keep each
    batch's state read bounded; it publishes a new snapshot and deletes nothing.
    """
    state = state_before(spark, layout, through_batch + 1)
    replace_table(state.withColumn("through_batch", F.lit(through_batch).cast("long")), layout.loaded_profiles)


def advanced_state(verdicts: DataFrame, state: DataFrame) -> DataFrame:
    """New profile versions: each GENUINE row moves its card's place and time."""
    moved = verdicts.where(F.col("status") == GENUINE).select(
        "card_id", F.col("postcode").alias("last_postcode"), F.col("transaction_dt").alias("last_transaction_dt"),
        F.col("kafka_ts").alias("moved_at"), "txn_id")
    return moved.join(state.select("card_id", "score", "ucl", "malformed"), "card_id").select(
        "card_id", "score", "ucl", "last_postcode", "last_transaction_dt", "malformed", "moved_at", "txn_id"
    )


def verdict_window_counts(verdicts: DataFrame) -> DataFrame:
    """Partial counts per ten-minute event-time window and status for one batch."""
    return verdicts.where(F.col("transaction_dt").isNotNull()).groupBy(
        F.window("transaction_dt", VERDICT_WINDOW).start.alias("window_start"), "status"
    ).agg(F.count(F.lit(1)).alias("n"))


def fraud_alerts(verdicts: DataFrame) -> DataFrame:
    """FRAUD verdicts with whether the card is known and which rules fired."""
    return verdicts.where(F.col("status") == FRAUD).select(
        "txn_id", "card_id", "amount", "transaction_dt", "matched", "over_ucl", "low_score", "too_fast"
    )


def emit_rows(rows: DataFrame, layout: ScoringLayout, batch_id: int, sink_format: str | None,
              sink_options: dict[str, str] | None) -> None:
    """Send one batch of verdict rows to the configured sink (none when ``sink_format`` is None).

    'parquet' writes the batch's own partition below ``path`` (replay-safe);
    any other format is appended through its batch writer, e.g. 'console'.
    """
    options = dict(sink_options or {})
    if sink_format is None:
        return
    if sink_format == "parquet":
        write_batch_partition(rows, options.pop("path", layout.emitted), batch_id)
    elif sink_format == "console":
        rows.write.format("console").options(**options).save()
    else:
        rows.write.format(sink_format).options(**options).mode("append").save()


def score_batch_fn(layout: ScoringLayout, coords: DataFrame, params: RuleParams = RuleParams(),
                   sink_format: str | None = None, sink_options: dict[str, str] | None = None,
                   compact_every: int | None = None):
    """The ``foreachBatch`` function: score one micro-batch and write its partitions.

    ``compact_every`` folds the state of all earlier batches into the loaded
    snapshot every that many batches, so each batch reads a bounded number of state partitions; only
    committed batches are folded, so a replayed batch still sees its own input state.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_stream_state(spark, layout, batch_id - 1)
        state = state_before(spark, layout, batch_id)
        txns = typed_transactions(spread_scan(batch), KAFKA_COLUMNS)
        scored = score_arrival_order(enrich_transactions(txns, state, coords), params)
        # The verdicts are written first and read back, so every later write of
        # this batch derives from one materialised result.
        target = write_batch_partition(scored.select(*VERDICT_COLUMNS), layout.verdicts, batch_id)
        verdicts = spark.read.parquet(target)
        write_batch_partition(scored_ledger_rows(verdicts), layout.ledger, batch_id)
        write_batch_partition(advanced_state(verdicts, state), layout.stream_profiles, batch_id)
        write_batch_partition(fraud_alerts(verdicts), layout.alerts, batch_id)
        write_batch_partition(verdict_window_counts(verdicts), layout.verdict_counts, batch_id)
        emit_rows(verdicts.select(*EMIT_COLUMNS), layout, batch_id, sink_format, sink_options)

    return process


def start_stream_scoring(
    messages: DataFrame,
    starting_profiles: DataFrame,
    coords: DataFrame,
    layout: ScoringLayout,
    params: RuleParams = RuleParams(),
    available_now: bool = True,
    sink_format: str | None = None,
    sink_options: dict[str, str] | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start scoring the message stream.

    ``starting_profiles`` (current profile per card) is published as the
    starting state on the first start only; a restart continues from the
    stored state.  ``coords`` holds usable (postcode, lat, lon).
    """
    spark = messages.sparkSession
    if not path_exists(spark, layout.loaded_profiles):
        publish_starting_profiles(starting_profiles, layout)
    writer = messages.writeStream.foreachBatch(
        score_batch_fn(layout, coords, params, sink_format, sink_options, compact_every)
    ).option("checkpointLocation", layout.checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_verdicts(spark: SparkSession, layout: ScoringLayout) -> DataFrame:
    """Every verdict written so far, one row per record."""
    return spark.read.parquet(layout.verdicts)
