"""Live screening on shared tables: one profile table and one ledger for every job.

The profile table only grows.  A load adds one version per card and line, and
each GENUINE verdict adds one that moves the card's last place and time.
Versions are ordered by the load they belong to (when it was loaded, its line and
file) and then by arrival, so the order in which files and batches are written
does not matter: a file that arrives late never replaces a newer one.

A load replaces a card's whole profile.  A record therefore depends only on the
load in force when it arrived and on the GENUINE records since that load.  Each
card and load is a chain of its own for the sequential fold, which needs no
third kind of event.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsentry.config import GENUINE, RuleParams, UclParams
from cardsentry.operators.enrich import with_both_coordinates
from cardsentry.operators.ledger import history_ledger_rows, scored_ledger_rows
from cardsentry.operators.messages import typed_transactions
from cardsentry.operators.profiles import build_profiles, parse_profiles
from cardsentry.operators.scoring import score_arrival_order
from cardsentry.sinks.tables import read_batches_before, write_batch_partition

LOAD_KEY = ["loaded_at", "line_no", "load_file"]
VALUES = ["score", "ucl", "last_postcode", "last_transaction_dt", "malformed"]
PROFILE_SCHEMA = ("card_id string, loaded_at timestamp, line_no long, load_file string, moved_at timestamp, txn_id long, "
                  "score double, ucl double, last_postcode int, last_transaction_dt timestamp, malformed boolean, batch_id long")
LEDGER_SCHEMA = ("source string, row_key string, card_id string, member_id long, amount long, postcode int, pos_id long, "
                 "transaction_dt timestamp, status string, entry_id long, batch_id long")
VERDICT_COLUMNS = ["txn_id", "card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt", "profile_loaded_at", "status"]
# What the rules see of a card without a profile.
UNKNOWN = {"score": 0.0, "ucl": 0.0, "last_postcode": None, "last_transaction_dt": None, "malformed": False}
# Loads and history belong to no micro-batch.
BEFORE_ALL = -1


@dataclass(frozen=True)
class SharedTables:
    """Folders of the shared tables below ``root`` (a shared file system)."""

    root: str

    @property
    def profiles(self) -> str:
        return f"{self.root}/profiles"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def verdicts(self) -> str:
        return f"{self.root}/verdicts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def profile_versions(spark: SparkSession, tables: SharedTables, batch_id: int | None = None) -> DataFrame:
    """All profile versions, or those that micro-batch ``batch_id`` may see."""
    return read_batches_before(spark, tables.profiles, batch_id, PROFILE_SCHEMA)


def append_profiles(rows: DataFrame, tables: SharedTables) -> None:
    """Add profile rows (card_id, the load's key and the profile's values); files that are there already are skipped."""
    known = profile_versions(rows.sparkSession, tables).select("load_file").distinct()
    new = rows.where(F.col("card_id").isNotNull()).join(known, "load_file", "left_anti")
    new.select("card_id", *LOAD_KEY, *VALUES).write.mode("append").parquet(f"{tables.profiles}/batch_id={BEFORE_ALL}")


def append_profile_files(lookup_rows: DataFrame, tables: SharedTables) -> None:
    """Add raw lines of profile files as one version each."""
    append_profiles(parse_profiles(lookup_rows), tables)


def put_history(history: DataFrame, tables: SharedTables) -> None:
    """Put loaded history into the ledger, in place of the history that was there."""
    write_batch_partition(history_ledger_rows(history, F.col("row_id").alias("entry_id")), tables.ledger, BEFORE_ALL)


def loads_in_force(versions: DataFrame) -> DataFrame:
    """Each card's loads with the time until which they hold, and the profile as last moved under them.

    A card has few loads, so they are ordered in a window; its many moves are
    reduced to the last one before that.
    """
    newest = versions.groupBy("card_id", *LOAD_KEY).agg(F.max(F.struct("moved_at", "txn_id", *VALUES)).alias("p"))
    until = F.lead("loaded_at").over(Window.partitionBy("card_id").orderBy(*LOAD_KEY))
    held = newest.withColumn("until", until).where(F.col("until").isNull() | (F.col("until") > F.col("loaded_at")))
    return held.select("card_id", *LOAD_KEY, "until", *[f"p.{c}" for c in VALUES])


def current_profiles(versions: DataFrame) -> DataFrame:
    """The profile of each card after all loads and moves."""
    return loads_in_force(versions).where("until is null").drop("until")


def screen(txns: DataFrame, versions: DataFrame, coords: DataFrame, params: RuleParams = RuleParams()) -> DataFrame:
    """Score typed transactions in arrival order, each against its card's profile at that moment.

    Adds the rules' columns, ``profile_loaded_at`` and the key and values of the
    load in force (``in_...``, null for unknown cards).
    """
    loads = loads_in_force(versions)
    loads = loads.select(*[F.col(c).alias(f"in_{c}") for c in loads.columns])
    arrived = F.col("kafka_ts")
    in_force = (F.col("card_id") == F.col("in_card_id")) & (arrived >= F.col("in_loaded_at")) & (
        F.col("in_until").isNull() | (arrived < F.col("in_until")))
    joined = txns.join(loads, in_force, "left")
    matched = F.col("in_card_id").isNotNull()
    types = dict(joined.dtypes)
    known = joined.withColumns(
        {c: F.when(matched, F.col(f"in_{c}")).otherwise(F.lit(v).cast(types[f"in_{c}"])) for c, v in UNKNOWN.items()})
    chain = F.concat_ws("/", "card_id", F.unix_micros("in_loaded_at"), "in_line_no", "in_load_file")
    chained = known.withColumn("card", F.col("card_id")).withColumn("card_id", F.when(matched, chain).otherwise(F.col("card_id")))
    scored = score_arrival_order(with_both_coordinates(chained, coords), params)
    return scored.withColumn("card_id", F.col("card")).withColumn("profile_loaded_at", F.col("in_loaded_at"))


def moved_profiles(scored: DataFrame) -> DataFrame:
    """One profile version per GENUINE row, with the row's place and time."""
    return scored.where(F.col("status") == GENUINE).select(
        "card_id", *[F.col(f"in_{c}").alias(c) for c in LOAD_KEY], F.col("kafka_ts").alias("moved_at"), "txn_id",
        F.col("in_score").alias("score"), F.col("in_ucl").alias("ucl"), F.col("postcode").alias("last_postcode"),
        F.col("transaction_dt").alias("last_transaction_dt"), F.col("in_malformed").alias("malformed"))


def screen_batch_fn(tables: SharedTables, coords: DataFrame, params: RuleParams = RuleParams()):
    """The ``foreachBatch`` function: score one micro-batch and write its partitions of the shared tables.

    It reads loads and earlier batches only and replaces its own partitions, so a
    replayed batch leaves the tables as they were.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        txns = typed_transactions(batch, ("kafka_ts",))
        scored = screen(txns, profile_versions(spark, tables, batch_id), coords, params)
        kept = [*dict.fromkeys([*VERDICT_COLUMNS, "kafka_ts", *[f"in_{c}" for c in (*LOAD_KEY, "score", "ucl", "malformed")]])]
        # Written first and read back, so that all tables derive from one result.
        verdicts = spark.read.parquet(write_batch_partition(scored.select(*kept), tables.verdicts, batch_id))
        write_batch_partition(scored_ledger_rows(verdicts, F.col("txn_id").alias("entry_id")), tables.ledger, batch_id)
        write_batch_partition(moved_profiles(verdicts), tables.profiles, batch_id)

    return process


def start_screening(messages: DataFrame, coords: DataFrame, tables: SharedTables, params: RuleParams = RuleParams(),
                    available_now: bool = True) -> StreamingQuery:
    """Start screening a message stream against the shared tables; a restart goes on after the last finished batch.

    Profiles loaded while it runs count from the next micro-batch on, for the
    records that arrive after them.
    """
    writer = messages.writeStream.foreachBatch(screen_batch_fn(tables, coords, params)).option("checkpointLocation", tables.checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def refresh_from_ledger(spark: SparkSession, tables: SharedTables, scores: DataFrame, load_name: str, loaded_at: dt.datetime,
                        limits: UclParams = UclParams()) -> DataFrame:
    """Rebuild all profiles from the ledger, history and live verdicts alike, and add them as one load.

    Live rows count as newer than history of the same time.  Returns the rebuilt
    profiles with n_amounts, the rows behind each limit, and n_live, those of
    them that were scored live.
    """
    ledger = read_batches_before(spark, tables.ledger, None, LEDGER_SCHEMA)
    live = F.col("source") != "history"
    ordered = ledger.withColumn("row_id", F.struct(live, F.col("entry_id")))
    built = build_profiles(ordered, scores, limits, n_live=F.count_if(live).cast("int")).checkpoint()
    append_profiles(built.withColumns({"loaded_at": F.lit(loaded_at), "line_no": F.lit(0).cast("long"), "load_file": F.lit(load_name),
                                       "malformed": F.lit(False)}), tables)
    return built
