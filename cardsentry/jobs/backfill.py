"""Backfill: sequential scoring of a bounded range of stored messages in time slices.

Records are cut into slices of event time.  Slices are scored one after the
other; each is folded in (transaction_dt, txn_id) order per card, starts from
the profiles the slice before it left, and hands on its own.  The verdicts equal
one sequential run over all records, whatever the slice length.  Every slice's
outputs are written before a marker file; a restarted backfill skips slices that
have a marker.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.config import GENUINE, RuleParams
from cardsentry.operators.enrich import coordinate_lookup
from cardsentry.operators.ledger import scored_ledger_rows
from cardsentry.operators.messages import typed_transactions
from cardsentry.operators.scoring import enrich_transactions, score_sequential, score_snapshot
from cardsentry.sinks.tables import mark_done, path_exists, read_table, replace_table, write_batch_partition

VERDICT_COLUMNS = ["txn_id", "card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt", "status"]
_NO_TIME_SLICE = 1 << 40
# Rows of a slice per task, and the most rows of one card that a task takes; busier cards are cut.
TASK_ROWS = 25_000
WHOLE_CARD_ROWS = 200_000


@dataclass(frozen=True)
class BackfillLayout:
    """Folders of one backfill run below ``root``."""

    root: str

    @property
    def recorded_input(self) -> str:
        return f"{self.root}/recorded-input"

    @property
    def inputs(self) -> str:
        return f"{self.root}/typed"

    @property
    def loaded_profiles(self) -> str:
        return f"{self.root}/profiles/loaded"

    @property
    def state(self) -> str:
        return f"{self.root}/profiles/slices"

    @property
    def verdicts(self) -> str:
        return f"{self.root}/verdicts"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    def done(self, slice_id: int) -> str:
        return f"{self.root}/done/slice={slice_id}"


def _state_after(spark: SparkSession, layout: BackfillLayout, slice_id: int | None) -> DataFrame:
    """Profile per card as slice ``slice_id`` left it; the loaded profiles before the first slice."""
    if slice_id is None:
        return read_table(spark, layout.loaded_profiles)
    return spark.read.parquet(f"{layout.state}/batch_id={slice_id}")


def _moved(state: DataFrame, verdicts: DataFrame) -> DataFrame:
    """All profiles, those of cards with GENUINE verdicts at the place and time of the newest one."""
    last = verdicts.where(F.col("status") == GENUINE).groupBy("card_id").agg(
        F.max(F.struct("transaction_dt", "txn_id", "postcode")).alias("_g"))
    moved = F.col("_g").isNotNull()
    return state.join(last, "card_id", "left").withColumns({
        "last_postcode": F.when(moved, F.col("_g.postcode")).otherwise(F.col("last_postcode")),
        "last_transaction_dt": F.when(moved, F.col("_g.transaction_dt")).otherwise(F.col("last_transaction_dt")),
    }).select(*state.columns)


def _score_slice(enriched: DataFrame, params: RuleParams, records: int, busiest: int) -> DataFrame:
    """Sequential verdicts of a slice of ``records`` rows, ``busiest`` of them on one card.

    The session's number of partitions is meant for whole tables, so a slice gets as many as its rows need.
    """
    most = int(enriched.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return score_sequential(enriched, params, min(most, -(-records // TASK_ROWS)), whole_cards=busiest <= WHOLE_CARD_ROWS)


def record_input(messages: DataFrame, layout: BackfillLayout, slice_seconds: int) -> None:
    """Note which records and slice length a run has; refuse to resume it with others."""
    spark = messages.sparkSession
    found = messages.agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.xxhash64(*messages.columns).cast("decimal(38,0)")), F.lit(0)).cast("string").alias("checksum"),
    ).withColumn("slice_seconds", F.lit(slice_seconds)).first()
    if not path_exists(spark, layout.recorded_input):
        replace_table(spark.createDataFrame([found], "records long, checksum string, slice_seconds int"), layout.recorded_input)
    elif tuple(read_table(spark, layout.recorded_input).first()) != tuple(found):
        raise ValueError(f"{layout.root} holds a backfill of other records or another slice length; give this one its own name")


def run_backfill(
    messages: DataFrame,
    starting_profiles: DataFrame,
    coords: DataFrame,
    layout: BackfillLayout,
    slice_seconds: int = 86_400,
    params: RuleParams = RuleParams(),
    profile_table: str | None = None,
) -> DataFrame:
    """Score every record slice by slice (resuming finished work) and return all verdicts.

    ``starting_profiles`` is the current profile per card before the range;
    ``coords`` holds usable (postcode, lat, lon).  With ``profile_table``, the
    final card state is appended to that versioned profile table as a new load.
    A folder that holds a run over other records is refused with a ValueError.
    Without records there are no verdicts, and the profile table stays as it is.
    """
    spark = messages.sparkSession
    record_input(messages, layout, slice_seconds)
    typed = typed_transactions(messages).withColumn(
        "slice_id",
        F.coalesce(F.floor(F.unix_seconds("transaction_dt") / F.lit(slice_seconds)).cast("long"),
                   F.lit(_NO_TIME_SLICE).cast("long")),
    )
    if not path_exists(spark, f"{layout.inputs}/_SUCCESS"):
        typed.write.mode("overwrite").partitionBy("slice_id").parquet(layout.inputs)
    if not path_exists(spark, layout.loaded_profiles):
        cols = ["card_id", "score", "ucl", "last_postcode", "last_transaction_dt", "malformed"]
        replace_table(starting_profiles.select(*cols), layout.loaded_profiles)
    inputs = spark.read.schema(typed.schema).parquet(layout.inputs)
    # Two numbers per slice come back to drive the loop: its records, and those of its busiest card.
    per_card = inputs.groupBy("slice_id", "card_id").count()
    sizes = {r.slice_id: (r.records, r.busiest) for r in per_card.groupBy("slice_id").agg(
        F.sum("count").alias("records"), F.max("count").alias("busiest")).collect()}
    slices = sorted(sizes)
    if not slices:
        nothing = enrich_transactions(inputs.drop("slice_id"), read_table(spark, layout.loaded_profiles), coords)
        return score_snapshot(nothing, params).select(*VERDICT_COLUMNS)
    # Parsed once, not again by every slice.
    coords = coordinate_lookup(coords.checkpoint())
    before = None
    for slice_id in slices:
        if not path_exists(spark, layout.done(slice_id)):
            state = _state_after(spark, layout, before)
            rows = inputs.where(F.col("slice_id") == slice_id).drop("slice_id")
            enriched = enrich_transactions(rows, state, coords)
            scored = (score_snapshot(enriched, params) if slice_id == _NO_TIME_SLICE
                      else _score_slice(enriched, params, *sizes[slice_id]))
            target = write_batch_partition(scored.select(*VERDICT_COLUMNS), layout.verdicts, slice_id)
            verdicts = spark.read.parquet(target)
            write_batch_partition(scored_ledger_rows(verdicts), layout.ledger, slice_id)
            write_batch_partition(_moved(state, verdicts), layout.state, slice_id)
            mark_done(spark, layout.done(slice_id))
        before = slice_id
    if profile_table is not None:
        # The state the last slice handed on becomes one new load of the profile table.
        from cardsentry.jobs.loads import append_profile_versions

        final = _state_after(spark, layout, slices[-1])
        append_profile_versions(spark, profile_table, final, f"backfill-{layout.root.rstrip('/').split('/')[-1]}")
    return spark.read.parquet(layout.verdicts).select(*VERDICT_COLUMNS)
