"""Backtest of the screening rules on labelled history.

Every row is judged by what was known before it: the control limit of the card's
newest earlier genuine amounts, and the place and time of its newest earlier
genuine row.  Rows are range-partitioned on (card, time), so a busy card spans
several tasks.  Each partition reports the last genuine rows of its last card in
one row, and these are handed on to the partitions after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.config import FRAUD, GENUINE, RuleParams, UclParams
from cardsentry.functions.geo import elapsed_hours, great_circle_km, travel_speed
from cardsentry.operators.enrich import attach_coordinates
from cardsentry.operators.rules import low_score, over_ucl, too_fast
from cardsentry.tasks import ship_with_tasks

ship_with_tasks(__name__)

RULES = ("over_ucl", "low_score", "too_fast", "any")
# What is remembered of a genuine row.
_MEMORY = ("amount", "seconds", "lat", "lon")


def _remembered(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([pc.cast(batch[c], pa.float64(), safe=False).to_numpy(zero_copy_only=False) for c in _MEMORY])


class _Recent:
    """The newest genuine rows of the card that is being read."""

    def __init__(self, n: int, card: str | None = None, rows: np.ndarray | None = None):
        self.n, self.card, self.rows = n, card, np.zeros((4, 0)) if rows is None else rows

    def take(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All genuine rows at hand, and for each row of ``batch`` the part of them that is its card's past."""
        cards = batch["card_id"].dictionary_encode()
        codes, genuine = cards.indices.to_numpy(), batch["genuine"].to_numpy(zero_copy_only=False)
        names = cards.dictionary
        if names[codes[0]].as_py() != self.card:
            self.rows = self.rows[:, :0]
        held = self.rows.shape[1]
        known = np.hstack([self.rows, _remembered(batch)[:, genuine]])
        until = held + np.cumsum(genuine) - genuine
        first = np.flatnonzero(np.diff(codes, prepend=-1))
        since = np.repeat(np.where(first == 0, 0, until[first]), np.diff(np.append(first, len(codes))))
        self.card, self.rows = names[codes[-1]].as_py(), known[:, max(since[-1], known.shape[1] - self.n) :]
        return known, since, until


def _last_rows(n: int):
    """One row per partition: its first and last card and the last card's newest genuine rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent, first = _Recent(n), None
        for batch in batches:
            if batch.num_rows:
                first = first or batch["card_id"][0].as_py()
                recent.take(batch)
        if first:
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "first": first, "last": recent.card, "rows": recent.rows.tolist()}])

    return run


def _judge(n: int, sigmas: float, carried: dict[int, tuple[str, list]]):
    """Add each row's limit and its newest earlier genuine place and time; rows without a past go."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        card, rows = carried.get(TaskContext.get().partitionId(), (None, None))
        recent = _Recent(n, card, None if rows is None else np.array(rows).reshape(4, -1))
        for batch in batches:
            if not batch.num_rows:
                continue
            known, since, until = recent.take(batch)
            judged = np.flatnonzero(until > since)
            since, until = since[judged], until[judged]
            at = until[:, None] - 1 - np.arange(n)
            real = at >= since[:, None]
            amounts, seen = np.where(real, known[0][at * real], 0.0), real.sum(1)
            mean = amounts.sum(1) / seen
            spread = np.sqrt((np.where(real, amounts - mean[:, None], 0.0) ** 2).sum(1) / seen)
            _, seconds, lat, lon = known[:, until - 1] if len(judged) else np.zeros((4, 0))
            kept = batch.take(pa.array(judged))
            places = [pa.array(v, mask=np.isnan(v)) for v in (lat, lon)]
            yield pa.record_batch([*kept.columns, pa.array(mean + sigmas * spread), pa.array(seconds), *places],
                                  names=[*kept.schema.names, "ucl", "last_seconds", "last_lat", "last_lon"])

    return run


def with_card_past(rows: DataFrame, params: UclParams = UclParams()) -> DataFrame:
    """Rows that follow a genuine row of their card, with ``ucl``, ``last_seconds``, ``last_lat`` and ``last_lon``.

    ``rows`` has card_id, seconds, row_id, amount (none of them null), genuine,
    lat and lon; the order within a card is (seconds, row_id).
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["card_id", "seconds", "row_id"]
    # Partition numbers tie neighbours together, so the cut is kept in the shared folder.
    ranged = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint()
    ends = ranged.mapInArrow(_last_rows(params.n), "part long, first string, last string, rows array<array<double>>")
    carried, card, held = {}, None, np.zeros((4, 0))
    for r in sorted(ends.collect(), key=lambda r: r.part):  # one row of a few numbers per partition
        if r.first == card:
            carried[r.part] = (card, held.tolist())
        own = np.array(r.rows).reshape(4, -1)
        held = np.hstack([held, own])[:, -params.n :] if r.first == r.last == card else own
        card = r.last
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranged.schema.fields)
    return ranged.mapInArrow(_judge(params.n, params.k, carried), f"{types}, ucl double, last_seconds double, last_lat double, last_lon double")


def judge_history(history: DataFrame, scores: DataFrame, coords: DataFrame, rules: RuleParams = RuleParams(),
                  limits: UclParams = UclParams()) -> DataFrame:
    """Labelled history rows with the three rules' flags, as the rules would have judged them at the time.

    Only rows with a card, an amount and a time count, and only those after the
    card's first genuine row are judged.
    """
    usable = history.where(F.col("status").isin(GENUINE, FRAUD) & F.col("card_id").isNotNull() & F.col("amount").isNotNull()
                           & F.col("transaction_dt").isNotNull())
    placed = attach_coordinates(usable, coords, "postcode", "lat", "lon").select(
        "card_id", F.unix_seconds("transaction_dt").alias("seconds"), "row_id", "member_id", "amount", "status",
        (F.col("status") == GENUINE).alias("genuine"), "lat", "lon")
    known = with_card_past(placed, limits).join(scores.select("member_id", "score"), "member_id", "left")
    km = great_circle_km(F.col("last_lat"), F.col("last_lon"), F.col("lat"), F.col("lon"))
    now, last = (F.timestamp_seconds(F.col(c).cast("long")) for c in ("seconds", "last_seconds"))
    speed = travel_speed(km, F.abs(elapsed_hours(now, last)))
    return known.select(
        "row_id", "card_id", "member_id", now.alias("transaction_dt"), "amount", "status", "ucl", "score", speed.alias("speed"),
        over_ucl(F.col("amount"), F.col("ucl")).alias("over_ucl"), low_score(F.col("score"), rules).alias("low_score"),
        too_fast(speed, rules).alias("too_fast"))


def rule_hits(judged: DataFrame) -> DataFrame:
    """Per rule, and for any of them: frauds caught, genuine rows flagged, recall and precision."""
    flags = {r: F.col(r) for r in RULES[:3]} | {"any": F.col("over_ucl") | F.col("low_score") | F.col("too_fast")}
    fraud = F.col("status") == FRAUD
    counts = judged.agg(
        F.count_if(fraud).alias("n_fraud"), F.count_if(~fraud).alias("n_genuine"),
        F.array(*[F.struct(F.lit(r).alias("rule"), F.count_if(fraud & f).alias("fraud_hits"), F.count_if(~fraud & f).alias("genuine_hits"))
                  for r, f in flags.items()]).alias("hits"))
    rows = counts.select("n_fraud", "n_genuine", F.inline("hits"))
    flagged = F.col("fraud_hits") + F.col("genuine_hits")
    return rows.select("rule", "n_fraud", "fraud_hits", "n_genuine", "genuine_hits",
                       F.try_divide("fraud_hits", "n_fraud").alias("recall"),
                       F.try_divide(F.col("fraud_hits"), flagged).alias("precision"))
