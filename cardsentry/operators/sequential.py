"""Sequential scoring: each GENUINE verdict moves the card's last place and time.

The speed rule compares a transaction with the card's *last genuine*
transaction, so verdicts feed back into later ones and no lag() or as-of join
gives the right answer.  The fold is exact and keeps every task bounded even
when one card carries a large share of all rows:

1. Rows are range-partitioned on (card, order key), so a busy card is cut into
   contiguous pieces on several partitions.  Within a partition, every card but
   the first starts there, so it is folded from its profile.  The first one may
   continue from the previous partition; it is folded assuming that its first
   candidate (a row the amount and score rules let through) is genuine.
2. The edges of each partition, one row, are walked in partition order to find
   the true state each first card starts from.  It is "dirty" when that state
   puts its first candidate impossibly far away.
3. Rows before a first candidate get the true state, and dirty pieces are folded
   again.  Only a dirty piece that fills its whole partition can change what the
   next partition sees; then step 2 runs again with the correction.

Where no card has many rows, cards can stay whole on their partitions instead,
and a single fold from their profiles gives the same verdicts.

Within a task, whole batches are judged at once: see :func:`_genuine`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.config import KM_PER_STATUTE_MILE, NAUTICAL_MILES_PER_DEGREE, STATUTE_MILES_PER_NAUTICAL_MILE, RuleParams
from cardsentry.operators.enrich import with_movement
from cardsentry.operators.rules import low_score, over_ucl, too_fast, unusable, verdict
from cardsentry.tasks import ship_with_tasks

ship_with_tasks(__name__)

_KM_PER_DEGREE = NAUTICAL_MILES_PER_DEGREE * STATUTE_MILES_PER_NAUTICAL_MILE * KM_PER_STATUTE_MILE

# A state is (postcode, epoch seconds, latitude, longitude): a row's own, and the one it is scored against.
OWN = ["postcode", "_dt", "lat", "lon"]
LAST = ["last_postcode", "_last_dt", "last_lat", "last_lon"]
_MARKS = T.StructType().add("_piece", "integer").add("_lead", "boolean").add("_moves", "boolean")
# Marks "no card seen yet" in a partition; a null card id is a real group key.
_NO_CARD = object()


def _too_far(before: np.ndarray, rows: np.ndarray, max_speed: float) -> np.ndarray:
    """Whether the speed rule fires for each column of ``rows`` (4 x n) against the states ``before`` (4 x n or 4 x 1)."""
    (_, t1, lat1, lon1), (_, t2, lat2, lon2) = before, rows
    with np.errstate(all="ignore"):  # unknown values and equal times never fire
        hours = np.abs(t2 - t1) / 3600.0
        p1, p2 = np.radians(lat1), np.radians(lat2)
        cos_arc = np.sin(p1) * np.sin(p2) + np.cos(p1) * np.cos(p2) * np.cos(np.radians(lon1 - lon2))
        km = np.degrees(np.arccos(np.clip(cos_arc, -1.0, 1.0))) * _KM_PER_DEGREE
        return ((lat1 != lat2) | (lon1 != lon2)) & (hours > 0) & (km / hours > max_speed)


def _genuine(rows: np.ndarray, start: np.ndarray, head: np.ndarray, max_speed: float) -> np.ndarray:
    """Which candidates are genuine, given the state each card starts from and its first candidate (``head``).

    Every candidate is compared with the one before it, as if that were genuine.
    This is wrong only behind a candidate that is too far away.  There, the older
    state is compared with growing blocks of the next candidates until one is
    within reach, and from that one on the first comparison holds again.
    """
    before = np.where(head, start, np.roll(rows, 1, axis=1))
    genuine = ~_too_far(before, rows, max_speed)
    ends = np.append(np.flatnonzero(head), len(head))
    judged = 0
    for i in np.flatnonzero(~genuine):
        if i < judged:
            continue
        judged, end, width = i + 1, ends[np.searchsorted(ends, i, side="right")], 8
        while judged < end:
            near = ~_too_far(before[:, i:i + 1], rows[:, judged:min(judged + width, end)], max_speed)
            skipped = int(near.argmax()) if near.any() else len(near)
            genuine[judged:judged + skipped] = False
            judged += skipped
            if skipped < len(near):
                genuine[judged] = True
                judged += 1
                break
            width *= 2
    return genuine


def _columns(rb: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """Columns as rows of one float array, nulls as NaN."""
    return np.vstack([rb.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in names])


def _fold(max_speed: float, assume_first: bool):
    """Fold a partition's cards: each row's ``LAST`` columns become the state it is scored against.

    With ``assume_first``, the first card's state is unknown up to its first
    candidate: those rows are marked ``_lead`` and keep their profile.  ``_piece``
    numbers the cards of a partition, ``_moves`` marks genuine rows.
    """

    def run(batches):
        card, piece, state, unknown = _NO_CARD, -1, None, assume_first
        for rb in batches:
            n = rb.num_rows
            if n == 0:
                continue
            cards = rb.column("card_id")
            codes = cards.dictionary_encode(null_encoding="encode").indices.to_numpy()
            firsts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            of_card = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, n)))
            own, profile = _columns(rb, OWN), _columns(rb, LAST)
            start = profile[:, firsts]
            if cards[0].as_py() == card:
                start[:, 0] = state
            else:
                piece += 1
                if piece == 0 and assume_first:
                    start[:, 0] = np.nan
            at = np.flatnonzero(rb.column("_cand").fill_null(False).to_numpy(zero_copy_only=False))
            head = np.append(True, of_card[at][1:] != of_card[at][:-1])[:len(at)]
            moves = np.zeros(n, dtype=bool)
            moves[at] = _genuine(own[:, at], start[:, of_card[at]], head, max_speed)
            newest = np.maximum.accumulate(np.where(moves, np.arange(n), -1))
            before = np.append(-1, newest[:-1])
            moved = before >= firsts[of_card]
            last = np.where(moved, own[:, before], start[:, of_card])
            lead = (of_card + piece == 0) & ~moved & unknown
            last = np.where(lead, profile, last)
            card, piece = cards[n - 1].as_py(), piece + len(firsts) - 1
            moved = newest[-1] >= firsts[-1]
            state, unknown = (own[:, newest[-1]] if moved else start[:, -1]), unknown and not moved
            new = dict(zip(LAST, (pa.array(v, mask=np.isnan(v)) for v in last)))
            marks = [pa.array((of_card + piece - len(firsts) + 1).astype(np.int32)), pa.array(lead), pa.array(moves)]
            yield pa.RecordBatch.from_arrays([new.get(c, rb.column(c)) for c in rb.schema.names] + marks,
                                             names=rb.schema.names + _MARKS.names)

    return run


def _edges(folded: DataFrame) -> list[Row]:
    """One row per partition, in order: its first card, profile and first candidate, and its last card and state."""
    after = [F.when(F.col("_moves"), F.col(own)).when(~F.col("_lead"), F.col(last)) for own, last in zip(OWN, LAST)]
    known = F.col("_moves") | ~F.col("_lead")
    edges = folded.groupBy("_part").agg(
        F.min(F.struct("_seq", "card_id", F.array(*LAST).alias("state"))).alias("first"),
        F.min(F.when(F.col("_lead") & F.col("_moves"), F.struct("_seq", F.array(*OWN).alias("state")))).alias("candidate"),
        F.max(F.struct("_seq", "card_id", "_piece", known.alias("known"), F.array(*after).alias("state"))).alias("last"),
    ).collect()
    return sorted(edges, key=lambda e: e._part)


def _true_starts(edges: list[Row], refolded: dict, max_speed: float) -> tuple[dict, list[int]]:
    """(state, dirty) of each partition's first card, and the partitions whose last state needs a fold from there.

    ``refolded`` holds last states by (partition, starting state).
    """
    starts, missing = {}, []
    card, state = _NO_CARD, None
    for e in edges:
        start = state if e["first"].card_id == card else tuple(e["first"].state)
        dirty = e.candidate is not None and bool(
            _too_far(*(np.array(s, dtype=float)[:, None] for s in (start, e.candidate.state)), max_speed)[0])
        starts[e._part] = (start, dirty)
        card, state = e["last"].card_id, tuple(e["last"].state)
        if e["last"]._piece == 0:
            if not e["last"].known:
                state = start
            elif dirty and (e._part, start) in refolded:
                state = refolded[e._part, start]
            elif dirty:
                missing.append(e._part)
    return starts, missing


def fold_verdict_states(rows: DataFrame, order: tuple[str, str], num_chunks: int | None = None,
                        params: RuleParams = RuleParams(), whole_cards: bool = False) -> DataFrame:
    """Replace each row's profile state by the state it is scored against under sequential feedback.

    ``rows`` holds one row per transaction with ``card_id``, the candidate flag
    ``_cand``, its own state (``OWN``) and its card's starting state (``LAST``),
    all as doubles.  ``order`` names two non-null long columns giving the scoring
    order within a card.  With ``whole_cards`` no card is cut: one pass does, but
    each card's rows have to fit a task.
    """
    spark = rows.sparkSession
    n_chunks = num_chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if whole_cards:
        cards = rows.repartition(n_chunks, "card_id").sortWithinPartitions("card_id", *order)
        schema = T.StructType(cards.schema.fields + _MARKS.fields)
        return cards.mapInArrow(_fold(params.max_speed_kmh, False), schema).select(*rows.columns)
    # Range partitioning samples its input before shuffling it, which would
    # evaluate the parse and joins upstream twice.  The input is deterministic,
    # so it is persisted for the two passes (a lost block is recomputed
    # identically) and released once the first fold is checkpointed.
    kept = rows.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = kept.repartitionByRange(n_chunks, "card_id", *order).sortWithinPartitions("card_id", *order)
    ranged = ranged.withColumns({"_part": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()})
    schema = T.StructType(ranged.schema.fields + _MARKS.fields)
    # Partition ids tie pieces to their neighbours, so the fold is checkpointed to
    # the shared folder: a lost executor cannot cut the ranges anew.
    folded = ranged.mapInArrow(_fold(params.max_speed_kmh, True), schema).checkpoint(eager=True)
    kept.unpersist()

    def fold_again(starts: dict) -> DataFrame:
        """First cards of the given partitions, folded from their true starting state."""
        pieces = folded.where(F.col("_piece") == 0).drop(*_MARKS.names)
        return with_starts(pieces, starts, F.lit(True)).mapInArrow(_fold(params.max_speed_kmh, False), schema)

    def with_starts(df: DataFrame, starts: dict, where) -> DataFrame:
        # At most one row per partition, so it is broadcast.
        side = spark.createDataFrame([(p, *s) for p, (s, _) in starts.items()],
                                     "_at int, " + ", ".join(f"_in{c} double" for c in LAST))
        joined = df.join(F.broadcast(side), F.col("_part") == F.col("_at"))
        return joined.withColumns({c: F.when(where, F.col(f"_in{c}")).otherwise(F.col(c)) for c in LAST}).select(*df.columns)

    edges, refolded = _edges(folded), {}
    # Every round settles at least the first partition that is still open, so this ends.
    while True:
        starts, missing = _true_starts(edges, refolded, params.max_speed_kmh)
        if not missing:
            break
        for e in _edges(fold_again({p: starts[p] for p in missing})):
            refolded[e._part, starts[e._part][0]] = tuple(e["last"].state)

    dirty = {p: s for p, s in starts.items() if s[1]}
    out = with_starts(folded, starts, F.col("_lead"))
    if dirty:
        clean = ~F.col("_part").isin(*dirty) | (F.col("_piece") > 0)
        out = out.where(clean).unionByName(fold_again(dirty))
    return out.select(*rows.columns)


def score_with_feedback(enriched: DataFrame, order: tuple[str, str], params: RuleParams = RuleParams(),
                        num_chunks: int | None = None, whole_cards: bool = False) -> DataFrame:
    """Sequential verdicts for profiled transactions with coordinates attached.

    ``enriched`` carries the lookup_profile columns (profile state in
    last_postcode/last_transaction_dt), ``lat``/``lon`` of the transaction and
    ``last_lat``/``last_lon`` of the profile state.  The state a row was scored
    against replaces last_postcode, last_transaction_dt, last_lat and last_lon,
    and distance, speed, flags and status are computed from it.
    """
    df = (
        enriched.withColumn("over_ucl", over_ucl(F.col("amount"), F.col("ucl")))
        .withColumn("low_score", low_score(F.col("score"), params))
        .withColumn("is_error", unusable(F.col("amount"), F.col("transaction_dt"), F.col("malformed")))
    )
    # Every row goes through the fold: rows of cards that can never be genuine
    # (unknown, low score, malformed) are never candidates and keep the profile
    # state, and one pass avoids evaluating the parse and joins twice.
    times = [c for c, t in df.dtypes if t.startswith("timestamp") and c != "last_transaction_dt"]
    types = {c: t for c, t in df.dtypes if c in OWN + LAST}
    fold_rows = df.withColumns({
        "_cand": ~F.col("is_error") & ~F.col("over_ucl") & ~F.col("low_score"),
        "_dt": F.unix_seconds("transaction_dt").cast("double"),
        "_last_dt": F.unix_seconds("last_transaction_dt").cast("double"),
        **{c: F.col(c).cast("double") for c in types},
    }).drop("last_transaction_dt").withColumns({c: F.unix_micros(c) for c in times})
    folded = fold_verdict_states(fold_rows, order, num_chunks, params, whole_cards).withColumns({
        "last_transaction_dt": F.timestamp_seconds(F.col("_last_dt").cast("long")),
        **{c: F.timestamp_micros(c) for c in times},
        **{c: F.col(c).cast(t) for c, t in types.items()},
    })
    out = with_movement(folded.select(*df.columns)).withColumn("too_fast", too_fast(F.col("speed"), params))
    return out.withColumn(
        "status", verdict(F.col("is_error"), F.col("over_ucl"), F.col("low_score"), F.col("too_fast")))
