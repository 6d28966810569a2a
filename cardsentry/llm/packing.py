"""Pack pieces of text into as few fixed-length sequences as possible.

The piece lengths form a histogram with at most one entry per length, whatever
the input size.  On it the driver solves the configuration linear program: how
often to use each way of filling a sequence.  Multiplicative weights hold the
dual prices, a knapsack dynamic program finds the best configurations at those
prices, and the fractional solution is rounded down; the few pieces left over
are packed best-fit.  Spark then numbers the pieces of each length, and a
piece's number tells its sequence and offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.storage import stored
from cardsentry.tasks import ship_with_tasks

ship_with_tasks(__name__)

# Passes of multiplicative weights, and how strongly a covered length loses its price.
ROUNDS, STEP = 24, 0.5


def best_fillings(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack table: highest total price within each capacity, and the length to take there (-1: none)."""
    value, take = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        n = int(np.searchsorted(lengths, room, side="right"))
        gain = value[room - lengths[:n]] + prices[:n]
        i = int(np.argmax(gain))
        if gain[i] > value[room - 1]:
            value[room], take[room] = gain[i], i
        else:
            value[room] = value[room - 1]
    return value, take


def _filling(take: np.ndarray, lengths: np.ndarray, room: int) -> list[int]:
    """Indices of the lengths that the knapsack table puts into ``room``."""
    out = []
    while room > 0:
        if take[room] < 0:
            room -= 1
        else:
            out.append(int(take[room]))
            room -= int(lengths[take[room]])
    return out


def configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """Fractional solution: how often to use each configuration (sorted length indices)."""
    prices = lengths / capacity
    use: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        _, take = best_fillings(lengths, prices, capacity)
        covered = np.zeros(len(lengths))
        # For every length, the best configuration that holds it, as often as its share of this round.
        for i, length in enumerate(lengths):
            config = tuple(sorted([i, *_filling(take, lengths, capacity - int(length))]))
            amount = counts[i] / ROUNDS / len(config)
            use[config] = use.get(config, 0.0) + amount
            np.add.at(covered, list(config), amount)
        prices = prices * np.exp(-STEP * (covered * ROUNDS / counts - 1).clip(-1, 1))
        prices = np.maximum(prices / prices.max(), 1e-6 * lengths / capacity)
    return use


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(times, configuration) that place every counted piece exactly once; lengths ascend.

    Where lengths are diverse, the last step fills sequences better with the pieces of
    configurations that leave a gap; with few lengths such configurations are needed.
    Plain best-fit filling is tried as well, and the shortest plan is returned.
    """
    solution = configurations(lengths, counts, capacity) if len(lengths) else {}
    plan = _rounded(solution, lengths, counts, capacity, capacity)
    if (sum(times for times, _ in plan) - 1) * capacity < int(lengths @ counts):  # no plan is shorter
        return plan
    others = _rounded(solution, lengths, counts, capacity, 0), _rounded({}, lengths, counts, capacity, 0)
    return min(plan, *others, key=lambda p: sum(times for times, _ in p))


def _rounded(solution: dict[tuple[int, ...], float], lengths: np.ndarray, counts: np.ndarray,
             capacity: int, least: int) -> list[tuple[int, tuple[int, ...]]]:
    """Plan from the configurations that fill at least ``least``, rounded down, and best-fit for the rest."""
    left = counts.astype(np.int64).copy()
    plan = []
    covered = np.zeros(len(lengths))
    for config, times in solution.items():
        np.add.at(covered, list(config), times)
    # Rounded down, after configurations of lengths that are covered more than once gave way.
    spare = counts / np.maximum(covered, counts)
    for config, amount in solution.items():
        times = int(amount * min(spare[i] for i in config))
        if times and sum(int(lengths[i]) for i in config) >= least:
            plan.append((times, config))
            np.subtract.at(left, list(config), times)
    while left.any():
        room, config = capacity, []
        smallest = int(lengths[left > 0][0])
        while room >= smallest:
            i = int(np.searchsorted(lengths, room, side="right")) - 1
            while i >= 0 and left[i] <= config.count(i):
                i -= 1
            if i < 0:
                break
            n = min(int(left[i]) - config.count(i), room // int(lengths[i]))
            config += [i] * n
            room -= n * int(lengths[i])
        kinds, n = np.unique(config, return_counts=True)
        times = int((left[kinds] // n).min())
        plan.append((times, tuple(sorted(config))))
        left[kinds] -= times * n
    return plan


def _slots(lengths: np.ndarray, plan: list[tuple[int, tuple[int, ...]]]) -> dict[str, np.ndarray]:
    """Runs of equal pieces: the first number in its length, pieces per sequence, first sequence and offset."""
    seen, sequence, rows = np.zeros(len(lengths), np.int64), 0, []
    for times, config in plan:
        offset = 0
        for i, n in zip(*np.unique(config, return_counts=True), strict=True):
            rows.append((int(lengths[i]), seen[i], n, sequence, offset))
            seen[i] += times * n
            offset += int(n * lengths[i])
        sequence += times
    table = np.array(rows, dtype=np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    return dict(zip(("length", "first", "each", "sequence", "offset"), table.T, strict=True))


def _number(capacity: int):
    """Number the pieces of each length within a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch["length"].to_numpy(zero_copy_only=False).astype(np.int64)
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            yield batch.append_column("_task", pa.array(np.full(len(length), task, np.int64))).append_column("_nth", pa.array(nth))

    return run


def _place(slots):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = slots.value
        keys = table["length"] << 48 | table["first"]
        for batch in batches:
            length, number = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_number"))
            at = np.searchsorted(keys, length << 48 | number, side="right") - 1
            nth, each = number - table["first"][at], table["each"][at]
            columns = [batch[c] for c in batch.schema.names if c != "_number"]
            names = [c for c in batch.schema.names if c != "_number"]
            yield pa.record_batch(
                [*columns, pa.array(table["sequence"][at] + nth // each), pa.array(table["offset"][at] + nth % each * length)],
                names=[*names, "sequence_id", "offset"])

    return run


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give every row of ``pieces`` a place: columns ``sequence_id`` and ``offset`` are added.

    ``pieces`` needs a column ``length`` between 1 and ``capacity``; its other
    columns are carried along.  Each sequence is filled from offset 0 without
    gaps.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    kinds = pieces.schema.simpleString()[len("struct<"):-1]
    rows = stored(pieces.mapInArrow(_number(capacity), f"{kinds},_task:bigint,_nth:bigint"), "pieces")
    tasks = stored(rows.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("n")), "lengths")
    total = tasks.groupBy("length").agg(F.sum("n").alias("n")).orderBy("length").collect()  # one row per length at most
    lengths, counts = (np.array([r[i] for r in total], dtype=np.int64) for i in (0, 1))
    slots = spark.sparkContext.broadcast(_slots(lengths, plan_sequences(lengths, counts, capacity)))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = tasks.select("length", "_task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    numbered = rows.join(before, ["length", "_task"]).select(*pieces.columns, (F.col("_before") + F.col("_nth")).alias("_number"))
    return numbered.mapInArrow(_place(slots), f"{kinds},sequence_id:bigint,offset:bigint")
