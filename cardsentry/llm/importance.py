"""Importance resampling: draw the documents whose word use is closest to a target collection.

Every run of words falls into one of a fixed number of buckets.  A bucket's gain
is how much more often the target uses it than the documents do, and a
document's weight is the mean gain of its runs.  Adding Gumbel noise to the
weights and keeping the highest sums draws without replacement, in proportion
to the exponentials of the weights.

The border of the draw is found by quickselect: random pivots, exact counts of
the rows before, at and after each, and the same again between two pivots.  Only
the rows up to the border are sorted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.batches import text_slices
from cardsentry.llm.storage import stored
from cardsentry.operators.ordering import dense_index
from cardsentry.tasks import ship_with_tasks

ship_with_tasks(__name__)

# ASCII letters in lower case, digits and every byte of longer UTF-8 characters.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Pivots counted in one pass; each pass leaves about one in this many rows.
PIVOTS = 16


@dataclass(frozen=True)
class Features:
    """What is counted: runs of up to ``longest`` words, hashed to ``buckets`` by CRC-32."""

    longest: int = 1
    buckets: int = 10_000

    def of(self, text: bytes | None) -> list[int]:
        """CRC-32 of every run of words, joined by one space."""
        words = WORD.findall((text or b"").lower())
        runs = [crc32(w) for w in words]
        found = list(runs)
        for n in range(1, self.longest):
            runs = [crc32(b" " + w, run) for run, w in zip(runs, words[n:])]
            found += runs
        return found


def _texts(rows: DataFrame, text_col: str, *more: Column) -> DataFrame:
    return rows.select(*more, F.col(text_col).cast("string").cast("binary").alias("text"))


def bucket_counts(rows: DataFrame, features: Features, text_col: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for _, texts in text_slices(batches):
            runs = np.array([run for t in texts for run in features.of(t)], np.int64)
            total += np.bincount(runs % features.buckets, minlength=features.buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(features.buckets)
    parts = _texts(rows, text_col).mapInArrow(count, "bucket long, n long")
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares in target and source, in whole thousandths."""
    buckets = len(source)
    ratio = (target + 1) * (source.sum() + buckets) / ((source + 1) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(gains: np.ndarray, features: Features):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            out: list[tuple[int, int, int]] = []
            for t in texts:
                runs = features.of(t)
                n, words = len(runs), len(runs) if features.longest == 1 else len(WORD.findall((t or b"").lower()))
                total = int(gains[np.array(runs, np.int64) % len(gains)].sum())
                out.append((words, n, total // n if n else 0))
            columns = np.array(out, np.int64).T
            yield pa.record_batch([pa.array(ids, pa.int64()), *map(pa.array, columns)],
                                  names=["doc_id", "words", "n_features", "weight"])

    return run


def _before(pivot: tuple[int, int]) -> Column:
    """Whether a row comes before ``pivot`` in the order of the draw: higher scores, then smaller ids."""
    return (F.col("score") > pivot[0]) | ((F.col("score") == pivot[0]) & (F.col("doc_id") < pivot[1]))


def _at(pivot: tuple[int, int]) -> Column:
    return (F.col("score") == pivot[0]) & (F.col("doc_id") == pivot[1])


def border(rows: DataFrame, k: int) -> tuple[int, int]:
    """(score, doc_id) of the ``k``-th row in the order of the draw; ``k`` is from 1 to the number of rows.

    Each pass draws some pivots from the rows that are still possible, counts
    the rows before and at each of them, and goes on between the two pivots
    around the ``k``-th row.
    """
    open_rows, passed, turn = rows, 0, 0
    while True:
        draw = open_rows.orderBy(F.xxhash64(F.lit(turn), "score", "doc_id")).limit(PIVOTS)
        pivots = sorted({(r.score, r.doc_id) for r in draw.select("score", "doc_id").collect()}, key=lambda p: (-p[0], p[1]))
        counts = open_rows.agg(*[F.count_if(test(p)) for p in pivots for test in (_before, _at)]).first()
        after, until, skipped = None, None, 0
        for i, pivot in enumerate(pivots):
            before, at = counts[2 * i], counts[2 * i + 1]
            if passed + before >= k:
                until = pivot
                break
            if passed + before + at >= k:
                return pivot
            after, skipped = pivot, before + at
        if after:
            open_rows = open_rows.where(~_before(after) & ~_at(after))
        if until:
            open_rows = open_rows.where(_before(until))
        passed, turn = passed + skipped, turn + 1


def importance_resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
                        features: Features = Features(), id_col: str = "doc_id", text_col: str = "text",
                        target_col: str = "text") -> DataFrame:
    """Draw ``percent`` per cent of the documents with ``min_words`` words or more, by likeness to ``target``.

    Returns doc_id, n_features, weight, score and rank for every row; rank
    counts the drawn rows from 1, highest score first and ties by smaller id,
    and is null for the others.  Texts that are null or without words have no
    runs and weight 0.  Rows without an id have no score and are never drawn.
    Rows that repeat an id share its noise; each may be drawn.  Other columns
    are ignored, whatever their names.
    """
    gains = bucket_gains(bucket_counts(docs, features, text_col), bucket_counts(target, features, target_col))
    weighed = _texts(docs, text_col, F.col(id_col).cast("long").alias("doc_id")).mapInArrow(
        _weigh(gains, features), "doc_id long, words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(share)))
    rows = stored(weighed.withColumn("score", F.col("weight") + noise), "importance-scores")

    fit = (F.col("words") >= min_words) & F.col("doc_id").isNotNull()
    k = rows.where(fit).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not k:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = border(rows.where(fit), k)
    drawn = F.coalesce(fit & (_before(last) | _at(last)), F.lit(False))
    # Scores are whole numbers, so there are few of them next to the rows, and few rows of each.
    ranked = dense_index(rows.where(drawn).withColumn("lack", -F.col("score")), ["lack"], "doc_id", "rank", start=1, block_size=1 << 62)
    rank = F.when(F.col("rank") <= k, F.col("rank"))  # copies of the last id may go beyond
    return ranked.select(*columns, rank.alias("rank")).unionByName(
        rows.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
