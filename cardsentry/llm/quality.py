"""Text quality by a factorisation machine over hashed words and structure.

The score of a document adds a weight per feature and one per pair of features.
Each feature has a short vector, and a pair's weight is the product of the two
vectors, so all pairs together cost one pass: half of the squared sum less the
sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.batches import slices, text_slices
from cardsentry.llm.labelled import held_out, share_of_ones, training_texts
from cardsentry.llm.words import split_words
from cardsentry.tasks import ship_with_tasks

ship_with_tasks(__name__)

# Hash range of words, and length of a feature's vector.
HASHED, RANK = 1 << 14, 6
# Length of a text's word vector; each statistic has a spread of 1.
WORD_SHARE = 0.3
STATISTICS = (
    "characters", "words", "word length", "distinct words", "upper case", "digits", "signs", "repeated signs",
    "line length", "immediate repeats",
)


@dataclass
class Features:
    """Sparse words (owner, column, value) and dense statistics of a slice of texts."""

    owner: np.ndarray
    column: np.ndarray
    value: np.ndarray
    dense: np.ndarray


def features(texts: list[str | None]) -> Features:
    """Features of each text: its hashed words, scaled to a common length, and its structure and size."""
    found, n = split_words(texts), len(texts)
    raw, edges = found.raw, found.text_start
    bucket = (found.hashes >> np.uint64(20)).astype(np.int64) % HASHED
    both, times = np.unique(found.doc * HASHED + bucket, return_counts=True)
    owner, column = both // HASHED, both % HASHED
    value = np.log1p(times)
    value = WORD_SHARE * value / np.sqrt(np.maximum(np.bincount(owner, value**2, n), 1e-9))[owner]

    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges]).astype(np.float64)

    size, words = np.diff(edges) - 1.0, np.bincount(found.doc, minlength=n).astype(np.float64)
    sign = (raw > 32) & (raw < 127) & ~(((raw | 32) >= 97) & ((raw | 32) <= 122)) & ~((raw >= 48) & (raw <= 57))
    twice = sign & np.concatenate([[False], raw[1:] == raw[:-1]]) if len(raw) else sign
    again = np.zeros(len(found.hashes), bool)
    again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (found.doc[1:] == found.doc[:-1])
    per, each = np.maximum(size, 1), np.maximum(words, 1)
    dense = np.stack([
        np.log1p(size), np.log1p(words), np.bincount(found.doc, found.end - found.start, n) / each,
        np.bincount(owner, minlength=n) / each, total((raw >= 65) & (raw <= 90)) / per, total((raw >= 48) & (raw <= 57)) / per,
        total(sign) / per, total(twice) / per, np.log1p(size / total(raw == 10)), np.bincount(found.doc, again, n) / each,
    ], axis=1)
    return Features(owner, column, value, dense)


def all_features(texts: list[str | None]) -> Features:
    """``features`` of many texts, worked out slice by slice."""
    parts = [(a, features(texts[a:b])) for a, b in slices(texts)]
    return Features(
        np.concatenate([p.owner + a for a, p in parts]), *(np.concatenate([getattr(p, n) for _, p in parts]) for n in ("column", "value", "dense")))


@dataclass
class FactorisationMachine:
    """Weights of the model; rows of ``linear`` and ``vectors`` are words first, then statistics."""

    bias: float
    linear: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def _entries(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All features of all texts as one sparse list."""
        dense = np.clip((x.dense - self.mean) / self.spread, -5, 5)
        n, d = dense.shape
        return (np.concatenate([x.owner, np.repeat(np.arange(n), d)]), np.concatenate([x.column, np.tile(HASHED + np.arange(d), n)]),
                np.concatenate([x.value, dense.ravel()]))

    def logits(self, x: Features) -> np.ndarray:
        owner, column, value = self._entries(x)
        n = len(x.dense)
        pairs = np.zeros(n)
        for f in range(RANK):
            part = self.vectors[column, f] * value
            pairs += np.bincount(owner, part, n) ** 2 - np.bincount(owner, part**2, n)
        return self.bias + np.bincount(owner, self.linear[column] * value, n) + pairs / 2

    def scores(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))


def fit(texts: list[str], labels: np.ndarray, prior: float, passes: int = 60, rate: float = 0.1, seed: int = 0) -> FactorisationMachine:
    """Learn from labelled texts by full gradients with per-weight steps.

    Classes count alike in training; the bias is then moved to ``prior``, the
    share of label 1 where the scores will be used.
    """
    rng = np.random.default_rng(seed)
    x = all_features(texts or [""])
    y, n, width = labels.astype(np.float64), len(texts), HASHED + len(STATISTICS)
    model = FactorisationMachine(0.0, np.zeros(width), rng.normal(0, 0.02, (width, RANK)),
                                 x.dense.mean(0) if n else np.zeros(len(STATISTICS)), x.dense.std(0) + 1e-6 if n else np.ones(len(STATISTICS)))
    if n == 0 or y.min() == y.max():
        model.bias = float(np.log((prior + 1e-3) / (1 - prior + 1e-3)))
        return model
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / n
    owner, column, value = model._entries(x)
    seen = [np.full(width, 1e-8), np.full((width, RANK), 1e-8), 1e-8]
    for _ in range(passes):
        error = (model.scores(x) - y) * weight
        step = error[owner] * value
        slope = np.bincount(column, step, width) + 1e-5 * model.linear
        seen[0] += slope**2
        for f in range(RANK):
            own = model.vectors[column, f] * value
            pull = np.bincount(column, step * (np.bincount(owner, own, n)[owner] - own), width) + 1e-5 * model.vectors[:, f]
            seen[1][:, f] += pull**2
            model.vectors[:, f] -= rate * pull / np.sqrt(seen[1][:, f])
        model.linear -= rate * slope / np.sqrt(seen[0])
        seen[2] += error.sum() ** 2
        model.bias -= rate * error.sum() / np.sqrt(seen[2])
    model.bias += float(np.log((prior + 1e-3) / (1 - prior + 1e-3)))
    return model


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            yield pa.record_batch({"doc": pa.array(ids, pa.int64()), "score": pa.array(model.scores(features(texts)))})

    return run


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample: int = 4000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Chance that each text is of good quality: ``id_col``, held_out, score, predicted.

    The model learns from at most about ``sample`` labelled texts outside the
    held-out rows (labels: ``id_col``, quality 0 or 1; rows with other values are ignored).  Every whole text is
    scored, also null or empty ones, which count as texts without words.
    """
    rows = training_texts(docs, labels, "quality", sample, id_col=id_col, text_col=text_col).orderBy("doc_id").collect()
    model = fit([r["text"] for r in rows], np.array([r["label"] for r in rows]), share_of_ones(labels, "quality", id_col))
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_score(model), "doc long, score double").select(
        F.col("doc").alias(id_col), held_out(F.col("doc")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
