"""Toxic wording by a support vector machine with a subsequence string kernel.

Two words are alike in this kernel when they share letter triples in the same
order, also with other letters between them; each letter of a triple's span
lowers its weight.  Punctuation inside a word is ignored and letters written
apart are joined, so spaced, dotted or padded insults stay close to the plain
word.  A Nystroem map onto landmark words turns the kernel into a vector, on
which a linear machine is trained; its weights fold into one table of triples.

Labels mark whole documents, but an insult is one word in one of its sentences.
Training therefore alternates: the machine picks the most toxic word of each
toxic document, then learns to tell those from all words of clean sentences.
A text is as toxic as its worst word.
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
from cardsentry.tasks import ship_with_tasks

ship_with_tasks(__name__)

# Longest span of a triple, and the weight kept per letter of its span.
SPAN, DECAY = 6, 0.85
LETTERS, TRIPLES = 32, 32**3
# Landmark words, words of clean texts in a round, and rounds of picking and learning.
LANDMARKS, CLEAN_WORDS, PICKS = 200, 20_000, 4

# Letters 1 to 26, other bytes above 127 share 27 to 30, 31 opens a word; digits read as the letters they stand in for; 0 is dropped.
LETTER = np.zeros(256, dtype=np.int64)
for _b in range(128, 256):
    LETTER[_b] = 27 + _b % 4
for _i in range(26):
    LETTER[[65 + _i, 97 + _i]] = 1 + _i
for _digit, _letter in zip("013457", "oieast", strict=True):
    LETTER[ord(_digit)] = LETTER[ord(_letter)]
WORD_START = 31
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@dataclass
class Spelled:
    """Words as letter numbers: ``letters`` holds them end to end, ``start`` and ``end`` cut them out."""

    letters: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray


def spell(texts: list[str | None]) -> Spelled:
    """Words of three letters or more behind a start mark, with letters written apart joined."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    raw = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", dtype=np.uint8)
    doc = np.repeat(np.arange(-1, len(parts)), [1, *(len(p) + 1 for p in parts)])
    letters = np.where(BLANK[raw], 0, LETTER[raw])
    keep = BLANK[raw] | (letters > 0)
    letters, doc = letters[keep], doc[keep]
    for joined in (False, True):
        edge = np.flatnonzero(np.diff(np.concatenate([[0], (letters > 0).astype(np.int8), [0]])))
        start, end = edge[::2], edge[1::2]
        if joined or len(start) < 2:
            break
        lone = end - start == 1
        gap = np.flatnonzero(lone[1:] & lone[:-1] & (start[1:] - end[:-1] == 1) & (doc[start[1:]] == doc[start[:-1]]))
        if not len(gap):
            break
        stay = np.ones(len(letters), bool)
        stay[end[gap]] = False
        letters, doc = letters[stay], doc[stay]
    real = end - start >= 3
    start, end = start[real], end[real]
    owner = doc[start]
    letters[start - 1] = WORD_START  # the blank before a word
    return Spelled(letters, start - 1, end, owner)


def triples(words: Spelled) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Letter triples of all words, by span: index of the first letter, triple number and weight."""
    n = len(words.letters)
    last = np.zeros(n, np.int64)  # end of the word that a letter is in
    size = words.end - words.start
    inside = np.repeat(words.start - np.cumsum(size) + size, size) + np.arange(size.sum())
    last[inside] = np.repeat(words.end, size)
    for span in range(3, SPAN + 1):
        first = inside[inside + span <= last[inside]]
        for middle in range(1, span - 1):
            x = words.letters
            yield first, (x[first] * LETTERS + x[first + middle]) * LETTERS + x[first + span - 1], DECAY**span


def lengths(words: Spelled) -> np.ndarray:
    """Norm of each word's triple vector."""
    size = words.end - words.start
    return np.sqrt(sum((span - 2) * np.maximum(size - span + 1, 0) * DECAY ** (2 * span) for span in range(3, SPAN + 1)))


def weigh(words: Spelled, table: np.ndarray) -> np.ndarray:
    """Product of each word's normalised triple vector with ``table``."""
    at = np.zeros(len(words.letters) + 1)
    for first, code, weight in triples(words):
        at[:-1] += np.bincount(first, table[code] * weight, len(words.letters))
    sums = np.concatenate([[0.0], np.cumsum(at)])
    return (sums[words.end] - sums[words.start]) / np.maximum(lengths(words), 1e-9)


def vectors(words: Spelled) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Triple vectors of all words as (word, triple, value)."""
    owner = np.zeros(len(words.letters), np.int64)
    size = words.end - words.start
    inside = np.repeat(words.start - np.cumsum(size) + size, size) + np.arange(size.sum())
    owner[inside] = np.repeat(np.arange(len(size)), size)
    rows = [(owner[first], code, np.full(len(first), weight)) for first, code, weight in triples(words)]
    word, code, value = (np.concatenate(x) for x in zip(*rows, strict=True))
    return word, code, value / lengths(words)[word]


def subset(words: Spelled, chosen: np.ndarray) -> Spelled:
    """The chosen words alone."""
    size = (words.end - words.start)[chosen]
    end = np.cumsum(size)
    return Spelled(words.letters[np.repeat(words.start[chosen] - end + size, size) + np.arange(size.sum())], end - size, end, chosen)


@dataclass
class Machine:
    """Weight of each triple, and the line from a text's worst word to its log-odds."""

    table: np.ndarray
    slope: float
    shift: float

    def margins(self, texts: list[str | None]) -> np.ndarray:
        words = spell(texts)
        worst = np.full(len(texts), -2.0)
        if len(words.start):
            np.maximum.at(worst, words.doc, weigh(words, self.table))
        return worst

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -30, 30)))


def _linear_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 25, penalty: float = 1e-3) -> np.ndarray:
    """Squared-hinge linear support vector machine by Newton steps on the active rows; the last column of x is 1."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        active = y * (x @ w) < 1
        rows, pull = x[active], weight[active]
        new = np.linalg.solve((rows.T * pull) @ rows + penalty * np.eye(len(w)), rows.T @ (pull * y[active]))
        if np.abs(new - w).max() < 1e-3 * np.abs(new).max():
            break
        w = new
    return w


def _line(margin: np.ndarray, label: np.ndarray, prior: float) -> tuple[float, float]:
    """Logistic line through (margin, label), classes weighted to ``prior``."""
    weight = np.where(label == 1, prior / max(label.mean(), 1e-9), (1 - prior) / max(1 - label.mean(), 1e-9)) / len(label)
    x, w = np.stack([margin, np.ones(len(margin))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ ((p - label) * weight) + 1e-4 * w
        curve = (x * (p * (1 - p) * weight)[:, None]).T @ x + 1e-4 * np.eye(2)
        w -= np.clip(np.linalg.solve(curve, slope), -3, 3)
    return float(w[0]), float(w[1])


def fit(texts: list[str], labels: np.ndarray, prior: float, seed: int = 0) -> Machine:
    """Learn from texts labelled 1 (toxic somewhere) or 0.

    Every text gets ``prior`` if a class is missing, if the clean texts have no
    words, or if the toxic ones have none of their own.
    """
    rng = np.random.default_rng(seed)
    unknown = Machine(np.zeros(TRIPLES), 0.0, float(np.log((prior + 1e-3) / (1 - prior + 1e-3))))
    if len(texts) == 0 or labels.min() == labels.max():
        return unknown
    known: dict[bytes, int] = {}
    which, doc = [], []
    for a, b in slices(texts):
        words = spell(texts[a:b])
        letters = words.letters.astype(np.uint8).tobytes()
        which += [known.setdefault(letters[i:j], len(known)) for i, j in zip(words.start.tolist(), words.end.tolist(), strict=True)]
        doc.append(words.doc + a)
    which, doc = np.array(which, dtype=np.int64), np.concatenate(doc)
    toxic_doc = labels[doc] == 1
    clean = np.zeros(len(known), bool)
    clean[which[~toxic_doc]] = True
    end = np.cumsum([len(k) for k in known])
    distinct = Spelled(np.frombuffer(b"".join(known), np.uint8).astype(np.int64), np.concatenate([[0], end[:-1]]), end, np.arange(len(known)))
    # Words never seen in a clean text, by the number of toxic texts with them.
    pairs = np.unique(np.stack([which[toxic_doc], doc[toxic_doc]]), axis=1)
    spread = np.bincount(pairs[0], minlength=len(known)) * ~clean
    if not clean.any() or not spread.any():
        return unknown
    common = np.argsort(-spread, kind="stable")[: LANDMARKS // 2]
    common = common[spread[common] > 0]
    sampled = rng.permutation(np.flatnonzero(clean))
    landmarks = np.concatenate([common, sampled[: LANDMARKS - len(common)]])
    word, code, value = vectors(subset(distinct, landmarks))
    base = np.zeros((TRIPLES, len(landmarks)), np.float32)
    np.add.at(base, (code, word), value)
    power, axes = np.linalg.eigh((base.T @ base).astype(np.float64))
    use = power > 1e-4 * power.max()
    to_map = axes[:, use] / np.sqrt(power[use])  # kernel values with the landmarks -> vector

    def mapped(chosen: np.ndarray) -> np.ndarray:
        out = np.ones((len(chosen), int(use.sum()) + 1), np.float32)
        for lo in range(0, len(chosen), 500):
            word, code, value = vectors(subset(distinct, chosen[lo : lo + 500]))
            order = np.argsort(word, kind="stable")
            alike = base[code[order]] * value[order, None].astype(np.float32)
            alike = np.add.reduceat(alike, np.searchsorted(word[order], np.arange(word.max() + 1)))
            out[lo : lo + 500, :-1] = alike @ to_map
        return out

    negative = sampled[:CLEAN_WORDS]
    below = mapped(negative)
    maybe = np.unique(pairs[0][~clean[pairs[0]]])
    above = mapped(maybe)
    row = np.full(len(known), -1)
    row[maybe] = np.arange(len(maybe))
    pairs = pairs[:, row[pairs[0]] >= 0]
    at, half = row[pairs[0]], pairs[1] % 2

    def learn(picked: np.ndarray, force: np.ndarray) -> np.ndarray:
        x = np.vstack([above[picked], below])
        y = np.concatenate([np.ones(len(picked)), -np.ones(len(below))])
        return _linear_machine(x, y, np.concatenate([force / force.sum(), np.full(len(below), 1 / len(below))]).astype(np.float32))

    # Each half of the toxic texts is searched by a machine that learned from the other, so a
    # word is picked because it resembles other texts' insults, not because it was picked before.
    # At first every word found only in toxic texts stands for them, the more texts the more.
    picks = []
    for h in (0, 1):
        found, texts_with = np.unique(at[half == h], return_counts=True)
        picks.append((found, texts_with.astype(np.float64) ** 2))
    for _ in range(PICKS):
        machines = [learn(*p) if len(p[0]) else np.zeros(above.shape[1]) for p in picks]
        margin = np.where(half == 0, (above @ machines[1])[at], (above @ machines[0])[at])
        order = np.lexsort((-margin, pairs[1]))
        worst = order[np.diff(pairs[1][order], prepend=-1) > 0]
        picks = [np.unique(at[worst[half[worst] == h]], return_counts=True) for h in (0, 1)]
        picks = [(found, times.astype(np.float64)) for found, times in picks]

    def machine(w: np.ndarray) -> Machine:
        return Machine(base @ (to_map @ w[:-1]), 1.0, float(w[-1]))

    # The line to log-odds comes from texts that the half's machine has not learned from.
    margins = np.empty(len(texts))
    for h in (0, 1):
        other, mine = machine(machines[1 - h]), np.flatnonzero(np.arange(len(texts)) % 2 == h)
        held = [texts[i] for i in mine]
        margins[mine] = np.concatenate([other.margins(held[a:b]) for a, b in slices(held)]) if held else []
    result = machine(learn(*(np.concatenate(x) for x in zip(*picks, strict=True))))
    result.slope, result.shift = _line(margins, labels.astype(np.float64), prior)
    return result


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            yield pa.record_batch({"doc": pa.array(ids, pa.int64()), "score": pa.array(model.scores(texts))})

    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = 1600,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Chance that each text is toxic: ``id_col``, held_out, score, predicted.

    The machine learns from at most about ``sample`` labelled texts outside the
    held-out rows (labels: ``id_col``, toxic 0 or 1; rows with other values are ignored).  Every whole text is
    scored; null, empty and wordless ones get the lowest score.
    """
    rows = training_texts(docs, labels, "toxic", sample, id_col=id_col, text_col=text_col).orderBy("doc_id").collect()
    model = fit([r["text"] for r in rows], np.array([r["label"] for r in rows]), share_of_ones(labels, "toxic", id_col))
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_score(model), "doc long, score double").select(
        F.col("doc").alias(id_col), held_out(F.col("doc")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
